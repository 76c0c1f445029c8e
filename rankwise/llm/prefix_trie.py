"""Shared beginnings of conversations as a trie, summed up along its Euler tour.

A node is a distinct sequence of first turns. It is named by its smallest member, a
conversation that starts with it, and its depth; so the nodes of one name form a path
downwards. The tour enters and leaves every node once. Its arcs are ranked as a linked
list, of which each link covers a stretch that follows one path: down to its end, or up to
the next fork. Sums over a subtree are differences of running totals along the tour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwise.llm.scans import following, in_ranges, running
from rankwise.llm.storage import stored
from rankwise.llm.text import words

SPAN = 1 << 16
DOWN = -1


def turn_marks(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """What the trie needs to know of each turn: `conv`, `turn`, two hashes of role and text, and `tokens`.

    Null roles and texts count as empty. Rows without a conversation are left out.
    """
    said = [F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))]
    return turns.filter(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"),
        F.col(turn_col).alias("turn"),
        F.xxhash64(*said).alias("x"),
        F.xxhash64(F.lit("second"), *said).alias("y"),
        F.size(words(F.col(text_col))).cast("long").alias("tokens"),
    )


def numbered(marks: DataFrame) -> DataFrame:
    """Marked turns with `depth`, their place in the conversation from 1, by `turn` (null first).

    Turns of equal number are ordered by their hashes.
    """
    order = ["turn", "x", "y"]
    return running(in_ranges(marks, "conv", *order), ["conv"], order, {"depth": F.lit(1)})


def _nodes(turns: DataFrame, convs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends."""
    own = {"a": F.xxhash64("depth", "x"), "b": F.xxhash64("depth", "y")}
    keyed = stored(running(turns, ["conv"], ["depth"], own, F.bit_xor, lambda p, q: p.bitwiseXOR(q)))
    found = keyed.groupBy("a", "b").agg(
        F.min("conv").alias("conv"),
        F.any_value("depth").cast("long").alias("depth"),
        F.count("*").alias("n_convs"),
        F.any_value("tokens").alias("tokens"),
        F.any_value(F.struct(*(F.col(k).bitwiseXOR(h).alias(k) for k, h in own.items()))).alias("up"),
    )
    zero = F.lit(0).cast("long")
    root = convs.agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs")).filter("n_convs > 0").select(
        zero.alias("a"), zero.alias("b"), "conv", zero.alias("depth"), "n_convs", zero.alias("tokens"),
        F.lit(None).cast("struct<a:long,b:long>").alias("up"),
    )
    nodes = stored(found.unionByName(root))
    parents = nodes.select(F.struct("a", "b").alias("up"), F.col("conv").alias("parent"))
    named = stored(nodes.join(parents, "up", "left").drop("up"))
    last = keyed.groupBy("conv").agg(F.max(F.struct("depth", "a", "b")).alias("end"))
    ends = convs.join(last, "conv", "left").select(
        F.col("conv").alias("member"), *(F.coalesce(F.col("end")[c], F.lit(0)).cast("long").alias(c) for c in ("a", "b"))
    )
    return named, ends.join(named, ["a", "b"]).select("member", "conv", "depth")


def _stretches(nodes: DataFrame) -> DataFrame:
    """The tour as linked stretches that each follow one path.

    `at` is DOWN for the stretch that enters all nodes of the path `conv` and leaves
    them up to its lowest fork; otherwise it is the depth of a fork, from which
    the stretch leaves nodes up to the fork above. It leaves the depths `low` to
    `high`, after entering `top` to `bottom`. `next` is the stretch that follows.
    """
    paths = nodes.groupBy("conv").agg(F.min("depth").alias("top"), F.max("depth").alias("bottom"), F.min_by("parent", "depth").alias("parent"))
    heads = in_ranges(paths.filter("top > 0").withColumn("fork", F.col("top") - 1), "parent", "fork", "conv")
    siblings = stored(following(heads, ["parent", "fork"], "conv", "sibling"))
    forks = siblings.groupBy(F.col("parent").alias("conv"), F.col("fork").alias("at")).agg(F.min("conv").alias("child"))
    sides = paths.join(siblings.select("conv", "sibling"), "conv", "left")
    down = sides.select("conv", (F.col("bottom") + 1).alias("at"), F.lit(None).cast("long").alias("child"))
    stops = in_ranges(forks.unionByName(down), "conv", "at")
    above = following(stops, ["conv"], "at", "below").filter("below is not null").select(
        "conv", F.col("below").alias("at"), F.col("at").alias("fork"), F.col("child").alias("first")
    )
    joined = stops.select("conv", "at").join(above, ["conv", "at"], "left").join(sides, "conv")
    is_down = F.col("at") > F.col("bottom")

    def link(conv: Column, at: Column) -> Column:
        return F.struct(conv.alias("conv"), at.cast("long").alias("at"))

    after = (
        F.when(F.col("fork").isNotNull(), link(F.col("first"), F.lit(DOWN)))
        .when(F.col("sibling").isNotNull(), link(F.col("sibling"), F.lit(DOWN)))
        .when(F.col("top") > 0, link(F.col("parent"), F.col("top") - 1))
    )
    return joined.select(
        link(F.col("conv"), F.when(is_down, DOWN).otherwise(F.col("at"))).alias("stretch"),
        after.alias("next"),
        F.when(is_down, F.col("top")).alias("top"),
        F.when(is_down, F.col("bottom")).alias("bottom"),
        F.coalesce(F.col("fork") + 1, F.col("top")).alias("low"),
        F.least("at", "bottom").alias("high"),
    )


def list_ranks(links: DataFrame) -> DataFrame:
    """How far each link is from the end of its list: `stretch` and `left`, its own `length` included.

    `links` has `stretch`, `next` and `length`. Every round doubles how far each looks ahead.
    """
    state = stored(links.select("stretch", "next", F.col("length").alias("left")))
    while not state.filter("next is not null").isEmpty():
        ahead = state.select(F.col("stretch").alias("next"), F.col("next").alias("then"), F.col("left").alias("more"))
        state = stored(state.join(ahead, "next", "left").select("stretch", F.col("then").alias("next"), (F.col("left") + F.coalesce("more", F.lit(0))).alias("left")))
    return state.select("stretch", "left")


def prefix_trie(turns: DataFrame, convs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trie of conversations and the node at which each of them ends.

    `turns` has `conv`, `turn`, `x`, `y` and `tokens` (see `turn_marks`); `convs` has
    each `conv` once, those without turns included. The first result has a row for
    each node: `conv`, `depth`, `parent` (the parent's `conv`; null for the root,
    whose depth is 0), `n_convs`, `n_children`, `n_leaves` (nodes without children in
    the subtree) and `saved_tokens` (tokens of repeated turns in the subtree that a
    shared beginning saves). The second has `member`, `conv` and `depth`.

    Repeated turns are turns of their own. No conversation gives no nodes. No
    conversation, first turn or fork has to fit in one task.
    """
    nodes, ends = _nodes(numbered(turns), convs)
    stretches = stored(_stretches(nodes))
    entered = F.coalesce(F.col("bottom") - F.col("top") + 1, F.lit(0))
    exits = F.greatest(F.col("high") - F.col("low") + 1, F.lit(0))
    ranks = list_ranks(stretches.withColumn("length", entered + exits))
    placed = stored(stretches.join(ranks, "stretch").select("stretch.conv", "top", "bottom", "low", "high", entered.alias("entered"), (-F.col("left")).alias("start")))

    # Places count up to the end of the tour, at 0.
    enter = placed.filter("top is not null").select("conv", "top", "start", F.explode(F.sequence("top", "bottom")).alias("depth"))
    leave = placed.filter("low <= high").select("conv", "high", (F.col("start") + F.col("entered")).alias("start"), F.explode(F.sequence("low", "high")).alias("depth"))
    children = nodes.filter("depth > 0").groupBy(F.col("parent").alias("conv"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    full = stored(nodes.drop("a", "b").join(children, ["conv", "depth"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    weights = full.select("conv", "depth", (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("tokens")).alias("saved"))
    none = F.lit(0).cast("long")
    arcs = (
        enter.select("conv", "depth", (F.col("start") + F.col("depth") - F.col("top")).alias("place")).join(weights, ["conv", "depth"])
        .unionByName(leave.select("conv", "depth", (F.col("start") + F.col("high") - F.col("depth")).alias("place"), none.alias("leaf"), none.alias("saved")))
        .withColumn("part", F.floor(F.col("place") / SPAN))
    )
    summed = running(stored(arcs), [], ["place"], {"leaves": F.col("leaf"), "savings": F.col("saved")})
    below = summed.groupBy("conv", "depth").agg(
        (F.max("leaves") - F.min(F.col("leaves") - F.col("leaf"))).alias("n_leaves"),
        (F.max("savings") - F.min(F.col("savings") - F.col("saved"))).alias("saved_tokens"),
    )
    return full.join(below, ["conv", "depth"]).select("conv", "depth", "parent", "n_convs", "n_children", "n_leaves", "saved_tokens"), ends
