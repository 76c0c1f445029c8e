"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankwise.llm.storage import stored
from rankwise.llm.text import words

MOST_COPIES = 2
WEIGHTS = (5, 2, 1)
SHARE = 1.5
SLICE = 512
CLOSE = 1e-9


def weighted_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Targets for `sizes` (`source`, `source_size`: one row per source).

    Sources in code-point order, null last, get the weights in turn and share
    `share` times all sizes. A target stops at MOST_COPIES times its source's
    size; what is over goes to the others by weight until none is above.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), (number % len(weights)).cast("int"))
    most = MOST_COPIES * F.col("source_size")
    by_ratio = Window.orderBy("ratio", "source")
    total = share * F.sum("source_size").over(Window.partitionBy())
    level = (F.col("total") - F.sum("most").over(by_ratio) + F.col("most")) / (
        F.sum("weight").over(Window.partitionBy()) - F.sum("weight").over(by_ratio) + F.col("weight")
    )
    leveled = (
        sizes.withColumn("weight", weight)
        .withColumn("most", most.cast("double"))
        .withColumn("total", total)
        .withColumn("ratio", F.col("most") / F.col("weight"))
        .withColumn("level", level)
    )
    fair = F.max(F.when(F.col("ratio") > F.col("level"), F.col("level"))).over(Window.partitionBy())
    return leveled.select("source", "source_size", F.least("most", F.coalesce(F.col("weight") * fair, F.col("most"))).alias("target"))


def rate(tilt: Column, relative_size: Column) -> Column:
    """Copies of a document: MOST_COPIES at most, with odds that grow exponentially with its size."""
    return F.when(tilt.isNull(), F.lit(float(MOST_COPIES))).otherwise(MOST_COPIES / (1 + F.exp(-tilt * relative_size)))


def tilts(groups: DataFrame, targets: DataFrame) -> DataFrame:
    """Solve for each source's `tilt`, at which its documents' rates meet its target.

    `groups` has `source`, `size` and `rows`, the number of documents of that size.
    Among all rates between none and MOST_COPIES that meet the token targets,
    the exponentially tilted ones have the greatest entropy; the tilt is the
    multiplier of the target and the root of the dual's gradient. Newton steps
    from an even rate approach it from one side, so they need no damping. Each
    step is one sum over `groups`. A null tilt means the most copies throughout.
    """
    count = groups.groupBy("source").agg(F.sum("rows").alias("docs"))
    full = F.col("target") >= MOST_COPIES * F.col("source_size") * (1 - CLOSE)
    state = stored(
        targets.alias("t")
        .join(count.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")))
        .select("t.source", "source_size", "target", (F.col("source_size") / F.col("docs")).alias("mean"), F.when(~full, 0.0).alias("tilt"))
    )
    relative = F.col("size") / F.col("mean")
    fitted = rate(F.col("tilt"), relative)
    while True:
        sums = (
            groups.alias("g")
            .join(state.alias("s"), F.col("g.source").eqNullSafe(F.col("s.source")))
            .filter("tilt is not null and size > 0")
            .groupBy("s.source")
            .agg(
                F.sum(F.col("rows") * F.col("size") * fitted).alias("reached"),
                F.sum(F.col("rows") * F.col("size") * relative * fitted * (1 - fitted / MOST_COPIES)).alias("slope"),
            )
        )
        step = (F.col("reached") - F.col("target")) / F.col("slope")
        state = stored(
            state.alias("s")
            .join(sums.alias("n"), F.col("s.source").eqNullSafe(F.col("n.source")), "left")
            .select(
                "s.source", "source_size", "target", "mean",
                (F.col("tilt") - F.coalesce(step, F.lit(0.0))).alias("tilt"),
                (F.abs(F.col("reached") - F.col("target")) > CLOSE * F.col("source_size")).alias("open"),
            )
        )
        if state.filter("open").isEmpty():
            return state.drop("open")


def round_copies(group: pd.DataFrame) -> pd.DataFrame:
    """Whole copies whose words add up to what the rates ask for.

    From the largest document down, each is rounded up if the words owed so far
    reach half its size, and the difference is carried on.
    """
    group = group.sort_values(["size", "id"], ascending=[False, True], kind="stable")
    owed, copies = 0.0, []
    for size, rows, wanted in zip(group["size"], group["rows"], group["rate"]):
        whole = int(wanted)
        owed += (wanted - whole) * size * rows
        if whole < MOST_COPIES and size and 2 * owed >= size * rows:
            whole += 1
            owed -= size * rows
        copies.append(whole)
    return group.assign(copies=copies)[["id", "source", "size", "copies"]]


def mix(docs: DataFrame, targets: DataFrame, size: Column, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """How many copies of each document a mix takes so that every source meets its target.

    `targets` has `source`, `source_size` and `target`. Returns a row for each
    distinct id, source and size: `id`, `source`, `size`, `copies`, `source_size`
    and `target`. Rows that agree in all three are taken alike, so repeated rows
    cost one; null ids and sources are values like any other. Rounding works on
    slices of about SLICE documents of a source, so a large source has many.
    """
    keyed = stored(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.cast("long").alias("size"))
        .groupBy("id", "source", "size")
        .agg(F.count("*").alias("rows"))
    )
    groups = stored(keyed.groupBy("source", "size").agg(F.sum("rows").alias("rows"), F.count("*").alias("keys")))
    slices = groups.groupBy("source").agg(F.ceil(F.sum("keys") / SLICE).alias("slices"))
    solved = stored(
        tilts(groups, targets)
        .alias("t")
        .join(slices.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source")))
        .select(F.col("t.source").alias("of"), "source_size", "target", "mean", "tilt", "slices")
    )
    rated = keyed.join(solved, F.col("source").eqNullSafe(F.col("of"))).select(
        "id", "source", "size", "rows",
        rate(F.col("tilt"), F.coalesce(F.try_divide("size", "mean"), F.lit(0.0))).alias("rate"),
        F.pmod(F.xxhash64("id"), "slices").alias("slice"),
    )
    schema = f"id {dict(keyed.dtypes)['id']}, source {dict(keyed.dtypes)['source']}, size long, copies int"
    rounded = rated.groupBy("source", "slice").applyInPandas(round_copies, schema)
    return rounded.join(solved.select("of", "source_size", "target"), F.col("source").eqNullSafe(F.col("of"))).drop("of")


def document_mix(docs: DataFrame) -> DataFrame:
    """The mix of `docs` by word counts at the default weights: one row per distinct id, source and size."""
    size = F.size(words(F.col("text"))).cast("long")
    sized = stored(docs.select("doc_id", "source", size.alias("size")))
    totals = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    return mix(sized, weighted_targets(totals), F.col("size"))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    mixed = document_mix(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return mixed.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "source"
    )
