"""Dropping lines whose template recurs across documents, by a fixed-depth log-template tree."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.llm.storage import stored
from rankwise.llm.text import let, words

SALTS = 16


@dataclass(frozen=True)
class Tree:
    """Shape of the tree and what counts as recurring.

    A leaf holds the lines of one token count whose first `depth` tokens agree.
    The template of a line is the `fixed` share of its tokens that the most
    documents of the leaf carry at their places; the others are variable fields.
    A template recurs if at least `docs` documents carry it.
    """

    depth: int = 3
    docs: int = 10
    fixed: float = 0.7


def line_leaves(docs: DataFrame, id_col: str, text_col: str, tree: Tree) -> DataFrame:
    """Each line with a word: its document, place, leaf and content, with runs of digits made equal."""
    lines = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("body"),
        F.posexplode(F.split(F.regexp_replace(text_col, "[0-9]+", "0"), "\n")).alias("line", "content"),
    )
    leaf = let(words(F.col("content")), lambda w: F.xxhash64(F.size(w), F.slice(w, 1, tree.depth)))
    return lines.filter(F.col("content").rlike(r"[^\x20\x09-\x0D]")).withColumn("leaf", leaf)


def line_templates(places: DataFrame, tree: Tree) -> DataFrame:
    """The template of each line form that can have a recurring one.

    `places` has a row per token of a form: `leaf`, `form`, `n` (documents with
    the form), `size` (tokens of the form), `place` and `token`. Fields are told
    from fixed tokens by their order alone, so that a template stays the same when
    all its tokens become more frequent. `marks` holds the tokens of the form that
    `docs` documents carry.
    """
    frequent = places.groupBy("leaf", "place", "token").agg(F.sum("n").alias("in_docs")).filter(F.col("in_docs") >= tree.docs)
    least = F.ceil(F.round(F.col("size") * tree.fixed, 6)).cast("int")
    return (
        places.join(frequent, ["leaf", "place", "token"])
        .groupBy("leaf", "form", "n", "size")
        .agg(F.sort_array(F.collect_list(F.struct("in_docs", "place", "token")), asc=False).alias("marks"))
        .filter(F.size("marks") >= least)
        .withColumn("template", F.xxhash64(F.slice("marks", F.lit(1), least)))
    )


def recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tree: Tree = Tree()) -> DataFrame:
    """Lines to drop: all lines of recurring templates but those of the first document that has one.

    Returns `id`, `body` (a hash of the text, which tells apart rows with equal
    ids) and `lines`, the places of the lines, counted from 0. Leaves and
    templates are only ever counted, never gathered, whatever their size. Field
    values that a large template makes frequent can hide a small one of the same
    leaf, so what is left of a leaf is gone through again until it has no template.
    Other leaves make no difference to it.
    """
    lines = stored(line_leaves(docs, id_col, text_col, tree))
    busy = stored(
        lines.select("leaf", "id", "body").distinct().groupBy("leaf").agg(F.count("*").alias("n")).filter(F.col("n") >= tree.docs).select("leaf")
    )
    in_busy = lines.join(busy, "leaf").select("leaf", "id", "body", "line", words(F.col("content")).alias("tokens"))
    held = stored(in_busy.withColumn("form", F.xxhash64("tokens")))
    forms = (
        held.groupBy("leaf", "form", "id", "body")
        .agg(F.any_value("tokens").alias("tokens"))
        .groupBy("leaf", "form")
        .agg(F.count("*").alias("n"), F.any_value("tokens").alias("tokens"))
    )
    places = stored(
        forms.select("leaf", "form", "n", F.size("tokens").alias("size"), F.posexplode("tokens").alias("place", "word"))
        .select("leaf", "form", "n", "size", "place", F.xxhash64("word").alias("token"))
    )
    rest = held.select("leaf", "form", "id", "body", "line")
    found = []
    while True:
        templates = stored(line_templates(places, tree))
        matched = stored(rest.join(templates.select("leaf", "form", "template"), ["leaf", "form"]))
        first = stored(
            matched.select("leaf", "template", "id", "body").distinct()
            .groupBy("leaf", "template")
            .agg(F.count("*").alias("n"), F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "body")).alias("first"))
            .filter(F.col("n") >= tree.docs)
        )
        found.append(later_lines(matched, first))
        if first.isEmpty():
            break
        changed = first.select("leaf").distinct()
        rest = matched.join(changed, "leaf", "left_semi").join(first, ["leaf", "template"], "left_anti").drop("template")
        left = templates.join(changed, "leaf", "left_semi").join(first, ["leaf", "template"], "left_anti")
        places = stored(left.select("leaf", "form", "n", "size", F.explode("marks").alias("mark")).select("leaf", "form", "n", "size", "mark.place", "mark.token"))
    return reduce(DataFrame.unionByName, found).groupBy("id", "body").agg(F.collect_set("line").alias("lines"))


def later_lines(matched: DataFrame, first: DataFrame) -> DataFrame:
    """The lines of the templates in `first` outside the first document of each.

    A hot template's lines are dealt over several tasks, each of which gets a copy
    of its first document.
    """
    salted = matched.withColumn("salt", F.pmod(F.xxhash64("id", "body"), F.lit(SALTS)))
    copies = first.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    return salted.join(copies, ["leaf", "template", "salt"]).filter(~(F.col("id").eqNullSafe(F.col("first.id")) & (F.col("body") == F.col("first.body")))).select("id", "body", "line")


def drop_recurring(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tree: Tree = Tree()) -> DataFrame:
    """Every document without its recurring lines.

    Returns per row of `docs`: `doc`, the row as it came, `text` (null stays
    null) and `dropped`, the number of lines taken out. The row with the smallest id
    keeps a template's lines; rows without an id come last, and of equal ids the least
    text hash is first.
    """
    gone = stored(recurring_lines(docs, id_col, text_col, tree))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    text = F.col(f"doc.{text_col}")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("lines", i)), "\n")
    return rows.join(
        gone, F.col(f"doc.{id_col}").eqNullSafe(F.col("id")) & (F.xxhash64(text) == F.col("body")), "left"
    ).select(
        "doc",
        F.when(F.col("lines").isNull(), text).otherwise(kept).alias("text"),
        F.coalesce(F.size("lines"), F.lit(0)).alias("dropped"),
    )


def documents_without_templates(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without lines whose template recurs in ten documents or more."""
    cleaned = drop_recurring(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return cleaned.select("doc.doc_id", "dropped", "text")
