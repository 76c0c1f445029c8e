"""Turns a table of documents into packed training sequences, stage by stage.

STAGES lists the stages in order. Each takes the session, the documents that the
stage before it kept, and the folder of the input tables. All but the last
return documents with the columns they came with. Null texts count as empty; an
empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankwise.llm.mixing import document_mix
from rankwise.llm.packing import packed_pieces
from rankwise.llm.quality import assess
from rankwise.llm.simhash import near_duplicates
from rankwise.llm.storage import stored
from rankwise.llm.templates import drop_recurring
from rankwise.llm.text import words


def _with_text(docs: DataFrame, text: Column) -> list[Column]:
    """The columns of `docs`, read from the struct `doc`, with a new text and its length."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return [new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns]


def _whole(docs: DataFrame) -> Column:
    """A row of `docs` as one struct, whatever its columns are called."""
    return F.struct(*(F.col(f"`{c}`") for c in docs.columns))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject poor documents and take page furniture out of the others."""
    return assess(docs).filter("quality.kept").select(*_with_text(docs, F.col("quality.text")))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents, and documents that have nothing else."""
    cleaned = drop_recurring(docs).filter((F.col("dropped") == 0) | (F.size(words(F.col("text"))) > 0))
    return cleaned.select(*_with_text(docs, F.col("text")))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Rows that share an id but not the text are documents of their own. A row without
    an id is kept only if no row of its group has one, and then one of them.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("body"))
    groups = near_duplicates(docs.select(key.alias("key"), "text"), shingle=3, max_bits=2, id_col="key")
    first = groups.filter(F.col("key") == F.col("component_id")).select("key").distinct()
    # Rows with equal keys have equal texts: one of them stays. Both steps go by the key, so texts move once.
    others = [F.col(f"doc.`{f.name}`") for f in docs.schema if f.name not in ("doc_id", "text") and "map<" not in f.dataType.simpleString()]
    row = F.row_number().over(Window.partitionBy("key").orderBy(*others or ["key"]))
    keyed = docs.select(key.alias("key"), _whole(docs).alias("doc"))
    return keyed.join(first, "key", "left_semi").withColumn("row", row).filter("row = 1").select("doc.*")


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    mixed = document_mix(docs).filter("copies > 0").select(
        "id", F.col("source").alias("of"), "size", F.sequence(F.lit(1), "copies").alias("copies")
    )
    rows = docs.select(_whole(docs).alias("doc"), F.size(words(F.col("text"))).cast("long").alias("words"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("id")) & F.col("doc.source").eqNullSafe(F.col("of")) & (F.col("words") == F.col("size"))
    return rows.join(mixed, same).select("doc", F.explode("copies")).select("doc.*")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of up to 1,024 tokens."""
    return packed_pieces(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written once and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
