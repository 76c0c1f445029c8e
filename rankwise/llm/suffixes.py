"""Passages that repeat across documents, by a sparse suffix array."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankwise.llm.storage import stored

LEAST = 50
WINDOW = 16
HEAD = LEAST - WINDOW + 1
_BASE = 0x9E3779B97F4A7C15


def heads(hashes: np.ndarray) -> np.ndarray:
    """A key for each run of HEAD words, from the word hashes."""
    count = len(hashes)
    up = np.full(count + 1, _BASE, np.uint64)
    down = np.full(count + 1, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    up, down = np.cumprod(up), np.cumprod(down)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[:-1])])
    keys = (sums[HEAD:] - sums[:-HEAD]) * down[: count - HEAD + 1]
    return (keys ^ (keys >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)


def anchors(keys: np.ndarray) -> np.ndarray:
    """Places whose key is the least of some WINDOW neighbouring ones.

    In a run of one repeated word, where all keys are equal, every WINDOW-th.
    """
    if len(keys) <= WINDOW:
        return np.array([int(keys.argmin())])
    least = np.lib.stride_tricks.sliding_window_view(keys, WINDOW).argmin(axis=1)
    places = np.unique(least + np.arange(len(least)))
    again = (places > 0) & (keys[places] == keys[places - 1])
    return places[~again | (places % WINDOW == 0)]


def suffixes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The suffixes kept of each text: `id`, `start` (in words), `head`, and codes of the words after and before it."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for name, text in zip(batch["id"], batch["text"]):
                words = (text or "").encode().split()
                if len(words) < HEAD:
                    continue
                hashes = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(0)), np.uint64, len(words))
                keys = heads(hashes)
                places = anchors(keys)
                codes = (hashes >> np.uint64(56)).astype(np.uint8)
                ahead, back = codes.tobytes(), codes[::-1].tobytes()
                parts.append(
                    pd.DataFrame(
                        {
                            "id": name,
                            "start": places,
                            "head": keys[places].view(np.int64),
                            "after": [ahead[p + HEAD : p + HEAD + WINDOW - 1] for p in places.tolist()],
                            "before": [back[len(words) - p : len(words) - p + WINDOW - 1] for p in places.tolist()],
                        }
                    )
                )
                if len(parts) == 256:
                    yield pd.concat(parts)
                    parts = []
            if parts:
                yield pd.concat(parts)

    texts = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(run, f"id {dict(texts.dtypes)['id']}, start long, head long, after binary, before binary")


def shared(one: bytes, other: bytes) -> int:
    """How many leading codes are equal."""
    for n, (a, b) in enumerate(zip(one, other)):
        if a != b:
            return n
    return min(len(one), len(other))


def neighbours(ordered: DataFrame) -> DataFrame:
    """Compare each suffix with the one before and the one after it in its partition.

    Returns each suffix that has a match with the span of repeated words around it
    (`first`, `end`), and the first and last suffix of the partition with `edge` set.
    """
    kind = dict(ordered.dtypes)["id"]
    columns = ["id", "start", "head", "after", "before"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last: pd.DataFrame | None = None
        for batch in batches:
            if batch.empty:
                continue
            edges = batch.iloc[:1] if last is None else batch.iloc[:0]
            rows = batch if last is None else pd.concat([last, batch])
            last = batch.iloc[-1:]
            head = rows["head"].to_numpy()
            ids, starts, after, before = (rows[c].tolist() for c in ("id", "start", "after", "before"))
            reach: dict[int, tuple[int, int]] = {}
            for n in np.flatnonzero(head[1:] == head[:-1]).tolist():
                right, left = shared(after[n], after[n + 1]), shared(before[n], before[n + 1])
                for m in (n, n + 1):
                    most = reach.get(m, (0, 0))
                    reach[m] = max(left, most[0]), max(right, most[1])
            spans = [(ids[m], starts[m], head[m], after[m], before[m], starts[m] - a, starts[m] + HEAD + b, False) for m, (a, b) in reach.items()]
            found = pd.DataFrame(spans, columns=[*columns, "first", "end", "edge"])
            yield pd.concat([found, edges[columns].assign(edge=True)])
        if last is not None:
            yield last[columns].assign(edge=True)

    schema = f"id {kind}, first long, end long, edge boolean, start long, head long, after binary, before binary"
    names = [part.split()[0] for part in schema.split(", ")]

    def typed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = {c: "Int64" for c in ("first", "end", "start", "head")}
        for out in run(batches):
            yield out.reindex(columns=names).astype(whole)

    return ordered.select(columns).mapInPandas(typed, schema)


def compared(kept: DataFrame, order: list[str]) -> DataFrame:
    """The suffixes that have a match beside them in `order`, those set apart by the partitioning included."""
    found = stored(neighbours(kept.repartitionByRange(*order).sortWithinPartitions(*order)))
    # Two rows for each partition.
    edges = found.filter("edge").select("id", "start", "head", "after", "before").coalesce(1).sortWithinPartitions(*order)
    return found.unionByName(stored(neighbours(edges))).filter("not edge").drop("edge")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages that occur more than once in the corpus.

    Returns a row per passage and document: the id, `first_word`, `end_word`
    (exclusive), `n_words`, `class_id`, the smallest id of all documents that have
    the passage, and `class_word`, where it begins there. The copy in `class_id`
    has a row too. Passages that touch or overlap in a document stay apart if their
    copies lie in different documents or places.

    Every repeat of LEAST words or more is found whole: any LEAST words of it hold a
    suffix that all copies keep, since which suffixes are kept depends on the words
    around them alone. Sorted by the words after them and then by those before them,
    suffixes stand beside the copy that agrees with them longest to either side. A
    passage of LEAST words may be made up of two shorter ones that overlap and have
    different copies. Surrounding words are compared by one-byte codes, so a span
    can rarely be a word too long. Sorted suffixes are dealt out by range, places
    included, so a passage that millions of documents share is spread over tasks.

    Null texts have no passages; rows with a null id are left out. Repeated rows are
    copies of one another like any other documents, under one id.
    """
    kept = stored(suffixes(docs, id_col, text_col))
    onward = compared(kept, ["head", "after", "before", "id", "start"])
    # A suffix that was matched at an edge too comes twice; it must not count as its own copy.
    backward = compared(onward.drop("first", "end").distinct(), ["head", "before", "after", "id", "start"])
    spans = stored(
        onward.unionByName(backward)
        .groupBy("id", "start", "head")
        .agg(F.min("first").alias("first"), F.max("end").alias("end"))
        .filter(F.col("end") - F.col("first") >= LEAST)
    )
    # Suffixes with equal heads are copies of one another.
    classes = stored(spans.groupBy("head").agg(F.min(F.struct("id", "start")).alias("least")))
    moved = F.col("least.start") - F.col("start")
    placed = spans.join(classes, "head").select(
        "id", "first", "end", F.col("least.id").alias("class"), (F.col("first") + moved).alias("class_first"), (F.col("end") + moved).alias("class_end")
    )
    before = Window.partitionBy("id", "class").orderBy("first", "end", "class_first")
    apart = (
        (F.col("first") > F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1)))
        | (F.col("class_first") > F.lag("class_end").over(before))
        | (F.col("class_end") < F.lag("class_first").over(before))
    )
    passages = (
        placed.withColumn("opens", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("passage", F.sum("opens").over(before.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("id", "class", "passage")
        .agg(F.min("first").alias("first_word"), F.max("end").alias("end_word"), F.greatest(F.min("class_first"), F.lit(0)).alias("class_word"))
    )
    return passages.select(
        F.col("id").alias(id_col), "first_word", "end_word", (F.col("end_word") - F.col("first_word")).alias("n_words"), F.col("class").alias("class_id"), "class_word"
    )


def repeated_document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 50 words and more that repeat in all documents."""
    return repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
