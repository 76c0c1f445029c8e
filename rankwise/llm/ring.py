"""Sharding by a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankwise.llm.storage import stored

POINTS = 128


def ring(shards: int, points: int = POINTS) -> tuple[np.ndarray, list[int]]:
    """The places of all virtual nodes in clockwise order, and the shard of each."""
    nodes = sorted(
        (xxhash.xxh64_intdigest(f"{shard}/{point}") - (1 << 63), shard) for shard in range(shards) for point in range(points)
    )
    return np.array([place for place, _ in nodes], np.int64), [shard for _, shard in nodes]


def arc(key: Column, places: np.ndarray) -> Column:
    """The number of the first virtual node clockwise of each hashed key."""

    @F.pandas_udf("int")
    def of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(places, keys.to_numpy(np.int64)) % len(places)).astype("int32")

    return of(key)


def fill(rows: dict[int, int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Which shard takes which rows of each arc: (arc, first, end, shard, slot of the first).

    Every shard has room for an equal share of the rows, to within one. An arc
    first fills its own shard; rows beyond its room go on clockwise to the next
    virtual node whose shard has room.
    """
    total = sum(rows.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used = [0] * shards
    taken = dict.fromkeys(rows, 0)
    pieces = []

    def put(number: int, shard: int) -> None:
        count = min(rows[number] - taken[number], room[shard] - used[shard])
        if count:
            pieces.append((number, taken[number], taken[number] + count, shard, used[shard]))
            taken[number] += count
            used[shard] += count

    for number in sorted(rows):
        put(number, owners[number])
    for number in sorted(rows):
        step = number
        while taken[number] < rows[number]:
            step = (step + 1) % len(owners)
            put(number, owners[step])
    return pieces


def assign(docs: DataFrame, key: str, shards: int, keep: dict[str, Column] | None = None, points: int = POINTS) -> DataFrame:
    """Put every row into one of `shards` shards.

    Returns per row the key, the columns named in `keep`, `shard`, and `slot`, the
    row's gapless place in its shard. Row counts of shards differ by one at most.
    When a shard is added, keys move to it and a few more move where shards were
    full. Equal and null keys are spread like any others once their shard is
    full. The driver only sees one count for each virtual node.
    """
    places, owners = ring(shards, points)
    columns = {key: F.col(key), **(keep or {})}
    rows = stored(
        docs.select(
            *(c.alias(name) for name, c in columns.items()),
            F.xxhash64(key).alias("_turn"),
            arc(F.xxhash64(key), places).alias("_arc"),
            F.spark_partition_id().alias("_part"),
        )
    )
    counts = stored(rows.groupBy("_arc", "_part").agg(F.count("*").alias("_rows")))
    before = F.sum("_rows").over(Window.partitionBy("_arc").orderBy("_part")) - F.col("_rows")
    totals = {r["_arc"]: r["n"] for r in counts.groupBy("_arc").agg(F.sum("_rows").alias("n")).collect()}
    pieces = docs.sparkSession.createDataFrame(
        fill(totals, owners, shards), "_arc int, _first long, _end long, shard int, _slot long"
    )
    place = F.row_number().over(Window.partitionBy("_arc", "_part").orderBy("_turn", *columns)) - 1
    ranked = (
        rows.withColumn("_place", place)
        .join(counts.select("_arc", "_part", before.alias("_before")), ["_arc", "_part"])
        .withColumn("_rank", F.col("_place") + F.col("_before"))
    )
    # At most shards * points + shards rows: one for each virtual node and each overflow.
    return (
        ranked.join(F.broadcast(pieces), "_arc")
        .filter((F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end")))
        .select(*columns, "shard", (F.col("_slot") + F.col("_rank") - F.col("_first")).alias("slot"))
    )


def document_shards(spark: SparkSession, source_dir: str, shards: int = 8) -> DataFrame:
    """All documents in eight shards of equal row counts, with size and checksum of each text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = assign(
        spark.read.parquet(f"{source_dir}/documents.parquet"),
        "doc_id",
        shards,
        {"size": F.octet_length(text).cast("long") + 1, "text_crc32": F.crc32(text)},
    )
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
