"""Near-duplicate documents by SimHash fingerprints that meet at anchor points."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.llm.components import components
from rankwise.llm.storage import stored

BITS = 64
SEED = 42
_BLOCK = 1 << 16


def simhash(text: str | None, shingle: int) -> int:
    """The 64-bit fingerprint of one text; zero when it has no words.

    A-Z are lower-cased, word shingles (the whole text if it is shorter) are
    hashed with XXH64, and a bit is set if it is set in over half the hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    total = len(words) - width + 1
    ones = np.zeros(BITS, np.int64)
    for start in range(0, total, _BLOCK):
        part = words[start : start + _BLOCK + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """The fingerprint of each text as a long of the same bits."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        marks = np.fromiter((simhash(t, shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(marks.view(np.int64))

    return of(text)


def as_hex(bits: Column) -> Column:
    """A long as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def parts(max_bits: int) -> list[tuple[int, int]]:
    """Cut 64 bits into the (shift, width) pieces of which one differs by at most one bit."""
    count = max_bits // 2 + 1
    edges = [BITS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def nearest_anchor(piece: np.ndarray, width: int) -> np.ndarray:
    """The anchor of each piece: the Hamming codeword at most one bit away.

    The code uses the first 2**m - 1 bits of a piece, on which every word is
    within one bit of exactly one codeword; further bits are kept as they are.
    """
    checks = (width + 1).bit_length() - 1
    places = range(1, 1 << checks)
    syndrome = np.zeros(piece.shape, np.uint64)
    for check in range(checks):
        mask = np.uint64(sum(1 << (p - 1) for p in places if p >> check & 1))
        syndrome |= (np.bitwise_count(piece & mask).astype(np.uint64) & np.uint64(1)) << np.uint64(check)
    wrong = np.where(syndrome > 0, np.uint64(1) << (np.maximum(syndrome, 1) - np.uint64(1)), np.uint64(0))
    return piece ^ wrong


def anchors_around(piece: np.ndarray, width: int) -> np.ndarray:
    """Per piece, the anchors of all pieces within one bit of it (repeats included)."""
    flips = np.array([0, *(1 << b for b in range(width))], np.uint64)
    return nearest_anchor(piece[:, None] ^ flips, width)


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of distinct fingerprints that differ in at most `max_bits` bits.

    `prints` has `node` (long, unique) and `bits` (long, unique). The anchors
    are the words of a covering code on each part of the fingerprint. One copy
    of a fingerprint goes to its own anchor and further copies to every anchor
    within the covering radius plus the part's threshold; two fingerprints
    within `max_bits` meet at the own anchor of either. Returns `a` < `b`.
    """
    pieces = parts(max_bits)

    @F.pandas_udf("array<struct<part:int,anchor:long,own:boolean>>")
    def places(bits: pd.Series) -> pd.Series:
        marks = bits.to_numpy(np.int64).view(np.uint64)
        rows: list[list[tuple[int, int, bool]]] = [[] for _ in marks]
        for number, (shift, width) in enumerate(pieces):
            piece = (marks >> np.uint64(shift)) & np.uint64((1 << width) - 1)
            around = anchors_around(piece, width).view(np.int64).tolist()
            for row, (own, *near) in zip(rows, around):
                row.append((number, own, True))
                row.extend((number, anchor, False) for anchor in {own, *near})
        return pd.Series(rows)

    placed = stored(
        prints.select("node", "bits", F.explode(places("bits")).alias("at")).select("node", "bits", "at.*")
    )
    home = placed.filter("own").select("part", "anchor", F.col("node").alias("a"), F.col("bits").alias("a_bits"))
    near = placed.filter("not own").select("part", "anchor", F.col("node").alias("b"), F.col("bits").alias("b_bits"))
    return (
        home.join(near, ["part", "anchor"])
        .filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a_bits").bitwiseXOR(F.col("b_bits"))) <= max_bits))
        .select("a", "b")
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The near-duplicate group of every document.

    Returns one row per row of `docs`: the id, `fingerprint` (16 hex digits)
    and `component_id`, the smallest id reachable over fingerprints that differ
    in at most `max_bits` bits. Null and empty texts have fingerprint zero and
    are linked like any other; rows with a null id get their group's smallest
    id, or null if the group has none. Exact copies share one fingerprint row,
    so a group costs its distinct fingerprints, not its pairs.
    """
    marked = stored(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("bits")))
    prints = stored(marked.groupBy("bits").agg(F.min("id").alias("least")).withColumn("node", F.col("bits")))
    grouped = components(links(prints, max_bits))
    placed = stored(prints.join(grouped, "node", "left").select("bits", "least", F.coalesce("component", "node").alias("component")))
    least = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = placed.join(least, "component").select("bits", "component_id")
    return marked.join(labels, "bits").select(F.col("id").alias(id_col), as_hex(F.col("bits")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most two differing bits."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"), shingle=3, max_bits=2)
