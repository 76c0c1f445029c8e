"""Packing documents into training sequences of several context sizes."""

from __future__ import annotations

import base64
import heapq
import os
import re
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The special token of the vocabulary, which its file of ranks leaves out.
SPECIAL = {"<|endoftext|>": 50256}
TIERS = (1024, 512, 256)
END = 0
LEAST_CUT = 8
STEP_TOKENS = 65_536
HELD = 16_384
_SLICE = 1 << 20

Piece = tuple[int, int, bytes]


def read_ranks(path: str) -> bytes:
    """A byte-pair vocabulary file: a base64 token and its id per line."""
    with open(path, "rb") as file:
        return file.read()


def encoder(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(t): int(i) for t, i in pairs}, special_tokens=SPECIAL
    )


def slices(text: str) -> Iterator[str]:
    """A long text in parts that have the same tokens apart as together.

    No token spans the gap between a letter and a following space.
    """
    start = 0
    for gap in re.finditer(r"(?<=[a-z])\x20", text) if len(text) > _SLICE else ():
        if gap.start() - start >= _SLICE:
            yield text[start : gap.start()]
            start = gap.start()
    yield text[start:]


def encode(code: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Ids of a text and the end mark, as little-endian unsigned 32-bit integers."""
    parts = [np.array(code.encode(part, allowed_special="all"), "<u4") for part in slices(text or "")]
    return np.concatenate([*parts, np.array([END], "<u4")])


def pack_tails(tails: list[Piece]) -> Iterator[tuple[int, list[Piece]]]:
    """Pack pieces shorter than the longest context into windows: (window size, pieces).

    A piece goes to the smallest tier that holds it. Windows of the longest tier
    are opened first; their gaps take the longest whole pieces that fit from the
    shorter tiers, and the last gap a cut of one. Only the last window may be
    left with a gap, and gaps under LEAST_CUT tokens of the longest tier.
    """
    pool = [(len(ids) // 4, n) for n, (_, _, ids) in enumerate(tails)]
    pool.sort()
    pieces = dict(enumerate(tails))
    fresh = len(tails)
    while pool:
        size = next(t for t in reversed(TIERS) if pool[-1][0] <= t)
        if sum(length for length, _ in pool[-2 * size :]) < size:
            size = TIERS[0]
        gap, window = size, []
        while gap and pool:
            at = bisect_right(pool, (gap, fresh))
            if at:
                length, n = pool.pop(at - 1)
                window.append(pieces.pop(n))
                gap -= length
            elif size == TIERS[0] and gap < LEAST_CUT:
                break
            else:
                length, n = pool.pop(0)
                doc, start, ids = pieces.pop(n)
                window.append((doc, start, ids[: 4 * gap]))
                pieces[fresh] = (doc, start + gap, ids[4 * gap :])
                insort(pool, (length - gap, fresh))
                fresh += 1
                gap = 0
        yield size, window


def steps(lengths: list[int], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A step number for each sequence, so that steps have near equal token counts."""
    groups = [(0, g) for g in range(max(1, round(sum(lengths) / step_tokens)))]
    step = [0] * len(lengths)
    for n in sorted(range(len(lengths)), key=lambda n: -lengths[n]):
        held, group = groups[0]
        heapq.heapreplace(groups, (held + lengths[n], group))
        step[n] = group
    return step


def pack(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most TIERS[0] tokens.

    Returns a row per piece: the id, `start`, `length`, `ids` (little-endian
    unsigned 32-bit), `doc_tokens`, `sequence_id`, `offset` in the sequence,
    `window` (the context size the sequence was packed for) and `step_id`. A null
    or empty text is just its end mark. Each task packs its own rows, holding the
    tails of HELD documents at most, so nothing is shuffled; a table of few rows
    in many partitions has a partly filled sequence in each.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        code, task = encoder(ranks), TaskContext.get().partitionId()
        owners: list[tuple[object, int]] = []
        windows: list[tuple[int, list[Piece]]] = []
        tails: list[Piece] = []
        sequences = rounds = 0

        def flush() -> pd.DataFrame:
            nonlocal sequences, rounds
            windows.extend(pack_tails(tails))
            filled = [sum(len(ids) for _, _, ids in pieces) // 4 for _, pieces in windows]
            rows = []
            for number, ((size, pieces), step) in enumerate(zip(windows, steps(filled)), sequences):
                offset = 0
                for doc, start, ids in pieces:
                    length = len(ids) // 4
                    name, total = owners[doc]
                    rows.append((name, start, length, ids, total, (task << 32) + number, offset, size, (task << 32) + rounds + step))
                    offset += length
            sequences += len(windows)
            rounds += max(steps(filled), default=-1) + 1
            owners.clear(), windows.clear(), tails.clear()
            return pd.DataFrame(
                rows, columns=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "window", "step_id"]
            )

        for batch in batches:
            for name, text in zip(batch["id"], batch["text"]):
                ids = encode(code, text)
                doc, whole = len(owners), len(ids) - len(ids) % TIERS[0]
                owners.append((name, len(ids)))
                windows.extend(
                    (TIERS[0], [(doc, at, ids[at : at + TIERS[0]].tobytes())]) for at in range(0, whole, TIERS[0])
                )
                if whole < len(ids):
                    tails.append((doc, whole, ids[whole:].tobytes()))
                if len(owners) + len(windows) >= HELD:
                    yield flush()
        yield flush()

    kind = dict(docs.select(F.col(id_col).alias("id")).dtypes)["id"]
    packed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        run,
        f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, window int, step_id long",
    )
    return packed.withColumnRenamed("id", id_col)


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of packed documents with a checksum in place of their ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    packed = pack(docs, read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken")))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step_id"
    )


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of up to 1,024 tokens."""
    return packed_pieces(spark.read.parquet(f"{source_dir}/documents.parquet"))
