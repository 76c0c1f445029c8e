"""Scoring texts with a bigram model by deleted interpolation.

Texts are worked on in blocks. A block counts its own words and word pairs, sends
every distinct one once to the partition that counts it for the whole corpus, and
gets the totals back. A word that every document uses thus costs one number for
each block, and no task holds more than a block or a share of the distinct pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.llm.storage import stored

BLOCK_TOKENS = 1 << 20
SHARE_TOKENS = 1 << 22
SCORED, COUNTED, DELETED = 0, 1, 2
LEVELS = 48
FINE = 32
SPREAD = 40 * FINE
# With the partition that counts it, so much of a key tells it apart at any corpus size.
KEY_BYTES = 5

_END = xxhash.xxh64_intdigest(b"\n")


def narrow(numbers: np.ndarray, width: int) -> bytes:
    """The low `width` bytes of each number."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def wide(data: bytes, width: int) -> np.ndarray:
    numbers = np.zeros((len(data) // width, 8), np.uint8)
    numbers[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return numbers.view(np.uint64).ravel()


def sized(numbers: np.ndarray) -> bytes:
    """Totals in as few bytes each as the largest one needs, which the first byte tells."""
    width = max(code_bytes(int(numbers.max(initial=0))), 1)
    return bytes([width]) + narrow(numbers, width)


def code_bytes(words: int) -> int:
    """Bytes that a place among so many words needs."""
    return (words.bit_length() + 7) // 8


def blocks(docs: DataFrame) -> DataFrame:
    """Documents (`id`, `text`, `role`) as blocks of tokens.

    `words` are the distinct word keys of a block in order, `codes` its tokens as
    places in them, beginning with an end mark and with one after each document.
    Documents of role DELETED have blocks of their own.
    """
    kind = dict(docs.dtypes)["id"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, number = TaskContext.get().partitionId(), 0
        held: dict[bool, list[tuple[object, int, np.ndarray]]] = {True: [], False: []}
        size = {True: 0, False: 0}

        def packed(deleted: bool) -> pd.DataFrame:
            nonlocal number
            docs_held, held[deleted], size[deleted] = held[deleted], [], 0
            words, codes = np.unique(np.concatenate([np.array([_END], np.uint64), *(d[2] for d in docs_held)]), return_inverse=True)
            number += 1
            return pd.DataFrame(
                {
                    "block": [(task << 32) + number],
                    "deleted": [deleted],
                    "ids": [[d[0] for d in docs_held]],
                    "roles": [np.array([d[1] for d in docs_held], np.uint8).tobytes()],
                    "lengths": [np.array([len(d[2]) for d in docs_held], np.uint32).tobytes()],
                    "words": [words.tobytes()],
                    "codes": [narrow(codes.astype(np.uint64), code_bytes(len(words)))],
                }
            )

        for batch in batches:
            for name, text, role in zip(batch["id"], batch["text"], batch["role"]):
                words = (text or "").encode().lower().split()
                keys = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(0)), np.uint64, len(words))
                held[role == DELETED].append((name, role, np.append(keys, np.uint64(_END))))
                size[role == DELETED] += len(words) + 1
                if size[role == DELETED] >= BLOCK_TOKENS:
                    yield packed(role == DELETED)
        for deleted in (True, False):
            if held[deleted]:
                yield packed(deleted)

    schema = f"block long, deleted boolean, ids array<{kind}>, roles binary, lengths binary, words binary, codes binary"
    return docs.mapInPandas(run, schema)


class Block:
    """The tokens of one block, with its distinct words and word pairs."""

    def __init__(self, row: pd.Series) -> None:
        self.ids = row["ids"]
        self.roles = np.frombuffer(row["roles"], np.uint8)
        self.lengths = np.frombuffer(row["lengths"], np.uint32).astype(np.int64)
        self.words = np.frombuffer(row["words"], np.uint64)
        codes = wide(row["codes"], code_bytes(len(self.words)))
        self.before, self.token = codes[:-1].astype(np.int64), codes[1:].astype(np.int64)
        keys = (self.words[self.before] * np.uint64(0x9E3779B97F4A7C15) + self.words[self.token]) * np.uint64(0xD6E8FEB86659FD93)
        self.pairs, self.pair = np.unique(keys ^ (keys >> np.uint64(32)), return_inverse=True)
        self.trained = np.repeat(self.roles != SCORED, self.lengths)

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """How often training documents of the block have each word and pair."""
        return (
            np.bincount(self.token[self.trained], minlength=len(self.words)).astype(np.uint32),
            np.bincount(self.pair[self.trained], minlength=len(self.pairs)).astype(np.uint32),
        )


def cuts(keys: np.ndarray, shares: int) -> np.ndarray:
    """Where sorted keys pass from one partition's range to the next."""
    edges = np.array([(n << 64) // shares for n in range(1, shares)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


def requests(packed: DataFrame, shares: int) -> DataFrame:
    """What each block has to count, by the partition that counts it."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                block = Block(row)
                columns = {}
                for name, keys, counts in zip(("words", "pairs"), (block.words, block.pairs), block.counts()):
                    at = cuts(keys, shares)
                    columns[name] = [narrow(keys[a:b], KEY_BYTES) for a, b in zip(at, at[1:])]
                    columns[f"{name}_seen"] = [counts[a:b].tobytes() for a, b in zip(at, at[1:])]
                yield pd.DataFrame({"block": row["block"], "deleted": row["deleted"], "share": range(shares), **columns})

    schema = "block long, deleted boolean, share int, words binary, words_seen binary, pairs binary, pairs_seen binary"
    return packed.mapInPandas(run, schema)


def add_up(asked: pd.DataFrame) -> pd.DataFrame:
    """Total the counts of one partition and answer every block in its own order.

    `all` counts training documents, `main` those that are not DELETED. `distinct`
    is the number of words in training documents, on the first answer alone.
    """
    answer = {"block": asked["block"], "deleted": asked["deleted"], "share": asked["share"], "distinct": 0}
    main = np.flatnonzero(~asked["deleted"].to_numpy(bool))
    for name in ("words", "pairs"):
        keys = [wide(data, KEY_BYTES) for data in asked[name]]
        seen = [np.frombuffer(data, np.uint32) for data in asked[f"{name}_seen"]]
        ends = np.cumsum([len(k) for k in keys])[:-1]
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(place, np.concatenate(seen), len(distinct)).astype(np.uint64)
        places = np.split(place, ends)
        part = np.zeros(len(distinct), np.uint64)
        for n in main:
            part[places[n]] += seen[n]
        answer[f"{name}_all"] = [sized(total[p]) for p in places]
        answer[f"{name}_main"] = [sized(part[p]) if d else b"" for p, d in zip(places, asked["deleted"])]
        if name == "words":
            answer["distinct"] = [int((total > 0).sum()), *[0] * (len(asked) - 1)]
    return pd.DataFrame(answer)


ANSWER = (
    "block long, deleted boolean, share int, distinct long, words_all binary, words_main binary, pairs_all binary, pairs_main binary"
)


def joined(answers: pd.DataFrame, column: str) -> np.ndarray:
    """A block's totals in the order of its keys."""
    return np.concatenate([wide(data[1:], data[0]) for data in answers.sort_values("share")[column]]).astype(float)


def level(context: np.ndarray) -> np.ndarray:
    """The bucket of a context's frequency: its binary order of magnitude."""
    return np.minimum(np.log2(context + 1), LEVELS - 1).astype(int)


def even(count: np.ndarray, tokens: float, distinct: float) -> np.ndarray:
    """Smoothed word probability."""
    return (count + 0.5) / (tokens + 0.5 * (distinct + 1))


def learn(held: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Weights of the pair estimate per context bucket, by expectation-maximisation.

    `held` counts deleted tokens by bucket and by the ratio of their pair estimate
    to their word estimate, in steps of 1/FINE binary orders; column 0 is no pair.
    A bucket without deleted tokens takes the weight of the nearest one below it that
    has some, or else above it: all training documents together make a context more
    frequent than it was in learning. Bucket 0, of contexts never seen, lends to none.
    """
    ratio = np.concatenate([[0.0], 2.0 ** ((np.arange(2 * SPREAD + 1) - SPREAD) / FINE)])
    total = held.sum(axis=1)
    weight = np.full(len(held), 0.5)
    for _ in range(rounds):
        mixed = weight[:, None] * ratio
        share = mixed / (mixed + 1 - weight[:, None])
        weight = np.where(total > 0, (held * share).sum(axis=1) / np.maximum(total, 1), 0.0)
        weight = np.minimum(weight, 1 - 1e-6)
    learned = np.flatnonzero(total[1:] > 0) + 1
    if len(learned):
        below = np.searchsorted(learned, np.arange(1, len(held)), side="right") - 1
        weight[1:] = weight[learned[np.maximum(below, 0)]]
    return weight


def scores(docs: DataFrame, role: Column, id_col: str = "doc_id", text_col: str = "text", share_tokens: int = SHARE_TOKENS) -> DataFrame:
    """Score every document with a model of those that `role` marks for training.

    `role` is SCORED, COUNTED or DELETED. Pair estimates and word estimates are
    mixed by the frequency of the context word; the weights are learned on the
    DELETED documents from the counts of the COUNTED ones, and both kinds count
    in the final model. Returns a row per row of `docs`: the id, `n_tokens`,
    `n_known`, `train_tokens`, `base_score` (words alone) and `score`, as log10
    probabilities of the text and its end. Null texts count as empty. The distinct
    pairs are dealt to one partition for every `share_tokens` tokens of the corpus.
    """
    packed = stored(
        blocks(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), role.cast("int").alias("role")))
    )
    def sizes(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in rows:
            for roles, lengths in zip(batch["roles"], batch["lengths"]):
                count = np.bincount(np.frombuffer(roles, np.uint8), np.frombuffer(lengths, np.uint32), 3)
                yield pd.DataFrame([count.astype(np.int64)], columns=["scored", "counted", "deleted"])

    counts = packed.select("roles", "lengths").mapInPandas(sizes, "scored long, counted long, deleted long")
    others, counted, removed = (n or 0 for n in counts.agg(F.sum("scored"), F.sum("counted"), F.sum("deleted")).first())
    shares = (others + counted + removed) // share_tokens + 1
    answers = stored(requests(packed, shares).groupBy("share").applyInPandas(add_up, ANSWER))
    distinct = answers.agg(F.sum("distinct")).first()[0] or 0

    def held(rows: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows.iloc[0])
        words, pairs = joined(totals, "words_main"), joined(totals, "pairs_main")
        context, both = words[block.before], pairs[block.pair]
        ratio = both / np.maximum(context, 1) / even(words[block.token], counted, distinct)
        place = np.where(both > 0, np.clip(np.round(np.log2(np.maximum(ratio, 1e-300)) * FINE), -SPREAD, SPREAD) + SPREAD + 1, 0)
        cells, count = np.unique(level(context) * (2 * SPREAD + 2) + place.astype(int), return_counts=True)
        return pd.DataFrame({"cell": cells, "n": count})

    def grouped(rows: DataFrame, totals: DataFrame):
        return rows.groupBy("block").cogroup(totals.groupBy("block"))

    # At most LEVELS * (2 * SPREAD + 2) cells, whatever the corpus.
    cells = grouped(packed.filter("deleted"), answers.filter("deleted")).applyInPandas(held, "cell long, n long").groupBy("cell").agg(F.sum("n"))
    table = np.zeros(LEVELS * (2 * SPREAD + 2))
    for cell, count in cells.collect():
        table[cell] = count
    weight = learn(table.reshape(LEVELS, -1))
    tokens = counted + removed

    def scored(rows: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows.iloc[0])
        words, pairs = joined(totals, "words_all"), joined(totals, "pairs_all")
        context, known = words[block.before], words[block.token]
        base = even(known, tokens, distinct)
        share = weight[level(context)] * (context > 0)
        mixed = share * pairs[block.pair] / np.maximum(context, 1) + (1 - share) * base
        starts = np.cumsum(block.lengths) - block.lengths
        return pd.DataFrame(
            {
                "id": block.ids,
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat((known > 0).astype(np.int64), starts),
                "base_score": np.add.reduceat(np.log10(base), starts),
                "score": np.add.reduceat(np.log10(mixed), starts),
            }
        )

    kind = dict(docs.dtypes)[id_col]
    result = grouped(packed, answers.select("block", "share", "words_all", "pairs_all")).applyInPandas(
        scored, f"id {kind}, n_tokens long, n_known long, base_score double, score double"
    )
    return result.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def scored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probabilities of all documents under a model that leaves out a held-out fifth."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    role = F.when(fold == 1, SCORED).when(fold == 0, DELETED).otherwise(COUNTED)
    result = scores(spark.read.parquet(f"{source_dir}/documents.parquet"), role)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return result.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
