"""Hard negatives for contrastive training, by Fagin's threshold algorithm.

Vectors are cut into blocks. A block has, for each dimension, its rows sorted by
that component. An anchor goes down all lists at once, each from the end that its own
component favours, and looks at every row it meets. No row further down can score more
than the components at the current depth allow, so it stops once that is below the
worst score it still needs.

Blocks are dealt to a fixed number of stripes. Each part of the anchors meets each stripe
in one task, which keeps only the best of it: neither the copies of an anchor nor the
candidates that it leaves grow with the number of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankwise.llm.storage import stored

SCALE = 256
BLOCK = 4096
ANCHORS = 4096
STRIPES = 32
# Anchors whose scores with a block are computed in one matrix product.
TOGETHER = 256
_DEPTH = 64
_LONG = 2**63 - 1


def whole(vectors: list, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, the floor of each component times SCALE; short ones end in zeros."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = np.floor(SCALE * np.asarray(vector, np.float64))
    return rows


def products(rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Exact inner products as longs; one beyond the range of a long becomes the nearest long."""
    if np.abs(rows).max(initial=0) * np.abs(anchor).sum() < 2**53:
        return (rows @ anchor).astype(np.int64)
    by = [int(x) for x in anchor]
    exact = (sum(int(x) * y for x, y in zip(row, by)) for row in rows)
    return np.array([max(-_LONG, min(_LONG, x)) for x in exact], np.int64)


def score_lists(rows: np.ndarray, anchors: np.ndarray) -> Iterator[np.ndarray]:
    """For each anchor its products with all `rows`."""
    largest = np.abs(rows).max(initial=0)
    for start in range(0, len(anchors), TOGETHER):
        part = anchors[start : start + TOGETHER]
        if largest * np.abs(part).sum(1).max() < 2**53:
            yield from (part @ rows.T).astype(np.int64)
        else:
            yield from (products(rows, anchor) for anchor in part)


def descend(rows: np.ndarray, lists: np.ndarray, anchor: np.ndarray, scores: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Walk down the sorted `lists` (one for each dimension, ascending) of `rows`.

    Each step gives the rows met for the first time, their scores, and the most
    that a row not met yet can score.
    """
    up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
    count, depth = len(rows), 0
    unseen = np.ones(count, bool)
    while unseen.any():
        last, depth = depth, min(count, max(_DEPTH, 4 * depth))
        met = np.zeros(count, bool)
        met[lists[:, count - depth : count - last][up]] = True
        met[lists[:, last:depth][down]] = True
        if depth == count:
            met[:] = True
        new = np.flatnonzero(met & unseen)
        unseen[new] = False
        most = int(products(rows[lists[up, count - depth], up][None], anchor[up])[0])
        most += int(products(rows[lists[down, depth - 1], down][None], anchor[down])[0])
        yield new, scores[new], most if unseen.any() else -np.inf


def best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """The places of the `count` highest scores, ties by smaller id."""
    if len(scores) > count:
        worst = np.partition(scores, len(scores) - count)[len(scores) - count]
        near = np.flatnonzero(scores >= worst)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:count]


class Block:
    """Rows of one block with their sorted lists."""

    def __init__(self, ids, labels, rows: np.ndarray):
        self.ids, self.labels, self.rows = np.asarray(ids, np.int64), np.asarray(labels), rows
        self.lists = np.argsort(rows, axis=0, kind="stable").T
        self.same: dict = {}

    def of_label(self, label) -> tuple[np.ndarray, Block]:
        """Which rows have one label, and these with lists of their own."""
        if label not in self.same:
            held = self.labels == label
            self.same[label] = held, Block(self.ids[held], self.labels[held], self.rows[held])
        return self.same[label]

    def search(self, anchor: np.ndarray, of_rows: np.ndarray, ranges: list[tuple[int, int]], count: int, left_out: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each range of scores (both ends included), the `count` best rows in it and their scores.

        `of_rows` holds the score of every row.
        """
        places, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        found = [(places, scores)] * len(ranges)
        open_ranges = set(range(len(ranges)))
        for new, of_new, most in descend(self.rows, self.lists, anchor, of_rows):
            held = ~left_out[new]
            places, scores = np.concatenate([places, new[held]]), np.concatenate([scores, of_new[held]])
            for n in list(open_ranges):
                low, high = ranges[n]
                inside = np.flatnonzero((scores >= low) & (scores <= high))
                top = inside[best(self.ids[places[inside]], scores[inside], count)]
                found[n] = (self.ids[places[top]], scores[top])
                if most < low or (len(top) == count and most < scores[top[-1]]):
                    open_ranges.remove(n)
            if not open_ranges:
                break
        return found


def in_blocks(rows: DataFrame, count: int) -> DataFrame:
    """`rows` (`id`, `label`, `vector`) in `count` blocks, one row for each."""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        if group["id"].duplicated().any():
            order = sorted(range(len(group)), key=lambda i: (group["id"].iat[i], group["label"].iat[i], list(group["vector"].iat[i])))
            group = group.iloc[order].drop_duplicates("id")
        rows = whole(list(group["vector"]), max(map(len, group["vector"])))
        small = np.abs(rows).max(initial=0) < 2**24
        packed = [(group["block"].iat[0], list(group["id"]), list(group["label"]), rows.shape[1], rows.astype("<f4" if small else "<f8").tobytes())]
        return pd.DataFrame(packed, columns=["block", "ids", "labels", "width", "rows"])

    schema = f"block int, ids array<long>, labels array<{dict(rows.dtypes)['label']}>, width int, rows binary"
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
    return stored(dealt.repartition(count, "block").groupBy("block").applyInPandas(pack, schema))


def searched(blocks: DataFrame, count: int, anchors: DataFrame, parts: int, most: int, low: int | None, high: int | None) -> DataFrame:
    """The `most` best candidates of every anchor: `anchor`, `positive_score`, `other`, `score` and `rank`.

    `anchors` has `id`, `label`, `vector` and `scores`. Without `low` and `high`,
    rows of the anchor's label are searched; with them, those of other labels
    whose score lies between these percentages of each of `scores`.
    """
    columns = ["anchor", "positive_score", "other", "score"]

    def search(asked: pd.DataFrame, stripe: pd.DataFrame) -> pd.DataFrame:
        found = []
        for row in stripe.itertuples():
            size = len(row.ids)
            kind = "<f4" if len(row.rows) == 4 * size * row.width else "<f8"
            rows = np.frombuffer(row.rows, kind).reshape(size, row.width).astype(np.float64)
            block = Block(row.ids, row.labels, rows)
            vectors = whole([v[: row.width] for v in asked["vector"]], row.width)
            for one, anchor, all_scores in zip(asked.itertuples(), vectors, score_lists(rows, vectors)):
                if low is None:
                    held, part = block.of_label(one.label)
                    all_scores, bounds, ranges = all_scores[held], [0], [(-_LONG, _LONG)]
                    left_out = part.ids == one.id
                else:
                    part, bounds = block, [int(s) for s in one.scores]
                    ranges = [(-(-low * s // 100), high * s // 100) for s in bounds]
                    left_out = part.labels == one.label
                found += [(one.id, bound, *best) for bound, best in zip(bounds, part.search(anchor, all_scores, ranges, most, left_out))]
        if not found:
            return pd.DataFrame(columns=columns).astype("int64")
        ids, bounds, others, scores = zip(*found)
        sizes = [len(o) for o in others]
        table = pd.DataFrame(dict(zip(columns, (np.repeat(ids, sizes), np.repeat(bounds, sizes), np.concatenate(others), np.concatenate(scores)))))
        return table.sort_values(["score", "other"], ascending=[False, True]).groupby(columns[:2]).head(most)

    stripes, cell = min(count, STRIPES), ["part", "stripe"]
    asked = anchors.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).withColumn(
        "stripe", F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))))
    held = blocks.withColumn("stripe", F.col("block") % stripes).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    asked, held = (side.repartition(parts * stripes, *cell).groupBy(*cell) for side in (asked, held))
    found = asked.cogroup(held).applyInPandas(search, "anchor long, positive_score long, other long, score long")
    order = Window.partitionBy("anchor", "positive_score").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
    id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
) -> DataFrame:
    """For each anchor and each of its best positives, the rows of other labels that come close.

    An anchor's positives are its best rows of the same label. The negatives of
    a positive score between `low` and `high` percent of its score. Scores are
    inner products of whole numbers (see `whole`), ties go to the smaller id.
    Returns `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score`, `negative_score`.

    Rows without id, label or vector, or with a component that is null or not
    finite, take no part. Of several rows with one id, that of the least label and
    vector counts. Vectors of different lengths are compared over the shorter one.
    """
    vector = F.col(vector_col).cast("array<double>")
    fit = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fields = [F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label")]
    taken = rows.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector) > 0) & fit)
    held = taken.select(*fields, F.col(vector_col).alias("vector"))
    least = taken.filter(is_anchor).select(*fields, F.col(vector_col).alias("vector")).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("v"))
    anchors = stored(least.select("id", "v.*"))

    count, parts = max(1, -(-held.count() // BLOCK)), max(1, -(-anchors.count() // ANCHORS))
    blocks = in_blocks(held, count)
    near = searched(blocks, count, anchors.withColumn("scores", F.array().cast("array<long>")), parts, positives, None, None)
    chosen = stored(near.select("anchor", F.col("other").alias("positive_id"), F.col("score").alias("positive_score")))
    wanted = chosen.groupBy(F.col("anchor").alias("id")).agg(F.collect_set("positive_score").alias("scores"))
    hard = searched(blocks, count, anchors.join(wanted, "id"), parts, negatives, low, high)
    return chosen.join(hard, ["anchor", "positive_score"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"),
        F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
