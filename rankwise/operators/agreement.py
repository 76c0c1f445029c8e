"""How far two periods rank the same entities in the same order (Kendall's tau-b).

Counting agreeing and opposed pairs takes no comparison of all pairs. Entities are
cut into blocks by either rank. Pairs within a block of the first rank, and pairs that
share only the block of the second, are counted block by block while sorting; all
others are known from the number of entities in each pair of blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.operators.reports import panel_periods
from rankwise.spec import DEFAULT_SPEC, PanelSpec

BLOCK = 1 << 17
MOST_BLOCKS = 1000


def rank_order_agreement(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC, block: int = BLOCK) -> DataFrame:
    """Per pair of periods: shared entities, pairs in the same and in opposite order, and tau-b.

    A pair tied in either period is in neither count. Tau is null if no pair is
    untied in one of the periods.
    """

    def inversions(values: np.ndarray) -> int:
        """Pairs in which the first value is larger, counted while merging."""
        values = np.unique(values, return_inverse=True)[1].astype(np.int64)
        count, place, total, width = len(values), np.arange(len(values)), 0, 1
        while width < count:
            run, right = place // (2 * width), (place // width) % 2 == 1
            keys = run * (count + 1) + values
            left = np.sort(keys[~right])
            ends = np.searchsorted(left, (run[right] + 1) * (count + 1))
            total += int((ends - np.searchsorted(left, keys[right], "right")).sum())
            width *= 2
        return total

    def tied(*columns: np.ndarray) -> int:
        """Pairs that are equal in all the sorted columns."""
        new = np.any([np.diff(c) != 0 for c in columns], axis=0)
        sizes = np.diff(np.concatenate([[0], np.flatnonzero(new) + 1, [len(columns[0])]]))
        return int((sizes * (sizes - 1) // 2).sum())

    def pair_counts(group: pd.DataFrame, first: str, second: str) -> tuple[int, int]:
        """Pairs of different ``first`` and ``second`` in the same and in opposite order."""
        a, b = group[first].to_numpy(np.int64), group[second].to_numpy(np.int64)
        order = np.lexsort((b, a))
        a, b = a[order], b[order]
        opposed, pairs = inversions(b), len(a) * (len(a) - 1) // 2
        return pairs - tied(a) - tied(np.sort(b)) + tied(a, b) - opposed, opposed

    def counted(group: pd.DataFrame, counts: tuple[int, int], ties_x: int, ties_y: int) -> pd.DataFrame:
        """One row of counts, with no cell."""
        return pd.DataFrame({"one": [group["one"].iat[0]], "other": [group["other"].iat[0]], "block_x": 0, "block_y": 0, "count": 0,
                             "agreeing": counts[0], "opposed": counts[1], "ties_x": ties_x, "ties_y": ties_y})

    def in_block(group: pd.DataFrame) -> pd.DataFrame:
        """The pairs within a block of the first rank, and its entities per block of the second."""
        cells = group.groupby(["one", "other", "block_x", "block_y"]).size().rename("count").reset_index()
        cells[["agreeing", "opposed", "ties_x", "ties_y"]] = 0
        return pd.concat([counted(group, pair_counts(group, "x", "y"), tied(np.sort(group["x"])), 0), cells])

    def across_blocks(group: pd.DataFrame) -> pd.DataFrame:
        return counted(group, pair_counts(group, "block_x", "y"), 0, tied(np.sort(group["y"])))

    def of_blocks(group: pd.DataFrame) -> pd.DataFrame:
        """All counts of two periods, with the pairs that share neither block."""
        cells = np.zeros((group["block_x"].max() + 2, group["block_y"].max() + 2), np.int64)
        np.add.at(cells, (group["block_x"] + 1, group["block_y"] + 1), group["count"])
        before = cells.cumsum(0).cumsum(1)  # entities up to a block in both
        rows = before[:-1, -1:] - before[:-1, 1:]
        sums, n = group[["agreeing", "opposed", "ties_x", "ties_y"]].sum(), int(cells.sum())
        return pd.DataFrame({"one": [group["one"].iat[0]], "other": [group["other"].iat[0]], "n": [n],
                             "n_agreeing": [int(sums["agreeing"] + (cells[1:, 1:] * before[:-1, :-1]).sum())],
                             "n_opposed": [int(sums["opposed"] + (cells[1:, 1:] * rows).sum())],
                             "untied_x": [n * (n - 1) // 2 - int(sums["ties_x"])], "untied_y": [n * (n - 1) // 2 - int(sums["ties_y"])]})

    # Blocks of ranks, about equally filled; only their bounds reach the driver.
    counts = panel.groupBy(spec.period).count().collect()
    blocks = min(MOST_BLOCKS, 1 + max((r[1] for r in counts), default=0) // block)
    shares = [n / blocks for n in range(1, blocks)] or [1.0]
    bounds = {r[0]: np.array(r[1]) for r in panel.groupBy(spec.period).agg(F.percentile_approx(spec.rank, shares)).collect()}

    @F.pandas_udf("int")
    def block_of(periods: pd.Series, ranks: pd.Series) -> pd.Series:
        found = pd.Series(0, periods.index)
        for period, part in ranks.groupby(periods):
            found[part.index] = np.searchsorted(bounds[period], part)
        return found

    placed = panel.select(spec.entity, spec.period, spec.rank, block_of(spec.period, spec.rank).alias("block"))
    a, b = (placed.select(spec.entity, F.col(spec.period).alias(p), F.col(spec.rank).alias(r), F.col("block").alias(f"block_{r}"))
            for p, r in (("one", "x"), ("other", "y")))
    shared = a.join(b, spec.entity).where("one < other").drop(spec.entity)

    schema = "one int, other int, block_x int, block_y int, count long, agreeing long, opposed long, ties_x long, ties_y long"
    parts = (shared.groupBy("one", "other", "block_x").applyInPandas(in_block, schema)
             .unionByName(shared.groupBy("one", "other", "block_y").applyInPandas(across_blocks, schema)))
    sums = parts.groupBy("one", "other").applyInPandas(
        of_blocks, "one int, other int, n long, n_agreeing long, n_opposed long, untied_x long, untied_y long")

    periods = panel_periods(panel, spec)
    pairs = panel.sparkSession.createDataFrame([(p, q) for p in periods for q in periods if p < q], "one int, other int")
    joined = pairs.join(sums, ["one", "other"], "left")
    none = F.lit(0).cast("long")
    tau = (F.col("n_agreeing") - F.col("n_opposed")) / F.sqrt(F.col("untied_x").cast("double") * F.col("untied_y"))
    return joined.select(
        F.col("one").alias(spec.period), F.col("other").alias(f"other_{spec.period}"), F.coalesce("n", none).alias("n_countries"),
        F.coalesce("n_agreeing", none).alias("n_agreeing"), F.coalesce("n_opposed", none).alias("n_opposed"),
        F.when((F.col("untied_x") > 0) & (F.col("untied_y") > 0), tau).alias("tau"))
