"""Rank movers and leaders.

An entity is *complete* when it has a panel row in every period present
anywhere in the panel; only complete entities are movers.  Ranks are the
stored ones and are never recomputed.

Everything here is a grouped aggregate per entity (conditional aggregates
instead of a pivot shuffle) followed by a top-k.  Grouped top-k uses
``row_number() <= k`` partitioned by the group, which Spark limits per map
partition before the shuffle; global top-k is ``orderBy().limit()``
(TakeOrderedAndProject), which keeps ``k`` rows per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankwise.spec import DEFAULT_SPEC, END_PERIOD, START_PERIOD, PanelSpec


def _rank_in(spec: PanelSpec, period: int) -> Column:
    return F.min(F.when(F.col(spec.period) == period, F.col(spec.rank)))


def rank_matrix(panel: DataFrame, periods: list[int], columns: list[int] | None = None,
                spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per complete entity with its stored rank in each column period.

    ``periods`` are the periods present in the panel (all required);
    ``columns`` are the periods shown as ``rank_<period>`` (default: those).
    A column period absent from the panel is null.  Requires a unique
    (entity, period) key, as the panel guarantees.
    """
    cols = columns or periods
    agg = panel.groupBy(spec.entity).agg(
        F.count(F.lit(1)).alias("__n"),
        *[_rank_in(spec, p).alias(f"rank_{p}") for p in cols])
    return (agg.where(F.col("__n") == len(set(periods)))
            .select(spec.entity, *[F.col(f"rank_{p}").cast("int") for p in cols]))


def rank_delta(panel: DataFrame, periods: list[int], start: int = START_PERIOD,
               end: int = END_PERIOD, spec: PanelSpec = DEFAULT_SPEC,
               by: list[str] | None = None) -> DataFrame:
    """Rank change of every complete entity: ``delta = rank_start - rank_end``.

    Positive means a better (smaller) rank at the end.  Empty (but typed)
    when either endpoint is absent from ``periods``.  ``by`` columns, such as
    a region, are carried through (they must be constant per entity).
    """
    by = by or []
    agg = panel.groupBy(spec.entity, *by).agg(
        F.count(F.lit(1)).alias("__n"),
        _rank_in(spec, start).alias("rank_start"),
        _rank_in(spec, end).alias("rank_end"))
    ok = (F.col("__n") == len(set(periods))) & F.lit(start in periods and end in periods)
    return (agg.where(ok & F.col("rank_start").isNotNull() & F.col("rank_end").isNotNull())
            .select(*by, spec.entity, F.col("rank_start").cast("int"), F.col("rank_end").cast("int"),
                    (F.col("rank_start") - F.col("rank_end")).cast("int").alias("delta")))


def top_k(df: DataFrame, order: list[Column], k: int, by: list[str] | None = None,
          columns: list[str] | None = None) -> DataFrame:
    """The first ``k`` rows by ``order`` (per ``by`` group), numbered from 1
    in a ``position`` int column placed after the group columns."""
    by = by or []
    columns = columns or [c for c in df.columns if c not in by]
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        ranked = df.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    else:
        # k rows at most reach the numbering step.
        limited = df.orderBy(*order).limit(k)
        ranked = limited.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return (ranked.select(*by, F.col("position").cast("int").alias("position"), *columns)
            .orderBy(*by, "position"))


def top_improvers(deltas: DataFrame, k: int = 5, spec: PanelSpec = DEFAULT_SPEC,
                  by: list[str] | None = None) -> DataFrame:
    """The ``k`` largest deltas, whatever their sign; ties by entity."""
    return top_k(deltas, [F.desc("delta"), F.asc(spec.entity)], k, by, [spec.entity, "delta"])


def top_decliners(deltas: DataFrame, k: int = 5, spec: PanelSpec = DEFAULT_SPEC,
                  by: list[str] | None = None) -> DataFrame:
    """The ``k`` smallest deltas, whatever their sign; ties by entity."""
    return top_k(deltas, [F.asc("delta"), F.asc(spec.entity)], k, by, [spec.entity, "delta"])


def frequent_leaders(panel: DataFrame, max_rank: int = 5, k: int = 8,
                     spec: PanelSpec = DEFAULT_SPEC, by: list[str] | None = None) -> DataFrame:
    """The ``k`` entities with the most rows ranked ``max_rank`` or better.

    One such row qualifies; completeness is not required.  Ties by entity.
    """
    by = by or []
    counts = (panel.where(F.col(spec.rank) <= max_rank)
              .groupBy(*by, spec.entity).agg(F.count(F.lit(1)).alias("n_top5")))
    return top_k(counts, [F.desc("n_top5"), F.asc(spec.entity)], k, by, [spec.entity, "n_top5"])
