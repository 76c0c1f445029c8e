"""Report operators over the panel.

All of them are filters, projections, grouped aggregates and windows over
bounded groups; sorts are the last step only.  Means use
``rankwise.functions.means`` so that rounding is
exact and identical on every engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwise.functions.means import mean_parts, mean_result
from rankwise.spec import DEFAULT_SPEC, PanelSpec


def top_ranked_per_period(panel: DataFrame, n: int = 10, spec: PanelSpec = DEFAULT_SPEC,
                          ordered: bool = True) -> DataFrame:
    """Rows whose stored rank is ``n`` or better, by period, rank, entity.

    A filter, not a limit: tied ranks give more than ``n`` rows a period. With
    ``ordered`` off, the rows come as they are, for a table that is sorted when read.
    """
    top = panel.where(F.col(spec.rank) <= n).select(spec.period, spec.entity, spec.rank, spec.score)
    return top.orderBy(spec.period, spec.rank, spec.entity) if ordered else top


def rank_history(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC, ordered: bool = True) -> DataFrame:
    """Stored rank and score of every panel row, by entity then period unless ``ordered`` is off."""
    history = panel.select(spec.entity, spec.period, spec.rank, spec.score)
    return history.orderBy(spec.entity, spec.period) if ordered else history


def measure_averages(panel: DataFrame, keys: list[str], measures: list[str],
                     names: list[str], spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Exact means rounded half-up, one column per measure, grouped by keys.

    All measures are averaged in a single aggregate; nulls are skipped column
    by column and an all-null group gives null.
    """
    parts = []
    for m, name in zip(measures, names):
        parts += mean_parts(m, name, spec.scale)
    agg = panel.groupBy(*keys).agg(*parts)
    return agg.select(*keys, *[mean_result(name, spec.scale) for name in names])


def avg_score_per_period(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """``avg_happiness_score`` per period, ordered by period."""
    return (measure_averages(panel, [spec.period], [spec.score], [f"avg_{spec.score}"], spec)
            .orderBy(spec.period))


def factor_averages(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                    factors: tuple[str, ...] | None = None, prefix: str = "avg_",
                    keys: list[str] | None = None) -> DataFrame:
    """One ``<prefix><factor>`` mean per factor and group, ordered by the keys."""
    factors = tuple(factors or spec.factors)
    keys = keys or [spec.period]
    return (measure_averages(panel, keys, list(factors), [f"{prefix}{f}" for f in factors], spec)
            .orderBy(*keys))


def period_summary(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                   by: list[str] | None = None) -> DataFrame:
    """Per group and period: ``avg_score`` and ``n_countries`` (non-null names)."""
    keys = [*(by or []), spec.period]
    agg = panel.groupBy(*keys).agg(*mean_parts(spec.score, "avg_score", spec.scale),
                                   F.count(spec.entity).alias("n_countries"))
    return agg.select(*keys, mean_result("avg_score", spec.scale), "n_countries").orderBy(*keys)


def panel_profile(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Exactly one row: row count, exact distinct entities, and the sorted
    distinct periods joined by commas (empty for an empty panel).

    The period list is collected per partition as a set, so its size is the
    number of distinct periods, not of rows.
    """
    years = F.array_join(F.sort_array(F.collect_set(F.col(spec.period))), ",")
    return panel.agg(F.count(F.lit(1)).alias("n_rows"),
                     F.count_distinct(spec.entity).alias("n_countries"),
                     F.coalesce(years, F.lit("")).alias("years"))


def top_by_score_per_period(panel: DataFrame, k: int = 10,
                            spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per period, the ``k`` rows with the highest score (ties by entity).

    ``row_number() <= k`` over a window partitioned by period; Spark inserts a
    partial per-partition group limit before the shuffle, so each map task
    sends at most ``k`` rows per period.
    """
    w = Window.partitionBy(spec.period).orderBy(F.desc(spec.score), F.asc(spec.entity))
    return (panel.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= k)
            .select(spec.period, F.col("position").cast("int").alias("position"),
                    spec.entity, spec.score, spec.rank)
            .orderBy(spec.period, "position"))


def score_rank_gaps(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per panel row: its rank by score within the period (1 + rows with a
    strictly higher score, so ties share a rank) and ``rank_gap``, the stored
    rank minus that rank.

    Rows are counted per (period, score) first; the running count runs over
    distinct scores only (at most 10**scale values per unit of score range),
    and is joined back on (period, score), so no task holds a period's rows.
    """
    per_score = panel.groupBy(spec.period, spec.score).agg(F.count(F.lit(1)).alias("__n"))
    higher = (Window.partitionBy(spec.period).orderBy(F.desc(spec.score))
              .rowsBetween(Window.unboundedPreceding, -1))
    ranks = per_score.select(
        spec.period, spec.score,
        (F.coalesce(F.sum("__n").over(higher), F.lit(0)) + 1).cast("long").alias("score_rank"))
    return (panel.join(ranks, [spec.period, spec.score])
            .select(spec.period, spec.entity, spec.rank, spec.score, "score_rank",
                    (F.col(spec.rank) - F.col("score_rank")).cast("long").alias("rank_gap")))


def rank_audit(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per period: rows, rank range, distinct ranks, tied rows, unused ranks.

    Two aggregates: first per (period, rank) for tie counts, then per period.
    The first is combined map-side, so a period costs one row per distinct
    rank in the second.  Unused ranks = max_rank - distinct ranks in 1..max.
    """
    per_rank = panel.groupBy(spec.period, spec.rank).agg(F.count(F.lit(1)).alias("n"))
    return (per_rank.groupBy(spec.period).agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.min(spec.rank).alias("min_rank"),
        F.max(spec.rank).alias("max_rank"),
        F.count(spec.rank).cast("long").alias("n_distinct_ranks"),
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).cast("long").alias("n_tied_rows"),
        F.count(F.when(F.col(spec.rank) >= 1, True)).cast("long").alias("__n_positive"))
        .select(spec.period, "n_rows", "min_rank", "max_rank", "n_distinct_ranks", "n_tied_rows",
                F.greatest(F.col("max_rank").cast("long") - F.col("__n_positive"), F.lit(0))
                .cast("long").alias("n_missing_ranks"))
        .orderBy(spec.period))


def panel_completeness(panel: DataFrame, periods: list[int],
                       spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per entity: its number of periods, the periods joined by commas, and
    whether it has a row in every one of ``periods`` (those in the panel)."""
    required = sorted(set(periods))
    have = F.sort_array(F.collect_set(F.col(spec.period)))
    agg = panel.groupBy(spec.entity).agg(F.count(F.lit(1)).alias("n_years"), have.alias("__ys"))
    complete = F.size(F.array_intersect(F.col("__ys"), F.array(*[F.lit(p) for p in required]))) == len(required)
    return agg.select(spec.entity, "n_years", F.array_join("__ys", ",").alias("years"),
                      complete.alias("complete"))


def directory_mismatches(panel: DataFrame, directory: DataFrame,
                         spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Panel entities not listed in the directory (exact match), with their
    row count and first and last period."""
    listed = directory.select(F.col("country").alias(spec.entity))
    unlisted = panel.join(listed, spec.entity, "left_anti")
    return unlisted.groupBy(spec.entity).agg(
        F.count(F.lit(1)).alias("n_years"),
        F.min(spec.period).alias("first_year"),
        F.max(spec.period).alias("last_year"))


def panel_periods(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> list[int]:
    """The distinct periods of the panel, read to the driver.

    A partial aggregate per partition; the result is bounded by the number of
    periods, like the value list that ``pivot`` computes.
    """
    rows = panel.select(spec.period).distinct().collect()
    return sorted(r[0] for r in rows if r[0] is not None)
