"""Report jobs over the conformed panel (read-only; they return DataFrames)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankwise.operators import agreement, fit, movers, reports
from rankwise.plans.common import (exact_mean_sql, materialized_panel, panel_and_periods,
                                   table_folder, with_panel)
from rankwise.spec import DEFAULT_SPEC, END_PERIOD, START_PERIOD

S = DEFAULT_SPEC
MATRIX_PERIODS = [2015, 2016, 2017, 2018, 2019]


def top10_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Panel rows whose stored rank is 10 or better, by year, rank, country."""
    return reports.top_ranked_per_period(materialized_panel(spark, source_dir), 10)


def rankings_over_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored rank and score of every area in every year it appears."""
    return reports.rank_history(materialized_panel(spark, source_dir))


def avg_score_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact mean score per year, rounded half-up to 3 decimals."""
    return reports.avg_score_per_period(materialized_panel(spark, source_dir))


def factor_averages_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact mean of each of the six factors per year (nulls skipped)."""
    return reports.factor_averages(materialized_panel(spark, source_dir))


def year_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year: average score and number of areas (feeds the prompt)."""
    return reports.period_summary(materialized_panel(spark, source_dir))


def panel_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: panel rows, distinct areas, covered years."""
    return reports.panel_profile(materialized_panel(spark, source_dir))


def top_by_score_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year, the ten highest scores (a true limit; ranks not trusted)."""
    return reports.top_by_score_per_period(materialized_panel(spark, source_dir), 10)


def rank_audit_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year: rank range, ties and unused rank numbers."""
    return reports.rank_audit(materialized_panel(spark, source_dir))


def rank_score_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per panel row: its rank by score in its year and the gap to the stored
    rank, to audit published ranks against scores."""
    return reports.score_rank_gaps(materialized_panel(spark, source_dir))


def panel_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per area: its years and whether it is present in every panel year."""
    panel, periods = panel_and_periods(spark, source_dir)
    return reports.panel_completeness(panel, periods)


def directory_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Panel areas not listed in the area directory."""
    panel = materialized_panel(spark, source_dir)
    return reports.directory_mismatches(panel, table_folder(spark, source_dir).read("place_directory"))


def expected_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each area's score beside the one its factors suggest, by a fit per year."""
    return fit.expected_scores(materialized_panel(spark, source_dir))


def rank_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ranks 2015-2019 of every area present in all panel years."""
    panel, periods = panel_and_periods(spark, source_dir)
    return movers.rank_matrix(panel, periods, MATRIX_PERIODS)


def _deltas(spark: SparkSession, source_dir: str) -> DataFrame:
    panel, periods = panel_and_periods(spark, source_dir)
    return movers.rank_delta(panel, periods, START_PERIOD, END_PERIOD)


def rank_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank change 2015 -> 2019 of complete areas (positive = improved)."""
    return _deltas(spark, source_dir)


def top_improvers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five largest rank improvements."""
    return movers.top_improvers(_deltas(spark, source_dir), 5)


def top_decliners(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five largest rank declines."""
    return movers.top_decliners(_deltas(spark, source_dir), 5)


def frequent_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight areas most often ranked five or better."""
    return movers.frequent_leaders(materialized_panel(spark, source_dir), 5, 8)


def rank_order_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far any two years rank the areas in the same order, by Kendall's tau."""
    return agreement.rank_order_agreement(materialized_panel(spark, source_dir))


# ---- Expected-result SQL (DuckDB) ------------------------------------------

TOP10_PER_YEAR_SQL = with_panel("""
SELECT year, country, happiness_rank, happiness_score FROM panel
WHERE happiness_rank <= 10 ORDER BY year, happiness_rank, country
""")

RANKINGS_OVER_TIME_SQL = with_panel("""
SELECT country, year, happiness_rank, happiness_score FROM panel ORDER BY country, year
""")

AVG_SCORE_PER_YEAR_SQL = with_panel(f"""
SELECT year, {exact_mean_sql('happiness_score')} AS avg_happiness_score
FROM panel GROUP BY year ORDER BY year
""")

FACTOR_AVERAGES_PER_YEAR_SQL = with_panel("SELECT year, " + ", ".join(
    f"{exact_mean_sql(f)} AS avg_{f}" for f in S.factors) + " FROM panel GROUP BY year ORDER BY year")

YEAR_SUMMARY_SQL = with_panel(f"""
SELECT year, {exact_mean_sql('happiness_score')} AS avg_score, count(country) AS n_countries
FROM panel GROUP BY year ORDER BY year
""")

PANEL_PROFILE_SQL = with_panel("""
SELECT count(*) AS n_rows, count(DISTINCT country) AS n_countries,
       coalesce((SELECT string_agg(CAST(year AS VARCHAR), ',' ORDER BY year)
                 FROM (SELECT DISTINCT year FROM panel)), '') AS years
FROM panel
""")

TOP_BY_SCORE_PER_YEAR_SQL = with_panel("""
SELECT year, CAST(position AS INTEGER) AS position, country, happiness_score, happiness_rank FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY happiness_score DESC, country) AS position
  FROM panel) WHERE position <= 10 ORDER BY year, position
""")

RANK_AUDIT_PER_YEAR_SQL = with_panel("""
SELECT year, count(*) AS n_rows, min(happiness_rank) AS min_rank, max(happiness_rank) AS max_rank,
       count(DISTINCT happiness_rank) AS n_distinct_ranks,
       CAST(sum(CASE WHEN n_same > 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_tied_rows,
       CAST(max(happiness_rank) - count(DISTINCT happiness_rank) AS BIGINT) AS n_missing_ranks
FROM (SELECT *, count(*) OVER (PARTITION BY year, happiness_rank) AS n_same FROM panel)
GROUP BY year ORDER BY year
""")

RANK_SCORE_GAPS_SQL = with_panel("""
SELECT year, country, happiness_rank, happiness_score,
       rank() OVER (PARTITION BY year ORDER BY happiness_score DESC) AS score_rank,
       CAST(happiness_rank - rank() OVER (PARTITION BY year ORDER BY happiness_score DESC) AS BIGINT)
         AS rank_gap
FROM panel
""")

PANEL_COMPLETENESS_SQL = with_panel("""
SELECT country, count(*) AS n_years, string_agg(CAST(year AS VARCHAR), ',' ORDER BY year) AS years,
       count(*) = (SELECT count(DISTINCT year) FROM panel) AS complete
FROM panel GROUP BY country
""")

DIRECTORY_MISMATCHES_SQL = with_panel("""
SELECT country, count(*) AS n_years, min(year) AS first_year, max(year) AS last_year
FROM panel WHERE country NOT IN (SELECT country FROM place_directory)
GROUP BY country
""")

# Complete areas and their 2015 -> 2019 rank change, as DuckDB CTEs after ``panel``.
DELTAS_CTES = """,
complete AS (
  SELECT country FROM panel GROUP BY country
  HAVING count(*) = (SELECT count(DISTINCT year) FROM panel)
),
ends AS (
  SELECT p.country,
         CAST(min(CASE WHEN year = 2015 THEN happiness_rank END) AS INTEGER) AS rank_start,
         CAST(min(CASE WHEN year = 2019 THEN happiness_rank END) AS INTEGER) AS rank_end
  FROM panel p JOIN complete c ON p.country = c.country GROUP BY p.country
),
deltas AS (
  SELECT country, rank_start, rank_end, CAST(rank_start - rank_end AS INTEGER) AS delta
  FROM ends WHERE rank_start IS NOT NULL AND rank_end IS NOT NULL
)
"""

RANK_MATRIX_SQL = with_panel(DELTAS_CTES + """
SELECT p.country, """ + ", ".join(
    f"CAST(min(CASE WHEN year = {y} THEN happiness_rank END) AS INTEGER) AS rank_{y}"
    for y in MATRIX_PERIODS) + """
FROM panel p JOIN complete c ON p.country = c.country GROUP BY p.country
""")

RANK_DELTA_SQL = with_panel(DELTAS_CTES + "SELECT * FROM deltas")

TOP_IMPROVERS_SQL = with_panel(DELTAS_CTES + """
SELECT CAST(row_number() OVER (ORDER BY delta DESC, country) AS INTEGER) AS position, country, delta
FROM deltas ORDER BY delta DESC, country LIMIT 5
""")

TOP_DECLINERS_SQL = with_panel(DELTAS_CTES + """
SELECT CAST(row_number() OVER (ORDER BY delta, country) AS INTEGER) AS position, country, delta
FROM deltas ORDER BY delta, country LIMIT 5
""")

FREQUENT_LEADERS_SQL = with_panel("""
SELECT CAST(row_number() OVER (ORDER BY n_top5 DESC, country) AS INTEGER) AS position, country, n_top5
FROM (SELECT country, count(*) AS n_top5 FROM panel WHERE happiness_rank <= 5 GROUP BY country)
ORDER BY n_top5 DESC, country LIMIT 8
""")

RANK_ORDER_AGREEMENT_SQL = with_panel(""",
years AS (SELECT DISTINCT year FROM panel),
shared AS (SELECT a.year, b.year AS other_year, a.country, a.happiness_rank AS x, b.happiness_rank AS y
           FROM panel a JOIN panel b ON a.country = b.country AND a.year < b.year),
pairs AS (SELECT a.year, a.other_year, count(*) FILTER (WHERE (a.x < b.x AND a.y < b.y) OR (a.x > b.x AND a.y > b.y)) AS n_agreeing,
                 count(*) FILTER (WHERE (a.x < b.x AND a.y > b.y) OR (a.x > b.x AND a.y < b.y)) AS n_opposed,
                 count(*) FILTER (WHERE a.x <> b.x) AS p, count(*) FILTER (WHERE a.y <> b.y) AS q
          FROM shared a JOIN shared b ON a.year = b.year AND a.other_year = b.other_year AND a.country < b.country
          GROUP BY a.year, a.other_year),
sizes AS (SELECT year, other_year, count(*) AS n FROM shared GROUP BY year, other_year)
SELECT a.year, b.year AS other_year, coalesce(s.n, 0) AS n_countries, coalesce(p.n_agreeing, 0) AS n_agreeing,
       coalesce(p.n_opposed, 0) AS n_opposed,
       CASE WHEN p.p > 0 AND p.q > 0 THEN (p.n_agreeing - p.n_opposed) / sqrt(p.p::DOUBLE * p.q::DOUBLE) END AS tau
FROM years a JOIN years b ON a.year < b.year
LEFT JOIN pairs p ON p.year = a.year AND p.other_year = b.year
LEFT JOIN sizes s ON s.year = a.year AND s.other_year = b.year
""")
