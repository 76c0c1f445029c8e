"""Per-region jobs and prompt payloads.

A panel row's region comes from the area directory (exact name match); rows
of unlisted areas or areas without a region are left out.  Completeness of an
area is judged over the whole panel, as for the global movers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.operators import movers, prompts, reports
from rankwise.plans.common import exact_mean_sql, panel_and_periods, table_folder, with_panel
from rankwise.plans.reports import DELTAS_CTES
from rankwise.spec import DEFAULT_SPEC, END_PERIOD, START_PERIOD

S = DEFAULT_SPEC
BY = ["region"]


def with_region(panel: DataFrame, directory: DataFrame) -> DataFrame:
    """Panel rows labelled with their directory region (inner equi-join).

    The directory has one row per area; the planner broadcasts it only when
    its measured size is below the broadcast threshold.
    """
    regions = directory.where(F.col("region").isNotNull()).select(
        F.col("country").alias(S.entity), "region")
    return panel.join(regions, S.entity, "inner")


def _regional(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, list[int]]:
    panel, periods = panel_and_periods(spark, source_dir)
    return panel, with_region(panel, table_folder(spark, source_dir).read("place_directory")), periods


def region_year_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region and year: exact mean score and number of areas."""
    _, rp, _ = _regional(spark, source_dir)
    return reports.period_summary(rp, by=BY)


def region_factor_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region and year: exact mean of each of the six factors."""
    _, rp, _ = _regional(spark, source_dir)
    return reports.factor_averages(rp, keys=["region", S.period])


def _region_deltas(panel: DataFrame, rp: DataFrame, periods: list[int]) -> DataFrame:
    deltas = movers.rank_delta(panel, periods, START_PERIOD, END_PERIOD)
    labels = rp.select(S.entity, "region").dropDuplicates([S.entity])
    return deltas.join(labels, S.entity, "inner").select(
        "region", S.entity, "rank_start", "rank_end", "delta")


def region_rank_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank change 2015 -> 2019 of every complete area that has a region."""
    return _region_deltas(*_regional(spark, source_dir))


def region_top_improvers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region, the five largest rank improvements."""
    return movers.top_improvers(_region_deltas(*_regional(spark, source_dir)), 5, by=BY)


def region_top_decliners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region, the five largest rank declines."""
    return movers.top_decliners(_region_deltas(*_regional(spark, source_dir)), 5, by=BY)


def region_frequent_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region, the eight areas most often ranked five or better."""
    _, rp, _ = _regional(spark, source_dir)
    return movers.frequent_leaders(rp, 5, 8, by=BY)


def region_payload_frame(spark: SparkSession, source_dir: str,
                         panel: DataFrame | None = None) -> DataFrame:
    """Payload rows per region; pass ``panel`` to reuse a materialized one."""
    if panel is None:
        panel, rp, periods = _regional(spark, source_dir)
    else:
        rp = with_region(panel, table_folder(spark, source_dir).read("place_directory"))
        periods = reports.panel_periods(panel)
    deltas = _region_deltas(panel, rp, periods)
    return prompts.prompt_payload(
        reports.period_summary(rp, by=BY),
        movers.top_improvers(deltas, 5, by=BY),
        movers.top_decliners(deltas, 5, by=BY),
        movers.frequent_leaders(rp, 5, 8, by=BY), by=BY)


def region_prompt_payload(spark: SparkSession, source_dir: str) -> DataFrame:
    """One prompt payload per region."""
    return region_payload_frame(spark, source_dir)


def payload_frame(spark: SparkSession, source_dir: str,
                  panel: DataFrame | None = None) -> DataFrame:
    """The single payload row; pass ``panel`` to reuse a materialized one."""
    if panel is None:
        panel, periods = panel_and_periods(spark, source_dir)
    else:
        periods = reports.panel_periods(panel)
    deltas = movers.rank_delta(panel, periods, START_PERIOD, END_PERIOD)
    return prompts.prompt_payload(
        reports.period_summary(panel), movers.top_improvers(deltas, 5),
        movers.top_decliners(deltas, 5), movers.frequent_leaders(panel, 5, 8))


def prompt_payload(spark: SparkSession, source_dir: str) -> DataFrame:
    """The curation prompt's data as one typed row."""
    return payload_frame(spark, source_dir)


def prompt_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The curation request text rendered from the payload (one row)."""
    return prompts.render_prompt(payload_frame(spark, source_dir))


def region_prompt_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """One curation request text per region."""
    return prompts.render_prompt(region_payload_frame(spark, source_dir), by=BY)


# ---- Expected-result SQL (DuckDB) ------------------------------------------

_RP = """,
rp AS (SELECT p.*, d.region FROM panel p JOIN place_directory d ON p.country = d.country
       WHERE d.region IS NOT NULL)
"""

REGION_YEAR_SUMMARY_SQL = with_panel(_RP + f"""
SELECT region, year, {exact_mean_sql('happiness_score')} AS avg_score, count(*) AS n_countries
FROM rp GROUP BY region, year
""")

REGION_FACTOR_AVERAGES_SQL = with_panel(_RP + "SELECT region, year, " + ", ".join(
    f"{exact_mean_sql(f)} AS avg_{f}" for f in S.factors) + " FROM rp GROUP BY region, year")

_RDELTAS = DELTAS_CTES + _RP + """,
rdeltas AS (SELECT d.region, x.country, x.rank_start, x.rank_end, x.delta
            FROM deltas x JOIN place_directory d ON x.country = d.country WHERE d.region IS NOT NULL)
"""

REGION_RANK_DELTA_SQL = with_panel(_RDELTAS + "SELECT * FROM rdeltas")

REGION_TOP_IMPROVERS_SQL = with_panel(_RDELTAS + """
SELECT region, CAST(position AS INTEGER) AS position, country, delta FROM (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY delta DESC, country) AS position
  FROM rdeltas) WHERE position <= 5
""")

REGION_TOP_DECLINERS_SQL = REGION_TOP_IMPROVERS_SQL.replace(
    "ORDER BY delta DESC, country", "ORDER BY delta ASC, country")

REGION_FREQUENT_LEADERS_SQL = with_panel(_RP + """
SELECT region, CAST(position AS INTEGER) AS position, country, n_top5 FROM (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY n_top5 DESC, country) AS position
  FROM (SELECT region, country, count(*) AS n_top5 FROM rp WHERE happiness_rank <= 5
        GROUP BY region, country)) WHERE position <= 8
""")

REGION_PROMPT_PAYLOAD_SQL = with_panel(_RDELTAS + f""",
ys AS (SELECT region, year, {exact_mean_sql('happiness_score')} AS avg_score, count(*) AS n_countries
       FROM rp GROUP BY region, year),
imp AS (SELECT region, country, row_number() OVER (PARTITION BY region ORDER BY delta DESC, country) AS pos
        FROM rdeltas QUALIFY pos <= 5),
dec AS (SELECT region, country, row_number() OVER (PARTITION BY region ORDER BY delta ASC, country) AS pos
        FROM rdeltas QUALIFY pos <= 5),
lead AS (SELECT region, country, row_number() OVER (PARTITION BY region ORDER BY n_top5 DESC, country) AS pos
         FROM (SELECT region, country, count(*) AS n_top5 FROM rp WHERE happiness_rank <= 5
               GROUP BY region, country) QUALIFY pos <= 8)
SELECT s.region,
  s.year_summary,
  coalesce((SELECT list(country ORDER BY pos) FROM imp WHERE imp.region = s.region), []) AS improvers,
  coalesce((SELECT list(country ORDER BY pos) FROM dec WHERE dec.region = s.region), []) AS decliners,
  coalesce((SELECT list(country ORDER BY pos) FROM lead WHERE lead.region = s.region), []) AS leaders
FROM (SELECT region, list({{'year': year, 'avg_score': avg_score, 'n_countries': n_countries}} ORDER BY year)
             AS year_summary FROM ys GROUP BY region) s
""")

PROMPT_PAYLOAD_SQL = with_panel(DELTAS_CTES + f""",
ys AS (SELECT year, {exact_mean_sql('happiness_score')} AS avg_score, count(country) AS n_countries
       FROM panel GROUP BY year),
lead AS (SELECT country, count(*) AS n_top5 FROM panel WHERE happiness_rank <= 5 GROUP BY country)
SELECT
  coalesce((SELECT list({{'year': year, 'avg_score': avg_score, 'n_countries': n_countries}} ORDER BY year)
            FROM ys), []) AS year_summary,
  coalesce((SELECT list(country ORDER BY delta DESC, country) FROM
            (SELECT * FROM deltas ORDER BY delta DESC, country LIMIT 5)), []) AS improvers,
  coalesce((SELECT list(country ORDER BY delta ASC, country) FROM
            (SELECT * FROM deltas ORDER BY delta ASC, country LIMIT 5)), []) AS decliners,
  coalesce((SELECT list(country ORDER BY n_top5 DESC, country) FROM
            (SELECT * FROM lead ORDER BY n_top5 DESC, country LIMIT 8)), []) AS leaders
""")
