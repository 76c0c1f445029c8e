"""Shared steps of the jobs: reading a folder of tables and building the panel.

The expected-result SQL constants in ``rankwise.plans`` are written for DuckDB with
each table of the folder registered as a view under its name.  They state
independently what each job returns and are used by the tests.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rankwise.operators.conform import conform
from rankwise.operators.reports import panel_periods
from rankwise.session import enough_partitions, source_token
from rankwise.sources.catalog import LayeredCatalog
from rankwise.sources.landing import LANDING_TABLES, TableFolder, files_bytes, files_identity, raw_unified
from rankwise.spec import DEFAULT_SPEC, PanelSpec


PANEL_LAYER = "silver"
# Part of every stored table's fingerprint: raise it when a change of the
# conforming, parsing or report rules makes stored tables out of date.
RULES_VERSION = 2


def table_folder(spark: SparkSession, source_dir: str) -> TableFolder:
    return TableFolder(spark, source_dir)


def unified_rows(spark: SparkSession, source_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    return raw_unified(table_folder(spark, source_dir), spec)


def panel_from_landing(spark: SparkSession, source_dir: str,
                       spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The conformed panel computed from the landing tables of a folder."""
    folder = table_folder(spark, source_dir)
    return conform(raw_unified(folder, spec), folder.read("name_variants"), spec)


def publish_sized(spark: SparkSession, source_dir: str, df: DataFrame, layer: str, name: str, comment: str,
                  fingerprint: str | None = None) -> DataFrame:
    """Publish what is made of a folder's landing tables, in as many partitions as their size asks for."""
    folder = table_folder(spark, source_dir)
    with enough_partitions(spark, files_bytes(spark, [folder.path(t) for t in LANDING_TABLES])):
        return LayeredCatalog(spark).publish(df, layer, name, comment, fingerprint=fingerprint)


def stored_per_version(spark: SparkSession, source_dir: str, name: str, comment: str,
                       build: Callable[[], DataFrame], rules: str = "") -> DataFrame:
    """What ``build`` makes of a folder's landing tables, stored once per version of them.

    The result is published as ``silver.<name>_<token of the folder>`` together
    with the rules version and an identity of the landing, variant and layout
    files, taken from their listing alone.  While these are unchanged, every
    job reads the stored table without touching the landing data; any
    changed, added or removed file rebuilds it.
    """
    folder = table_folder(spark, source_dir)
    identity = files_identity(spark, [folder.path(t) for t in (*LANDING_TABLES, "name_variants", "layout_columns")])
    fingerprint = f"{identity}:{RULES_VERSION}:{rules}"
    catalog, table = LayeredCatalog(spark), f"{name}_{source_token(source_dir)}"
    if catalog.fingerprint(PANEL_LAYER, table) == fingerprint:
        return catalog.read(PANEL_LAYER, table)
    return publish_sized(spark, source_dir, build(), PANEL_LAYER, table, comment, fingerprint)


def materialized_panel(spark: SparkSession, source_dir: str,
                       spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The conformed panel of a folder, stored once per version of its inputs."""
    return stored_per_version(spark, source_dir, "panel", "Conformed panel of one landing folder, kept per version of its input files",
                              lambda: panel_from_landing(spark, source_dir, spec), repr(spec))


def panel_and_periods(spark: SparkSession, source_dir: str,
                      spec: PanelSpec = DEFAULT_SPEC) -> tuple[DataFrame, list[int]]:
    """The materialized panel and its distinct periods (read from it)."""
    panel = materialized_panel(spark, source_dir, spec)
    return panel, panel_periods(panel, spec)


# Landing rows of the three layouts in common text columns (DuckDB).
RAW_UNIFIED_SQL = """
SELECT TRY_CAST(regexp_extract(source_file, '([0-9]+)', 1) AS INTEGER) AS year,
       source_file, landed_at,
       Country AS country_text, Happiness_Rank AS rank_text, Happiness_Score AS score_text,
       Economy_GDP_per_Capita AS gdp_per_capita_text, Family AS social_support_text,
       Health_Life_Expectancy AS health_text, Freedom AS freedom_text,
       Generosity AS generosity_text, Trust_Government_Corruption AS corruption_text
FROM landing_layout_a
UNION ALL
SELECT TRY_CAST(regexp_extract(source_file, '([0-9]+)', 1) AS INTEGER),
       source_file, landed_at,
       Country, Happiness_Rank, Happiness_Score,
       Economy__GDP_per_Capita_, Family, Health__Life_Expectancy_, Freedom,
       Generosity, Trust__Government_Corruption_
FROM landing_layout_b
UNION ALL
SELECT TRY_CAST(regexp_extract(source_file, '([0-9]+)', 1) AS INTEGER),
       source_file, landed_at,
       Country_or_region, Overall_rank, Score,
       GDP_per_capita, Social_support, Healthy_life_expectancy, Freedom_to_make_life_choices,
       Generosity, Perceptions_of_corruption
FROM landing_layout_c
"""

# Landed rows with the panel columns read from text, and the first broken rule.
CLEANED_ROWS_SQL = f"""
WITH unified AS ({RAW_UNIFIED_SQL}),
named AS (
  SELECT u.*, coalesce(v.canonical, trim(u.country_text, ' ')) AS country
  FROM unified u LEFT JOIN name_variants v ON v.variant = trim(u.country_text, ' ')
),
num AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(rank_text, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trunc(TRY_CAST(trim(rank_text, ' ') AS DECIMAL(38,18))) AS INTEGER) END AS happiness_rank,
    {{measures}}
  FROM named
)
SELECT *,
  CASE WHEN country IS NULL THEN 'missing_country'
       WHEN happiness_score IS NULL THEN 'missing_score'
       WHEN happiness_rank IS NULL THEN 'missing_rank'
       WHEN happiness_rank < 1 THEN 'rank_below_1' END AS reason
FROM num
"""

_MEASURE_SQL = ("CASE WHEN regexp_full_match(trim({t}, ' '), "
                "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
                "THEN round(TRY_CAST(trim({t}, ' ') AS DECIMAL(38,18)), 3)::DOUBLE END AS {m}")

CLEANED_ROWS_SQL = CLEANED_ROWS_SQL.replace("{measures}", ",\n    ".join(
    _MEASURE_SQL.format(t=t, m=m) for t, m in [
        ("score_text", "happiness_score"), ("gdp_per_capita_text", "gdp_per_capita"),
        ("social_support_text", "social_support"), ("health_text", "health"),
        ("freedom_text", "freedom"), ("generosity_text", "generosity"),
        ("corruption_text", "corruption")]))

# The conformed panel: one row per (country, year), silver order.
PANEL_SQL = f"""
WITH cleaned AS ({CLEANED_ROWS_SQL})
SELECT year, country, happiness_rank, happiness_score, gdp_per_capita, social_support,
       health, freedom, generosity, corruption
FROM cleaned WHERE reason IS NULL
QUALIFY row_number() OVER (
  PARTITION BY country, year
  ORDER BY happiness_rank, happiness_score DESC, gdp_per_capita NULLS LAST,
           social_support NULLS LAST, health NULLS LAST, freedom NULLS LAST,
           generosity NULLS LAST, corruption NULLS LAST) = 1
"""


def with_panel(body: str) -> str:
    """DuckDB SQL with ``panel`` defined as the conformed panel."""
    return f"WITH panel AS ({PANEL_SQL})\n{body}"


def exact_mean_sql(col: str) -> str:
    """DuckDB expression: exact mean of 3-decimal values rounded half-up."""
    u = f"CAST(round({col} * 1000) AS BIGINT)"
    s, n = f"sum({u})", f"count({u})"
    q = f"((2 * abs({s}) + {n}) // (2 * {n}))"
    return (f"CASE WHEN {n} = 0 THEN NULL ELSE "
            f"CAST(CASE WHEN {s} < 0 THEN -{q} ELSE {q} END AS DOUBLE) / 1000.0 END")
