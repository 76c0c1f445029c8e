"""Layered refresh: raw (bronze), panel (silver) and report (gold) tables.

* bronze: one raw table per year holding every landing row of that year with
  all of its layout's columns (sanitized names), plus ``year``;
* silver: the conformed panel;
* gold: four report tables derived from the stored panel.

Every table is published with ``LayeredCatalog.publish``: written completely
to a new folder before the catalog points at it, so a stopped run leaves the
previous complete version, and a rerun publishes complete tables.  Each
table records a fingerprint of its inputs; a rerun over unchanged inputs keeps
the stored tables as they are.
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.functions.names import sanitize_columns
from rankwise.operators import reports
from rankwise.operators.conform import conform
from rankwise.plans.common import PANEL_SQL, RAW_UNIFIED_SQL, RULES_VERSION, table_folder, with_panel
from rankwise.sources.catalog import LayeredCatalog
from rankwise.sources.landing import (LANDING_TABLES, TableFolder, files_identity, files_per_frame, first_number,
                                       load_layout, unify)
from rankwise.spec import DEFAULT_SPEC, PanelSpec

S = DEFAULT_SPEC

PANEL_TABLE = "panel"
GOLD_TABLES = {
    "gold_top10_per_year": "Top ten areas per year by stored rank (a rank filter)",
    "gold_rankings_over_time": "Each area's stored rank and score across all years",
    "gold_avg_score_per_year": "Average score per year (exact, 3 decimals)",
    "gold_factor_averages": "Average of each factor per year (exact, 3 decimals)",
}


def _digest(*parts: object) -> str:
    return hashlib.sha1(repr(parts).encode("utf-8")).hexdigest()


def write_bronze(spark: SparkSession, folder: TableFolder, catalog: LayeredCatalog,
                 layer: str = "bronze") -> list[tuple[int, str]]:
    """Publish one raw table per year; return (year, table name) pairs.

    A year's rows are selected by their source files (a pushed-down ``IN``
    filter on ``source_file``), so each landing table is read only for the
    row groups of that year.  Years named by the layout map but without rows
    get an empty table with that year's layout.
    """
    frames = folder.landing()
    layout = load_layout(folder.read("layout_columns"))
    files = files_per_frame(frames)
    identity = files_identity(spark, [folder.path(t) for t in (*LANDING_TABLES, "layout_columns")])
    years = set(layout) | {first_number(f) for fm in files for f in fm if first_number(f) is not None}
    written = []
    for y in sorted(years):
        parts, fp = [], []
        for i, (df, fm) in enumerate(zip(frames, files)):
            names = sorted(f for f in fm if first_number(f) == y)
            if names:
                parts.append(sanitize_columns(df.where(F.col("source_file").isin(names))
                                              .withColumn("year", F.lit(y))))
                fp.append((i, [(n, fm[n]) for n in names], df.columns))
        if not parts:
            wanted = set(layout.get(y, {}).values())
            shape = next((df for df in frames if wanted <= set(df.columns)), frames[0])
            parts = [sanitize_columns(shape.limit(0).withColumn("year", F.lit(y)))]
        raw = parts[0]
        for p in parts[1:]:
            raw = raw.unionByName(p, allowMissingColumns=True)
        name = f"bronze_{y}"
        fingerprint = _digest(fp, sorted(layout.get(y, {}).items()), identity, RULES_VERSION)
        catalog.publish(raw, layer, name, f"Raw landing rows of the {y} ranking file",
                        fingerprint=fingerprint)
        written.append((y, name))
    return written


def _counts(catalog: LayeredCatalog, layer: str, names: list[str], extra: list[tuple] | None = None) -> DataFrame:
    parts = []
    for i, name in enumerate(names):
        stored = catalog.read(layer, name)
        cols = [F.lit(v).alias(k) for k, v in (extra[i] if extra else ())]
        parts.append(stored.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(*cols, F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land each year's rows as raw table ``bronze.bronze_<year>``; returns
    year, table_name and the stored row count."""
    folder = table_folder(spark, source_dir)
    catalog = LayeredCatalog(spark)
    written = write_bronze(spark, folder, catalog)
    return _counts(catalog, "bronze", [n for _, n in written],
                   [(("year", y),) for y, _ in written]).select(
        F.col("year").cast("int"), "table_name", "row_count")


def write_silver(frames: list[DataFrame], layout_columns: DataFrame, variants: DataFrame,
                 catalog: LayeredCatalog, fingerprint: str | None = None,
                 spec: PanelSpec = DEFAULT_SPEC, layer: str = "silver") -> DataFrame:
    """Validate the layout, conform and publish the panel."""
    layout = load_layout(layout_columns, spec)
    panel = conform(unify(frames, layout, spec, files_per_frame(frames)), variants, spec)
    return catalog.publish(panel, layer, PANEL_TABLE,
                           "Conformed panel: one row per area and year, ten fixed columns",
                           fingerprint=fingerprint)


def silver_conform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform the landing tables into the panel table ``silver.panel``."""
    folder = table_folder(spark, source_dir)
    return write_silver(folder.landing(), folder.read("layout_columns"),
                        folder.read("name_variants"), LayeredCatalog(spark))


def write_gold(panel: DataFrame, catalog: LayeredCatalog, fingerprint: str | None = None,
               layer: str = "gold") -> list[str]:
    """Publish the four report tables from one read of the stored panel.

    The stored panel is persisted (memory, spilling to disk) for the four
    writes and released afterwards; a lost block is re-read from the stored
    table, so the lineage is one scan.
    """
    cached = panel.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        built = {
            "gold_top10_per_year": reports.top_ranked_per_period(cached, 10, ordered=False),
            "gold_rankings_over_time": reports.rank_history(cached, ordered=False),
            "gold_avg_score_per_year": reports.avg_score_per_period(cached),
            "gold_factor_averages": reports.factor_averages(cached),
        }
        for name, df in built.items():
            catalog.publish(df, layer, name, GOLD_TABLES[name], fingerprint=fingerprint)
    finally:
        cached.unpersist()
    return list(built)


def gold_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform the panel, then derive and store the four report tables."""
    catalog = LayeredCatalog(spark)
    panel = silver_conform(spark, source_dir)
    names = write_gold(panel, catalog)
    return _counts(catalog, "gold", names)


def layered_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run bronze, silver and gold in dependency order, each layer into its
    own schema; silver reads the stored bronze tables and gold the stored
    panel.  Returns layer, table_name and row_count for the ten tables."""
    folder = table_folder(spark, source_dir)
    catalog = LayeredCatalog(spark)
    for layer in ("bronze", "silver", "gold"):
        catalog.ensure_schema(layer)
    written = write_bronze(spark, folder, catalog)
    bronze_names = [n for _, n in written]
    bronze = [catalog.read("bronze", n) for n in bronze_names]
    silver_fp = _digest([catalog.location("bronze", n) for n in bronze_names],
                        files_identity(spark, [folder.path("name_variants"), folder.path("layout_columns")]),
                        RULES_VERSION)
    panel = write_silver(bronze, folder.read("layout_columns"), folder.read("name_variants"),
                         catalog, fingerprint=silver_fp)
    gold_names = write_gold(panel, catalog, fingerprint=_digest(catalog.location("silver", PANEL_TABLE), RULES_VERSION))
    return (_counts(catalog, "bronze", bronze_names, [(("layer", "bronze"),)] * len(bronze_names))
            .unionByName(_counts(catalog, "silver", [PANEL_TABLE], [(("layer", "silver"),)]))
            .unionByName(_counts(catalog, "gold", gold_names, [(("layer", "gold"),)] * len(gold_names))))


def panel_partitioned_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the panel partitioned by year (``silver.panel_by_year``), read it
    back and return each year's row count.  A filter on year prunes to that
    year's partition folder; each publish replaces every partition."""
    folder = table_folder(spark, source_dir)
    frames = folder.landing()
    layout = load_layout(folder.read("layout_columns"))
    panel = conform(unify(frames, layout, files=files_per_frame(frames)), folder.read("name_variants"))
    stored = LayeredCatalog(spark).publish(
        panel, "silver", "panel_by_year", "Conformed panel partitioned by year", partition_by=[S.period])
    return (stored.groupBy(S.period).agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy(S.period))


def read_panel_year(spark: SparkSession, year: int) -> DataFrame:
    """The stored partitioned panel of one year, in panel column order."""
    return (LayeredCatalog(spark).read("silver", "panel_by_year")
            .where(F.col(S.period) == year).select(*S.columns))


# ---- Expected-result SQL (DuckDB) ------------------------------------------

SILVER_CONFORM_SQL = PANEL_SQL

BRONZE_INGEST_SQL = f"""
WITH u AS ({RAW_UNIFIED_SQL}),
y AS (SELECT DISTINCT year FROM layout_columns UNION SELECT DISTINCT year FROM u)
SELECT y.year, 'bronze_' || y.year AS table_name, count(u.year) AS row_count
FROM y LEFT JOIN u ON u.year = y.year GROUP BY y.year
"""

_GOLD_COUNTS = """
SELECT 'gold_top10_per_year' AS table_name, count(*) FILTER (WHERE happiness_rank <= 10) AS row_count FROM panel
UNION ALL SELECT 'gold_rankings_over_time', count(*) FROM panel
UNION ALL SELECT 'gold_avg_score_per_year', count(DISTINCT year) FROM panel
UNION ALL SELECT 'gold_factor_averages', count(DISTINCT year) FROM panel
"""

GOLD_REFRESH_SQL = with_panel(_GOLD_COUNTS)

LAYERED_REFRESH_SQL = with_panel(f""",
u AS ({RAW_UNIFIED_SQL}),
y AS (SELECT DISTINCT year FROM layout_columns UNION SELECT DISTINCT year FROM u),
g AS ({_GOLD_COUNTS})
SELECT 'bronze' AS layer, 'bronze_' || y.year AS table_name, count(u.year) AS row_count
FROM y LEFT JOIN u ON u.year = y.year GROUP BY y.year
UNION ALL SELECT 'silver', 'panel', count(*) FROM panel
UNION ALL SELECT 'gold', table_name, row_count FROM g
""")

PANEL_PARTITIONED_WRITE_SQL = with_panel(
    "SELECT year, count(*) AS row_count FROM panel GROUP BY year ORDER BY year")

