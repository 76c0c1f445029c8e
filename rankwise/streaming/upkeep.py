"""Yearly report averages kept current while deliveries arrive.

The reports hold sums and counts. A batch changes them by what its rows bring and by
what the rows they replace take away, so its cost goes with the batch, not the panel.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.functions.means import mean_parts, mean_result
from rankwise.plans.common import exact_mean_sql, table_folder
from rankwise.session import source_token
from rankwise.sources.catalog import LayeredCatalog
from rankwise.spec import DEFAULT_SPEC
from rankwise.streaming import jobs

S = DEFAULT_SPEC
PARTS = [f"{m}{end}" for m in S.measures for end in ("__sum", "__n", "__large", "__huge")]


def year_sums(rows: DataFrame) -> DataFrame:
    """Per year, the parts of all means, the number of rows and the latest landing."""
    parts = [p for m in S.measures for p in mean_parts(m, m, S.scale)]
    return rows.groupBy(S.period).agg(*parts, F.count("*").alias("n_countries"), F.max("landed_at").alias("last_landed_at"))


def year_changes(updates: DataFrame, stored: DataFrame | None) -> DataFrame:
    """What ``updates`` add to the sums of each year, less what the rows they replace had added."""
    if stored is None:
        return year_sums(updates)
    old = stored.join(updates.select(S.entity, S.period), [S.entity, S.period], "left_semi").select(*updates.columns)
    new = jobs.latest_rows(old.unionByName(updates)).select(*updates.columns)
    both = year_sums(new).alias("new").join(year_sums(old).alias("old"), S.period, "left")

    def less(name: str) -> Column:
        return (F.coalesce(F.col(f"new.{name}"), F.lit(0)) - F.coalesce(F.col(f"old.{name}"), F.lit(0))).alias(name)

    return both.select(S.period, *(less(c) for c in (*PARTS, "n_countries")), "new.last_landed_at")


def update_reports(catalog: LayeredCatalog, table: str, changes: DataFrame, batch_id: int, properties: dict[str, str]) -> None:
    """Add ``changes`` to the stored sums, rewriting only years that differ.

    Each year's row names the last batch it holds, so a repeated batch is not added twice.
    """
    changes = changes.withColumn("batch", F.lit(batch_id).cast("long"))
    if not catalog.exists(jobs.LAYER, table):
        catalog.publish(changes, jobs.LAYER, table, "Sums and counts behind the yearly reports", partition_by=[S.period], properties=properties)
        return
    stored = catalog.read(jobs.LAYER, table)
    types = dict(stored.dtypes)

    def plus(name: str) -> Column:
        return (F.coalesce(F.col(f"s.{name}"), F.lit(0)) + F.coalesce(F.col(f"c.{name}"), F.lit(0))).cast(types[name]).alias(name)

    joined = changes.alias("c").join(stored.alias("s"), S.period, "left").where(F.col("s.batch").isNull() | (F.col("s.batch") < batch_id))
    sums = [plus(c) for c in (*PARTS, "n_countries")]
    added = joined.select(S.period, *sums, F.greatest("s.last_landed_at", "c.last_landed_at").alias("last_landed_at"), "c.batch",
                          F.struct(*(F.col(f"s.{c}") for c in (*PARTS, "n_countries", "last_landed_at"))).alias("was"))
    differs = [~F.col(c).eqNullSafe(F.coalesce(F.col(f"was.{c}"), F.lit(0))) for c in (*PARTS, "n_countries")]
    moved = ~F.col("last_landed_at").eqNullSafe(F.col("was.last_landed_at"))
    for change in differs:
        moved = moved | change
    rows = added.where(moved).drop("was").collect()  # one row for each year
    for row in rows:
        one = catalog.spark.createDataFrame([row], added.drop("was").schema).drop(S.period)
        jobs.put_year(catalog, table, row[S.period], one)
    catalog.spark.catalog.refreshTable(f"{jobs.LAYER}.{table}")


def yearly_reports_upkeep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream landed rows into the yearly averages and return these.

    The reports are changed before the panel they are taken from. After a stop in
    between, the batch comes again: years that have it are passed over, and
    merging it into the panel once more changes nothing.
    """
    folder, catalog = table_folder(spark, source_dir), LayeredCatalog(spark)
    variants = folder.read("name_variants")
    table = f"yearly_reports_{source_token(source_dir)}"
    ckpt = jobs._state_dir(catalog, table, "yearly_reports", source_dir)
    panel = f"{table}_panel_{ckpt[-8:]}"  # of this run of the stream only

    def apply(batch: DataFrame, batch_id: int) -> None:
        if catalog.fingerprint(jobs.LAYER, panel) == f"batch-{batch_id}":
            return
        reduced = jobs.latest_of_batch(batch, variants).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            stored = catalog.read(jobs.LAYER, panel) if catalog.exists(jobs.LAYER, panel) else None
            update_reports(catalog, table, year_changes(reduced, stored), batch_id, {jobs.CHECKPOINT_KEY: ckpt})
            jobs.merge_into_years(catalog, panel, reduced, f"batch-{batch_id}", {})
        finally:
            reduced.unpersist()

    jobs._run(jobs.valid_stream(spark, folder).writeStream.option("checkpointLocation", ckpt).foreachBatch(apply))
    return catalog.read(jobs.LAYER, table).select(
        S.period, "n_countries", *(mean_result(m, S.scale, f"avg_{m}") for m in S.measures), "last_landed_at")


YEARLY_REPORTS_UPKEEP_SQL = f"""
SELECT year, count(*) AS n_countries, {", ".join(f"{exact_mean_sql(m)} AS avg_{m}" for m in S.measures)},
       max(landed_at) AS last_landed_at
FROM ({jobs.PANEL_STREAM_UPSERT_SQL}) GROUP BY year
"""
