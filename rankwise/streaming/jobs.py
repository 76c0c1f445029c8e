"""Structured Streaming jobs over the landing and reply tables.

Each job reads its tables as file streams, keeps progress in a checkpoint
under the session's checkpoint folder, and runs with ``availableNow`` (process
everything present, then stop).  Rerunning a job resumes from its checkpoint;
output is exactly-once:

* append-only results go to the built-in file sink, whose commit log makes a
  replayed batch invisible twice;
* daily arrivals keep their counts in the state store (one row per file and
  day) and publish complete tables through ``LayeredCatalog.publish``;
* the upserted panel keeps no state: each batch is reduced to one row per area
  and year and merged with the stored rows, so merging a batch twice changes
  nothing.

No watermark is used: late rows are never dropped.

State and output folders are keyed by the source folder, so streams over
different inputs never mix.
"""

from __future__ import annotations

import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.operators.conform import TRIMMED, canonical_names, keep_first, latest_first, read_values, silver_order
from rankwise.operators.curation import PARSED, parse_replies
from rankwise.plans.common import CLEANED_ROWS_SQL, RAW_UNIFIED_SQL, table_folder
from rankwise.plans.curation import PARSED_REPLIES_SQL
from rankwise.session import checkpoint_root, source_token, warehouse_root
from rankwise.sources.catalog import FINGERPRINT_KEY, LayeredCatalog
from rankwise.sources.landing import LANDING_TABLES, TableFolder, load_layout, unify
from rankwise.spec import DEFAULT_SPEC

S = DEFAULT_SPEC
LAYER = "streams"
CHECKPOINT_KEY = "rankwise.checkpoint"
# Input files of one table that a micro-batch takes at most.
FILES_PER_TRIGGER = 10_000


def stream_path(folder: TableFolder, name: str) -> str:
    """A path the file stream source accepts for ``<name>.parquet``, whether
    it is one file or a folder of files: the last character as a one-letter
    glob class (a glob may name files; a plain path must be a folder)."""
    p = folder.path(name)
    return f"{p[:-1]}[{p[-1]}]"


def read_stream(spark: SparkSession, folder: TableFolder, name: str,
                files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    schema = folder.read(name).schema
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(stream_path(folder, name)))


def _dirs(spark: SparkSession, job: str, source_dir: str) -> tuple[str, str]:
    token = source_token(source_dir)
    return (f"{checkpoint_root(spark)}/{job}/{token}",
            f"{warehouse_root(spark)}/_streams/{job}/{token}")


def _state_dir(catalog: LayeredCatalog, table: str, job: str, source_dir: str) -> str:
    """Checkpoint folder of a stream that publishes catalog table ``table``.

    The folder is recorded on the table, so state and output stay paired: an
    existing table resumes its stream; a missing table (for example a new
    session catalog) starts a fresh checkpoint and rebuilds the table.
    """
    known = catalog.property(LAYER, table, CHECKPOINT_KEY)
    if known:
        return known
    root, _ = _dirs(catalog.spark, job, source_dir)
    return f"{root}/{uuid.uuid4().hex}"


def _run(writer) -> None:
    """Process everything present, however long it takes, then stop."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def landing_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the three landing tables into one unified raw table (file sink,
    exactly-once) and return it.  Equals the batch unification."""
    folder = table_folder(spark, source_dir)
    layout = load_layout(folder.read("layout_columns"))
    streams = [read_stream(spark, folder, t) for t in LANDING_TABLES]
    unified = unify(streams, layout)
    ckpt, out = _dirs(spark, "landing_unified", source_dir)
    _run(unified.writeStream.format("parquet").option("checkpointLocation", ckpt).option("path", out))
    return LayeredCatalog(spark).attach(LAYER, f"landing_unified_{source_token(source_dir)}", out, unified.schema,
                                        "Streamed landing rows in common text columns")


def landing_arrivals_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream landed rows into counts per source file and UTC landing day
    (one-day tumbling windows of ``landed_at``), late rows included."""
    folder = table_folder(spark, source_dir)
    rows = None
    for t in LANDING_TABLES:
        s = read_stream(spark, folder, t).select("source_file", "landed_at")
        rows = s if rows is None else rows.unionByName(s)
    counts = (rows.groupBy("source_file", F.window("landed_at", "1 day").alias("w"))
              .agg(F.count(F.lit(1)).alias("n_rows"))
              .select("source_file", utc_date(F.col("w.start")).alias("landed_date"), "n_rows"))
    table = f"arrivals_daily_{source_token(source_dir)}"
    catalog = LayeredCatalog(spark)
    ckpt = _state_dir(catalog, table, "landing_arrivals_daily", source_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        catalog.publish(batch, LAYER, table, "Landed rows per source file and UTC landing day",
                        fingerprint=f"batch-{batch_id}", properties={CHECKPOINT_KEY: ckpt})

    _run(counts.writeStream.outputMode("complete").option("checkpointLocation", ckpt)
         .foreachBatch(publish))
    return catalog.read(LAYER, table)


def latest_rows(rows: DataFrame, name: str = S.entity) -> DataFrame:
    """One row per name and year: the latest landed, ties broken by the conforming order."""
    order = [latest_first(), *silver_order()]
    return keep_first(rows, [name, S.period], order, [S.rank, *S.measures, "landed_at"])


def put_year(catalog: LayeredCatalog, table: str, year: int, rows: DataFrame) -> None:
    """Write one year of a table into a fresh folder and point its partition there."""
    folder = f"{catalog.location(LAYER, table)}/{S.period}={year}/v{time.time_ns()}_{uuid.uuid4().hex[:8]}"
    rows.write.parquet(folder)
    partition = f"ALTER TABLE {catalog.table_name(LAYER, table)} {{}} PARTITION ({S.period}={year})"
    catalog.spark.sql(f"{partition.format('ADD IF NOT EXISTS')} LOCATION '{folder}'")
    catalog.spark.sql(f"{partition.format('')} SET LOCATION '{folder}'")


def merge_into_years(catalog: LayeredCatalog, table: str, updates: DataFrame,
                     fingerprint: str, properties: dict[str, str]) -> None:
    """Upsert ``updates`` into a table partitioned by year, rewriting only the
    years they touch.

    Each touched year is merged (the latest of the stored and the updated row
    per area) into a fresh folder, and the year's partition is
    repointed to it; other years keep their files.  The years touched by one
    batch are few (bounded by the number of periods) and read to the driver.
    Replaying a batch repeats the same merge, so the result is unchanged.
    """
    spark = catalog.spark
    if not catalog.exists(LAYER, table):
        catalog.publish(updates, LAYER, table, UPSERT_COMMENT, partition_by=[S.period],
                        fingerprint=fingerprint, properties=properties)
        return
    qualified = catalog.table_name(LAYER, table)
    years = sorted(r[0] for r in updates.select(S.period).distinct().collect())
    for year in years:
        fresh = updates.where(F.col(S.period) == year)
        stored = catalog.read(LAYER, table).where(F.col(S.period) == year)
        merged = latest_rows(stored.select(*fresh.columns).unionByName(fresh)).select(
            *[c for c in fresh.columns if c != S.period])
        put_year(catalog, table, year, merged)
    spark.sql(f"ALTER TABLE {qualified} SET TBLPROPERTIES ('{FINGERPRINT_KEY}' = '{fingerprint}')")
    spark.catalog.refreshTable(f"{LAYER}.{table}")


UPSERT_COMMENT = "Panel maintained by upserting streamed landing rows, partitioned by year"


def valid_stream(spark: SparkSession, folder: TableFolder) -> DataFrame:
    """Streamed landing rows that pass the conforming rules, with values read and the name trimmed."""
    layout = load_layout(folder.read("layout_columns"))
    streams = [read_stream(spark, folder, t) for t in LANDING_TABLES]
    return read_values(unify(streams, layout)).where(F.col("reason").isNull()).select(
        TRIMMED, S.period, S.rank, *S.measures, "landed_at")


def latest_of_batch(batch: DataFrame, variants: DataFrame) -> DataFrame:
    """One row per area and year of a batch. It is first reduced per landed name, so the
    variant lookup sees one row per name and year however often an area is delivered."""
    named = canonical_names(latest_rows(batch, TRIMMED), F.col(TRIMMED), variants, S.entity)
    return latest_rows(named).select(*S.columns, "landed_at")


def panel_stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge streamed landing rows into a stored panel keyed by (area, year):
    the latest landed row wins, ties broken by the conforming order. Each batch
    is reduced and then merged into the years it touches.
    """
    folder = table_folder(spark, source_dir)
    variants = folder.read("name_variants")
    table = f"panel_upsert_{source_token(source_dir)}"
    catalog = LayeredCatalog(spark)
    ckpt = _state_dir(catalog, table, "panel_upsert", source_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        fp = f"batch-{batch_id}"
        if catalog.fingerprint(LAYER, table) == fp:
            return
        # Read once per year it touches.
        reduced = latest_of_batch(batch, variants).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            merge_into_years(catalog, table, reduced, fp, {CHECKPOINT_KEY: ckpt})
        finally:
            reduced.unpersist()

    _run(valid_stream(spark, folder).writeStream.option("checkpointLocation", ckpt).foreachBatch(merge))
    return catalog.read(LAYER, table).select(*S.columns, "landed_at")


def reply_stream_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse streamed replies: parsed ones flow to the parsed-reply table,
    unreadable and missing ones to the quarantine table (both exactly-once).
    Returns the quarantine."""
    folder = table_folder(spark, source_dir)
    parsed = parse_replies(read_stream(spark, folder, "model_replies"),
                           keep=["model_name", "requested_at", "reply_text"])
    good_ckpt, good_out = _dirs(spark, "replies_parsed", source_dir)
    bad_ckpt, bad_out = _dirs(spark, "replies_quarantine", source_dir)
    good = parsed.where(F.col("status") == PARSED)
    bad = parsed.where(F.col("status") != PARSED).select(
        "reply_id", "model_name", "requested_at", "status", "reply_text")
    _run(good.writeStream.format("parquet").option("checkpointLocation", good_ckpt).option("path", good_out))
    _run(bad.writeStream.format("parquet").option("checkpointLocation", bad_ckpt).option("path", bad_out))
    catalog, token = LayeredCatalog(spark), source_token(source_dir)
    catalog.attach(LAYER, f"replies_parsed_{token}", good_out, good.schema, "Streamed replies that could be read")
    return catalog.attach(LAYER, f"reply_quarantine_{token}", bad_out, bad.schema,
                          "Streamed replies that could not be read, with their status")


# ---- Expected-result SQL (DuckDB) ------------------------------------------

LANDING_STREAM_INGEST_SQL = RAW_UNIFIED_SQL

LANDING_ARRIVALS_DAILY_SQL = f"""
SELECT source_file, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_date, count(*) AS n_rows
FROM ({RAW_UNIFIED_SQL}) GROUP BY ALL
"""

PANEL_STREAM_UPSERT_SQL = f"""
SELECT year, country, happiness_rank, happiness_score, gdp_per_capita, social_support,
       health, freedom, generosity, corruption, landed_at
FROM ({CLEANED_ROWS_SQL}) WHERE reason IS NULL
QUALIFY row_number() OVER (
  PARTITION BY country, year
  ORDER BY landed_at DESC, happiness_rank, happiness_score DESC, gdp_per_capita NULLS LAST,
           social_support NULLS LAST, health NULLS LAST, freedom NULLS LAST,
           generosity NULLS LAST, corruption NULLS LAST) = 1
"""

REPLY_STREAM_QUARANTINE_SQL = f"""
SELECT reply_id, model_name, requested_at, status, reply_text
FROM ({PARSED_REPLIES_SQL}) p JOIN (SELECT reply_id, requested_at, reply_text FROM model_replies) r
USING (reply_id) WHERE status <> 'parsed'
"""
