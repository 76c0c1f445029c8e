"""Stored-table jobs, layout validation, partition pruning and stream reruns."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from rankwise.plans import layers
from rankwise.sources.catalog import LayeredCatalog
from rankwise.sources.landing import LANDING_TABLES, TableFolder
from rankwise.streaming import jobs as streams

OTHER = ("place_directory", "name_variants", "model_replies")


def _copy_folder(spark, src, dst, landing_filter=None, layout=None):
    folder = TableFolder(spark, src)
    for t in LANDING_TABLES:
        df = folder.read(t)
        df = df.where(landing_filter) if landing_filter is not None else df
        df.write.parquet(f"{dst}/{t}.parquet")
    for t in OTHER:
        folder.read(t).write.parquet(f"{dst}/{t}.parquet")
    (layout if layout is not None else folder.read("layout_columns")).write.parquet(
        f"{dst}/layout_columns.parquet")
    return dst


@pytest.fixture(scope="module")
def only_2015(spark, odd_dir):
    dst = tempfile.mkdtemp(prefix="rankwise-2015-")
    return _copy_folder(spark, odd_dir, dst, F.col("source_file") == "2015.csv")


@pytest.fixture(scope="module")
def broken_layout(spark, odd_dir):
    dst = tempfile.mkdtemp(prefix="rankwise-broken-")
    layout = TableFolder(spark, odd_dir).read("layout_columns").withColumn(
        "raw_column", F.when((F.col("year") == 2017) & (F.col("canonical_column") == "freedom"),
                             F.lit("Freedom_Index")).otherwise(F.col("raw_column")))
    return _copy_folder(spark, odd_dir, dst, layout=layout)


def test_bronze_writes_empty_tables_for_years_without_rows(spark, only_2015):
    got = {r["year"]: (r["table_name"], r["row_count"]) for r in layers.bronze_ingest(spark, only_2015).collect()}
    assert set(got) == {2015, 2016, 2017, 2018, 2019}
    assert got[2015][1] > 0 and all(got[y][1] == 0 for y in (2016, 2017, 2018, 2019))
    catalog = LayeredCatalog(spark)
    assert catalog.comment("bronze", "bronze_2015")
    assert "Happiness_Rank" in catalog.read("bronze", "bronze_2016").columns
    assert "Overall_rank" in catalog.read("bronze", "bronze_2019").columns


def test_publish_replaces_schema_and_skips_unchanged_inputs(spark):
    catalog = LayeredCatalog(spark)
    catalog.publish(spark.createDataFrame([(1, "a")], "x int, y string"), "scratch", "t", "first")
    second = catalog.publish(spark.createDataFrame([(2.5,)], "z double"), "scratch", "t", "second")
    assert second.columns == ["z"] and catalog.comment("scratch", "t") == "second"
    where = catalog.location("scratch", "t")
    catalog.publish(spark.createDataFrame([(9.0,)], "z double"), "scratch", "t", "third", fingerprint="f1")
    moved = catalog.location("scratch", "t")
    catalog.publish(spark.createDataFrame([(7.0,)], "z double"), "scratch", "t", "fourth", fingerprint="f1")
    assert catalog.location("scratch", "t") == moved != where
    assert [r[0] for r in catalog.read("scratch", "t").collect()] == [9.0]


def test_layered_rerun_changes_nothing(spark, odd_dir):
    first = sorted(map(tuple, layers.layered_refresh(spark, odd_dir).collect()))
    catalog = LayeredCatalog(spark)
    where = {t: catalog.location(layer, t) for layer, t, _ in first}
    second = sorted(map(tuple, layers.layered_refresh(spark, odd_dir).collect()))
    assert first == second and len(first) == 10
    assert {t: catalog.location(layer, t) for layer, t, _ in second} == where


def test_partitioned_panel_prunes_to_one_year(spark, odd_dir):
    counts = dict(map(tuple, layers.panel_partitioned_write(spark, odd_dir).collect()))
    one = layers.read_panel_year(spark, 2017)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2017" in plan
    assert one.count() == counts[2017]
    assert [f.dataType.simpleString() for f in one.schema.fields][:3] == ["int", "string", "int"]


def test_streams_read_folders_of_files(spark, only_2015):
    rows = streams.landing_stream_ingest(spark, only_2015)
    assert rows.select("year").distinct().collect()[0][0] == 2015
    days = streams.landing_arrivals_daily(spark, only_2015)
    assert days.agg(F.sum("n_rows")).collect()[0][0] == rows.count()


def test_stored_panel_is_reused_until_an_input_file_changes(spark, odd_dir):
    from rankwise.plans.common import materialized_panel
    from rankwise.session import source_token
    dst = _copy_folder(spark, odd_dir, tempfile.mkdtemp(prefix="rankwise-inputs-"))
    catalog = LayeredCatalog(spark)
    name = f"panel_{source_token(dst)}"
    first = materialized_panel(spark, dst).count()
    where = catalog.location("silver", name)
    assert materialized_panel(spark, dst).count() == first
    assert catalog.location("silver", name) == where
    # A late delivery lands as a new file: one invented area for 2015.
    late = TableFolder(spark, dst).read("landing_layout_a").limit(1).withColumn(
        "Country", F.lit("Newly Listed Area")).withColumn("Happiness_Rank", F.lit("7")).withColumn(
        "Happiness_Score", F.lit("5.5")).withColumn("source_file", F.lit("2015.csv"))
    late.write.mode("append").parquet(f"{dst}/landing_layout_a.parquet")
    again = materialized_panel(spark, dst)
    assert catalog.location("silver", name) != where
    assert again.where(F.col("country") == "Newly Listed Area").count() == 1
    assert again.count() == first + 1


def _partition_locations(spark, table):
    return {y: spark.sql(f"DESCRIBE FORMATTED streams.{table} PARTITION (year={y})")
            .where("col_name = 'Location'").collect()[0][1] for y in (2015, 2016, 2017, 2018, 2019)}


def test_upsert_rewrites_only_touched_years(spark, odd_dir):
    from rankwise.session import source_token
    from tests.compare import assert_same
    from tests.conftest import duck
    dst = _copy_folder(spark, odd_dir, tempfile.mkdtemp(prefix="rankwise-upsert-"))
    panel = streams.panel_stream_upsert(spark, dst)
    n = panel.count()
    table = f"panel_upsert_{source_token(dst)}"
    before = _partition_locations(spark, table)
    # A later delivery for 2016, invented for the test: one existing area
    # re-delivered with new values and one new area.
    existing = panel.where("year = 2016").orderBy("country").limit(1).collect()[0]["country"]
    base = (TableFolder(spark, dst).read("landing_layout_a").limit(1)
            .withColumn("source_file", F.lit("2016.csv"))
            .withColumn("landed_at", F.lit("2030-01-01 00:00:00").cast("timestamp"))
            .withColumn("Happiness_Rank", F.lit("4")).withColumn("Happiness_Score", F.lit("6.5")))
    later = (base.withColumn("Country", F.lit(existing))
             .unionByName(base.withColumn("Country", F.lit("Invented Late Area"))))
    later.write.mode("append").parquet(f"{dst}/landing_layout_a.parquet")
    after = streams.panel_stream_upsert(spark, dst)
    assert after.count() == n + 1
    assert after.where((F.col("country") == existing) & (F.col("year") == 2016)).collect()[0][
        "happiness_score"] == 6.5
    assert_same(after, duck(dst), streams.PANEL_STREAM_UPSERT_SQL)
    moved = _partition_locations(spark, table)
    assert moved[2016] != before[2016]
    assert all(moved[y] == before[y] for y in (2015, 2017, 2018, 2019))


def test_layered_refresh_follows_a_changed_variant_table(spark, sf_tiny, tmp_path):
    import os
    import shutil

    from rankwise.plans import layers

    for name in os.listdir(sf_tiny):
        if name.split(".")[0] in ("landing_layout_a", "landing_layout_b", "landing_layout_c", "layout_columns", "name_variants"):
            source = f"{sf_tiny}/{name}"
            # Contents only: the originals may be read-only.
            if os.path.isdir(source):
                shutil.copytree(source, tmp_path / name, copy_function=shutil.copyfile)
            else:
                shutil.copyfile(source, tmp_path / name)
    layers.layered_refresh(spark, str(tmp_path)).collect()
    spark.read.parquet(f"{sf_tiny}/name_variants.parquet").limit(0).toPandas().astype("string").to_parquet(tmp_path / "name_variants.parquet")
    layers.layered_refresh(spark, str(tmp_path)).collect()
    stored = spark.table("silver.panel").count()
    assert stored == layers.silver_conform(spark, str(tmp_path)).count()
    assert stored != layers.silver_conform(spark, sf_tiny).count()


def test_streamed_tables_are_named_and_follow_the_sink_log(spark, only_2015):
    from rankwise.session import source_token
    rows = streams.landing_stream_ingest(spark, only_2015)
    streams.reply_stream_quarantine(spark, only_2015)
    token = source_token(only_2015)
    assert spark.table(f"streams.landing_unified_{token}").count() == rows.count()
    assert "MetadataLogFileIndex" in rows._jdf.queryExecution().executedPlan().toString()
    replies = TableFolder(spark, only_2015).read("model_replies").count()
    assert spark.table(f"streams.replies_parsed_{token}").count() + spark.table(f"streams.reply_quarantine_{token}").count() == replies


def test_partitions_grow_with_the_input_and_the_session_keeps_its_number(spark):
    from rankwise.session import PARTITION_BYTES, enough_partitions
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    with enough_partitions(spark, 500 * PARTITION_BYTES + 1):
        assert spark.conf.get(name) == "501"
    with enough_partitions(spark, 10), pytest.raises(ValueError):
        assert spark.conf.get(name) == before
        with enough_partitions(spark, 600 * PARTITION_BYTES):
            raise ValueError
    assert spark.conf.get(name) == before
