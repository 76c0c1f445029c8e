"""Quality audits of landed data, run before or beside conforming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankwise.functions.numbers import is_padded, is_readable
from rankwise.operators.conform import TRIMMED, canonical_names, read_values
from rankwise.sources.landing import period_column
from rankwise.spec import DEFAULT_SPEC, PanelSpec


def name_cleanup(unified: DataFrame, variants: DataFrame, directory: DataFrame,
                 spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per distinct landed name: the name, its cleaned form, how many
    landing rows carry it, and whether the cleaned name is a listed area.

    Names are counted first (combined map-side), so the variant and directory
    joins see one row per distinct name, never the hot name's many rows.
    """
    raw = spec.text_column(spec.entity)
    counts = (unified.where(F.col(raw).isNotNull())
              .groupBy(F.col(raw).alias("raw_name")).agg(F.count(F.lit(1)).alias("n_rows")))
    cleaned = canonical_names(counts, F.col("raw_name"), variants, "clean_name")
    listed = directory.select(F.col("country").alias("clean_name"), F.lit(True).alias("__listed"))
    return (cleaned.join(listed, "clean_name", "left")
            .select("raw_name", "clean_name", "n_rows",
                    F.coalesce(F.col("__listed"), F.lit(False)).alias("listed")))


def conform_rejects(unified: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Landing rows that conforming drops before deduplication, with reason.

    No name lookup is needed: only a null landed name gives a null name.
    """
    return (read_values(unified, spec).where(F.col("reason").isNotNull())
            .select(spec.period, "source_file", "landed_at",
                    spec.text_column(spec.entity), spec.text_column(spec.rank),
                    spec.text_column(spec.score), "reason"))


def duplicate_keys(unified: DataFrame, variants: DataFrame,
                   spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Keys delivered more than once among candidate rows.

    n_versions counts distinct (rank, score, factors) with nulls equal.
    Rows are first counted per (trimmed name, period, version), combined
    map-side, so a hot name never reaches a shuffle or the variant lookup as
    raw rows; the lookup runs on those counts, which are then merged per
    canonical key and version, and per key.
    """
    keys = [spec.entity, spec.period]
    version = [spec.rank, *spec.measures]
    cands = read_values(unified, spec).where(F.col("reason").isNull())
    per_name = cands.groupBy(TRIMMED, spec.period, *version).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"))
    named = canonical_names(per_name, F.col(TRIMMED), variants, spec.entity)
    per_version = named.groupBy(*keys, *version).agg(
        F.sum("n").alias("n"),
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"))
    per_key = per_version.groupBy(*keys).agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"))
    return per_key.where(F.col("n_rows") > 1).select(
        spec.entity, spec.period, "n_rows", "n_versions", "first_landed_at", "last_landed_at")


def numeric_parse_audit(unified: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per period and measure: rows, null texts, unreadable texts and padded
    readable texts.  One aggregate over all measures, then unpivoted."""
    measures = [spec.rank, *spec.measures]
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for m in measures:
        t = F.col(spec.text_column(m))
        aggs += [
            F.count(F.when(t.isNull(), True)).alias(f"{m}__null"),
            F.count(F.when(t.isNotNull() & ~is_readable(t), True)).alias(f"{m}__unreadable"),
            F.count(F.when(is_readable(t) & is_padded(t), True)).alias(f"{m}__padded"),
        ]
    wide = unified.groupBy(spec.period).agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"{m}__null").alias("n_null"),
                 F.col(f"{m}__unreadable").alias("n_unreadable"),
                 F.col(f"{m}__padded").alias("n_padded"))
        for m in measures]))
    return (wide.select(spec.period, "n_rows", stacked.alias("s"))
            .select(spec.period, "s.measure", "n_rows", "s.n_null", "s.n_unreadable", "s.n_padded"))


LAYOUT_CHECK_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("canonical_column", T.StringType()),
    T.StructField("raw_column", T.StringType()),
    T.StructField("present", T.BooleanType()),
    T.StructField("n_nonnull", T.LongType()),
])


def layout_check(spark: SparkSession, frames: list[DataFrame], layout_columns: DataFrame,
                 spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per layout-map row: whether the landing table holding that period's
    rows has the mapped column, and how many of the period's rows carry a
    non-null value in it.

    Each landing table is scanned once with one aggregate per period (row
    count plus a non-null count per mapped column it has).  Those small
    per-table counts are joined to the layout map.  A period found in no
    table is checked against every table's columns.
    """
    mapped = [r[0] for r in layout_columns.select("raw_column").distinct().collect()]
    counts = []
    for i, df in enumerate(frames):
        have = [c for c in mapped if c in df.columns]
        per = df.groupBy(period_column(df, spec).alias("year")).agg(
            F.count(F.lit(1)).alias("n"),
            *[F.count(F.col(f"`{c}`")).alias(f"c{j}") for j, c in enumerate(have)])
        stacked = F.explode(F.array(
            F.struct(F.lit(None).cast("string").alias("raw_column"), F.lit(None).cast("long").alias("nn")),
            *[F.struct(F.lit(c).alias("raw_column"), F.col(f"c{j}").alias("nn")) for j, c in enumerate(have)]))
        counts.append(per.select("year", F.lit(i).alias("t"), "n", stacked.alias("s"))
                      .select("year", "t", "n", "s.raw_column", "s.nn"))
    allc = counts[0]
    for c in counts[1:]:
        allc = allc.unionByName(c)
    # Tables holding each period, and per (period, column) the holders that have it.
    holders = allc.where(F.col("raw_column").isNull()).groupBy("year").agg(
        F.count_distinct("t").alias("n_tables"))
    found = allc.where(F.col("raw_column").isNotNull()).groupBy("year", "raw_column").agg(
        F.count_distinct("t").alias("n_have"), F.sum("nn").cast("long").alias("n_nonnull"))
    anywhere = spark.createDataFrame(
        [(c,) for c in sorted({c for df in frames for c in df.columns if c in mapped})],
        "raw_column string")
    lc = layout_columns.select(F.col(spec.period).cast("int").alias("year"),
                               "canonical_column", "raw_column").dropDuplicates()
    out = (lc.join(holders, "year", "left").join(found, ["year", "raw_column"], "left")
           .join(anywhere.withColumn("__any", F.lit(True)), "raw_column", "left"))
    present = F.when(F.col("n_tables").isNull(), F.coalesce(F.col("__any"), F.lit(False))) \
        .otherwise(F.coalesce(F.col("n_have"), F.lit(0)) == F.col("n_tables"))
    return out.select("year", "canonical_column", "raw_column", present.alias("present"),
                      F.coalesce(F.col("n_nonnull"), F.lit(0)).cast("long").alias("n_nonnull"))
