"""Conforming landed rows into the panel.

Steps, in order (order matters: aliases can create duplicates, and invalid
rows must go before a survivor is chosen):

1. ``clean_rows``: trim the name of U+0020 spaces, replace variant spellings
   by their canonical name (exact, case-sensitive), read rank and measures
   from text, and label each row with the first rule it breaks, if any.
2. ``candidates`` / ``rejects``: split on that label.
3. ``first_per_entity``: keep one row per (entity, period): lowest rank, then
   highest score, then lowest factors in column order, nulls last.

The survivor is chosen with ``min(struct(order keys..., values...))`` grouped
by the key.  That is an aggregate, so Spark combines rows map-side before the
shuffle: a key that holds a large share of all rows (one area reported many
times a year) costs one row per map partition in the shuffle, not a hot task.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwise.functions.numbers import parse_measures, parse_rank, trim_spaces
from rankwise.spec import DEFAULT_SPEC, PanelSpec

REJECT_REASONS = ("missing_country", "missing_score", "missing_rank", "rank_below_1")


def canonical_names(df: DataFrame, name_col: Column, variants: DataFrame,
                    out: str) -> DataFrame:
    """Add ``out``: ``name_col`` trimmed of spaces, then replaced by its
    canonical spelling where it equals a variant exactly.

    A left equi-join on the trimmed name: the planner broadcasts the variant
    table only when its measured size is under the broadcast threshold, and
    otherwise shuffles both sides (adaptive execution splits a hot name).
    Variants are unique, so no row is multiplied.
    """
    key = "__trimmed_name"
    v = variants.select(F.col("variant").alias(key), F.col("canonical").alias("__canonical"))
    joined = df.withColumn(key, trim_spaces(name_col)).join(v, key, "left")
    return (joined.withColumn(out, F.coalesce(F.col("__canonical"), F.col(key)))
            .drop(key, "__canonical"))


TRIMMED = "trimmed_name"


def map_columns(df: DataFrame, mapping: dict[str, str], period: int | str | None = None) -> DataFrame:
    """Rename raw columns to canonical names in one projection.

    ``mapping`` is ``{raw_column: canonical_column}``; other columns are kept.
    A raw column missing from the frame is an error that names it (and the
    period, when given), instead of a silent no-op rename.
    """
    missing = [raw for raw in mapping if raw not in df.columns]
    if missing:
        where = f"period {period}: " if period is not None else ""
        raise ValueError(f"{where}mapped columns missing: {', '.join(missing)}")
    return df.select(*[F.col(f"`{c}`").alias(mapping.get(c, c)) for c in df.columns])


def tag_period(df: DataFrame, period: int, name: str = "year") -> DataFrame:
    """Add the period as an integer literal column (it comes from the period
    list, not from the data), so filters on it prune whole inputs."""
    return df.withColumn(name, F.lit(int(period)))


def read_values(unified: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Landed rows with rank and measures read from text, the name trimmed of
    spaces (``trimmed_name``) and ``reason``, the first broken rule or null.

    No lookup is needed for the reason: a cleaned name is null exactly when
    the landed name is null (trimming and the variant lookup never give null).
    """
    values = {TRIMMED: trim_spaces(spec.text_column(spec.entity)),
              spec.rank: parse_rank(spec.text_column(spec.rank))}
    values.update({m: F.col("__measures")[i] for i, m in enumerate(spec.measures)})
    texts = [spec.text_column(m) for m in spec.measures]
    read = unified.withColumn("__measures", parse_measures(texts, spec.scale)).withColumns(values).drop("__measures")
    reason = (F.when(F.col(TRIMMED).isNull(), F.lit("missing_country"))
              .when(F.col(spec.score).isNull(), F.lit("missing_score"))
              .when(F.col(spec.rank).isNull(), F.lit("missing_rank"))
              .when(F.col(spec.rank) < 1, F.lit("rank_below_1")))
    return read.withColumn("reason", reason)


def clean_rows(unified: DataFrame, variants: DataFrame,
               spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Landed rows with the ten panel columns read from their texts.

    Keeps the period, ``source_file``, ``landed_at`` and text columns, and
    adds ``reason``: the first of missing_country, missing_score,
    missing_rank and rank_below_1 that applies, or null for a candidate row.
    This joins every row to the variant table; jobs that reduce rows first
    (``conform``, ``duplicate_keys``) look names up after reducing instead.
    """
    return canonical_names(read_values(unified, spec), F.col(TRIMMED), variants,
                           spec.entity).drop(TRIMMED)


def candidates(cleaned: DataFrame) -> DataFrame:
    """Rows that pass every rule (before deduplication)."""
    return cleaned.where(F.col("reason").isNull())


def rejects(cleaned: DataFrame) -> DataFrame:
    """Rows dropped for a missing value or a bad rank, with their reason."""
    return cleaned.where(F.col("reason").isNotNull())


class SortKey(NamedTuple):
    """A sort key from which column ``name`` can be read back, so that it needn't be kept beside it."""

    key: Column
    name: str
    value: Callable[[Column], Column]


def silver_order(spec: PanelSpec = DEFAULT_SPEC) -> list[SortKey]:
    """Sort keys, ascending, of the deduplication order: lowest rank, highest
    score, then lowest factors in column order with nulls last.

    Factors are finite or null; NaN, which sorts after all numbers, stands for null."""
    nan = F.lit(float("nan"))
    return [SortKey(F.col(spec.rank), spec.rank, lambda k: k), SortKey(-F.col(spec.score), spec.score, lambda k: -k),
            *(SortKey(F.coalesce(F.col(f).cast("double"), nan), f, lambda k: F.when(~F.isnan(k), k)) for f in spec.factors)]


def latest_first() -> SortKey:
    """The sort key that puts the latest landing time first."""
    return SortKey(-F.unix_micros("landed_at"), "landed_at", lambda k: F.timestamp_micros(-k))


def keep_first(df: DataFrame, keys: list[str], order: list[Column | SortKey],
               values: list[str], among: Column | None = None) -> DataFrame:
    """One row per ``keys``: the values of the row that sorts first by ``order``.

    With ``among``, only rows that meet it count, and keys without one are left out.
    Unlike a filter before it, this does not compute the columns of the condition
    twice, which counts where they are read from text.

    Implemented as a grouped ``min`` over a struct of the order keys followed
    by the values, so ties on every order key resolve by the values and
    identical rows collapse to one.  Partial aggregation runs before the
    shuffle.  Spark sorts the rows for it, so they are made narrow first: a
    value that a ``SortKey`` holds isn't carried a second time.
    """
    fields, found = [], {}
    for i, o in enumerate(order):
        fields.append((o.key if isinstance(o, SortKey) else o).alias(f"__o{i}"))
        if isinstance(o, SortKey):
            found[o.name] = o.value(F.col(f"__best.__o{i}"))
    for i, v in enumerate(values):
        if v not in found:
            fields.append(F.col(v).alias(f"__v{i}"))
            found[v] = F.col(f"__best.__v{i}")
    row = F.struct(*fields)
    narrow = df.select(*keys, (row if among is None else F.when(among, row)).alias("__row"))
    best = narrow.groupBy(*keys).agg(F.min("__row").alias("__best"))
    if among is not None:
        best = best.where(F.col("__best").isNotNull())
    return best.select(*keys, *[found[v].alias(v) for v in values])


def first_per_entity(unified: DataFrame, variants: DataFrame, at: list[str], order: list[Column | SortKey],
                     values: list[str], spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Of the valid landed rows of each entity and ``at``, the one that sorts first by ``order``.

    Two-level deduplication: first per trimmed name, which collapses an area's
    repeated deliveries map-side before any join; then per canonical name, which
    merges variant spellings.  Keeping the first row is associative, so this equals
    one deduplication after a row-level lookup, and the lookup never sees a hot
    name's raw rows.  Only names that the variant table holds can merge with
    another one: all others are final after the first level and aren't shuffled,
    sorted and held in memory again.
    """
    # Null names are never valid. Said here, both parts below read one shuffle instead of making two.
    per_name = keep_first(read_values(unified, spec), [TRIMMED, *at], order, values,
                          among=F.col("reason").isNull()).where(F.col(TRIMMED).isNotNull())
    spelled = variants.select(F.explode(F.array("variant", "canonical")).alias(TRIMMED)).distinct()
    looked_up = per_name.join(spelled.withColumn("__spelled", F.lit(True)), TRIMMED, "left")
    final = looked_up.where(F.col("__spelled").isNull()).withColumnRenamed(TRIMMED, spec.entity)
    named = canonical_names(looked_up.where(F.col("__spelled").isNotNull()), F.col(TRIMMED), variants, spec.entity)
    columns = [spec.entity, *at, *[v for v in values if v not in at]]
    return final.select(*columns).unionByName(keep_first(named, [spec.entity, *at], order, values).select(*columns))


def conform(unified: DataFrame, variants: DataFrame,
            spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Conform unified landing rows into the panel (see ``first_per_entity``)."""
    return first_per_entity(unified, variants, [spec.period], silver_order(spec), [spec.rank, *spec.measures],
                            spec).select(*spec.columns)
