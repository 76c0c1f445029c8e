"""Landing tables: yearly ranking files as they arrive, in several layouts.

Each landing table holds the rows of one or more yearly files.  A row's period
is the number in its ``source_file`` (``2015.csv`` -> 2015).  The
``layout_columns`` table says, per period, which landing column holds each
canonical measure.  Columns are always bound by name, never by position.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.spec import DEFAULT_SPEC, PanelSpec

LANDING_TABLES = ("landing_layout_a", "landing_layout_b", "landing_layout_c")


@dataclass
class TableFolder:
    """A folder holding one Parquet table per name, stored as ``<name>.parquet``."""

    spark: SparkSession
    root: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def landing(self) -> list[DataFrame]:
        return [self.read(t) for t in LANDING_TABLES]


def period_of_file(source_file: Column | str) -> Column:
    """The period named by a file: the first run of digits in its name."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(c, r"([0-9]+)", 1).try_cast("int")


def period_column(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> Column:
    """A frame's period: its own period column if present, else from the file."""
    if spec.period in df.columns:
        return F.col(spec.period).cast("int")
    return period_of_file("source_file")


def load_layout(layout_columns: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> dict[int, dict[str, str]]:
    """Read the layout map as ``{period: {canonical_column: raw_column}}``.

    Rows equal in period and canonical column are copies; two different raw
    columns for the same pair are an error.  The map is configuration, a
    handful of rows per period, and is read to the driver to build projections.
    """
    rows = (layout_columns.select(F.col(spec.period).cast("int").alias("p"),
                                  "canonical_column", "raw_column")
            .distinct().collect())
    layout: dict[int, dict[str, str]] = {}
    for r in rows:
        per = layout.setdefault(r["p"], {})
        if per.get(r["canonical_column"], r["raw_column"]) != r["raw_column"]:
            raise ValueError(
                f"period {r['p']} maps {r['canonical_column']!r} to two columns")
        per[r["canonical_column"]] = r["raw_column"]
    return layout


def _mapped_text(df: DataFrame, period: Column, canonical: str,
                 layout: dict[int, dict[str, str]]) -> Column:
    """CASE over periods selecting the raw column mapped to ``canonical``.

    A period whose mapped column is absent from this frame raises at run time,
    naming period and column, as soon as a row of that period is read.
    """
    by_source: dict[str, list[int]] = {}
    for p in sorted(layout):
        raw = layout[p].get(canonical)
        if raw is None:
            key = f"!period {p} has no column mapped to {canonical}"
        elif raw not in df.columns:
            key = f"!period {p}: mapped column {raw} for {canonical} is missing"
        else:
            key = raw
        by_source.setdefault(key, []).append(p)
    expr = None
    for key, periods in by_source.items():
        value = F.raise_error(F.lit(key[1:])) if key.startswith("!") else F.col(f"`{key}`").cast("string")
        cond = period.isin(periods)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    missing = F.raise_error(F.concat(F.lit("no column map for period "),
                                     F.coalesce(period.cast("string"), F.lit("null"))))
    return missing if expr is None else expr.otherwise(missing)


def _passthrough(df: DataFrame) -> list[Column]:
    """``source_file`` and ``landed_at``, or typed nulls for frames without them."""
    return [F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c)
            for c, t in (("source_file", "string"), ("landed_at", "timestamp"))]


def first_number(name: str | None) -> int | None:
    """The first run of digits in a file name, as an int (driver side)."""
    digits = ""
    for ch in name or "":
        if ch in "0123456789":
            digits += ch
        elif digits:
            break
    return int(digits) if digits else None


def files_per_frame(frames: list[DataFrame]) -> list[dict[str, int]]:
    """Per frame: its source files and their row counts, in one job.

    Reads only the dictionary-encoded ``source_file`` column, combined
    map-side.  A source file is a yearly publication, so the driver gets one
    row per year, however many storage files hold its rows.
    """
    counts = None
    for i, df in enumerate(frames):
        c = df.groupBy("source_file").agg(F.count(F.lit(1)).alias("n")).withColumn("t", F.lit(i))
        counts = c if counts is None else counts.unionByName(c)
    rows = counts.collect()
    out: list[dict[str, int]] = [{} for _ in frames]
    for r in rows:
        out[r["t"]][r["source_file"]] = r["n"]
    return out


def files_identity(spark: SparkSession, paths: list[str]) -> str:
    """An identity of all storage files under ``paths``: it changes whenever one
    is added, removed or rewritten, so it can key results derived from them.

    Only the file listing is read (path, size and modification time), and it
    is reduced to one row before it reaches the driver.
    """
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    listed = spark.read.format("binaryFile").load(paths).agg(
        F.count(F.lit(1)), F.sum("length"), F.sum(mark)).first()
    return hashlib.sha1(repr([str(v) for v in listed]).encode("utf-8")).hexdigest()


def files_bytes(spark: SparkSession, paths: list[str]) -> int:
    """The size of all storage files under ``paths``, from their listing alone."""
    return spark.read.format("binaryFile").load(paths).agg(F.sum("length")).first()[0] or 0


def check_layout(frames: list[DataFrame], files: list[dict[str, int]],
                 layout: dict[int, dict[str, str]], spec: PanelSpec = DEFAULT_SPEC) -> None:
    """Fail, naming period and column, when a frame holding a period's rows
    lacks a column that the period's layout map names."""
    problems = []
    for df, fmap in zip(frames, files):
        if spec.period not in df.columns:
            problems += [f"source file {f!r} names no year" for f in sorted(map(str, fmap))
                         if first_number(f) is None]
        for p in sorted({first_number(f) for f in fmap} - {None}):
            if p not in layout:
                problems.append(f"year {p}: no layout map")
                continue
            for canonical in spec.mapped:
                raw = layout[p].get(canonical)
                if raw is None:
                    problems.append(f"year {p}: no column mapped to {canonical}")
                elif raw not in df.columns:
                    problems.append(f"year {p}: column {raw} ({canonical}) is missing")
    if problems:
        raise ValueError("landing layout check failed: " + "; ".join(problems))


def _known_projection(df: DataFrame, fmap: dict[str, int], layout: dict[int, dict[str, str]],
                      spec: PanelSpec) -> list[Column]:
    """Projection of a frame whose files (hence periods) are known and valid.

    The period is a literal lookup by file name; a canonical column is a
    plain column reference when all the frame's periods map it to the same
    raw column, else a CASE on the period.
    """
    by_file = {f: first_number(f) for f in fmap}
    periods = sorted(set(by_file.values()) - {None})
    if spec.period in df.columns:
        period = F.col(spec.period).cast("int")
    elif len(periods) == 1 and None not in by_file.values():
        period = F.lit(periods[0])
    else:
        pairs = [x for f, p in sorted(by_file.items()) if p is not None for x in (F.lit(f), F.lit(p))]
        period = (F.try_element_at(F.create_map(*pairs), F.col("source_file")) if pairs
                  else F.lit(None).cast("int"))
    cols = [period.alias(spec.period), *_passthrough(df)]
    for canonical in spec.mapped:
        raws = {layout[p][canonical] for p in periods}
        if len(raws) == 1:
            value = F.col(f"`{raws.pop()}`").cast("string")
        elif not raws:
            value = F.lit(None).cast("string")
        else:
            value = None
            for p in periods:
                branch = F.col(f"`{layout[p][canonical]}`").cast("string")
                value = (F.when(period == p, branch) if value is None
                         else value.when(period == p, branch))
        cols.append(value.alias(spec.text_column(canonical)))
    return cols


def unify(frames: list[DataFrame], layout: dict[int, dict[str, str]],
          spec: PanelSpec = DEFAULT_SPEC, files: list[dict[str, int]] | None = None) -> DataFrame:
    """Stack landing frames into common text columns, without cleaning.

    Output: period, source_file, landed_at and one ``*_text`` column per
    canonical measure, each the unchanged text of its mapped column.  Every
    row is kept, repeats included.  Each frame is one projection, and the
    union adds no shuffle.

    With ``files`` (from ``files_per_frame``; batch inputs) the layout is
    checked up front and each projection is plain column references.
    Without it (streams) the period is read from each row's file name and
    every mapped column is a CASE on the period that raises, naming period
    and column, if a row's period maps to a column the frame lacks.
    """
    if files is not None:
        check_layout(frames, files, layout, spec)
    parts = []
    for i, df in enumerate(frames):
        if files is not None:
            parts.append(df.select(*_known_projection(df, files[i], layout, spec)))
            continue
        period = period_column(df, spec)
        cols = [period.alias(spec.period), *_passthrough(df)]
        for canonical in spec.mapped:
            cols.append(_mapped_text(df, period, canonical, layout).alias(spec.text_column(canonical)))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_unified(folder: TableFolder, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The three landing tables as one table of common text columns."""
    layout = load_layout(folder.read("layout_columns"), spec)
    frames = folder.landing()
    return unify(frames, layout, spec, files_per_frame(frames))
