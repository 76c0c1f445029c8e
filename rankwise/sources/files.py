"""Reading yearly ranking files from a landing folder (CSV)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankwise.functions.names import sanitize_columns


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             as_text: bool = False) -> DataFrame:
    """Read a CSV file, or a folder of its parts, each with a header row.

    Without a schema, column types are inferred (an extra pass over the
    file); pass a schema to skip inference on large inputs.  With ``as_text``
    every value stays the text it was: quoted values may hold line breaks and
    doubled quotes, and ``""`` is an empty text while nothing is null.  Such a
    part is read by one task, since only its start tells what is quoted.
    """
    reader = spark.read.option("header", True)
    if as_text:
        # The reader hands out this mark for a value of no characters, and "" for a quoted one.
        reader = reader.options(multiLine=True, escape='"', nullValue="\x00null\x00")
    elif schema is None:
        reader = reader.option("inferSchema", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def period_ingest(spark: SparkSession, root: str, periods: list[int | str],
                  period_column: str = "year", as_text: bool = False) -> dict[int, DataFrame]:
    """One raw frame per period from ``<root>/<period>.csv``.

    Each file is read on its own (layouts differ between periods, and one
    read across layouts would bind columns by position), its column names
    are sanitized, and the period is added as an integer column.  Every row
    and column is kept.  A missing file is an error that names the period.
    """
    out = {}
    for p in periods:
        path = f"{root.rstrip('/')}/{p}.csv"
        try:
            df = sanitize_columns(csv_scan(spark, path, as_text=as_text))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            raise FileNotFoundError(f"no ranking file for {period_column} {p}: {path}") from error
        out[int(p)] = df.withColumn(period_column, F.lit(int(p)))
    return out
