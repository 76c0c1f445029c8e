"""Refreshing the panel from yearly CSV files, each with a header of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankwise.operators.conform import conform
from rankwise.sources.catalog import LayeredCatalog
from rankwise.sources.files import period_ingest
from rankwise.sources.landing import load_layout, unify
from rankwise.spec import DEFAULT_SPEC, PanelSpec


def refresh_from_files(spark: SparkSession, files_dir: str, layout_columns: DataFrame, variants: DataFrame,
                       spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Read ``<files_dir>/<year>.csv`` of every year in the layout map into the panel.

    Stores each file, unchanged under sanitized column names, as
    ``bronze.file_<year>`` and the panel conformed from these tables as
    ``silver.panel_from_files``, which is returned.  A rerun replaces them all.
    A missing file, and a missing column that the layout map names, stop the
    job with an error that names the year.
    """
    catalog, layout = LayeredCatalog(spark), load_layout(layout_columns, spec)
    years = sorted(layout)
    files = period_ingest(spark, files_dir, years, spec.period, as_text=True)
    stored = [catalog.publish(files[y], "bronze", f"file_{y}", f"Rows of the {y} ranking file as text") for y in years]
    rows = unify(stored, layout, spec, [{f"{y}.csv": 0} for y in years])
    return catalog.publish(conform(rows, variants, spec), "silver", "panel_from_files",
                           "Conformed panel of the yearly ranking files")
