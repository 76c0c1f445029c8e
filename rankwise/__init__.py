"""rankwise: Spark-native analytics for ranked panel data.

A panel holds one row per entity and period (for example an area and a year)
with a published rank, a score and a set of factor values.  The package loads
periodic landing files whose layouts drift, conforms them into one clean,
deduplicated panel, derives report tables, movers and leaders, and runs
model-assisted curation over the panel, all as Spark DataFrame jobs.

Layout:

* ``rankwise.spec``       -- column names of a panel (``PanelSpec``).
* ``rankwise.sources``    -- landing tables, layered catalog tables, CSV.
* ``rankwise.functions``  -- column expressions: number parsing, exact rounded
  means, name cleaning, reply parsing.
* ``rankwise.operators``  -- DataFrame -> DataFrame operators.
* ``rankwise.plans``      -- end-to-end jobs that read a folder of tables and
  return a DataFrame (the query catalogue).
* ``rankwise.streaming``  -- Structured Streaming jobs over the landing and
  reply tables.
"""

from rankwise.spec import PanelSpec, DEFAULT_SPEC

__all__ = ["PanelSpec", "DEFAULT_SPEC"]
