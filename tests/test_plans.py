"""Physical plan checks: JVM-only expressions, shuffle counts, pushdown, top-k."""

from __future__ import annotations

import re

from rankwise.plans import regions, reports
from rankwise.plans.common import panel_from_landing

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_reduces_rows_before_the_name_lookup(spark, sf_small):
    plan = plan_of(panel_from_landing(spark, sf_small))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^,]+),", plan)
    # The per-name shuffle and the list of spellings stand in both parts of the union; only spelled names are shuffled by country.
    assert [e.split("#")[0] for e in exchanges] == ["trimmed_name", "trimmed_name", "country", "trimmed_name", "trimmed_name"], plan
    assert plan.count("partial_min") == 3
    # The lookup join's streamed side is the per-name aggregate, not the scan.
    join = plan[plan.index("HashJoin"):]
    assert join.index("SortAggregate") < join.index("Scan parquet"), plan


def test_scans_prune_columns(spark, sf_small):
    plan = plan_of(reports.avg_score_per_year(spark, sf_small))
    assert "Region" not in plan and "Sample_Size" not in plan and "Interval_high" not in plan


def test_top_k_is_bounded_before_any_single_partition_step(spark, sf_small):
    plan = plan_of(reports.top_improvers(spark, sf_small))
    assert "TakeOrderedAndProject" in plan
    grouped = plan_of(regions.region_top_improvers(spark, sf_small))
    assert "WindowGroupLimit" in grouped
