"""Every job with expected-result SQL matches DuckDB over the same tables.

The odd tables carry nulls, repeated rows and repeated keys; the sf0.001
tables are a clean small scale.  Rows are compared as multisets with exact
values (means are computed exactly on both sides).
"""

from __future__ import annotations

import pytest

from rankwise.plans import curation, reports
from tests.compare import assert_same
from tests.conftest import duck


SMALL = ["top10_per_year", "avg_score_per_year", "rank_delta", "top_improvers",
         "region_prompt_payload", "reply_parse", "curation_from_replies", "panel_profile"]


def test_sorted_reports_come_back_in_order(spark, odd_dir):
    con = duck(odd_dir)
    assert_same(reports.top10_per_year(spark, odd_dir), con, reports.TOP10_PER_YEAR_SQL, ordered=True)
    assert_same(reports.rankings_over_time(spark, odd_dir), con, reports.RANKINGS_OVER_TIME_SQL,
                ordered=True)
    assert_same(reports.top_improvers(spark, odd_dir), con, reports.TOP_IMPROVERS_SQL, ordered=True)
    assert_same(curation.insights_list(spark, odd_dir), con, curation.INSIGHTS_LIST_SQL, ordered=True)
