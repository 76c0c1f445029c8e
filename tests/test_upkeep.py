"""Stored curation, region refresh, old table versions, as-of values and report upkeep
over several runs: what must stay, what must go, and what a stop leaves behind."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F
from rankwise.operators.reports import avg_score_per_period
from rankwise.plans import curation
from rankwise.session import source_token
from rankwise.sources.catalog import LayeredCatalog
from rankwise.sources.landing import LANDING_TABLES, TableFolder
from rankwise.spec import DEFAULT_SPEC as S
from rankwise.streaming import upkeep
from tests.compare import assert_same
from tests.conftest import duck


def leader_model(fails: str = "", stops: str = ""):
    """A fake chat model made up for the test: picks a leader of its prompt. It fails for
    prompts that contain ``fails`` and gives an unreadable reply for ``stops``."""
    def model(messages, max_tokens):
        prompt = messages[0]["content"]
        if fails and fails in prompt:
            raise RuntimeError("service unavailable")
        names = next((json.loads(x[x.index("["):]) for x in prompt.splitlines() if x.startswith("often_top_five")), [])
        text = "no idea" if stops and stops in prompt else json.dumps({"important_countries": names[:1], "key_insights": ["one"]})
        return {"choices": [{"message": {"content": text}, "finish_reason": "stop"}]}
    return model


def test_one_absurd_score_stops_no_mean(spark):
    rows = [(2015, "a", 1, 5.125), (2015, "b", 2, 6.126), (2016, "a", 1, 1e20), (2016, "b", 2, 4.0), (2017, "a", 1, 1e300), (2018, "a", 1, -2e6), (2018, "b", 1, 0.001)]
    df = spark.createDataFrame(rows, f"{S.period} int, {S.entity} string, {S.rank} int, {S.score} double")
    assert dict(avg_score_per_period(df).collect()) == {2015: 5.626, 2016: 5e19, 2017: 1e300, 2018: -1e6}


def test_unreadable_replies_curate_nothing(spark, sf_tiny, tmp_path):
    assert curation.curation_from_replies(spark, sf_tiny).count() > 0
    for name in (*LANDING_TABLES, "name_variants", "layout_columns"):
        os.symlink(f"{sf_tiny}/{name}.parquet", tmp_path / f"{name}.parquet")
    replies = TableFolder(spark, sf_tiny).read("model_replies").withColumn("reply_text", F.lit("no idea"))
    replies.write.parquet(f"{tmp_path}/model_replies.parquet")
    assert curation.curation_from_replies(spark, str(tmp_path)).count() == 0


def test_unused_versions_go_and_everything_else_stays(spark, scratch):
    catalog = LayeredCatalog(spark)
    places = []
    for n in range(4):
        catalog.publish(spark.range(n + 1), "gold", "versions_test", "Numbers")
        places.append(catalog.location("gold", "versions_test").removeprefix("file:"))
    base = os.path.dirname(places[0])
    spark.sql(f"CREATE TABLE gold.versions_reader (id BIGINT) USING parquet LOCATION '{places[1]}'")
    spark.range(3).write.parquet(f"{base}/v1_0123abcd")  # complete, but of another run
    os.makedirs(f"{base}/v2_0123abcd/_temporary")  # still being written
    os.makedirs(f"{base}/notes")
    assert [os.path.basename(p) for p in catalog.unused_versions("gold", "versions_test")] == sorted(
        ["v1_0123abcd", *(os.path.basename(places[n]) for n in (0, 2))])
    assert {os.path.basename(p) for p in catalog.remove_unused("gold", "versions_test")} == {os.path.basename(places[n]) for n in (0, 2)}
    assert [os.path.exists(p) for p in places] == [False, True, False, True]
    assert all(os.path.exists(f"{base}/{n}") for n in ("v1_0123abcd", "v2_0123abcd", "notes"))
    assert catalog.remove_unused("gold", "versions_test") == []
    assert (catalog.read("gold", "versions_test").count(), spark.table("gold.versions_reader").count()) == (4, 2)


def test_reports_follow_deliveries_over_several_runs(spark, odd_dir, tmp_path):
    folder = TableFolder(spark, odd_dir)
    for name in ("name_variants", "layout_columns"):
        folder.read(name).write.parquet(f"{tmp_path}/{name}.parquet")
    late = F.pmod(F.xxhash64("source_file", "landed_at"), F.lit(3))
    for part in (2, 0, 1):
        for name in LANDING_TABLES:
            rows = folder.read(name).where(late == part)
            if part == 1:  # the last run changes two years only
                rows = rows.where(F.col("source_file").isin("2016.csv", "2019.csv"))
            rows.write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
        table = f"streams.yearly_reports_{source_token(str(tmp_path))}"
        before = {r["year"]: r["batch"] for r in spark.table(table).collect()} if part != 2 else {}
        con = duck(str(tmp_path))
        for name in LANDING_TABLES + ("name_variants", "layout_columns"):
            con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{tmp_path}/{name}.parquet/*.parquet')")
        assert_same(upkeep.yearly_reports_upkeep(spark, str(tmp_path)), con, upkeep.YEARLY_REPORTS_UPKEEP_SQL)
        after = {r["year"]: r["batch"] for r in spark.table(table).collect()}
    assert {y for y in after if after[y] != before[y]} == {2016, 2019}
    # A batch that comes again after a stop is not added twice.
    catalog, name = LayeredCatalog(spark), table.split(".")[1]
    stored = spark.table(table)
    held = sorted(map(str, stored.collect()))
    upkeep.update_reports(catalog, name, stored.where("year = 2016").drop("batch"), after[2016], {})
    assert sorted(map(str, spark.table(table).collect())) == held
