"""Operators on small panels built in the test: ties, gaps, empties."""

from __future__ import annotations

from pyspark.sql import functions as F

from rankwise.operators import curation, movers, reports

PANEL_DDL = ("year int, country string, happiness_rank int, happiness_score double, "
             "gdp_per_capita double, social_support double, health double, freedom double, "
             "generosity double, corruption double")


def panel_of(spark, rows):
    full = [(y, c, r, s, None, None, None, None, None, None) for y, c, r, s in rows]
    return spark.createDataFrame(full, PANEL_DDL)


def small_panel(spark):
    rows = []
    ranks = {"A": [1, 1, 2], "B": [2, 3, 1], "C": [3, 2, 3], "D": [4, None, 9], "E": [5, 5, 5]}
    for c, rs in ranks.items():
        for y, r in zip((2015, 2017, 2019), rs):
            if r is not None:
                rows.append((y, c, r, 10.0 - r))
    return panel_of(spark, rows)


def test_rank_delta_requires_every_panel_year(spark):
    p = small_panel(spark)
    got = {r["country"]: r["delta"] for r in movers.rank_delta(p, [2015, 2017, 2019]).collect()}
    assert got == {"A": -1, "B": 1, "C": 0, "E": 0}


def test_rank_delta_without_endpoint_is_empty_and_typed(spark):
    p = small_panel(spark).where("year <> 2019")
    out = movers.rank_delta(p, [2015, 2017])
    assert out.count() == 0
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["string", "int", "int", "int"]


def test_top_k_ties_break_by_name(spark):
    d = spark.createDataFrame([("Z", 3), ("A", 3), ("M", 3), ("B", 1), ("C", -2)], "country string, delta int")
    imp = [(r["position"], r["country"]) for r in movers.top_improvers(d, 2).collect()]
    assert imp == [(1, "A"), (2, "M")]
    dec = [(r["position"], r["country"]) for r in movers.top_decliners(d, 5).collect()]
    assert dec == [(1, "C"), (2, "B"), (3, "A"), (4, "M"), (5, "Z")]


def test_grouped_top_k_is_per_group(spark):
    d = spark.createDataFrame([("r1", "a", 1), ("r1", "b", 2), ("r2", "c", 0), ("r1", "c", 5)],
                              "region string, country string, delta int")
    got = [tuple(r) for r in movers.top_improvers(d, 2, by=["region"]).collect()]
    assert got == [("r1", 1, "c", 5), ("r1", 2, "b", 2), ("r2", 1, "c", 0)]


def test_frequent_leaders_counts_any_appearance(spark):
    p = small_panel(spark)
    got = [(r["country"], r["n_top5"]) for r in movers.frequent_leaders(p, 2, 8).collect()]
    assert got == [("A", 3), ("B", 2), ("C", 1)]


def test_top_ranked_is_a_filter_not_a_limit(spark):
    p = panel_of(spark, [(2015, "a", 1, 9.0), (2015, "b", 1, 8.0), (2015, "c", 3, 7.0)])
    assert reports.top_ranked_per_period(p, 1).count() == 2
    assert reports.top_by_score_per_period(p, 1).count() == 1


def test_rank_audit_counts_ties_and_gaps(spark):
    p = panel_of(spark, [(2015, "a", 1, 9.0), (2015, "b", 1, 8.0), (2015, "c", 4, 7.0)])
    r = reports.rank_audit(p).collect()[0]
    assert (r["n_rows"], r["min_rank"], r["max_rank"], r["n_distinct_ranks"], r["n_tied_rows"],
            r["n_missing_ranks"]) == (3, 1, 4, 2, 2, 2)


def test_curation_keeps_pick_order_and_repeats(spark):
    p = small_panel(spark)
    # Replies below are made up for the test.
    replies = spark.createDataFrame(
        [(1, "m1", '{"important_countries":["A","Z","A"," b"],"key_insights":["i1","i2"]}'),
         (2, "m2", "no json"), (3, "m1", None)],
        "reply_id bigint, model_name string, reply_text string")
    parsed = curation.parse_replies(replies)
    valid = [(r["reply_id"], r["position"], r["country"])
             for r in curation.validated_picks(parsed, p).orderBy("position").collect()]
    assert valid == [(1, 1, "A"), (1, 3, "A")]
    loose = {r["name"]: r["near_match"] for r in curation.unmatched_picks(parsed, p).collect()}
    assert loose == {"Z": False, " b": True}
    cur = curation.curate(parsed, p, replies)
    assert cur.count() == 3 and {r["selected_by"] for r in cur.collect()} == {"m1"}
    ins = [(r["rank"], r["insight"], r["llm_model"]) for r in
           curation.number_insights(parsed, replies).orderBy("rank").collect()]
    assert ins == [(1, "i1", "m1"), (2, "i2", "m1")]


def test_score_ranks_share_ties(spark):
    p = panel_of(spark, [(2015, "a", 3, 9.0), (2015, "b", 1, 9.0), (2015, "c", 2, 7.5), (2016, "a", 1, 1.0)])
    got = {(r["year"], r["country"]): (r["score_rank"], r["rank_gap"])
           for r in reports.score_rank_gaps(p).collect()}
    assert got == {(2015, "a"): (1, 2), (2015, "b"): (1, 0), (2015, "c"): (3, -1), (2016, "a"): (1, 0)}
