"""Column functions: number reading, exact means, names and reply parsing."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from rankwise.functions.means import mean_parts, mean_result
from rankwise.functions.names import sanitize_columns, sanitize_name
from rankwise.functions.numbers import is_padded, is_readable, parse_measure, parse_rank
from rankwise.operators.curation import parse_replies


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


NUMBER_CASES = [
    (" 7.12345 ", 7.123), ("0.5005", 0.501), ("2.0004999999999999", 2.0), ("6", 6.0),
    ("1e3", 1000.0), (".5", 0.5), ("1.", 1.0), ("+2.5", 2.5), ("-0.0004", 0.0),
    ("-0.0005", -0.001), ("5.0092997550964355", 5.009), ("", None), ("N/A", None),
    ("NaN", None), ("Infinity", None), ("inf", None), (".", None), ("1.2.3", None),
    ("\t1.5", None), ("1.5\n", None), ("1,5", None), ("1e400", None), (None, None),
    ("١٢", None), ("0x10", None), ("1d", None),
]


def test_parse_measure_rounds_text_half_up(spark):
    got = _one_col(spark, [c for c, _ in NUMBER_CASES], parse_measure)
    assert got == [e for _, e in NUMBER_CASES]


def test_negative_zero_is_plain_zero(spark):
    got = _one_col(spark, ["-0.0004"], parse_measure)
    assert str(got[0]) == "0.0"


def test_parse_rank_truncates(spark):
    cases = [("12.0", 12), ("12.5", 12), (" 3 ", 3), ("0", 0), ("-0.5", 0), ("-3", -3),
             ("N/A", None), ("", None), (None, None), ("99999999999", None), ("3.7", 3)]
    assert _one_col(spark, [c for c, _ in cases], parse_rank) == [e for _, e in cases]


def test_readable_and_padded(spark):
    texts = [" 1.5", "1.5 ", "1.5", " N/A ", None, "\t1"]
    assert _one_col(spark, texts, is_readable) == [True, True, True, False, False, False]
    padded = _one_col(spark, texts, lambda c: is_readable(c) & is_padded(c))
    assert padded == [True, True, False, False, False, False]


def _half_up(values):
    """Brute force: the exact rational mean, rounded half away from zero."""
    vals = [Fraction(v).limit_denominator(1000) for v in values if v is not None]
    if not vals:
        return None
    units = sum(vals, Fraction(0)) / len(vals) * 1000
    sign = -1 if units < 0 else 1
    return sign * int((abs(units) * 2 + 1) // 2) / 1000.0


def test_exact_mean_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for g in range(300):
        n = rng.randint(1, 9)
        for _ in range(n):
            v = None if rng.random() < 0.1 else round(rng.randint(-2000, 9000) / 1000, 3)
            rows.append((g, v))
    rows += [(1000, 0.0005 * 2), (1000, 0.001), (1001, None)]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(*mean_parts("x", "m")).select(
        "g", mean_result("m")).collect()}
    by_group = {}
    for g, v in rows:
        by_group.setdefault(g, []).append(v)
    for g, vals in by_group.items():
        assert got[g] == _half_up(vals), (g, vals)


def test_exact_mean_breaks_half_way_upward(spark):
    df = spark.createDataFrame([(1, 0.001), (1, 0.002), (2, -0.001), (2, -0.002)], "g int, x double")
    got = dict(df.groupBy("g").agg(*mean_parts("x", "m")).select("g", mean_result("m")).collect())
    assert got == {1: 0.002, 2: -0.002}
    assert Decimal("0.0015").quantize(Decimal("0.001"), ROUND_HALF_UP) == Decimal("0.002")


def test_sanitize_names():
    assert sanitize_name("Economy (GDP per Capita)") == "Economy_GDP_per_Capita"
    assert sanitize_name("Economy..GDP.per.Capita.") == "Economy__GDP_per_Capita_"
    assert sanitize_name("Note, extra") == "Note_extra"


def test_sanitize_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`a b` int, `a_b` int")
    with pytest.raises(ValueError, match="a_b"):
        sanitize_columns(df)


OK = '{"important_countries":["A","Z","A"],"key_insights":["i1","i2"],"reasoning":"r"}'

# Replies below are made up for the test.
REPLY_CASES = [
    (OK, "parsed", ["A", "Z", "A"], ["i1", "i2"], "r"),
    ("```json\n" + OK + "\n```", "parsed", ["A", "Z", "A"], ["i1", "i2"], "r"),
    ("```\n" + OK + "\n```\n", "parsed", ["A", "Z", "A"], ["i1", "i2"], "r"),
    ("Here you go.\n" + OK + "\nHope this helps.", "parsed", ["A", "Z", "A"], ["i1", "i2"], "r"),
    ("{}", "parsed", [], [], "N/A"),
    ("no json here", "error", None, None, None),
    (OK[:40], "error", None, None, None),
    (OK + " or " + OK, "error", None, None, None),
    ("{'key_insights':['i1']}", "error", None, None, None),
    ('{"key_insights":null}', "parsed", [], [], "N/A"),
    ('{"key_insights":"i1"}', "parsed", [], [], "N/A"),
    ('["A"]', "error", None, None, None),
    ("[" + OK + "]", "parsed", ["A", "Z", "A"], ["i1", "i2"], "r"),
    ('{"key_insights":["a {b} c"]}', "parsed", [], ["a {b} c"], "N/A"),
    ('{"important_countries":["a",1],"reasoning":5}', "parsed", [], [], "N/A"),
    ('{"important_countries":[" Padded ","lower"]}', "parsed", [" Padded ", "lower"], [], "N/A"),
    ("  " + OK + "　\n", "parsed", ["A", "Z", "A"], ["i1", "i2"], "r"),
    (None, "no_reply", None, None, None),
]


def test_reply_parsing_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, *_) in enumerate(REPLY_CASES)],
                               "reply_id bigint, reply_text string")
    got = {r["reply_id"]: r for r in parse_replies(df).collect()}
    for i, (text, status, picks, insights, reasoning) in enumerate(REPLY_CASES):
        r = got[i]
        assert (r["status"], r["picks"], r["insights"], r["reasoning"]) == \
            (status, picks, insights, reasoning), text


def test_numbers_of_any_length_are_read_as_written(spark):
    from rankwise.functions.numbers import is_readable, parse_measure

    cases = {"1e25": 1e25, "0.00049999999999999999999": 0.0, "-2.00050000000000000000001": -2.001, "5e-4": 0.001,
             "123456789012345678901234": 123456789012345678901234.0, "1e999": None, "e": None}
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    rows = df.select("t", parse_measure("t").alias("v"), is_readable("t").alias("ok")).collect()
    assert {r["t"]: r["v"] for r in rows} == cases
    assert {r["t"]: r["ok"] for r in rows} == {t: v is not None for t, v in cases.items()}


def test_text_after_the_reply_object_makes_it_unreadable(spark):
    from rankwise.operators.curation import parse_replies

    # Replies made up for the test.
    one = '{"important_countries": ["A"], "key_insights": [], "reasoning": "r"}'
    texts = {one: "parsed", f"[{one}]": "parsed", f"[{one}]\n[{one}]": "error", f"{one}] {{}}": "error", f"{one} {one}": "error"}
    df = spark.createDataFrame(list(enumerate(texts)), "reply_id long, reply_text string")
    got = {r["reply_id"]: r["status"] for r in parse_replies(df).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())
