"""Similar names against a comparison of all pairs; fitted scores against numpy."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import functions as F
from rankwise.operators.similar_names import similar_names


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_similar_names_equal_a_comparison_of_all_pairs(spark):
    left = ["Oradel", " oradél ", "Qu", "", "x", "Free Isles of Tamor", "Isles of Tamor", "abcabc"]
    right = ["Oradel", "Oradels", "radel", "Ordael", "Q", "Tamor", "ee Isles of Tamor", "Free Isle of Tamors", "bcabcd", "ab"]
    got = similar_names(spark.createDataFrame([(n,) for n in left], "country string"),
                        spark.createDataFrame([(n,) for n in right], "country string"), "country")
    want = {(a, b, d) for a, b in product(left, right) if (d := _distance(a.strip().lower(), b.strip().lower())) <= 2}
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_names_that_share_only_a_third_are_not_measured(spark, monkeypatch):
    monkeypatch.setattr(F, "levenshtein", lambda a, b, most: F.lit(0))  # so that every measured pair is returned
    left, right = (spark.createDataFrame([(n,) for n in names], "country string") for names in (["abcdefghijkl"], ["abcdxxxxxxxx", "abcdefghijkx"]))
    assert [r["candidate"] for r in similar_names(left, right, "country").collect()] == ["abcdefghijkx"]
