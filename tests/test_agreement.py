"""Rank order agreement against comparing all pairs, with blocks of a few areas."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from rankwise.operators import agreement
from rankwise.operators.agreement import rank_order_agreement


@pytest.mark.parametrize("block", [7, 5000])
def test_agreement_equals_comparing_all_pairs(spark, block):
    draw = random.Random(block)
    ranks = {y: {f"c{n}": draw.randint(1, 25) + n // 4 for n in range(90) if draw.random() < 0.8} for y in (2015, 2016)}
    ranks |= {2017: {c: 3 for c in ranks[2015]}, 2018: {"elsewhere": 1}}
    rows = [(y, c, r) for y, held in ranks.items() for c, r in held.items()]
    got = {r[:2]: r[2:] for r in rank_order_agreement(spark.createDataFrame(rows, "year int, country string, happiness_rank int"), block=block).collect()}
    for a, b in combinations(sorted(ranks), 2):
        both = sorted(ranks[a].keys() & ranks[b].keys())
        signs = [((ranks[a][p] > ranks[a][q]) - (ranks[a][p] < ranks[a][q]), (ranks[b][p] > ranks[b][q]) - (ranks[b][p] < ranks[b][q])) for p, q in combinations(both, 2)]
        same, opposite = (sum(x * y == s for x, y in signs) for s in (1, -1))
        p, q = (sum(s[i] != 0 for s in signs) for i in (0, 1))
        n, agreeing, opposed, tau = got.pop((a, b))
        assert (n, agreeing, opposed) == (len(both), same, opposite)
        assert tau == (pytest.approx((same - opposite) / (p * q) ** 0.5) if p and q else None)
    assert not got


def test_a_block_holds_many_areas(spark, monkeypatch):
    sizes, split = [], agreement.F.percentile_approx
    monkeypatch.setattr(agreement.F, "percentile_approx", lambda c, shares: sizes.append(len(shares)) or split(c, shares))
    ids = spark.range(20_000).selectExpr("concat('c', id) as country", "cast(id as int) as happiness_rank")
    panel = ids.selectExpr("2015 as year", "*").unionByName(ids.selectExpr("2016 as year", "country", "20000 - happiness_rank as happiness_rank"))
    row = agreement.rank_order_agreement(panel).first()
    assert (row["n_countries"], row["n_agreeing"], row["n_opposed"], row["tau"]) == (20_000, 0, 199_990_000, -1.0)
    assert max(sizes) == 1
