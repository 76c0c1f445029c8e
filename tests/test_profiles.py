"""Nearest areas, groups of areas, factor importance and areas named in texts, against plain versions."""

from __future__ import annotations

import re

import numpy as np
import pytest
from rankwise.operators.grouping import entity_profiles, profile_groups
from rankwise.spec import DEFAULT_SPEC as S

SCHEMA = "year int, country string, happiness_rank int, " + ", ".join(f"{m} double" for m in S.measures)


def _panel(spark, factors_of_year: dict[int, np.ndarray], seed: int = 5):
    rng = np.random.default_rng(seed)
    rows = [(year, f"Area {i}", i + 1, float(rng.integers(2000, 8000) / 1000), *map(float, f))
            for year, factors in factors_of_year.items() for i, f in enumerate(factors)]
    return rows, spark.createDataFrame([*rows, (2015, "Incomplete", 1, 5.0, None, 1.0, 1.0, 1.0, 1.0, 1.0)], SCHEMA)


def test_profile_groups_are_nearest_to_their_own_centre(spark):
    rng = np.random.default_rng(2)
    factors = rng.integers(0, 2000, (60, 6)) / 1000
    factors[20:40] = factors[3]
    _, panel = _panel(spark, {2015: factors, 2016: factors[::-1]})
    profiles = entity_profiles(panel).cache()
    groups = {r[0]: (r[1], r[2]) for r in profile_groups(profiles).collect()}
    again = {r[0]: (r[1], r[2]) for r in profile_groups(entity_profiles(panel.orderBy("happiness_score")).repartition(5)).collect()}
    assert groups == again
    at = {r[0]: np.array(r[1:]) for r in profiles.collect()}
    assert groups.keys() == at.keys() and {g for g, _ in groups.values()} == {1, 2, 3, 4, 5}
    centres = {g: np.mean([at[c] for c in at if groups[c][0] == g], axis=0) for g in range(1, 6)}
    for country, (group, distance) in groups.items():
        away = {g: np.linalg.norm(at[country] - c) for g, c in centres.items()}
        assert distance == pytest.approx(away[group]) and away[group] <= min(away.values()) + 1e-9


def test_few_profiles_are_groups_of_their_own(spark):
    few = np.array([[1.0] * 6, [2.0] * 6, [1.0] * 6])
    groups = [tuple(r) for r in profile_groups(entity_profiles(_panel(spark, {2015: few})[1])).orderBy("country").collect()]
    assert groups[0][1:] == groups[2][1:] and groups[0][1] != groups[1][1] and {g[2] for g in groups} == {0.0}
    assert profile_groups(entity_profiles(_panel(spark, {})[1])).count() == 0
