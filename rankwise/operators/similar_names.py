"""Pairs of names that differ in a few characters, found without comparing all pairs."""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations, product

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pieces of a name that must be found whole: more make fewer wrong pairs, but more keys.
WHOLE = 3


def comparable(name: Column) -> Column:
    """A name without outer white space (any Unicode), in lower case."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def similar_names(left: DataFrame, right: DataFrame, name: str, max_distance: int = 2) -> DataFrame:
    """Pairs at an edit distance of at most ``max_distance``: ``name``, ``candidate``, ``distance``.

    Each right name is cut into ``max_distance + 3`` pieces. That many edits leave
    at least three of them whole, so the pairs to measure are found by an equi-join
    on the name's length, which pieces are whole, and their text. In the left name
    a whole piece is moved by as many places as the edits before it have added.
    """
    pieces = max_distance + WHOLE
    choices = list(combinations(range(pieces), WHOLE))

    def moves() -> list[tuple[int, int, tuple[int, ...]]]:
        """By how much a left name can be longer, and how far it then can have moved the chosen pieces."""
        found = []
        for longer, (number, choice) in product(range(-max_distance, max_distance + 1), enumerate(choices)):
            # Edits lie in the gaps: before, between and after the whole pieces.
            gaps = [b - a - 1 for a, b in zip((-1, *choice), (*choice, pieces))]
            for shifts in product(range(-max_distance, max_distance + 1), repeat=WHOLE):
                steps = [b - a for a, b in zip((0, *shifts), (*shifts, longer))]
                if sum(map(abs, steps)) <= max_distance and all(gap or not step for gap, step in zip(gaps, steps)):
                    found.append((longer, number, shifts))
        return found

    def keys_of(possible: list[tuple[int, int, tuple[int, ...]]]) -> Callable[[Column], Column]:
        @F.pandas_udf("array<string>")
        def keys(names: pd.Series) -> pd.Series:
            def of_name(name: str) -> list[str]:
                found = set()
                for longer, number, shifts in possible:
                    length = len(name) - longer
                    spans = [(length * p // pieces + s, length * (p + 1) // pieces + s) for p, s in zip(choices[number], shifts)]
                    if length >= 0 and spans[0][0] >= 0 and spans[-1][1] <= len(name):
                        found.add(f"{length} {number} " + "".join(name[start:end] for start, end in spans))
                return list(found)
            return names.map(of_name, na_action="ignore")
        return keys

    listed = right.select(F.col(name).alias("candidate"), comparable(F.col(name)).alias("b")).distinct()
    listed = listed.select("*", F.explode(keys_of([(0, n, (0,) * WHOLE) for n in range(len(choices))])("b")).alias("key"))
    asked = left.select(name, comparable(F.col(name)).alias("a")).distinct()
    asked = asked.select("*", F.explode(keys_of(moves())("a")).alias("key"))
    return (asked.join(listed, "key")
            .select(name, "candidate", F.levenshtein("a", "b", max_distance).alias("distance"))
            .where("distance >= 0").distinct())
