"""Exact rounded means of fixed-scale measures.

Panel measures are stored as doubles that hold values with ``scale`` decimals.
Averaging the doubles and rounding the result can land on the wrong side of a
half-way point.  Instead each value is turned into an integer count of units
(thousandths for scale 3), the units are summed exactly as a long, and the
mean ``sum / n`` is rounded half-up (away from zero) with integer arithmetic.
Values of a million and more, which are landed by mistake if at all, would
overflow that sum: they are summed apart, as decimals, and those beyond 1e25 as
doubles, so that any readable number gives a mean.

The aggregate runs as an ordinary partial/final hash aggregate: the partial
step keeps one (sum, count) pair per group and map partition, so hot groups
are combined before the shuffle.

Usage::

    df.groupBy("year").agg(*mean_parts("happiness_score", "avg")) \
      .select("year", mean_result("avg"))
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def units(c: Column | str, scale: int = 3) -> Column:
    """The value as an exact count of 10**-scale units (a long)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col * (10 ** scale)).cast("long")


LARGE, HUGE = 1e6, 1e25


def mean_parts(c: Column | str, name: str, scale: int = 3) -> list[Column]:
    """Aggregate columns for ``mean_result``: ``<name>__sum`` (units), ``__n``,
    ``__large`` and ``__huge``.  They can be added up over groups."""
    col = F.col(c) if isinstance(c, str) else c
    size = F.abs(col)
    return [
        F.sum(F.when(size < LARGE, units(col, scale))).alias(f"{name}__sum"),
        F.count(col).alias(f"{name}__n"),
        F.sum(F.when((size >= LARGE) & (size < HUGE), col).cast(f"decimal(38,{scale})")).alias(f"{name}__large"),
        F.sum(F.when(size >= HUGE, col)).alias(f"{name}__huge"),
    ]


def mean_result(name: str, scale: int = 3, alias: str | None = None) -> Column:
    """The exact mean of the parts rounded half-up to ``scale`` decimals.

    Null when the group has no non-null value.
    """
    s, n = f"coalesce(`{name}__sum`, 0L)", f"`{name}__n`"
    # Sums that were taken back to zero count as absent.
    large, huge = f"nullif(`{name}__large`, 0)", f"nullif(`{name}__huge`, 0D)"
    q = f"((2 * abs({s}) + {n}) div (2 * {n}))"
    small = f"CAST(CASE WHEN {s} < 0 THEN -{q} ELSE {q} END AS DOUBLE) / {10 ** scale}D"
    # The same in decimals: without its remainder the dividend divides exactly.
    total = f"(CAST({large} * {10 ** scale} AS DECIMAL(38,0)) + {s})"
    twice = f"CAST(2 * abs({total}) + {n} AS DECIMAL(38,0))"
    whole = f"(({twice} - {twice} % (2 * {n})) / (2 * {n}))"
    with_large = f"sign({total}) * CAST({whole} / {10 ** scale} AS DOUBLE)"
    with_huge = f"{huge} / {n} + (coalesce(CAST({large} AS DOUBLE), 0D) + {s} / {10 ** scale}D) / {n}"
    expr = (f"CASE WHEN {n} = 0 THEN NULL WHEN {huge} IS NOT NULL THEN {with_huge} "
            f"WHEN {large} IS NOT NULL THEN {with_large} ELSE {small} END")
    return F.expr(expr).alias(alias or name)
