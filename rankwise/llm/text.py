"""Words and lines of a text as column expressions.

A word is a longest run of characters other than space and the control
characters tab to carriage return. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of `text` in order."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of `value`, with `value` worked out once per row however often `body` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
