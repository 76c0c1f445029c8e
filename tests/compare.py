"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import DataFrame


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def assert_same(df: DataFrame, con, sql: str, ordered: bool = False) -> int:
    names, expected = duck_rows(con, sql)
    assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    got = spark_rows(df)
    if ordered:
        assert got == expected
    else:
        missing = Counter(expected) - Counter(got)
        extra = Counter(got) - Counter(expected)
        assert not missing and not extra, (
            f"{len(got)} vs {len(expected)} rows; missing {list(missing.items())[:5]}; "
            f"extra {list(extra.items())[:5]}")
    return len(got)
