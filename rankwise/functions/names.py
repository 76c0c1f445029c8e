"""Column-name and entity-name cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sanitize_name(name: str) -> str:
    """Turn each space and dot into ``_`` and delete ``(``, ``)`` and ``,``.

    Case, repeated and trailing underscores are kept.
    """
    out = name.replace(" ", "_").replace(".", "_")
    for ch in "(),":
        out = out.replace(ch, "")
    return out


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename every column with ``sanitize_name`` in one projection.

    Two columns whose sanitized names collide (compared case-insensitively,
    as Spark resolves names) are an error.
    """
    new = [sanitize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, clean in zip(df.columns, new):
        key = clean.lower()
        if key in seen:
            raise ValueError(
                f"columns {seen[key]!r} and {old!r} both sanitize to {clean!r}")
        seen[key] = old
    if new == list(df.columns):
        return df
    return df.toDF(*new)
