"""Running totals and neighbours in sorted groups of any size.

Rows are cut into ranges (`part`) of their order. Work inside a range is an ordinary
window; what one range hands to the next is one row for each range.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankwise.llm.storage import stored


def in_ranges(rows: DataFrame, *order: str) -> DataFrame:
    """`rows`, written once, with `part`: the number of the range of `order` that holds them."""
    return stored(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))


def running(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], values: dict[str, Column],
    total: Callable[[Column], Column] = F.sum, join: Callable[[Column, Column], Column] = lambda a, b: a + b,
) -> DataFrame:
    """Adds the running total of each of `values` within `group`, the row itself included."""
    within = Window.partitionBy("part", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("part", *group).agg(*(total(v).alias(n) for n, v in values.items()))
    carried = sums.select("part", *group, F.struct(*(total(F.col(n)).over(before).alias(n) for n in values)).alias("carried"))
    carried = carried.filter(F.col("carried")[next(iter(values))].isNotNull())
    added = rows.withColumns({n: total(v).over(within) for n, v in values.items()})
    joined = added.join(carried, ["part", *group], "left")
    return joined.withColumns({n: F.coalesce(join(F.col("carried")[n], F.col(n)), F.col(n)) for n in values}).drop("carried")


def following(rows: DataFrame, group: Sequence[str], value: str, name: str) -> DataFrame:
    """Adds the next greater `value` within `group`; null for the last."""
    within = Window.partitionBy("part", *group).orderBy(value)
    firsts = rows.groupBy("part", *group).agg(F.min(value).alias("first"))
    later = firsts.select("part", *group, F.lead("first").over(Window.partitionBy(*group).orderBy("part")).alias("later"))
    joined = rows.withColumn(name, F.lead(value).over(within)).join(later.filter("later is not null"), ["part", *group], "left")
    return joined.withColumn(name, F.coalesce(name, "later")).drop("later")
