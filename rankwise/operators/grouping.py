"""Groups of entities with similar factors (k-means, the same for any order of the rows)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwise.operators.fit import complete_rows
from rankwise.spec import DEFAULT_SPEC, PanelSpec

# Measures are summed as decimals, so that sums don't depend on the order; larger values count as this one.
LARGEST = 1e20
LAGGARDS = 1000


def entity_profiles(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per entity the mean of each factor over its rows without a missing factor."""
    def total(factor: str) -> Column:
        return F.sum(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.col(factor))).cast(f"decimal(28,{spec.scale})"))

    return complete_rows(panel, spec).groupBy(spec.entity).agg(*((total(f).cast("double") / F.count("*")).alias(f) for f in spec.factors))


def profile_groups(profiles: DataFrame, k: int = 5, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Each entity's group, 1 to ``k``, and its distance from the group's centre.

    A centre is the mean profile of its group. Centres move until at most one
    entity in ``LAGGARDS`` is nearer to another one.
    Equal profiles share a group, and no group is empty unless there are fewer
    profiles than groups. ``profiles`` is read once in each pass, so pass a stored
    table; only the centres reach the driver.
    """
    names = list(spec.factors)

    def square(centre: tuple[float, ...]) -> Column:
        return sum(((F.col(f) - F.lit(c)) * (F.col(f) - F.lit(c)) for f, c in zip(names, centre)), F.lit(0.0))

    def nearest(centres: list[tuple[float, ...]]) -> Column:
        squares = F.array(*map(square, centres))
        return F.array_position(squares, F.array_min(squares)).cast("int")

    def farthest(centres: list[tuple[float, ...]]) -> tuple[float, ...] | None:
        """The profile farthest from all centres, unless every profile is a centre."""
        away = F.array_min(F.array(*map(square, centres)))
        found = profiles.agg(F.max(F.struct(away.alias("away"), *names)).alias("p")).select("p.*").first()
        return tuple(found[1:]) if found[0] else None

    start = profiles.agg(F.min(F.struct(*names)).alias("p")).select("p.*").first()
    if start[0] is None:
        return profiles.select(spec.entity, F.lit(0).alias("profile_group"), F.lit(0.0).alias("distance"))
    centres = [tuple(start)]
    while len(centres) < k and (another := farthest(centres)):
        centres.append(another)

    before = None
    while True:
        moved = nearest(before) != nearest(centres) if before else F.lit(True)
        found = {r[0]: r[1:] for r in profiles.groupBy(nearest(centres).alias("g")).agg(
            F.count("*"), F.count_if(moved), *(F.sum(F.col(f).cast("decimal(38,12)")).cast("double") for f in names)).collect()}
        if LAGGARDS * sum(r[1] for r in found.values()) <= sum(r[0] for r in found.values()):
            break
        before = centres
        centres = [tuple(s / found[g][0] for s in found[g][2:]) if g in found else None for g in range(1, len(centres) + 1)]
        for g, centre in enumerate(centres):  # a group that lost all its entities starts anew
            if centre is None:
                centres[g] = farthest([c for c in centres if c])
    own = F.element_at(F.array(*map(square, centres)), F.col("profile_group"))
    return (profiles.withColumn("profile_group", nearest(before))
            .select(spec.entity, "profile_group", F.sqrt(own).alias("distance")))
