"""Column names and constants that describe a ranked panel."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class PanelSpec:
    """Names of the panel's columns.

    ``entity`` and ``period`` form the key; ``rank`` is the published rank
    (1 is best, never recomputed); ``score`` and ``factors`` are measures kept
    at ``scale`` decimals.
    """

    entity: str = "country"
    period: str = "year"
    rank: str = "happiness_rank"
    score: str = "happiness_score"
    factors: tuple[str, ...] = (
        "gdp_per_capita",
        "social_support",
        "health",
        "freedom",
        "generosity",
        "corruption",
    )
    scale: int = 3

    @property
    def measures(self) -> tuple[str, ...]:
        return (self.score, *self.factors)

    @property
    def columns(self) -> tuple[str, ...]:
        """The fixed panel columns, in order."""
        return (self.period, self.entity, self.rank, self.score, *self.factors)

    @property
    def mapped(self) -> tuple[str, ...]:
        """Canonical columns that a landing layout must provide."""
        return (self.entity, self.rank, self.score, *self.factors)

    def text_column(self, canonical: str) -> str:
        """Name of the unchanged landing text of a canonical column."""
        short = {self.entity: "country", self.rank: "rank", self.score: "score"}
        return f"{short.get(canonical, canonical)}_text"

    @property
    def text_columns(self) -> tuple[str, ...]:
        return tuple(self.text_column(c) for c in self.mapped)


DEFAULT_SPEC = PanelSpec()

# Start and end periods of the rank-change comparison.
START_PERIOD = 2015
END_PERIOD = 2019
