"""Yearly CSV files: odd values survive, and missing files and columns are named."""

from __future__ import annotations

import tempfile

import pytest

from rankwise.plans.yearly_files import refresh_from_files
from rankwise.sources.files import period_ingest

LAYOUT = {"country": "Area_name", "happiness_rank": "Rank", "happiness_score": "Score", "gdp_per_capita": "G_1",
          "social_support": "G_2", "health": "G_3", "freedom": "G_4", "generosity": "G_5", "corruption": "G_6"}
HEADER = "Area (name),Rank,Score,G.1,G.2,G.3,G.4,G.5,G.6\n"
# Made-up areas with quotes, commas, line breaks, outer spaces and empty names.
ROWS = ('"Ost ""Upper"", Vale",1.0,7.12349,1,1,1,1,1,1\n'
        '"Two\nLines",2,6.5, 0.25 ,,N/A,1,1,1\n'
        '"",3,6,1,1,1,1,1,1\n'
        ',4,5,1,1,1,1,1,1\n'
        '" Tarn ",5,4,1,1,1,1,1,1\n')


def write(text: str) -> str:
    root = tempfile.mkdtemp(prefix="rankwise-files-")
    with open(f"{root}/2020.csv", "w", encoding="utf-8", newline="") as file:
        file.write(text)
    return root


def refresh(spark, root, years=(2020,)):
    layout = spark.createDataFrame([(y, raw, c) for y in years for c, raw in LAYOUT.items()],
                                   "year int, raw_column string, canonical_column string")
    return refresh_from_files(spark, root, layout, spark.createDataFrame([("Tarn", "Tarn Vale")], "variant string, canonical string"))


def test_values_survive_the_file(spark):
    root = write(HEADER + ROWS)
    names = {r["Rank"]: r["Area_name"] for r in period_ingest(spark, root, [2020], as_text=True)[2020].collect()}
    assert names == {"1.0": 'Ost "Upper", Vale', "2": "Two\nLines", "3": "", "4": None, "5": " Tarn "}
    for _ in range(2):
        got = {r["country"]: (r["happiness_rank"], r["happiness_score"], r["gdp_per_capita"], r["health"])
               for r in refresh(spark, root).collect()}
        assert got == {'Ost "Upper", Vale': (1, 7.123, 1.0, 1.0), "Two\nLines": (2, 6.5, 0.25, None),
                       "": (3, 6.0, 1.0, 1.0), "Tarn Vale": (5, 4.0, 1.0, 1.0)}
    assert refresh(spark, write(HEADER)).count() == 0


def test_missing_files_and_columns_are_named(spark):
    with pytest.raises(FileNotFoundError, match="2021"):
        refresh(spark, write(HEADER), (2020, 2021))
    with pytest.raises(ValueError, match="2020.*Score"):
        refresh(spark, write(HEADER.replace("Score", "Points")))
