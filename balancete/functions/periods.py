"""Helpers for calendar quarters and the `Trimestres/<year>/<quarter>/<name>` landing folder layout.

Tables identify a quarter by the string columns `ano` (`2024`) and `trimestre` (`3T`).
"""

from collections.abc import Iterable
from datetime import date
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANDING_FOLDER = "Trimestres"
QUARTER_FOLDER_PATTERN = rf"{LANDING_FOLDER}/[0-9]{{4}}/[1-4]T/"


class Quarter(NamedTuple):
    """A calendar quarter. Instances sort chronologically."""

    ano: str
    trimestre: str

    @classmethod
    def containing(cls, day: date) -> "Quarter":
        return cls(f"{day.year:04d}", f"{(day.month + 2) // 3}T")

    @property
    def folder(self) -> str:
        return f"{LANDING_FOLDER}/{self.ano}/{self.trimestre}/"


def path_matches(pattern: str) -> Column:
    """Check whether `file_path` fully matches a regular expression."""
    return F.col("file_path").rlike(rf"(?s)\A(?:{pattern})\z")


def is_in_quarter_folder() -> Column:
    """Check whether `file_path` is a direct child of a quarter folder."""
    return path_matches(QUARTER_FOLDER_PATTERN + "[^/]+")


def is_under_quarter_folders(quarters: Iterable[Quarter]) -> Column:
    """Check whether `file_path` is under any of the quarters' folders. Supports Parquet predicate pushdown."""
    return reduce(
        or_,
        (F.col("file_path").startswith(quarter.folder) for quarter in quarters),
        F.lit(False),
    )


def parse_period_from_path() -> dict[str, Column]:
    """Extract `ano` and `trimestre` from `file_path`, which must be in a quarter folder."""
    year_pos = len(LANDING_FOLDER) + 2
    return {
        "ano": F.substring("file_path", year_pos, 4),
        "trimestre": F.substring("file_path", year_pos + 5, 2),
    }


def _parse_year_and_quarter() -> tuple[Column, Column]:
    return F.col("ano").try_cast("int"), F.substring("trimestre", 1, 1).try_cast("int")


def period_key() -> Column:
    """Encode the row's quarter as a readable, sortable integer: 2024 3T becomes 20243."""
    year, quarter = _parse_year_and_quarter()
    return year * 10 + quarter


def quarter_index() -> Column:
    """Encode the row's quarter as a sequential index, so that subtracting two gives a number of quarters."""
    year, quarter = _parse_year_and_quarter()
    return year * 4 + quarter - 1


def date_to_quarter_index(day: Column) -> Column:
    """Return the `quarter_index` of the quarter containing a date."""
    return F.year(day) * 4 + F.quarter(day) - 1


def quarter_index_to_period_key(index: Column) -> Column:
    """Convert a `quarter_index` to a `period_key`."""
    return (F.floor(index / 4) * 10 + index % 4 + 1).cast("int")


def collect_quarters(df: DataFrame) -> list[Quarter]:
    """Collect the distinct quarters, oldest first. The calendar bounds their number, so they fit on the driver."""
    return sorted(
        Quarter(*row) for row in df.select(*Quarter._fields).distinct().collect()
    )
