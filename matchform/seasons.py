"""Seasons to load, their train/validation/test split and their storage partitioning."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, greatest, least, lit, when

SEASONS = range(2010, 2025)

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

# These define the partitioning of stored tables, so changing either requires a new store.
_STRETCHES_PER_SEASON, _WEEKS_PER_STRETCH = 3, 6


@dataclass(frozen=True)
class SeasonSplit:
    """A time-based split, so that a model is evaluated on seasons after its training data.

    Games before ``first_week`` are excluded from modelling because form is a weak signal that
    early in a season. They still contribute to team histories.
    """

    train: Sequence[int] = range(2010, 2022)
    validation: Sequence[int] = (2022,)
    test: Sequence[int] = (2023, 2024)
    first_week: int = 3

    def __post_init__(self) -> None:
        if len(set(self.seasons)) != len(self.seasons):
            raise ValueError(
                "a season may belong to only one of train, validation and test"
            )

    @property
    def seasons(self) -> list[int]:
        return [*self.train, *self.validation, *self.test]

    def covers(self) -> Column:
        """Return a predicate for rows whose ``season`` and ``week`` are included in modelling."""
        return col("season").isin(self.seasons) & (col("week") >= self.first_week)

    def name(self) -> Column:
        """Return the split name for a row's ``season``, or null if it belongs to no split."""
        season = col("season")
        return (
            when(season.isin(list(self.train)), TRAIN)
            .when(season.isin(list(self.validation)), VALIDATION)
            .when(season.isin(list(self.test)), TEST)
        )


DEFAULT_SPLIT = SeasonSplit()


def in_split(*split_names: str) -> Column:
    """Return a predicate for rows whose ``split`` is one of ``split_names``."""
    return col("split").isin(*split_names)


def season_segment() -> Column:
    """Return the partition key for a row's third of the season, e.g. 20240, 20241 or 20242.

    A game's key determines its segment, and streaming updates mostly affect the current segment.
    """
    segment_index = floor((greatest("week", lit(1)) - 1) / _WEEKS_PER_STRETCH)
    return (
        col("season") * 10 + least(segment_index, lit(_STRETCHES_PER_SEASON - 1))
    ).cast("int")


def season_segment_range(first_season: int = 0, last_season: int = 9999) -> range:
    """Return the segment key range for ``first_season`` to ``last_season``, inclusive."""
    return range(first_season * 10, (last_season + 1) * 10)
