"""Pregame features for games that have no result yet.

An unplayed fixture is not part of any team history and may sort before games that have already
been played. It is unioned into each team's history as a placeholder row, which picks up the running
totals at that point without contributing to them. The running game count then identifies the game
numbers to look up for recent form. This avoids joining a fixture to a team's full history.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, max_by, struct, when

from matchform.functions.form import RECENT_GAMES
from matchform.functions.games import game_order, has_result
from matchform.operators.games import latest_listings
from matchform.operators.history import (
    RECENT_TOTALS,
    career_increments,
    carried_totals,
    form_from_totals,
    full_increments,
    stack_sides,
)
from matchform.operators.lookback import RunningTotal, look_back
from matchform.operators.matchups import join_team_form
from matchform.operators.prefilter import prefilter_by_keys
from matchform.operators.salting import salted_join
from matchform.schemas import FEATURES, FIXTURE, GAMES, SIDE
from matchform.seasons import SEASONS
from matchform.sources.folders import COMPRESSION
from matchform.sources.scratch import stage

_FIXTURE_SIDE_KEY = ["fixture", "is_home"]


def split_schedule(
    listings: DataFrame, seasons: Sequence[int] = SEASONS
) -> tuple[DataFrame, DataFrame]:
    """Split the schedule into completed and upcoming games in a single pass."""
    schedule = latest_listings(listings, seasons, need_result=False).select(*GAMES)
    schedule = stage(schedule, compression=COMPRESSION)
    return schedule.filter(has_result()), schedule.filter(~has_result())


def build_upcoming_matchups(games: DataFrame, upcoming: DataFrame) -> DataFrame:
    """Build model features for each upcoming game, as if it were the only one added to ``games``."""
    return join_team_form_as_of(upcoming, stack_sides(games)).select(
        *FIXTURE, *FEATURES
    )


def join_team_form_as_of(
    fixtures: DataFrame,
    histories: DataFrame,
    key: str = "game_id",
    views: Sequence[str] = (),
) -> DataFrame:
    """Add both sides' point-in-time form to ``fixtures``, which must be unique by ``key``.

    ``histories`` must hold the completed team games of every team in ``fixtures``; games that
    precede all fixtures may be compacted. A result with a fixture's own game_id is excluded from
    that fixture's form. ``views`` names additional partition columns present in both tables: a
    fixture only uses history rows with matching values in those columns.
    """
    team_keys = ["team_id", *views]
    fixture_sides = stack_sides(fixtures, keep=[col(key).alias("fixture"), *views])
    timeline = histories.unionByName(fixture_sides, allowMissingColumns=True)
    is_played = col("fixture").isNull()
    increments = full_increments(histories)
    totals = {
        name: RunningTotal(when(is_played, value)) for name, value in increments.items()
    }
    with_totals = look_back(timeline, team_keys, [*game_order(), "fixture"], totals)
    with_totals = stage(with_totals, compression=COMPRESSION)

    game_no = (
        col("games_played_before") + carried_totals(histories)["games_played_before"]
    )
    played_sides = with_totals.filter(is_played).select(
        *SIDE, *views, game_no.alias("game_no")
    )
    recent_game_refs = stage(
        _exclude_own_result(
            with_totals.filter(~is_played), played_sides, ["game_id", *team_keys]
        )
        .withColumn("game_no", explode("recent_game_nos"))
        .select(
            *_FIXTURE_SIDE_KEY,
            *totals,
            *team_keys,
            "game_no",
            col("gameday").alias("day"),
        )
    )
    recent_games = prefilter_by_keys(
        played_sides.drop("is_home"), recent_game_refs, [*team_keys, "game_no"]
    )
    # Salt the join, since all upcoming games of a skewed team key match the same few rows.
    form = (
        salted_join(
            recent_game_refs, recent_games, [*team_keys, "game_no"], ["fixture"], "left"
        )
        .groupBy(*_FIXTURE_SIDE_KEY, *totals, "day")
        .agg(
            *(F.sum(column).alias(name) for name, column in RECENT_TOTALS.items()),
            max_by("gameday", "game_no").alias("previous_gameday"),
        )
        .withColumnsRenamed({"fixture": key, "day": "gameday"})
        .withColumns(form_from_totals())
    )
    return join_team_form(fixtures, form, key)


def _exclude_own_result(
    fixture_sides: DataFrame, played_sides: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Subtract a fixture's own earlier result from its totals, and add ``recent_game_nos``."""
    increments = career_increments()
    own_result = struct(
        "game_no", *(value.alias(name) for name, value in increments.items())
    )
    own_game_no = col("own.game_no")
    prior_games_n = col("games_played_before")
    includes_own_result = own_game_no < prior_games_n

    totals = {
        name: col(name) - when(includes_own_result, col("own")[name]).otherwise(0)
        for name in increments
    }
    # Count back from the latest game, skipping the fixture's own result.
    game_nos = [prior_games_n - lag for lag in range(1, RECENT_GAMES + 1)]
    recent_game_nos = [
        when(includes_own_result & (n <= own_game_no), n - 1).otherwise(n)
        for n in game_nos
    ]
    results = prefilter_by_keys(played_sides, fixture_sides, keys).select(
        *keys, own_result.alias("own")
    )
    joined = salted_join(fixture_sides, results, keys, ["fixture"], "left")
    return joined.withColumns({**totals, "recent_game_nos": array(*recent_game_nos)})
