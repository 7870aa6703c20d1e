"""Conform, validate and deduplicate raw schedule listings into games.

The same rules apply to the raw schedule, delivered files and the update feed, so a game has the
same key and schema regardless of its source.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from matchform.functions import games as game
from matchform.functions.market import implied_probability
from matchform.functions.parsing import (
    finite_or_null,
    is_week,
    parse_date,
    parse_integer_part,
)
from matchform.operators.columns import (
    add_missing_columns,
    require_columns,
    select_available,
)
from matchform.operators.per_key import last_per_key
from matchform.operators.prefilter import split_candidate_duplicates
from matchform.schemas import GAMES, SCHEDULE, SCHEDULE_OPTIONAL, SCHEDULE_REQUIRED
from matchform.seasons import SEASONS

REGULAR_SEASON = "REG"


def conform_schedule(
    listings: DataFrame, keep: Sequence[str] = ("listing_id",)
) -> DataFrame:
    """Select the ``keep`` columns, followed by the schedule columns cast to their standard types.

    Missing optional columns, NaN and infinite values become null. Raises
    ``MissingColumnsError`` if a required column is missing.
    """
    require_columns(listings, SCHEDULE_REQUIRED, "schedules_raw")
    projected = add_missing_columns(
        select_available(listings, [*keep, *SCHEDULE]), SCHEDULE_OPTIONAL
    )
    return projected.withColumns(_type_conversions(dict(projected.dtypes)))


def _type_conversions(source_types: Mapping[str, str]) -> dict[str, Column]:
    conversions = {}
    for name, target_type in SCHEDULE.items():
        if target_type == "double":
            conversions[name] = finite_or_null(col(name))
        elif source_types[name] == target_type:
            continue
        elif target_type == "int":
            conversions[name] = finite_or_null(col(name)).try_cast(target_type)
        elif source_types[name].startswith("timestamp"):
            conversions[name] = col(name).cast("date").cast(target_type)
        else:
            conversions[name] = col(name).cast(target_type)
    return conversions


def listing_rules(
    seasons: Sequence[int] = SEASONS, need_result: bool = False
) -> dict[str, Column]:
    """Return the validation rules for conformed listings, keyed by rejection reason."""
    gameday = col("gameday")
    return {
        "season": col("season").isin(list(seasons)),
        "game_type": col("game_type") == REGULAR_SEASON,
        **({"unplayed": game.has_result()} if need_result else {}),
        "week": is_week(col("week")),
        "gameday": gameday.isNull() | parse_date(gameday).isNotNull(),
        "teams": col("home_team") != col("away_team"),
    }


def meets_all(rules: Mapping[str, Column]) -> Column:
    """Combine the rules with AND, so simple predicates are pushed down to the Parquet scan."""
    return reduce(and_, rules.values())


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule that evaluates to false or null, or null if all pass."""
    return coalesce(
        *(when(~rule.eqNullSafe(True), name) for name, rule in rules.items())
    )


def add_game_key(listings: DataFrame) -> DataFrame:
    """Parse the week and gameday of valid listings, and build their ``game_id``."""
    parsed_cols = {
        "week": parse_integer_part(col("week")),
        "gameday": col("gameday").try_cast("date"),
    }
    return listings.withColumns(parsed_cols).withColumn("game_id", game.game_id())


def add_derived_game_columns(listings: DataFrame) -> DataFrame:
    """Add the outcome, market-implied probabilities and the difference in scheduled rest."""
    return listings.withColumns(derived_game_columns())


def derived_game_columns() -> dict[str, Column]:
    """Return the expressions for derived game columns, keyed by column name."""
    home_probability = implied_probability(col("home_moneyline"))
    away_probability = implied_probability(col("away_moneyline"))
    return {
        "home_win": game.home_win(),
        "winner_team": game.winner_team(game.home_win()),
        "market_home_implied_prob": home_probability,
        "market_away_implied_prob": away_probability,
        "market_implied_prob_diff": home_probability - away_probability,
        "sched_rest_diff": game.scheduled_rest_diff(),
    }


def latest_listings(
    listings: DataFrame,
    seasons: Sequence[int] = SEASONS,
    version_cols: Sequence[str] = ("listing_id",),
    need_result: bool = True,
    read_once: bool = False,
) -> DataFrame:
    """Deduplicate valid listings by game, returning the game columns and then ``version_cols``.

    Listings with both scores take precedence, then the latest by ``version_cols``. If the source
    lacks those columns, listings are ordered by their schedule values instead.
    Games with a single listing need no deduplication and usually skip the shuffle, but this
    requires three scans of the input. Set ``read_once`` if the input is expensive to compute.
    """
    conformed = conform_schedule(listings, keep=version_cols)
    valid = add_game_key(
        conformed.filter(meets_all(listing_rules(seasons, need_result)))
    )
    available_version_cols = [name for name in version_cols if name in valid.columns]
    order = [game.has_result(), *(available_version_cols or SCHEDULE)]
    if read_once:
        latest = last_per_key(valid, ["game_id"], order)
    else:
        candidate_duplicates, unique_listings = split_candidate_duplicates(
            valid, ["game_id"]
        )
        latest = unique_listings.unionByName(
            last_per_key(candidate_duplicates, ["game_id"], order)
        )
    return add_derived_game_columns(latest).select(*GAMES, *available_version_cols)


def build_games(listings: DataFrame, seasons: Sequence[int] = SEASONS) -> DataFrame:
    """Build the games table: one row per completed regular-season game in ``seasons``."""
    return latest_listings(listings, seasons).select(*GAMES)
