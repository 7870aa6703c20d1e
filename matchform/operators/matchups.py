"""Matchups: each game with both teams' pregame form side by side."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from matchform.functions.games import home_win
from matchform.operators.games import derived_game_columns
from matchform.operators.history import career_form, career_increments
from matchform.operators.packing import repartition_packed
from matchform.schemas import LABEL, MATCHUP_DIFFERENCES, MATCHUP_FORM
from matchform.sources.folders import COMPRESSION
from matchform.sources.scratch import stage

_DERIVED_COLUMN_INPUTS = ("team", "score", "moneyline", "rest")


def side_features(
    team_games: DataFrame,
    key: str = "game_id",
    features: Sequence[str] = MATCHUP_FORM,
    games_n: int = 0,
) -> DataFrame:
    """Pivot team features to one row per game, with ``home_`` and ``away_`` column prefixes.

    Conditional aggregation reads ``team_games`` once, whereas a join per side would compute its
    windows twice. ``games_n``, if known, is used to size the shuffle partitions.
    """
    aggregates = []
    for side, is_home in (("home", 1), ("away", 0)):
        is_side = col("is_home") == is_home
        aggregates += [
            F.max(when(is_side, col(f))).alias(f"{side}_{f}") for f in features
        ]
    # A game's two rows rarely share a partition, so map-side aggregation would only add overhead.
    return (
        repartition_packed(team_games, [key], 2 * games_n).groupBy(key).agg(*aggregates)
    )


def form_differences() -> dict[str, Column]:
    """Return the home-minus-away form expressions, keyed by output column name."""
    return {
        name: col(f"home_{feature}") - col(f"away_{feature}")
        for name, feature in MATCHUP_DIFFERENCES.items()
    }


def join_team_form(
    games: DataFrame, team_games: DataFrame, key: str = "game_id"
) -> DataFrame:
    """Add both sides' form, and the differences between them, to each game.

    Ratios compress poorly, so the ``career_form`` and ``derived_game_columns`` columns are
    excluded from the shuffle and recomputed from their inputs afterwards.
    """
    return _add_derived_columns(
        _join_form_totals(games, team_games, key), games.columns, key
    )


def build_matchups(games: DataFrame, team_games: DataFrame) -> DataFrame:
    """Build the matchups table from the game columns, both sides' form and the label."""
    return join_team_form(games, team_games).withColumn(LABEL, home_win())


def stage_matchups(games: DataFrame, team_games: DataFrame) -> DataFrame:
    """Like ``build_matchups``, but stage the totals for reuse and derive the rates on each read."""
    totals = stage(
        _join_form_totals(games, team_games, "game_id"), compression=COMPRESSION
    )
    return _add_derived_columns(totals, games.columns, "game_id").withColumn(
        LABEL, home_win()
    )


def _join_form_totals(games: DataFrame, team_games: DataFrame, key: str) -> DataFrame:
    """Join both sides' form to each game, omitting the columns that can be derived later."""
    derived, games_n = career_form(), games.count()
    base_features = [
        *career_increments(),
        *(name for name in MATCHUP_FORM if name not in derived),
    ]
    # Both tables have a row per game, so neither should be broadcast however well it compresses.
    totals = side_features(
        team_games, key, list(dict.fromkeys(base_features)), games_n
    ).hint("merge")
    base_games = repartition_packed(
        games.drop(*_get_derivable_game_columns(games.columns)), [key], 2 * games_n
    )
    return base_games.join(totals, key, "left")


def _add_derived_columns(
    totals: DataFrame, game_columns: Sequence[str], key: str
) -> DataFrame:
    derived = {
        **_get_derivable_game_columns(game_columns),
        **career_form("home_"),
        **career_form("away_"),
    }
    non_key_columns = [name for name in game_columns if name != key]
    form_columns = [
        f"{side}_{name}" for side in ("home", "away") for name in MATCHUP_FORM
    ]
    return (
        totals.withColumns(derived)
        .select(key, *non_key_columns, *form_columns)
        .withColumns(form_differences())
    )


def _get_derivable_game_columns(columns: Sequence[str]) -> dict[str, Column]:
    """Return ``derived_game_columns`` if ``columns`` has all of them and their inputs, else {}."""
    derived = derived_game_columns()
    input_columns = (
        f"{side}_{name}" for side in ("home", "away") for name in _DERIVED_COLUMN_INPUTS
    )
    return derived if {*derived, *input_columns} <= set(columns) else {}
