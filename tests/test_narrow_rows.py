"""Tests that derived columns and unmatched rows are excluded from shuffles and staged files."""

import re

import pytest

from matchform.operators.history import build_team_games
from matchform.operators.matchups import build_matchups
from matchform.operators.upcoming import build_upcoming_matchups
from matchform.plans import inputs
from matchform.sources.scratch import stage
from tests.compare import assert_same_rows, get_physical_plan
from tests.made_up import THREE_TEAM_SCHEDULE, build_games_df


def get_shuffle_columns(df):
    """Return the set of input column names for each shuffle in the physical plan."""
    shuffles = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df, "formatted")
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in shuffles]


def test_matchups_shuffle_totals_rather_than_rates(spark):
    games = build_games_df(spark, THREE_TEAM_SCHEDULE)

    matchups = build_matchups(games, stage(build_team_games(games)))

    shuffled_columns = set().union(*get_shuffle_columns(matchups))
    assert {"cum_wins_before", "home_moneyline"} <= shuffled_columns
    assert not {"pregame_win_pct", "market_home_implied_prob"} & shuffled_columns


@pytest.mark.usefixtures("tiny_slices")
def test_sliced_window_does_not_shuffle_duplicate_value_columns(spark, awkward_folder):
    team_games = build_team_games(inputs.stage_games(spark, awkward_folder))

    (shuffled_columns,) = (
        columns for columns in get_shuffle_columns(team_games) if "_lent" in columns
    )

    assert shuffled_columns - set(team_games.columns) == {"_slice", "_lent"}


def test_compact_model_frame_stores_no_derived_rates_and_matches_full_frame(
    spark, awkward_folder
):
    staged_df = inputs.load_compact_model_frame(spark, awkward_folder)

    stored_columns = spark.read.parquet(*staged_df.inputFiles()).columns

    assert not {"home_pregame_win_pct", "pregame_win_pct_diff"} & set(stored_columns)
    assert_same_rows(
        staged_df, inputs.load_model_frame(spark, awkward_folder), tolerance=0
    )
