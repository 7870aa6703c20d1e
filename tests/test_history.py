import pandas as pd
import pytest
from pyspark.sql.functions import col

from matchform.operators.history import (
    build_team_games,
    compact_history,
    build_incremental_team_games,
    current_form,
    stack_sides,
)
from matchform.operators.matchups import build_matchups
from matchform.operators.summaries import recent_form_summary, season_summary
from matchform.plans import inputs
from matchform.schemas import FORM, MATCHUPS, TEAM_GAMES
from matchform.sources.scratch import stage
from tests.compare import assert_same_rows, get_physical_plan
from tests.made_up import THREE_TEAM_SCHEDULE, build_games_df, make_schedule_row

EXPECTED_HISTORY_COLUMNS = (
    "team_id",
    "games_played_before",
    "cum_wins_before",
    "cum_losses_before",
    "cum_points_for_before",
    "cum_points_against_before",
    "pregame_win_pct",
    "pregame_last3_points_for_pg",
    "pregame_last3_points_against_pg",
    "pregame_last3_win_pct",
    "days_rest_calc",
)
EXPECTED_HISTORY_ROWS = [
    ("AAA", 0, 0, 0, 0, 0, 0.5, 0, 0, 0.5, 7),
    ("AAA", 1, 1, 0, 24, 10, 1, 24, 10, 1, 7),
    ("AAA", 2, 1, 1, 44, 30, 0.5, 22, 15, 0.5, 4),
    ("AAA", 3, 1, 2, 57, 57, 1 / 3, 19, 19, 1 / 3, 10),
    ("AAA", 4, 2, 2, 87, 74, 0.5, 21, 64 / 3, 1 / 3, 343),
    ("BBB", 0, 0, 0, 0, 0, 0.5, 0, 0, 0.5, 7),
    ("BBB", 1, 0, 1, 10, 24, 0, 10, 24, 0, 11),
    ("BBB", 2, 1, 1, 37, 37, 0.5, 18.5, 18.5, 0.5, 353),
    ("BBB", 3, 1, 2, 51, 58, 1 / 3, 17, 58 / 3, 1 / 3, 7),
    ("CCC", 0, 0, 0, 0, 0, 0.5, 0, 0, 0.5, 7),
    ("CCC", 1, 0, 1, 20, 20, 0, 20, 20, 0, 14),
    ("CCC", 2, 0, 2, 37, 50, 0, 18.5, 25, 0, 350),
]


@pytest.fixture(scope="module")
def games(spark):
    return build_games_df(spark, THREE_TEAM_SCHEDULE)


def test_form_features_match_hand_computed_values(games):
    team_games = build_team_games(games)

    assert team_games.dtypes == list(TEAM_GAMES.items())
    assert (
        sorted(team_games.select(*EXPECTED_HISTORY_COLUMNS).collect())
        == EXPECTED_HISTORY_ROWS
    )


def test_summaries_match_hand_computed_values_in_order(games):
    matchups = build_matchups(games, build_team_games(games))

    assert matchups.dtypes == list(MATCHUPS.items())
    assert season_summary(games).collect() == [
        (2022, 4, 0.75, 25.25, 15.0),
        (2023, 2, 0.5, 11.5, 13.5),
    ]
    assert recent_form_summary(matchups).collect() == [
        ("home_recent_form_worse", 3, 2 / 3),
        ("recent_form_equal", 2, 1.0),
        ("home_recent_form_better", 1, 0.0),
    ]


def test_score_correction_affects_only_later_features(spark, games):
    corrected_schedule = [
        *THREE_TEAM_SCHEDULE,
        {**THREE_TEAM_SCHEDULE[2], "home_score": 0},
    ]
    before, after = (
        build_team_games(df).select("game_id", "team_id", *FORM)
        for df in (games, build_games_df(spark, corrected_schedule))
    )

    changed_ids = {row.game_id for row in after.exceptAll(before).collect()}

    assert changed_ids == {
        "2022_W04_CCC_at_AAA",
        "2023_W01_AAA_at_BBB",
        "2023_W02_BBB_at_CCC",
    }


def test_form_is_independent_of_other_teams_and_input_order(spark, games):
    unrelated_rows = [
        make_schedule_row(2022, week, None, "AAB", "AA", (50, 0))
        for week in range(1, 5)
    ]
    combined_games = build_games_df(
        spark, [*unrelated_rows, *reversed(THREE_TEAM_SCHEDULE)]
    ).repartition(3)

    actual = build_team_games(combined_games).where(
        col("team_id").isin("AAA", "BBB", "CCC")
    )

    assert_same_rows(actual, build_team_games(games), tolerance=0)


def test_all_form_features_share_one_scan_shuffle_and_window(games):
    plan = get_physical_plan(build_team_games(games))

    assert [plan.count(node) for node in ("FileScan", "Exchange", "Window")] == [
        1,
        1,
        1,
    ]


def test_incremental_build_matches_full_rebuild_for_returning_and_new_teams(
    spark, games
):
    early_rows = [make_schedule_row(2011, 1, "2011-09-11", "OLD", "AAA", (3, 0))]
    new_rows = [
        make_schedule_row(2024, week, f"2024-09-0{week}", "OLD", "NEW", (7, week))
        for week in (1, 2)
    ]
    stored = stage(
        build_team_games(build_games_df(spark, early_rows + THREE_TEAM_SCHEDULE))
    )

    incremental = build_incremental_team_games(
        stored, stack_sides(build_games_df(spark, new_rows))
    )

    rebuilt = build_team_games(
        build_games_df(spark, early_rows + THREE_TEAM_SCHEDULE + new_rows)
    )
    assert_same_rows(incremental, rebuilt.where("season = 2024"), tolerance=0)


def test_history_compaction_preserves_current_form(spark, awkward_folder):
    sides = stack_sides(
        inputs.stage_games(spark, awkward_folder), keep=[col("week").alias("w")]
    )

    compacted = compact_history(compact_history(sides, ["w"]))

    assert (
        max(count for _, count in compacted.groupBy("team_id").count().collect()) == 3
    )
    assert_same_rows(current_form(compacted), current_form(sides), tolerance=0)
