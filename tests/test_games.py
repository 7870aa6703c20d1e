from datetime import date, datetime
from math import inf, nan

import pytest
from pyspark.sql.functions import col, lit

from matchform.functions.market import spread_bucket
from matchform.operators.columns import MissingColumnsError
from matchform.operators.games import build_games
from matchform.plans import summaries
from matchform.schemas import GAMES, SCHEDULE_OPTIONAL, SCHEDULE_REQUIRED
from matchform.sources.literal import create_literal_dataframe
from tests.compare import assert_same_rows, get_physical_plan
from tests.made_up import (
    INT_MAX,
    THREE_TEAM_SCHEDULE,
    build_games_df,
    make_input_df,
    make_schedule_row,
    with_listing_ids,
)


def make_game_row(home, **overrides):
    return {
        **make_schedule_row(2023, 1, "2023-09-10", home, "ZZZ", (1, 0)),
        **overrides,
    }


def parse_column_values(spark, column, values, output_column=None):
    """Map each raw column value to its parsed output, omitting rows that are filtered out."""
    games = build_games_df(
        spark,
        [make_game_row(str(n), **{column: value}) for n, value in enumerate(values)],
    )
    return {
        values[int(row.home_team)]: row[output_column or column]
        for row in games.collect()
    }


@pytest.fixture
def listings(spark):
    return make_input_df(spark, "schedules_raw", with_listing_ids(THREE_TEAM_SCHEDULE))


def test_keeps_only_completed_regular_season_games(listings):
    games = build_games(listings)

    assert games.dtypes == list(GAMES.items())
    assert sorted(games.select("game_id", "home_win", "winner_team").collect()) == [
        ("2022_W01_BBB_at_AAA", 1, "AAA"),
        ("2022_W02_AAA_at_CCC", 0, "AAA"),
        ("2022_W03_AAA_at_BBB", 1, "BBB"),
        ("2022_W04_CCC_at_AAA", 1, "AAA"),
        ("2023_W01_AAA_at_BBB", 0, "AAA"),
        ("2023_W02_BBB_at_CCC", 1, "CCC"),
    ]


def test_filters_by_requested_seasons(listings):
    assert build_games(listings, [2009]).select("game_id").collect() == [
        ("2009_W01_BBB_at_AAA",)
    ]


def test_week_must_be_non_negative_integer(spark):
    valid = {"07": 7, "7.00": 7, " 7 ": 7, "0": 0, "1234": 1234}
    invalid = ["7.5", "7.", "W7", "", "-1", "+7", "7\n", "\t7", "12345", "٧", None]

    assert parse_column_values(spark, "week", [*valid, *invalid]) == valid


def test_game_id_does_not_truncate_long_week_numbers(spark):
    assert parse_column_values(spark, "week", ["123"], "game_id") == {
        "123": "2023_W123_ZZZ_at_0"
    }


def test_gameday_must_be_null_or_valid_iso_date(spark):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "1582-10-10": date(1582, 10, 10),
        None: None,
    }
    invalid = [
        "2023-02-29",
        "2023-9-10",
        "10/04/2016",
        "2023-09-10 ",
        "2023",
        "0000-01-01",
        "",
    ]

    assert parse_column_values(spark, "gameday", [*valid, *invalid]) == valid


def test_converts_moneylines_to_implied_probabilities(spark):
    expected = {-450.0: 450 / 550, 350.0: 100 / 450, 100.0: 0.5, -100.0: 0.5}
    expected |= dict.fromkeys([0.0, nan, inf, None])

    assert (
        parse_column_values(
            spark, "home_moneyline", list(expected), "market_home_implied_prob"
        )
        == expected
    )


def test_rest_difference_is_null_on_overflow(spark):
    games = build_games_df(
        spark, [make_game_row("AAA", home_rest=INT_MAX, away_rest=-1)]
    )

    assert games.first().sched_rest_diff is None


def test_spread_buckets_include_boundary_nearest_zero(spark):
    expected = {
        7.0: "home_favored_7_plus",
        3.0: "home_favored_3_to_6_5",
        0.5: "home_favored_under_3",
        -0.0: "pickem",
        -0.5: "away_favored_under_3",
        -3.0: "away_favored_3_to_6_5",
        -7.0: "away_favored_7_plus",
        None: "missing_spread",
    }
    spreads = create_literal_dataframe(
        spark, {"spread": "double"}, [(spread,) for spread in expected]
    )

    assert (
        dict(spreads.select("spread", spread_bucket(col("spread"))).collect())
        == expected
    )


def test_deduplication_keeps_latest_listing_with_scores(spark):
    duplicates = [
        make_game_row("AAA"),
        make_game_row("AAA", week="01", home_score=9),
        make_game_row("AAA", home_score=None),
    ]

    assert build_games_df(spark, duplicates).select("home_score").collect() == [(9,)]


def test_error_lists_all_missing_required_columns(listings):
    with pytest.raises(MissingColumnsError, match="schedules_raw .*: week, away_score"):
        build_games(listings.drop("away_score", "week"))


def test_allows_missing_optional_columns_and_listing_id(listings):
    assert_same_rows(
        build_games(listings.select(*SCHEDULE_REQUIRED)), build_games(listings)
    )


def test_duplicate_column_names_resolve_to_first_exact_match(listings):
    duplicate_columns_df = listings.select(
        lit(0).alias("Season"), "*", lit(99).alias("home_score")
    )

    assert_same_rows(build_games(duplicate_columns_df), build_games(listings))


def test_casts_source_columns_to_expected_types(spark):
    schema = {**SCHEDULE_REQUIRED, "div_game": "boolean", "home_moneyline": "string"}
    schema |= {"season": "bigint", "week": "double", "gameday": "timestamp_ntz"}
    schema |= {"home_score": "double"}
    kickoff = datetime(2023, 9, 10, 23, 30)
    rows = [
        (2023, "REG", 1.0, kickoff, "AAA", "ZZZ", 1.0, 0, True, "n/a"),
        (2023, "REG", 2.0, kickoff, "AAA", "ZZZ", nan, 0, True, "100"),
    ]

    games = build_games(create_literal_dataframe(spark, schema, rows))

    assert_same_rows(games, build_games_df(spark, [make_game_row("AAA", div_game=1)]))


def test_season_summary_pushes_down_filters_and_prunes_columns(spark, small_folder):
    plan = get_physical_plan(
        summaries.season_summary(spark, small_folder), "formatted"
    ).splitlines()
    pushed_filters, read_schema = (
        next(line for line in plan if line.startswith(prefix))
        for prefix in ("PushedF", "ReadSchema")
    )

    assert "EqualTo(game_type,REG)" in pushed_filters
    assert "In(season" in pushed_filters
    assert not [name for name in (*SCHEDULE_OPTIONAL, "notes") if name in read_schema]
