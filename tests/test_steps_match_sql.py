"""Compare each individual build step against its DuckDB result."""

import pytest

from matchform.plans import steps, steps_sql
from tests.ahead import prefetch_query_results
from tests.compare import assert_same_rows, run_duckdb

SQL_BY_STEP = {
    steps.scan_schedules: steps_sql.SCAN_SCHEDULES_SQL,
    steps.scan_teams: steps_sql.SCAN_TEAMS_SQL,
    steps.normalize_aliases: steps_sql.NORMALIZE_ALIASES_SQL,
    steps.select_available: steps_sql.SELECT_AVAILABLE_SQL,
    steps.filter_regular_season: steps_sql.FILTER_REGULAR_SEASON_SQL,
    steps.filter_completed: steps_sql.FILTER_COMPLETED_SQL,
    steps.coerce_season_week: steps_sql.COERCE_SEASON_WEEK_SQL,
    steps.parse_gameday: steps_sql.PARSE_GAMEDAY_SQL,
    steps.game_id: steps_sql.GAME_ID_SQL,
    steps.win_flag: steps_sql.WIN_FLAG_SQL,
    steps.winner_team: steps_sql.WINNER_TEAM_SQL,
    steps.implied_probability: steps_sql.IMPLIED_PROBABILITY_SQL,
    steps.market_probability_diff: steps_sql.MARKET_PROBABILITY_DIFF_SQL,
    steps.scheduled_rest_diff: steps_sql.SCHEDULED_REST_DIFF_SQL,
    steps.spread_bucket: steps_sql.SPREAD_BUCKET_SQL,
    steps.stack_sides: steps_sql.STACK_SIDES_SQL,
    steps.order_by_team: steps_sql.ORDER_BY_TEAM_SQL,
    steps.prior_game_count: steps_sql.PRIOR_GAME_COUNT_SQL,
    steps.prior_wins: steps_sql.PRIOR_WINS_SQL,
    steps.prior_losses: steps_sql.PRIOR_LOSSES_SQL,
    steps.prior_points: steps_sql.PRIOR_POINTS_SQL,
    steps.prior_win_rate: steps_sql.PRIOR_WIN_RATE_SQL,
    steps.prior_points_per_game: steps_sql.PRIOR_POINTS_PER_GAME_SQL,
    steps.prior_point_margin: steps_sql.PRIOR_POINT_MARGIN_SQL,
    steps.recent_points_per_game: steps_sql.RECENT_POINTS_PER_GAME_SQL,
    steps.recent_win_rate: steps_sql.RECENT_WIN_RATE_SQL,
    steps.recent_point_margin: steps_sql.RECENT_POINT_MARGIN_SQL,
    steps.rest_days: steps_sql.REST_DAYS_SQL,
    steps.side_features: steps_sql.SIDE_FEATURES_SQL,
    steps.join_home_features: steps_sql.JOIN_HOME_FEATURES_SQL,
    steps.join_away_features: steps_sql.JOIN_AWAY_FEATURES_SQL,
    steps.matchup_diffs: steps_sql.MATCHUP_DIFFS_SQL,
    steps.recent_form_group: steps_sql.RECENT_FORM_GROUP_SQL,
    steps.assemble_features: steps_sql.ASSEMBLE_FEATURES_SQL,
}


@pytest.fixture(scope="module")
def step_results(request, spark, awkward_folder):
    yield from prefetch_query_results(
        request, lambda query: query(spark, awkward_folder).toArrow()
    )


@pytest.mark.parametrize("query", SQL_BY_STEP)
def test_step_matches_sql_on_edge_cases(step_results, awkward_folder, query):
    assert_same_rows(
        step_results[query].result(), run_duckdb(SQL_BY_STEP[query], awkward_folder)
    )
