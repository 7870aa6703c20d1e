"""Compare every query that has a SQL equivalent against its DuckDB result."""

import pytest

from matchform.operators.slicing import MIN_SLICE_ROWS_SETTING
from matchform.plans import (
    audits,
    audits_sql,
    deliveries,
    deliveries_sql,
    features,
    features_sql,
    forecasts,
    forecasts_sql,
    form,
    form_sql,
    maintenance_sql,
    streams,
    streams_sql,
    summaries,
    summaries_sql,
    tables,
    tables_sql,
)
from tests.ahead import prefetch_query_results
from tests.compare import assert_same_rows, get_physical_plan, run_duckdb

SQL_BY_QUERY = {
    tables.build_teams: tables_sql.TEAMS_SQL,
    tables.build_games: tables_sql.GAMES_SQL,
    tables.build_team_games: tables_sql.TEAM_GAMES_SQL,
    tables.build_matchups: tables_sql.MATCHUPS_SQL,
    tables.order_games: tables_sql.GAME_NUMBERS_SQL,
    tables.build_all_tables: tables_sql.TABLE_SHAPES_SQL,
    tables.publish_exported_tables: tables_sql.SEASON_COVERAGE_SQL,
    tables.run_sql: tables_sql.FAVOURITES_BY_CONFERENCE_SQL,
    summaries.season_summary: summaries_sql.SEASON_SUMMARY_SQL,
    summaries.spread_bucket_summary: summaries_sql.SPREAD_BUCKET_SUMMARY_SQL,
    summaries.recent_form_summary: summaries_sql.RECENT_FORM_SUMMARY_SQL,
    summaries.chart_series: summaries_sql.CHART_SERIES_SQL,
    summaries.division_standings: summaries_sql.DIVISION_STANDINGS_SQL,
    summaries.form_reliability_by_week: summaries_sql.FORM_RELIABILITY_SQL,
    summaries.home_advantage_by_context: summaries_sql.HOME_ADVANTAGE_SQL,
    summaries.market_calibration: summaries_sql.MARKET_CALIBRATION_SQL,
    summaries.line_error_summary: summaries_sql.LINE_ERRORS_SQL,
    summaries.top_upsets: summaries_sql.TOP_UPSETS_SQL,
    audits.schedule_rejects: audits_sql.SCHEDULE_REJECTS_SQL,
    audits.team_key_audit: audits_sql.TEAM_KEY_PROBLEMS_SQL,
    audits.same_day_leakage_audit: audits_sql.SAME_DAY_LEAKAGE_SQL,
    audits.rest_mismatch_audit: audits_sql.REST_MISMATCHES_SQL,
    deliveries.check_schedule_files: deliveries_sql.SCHEDULE_FILE_CHECKS_SQL,
    deliveries.ingest_schedule_files: deliveries_sql.DELIVERED_GAMES_SQL,
    deliveries.ingest_team_files: deliveries_sql.DELIVERED_TEAMS_SQL,
    form.upcoming_matchups: form_sql.UPCOMING_MATCHUPS_SQL,
    form.current_team_form: form_sql.CURRENT_TEAM_FORM_SQL,
    form.season_reset_form: form_sql.SEASON_RESET_FORM_SQL,
    form.form_windows: form_sql.FORM_WINDOWS_SQL,
    form.venue_form: form_sql.VENUE_FORM_SQL,
    form.head_to_head_form: form_sql.HEAD_TO_HEAD_SQL,
    form.strength_of_schedule: form_sql.SCHEDULE_STRENGTH_SQL,
    features.model_frame: features_sql.MODEL_FRAME_SQL,
    features.split_summary: features_sql.SPLIT_SUMMARY_SQL,
    features.majority_baseline: features_sql.MAJORITY_BASELINE_SQL,
    features.training_feature_stats: features_sql.TRAINING_STATISTICS_SQL,
    features.impute_median: features_sql.IMPUTED_FEATURES_SQL,
    features.standardize_features: features_sql.STANDARDIZED_FEATURES_SQL,
    features.feature_profile: features_sql.FEATURE_PROFILE_SQL,
    features.feature_correlations: features_sql.FEATURE_CORRELATIONS_SQL,
    features.feature_auc: features_sql.FEATURE_AUC_SQL,
    forecasts.grade_forecasts: forecasts_sql.GRADED_FORECASTS_SQL,
    forecasts.forecast_accuracy: forecasts_sql.FORECAST_ACCURACY_SQL,
    forecasts.forecast_calibration: forecasts_sql.FORECAST_CALIBRATION_SQL,
    forecasts.roc_auc: forecasts_sql.ROC_AUC_SQL,
    forecasts.roc_curve: forecasts_sql.ROC_CURVE_SQL,
    forecasts.confusion_matrix: forecasts_sql.CONFUSION_MATRIX_SQL,
    forecasts.classification_report: forecasts_sql.CLASSIFICATION_REPORT_SQL,
    forecasts.select_model: forecasts_sql.SELECTED_PREDICTIONS_SQL,
    forecasts.tune_threshold: forecasts_sql.TUNED_THRESHOLDS_SQL,
    forecasts.forecasts_versus_market: forecasts_sql.VERSUS_MARKET_SQL,
    forecasts.moneyline_betting_backtest: forecasts_sql.BETTING_BACKTEST_SQL,
    streams.stream_game_updates: maintenance_sql.MERGED_GAMES_SQL,
    streams.stream_team_form: streams_sql.LIVE_TEAM_FORM_SQL,
    streams.stream_spread_buckets: streams_sql.LIVE_SPREAD_BUCKETS_SQL,
    streams.stream_feed_activity: streams_sql.FEED_ACTIVITY_SQL,
    streams.stream_schedule_files: streams_sql.DELIVERED_SEASONS_SQL,
    streams.stream_forecast_accuracy: streams_sql.WEEKLY_ACCURACY_SQL,
    streams.stream_forecast_results: streams_sql.FORECAST_RESULT_PAIRS_SQL,
}


@pytest.fixture(scope="module")
def sliced_results(request, spark, awkward_folder):
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, "2")
    session.sql("CREATE DATABASE IF NOT EXISTS sliced")
    session.catalog.setCurrentDatabase("sliced")
    yield from prefetch_query_results(
        request, lambda query: query(session, awkward_folder).toArrow()
    )


@pytest.fixture(scope="module")
def plain_results(request, spark, small_folder):
    def get_plan_and_rows(query):
        result_df = query(spark, small_folder)
        return get_physical_plan(result_df), result_df.toArrow()

    yield from prefetch_query_results(request, get_plan_and_rows)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_sliced_query_matches_sql_on_edge_cases(sliced_results, awkward_folder, query):
    expected = run_duckdb(SQL_BY_QUERY[query], awkward_folder)

    assert expected.num_rows > 0
    assert_same_rows(sliced_results[query].result(), expected)
