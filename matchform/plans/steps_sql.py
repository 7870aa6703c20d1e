"""DuckDB SQL equivalents of the individual pipeline steps."""

from matchform.plans.features_sql import with_feature_ctes
from matchform.plans.summaries_sql import RECENT_FORM_GROUP_EXPR, SPREAD_BUCKET_EXPR
from matchform.plans.tables_sql import (
    GAMEDAY_IS_PARSEABLE,
    SIDES_FROM_GAMES_SQL,
    WEEK_IS_PARSEABLE,
    with_table_ctes,
)
from matchform.schemas import (
    FEATURES,
    LABEL,
    MATCHUP_DIFFERENCES,
    MATCHUP_FORM,
    SCHEDULE,
    SIDE,
)


def _select_columns_sql(table: str, *columns: str) -> str:
    key_columns = "game_id, team_id, gameday" if table == "team_games" else "game_id"
    return with_table_ctes(f"SELECT {key_columns}, {', '.join(columns)} FROM {table}")


_STANDARD_COLUMNS = [
    (
        f'if(isfinite("{name}"), "{name}", NULL) AS "{name}"'
        if data_type == "double"
        else name
    )
    for name, data_type in SCHEDULE.items()
]
_IMPLIED_PROB_COLUMNS = "market_home_implied_prob, market_away_implied_prob"
_HOME_FORM_COLUMNS = [f"home_{name}" for name in MATCHUP_FORM]
_AWAY_FORM_COLUMNS = [f"away_{name}" for name in MATCHUP_FORM]

SCAN_SCHEDULES_SQL = "SELECT * FROM schedules_raw WHERE season BETWEEN 2010 AND 2024"
SCAN_TEAMS_SQL = "SELECT * FROM teams_raw"
NORMALIZE_ALIASES_SQL = """
SELECT team_abbr AS team_id, team_full_name AS team_name, team_nick,
       team_conference AS team_conf, team_div AS team_division, src_order
FROM teams_raw
"""
SELECT_AVAILABLE_SQL = (
    f"SELECT listing_id, {', '.join(_STANDARD_COLUMNS)} FROM schedules_raw"
)
FILTER_REGULAR_SEASON_SQL = (
    f"{SELECT_AVAILABLE_SQL} WHERE season BETWEEN 2010 AND 2024 AND game_type = 'REG'"
)
FILTER_COMPLETED_SQL = (
    f"{SELECT_AVAILABLE_SQL} WHERE home_score IS NOT NULL AND away_score IS NOT NULL"
)
COERCE_SEASON_WEEK_SQL = f"""
SELECT listing_id, season, week, CAST(TRY_CAST(week AS DOUBLE) AS INTEGER) AS week_no
FROM schedules_raw WHERE {WEEK_IS_PARSEABLE}
"""
PARSE_GAMEDAY_SQL = f"""
SELECT listing_id, gameday,
       if({GAMEDAY_IS_PARSEABLE}, TRY_CAST(gameday AS DATE), NULL) AS parsed_gameday
FROM schedules_raw
"""

GAME_ID_SQL = _select_columns_sql("games", "season, week, away_team, home_team")
WIN_FLAG_SQL = _select_columns_sql("games", "home_score, away_score, home_win")
WINNER_TEAM_SQL = _select_columns_sql(
    "games", "home_team, away_team, home_win, winner_team"
)
IMPLIED_PROBABILITY_SQL = _select_columns_sql(
    "games", "home_moneyline, away_moneyline", _IMPLIED_PROB_COLUMNS
)
MARKET_PROBABILITY_DIFF_SQL = _select_columns_sql(
    "games", _IMPLIED_PROB_COLUMNS, "market_implied_prob_diff"
)
SCHEDULED_REST_DIFF_SQL = _select_columns_sql(
    "games", "home_rest, away_rest, sched_rest_diff"
)
SPREAD_BUCKET_SQL = _select_columns_sql(
    "games", f"spread_line, {SPREAD_BUCKET_EXPR} AS spread_bucket"
)

STACK_SIDES_SQL = with_table_ctes(SIDES_FROM_GAMES_SQL)
ORDER_BY_TEAM_SQL = with_table_ctes(
    f"SELECT {', '.join(SIDE)}, games_played_before + 1 AS team_game_no FROM team_games"
)
PRIOR_GAME_COUNT_SQL = _select_columns_sql("team_games", "games_played_before")
PRIOR_WINS_SQL = _select_columns_sql("team_games", "cum_wins_before")
PRIOR_LOSSES_SQL = _select_columns_sql("team_games", "cum_losses_before")
PRIOR_POINTS_SQL = _select_columns_sql(
    "team_games", "cum_points_for_before, cum_points_against_before"
)
PRIOR_WIN_RATE_SQL = _select_columns_sql("team_games", "pregame_win_pct")
PRIOR_POINTS_PER_GAME_SQL = _select_columns_sql(
    "team_games", "pregame_points_for_pg, pregame_points_against_pg"
)
PRIOR_POINT_MARGIN_SQL = _select_columns_sql("team_games", "pregame_point_diff_pg")
RECENT_POINTS_PER_GAME_SQL = _select_columns_sql(
    "team_games", "pregame_last3_points_for_pg, pregame_last3_points_against_pg"
)
RECENT_WIN_RATE_SQL = _select_columns_sql("team_games", "pregame_last3_win_pct")
RECENT_POINT_MARGIN_SQL = _select_columns_sql(
    "team_games", "pregame_last3_point_diff_pg"
)
REST_DAYS_SQL = _select_columns_sql("team_games", "days_rest_calc")

SIDE_FEATURES_SQL = _select_columns_sql(
    "matchups", *_HOME_FORM_COLUMNS, *_AWAY_FORM_COLUMNS
)
JOIN_HOME_FEATURES_SQL = _select_columns_sql(
    "matchups", "home_team, home_score", *_HOME_FORM_COLUMNS
)
JOIN_AWAY_FEATURES_SQL = _select_columns_sql(
    "matchups", "away_team, away_score", *_AWAY_FORM_COLUMNS
)
MATCHUP_DIFFS_SQL = _select_columns_sql("matchups", *MATCHUP_DIFFERENCES)
RECENT_FORM_GROUP_SQL = _select_columns_sql(
    "matchups",
    f"last3_point_diff_pg_diff, {RECENT_FORM_GROUP_EXPR} AS recent_form_group",
)
ASSEMBLE_FEATURES_SQL = with_feature_ctes(f"""
SELECT game_id, split, {LABEL}, CAST(row_number() OVER vector - 1 AS INTEGER) AS slot,
       imputed AS value
FROM filled WHERE median IS NOT NULL
WINDOW vector AS (PARTITION BY game_id ORDER BY list_position({list(FEATURES)}, feature))
""")
