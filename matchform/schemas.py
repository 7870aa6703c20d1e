"""Schemas for every table the library reads or writes, with columns in storage order."""

from collections.abc import Mapping

Schema = Mapping[str, str]
"""Mapping of column name to Spark SQL type."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string accepted by Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


# Input schemas. Week and gameday arrive as strings and are validated before casting.

SCHEDULE_REQUIRED = {
    "season": "int",
    "game_type": "string",
    "week": "string",
    "gameday": "string",
    "home_team": "string",
    "away_team": "string",
    "home_score": "int",
    "away_score": "int",
}

SCHEDULE_OPTIONAL = {
    "home_rest": "int",
    "away_rest": "int",
    "home_moneyline": "double",
    "away_moneyline": "double",
    "spread_line": "double",
    "total_line": "double",
    "div_game": "int",
    "roof": "string",
    "surface": "string",
    "temp": "double",
    "wind": "double",
}

SCHEDULE = {**SCHEDULE_REQUIRED, **SCHEDULE_OPTIONAL}

UPDATE_HEADER = {
    "update_id": "bigint",
    "updated_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
    "change_kind": "string",
}

SCHEDULE_UPDATES = {**UPDATE_HEADER, **SCHEDULE}

FORECASTS = {
    "forecast_id": "bigint",
    "model": "string",
    "issued_at": "timestamp_ntz",
    "season": "int",
    "week": "int",
    "home_team": "string",
    "away_team": "string",
    "probability": "double",
}

DELIVERED_FILES = {
    "file_id": "bigint",
    "file_name": "string",
    "received_at": "timestamp_ntz",
    "csv_text": "string",
}

# Source aliases for each team column, in order of precedence.
TEAM_ALIASES = {
    "team_id": ("team_id", "team_abbr", "team"),
    "team_name": ("team_name", "team_full_name"),
    "team_nick": ("team_nick",),
    "team_conf": ("team_conf", "team_conference"),
    "team_division": ("team_division", "team_div"),
}

# Schemas for the four core tables.

TEAMS = dict.fromkeys(TEAM_ALIASES, "string")

GAME_CALENDAR = {"game_id": "string", "season": "int", "week": "int", "gameday": "date"}

FIXTURE = {**GAME_CALENDAR, "home_team": "string", "away_team": "string"}

RESULT = {**FIXTURE, "home_score": "int", "away_score": "int"}

GAMES = {
    **RESULT,
    **SCHEDULE_OPTIONAL,
    "home_win": "int",
    "winner_team": "string",
    "market_home_implied_prob": "double",
    "market_away_implied_prob": "double",
    "market_implied_prob_diff": "double",
    "sched_rest_diff": "int",
}

SIDE = {
    **GAME_CALENDAR,
    "team_id": "string",
    "opponent_team": "string",
    "is_home": "int",
    "points_for": "int",
    "points_against": "int",
    "win": "int",
}

FORM = {
    "games_played_before": "bigint",
    "cum_wins_before": "bigint",
    "cum_losses_before": "bigint",
    "cum_points_for_before": "bigint",
    "cum_points_against_before": "bigint",
    "pregame_win_pct": "double",
    "pregame_points_for_pg": "double",
    "pregame_points_against_pg": "double",
    "pregame_point_diff_pg": "double",
    "pregame_last3_points_for_pg": "double",
    "pregame_last3_points_against_pg": "double",
    "pregame_last3_win_pct": "double",
    "pregame_last3_point_diff_pg": "double",
    "days_rest_calc": "int",
}

TEAM_GAMES = {**SIDE, **FORM}

# A team-game row that also stores aggregated totals for the team's prior games.
COMPACTED_SIDE = {
    **SIDE,
    "carried": "struct<games_played_before: bigint, cum_wins_before: bigint, "
    "cum_points_for_before: bigint, cum_points_against_before: bigint>",
}

# Form features included in a matchup for both the home and away team.
MATCHUP_FORM = (
    "games_played_before",
    "cum_wins_before",
    "cum_losses_before",
    "pregame_win_pct",
    "pregame_points_for_pg",
    "pregame_points_against_pg",
    "pregame_point_diff_pg",
    "pregame_last3_win_pct",
    "pregame_last3_point_diff_pg",
    "days_rest_calc",
)

# Maps each home-minus-away matchup column to its source form feature.
MATCHUP_DIFFERENCES = {
    "pregame_win_pct_diff": "pregame_win_pct",
    "pregame_points_for_pg_diff": "pregame_points_for_pg",
    "pregame_points_against_pg_diff": "pregame_points_against_pg",
    "pregame_point_diff_pg_diff": "pregame_point_diff_pg",
    "games_played_before_diff": "games_played_before",
    "cum_wins_before_diff": "cum_wins_before",
    "cum_losses_before_diff": "cum_losses_before",
    "last3_win_pct_diff": "pregame_last3_win_pct",
    "last3_point_diff_pg_diff": "pregame_last3_point_diff_pg",
    "calc_rest_diff": "days_rest_calc",
}

MATCHUPS = {
    **GAMES,
    **{
        f"{side}_{name}": FORM[name]
        for side in ("home", "away")
        for name in MATCHUP_FORM
    },
    **{name: FORM[feature] for name, feature in MATCHUP_DIFFERENCES.items()},
    "target_home_win": "int",
}

TABLE_SCHEMAS = {
    "teams": TEAMS,
    "games": GAMES,
    "team_games": TEAM_GAMES,
    "matchups": MATCHUPS,
}

TABLE_KEYS = {
    "teams": ("team_id",),
    "games": ("game_id",),
    "team_games": ("game_id", "team_id"),
    "matchups": ("game_id",),
}

# Change tracking for stored tables. For each key, the highest version takes precedence.

TOMBSTONE_COLUMN = "removed"

UPDATE_VERSION = {"updated_at": "timestamp_ntz", "update_id": "bigint"}

DELIVERY_VERSION = {
    "received_at": "timestamp_ntz",
    "file_id": "bigint",
    "line_no": "int",
}

FORECAST_VERSION = {"issued_at": "timestamp_ntz", "forecast_id": "bigint"}

# Model inputs, in feature vector order.

LABEL = "target_home_win"

FORM_FEATURES = (
    "home_pregame_win_pct",
    "away_pregame_win_pct",
    "home_pregame_points_for_pg",
    "away_pregame_points_for_pg",
    "home_pregame_points_against_pg",
    "away_pregame_points_against_pg",
    "home_pregame_point_diff_pg",
    "away_pregame_point_diff_pg",
    "pregame_win_pct_diff",
    "pregame_points_for_pg_diff",
    "pregame_points_against_pg_diff",
    "pregame_point_diff_pg_diff",
    "home_games_played_before",
    "away_games_played_before",
    "home_cum_wins_before",
    "away_cum_wins_before",
    "home_cum_losses_before",
    "away_cum_losses_before",
    "games_played_before_diff",
    "cum_wins_before_diff",
    "cum_losses_before_diff",
    "home_pregame_last3_win_pct",
    "away_pregame_last3_win_pct",
    "home_pregame_last3_point_diff_pg",
    "away_pregame_last3_point_diff_pg",
    "last3_win_pct_diff",
    "last3_point_diff_pg_diff",
)

REST_FEATURES = (
    "home_rest",
    "away_rest",
    "sched_rest_diff",
    "home_days_rest_calc",
    "away_days_rest_calc",
    "calc_rest_diff",
)

MARKET_FEATURES = (
    "spread_line",
    "total_line",
    "home_moneyline",
    "away_moneyline",
    "market_home_implied_prob",
    "market_away_implied_prob",
    "market_implied_prob_diff",
)

CONDITION_FEATURES = ("div_game", "temp", "wind")

FEATURES = (*FORM_FEATURES, *REST_FEATURES, *MARKET_FEATURES, *CONDITION_FEATURES)
