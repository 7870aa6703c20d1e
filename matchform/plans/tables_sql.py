"""DuckDB SQL equivalents of the four core tables, built on views named after the raw inputs."""

from matchform.plans.tables import FAVOURITES_BY_CONFERENCE_QUERY
from matchform.schemas import GAMES, MATCHUP_DIFFERENCES, MATCHUP_FORM

GAME_ORDER = "season, gameday NULLS LAST, week, game_id"
GAME_COLUMNS = ", ".join(GAMES)


def over(query: str, **ctes: str) -> str:
    """Wrap ``query`` in a WITH clause that defines one CTE per keyword argument."""
    cte_definitions = ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM ({query})"


WEEK_IS_PARSEABLE = r"regexp_full_match(week, ' *[0-9]{1,4}(\.0+)? *')"

GAMEDAY_IS_PARSEABLE = """(gameday IS NULL OR (
    regexp_full_match(gameday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND TRY_CAST(gameday AS DATE) >= DATE '0001-01-01'))"""

# Select the valid rows from a table named `listings` and add the derived game columns.
VALID_LISTINGS_SQL = f"""
WITH typed AS (
    SELECT * REPLACE (
        CAST(TRY_CAST(week AS DECIMAL(6, 1)) AS INTEGER) AS week,
        TRY_CAST(gameday AS DATE) AS gameday,
        if(isfinite(home_moneyline), home_moneyline, NULL) AS home_moneyline,
        if(isfinite(away_moneyline), away_moneyline, NULL) AS away_moneyline,
        if(isfinite(spread_line), spread_line, NULL) AS spread_line,
        if(isfinite(total_line), total_line, NULL) AS total_line,
        if(isfinite("temp"), "temp", NULL) AS "temp",
        if(isfinite(wind), wind, NULL) AS wind)
    FROM listings
    WHERE season BETWEEN 2010 AND 2024 AND game_type = 'REG' AND home_team <> away_team
      AND {WEEK_IS_PARSEABLE} AND {GAMEDAY_IS_PARSEABLE}
)
SELECT *,
    printf('%d_W%02d_', season, week) || away_team || '_at_' || home_team AS game_id,
    CAST(home_score > away_score AS INTEGER) AS home_win,
    if(home_score > away_score, home_team, away_team) AS winner_team,
    CASE WHEN home_moneyline > 0 THEN 100 / (home_moneyline + 100)
         WHEN home_moneyline < 0 THEN -home_moneyline / (100 - home_moneyline)
    END AS market_home_implied_prob,
    CASE WHEN away_moneyline > 0 THEN 100 / (away_moneyline + 100)
         WHEN away_moneyline < 0 THEN -away_moneyline / (100 - away_moneyline)
    END AS market_away_implied_prob,
    market_home_implied_prob - market_away_implied_prob AS market_implied_prob_diff,
    TRY_CAST(CAST(home_rest AS BIGINT) - away_rest AS INTEGER) AS sched_rest_diff,
    home_score IS NOT NULL AND away_score IS NOT NULL AS played
FROM typed
"""

VALID_SCHEDULE_SQL = over(
    VALID_LISTINGS_SQL, listings="SELECT * EXCLUDE (game_id) FROM schedules_raw"
)

GAMES_SQL = over(
    f"""
    SELECT {GAME_COLUMNS} FROM valid WHERE played
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY listing_id DESC) = 1
    """,
    valid=VALID_SCHEDULE_SQL,
)

TEAMS_SQL = """
SELECT team_abbr AS team_id, team_full_name AS team_name, team_nick,
       team_conference AS team_conf, team_div AS team_division
FROM teams_raw WHERE team_abbr IS NOT NULL
QUALIFY src_order = min(src_order) OVER (PARTITION BY team_abbr)
"""

SIDES_FROM_GAMES_SQL = """
SELECT game_id, season, week, gameday, home_team AS team_id, away_team AS opponent_team,
       1 AS is_home, home_score AS points_for, away_score AS points_against, home_win AS win
FROM games
UNION ALL
SELECT game_id, season, week, gameday, away_team, home_team,
       0, away_score, home_score, CAST(away_score > home_score AS INTEGER)
FROM games
"""


def build_team_games_sql(history: str = "team_id") -> str:
    """Return SQL that builds team_games from ``games``, with windows partitioned by ``history``."""
    return f"""
    SELECT *,
        count(*) OVER earlier AS games_played_before,
        count(*) FILTER (win = 1) OVER earlier AS cum_wins_before,
        count(*) FILTER (win = 0) OVER earlier AS cum_losses_before,
        CAST(coalesce(sum(points_for) OVER earlier, 0) AS BIGINT) AS cum_points_for_before,
        CAST(coalesce(sum(points_against) OVER earlier, 0) AS BIGINT) AS cum_points_against_before,
        {window_mean_sql("win", "earlier", 0.5)} AS pregame_win_pct,
        {window_mean_sql("points_for", "earlier")} AS pregame_points_for_pg,
        {window_mean_sql("points_against", "earlier")} AS pregame_points_against_pg,
        pregame_points_for_pg - pregame_points_against_pg AS pregame_point_diff_pg,
        {window_mean_sql("points_for", "last3")} AS pregame_last3_points_for_pg,
        {window_mean_sql("points_against", "last3")} AS pregame_last3_points_against_pg,
        {window_mean_sql("win", "last3", 0.5)} AS pregame_last3_win_pct,
        pregame_last3_points_for_pg - pregame_last3_points_against_pg
            AS pregame_last3_point_diff_pg,
        CAST(coalesce(gameday - lag(gameday) OVER history, 7) AS INTEGER) AS days_rest_calc
    FROM ({SIDES_FROM_GAMES_SQL})
    WINDOW history AS (PARTITION BY {history} ORDER BY {GAME_ORDER}),
           earlier AS (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           last3 AS (history ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
    """


def window_mean_sql(column: str, window: str, default: float = 0.0) -> str:
    """Return SQL for a windowed sum divided by the row count, or ``default`` for an empty frame."""
    sum_expr = f"CAST(sum({column}) OVER {window} AS DOUBLE)"
    return f"coalesce({sum_expr} / count(*) OVER {window}, {default})"


_SIDE_COLUMNS = [
    f"{side}.{col} AS {side}_{col}" for side in ("home", "away") for col in MATCHUP_FORM
]
_DIFFERENCE_EXPRS = [
    f"home.{col} - away.{col} AS {name}" for name, col in MATCHUP_DIFFERENCES.items()
]

MATCHUPS_FROM_GAMES_SQL = over(
    f"""
    SELECT games.*, {", ".join(_SIDE_COLUMNS + _DIFFERENCE_EXPRS)}, home_win AS target_home_win
    FROM games
    JOIN team_games home ON home.game_id = games.game_id AND home.team_id = home_team
    JOIN team_games away ON away.game_id = games.game_id AND away.team_id = away_team
    """,
    team_games=build_team_games_sql(),
)

TEAM_GAMES_SQL = over(build_team_games_sql(), games=GAMES_SQL)

MATCHUPS_SQL = over(MATCHUPS_FROM_GAMES_SQL, games=GAMES_SQL)


def with_table_ctes(query: str, **extra_ctes: str) -> str:
    """Wrap ``query`` with CTEs for the four core tables and any ``extra_ctes``."""
    return over(
        query,
        teams=TEAMS_SQL,
        games=GAMES_SQL,
        team_games=build_team_games_sql(),
        matchups=MATCHUPS_FROM_GAMES_SQL,
        **extra_ctes,
    )


GAME_NUMBERS_SQL = with_table_ctes(f"""
SELECT game_id, season, gameday, week,
       row_number() OVER (ORDER BY {GAME_ORDER}) AS game_no,
       row_number() OVER (PARTITION BY season ORDER BY {GAME_ORDER}) AS season_game_no
FROM games
""")

TABLE_SHAPES_SQL = with_table_ctes("""
SELECT 'teams' AS table_name, count(*) AS rows_n, 5 AS columns_n, count(DISTINCT team_id) AS keys_n
FROM teams
UNION ALL SELECT 'games', count(*), 25, count(DISTINCT game_id) FROM games
UNION ALL SELECT 'team_games', count(*), 24, count(DISTINCT (game_id, team_id)) FROM team_games
UNION ALL SELECT 'matchups', count(*), 56, count(DISTINCT game_id) FROM matchups
""")

SEASON_COVERAGE_SQL = with_table_ctes("""
SELECT season,
       (SELECT count(*) FROM games WHERE season = team_games.season) AS games_n,
       count(*) AS team_games_n,
       (SELECT count(*) FROM matchups WHERE season = team_games.season) AS matchups_n,
       count(DISTINCT team_id) AS teams_n,
       count(DISTINCT team_id) FILTER (team_id IN (SELECT team_id FROM teams)) AS listed_teams_n
FROM team_games GROUP BY season
""")

FAVOURITES_BY_CONFERENCE_SQL = with_table_ctes(FAVOURITES_BY_CONFERENCE_QUERY)
