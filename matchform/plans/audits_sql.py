"""DuckDB SQL reference queries for the data-quality reports."""

from matchform.plans.tables_sql import (
    GAME_ORDER,
    GAMEDAY_IS_PARSEABLE,
    VALID_SCHEDULE_SQL,
    WEEK_IS_PARSEABLE,
    over,
    with_table_ctes,
)

SCHEDULE_REJECTS_SQL = over(
    f"""
    SELECT listing_id,
        CASE WHEN (season BETWEEN 2010 AND 2024) IS NOT TRUE THEN 'season'
             WHEN game_type IS DISTINCT FROM 'REG' THEN 'game_type'
             WHEN home_score IS NULL OR away_score IS NULL THEN 'unplayed'
             WHEN {WEEK_IS_PARSEABLE} IS NOT TRUE THEN 'week'
             WHEN {GAMEDAY_IS_PARSEABLE} IS NOT TRUE THEN 'gameday'
             WHEN (home_team <> away_team) IS NOT TRUE THEN 'teams'
             ELSE 'superseded'
        END AS reason,
        season, week, gameday, home_team, away_team, count(*) AS copies_n
    FROM schedules_raw
    WHERE listing_id NOT IN (SELECT max(listing_id) FROM valid WHERE played GROUP BY game_id)
    GROUP BY ALL
    """,
    valid=VALID_SCHEDULE_SQL,
)

TEAM_KEY_PROBLEMS_SQL = with_table_ctes("""
SELECT team_id, 'not_listed' AS problem, count(*) AS games_n,
       min(season) AS first_season, max(season) AS last_season
FROM team_games ANTI JOIN teams USING (team_id) GROUP BY team_id
UNION ALL
SELECT team_id, 'never_played', 0, NULL, NULL FROM teams ANTI JOIN team_games USING (team_id)
""")

SAME_DAY_LEAKAGE_SQL = with_table_ctes(f"""
SELECT game_id, team_id, gameday, same_day_before_n,
       CAST(len([d FOR d IN last3_days IF d = gameday]) AS INTEGER) AS same_day_in_last3_n
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY team_id, gameday ORDER BY {GAME_ORDER}) - 1
            AS same_day_before_n,
        list(gameday) OVER (
            PARTITION BY team_id ORDER BY {GAME_ORDER} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
        ) AS last3_days
    FROM team_games
) WHERE gameday IS NOT NULL AND same_day_before_n > 0
""")

REST_MISMATCHES_SQL = with_table_ctes(f"""
SELECT game_id, team_id, if(is_home = 1, home_rest, away_rest) AS source_rest, days_rest_calc,
       CAST(days_rest_calc AS BIGINT) - source_rest AS gap_days,
       row_number() OVER (PARTITION BY team_id, season ORDER BY {GAME_ORDER}) = 1 AS season_opener
FROM team_games JOIN (SELECT game_id, home_rest, away_rest FROM games) USING (game_id)
QUALIFY gap_days <> 0
""")
