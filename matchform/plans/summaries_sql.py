"""DuckDB SQL equivalents of the descriptive reports."""

from matchform.plans.tables_sql import over, with_table_ctes

SEASON_SUMMARY_FROM_GAMES_SQL = """
SELECT season, count(*) AS games_n, avg(home_win) AS home_win_rate,
       avg(home_score) AS avg_home_score, avg(away_score) AS avg_away_score
FROM games GROUP BY ALL
"""

SPREAD_BUCKET_EXPR = """
CASE WHEN spread_line IS NULL THEN 'missing_spread'
     WHEN spread_line = 0 THEN 'pickem'
     WHEN abs(spread_line) < 3
         THEN if(spread_line > 0, 'home_favored_under_3', 'away_favored_under_3')
     WHEN abs(spread_line) < 7
         THEN if(spread_line > 0, 'home_favored_3_to_6_5', 'away_favored_3_to_6_5')
     ELSE if(spread_line > 0, 'home_favored_7_plus', 'away_favored_7_plus')
END"""

RECENT_FORM_GROUP_EXPR = """
CASE sign(last3_point_diff_pg_diff)
    WHEN -1 THEN 'home_recent_form_worse'
    WHEN 0 THEN 'recent_form_equal'
    WHEN 1 THEN 'home_recent_form_better'
END"""

SPREAD_BUCKETS_FROM_GAMES_SQL = f"""
SELECT {SPREAD_BUCKET_EXPR} AS spread_bucket, count(*) AS games_n, avg(home_win) AS home_win_rate
FROM games GROUP BY ALL
"""

SEASON_SUMMARY_SQL = with_table_ctes(SEASON_SUMMARY_FROM_GAMES_SQL)

SPREAD_BUCKET_SUMMARY_SQL = with_table_ctes(SPREAD_BUCKETS_FROM_GAMES_SQL)

RECENT_FORM_SUMMARY_SQL = with_table_ctes(f"""
SELECT {RECENT_FORM_GROUP_EXPR} AS recent_form_group, count(*) AS games_n, avg(home_win) AS home_win_rate
FROM matchups GROUP BY ALL
""")

CHART_SERIES_SQL = over(
    """
    SELECT 'home_win_rate_by_season' AS chart, CAST(season AS VARCHAR) AS x,
           CAST(row_number() OVER (ORDER BY season) AS INTEGER) AS point_no, home_win_rate
    FROM seasons
    UNION ALL
    SELECT 'home_win_rate_by_spread_bucket', spread_bucket,
           CAST(row_number() OVER (ORDER BY games_n DESC, spread_bucket) AS INTEGER), home_win_rate
    FROM buckets
    """,
    seasons=SEASON_SUMMARY_SQL,
    buckets=SPREAD_BUCKET_SUMMARY_SQL,
)

DIVISION_STANDINGS_SQL = with_table_ctes(
    """
    SELECT season, team_id, team_name, team_division, wins_n, losses_n, win_pct, point_diff,
           if(team_division IS NULL, NULL, CAST(rank() OVER division AS INTEGER)) AS division_rank
    FROM records LEFT JOIN teams USING (team_id)
    WINDOW division AS (PARTITION BY season, team_division ORDER BY win_pct DESC, point_diff DESC)
    """,
    records="""
    SELECT season, team_id, count(*) FILTER (win = 1) AS wins_n, count(*) - wins_n AS losses_n,
           wins_n / count(*) AS win_pct,
           CAST(sum(points_for) - sum(points_against) AS BIGINT) AS point_diff
    FROM team_games GROUP BY season, team_id
    """,
)


def _pick_metrics_sql(prefix: str, signal: str) -> str:
    hit_count_expr = (
        f"count(*) FILTER (if(home_win = 1, {signal} > 1e-9, {signal} < -1e-9))"
    )
    return f"""count(*) FILTER (abs({signal}) > 1e-9) AS {prefix}_picks_n,
        {hit_count_expr} / nullif({prefix}_picks_n, 0) AS {prefix}_hit_rate"""


FORM_RELIABILITY_SQL = with_table_ctes(f"""
SELECT week, count(*) AS games_n, {_pick_metrics_sql("history", "pregame_point_diff_pg_diff")},
       {_pick_metrics_sql("recent", "last3_point_diff_pg_diff")}, {_pick_metrics_sql("spread", "spread_line")}
FROM matchups GROUP BY week
""")

HOME_ADVANTAGE_SQL = with_table_ctes("""
SELECT factor, coalesce(factor_level, 'missing') AS factor_level, count(*) AS games_n,
       avg(home_win) AS home_win_rate, avg(CAST(home_score AS BIGINT) - away_score) AS avg_margin
FROM (
    SELECT *,
        unnest(['rest', 'div_game', 'roof', 'surface', 'temp', 'wind']) AS factor,
        unnest([
            ['away_more', 'equal', 'home_more'][sign(sched_rest_diff) + 2],
            CAST(div_game AS VARCHAR), roof, surface,
            CASE WHEN "temp" <= 32 THEN 'freezing' WHEN "temp" > 32 THEN 'above_freezing' END,
            CASE WHEN wind >= 15 THEN 'windy' WHEN wind < 15 THEN 'calm' END
        ]) AS factor_level
    FROM games
) GROUP BY 1, 2
""")

MARKET_CALIBRATION_SQL = with_table_ctes("""
SELECT CAST(least(floor(10 * h), 9) AS INTEGER) AS bin_no, count(*) AS games_n,
       avg(h) AS mean_implied_prob, avg(h / (h + a)) AS mean_fair_prob,
       avg(h + a - 1) AS mean_overround, avg(home_win) AS home_win_rate
FROM (SELECT market_home_implied_prob AS h, market_away_implied_prob AS a, home_win FROM games)
WHERE h + a IS NOT NULL GROUP BY ALL
""")

LINE_ERRORS_SQL = with_table_ctes("""
SELECT season,
       count(*) FILTER (spread > 0) AS home_cover_n, count(*) FILTER (spread = 0) AS spread_push_n,
       count(*) FILTER (spread < 0) AS away_cover_n, avg(abs(spread)) AS spread_mae,
       count(*) FILTER (total > 0) AS over_n, count(*) FILTER (total = 0) AS total_push_n,
       count(*) FILTER (total < 0) AS under_n, avg(abs(total)) AS total_mae
FROM (
    SELECT season, CAST(home_score AS DOUBLE) - away_score - spread_line AS spread,
           CAST(home_score AS DOUBLE) + away_score - total_line AS total
    FROM games
) GROUP BY season
""")

TOP_UPSETS_SQL = with_table_ctes("""
SELECT season,
       CAST(row_number() OVER (PARTITION BY season ORDER BY winner_prob, game_id) AS INTEGER)
           AS upset_no,
       game_id, winner_team, if(home_win = 1, away_team, home_team) AS loser_team, winner_prob,
       abs(CAST(home_score AS BIGINT) - away_score) AS margin
FROM (
    SELECT *, if(home_win = 1, market_home_implied_prob, market_away_implied_prob) AS winner_prob
    FROM games
)
WHERE home_score <> away_score AND winner_prob IS NOT NULL
QUALIFY upset_no <= 10
""")
