"""DuckDB SQL for the expected output of the streaming jobs once all input is processed."""

from matchform.plans.deliveries_sql import DELIVERED_GAMES_SQL
from matchform.plans.forecasts_sql import with_graded_ctes
from matchform.plans.form_sql import CURRENT_FORM_FROM_TEAM_GAMES_SQL
from matchform.plans.maintenance_sql import (
    LATEST_UPDATES_SQL,
    MERGED_GAMES_SQL,
    VALID_UPDATES_SQL,
)
from matchform.plans.summaries_sql import (
    SEASON_SUMMARY_FROM_GAMES_SQL,
    SPREAD_BUCKETS_FROM_GAMES_SQL,
)
from matchform.plans.tables_sql import SIDES_FROM_GAMES_SQL, over

LIVE_TEAM_FORM_SQL = over(
    CURRENT_FORM_FROM_TEAM_GAMES_SQL,
    games=MERGED_GAMES_SQL,
    team_games=SIDES_FROM_GAMES_SQL,
)

LIVE_SPREAD_BUCKETS_SQL = over(
    SPREAD_BUCKETS_FROM_GAMES_SQL,
    games=f"SELECT * FROM ({LATEST_UPDATES_SQL}) WHERE is_result",
)

DELIVERED_SEASONS_SQL = over(SEASON_SUMMARY_FROM_GAMES_SQL, games=DELIVERED_GAMES_SQL)

FEED_ACTIVITY_SQL = f"""
SELECT CAST(u.updated_at AS DATE) AS update_day, count(*) AS updates_n,
       count(usable.game_id) AS usable_n,
       count(*) FILTER (usable.change_kind = 'upsert' AND played) AS results_n,
       count(*) FILTER (usable.change_kind = 'delete') AS deletes_n,
       count(*) FILTER (CAST(u.received_at AS DATE) > CAST(u.updated_at AS DATE)) AS late_n
FROM (SELECT DISTINCT update_id, updated_at, received_at FROM schedule_updates) u
LEFT JOIN ({VALID_UPDATES_SQL}) usable USING (update_id)
GROUP BY ALL
"""

WEEKLY_ACCURACY_SQL = with_graded_ctes("""
SELECT model, season, week, count(*) AS games_n, count(*) FILTER (prediction = label) AS correct_n,
       correct_n / games_n AS accuracy
FROM graded JOIN games USING (game_id) GROUP BY model, season, week
""")

FORECAST_RESULT_PAIRS_SQL = f"""
SELECT DISTINCT forecast_id, update_id, model, game_id, probability, home_win AS label,
       (probability >= 0.5) = (home_win = 1) AS correct
FROM forecasts JOIN ({VALID_UPDATES_SQL}) USING (season, week, home_team, away_team)
WHERE change_kind = 'upsert' AND played AND probability BETWEEN 0 AND 1
  AND updated_at > issued_at AND updated_at <= issued_at + INTERVAL 7 DAY
"""
