"""DuckDB SQL for the expected output of the maintenance jobs, expressed as full rebuilds."""

from collections.abc import Iterable

from matchform.plans.deliveries_sql import DELIVERED_TEAMS_SQL
from matchform.plans.tables_sql import (
    GAME_COLUMNS,
    GAMES_SQL,
    MATCHUPS_FROM_GAMES_SQL,
    MATCHUPS_SQL,
    TEAMS_SQL,
    VALID_LISTINGS_SQL,
    over,
    build_team_games_sql,
)
from matchform.schemas import GAMES, MATCHUPS, TEAMS

VALID_UPDATES_SQL = over(
    VALID_LISTINGS_SQL,
    listings="SELECT DISTINCT * FROM schedule_updates WHERE change_kind IN ('upsert', 'delete')",
)

LATEST_UPDATES_SQL = f"""
SELECT *, change_kind = 'upsert' AND played AS is_result FROM ({VALID_UPDATES_SQL})
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC, update_id DESC) = 1
"""

MERGED_GAMES_SQL = over(
    f"""
    SELECT {GAME_COLUMNS}, update_id FROM deciding WHERE is_result
    UNION ALL
    SELECT *, NULL FROM stored ANTI JOIN deciding USING (game_id)
    """,
    stored=GAMES_SQL,
    deciding=LATEST_UPDATES_SQL,
)

REFRESHED_MATCHUPS_SQL = over(
    MATCHUPS_FROM_GAMES_SQL, games=f"SELECT {GAME_COLUMNS} FROM ({MERGED_GAMES_SQL})"
)


def _any_column_changed_sql(columns: Iterable[str]) -> str:
    return " OR ".join(f'o."{name}" IS DISTINCT FROM n."{name}"' for name in columns)


CORRECTION_IMPACT_SQL = f"""
SELECT game_id, coalesce(n.season, o.season) AS season,
       CASE WHEN o.season IS NULL THEN 'added' WHEN n.season IS NULL THEN 'removed'
            WHEN {_any_column_changed_sql(GAMES)} THEN 'edited' ELSE 'history' END AS impact,
       o.target_home_win AS old_target, n.target_home_win AS new_target,
       o.pregame_win_pct_diff AS old_win_pct_diff, n.pregame_win_pct_diff AS new_win_pct_diff
FROM ({MATCHUPS_SQL}) o FULL JOIN ({REFRESHED_MATCHUPS_SQL}) n USING (game_id)
WHERE {_any_column_changed_sql(MATCHUPS)}
"""

_LATEST_TEAM_ATTRIBUTE_EXPRS = [
    f"last({name} ORDER BY received_at NULLS FIRST, file_id) FILTER ({name} IS NOT NULL) AS {name}"
    for name in TEAMS
    if name != "team_id"
]

UPSERTED_TEAMS_SQL = over(
    f"""
    SELECT n.*, CASE WHEN o.team_id IS NULL THEN 'inserted' WHEN {_any_column_changed_sql(TEAMS)} THEN 'updated'
                     ELSE 'unchanged' END AS status
    FROM (SELECT team_id, {", ".join(_LATEST_TEAM_ATTRIBUTE_EXPRS)} FROM versions GROUP BY team_id) n
    LEFT JOIN stored o ON o.team_id = n.team_id
    """,
    stored=TEAMS_SQL,
    versions=f"""
    SELECT * FROM stored
    UNION ALL BY NAME
    SELECT * FROM ({DELIVERED_TEAMS_SQL}) JOIN team_files USING (file_id)
    """,
)

CORRECTED_TOTALS_SQL = over(
    """
    SELECT 'teams' AS table_name, count(*) AS rows_n, 5 AS columns_n,
           count(DISTINCT team_id) AS keys_n,
           NULL::BIGINT AS points_total, NULL::BIGINT AS prior_wins_total FROM teams
    UNION ALL
    SELECT 'games', count(*), 25, count(DISTINCT game_id),
           coalesce(sum(home_score) + sum(away_score), 0)::BIGINT, NULL FROM games
    UNION ALL
    SELECT 'team_games', count(*), 24, count(DISTINCT (game_id, team_id)),
           coalesce(sum(points_for), 0)::BIGINT, coalesce(sum(cum_wins_before), 0)::BIGINT
    FROM team_games
    UNION ALL
    SELECT 'matchups', count(*), 56, count(DISTINCT game_id),
           coalesce(sum(home_score) + sum(away_score), 0)::BIGINT,
           coalesce(sum(home_cum_wins_before + away_cum_wins_before), 0)::BIGINT FROM matchups
    """,
    teams=UPSERTED_TEAMS_SQL,
    games=MERGED_GAMES_SQL,
    team_games=build_team_games_sql(),
    matchups=MATCHUPS_FROM_GAMES_SQL,
)

PREGAME_LINES_SQL = f"""
SELECT game_id, count(*) AS quotes_n,
       first(q.spread_line ORDER BY q.updated_at, q.update_id) AS opening_spread,
       last(q.spread_line ORDER BY q.updated_at, q.update_id) AS known_spread,
       max(q.updated_at) AS known_at,
       last(q.market_home_implied_prob ORDER BY q.updated_at, q.update_id) AS known_home_prob,
       g.spread_line AS stored_spread
FROM ({MERGED_GAMES_SQL}) g JOIN ({VALID_UPDATES_SQL}) q USING (game_id)
WHERE q.change_kind = 'upsert' AND q.spread_line IS NOT NULL AND q.received_at < g.gameday
GROUP BY game_id, g.spread_line
"""
