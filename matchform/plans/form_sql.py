"""DuckDB SQL for the additional team form views."""

from matchform.plans.tables_sql import (
    GAME_ORDER,
    VALID_SCHEDULE_SQL,
    window_mean_sql,
    with_table_ctes,
    build_team_games_sql,
)
from matchform.schemas import FEATURES, FIXTURE, MATCHUP_DIFFERENCES

_PRIOR_GAMES_WINDOW = (
    f"ORDER BY {GAME_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)
_GAME_ORDER_DESC = "season DESC, gameday DESC NULLS FIRST, week DESC, game_id DESC"

CURRENT_FORM_FROM_TEAM_GAMES_SQL = f"""
SELECT team_id, count(*) AS games_n,
       count(*) FILTER (win = 1) AS wins_n, count(*) FILTER (win = 0) AS losses_n,
       CAST(sum(scored) AS BIGINT) AS points_for, CAST(sum(allowed) AS BIGINT) AS points_against,
       avg(win) AS win_pct, avg(scored) - avg(allowed) AS point_diff_pg,
       avg(win) FILTER (age <= 3) AS last3_win_pct,
       avg(scored) FILTER (age <= 3) - avg(allowed) FILTER (age <= 3) AS last3_point_diff_pg,
       max(game_id) FILTER (age = 1) AS last_game_id, max(gameday) FILTER (age = 1) AS last_gameday
FROM (
    SELECT team_id, game_id, gameday, win, points_for AS scored, points_against AS allowed,
           row_number() OVER (PARTITION BY team_id ORDER BY {_GAME_ORDER_DESC}) AS age
    FROM team_games
) GROUP BY team_id
"""

CURRENT_TEAM_FORM_SQL = with_table_ctes(CURRENT_FORM_FROM_TEAM_GAMES_SQL)

SEASON_RESET_FORM_SQL = with_table_ctes(build_team_games_sql(history="team_id, season"))


def _recent_form_sql(n: int) -> str:
    window = f"(history ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
    margin = f"{window_mean_sql('points_for', window)} - {window_mean_sql('points_against', window)}"
    return f"{window_mean_sql('win', window, 0.5)} AS last{n}_win_pct, {margin} AS last{n}_point_diff_pg"


FORM_WINDOWS_SQL = with_table_ctes(f"""
SELECT game_id, team_id, {_recent_form_sql(3)}, {_recent_form_sql(5)}, {_recent_form_sql(10)}
FROM team_games WINDOW history AS (PARTITION BY team_id ORDER BY {GAME_ORDER})
""")

VENUE_FORM_SQL = with_table_ctes(f"""
SELECT game_id,
       count(*) OVER at_home AS home_venue_games,
       {window_mean_sql("CAST(margin > 0 AS INTEGER)", "at_home", 0.5)} AS home_venue_win_pct,
       {window_mean_sql("margin", "at_home")} AS home_venue_margin,
       count(*) OVER on_road AS away_venue_games,
       {window_mean_sql("CAST(margin < 0 AS INTEGER)", "on_road", 0.5)} AS away_venue_win_pct,
       {window_mean_sql("-margin", "on_road")} AS away_venue_margin
FROM (SELECT *, CAST(home_score AS BIGINT) - away_score AS margin FROM games)
WINDOW at_home AS (PARTITION BY home_team {_PRIOR_GAMES_WINDOW}),
       on_road AS (PARTITION BY away_team {_PRIOR_GAMES_WINDOW})
""")

HEAD_TO_HEAD_SQL = with_table_ctes(f"""
SELECT game_id, count(*) OVER meetings AS meetings_n,
       count(*) FILTER (margin > 0) OVER meetings AS home_team_wins_n,
       count(*) FILTER (margin < 0) OVER meetings AS away_team_wins_n,
       {window_mean_sql("margin", "meetings")} AS home_team_margin,
       last_value(game_id) OVER meetings AS last_meeting_id
FROM (SELECT *, CAST(points_for AS BIGINT) - points_against AS margin FROM team_games)
WINDOW meetings AS (PARTITION BY team_id, opponent_team {_PRIOR_GAMES_WINDOW})
QUALIFY is_home = 1
""")

SCHEDULE_STRENGTH_SQL = with_table_ctes(
    f"""
    SELECT game_id, team_id, opponent_win_pct,
           {window_mean_sql("opponent_win_pct", "earlier", 0.5)} AS schedule_strength
    FROM team_games JOIN opponents USING (game_id, opponent_team)
    WINDOW earlier AS (PARTITION BY team_id {_PRIOR_GAMES_WINDOW})
    """,
    opponents="""
    SELECT game_id, team_id AS opponent_team, pregame_win_pct AS opponent_win_pct FROM team_games
    """,
)


def _pregame_form_sql(side: str) -> str:
    def sort_key_sql(alias: str) -> str:
        gameday_expr = f"coalesce({alias}.gameday, DATE 'infinity')"
        return f"({alias}.season, {gameday_expr}, {alias}.week, {alias}.game_id)"

    return f"""
    SELECT fixture AS game_id,
        count(win) AS {side}_games_played_before,
        count(*) FILTER (win = 1) AS {side}_cum_wins_before,
        count(*) FILTER (win = 0) AS {side}_cum_losses_before,
        coalesce(avg(win), 0.5) AS {side}_pregame_win_pct,
        coalesce(avg(points_for), 0) AS {side}_pregame_points_for_pg,
        coalesce(avg(points_against), 0) AS {side}_pregame_points_against_pg,
        coalesce(avg(points_for) - avg(points_against), 0) AS {side}_pregame_point_diff_pg,
        coalesce(avg(win) FILTER (age <= 3), 0.5) AS {side}_pregame_last3_win_pct,
        coalesce(avg(points_for) FILTER (age <= 3) - avg(points_against) FILTER (age <= 3), 0)
            AS {side}_pregame_last3_point_diff_pg,
        CAST(coalesce(max(days_ago) FILTER (age = 1), 7) AS INTEGER) AS {side}_days_rest_calc
    FROM (
        SELECT *, row_number() OVER (PARTITION BY fixture ORDER BY {_GAME_ORDER_DESC}) AS age
        FROM (
            SELECT u.game_id AS fixture, u.gameday - t.gameday AS days_ago, t.*
            FROM upcoming u
            LEFT JOIN team_games t ON t.team_id = u.{side}_team AND {sort_key_sql("t")} < {sort_key_sql("u")}
        )
    ) GROUP BY fixture
    """


_DIFFERENCE_EXPRS = [
    f"home_{f} - away_{f} AS {name}" for name, f in MATCHUP_DIFFERENCES.items()
]

UPCOMING_MATCHUPS_SQL = with_table_ctes(
    f"""
    SELECT {", ".join([*FIXTURE, *FEATURES])} FROM (
        SELECT *, {", ".join(_DIFFERENCE_EXPRS)}
        FROM upcoming JOIN home USING (game_id) JOIN away USING (game_id)
    )
    """,
    upcoming=f"""
    SELECT * FROM ({VALID_SCHEDULE_SQL}) ANTI JOIN games USING (game_id)
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY listing_id DESC) = 1
    """,
    home=_pregame_form_sql("home"),
    away=_pregame_form_sql("away"),
)
