"""Build, export and query the four core tables: teams, games, team_games and matchups."""

from pyspark.sql import DataFrame, SparkSession

from matchform.jobs.build import build_tables, publish_tables
from matchform.operators import history, ordering
from matchform.plans import inputs
from matchform.schemas import GAME_CALENDAR

SEASON_COVERAGE_QUERY = """
WITH seen AS (
    SELECT season, team_id, count(*) AS games_n FROM team_games GROUP BY season, team_id
), sides AS (
    SELECT season, sum(games_n) AS team_games_n, count(*) AS teams_n,
           count(teams.team_id) AS listed_teams_n
    FROM seen LEFT JOIN teams ON seen.team_id = teams.team_id
    GROUP BY season
)
SELECT season, games_n, team_games_n, matchups_n, teams_n, listed_teams_n
FROM (SELECT season, count(*) AS games_n FROM games GROUP BY season)
LEFT JOIN (SELECT season, count(*) AS matchups_n FROM matchups GROUP BY season) USING (season)
LEFT JOIN sides USING (season)
"""

FAVOURITES_BY_CONFERENCE_QUERY = """
WITH hosts AS (
    SELECT home_team, count(*) AS games_n, sum(target_home_win) AS wins_n
    FROM matchups
    WHERE spread_line > 0 AND last3_point_diff_pg_diff > 0
    GROUP BY home_team
)
SELECT team_conf, CAST(sum(games_n) AS BIGINT) AS games_n,
       sum(wins_n) / sum(games_n) AS home_win_rate
FROM hosts LEFT JOIN teams ON home_team = team_id
GROUP BY team_conf
"""


def build_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per team, with standard column names."""
    return inputs.load_teams(spark, folder)


def build_games(spark: SparkSession, folder: str) -> DataFrame:
    """Return completed regular-season games with their key, outcome and market probabilities."""
    return inputs.games(spark, folder)


def build_team_games(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per team and game, with form features from that team's prior games."""
    return history.build_team_games(inputs.stage_games(spark, folder))


def build_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per game with both teams' pregame form, their differences and the label."""
    return inputs.load_matchups(spark, folder)


def order_games(spark: SparkSession, folder: str) -> DataFrame:
    """Number games in chronological order, both overall and within each season."""
    return ordering.number_games(inputs.stage_games(spark, folder, GAME_CALENDAR))


def build_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Build, export and register the core tables, then read them back and return their shapes."""
    export = inputs.create_scratch_export(spark)
    build_tables(folder, export)
    return export.shapes()


def publish_exported_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the tables using only the exported files, then query their per-season counts."""
    export = inputs.create_scratch_export(spark)
    build_tables(folder, export)
    publish_tables(export)
    return spark.sql(SEASON_COVERAGE_QUERY)


def run_sql(
    spark: SparkSession, folder: str, sql: str = FAVOURITES_BY_CONFERENCE_QUERY
) -> DataFrame:
    """Publish the four core tables and run a SQL query against them.

    The default query returns the win rate by conference of home favourites with better recent
    form than their opponents.
    """
    build_tables(folder, inputs.create_scratch_export(spark))
    return spark.sql(sql)
