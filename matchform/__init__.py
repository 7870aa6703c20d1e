"""Pregame analytics for head-to-head games on Apache Spark.

Transforms raw schedules into four related tables (teams, games, team_games and matchups) whose
form features use only prior games. Summaries, audits, ratings, win-probability models and live
feeds are built on those tables.
"""

__version__ = "0.2.0"
