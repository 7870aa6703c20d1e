"""Data-quality reports on the schedule and the team list."""

from pyspark.sql import DataFrame, SparkSession

from matchform.jobs.build import quarantine_rejects
from matchform.operators import audits
from matchform.plans import inputs
from matchform.schemas import RESULT


def schedule_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return every rejected schedule listing with its rejection reason."""
    return quarantine_rejects(folder, inputs.create_scratch_export(spark)).select(
        "listing_id",
        "reason",
        "season",
        "week",
        "gameday",
        "home_team",
        "away_team",
        "copies_n",
    )


def team_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report team codes missing from the team list, and listed teams with no games."""
    return audits.team_key_audit(
        inputs.games(spark, folder), inputs.load_teams(spark, folder)
    )


def same_day_leakage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report pregame features that use a result from the same day."""
    return audits.same_day_leakage_audit(inputs.stage_games(spark, folder))


def rest_mismatch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report mismatches between the source's rest days and those computed from game dates."""
    games = inputs.stage_games(spark, folder, [*RESULT, "home_rest", "away_rest"])
    return audits.rest_mismatch_audit(games)
