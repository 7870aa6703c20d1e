"""Validation and ingestion of delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession

from matchform.jobs.ingest import load_schedule_files, load_team_files
from matchform.schemas import TEAMS
from matchform.sources import deliveries
from matchform.sources.raw import read_feed
from matchform.sources.scratch import create_scratch_folder


def check_schedule_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report each schedule file's missing columns, malformed rows and whether it can be loaded."""
    return deliveries.check_schedule_files(read_feed(spark, folder, "schedule_files"))


def ingest_schedule_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load schedule files with varying schemas into a single typed games table."""
    return load_schedule_files(spark, folder, create_scratch_folder(spark))


def ingest_team_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load each team file's rows with standardized column names."""
    return load_team_files(spark, folder, create_scratch_folder(spark)).select(
        "file_id", *TEAMS
    )
