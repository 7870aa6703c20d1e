"""Raw input readers. Each input is a ``<name>.parquet`` file or directory in the input folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matchform import schemas
from matchform.sources.folders import join_path

# Feeds have fixed schemas. Schedule and team schemas vary by source and are conformed later.
FEED_SCHEMAS = {
    "schedule_updates": schemas.SCHEDULE_UPDATES,
    "forecasts": schemas.FORECASTS,
    "schedule_files": schemas.DELIVERED_FILES,
    "team_files": schemas.DELIVERED_FILES,
}


def read_schedules(
    spark: SparkSession, folder: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Read the raw schedules, optionally filtered to ``seasons``."""
    schedules = spark.read.parquet(join_path(folder, "schedules_raw.parquet"))
    return (
        schedules
        if seasons is None
        else schedules.filter(col("season").isin(list(seasons)))
    )


def read_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw team list with its source column names."""
    return spark.read.parquet(join_path(folder, "teams_raw.parquet"))


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch-read all available records of a feed in ``FEED_SCHEMAS``."""
    reader = spark.read.schema(schemas.to_ddl(FEED_SCHEMAS[name]))
    return reader.parquet(join_path(folder, f"{name}.parquet"))


def stream_feed(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a feed in ``FEED_SCHEMAS`` as a Parquet file stream."""
    reader = spark.readStream.schema(schemas.to_ddl(FEED_SCHEMAS[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory; a glob can also match a single file.
    return reader.parquet(join_path(folder, f"{{{name}.parquet}}"))
