"""Storage for tables maintained from corrections and live feeds, under one root folder."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from matchform.schemas import TABLE_KEYS, TABLE_SCHEMAS, UPDATE_VERSION, Schema
from matchform.seasons import season_segment
from matchform.sources.folders import join_path, exists
from matchform.sources.keyed_table import KeyedTable

# The bucket count determines the stored partitioning, so changing it requires a new store.
_TEAM_BUCKETS = 16


def team_bucket() -> Column:
    """Return the hash bucket used to partition tables that are looked up by ``team_id``."""
    return pmod(xxhash64("team_id"), lit(_TEAM_BUCKETS))


@dataclass(frozen=True)
class Store:
    """Keyed tables and stream checkpoints under ``folder``."""

    spark: SparkSession
    folder: str

    def path(self, *names: str) -> str:
        return join_path(self.folder, *names)

    def table(
        self,
        name: str,
        schema: Schema,
        keys: Sequence[str],
        version: Schema | None = None,
        partition: Column | None = None,
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), schema, keys, version, partition)

    def linked_table(self, name: str) -> KeyedTable:
        """Return one of the four linked tables. Games are versioned by their latest update."""
        version = UPDATE_VERSION if name == "games" else None
        partition = team_bucket() if name == "teams" else season_segment()
        return self.table(
            name, TABLE_SCHEMAS[name], TABLE_KEYS[name], version, partition
        )

    def require(self, *names: str) -> None:
        """Raise if any of the named linked tables is missing, e.g. because of a mistyped path."""
        if missing := [name for name in names if not self.linked_table(name).exists()]:
            raise FileNotFoundError(
                f"{self.folder} holds no {', '.join(missing)}; seed it first"
            )

    @property
    def teams(self) -> KeyedTable:
        return self.linked_table("teams")

    @property
    def games(self) -> KeyedTable:
        return self.linked_table("games")

    @property
    def team_games(self) -> KeyedTable:
        return self.linked_table("team_games")

    @property
    def matchups(self) -> KeyedTable:
        return self.linked_table("matchups")


def write_table(df: DataFrame, folder: str, *names: str) -> DataFrame:
    """Overwrite a plain Parquet table under ``folder`` and read it back."""
    path = join_path(folder, *names)
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quarantine_batch(
    df: DataFrame, folder: str, kind: str, batch_id: int | None = None
) -> DataFrame:
    """Write invalid records to ``quarantine/<kind>``. A replayed batch overwrites its own rows."""
    batch_partition = [] if batch_id is None else [f"batch_id={batch_id}"]
    return write_table(df, folder, "quarantine", kind, *batch_partition)


def add_to_quarantine(df: DataFrame, folder: str, kind: str, key: str) -> None:
    """Deduplicate on the numeric ``key`` and append rows not already in ``quarantine/<kind>``."""
    spark = df.sparkSession
    path = join_path(folder, "quarantine", kind)
    new_rows = df.dropDuplicates([key])
    if exists(spark, path):
        # Message IDs follow arrival order, so this range filter lets the scan skip earlier batches.
        in_range = col(key).between(*df.agg(F.min(key), F.max(key)).first())
        existing_rows = spark.read.schema(df.schema).parquet(path).filter(in_range)
        new_rows = new_rows.join(existing_rows, key, "left_anti")
    new_rows.write.parquet(path, mode="append")
