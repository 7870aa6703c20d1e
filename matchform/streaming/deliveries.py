"""Streaming ingestion of schedule files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from matchform.jobs.ingest import set_aside_bad_schedules
from matchform.operators.summaries import season_summary
from matchform.schemas import DELIVERY_VERSION, GAMES
from matchform.seasons import season_segment, season_segment_range
from matchform.sources.deliveries import delivered_games
from matchform.sources.keyed_table import KeyedTable
from matchform.streaming.job import StreamingJob

_SEASON_SUMMARY_SCHEMA = {
    "season": "int",
    "games_n": "bigint",
    **dict.fromkeys(("home_win_rate", "avg_home_score", "avg_away_score"), "double"),
}


class ScheduleFiles(StreamingJob):
    """Maintains a table of delivered games and its season summary.

    Games are versioned by delivery, so a late-arriving older file cannot overwrite newer data.
    Each batch reads and aggregates only the seasons affected by its files.
    """

    name = "schedule_files"

    @property
    def games(self) -> KeyedTable:
        return self.store.table(
            "streamed_games", GAMES, ["game_id"], DELIVERY_VERSION, season_segment()
        )

    @property
    def summary(self) -> KeyedTable:
        return self.store.table("streamed_seasons", _SEASON_SUMMARY_SCHEMA, ["season"])

    def writer(self) -> DataStreamWriter:
        return self.for_each_batch(self.feed("schedule_files"), self.apply)

    def apply(self, files: DataFrame, batch_id: int) -> None:
        set_aside_bad_schedules(files, self.store.folder, batch_id)
        merged = self.games.merge(delivered_games(files, self.seasons))
        seasons = [row.season for row in merged.select("season").distinct().collect()]
        affected_partitions = {
            segment
            for season in seasons
            for segment in season_segment_range(season, season)
        }
        self.summary.merge(season_summary(self.games.read(affected_partitions)))

    def result(self) -> DataFrame:
        return self.summary.read().orderBy("season")
