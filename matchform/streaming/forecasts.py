"""Streaming jobs that consume the external forecast feed."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    make_dt_interval,
    unix_date,
)
from pyspark.sql.streaming import DataStreamWriter

from matchform.functions.scoring import predicted_class
from matchform.operators.forecasts import (
    GAME_NATURAL_KEY,
    has_valid_probability,
    usable_forecasts,
)
from matchform.operators.metrics import accuracy_measures
from matchform.operators.salting import salted_join
from matchform.operators.updates import reports_result, usable_updates
from matchform.schemas import FIXTURE, FORECAST_VERSION, FORECASTS, UPDATE_VERSION
from matchform.seasons import DEFAULT_SPLIT, SeasonSplit, season_segment
from matchform.session import map_concurrently, run_concurrently
from matchform.sources.keyed_table import KeyedTable
from matchform.sources.scratch import stage
from matchform.streaming.job import StreamingJob

_MODEL_WEEK_SCHEMA = {"model": "string", "season": "int", "week": "int"}
_GRADED_FORECASTS_SCHEMA = {
    **_MODEL_WEEK_SCHEMA,
    "game_id": "string",
    "label": "int",
    "prediction": "int",
}
_WEEKLY_ACCURACY_SCHEMA = {
    **_MODEL_WEEK_SCHEMA,
    "games_n": "bigint",
    "correct_n": "bigint",
    "accuracy": "double",
}
_REPORTED_RESULTS_SCHEMA = {**FIXTURE, **UPDATE_VERSION, "home_win": "int"}
_FORECAST_RESULT_PAIRS_SCHEMA = {
    "forecast_id": "bigint",
    "update_id": "bigint",
    "model": "string",
    "game_id": "string",
    "probability": "double",
    "label": "int",
    "correct": "boolean",
}


@dataclass(frozen=True, kw_only=True)
class ForecastAccuracy(StreamingJob):
    """Maintains each model's weekly accuracy, evaluated against the store's games.

    A revised forecast replaces the model's earlier one for that game. Each batch reads and
    re-aggregates only the affected season segments.
    """

    name = "forecast_accuracy"

    split: SeasonSplit = DEFAULT_SPLIT

    @property
    def weekly(self) -> KeyedTable:
        return self.store.table(
            self.name,
            _WEEKLY_ACCURACY_SCHEMA,
            list(_MODEL_WEEK_SCHEMA),
            partition=col("season"),
        )

    def writer(self) -> DataStreamWriter:
        self.store.require("games")
        return self.for_each_batch(self.feed("forecasts"), self.apply)

    def apply(self, forecasts: DataFrame, batch_id: int) -> None:
        keys = ["game_id", "model"]
        graded_table = self.store.table(
            "graded_forecasts",
            _GRADED_FORECASTS_SCHEMA,
            keys,
            FORECAST_VERSION,
            season_segment(),
        )
        games = self.store.games.read_near(forecasts.filter(self.split.covers()))
        merged = graded_table.merge(usable_forecasts(forecasts, games, self.split))
        self.weekly.merge(
            graded_table.read_near(merged)
            .groupBy(*_MODEL_WEEK_SCHEMA)
            .agg(*accuracy_measures())
        )

    def result(self) -> DataFrame:
        return self.weekly.read()


@dataclass(frozen=True, kw_only=True)
class ForecastResults(StreamingJob):
    """Joins each forecast to every result reported for its game within ``horizon_days``.

    Either side can arrive first or arbitrarily late, so all messages are deduplicated and stored.
    Each batch joins its new messages to the stored ones in the same season segment. Salting and
    a time bucket in the join key limit skew from games with many forecasts.
    """

    name = "forecast_results"

    horizon_days: int = 7

    @property
    def forecasts(self) -> KeyedTable:
        return self.store.table(
            "paired_forecasts", FORECASTS, ["forecast_id"], partition=season_segment()
        )

    @property
    def reports(self) -> KeyedTable:
        return self.store.table(
            "paired_reports",
            _REPORTED_RESULTS_SCHEMA,
            ["update_id"],
            partition=season_segment(),
        )

    @property
    def pairs(self) -> KeyedTable:
        schema = {**_FORECAST_RESULT_PAIRS_SCHEMA, **_MODEL_WEEK_SCHEMA}
        keys = ["forecast_id", "update_id"]
        return self.store.table(self.name, schema, keys, partition=season_segment())

    def writer(self) -> DataStreamWriter:
        forecasts = self.feed("forecasts").dropna(subset=GAME_NATURAL_KEY)
        forecasts = forecasts.filter(
            has_valid_probability() & col("season").isin(list(self.seasons))
        )
        updates = usable_updates(self.feed("schedule_updates"), self.seasons)
        reports = updates.filter(reports_result()).select(*_REPORTED_RESULTS_SCHEMA)
        messages = forecasts.unionByName(reports, allowMissingColumns=True)
        return self.for_each_batch(messages, self.apply)

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        """Join new messages, storing them last so a replayed batch recovers any unwritten pairs."""

        def stage_new_messages(table: KeyedTable) -> DataFrame:
            incoming = messages.select(*table.schema).dropna(subset=table.keys)
            existing = table.read_near(incoming)
            return stage(
                incoming.dropDuplicates(table.keys).join(
                    existing, table.keys, "left_anti"
                )
            )

        spark = self.store.spark
        forecasts, reports = map_concurrently(
            spark, stage_new_messages, [self.forecasts, self.reports]
        )
        new_forecast_pairs = self._pair(
            forecasts, self.reports.read_near(forecasts).unionByName(reports)
        )
        self.pairs.merge(
            new_forecast_pairs.unionByName(
                self._pair(self.forecasts.read_near(reports), reports)
            )
        )
        run_concurrently(
            spark,
            lambda: self.forecasts.merge(forecasts),
            lambda: self.reports.merge(reports),
        )

    def _pair(self, forecasts: DataFrame, reports: DataFrame) -> DataFrame:
        issued_at = col("issued_at")
        reported_at = col("updated_at")
        period = self._period(reported_at)
        joined = salted_join(
            forecasts.withColumn("period", self._period(issued_at)),
            reports.withColumn("period", explode(array(period - 1, period))),
            [*GAME_NATURAL_KEY, "period"],
            spread_by=["forecast_id"],
        )
        deadline = issued_at + make_dt_interval(lit(self.horizon_days))
        label = col("home_win")
        return joined.filter(
            (reported_at > issued_at) & (reported_at <= deadline)
        ).withColumns(
            {"label": label, "correct": predicted_class(col("probability")) == label}
        )

    def _period(self, timestamp: Column) -> Column:
        return floor(unix_date(timestamp.cast("date")) / self.horizon_days)

    def result(self) -> DataFrame:
        return self.pairs.read().select(*_FORECAST_RESULT_PAIRS_SCHEMA)
