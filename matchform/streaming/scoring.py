"""Rescoring of upcoming games as their betting lines and conditions change."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from matchform.ml.training import load_model
from matchform.operators.history import compact_history_before, stack_sides
from matchform.operators.salting import salted_join
from matchform.operators.upcoming import join_team_form_as_of
from matchform.operators.updates import is_upsert, usable_updates
from matchform.schemas import COMPACTED_SIDE, GAME_CALENDAR
from matchform.seasons import DEFAULT_SPLIT, season_segment
from matchform.sources.keyed_table import KeyedTable
from matchform.sources.scratch import stage
from matchform.streaming.job import StreamingJob

WIN_PROBABILITIES_SCHEMA = {
    "update_id": "bigint",
    "game_id": "string",
    "updated_at": "timestamp_ntz",
    "probability": "double",
}


@dataclass(frozen=True, kw_only=True)
class WinProbability(StreamingJob):
    """Scores every pregame update once, with the model saved in ``model_folder``.

    Team histories are snapshotted from the store's games when the job first starts, so scores do
    not depend on processing time. Each season's partition includes the compacted history of
    earlier seasons, so a batch reads only the partitions for its own seasons.
    """

    name = "win_probability"

    model_folder: str
    first_week: int = DEFAULT_SPLIT.first_week

    @property
    def scores(self) -> KeyedTable:
        schema = {**WIN_PROBABILITIES_SCHEMA, **GAME_CALENDAR}
        return self.store.table(
            self.name, schema, ["update_id"], partition=season_segment()
        )

    @property
    def history(self) -> KeyedTable:
        schema = {**COMPACTED_SIDE, "as_of": "int"}
        keys = ["as_of", "game_id", "team_id"]
        return self.store.table(
            "win_probability_history", schema, keys, partition=col("as_of")
        )

    @cached_property
    def model(self) -> PipelineModel:
        return load_model(self.model_folder)

    def writer(self) -> DataStreamWriter:
        if not self.history.exists():
            self.store.require("games")
            self.history.replace(self._by_season(stack_sides(self.store.games.read())))
        is_unplayed = col("home_score").isNull() & col("away_score").isNull()
        pregame_updates = usable_updates(
            self.feed("schedule_updates"), self.seasons
        ).filter(is_upsert() & is_unplayed & (col("week") >= self.first_week))
        return self.for_each_batch(pregame_updates, self.apply)

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        scored = self.scores.read_near(updates)
        unscored = updates.dropDuplicates(["update_id"]).join(
            scored, "update_id", "left_anti"
        )
        unscored = stage(unscored.withColumn("as_of", col("season")))
        teams = (
            stack_sides(unscored, keep=["as_of"]).select("team_id", "as_of").distinct()
        )
        team_games = self.history.read_near(unscored)
        histories = stage(
            salted_join(team_games, teams, teams.columns, ["game_id"], "left_semi")
        )
        features = join_team_form_as_of(
            unscored, histories, key="update_id", views=["as_of"]
        )
        self.scores.merge(self.model.transform(features))

    def _by_season(self, team_games: DataFrame) -> DataFrame:
        """Return each ``as_of`` season's team-game rows plus its compacted prior history."""
        in_season_games = team_games.withColumn("as_of", col("season"))
        return compact_history_before(team_games, self.seasons).unionByName(
            in_season_games, allowMissingColumns=True
        )

    def result(self) -> DataFrame:
        return self.scores.read().select(*WIN_PROBABILITIES_SCHEMA)
