"""The starting points that queries share, each derived from a folder of raw inputs."""

import logging
from collections.abc import Callable, Iterable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matchform.ml.frame import model_frame
from matchform.ml.logistic import fit_logistic
from matchform.ml.training import SingleClassError, TrainingSet
from matchform.operators.games import build_games
from matchform.operators.history import build_team_games
from matchform.operators.matchups import build_matchups, stage_matchups
from matchform.operators.teams import build_teams
from matchform.schemas import GAMES, RESULT
from matchform.seasons import DEFAULT_SPLIT, SEASONS
from matchform.sources.export import Export
from matchform.sources.folders import COMPRESSION, join_path
from matchform.sources.raw import read_schedules, read_teams
from matchform.sources.scratch import create_scratch_folder, stage
from matchform.sources.store import Store

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]

_MODELLED_COLUMNS = [name for name in GAMES if name not in ("roof", "surface")]


def load_teams(spark: SparkSession, folder: str) -> DataFrame:
    return build_teams(read_teams(spark, folder))


def games(
    spark: SparkSession, folder: str, seasons: Sequence[int] = SEASONS
) -> DataFrame:
    """The games, for a query that reads them once."""
    return build_games(read_schedules(spark, folder), seasons)


def stage_games(
    spark: SparkSession, folder: str, columns: Iterable[str] = RESULT
) -> DataFrame:
    """Some columns of the games, computed once for a query that reads them repeatedly."""
    return stage(games(spark, folder).select(*columns), compression=COMPRESSION)


def load_matchups(
    spark: SparkSession, folder: str, game_columns: Iterable[str] = GAMES
) -> DataFrame:
    """The matchups, carrying only ``game_columns`` of the games' own."""
    staged = stage_games(spark, folder, game_columns)
    return build_matchups(staged, build_team_games(staged))


def load_model_frame(spark: SparkSession, folder: str) -> DataFrame:
    return model_frame(load_matchups(spark, folder))


def stage_model_frame(spark: SparkSession, folder: str) -> DataFrame:
    return stage(model_frame(load_matchups(spark, folder, _MODELLED_COLUMNS)))


def load_compact_model_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of ``staged_frame`` over smaller files of totals, with rates derived per read."""
    return _build_compact_model_frame(stage_games(spark, folder, _MODELLED_COLUMNS))


def _build_compact_model_frame(stored_games: DataFrame) -> DataFrame:
    is_modelled = DEFAULT_SPLIT.covers()
    modelled = stored_games.filter(is_modelled).select(*_MODELLED_COLUMNS)
    return model_frame(
        stage_matchups(modelled, build_team_games(stored_games).filter(is_modelled))
    )


def create_scratch_export(spark: SparkSession) -> Export:
    return Export(spark, create_scratch_folder(spark))


def create_scratch_store(spark: SparkSession) -> Store:
    return Store(spark, create_scratch_folder(spark))


def create_games_store(spark: SparkSession, folder: str) -> Store:
    """A scratch store that holds the games."""
    store = create_scratch_store(spark)
    store.games.replace(games(spark, folder))
    return store


def save_logistic_model(stored_games: DataFrame) -> str:
    """Fit the logistic model on the games, save it to scratch space and return its folder."""
    # Form only looks back, so later seasons add nothing to the training rows.
    rows = _build_compact_model_frame(
        stored_games.filter(col("season") <= max(DEFAULT_SPLIT.train))
    )
    model_folder = join_path(create_scratch_folder(rows.sparkSession), "model")
    fit_logistic(TrainingSet.from_frame(rows)).save(model_folder)
    return model_folder


def empty_if_no_training_data(schema: str) -> Callable[[Query], Query]:
    """Make a query return no rows of ``schema`` when there is nothing to train its model on."""

    def decorate(query: Query) -> Query:
        @wraps(query)
        def run(
            spark: SparkSession, folder: str, *args: object, **options: object
        ) -> DataFrame:
            try:
                return query(spark, folder, *args, **options)
            except SingleClassError as error:
                log.warning("%s has no model: %s", query.__name__, error)
                return spark.createDataFrame([], schema)

        return run

    return decorate
