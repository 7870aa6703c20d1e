"""Command-line interface. Run with ``python -m matchform <command>`` or ``spark-submit``."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matchform.jobs import build, ingest, maintain, modelling
from matchform.ml.forest import DEFAULT_FOREST, ForestSettings
from matchform.operators.projection import project_season
from matchform.operators.teams import build_teams
from matchform.operators.upcoming import split_schedule
from matchform.plans import (
    audits,
    deliveries,
    features,
    forecasts,
    form,
    maintenance,
    models,
    steps,
    streams,
    summaries,
    tables,
)
from matchform.seasons import DEFAULT_SPLIT, SEASONS, SeasonSplit
from matchform.session import get_session
from matchform.sources.export import Export
from matchform.sources.raw import read_feed, read_schedules, read_teams
from matchform.sources.store import Store, write_table
from matchform.streaming.deliveries import ScheduleFiles
from matchform.streaming.forecasts import ForecastAccuracy, ForecastResults
from matchform.streaming.scoring import WinProbability
from matchform.streaming.updates import (
    FeedActivity,
    GameUpdates,
    SpreadBuckets,
    TeamForm,
)

_QUERY_MODULES = (
    audits,
    deliveries,
    features,
    forecasts,
    form,
    maintenance,
    models,
    steps,
    streams,
    summaries,
    tables,
)

QUERIES = {
    name: query
    for module in _QUERY_MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS = {
    job.name: job
    for job in (
        FeedActivity,
        ForecastAccuracy,
        ForecastResults,
        GameUpdates,
        ScheduleFiles,
        SpreadBuckets,
        TeamForm,
        WinProbability,
    )
}

_FOLDERS = {
    "input": "folder of raw inputs",
    "source": "folder in which another tool wrote the four tables as <table>.parquet",
    "export": "folder of the four exported tables",
    "store": "folder of the tables that are kept current",
    "model": "folder of a saved model",
    "output": "folder to write the results to",
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("matchform").setLevel(logging.INFO)
    args.run(get_session(), args)


def _build(spark: SparkSession, args: Namespace) -> None:
    """Build the four core tables from the raw schedule and team list."""
    export = Export(spark, args.export)
    build.build_tables(args.input, export, args.seasons)
    export.shapes().show()


def _import(spark: SparkSession, args: Namespace) -> None:
    """Create an export from the four core tables written as plain Parquet by another tool."""
    export = Export(spark, args.export)
    build.import_tables(args.source, export)
    export.shapes().show()


def _append_season(spark: SparkSession, args: Namespace) -> None:
    """Add or replace the latest season of an export."""
    build.append_season(args.input, Export(spark, args.export), args.season)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query against the exported teams, games, team_games and matchups tables."""
    build.publish_tables(Export(spark, args.export))
    _write_or_show(spark.sql(args.statement), args.output)


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train both models on an export, and save the best one with its test reports."""
    split = SeasonSplit(args.train_seasons, args.validation_seasons, args.test_seasons)
    forest_settings = ForestSettings(trees=args.trees)
    modelling.train_and_select(
        Export(spark, args.export), args.output, split, forest_settings
    ).show()


def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Score the schedule's unplayed games with a saved model."""
    games, upcoming = split_schedule(read_schedules(spark, args.input), args.seasons)
    modelling.forecast_upcoming(games, upcoming, args.model, args.output)


def _project(spark: SparkSession, args: Namespace) -> None:
    """Project a season's final win totals and division winners with a saved model."""
    games, upcoming = split_schedule(read_schedules(spark, args.input), args.seasons)
    in_season = col("season") == args.season
    upcoming = upcoming.filter(in_season)
    upcoming_forecasts = modelling.forecast_upcoming(
        games, upcoming, args.model, args.output
    )
    teams = build_teams(read_teams(spark, args.input))
    projection = project_season(games.filter(in_season), upcoming_forecasts, teams)
    write_table(projection, args.output, "season_projection")


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Backtest a saved model using only the data received before each game day."""
    schedules = read_schedules(spark, args.input)
    updates = read_feed(spark, args.input, "schedule_updates")
    modelling.replay_forecasts(
        schedules, updates, args.model, args.output, args.seasons
    )


def _load_files(spark: SparkSession, args: Namespace) -> None:
    """Ingest incoming schedule and team CSV files."""
    ingest.load_schedule_files(spark, args.input, args.output, args.seasons)
    ingest.load_team_files(spark, args.input, args.output)


def _seed_store(spark: SparkSession, args: Namespace) -> None:
    """Initialise a store from an export."""
    maintain.seed_store(Export(spark, args.export), Store(spark, args.store))


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Apply schedule updates to a store's games, team_games and matchups tables."""
    updates = read_feed(spark, args.input, "schedule_updates")
    maintain.refresh_tables(Store(spark, args.store), updates, args.seasons)


def _upsert_teams(spark: SparkSession, args: Namespace) -> None:
    """Upsert incoming team files into a store's teams table."""
    maintain.upsert_teams(Store(spark, args.store), args.input).groupBy(
        "status"
    ).count().show()


def _export_store(spark: SparkSession, args: Namespace) -> None:
    """Apply any pending updates to a store's tables, then overwrite an export with them."""
    maintain.export_store(Store(spark, args.store), Export(spark, args.export))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job until it has caught up, or until stopped if a trigger interval is set."""
    options = {"seasons": args.seasons, "files_per_batch": args.files_per_batch}
    if args.job == WinProbability.name:
        if not args.model:
            raise SystemExit(f"{args.job} needs --model")
        options["model_folder"] = args.model
    job = STREAMS[args.job](Store(spark, args.store), args.input, **options)
    job.start(args.interval).awaitTermination()
    _write_or_show(job.result(), args.output)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query directly on the raw inputs."""
    _write_or_show(QUERIES[args.name](spark, args.input), args.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    """Write ``df`` to a new Parquet directory, or show its first rows if no path is given."""
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _season_range(text: str) -> range:
    first, _, last = text.partition("-")
    last = last or first
    if not (first.isdecimal() and last.isdecimal() and int(first) <= int(last)):
        raise ArgumentTypeError(
            f"{text!r} is not a season or a range such as 2010-2024"
        )
    return range(int(first), int(last) + 1)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="matchform", description="Pregame analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)

    def add_command(
        name: str,
        handler: Callable,
        folders: Sequence[str],
        optional: Sequence[str] = (),
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for folder in (*folders, *optional):
            subparser.add_argument(
                f"--{folder}", required=folder in folders, help=_FOLDERS[folder]
            )
        return subparser

    def add_seasons(
        subparser: ArgumentParser, flag: str, default: Sequence[int] = SEASONS
    ) -> None:
        help_text = f"default {min(default)}-{max(default)}"
        subparser.add_argument(
            flag, type=_season_range, default=default, metavar="FROM-TO", help=help_text
        )

    add_seasons(add_command("build", _build, ["input", "export"]), "--seasons")
    add_command("import", _import, ["source", "export"])
    add_command("append-season", _append_season, ["input", "export"]).add_argument(
        "season", type=int
    )
    add_command("sql", _sql, ["export"], optional=["output"]).add_argument("statement")

    train_parser = add_command("train", _train, ["export", "output"])
    train_parser.add_argument(
        "--trees", type=int, default=DEFAULT_FOREST.trees, help="size of the forest"
    )
    for split in ("train", "validation", "test"):
        add_seasons(train_parser, f"--{split}-seasons", getattr(DEFAULT_SPLIT, split))
    add_seasons(
        add_command("forecast", _forecast, ["input", "model", "output"]), "--seasons"
    )
    add_seasons(
        add_command("replay", _replay, ["input", "model", "output"]), "--seasons"
    )
    project_parser = add_command("project", _project, ["input", "model", "output"])
    project_parser.add_argument("season", type=int)
    add_seasons(project_parser, "--seasons")

    add_seasons(
        add_command("load-files", _load_files, ["input", "output"]), "--seasons"
    )
    add_command("seed-store", _seed_store, ["export", "store"])
    add_seasons(add_command("refresh", _refresh, ["input", "store"]), "--seasons")
    add_command("upsert-teams", _upsert_teams, ["input", "store"])
    add_command("export-store", _export_store, ["store", "export"])

    stream_parser = add_command(
        "stream", _stream, ["input", "store"], optional=["model", "output"]
    )
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--interval", help="time between batches, such as '1 minute'"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="most input files to read at once"
    )
    add_seasons(stream_parser, "--seasons")

    query_parser = add_command("query", _query, ["input"], optional=["output"])
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(sorted(QUERIES))
    )
    return parser
