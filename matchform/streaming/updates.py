"""Streaming jobs that consume the change feed of results, corrections and deletions.

Each game's latest update is tracked in a keyed table rather than in streaming state. The table
can be seeded from a batch build, and other jobs can read it while the stream runs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, inline, struct
from pyspark.sql.streaming import DataStreamWriter

from matchform.functions.market import spread_bucket
from matchform.jobs.maintain import merge_updates
from matchform.operators.history import compact_history, current_form, stack_sides
from matchform.operators.prefilter import prefilter_by_keys
from matchform.operators.salting import salted_join
from matchform.operators.updates import feed_activity, game_changes
from matchform.schemas import (
    COMPACTED_SIDE,
    GAME_CALENDAR,
    GAMES,
    TOMBSTONE_COLUMN,
    RESULT,
    UPDATE_VERSION,
    to_ddl,
)
from matchform.seasons import season_segment
from matchform.sources.keyed_table import KeyedTable
from matchform.sources.scratch import stage
from matchform.sources.store import team_bucket
from matchform.streaming.job import StreamingJob

_TEAM_FORM_SCHEMA = {
    "team_id": "string",
    **dict.fromkeys(
        ("games_n", "wins_n", "losses_n", "points_for", "points_against"), "bigint"
    ),
    **dict.fromkeys(
        ("win_pct", "point_diff_pg", "last3_win_pct", "last3_point_diff_pg"), "double"
    ),
    "last_game_id": "string",
    "last_gameday": "date",
}
_PARTIAL_FORM_KEY = ["team_id", "stretch"]
_PARTIAL_FORM_SCHEMA = {
    "team_id": "string",
    "stretch": "int",
    "sides": f"array<struct<{to_ddl(COMPACTED_SIDE)}>>",
}
_SPREAD_RESULT_SCHEMA = {**GAME_CALENDAR, "spread_line": "double", "home_win": "int"}
_SPREAD_COUNTS_SCHEMA = {
    "stretch": "int",
    "spread_bucket": "string",
    "games_n": "bigint",
    "wins_n": "bigint",
}
_SPREAD_BUCKETS_SCHEMA = {
    "spread_bucket": "string",
    "games_n": "bigint",
    "home_win_rate": "double",
}
_FEED_ACTIVITY_SCHEMA = {
    "update_day": "date",
    **dict.fromkeys(
        ("updates_n", "usable_n", "results_n", "deletes_n", "late_n"), "bigint"
    ),
}


class GameUpdates(StreamingJob):
    """Merges updates into the store's games table and quarantines invalid ones."""

    name = "game_updates"

    def writer(self) -> DataStreamWriter:
        return self.for_each_batch(self.feed("schedule_updates"), self.apply)

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        merge_updates(self.store, updates, self.seasons)

    def result(self) -> DataFrame:
        return self.store.games.read().select(*GAMES, "update_id")


class TeamForm(StreamingJob):
    """Maintains each team's current form, seeded from the store's games.

    Game history is compacted per team and season segment. Each batch recomputes only the affected
    teams and segments, so late results are ordered correctly and an older game replaces a deleted
    one in the recent-form window. The job keeps its own copy of the scores and can run
    concurrently with ``GameUpdates``.
    """

    name = "team_form"

    @property
    def scores(self) -> KeyedTable:
        return self.store.table(
            "team_form_scores", RESULT, ["game_id"], UPDATE_VERSION, season_segment()
        )

    @property
    def parts(self) -> KeyedTable:
        return self.store.table(
            "team_form_parts",
            _PARTIAL_FORM_SCHEMA,
            _PARTIAL_FORM_KEY,
            partition=team_bucket(),
        )

    @property
    def form(self) -> KeyedTable:
        return self.store.table(
            self.name, _TEAM_FORM_SCHEMA, ["team_id"], partition=team_bucket()
        )

    def writer(self) -> DataStreamWriter:
        if not self.form.exists():
            self.store.require("games")
            self.scores.replace(self.store.games.read(with_removed=True))
            self.parts.replace(
                _aggregate_partial_form(_stack_sides_with_segment(self.scores.read()))
            )
            self.form.replace(current_form(self.parts.read().select(inline("sides"))))
        return self.for_each_batch(self.feed("schedule_updates"), self.apply)

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        """Update team form, merging scores last so a replay still sees replaced games' teams."""
        changes = game_changes(updates, self.seasons).select(
            *self.scores.schema, TOMBSTONE_COLUMN
        )
        changes = stage(self.scores.deciding(changes))
        affected_partitions = self.scores.partitions_of(changes)
        replaced_games = prefilter_by_keys(
            self.scores.read(affected_partitions), changes, ["game_id"]
        )
        replaced_games = replaced_games.join(changes, "game_id", "left_semi")
        affected_keys = _stack_sides_with_segment(
            replaced_games.unionByName(changes.drop(TOMBSTONE_COLUMN))
        )
        affected_keys = stage(affected_keys.select(*_PARTIAL_FORM_KEY).distinct())

        team_games = _stack_sides_with_segment(
            self.scores.preview(changes, affected_partitions)
        )
        team_games = prefilter_by_keys(team_games, affected_keys, _PARTIAL_FORM_KEY)
        team_games = stage(
            salted_join(
                team_games, affected_keys, _PARTIAL_FORM_KEY, ["game_id"], "left_semi"
            )
        )
        partial_form = affected_keys.join(
            _aggregate_partial_form(team_games), _PARTIAL_FORM_KEY, "left"
        )
        self.parts.merge(
            partial_form.withColumn(TOMBSTONE_COLUMN, col("sides").isNull())
        )

        teams = affected_keys.select("team_id").distinct()
        histories = self.parts.read_near(teams).join(teams, "team_id", "left_semi")
        form = current_form(stage(histories.select(inline("sides"))))
        form = teams.join(form, "team_id", "left")
        self.form.merge(form.withColumn(TOMBSTONE_COLUMN, col("games_n").isNull()))
        self.scores.merge(changes)

    def result(self) -> DataFrame:
        return self.form.read()


def _stack_sides_with_segment(games: DataFrame) -> DataFrame:
    return stack_sides(games, keep=[season_segment().alias("stretch")])


def _aggregate_partial_form(team_games: DataFrame) -> DataFrame:
    grouped_history = compact_history(team_games, ["stretch"]).groupBy(
        *_PARTIAL_FORM_KEY
    )
    return grouped_history.agg(collect_list(struct(*COMPACTED_SIDE)).alias("sides"))


class SpreadBuckets(StreamingJob):
    """Maintains the home win rate per spread bucket from each game's latest result in the feed.

    Counts are stored per season segment, and each batch recomputes only the affected segments.
    """

    name = "spread_buckets"

    @property
    def summary(self) -> KeyedTable:
        return self.store.table(self.name, _SPREAD_BUCKETS_SCHEMA, ["spread_bucket"])

    def writer(self) -> DataStreamWriter:
        changes = game_changes(self.feed("schedule_updates"), self.seasons)
        return self.for_each_batch(changes, self.apply)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        get_table = self.store.table
        results = get_table(
            "priced_results",
            _SPREAD_RESULT_SCHEMA,
            ["game_id"],
            UPDATE_VERSION,
            season_segment(),
        )
        counts = get_table(
            "spread_counts", _SPREAD_COUNTS_SCHEMA, ["stretch", "spread_bucket"]
        )
        affected_partitions = results.partitions_of(results.merge(changes))

        bucket = spread_bucket(col("spread_line")).alias("spread_bucket")
        new_counts = results.read(affected_partitions).groupBy(
            season_segment().alias("stretch"), bucket
        )
        new_counts = new_counts.agg(
            count("*").alias("games_n"), F.sum("home_win").alias("wins_n")
        )
        counts.replace(
            counts.read()
            .filter(~col("stretch").isin(affected_partitions))
            .unionByName(new_counts)
        )

        game_count = F.sum("games_n")
        agg_exprs = game_count.alias("games_n"), (F.sum("wins_n") / game_count).alias(
            "home_win_rate"
        )
        self.summary.replace(counts.read().groupBy("spread_bucket").agg(*agg_exprs))

    def result(self) -> DataFrame:
        return self.summary.read().orderBy(desc("games_n"), "spread_bucket")


class FeedActivity(StreamingJob):
    """Maintains daily feed counts. The streaming state retains every update_id seen."""

    name = "feed_activity"

    @property
    def days(self) -> KeyedTable:
        return self.store.table(self.name, _FEED_ACTIVITY_SCHEMA, ["update_day"])

    def writer(self) -> DataStreamWriter:
        activity = feed_activity(self.feed("schedule_updates"), self.seasons)
        return self.for_each_batch(activity, self.apply).outputMode("update")

    def apply(self, changed_days: DataFrame, batch_id: int) -> None:
        self.days.merge(changed_days)

    def result(self) -> DataFrame:
        return self.days.read()
