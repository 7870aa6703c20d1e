"""Point-in-time model features, using only the data available at the start of each gameday.

The schedule and the update feed give every game a series of versions, each valid for a date range.
A game that is pending on its gameday gets its features from the results known on that day. All days
are replayed in one query plan: most results are valid throughout and are compacted once per team,
and only the rest are replicated for each day on which their team plays.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    date_add,
    explode,
    lead,
    lit,
    struct,
)

from matchform.functions.games import game_order, has_result
from matchform.operators.games import latest_listings
from matchform.operators.history import compact_history, stack_sides
from matchform.operators.per_key import last_per_key
from matchform.operators.prefilter import prefilter_by_keys, split_candidate_matches
from matchform.operators.salting import salted_join
from matchform.operators.upcoming import join_team_form_as_of
from matchform.operators.updates import is_upsert, reports_result, usable_updates
from matchform.schemas import FEATURES, FIXTURE, GAMES, UPDATE_VERSION
from matchform.seasons import DEFAULT_SPLIT, SEASONS
from matchform.sources.folders import COMPRESSION
from matchform.sources.scratch import stage

_VALIDITY_COLUMNS = ["known_from", "known_until"]


def build_game_day_features(
    listings: DataFrame,
    updates: DataFrame,
    seasons: Sequence[int] = SEASONS,
    first_week: int = DEFAULT_SPLIT.first_week,
) -> DataFrame:
    """Build point-in-time features for each game that was pending at the start of its gameday.

    Only days after the date of the feed's first message are replayed, and a rescheduled game may
    appear on several. ``label`` is the game's final outcome, or null if it has none.
    """
    versions = stage(
        _build_game_versions(listings, updates, seasons), compression=COMPRESSION
    )
    feed_start = updates.agg(F.min("received_at").cast("date")).first()[0] or date.max
    day = col("gameday")
    is_replayed = (day > feed_start) & (col("week") >= first_week) & _is_valid_on(day)
    fixtures = versions.filter(is_upsert() & ~has_result() & is_replayed).withColumns(
        {"as_of": day, "game_and_day": concat_ws("@", "game_id", day)}
    )
    results = versions.filter(reports_result())
    histories = _get_point_in_time_histories(
        stack_sides(results, keep=_VALIDITY_COLUMNS), fixtures, seasons
    )
    histories = stage(histories, compression=COMPRESSION)
    features = join_team_form_as_of(
        fixtures, histories, key="game_and_day", views=["as_of"]
    )
    final_results = prefilter_by_keys(
        results.filter(col("known_until").isNull()), fixtures, ["game_id"]
    )
    labels = final_results.select("game_id", col("home_win").alias("label"))
    return features.join(labels, "game_id", "left").select(*FIXTURE, *FEATURES, "label")


def _build_game_versions(
    listings: DataFrame, updates: DataFrame, seasons: Sequence[int]
) -> DataFrame:
    """Build each game's versions, valid over ``[known_from, known_until)``; null is unbounded.

    Updates are first deduplicated to one per game and day, which bounds each window partition by
    the number of days. A game without updates has one version and usually skips the shuffle.
    """
    schedule = latest_listings(listings, seasons, need_result=False)
    schedule = schedule.select(*GAMES, lit("upsert").alias("change_kind"))
    next_day = date_add(col("received_at").cast("date"), 1)
    valid_updates = usable_updates(updates, seasons).withColumn("known_from", next_day)
    daily_updates = last_per_key(
        valid_updates, ["game_id", "known_from"], list(UPDATE_VERSION)
    )
    update_candidates, unchanged = split_candidate_matches(
        schedule, valid_updates, ["game_id"]
    )

    game_window = Window.partitionBy("game_id").orderBy("known_from")
    version = struct(*UPDATE_VERSION)
    return (
        update_candidates.unionByName(daily_updates, allowMissingColumns=True)
        .withColumn("decides", version == F.max(version).over(game_window))
        .filter("decides")
        .withColumn("known_until", lead("known_from").over(game_window))
        .select(*GAMES, "change_kind", *_VALIDITY_COLUMNS)
        .unionByName(unchanged, allowMissingColumns=True)
    )


def _get_point_in_time_histories(
    sides: DataFrame, fixtures: DataFrame, seasons: Sequence[int]
) -> DataFrame:
    """Return a snapshot of each team's history for every ``as_of`` date on which it has a fixture."""
    sort_key = struct(*game_order())
    calendar = stage(
        stack_sides(fixtures)
        .groupBy("team_id")
        .agg(
            F.min(sort_key).alias("first_fixture"), collect_set("gameday").alias("days")
        )
    )
    replayed_seasons = calendar.withColumn(
        "season", explode(lit(list(seasons)))
    ).filter(col("season") >= col("first_fixture.season"))
    # Games from earlier seasons always precede a team's first fixture, so they can skip the join.
    is_always_valid = coalesce(*_VALIDITY_COLUMNS).isNull()
    candidates, prior_sides = split_candidate_matches(
        sides.filter(is_always_valid), replayed_seasons, ["team_id", "season"]
    )
    candidates = candidates.unionByName(sides.filter(~is_always_valid))
    candidates = salted_join(
        candidates, calendar.drop("days"), ["team_id"], ["game_id"]
    )
    candidates = stage(candidates, compression=COMPRESSION)
    is_static = is_always_valid & (sort_key < col("first_fixture"))
    static_sides = prior_sides.unionByName(
        candidates.filter(is_static).drop("first_fixture")
    )
    varying_sides = candidates.filter(~is_static).drop("first_fixture")
    histories = stage(
        compact_history(static_sides).unionByName(
            varying_sides, allowMissingColumns=True
        )
    )
    return (
        salted_join(
            histories, calendar.select("team_id", "days"), ["team_id"], ["game_id"]
        )
        .withColumn("as_of", explode("days"))
        .filter(_is_valid_on(col("as_of")))
        .drop("days", *_VALIDITY_COLUMNS)
    )


def _is_valid_on(day: Column) -> Column:
    known_from, known_until = map(col, _VALIDITY_COLUMNS)
    return (known_from.isNull() | (known_from <= day)) & (
        known_until.isNull() | (day < known_until)
    )
