"""Tests for joins on a hot key, with thresholds lowered so small tables trigger skew handling."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rand, spark_partition_id, when
from matchform.operators.elo import elo_ratings
from matchform.operators.forecasts import grade_forecasts
from matchform.operators.margins import margin_ratings
from matchform.operators.salting import salted_join
from matchform.operators.upcoming import build_upcoming_matchups
from matchform.plans import inputs
from matchform.sources.raw import read_feed
from tests.compare import assert_same_rows, get_physical_plan

LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture(scope="module")
def session(spark):
    isolated_session = spark.newSession()
    for name, value in LOW_SKEW_THRESHOLD_CONF.items():
        isolated_session.conf.set(name, value)
    return isolated_session


def test_salted_join_matches_plain_join_and_distributes_hot_key(session):
    join_key = when(col("id") < 50_000, 0).when(col("id") % 9 > 0, col("id"))
    skewed_df = session.range(60_000, numPartitions=8).withColumn("key", join_key)
    lookup_df = skewed_df.filter("id < 55000").groupBy("key").count()

    joined_df = salted_join(skewed_df, lookup_df, ["key"], ["id"], "left")

    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    partition_counts = (
        joined_df.groupBy(spark_partition_id()).agg(F.count("count")).collect()
    )
    assert max(count for _, count in partition_counts) < 25_000


def build_week_two_upcoming_matchups(games):
    return build_upcoming_matchups(games.filter("week = 1"), games.filter("week = 2"))


def test_game_with_many_forecasts_uses_skew_join_and_is_graded_once(
    session, small_folder
):
    games = inputs.games(session, small_folder)
    game = games.filter("season = 2023 AND week = 9 AND gameday IS NOT NULL").first()
    revisions = session.range(100_000, numPartitions=8).select(
        (-col("id")).alias("forecast_id"),
        lit("restless").alias("model"),
        lit(datetime(2023, 1, 1)).cast("timestamp_ntz").alias("issued_at"),
        *(
            lit(game[name]).alias(name)
            for name in ("season", "week", "home_team", "away_team")
        ),
        rand(1).alias("probability"),
    )
    forecasts = read_feed(session, small_folder, "forecasts").unionByName(revisions)

    graded = grade_forecasts(forecasts, games)

    hot_key_rows = [row[1:3] for row in graded.collect() if row.model == "restless"]
    assert hot_key_rows == [(game.game_id, 0)]
    assert "skew=true" in get_physical_plan(graded)
