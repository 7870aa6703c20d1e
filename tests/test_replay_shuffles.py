from pyspark.sql import functions as F

from matchform.operators import replay
from matchform.sources.raw import read_feed, read_schedules


def test_join_excludes_seasons_before_earliest_fixture(
    spark, small_folder, monkeypatch
):
    schedules = read_schedules(spark, small_folder).dropna(
        subset=["home_score", "away_score"]
    )
    updates = read_feed(spark, small_folder, "schedule_updates").filter("season = 2024")
    min_joined_seasons = []
    original_salted_join = replay.salted_join

    def spy_salted_join(df, lookup_df, *args):
        if "first_fixture" in lookup_df.columns:
            min_joined_seasons.append(df.agg(F.min("season")).first()[0])
        return original_salted_join(df, lookup_df, *args)

    monkeypatch.setattr(replay, "salted_join", spy_salted_join)

    features = replay.build_game_day_features(schedules, updates)

    assert min_joined_seasons == [2024]
    assert features.agg(F.max("home_games_played_before")).first()[0] > 100
