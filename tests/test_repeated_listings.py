from pyspark.sql.functions import col, when

from matchform.operators import games
from matchform.operators.prefilter import split_candidate_duplicates
from tests.made_up import build_games_df, make_schedule_row


def test_split_finds_all_duplicate_keys_without_losing_rows(spark):
    key = when(col("id") >= 2, col("id") % 4_000)
    df = spark.range(5_000, numPartitions=4).withColumn("key", key)

    candidate_ids, unique_ids = (
        {r.id for r in part.collect()}
        for part in split_candidate_duplicates(df, ["key"])
    )

    assert candidate_ids >= {*range(1_000), *range(4_002, 5_000)}
    assert len(candidate_ids) < 2_010
    assert unique_ids == set(range(5_000)) - candidate_ids


def test_deduplication_ranks_only_duplicate_listings(spark, monkeypatch):
    ranked_row_counts = []
    original_last_per_key = games.last_per_key

    def spy_last_per_key(df, *args):
        ranked_row_counts.append(df.count())
        return original_last_per_key(df, *args)

    monkeypatch.setattr(games, "last_per_key", spy_last_per_key)
    schedule_rows = [
        make_schedule_row(2020, week, None, "AAA", "BBB", (1, 2))
        for week in (1, 2, 3, 4, 4)
    ]

    assert build_games_df(spark, schedule_rows).count() == 4
    assert ranked_row_counts == [2]
