from itertools import groupby

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, when

from matchform.operators.lookback import Lag, RollingTotal, RunningTotal, look_back
from matchform.operators.per_key import top_n_per_key
from matchform.operators.slicing import plan_slicing
from matchform.sources.literal import create_literal_dataframe
from tests.compare import get_physical_plan

SCHEMA = {"key": "string", "at": "double", "value": "int"}

ENTRIES_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", None, None, "cold"]),
        st.none() | st.integers(-9, 9),
    ),
    min_size=120,
    max_size=200,
)


def compute_expected_lookback(rows, window_size):
    for _, group in groupby(
        sorted(rows, key=lambda r: (str(r[0]), r[1])), key=lambda r: r[0]
    ):
        preceding = []
        for row in group:
            rolling_total = sum(filter(None, preceding[-window_size:]))
            lag_value = (
                preceding[-window_size] if len(preceding) >= window_size else None
            )
            yield (*row, sum(filter(None, preceding)), rolling_total, lag_value)
            preceding.append(row[2])


@pytest.mark.usefixtures("tiny_slices")
@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(entries=ENTRIES_STRATEGY, window_size=st.integers(1, 5))
def test_sliced_lookback_matches_python_reference(spark, entries, window_size):
    rows = [(key, -index / 7, value) for index, (key, value) in enumerate(entries)]
    df = create_literal_dataframe(spark, SCHEMA, rows)
    value = col("value")
    measures = {
        "total": RunningTotal(value),
        "recent": RollingTotal(value, window_size),
        "previous": Lag(value, window_size),
    }

    result = look_back(df, ["key"], ["at"], measures)

    assert "_slice" in get_physical_plan(result)
    assert sorted(result.collect(), key=lambda r: (str(r.key), r.at)) == [
        *compute_expected_lookback(rows, window_size)
    ]


def make_skewed_df(spark, num_rows):
    """Build a DataFrame with a third of its rows on one hot key and the rest in groups of 100."""
    key = when(col("id") < num_rows / 3, -1).otherwise(floor(col("id") / 100))
    return spark.range(num_rows).withColumn("key", key)


def test_only_hot_key_is_split_into_balanced_slices(spark):
    df = make_skewed_df(spark, 900_000)

    slicing = plan_slicing(df, ["key"], ["id"])

    slices = df.groupBy("key", slicing.slice_no).count()
    hot_slice_sizes = [row["count"] for row in slices.filter("key = -1").collect()]
    assert sum(hot_slice_sizes) == 300_000
    assert max(hot_slice_sizes) < 30_000
    assert slices.filter("key >= 0").count() == 6_000


def test_plan_uses_single_window_without_skew(spark):
    df = make_skewed_df(spark, 300_000).filter("key >= 0")
    measures = {"total": RunningTotal(col("id")), "previous": Lag(col("id"))}

    plan = get_physical_plan(look_back(df, ["key"], ["id"], measures))

    assert (plan.count("Exchange"), plan.count("Window"), plan.count("Join")) == (
        1,
        1,
        0,
    )


def test_top_n_per_key_applies_group_limit_before_shuffle(spark):
    plan = get_physical_plan(
        top_n_per_key(make_skewed_df(spark, 3_000), ["key"], ["id"])
    )

    assert "WindowGroupLimit" in plan.partition("Exchange")[2]
