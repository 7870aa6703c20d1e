from math import inf, nan

from matchform.operators import packing

SCHEMA = (
    "game_id string, home_team string, away_team string, home_score int, spread_line double, "
    "wind double, cum_wins_before bigint, pregame_last3_win_pct double"
)


def test_packed_shuffle_is_lossless(spark):
    doubles = [
        None,
        nan,
        inf,
        -inf,
        -0.0,
        0.0,
        5e-324,
        1.7e308,
        0.1,
        1 / 3,
        -63.5,
        -63.0,
        64.0,
    ]
    doubles += [64.5, 254.0, 255.0]
    integers = [None, -(2**31), -1, 0, 254, 255, 510, 511, 2**31 - 1]
    keys = [
        ("1_W01_A_at_B", "B", "A"),
        ("1_W01_A_at_B_at_C", "B_at_C", "A"),
        (None, "", None),
    ]
    rows = [(*key, n, x, x, n, x) for key in keys for n in integers for x in doubles]
    df = spark.createDataFrame(
        [*rows, ("", "=", "", 1, 1.0, 1.0, 2**63 - 1, 1.0)], SCHEMA
    )

    shuffled_df = packing.repartition_packed(df, ["game_id"], len(rows))

    assert shuffled_df.dtypes == df.dtypes
    assert sorted(map(repr, shuffled_df.collect())) == sorted(map(repr, df.collect()))


def test_packing_clears_source_columns_for_typical_values(spark, monkeypatch):
    df = spark.createDataFrame(
        [("1_W01_A_at_B", "B", "A", 24, -3.5, 0.0, 80, 2 / 3)], SCHEMA
    )
    shuffle_inputs = []
    monkeypatch.setattr(
        packing,
        "spread",
        lambda packed_df, *_: shuffle_inputs.append(packed_df) or packed_df,
    )

    packing.repartition_packed(df, ["game_id"], 1)

    assert shuffle_inputs[0].select(*df.columns[1:]).first() == ("", "", *[None] * 5)
