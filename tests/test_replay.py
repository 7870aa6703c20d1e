"""Compare game-day forecast features against a day-by-day replay of the feed."""

from datetime import date

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from matchform.operators.replay import build_game_day_features
from matchform.plans.features_sql import MODEL_FRAME_SQL
from matchform.plans.maintenance_sql import VALID_UPDATES_SQL
from matchform.plans.tables_sql import VALID_SCHEDULE_SQL
from matchform.schemas import FEATURES
from matchform.sources.raw import read_feed, read_schedules
from tests import brute_force
from tests.compare import run_duckdb

KEY_COLUMNS = ["game_id", "gameday"]


def compute_expected_replay(folder):
    schedule_rows = run_duckdb(
        f"{VALID_SCHEDULE_SQL} ORDER BY played, listing_id", folder
    ).to_pylist()
    updates = run_duckdb(
        f"{VALID_UPDATES_SQL} ORDER BY updated_at, update_id", folder
    ).to_pylist()
    arrival_times = pq.read_table(f"{folder}/schedule_updates.parquet")[
        "received_at"
    ].to_pylist()

    def get_snapshot_before(day):
        received_updates = [row for row in updates if row["received_at"].date() < day]
        latest_by_game_id = {
            row["game_id"]: row for row in schedule_rows + received_updates
        }
        return [
            row
            for row in latest_by_game_id.values()
            if row.get("change_kind") != "delete"
        ]

    labels = {row["game_id"]: row["home_win"] for row in get_snapshot_before(date.max)}
    rows = []
    for day in {
        row["gameday"] for row in schedule_rows + updates if not row["played"]
    } - {None}:
        snapshot = get_snapshot_before(day) if day > min(arrival_times).date() else []
        played_games = [row for row in snapshot if row["played"]]
        rows += [
            brute_force.with_form(row, played_games)
            | {"label": labels.get(row["game_id"])}
            for row in snapshot
            if not row["played"] and row["gameday"] == day and row["week"] >= 3
        ]
    return pd.DataFrame(rows).sort_values(KEY_COLUMNS)


def assert_same_values(actual, expected, columns, tolerance):
    actual = actual.toPandas().sort_values(KEY_COLUMNS)
    assert len(expected) > 10
    assert actual[KEY_COLUMNS].values.tolist() == expected[KEY_COLUMNS].values.tolist()
    for column in columns:
        pair = actual[column].astype(float), expected[column].astype(float)
        np.testing.assert_allclose(
            *pair, rtol=tolerance, atol=tolerance, err_msg=column
        )


def test_features_use_only_updates_received_before_game_day(
    spark, awkward_folder, tiny_slices
):
    updates = read_feed(spark, awkward_folder, "schedule_updates")

    features = build_game_day_features(read_schedules(spark, awkward_folder), updates)

    assert_same_values(
        features, compute_expected_replay(awkward_folder), [*FEATURES, "label"], 1e-6
    )
