"""Streaming jobs must match the batch result regardless of micro-batch boundaries, duplicates or restarts."""

import numpy as np
import pandas as pd
import pytest

from matchform.plans import maintenance_sql, streams
from matchform.plans.deliveries_sql import DELIVERED_GAMES_SQL, SCHEDULE_FILE_CHECKS_SQL
from matchform.plans.features_sql import MODEL_FRAME_SQL
from matchform.plans.tables_sql import GAMES_SQL
from matchform.sources.store import Store
from matchform.streaming.updates import TeamForm
from tests import brute_force
from tests.compare import run_duckdb
from tests.made_up import THREE_TEAM_SCHEDULE, build_games_df, update, write_inputs

FEEDS = ("schedule_updates", "forecasts", "schedule_files")


def test_team_form_drops_team_with_no_remaining_games(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    store.games.replace(build_games_df(spark, THREE_TEAM_SCHEDULE[:2]))
    retraction = update(1, "2024-01-01", {**THREE_TEAM_SCHEDULE[1], "home_score": None})

    team_form = TeamForm(
        store, write_inputs(tmp_path, schedule_updates=[retraction])
    ).catch_up()

    assert dict(team_form.select("team_id", "games_n").collect()) == {
        "AAA": 1,
        "BBB": 1,
    }


def assert_scores_match_optimal_model(scores, folder):
    games = run_duckdb(GAMES_SQL, folder).to_pylist()
    pregame_updates = run_duckdb(
        f"""FROM ({maintenance_sql.VALID_UPDATES_SQL}) WHERE change_kind = 'upsert' AND week >= 3
        AND home_score IS NULL AND away_score IS NULL ORDER BY update_id""",
        folder,
    ).to_pylist()
    pregame_updates = [brute_force.with_form(row, games) for row in pregame_updates]
    train_pdf = (
        run_duckdb(MODEL_FRAME_SQL, folder).to_pandas().query("split == 'train'")
    )
    expected = brute_force.ExactLogistic(train_pdf).probabilities(
        pd.DataFrame(pregame_updates)
    )

    actual = sorted(scores.collect())
    assert pregame_updates
    assert [row[:3] for row in actual] == [
        (row["update_id"], row["game_id"], row["updated_at"]) for row in pregame_updates
    ]
    np.testing.assert_allclose([row.probability for row in actual], expected, atol=1e-4)


def test_win_probabilities_match_optimal_model_on_generated_data(spark, small_folder):
    scores = streams.stream_win_probability(spark, small_folder)

    assert_scores_match_optimal_model(scores, small_folder)
