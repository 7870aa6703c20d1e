"""End-to-end tests that chain CLI commands into typical workflows."""

import pytest
from pytest import approx

from matchform.cli import main
from matchform.ml.comparison import BASELINE, FOREST, LOGISTIC, SCOREBOARD_SCHEMA
from matchform.plans import maintenance_sql, streams_sql, summaries_sql
from matchform.plans.features_sql import MAJORITY_BASELINE_SQL
from matchform.schemas import FEATURES
from tests import brute_force
from tests.compare import assert_same_rows, run_duckdb


def run(*args, **options):
    main([*args, *(f"--{name}={value}" for name, value in options.items())])


@pytest.fixture(scope="module")
def export(spark, small_folder, tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("export")
    run("build", input=small_folder, export=export_dir, seasons="2010-2023")
    run("append-season", "2024", input=small_folder, export=export_dir)
    return export_dir


def test_train_writes_usable_model_and_consistent_reports(
    spark, small_folder, export, tmp_path, caplog
):
    def read_table(name):
        return spark.read.parquet(str(tmp_path / name))

    run("train", export=export, output=tmp_path, trees=20)
    run("forecast", input=small_folder, model=tmp_path / "model", output=tmp_path)
    run(
        "project", "2024", input=small_folder, model=tmp_path / "model", output=tmp_path
    )
    run("replay", input=small_folder, model=tmp_path / "model", output=tmp_path)

    scoreboard = {row.model: row for row in read_table("scoreboard").collect()}
    best = max(
        scoreboard[LOGISTIC], scoreboard[FOREST], key=lambda row: row.validation_auc
    )
    baseline = run_duckdb(MAJORITY_BASELINE_SQL, small_folder).to_pylist()[0]
    assert read_table("scoreboard").dtypes == list(SCOREBOARD_SCHEMA.items())
    assert [row for row in scoreboard.values() if row.selected] == [best]
    assert f"selected {best.model}" in caplog.text
    assert scoreboard[BASELINE].test_accuracy == approx(baseline["test_accuracy"])
    assert scoreboard[BASELINE].test_auc == 0.5

    predictions = read_table("test_predictions").toPandas()
    confusion_matrix = sorted(read_table("confusion_matrix").collect())
    assert (set(predictions.model), len(predictions)) == (
        {best.model},
        baseline["test_n"],
    )
    assert best.test_auc == approx(
        brute_force.auc(predictions.label, predictions.probability)
    )
    assert best.test_accuracy == (best.tn + best.tp) / best.test_n
    assert [cell.games_n for cell in confusion_matrix] == [
        best.tn,
        best.fp,
        best.fn,
        best.tp,
    ]
    assert read_table("classification_report").count() == 5
    assert max(read_table("roc_curve").select("fpr", "tpr").collect()) == (1, 1)
    assert read_table("upcoming_forecasts").count() > 0
    assert read_table("season_projection").count() > 0
    assert set(FEATURES) < set(read_table("game_day_forecasts").columns)


def test_corrections_propagate_from_store_to_sql_results(
    spark, small_folder, export, tmp_path
):
    store_dir = tmp_path / "store"
    corrected_dir = tmp_path / "corrected"

    run("seed-store", export=export, store=store_dir)
    run("refresh", input=small_folder, store=store_dir)
    run("upsert-teams", input=small_folder, store=store_dir)
    run("seed-store", export=export, store=store_dir)
    run("export-store", store=store_dir, export=corrected_dir)
    run(
        "sql",
        "SELECT * FROM matchups",
        export=corrected_dir,
        output=tmp_path / "answer",
    )

    expected = run_duckdb(maintenance_sql.REFRESHED_MATCHUPS_SQL, small_folder)
    actual = spark.read.parquet(str(tmp_path / "answer"))
    assert_same_rows(actual, expected)


def test_stream_command_writes_result(spark, small_folder, tmp_path):
    output_path = str(tmp_path / "result")

    run(
        "stream",
        "spread_buckets",
        input=small_folder,
        store=tmp_path / "store",
        output=output_path,
    )

    expected = run_duckdb(streams_sql.LIVE_SPREAD_BUCKETS_SQL, small_folder)
    assert_same_rows(spark.read.parquet(output_path), expected)


def test_query_command_writes_result(spark, small_folder, tmp_path):
    output_path = str(tmp_path / "result")

    run("query", "top_upsets", input=small_folder, output=output_path)

    expected = run_duckdb(summaries_sql.TOP_UPSETS_SQL, small_folder)
    assert_same_rows(spark.read.parquet(output_path), expected)


def test_rejects_reversed_season_range(capsys):
    with pytest.raises(SystemExit):
        run("build", input="raw", export="tables", seasons="2024-2010")

    assert "not a season or a range" in capsys.readouterr().err
