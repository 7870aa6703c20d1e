import numpy as np
import pytest
from pytest import approx

from matchform.operators.bootstrap import bootstrap_intervals
from matchform.operators.forecasts import rank_models
from matchform.plans import forecasts
from matchform.sources.literal import create_literal_dataframe
from tests import brute_force
from tests.compare import assert_same_rows

MODEL_GROUP_COLUMNS = ["model"]

# Includes tied probabilities and one exactly at the decision threshold.
SEVEN_GAMES = [(1, 0.9), (0, 0.8), (1, 0.8), (1, 0.5), (0, 0.4), (1, 0.3), (0, 0.1)]


def make_scored_df(spark, split="validation", **models):
    """Build a DataFrame of predictions from each model's (label, probability) pairs."""
    schema = {"model": "string", "split": "string", "label": "int"}
    schema |= {"probability": "double", "prediction": "int"}
    rows = [
        (model, split, int(label), float(probability), int(probability >= 0.5))
        for model, pairs in models.items()
        for label, probability in pairs
    ]
    return create_literal_dataframe(spark, schema, rows)


def random_games(num_games, seed=0):
    rng = np.random.default_rng(seed)
    probabilities = rng.random(num_games)
    return np.column_stack([rng.random(num_games) < probabilities, probabilities])


def test_model_selection_ignores_test_split_and_breaks_ties_by_name(spark):
    perfect = [(0, 0.1), (1, 0.9)]
    validation_df = make_scored_df(
        spark, b=perfect, C=perfect, a=SEVEN_GAMES, A=[(1, 0.9)]
    )

    candidates = rank_models(
        validation_df.unionByName(make_scored_df(spark, "test", a=perfect))
    )

    assert candidates.count() == 4
    assert candidates.where("selected").collect() == [("C", 1.0, True)]


def test_approximate_auc_of_graded_forecasts(spark, awkward_folder):
    estimates = forecasts.approx_roc_auc(spark, awkward_folder).drop(
        "auc_low", "auc_high"
    )

    assert_same_rows(
        estimates, forecasts.roc_auc(spark, awkward_folder), tolerance=1e-3
    )


def compute_reference_bootstrap_intervals(games):
    rng = np.random.default_rng(1)
    accuracies = []
    aucs = []
    for _ in range(3_000):
        labels, probabilities = games[rng.integers(len(games), size=len(games))].T
        accuracies.append(np.mean((probabilities >= 0.5) == labels))
        if 0 < labels.sum() < len(labels):
            aucs.append(brute_force.auc(labels, probabilities))
    return [np.quantile(values, [0.025, 0.975]) for values in (accuracies, aucs)]


def assert_close_to_reference_bootstrap(row, games):
    bounds = [(row.accuracy_low, row.accuracy_high), (row.auc_low, row.auc_high)]
    assert (row.games_n, row.auc) == (len(games), approx(brute_force.auc(*games.T)))
    for actual, (low, high) in zip(
        bounds, compute_reference_bootstrap_intervals(games), strict=True
    ):
        assert actual == approx((low, high), abs=(high - low) / 10 + 1 / len(games))


@pytest.mark.parametrize("range_rows", [4_096, 4])
def test_bootstrap_matches_row_level_resampling(spark, monkeypatch, range_rows):
    monkeypatch.setattr("matchform.operators.bootstrap._MIN_RANGE_ROWS", range_rows)
    models = {"many": random_games(300), "few": np.array(SEVEN_GAMES)}
    models["tied"] = random_games(300).round(1)
    scored_df = make_scored_df(spark, **models)

    intervals = bootstrap_intervals(scored_df, MODEL_GROUP_COLUMNS).collect()

    assert len(intervals) == 3
    for row in intervals:
        assert_close_to_reference_bootstrap(row, models[row.model])


def test_bootstrap_of_graded_forecasts(spark, awkward_folder):
    test_pdf = (
        forecasts.grade_forecasts(spark, awkward_folder)
        .where("split = 'test'")
        .toPandas()
    )

    intervals = forecasts.bootstrap_metric_intervals(spark, awkward_folder).collect()

    assert {row.model for row in intervals} == set(test_pdf.model)
    for row in intervals:
        games = test_pdf.loc[
            test_pdf.model == row.model, ["label", "probability"]
        ].to_numpy()
        assert_close_to_reference_bootstrap(row, games)


def test_bootstrap_is_deterministic_and_returns_null_auc_for_single_class(spark):
    scored_df = make_scored_df(spark, many=random_games(100), lone=[(1, 0.9)])

    intervals = bootstrap_intervals(scored_df, MODEL_GROUP_COLUMNS)

    assert_same_rows(
        intervals,
        bootstrap_intervals(scored_df.repartition(5), MODEL_GROUP_COLUMNS),
        tolerance=0,
    )
    assert intervals.where("model = 'lone'").first() == (
        "lone",
        1,
        1,
        1,
        1,
        None,
        None,
        None,
    )


def test_bootstrap_matches_normal_approximation_for_large_group(spark):
    labels, probabilities = (games := random_games(20_000)).T
    positives = np.sort(probabilities[labels == 1])
    negatives = np.sort(probabilities[labels == 0])
    placements = negatives.searchsorted(positives) / len(
        negatives
    ), positives.searchsorted(negatives) / len(positives)

    row = bootstrap_intervals(
        make_scored_df(spark, large=games), MODEL_GROUP_COLUMNS
    ).first()

    std_errors = {
        "accuracy": np.sqrt(row.accuracy * (1 - row.accuracy) / len(games)),
        "auc": np.sqrt(sum(values.var() / len(values) for values in placements)),
    }
    assert row.auc == approx(placements[0].mean())
    for metric, std_error in std_errors.items():
        expected = row[metric] - 1.96 * std_error, row[metric] + 1.96 * std_error
        assert (row[f"{metric}_low"], row[f"{metric}_high"]) == approx(
            expected, abs=std_error / 4
        )
