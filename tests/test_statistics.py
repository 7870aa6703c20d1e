import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql.functions import col, floor, rand, randn, when
from pytest import approx

from matchform.ml.frame import majority_baseline
from matchform.ml.profiling import approx_quartiles
from matchform.ml.stages import FeaturePreparer
from matchform.ml.statistics import learn_statistics, learn_statistics_before
from matchform.plans import features, inputs
from matchform.schemas import FEATURES, LABEL
from matchform.seasons import SeasonSplit
from matchform.sources.literal import create_literal_dataframe
from matchform.sources.scratch import stage

FEATURE_NAMES = ("gappy", "constant", "empty")


@pytest.fixture
def five_rows(spark):
    rows = [(value, 0.1, None) for value in (1.0, 2.0, 3.0, 10.0, None)]
    return create_literal_dataframe(spark, dict.fromkeys(FEATURE_NAMES, "double"), rows)


@pytest.fixture(scope="module")
def many_rows(spark):
    columns = {
        "smooth": randn(1),
        "tied": floor(rand(2) * 3),
        "sorted": col("id"),
        "rare": when(rand(3) < 0.001, rand(4)),
        "two_camps": when(col("id") < 25_000, -rand(5)).otherwise(100 + rand(6)),
    }
    return stage(spark.range(50_000).withColumns(columns).drop("id"))


def test_statistics_match_hand_computed_values(five_rows):
    assert learn_statistics(five_rows, FEATURE_NAMES) == {
        "gappy": (1, 2.5, approx(3.7), approx(np.std([1, 2, 3, 10, 2.5]))),
        "constant": (0, 0.1, 0.1, 1.0),
        "empty": (5, None, None, None),
    }


@pytest.mark.parametrize(
    "bracket_deviations", [5.0, 0.0], ids=["bracketed", "bracket missed"]
)
def test_medians_are_exact(many_rows, bracket_deviations):
    statistics = learn_statistics(many_rows, many_rows.columns, bracket_deviations)

    medians = {name: feature_stats.median for name, feature_stats in statistics.items()}
    assert medians == many_rows.toPandas().median().to_dict()


def test_statistics_before_season_match_statistics_of_filtered_rows(
    spark, awkward_folder
):
    model_df = inputs.stage_model_frame(spark, awkward_folder)

    for season, season_stats in learn_statistics_before(model_df, [2020, 2023]).items():
        for name, expected in learn_statistics(
            model_df.where(col("season") < season)
        ).items():
            assert season_stats[name].median in (expected.median, None)
            assert season_stats[name]._replace(median=expected.median) == approx(
                expected
            )


def assert_within_rank_error(quartiles, features_pdf):
    assert sorted(row.feature for row in quartiles) == sorted(features_pdf.columns)
    for row in quartiles:
        values = features_pdf[row.feature].dropna()
        assert row.values_n == len(values)
        for quantile, estimate in zip(
            (0.25, 0.5, 0.75), (row.p25, row.p50, row.p75), strict=True
        ):
            assert (estimate is None) == values.empty
            assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_quartiles_are_within_rank_error(many_rows):
    quartiles = approx_quartiles(many_rows, many_rows.columns).collect()

    assert_within_rank_error(quartiles, many_rows.toPandas())


def test_training_feature_quartiles_are_within_rank_error(spark, awkward_folder):
    train_df = features.model_frame(spark, awkward_folder).where("split = 'train'")

    quartiles = features.approx_feature_quantiles(spark, awkward_folder).collect()

    assert_within_rank_error(quartiles, train_df.select(*FEATURES).toPandas())


def test_feature_preparer_pipeline_standardizes_after_save_and_load(
    five_rows, tmp_path
):
    model = Pipeline(stages=[FeaturePreparer(FEATURE_NAMES, standardize=True)]).fit(
        five_rows
    )
    model.save(str(tmp_path / "model"))

    prepared_rows = (
        PipelineModel.load(str(tmp_path / "model")).transform(five_rows).collect()
    )

    vectors = np.array([row.features for row in prepared_rows])
    assert prepared_rows == model.transform(five_rows).collect()
    assert vectors.mean(axis=0) == approx([0, 0])
    assert vectors.std(axis=0) == approx([1, 0])


def test_majority_baseline_predicts_home_win_for_balanced_training_set(spark):
    rows = [
        ("train", 0),
        ("train", 1),
        ("validation", 0),
        ("test", 0),
        ("test", 0),
        ("test", 1),
    ]
    model_df = create_literal_dataframe(spark, {"split": "string", LABEL: "int"}, rows)

    assert majority_baseline(model_df).collect() == [(0.5, 1, 3, 1 / 3)]


def test_season_split_rejects_overlapping_seasons():
    with pytest.raises(ValueError, match="only one of"):
        SeasonSplit(train=range(2010, 2023))
