"""Custom pipeline stages with no exact Spark ML equivalent. All can be saved and loaded.

Spark's ``Imputer`` uses an approximate lower median and fails on an all-null column, and its
``StandardScaler`` divides by the sample standard deviation. Its classifiers predict class 0 when
the probability is exactly 0.5.
"""

from collections.abc import Mapping

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from matchform.functions.scoring import predicted_class
from matchform.ml.statistics import FeatureStatistics, Statistics, learn_statistics
from matchform.schemas import FEATURES

FEATURE_VECTOR = "features"


class _PreparationParams(Params):
    features = Param(Params._dummy(), "features", "feature columns, in vector order")
    standardize = Param(
        Params._dummy(), "standardize", "whether to centre and scale features"
    )


class FeaturePreparer(
    Estimator, _PreparationParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Estimator that learns the statistics for median imputation and optional standardisation."""

    def __init__(
        self, features: tuple[str, ...] = FEATURES, standardize: bool = False
    ) -> None:
        super().__init__()
        self._set(features=list(features), standardize=standardize)

    def _fit(self, dataset: DataFrame) -> "FeaturePreparation":
        statistics = learn_statistics(dataset, self.getOrDefault(self.features))
        return FeaturePreparation(statistics, self.getOrDefault(self.standardize))


class FeaturePreparation(
    Model, _PreparationParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Model that adds the ``features`` vector, omitting features that were all null in training."""

    learned = Param(
        Params._dummy(), "learned", "missing count, median, mean and scale per feature"
    )

    def __init__(
        self, statistics: Statistics | None = None, standardize: bool = False
    ) -> None:
        super().__init__()
        statistics = statistics or {}
        stats_rows = [list(stats) for stats in statistics.values()]
        self._set(
            features=list(statistics), learned=stats_rows, standardize=standardize
        )

    def statistics(self) -> Statistics:
        names = self.getOrDefault(self.features)
        stats_rows = self.getOrDefault(self.learned)
        return {
            name: FeatureStatistics(*row)
            for name, row in zip(names, stats_rows, strict=True)
        }

    def vector_features(self) -> list[str]:
        """Return the names of the features in the vector, in order."""
        return [
            name for name, stats in self.statistics().items() if stats.mean is not None
        ]

    def columns(self) -> dict[str, Column]:
        """Return each preprocessed feature as a double, or null if it was all null in training."""
        return {
            name: F.expr(self._sql(name, stats))
            for name, stats in self.statistics().items()
        }

    def filled_count(self) -> Column:
        """Return the number of imputed features in each row."""
        null_flags = [f"int({name} IS NULL)" for name in self.vector_features()]
        return F.expr(" + ".join(null_flags) or "0")

    def _sql(self, name: str, stats: FeatureStatistics) -> str:
        if stats.mean is None:
            return "double(NULL)"
        expr = f"double({name})"
        if stats.median is not None:
            expr = f"coalesce({expr}, double('{stats.median!r}'))"
        if self.getOrDefault(self.standardize):
            expr = f"({expr} - double('{stats.mean!r}')) / double('{stats.scale!r}')"
        return expr

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = self.columns()
        # A classifier needs at least one input; with a constant it learns the base rate.
        values = [columns[name] for name in self.vector_features()] or [lit(0.0)]
        metadata = {"ml_attr": {"num_attrs": len(values)}}
        vector = array_to_vector(array(*values)).alias(
            FEATURE_VECTOR, metadata=metadata
        )
        return dataset.select("*", vector)


class HomeWinProbability(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Combines probability vectors into a weighted mean ``probability`` and a ``prediction``."""

    weights = Param(
        Params._dummy(), "weights", "weight of each class-probability column"
    )

    def __init__(self, weights: Mapping[str, int] | None = None) -> None:
        super().__init__()
        self._set(weights=dict(weights or {}))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights = self.getOrDefault(self.weights)
        total = sum(
            vector_to_array(col(name))[1] * weight for name, weight in weights.items()
        )
        scored = dataset.withColumn("probability", total / sum(weights.values())).drop(
            *weights
        )
        return scored.withColumn("prediction", predicted_class(col("probability")))
