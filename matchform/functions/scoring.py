"""Column expressions that map a home-win probability to a class, loss or calibration bin."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, greatest, least, lit, log, when

DECISION_THRESHOLD = 0.5

_MIN_LIKELIHOOD = 1e-15


def predicted_class(
    probability: Column, threshold: Column | float = DECISION_THRESHOLD
) -> Column:
    """Return 1 at or above the threshold, else 0, so 0.5 predicts a home win by default."""
    return (probability >= threshold).cast("int")


def squared_error(label: Column, probability: Column) -> Column:
    """Return the per-row squared error used in the Brier score."""
    return F.pow(probability - label, 2)


def log_loss(label: Column, probability: Column) -> Column:
    """Return the per-row log loss, clipped to stay finite when the likelihood is zero."""
    likelihood = when(label == 1, probability).otherwise(1 - probability)
    return -log(greatest(likelihood, lit(_MIN_LIKELIHOOD)))


def probability_bin(probability: Column, num_bins: int = 10) -> Column:
    """Return a probability's zero-based, equal-width bin index. The last bin includes 1."""
    return least(floor(probability * num_bins), lit(num_bins - 1)).cast("int")
