"""Decision threshold calibration from held-out model scores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lead, struct


def calibrated_thresholds(
    held_out: DataFrame, min_probability: float
) -> dict[str, float]:
    """Return the ``score`` threshold per ``kind`` where P(label = 1) reaches ``min_probability``.

    An isotonic regression of labels on scores crosses that probability where the cumulative sum of
    ``label - min_probability``, in descending score order, peaks. The threshold is the midpoint
    between that score and the next lower one (or 0). Kinds that never reach the probability are
    omitted. ``held_out`` is a subset of a bounded training sample.
    """
    score_window = Window.partitionBy("kind").orderBy(desc("score"))
    gain_by_score = held_out.groupBy("kind", "score").agg(
        (F.sum("label") - count("label") * min_probability).alias("gain")
    )
    candidates = gain_by_score.select(
        "kind",
        F.sum("gain").over(score_window).alias("gain"),
        ((col("score") + lead("score", default=0.0).over(score_window)) / 2).alias(
            "threshold"
        ),
    )
    best_by_kind = (
        candidates.filter(col("gain") > 0)
        .groupBy("kind")
        .agg(F.max(struct("gain", "threshold")))
    )
    return {kind: candidate["threshold"] for kind, candidate in best_by_kind.collect()}
