"""Evaluate external forecasts against game results and compare the models that produced them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    count_if,
    desc_nulls_last,
    lit,
    when,
)

from matchform.functions.games import is_before_gameday
from matchform.functions.scoring import predicted_class
from matchform.operators.metrics import is_correct
from matchform.operators.per_key import last_per_key
from matchform.operators.roc import roc_auc
from matchform.schemas import FORECAST_VERSION
from matchform.seasons import DEFAULT_SPLIT, TEST, VALIDATION, SeasonSplit, in_split
from matchform.sources.scratch import stage

GAME_NATURAL_KEY = ("season", "week", "home_team", "away_team")
MODEL_SPLIT = ("model", "split")
MARKET_PROBABILITY = "market_home_implied_prob"


def has_valid_probability() -> Column:
    """Check that ``probability`` is in [0, 1]. Null and NaN do not pass."""
    return col("probability").between(0, 1)


def usable_forecasts(
    forecasts: DataFrame, games: DataFrame, split: SeasonSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Join valid forecasts issued before gameday to the games covered by ``split``.

    Both inputs are shuffled specifically for this join, which lets adaptive query execution
    split skewed partitions when one game has a large share of all forecasts.
    """
    return (
        forecasts.filter(has_valid_probability())
        .join(games.filter(split.covers()), list(GAME_NATURAL_KEY))
        .filter(is_before_gameday("issued_at"))
        .withColumns(
            {
                "split": split.name(),
                "label": col("home_win"),
                "prediction": predicted_class(col("probability")),
            }
        )
    )


def grade_forecasts(
    forecasts: DataFrame,
    games: DataFrame,
    split: SeasonSplit = DEFAULT_SPLIT,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the latest usable forecast per model and game, with the game columns in ``keep``."""
    usable = usable_forecasts(forecasts, games, split)
    return last_per_key(usable, ["game_id", "model"], list(FORECAST_VERSION)).select(
        "model",
        "game_id",
        "forecast_id",
        "split",
        "label",
        "probability",
        "prediction",
        *keep
    )


def mark_best(candidates: DataFrame, key_col: str, eligible: Column) -> DataFrame:
    """Flag the eligible row with the highest ``validation_auc`` as ``selected``.

    Null AUCs rank last, and ties are broken by the lowest value of ``key_col``.
    """
    candidates = stage(candidates)
    sort_order = [desc_nulls_last("validation_auc"), asc(key_col)]
    best = candidates.filter(eligible).orderBy(*sort_order).limit(1)
    selected = broadcast(best.select(key_col, lit(True).alias("selected")))
    return candidates.join(selected, key_col, "left").fillna({"selected": False})


def rank_models(scored: DataFrame) -> DataFrame:
    """Compute each model's ``validation_auc`` and flag the best model as ``selected``."""
    aucs = roc_auc(scored.filter(in_split(VALIDATION)), ["model"])
    candidates = aucs.select("model", col("auc").alias("validation_auc"))
    return mark_best(candidates, "model", eligible=col("validation_auc").isNotNull())


def selected_predictions(scored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the selected model's test predictions, with its ``validation_auc``."""
    selected_model = broadcast(
        candidates.filter("selected").select("model", "validation_auc").limit(1)
    )
    return (
        scored.filter(in_split(TEST))
        .join(selected_model, "model")
        .select(
            "model", "game_id", "label", "probability", "prediction", "validation_auc"
        )
    )


def forecasts_versus_market(
    forecasts: DataFrame, games: DataFrame, split: SeasonSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Compare each model with the moneyline on games where both provide a probability."""
    market_prob = col(MARKET_PROBABILITY)
    games_with_odds = games.filter(market_prob.isNotNull())
    graded = stage(
        grade_forecasts(forecasts, games_with_odds, split, keep=[MARKET_PROBABILITY])
    )

    model_correct = is_correct()
    market_correct = predicted_class(market_prob) == col("label")
    agreement_counts = graded.groupBy(*MODEL_SPLIT).agg(
        count("*").alias("games_n"),
        count_if(model_correct & market_correct).alias("both_right_n"),
        count_if(model_correct & ~market_correct).alias("model_only_n"),
        count_if(~model_correct & market_correct).alias("market_only_n"),
        count_if(~model_correct & ~market_correct).alias("both_wrong_n"),
    )
    score_cols = {"model_auc": "probability", "market_auc": MARKET_PROBABILITY}
    unpivoted = graded.unpivot(
        [*MODEL_SPLIT, "label"], list(score_cols.values()), "source", "value"
    )
    pivot_exprs = [
        F.max(when(col("source") == source, col("auc"))).alias(name)
        for name, source in score_cols.items()
    ]
    aucs = roc_auc(unpivoted, [*MODEL_SPLIT, "source"], score="value")
    return agreement_counts.join(
        aucs.groupBy(*MODEL_SPLIT).agg(*pivot_exprs), list(MODEL_SPLIT)
    )
