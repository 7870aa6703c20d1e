"""Toxicity classification with a classifier chain (Read, Pfahringer, Holmes and Frank 2009).

There is one linear model per category. Its features are the terms in a text and the probabilities
predicted by the preceding models. Training uses out-of-fold probabilities: they come from models
that never saw the row, so they are no more accurate than they will be on new documents.

Terms are lowercased words, word prefixes, and single symbols. Features encode presence rather than
frequency, so an insult has the same weight in a long text as in a short one.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    broadcast,
    col,
    desc,
    lit,
    log1p,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from matchform.llm.batches import list_array, map_slices, slice_bounds, split_words
from matchform.llm.calibration import calibrated_thresholds
from matchform.llm.expressions import text_or_empty
from matchform.llm.sparse_logistic import DesignMatrix, fit_weights
from matchform.operators.per_key import top_n_per_key
from matchform.sources.scratch import scratch_scope, stage

_STEM_LENGTHS = (4, 6, 8)
_MAX_TERM_LENGTH = 64
# Smoothing pseudo-count per term, split by class prior. Shrinks rare terms' log ratios towards 0.
_PRIOR_DOC_COUNT = 10
# The log-odds given to a category whose training rows are all of one class.
_MAX_LOGIT = 30.0


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting a classifier chain."""

    max_rows: int = 20_000
    """Maximum number of labelled documents to train on, sampled by a hash of their id."""

    max_terms: int = 2_000
    """Maximum number of terms per category, selected by chi-square score."""

    folds: int = 3
    penalty: float = 0.0005


@dataclass(frozen=True)
class CategoryClassifier:
    """The linear model for one category."""

    category: str
    term_weights: dict[str, float]
    earlier_weights: tuple[float, ...]
    intercept: float
    threshold: float

    def weights_over(self, terms: Sequence[str]) -> np.ndarray:
        """Return the weight vector for a ``DesignMatrix`` whose binary features are ``terms``."""
        aligned_weights = (self.term_weights.get(term, 0.0) for term in terms)
        return np.array([*aligned_weights, *self.earlier_weights, self.intercept])


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain. Its size is bounded by ``TrainingConfig.max_terms``, not by the corpus."""

    links: tuple[CategoryClassifier, ...]

    def classify(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``probabilities`` by category, and ``flagged`` categories.

        Texts are never truncated. Null or blank texts get probabilities of 0. A probability
        equal to its threshold is flagged. Rows are scored independently without a shuffle, so
        null ids and duplicate rows are preserved. Other columns are ignored, and empty input
        returns no rows.
        """
        scored = docs.select("doc_id", self._probabilities().alias("probabilities"))
        return scored.withColumn("flagged", self._flagged(col("probabilities")))

    def drop_flagged(self, docs: DataFrame, categories: Sequence[str]) -> DataFrame:
        """Drop rows flagged for any of ``categories``, keeping all columns regardless of name."""
        if unknown := set(categories) - {link.category for link in self.links}:
            raise ValueError(f"the chain has no category {', '.join(sorted(unknown))}")
        scored = docs.select(
            struct("*").alias("row"), self._probabilities().alias("scores")
        )
        is_flagged = arrays_overlap(self._flagged(col("scores")), lit(list(categories)))
        return scored.where(~is_flagged).select("row.*")

    def _flagged(self, probabilities: Column) -> Column:
        flags = (
            when(probabilities[link.category] >= link.threshold, link.category)
            for link in self.links
        )
        return array_compact(array(*flags))

    def _probabilities(self) -> Column:
        terms = sorted({term for link in self.links for term in link.term_weights})
        vocabulary = pa.array(terms, pa.string())
        link_weights = [link.weights_over(terms) for link in self.links]

        def predict(texts: pa.Array) -> pa.Array:
            _, doc_idx, term_ids = _extract_doc_terms(texts, vocabulary)
            has_words = pc.binary_length(pc.ascii_trim_whitespace(texts)).to_numpy() > 0
            probs = np.empty((len(self.links), len(texts)))
            for i, weights in enumerate(link_weights):
                probs[i] = has_words * DesignMatrix(
                    doc_idx, term_ids, probs[:i].T
                ).probabilities(weights)
            return pa.StructArray.from_arrays(
                probs, [link.category for link in self.links]
            )

        fields = ", ".join(f"`{link.category}`: double" for link in self.links)
        return map_slices(text_or_empty(), f"struct<{fields}>", lambda: predict)


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Fit one classifier per category, in order, and calibrate thresholds on out-of-fold scores.

    ``labels`` has ``doc_id`` and a 0/1 column per category. A null label excludes the row for
    that category, and conflicting labels resolve to 1. Labels with a null id or no matching
    document are ignored. Documents are deduplicated by id and by text. A category with a single
    class always predicts that class, and one with no labels predicts 0.
    """
    with scratch_scope(docs.sparkSession):
        examples = stage(_build_training_examples(docs, labels, categories, config))
        doc_freqs = stage(_count_doc_frequencies(examples, len(categories)))
        ratios = [
            _select_top_terms(doc_freqs, i, config.max_terms)
            for i in range(len(categories))
        ]
        vocabulary = pa.array(sorted(set().union(*ratios)), pa.string())

        def encode_terms(texts: pa.Array) -> pa.Array:
            _, doc_idx, term_ids = _extract_doc_terms(texts, vocabulary)
            return list_array(
                term_ids.astype(np.int32), np.bincount(doc_idx, minlength=len(texts))
            )

        terms = map_slices(col("text"), "array<int>", lambda: encode_terms).alias(
            "terms"
        )
        sample = examples.select("body", "labels", terms).toArrow().sort_by("body")

    label_matrix = (
        pc.list_flatten(sample["labels"]).to_numpy().reshape(-1, len(categories))
    )
    fold_ids = sample["body"].to_numpy() % config.folds
    term_counts = pc.list_value_length(sample["terms"]).to_numpy()
    doc_idx = np.repeat(np.arange(len(sample), dtype=np.int32), term_counts)
    term_ids = pc.list_flatten(sample["terms"]).to_numpy()
    links = []
    previous_probs = np.empty((len(sample), 0))
    for category, term_ratios, targets in zip(
        categories, ratios, label_matrix.T, strict=True
    ):
        category_terms = pa.array(list(term_ratios), pa.string())
        features = (
            pc.index_in(vocabulary, category_terms).fill_null(-1).to_numpy()[term_ids]
        )
        design = DesignMatrix(
            doc_idx[features >= 0], features[features >= 0], previous_probs
        )
        weights, oof_probs = _cross_fit(design, targets, term_ratios, fold_ids, config)
        links.append(
            CategoryClassifier(
                category,
                term_weights=dict(zip(term_ratios, weights, strict=False)),
                earlier_weights=tuple(weights[len(term_ratios) : -1]),
                intercept=weights[-1],
                threshold=_calibrate_threshold(docs.sparkSession, oof_probs, targets),
            )
        )
        previous_probs = np.column_stack([previous_probs, oof_probs])
    return ClassifierChain(tuple(links))


def _build_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig,
) -> DataFrame:
    targets = array(
        *(F.max(col(name).cast("boolean").cast("double")) for name in categories)
    )
    sampled = (
        labels.groupBy("doc_id")
        .agg(targets.alias("labels"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(config.max_rows)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    texts = top_n_per_key(
        texts.withColumn("body", xxhash64("text")), ["doc_id"], ["body"]
    )
    # Deduplicate by text, or every word of a repeated text would look predictive.
    return top_n_per_key(texts, ["body"], [desc("labels")]).drop("doc_id")


def _count_doc_frequencies(examples: DataFrame, num_categories: int) -> DataFrame:
    """Count the positive and negative examples containing each term, per category.

    For category n, ``inside_<n>`` counts positives and ``outside_<n>`` counts negatives. The row
    with an empty term holds the totals over all examples.
    """
    count_cols = [
        f"{side}_{i}" for side in ("inside", "outside") for i in range(num_categories)
    ]

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch[bounds] for bounds in slice_bounds(batch["text"])):
                terms, doc_idx, term_ids = _extract_doc_terms(rows["text"])
                labels = rows["labels"].flatten().to_numpy(zero_copy_only=False)
                labels = labels.reshape(len(rows), -1).T
                class_masks = [*(labels == 1), *(labels == 0)]
                counts = [
                    np.bincount(term_ids, mask[doc_idx], len(terms))
                    for mask in class_masks
                ]
                for columns in (
                    [terms, *counts],
                    [[""], *([mask.sum()] for mask in class_masks)],
                ):
                    yield pa.record_batch(columns, schema)

    schema = pa.schema({"term": pa.string(), **dict.fromkeys(count_cols, pa.float64())})
    partial_counts = examples.mapInArrow(count_terms, from_arrow_schema(schema))
    totals = (F.sum(name).alias(name) for name in count_cols)
    return (
        partial_counts.where(F.length("term") <= _MAX_TERM_LENGTH)
        .groupBy("term")
        .agg(*totals)
    )


def _select_top_terms(
    doc_freqs: DataFrame, category_idx: int, max_terms: int
) -> dict[str, float]:
    """Return a category's top terms by chi-square score, mapped to their log-count ratios."""
    pos_freq = col(f"inside_{category_idx}")
    neg_freq = col(f"outside_{category_idx}")
    is_total = col("term") == ""
    positives, negatives = doc_freqs.where(is_total).select(
        pos_freq, neg_freq
    ).first() or (0, 0)
    if not (positives and negatives):
        return {}
    denominator = (pos_freq + neg_freq) * (positives + negatives - pos_freq - neg_freq)
    chi_square = try_divide(
        (pos_freq * negatives - neg_freq * positives) ** 2, denominator
    )
    pos_prior = _PRIOR_DOC_COUNT * positives / (positives + negatives)
    log_ratio = log1p(pos_freq / pos_prior) - log1p(
        neg_freq / (_PRIOR_DOC_COUNT - pos_prior)
    )
    top_terms = (
        doc_freqs.where(~is_total).orderBy(chi_square.desc(), "term").limit(max_terms)
    )
    return dict(top_terms.select("term", log_ratio).collect())


def _cross_fit(
    design: DesignMatrix,
    labels: np.ndarray,
    term_ratios: dict[str, float],
    fold_ids: np.ndarray,
    config: TrainingConfig,
) -> tuple[list[float], np.ndarray]:
    """Return the weights fitted on all rows and each row's out-of-fold probability."""
    # Probabilities from preceding models are regularised no more than the most predictive term.
    max_ratio = max(map(abs, term_ratios.values()), default=1.0)
    scales = np.array([*term_ratios.values(), *[max_ratio] * design.dense.shape[1]])

    def fit(train_labels: np.ndarray) -> np.ndarray:
        if 0 in train_labels and 1 in train_labels:
            return fit_weights(design, train_labels, scales, config.penalty)
        return np.append(
            np.zeros(len(scales)), _MAX_LOGIT if 1 in train_labels else -_MAX_LOGIT
        )

    oof_probs = np.zeros(len(labels))
    for fold in range(config.folds):
        fold_weights = fit(np.where(fold_ids == fold, np.nan, labels))
        oof_probs[fold_ids == fold] = design.probabilities(fold_weights)[
            fold_ids == fold
        ]
    return fit(labels).tolist(), oof_probs


def _calibrate_threshold(
    spark: SparkSession, oof_probs: np.ndarray, labels: np.ndarray
) -> float:
    labelled = ~np.isnan(labels)
    df = spark.createDataFrame(
        pa.table({"score": oof_probs[labelled], "label": labels[labelled]})
    )
    df = df.select(lit("").alias("kind"), F.round("score", 3).alias("score"), "label")
    return calibrated_thresholds(df, min_probability=0.5).get("") or 0.5


def _extract_doc_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary and the distinct (document index, term id) pairs as parallel arrays.

    If no vocabulary is given, it is built from all terms in ``texts``.
    """
    tokens = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.vocabulary), r"[^\pL\pM\pN]", r" \0 "
    )
    words = split_words(normalized)
    stems = [
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words.vocabulary, 0, length), "*", ""
        )
        for length in _STEM_LENGTHS
    ]
    lengths = pc.utf8_length(words.vocabulary)
    forms = [words.vocabulary] + [
        pc.if_else(pc.greater_equal(lengths, length), stem, None)
        for length, stem in zip(_STEM_LENGTHS, stems, strict=True)
    ]
    if vocabulary is None:
        vocabulary = pa.concat_arrays(forms).drop_null().unique()
    terms_by_word = np.column_stack(
        [pc.index_in(form, vocabulary).fill_null(-1) for form in forms]
    )

    words_by_token = list_array(words.codes, words.counts).take(tokens.codes)
    doc_idx = np.repeat(np.arange(len(texts)), tokens.counts)
    doc_idx = np.repeat(doc_idx, words.counts[tokens.codes])
    term_ids = terms_by_word[words_by_token.flatten().to_numpy()]
    pairs = np.sort((doc_idx[:, None] << 32 | term_ids)[term_ids >= 0])
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return vocabulary, pairs >> 32, pairs & 0xFFFFFFFF
