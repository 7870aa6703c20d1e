"""PII detection and redaction using gradient-boosted trees over candidate spans.

High-recall generators produce candidate spans, which may overlap. The trees score each candidate on
its format and context, and a per-kind threshold calibrated on held-out candidates accepts or rejects
it. Strict rule matches are always reported; the model adds what the rules miss, such as local phone
numbers or obfuscated addresses.

The trees are trained with Spark ML and compiled to a single SQL expression. Inference is therefore
a projection of built-in functions, with no shuffle or Python worker.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    exists,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from matchform.llm.calibration import calibrated_thresholds
from matchform.llm.expressions import bind, gaps_before, redact, sort_by, text_or_empty
from matchform.llm.pii_candidates import GENERATORS, candidate_spans, strict_spans
from matchform.sources.scratch import scratch_scope, stage

# About one in this many candidates is held out of training for calibration.
_HOLDOUT_MODULUS = 4
# Higher than any model score, so strict spans take precedence over overlapping candidates.
_STRICT_SCORE = 2.0


@dataclass(frozen=True)
class SpanModel:
    """Fitted trees and thresholds. The default rejects all candidates, using only strict rules."""

    score_sql: str = "0D"
    """SQL expression that computes a probability from ``candidate.features``."""

    thresholds: tuple[tuple[str, float], ...] = ()

    def find(self, docs: DataFrame) -> DataFrame:
        """Add ``strict_spans``, all ``spans`` and the ``redacted`` text to every row.

        Spans are sorted by kind, then by start. An accepted candidate is dropped if it overlaps a
        strict span or a higher-scoring candidate; on a tie, the one that ends later is kept.
        Texts are scanned in full regardless of length, and null is treated as empty. Rows are
        processed independently, so null ids and duplicate rows are preserved. Other columns pass
        through, unless overwritten by one of the three output columns. Empty input returns no rows.
        """
        text = coalesce(col("row.text").cast("string"), lit(""))
        strict = strict_spans(text)
        candidates = candidate_spans(text)
        matches = struct(strict.alias("strict"), candidates.alias("proposed"))
        # Generator outputs (inline, explode) are evaluated once, however often they are referenced.
        df = docs.select(struct("*").alias("row")).select("row", inline(array(matches)))
        df = df.withColumn("spans", explode(array(self._select())))
        output_row = (
            col("row")
            .withField("strict_spans", col("strict"))
            .withField("spans", col("spans"))
            .withField("redacted", redact(text, col("spans")))
        )
        return df.select(output_row.alias("row")).select("row.*")

    def _select(self) -> Column:
        """Combine ``strict`` spans with accepted ``proposed`` spans left after overlap resolution."""
        scored = expr(
            "transform(proposed, candidate -> "
            f"named_struct('score', {self.score_sql}, 'span', candidate.span))"
        )

        def is_accepted(entry: Column) -> Column:
            accepted = lit(False)
            for kind, threshold in self.thresholds:
                accepted |= (entry["span"]["kind"] == kind) & (
                    entry["score"] >= threshold
                )
            return accepted

        def add_strict_score(span: Column) -> Column:
            return struct(lit(_STRICT_SCORE).alias("score"), span.alias("span"))

        def sort_key(span: Column) -> Column:
            return struct(
                array_position(lit(list(GENERATORS)), span["kind"]), span["start"]
            )

        entries = concat(
            transform("strict", add_strict_score), F.filter(scored, is_accepted)
        )
        predicted = F.filter(
            _resolve_overlaps(entries), lambda entry: entry["score"] < _STRICT_SCORE
        )
        return sort_by(concat("strict", predicted["span"]), sort_key)


def fit_span_model(
    annotated: DataFrame,
    max_candidates: int = 50_000,
    min_probability: float = 0.5,
    trees: int = 15,
    max_depth: int = 5,
) -> SpanModel:
    """Train a model on ``text`` and its ground-truth ``spans``, each with a kind, start and end.

    A candidate is positive if a ground-truth span has exactly the same kind and offsets; null
    ``spans`` is treated as empty. At most ``max_candidates`` are used, sampled by hash. Each kind's
    threshold is the score at which held-out candidates are positive with ``min_probability``; lower
    it to increase recall. Unless the training set has both classes, the model accepts no candidates.
    """
    candidates_df = annotated.select(
        xxhash64("text").alias("text_hash"),
        "spans",
        explode(candidate_spans(text_or_empty())).alias("candidate"),
    )
    span = col("candidate.span")
    is_positive = exists(
        "spans",
        lambda true_span: (true_span["kind"] == span["kind"])
        & (true_span["start"] == span["start"])
        & (true_span["end"] == span["end"]),
    )
    with scratch_scope(annotated.sparkSession):
        examples_df = stage(
            candidates_df.select(
                "candidate",
                zeroifnull(is_positive.cast("int")).alias("label"),
                (pmod("text_hash", lit(_HOLDOUT_MODULUS)) == 0).alias("is_held_out"),
                xxhash64("text_hash", span).alias("draw"),
            )
            .orderBy("draw")
            .limit(max_candidates)
        )
        train_df = examples_df.filter(~col("is_held_out"))
        if train_df.select("label").distinct().count() < 2:
            return SpanModel()
        model = GBTClassifier(
            maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=0
        ).fit(
            train_df.select(
                "label", array_to_vector(col("candidate.features")).alias("features")
            )
        )
        score_sql = probability_sql(model, "candidate.features")
        holdout_df = examples_df.filter("is_held_out").select(
            span["kind"].alias("kind"),
            F.round(expr(score_sql), 3).alias("score"),
            "label",
        )
        thresholds = calibrated_thresholds(holdout_df, min_probability)
    return SpanModel(score_sql, tuple(sorted(thresholds.items())))


def probability_sql(model: GBTClassificationModel, features_col: str) -> str:
    """Compile the model's class 1 probability to SQL over the array ``features_col``."""

    def compile_node(lines: Iterator[str]) -> str:
        line = next(lines).strip()
        if not (split := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line)):
            return f"{float(line.removeprefix('Predict: '))!r}D"
        left = compile_node(lines)
        _ = next(lines)
        right = compile_node(lines)
        return f"if({features_col}[{split[1]}] <= {split[2]}D, {left}, {right})"

    margin = " + ".join(
        f"{weight!r}D * {compile_node(iter(tree.toDebugString.splitlines()[1:]))}"
        for tree, weight in zip(model.trees, model.treeWeights, strict=True)
    )
    return f"1 / (1 + exp(-2 * ({margin})))"


def _resolve_overlaps(entries: Column) -> Column:
    """Resolve overlapping spans greedily from left to right, keeping the higher-scoring span.

    Appending copies the array, so each group of overlapping spans is resolved separately.
    """

    def merge_entry(acc: Column, entry: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        is_disjoint = last.isNull() | (last["span"]["end"] <= entry["span"]["start"])
        is_better = (entry["score"] > last["score"]) | (
            (entry["score"] == last["score"])
            & (entry["span"]["end"] > last["span"]["end"])
        )
        last_replaced = array_append(F.slice(acc, 1, size(acc) - 1), entry)
        disjoint_case = when(is_disjoint, array_append(acc, entry))
        return disjoint_case.when(is_better, last_replaced).otherwise(acc)

    def resolve_sorted(sorted_entries: Column) -> Column:
        empty_array = array_repeat(sorted_entries[0], 0)

        def resolve_group(start: Column, next_start: Column) -> Column:
            indices = sequence(start, coalesce(next_start, size(sorted_entries)) - 1)
            return aggregate(
                indices, empty_array, lambda acc, i: merge_entry(acc, sorted_entries[i])
            )

        def resolve_all_groups(starts: Column) -> Column:
            groups = transform(
                starts, lambda start, i: resolve_group(start, get(starts, i + 1))
            )
            return flatten(groups)

        def mark_group_start(gap: Column, index: Column) -> Column:
            return when(gap["start"] <= gap["end"], index)

        starts = array_compact(
            transform(gaps_before(sorted_entries["span"]), mark_group_start)
        )
        return bind(starts, resolve_all_groups)

    return bind(sort_by(entries, lambda entry: entry["span"]["start"]), resolve_sorted)
