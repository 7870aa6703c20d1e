"""Mix sources to target weights using systematic sampling.

A source's sampling rate, its target divided by its size, is the expected number of copies of each
of its documents. The cumulative sum of these rates, shifted by one random offset per source, gives
each document an interval, and it is emitted once per integer in that interval. This rounds its
expected count up or down without bias. Documents are sorted by size, which keeps a source's sampled
word count within one document's size of its target.

Sources are stored as rows, so this scales to millions of sources or a single dominant one.
A heavily upsampled row is shuffled only once per task, and its copies are emitted by many tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    explode,
    least,
    lit,
    map_from_arrays,
    md5,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    to_json,
    try_divide,
    try_element_at,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from matchform.llm.expressions import text_or_empty, word_count
from matchform.llm.prefix_sums import running_totals
from matchform.operators.per_key import top_n_per_key
from matchform.operators.salting import (
    SALT,
    SALTS,
    explode_salts,
    salted_join,
    compute_salt_count,
)
from matchform.sources.scratch import stage, stage_result

# Expected copies use fixed-point units of 1 / _UNIT, so sums do not depend on summation order.
_UNIT = 10**12
_UNITS = "decimal(18, 0)"

# The default JSON formats truncate timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a data mix."""

    weights: Mapping[str | None, float] | Sequence[float]
    """Weights by source; unlisted sources get 0. A sequence is assigned round-robin to the sources
    in code point order, with the null source last."""

    budget: float = 1.0
    """Target word count of the mix, as a multiple of the corpus word count."""

    max_epochs: int = 1
    """Maximum copies per document. A capped source's shortfall is redistributed by weight."""

    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "a recipe needs weights and a budget of 0 or more, and an epoch"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row.

    Sizes are word counts, with no length limit. Null or blank texts have size 0 and are never
    sampled. Null is treated as a separate source. Rows with null or duplicate ids are planned
    normally. Other columns are ignored, and empty input returns no rows. Ties on size are broken
    by a seeded hash, so the plan is deterministic and independent of partitioning.
    """
    return _plan_copies(docs, config, _fingerprint(config.seed)).drop("fingerprint")


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Emit each row as many times as ``plan_mix`` specifies, preserving all columns."""
    # The digest of the other columns comes last, so it only breaks ties and the plan is unchanged.
    fingerprint = concat(
        _fingerprint(config.seed), _digest(struct("*").dropFields("text"))
    )

    def count_copies() -> DataFrame:
        grouped = (
            _plan_copies(docs, config, fingerprint)
            .filter("copies > 0")
            .groupBy("fingerprint")
        )
        return grouped.agg(F.sum("copies").alias("copies"))

    hashed = docs.select(struct("*").alias("row"), fingerprint.alias("fingerprint"))
    unique = top_n_per_key(hashed, ["fingerprint"], ["fingerprint"])
    return _replicate_rows(
        unique.join(stage_result(docs.sparkSession, count_copies), "fingerprint")
    )


def source_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``weight`` and ``target`` to a DataFrame with one ``source_size`` row per ``source``.

    Uses water-filling: capping and redistribution leave each source at ``min(cap, level * weight)``.
    Sources saturate in order of ``cap / weight``. Assuming any prefix of that order is saturated
    gives a lower bound on the level, and the largest of these bounds is the true level.
    """
    cap = col("source_size") * config.max_epochs
    weight = col("weight")
    weighted = stage(_with_weights(sizes, config.weights))
    # Sum in reverse saturation order, so each total covers the sources assumed to be unsaturated.
    totals = running_totals(
        weighted,
        [],
        [try_divide(cap, weight).desc_nulls_first(), "source"],
        open_cap=cap,
        open_weight=weight.cast("decimal(18, 9)"),
    )
    corpus_size = lit(weighted.agg(zeroifnull(F.sum("source_size"))).first()[0]).cast(
        "long"
    )
    remaining = corpus_size * config.budget - (
        corpus_size * config.max_epochs - col("open_cap")
    )
    level = totals.agg(
        F.max(try_divide(remaining.cast("double"), "open_weight"))
    ).first()[0]
    return weighted.withColumn("target", least(cap, weight * (level or 0.0)))


def _plan_copies(docs: DataFrame, config: MixConfig, fingerprint: Column) -> DataFrame:
    doc_sizes = stage(
        docs.select(
            "doc_id",
            struct(col("source").cast("string").alias("name")).alias("origin"),
            word_count(text_or_empty()).alias("size"),
            fingerprint.alias("fingerprint"),
            # Distributes otherwise identical rows. Their order does not affect the result.
            monotonically_increasing_id().alias("serial"),
        )
    )
    source_sizes = doc_sizes.groupBy(col("origin.name").alias("source")).agg(
        F.sum("size").alias("source_size")
    )
    # Wrap the join key in a struct to make the join null-safe.
    targets = source_targets(source_sizes, config).withColumn(
        "origin", struct(col("source").alias("name"))
    )
    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0)
    doc_rates = salted_join(
        doc_sizes, targets, ["origin"], spread_by=["serial"]
    ).withColumn("expected", (rate * _UNIT).cast(_UNITS))
    sort_keys = ["size", "fingerprint", "serial"]
    cumulative = running_totals(
        doc_rates, ["source"], sort_keys, reached=col("expected")
    )

    end = col("reached") + pmod(xxhash64(lit(config.seed), "source"), lit(_UNIT))
    copies = _whole_units(end) - _whole_units(end - col("expected"))
    return cumulative.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        "fingerprint",
    )


def _replicate_rows(plan: DataFrame) -> DataFrame:
    """Emit each ``row`` ``copies`` times, splitting large counts evenly across tasks."""
    spark, copies = plan.sparkSession, col("copies")
    salt_count = compute_salt_count(spark, copies)
    plan = plan.select("*", salt_count)
    # The salted rows are small, so AQE would coalesce them without an explicit partition count.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = explode_salts(plan.filter(col(SALTS) > 1)).repartition(
        tasks, "fingerprint", SALT
    )
    copies_per_salt = call_function("div", copies + col(SALT), salt_count)
    unsalted = plan.filter(col(SALTS) == 1).select("row", "copies")
    combined = unsalted.union(salted.select("row", copies_per_salt))
    return combined.select("row", explode(sequence(lit(1), copies))).select("row.*")


def _with_weights(sizes: DataFrame, weights: Mapping | Sequence[float]) -> DataFrame:
    if isinstance(weights, Mapping):
        by_name = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        weight_map = map_from_arrays(
            lit(list(by_name)).cast("array<string>"), lit(list(by_name.values()))
        )
        weight = when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
            coalesce(try_element_at(weight_map, "source"), lit(0.0))
        )
        return sizes.withColumn("weight", weight)
    ranked = running_totals(sizes, [], [col("source").asc_nulls_last()], place=lit(1))
    weight_array = lit([float(weight) for weight in weights])
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    return ranked.withColumn("weight", weight_array[weight_index]).drop("place")


def _fingerprint(seed: int) -> Column:
    """Compute a seeded 128-bit hash of each row's id, source and text."""
    return _digest(struct(lit(seed), "doc_id", "source", xxhash64(text_or_empty())))


def _digest(values: Column) -> Column:
    return unhex(md5(to_json(values, _LOSSLESS_JSON_OPTIONS)))


def _whole_units(position: Column) -> Column:
    return call_function("div", position, lit(_UNIT))
