import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    spark_partition_id,
    timestamp_micros,
)

from matchform.llm.mixing import MixConfig, mix_sources, plan_mix
from matchform.llm.queries import MIX, source_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    as_on_a_cluster,
    to_multiset,
    make_documents_df,
    read_parquet_rows,
)


def count_words(text):
    return len((text or "").encode().split())


def compute_capped_targets(rows, config):
    """Compute per-source word targets, redistributing the excess until none exceeds its cap."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    weights = config.weights
    if not isinstance(weights, dict):
        weights = dict(
            zip(sorted(sizes, key=lambda name: (name is None, name)), cycle(weights))
        )
    targets = {name: 0 for name in sizes if not weights.get(name)}
    while unassigned := [name for name in sizes if name not in targets]:
        remaining_budget = Fraction(config.budget) * sizes.total() - sum(
            targets.values()
        )
        allocations = {
            name: remaining_budget * weights[name] / sum(map(weights.get, unassigned))
            for name in unassigned
        }
        caps = {name: config.max_epochs * sizes[name] for name in unassigned}
        targets |= {
            name: cap for name, cap in caps.items() if allocations[name] > cap
        } or allocations
    return {name: float(target) for name, target in targets.items()}


def assert_follows_recipe(plan, rows, config):
    assert to_multiset((p.doc_id, p.size) for p in plan) == to_multiset(
        (i, count_words(text)) for i, text, _ in rows
    )
    for source, target in compute_capped_targets(rows, config).items():
        source_plan = [p for p in plan if p.source == source]
        assert {p.source_size for p in source_plan} == {
            sum(p.size for p in source_plan)
        }
        assert [p.target for p in source_plan] == pytest.approx(
            [target] * len(source_plan)
        )
        assert abs(sum(p.size * p.copies for p in source_plan) - target) <= max(
            p.size for p in source_plan
        )
        for p in source_plan:
            assert abs(p.copies - (target / p.source_size if p.size else 0)) < 1


def test_query_meets_source_targets(spark, small_folder):
    rows = [
        (d["doc_id"], d["text"], d["source"])
        for d in read_parquet_rows(small_folder, "documents")
    ]

    plan = source_mix(spark, small_folder).collect()

    assert_follows_recipe(plan, rows, MIX)
    assert all(p.taken == p.size * p.copies for p in plan)


@pytest.mark.parametrize(
    "recipe",
    [
        MIX,
        MixConfig({"hot": 1, "s1": 3, None: 2}, 0.4),
        MixConfig((1,), budget=9, max_epochs=3),
    ],
    ids=["dealt weights", "named weights", "more than there is"],
)
def test_plan_for_skewed_sources_is_independent_of_partitioning_and_order(
    spark, recipe
):
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["s1", "s2", "S3", "é", "￮", "\U0001f600", None]
    rows = [
        (n, "w " * int(rng.paretovariate(1) * 5), rng.choice(sources))
        for n in range(900)
    ]

    plan = plan_mix(make_documents_df(spark, rows), recipe).collect()
    with as_on_a_cluster(spark):
        assert to_multiset(
            plan_mix(make_documents_df(spark, rows[::-1]), recipe)
        ) == to_multiset(plan)

    assert_follows_recipe(plan, rows, recipe)


def test_edge_case_rows_are_emitted_unchanged_with_planned_counts(odd_docs):
    plan = plan_mix(odd_docs, MIX).collect()
    mixed_df = mix_sources(odd_docs, MIX)
    emitted = mixed_df.collect()

    assert_follows_recipe(plan, EDGE_CASE_ROWS, MIX)
    assert mixed_df.dtypes == odd_docs.dtypes
    assert set(emitted) <= set(odd_docs.collect())
    planned_counts = to_multiset(
        (p.doc_id, p.source) for p in plan for _ in range(p.copies)
    )
    assert to_multiset((row.doc_id, row.source) for row in emitted) == planned_counts


def test_heavily_duplicated_row_is_spread_across_partitions(spark):
    rows = [(0, "the same again", "web")] * 3_001 + [
        (n, "w " * n, "web") for n in range(1, 60)
    ]
    docs_df = make_documents_df(spark, rows)
    config = MixConfig((1,), budget=1.3, max_epochs=2)

    emitted = (
        mix_sources(docs_df, config).select("doc_id", spark_partition_id()).collect()
    )

    plan = plan_mix(docs_df, config).collect()
    planned_counts = Counter(p.doc_id for p in plan for _ in range(p.copies))
    assert Counter(doc_id for doc_id, _ in emitted) == planned_counts
    partition_counts = Counter(
        partition_id for doc_id, partition_id in emitted if doc_id == 0
    )
    assert max(partition_counts.values()) < partition_counts.total() / 2


def test_preserves_rows_differing_only_in_extra_column(spark):
    timestamp_col = timestamp_micros(col("micros")).alias("moment")
    docs_df = make_documents_df(spark, [(1, "one text")]).withColumn(
        "micros", explode(lit([1, 2, None]))
    )
    docs_df = docs_df.select("doc_id", "text", "source", timestamp_col)

    mixed_df = mix_sources(docs_df, MixConfig((1,), budget=2, max_epochs=2))

    assert to_multiset(mixed_df) == to_multiset(docs_df.union(docs_df))


def test_corpus_without_words_has_zero_targets(odd_docs):
    plan_df = plan_mix(odd_docs.filter(col("text").isNull()), MIX)

    assert to_multiset(plan_df.select("target", "copies")) == to_multiset(
        [(0.0, 0)] * 2
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="weights"):
        MixConfig((1, -1))
