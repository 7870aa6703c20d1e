import random
from itertools import accumulate

import numpy as np
from pyspark.sql.functions import col, when, xxhash64

from matchform.llm.components import connected_components, spanning_edges
from matchform.llm.prefix_sums import running_totals
from matchform.llm.screening import split_by_bitmap_filter
from matchform.sources.literal import create_literal_dataframe
from tests.llm.corpus import as_on_a_cluster, to_multiset


def test_running_totals_span_range_partitions_and_handle_null_keys(spark):
    rows = [
        (None if n % 5 == 0 else "hot" if n % 2 else f"k{n % 7}", n) for n in range(600)
    ]
    df = create_literal_dataframe(spark, {"key": "string", "n": "bigint"}, rows)

    with as_on_a_cluster(spark):
        actual = to_multiset(running_totals(df, ["key"], ["n"], total=col("n")))

    expected = []
    for key in {key for key, _ in rows}:
        values = [n for row_key, n in rows if row_key == key]
        expected += [
            (key, *pair) for pair in zip(values, accumulate(values), strict=True)
        ]
    assert actual == to_multiset(expected)


def test_connected_components_on_long_path_star_and_cycle(spark):
    path = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(300, 500)),
        *[(-5, 7), (7, 8), (8, -5), (8, 7), (50, 50)],
    ]
    expected = {node: 100 for node in range(101, 160)} | {7: -5, 8: -5}
    expected |= dict.fromkeys([*range(301, 500), 999], 300)

    edges_df = create_literal_dataframe(
        spark, {"node": "bigint", "parent": "bigint"}, edges
    )

    assert to_multiset(connected_components(edges_df)) == to_multiset(expected.items())
    local_edges = spanning_edges(*np.array(edges).T).to_pylist()
    assert {edge["node"]: edge["parent"] for edge in local_edges} == expected


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).withColumn("key", when(col("id") > 0, xxhash64("id")))

    candidates_df, unmatched_df = split_by_bitmap_filter(
        df, df.filter("id % 100 = 1"), "key"
    )

    candidate_ids = {row.id for row in candidates_df.collect()}
    assert candidate_ids >= set(range(1, 20_000, 100))
    assert len(candidate_ids) < 210
    assert unmatched_df.count() == 20_000 - len(candidate_ids)
