import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from matchform.llm.neighbours import Index
from matchform.llm.queries import nearest_neighbours
from matchform.llm.router import assign_balanced_partitions, neighbour_graph
from matchform.sources.literal import create_literal_dataframe
from tests.llm.corpus import as_on_a_cluster, to_multiset, read_parquet_rows

VECTOR_SCHEMA = {"vec_id": "bigint", "embedding": "array<float>"}


def brute_force_knn(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32)
    for query_id in query_ids:
        scores = (matrix.astype(float) * matrix[ids == query_id]).cumsum(axis=1)[:, -1]
        nearest = [i for i in np.lexsort([ids, -scores]) if ids[i] != query_id][:k]
        yield from (
            (query_id, rank, ids[i], scores[i])
            for rank, i in enumerate(nearest, start=1)
        )


def recall(results, ground_truth):
    true_pairs = {
        (query_id, vec_id, score) for query_id, _, vec_id, score in ground_truth
    }
    return len(
        true_pairs & {(row.query_id, row.vec_id, row.score) for row in results}
    ) / len(true_pairs)


def make_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(24, 16))[np.arange(count) % 24] + rng.normal(
        0, 0.4, (count, 16)
    )


def test_query_reaches_90_percent_recall_with_exact_scores(spark, small_folder):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_parquet_rows(small_folder, "embeddings")
    }
    ground_truth = list(
        brute_force_knn(vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20)
    )

    actual = nearest_neighbours(spark, small_folder).collect()

    assert to_multiset(row[:2] for row in actual) == to_multiset(
        row[:2] for row in ground_truth
    )
    assert recall(actual, ground_truth) >= 0.9


def test_clustered_search_has_high_recall_with_few_probes_and_is_exact_with_all(spark):
    points = make_clustered_vectors(3_000) * np.random.default_rng(1).uniform(
        0.8, 1.2, (3_000, 1)
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    query_ids = range(0, 3_000, 20)
    vectors_df = create_literal_dataframe(spark, VECTOR_SCHEMA, vectors.items())
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    ground_truth = list(brute_force_knn(vectors, query_ids, 10))

    with as_on_a_cluster(spark):
        index = Index.build(vectors_df, partitions=24, sample_rows=1_000)
        recall_curve = index.recall_curve(queries_df, 10)
        approximate_results = index.search(queries_df, 10, probes=6).collect()
        single_probe_count = index.search(queries_df, 200, probes=1).count()
        exhaustive_results = to_multiset(index.search(queries_df, 10, probes=24))

    assert index.rows.count() == 3_000
    assert recall(approximate_results, ground_truth) == pytest.approx(recall_curve[5])
    assert recall_curve[5] >= 0.9
    assert single_probe_count == 200 * len(query_ids)
    assert exhaustive_results == to_multiset(ground_truth)


def test_graph_partitions_are_balanced_with_low_edge_cut():
    points = make_clustered_vectors(2_400)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = neighbour_graph(points)

    partition_ids = assign_balanced_partitions(points, graph, 12)

    assert np.bincount(partition_ids).max() <= 1.05 * 200
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.8


def test_skips_invalid_vectors_and_deduplicates_ids(spark):
    valid_vectors = {1: [1, 0], 2: [2, 0], 3: [2, 0], 4: [-1, 5], -5: [3, 0]}
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [1, -math.inf]]
    rows = [
        *list(valid_vectors.items())[:4],
        (-5, [3]),
        (2, [2, 0]),
        (4, [-2, 9]),
        (None, [1, 1]),
    ]
    vectors_df = create_literal_dataframe(
        spark, VECTOR_SCHEMA, [*rows, *enumerate(invalid_vectors, start=10)]
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["partition", "score", "rank"], lit("clash"))
    )

    result_df = Index.build(vectors_df).search(vectors_df, k=20)

    assert to_multiset(result_df) == to_multiset(
        brute_force_knn(valid_vectors, valid_vectors, 20)
    )


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = create_literal_dataframe(spark, VECTOR_SCHEMA)
    single_row_df = create_literal_dataframe(spark, VECTOR_SCHEMA, [(1, [1.0, 2.0])])

    assert Index.build(empty_df).search(single_row_df, k=3).isEmpty()
    assert Index.build(single_row_df).search(empty_df, k=3).isEmpty()
