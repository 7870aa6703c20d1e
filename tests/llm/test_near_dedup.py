import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from matchform.llm import near_dedup
from matchform.llm.components import spanning_edges
from matchform.llm.lsh_forest import LshForest, _prefix_neighbours, candidate_edges
from matchform.llm.near_dedup import Similarity, near_duplicates
from matchform.llm.queries import near_duplicate_groups
from matchform.llm.queries_sql import NEAR_DUPLICATE_GROUPS_SQL
from matchform.llm.shingles import (
    exact_sets,
    hashed_sets,
    min_hashes,
    intersection_sizes,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    as_on_a_cluster,
    to_multiset,
    make_documents_df,
    make_texts_with_shared_passage,
    make_random_text,
    run_duckdb_on_documents,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_clusters(rows, similarity):
    shingle_sets = [
        (doc_id, shingles(text, similarity.width)) for doc_id, text, *_ in rows
    ]
    components = {doc_id: doc_id for doc_id, _ in shingle_sets}
    threshold = Fraction(str(similarity.threshold))
    for (left_id, left_set), (right_id, right_set) in combinations(
        [s for s in shingle_sets if s[0] is not None], 2
    ):
        if left_set and len(left_set & right_set) >= threshold * len(
            left_set | right_set
        ):
            low, high = sorted([components[left_id], components[right_id]])
            if low != high:
                components = {
                    doc_id: low if root == high else root
                    for doc_id, root in components.items()
                }
    return [
        (doc_id, len(shingle_set), components[doc_id], doc_id == components[doc_id])
        for doc_id, shingle_set in shingle_sets
    ]


def apply_random_edits(text, num_edits, seed):
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def test_query_matches_reference_sql(spark, small_folder):
    expected = run_duckdb_on_documents(NEAR_DUPLICATE_GROUPS_SQL, small_folder)

    assert_same_rows(near_duplicate_groups(spark, small_folder), expected)


def test_reports_every_edge_case_row(odd_docs):
    assert to_multiset(near_duplicates(odd_docs)) == to_multiset(
        brute_force_clusters(EDGE_CASE_ROWS, Similarity())
    )


def test_clusters_match_brute_force_with_dense_buckets(spark):
    base_text = make_random_text(1, 160)
    chain_words = make_random_text(2, 400).split()
    boundary_words = make_random_text(3, 22).split()
    texts = [
        # Variants with four edits match the base text but rarely each other; those with seven don't match it.
        *(
            apply_random_edits(base_text, 4 + 3 * (seed % 2), seed)
            for seed in range(360)
        ),
        base_text,
        *[make_random_text(4, 30)] * 200,
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)),
        # Sharing 17 of 20 shingles is exactly at the Jaccard threshold; sharing 16 is below it.
        *(
            " ".join(words)
            for words in (boundary_words, boundary_words[:-3], boundary_words[4:])
        ),
        *("Two WORDS", "two\twords", "two", "ÄB", "äb"),
    ]
    rows = list(enumerate(texts))
    similarity = Similarity(3, 0.85)

    with as_on_a_cluster(spark):
        actual = to_multiset(
            near_duplicates(make_documents_df(spark, rows), similarity)
        )

    assert actual == to_multiset(brute_force_clusters(rows, similarity))


def test_pages_sharing_only_boilerplate_are_pruned_before_comparison(
    spark, monkeypatch
):
    pages = [
        f"{make_random_text(1, 150)} {make_random_text(seed, 20)}"
        for seed in range(10, 610)
    ]
    rows = list(enumerate([*pages, *(f"{page} more" for page in pages[:5])]))
    compared_counts = []
    original_compare = near_dedup._compare_stragglers

    def count_and_compare(members_df, *args):
        compared_counts.append(members_df.count())
        return original_compare(members_df, *args)

    monkeypatch.setattr(near_dedup, "_compare_stragglers", count_and_compare)
    result_df = near_duplicates(make_documents_df(spark, rows))

    assert to_multiset(result_df) == to_multiset(
        brute_force_clusters(rows, Similarity())
    )
    assert compared_counts == [10]


def test_finds_near_and_exact_duplicates_among_pages_sharing_boilerplate(spark):
    texts = [
        *make_texts_with_shared_passage(1, 11),
        *make_texts_with_shared_passage(2, 11),
        *make_texts_with_shared_passage(3, 0),
    ]
    rows = list(enumerate(texts))
    shallow_forest = LshForest(trees=64, max_depth=1, leaf_size=2)

    with as_on_a_cluster(spark):
        result_df = near_duplicates(
            make_documents_df(spark, rows), forest=shallow_forest
        )

    duplicates_df = result_df.filter("NOT kept").select("doc_id", "component_id")
    assert to_multiset(duplicates_df) == to_multiset([(151, 0), (303, 152), (455, 304)])
    assert to_multiset(result_df) == to_multiset(
        brute_force_clusters(rows, Similarity())
    )


@pytest.mark.parametrize("shared_labels", [3, 8])
@pytest.mark.parametrize("entries_n", [17, 2_000])
def test_oversized_bucket_stays_connected_across_partitions(
    spark, shared_labels, entries_n
):
    rng = random.Random(0)
    prefix = bytes(2 + 2 * shared_labels)
    rows = [
        (node, [prefix + rng.randbytes(18 - len(prefix))], rng.randbytes(32))
        for node in range(entries_n)
    ]
    signatures_df = spark.createDataFrame(
        rows, "node long, keys array<binary>, sketch binary"
    )

    with as_on_a_cluster(spark):
        edges = candidate_edges(LshForest(), signatures_df, 0.8).toArrow()

    spanning_forest = spanning_edges(
        edges["node"].to_numpy(), edges["parent"].to_numpy()
    )
    assert spanning_forest["parent"].to_pylist() == [0] * (entries_n - 1)


def test_prefix_neighbours_splits_only_oversized_buckets():
    sparse = [(0, 1, 1, 1), (0, 1, 2, 1), (0, 1, 3, 1)]
    dense = [(0, 2, 1, 1), (0, 2, 1, 2), (0, 2, 1, 3), (0, 2, 2, 1), (0, 2, 3, 1)]

    left, right = _prefix_neighbours(
        np.array(sparse + dense + [(1, 2, 3, 1)]), leaf_size=3
    )

    leaf_pairs = {(0, 1), (0, 2), (1, 2), (3, 4), (3, 5), (4, 5)}
    assert set(zip(left, right, strict=True)) == leaf_pairs | {(5, 6), (6, 7)}


@pytest.mark.parametrize("width", [1, 3, 5])
def test_shingle_set_and_intersection_sizes_match_python_sets(width):
    texts = [text or "" for _, text, _ in EDGE_CASE_ROWS] + [
        "a a a a a a a",
        "A a",
        "a",
    ]
    expected = [shingles(text, width) for text in texts]

    for make_sets in (hashed_sets, exact_sets):
        shingle_sets = make_sets(pa.array(texts), width)
        overlaps = intersection_sizes(shingle_sets)
        assert list(shingle_sets.sizes) == list(map(len, expected))
        for i, j in combinations(range(len(texts)), 2):
            assert overlaps[i, j] == len(expected[i] & expected[j])


def test_minhash_signatures_estimate_jaccard_similarity():
    words = make_random_text(5, 300).split()
    shingle_sets = hashed_sets(
        pa.array([" ".join(words[:200]), " ".join(words[100:])]), 1
    )

    left_signature, right_signature = min_hashes(shingle_sets, 4_000, seed=0) >> 16

    assert (left_signature == right_signature).mean() == pytest.approx(1 / 3, abs=0.03)


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="threshold"):
        Similarity(threshold=85)
