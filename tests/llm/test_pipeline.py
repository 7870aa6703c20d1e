from functools import partial
from itertools import pairwise

import pytest
from pyspark.sql.functions import count_if

import corpus_pipeline
from matchform.llm.lsh_forest import LshForest
from matchform.llm.near_dedup import drop_near_duplicates
from matchform.llm.queries import labelled_chain
from matchform.llm.tables import read_table
from matchform.sources.scratch import stage
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    make_texts_with_shared_passage,
    make_random_text,
    read_parquet_rows,
)


@pytest.fixture(scope="module", autouse=True)
def one_fit(spark, small_folder):
    """Fit the chain once per module, since every pipeline run would otherwise refit the same one."""
    chain = labelled_chain(spark, small_folder)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "labelled_chain", lambda *_: chain)
        yield


def run_pipeline_stages(spark, docs_df, folder):
    results = {}
    for name, apply_stage in corpus_pipeline.STAGES:
        results[name] = docs_df = stage(apply_stage(spark, docs_df, folder))
    return results


def test_each_stage_processes_previous_stage_output(spark, small_folder):
    docs_df = read_table(spark, small_folder, "documents")
    *stage_dfs, tokens_df = run_pipeline_stages(spark, docs_df, small_folder).values()
    non_toxic, exact_deduped, near_deduped, mixed = stage_rows = [
        to_multiset(df) for df in stage_dfs
    ]

    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    assert all(
        set(current) < set(previous)
        for previous, current in pairwise([to_multiset(docs_df), *stage_rows])
    )
    labels = read_parquet_rows(small_folder, "labels")
    non_toxic_ids = {row[0] for row in non_toxic}
    assert sum(
        (row["doc_id"] in non_toxic_ids) != row["toxic"] for row in labels
    ) >= 0.9 * len(labels)
    assert len(exact_deduped) == len({row[1] for row in non_toxic})
    assert set(near_deduped.values()) == {1}
    assert set(mixed.values()) == {1, 2}
    expected_round_trips = to_multiset((row[0], True) for row in mixed.elements())
    assert (
        to_multiset(tokens_df.select("doc_id", "round_trips")) == expected_round_trips
    )
    assert to_multiset(
        corpus_pipeline.run(spark, small_folder).drop("ids")
    ) == to_multiset(tokens_df.drop("ids"))


def test_every_stage_handles_edge_case_rows(spark, small_folder, odd_docs):
    *stage_dfs, tokens_df = run_pipeline_stages(spark, odd_docs, small_folder).values()

    assert all(set(to_multiset(df)) <= set(to_multiset(odd_docs)) for df in stage_dfs)
    assert (
        tokens_df.agg(count_if("round_trips")).first()[0] == stage_dfs[-1].count() > 0
    )


def test_near_dedup_uses_five_word_shingles_and_keeps_one_row_per_id(
    spark, small_folder
):
    words = make_random_text(20, 104).split()
    similar_rows = [
        (20, " ".join(words)),
        (21, " ".join(words[:84])),
        (22, " ".join(words[21:])),
    ]
    docs_df = make_documents_df(spark, [*EDGE_CASE_ROWS, *similar_rows], clashing=True)

    deduped_df = corpus_pipeline.remove_near_copies(spark, docs_df, small_folder).drop(
        "text", "source"
    )

    expected_ids = [-3, 1, 2, 3, 4, 6, 7, 8, 20, 22, None, None]
    assert to_multiset(deduped_df) == to_multiset(
        (doc_id, *CONFLICTING_COLUMN_NAMES) for doc_id in expected_ids
    )


def test_removes_near_duplicates_among_pages_sharing_boilerplate(
    spark, small_folder, monkeypatch
):
    # Use shallow trees so that a small corpus is enough to produce oversized buckets.
    shallow_dedup = partial(
        drop_near_duplicates, forest=LshForest(trees=64, max_depth=1, leaf_size=2)
    )
    monkeypatch.setattr(corpus_pipeline, "drop_near_duplicates", shallow_dedup)
    rows = list(
        enumerate(
            [
                *make_texts_with_shared_passage(1, 11),
                *make_texts_with_shared_passage(2, 11),
            ]
        )
    )

    deduped_df = corpus_pipeline.remove_near_copies(
        spark, make_documents_df(spark, rows), small_folder
    )

    assert to_multiset(deduped_df.drop("source")) == to_multiset(
        row for row in rows if row[0] not in (151, 303)
    )


def test_every_stage_handles_empty_input(spark, small_folder, odd_docs):
    results = run_pipeline_stages(spark, odd_docs.limit(0), small_folder)

    assert all(df.isEmpty() for df in results.values())
