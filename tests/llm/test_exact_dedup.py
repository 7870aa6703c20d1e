import pytest
from pyspark.sql.functions import length

from matchform.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, sha256
from matchform.llm.queries import exact_duplicate_groups
from matchform.llm.queries_sql import EXACT_DUPLICATE_GROUPS_SQL
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    as_on_a_cluster,
    to_multiset,
    make_documents_df,
    run_duckdb_on_documents,
)


def expected_groups(rows):
    for doc_id, text, *_ in rows:
        ids = [
            other_id
            for other_id, other_text, *_ in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(ids), doc_id == keep_id


def test_query_matches_reference_sql(spark, small_folder):
    expected = run_duckdb_on_documents(EXACT_DUPLICATE_GROUPS_SQL, small_folder)

    assert_same_rows(exact_duplicate_groups(spark, small_folder), expected)


def test_reports_every_edge_case_row(odd_docs):
    assert to_multiset(exact_duplicates(odd_docs).drop("digest")) == to_multiset(
        expected_groups(EDGE_CASE_ROWS)
    )


@pytest.mark.parametrize("digest", [sha256, length], ids=["strong", "colliding"])
def test_hot_keys_merge_across_salts_only_for_equal_texts(spark, digest):
    rows = [(n, ("hot a", "hot b", f"n {n}")[n % 3]) for n in range(900)]
    docs_df = make_documents_df(spark, rows)

    with as_on_a_cluster(spark):
        assert to_multiset(
            exact_duplicates(docs_df, digest).drop("digest")
        ) == to_multiset(expected_groups(rows))
        assert drop_exact_duplicates(docs_df, digest).count() == 302


def test_dedup_keeps_one_complete_row_per_text(odd_docs):
    expected_rows = [EDGE_CASE_ROWS[i] for i in (1, 2, 4, 5, 7, 8, 9, 11, 12, 13)]

    deduped_df = drop_exact_duplicates(odd_docs)

    assert deduped_df.dtypes == odd_docs.dtypes
    assert to_multiset(deduped_df) == to_multiset(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in expected_rows
    )


def test_dedup_preserves_null_text_in_retained_row(spark):
    deduped_df = drop_exact_duplicates(make_documents_df(spark, [(1, ""), (2, None)]))

    assert to_multiset(deduped_df) == to_multiset([(2, None, "web")])


def test_empty_input_returns_no_rows(odd_docs):
    assert exact_duplicates(odd_docs.limit(0)).isEmpty()
