"""Synthetic documents and shared helpers for the tests."""

import random
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from hashlib import sha256
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from matchform.sources.literal import create_literal_dataframe

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string", "source": "string"}

CONFLICTING_COLUMN_NAMES = (
    "row",
    "digest",
    "content",
    "salt",
    "_salt",
    "_salts",
    "count",
    "kept",
    "keep_id",
    "size",
    "copies",
    "share",
    "fingerprint",
    "node",
    "parent",
    "body",
    "label",
    "scores",
    "ids",
    "blob",
    "place",
    "strict",
    "start",
    "n_tokens",
    "with.dot",
)


def make_random_text(seed: int, num_words: int) -> str:
    """Generate a text of random words, determined by the seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubklmnrst", k=5)) for _ in range(num_words)
    )


def make_texts_with_shared_passage(seed: int, num_unique_words: int) -> list[str]:
    """Generate texts that start with the same 100-word passage.

    The first and last texts append `num_unique_words` random words; the rest append 100.
    """
    lengths = [num_unique_words, *[100] * 150, num_unique_words]
    return [
        f"{make_random_text(seed, 100)} {make_random_text(1000 * seed + n, length)}"
        for n, length in enumerate(lengths)
    ]


LONG_TEXT = make_random_text(0, 60_000)

# (doc_id, text, source) rows covering nulls in every column, blank texts, ties,
# a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", None),
    (3, " \t\n", "web"),
    (4, make_random_text(4, 40), "books"),
    (5, make_random_text(4, 40), None),
    (6, make_random_text(6, 40), "web"),
    (6, make_random_text(6, 40), "web"),
    (7, make_random_text(7, 40), "web"),
    (7, make_random_text(8, 40), "books"),
    (None, make_random_text(9, 40), "web"),
    (None, None, None),
    (8, LONG_TEXT, "books"),
    (9, LONG_TEXT + " end", "web"),
    (-3, "Ünï çode 😀 é", "\U0001f600"),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], clashing: bool = False
) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text[, source]) rows."""
    df = create_literal_dataframe(
        spark, DOCUMENT_SCHEMA, [(*row, "web")[:3] for row in rows]
    ).repartition(3)
    extra_columns = (
        [lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES] if clashing else []
    )
    return df.select("*", *extra_columns)


def read_parquet_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{table_name}.parquet")).to_pylist()


def run_duckdb_on_documents(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(Path(folder, "documents.parquet"))
        )
        return connection.sql(sql).to_arrow_table()


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def sha256_hex(text: str | None) -> str:
    return sha256((text or "").encode()).hexdigest()


@contextmanager
def as_on_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Simulate a cluster on small inputs: keep multiple partitions and Arrow batches, and use shuffle joins."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)
