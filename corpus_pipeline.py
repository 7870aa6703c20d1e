"""Pipeline that turns raw documents into a weighted, tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages except the last pass their input columns
through unchanged, regardless of name. Every stage processes text without truncation, treats null
text as empty, and returns no rows for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from matchform.llm.exact_dedup import drop_exact_duplicates
from matchform.llm.expressions import text_or_empty
from matchform.llm.mixing import mix_sources
from matchform.llm.near_dedup import drop_near_duplicates
from matchform.llm.queries import MIX, labelled_chain, standard_byte_bpe
from matchform.llm.tables import read_table
from matchform.session import get_session
from matchform.sources.scratch import IterationCheckpoint


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain fitted on the labels in ``sf_dir``.

    Filtering depends only on the text, so empty texts, null ids and duplicate rows are retained.
    """
    return labelled_chain(spark, sf_dir).drop_flagged(docs, ["toxic"])


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the largest id (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, similarity threshold 0.8).

    Rows with no words or a null id are retained. Rows sharing an id are deduplicated.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each row zero, one or two times.

    Upsampled rows keep their id. Null is treated as a separate source, and texts with no words are
    dropped.
    """
    return mix_sources(docs, MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row with byte-level BPE, returning ``doc_id``, ``source``, ``ids``,
    ``n_tokens`` and ``round_trips`` (whether the ids decode to the original text)."""
    round_trip = standard_byte_bpe(spark).round_trip(col("text")).alias("coded")
    digest = sha2(text_or_empty(), 256).alias("digest")
    return docs.select("doc_id", "source", digest, round_trip).select(
        "doc_id",
        "source",
        "coded.ids",
        size("coded.ids").cast("long").alias("n_tokens"),
        (sha2("coded.decoded", 256) == col("digest")).alias("round_trips"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, checkpointing each result to Parquet."""
    (_, first_stage), *remaining_stages = STAGES
    checkpoint = IterationCheckpoint(
        first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    )
    for _, apply_stage in remaining_stages:
        checkpoint.advance(apply_stage(spark, checkpoint.rows, sf_dir))
    return checkpoint.rows


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder to write the tokenised mix to")
    args = parser.parse_args()
    run(get_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
