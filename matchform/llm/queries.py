"""Predefined corpus queries, each a function of ``(spark, input_folder)``.

They return hashes and counts instead of texts and token ids, so full runs are cheap to compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_join, col, crc32, sha2, size

from matchform.llm.byte_bpe import ByteBpe, read_ranks
from matchform.llm.exact_dedup import exact_duplicates
from matchform.llm.expressions import format_spans
from matchform.llm.mixing import MixConfig, plan_mix
from matchform.llm.near_dedup import Similarity, near_duplicates
from matchform.llm.neighbours import Index
from matchform.llm.secret_scan import BASE_RULES, ScanLedger
from matchform.llm.tables import read_table, tokenizer_file
from matchform.llm.token_files import read_token_files, write_tokenized
from matchform.llm.tokenizing import TextEncoder
from matchform.llm.toxicity import ClassifierChain, fit_chain
from matchform.sources.scratch import create_scratch_folder

MIX = MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of every embedding whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return Index.build(vectors).search(vectors.filter(col("vec_id") % 20 == 0), k=20)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report the secrets in each document, running a full scan with a new ledger."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scanned_df = ScanLedger(spark, create_scratch_folder(spark)).scan(docs)
    kinds = [rule.kind for rule in BASE_RULES]
    base_spans = F.filter("secrets", lambda span: span["kind"].isin(kinds))
    return scanned_df.select("doc_id", *span_report(base_spans, col("secrets"), kinds))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte-level BPE token count and hashes of its ids and decoded text."""
    round_trip = standard_byte_bpe(spark).round_trip(col("text")).alias("coded")
    docs = read_table(spark, folder, "documents").select("doc_id", round_trip)
    return docs.select("doc_id", "coded.*").select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count ``MIX`` samples per document, with its source's size and target."""
    plan_df = plan_mix(read_table(spark, folder, "documents"), MIX)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``toxic`` flag and the classifier chain's probabilities."""
    predictions_df = labelled_chain(spark, folder).classify(
        read_table(spark, folder, "documents")
    )
    return predictions_df.select(
        "doc_id",
        array_contains("flagged", "toxic").alias("toxic"),
        col("probabilities.toxic").alias("toxic_probability"),
        col("probabilities.junk").alias("junk_probability"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents into connected components by word-trigram Jaccard similarity >= 0.85."""
    docs = read_table(spark, folder, "documents")
    return near_duplicates(docs, Similarity(width=3, threshold=0.85))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the retained document id and the size of each document's exact-duplicate group."""
    groups_df = exact_duplicates(read_table(spark, folder, "documents"))
    return groups_df.withColumnRenamed("digest", "text_sha256")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, then read back their offsets, lengths and checksums."""
    docs = read_table(spark, folder, "documents")
    output_folder = create_scratch_folder(spark)
    encoder = TextEncoder(
        spark, tokenizer_file("word_bpe_49k.json"), end_id=2, by_word=True
    )
    write_tokenized(docs, output_folder, encoder)
    tokens_df = read_token_files(spark, output_folder)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def labelled_chain(spark: SparkSession, folder: str) -> ClassifierChain:
    """Fit a classifier chain on the ``labels`` table: ``junk`` (quality 0), then ``toxic``."""
    labels = read_table(spark, folder, "labels").withColumn("junk", col("quality") == 0)
    return fit_chain(read_table(spark, folder, "documents"), labels, ["junk", "toxic"])


def standard_byte_bpe(spark: SparkSession) -> ByteBpe:
    """Load the byte-level BPE tokenizer with the 50,000-token vocabulary in ``TOKENIZER_DIR``."""
    return ByteBpe(spark, read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))


def span_report(
    base_spans: Column, spans: Column, kinds: Sequence[str]
) -> list[Column]:
    """Return columns for per-kind ``base_spans`` counts, their hash, and all ``spans`` as text."""

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return [
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
