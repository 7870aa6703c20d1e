"""Store token ids in entropy-coded files that can be written and read in parallel.

Folder layout::

    blocks/      one row per block: the rANS words for a run of complete documents, checkpoints
                 with checksums, and the ids and lengths of those documents
    manifest/    the frequency table shared by all blocks, and each shard's start offset

Parquet is only the container format. It lets Spark commit the files on any file system despite
task retries, and skip unneeded blocks on read. The manifest is written last, so the output of an
interrupted write cannot be read.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, lit, substring
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType

from matchform.llm.batches import map_slices, lengths_to_offsets
from matchform.llm.expressions import text_or_empty
from matchform.llm.rans import RansCoder, scale_counts
from matchform.llm.tokenizing import TextEncoder, id_type, pack_ids
from matchform.sources import folders
from matchform.sources.literal import create_literal_dataframe
from matchform.sources.scratch import scratch_scope, stage

_CHECKPOINT_TYPE = pa.struct(
    {"states": pa.binary(), "words_left": pa.int64(), "crc32": pa.int64()}
)
_BLOCK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "shard_offset": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "checkpoints": pa.list_(_CHECKPOINT_TYPE),
        "words": pa.binary(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_MANIFEST_SCHEMA = {"frequencies": "array<bigint>", "shard_starts": "array<bigint>"}


def write_tokenized(docs_df: DataFrame, folder: str, encoder: TextEncoder) -> None:
    """Tokenize each text in full and write its ids. Null or empty text yields only the EOS token.

    See ``write_token_files`` for details.
    """
    tokens_df = docs_df.select("doc_id", encoder.encode(text_or_empty()).alias("ids"))
    write_token_files(tokens_df, folder, encoder.vocabulary_size)


def write_token_files(
    tokens_df: DataFrame, folder: str, vocabulary_size: int, block_tokens: int = 1 << 20
) -> None:
    """Write each row's ``ids`` in ascending ``doc_id`` order. Never overwrites existing files.

    ``ids`` is an array of integers below ``vocabulary_size``, or those integers packed as
    little-endian uint16 (uint32 if the vocabulary requires it). Null is treated as empty. Rows
    with a duplicate ``doc_id`` are all written, ordered by their packed bytes; null ``doc_id``
    sorts last. A block ends after the document that brings it to ``block_tokens``, so documents
    never span blocks. Other columns are ignored. Empty input reads back as an empty DataFrame.
    """
    spark = tokens_df.sparkSession
    dtype = id_type(vocabulary_size)
    blocks_folder = folders.join_path(folder, "blocks")
    with scratch_scope(spark):
        ids = _packed_ids(tokens_df, vocabulary_size).alias("ids")
        packed_df = stage(
            tokens_df.select(F.col("doc_id").cast("long"), ids), compression="zstd"
        )
        frequencies = scale_counts(_count_ids(packed_df, vocabulary_size))
        frequencies_bc = spark.sparkContext.broadcast(frequencies)

        def encode_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            coder = RansCoder(frequencies_bc.value)
            shard = TaskContext.get().partitionId()
            offset = 0
            for doc_ids, payloads in _group_into_blocks(
                batches, block_tokens * dtype.itemsize
            ):
                block = coder.encode(np.frombuffer(b"".join(payloads), dtype))
                lengths = [len(payload) // dtype.itemsize for payload in payloads]
                block.update(
                    shard=shard, shard_offset=offset, doc_ids=doc_ids, lengths=lengths
                )
                yield pa.RecordBatch.from_pylist([block], _BLOCK_SCHEMA)
                offset += block["n_tokens"]

        sort_keys = [F.col("doc_id").asc_nulls_last(), substring("ids", 1, 32)]
        shards_df = packed_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys, "ids"
        )
        blocks_df = shards_df.mapInArrow(encode_shard, from_arrow_schema(_BLOCK_SCHEMA))
        blocks_df.write.parquet(blocks_folder, compression="none")

    sizes = dict(_read_blocks(spark, folder).groupBy("shard").sum("n_tokens").collect())
    starts = lengths_to_offsets(
        [sizes.get(shard, 0) for shard in range(max(sizes, default=0) + 1)]
    )
    manifest_df = create_literal_dataframe(
        spark, _MANIFEST_SCHEMA, [(frequencies.tolist(), starts.tolist())]
    )
    folders.writer_with_success_marker(manifest_df).parquet(
        folders.join_path(folder, "manifest")
    )


def read_token_files(
    spark: SparkSession, folder: str, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids``.

    ``ids`` is packed as little-endian uint32. If ``start`` or ``stop`` is given, only documents
    that begin in that offset range are read, decoding from the nearest checkpoint.
    Corrupt data raises ``CorruptBlockError`` in the task that reads it.
    """
    manifest_folder = folders.join_path(folder, "manifest")
    if not folders.is_complete(spark, manifest_folder):
        raise FileNotFoundError(f"{folder} holds no complete token files")
    frequencies, shard_starts = spark.read.parquet(manifest_folder).first()
    frequencies_bc = spark.sparkContext.broadcast(np.array(frequencies))
    stop = shard_starts[-1] + 1 if stop is None else stop

    def decode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RansCoder(frequencies_bc.value)
        for batch in batches:
            for block in (row.as_py() for row in batch.to_struct_array()):
                offsets = lengths_to_offsets(block["lengths"])
                starts = (
                    shard_starts[block["shard"]] + block["shard_offset"] + offsets[:-1]
                )
                lo, hi = np.searchsorted(starts, [start, stop])
                if lo < hi:
                    ids = coder.decode(block, offsets[lo], offsets[hi])
                    doc_tokens = np.split(ids, offsets[lo + 1 : hi] - offsets[lo])
                    metadata = (block["doc_ids"], starts, block["lengths"])
                    columns = [
                        *(col[lo:hi] for col in metadata),
                        [t.tobytes() for t in doc_tokens],
                    ]
                    yield pa.record_batch(columns, _DOCUMENT_SCHEMA)

    shard_ranges = enumerate(pairwise(shard_starts))
    selected_shards = [
        shard for shard, (lo, hi) in shard_ranges if lo < stop and hi >= start
    ]
    blocks_df = _read_blocks(spark, folder).where(
        F.col("shard").between(
            min(selected_shards, default=0), max(selected_shards, default=-1)
        )
    )
    return blocks_df.mapInArrow(decode_blocks, from_arrow_schema(_DOCUMENT_SCHEMA))


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_BLOCK_SCHEMA)).parquet(
        folders.join_path(folder, "blocks")
    )


def _packed_ids(tokens_df: DataFrame, vocabulary_size: int) -> Column:
    if tokens_df.schema["ids"].dataType == BinaryType():
        return coalesce("ids", lit(b""))

    def pack(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        if ((ids < 0) | (ids >= vocabulary_size)).any():
            raise ValueError(f"ids must lie from 0 to {vocabulary_size - 1}")
        lengths = pc.list_value_length(id_lists).to_numpy()
        return pack_ids(ids.astype(id_type(vocabulary_size)), lengths)

    id_lists = coalesce(F.col("ids").cast("array<int>"), array())
    return map_slices(id_lists, "binary", lambda: pack)


def _count_ids(packed_df: DataFrame, vocabulary_size: int) -> np.ndarray:
    """Count occurrences of each token id in the table. Each task emits at most one count per id."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size, np.int64)
        for _, payloads in _group_into_blocks(batches, 1 << 21):
            ids = np.frombuffer(b"".join(payloads), id_type(vocabulary_size))
            counts += np.bincount(ids, minlength=vocabulary_size)
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"id": seen_ids, "n": counts[seen_ids]})

    totals = np.zeros(vocabulary_size, np.int64)
    counts_df = (
        packed_df.mapInArrow(count_partition, "id long, n long").groupBy("id").sum("n")
    )
    for token_id, total in counts_df.collect():
        totals[token_id] = total
    return totals


def _group_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[list[int | None], list[bytes]]]:
    """Yield the ``doc_id`` and ``ids`` of consecutive rows in blocks of about ``block_bytes``."""
    doc_ids, payloads, n_bytes = [], [], 0
    for batch in batches:
        for doc_id, payload in zip(
            batch["doc_id"].to_pylist(), batch["ids"], strict=True
        ):
            doc_ids.append(doc_id)
            payloads.append(payload.as_py())
            n_bytes += max(1, len(payloads[-1]))
            if n_bytes >= block_bytes:
                yield doc_ids, payloads
                doc_ids, payloads, n_bytes = [], [], 0
    if doc_ids:
        yield doc_ids, payloads
