"""Count the shingles that are unique to a document within its neighbourhood.

These shingles cannot appear in any intersection, so their count gives an upper bound on the
document's similarity to every other document in the neighbourhood.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.batches import list_array
from matchform.llm.shingles import hashed_sets

_SHARED = 0


def count_unshared(members: DataFrame, shingle_size: int) -> DataFrame:
    """Return ``unshared_n`` per ``hood`` and ``body``, omitting texts with no unshared shingles.

    Each member has a ``text``, its hash (``body``), a ``block`` id, and its neighbourhood's block
    count (``blocks``). Each block deduplicates its shingles and partitions them into ``blocks``
    hash ranges, so no task receives much more than one block of data. Hash collisions can only
    lower a count.
    """

    def partition_by_hash_range(block: pa.Table) -> pa.Table:
        shingle_sets = hashed_sets(block["text"].combine_chunks(), shingle_size)
        owners = np.repeat(block["body"].to_numpy(), shingle_sets.sizes)
        shingles, owners = _find_unique_owners(shingle_sets.shingles, owners)
        range_ids = (shingles >> 32) * block["blocks"][0].as_py() >> 32
        ranges, lengths = np.unique(range_ids.astype(np.int64), return_counts=True)
        return pa.table(
            {
                "hood": pa.repeat(block["hood"][0], len(ranges)),
                "range_no": ranges,
                "shingles": list_array(shingles.view(np.int64), lengths),
                "owners": list_array(owners, lengths),
            }
        )

    def count_unshared_in_range(group: pa.Table) -> pa.Table:
        shingles, owners = (
            pc.list_flatten(group[c]).to_numpy() for c in ("shingles", "owners")
        )
        _, owners = _find_unique_owners(shingles, owners)
        text_hashes, counts = np.unique(owners[owners != _SHARED], return_counts=True)
        neighbourhood_ids = pa.repeat(group["hood"][0], len(text_hashes))
        return pa.table(
            {"hood": neighbourhood_ids, "body": text_hashes, "unshared_n": counts}
        )

    shingles_by_range = members.groupBy("hood", "block").applyInArrow(
        partition_by_hash_range,
        "hood long, range_no long, shingles array<long>, owners array<long>",
    )
    partial_counts = shingles_by_range.groupBy("hood", "range_no").applyInArrow(
        count_unshared_in_range, "hood long, body long, unshared_n long"
    )
    return partial_counts.groupBy("hood", "body").agg(
        F.sum("unshared_n").alias("unshared_n")
    )


def _find_unique_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles and their owners, using ``_SHARED`` for duplicates."""
    distinct, first_idx, counts = np.unique(
        shingles, return_index=True, return_counts=True
    )
    return distinct, np.where(counts == 1, owners[first_idx], _SHARED)
