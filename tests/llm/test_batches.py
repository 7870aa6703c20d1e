import pyarrow as pa
import pyarrow.compute as pc
import pytest

from matchform.llm.batches import MemoCache


@pytest.mark.parametrize(("max_bytes", "computed"), [(1_000, "abcd"), (1, "abcdba")])
def test_memo_cache_computes_only_on_cache_miss(max_bytes, computed):
    cache_misses = []

    def to_upper(keys):
        cache_misses.extend(keys.to_pylist())
        return pc.ascii_upper(keys).cast(pa.binary())

    cache = MemoCache(to_upper, max_bytes)

    for keys in ("abc", "db", "", "a"):
        results = cache(pa.array(list(keys), pa.string()))
        assert results.to_pylist() == [key.upper().encode() for key in keys]
    assert "".join(cache_misses) == computed
