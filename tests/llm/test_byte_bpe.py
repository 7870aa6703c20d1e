import random
from itertools import product

import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql.functions import col

from matchform.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    _split_fragments,
    read_ranks,
    serialise_model,
)
from matchform.llm.queries import byte_bpe_round_trip
from matchform.llm.tables import tokenizer_file
from matchform.sources.literal import create_literal_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    sha256_hex,
    make_documents_df,
    read_parquet_rows,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(ranks, pattern=SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def generate_edge_case_texts():
    rng = random.Random(0)
    parts = [*"ab Z9'\t\n\r\x00\x1c\x85  　▁<>é中😀́�٣½", "'s", "'LL", "  "]
    yield from ("".join(rng.choices(parts, k=40)) for _ in range(300))
    yield from (
        "<|endoftext|> <unk> <s>",
        "a" * 20_001,
        " " * 3_000 + "x",
        "=-" * 4_000,
    )
    yield "".join(f"a{chr(code_point)}1 " for code_point in range(0x800))


def test_round_trip_query_matches_tiktoken(spark, small_folder):
    encode = make_reference_encoder(read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))
    expected = [
        (
            doc["doc_id"],
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(doc["text"]),
        )
        for doc in read_parquet_rows(small_folder, "documents")
        for ids in [encode(doc["text"])]
    ]

    assert to_multiset(byte_bpe_round_trip(spark, small_folder)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, name):
    ranks = read_ranks(tokenizer_file(name))
    tokenizer = ByteBpe(spark, ranks)
    encode = make_reference_encoder(ranks)
    rows = [*EDGE_CASE_ROWS, *enumerate(generate_edge_case_texts())]

    encoded_df = make_documents_df(spark, rows, clashing=True).withColumn(
        "ids", tokenizer.encode(col("text"))
    )
    actual = encoded_df.select("text", "ids", tokenizer.decode(col("ids"))).collect()

    assert len(actual) == len(rows)
    for text, ids, decoded in actual:
        assert ids == encode(text or "")
        assert decoded == (text or "").encode()


def test_pre_tokenization_matches_tiktoken_across_unicode(spark):
    # With these ranks, the token IDs show whether a character merges with the preceding letter or digit.
    merges = [bytes([first, second]) for first in b"a1" for second in range(256)]
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(merges, start=256)}
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0xE0000, 0xE0200),
        0x10FFFF,
    ]
    texts = [
        "".join(
            f"a{chr(code_point)}\n1{chr(code_point)}\n"
            for code_point in code_points[start : start + 32]
        )
        for start in range(0, len(code_points), 32)
    ]
    df = spark.createDataFrame(pa.table({"text": texts}))
    encode = make_reference_encoder(ranks)

    actual = df.withColumn("ids", ByteBpe(spark, ranks).encode(col("text"))).toArrow()

    assert len(actual) == len(texts)
    assert [
        row["text"] for row in actual.to_pylist() if row["ids"] != encode(row["text"])
    ] == []


def test_split_fragments_preserves_pre_token_boundaries():
    texts = [
        "".join(chars)
        for n in range(6)
        for chars in product("s' \n1.é\u2003", repeat=n)
    ]
    pre_tokenize = regex.compile(SPLIT_PATTERN).findall

    for text, fragments in zip(
        texts, _split_fragments(pa.array(texts)).to_pylist(), strict=True
    ):
        assert [
            pre_token for fragment in fragments for pre_token in pre_tokenize(fragment)
        ] == pre_tokenize(text)


def test_custom_split_pattern_allows_merges_across_words(spark):
    ranks = BYTE_RANKS | {b"a ": 256, b"a b": 257}
    pattern = r"[^\n]+|\n"
    texts = ["a b a c\na b", "", "a"]
    tokenizer = ByteBpe(spark, ranks, pattern)
    encode = make_reference_encoder(ranks, pattern)

    result_df = make_documents_df(spark, enumerate(texts)).select(
        "text", tokenizer.encode(col("text"))
    )

    assert dict(result_df.collect()) == {text: encode(text) for text in texts}


def test_batch_of_empty_texts_produces_no_tokens(spark):
    docs_df = make_documents_df(spark, [(1, None), (2, "")])

    actual = docs_df.select(
        ByteBpe(spark, BYTE_RANKS).round_trip(col("text"))
    ).collect()

    assert [tuple(result) for (result,) in actual] == [([], b"")] * 2


def test_supports_rank_gaps_and_tokens_unreachable_by_merges(spark):
    tokenizer = ByteBpe(spark, BYTE_RANKS | {b"bc": 300, b"ab": 301, b"xyz": 305})

    ids = (
        make_documents_df(spark, [(1, "abc\nxyz\nxyzz")])
        .select(tokenizer.encode(col("text")))
        .first()[0]
    )

    assert ids == [97, 300, 10, 305, 10, 120, 121, 122, 122]


def test_unknown_ids_decode_to_null(spark):
    id_lists = [[104, 105], None, [], [104, 256], [104, None], [-1], [999]]
    df = create_literal_dataframe(
        spark, {"no": "int", "ids": "array<bigint>"}, enumerate(id_lists)
    )
    tokenizer = ByteBpe(spark, BYTE_RANKS | {b"hi": 257})

    decoded = dict(df.select("no", tokenizer.decode(col("ids"))).collect())

    assert decoded == dict(enumerate([b"hi", b"", b"", None, None, None, None]))


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        serialise_model({b"a": 0})
