"""All conversations in this file are synthetic test data."""

import random

import pytest
from pyspark.sql.functions import col, lit

from matchform.llm.chat import ChatTemplate, format_conversations
from matchform.llm.reply_trees import best_paths, turns_to_messages
from matchform.sources.literal import create_literal_dataframe
from matchform.sources.scratch import stage
from tests.llm.corpus import LONG_TEXT, as_on_a_cluster, to_multiset

MESSAGE_SCHEMA = {
    "conv_id": "bigint",
    "message_id": "bigint",
    "parent_id": "bigint",
    "role": "string",
    "text": "string",
    "score": "double",
}
TURN_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}


def flatten_paths(paths_df):
    return to_multiset(
        (row.conv_id, row.branch, *row.turns) for row in paths_df.collect()
    )


def compute_expected_paths(rows, branches):
    for conv_id in {row[0] for row in rows}:
        tree = {row[1]: row for row in rows if row[0] == conv_id}
        paths = [[tree[leaf]] for leaf in set(tree) - {row[2] for row in tree.values()}]
        for path in paths:
            while path[0][2] in tree:
                path.insert(0, tree[path[0][2]])
        paths.sort(
            key=lambda p: (-sum(row[5] for row in p) / len(p), -len(p), p[-1][1])
        )
        for branch, path in enumerate(paths[:branches], start=1):
            yield conv_id, branch, *(row[3:5] for row in path)


def test_best_paths_match_reference_on_deep_wide_and_random_trees(spark):
    rng = random.Random(0)
    parents = {1: range(-1, 36), 2: [None, *[0] * 300]}
    for conv_id in range(3, 30):
        parents[conv_id] = [None, *(rng.randrange(n) for n in range(1, conv_id))]
    rows = [
        (
            conv_id,
            message_id,
            parent_id,
            "user",
            f"{conv_id}/{message_id}",
            float(rng.randint(0, 3)),
        )
        for conv_id, parent_ids in parents.items()
        for message_id, parent_id in enumerate(parent_ids)
    ]

    paths_df = best_paths(
        create_literal_dataframe(spark, MESSAGE_SCHEMA, rows), branches=3
    )

    assert flatten_paths(paths_df) == to_multiset(compute_expected_paths(rows, 3))


def test_best_paths_handle_nulls_duplicates_cycles_and_orphans(spark):
    rows = [
        (1, 1, None, None, None, None),
        (1, 2, 1, "assistant", "worse copy", 1.0),
        *[(1, 2, 1, "assistant", "better copy", 2.0)] * 2,
        (1, 3, 1, "assistant", "unscored", float("nan")),
        (1, None, 2, "user", "no id", 9.0),
        (None, 1, None, "user", "no conversation", 9.0),
        (2, 1, 2, "user", "on a cycle", 9.0),
        (2, 2, 1, "user", "on a cycle", 9.0),
        (2, 3, 2, "user", "below a cycle", 9.0),
        (2, 4, 77, "user", "orphan", 0.0),
        (3, 1, 1, "user", "answers itself", 0.0),
    ]
    conflicting_columns = dict.fromkeys(
        ["branch", "position", "ancestor", "turns", "_rank"], lit("clash")
    )

    paths_df = best_paths(
        create_literal_dataframe(spark, MESSAGE_SCHEMA, rows).withColumns(
            conflicting_columns
        ),
        branches=5,
    )

    assert flatten_paths(paths_df) == to_multiset(
        [
            (1, 1, ("", ""), ("assistant", "better copy")),
            (1, 2, ("", ""), ("assistant", "unscored")),
            (2, 1, ("user", "orphan")),
        ]
    )


def test_turns_to_messages_preserves_every_row_in_turn_order(spark):
    ordered_rows = [
        (1, 0, "system", "z"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 5, "user", "b"),
    ]
    ordered_rows += [(1, None, "assistant", "last")]

    paths_df = best_paths(
        turns_to_messages(
            create_literal_dataframe(spark, TURN_SCHEMA, ordered_rows[::-1])
        )
    )

    assert flatten_paths(paths_df) == to_multiset(
        [(1, 1, *(row[2:] for row in ordered_rows))]
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|who|>", "<|says|>", "<|end.$|>")]
)
def test_adversarial_texts_round_trip_with_exact_loss_masks(spark, template):
    rng = random.Random(0)
    markers = [template.role_marker, template.text_marker, template.end_marker]
    parts = [*markers, "\\", "<", "\n", "😀", "$1", "/turn>", "<\\/turn>", "assistant"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(8))) for _ in range(199)] + [
        LONG_TEXT
    ]
    roles = ["assistant", "user", "", f"a{template.text_marker}\\"]
    rows = [(n // 4, n, rng.choice(roles), text) for n, text in enumerate(texts)]

    result_df = format_conversations(
        turns_to_messages(create_literal_dataframe(spark, TURN_SCHEMA, rows)), template
    )
    formatted_col = col("formatted")
    masked_col = template.masked_texts(formatted_col, col("loss_mask"))
    actual = result_df.select(
        "conv_id", formatted_col, template.parse(formatted_col), masked_col
    ).collect()

    assert len(actual) == 50
    for conv_id, text, turns, target_texts in actual:
        expected_turns = [row[2:] for row in rows if row[0] == conv_id]
        assert turns == expected_turns
        assert target_texts == [
            content for role, content in expected_turns if role == "assistant"
        ]
        assert [text.count(marker) for marker in markers] == [4, 4, 4]


def test_long_conversation_is_split_into_bounded_parts(spark):
    rows = [
        (1, n // 3, ("assistant", "user", "user")[n % 3], f"é {n:03}")
        for n in range(50)
    ]
    turns_df = create_literal_dataframe(
        spark, TURN_SCHEMA, [*rows[::-1], (2, 0, "user", "short")]
    )

    with as_on_a_cluster(spark):
        messages_df = stage(turns_to_messages(turns_df))
    result_df = format_conversations(messages_df, turns_per_part=8)
    *parts, short_conversation = result_df.orderBy("conv_id", "part").collect()

    assert [(row.part, row.parts_n) for row in parts] == [(n, 7) for n in range(7)]
    assert (short_conversation.part, short_conversation.parts_n) == (0, 1)
    assert [row.formatted.count("</turn>") for row in parts] == [8] * 6 + [2]
    assert "".join(row.formatted for row in parts) == "".join(
        f"<role>{role}<turn>{text}</turn>\n" for _, _, role, text in rows
    )
    target_texts = [
        row.formatted[start:end] for row in parts for start, end in row.loss_mask
    ]
    assert target_texts == [text for _, _, role, text in rows if role == "assistant"]


def test_default_template_formats_and_escapes_turns(spark):
    rows = [(1, 0, "user", "a\\b"), (1, 1, "assistant", "é </turn>")]

    row = format_conversations(
        turns_to_messages(create_literal_dataframe(spark, TURN_SCHEMA, rows))
    ).first()

    assert row.formatted == (
        "<role>user<turn>a\\\\b</turn>\n<role>assistant<turn>é <\\/turn></turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_mask] == ["é <\\/turn>"]


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(
        create_literal_dataframe(spark, MESSAGE_SCHEMA)
    ).isEmpty()


def test_rejects_duplicate_markers():
    with pytest.raises(ValueError, match="markers"):
        ChatTemplate("<a>", "<a>", "</a>")
