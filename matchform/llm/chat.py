"""Format conversations for training with a reversible chat template and a loss mask.

Each turn is rendered as ``<role>user<turn>Hello</turn>`` followed by a newline. Roles and texts
are escaped by doubling backslashes and inserting one after a marker's ``<``, as in ``<\\/turn>``.
Markers therefore appear only where the template emits them, so a text cannot inject another turn.
"""

import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    col,
    concat,
    inline,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from matchform.llm.expressions import bind, running_sums, substrings
from matchform.llm.reply_trees import TURNS_PER_PART, best_paths


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template defined by three distinct markers, each a name in angle brackets."""

    role_marker: str = "<role>"
    text_marker: str = "<turn>"
    end_marker: str = "</turn>"

    def __post_init__(self) -> None:
        if (
            sum(
                bool(re.fullmatch(r"<[^<>\\]+>", marker))
                for marker in set(astuple(self))
            )
            < 3
        ):
            raise ValueError(
                "markers must differ, and each be a name in angle brackets"
            )

    def render(self, turns: Column, trained_roles: Sequence[str]) -> Column:
        """Render turns into a struct of the ``formatted`` text and its ``loss_mask``.

        The mask holds the spans of the escaped texts of ``trained_roles``, excluding markers.
        """
        suffix = f"{self.end_marker}\n"

        def prepare_turn(turn: Column) -> Column:
            role = self.escape(turn["role"])
            text = self.escape(turn["text"])
            return struct(
                concat(lit(self.role_marker), role, lit(self.text_marker)).alias(
                    "opening"
                ),
                text.alias("text"),
                turn["role"].isin(list(trained_roles)).alias("is_trained"),
            )

        def render_turn(turn: Column) -> Column:
            return concat(turn["opening"], turn["text"], lit(suffix))

        def get_loss_span(turn: Column, turn_end: Column) -> Column:
            end = turn_end - len(suffix)
            span = struct((end - length(turn["text"])).alias("start"), end.alias("end"))
            return when(turn["is_trained"], span)

        def build_conversation(prepared_turns: Column) -> Column:
            rendered = transform(prepared_turns, render_turn)
            ends = running_sums(transform(rendered, lambda turn: length(turn)))
            return struct(
                array_join(rendered, "").alias("formatted"),
                array_compact(zip_with(prepared_turns, ends, get_loss_span)).alias(
                    "loss_mask"
                ),
            )

        return bind(transform(turns, prepare_turn), build_conversation)

    def parse(self, formatted: Column) -> Column:
        """Parse text formatted by ``render`` back into the original turns (role and text)."""

        def parse_turn(fields: Column) -> Column:
            role = self.unescape(substr(fields[0], lit(len(self.role_marker) + 1)))
            return struct(role.alias("role"), self.unescape(fields[1]).alias("text"))

        rendered = array_remove(split(formatted, f"\\Q{self.end_marker}\\E\n"), "")
        turn_fields = transform(
            rendered, lambda turn: split(turn, f"\\Q{self.text_marker}\\E")
        )
        return transform(turn_fields, parse_turn)

    def masked_texts(self, formatted: Column, loss_mask: Column) -> Column:
        """Return the unescaped text of each span in the loss mask."""
        return transform(
            substrings(formatted, loss_mask), lambda text: self.unescape(text)
        )

    def escape(self, text: Column) -> Column:
        text = replace(text, lit("\\"), lit("\\\\"))
        for marker in astuple(self):
            text = replace(text, lit(marker), lit(f"<\\{marker[1:]}"))
        return text

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    branches: int = 1,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return the ``best_paths`` rows with ``turns`` replaced by ``formatted`` and ``loss_mask``.

    See ``best_paths`` for path ranking and the handling of malformed rows. Concatenating a path's
    parts in order gives the full conversation; mask offsets are relative to the start of each part.
    """
    rendered = template.render(col("turns"), trained_roles)
    paths = best_paths(messages, branches, turns_per_part)
    return paths.select("*", inline(array(rendered))).drop("turns")
