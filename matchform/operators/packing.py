"""Lossless bit packing to reduce shuffle size.

A shuffled number takes eight bytes, or about four after compression, however small it is. Scores,
lines and totals are therefore packed into a few 64-bit words for the shuffle. An out-of-range value
stays unpacked in its original column, so the encoding ranges affect only the space saved.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, substring_index

from matchform.functions.games import compact_for_shuffle
from matchform.operators.sizing import spread


class _EncodingRange(NamedTuple):
    """A fixed-point encoding of width ``bits``, from ``lowest`` up, with ``steps`` codes per unit."""

    bits: int
    lowest: int = 0
    steps: int = 1


_PACKED_COLUMN_LAYOUT = {
    "_scores": {
        **dict.fromkeys(
            ("home_score", "away_score", "wind", "home_rest", "away_rest"),
            _EncodingRange(8),
        ),
        "temp": _EncodingRange(8, -100),
        "div_game": _EncodingRange(2),
    },
    "_lines": {
        **dict.fromkeys(
            ("home_moneyline", "away_moneyline"), _EncodingRange(16, -32_000)
        ),
        "spread_line": _EncodingRange(8, -63, 2),
        "total_line": _EncodingRange(8, 0, 2),
    },
    "_totals": {
        **dict.fromkeys(
            ("cum_points_for_before", "cum_points_against_before"), _EncodingRange(14)
        ),
        **dict.fromkeys(("cum_wins_before", "games_played_before"), _EncodingRange(9)),
        "pregame_last3_win_pct": _EncodingRange(3, 0, 6),
        "is_home": _EncodingRange(2),
        "days_rest_calc": _EncodingRange(9),
    },
}


def repartition_packed(df: DataFrame, keys: Sequence[str], rows_n: int) -> DataFrame:
    """Pack the columns of games or team games, repartition with ``spread``, then unpack them."""
    dtypes = {name: dtype for name, dtype in df.dtypes if name not in keys}
    codes = {}
    packed = {}
    unpacked_codes = {}
    restored = {}
    for word, encodings in _PACKED_COLUMN_LAYOUT.items():
        shift, bit_fields = 0, []
        for name, encoding in encodings.items():
            if (dtype := dtypes.get(name)) in ("int", "bigint", "double"):
                code_column = f"_code_{name}"
                codes[code_column], decode_sql = _build_column_codec(
                    name, dtype, encoding, code_column
                )
                bit_fields.append(f"shiftleft({code_column}, {shift})")
                packed[name] = expr(f"if({code_column} = 0, {name}, NULL)")
                unpacked_codes[code_column] = expr(
                    f"shiftright({word}, {shift}) & {2**encoding.bits - 1}"
                )
                restored[name] = expr(
                    f"if({code_column} = 0, {name}, {dtype}({decode_sql}))"
                )
                shift += encoding.bits
        if bit_fields:
            packed[word] = expr(" | ".join(bit_fields))
    for name, parsed_team in _parse_teams_from_game_id().items():
        if name in dtypes and "game_id" in keys:
            packed[name], restored[name] = compact_for_shuffle(name, parsed_team)
    packed_df = df.withColumns(codes).withColumns(packed).drop(*codes)
    shuffled_df = spread(packed_df, keys, rows_n)
    return (
        shuffled_df.withColumns(unpacked_codes)
        .withColumns(restored)
        .select(*df.columns)
    )


def _build_column_codec(
    name: str, kind: str, encoding: _EncodingRange, code_column: str
) -> tuple[Column, str]:
    """Return an expression that encodes the column and the SQL that decodes ``code_column``.

    A value that cannot be encoded losslessly gets code 0. Both expressions are kept short because
    the JVM does not compile oversized generated methods.
    """
    scale = encoding.steps if kind == "double" else 1
    offset = 1 - encoding.lowest * scale
    is_encodable = f"{name} >= {encoding.lowest} AND {name} <= {(2**encoding.bits - 1 - offset) // scale}"
    scale_sql, unscale_sql = (f" * {scale}", f" / {scale}") if scale > 1 else ("", "")
    if kind == "double":
        # Negative zero compares equal to zero, so detect it by the sign of its reciprocal.
        is_encodable += f" AND rint({name}{scale_sql}){unscale_sql} = {name} AND ({name} != 0 OR pow({name}, -1) > 0)"
    encoded = expr(
        f"coalesce(if({is_encodable}, floor({name}{scale_sql}) + {offset}, 0), 0)"
    )
    return encoded, f"({code_column} - {offset}){unscale_sql}"


def _parse_teams_from_game_id() -> dict[str, Column]:
    prefix, home_team = (substring_index("game_id", "_at_", count) for count in (1, -1))
    return {"away_team": substring_index(prefix, "_", -1), "home_team": home_team}
