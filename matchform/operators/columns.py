"""Bringing sources with differing layouts to one set of columns. Nothing here starts a job."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from matchform.schemas import Schema


class MissingColumnsError(ValueError):
    """A source lacks columns without which it cannot be loaded."""

    def __init__(self, table: str, missing: Sequence[str]) -> None:
        super().__init__(f"{table} lacks required columns: {', '.join(missing)}")
        self.table = table
        self.missing = tuple(missing)


def require_columns(rows: DataFrame, required: Iterable[str], table: str) -> None:
    """Raise ``MissingColumnsError`` naming ``table`` and every required column it lacks."""
    present = set(rows.columns)
    if missing := [name for name in required if name not in present]:
        raise MissingColumnsError(table, missing)


def select_aliased(rows: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """Each wanted column, read from the first of its accepted names that the source has.

    Names compare exactly. Of several columns with one name, the first counts. A wanted column
    that the source has under none of its names is left out.
    """
    names = rows.columns
    # Positional names keep repeated columns, and those that differ only in case, apart.
    by_position = rows.toDF(*(f"_{position}" for position in range(len(names))))
    selected = []
    for wanted, accepted in aliases.items():
        if found := [name for name in accepted if name in names]:
            selected.append(f"_{names.index(found[0])} AS `{wanted}`")
    return by_position.selectExpr(*selected)


def select_available(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Those of ``names`` that the source has, once each and in the given order."""
    return select_aliased(rows, {name: (name,) for name in names})


def add_missing_columns(rows: DataFrame, schema: Schema) -> DataFrame:
    """Add each absent column of ``schema`` as typed nulls, so what derives from it is null too."""
    present = set(rows.columns)
    return rows.withColumns(
        {
            name: lit(None).cast(kind)
            for name, kind in schema.items()
            if name not in present
        }
    )
