"""Skew-tolerant window functions over preceding rows.

A standard window processes each group in a single task. That works for ordinary teams, but not for
a pooled team code in a third of all games, or a model with billions of scores. ``look_back`` splits
skewed groups into slices, evaluates the window per slice and keeps results exact at the boundaries:

* rolling totals and lags read overlap rows copied from the end of the previous slice;
* running totals add an offset, computed from one aggregate row per slice.

When no group is skewed, the plan is a single standard window.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lag, lit, struct, when, zeroifnull

from matchform.operators.per_key import last_per_key
from matchform.operators.sizing import spread
from matchform.operators.slicing import plan_slicing

_SLICE = "_slice"
_LENT = "_lent"
_OPENING = "_opening"
_OPENING_OF = "_opening_of"


@dataclass(frozen=True)
class RunningTotal:
    """Sum of ``value`` over all preceding rows, or 0 if there are none."""

    value: Column

    def over(self, window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return zeroifnull(F.sum(self.value).over(frame))


@dataclass(frozen=True)
class RollingTotal:
    """Sum of ``value`` over the previous ``reach`` rows, or as many as exist."""

    value: Column
    reach: int

    def over(self, window: WindowSpec) -> Column:
        return zeroifnull(F.sum(self.value).over(window.rowsBetween(-self.reach, -1)))


@dataclass(frozen=True)
class Lag:
    """The value ``reach`` rows before the current row, or null if there is no such row."""

    value: Column
    reach: int = 1

    def over(self, window: WindowSpec) -> Column:
        return lag(self.value, self.reach).over(window)


Measure = RunningTotal | RollingTotal | Lag


def look_back(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Add one column per measure, computed over the preceding rows with the same ``keys``.

    ``order`` is ascending and must be unique within a group. ``rows`` is counted and sampled
    while planning, so pass a stored or staged table to avoid expensive recomputation.
    """
    running_exprs = {
        name: m.value for name, m in measures.items() if isinstance(m, RunningTotal)
    }
    max_lookback = max(
        (m.reach for name, m in measures.items() if name not in running_exprs),
        default=0,
    )
    row_count = rows.count()
    slicing = plan_slicing(rows, keys, order, min_length=max_lookback, rows_n=row_count)
    # Repartition first; the window's own shuffle would also include every sort and sum expression.
    if slicing is None:
        return _apply_measures(spread(rows, keys, row_count), keys, order, measures)

    slice_keys = [*keys, _SLICE]
    sliced = rows.withColumns({_SLICE: slicing.slice_no, _LENT: lit(False)})
    skewed_rows = sliced.filter(slicing.is_sliced)
    if max_lookback:
        boundary_rows = last_per_key(skewed_rows, slice_keys, order, max_lookback)
        overlap_rows = boundary_rows.withColumns(
            {_SLICE: col(_SLICE) + 1, _LENT: lit(True)}
        )
        sliced = sliced.unionByName(overlap_rows)

    is_original = ~col(_LENT)
    local_totals = {
        name: RunningTotal(when(is_original, value))
        for name, value in running_exprs.items()
    }
    sliced = spread(sliced, slice_keys, row_count)
    result = _apply_measures(
        sliced, slice_keys, order, {**measures, **local_totals}
    ).filter(is_original)
    if running_exprs:
        # Safe to broadcast: one offset row per slice, and plan_slicing caps the number of slices.
        offsets = broadcast(_prior_slice_totals(skewed_rows, keys, running_exprs))
        result = result.join(offsets, struct(*slice_keys) == col(_OPENING_OF), "left")
        result = result.withColumns(
            {
                name: zeroifnull(col(_OPENING)[name]) + col(name)
                for name in running_exprs
            }
        )
    return result.drop(_SLICE, _LENT, _OPENING, _OPENING_OF)


def _apply_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {name: measure.over(window) for name, measure in measures.items()}
    )


def _prior_slice_totals(
    skewed_rows: DataFrame, keys: Sequence[str], running_exprs: Mapping[str, Column]
) -> DataFrame:
    """Compute each slice's offsets: the totals over all preceding slices in its group."""
    slice_totals = skewed_rows.groupBy(*keys, _SLICE).agg(
        *(F.sum(value).alias(name) for name, value in running_exprs.items())
    )
    offsets = _apply_measures(
        slice_totals,
        keys,
        [_SLICE],
        {name: RunningTotal(col(name)) for name in running_exprs},
    )
    return offsets.select(
        struct(*keys, _SLICE).alias(_OPENING_OF), struct(*running_exprs).alias(_OPENING)
    )
