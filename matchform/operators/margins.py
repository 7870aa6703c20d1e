"""Point differentials per season, adjusted for the strength of each team's opponents.

A season's ratings solve, for every team,

    (games + 1) * rating - sum of its opponents' ratings = total margin

where the added 1 is a regularization term that shrinks ratings of teams with few games towards 0.
The system is symmetric positive definite, so the preconditioned conjugate gradient method converges
in a few dozen iterations, where plain averaging would need hundreds. All seasons are solved together.

Each team is assigned a block and an index (slot) once, so a block's values can be stored as arrays.
The games between two blocks form a matrix tile. Tiles are cached and never reshuffled; each
iteration shuffles only the arrays.
"""

from collections.abc import Mapping
from itertools import chain
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    greatest,
    lit,
    pandas_udf,
    pmod,
    posexplode,
    row_number,
    size,
    sort_array,
    stack,
    struct,
    try_element_at,
    xxhash64,
    zip_with,
)

from matchform.functions.games import home_margin
from matchform.operators.salting import salted_join
from matchform.sources.scratch import IterationCheckpoint, stage, stage_result

# Limits a tile to about 32 MB regardless of the number of games in a season.
SIDES_PER_BLOCK = 2**22

_TEAM = ["season", "team_id"]
_OPPONENT = ["season", "opponent_team"]
_PLACE = ["block", "slot"]
_OPPONENT_PLACE = ["opponent_block", "opponent_slot"]
_BLOCK = ["season", "block"]
_OPPONENT_BLOCK = ["season", "opponent_block"]


def margin_ratings(
    games: DataFrame, tolerance: float = 1e-6, max_iterations: int = 1_000
) -> DataFrame:
    """Compute one rating per season and team, solved to within ``tolerance`` points."""

    def compute_ratings() -> DataFrame:
        home_sides = games.select(
            "season", "week", "home_team", "away_team", home_margin()
        )
        home_sides = stage(
            home_sides.toDF("season", "week", "team_id", "opponent_team", "margin")
        )
        teams = stage(_assign_team_slots(home_sides))
        tiles = _build_schedule_tiles(home_sides, teams).persist()
        try:
            solution = _solve(tiles, teams, tolerance, max_iterations)
        finally:
            tiles.unpersist()
        ratings = solution.select(*_BLOCK, posexplode("rating").alias("slot", "rating"))
        rated_teams = teams.join(ratings.hint("merge"), ["season", *_PLACE])
        mean_margin = (col("margin") / col("games_n")).alias("mean_margin")
        return rated_teams.select(*_TEAM, "games_n", mean_margin, "rating")

    return stage_result(games.sparkSession, compute_ratings)


def _assign_team_slots(home_sides: DataFrame) -> DataFrame:
    """Aggregate each team's season totals and assign it a ``block`` and a zero-based ``slot``."""
    season_counts = home_sides.groupBy("season").count().collect()
    block_count = _lookup_by_season(
        {season: ceil(2 * n / SIDES_PER_BLOCK) for season, n in season_counts}
    )
    sides = stack(lit(2), "team_id", "margin", "opponent_team", -col("margin"))
    return (
        home_sides.select("season", sides.alias("team_id", "margin"))
        .groupBy(*_TEAM)
        .agg(count("*").alias("games_n"), F.sum("margin").alias("margin"))
        .withColumn("block", pmod(xxhash64("team_id"), block_count.cast("bigint")))
        .withColumn(
            "slot",
            row_number().over(Window.partitionBy(*_BLOCK).orderBy("team_id")) - 1,
        )
    )


def _build_schedule_tiles(home_sides: DataFrame, teams: DataFrame) -> DataFrame:
    """Collect the ``slots`` and ``opponent_slots`` of all sides for each pair of blocks."""
    team_index = teams.select(*_TEAM, *_PLACE)
    opponent_index = team_index.toDF(*_OPPONENT, *_OPPONENT_PLACE)
    indexed = salted_join(
        home_sides, opponent_index, _OPPONENT, ["team_id", "week"]
    ).drop("opponent_team")
    indexed = salted_join(
        indexed, team_index, _TEAM, [*_OPPONENT_PLACE, "week"], counted_in=home_sides
    )
    index_cols = [*_PLACE, *_OPPONENT_PLACE]
    symmetric_entries = stack(lit(2), *index_cols, *_OPPONENT_PLACE, *_PLACE).alias(
        *index_cols
    )
    block_count = teams.select(*_BLOCK).distinct().count()
    return (
        stage(indexed.select("season", *index_cols))
        .select("season", symmetric_entries)
        .repartition(max(block_count, 1), *_OPPONENT_BLOCK)
        .groupBy(*_OPPONENT_BLOCK, "block")
        .agg(
            *(
                collect_list(name).alias(f"{name}s")
                for name in ("slot", "opponent_slot")
            )
        )
    )


def _solve(
    tiles: DataFrame, teams: DataFrame, tolerance: float, max_iterations: int
) -> DataFrame:
    """Solve for the ratings by conjugate gradients, checkpointing one table per iteration.

    Uses the single-reduction variant (Chronopoulos and Gear, 1989), which derives both step
    coefficients from one aggregation. Only a few scalars per season are collected to the driver.
    The ``gap`` column holds each team's preconditioned residual.
    """
    weight = (col("games_n") + 1).alias("weight")
    team_struct = struct("slot", weight, (col("margin") / weight).alias("gap"))
    zeros = array_repeat(lit(0.0), size("gap"))
    initial_state = (
        teams.groupBy(*_BLOCK)
        .agg(sort_array(collect_list(team_struct)).alias("teams"))
        .select(*_BLOCK, "teams.weight", "teams.gap")
        .withColumns(dict.fromkeys(("rating", "direction", "direction_effect"), zeros))
    )
    state = IterationCheckpoint(_with_residual_reduction(stage(initial_state), tiles))
    max_residual = greatest(array_max("gap"), -array_min("gap"))
    agg_exprs = (
        F.max(max_residual),
        F.sum(_weighted_residual_dot("gap")),
        F.sum(_weighted_residual_dot("gap_effect")),
    )
    squared_norms, step_sizes = {}, {}
    for _ in range(max_iterations):
        season_stats = state.rows.groupBy("season").agg(*agg_exprs)
        unconverged = [row for row in season_stats.collect() if row[1] > tolerance]
        if not unconverged:
            return state.rows

        betas = {}
        previous_step_sizes = step_sizes
        step_sizes = {}
        for season, _, squared_norm, curvature in unconverged:
            if season in squared_norms:
                betas[season] = squared_norm / squared_norms[season]
                curvature -= betas[season] * squared_norm / previous_step_sizes[season]
            step_sizes[season], squared_norms[season] = (
                squared_norm / curvature,
                squared_norm,
            )

        coefficients = {
            "momentum": _lookup_by_season(betas),
            "stride": _lookup_by_season(step_sizes),
        }
        beta, step_size = map(col, coefficients)
        direction = _add_scaled("gap", "direction", beta)
        direction_matvec = _add_scaled("gap_effect", "direction_effect", beta)
        next_state = state.rows.withColumns(coefficients).select(
            *_BLOCK,
            "weight",
            direction.alias("direction"),
            direction_matvec.alias("direction_effect"),
            _add_scaled("rating", direction, step_size).alias("rating"),
            _add_scaled("gap", direction_matvec, -step_size).alias("gap"),
        )
        state.advance(_with_residual_reduction(next_state, tiles))
    raise RuntimeError("margin ratings did not converge; raise max_iterations")


def _with_residual_reduction(state: DataFrame, tiles: DataFrame) -> DataFrame:
    """Add ``gap_effect``, the product of the preconditioned system matrix and the residual."""

    @pandas_udf("array<double>")
    def sum_opponent_residuals(
        slots: pd.Series, opponent_slots: pd.Series, residuals: pd.Series
    ) -> pd.Series:
        rows = zip(slots, opponent_slots, residuals, strict=True)
        return pd.Series(
            [
                np.bincount(team_idx, residual[opponent_idx])
                for team_idx, opponent_idx, residual in rows
            ]
        )

    opponent_residuals = state.select(
        "season", col("block").alias("opponent_block"), "gap"
    )
    empty_array = array().cast("array<double>")
    opponent_sums = (
        tiles.join(opponent_residuals.hint("shuffle_hash"), _OPPONENT_BLOCK)
        .select(
            *_BLOCK,
            sum_opponent_residuals("slots", "opponent_slots", "gap").alias("pull"),
        )
        .groupBy(*_BLOCK)
        .agg(
            aggregate(
                collect_list("pull"), empty_array, lambda acc, x: _add_scaled(acc, x)
            ).alias("pull")
        )
    )
    residual_matvec = _add_scaled(
        "gap", zip_with("pull", "weight", lambda total, weight: -total / weight)
    )
    return (
        state.join(opponent_sums.hint("merge"), _BLOCK)
        .withColumn("gap_effect", residual_matvec)
        .drop("pull")
    )


def _add_scaled(
    left: Column | str, right: Column | str, factor: Column | float = 1.0
) -> Column:
    """Compute ``left + factor * right`` element-wise, treating missing elements as 0."""
    return zip_with(left, right, lambda a, b: _or_zero(a) + factor * _or_zero(b))


def _or_zero(value: Column) -> Column:
    return coalesce(value, lit(0.0))


def _weighted_residual_dot(vector_col: str) -> Column:
    """Compute the dot product of ``weight * gap`` and ``vector_col`` within a block."""
    weighted_residual = zip_with(
        "weight", "gap", lambda weight, residual: weight * residual
    )
    products = zip_with(weighted_residual, vector_col, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _lookup_by_season(values: Mapping[int, float]) -> Column:
    """Look up each row's season in ``values``, defaulting to 0."""
    lookup = create_map(*map(lit, chain.from_iterable(values.items()))).cast(
        "map<int,double>"
    )
    return _or_zero(try_element_at(lookup, "season"))
