"""Descriptive summaries of games and matchups. Each uses map-side aggregation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    create_map,
    desc,
    explode,
    lit,
    row_number,
    when,
)

from matchform.functions.form import recent_form_group
from matchform.functions.games import home_margin, margin
from matchform.functions.market import spread_bucket
from matchform.operators.history import stack_sides
from matchform.operators.lookback import RunningTotal, look_back
from matchform.schemas import LABEL
from matchform.sources.scratch import stage

FREEZING_FAHRENHEIT = 32
WINDY_MPH = 15

# Maps each predictive signal to its matchups column. Positive values favour the home team.
SIGNALS = {
    "history": "pregame_point_diff_pg_diff",
    "recent": "last3_point_diff_pg_diff",
    "spread": "spread_line",
}
_NEGLIGIBLE_SIGNAL = 1e-9


def _home_record_aggregates(outcome: str = "home_win") -> list[Column]:
    return [count("*").alias("games_n"), avg(outcome).alias("home_win_rate")]


def _aggregate_home_record_by(
    df: DataFrame, group_name: str, group_expr: Column, outcome: str
) -> DataFrame:
    summary = df.groupBy(group_expr.alias(group_name)).agg(
        *_home_record_aggregates(outcome)
    )
    return summary.orderBy(desc("games_n"), group_name)


def season_summary(games: DataFrame) -> DataFrame:
    """Return the game count, home win rate and mean scores per season, in ascending order."""
    mean_scores = [
        avg(score).alias(f"avg_{score}") for score in ("home_score", "away_score")
    ]
    return (
        games.groupBy("season")
        .agg(*_home_record_aggregates(), *mean_scores)
        .orderBy("season")
    )


def spread_bucket_summary(games: DataFrame) -> DataFrame:
    """Return the home win rate per spread bucket, largest bucket first."""
    return _aggregate_home_record_by(
        games, "spread_bucket", spread_bucket(col("spread_line")), "home_win"
    )


def recent_form_summary(matchups: DataFrame) -> DataFrame:
    """Return the home win rate by which side had the better last three games, largest group first."""
    group_expr = recent_form_group(col("last3_point_diff_pg_diff"))
    return _aggregate_home_record_by(matchups, "recent_form_group", group_expr, LABEL)


def chart_series(games: DataFrame) -> DataFrame:
    """Compute the numbered data points for the season and spread charts in a single pass."""
    x_by_chart = create_map(
        lit("home_win_rate_by_season"),
        col("season").cast("string"),
        lit("home_win_rate_by_spread_bucket"),
        spread_bucket(col("spread_line")),
    )
    points = (
        games.select(explode(x_by_chart).alias("chart", "x"), "home_win")
        .groupBy("chart", "x")
        .agg(*_home_record_aggregates())
    )
    season = col("x").try_cast("int")
    x_axis_window = Window.partitionBy("chart").orderBy(season, desc("games_n"), "x")
    point_no = row_number().over(x_axis_window).alias("point_no")
    return points.select("chart", "x", point_no, "home_win_rate")


def home_advantage_by_context(games: DataFrame) -> DataFrame:
    """Compute the home record by rest, division game, roof, surface and weather in a single pass."""
    rest = col("sched_rest_diff")
    temp = col("temp")
    wind = col("wind")
    is_freezing = temp <= FREEZING_FAHRENHEIT
    is_windy = wind >= WINDY_MPH
    factor_levels = {
        "rest": when(rest > 0, "home_more")
        .when(rest < 0, "away_more")
        .when(rest == 0, "equal"),
        "div_game": col("div_game").cast("string"),
        "roof": col("roof"),
        "surface": col("surface"),
        "temp": when(is_freezing, "freezing").when(~is_freezing, "above_freezing"),
        "wind": when(is_windy, "windy").when(~is_windy, "calm"),
    }
    return (
        games.withColumns({**factor_levels, "margin": home_margin()})
        .unpivot(["home_win", "margin"], list(factor_levels), "factor", "factor_level")
        .fillna({"factor_level": "missing"})
        .groupBy("factor", "factor_level")
        .agg(*_home_record_aggregates(), avg("margin").alias("avg_margin"))
    )


def form_reliability_by_week(matchups: DataFrame) -> DataFrame:
    """Return the weekly pick count and hit rate for each of the ``SIGNALS``."""
    aggregates = [count("*").alias("games_n")]
    for name, column in SIGNALS.items():
        pick = when(F.abs(column) > _NEGLIGIBLE_SIGNAL, col(column) > 0)
        hit = (pick == (col(LABEL) == 1)).cast("int")
        aggregates += [
            count(pick).alias(f"{name}_picks_n"),
            avg(hit).alias(f"{name}_hit_rate"),
        ]
    return matchups.groupBy("week").agg(*aggregates)


def division_standings(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each team's season record and division rank; equal records share a rank.

    The rank is one plus the number of teams with a better record. It is computed as a running total
    over the distinct records, so a large catch-all division is never sorted in a single task.
    """
    records = (
        stack_sides(games)
        .groupBy("season", "team_id")
        .agg(
            F.sum("win").alias("wins_n"),
            F.sum(1 - col("win")).alias("losses_n"),
            avg("win").alias("win_pct"),
            F.sum(margin("points_for", "points_against")).alias("point_diff"),
        )
    )
    team_records = stage(records.join(teams, "team_id", "left"))

    division_keys = ["season", "team_division"]
    rank_columns = ["win_pct", "point_diff"]
    team_counts = (
        team_records.filter(col("team_division").isNotNull())
        .groupBy(*division_keys, *rank_columns)
        .count()
    )
    rank_order = [-col(name) for name in rank_columns]
    ranks = look_back(
        stage(team_counts),
        division_keys,
        rank_order,
        {"better_n": RunningTotal(col("count"))},
    )
    return team_records.join(ranks, [*division_keys, *rank_columns], "left").select(
        "season",
        "team_id",
        "team_name",
        "team_division",
        "wins_n",
        "losses_n",
        *rank_columns,
        (col("better_n") + 1).cast("int").alias("division_rank"),
    )
