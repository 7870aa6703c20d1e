"""Additional pregame form features. Like team_games, each view uses only earlier games."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, greatest, least, lit, max_by, min_by, when

from matchform.functions.form import margin_per_game, per_game, win_rate
from matchform.functions.games import game_order, home_margin, margin
from matchform.operators.history import opponent_value, stack_sides
from matchform.operators.lookback import Lag, RollingTotal, RunningTotal, look_back
from matchform.operators.matchups import side_features
from matchform.schemas import GAME_CALENDAR
from matchform.sources.scratch import stage


def form_windows(
    games: DataFrame, window_sizes: Sequence[int] = (3, 5, 10)
) -> DataFrame:
    """Compute each side's rolling pregame win rate and point differential per window size."""
    values = {
        "games": lit(1),
        "wins": col("win"),
        "scored": col("points_for"),
        "allowed": col("points_against"),
    }
    measures = {
        f"{name}{n}": RollingTotal(values[name], n)
        for n in window_sizes
        for name in values
    }
    features = {}
    for n in window_sizes:
        count_col = f"games{n}"
        features[f"last{n}_win_pct"] = win_rate(f"wins{n}", count_col)
        features[f"last{n}_point_diff_pg"] = margin_per_game(
            f"scored{n}", f"allowed{n}", count_col
        )
    sides = look_back(stack_sides(games), ["team_id"], game_order(), measures)
    return sides.withColumns(features).select("game_id", "team_id", *features)


def venue_form(games: DataFrame) -> DataFrame:
    """Compute the home team's home record and the away team's away record before each game."""
    measures = {
        "venue_games": RunningTotal(lit(1)),
        "wins": RunningTotal(col("win")),
        "lead": RunningTotal(margin("points_for", "points_against")),
    }
    rates = {
        "venue_win_pct": win_rate("wins", "venue_games"),
        "venue_margin": per_game("lead", "venue_games"),
    }
    sides = look_back(
        stack_sides(games), ["team_id", "is_home"], game_order(), measures
    )
    return side_features(sides.withColumns(rates), features=["venue_games", *rates])


def head_to_head_form(games: DataFrame) -> DataFrame:
    """Compute the two teams' head-to-head record before each game, regardless of venue.

    Games are keyed by season, week and teams, so a pair meets at most twice a week. The number
    of weeks therefore bounds each window partition, and no skew handling is needed.
    """
    first_team = least("home_team", "away_team")
    second_team = greatest("home_team", "away_team")
    pair_window = Window.partitionBy(first_team, second_team).orderBy(*game_order())

    def when_first_is_home(value: Column, otherwise: Column) -> Column:
        return when(col("home_team") == first_team, value).otherwise(otherwise)

    first_margin = when_first_is_home(home_margin(), -home_margin())
    measures = {
        "meetings_n": RunningTotal(lit(1)),
        "first_wins": RunningTotal((first_margin > 0).cast("int")),
        "second_wins": RunningTotal((first_margin < 0).cast("int")),
        "lead": RunningTotal(first_margin),
        "last_meeting_id": Lag(col("game_id")),
    }
    first_wins = col("first_wins")
    second_wins = col("second_wins")
    total_margin = col("lead")
    return games.withColumns(
        {name: m.over(pair_window) for name, m in measures.items()}
    ).select(
        "game_id",
        "meetings_n",
        when_first_is_home(first_wins, second_wins).alias("home_team_wins_n"),
        when_first_is_home(second_wins, first_wins).alias("away_team_wins_n"),
        per_game(when_first_is_home(total_margin, -total_margin), "meetings_n").alias(
            "home_team_margin"
        ),
        "last_meeting_id",
    )


def strength_of_schedule(games: DataFrame) -> DataFrame:
    """Compute the mean pregame win rate of a team's previous opponents, as of each meeting."""
    record_measures = {"games": RunningTotal(lit(1)), "wins": RunningTotal(col("win"))}
    sides = look_back(stack_sides(games), ["team_id"], game_order(), record_measures)

    game_window = Window.partitionBy("game_id")
    win_pct = win_rate("wins", "games")
    opponent_rates = sides.withColumns(
        {
            "home_win_pct": max_by(win_pct, "is_home").over(game_window),
            "away_win_pct": min_by(win_pct, "is_home").over(game_window),
        }
    ).select(
        *GAME_CALENDAR,
        "team_id",
        "games",
        opponent_value("win_pct").alias("opponent_win_pct"),
    )

    opponent_measures = {"faced": RunningTotal(col("opponent_win_pct"))}
    strength = win_rate("faced", "games").alias("schedule_strength")
    return look_back(
        stage(opponent_rates), ["team_id"], game_order(), opponent_measures
    ).select("game_id", "team_id", "opponent_win_pct", strength)
