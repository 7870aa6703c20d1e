"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pandas as pd

from matchform.schemas import FEATURES, LABEL, MATCHUP_DIFFERENCES


def auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float(np.mean((np.sign(score_diffs) + 1) / 2))


def log_loss(labels: Sequence[int], probabilities: Sequence[float]) -> float:
    likelihood = np.where(
        np.asarray(labels) == 1, probabilities, 1 - np.asarray(probabilities)
    )
    return float(-np.log(np.maximum(likelihood, 1e-15)).mean())


class ExactLogistic:
    """L2 logistic regression on imputed, standardised features, fitted by Newton's method."""

    def __init__(
        self, train: pd.DataFrame, features: Sequence[str] = FEATURES, c: float = 1.0
    ):
        values = train[list(features)].astype(float).dropna(axis=1, how="all")
        self.medians = values.median()
        imputed = values.fillna(self.medians)
        self.means = imputed.mean()
        self.scales = imputed.std(ddof=0).where(imputed.nunique() > 1, 1.0)
        self.terms = [*values.columns, "intercept"]
        self.design = self._design(train)
        self.labels = train[LABEL].to_numpy()
        self.c = c

        penalty = np.diag([1 / c] * len(values.columns) + [0.0])
        self.weights = np.zeros(len(self.terms))
        for _ in range(30):
            p = self.probabilities(train)
            gradient = self.design.T @ (p - self.labels) + penalty @ self.weights
            hessian = (self.design.T * (p * (1 - p))) @ self.design + penalty
            self.weights -= np.linalg.solve(hessian, gradient)

    def _design(self, df: pd.DataFrame) -> np.ndarray:
        imputed = df[self.medians.index].astype(float).fillna(self.medians)
        return np.column_stack([(imputed - self.means) / self.scales, np.ones(len(df))])

    def probabilities(self, df: pd.DataFrame) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -self._design(df) @ self.weights))

    def objective(self, weights: np.ndarray) -> float:
        margins = (2 * self.labels - 1) * (self.design @ weights)
        return (
            self.c * np.logaddexp(0, -margins).sum() + weights[:-1] @ weights[:-1] / 2
        )


def compute_elo_ratings(games: pd.DataFrame) -> pd.DataFrame:
    ratings, rows = defaultdict(lambda: 1500.0), []
    for _, week_games in games.groupby(["season", "week"]):
        deltas_by_team = defaultdict(list)
        for game in week_games.itertuples():
            home_rating = ratings[game.home_team]
            away_rating = ratings[game.away_team]
            expected = 1 / (1 + 10 ** ((away_rating - home_rating) / 400))
            result = 0.5 if game.home_score == game.away_score else game.home_win
            deltas_by_team[game.home_team].append(20 * (result - expected))
            deltas_by_team[game.away_team].append(-20 * (result - expected))
            rows.append((game.game_id, home_rating, away_rating, expected))
        for team, deltas in deltas_by_team.items():
            ratings[team] += np.mean(deltas)
    return pd.DataFrame(
        rows, columns=["game_id", "home_rating", "away_rating", "expected_home"]
    )


def compute_margin_ratings(games: pd.DataFrame) -> pd.DataFrame:
    """Compute each season's margin ratings by directly solving a dense linear system."""
    rows = []
    for season, season_games in games.groupby("season"):
        teams = sorted({*season_games.home_team, *season_games.away_team})
        matrix = np.eye(len(teams))
        margins = np.zeros(len(teams))
        for game in season_games.itertuples():
            indices = [teams.index(game.home_team), teams.index(game.away_team)]
            matrix[np.ix_(indices, indices)] += [[1, -1], [-1, 1]]
            margins[indices] += np.array([1, -1]) * (game.home_score - game.away_score)
        games_n = matrix.diagonal().astype(int) - 1
        ratings = np.linalg.solve(matrix, margins)
        team_rows = zip(teams, games_n, margins / games_n, ratings, strict=True)
        rows += [(season, *team_row) for team_row in team_rows]
    columns = ["season", "team_id", "games_n", "mean_margin", "rating"]
    return pd.DataFrame(rows, columns=columns).astype({"season": "int32"})


def compute_pregame_form(
    fixture: dict, side: str, games: list[dict]
) -> dict[str, float]:
    """Compute the home or away team's form before ``fixture``, excluding the fixture's game_id."""
    team = fixture[f"{side}_team"]

    def sort_key(game: dict) -> tuple:
        day = game["gameday"]
        return game["season"], day is None, day, game["week"], game["game_id"]

    history = [
        game
        for game in sorted(games, key=sort_key)
        if team in (game["home_team"], game["away_team"])
        and sort_key(game) < sort_key(fixture)
        and game["game_id"] != fixture["game_id"]
    ]
    scores = [
        (game["home_score"], game["away_score"])[
            :: 1 if game["home_team"] == team else -1
        ]
        for game in history
    ]

    def compute_averages(window: list[tuple[int, int]]) -> tuple[float, float, float]:
        if not window:
            return 0.5, 0.0, 0.0
        scored, allowed = np.array(window).T
        return np.mean(scored > allowed), scored.mean(), allowed.mean()

    win_pct, scored, allowed = compute_averages(scores)
    recent_win_pct, recent_scored, recent_allowed = compute_averages(scores[-3:])
    wins = sum(points_for > points_against for points_for, points_against in scores)
    game_dates = (fixture["gameday"], history[-1]["gameday"] if history else None)
    return {
        "games_played_before": len(scores),
        "cum_wins_before": wins,
        "cum_losses_before": len(scores) - wins,
        "pregame_win_pct": win_pct,
        "pregame_points_for_pg": scored,
        "pregame_points_against_pg": allowed,
        "pregame_point_diff_pg": scored - allowed,
        "pregame_last3_win_pct": recent_win_pct,
        "pregame_last3_point_diff_pg": recent_scored - recent_allowed,
        "days_rest_calc": (
            (game_dates[0] - game_dates[1]).days if all(game_dates) else 7
        ),
    }


def with_form(fixture: dict, games: list[dict]) -> dict:
    """Return a copy of ``fixture`` with both teams' form features and their differences."""
    row = dict(fixture)
    for side in ("home", "away"):
        row |= {
            f"{side}_{name}": value
            for name, value in compute_pregame_form(row, side, games).items()
        }
    return row | {
        diff_col: row[f"home_{feature}"] - row[f"away_{feature}"]
        for diff_col, feature in MATCHUP_DIFFERENCES.items()
    }
