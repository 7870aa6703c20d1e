from collections import Counter
from itertools import product
from math import prod

from pytest import approx

from matchform.operators.projection import project_season
from matchform.sources.literal import create_literal_dataframe
from tests.compare import assert_same_rows, get_physical_plan
from tests.made_up import build_games_df, make_schedule_row

GAME_SCHEMA = dict.fromkeys(["game_id", "home_team", "away_team"], "string")
FORECAST_SCHEMA = {**GAME_SCHEMA, "probability": "double"}
TEAM_SCHEMA = {"team_id": "string", "team_division": "string"}
DIVISIONS = {
    "A": "N",
    "B": "N",
    "C": "N",
    "OUT": "N",
    "D": "S",
    "E": "S",
    "IDLE": "S",
    "F": None,
}
RESULTS = [
    ("A", "OUT", (3, 0)),
    ("A", "POOL", (3, 0)),
    ("B", "C", (1, 0)),
    ("D", "F", (2, 2)),
]
REMAINING_GAMES = [
    ("A", "B", 0.3),
    ("C", "A", 0.8),
    ("C", "B", 0.5),
    ("C", "POOL", 0.9),
    ("D", "B", 0.4),
    ("E", "POOL", 0.6),
]


def compute_exact_probabilities():
    division_win_probs = Counter()
    for outcome in product(
        *([(home, p), (away, 1 - p)] for home, away, p in REMAINING_GAMES)
    ):
        wins = Counter(["A", "A", "B", *(winner for winner, _ in outcome)])
        for division_teams in (["A", "B", "C", "OUT"], ["D", "E"]):
            leaders = [
                team
                for team in division_teams
                if wins[team] == max(wins[t] for t in division_teams)
            ]
            division_win_probs.update(
                dict.fromkeys(leaders, prod(p for _, p in outcome) / len(leaders))
            )
    return division_win_probs


def test_division_win_probabilities_match_exact_enumeration(spark):
    games = build_games_df(
        spark, [make_schedule_row(2024, 1, None, *result) for result in RESULTS]
    )
    forecasts = create_literal_dataframe(
        spark,
        FORECAST_SCHEMA,
        [(str(n), *row) for n, row in enumerate(REMAINING_GAMES)],
    )
    teams = create_literal_dataframe(spark, TEAM_SCHEMA, DIVISIONS.items())

    projection = project_season(games, forecasts, teams)

    rows_by_team = {row.team_id: row for row in projection.collect()}
    assert set(rows_by_team) == {*DIVISIONS, "POOL"} - {"IDLE"}
    assert rows_by_team["A"][1:5] == ("N", 2, 2, approx(2.5))
    assert rows_by_team["POOL"][1:] == (None, 0, 2, approx(0.5), None)
    assert rows_by_team["OUT"][1:] == ("N", 0, 0, 0, 0)
    for team, expected_prob in compute_exact_probabilities().items():
        assert rows_by_team[team].division_win_prob == approx(expected_prob, abs=0.03)
    assert_same_rows(
        projection, project_season(games, forecasts.repartition(3), teams), 0
    )


def test_batched_trials_match_per_trial_simulation_for_large_division(spark):
    num_trials = 70
    home_teams = [f"T{n}" for n in range(9)]
    remaining_games = [(str(n), home_teams[n % 9], "POOL", 0.5) for n in range(135)]
    forecasts = create_literal_dataframe(spark, FORECAST_SCHEMA, remaining_games)
    teams = create_literal_dataframe(
        spark, TEAM_SCHEMA, [(team, "N") for team in home_teams]
    )
    games = build_games_df(
        spark, [make_schedule_row(2024, 1, None, "T0", "POOL", (1, 1))]
    )
    simulated_games = forecasts.selectExpr(
        "*", f"explode(sequence(0, {num_trials - 1})) AS trial"
    )
    home_wins = simulated_games.filter(
        f"pmod(xxhash64(xxhash64(42, game_id), trial), {2**32}) < {2**31}"
    )
    wins = Counter((row.trial, row.home_team) for row in home_wins.collect())
    expected_probs = Counter()
    for trial in range(num_trials):
        max_wins = max(wins[trial, team] for team in home_teams)
        leaders = [team for team in home_teams if wins[trial, team] == max_wins]
        expected_probs.update(dict.fromkeys(leaders, 1 / len(leaders) / num_trials))

    projection = project_season(games, forecasts, teams, num_trials)

    assert "trial#" not in get_physical_plan(projection)
    actual_probs = {row.team_id: row.division_win_prob for row in projection.collect()}
    assert [actual_probs[team] for team in home_teams] == approx(
        [expected_probs[team] for team in home_teams]
    )
