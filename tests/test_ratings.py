import pytest

from matchform.operators.elo import elo_ratings
from matchform.operators.margins import margin_ratings
from matchform.plans import form, inputs
from matchform.schemas import GAMES
from tests import brute_force
from tests.compare import assert_same_rows
from tests.made_up import THREE_TEAM_SCHEDULE, build_games_df, make_schedule_row


@pytest.fixture(scope="module")
def games(spark, awkward_folder):
    return inputs.stage_games(spark, awkward_folder, GAMES)


def test_elo_matches_brute_force(spark, small_folder):
    expected = brute_force.compute_elo_ratings(
        inputs.games(spark, small_folder).toPandas()
    )

    assert_same_rows(form.elo_ratings(spark, small_folder), expected)


def test_elo_matches_brute_force_on_edge_cases_with_idle_teams(games):
    recent_games = games.where("season >= 2022")

    assert_same_rows(
        elo_ratings(recent_games),
        brute_force.compute_elo_ratings(recent_games.toPandas()),
    )


def test_elo_applies_mean_rating_change_per_week(spark):
    first_week = [
        make_schedule_row(2020, 1, None, home, "POOL", (1, 0))
        for home in ("AAA", "BBB", "CCC")
    ]
    games = build_games_df(
        spark, [*first_week, make_schedule_row(2020, 2, None, "AAA", "POOL", (1, 1))]
    )

    second_week = elo_ratings(games).where("game_id = '2020_W02_POOL_at_AAA'").first()

    assert (second_week.home_rating, second_week.away_rating) == (1510, 1490)


def test_margin_ratings_match_direct_solution(spark, small_folder):
    expected = brute_force.compute_margin_ratings(
        inputs.games(spark, small_folder).toPandas()
    )

    assert_same_rows(form.margin_ratings(spark, small_folder), expected, tolerance=1e-4)


def test_margin_ratings_match_direct_solution_on_edge_cases(games):
    expected = brute_force.compute_margin_ratings(games.toPandas())

    assert_same_rows(margin_ratings(games), expected, tolerance=1e-4)


def test_margin_ratings_are_zero_when_all_games_are_tied(spark):
    games = build_games_df(
        spark, [make_schedule_row(2020, 1, None, "AAA", "BBB", (3, 3))]
    )

    ratings = margin_ratings(games)

    assert ratings.select("rating").collect() == [(0.0,), (0.0,)]


def test_margin_ratings_raise_when_solver_does_not_converge(spark):
    with pytest.raises(RuntimeError, match="did not converge"):
        margin_ratings(build_games_df(spark, THREE_TEAM_SCHEDULE), max_iterations=1)
