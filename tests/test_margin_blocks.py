from matchform.operators import margins
from tests import brute_force
from tests.compare import assert_same_rows
from tests.made_up import THREE_TEAM_SCHEDULE, build_games_df, make_schedule_row


def test_ratings_match_brute_force_when_season_is_split_into_blocks(spark, monkeypatch):
    extra_rows = [
        make_schedule_row(2022, 5, None, home_team, "AAA", (n, 2))
        for n, home_team in enumerate("VWXYZ")
    ]
    games = build_games_df(spark, [*THREE_TEAM_SCHEDULE, *extra_rows])
    block_sizes, original_solve = [], margins._solve

    def solve_spy(*args):
        solution = original_solve(*args)
        block_sizes.extend(
            len(row.rating) for row in solution.where("season = 2022").collect()
        )
        return solution

    monkeypatch.setattr(margins, "SIDES_PER_BLOCK", 6)
    monkeypatch.setattr(margins, "_solve", solve_spy)
    ratings = margins.margin_ratings(games)

    assert_same_rows(
        ratings, brute_force.compute_margin_ratings(games.toPandas()), tolerance=1e-4
    )
    assert sum(block_sizes) == 8
    assert 1 < len(block_sizes) <= 3
