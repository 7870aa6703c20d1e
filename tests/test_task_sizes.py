from matchform.operators import sizing
from matchform.operators.history import build_team_games
from matchform.operators.matchups import build_matchups
from matchform.plans import inputs
from matchform.sources.scratch import stage
from tests.compare import assert_same_rows


def test_partition_count_scales_with_game_count(spark, small_folder, monkeypatch):
    games = inputs.stage_games(spark, small_folder)
    expected = stage(build_matchups(games, build_team_games(games)))
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", games.count() // 6)

    team_games = build_team_games(games)
    matchups = build_matchups(games, team_games)

    assert min(team_games.rdd.getNumPartitions(), matchups.rdd.getNumPartitions()) >= 12
    assert_same_rows(matchups, expected, tolerance=0)
