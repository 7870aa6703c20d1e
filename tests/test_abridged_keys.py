from pyspark.sql.functions import expr

from matchform.operators import history
from tests.compare import assert_same_rows
from tests.made_up import build_games_df, make_schedule_row


def test_history_shuffles_only_nonstandard_game_ids_and_restores_all_ids(
    spark, monkeypatch
):
    games = build_games_df(
        spark,
        [
            make_schedule_row(2020, w, None, "AAA", "B_at_C", (w, 2))
            for w in range(1, 6)
        ],
    )
    game_id_expr = (
        "CASE week WHEN 1 THEN '' WHEN 2 THEN '=x' WHEN 3 THEN NULL ELSE game_id END"
    )
    sides = history.stack_sides(games.withColumn("game_id", expr(game_id_expr)))
    shuffled_ids = set()
    original_look_back = history.look_back

    def look_back_spy(df, *args):
        shuffled_ids.update(row.game_id for row in df.collect())
        return original_look_back(df, *args)

    monkeypatch.setattr(history, "look_back", look_back_spy)

    assert_same_rows(history.add_pregame_form(sides).select(*sides.columns), sides)
    assert shuffled_ids == {"", "=", "==x", None}
