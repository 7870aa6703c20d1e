from pyspark.sql.functions import explode, lit, pmod, xxhash64

from matchform.operators.history import (
    compact_history,
    compact_history_before,
    stack_sides,
)
from matchform.plans import inputs
from matchform.seasons import SEASONS
from tests.compare import assert_same_rows


def test_single_window_compaction_matches_per_season_compaction(spark, awkward_folder):
    sides = stack_sides(inputs.stage_games(spark, awkward_folder))
    for df in (sides, sides.filter(pmod(xxhash64("game_id"), lit(9)) == 0)):
        exploded_df = df.withColumn("as_of", explode(lit(list(SEASONS))))

        expected = compact_history(exploded_df.filter("as_of > season"), ["as_of"])

        columns = (*sides.columns, "as_of", "carried.*")
        assert_same_rows(
            compact_history_before(df, SEASONS).select(*columns),
            expected.select(*columns),
        )
