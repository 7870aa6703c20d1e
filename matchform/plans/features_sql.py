"""DuckDB SQL for the model frame, feature preprocessing and feature profiling."""

from collections.abc import Sequence

from matchform.plans.forecasts_sql import SPLIT_EXPR, build_auc_sql
from matchform.plans.tables_sql import over, with_table_ctes
from matchform.schemas import FEATURES, LABEL

MODEL_FRAME_SQL = with_table_ctes(f"""
SELECT season, week, game_id, {SPLIT_EXPR} AS split, {LABEL}, {", ".join(FEATURES)}
FROM matchups WHERE week >= 3
""")


def _unpivot_features_sql(columns: Sequence[str]) -> str:
    values = ", ".join(f'CAST("{name}" AS DOUBLE)' for name in columns)
    return f"""
    SELECT game_id, split, {LABEL}, unnest({list(columns)}) AS feature, unnest([{values}]) AS x
    FROM frame"""


def with_feature_ctes(query: str, columns: Sequence[str] = FEATURES) -> str:
    """Prepend the model frame, unpivot, imputation, statistics and scaling CTEs to ``query``."""
    return over(
        query,
        frame=MODEL_FRAME_SQL,
        cells=_unpivot_features_sql(columns),
        filled="""
        SELECT *, median(x) FILTER (split = 'train') OVER (PARTITION BY feature) AS median,
               if(median IS NULL, NULL, coalesce(x, median)) AS imputed
        FROM cells""",
        learned="""
        SELECT feature, count(*) - count(x) AS missing_n, median(x) AS median, avg(imputed) AS mean,
               if(min(x) = max(x), 1, stddev_pop(imputed)) AS scale
        FROM filled WHERE split = 'train' GROUP BY feature""",
        scaled="""
        SELECT filled.*, (imputed - mean) / scale AS standardized
        FROM filled LEFT JOIN learned USING (feature)""",
    )


def _pivot_features_sql(value_col: str) -> str:
    return ", ".join(
        f"""max({value_col}) FILTER (feature = '{f}') AS "{f}\"""" for f in FEATURES
    )


SPLIT_SUMMARY_SQL = with_feature_ctes(f"""
SELECT split, count(*) AS rows_n, min(season) AS first_season, max(season) AS last_season,
       count(*) FILTER ({LABEL} = 1) AS home_wins_n, avg({LABEL}) AS home_win_rate,
       count(*) FILTER (game_id NOT IN (SELECT game_id FROM cells WHERE x IS NULL)) AS complete_n
FROM frame GROUP BY split
""")

MAJORITY_BASELINE_SQL = with_feature_ctes(f"""
SELECT *, (SELECT count(*) FROM frame WHERE split = 'test') AS test_n,
       (SELECT avg(CAST({LABEL} = predicted_class AS INTEGER)) FROM frame WHERE split = 'test')
           AS test_accuracy
FROM (
    SELECT avg({LABEL}) AS train_home_win_rate, if(avg({LABEL}) >= 0.5, 1, 0) AS predicted_class
    FROM frame WHERE split = 'train'
)
""")

TRAINING_STATISTICS_SQL = with_feature_ctes("SELECT * FROM learned")

IMPUTED_FEATURES_SQL = with_feature_ctes(f"""
SELECT game_id, split, {LABEL}, {_pivot_features_sql("imputed")},
       CAST(count(imputed) FILTER (x IS NULL) AS INTEGER) AS imputed_n
FROM filled GROUP BY ALL
""")

STANDARDIZED_FEATURES_SQL = with_feature_ctes(
    f"SELECT game_id, split, {LABEL}, {_pivot_features_sql('standardized')} FROM scaled GROUP BY ALL"
)

FEATURE_PROFILE_SQL = with_feature_ctes("""
WITH profile AS (
    SELECT feature, split, count(*) AS rows_n, count(*) - count(x) AS missing_n,
           min(x) AS min_value, max(x) AS max_value, avg(x) AS mean, stddev_pop(x) AS std_dev
    FROM cells GROUP BY ALL
)
SELECT p.*, (p.mean - t.mean) / t.std_dev AS mean_shift
FROM profile p
LEFT JOIN profile t ON t.feature = p.feature AND t.split = 'train' AND t.min_value < t.max_value
""")

FEATURE_CORRELATIONS_SQL = with_feature_ctes(
    """
    SELECT a.feature AS column_a, b.feature AS column_b,
           if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.imputed, b.imputed), NULL)
               AS correlation
    FROM filled a JOIN filled b ON a.game_id = b.game_id AND a.feature < b.feature
    WHERE a.split = 'train' GROUP BY ALL
    """,
    columns=[*FEATURES, LABEL],
)

FEATURE_AUC_SQL = with_feature_ctes(
    build_auc_sql("cells", "feature, split", score="x", label=LABEL)
)
