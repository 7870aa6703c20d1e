"""DuckDB SQL for evaluating external model forecasts."""

from matchform.plans.tables_sql import GAMES_SQL, over

SPLIT_EXPR = "CASE WHEN season <= 2021 THEN 'train' WHEN season = 2022 THEN 'validation' ELSE 'test' END"

GRADED_FORECASTS_SQL = over(
    f"""
    SELECT model, game_id, forecast_id, {SPLIT_EXPR} AS split, home_win AS label, probability,
           CAST(probability >= 0.5 AS INTEGER) AS prediction
    FROM forecasts JOIN games USING (season, week, home_team, away_team)
    WHERE probability BETWEEN 0 AND 1 AND week >= 3 AND issued_at < gameday
    QUALIFY row_number() OVER (
        PARTITION BY model, game_id ORDER BY issued_at DESC, forecast_id DESC) = 1
    """,
    games=GAMES_SQL,
)


def with_graded_ctes(query: str, **extra_ctes: str) -> str:
    """Prepend the ``games``, ``graded`` and ``test`` CTEs and any ``extra_ctes`` to ``query``."""
    test_sql = "SELECT * FROM graded WHERE split = 'test'"
    return over(
        query, games=GAMES_SQL, graded=GRADED_FORECASTS_SQL, test=test_sql, **extra_ctes
    )


def build_auc_sql(
    table: str, group_keys: str, score: str = "probability", label: str = "label"
) -> str:
    """Build SQL for AUC per group from the positives' mid-rank sum (Mann-Whitney statistic)."""
    return f"""
    SELECT {group_keys},
           count({score}) FILTER ({label} = 1) AS positives_n,
           count({score}) FILTER ({label} = 0) AS negatives_n,
           (sum(midrank) FILTER ({label} = 1 AND {score} IS NOT NULL)
               - positives_n * (positives_n + 1) / 2) / nullif(positives_n * negatives_n, 0) AS auc
    FROM (
        SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS midrank
        FROM {table} WINDOW by_score AS (PARTITION BY {group_keys} ORDER BY {score} NULLS LAST)
    ) GROUP BY {group_keys}
    """


FORECAST_ACCURACY_SQL = with_graded_ctes("""
SELECT model, split, count(*) AS games_n, count(*) FILTER (prediction = label) AS correct_n,
       correct_n / games_n AS accuracy, avg((probability - label) ** 2) AS brier,
       avg(-ln(greatest(if(label = 1, probability, 1 - probability), 1e-15))) AS log_loss
FROM graded GROUP BY model, split
""")

FORECAST_CALIBRATION_SQL = with_graded_ctes("""
SELECT model, split, CAST(least(floor(10 * probability), 9) AS INTEGER) AS bin_no,
       count(*) AS games_n, avg(probability) AS mean_probability, avg(label) AS home_win_rate
FROM graded GROUP BY ALL
""")

ROC_AUC_SQL = with_graded_ctes(build_auc_sql("graded", "model, split"))

ROC_CURVE_SQL = with_graded_ctes(
    """
    SELECT *, fp / nullif(max(fp) OVER (PARTITION BY model), 0) AS fpr,
              tp / nullif(max(tp) OVER (PARTITION BY model), 0) AS tpr
    FROM (
        SELECT model, row_number() OVER (PARTITION BY model ORDER BY threshold DESC) AS point_no,
               threshold, fp, tp
        FROM corners
        UNION SELECT model, 0, NULL, 0, 0 FROM corners
    )
    """,
    candidates="""
    SELECT DISTINCT model, probability AS threshold,
           count(*) FILTER (label = 0) OVER at_least AS fp,
           count(*) FILTER (label = 1) OVER at_least AS tp
    FROM test WINDOW at_least AS (PARTITION BY model ORDER BY probability DESC)
    """,
    corners="""
    SELECT * FROM candidates WINDOW curve AS (PARTITION BY model ORDER BY threshold)
    QUALIFY (lag(fp) OVER curve + lead(fp) OVER curve = 2 * fp
         AND lag(tp) OVER curve + lead(tp) OVER curve = 2 * tp) IS NOT TRUE
    """,
)

CONFUSION_MATRIX_SQL = with_graded_ctes("""
SELECT model, cell[1] AS label, cell[2] AS prediction,
       count(*) FILTER ([actual, predicted] = cell) AS games_n
FROM (
    SELECT model, label AS actual, prediction AS predicted,
           unnest([[0, 0], [0, 1], [1, 0], [1, 1]]) AS cell
    FROM test
) GROUP BY model, cell
""")

CLASSIFICATION_REPORT_SQL = with_graded_ctes(
    """
    SELECT model, CAST(class AS VARCHAR) AS row_name,
           p AS precision_score, r AS recall_score, f AS f1_score, n AS support
    FROM classes
    UNION ALL
    SELECT model, 'accuracy', NULL, NULL, sum(hits) / sum(n), CAST(sum(n) AS BIGINT)
    FROM classes GROUP BY model
    UNION ALL
    SELECT model, 'macro avg', avg(p), avg(r), avg(f), CAST(sum(n) AS BIGINT)
    FROM classes GROUP BY model
    UNION ALL
    SELECT model, 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n),
           CAST(sum(n) AS BIGINT)
    FROM classes GROUP BY model
    """,
    classes="""
    SELECT model, class, count(*) FILTER (label = class) AS n,
           count(*) FILTER (label = class AND prediction = class) AS hits,
           if(hits = 0, 0, hits / count(*) FILTER (prediction = class)) AS p,
           if(hits = 0, 0, hits / n) AS r,
           if(hits = 0, 0, 2 * p * r / (p + r)) AS f
    FROM (SELECT *, unnest([0, 1]) AS class FROM test) GROUP BY model, class
    """,
)

SELECTED_PREDICTIONS_SQL = with_graded_ctes(
    """
    SELECT model, game_id, label, probability, prediction, auc AS validation_auc
    FROM test JOIN best USING (model)
    """,
    aucs=build_auc_sql("graded", "model, split"),
    best="""
    SELECT model, auc FROM aucs WHERE split = 'validation' AND auc IS NOT NULL
    ORDER BY auc DESC, model LIMIT 1
    """,
)

TUNED_THRESHOLDS_SQL = with_graded_ctes(
    """
    SELECT model, threshold, validation_accuracy, count(label) AS test_n,
           avg(CAST((probability >= threshold) = (label = 1) AS INTEGER)) AS test_accuracy,
           avg(CAST(prediction = label AS INTEGER)) AS default_test_accuracy
    FROM best LEFT JOIN test USING (model) GROUP BY ALL
    """,
    validation="SELECT * FROM graded WHERE split = 'validation'",
    candidates="SELECT DISTINCT model, unnest([probability, 0.5]) AS threshold FROM validation",
    best="""
    SELECT model, threshold,
           count(*) FILTER ((probability >= threshold) = (label = 1)) / count(*)
               AS validation_accuracy
    FROM candidates JOIN validation USING (model) GROUP BY model, threshold
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY validation_accuracy DESC, threshold) = 1
    """,
)

VERSUS_MARKET_SQL = with_graded_ctes(
    """
    SELECT counts.*, own.auc AS model_auc, market.auc AS market_auc
    FROM counts JOIN own USING (model, split) JOIN market USING (model, split)
    """,
    priced="""
    SELECT graded.*, market_home_implied_prob AS price, prediction = label AS model_right,
           (price >= 0.5) = (label = 1) AS market_right
    FROM graded JOIN games USING (game_id) WHERE price IS NOT NULL
    """,
    counts="""
    SELECT model, split, count(*) AS games_n,
           count(*) FILTER (model_right AND market_right) AS both_right_n,
           count(*) FILTER (model_right > market_right) AS model_only_n,
           count(*) FILTER (model_right < market_right) AS market_only_n,
           count(*) FILTER (NOT (model_right OR market_right)) AS both_wrong_n
    FROM priced GROUP BY model, split
    """,
    own=build_auc_sql("priced", "model, split"),
    market=build_auc_sql("priced", "model, split", score="price"),
)

BETTING_BACKTEST_SQL = with_graded_ctes(
    """
    SELECT model, season, sum(games_n)::BIGINT AS games_n, sum(bets_n)::BIGINT AS bets_n,
           sum(won_n)::BIGINT AS won_n, sum(lost_n)::BIGINT AS lost_n, sum(gain) AS profit,
           sum(gain) / nullif(sum(bets_n), 0) AS roi, max(peak - balance) AS max_drawdown
    FROM (
        SELECT *, greatest(0, max(balance) OVER so_far) AS peak
        FROM days WINDOW so_far AS (PARTITION BY model, season ORDER BY gameday)
    ) GROUP BY model, season
    """,
    offers="""
    SELECT model, season, gameday, game_id,
           unnest([probability - market_home_implied_prob,
                   1 - probability - market_away_implied_prob]) > 1e-9 AS is_bet,
           unnest([home_moneyline, away_moneyline]) AS line,
           unnest([home_score::BIGINT - away_score, away_score::BIGINT - home_score]) AS margin
    FROM graded JOIN games USING (game_id)
    """,
    days="""
    SELECT model, season, gameday, count(DISTINCT game_id) AS games_n,
           count(*) FILTER (is_bet) AS bets_n, count(*) FILTER (is_bet AND margin > 0) AS won_n,
           count(*) FILTER (is_bet AND margin < 0) AS lost_n,
           sum(if(is_bet AND margin > 0, if(line > 0, line / 100, -100 / line), 0))
               - lost_n AS gain,
           sum(gain) OVER (PARTITION BY model, season ORDER BY gameday) AS balance
    FROM offers GROUP BY model, season, gameday
    """,
)
