"""Individual pipeline steps, for tracing a suspect value back to the transformation behind it.

Each query runs the same operators as the full build and stops after one step. Spark prunes
whatever that step does not need.
"""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from matchform.functions import form, market
from matchform.functions.parsing import parse_date, parse_integer_part
from matchform.ml.stages import FEATURE_VECTOR, FeaturePreparer
from matchform.operators import history, matchups
from matchform.operators.games import conform_schedule, listing_rules, meets_all
from matchform.operators.ordering import add_game_number
from matchform.operators.teams import conform_teams
from matchform.plans import inputs
from matchform.schemas import LABEL, MATCHUP_DIFFERENCES, RESULT
from matchform.seasons import SEASONS, TRAIN, in_split
from matchform.sources.raw import read_schedules, read_teams

# Source ingestion and listing validation.


def scan_schedules(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw schedule listings for the configured seasons."""
    return read_schedules(spark, folder, SEASONS)


def scan_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw team records."""
    return read_teams(spark, folder)


def normalize_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Rename team columns to their standard names, without deduplicating teams."""
    return conform_teams(read_teams(spark, folder))


def select_available(spark: SparkSession, folder: str) -> DataFrame:
    """Conform all listings to the standard schema, without filtering any rows."""
    return conform_schedule(read_schedules(spark, folder))


def filter_regular_season(spark: SparkSession, folder: str) -> DataFrame:
    """Return the regular-season listings for the configured seasons."""
    return _filter_listings_by_rules(spark, folder, "season", "game_type")


def filter_completed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listings where both scores are non-null."""
    return _filter_listings_by_rules(spark, folder, "unplayed")


def coerce_season_week(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listings with a parseable week, along with the parsed week number."""
    week_no = parse_integer_part(col("week")).alias("week_no")
    return _filter_listings_by_rules(spark, folder, "week").select(
        "listing_id", "season", "week", week_no
    )


def parse_gameday(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listing's raw gameday and its parsed date, which is null if parsing fails."""
    parsed_gameday = parse_date(col("gameday")).alias("parsed_gameday")
    return select_available(spark, folder).select(
        "listing_id", "gameday", parsed_gameday
    )


def _filter_listings_by_rules(
    spark: SparkSession, folder: str, *names: str
) -> DataFrame:
    rules = listing_rules(need_result=True)
    return select_available(spark, folder).filter(
        meets_all({name: rules[name] for name in names})
    )


# Per-game derived columns, each returned with its input columns.


def game_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return each game's key and the columns it is built from."""
    return _select_game_columns(
        spark, folder, "season", "week", "away_team", "home_team"
    )


def win_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Return each game's scores and home win flag."""
    return _select_game_columns(spark, folder, "home_score", "away_score", "home_win")


def winner_team(spark: SparkSession, folder: str) -> DataFrame:
    """Return each game's winner. Ties resolve to the away team."""
    return _select_game_columns(
        spark, folder, "home_team", "away_team", "home_win", "winner_team"
    )


def implied_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Return both moneylines and their implied probabilities."""
    implied_prob_columns = ("market_home_implied_prob", "market_away_implied_prob")
    return _select_game_columns(
        spark, folder, "home_moneyline", "away_moneyline", *implied_prob_columns
    )


def market_probability_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the home-minus-away difference in implied probability."""
    implied_prob_columns = ("market_home_implied_prob", "market_away_implied_prob")
    return _select_game_columns(
        spark, folder, *implied_prob_columns, "market_implied_prob_diff"
    )


def scheduled_rest_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the home-minus-away difference in reported rest days."""
    return _select_game_columns(
        spark, folder, "home_rest", "away_rest", "sched_rest_diff"
    )


def spread_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Return each game's spread and the bucket used to aggregate it."""
    bucket = market.spread_bucket(col("spread_line"))
    return _select_game_columns(spark, folder, "spread_line").withColumn(
        "spread_bucket", bucket
    )


def _select_game_columns(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return inputs.games(spark, folder).select("game_id", *columns)


# Team history features.


def stack_sides(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot each game into one row per team, before form features are added."""
    return history.stack_sides(inputs.games(spark, folder))


def order_by_team(spark: SparkSession, folder: str) -> DataFrame:
    """Number each team's games in chronological order."""
    sides_df = history.stack_sides(inputs.stage_games(spark, folder))
    return add_game_number(sides_df, "team_id", "team_game_no")


def prior_game_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's cumulative game count before each game."""
    return _select_form_columns(spark, folder, "games_played_before")


def prior_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's cumulative wins before each game."""
    return _select_form_columns(spark, folder, "cum_wins_before")


def prior_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's cumulative losses before each game. Ties count as losses."""
    return _select_form_columns(spark, folder, "cum_losses_before")


def prior_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's cumulative points scored and allowed before each game."""
    return _select_form_columns(
        spark, folder, "cum_points_for_before", "cum_points_against_before"
    )


def prior_win_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's win rate over all prior games."""
    return _select_form_columns(spark, folder, "pregame_win_pct")


def prior_points_per_game(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's mean points scored and allowed over all prior games."""
    return _select_form_columns(
        spark, folder, "pregame_points_for_pg", "pregame_points_against_pg"
    )


def prior_point_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's mean point differential over all prior games."""
    return _select_form_columns(spark, folder, "pregame_point_diff_pg")


def recent_points_per_game(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's rolling mean points scored and allowed over its previous three games."""
    mean_columns = ("pregame_last3_points_for_pg", "pregame_last3_points_against_pg")
    return _select_form_columns(spark, folder, *mean_columns)


def recent_win_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's rolling win rate over its previous three games."""
    return _select_form_columns(spark, folder, "pregame_last3_win_pct")


def recent_point_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's rolling mean point differential over its previous three games."""
    return _select_form_columns(spark, folder, "pregame_last3_point_diff_pg")


def rest_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of days since each team's previous game."""
    return _select_form_columns(spark, folder, "days_rest_calc")


def _select_form_columns(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    team_games_df = history.build_team_games(inputs.stage_games(spark, folder))
    return team_games_df.select("game_id", "team_id", "gameday", *columns)


# Matchup features and feature vector assembly.


def side_features(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot each game's two team rows into one, with ``home_`` and ``away_`` column prefixes."""
    return matchups.side_features(
        history.build_team_games(inputs.stage_games(spark, folder))
    )


def join_home_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each game's home team with its score and pregame form features."""
    return _select_side_columns(spark, folder, "home")


def join_away_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each game's away team with its score and pregame form features."""
    return _select_side_columns(spark, folder, "away")


def matchup_diffs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten home-minus-away form feature differences for each game."""
    return inputs.load_matchups(spark, folder, RESULT).select(
        "game_id", *MATCHUP_DIFFERENCES
    )


def recent_form_group(spark: SparkSession, folder: str) -> DataFrame:
    """Return each game's recent form difference and the group used to aggregate it."""
    form_diff = col("last3_point_diff_pg_diff")
    form_group = form.recent_form_group(form_diff).alias("recent_form_group")
    return inputs.load_matchups(spark, folder, RESULT).select(
        "game_id", form_diff, form_group
    )


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the random forest's exact input: the label and features, one row per vector index."""
    model_df = inputs.load_compact_model_frame(spark, folder)
    fitted_preparer = FeaturePreparer().fit(model_df.filter(in_split(TRAIN)))
    exploded_features = posexplode(vector_to_array(col(FEATURE_VECTOR))).alias(
        "slot", "value"
    )
    return fitted_preparer.transform(model_df).select(
        "game_id", "split", LABEL, exploded_features
    )


def _select_side_columns(spark: SparkSession, folder: str, side: str) -> DataFrame:
    matchups_df = inputs.load_matchups(spark, folder, RESULT)
    return matchups_df.select("game_id", matchups_df.colRegex(f"`{side}_.*`"))
