"""Learned models: match outcome probabilities and player market values (Spark ML)."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchline.functions import points
from pitchline.operators.seasons import club_sides
from pitchline.plans.matches import played_matches
from pitchline.plans.players import DEFAULT_AS_OF, age_at, distinct_players, player_career_totals
from pitchline.session import run_dir, shared_dir
from pitchline.sources.tables import Tables

# Share of the matches that are played before the default cutoff.
TRAINING_SHARE = 0.8
FORM = ["n", "ppg", "gd", "gf", "recent"]


def club_form_before(matches: DataFrame) -> DataFrame:
    """For every club and match, its record from matches on earlier days only.

    (match_date, home_team, team, n, ppg, gd, gf, recent, is_home): games
    played, points and goal difference per game, goals per game, and points
    per game over the 35 days before the match day. The windows are
    partitioned by club and bounded to strictly earlier days, so no result
    of the match day itself leaks into its features.
    """
    s = (club_sides(matches).withColumn("day", F.unix_date("match_date"))
         .withColumn("pts", points(F.col("scored"), F.col("conceded")))
         .withColumn("gdiff", F.col("scored") - F.col("conceded")))
    before = Window.partitionBy("team").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    lately = Window.partitionBy("team").orderBy("day").rangeBetween(-35, -1)
    s = s.withColumn("n", F.count("*").over(before))
    s = (s.withColumn("ppg", F.coalesce(F.sum("pts").over(before) / F.col("n"), F.lit(0.0)))
         .withColumn("gd", F.coalesce(F.sum("gdiff").over(before) / F.col("n"), F.lit(0.0)))
         .withColumn("gf", F.coalesce(F.sum("scored").over(before) / F.col("n"), F.lit(0.0)))
         .withColumn("recent", F.coalesce(F.avg("pts").over(lately), F.lit(0.0))))
    return s.select("match_date", "home_team", "team", *FORM, "is_home")


def match_features(match_result: DataFrame) -> DataFrame:
    """Current matches (no self-matches) with both clubs' form before the match and the outcome."""
    m = played_matches(match_result)
    f = club_form_before(m)
    home = f.where("is_home").select("match_date", "home_team", *[F.col(c).alias(f"h_{c}") for c in FORM])
    away = f.where("NOT is_home").select("match_date", "home_team", *[F.col(c).alias(f"a_{c}") for c in FORM])
    label = (F.when(F.col("home_score") > F.col("away_score"), 0.0)
             .when(F.col("home_score") == F.col("away_score"), 1.0).otherwise(2.0))
    return (m.select("match_date", "home_team", label.alias("label"))
            .join(home, ["match_date", "home_team"]).join(away, ["match_date", "home_team"])
            .withColumn("h_n", F.log1p("h_n")).withColumn("a_n", F.log1p("a_n")))


def train_outcome_model(features: DataFrame) -> PipelineModel:
    cols = [f"h_{c}" for c in FORM] + [f"a_{c}" for c in FORM]
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="x"),
        LogisticRegression(featuresCol="x", labelCol="label", family="multinomial",
                           regParam=0.01, maxIter=100)])
    return pipe.fit(features)


def default_cutoff(matches: DataFrame) -> dt.date:
    """The first match day before which at least ``TRAINING_SHARE`` of the matches were played.

    If there is none, because most matches share the last day, it is that day.
    """
    # One row per day, so one task is enough.
    days = matches.groupBy("match_date").agg(F.count("*").alias("n"))
    total, before = F.sum("n").over(Window.partitionBy()), F.sum("n").over(Window.orderBy("match_date")) - F.col("n")
    enough = days.select("match_date", (before >= TRAINING_SHARE * total).alias("enough"))
    first = enough.agg(F.coalesce(F.min(F.when(F.col("enough"), F.col("match_date"))), F.max("match_date"))).first()
    return first[0]


def match_outcome_model(match_result: DataFrame, cutoff: dt.date | None = None,
                        model_dir: str | None = None) -> DataFrame:
    """Probabilities of home win, draw and away win for every match on or after ``cutoff``.

    By default the last fifth of the matches is scored. The model is trained only on matches before ``cutoff``; each scored
    match's features use only results from earlier days. The fitted model
    is saved with its cutoff under ``model_dir``.
    """
    shared_dir(match_result.sparkSession)
    feats = match_features(match_result).checkpoint(eager=True)
    cutoff = cutoff or default_cutoff(feats)
    train = feats.where(F.col("match_date") < F.lit(cutoff))
    model = train_outcome_model(train)
    spark = match_result.sparkSession
    model_dir = model_dir or run_dir(spark, "match_outcome_model")
    model.write().overwrite().save(os.path.join(model_dir, "model"))
    (spark.createDataFrame([(json.dumps({"cutoff": cutoff.isoformat()}),)], "meta string")
     .write.mode("overwrite").text(os.path.join(model_dir, "meta")))
    scored = model.transform(feats.where(F.col("match_date") >= F.lit(cutoff)))
    p = vector_to_array("probability")
    return scored.select("match_date", "home_team", p[0].alias("p_home"), p[1].alias("p_draw"),
                         p[2].alias("p_away"))


def player_value_model(player: DataFrame, player_stat: DataFrame,
                       as_of: dt.date = DEFAULT_AS_OF, reg: float = 0.1) -> DataFrame:
    """Market value of every player, learned where known and estimated where not.

    Features: age on ``as_of``, role (one-hot), log career totals and goals
    per period. A ridge-regularised linear regression on log market value
    is fitted to players with a known positive value; the regularisation
    keeps estimates near the typical value when the features carry little
    signal. Returns (player_id, role, age, market_value, estimated_value,
    estimated) where ``estimated`` marks players whose value was unknown.
    """
    p = (distinct_players(player).dropDuplicates(["player_id"])
         .select("player_id", "role", "market_value", age_at("birth_date", as_of).alias("age")))
    totals = player_career_totals(player_stat).drop("first_start", "last_end")
    stat_cols = ["periods", "goals", "assists", "yellow_cards", "red_cards", "goals_conceded"]
    d = p.join(totals, "player_id", "left").fillna(0, subset=stat_cols)
    for c in stat_cols:
        d = d.withColumn(f"log_{c}", F.log1p(F.col(c).cast("double")))
    d = (d.withColumn("goals_per_period",
                      F.when(F.col("periods") > 0, F.col("goals") / F.col("periods")).otherwise(0.0))
         .withColumn("role_label", F.coalesce("role", F.lit("?"))))
    shared_dir(player.sparkSession)
    d = d.checkpoint(eager=True)
    pipe = Pipeline(stages=[
        StringIndexer(inputCol="role_label", outputCol="role_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["role_ix"], outputCols=["role_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["age", "role_vec", *[f"log_{c}" for c in stat_cols], "goals_per_period"],
                        outputCol="x"),
        LinearRegression(featuresCol="x", labelCol="y", regParam=reg, standardization=True)])
    known = d.where(F.col("market_value") > 0).withColumn("y", F.log(F.col("market_value").cast("double")))
    model = pipe.fit(known)
    out = model.transform(d.withColumn("y", F.lit(0.0)))
    return out.select("player_id", "role", "age", "market_value",
                      F.exp("prediction").alias("estimated_value"),
                      F.col("market_value").isNull().alias("estimated"))


def match_outcome_model_job(spark: SparkSession, base_dir: str,
                            cutoff: dt.date | None = None) -> DataFrame:
    return match_outcome_model(Tables(spark, base_dir).match_result, cutoff)


def player_value_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return player_value_model(t.player, t.player_stat)
