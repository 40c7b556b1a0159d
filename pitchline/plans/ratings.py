"""Club ratings: Elo over the match history and PageRank on who beat whom."""

from __future__ import annotations

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchline.operators.graph import connected_components, pagerank
from pitchline.operators.ranking import global_rank
from pitchline.plans.matches import played_matches
from pitchline.session import checkpointed
from pitchline.sources.tables import Tables

# Python functions of this module run inside tasks; ship their code with them.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["*"]))

ELO_OUT = T.StructType([T.StructField("team", T.StringType()), T.StructField("rating", T.DoubleType()),
                        T.StructField("matches", T.LongType())])


def elo_of_group(matches: pd.DataFrame, before: pd.DataFrame, k: float, home_advantage: float) -> pd.DataFrame:
    """Sequential Elo over one season's matches of clubs that only play each other.

    ``before`` holds the clubs' ratings and match counts from earlier seasons.
    """
    matches = matches.sort_values(["match_date", "home_team"], kind="mergesort")
    rating = dict(zip(before["team"], before["rating"]))
    played = dict(zip(before["team"], before["matches"]))
    for h, a, hs, as_ in zip(matches["home_team"], matches["away_team"], matches["home_score"], matches["away_score"]):
        rh, ra = rating.get(h, 1500.0), rating.get(a, 1500.0)
        expected = 1.0 / (1.0 + 10.0 ** ((ra - rh - home_advantage) / 400.0))
        score = 1.0 if hs > as_ else 0.5 if hs == as_ else 0.0
        delta = k * (score - expected)
        rating[h], rating[a] = rh + delta, ra - delta
        played[h] = played.get(h, 0) + 1
        played[a] = played.get(a, 0) + 1
    return pd.DataFrame({"team": list(rating), "rating": list(rating.values()),
                         "matches": [played[t] for t in rating]})


def elo_ratings(match_result: DataFrame, k: float = 20.0, home_advantage: float = 0.0) -> DataFrame:
    """Elo rating of every club over all current matches, in date order.

    Elo is sequential only within a group of clubs connected by matches.
    Over one season these groups are single leagues and cups, so each
    season's groups are rated in parallel, and the ratings are carried to the
    next season. No task holds more than one group's season.
    """
    season = F.year("match_date") - F.when(F.month("match_date") < 7, 1).otherwise(0)
    m = played_matches(match_result).select("match_date", "home_team", "away_team", "home_score", "away_score",
                                            season.alias("season"))
    m = checkpointed(m)
    groups = connected_components(m.select(F.struct("season", F.col("home_team").alias("team")).alias("a"),
                                           F.struct("season", F.col("away_team").alias("team")).alias("b")))
    groups = checkpointed(groups.select("node.season", "node.team", F.col("component.team").alias("group")))
    m = checkpointed(m.join(groups.withColumnRenamed("team", "home_team"), ["season", "home_team"]))

    spark = match_result.sparkSession
    ratings = spark.createDataFrame([], ELO_OUT)
    for (year,) in sorted(m.select("season").distinct().collect()):
        playing = groups.where(F.col("season") == year).select("team", F.col("group").alias("of"))
        rated = (m.where(F.col("season") == year).groupBy("group")
                 .cogroup(ratings.join(playing, "team").groupBy("of"))
                 .applyInPandas(lambda new, old: elo_of_group(new, old, k, home_advantage), ELO_OUT))
        ratings = checkpointed(rated.unionByName(ratings.join(playing, "team", "left_anti")))
    return ratings


def team_power_rank(match_result: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of clubs on the graph of who beat whom (loser -> winner)."""
    m = played_matches(match_result)
    nodes = m.select(F.col("home_team").alias("node")).unionByName(m.select(F.col("away_team").alias("node")))
    decisive = m.where(F.col("home_score") != F.col("away_score"))
    home_won = F.col("home_score") > F.col("away_score")
    edges = (decisive.select(F.when(home_won, F.col("away_team")).otherwise(F.col("home_team")).alias("src"),
                             F.when(home_won, F.col("home_team")).otherwise(F.col("away_team")).alias("dst"))
             .groupBy("src", "dst").agg(F.count("*").cast("double").alias("weight")))
    ranks = pagerank(edges, nodes, damping)
    scores = ranks.select(F.col("node").alias("team"), "score")
    return global_rank(scores, "score").select("team", "score", "rank")


def elo_ratings_job(spark: SparkSession, base_dir: str, k: float = 20.0,
                    home_advantage: float = 0.0) -> DataFrame:
    return elo_ratings(Tables(spark, base_dir).match_result, k, home_advantage)


def team_power_rank_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return team_power_rank(Tables(spark, base_dir).match_result)
