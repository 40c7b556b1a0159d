"""Officiating analyses: referee workload, home results under each referee,
match crews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.functions import trim_id
from pitchline.operators.current import CURRENT_MATCHES_SQL as _CUR
from pitchline.operators.current import current_matches
from pitchline.plans.seasons import LABELLED_MATCHES_SQL, labelled_matches
from pitchline.schema import OFFICIAL_ROLES
from pitchline.sources.tables import Tables

MATCH_KEY = ["match_date", "home_team"]


def distinct_officiating(officiating: DataFrame) -> DataFrame:
    """Officiating rows with unpadded referee ids, exact repeats once."""
    return officiating.withColumn("referee_id", trim_id("referee_id")).distinct()


def _role_counts(prefix: str) -> list:
    r = F.col("role")
    return [F.count_if(r == "DIR").alias(f"{prefix}dir"), F.count_if(r == "GL").alias(f"{prefix}gl"),
            F.count_if(r == "VAR").alias(f"{prefix}var"), F.count_if(r == "QUARTO").alias(f"{prefix}quarto")]


def referee_workload(officiating: DataFrame, match_result: DataFrame,
                     competition: DataFrame) -> DataFrame:
    """Matches each official worked per season, and in which roles."""
    o = distinct_officiating(officiating)
    seasons = labelled_matches(match_result, competition).select(*MATCH_KEY, "season")
    j = o.join(seasons, MATCH_KEY)
    r = F.col("role")
    return j.groupBy("referee_id", "season").agg(
        F.count_distinct(*MATCH_KEY).alias("matches"), *_role_counts("as_"),
        F.count_if(~r.isin(OFFICIAL_ROLES) | r.isNull()).alias("other_role"))


def referee_home_win_rate(officiating: DataFrame, match_result: DataFrame) -> DataFrame:
    """Results of the matches each referee directed."""
    o = (distinct_officiating(officiating).where(F.col("role") == "DIR")
         .select("referee_id", *MATCH_KEY).distinct())
    m = current_matches(match_result).select(*MATCH_KEY, "home_score", "away_score")
    j = o.join(m, MATCH_KEY)
    h, a = F.col("home_score"), F.col("away_score")
    return (j.groupBy("referee_id").agg(
        F.count("*").alias("matches"), F.count_if(h > a).alias("home_wins"),
        F.count_if(h == a).alias("draws"), F.count_if(h < a).alias("away_wins"))
        .withColumn("home_win_rate", F.col("home_wins") / F.col("matches")))


def match_crews(officiating: DataFrame, match_result: DataFrame) -> DataFrame:
    """The officiating crew of every covered match and whether it is complete."""
    o = distinct_officiating(officiating)
    m = current_matches(match_result).select(*MATCH_KEY)
    j = o.join(m, MATCH_KEY, "left_semi")
    return (j.groupBy(*MATCH_KEY).agg(F.count_distinct("referee_id").alias("officials"),
                                      *_role_counts("n_"))
            .withColumn("complete", (F.col("n_dir") == 1) & (F.col("n_gl") >= 2)))


def referee_workload_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return referee_workload(t.officiating, t.match_result, t.competition)


def referee_home_win_rate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return referee_home_win_rate(t.officiating, t.match_result)


def match_crews_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return match_crews(t.officiating, t.match_result)


# ---------------------------------------------------------------- result SQL
# DuckDB SQL; tables are views under their names.

_OFF = "SELECT DISTINCT * REPLACE (rtrim(referee_id) AS referee_id) FROM officiating"
_ROLES = """count_if(role = 'DIR') AS {p}dir, count_if(role = 'GL') AS {p}gl,
       count_if(role = 'VAR') AS {p}var, count_if(role = 'QUARTO') AS {p}quarto"""

REFEREE_WORKLOAD_SQL = f"""
SELECT o.referee_id, l.season, count(DISTINCT (o.match_date, o.home_team)) AS matches,
       {_ROLES.format(p='as_')},
       count_if(role IS NULL OR role NOT IN ('DIR', 'GL', 'VAR', 'QUARTO')) AS other_role
FROM ({_OFF}) o JOIN (SELECT * FROM ({LABELLED_MATCHES_SQL}) WHERE season IS NOT NULL) l
  USING (match_date, home_team)
GROUP BY o.referee_id, l.season"""

REFEREE_HOME_WIN_RATE_SQL = f"""
WITH d AS (SELECT DISTINCT referee_id, match_date, home_team FROM ({_OFF}) WHERE role = 'DIR')
SELECT referee_id, count(*) AS matches, count_if(home_score > away_score) AS home_wins,
       count_if(home_score = away_score) AS draws, count_if(home_score < away_score) AS away_wins,
       count_if(home_score > away_score) / count(*) AS home_win_rate
FROM d JOIN ({_CUR}) c USING (match_date, home_team) GROUP BY referee_id"""

MATCH_CREWS_SQL = f"""
SELECT match_date, home_team, count(DISTINCT referee_id) AS officials, {_ROLES.format(p='n_')},
       (count_if(role = 'DIR') = 1 AND count_if(role = 'GL') >= 2) AS complete
FROM ({_OFF}) WHERE (match_date, home_team) IN (SELECT (match_date, home_team) FROM ({_CUR}))
GROUP BY match_date, home_team"""
