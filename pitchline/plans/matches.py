"""Analyses over all current matches: records between clubs, form, runs,
biggest wins and scorelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchline.functions import points
from pitchline.operators.current import CURRENT_MATCHES_SQL as _CUR
from pitchline.operators.current import current_matches
from pitchline.operators.ranking import top_k_with_ties
from pitchline.operators.seasons import club_sides
from pitchline.sources.tables import Tables

# Default score looked up by the scoreline lookup job.
DEFAULT_SCORE = (2, 1)


def played_matches(match_result: DataFrame) -> DataFrame:
    """Current matches between two different clubs."""
    return current_matches(match_result).where(F.col("home_team") != F.col("away_team"))


def head_to_head(match_result: DataFrame) -> DataFrame:
    """All-time record of every pair of clubs that met, the pair in name order."""
    m = played_matches(match_result)
    a_home = F.col("home_team") < F.col("away_team")
    a_goals = F.when(a_home, F.col("home_score")).otherwise(F.col("away_score"))
    b_goals = F.when(a_home, F.col("away_score")).otherwise(F.col("home_score"))
    pairs = m.select(F.least("home_team", "away_team").alias("team_a"),
                     F.greatest("home_team", "away_team").alias("team_b"),
                     a_goals.alias("ga"), b_goals.alias("gb"))
    return pairs.groupBy("team_a", "team_b").agg(
        F.count("*").alias("matches"),
        F.count_if(F.col("ga") > F.col("gb")).alias("a_wins"),
        F.count_if(F.col("ga") == F.col("gb")).alias("draws"),
        F.count_if(F.col("ga") < F.col("gb")).alias("b_wins"),
        F.sum("ga").cast("bigint").alias("a_goals"),
        F.sum("gb").cast("bigint").alias("b_goals"))


def _club_history(match_result: DataFrame) -> DataFrame:
    """One row per club and match, in a per-club window order."""
    return club_sides(played_matches(match_result))


def team_form(match_result: DataFrame, n: int = 5) -> DataFrame:
    """Points each club took from its previous ``n`` matches, before every match.

    The window is partitioned by club; a club plays at most a few matches a
    week, so one partition stays small however many seasons are stored.
    """
    h = _club_history(match_result)
    w = Window.partitionBy("team").orderBy("match_date", "home_team")
    prev = w.rowsBetween(-n, -1)
    pts = points(F.col("scored"), F.col("conceded"))
    return h.select(
        "team", "match_date", "home_team",
        F.least(F.row_number().over(w) - 1, F.lit(n)).cast("int").alias("prior"),
        F.coalesce(F.sum(pts).over(prev), F.lit(0)).cast("bigint").alias("form_points"))


def unbeaten_runs(match_result: DataFrame) -> DataFrame:
    """Each club's longest run without defeat and the dates of its earliest longest run.

    Gaps and islands: the running number of defeats identifies the run a
    non-losing match belongs to.
    """
    h = _club_history(match_result)
    w = Window.partitionBy("team").orderBy("match_date", "home_team")
    lost = (F.col("scored") < F.col("conceded")).cast("int")
    h = h.withColumn("run", F.sum(lost).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = (h.where(F.col("scored") >= F.col("conceded"))
            .groupBy("team", "run")
            .agg(F.count("*").cast("int").alias("longest"),
                 F.min(F.struct("match_date", "home_team")).alias("first"),
                 F.max(F.struct("match_date", "home_team")).alias("last")))
    best_w = Window.partitionBy("team").orderBy(F.desc("longest"), F.asc("first"))
    best = (runs.withColumn("_r", F.row_number().over(best_w)).where("_r = 1")
            .select("team", "longest", F.col("first.match_date").alias("run_start"),
                    F.col("last.match_date").alias("run_end")))
    teams = h.select("team").distinct()
    return (teams.join(best, "team", "left")
            .select("team", F.coalesce("longest", F.lit(0)).alias("longest"), "run_start", "run_end"))


def biggest_wins(match_result: DataFrame, k: int = 10) -> DataFrame:
    """Widest-margin results of each competition, ties included."""
    m = (current_matches(match_result)
         .where(F.col("home_score") != F.col("away_score"))
         .withColumn("margin", F.abs(F.col("home_score") - F.col("away_score")).cast("int")))
    top = top_k_with_ties(m, ["zone_name", "division"], "margin", k)
    return top.select("zone_name", "division", "match_date", "home_team", "away_team",
                      "home_score", "away_score", "margin", "rank")


def scoreline_frequencies(match_result: DataFrame) -> DataFrame:
    """How often each final score occurs, with its share of all current matches."""
    m = current_matches(match_result)
    freq = m.groupBy("home_score", "away_score").agg(F.count("*").alias("matches"))
    total = freq.agg(F.sum("matches").alias("_total"))
    return (freq.crossJoin(F.broadcast(total))
            .select("home_score", "away_score", "matches",
                    (F.col("matches") / F.col("_total")).alias("share")))


def scoreline_lookup(match_result: DataFrame, home_score: int, away_score: int) -> DataFrame:
    """Every current match that ended ``home_score``-``away_score``.

    Only matches with at least one report of that score can qualify, so the
    pushed-down score filter first selects candidate keys; the current
    report is then computed over those keys alone, which keeps the shuffle
    small when the feed is laid out by score.
    """
    hit = (F.col("home_score") == home_score) & (F.col("away_score") == away_score)
    keys = match_result.where(hit).select("match_date", "home_team").distinct()
    reports = match_result.join(keys, ["match_date", "home_team"], "left_semi")
    return (current_matches(reports).where(hit)
            .select("match_date", "home_team", "away_team", "zone_name", "division"))


# ---------------------------------------------------------------- jobs

def head_to_head_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return head_to_head(Tables(spark, base_dir).match_result)


def team_form_job(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    return team_form(Tables(spark, base_dir).match_result, n)


def unbeaten_runs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return unbeaten_runs(Tables(spark, base_dir).match_result)


def biggest_wins_job(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return biggest_wins(Tables(spark, base_dir).match_result, k)


def scoreline_frequencies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoreline_frequencies(Tables(spark, base_dir).match_result)


def scoreline_lookup_job(spark: SparkSession, base_dir: str, home_score: int = DEFAULT_SCORE[0],
                         away_score: int = DEFAULT_SCORE[1]) -> DataFrame:
    return scoreline_lookup(Tables(spark, base_dir).match_result, home_score, away_score)


# ---------------------------------------------------------------- result SQL
# DuckDB SQL for the default parameters; tables are views under their names.

_PLAYED = f"SELECT * FROM ({_CUR}) WHERE home_team <> away_team"
_HIST = f"""
WITH m AS ({_PLAYED}),
h AS (SELECT home_team AS team, match_date, home_team, home_score AS s, away_score AS c FROM m
      UNION ALL SELECT away_team, match_date, home_team, away_score, home_score FROM m)"""

HEAD_TO_HEAD_SQL = f"""
WITH m AS ({_PLAYED}),
p AS (SELECT least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b,
             CASE WHEN home_team < away_team THEN home_score ELSE away_score END AS ga,
             CASE WHEN home_team < away_team THEN away_score ELSE home_score END AS gb FROM m)
SELECT team_a, team_b, count(*) AS matches, count_if(ga > gb) AS a_wins,
       count_if(ga = gb) AS draws, count_if(ga < gb) AS b_wins,
       CAST(sum(ga) AS BIGINT) AS a_goals, CAST(sum(gb) AS BIGINT) AS b_goals
FROM p GROUP BY team_a, team_b"""

TEAM_FORM_SQL = f"""
{_HIST}
SELECT team, match_date, home_team,
       CAST(least(row_number() OVER w - 1, 5) AS INT) AS prior,
       CAST(coalesce(sum(CASE WHEN s > c THEN 3 WHEN s = c THEN 1 ELSE 0 END)
            OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS form_points
FROM h WINDOW w AS (PARTITION BY team ORDER BY match_date, home_team)"""

UNBEATEN_RUNS_SQL = f"""
{_HIST},
r AS (SELECT *, sum(CASE WHEN s < c THEN 1 ELSE 0 END) OVER (PARTITION BY team ORDER BY match_date, home_team
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM h),
runs AS (SELECT team, run, CAST(count(*) AS INT) AS longest,
                min(match_date) AS run_start, max(match_date) AS run_end,
                min((match_date, home_team)) AS f
         FROM r WHERE s >= c GROUP BY team, run),
best AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY team ORDER BY longest DESC, f) = 1)
SELECT t.team, coalesce(b.longest, 0) AS longest, b.run_start, b.run_end
FROM (SELECT DISTINCT team FROM h) t LEFT JOIN best b USING (team)"""

BIGGEST_WINS_SQL = f"""
WITH m AS (SELECT *, CAST(abs(home_score - away_score) AS INT) AS margin FROM ({_CUR})
           WHERE home_score <> away_score),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY zone_name, division ORDER BY margin DESC) AS INT) AS rank FROM m)
SELECT zone_name, division, match_date, home_team, away_team, home_score, away_score, margin, rank
FROM r WHERE rank <= 10"""

SCORELINE_FREQUENCIES_SQL = f"""
WITH m AS ({_CUR})
SELECT home_score, away_score, count(*) AS matches,
       count(*) / (SELECT count(*) FROM m) AS share
FROM m GROUP BY home_score, away_score"""

SCORELINE_LOOKUP_SQL = f"""
SELECT match_date, home_team, away_team, zone_name, division FROM ({_CUR})
WHERE home_score = {DEFAULT_SCORE[0]} AND away_score = {DEFAULT_SCORE[1]}"""
