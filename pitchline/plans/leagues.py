"""League seasons: clubs' form, gaps in the fixture list and title chances."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchline.functions import points
from pitchline.operators.graph import strongly_connected_components
from pitchline.operators.seasons import club_sides
from pitchline.plans.seasons import GROUP, LABELLED_MATCHES_SQL, labelled_matches
from pitchline.session import checkpointed
from pitchline.sources.tables import Tables

# Points of the home and the away club for a home win, a draw and an away win.
_HOME_POINTS = np.array([3, 1, 0])
_AWAY_POINTS = np.array([0, 1, 3])


def league_matches(match_result: DataFrame, competition: DataFrame) -> DataFrame:
    """Current matches of league seasons; cups and international tournaments are left out."""
    return labelled_matches(match_result, competition.where(F.col("kind") == "LEGA"))


def club_season_form(match_result: DataFrame, competition: DataFrame, matches: int = 10) -> DataFrame:
    """Points per game at home and away over each club's last ``matches`` matches of a season.

    One row per club, season and match, over all competitions. A mean is null
    while the window holds no match of its kind.
    """
    played = labelled_matches(match_result, competition).where(F.col("home_team") != F.col("away_team"))
    season = Window.partitionBy("team", "season").orderBy("match_date", "home_team")
    recent, gained = season.rowsBetween(1 - matches, Window.currentRow), points(F.col("scored"), F.col("conceded"))
    return club_sides(played, ["season"]).select(
        "team", "season", F.row_number().over(season).alias("match_no"), "match_date",
        F.count_if("is_home").over(recent).cast("int").alias("home_matches"),
        F.count_if(~F.col("is_home")).over(recent).cast("int").alias("away_matches"),
        F.avg(F.when(F.col("is_home"), gained)).over(recent).alias("home_points_per_game"),
        F.avg(F.when(~F.col("is_home"), gained)).over(recent).alias("away_points_per_game"))


def fixture_gaps(match_result: DataFrame, competition: DataFrame) -> DataFrame:
    """Fixtures of a league season that were not played exactly once, with how often they were.

    Every club that hosted a match of the season should host each of the
    others once. A club has as many fixtures as opponents, so the expected
    list is about as long as the list of matches.
    """
    played = league_matches(match_result, competition).groupBy(*GROUP, "home_team", "away_team").agg(
        F.count("*").alias("matches"))
    hosts = played.select(*GROUP, "home_team").distinct()
    fixtures = hosts.join(hosts.withColumnRenamed("home_team", "away_team"), GROUP).where("home_team != away_team")
    counted = fixtures.join(played, [*GROUP, "home_team", "away_team"], "left").fillna(0, ["matches"])
    return counted.where(F.col("matches") != 1)


def _play_out(matches: pd.DataFrame, runs: int, block: int = 1000) -> pd.DataFrame:
    """Title chances of one league season's clubs, from ``runs`` random endings of its open matches."""
    matches = matches.sort_values(["match_date", "home_team"])
    clubs, index = np.unique(matches[["home_team", "away_team"]].to_numpy(str).T, return_inverse=True)
    home, away = index.reshape(2, -1)
    is_open = matches["is_open"].to_numpy(bool)
    result = 1 - np.sign(matches["home_score"].to_numpy(int) - matches["away_score"].to_numpy(int))
    done = result[~is_open]
    have = np.bincount(home[~is_open], _HOME_POINTS[done], len(clubs)) + np.bincount(
        away[~is_open], _AWAY_POINTS[done], len(clubs))
    hosts, guests = np.eye(len(clubs))[home[is_open]], np.eye(len(clubs))[away[is_open]]
    shares = np.bincount(done, minlength=3) / len(done)
    rng = np.random.default_rng(zlib.crc32("\n".join(clubs).encode()))
    titles = np.zeros(len(clubs))
    for start in range(0, runs, block):
        ends = rng.choice(3, (min(block, runs - start), is_open.sum()), p=shares)
        total = have + _HOME_POINTS[ends] @ hosts + _AWAY_POINTS[ends] @ guests
        first = total == total.max(axis=1, keepdims=True)
        titles += (first / first.sum(axis=1, keepdims=True)).sum(axis=0)
    return pd.DataFrame({"team": clubs, "points": have.astype(int),
                         "open_matches": (hosts + guests).sum(axis=0).astype(int), "title_chance": titles / runs})


def title_chances(match_result: DataFrame, competition: DataFrame, runs: int = 20_000) -> DataFrame:
    """Each club's chance at New Year of winning its league season.

    Matches from 1 January on are open. They are played out ``runs`` times at
    random, with the shares of home wins, draws and away wins seen so far;
    clubs level at the top share a title. The standard error of a chance is at
    most 0.5 / sqrt(runs), so 0.0035 by default. Leagues are independent, and
    each is one task's work; those without a played match are left out.
    """
    matches = league_matches(match_result, competition).where("home_team != away_team")
    matches = matches.withColumn("is_open", F.year("match_date") > F.col("season"))
    schema = "zone_name string, division smallint, season int, team string, points long, open_matches long, title_chance double"

    def chances(group: tuple, season: pd.DataFrame) -> pd.DataFrame:
        if season["is_open"].all():
            return pd.DataFrame(columns=[*GROUP, "team", "points", "open_matches", "title_chance"])
        return _play_out(season, runs).assign(**dict(zip(GROUP, group)))

    return matches.groupBy(*GROUP).applyInPandas(chances, schema)


# ---------------------------------------------------------------- jobs

def mutual_win_groups(match_result: DataFrame, competition: DataFrame) -> DataFrame:
    """Clubs of a season that all beat one another, directly or through a chain of wins: (season, team, component, size).

    All competitions of a season count together. ``component`` is the smallest
    club name of the group; a club that shares wins both ways with nobody is a
    group of its own.
    """
    played = labelled_matches(match_result, competition)
    club = lambda c: F.struct("season", F.col(c).alias("team"))
    sides = checkpointed(played.select(club("home_team").alias("home"), club("away_team").alias("away"),
                                       F.sign(F.col("home_score") - F.col("away_score")).alias("lead")))
    wins = sides.where("lead <> 0").select(F.when(F.col("lead") > 0, F.col("home")).otherwise(F.col("away")).alias("src"),
                                           F.when(F.col("lead") > 0, F.col("away")).otherwise(F.col("home")).alias("dst"))
    clubs = sides.select(F.explode(F.array("home", "away")).alias("node"))
    groups = checkpointed(strongly_connected_components(wins, clubs))
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    return groups.join(sizes, "component").select("node.season", "node.team", F.col("component.team").alias("component"), "size")


def mutual_win_groups_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return mutual_win_groups(t.match_result, t.competition)


def club_season_form_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return club_season_form(t.match_result, t.competition)


def fixture_gaps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return fixture_gaps(t.match_result, t.competition)


def title_chances_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return title_chances(t.match_result, t.competition)


# ---------------------------------------------------------------- result SQL
# DuckDB SQL for the default parameters; tables are views under their names.

CLUB_SEASON_FORM_SQL = f"""
WITH m AS (SELECT * FROM ({LABELLED_MATCHES_SQL}) WHERE season IS NOT NULL AND home_team <> away_team),
s AS (
  SELECT home_team AS team, season, match_date, home_team, true AS at_home,
         CASE WHEN home_score > away_score THEN 3 WHEN home_score = away_score THEN 1 ELSE 0 END AS pts FROM m
  UNION ALL
  SELECT away_team, season, match_date, home_team, false,
         CASE WHEN home_score < away_score THEN 3 WHEN home_score = away_score THEN 1 ELSE 0 END FROM m)
SELECT team, season, CAST(row_number() OVER (PARTITION BY team, season ORDER BY match_date, home_team) AS INT) AS match_no,
       match_date, CAST(count(*) FILTER (at_home) OVER w AS INT) AS home_matches,
       CAST(count(*) FILTER (NOT at_home) OVER w AS INT) AS away_matches,
       avg(pts) FILTER (at_home) OVER w AS home_points_per_game,
       avg(pts) FILTER (NOT at_home) OVER w AS away_points_per_game
FROM s WINDOW w AS (PARTITION BY team, season ORDER BY match_date, home_team ROWS 9 PRECEDING)"""

FIXTURE_GAPS_SQL = f"""
WITH m AS (
  SELECT * FROM ({LABELLED_MATCHES_SQL}) WHERE season IS NOT NULL
    AND (zone_name, division) IN (SELECT (zone_name, division) FROM competition WHERE kind = 'LEGA')),
h AS (SELECT DISTINCT zone_name, division, season, home_team FROM m)
SELECT a.zone_name, a.division, a.season, a.home_team, b.home_team AS away_team, count(m.home_team) AS matches
FROM h a JOIN h b ON a.zone_name = b.zone_name AND a.division = b.division AND a.season = b.season
  AND a.home_team <> b.home_team
LEFT JOIN m ON m.zone_name = a.zone_name AND m.division = a.division AND m.season = a.season
  AND m.home_team = a.home_team AND m.away_team = b.home_team
GROUP BY ALL HAVING count(m.home_team) <> 1"""
