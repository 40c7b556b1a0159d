"""Referential actions: cascading renames, set-null and cascading deletes
guarded by no-action references.

Parquet has no UPDATE, DELETE or multi-table transaction, so each action
computes every affected row first, checks its guards, and only then writes
the changed tables as new snapshots in a fresh folder; a path being read is
never overwritten. A refused action writes nothing.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.functions import date_text, key_text, trim_id
from pitchline.session import run_dir
from pitchline.sources.tables import Tables

TEAM_COLUMNS = ["name", "founded", "stadium", "city", "coach_id"]


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- rename stadiums

def stadium_rename_conflicts(stadium: DataFrame, renames: DataFrame) -> DataFrame:
    """Renames that would break the stadium key: a new key taken by a stadium that
    stays, or two old keys mapped to one new key. Returns the offending new keys."""
    stays = (stadium.select("name", "city").distinct()
             .join(renames.select(F.col("old_name").alias("name"), F.col("old_city").alias("city")),
                   ["name", "city"], "left_anti"))
    taken = (renames.select(F.col("new_name").alias("name"), F.col("new_city").alias("city"))
             .join(stays, ["name", "city"], "left_semi"))
    merged = (renames.groupBy(F.col("new_name").alias("name"), F.col("new_city").alias("city"))
              .agg(F.count_distinct("old_name", "old_city").alias("n")).where("n > 1")
              .select("name", "city"))
    return taken.unionByName(merged).distinct()


def update_cascade(stadium: DataFrame, team: DataFrame, renames: DataFrame,
                   out_dir: str | None = None) -> DataFrame:
    """Rename stadium keys and carry each rename into every club playing there.

    ``renames`` holds (old_name, old_city, new_name, new_city). When a new key
    collides the whole change is refused: nothing is written and the team
    table is returned unchanged. Otherwise the renamed stadium and team
    tables are written under ``out_dir`` and the new team table is returned.
    """
    teams = team.select(*TEAM_COLUMNS).distinct()
    if stadium_rename_conflicts(stadium, renames).limit(1).count() > 0:
        return teams
    spark = team.sparkSession
    out_dir = out_dir or run_dir(spark, "update_cascade")
    r = renames.dropDuplicates(["old_name", "old_city"])
    new_stadium = (stadium.join(r, (stadium["name"] == r["old_name"]) & (stadium["city"] == r["old_city"]), "left")
                   .select(F.coalesce("new_name", "name").alias("name"),
                           F.coalesce("new_city", "city").alias("city"), "capacity"))
    new_team = (teams.join(r, (teams["stadium"] == r["old_name"]) & (teams["city"] == r["old_city"]), "left")
                .select("name", "founded", F.coalesce("new_name", "stadium").alias("stadium"),
                        F.coalesce("new_city", "city").alias("city"), "coach_id"))
    _write(new_stadium, os.path.join(out_dir, "stadium"))
    return _write(new_team, os.path.join(out_dir, "team"))


# ---------------------------------------------------------------- delete coaches

def delete_set_null(coach: DataFrame, team: DataFrame, coach_ids: DataFrame,
                    out_dir: str | None = None) -> DataFrame:
    """Delete coaches and clear the coach of every club they held.

    ``coach_ids`` has one column ``coach_id``; ids compare without trailing
    blanks. Writes the coach table without them and the team table with
    cleared ids; returns the new team table.
    """
    spark = team.sparkSession
    out_dir = out_dir or run_dir(spark, "delete_set_null")
    gone = coach_ids.select(trim_id("coach_id").alias("gone_id")).distinct()
    new_coach = (coach.withColumn("_id", trim_id("coach_id"))
                 .join(gone, F.col("_id") == F.col("gone_id"), "left_anti").drop("_id"))
    teams = team.select(*TEAM_COLUMNS).distinct()
    new_team = (teams.join(gone, trim_id("coach_id") == F.col("gone_id"), "left")
                .select("name", "founded", "stadium", "city",
                        F.when(F.col("gone_id").isNull(), F.col("coach_id")).alias("coach_id")))
    _write(new_coach, os.path.join(out_dir, "coach"))
    return _write(new_team, os.path.join(out_dir, "team"))


# ---------------------------------------------------------------- delete clubs

def _keys(cols: list[str], dates: tuple[str, ...] = ()):
    return key_text(*[date_text(c) if c in dates else F.col(c).cast("string") for c in cols])


def no_action_guard(tables: Tables | dict, team_names: DataFrame) -> DataFrame:
    """Rows that block deleting the clubs in ``team_names`` (column ``name``).

    The delete would cascade to the clubs' players, so statistics and
    rumour reports of those players block it too. Returns distinct
    (child_table, via, key_value).
    """
    t = tables if isinstance(tables, dict) else {n: tables.get(n) for n in
                                                 ("player", "player_stat", "transfer", "article", "match_result")}
    clubs = team_names.select(F.col("name").alias("_club")).distinct()
    players = (t["player"].withColumn("player_id", trim_id("player_id"))
               .join(clubs, F.col("team") == F.col("_club"), "left_semi")
               .select(F.col("player_id").alias("_pid")).distinct())

    def by_club(df, col):
        return df.join(clubs, F.col(col) == F.col("_club"), "left_semi")

    def by_player(df):
        d = df.withColumn("player_id", trim_id("player_id"))
        return d.join(players, F.col("player_id") == F.col("_pid"), "left_semi")

    art = by_club(t["article"], "team").select(
        F.lit("article").alias("child_table"), F.lit("team").alias("via"),
        F.col("article_id").cast("string").alias("key_value"))
    tr = t["transfer"].withColumn("player_id", trim_id("player_id"))
    tr_team = by_club(tr, "team").select(F.lit("transfer").alias("child_table"), F.lit("team").alias("via"),
                                         _keys(["player_id", "team"]).alias("key_value"))
    tr_player = by_player(tr).select(F.lit("transfer").alias("child_table"), F.lit("player_id").alias("via"),
                                     _keys(["player_id", "team"]).alias("key_value"))
    mkey = _keys(["match_date", "home_team"], ("match_date",))
    home = by_club(t["match_result"], "home_team").select(
        F.lit("match_result").alias("child_table"), F.lit("home_team").alias("via"), mkey.alias("key_value"))
    away = by_club(t["match_result"], "away_team").select(
        F.lit("match_result").alias("child_table"), F.lit("away_team").alias("via"), mkey.alias("key_value"))
    stats = by_player(t["player_stat"]).select(
        F.lit("player_stat").alias("child_table"), F.lit("player_id").alias("via"),
        _keys(["period_start", "player_id"], ("period_start",)).alias("key_value"))
    return art.unionByName(tr_team).unionByName(tr_player).unionByName(home) \
        .unionByName(away).unionByName(stats).distinct()


def delete_cascade(tables: Tables, team_names: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Delete clubs with their players unless something else still refers to them.

    Returns the player table after the job: without the clubs' players when
    the delete goes through (team and player tables are then written under
    ``out_dir``), unchanged when the guard finds a blocking row.
    """
    players = tables.player.withColumn("player_id", trim_id("player_id")).distinct()
    if no_action_guard(tables, team_names).limit(1).count() > 0:
        return players
    spark = players.sparkSession
    out_dir = out_dir or run_dir(spark, "delete_cascade")
    clubs = team_names.select(F.col("name").alias("_club")).distinct()
    new_team = tables.team.join(clubs, F.col("name") == F.col("_club"), "left_anti")
    kept = players.join(clubs, F.col("team") == F.col("_club"), "left_anti")
    _write(new_team, os.path.join(out_dir, "team"))
    return _write(kept, os.path.join(out_dir, "player"))


# ---------------------------------------------------------------- jobs
# Each job derives its parameter set from the tables with Spark, so the
# amount of work follows the data.

def update_cascade_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rename every stadium, appending ' Nuovo' to its name, and follow it in the clubs."""
    t = Tables(spark, base_dir)
    renames = (t.stadium.select(F.col("name").alias("old_name"), F.col("city").alias("old_city")).distinct()
               .select("old_name", "old_city", F.concat("old_name", F.lit(" Nuovo")).alias("new_name"),
                       F.col("old_city").alias("new_city")))
    return update_cascade(t.stadium, t.team, renames)


def delete_set_null_job(spark: SparkSession, base_dir: str,
                        born_before: dt.date = dt.date(1960, 1, 1)) -> DataFrame:
    """Delete the coaches born before ``born_before`` (retired) and clear their clubs."""
    t = Tables(spark, base_dir)
    ids = t.coach.where(F.col("birth_date") < F.lit(born_before)).select("coach_id")
    return delete_set_null(t.coach, t.team, ids)


def _coachless_clubs(t: Tables) -> DataFrame:
    return t.team.where(F.col("coach_id").isNull()).select("name")


def no_action_guard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blocking rows for deleting every club that has no coach."""
    t = Tables(spark, base_dir)
    return no_action_guard(t, _coachless_clubs(t))


def delete_cascade_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Try to delete every club that has no coach, with its players."""
    t = Tables(spark, base_dir)
    return delete_cascade(t, _coachless_clubs(t))


# ---------------------------------------------------------------- result SQL
# DuckDB SQL for the default parameter sets; tables are views under their names.

NO_ACTION_GUARD_SQL = """
WITH clubs AS (SELECT name FROM team WHERE coach_id IS NULL),
gone AS (SELECT DISTINCT rtrim(player_id) AS pid FROM player WHERE team IN (SELECT name FROM clubs))
SELECT DISTINCT * FROM (
  SELECT 'article' AS child_table, 'team' AS via, CAST(article_id AS VARCHAR) AS key_value
  FROM article WHERE team IN (SELECT name FROM clubs)
  UNION ALL SELECT 'transfer', 'team', rtrim(player_id) || '|' || team FROM transfer
  WHERE team IN (SELECT name FROM clubs)
  UNION ALL SELECT 'transfer', 'player_id', rtrim(player_id) || '|' || team FROM transfer
  WHERE rtrim(player_id) IN (SELECT pid FROM gone)
  UNION ALL SELECT 'match_result', 'home_team', strftime(match_date, '%Y-%m-%d') || '|' || home_team
  FROM match_result WHERE home_team IN (SELECT name FROM clubs)
  UNION ALL SELECT 'match_result', 'away_team', strftime(match_date, '%Y-%m-%d') || '|' || home_team
  FROM match_result WHERE away_team IN (SELECT name FROM clubs)
  UNION ALL SELECT 'player_stat', 'player_id', strftime(period_start, '%Y-%m-%d') || '|' || rtrim(player_id)
  FROM player_stat WHERE rtrim(player_id) IN (SELECT pid FROM gone))"""

DELETE_SET_NULL_SQL = """
SELECT DISTINCT name, founded, stadium, city,
       CASE WHEN rtrim(coach_id) IN (SELECT rtrim(coach_id) FROM coach WHERE birth_date < DATE '1960-01-01')
            THEN NULL ELSE coach_id END AS coach_id
FROM team"""

UPDATE_CASCADE_SQL = """
SELECT DISTINCT name, founded,
       CASE WHEN (stadium, city) IN (SELECT (name, city) FROM stadium) THEN stadium || ' Nuovo' ELSE stadium END AS stadium,
       city, coach_id
FROM team"""
