"""Row-level validation of feed reports: each row gets the first rule it breaks.

Used both by the batch loaders and by the streaming ingestion jobs, so a
report is judged the same way whichever path it takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.functions import trim_id
from pitchline.schema import TRANSFER_STATUSES


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose failure test is true, else null."""
    out = F.lit(None).cast("string")
    for name, failed in reversed(rules):
        out = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(out)
    return out


def _known(df: DataFrame, keys: DataFrame, left: list[str], flag: str) -> DataFrame:
    """Left-join a flag telling whether ``left`` columns are found in ``keys``."""
    k = keys.distinct().withColumn(flag, F.lit(True))
    cond = [df[a] == k[b] for a, b in zip(left, keys.columns)]
    return df.join(k, cond, "left").drop(*keys.columns)


def flag_match_reports(reports: DataFrame, team: DataFrame, competition: DataFrame) -> DataFrame:
    """Match reports with ``reason``: null_score, self_match, unknown_home_team,
    unknown_away_team or unknown_competition (null when valid)."""
    names = team.select(F.col("name").alias("_team_name"))
    comps = competition.select(F.col("zone_name").alias("_zone"), F.col("division").alias("_div"))
    d = _known(reports, names, ["home_team"], "_home_ok")
    d = _known(d, names.select(F.col("_team_name").alias("_away_name")), ["away_team"], "_away_ok")
    d = _known(d, comps, ["zone_name", "division"], "_comp_ok")
    reason = first_failure([
        ("null_score", F.col("home_score").isNull() | F.col("away_score").isNull()),
        ("self_match", F.col("home_team") == F.col("away_team")),
        ("unknown_home_team", F.col("_home_ok").isNull()),
        ("unknown_away_team", F.col("_away_ok").isNull()),
        ("unknown_competition", F.col("_comp_ok").isNull()),
    ])
    return d.withColumn("reason", reason).drop("_home_ok", "_away_ok", "_comp_ok")


def flag_transfer_reports(reports: DataFrame, player: DataFrame, team: DataFrame) -> DataFrame:
    """Rumour reports (ids unpadded) with ``reason``: bad_status, null_offer,
    unknown_player or unknown_team (null when valid).

    Players and clubs are looked up once per distinct pair, so a much-rumoured
    player is not joined report by report; only the unknown pairs, which are
    few, meet the reports.
    """
    d = reports.withColumn("player_id", trim_id("player_id"))
    pairs = _known(d.select("player_id", "team").distinct(), player.select(trim_id("player_id").alias("_pid")),
                   ["player_id"], "_player_ok")
    pairs = _known(pairs, team.select(F.col("name").alias("_team_name")), ["team"], "_team_ok")
    unknown = pairs.select(
        F.col("player_id").alias("_pid"), F.col("team").alias("_team"),
        first_failure([("unknown_player", F.col("_player_ok").isNull()),
                       ("unknown_team", F.col("_team_ok").isNull())]).alias("_unknown")).where("_unknown IS NOT NULL")
    d = d.join(unknown, d["player_id"].eqNullSafe(unknown["_pid"]) & d["team"].eqNullSafe(unknown["_team"]), "left")
    reason = first_failure([
        ("bad_status", ~F.col("status").isin(TRANSFER_STATUSES) | F.col("status").isNull()),
        ("null_offer", F.col("offer").isNull()),
    ])
    return d.withColumn("reason", F.coalesce(reason, F.col("_unknown"))).drop("_pid", "_team", "_unknown")
