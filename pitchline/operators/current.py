"""Current state of the two raw feeds.

Both feeds report the same key many times: a match is re-reported with a
corrected score, a bid changes status. The current row of a key is its
latest report. Picking it is a grouped ``max`` over a struct whose field
order is the tie-break order, which Spark aggregates partially on the map
side: repeated and superseded reports are folded before the shuffle, so a
hot key (a star player, a much-reported match) never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.functions import trim_id
from pitchline.schema import TRANSFER_STATUSES

MATCH_KEY = ["match_date", "home_team"]
BID_KEY = ["player_id", "team"]


def latest_per_key(df: DataFrame, key: list[str], order: list[str], rest: list[str] = ()) -> DataFrame:
    """One row per ``key``: the row greatest by ``order`` (lexicographic), then ``rest``.

    Columns not named in ``key``, ``order`` or ``rest`` are dropped.
    """
    fields = list(order) + [c for c in rest if c not in order]
    latest = df.groupBy(*key).agg(F.max(F.struct(*fields)).alias("_latest"))
    return latest.select(*key, *[F.col(f"_latest.{c}").alias(c) for c in fields])


def current_matches(match_result: DataFrame) -> DataFrame:
    """One row per played match (match_date, home_team): its latest scored report.

    Reports with a missing score never count. Ties on ``recorded_at`` go to
    the greatest home score, then away score, then away team.
    """
    scored = match_result.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    cur = latest_per_key(
        scored, MATCH_KEY,
        ["recorded_at", "home_score", "away_score", "away_team"],
        ["zone_name", "division"],
    )
    return cur.select(
        "match_date", "home_team", "away_team", "home_score", "away_score",
        "zone_name", "division", "recorded_at",
    )


def valid_reports(transfer: DataFrame) -> DataFrame:
    """Rumour reports with a known status, person ids without padding."""
    return (transfer
            .where(F.col("status").isin(TRANSFER_STATUSES))
            .withColumn("player_id", trim_id("player_id")))


def current_bids(transfer: DataFrame) -> DataFrame:
    """Each club's current bid for each player: the latest valid report of the pair.

    Ties on ``reported_at`` go to the greatest status text, then offer.
    """
    cur = latest_per_key(valid_reports(transfer), BID_KEY, ["reported_at", "status", "offer"])
    return cur.select("player_id", "team", "status", "offer", "reported_at")


# Reference SQL (DuckDB dialect) for the two current-state relations, used
# as common table expressions by the result SQL of the analyses.
CURRENT_MATCHES_SQL = """
SELECT match_date, home_team, away_team, home_score, away_score, zone_name, division, recorded_at
FROM match_result
WHERE home_score IS NOT NULL AND away_score IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY match_date, home_team
  ORDER BY recorded_at DESC, home_score DESC, away_score DESC, away_team DESC,
           zone_name DESC, division DESC) = 1
"""

CURRENT_BIDS_SQL = """
SELECT rtrim(player_id) AS player_id, team, status, offer, reported_at
FROM transfer
WHERE status IN ('SALTATO', 'FAKE', 'POSSIBILE', 'EFFETTUATO')
QUALIFY row_number() OVER (
  PARTITION BY rtrim(player_id), team
  ORDER BY reported_at DESC, status DESC, offer DESC NULLS LAST) = 1
"""
