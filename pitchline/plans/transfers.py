"""Transfer-rumour analyses over the raw rumour feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchline.functions import trim_id, utc_date
from pitchline.operators.current import CURRENT_BIDS_SQL as _BIDS
from pitchline.operators.current import BID_KEY, current_bids, valid_reports
from pitchline.operators.graph import connected_components, links_through
from pitchline.schema import TRANSFER_STATUSES
from pitchline.sources.tables import Tables


def transfer_rumours(transfer: DataFrame, player: DataFrame, min_count: int = 3) -> DataFrame:
    """Players with at least ``min_count`` clubs whose current bid is still possible.

    Bids are counted per player before the join with the player table.
    """
    possible = (current_bids(transfer).where(F.col("status") == "POSSIBILE")
                .groupBy("player_id").agg(F.count("*").alias("n_transfers"))
                .where(F.col("n_transfers") >= min_count))
    names = (player.select(trim_id("player_id").alias("player_id"), "first_name", "last_name")
             .distinct())
    return possible.join(names, "player_id").select("player_id", "first_name", "last_name",
                                                    "n_transfers")


def _status_counts(bids: DataFrame) -> list:
    s = F.col("status")
    return [F.count_if(s == "POSSIBILE").alias("possible"), F.count_if(s == "FAKE").alias("fake"),
            F.count_if(s == "SALTATO").alias("fell_through"),
            F.count_if(s == "EFFETTUATO").alias("completed")]


def transfer_market_activity(transfer: DataFrame) -> DataFrame:
    """Per club: its current bids by status and the offers of its completed moves."""
    bids = current_bids(transfer)
    return bids.groupBy("team").agg(
        F.count("*").alias("players"), *_status_counts(bids),
        F.sum(F.when(F.col("status") == "EFFETTUATO", F.col("offer"))).cast("bigint").alias("completed_offer"),
        F.max("offer").alias("max_offer"))


def transfer_status_mix(transfer: DataFrame) -> DataFrame:
    """Per player: raw report volume and current bids by status."""
    reports = (transfer.select(trim_id("player_id").alias("player_id"))
               .groupBy("player_id").agg(F.count("*").alias("reports")))
    bids = current_bids(transfer)
    by_status = bids.groupBy("player_id").agg(*_status_counts(bids))
    cols = ["possible", "fake", "fell_through", "completed"]
    return (reports.join(by_status, "player_id", "left")
            .select("player_id", "reports", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in cols]))


def club_transfer_network(transfer: DataFrame) -> DataFrame:
    """Clubs grouped into networks linked by players with current bids from both."""
    bids = current_bids(transfer).select("team", "player_id")
    comp = connected_components(links_through(bids, "team", "player_id")).withColumnRenamed("node", "team")
    sizes = comp.groupBy("component").agg(F.count("*").alias("size"))
    return comp.join(sizes, "component").select("team", "component", "size")


def approx_bidding_clubs(transfer: DataFrame) -> DataFrame:
    """Number of distinct clubs linked with each player.

    Counted exactly: one row per (player, club) pair is smaller than a sketch
    per player, and no player is outside an error bound.
    """
    pairs = transfer.select(trim_id("player_id").alias("player_id"), "team").distinct()
    return pairs.groupBy("player_id").agg(F.count("team").cast("double").alias("clubs_estimate"))


def approx_offer_quantiles(transfer: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the offer per status."""
    t = transfer.where(F.col("offer").isNotNull() & F.col("status").isin(TRANSFER_STATUSES))
    q = t.groupBy("status").agg(
        F.count("*").alias("n"),
        F.percentile_approx("offer", [0.5, 0.9], accuracy).alias("q"))
    return q.select("status", "n", F.col("q")[0].cast("smallint").alias("p50"),
                    F.col("q")[1].cast("smallint").alias("p90"))


def approx_top_rumoured_players(transfer: DataFrame, share: float = 0.01) -> DataFrame:
    """Players with at least ``share`` of all rumour reports.

    Counts are exact: a grouped count combines on the map side, so even the
    most reported player never gathers in one task, and exact counts meet
    any error bound an estimate would.
    """
    counts = (transfer.select(trim_id("player_id").alias("player_id"))
              .groupBy("player_id").agg(F.count("*").alias("c")))
    total = counts.agg(F.sum("c").alias("_n"))
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col("c") >= F.col("_n") * share)
            .select("player_id", F.col("c").cast("double").alias("reports_estimate")))


def bid_status_history(transfer: DataFrame) -> DataFrame:
    """The periods in which each bid kept one status: (player_id, team, status, valid_from, valid_to, reports).

    Of reports at one moment the greatest status text counts. A period ends
    where the next begins; the last one is open and holds the current status.
    """
    reports = valid_reports(transfer).groupBy(*BID_KEY, "reported_at").agg(F.max("status").alias("status"))
    bid = Window.partitionBy(*BID_KEY)
    changed = ~F.lag("status").over(bid.orderBy("reported_at")).eqNullSafe(F.col("status"))
    numbered = reports.withColumn("changed", changed).withColumn("period", F.count_if("changed").over(bid.orderBy("reported_at")))
    periods = numbered.groupBy(*BID_KEY, "period", "status").agg(
        F.min("reported_at").alias("valid_from"), F.count("*").alias("reports"))
    return periods.select(*BID_KEY, "status", "valid_from",
                          F.lead("valid_from").over(bid.orderBy("period")).alias("valid_to"), "reports")


def bids_against_value(transfer: DataFrame, valuation: DataFrame) -> DataFrame:
    """Offers of completed moves beside the player's latest valuation up to that day.

    Bids and valuations are put in one order per player. Both are reduced
    first, to one bid a club and one valuation a day, so a much-reported
    player has few rows left. Missing and non-positive values do not count.
    """
    bids = current_bids(transfer).where(F.col("status") == "EFFETTUATO").select(
        *BID_KEY, utc_date("reported_at").alias("day"), "offer", F.lit(True).alias("is_bid"))
    values = (valuation.where(F.col("market_value") > 0)
              .groupBy(trim_id("player_id").alias("player_id"), F.col("valued_on").alias("day"))
              .agg(F.max("market_value").alias("market_value")))
    value = F.when(F.col("market_value").isNotNull(), F.struct(F.col("day").alias("valued_on"), "market_value"))
    until = Window.partitionBy("player_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = bids.unionByName(values, allowMissingColumns=True).withColumn("known", F.max(value).over(until)).where("is_bid")
    return found.select(*BID_KEY, F.col("day").alias("bid_on"), "offer", "known.valued_on", "known.market_value",
                        (F.col("offer") / F.col("known.market_value")).alias("ratio"))


# ---------------------------------------------------------------- jobs

def bid_status_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return bid_status_history(Tables(spark, base_dir).transfer)


def bids_against_value_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return bids_against_value(t.transfer, t.valuation)


def transfer_rumours_job(spark: SparkSession, base_dir: str, min_count: int = 3) -> DataFrame:
    t = Tables(spark, base_dir)
    return transfer_rumours(t.transfer, t.player, min_count)


def transfer_market_activity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return transfer_market_activity(Tables(spark, base_dir).transfer)


def transfer_status_mix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return transfer_status_mix(Tables(spark, base_dir).transfer)


def club_transfer_network_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return club_transfer_network(Tables(spark, base_dir).transfer)


def approx_bidding_clubs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_bidding_clubs(Tables(spark, base_dir).transfer)


def approx_offer_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_offer_quantiles(Tables(spark, base_dir).transfer)


def approx_top_rumoured_players_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_top_rumoured_players(Tables(spark, base_dir).transfer)


# ---------------------------------------------------------------- result SQL
# DuckDB SQL for the default parameters; tables are views under their names.

TRANSFER_RUMOURS_SQL = f"""
WITH n AS (SELECT player_id, count(*) AS n_transfers FROM ({_BIDS})
           WHERE status = 'POSSIBILE' GROUP BY player_id HAVING count(*) >= 3)
SELECT DISTINCT p.player_id, p.first_name, p.last_name, n.n_transfers
FROM n JOIN (SELECT rtrim(player_id) AS player_id, first_name, last_name FROM player) p USING (player_id)"""

_STATUS_COUNTS = """count_if(status = 'POSSIBILE') AS possible, count_if(status = 'FAKE') AS fake,
       count_if(status = 'SALTATO') AS fell_through, count_if(status = 'EFFETTUATO') AS completed"""

TRANSFER_MARKET_ACTIVITY_SQL = f"""
SELECT team, count(*) AS players, {_STATUS_COUNTS},
       CAST(sum(CASE WHEN status = 'EFFETTUATO' THEN offer END) AS BIGINT) AS completed_offer,
       max(offer) AS max_offer
FROM ({_BIDS}) GROUP BY team"""

TRANSFER_STATUS_MIX_SQL = f"""
WITH r AS (SELECT rtrim(player_id) AS player_id, count(*) AS reports FROM transfer GROUP BY 1),
b AS (SELECT player_id, {_STATUS_COUNTS} FROM ({_BIDS}) GROUP BY player_id)
SELECT r.player_id, reports, coalesce(possible, 0) AS possible, coalesce(fake, 0) AS fake,
       coalesce(fell_through, 0) AS fell_through, coalesce(completed, 0) AS completed
FROM r LEFT JOIN b USING (player_id)"""

BID_STATUS_HISTORY_SQL = """
WITH r AS (
  SELECT rtrim(player_id) AS player_id, team, reported_at, max(status) AS status FROM transfer
  WHERE status IN ('SALTATO', 'FAKE', 'POSSIBILE', 'EFFETTUATO') GROUP BY ALL),
n AS (
  SELECT *, row_number() OVER (PARTITION BY player_id, team ORDER BY reported_at)
          - row_number() OVER (PARTITION BY player_id, team, status ORDER BY reported_at) AS island FROM r),
p AS (SELECT player_id, team, status, island, min(reported_at) AS valid_from, count(*) AS reports FROM n GROUP BY ALL)
SELECT player_id, team, status, valid_from,
       lead(valid_from) OVER (PARTITION BY player_id, team ORDER BY valid_from) AS valid_to, reports
FROM p"""

BIDS_AGAINST_VALUE_SQL = f"""
WITH b AS (SELECT *, CAST(reported_at AS DATE) AS bid_on FROM ({_BIDS}) WHERE status = 'EFFETTUATO'),
v AS (SELECT rtrim(player_id) AS player_id, valued_on, max(market_value) AS market_value
      FROM valuation WHERE market_value > 0 GROUP BY ALL)
SELECT b.player_id, b.team, b.bid_on, b.offer, v.valued_on, v.market_value, b.offer / v.market_value AS ratio
FROM b ASOF LEFT JOIN v ON b.player_id = v.player_id AND b.bid_on >= v.valued_on"""
