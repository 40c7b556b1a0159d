"""Structured Streaming jobs over the match-report and rumour feeds.

Every job reads new report files with the declared schema as they arrive
and keeps its progress in a checkpoint folder, so a stopped job resumes
where it left off. No job keeps streaming state. Tables of current rows are
merged with each micro-batch. Where a result needs every report, the batch is
written to a log, and what it touches is worked out from the years of the log
that it falls in. However late or often a report arrives, the result is the
same, and a batch costs no more as the log grows older.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from pitchline.functions import trim_id, utc_date
from pitchline.operators.current import BID_KEY, MATCH_KEY, current_bids, current_matches, latest_per_key
from pitchline.operators.seasons import label_seasons
from pitchline.operators.validation import flag_match_reports, flag_transfer_reports
from pitchline.plans.seasons import GROUP, season_tables
from pitchline.schema import SCHEMAS
from pitchline.session import run_dir
from pitchline.sources.store import publish_season_tables, read_season_tables
from pitchline.sources.tables import Tables
from pitchline.streaming.keyed_table import KeyedTable


def feed_stream(spark: SparkSession, base_dir: str, name: str,
                files_per_batch: int | None = None) -> DataFrame:
    """A table's report files under ``base_dir`` as a stream with the declared schema.

    The path is a one-name glob, so it matches both a single file
    ``<name>.parquet`` and a folder of that name holding many files.
    """
    path = os.path.join(base_dir, f"{name[:-1]}[{name[-1]}].parquet")
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


class BatchLog:
    """Rows of successive micro-batches in folders ``year=<y>/batch_id=<n>``.

    A replayed batch replaces its own folders, so its rows never double. A
    reader that names years lists and reads only theirs. Rows without a year
    are filed under 0, as are all rows of a log that is only read as a whole.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, year: Column | None = None):
        self.spark, self.path, self.schema = spark, path, schema
        self.year = F.lit(0) if year is None else F.coalesce(year, F.lit(0))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        (rows.select(*self.schema.names, self.year.cast("int").alias("year"),
                     F.lit(batch_id).cast("long").alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("year", "batch_id").parquet(self.path))

    def read(self, folders: str = "year=*") -> DataFrame:
        """The rows in the folders that match a pattern, with their ``year`` and ``batch_id``."""
        full = T.StructType([*self.schema.fields, T.StructField("year", T.IntegerType()),
                             T.StructField("batch_id", T.LongType())])
        try:
            return (self.spark.read.schema(full).option("basePath", self.path)
                    .parquet(os.path.join(self.path, folders)))
        except AnalysisException:  # no such folder has been written
            return self.spark.createDataFrame([], full)

    def read_years(self, years: Iterable[int]) -> DataFrame:
        return self.read("year={" + ",".join(str(y) for y in sorted(years)) + "}")

    def years_of(self, batch_id: int) -> list[int]:
        """The years that a batch has rows of, taken from the names of its folders."""
        return sorted({year for year, _ in _folders(self.read(f"year=*/batch_id={batch_id}"))})

    def touched(self, batch_id: int, key: list[str]) -> tuple[DataFrame, DataFrame]:
        """The keys that a batch has rows of, and all rows of these keys so far.

        All rows of a key must be of one year; only the batch's years are read.
        The batch's own rows are taken as they are, and only rows of other batches
        are looked up by key. Rows with a null in their key are left out.
        """
        batch = self.read(f"year=*/batch_id={batch_id}")
        keys, rows = batch.select(*key).distinct(), batch.dropna(subset=key)
        logged = self.read_years(self.years_of(batch_id))
        if any(other != batch_id for _, other in _folders(logged)):
            others = logged.where(F.col("batch_id") != batch_id)
            rows = rows.unionByName(others.join(keys, key, "left_semi"))
        return keys, rows


def _folders(logged: DataFrame) -> set[tuple[int, int]]:
    """Year and batch of each folder ``year=<y>/batch_id=<n>`` that rows of a log are read from."""
    names = {tuple(f.split("/")[-3:-1]) for f in logged.inputFiles()}
    return {(int(year.removeprefix("year=")), int(batch.removeprefix("batch_id="))) for year, batch in names}


def _run(stream: DataFrame, update: Callable[[DataFrame, int], None], root: str, name: str) -> None:
    """Pass everything that has arrived to ``update``, batch by batch, then stop."""
    (stream.writeStream.foreachBatch(update)
     .option("checkpointLocation", os.path.join(root, "_checkpoints", name))
     .trigger(availableNow=True).start().awaitTermination())


def _fields(*columns: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in columns])


REASON = T.StructField("reason", T.StringType())


# ---------------------------------------------------------------- match reports

def _match_table(spark: SparkSession, path: str) -> KeyedTable:
    """The current matches by year, one row per (match_date, home_team)."""
    return KeyedTable(spark, path, SCHEMAS["match_result"], current_matches, F.year("match_date"))


def ingest_match_reports(stream: DataFrame, team: DataFrame, competition: DataFrame,
                         root: str) -> DataFrame:
    """Merge the match feed into the clean match table, quarantining bad reports.

    Invalid reports (missing score, club playing itself, unknown club or
    competition) go with their reason to ``root/quarantine``. After every batch
    ``root/match`` has one row per (match_date, home_team) with a valid report:
    the latest one (greatest recorded_at, then home score, away score, away
    club), whatever the batching or arrival order. Returns that table.
    """
    spark, schema = stream.sparkSession, SCHEMAS["match_result"]
    bad = BatchLog(spark, os.path.join(root, "quarantine"), T.StructType([*schema.fields, REASON]))
    clean = _match_table(spark, os.path.join(root, "match"))

    def update(batch: DataFrame, batch_id: int) -> None:
        flagged = flag_match_reports(batch, team, competition).persist(StorageLevel.MEMORY_AND_DISK)
        bad.write(flagged.where(F.col("reason").isNotNull()), batch_id)
        clean.merge(flagged.where(F.col("reason").isNull()), batch_id)
        flagged.unpersist()

    _run(stream, update, root, "match")
    return clean.read()


CREW_MEMBER = ["match_date", "home_team", "referee_id", "role"]


def live_match_crews(reports: DataFrame, officials: DataFrame, root: str) -> DataFrame:
    """Publish each match's result with its officials while both feeds stream in.

    Both feeds run as one stream, so one record of progress covers them. After
    every batch the current matches and the officials are merged into their
    tables, and the crews of the years that the batch touches are joined anew.
    Whichever side comes first waits in its table, however long, and a
    corrected score replaces the one published. ``root/crews`` has one row per
    match, official and role. Returns it.
    """
    spark = reports.sparkSession
    matches = _match_table(spark, os.path.join(root, "match"))
    crew = KeyedTable(spark, os.path.join(root, "officials"), SCHEMAS["officiating"],
                      lambda rows: rows.select(*SCHEMAS["officiating"].names).distinct(), F.year("match_date"))
    shown = SCHEMAS["match_result"].names
    published = KeyedTable(
        spark, os.path.join(root, "crews"),
        T.StructType([*(SCHEMAS["officiating"][c] for c in CREW_MEMBER),
                      *(SCHEMAS["match_result"][c] for c in ("away_team", "home_score", "away_score"))]),
        lambda rows: rows, F.year("match_date"))
    both = (reports.select(F.struct(*shown).alias("report"))
            .unionByName(officials.withColumn("referee_id", trim_id("referee_id"))
                         .select(F.struct(*SCHEMAS["officiating"].names).alias("official")),
                         allowMissingColumns=True))

    def update(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        new_reports = (batch.where("report IS NOT NULL").select("report.*")
                       .where("home_score IS NOT NULL AND away_score IS NOT NULL"))
        new_officials = batch.where("official IS NOT NULL").select("official.*")
        years = sorted({*matches.parts_of(new_reports), *crew.parts_of(new_officials)})
        matches.merge(new_reports, batch_id)
        crew.merge(new_officials, batch_id)
        published.replace(crew.read_parts(years).join(matches.read_parts(years), MATCH_KEY))
        batch.unpersist()

    _run(both, update, root, "crews")
    return published.read()


GROUP_STATE = _fields(("zone_name", T.StringType()), ("division", T.ShortType()), ("season", T.IntegerType()),
                      ("present", T.BooleanType()))


def live_standings(stream: DataFrame, competition: DataFrame, root: str) -> DataFrame:
    """Keep every competition season's league table current as reports stream in.

    After each micro-batch only the seasons in which some report ever put a
    match of the batch are recomputed, from the calendar years they cover,
    and their folders replaced. Each batch also records, per touched season,
    whether it still has matches; a season left empty by corrections is
    hidden from the returned standings, since replacing its folder with no
    rows would keep the old table. Returns the published standings.
    """
    spark = stream.sparkSession
    scored = stream.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    log = BatchLog(spark, os.path.join(root, "match"), SCHEMAS["match_result"], F.year("match_date"))
    groups = BatchLog(spark, os.path.join(root, "seasons"), GROUP_STATE)
    out = os.path.join(root, "standings")

    def update(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)
        _, reports = log.touched(batch_id, MATCH_KEY)
        touched = (label_seasons(reports, competition).where(F.col("season").isNotNull())
                   .select(*GROUP).distinct().persist(StorageLevel.MEMORY_AND_DISK))
        seasons = {r[0] for r in touched.select("season").distinct().collect()}
        matches = current_matches(log.read_years(seasons | {s + 1 for s in seasons}))
        now = (label_seasons(matches, competition).join(touched, GROUP, "left_semi")
               .persist(StorageLevel.MEMORY_AND_DISK))
        publish_season_tables(season_tables(now), out)
        filled = now.select(*GROUP).distinct().withColumn("present", F.lit(True))
        groups.write(touched.join(filled, GROUP, "left")
                     .withColumn("present", F.coalesce("present", F.lit(False))), batch_id)
        now.unpersist()
        touched.unpersist()

    _run(scored, update, root, "standings")
    none = season_tables(label_seasons(spark.createDataFrame([], SCHEMAS["match_result"]), competition))
    try:
        published = read_season_tables(spark, out, none.schema)
    except AnalysisException:  # no batch has come yet
        return none
    emptied = latest_per_key(groups.read(), GROUP, ["batch_id", "present"]).where(~F.col("present"))
    return published.join(emptied, GROUP, "left_anti")


# ---------------------------------------------------------------- rumour reports

#: Into how many parts the table of current bids is cut; a batch replaces those it has bids of.
BID_PARTS = 64


def _bid_table(spark: SparkSession, path: str) -> KeyedTable:
    """The current bids, one row per (player_id, team)."""
    return KeyedTable(spark, path, SCHEMAS["transfer"], current_bids, F.pmod(F.xxhash64(*BID_KEY), F.lit(BID_PARTS)))


def ingest_transfer_reports(stream: DataFrame, player: DataFrame, team: DataFrame,
                            root: str) -> DataFrame:
    """Merge the rumour feed into each club's current bid for each player.

    Invalid reports (unknown status, missing offer, unknown player or club)
    go with their reason to ``root/quarantine``. After every batch ``root/bids``
    has one row per player and club with a valid report. Returns that table.
    """
    spark, schema = stream.sparkSession, SCHEMAS["transfer"]
    bad = BatchLog(spark, os.path.join(root, "quarantine"), T.StructType([*schema.fields, REASON]))
    bids = _bid_table(spark, os.path.join(root, "bids"))

    def update(batch: DataFrame, batch_id: int) -> None:
        flagged = flag_transfer_reports(batch, player, team).persist(StorageLevel.MEMORY_AND_DISK)
        bad.write(flagged.where(F.col("reason").isNotNull()), batch_id)
        bids.merge(flagged.where(F.col("reason").isNull()), batch_id)
        flagged.unpersist()

    _run(stream, update, root, "bids")
    return bids.read()


def live_transfer_board(stream: DataFrame, root: str) -> DataFrame:
    """Each club's current bid for each player, from reports with a known status.

    After every batch ``root/bids`` has one row per player and club.
    """
    bids = _bid_table(stream.sparkSession, os.path.join(root, "bids"))

    def update(batch: DataFrame, batch_id: int) -> None:
        latest = current_bids(batch).persist(StorageLevel.MEMORY_AND_DISK)
        bids.merge(latest, batch_id)
        latest.unpersist()

    _run(stream, update, root, "bids")
    return bids.read()


WINDOW_KEY = ["window_start", "player_id"]
WINDOW_SCHEMA = _fields(("window_start", T.TimestampType()), ("player_id", T.StringType()), ("reports", T.LongType()),
                        ("possible", T.LongType()), ("clubs", T.LongType()))


def rumour_window_counts(stream: DataFrame, root: str) -> DataFrame:
    """Weekly (Monday 00:00 UTC) rumour volume per player, updated after each batch.

    A report counts however late it arrives, and exact repeats count once.
    Each batch counts the weeks and players it has reports of anew.
    """
    spark = stream.sparkSession
    week = F.window("reported_at", "7 days", startTime="4 days")["start"]
    reports = stream.withColumn("player_id", trim_id("player_id")).withColumn("window_start", week)
    log = BatchLog(spark, os.path.join(root, "reports"), reports.schema, F.year(utc_date("window_start")))
    counts = BatchLog(spark, os.path.join(root, "windows"), WINDOW_SCHEMA)

    def update(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)
        _, rows = log.touched(batch_id, WINDOW_KEY)
        counts.write(rows.drop("year", "batch_id").distinct().groupBy(*WINDOW_KEY).agg(
            F.count("*").alias("reports"), F.count_if(F.col("status") == "POSSIBILE").alias("possible"),
            F.size(F.collect_set("team")).cast("bigint").alias("clubs")), batch_id)

    _run(reports, update, root, "windows")
    return latest_per_key(counts.read(), WINDOW_KEY, ["batch_id"], ["reports", "possible", "clubs"]).drop("batch_id")


DAY_KEY = ["day", "player_id"]
LINK_SCHEMA = _fields(("day", T.DateType()), ("player_id", T.StringType()), ("team", T.StringType()))
ALERT_SCHEMA = _fields(("day", T.DateType()), ("player_id", T.StringType()), ("clubs", T.LongType()))


def rumour_spike_alerts(stream: DataFrame, root: str, min_clubs: int = 5) -> DataFrame:
    """Alert once per (UTC day, player) when possible-transfer reports link the
    player to at least ``min_clubs`` different clubs that day.

    ``root/alerts`` holds each alert with the clubs known when it was given;
    the returned table has the clubs known by now.
    """
    spark = stream.sparkSession
    links = BatchLog(spark, os.path.join(root, "links"), LINK_SCHEMA, F.year("day"))
    alerts = BatchLog(spark, os.path.join(root, "alerts"), ALERT_SCHEMA, F.year("day"))

    def spikes(rows: DataFrame) -> DataFrame:
        clubs = rows.select(*LINK_SCHEMA.names).distinct().groupBy(*DAY_KEY).agg(F.count("team").alias("clubs"))
        return clubs.where(F.col("clubs") >= min_clubs)

    def update(batch: DataFrame, batch_id: int) -> None:
        links.write(batch, batch_id)
        _, rows = links.touched(batch_id, DAY_KEY)
        given = alerts.read_years(links.years_of(batch_id)).where(F.col("batch_id") < batch_id)
        alerts.write(spikes(rows).join(given, DAY_KEY, "left_anti"), batch_id)

    possible = stream.where(F.col("status") == "POSSIBILE").select(
        utc_date("reported_at").alias("day"), trim_id("player_id").alias("player_id"), "team")
    _run(possible, update, root, "alerts")
    return spikes(links.read())


LATE_SCHEMA = _fields(("match_date", T.DateType()), ("home_team", T.StringType()), ("recorded_at", T.TimestampType()),
                      ("delay_days", T.IntegerType()), ("home_score", T.ShortType()), ("away_score", T.ShortType()))


def late_report_monitor(stream: DataFrame, root: str, max_delay_days: int = 2) -> DataFrame:
    """Append match reports recorded more than ``max_delay_days`` after the match
    to a monitoring table; returns that table with every report once.

    Of reports of one match and moment, the one with the greatest home score,
    then away score, is shown.
    """
    late = (stream.withColumn("delay_days", F.datediff(utc_date("recorded_at"), F.col("match_date")))
            .where(F.col("delay_days") > max_delay_days))
    log = BatchLog(stream.sparkSession, os.path.join(root, "late_reports"), LATE_SCHEMA)
    _run(late, log.write, root, "late")
    return latest_per_key(log.read(), [*MATCH_KEY, "recorded_at"], ["home_score", "away_score"],
                          ["delay_days"]).select(*LATE_SCHEMA.names)


# ---------------------------------------------------------------- score corrections

REPORT_SCHEMA = _fields(
    ("match_date", T.DateType()), ("home_team", T.StringType()), ("recorded_at", T.TimestampType()),
    ("home_score", T.ShortType()), ("away_score", T.ShortType()), ("away_team", T.StringType()))
CORRECTION_SCHEMA = _fields(
    ("match_date", T.DateType()), ("home_team", T.StringType()), ("recorded_at", T.TimestampType()),
    ("old_home", T.ShortType()), ("old_away", T.ShortType()),
    ("new_home", T.ShortType()), ("new_away", T.ShortType()))


def corrections(reports: DataFrame) -> DataFrame:
    """Reports that change their match's score, with the score they replace.

    Distinct reports of each match are ordered by time, then home score,
    away score and away club; the window is partitioned by match, and a
    match has only a handful of reports.
    """
    w = Window.partitionBy(*MATCH_KEY).orderBy("recorded_at", "home_score", "away_score", "away_team")
    r = (reports.distinct()
         .withColumn("old_home", F.lag("home_score").over(w))
         .withColumn("old_away", F.lag("away_score").over(w)))
    changed = (F.col("old_home").isNotNull()
               & ((F.col("old_home") != F.col("home_score")) | (F.col("old_away") != F.col("away_score"))))
    return r.where(changed).select(*MATCH_KEY, "recorded_at", "old_home", "old_away",
                                   F.col("home_score").alias("new_home"), F.col("away_score").alias("new_away"))


def score_correction_log(stream: DataFrame, root: str) -> DataFrame:
    """Log every report that changes a match's score, with the score it replaces.

    The result depends only on report times, not on arrival. Each micro-batch
    lists the corrections of every match it has a report of anew, with a row
    without a time for each such match; the reader keeps, per match, the list
    of the latest batch. A report arriving late therefore moves its match's
    corrections to the right place.
    """
    spark = stream.sparkSession
    scored = stream.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    reports = BatchLog(spark, os.path.join(root, "reports"), REPORT_SCHEMA, F.year("match_date"))
    log = BatchLog(spark, os.path.join(root, "corrections"), CORRECTION_SCHEMA)

    def update(batch: DataFrame, batch_id: int) -> None:
        reports.write(batch, batch_id)
        matches, rows = reports.touched(batch_id, MATCH_KEY)
        log.write(corrections(rows.drop("year", "batch_id")).unionByName(matches, allowMissingColumns=True), batch_id)

    _run(scored, update, root, "corrections")
    found = log.read()
    last = found.groupBy(*MATCH_KEY).agg(F.max("batch_id").alias("batch_id"))
    return (found.where(F.col("recorded_at").isNotNull()).join(last, [*MATCH_KEY, "batch_id"], "left_semi")
            .select(*CORRECTION_SCHEMA.names))


# ---------------------------------------------------------------- jobs

def ingest_match_reports_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return ingest_match_reports(feed_stream(spark, base_dir, "match_result"), t.team, t.competition,
                                run_dir(spark, "ingest_match_reports"))


def ingest_transfer_reports_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return ingest_transfer_reports(feed_stream(spark, base_dir, "transfer"), t.player, t.team,
                                   run_dir(spark, "ingest_transfer_reports"))


def live_match_crews_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return live_match_crews(feed_stream(spark, base_dir, "match_result"), feed_stream(spark, base_dir, "officiating"),
                            run_dir(spark, "live_match_crews"))


def live_standings_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return live_standings(feed_stream(spark, base_dir, "match_result"), Tables(spark, base_dir).competition,
                          run_dir(spark, "live_standings"))


def live_transfer_board_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return live_transfer_board(feed_stream(spark, base_dir, "transfer"), run_dir(spark, "live_transfer_board"))


def rumour_window_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rumour_window_counts(feed_stream(spark, base_dir, "transfer"), run_dir(spark, "rumour_windows"))


def rumour_spike_alerts_job(spark: SparkSession, base_dir: str, min_clubs: int = 5) -> DataFrame:
    return rumour_spike_alerts(feed_stream(spark, base_dir, "transfer"), run_dir(spark, "rumour_spikes"),
                               min_clubs)


def late_report_monitor_job(spark: SparkSession, base_dir: str, max_delay_days: int = 2) -> DataFrame:
    return late_report_monitor(feed_stream(spark, base_dir, "match_result"), run_dir(spark, "late_reports"),
                               max_delay_days)


def score_correction_log_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return score_correction_log(feed_stream(spark, base_dir, "match_result"),
                                run_dir(spark, "score_corrections"))
