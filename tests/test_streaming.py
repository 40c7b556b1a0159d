"""Streaming jobs give the batch answer, however the feed is cut into batches."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pitchline.operators.current import current_bids, current_matches
from pitchline.operators.validation import flag_match_reports, flag_transfer_reports
from pitchline.plans.seasons import all_season_standings
from pitchline.schema import SCHEMAS
from pitchline.sources.store import clean_match_reports
from pitchline.sources.tables import Tables
from pitchline.streaming import feeds as S
from pitchline.streaming.keyed_table import KeyedTable
from tests.support import rows_of


def _sorted(df):
    return sorted(rows_of(df), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def split_feeds(spark, odd_dir):
    """The odd tables with both feeds cut into many shuffled files."""
    base = tempfile.mkdtemp(prefix="feeds-")
    t = Tables(spark, odd_dir)
    for name in ("match_result", "transfer", "officiating"):
        (t.get(name).withColumn("_p", (F.rand(7) * 6).cast("int")).repartition(6, "_p").drop("_p")
         .write.parquet(os.path.join(base, f"{name}.parquet")))
    return base


def _root():
    return tempfile.mkdtemp(prefix="stream-")


def test_ingest_match_reports_equals_batch(spark, odd_dir, split_feeds):
    t = Tables(spark, odd_dir)
    got = S.ingest_match_reports(S.feed_stream(spark, split_feeds, "match_result", 1), t.team,
                                 t.competition, _root())
    want = clean_match_reports(t.match_result, t.team, t.competition)
    assert _sorted(got) == _sorted(want)


def test_live_standings_equals_all_season_standings(spark, odd_dir, split_feeds):
    t = Tables(spark, odd_dir)
    got = S.live_standings(S.feed_stream(spark, split_feeds, "match_result", 2), t.competition, _root())
    want = all_season_standings(t.match_result, t.competition)
    assert _sorted(got) == _sorted(want)


def test_live_transfer_board_equals_current_bids(spark, odd_dir, split_feeds):
    t = Tables(spark, odd_dir)
    got = S.live_transfer_board(S.feed_stream(spark, split_feeds, "transfer", 1), _root())
    assert _sorted(got) == _sorted(current_bids(t.transfer))


def test_resume_after_stop_does_not_double_count(spark, odd_dir, split_feeds):
    t = Tables(spark, odd_dir)
    root = _root()
    S.live_transfer_board(S.feed_stream(spark, split_feeds, "transfer", 1), root)
    again = S.live_transfer_board(S.feed_stream(spark, split_feeds, "transfer", 1), root)
    assert _sorted(again) == _sorted(current_bids(t.transfer))


def _bids(spark, root):
    return spark.read.parquet(os.path.join(root, "bids")).drop("part")


def test_stored_tables_have_one_row_per_key_after_every_batch(spark, odd_dir, split_feeds, monkeypatch):
    t, root, counts = Tables(spark, odd_dir), _root(), []
    merge = KeyedTable.merge

    def merge_and_look(table, batch, batch_id):
        merge(table, batch, batch_id)
        stored = spark.read.parquet(table.path)
        counts.append((stored.count(), stored.select("player_id", "team").distinct().count()))

    monkeypatch.setattr(KeyedTable, "merge", merge_and_look)
    S.ingest_transfer_reports(S.feed_stream(spark, split_feeds, "transfer", 1), t.player, t.team, root)
    assert len(counts) > 2 and all(rows == keys for rows, keys in counts)
    valid = flag_transfer_reports(t.transfer, t.player, t.team).where("reason IS NULL")
    assert _sorted(_bids(spark, root).select("player_id", "team", "status", "offer", "reported_at")) == _sorted(current_bids(valid))


def test_a_stopped_and_repeated_batch_changes_nothing(spark, monkeypatch):
    # Made-up bids: the second batch stops while it publishes, after a part of the old table is gone.
    def bids(*rows):
        return spark.createDataFrame([(p, "A", "POSSIBILE", o, dt.datetime(2024, 1, d)) for p, o, d in rows], SCHEMAS["transfer"])

    table = S._bid_table(spark, os.path.join(_root(), "bids"))
    table.merge(bids(("p", 1, 1), ("q", 1, 1), ("r", 1, 1)), 0)
    publish = KeyedTable._publish

    def stop(self, parts):
        publish(self, parts.where("player_id <> 'p'").unionByName(parts.where("player_id = 'p'").withColumn("player_id", F.lit("lost"))))
        raise KeyboardInterrupt

    monkeypatch.setattr(KeyedTable, "_publish", stop)
    second = bids(("p", 5, 2), ("q", 0, 1), ("s", 2, 2))
    with pytest.raises(KeyboardInterrupt):
        table.merge(second, 1)
    monkeypatch.undo()
    for _ in range(2):
        table.merge(second, 1)
        assert sorted((r.player_id, r.offer) for r in table.read().collect()) == [("p", 5), ("q", 1), ("r", 1), ("s", 2)]
    table.merge(second.limit(0), 2)
    assert table.read().count() == 4


def test_each_batch_of_rumours_is_reduced_and_written_once(spark, monkeypatch):
    # Made-up rumours in one file: a bid reported twice and then changed, and one without an offer.
    base, root, reduced = tempfile.mkdtemp(prefix="rumours-"), _root(), []
    at = [dt.datetime(2024, 1, d) for d in (1, 2)]
    rows = [("p ", "A", "FAKE", 1, at[0])] * 2 + [("p", "A", "POSSIBILE", 2, at[1]), ("q", "A", "FAKE", None, at[0])]
    player = spark.createDataFrame([("p",), ("q",)], "player_id string")
    team = spark.createDataFrame([("A",)], "name string")
    monkeypatch.setattr(S, "current_bids", lambda rows: reduced.append(1) or current_bids(rows))

    def ingest(*reports):
        spark.createDataFrame(reports, SCHEMAS["transfer"]).coalesce(1).write.mode("append").parquet(os.path.join(base, "transfer.parquet"))
        return rows_of(S.ingest_transfer_reports(S.feed_stream(spark, base, "transfer"), player, team, root))

    assert ingest(*rows) == [("p", "A", "POSSIBILE", 2, at[1])]
    assert len(reduced) == 1 and not os.path.exists(os.path.join(root, "_bids_merged"))
    # A later batch replaces stored rows, so a complete copy is kept beside them.
    assert sorted(ingest(("p", "A", "FAKE", 9, at[0]), ("q", "A", "FAKE", 3, at[1]))) == [
        ("p", "A", "POSSIBILE", 2, at[1]), ("q", "A", "FAKE", 3, at[1])]
    assert len(reduced) == 2 and os.path.exists(os.path.join(root, "_bids_merged"))


def test_a_first_batch_stopped_while_it_publishes_is_repeated_in_full(spark, monkeypatch):
    # Made-up bids: only one of them is stored when the first batch stops.
    bids = spark.createDataFrame([(p, "A", "FAKE", 1, dt.datetime(2024, 1, 1)) for p in "pqr"], SCHEMAS["transfer"])
    table = S._bid_table(spark, os.path.join(_root(), "bids"))
    publish = KeyedTable._publish

    def stop(self, parts):
        publish(self, parts.where("player_id = 'p'"))
        raise KeyboardInterrupt

    monkeypatch.setattr(KeyedTable, "_publish", stop)
    with pytest.raises(KeyboardInterrupt):
        table.merge(bids, 0)
    monkeypatch.undo()
    for _ in range(2):
        table.merge(bids, 0)
        assert _sorted(table.read()) == _sorted(bids)


def test_live_match_crews_equal_the_batch_join(spark, odd_dir, split_feeds):
    t = Tables(spark, odd_dir)
    want = (t.officiating.withColumn("referee_id", F.rtrim("referee_id")).distinct()
            .join(current_matches(t.match_result), ["match_date", "home_team"])
            .select("match_date", "home_team", "referee_id", "role", "away_team", "home_score", "away_score"))
    root = _root()
    for files in (1, 4):  # the second run finds nothing new
        got = S.live_match_crews(S.feed_stream(spark, split_feeds, "match_result", files),
                                 S.feed_stream(spark, split_feeds, "officiating", files), root)
        assert _sorted(got) == _sorted(want) != []


def test_rumour_window_counts_equal_batch(spark, odd_dir, split_feeds):
    t = Tables(spark, odd_dir).transfer.withColumn("player_id", F.rtrim("player_id")).distinct()
    w = F.window("reported_at", "7 days", startTime="4 days")
    want = (t.groupBy(w.alias("w"), "player_id")
            .agg(F.count("*"), F.count_if(F.col("status") == "POSSIBILE"), F.count_distinct("team"))
            .select(F.col("w.start"), "player_id", "count(1)",
                    "count_if((status = POSSIBILE))", "count(DISTINCT team)"))
    got = S.rumour_window_counts(S.feed_stream(spark, split_feeds, "transfer", 2), _root())
    assert _sorted(got) == _sorted(want)
    starts = {r[0].weekday() for r in got.select("window_start").distinct().collect()}
    assert starts == {0}


def test_a_batch_looks_up_only_rows_of_other_batches(spark):
    # Made-up rumours: a player per year, a repeated report, and one without a player.
    def rumours(*rows):
        return spark.createDataFrame([(p, "A", "POSSIBILE", o, dt.datetime(y, 1, 5)) for p, o, y in rows], SCHEMAS["transfer"])

    def touched(batch_id):
        keys, rows = log.touched(batch_id, ["player_id"])
        return ({r.player_id for r in keys.collect()}, sorted((r.player_id, r.offer, r.batch_id) for r in rows.collect()),
                rows._jdf.queryExecution().executedPlan().toString())

    log = S.BatchLog(spark, os.path.join(_root(), "year=1", "log"), SCHEMAS["transfer"], F.year("reported_at"))
    log.write(rumours(("p", 1, 2023), ("q", 1, 2024), ("q", 1, 2024), ("r", 1, 2024), (None, 1, 2024)), 0)
    assert log.years_of(0) == [2023, 2024] and log.years_of(1) == []
    keys, rows, plan = touched(0)
    assert keys == {"p", "q", "r", None} and rows == [("p", 1, 0), ("q", 1, 0), ("q", 1, 0), ("r", 1, 0)]
    assert plan.count("FileScan") == 1 and "Join" not in plan
    log.write(rumours(("q", 2, 2024), (None, 2, 2024)), 1)
    assert touched(1)[:2] == ({"q", None}, [("q", 1, 0), ("q", 1, 0), ("q", 2, 1)])
    log.write(rumours().limit(0), 2)
    assert touched(2)[:2] == (set(), [])


def test_score_correction_log_equals_brute_force(spark, odd_dir, split_feeds):
    reports = (Tables(spark, odd_dir).match_result
               .where("home_score IS NOT NULL AND away_score IS NOT NULL")
               .select("match_date", "home_team", "recorded_at", "home_score", "away_score", "away_team")
               .distinct().collect())
    by_match = {}
    for r in reports:
        by_match.setdefault((r[0], r[1]), []).append((r[2], r[3], r[4], r[5]))
    want = []
    for (d, h), rs in by_match.items():
        rs = sorted(rs)
        for a, b in zip(rs, rs[1:]):
            if (a[1], a[2]) != (b[1], b[2]):
                want.append((d, h, b[0], a[1], a[2], b[1], b[2]))
    got = S.score_correction_log(S.feed_stream(spark, split_feeds, "match_result", 1), _root())
    assert sorted(rows_of(got)) == sorted(want)
    assert want


def test_late_report_monitor(spark, odd_dir, split_feeds):
    got = S.late_report_monitor(S.feed_stream(spark, split_feeds, "match_result", 1), _root(), 2)
    want = (Tables(spark, odd_dir).match_result
            .withColumn("delay_days", F.datediff(F.to_date("recorded_at"), "match_date"))
            .where("delay_days > 2").dropDuplicates(["match_date", "home_team", "recorded_at"])
            .select("match_date", "home_team", "recorded_at"))
    assert _sorted(got.select("match_date", "home_team", "recorded_at")) == _sorted(want)


def test_spike_alerts_fire_once(spark):
    # Made-up rumour reports: one player linked to five clubs in one day, in two files.
    base = tempfile.mkdtemp(prefix="spikes-")
    rows = [("P1", f"Club {i}", "POSSIBILE", 10, dt.datetime(2024, 1, 5, 10 + i)) for i in range(6)]
    rows.append(("P2", "Club 1", "possibile", 10, dt.datetime(2024, 1, 5, 10)))
    path = os.path.join(base, "transfer.parquet")
    spark.createDataFrame(rows[:3], SCHEMAS["transfer"]).write.parquet(path)
    spark.createDataFrame(rows[3:], SCHEMAS["transfer"]).write.mode("append").parquet(path)
    got = S.rumour_spike_alerts(S.feed_stream(spark, base, "transfer", 1), _root(), 5).collect()
    assert [(r.day, r.player_id, r.clubs) for r in got] == [(dt.date(2024, 1, 5), "P1", 6)]


def test_resume_picks_up_only_new_files(spark, odd_dir):
    t = Tables(spark, odd_dir)
    base = tempfile.mkdtemp(prefix="arriving-")
    feed = os.path.join(base, "match_result.parquet")
    reports = t.match_result.withColumn("_half", F.col("match_date") >= F.lit("2012-01-01"))
    reports.where("NOT _half").drop("_half").write.parquet(feed)
    root = _root()
    first = S.ingest_match_reports(S.feed_stream(spark, base, "match_result"), t.team, t.competition, root)
    assert _sorted(first) == _sorted(clean_match_reports(
        t.match_result.where("match_date < '2012-01-01'"), t.team, t.competition))
    reports.where("_half").drop("_half").write.mode("append").parquet(feed)
    again = S.ingest_match_reports(S.feed_stream(spark, base, "match_result"), t.team, t.competition, root)
    assert _sorted(again) == _sorted(clean_match_reports(t.match_result, t.team, t.competition))
    # Every invalid report is quarantined exactly once across the two runs.
    invalid = flag_match_reports(t.match_result, t.team, t.competition).where("reason IS NOT NULL")
    assert spark.read.parquet(os.path.join(root, "quarantine")).count() == invalid.count()


def test_live_standings_drop_a_season_left_empty(spark):
    # Made-up reports: a match first filed under one competition, then corrected to another.
    comp = spark.createDataFrame([("Z", 1, "LEGA", dt.date(1, 8, 1), dt.date(2, 5, 31), "Z1"),
                                  ("Z", 2, "LEGA", dt.date(1, 8, 1), dt.date(2, 5, 31), "Z2")], SCHEMAS["competition"])
    base = tempfile.mkdtemp(prefix="moved-")
    path = os.path.join(base, "match_result.parquet")
    first = [(dt.date(2020, 9, 1), "A", "B", 1, 0, "Z", 1, dt.datetime(2020, 9, 1, 20))]
    later = [(dt.date(2020, 9, 1), "A", "B", 1, 0, "Z", 2, dt.datetime(2020, 9, 2, 9))]
    spark.createDataFrame(first, SCHEMAS["match_result"]).write.parquet(path)
    root = _root()
    got = S.live_standings(S.feed_stream(spark, base, "match_result", 1), comp, root)
    assert {r.division for r in got.collect()} == {1}
    spark.createDataFrame(later, SCHEMAS["match_result"]).write.mode("append").parquet(path)
    got = S.live_standings(S.feed_stream(spark, base, "match_result", 1), comp, root)
    assert {r.division for r in got.collect()} == {2}
    want = all_season_standings(spark.read.parquet(path), comp)
    assert _sorted(got) == _sorted(want)
