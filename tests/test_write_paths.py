"""Referential actions, guarded deletes, validated loads and layouts."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pitchline.plans import actions as A
from pitchline.plans.seasons import all_season_standings
from pitchline.schema import LOAD_ORDER, SCHEMAS
from pitchline.sources import store as ST
from pitchline.sources.tables import Tables
from tests.support import assert_same, rows_of


def _tmp():
    return tempfile.mkdtemp(prefix="write-")


def _df(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_update_cascade_follows_and_refuses(spark):
    # Made-up clubs and stadiums for the test.
    stadium = _df(spark, "stadium", [("Uno", "Roma", 100), ("Due", "Roma", 200), ("uno", "Roma", 5)])
    team = _df(spark, "team", [("A", None, "Uno", "Roma", None), ("B", None, "Uno", "Roma", None),
                               ("C", None, "Due", "Roma", None), ("C", None, "Due", "Roma", None)])
    ren = spark.createDataFrame([("Uno", "Roma", "Nuovo", "Roma")], "old_name string, old_city string, "
                                "new_name string, new_city string")
    out = _tmp()
    got = A.update_cascade(stadium, team, ren, out)
    assert sorted((r.name, r.stadium) for r in got.collect()) == [("A", "Nuovo"), ("B", "Nuovo"), ("C", "Due")]
    assert sorted(r.name for r in spark.read.parquet(os.path.join(out, "stadium")).collect()) == \
        ["Due", "Nuovo", "uno"]
    clash = spark.createDataFrame([("Uno", "Roma", "Due", "Roma")], ren.schema)
    out2 = _tmp()
    same = A.update_cascade(stadium, team, clash, os.path.join(out2, "x"))
    assert sorted(rows_of(same)) == sorted(rows_of(team.distinct()))
    assert not os.path.exists(os.path.join(out2, "x"))
    # Renaming away the stadium that holds the new key is allowed.
    swap = spark.createDataFrame([("Uno", "Roma", "Due", "Roma"), ("Due", "Roma", "Tre", "Roma")], ren.schema)
    got = A.update_cascade(stadium, team, swap, _tmp())
    assert sorted((r.name, r.stadium) for r in got.collect()) == [("A", "Due"), ("B", "Due"), ("C", "Tre")]


def test_delete_set_null(spark):
    # Made-up coaches for the test; one id is stored padded.
    coach = _df(spark, "coach", [("C1              ", "a", "b", dt.date(1950, 1, 1), "x"),
                                 ("C2", "a", "b", dt.date(1970, 1, 1), "x")])
    team = _df(spark, "team", [("A", None, "S", "R", "C1"), ("B", None, "S", "R", "C2")])
    ids = spark.createDataFrame([("C1",), ("C9",)], "coach_id string")
    out = _tmp()
    got = A.delete_set_null(coach, team, ids, out)
    assert sorted((r.name, r.coach_id) for r in got.collect()) == [("A", None), ("B", "C2")]
    assert [r.coach_id for r in spark.read.parquet(os.path.join(out, "coach")).collect()] == ["C2"]


def test_guard_and_cascade(spark, sf_mid):
    t = Tables(spark, sf_mid)
    empty = {n: spark.createDataFrame([], SCHEMAS[n]) for n in SCHEMAS}
    # Made-up club with one player and nothing else referring to either.
    tables = dict(empty)
    tables["team"] = _df(spark, "team", [("Lonely FC", None, "S", "R", None), ("Busy FC", None, "S", "R", None)])
    tables["player"] = _df(spark, "player", [
        ("P1", "a", "b", dt.date(1990, 1, 1), "x", 1, "POR", 1, "Lonely FC", None, None),
        ("P2", "a", "b", dt.date(1990, 1, 1), "x", 1, "POR", 1, "Busy FC", None, None)])
    tables["player_stat"] = _df(spark, "player_stat", [(dt.date(2020, 8, 20), "P2  ", dt.date(2021, 5, 25), 1, 0, 0, 0, None)])

    class Fake:
        def __init__(self, d):
            self.d = d

        def get(self, n):
            return self.d[n]

        def __getattr__(self, n):
            return self.d[n]

    names = spark.createDataFrame([("Lonely FC",)], "name string")
    assert A.no_action_guard(tables, names).count() == 0
    kept = A.delete_cascade(Fake(tables), names, _tmp())
    assert [r.player_id for r in kept.collect()] == ["P2"]
    busy = spark.createDataFrame([("Busy FC",)], "name string")
    assert [tuple(r) for r in A.no_action_guard(tables, busy).collect()] == [
        ("player_stat", "player_id", "2020-08-20|P2")]
    out = _tmp()
    kept = A.delete_cascade(Fake(tables), busy, os.path.join(out, "x"))
    assert kept.count() == 2 and not os.path.exists(os.path.join(out, "x"))


def test_actions_match_reference_sql(spark, sf_mid):
    for job, sql in [(A.no_action_guard_job, A.NO_ACTION_GUARD_SQL), (A.delete_set_null_job, A.DELETE_SET_NULL_SQL),
                     (A.update_cascade_job, A.UPDATE_CASCADE_SQL)]:
        assert_same(job(spark, sf_mid), sf_mid, sql)


def test_bulk_insert_is_all_or_nothing(spark, sf_small):
    t = Tables(spark, sf_small)
    path = os.path.join(_tmp(), "m")
    clean = ST.clean_match_reports(t.match_result, t.team, t.competition)
    clean.where("match_date < '2013-01-01'").write.parquet(path)
    good = clean.where("match_date >= '2013-01-01'")
    # Made-up bad report: a club playing itself.
    bad = good.limit(1).withColumn("away_team", F.col("home_team"))
    n = spark.read.parquet(path).count()
    assert not ST.append_batch(path, good.unionByName(bad), t.team, t.competition)
    assert spark.read.parquet(path).count() == n
    assert ST.append_batch(path, good, t.team, t.competition)
    assert spark.read.parquet(path).count() == n + good.count()
    assert not ST.append_batch(path, good, t.team, t.competition)


@pytest.mark.parametrize("which", ["odd_dir", "sf_small"])
def test_load_quarantines_and_counts(spark, request, which):
    base = request.getfixturevalue(which)
    raw = ST.read_raw_tables(spark, base)
    out = _tmp()
    rep = {r.table: (r.loaded, r.quarantined) for r in ST.load_tables(raw, out, dt.date(2026, 1, 1)).collect()}
    assert set(rep) == set(LOAD_ORDER)
    out = ST.published_load(spark, out)
    for name in LOAD_ORDER:
        clean = spark.read.parquet(os.path.join(out, "clean", name))
        assert clean.count() == rep[name][0]
    m = spark.read.parquet(os.path.join(out, "clean", "match_result"))
    assert m.groupBy("match_date", "home_team").count().where("count > 1").count() == 0
    assert m.where("home_team = away_team").count() == 0
    selfs = raw["match_result"].where("home_team = away_team").count()
    q = spark.read.parquet(os.path.join(out, "quarantine", "match_result"))
    assert q.where(F.col("rule") == "self_match").count() == selfs
    assert sum(r[1] for r in rep.values()) > 0


def test_load_decides_each_row_once_and_writes_few_files(spark):
    # Made-up referees, clubs, players and rumours for the test.
    born, at = dt.date(1980, 1, 1), lambda day: dt.datetime(2020, 1, day)
    raw = {n: spark.createDataFrame([], SCHEMAS[n]) for n in LOAD_ORDER}
    raw["referee"] = _df(spark, "referee", [(f"R{i}", "a", "b", born, "x", 1) for i in range(60)] + [
        ("R0  ", "a", "b", born, "x", 1), ("R1", "a", "other", born, "x", 1),
        ("R2", "a" * 21, "b", born, "x", 1), ("R2 ", "a" * 21, "b", born, "x", 1)])
    raw["stadium"] = _df(spark, "stadium", [("S", "Roma", 100)])
    raw["team"] = _df(spark, "team", [("A", None, "S", "Roma", None)])
    raw["player"] = _df(spark, "player", [("P1", "a", "b", born, "x", 1, "POR", 1, "A", None, None)])
    raw["transfer"] = _df(spark, "transfer", [
        ("P1", "A", "FAKE", 1, at(1)), ("P1 ", "A", "SALTATO", 2, at(2)), ("P1", "A", "perhaps", 3, at(3)),
        ("P1", "A", "perhaps", 3, at(3)), ("P9", "A", "FAKE", 1, at(1)), ("P9", "A", "FAKE", 1, at(2))])
    setting = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before, out = spark.conf.get(setting), _tmp()
    rep = {r.table: (r.loaded, r.quarantined) for r in ST.load_tables(raw, out, dt.date(2026, 1, 1)).collect()}
    assert (rep["referee"], rep["transfer"], rep["team"]) == ((59, 3), (1, 2), (1, 0))
    assert spark.conf.get(setting) == before
    out = ST.published_load(spark, out)
    rules = {n: sorted(r.rule for r in spark.read.parquet(os.path.join(out, "quarantine", n)).collect())
             for n in ("referee", "transfer")}
    assert rules == {"referee": ["length:first_name", "primary_key", "primary_key"],
                     "transfer": ["enum:status", "foreign_key:player_id"]}
    assert [r.offer for r in spark.read.parquet(os.path.join(out, "clean", "transfer")).collect()] == [2]
    assert len(spark.read.parquet(os.path.join(out, "clean", "referee")).inputFiles()) == 1


def test_load_report_is_counted_without_reading_the_tables_again(spark, odd_dir):
    raw, out = ST.read_raw_tables(spark, odd_dir), _tmp()
    raw["article"] = raw["article"].where("false")
    raw["coach"] = raw["coach"].withColumn("last_name", F.lit(None).cast("string"))  # every row breaks a rule
    report = ST.load_tables(raw, out, dt.date(2026, 1, 1))
    assert "FileScan" not in report._jdf.queryExecution().executedPlan().toString()
    assert report.dtypes == [("table", "string"), ("loaded", "bigint"), ("quarantined", "bigint")]
    counts = {r.table: (r.loaded, r.quarantined) for r in report.collect()}
    out = ST.published_load(spark, out)
    assert counts == {n: tuple(spark.read.parquet(os.path.join(out, kind, n)).count() for kind in ("clean", "quarantine"))
                      for n in LOAD_ORDER}
    assert counts["article"] == (0, 0) and counts["coach"] == (0, raw["coach"].distinct().count())


def test_failed_load_keeps_the_tables_before_it(spark, odd_dir):
    raw, out = ST.read_raw_tables(spark, odd_dir), _tmp()
    ST.load_tables(raw, out, dt.date(2026, 1, 1))
    before = ST.published_load(spark, out)
    # A table that cannot be read to its end: made up for the test.
    raw["match_result"] = raw["match_result"].withColumn("division", F.raise_error(F.lit("unreadable")).cast("smallint"))
    with pytest.raises(Exception, match="unreadable"):
        ST.load_tables(raw, out, dt.date(2026, 1, 1))
    assert ST.published_load(spark, out) == before


def test_score_layout_keeps_every_row(spark, odd_dir):
    t = Tables(spark, odd_dir)
    path = os.path.join(_tmp(), "m")
    ST.write_score_clustered(t.match_result, path, rows_per_file=500)
    back = spark.read.schema(SCHEMAS["match_result"]).parquet(path)
    assert sorted(rows_of(back), key=str) == sorted(rows_of(t.match_result), key=str)
    plan = back.where("home_score = 3 AND away_score = 0")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "home_score" in plan


def test_publish_replaces_only_recomputed_seasons(spark, sf_mid):
    t = Tables(spark, sf_mid)
    path = os.path.join(_tmp(), "standings")
    table = all_season_standings(t.match_result, t.competition)
    ST.publish_season_tables(table, path)
    one = table.where("season = 2010").withColumn("points", F.lit(0).cast("bigint"))
    ST.publish_season_tables(one, path)
    back = ST.read_season_tables(spark, path, table.schema)
    assert back.count() == table.count()
    assert back.where("season = 2010 AND points <> 0").count() == 0
    assert back.where("season = 2011 AND points <> 0").count() > 0


def test_reset_is_idempotent(spark, sf_small):
    a = ST.reset_football_tables_job(spark, sf_small).collect()
    b = ST.reset_football_tables_job(spark, sf_small).collect()
    assert sorted(a) == sorted(b) and len(a) == 11 and all(r.row_count == 0 for r in a)
