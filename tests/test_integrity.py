"""Violation reports against result SQL, and injected faults being found."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitchline.plans import integrity as I
from pitchline.schema import SCHEMAS
from tests.support import assert_same

CASES = [
    (I.check_not_null_job, I.CHECK_NOT_NULL_SQL),
    (I.check_primary_key_job, I.CHECK_PRIMARY_KEY_SQL),
    (I.duplicate_report_audit_job, I.DUPLICATE_REPORT_AUDIT_SQL),
    (I.check_foreign_key_job, I.CHECK_FOREIGN_KEY_SQL),
    (I.check_composite_foreign_key_job, I.CHECK_COMPOSITE_FOREIGN_KEY_SQL),
    (I.check_enum_job, I.CHECK_ENUM_SQL),
    (I.check_length_job, I.CHECK_LENGTH_SQL),
    (I.check_date_order_job, I.CHECK_DATE_ORDER_SQL),
    (I.check_birth_date_job, I.CHECK_BIRTH_DATE_SQL),
    (I.check_positive_job, I.CHECK_POSITIVE_SQL),
    (I.check_distinct_teams_job, I.CHECK_DISTINCT_TEAMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_result_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), base, sql)


def _empty_tables(spark):
    return {n: spark.createDataFrame([], SCHEMAS[n]) for n in SCHEMAS}


def test_injected_faults_are_found(spark):
    # Made-up rows for the test: one fault of each kind.
    t = _empty_tables(spark)
    t["team"] = spark.createDataFrame(
        [("AC Alpha", None, "Stadio Uno ", "Roma", "NOBODY0000000001"),
         ("AC Beta", None, "Stadio Uno", "Roma", None)], SCHEMAS["team"])
    t["stadium"] = spark.createDataFrame([("Stadio Uno", "Roma", None)], SCHEMAS["stadium"])
    t["player"] = spark.createDataFrame(
        [("P0000000000A    ", "Nome", "Cognome", dt.date(2090, 1, 1), "X", 9, "gk", 0, "AC Gamma",
          dt.date(2020, 1, 1), dt.date(2020, 1, 1)),
         ("P0000000000A", "Nome", "Cognome", dt.date(2090, 1, 1), "X", 9, "gk", 0, "AC Gamma",
          dt.date(2020, 1, 1), dt.date(2020, 1, 1))], SCHEMAS["player"])
    fk = {(r.table, r.column_name, r.value): r.n_rows for r in I.check_foreign_key(t).collect()}
    assert fk[("team", "coach_id", "NOBODY0000000001")] == 1
    assert fk[("player", "team", "AC Gamma")] == 2
    comp = {r.key_value for r in I.check_composite_foreign_key(t).collect()}
    assert comp == {"Stadio Uno |Roma"}
    enum = {(r.value, r.n_rows) for r in I.check_enum(t).collect()}
    assert enum == {("gk", 2)}
    pk = I.check_primary_key(t).where(F.col("table") == "player").collect()
    assert [(r.key_value, r.n_rows, r.n_versions) for r in pk] == [("P0000000000A", 2, 1)]
    assert I.check_positive(t["player"]).count() == 1
    assert I.check_date_order(t).count() == 1
    assert I.check_birth_date(t, dt.date(2026, 1, 1)).count() == 1
    nn = {(r.table, r.column_name) for r in I.check_not_null(t).collect()}
    assert nn == {("stadium", "capacity")}


def test_check_type_finds_bad_text(spark):
    # Made-up feed lines for the test.
    values = [("match_date", "2021-02-30"), ("match_date", " 2021-03-01 "), ("match_date", "2021"), ("home_score", "70000"),
              ("home_score", "+2"), ("home_score", "007"), ("away_score", "3.0"), ("division", ""), ("division", None),
              ("home_team", "one"), ("article_id", "70000"), ("away_score", "12\n")]
    raw = spark.createDataFrame([(i, "match_result", [v]) for i, v in enumerate(values + values[:1])],
                                "line_id long, feed string, fields array<struct<column:string,value:string>>")
    bad = {(r.column_name, r.value): r.n_rows for r in I.check_type(raw).collect()}
    assert bad == {("match_date", "2021-02-30"): 2, ("match_date", "2021"): 1, ("home_score", "70000"): 1,
                   ("away_score", "3.0"): 1, ("division", ""): 1, ("away_score", "12\n"): 1}


def test_keys_with_a_bar_stay_apart(spark):
    # Made-up stadiums whose keys read the same when joined by a bar.
    df = spark.createDataFrame([("a|b", "c", 1), ("a", "b|c", 1)], "name string, city string, capacity int")
    assert I.check_primary_key({"stadium": df}).count() == 0
    assert I.duplicate_report_audit({"stadium": df}).first().n_keys == 2
