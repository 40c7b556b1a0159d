"""Properties over generated feeds: the current report per key matches a
brute-force pick, league tables obey their laws, and results do not depend
on partitioning or on one key holding most rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitchline.operators.current import current_bids, current_matches
from pitchline.plans.seasons import season_tables
from pitchline.schema import SCHEMAS
from tests.support import rows_of

CLUBS = ["Alfa", "Beta", "Gamma", "alfa", "Delta "]

# Made-up match reports: few keys so that repeats, corrections and ties occur.
report = st.tuples(
    st.sampled_from([dt.date(2020, 9, d) for d in (1, 2, 3)]),
    st.sampled_from(CLUBS), st.sampled_from(CLUBS),
    st.one_of(st.none(), st.integers(0, 4)), st.one_of(st.none(), st.integers(0, 4)),
    st.just("Zona"), st.just(1),
    st.sampled_from([dt.datetime(2020, 9, 5, h) for h in (8, 9, 10)]))


def brute_current(rows):
    best = {}
    for r in rows:
        if r[3] is None or r[4] is None:
            continue
        k = (r[0], r[1])
        rank = (r[7], r[3], r[4], r[2], r[5], r[6])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return sorted((k[0], k[1], v[1][2], v[1][3], v[1][4]) for k, v in best.items())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(report, min_size=0, max_size=40))
def test_current_matches_is_the_latest_report(spark, rows):
    df = spark.createDataFrame(rows, SCHEMAS["match_result"])
    got = sorted(rows_of(current_matches(df.repartition(3)).select(
        "match_date", "home_team", "away_team", "home_score", "away_score")))
    assert got == brute_current(rows)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(report, min_size=1, max_size=40))
def test_league_table_laws_and_partitioning(spark, rows):
    df = spark.createDataFrame(rows, SCHEMAS["match_result"])
    cur = current_matches(df).withColumn("season", F.lit(2020))
    t1 = season_tables(cur)
    t2 = season_tables(current_matches(df.repartition(5, "recorded_at")).withColumn("season", F.lit(2020)))
    assert sorted(rows_of(t1)) == sorted(rows_of(t2))
    tot = t1.agg(F.sum("wins"), F.sum("losses"), F.sum("points")).first()
    decisive = cur.where("home_score <> away_score").count()
    drawn = cur.where("home_score = away_score").count()
    assert (tot[0] or 0) == (tot[1] or 0)
    assert (tot[2] or 0) == 3 * decisive + 2 * drawn


def test_one_player_in_a_third_of_all_reports(spark):
    # Made-up rumour feed where one player carries a third of all rows.
    rows = []
    for i in range(3000):
        player = "STAR0000000000001" if i % 3 == 0 else f"P{i % 400:015d}"
        rows.append((player, f"Club {i % 37}", ["POSSIBILE", "FAKE", "SALTATO", "EFFETTUATO"][i % 4],
                     i % 50, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i)))
    df = spark.createDataFrame(rows, SCHEMAS["transfer"]).repartition(8)
    want = {}
    for r in rows:
        k = (r[0].rstrip(), r[1])
        if k not in want or (r[4], r[2], r[3]) > want[k][:3]:
            want[k] = (r[4], r[2], r[3])
    got = {(r.player_id, r.team): (r.reported_at, r.status, r.offer) for r in current_bids(df).collect()}
    assert got == want
