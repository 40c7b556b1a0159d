"""Menu requests are answered like the single analyses, whatever way their numbers are written."""

from decimal import Decimal

from pitchline.plans import players, requests, seasons, transfers
from pitchline.schema import SUPPLEMENTS
from pitchline.sources.tables import Tables


def test_typed_arguments(spark):
    # Made-up arguments: number, integer it stands for, decimal it stands for.
    cases = [("7", 7, "7e0"), (" +07 ", 7, "7e0"), ("-0", 0, "0"), ("2147483647", 2**31 - 1, "2147483647e0"),
             ("-2147483648", -2**31, "-2147483648e0"), ("2147483648", None, "2147483648e0"), ("0" * 50 + "5", 5, "5e0"),
             ("1.5", None, "15e-1"), ("12e-1", None, "12e-1"), ("1.20", None, "12e-1"), (".9", None, "9e-1"),
             ("10", 10, "1e1"), ("5\n", None, None), ("", None, None), ("3 4", None, None), (".", None, None),
             ("٣", None, None), (None, None, None), ("1e", None, None), ("1e" + "9" * 30, None, f"1e{10**17}")]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, t string")
    got = df.select("i", requests.typed_integer(df.t), requests.typed_decimal(df.t)).collect()
    assert sorted(tuple(r) for r in got) == [(i, c[1], c[2]) for i, c in enumerate(cases)]


def test_answers_equal_single_analyses(spark, sf_mid, tmp_path):
    t = Tables(spark, sf_mid)
    # Made-up requests in a zone of the table; the second spelling of a number must change nothing.
    zone, year = seasons.DEFAULT_ZONE, seasons.DEFAULT_START_YEAR
    analyses = {
        (1, "1", " +01"): lambda: seasons.season_calendar(t.match_result, t.competition, zone, 1, year),
        (2, None, "x"): lambda: seasons.standings(t.match_result, t.competition, zone, 1, year),
        (3, None, ""): lambda: seasons.cup_winners(t.match_result, t.competition, zone),
        (4, "2", "02 "): lambda: transfers.transfer_rumours(t.transfer, t.player, 2),
        (4, "-5", "-05"): lambda: transfers.transfer_rumours(t.transfer, t.player, -5),
        (5, "30", "+30"): lambda: players.coaches_of_scorers(t.player_stat, t.player, t.team, t.coach, 30),
        (6, "1.2", "12e-1"): lambda: players.coaches_of_home_attack(t.match_result, t.team, t.coach, Decimal("1.2")),
        (6, "-1", "-1e0"): lambda: players.coaches_of_home_attack(t.match_result, t.team, t.coach, -1),
        (6, "1e99999999999999999999", "1e400"): None,
    }
    rows = [(i * 2 + k, item, zone, year, text) for i, (item, *texts) in enumerate(analyses) for k, text in enumerate(texts)]
    refused = [(100, 1, zone, year, "one"), (101, 4, zone, year, None), (102, 5, zone, year, "3000000000"),
               (103, 6, zone, year, "1,5"), (104, 7, zone, year, "1"), (105, 0, zone, year, "1")]
    asked = spark.createDataFrame(rows + refused, SUPPLEMENTS["request"])
    got = {r.request_id: (r.accepted, r.answer_rows) for r in requests.answer_menu_requests(asked, t, str(tmp_path)).collect()}
    want = [single().count() if single else 0 for single in analyses.values()]
    assert [got.pop(i) for i in range(2 * len(want))] == [(True, n) for n in want for _ in range(2)]
    assert sum(n > 0 for n in want) >= 7
    assert got == {r[0]: (False, None) for r in refused}
    assert {r.request_id for r in spark.read.parquet(str(tmp_path / "refused")).collect()} == set(got)
    # Each distinct analysis is written once.
    assert spark.read.parquet(str(tmp_path / "answers" / "season_calendar")).count() == want[0]
