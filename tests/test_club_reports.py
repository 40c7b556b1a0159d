"""League, transfer, news and page reports on made-up rows with answers worked out by hand."""

import datetime as dt
import itertools
import math
import re
from collections import Counter

import pytest

from pitchline.plans import leagues as L
from pitchline.plans import news as N
from pitchline.plans import pages as P
from pitchline.plans import transfers as T
from pitchline.schema import SCHEMAS, SUPPLEMENTS
from pitchline.sources.tables import Tables


def _df(spark, name, rows):
    return spark.createDataFrame(rows, (SCHEMAS | SUPPLEMENTS)[name])


def _match(day, home, away, score, zone="Z", at=0):
    return (dt.date.fromisoformat(day), home, away, *score, zone, 1, dt.datetime(2024, 1, 1, at))


@pytest.fixture(scope="module")
def leagues(spark):
    """A league and a cup, both from August to May."""
    season = (dt.date(1, 8, 1), dt.date(2, 5, 31))
    return _df(spark, "competition", [("Z", 1, "LEGA", *season, "l"), ("C", 1, "COPPA", *season, "c")])


def test_fixture_gaps(spark, leagues):
    # B v A is missing (its only report has no score), A v B was played twice; D never hosts; cups do not count.
    rows = [_match("2010-09-01", "A", "B", (1, 0)), _match("2010-10-01", "A", "B", (0, 0)),
            _match("2010-11-01", "B", "A", (None, None)), _match("2010-11-02", "B", "D", (1, 1)),
            _match("2010-11-03", "A", "C", (1, 1), "C")]
    got = L.fixture_gaps(_df(spark, "match_result", rows * 2), leagues)
    assert sorted((r.season, r.home_team, r.away_team, r.matches) for r in got.collect()) == [
        (2010, "A", "B", 2), (2010, "B", "A", 0)]


def test_title_chances_against_all_endings(spark, leagues):
    played = [("A", "B", (1, 0)), ("B", "C", (2, 2)), ("C", "A", (0, 1)), ("A", "A", (1, 0))]
    still = [("B", "A"), ("C", "B"), ("A", "C"), ("B", "C")]
    rows = [_match(f"2010-09-{i + 1:02}", h, a, s) for i, (h, a, s) in enumerate(played)]
    rows += [_match(f"2011-01-{i + 1:02}", h, a, (9, 9)) for i, (h, a) in enumerate(still)]
    rows += [_match("2012-02-01", "A", "B", (1, 0))]  # a season without a played match
    got = {r.team: r for r in L.title_chances(_df(spark, "match_result", rows), leagues).collect()}
    want = Counter()
    for ends in itertools.product([(3, 0, 1 / 3), (1, 1, 1 / 3), (0, 3, 1 / 3)], repeat=len(still)):
        total = Counter(A=6, B=1, C=1)
        for (h, a), (x, y, _) in zip(still, ends):
            total[h] += x
            total[a] += y
        best = [t for t in total if total[t] == max(total.values())]
        # Two home or away wins and one draw were played: each result has a third.
        for t in best:
            want[t] += math.prod(p for *_, p in ends) / len(best)
    assert {t: (r.points, r.open_matches) for t, r in got.items()} == {"A": (6, 2), "B": (1, 3), "C": (1, 3)}
    assert all(abs(got[t].title_chance - want[t]) < 0.03 for t in "ABC")
    assert abs(sum(r.title_chance for r in got.values()) - 1) < 1e-9


def test_form_starts_anew_each_season(spark, leagues):
    rows = [_match(f"2010-09-{i + 1:02}", "A", f"T{i}", (1, 0)) for i in range(12)]
    rows += [_match("2011-09-01", "B", "A", (1, 1)), _match("2011-09-02", "A", "A", (1, 0))]
    got = {(r.season, r.match_no): r for r in L.club_season_form(_df(spark, "match_result", rows), leagues)
           .where("team = 'A'").collect()}
    assert len(got) == 13
    assert (got[2010, 12].home_matches, got[2010, 12].home_points_per_game) == (10, 3.0)
    new = got[2011, 1]
    assert (new.home_matches, new.away_matches, new.home_points_per_game, new.away_points_per_game) == (0, 1, None, 1.0)


def test_bid_history_and_value(spark):
    at = lambda day: dt.datetime(2020, 1, day)
    reports = [("P", "A", s, 10, at(d)) for d, s in
               [(1, "FAKE"), (2, "FAKE"), (3, "POSSIBILE"), (4, "FAKE"), (4, "EFFETTUATO"), (5, "EFFETTUATO"), (6, "boh")]]
    bids = _df(spark, "transfer", reports * 2 + [("P   ", "A", "FAKE", 1, at(1)), ("Q", "A", "EFFETTUATO", None, at(9))])
    got = sorted(tuple(r)[2:] for r in T.bid_status_history(bids).where("player_id = 'P'").collect())
    assert got == sorted([("FAKE", at(1), at(3), 2), ("POSSIBILE", at(3), at(4), 1), ("FAKE", at(4), at(5), 1),
                          ("EFFETTUATO", at(5), None, 1)])
    day = lambda d: dt.date(2020, 1, d)
    values = _df(spark, "valuation", [("P ", day(1), 4), ("P", day(5), 5), ("P", day(5), 5), ("P", day(6), 99), ("P", day(4), 0)])
    got = {r.player_id: tuple(r)[2:] for r in T.bids_against_value(bids, values).collect()}
    assert got == {"P": (day(5), 10, day(5), 5, 2.0), "Q": (day(9), None, None, None, None)}


def test_search_index_brute_force(spark, sf_small):
    bodies = {r.article_id: r.body for r in Tables(spark, sf_small).article.collect()}
    want, spread = {}, Counter()
    for i, body in bodies.items():
        terms = Counter(re.findall(r"[^\W_]+", body.lower()))
        spread.update(terms.keys())
        want |= {(t, i): n for t, n in terms.items()}
    got = {(r.term, r.article_id): r for r in N.news_search_index_job(spark, sf_small).collect()}
    assert {k: r.occurrences for k, r in got.items()} == want and want
    for (t, _), r in got.items():
        assert r.articles == spread[t]
        assert r.weight == pytest.approx(r.occurrences * math.log(len(bodies) / spread[t]))


def test_mentions_of_names_with_marks(spark):
    # Made-up names and texts: shared names, apostrophes, and a name inside a longer word.
    person = lambda i, first, last: (i, first, last, dt.date(1990, 1, 1), "x", 1, "POR", None, None, None, None)
    players = _df(spark, "player", [person("1", "Gian Luca", "D'Amico"), person("2", "Ugo", "Rossi"), person("3 ", "Ugo", "Rossi"),
                                    person("4", "Ugo", "Ross"), person("5", "Al", "Jr.")])
    texts = ["gian  LUCA\nd'amico segna", "Gian Luca D Amico", "ugo rossi, al jr. e Ugo Rossi", "", "ugo"]
    arts = _df(spark, "article", [(i, dt.date(2020, 1, i + 1), t, "a", "T") for i, t in enumerate(texts)] * 2)
    got = {r.player_id: (r.mentions, r.first_seen.day) for r in N.player_news_mentions(players, arts).collect()}
    assert got == {"1": (1, 1), "2": (1, 3), "3": (1, 3), "5": (1, 3)}


def test_club_pages(spark, odd_dir):
    t = Tables(spark, odd_dir)
    got = {r.team: r for r in P.publish_club_pages_job(spark, odd_dir).collect()}
    teams = {r.name: r for r in t.team.collect()}
    assert set(got) == set(teams)
    arts = {(r.article_id, r.published, r.team) for r in t.article.collect()}
    squad = {(r.player_id.rstrip(), r.shirt_number, r.team) for r in t.player.collect()}
    grounds = {(r.name, r.city): r.capacity for r in t.stadium.collect()}
    for name, page in got.items():
        assert page.news == [a[0] for a in sorted(arts, key=lambda a: (a[1], a[0]), reverse=True) if a[2] == name]
        assert [(p.shirt_number, p.player_id) for p in page.squad] == sorted((n, i) for i, n, team in squad if team == name)
        assert page.capacity == grounds.get((teams[name].stadium, teams[name].city))
        days = [(-r.match_date.toordinal(), r.home_team) for r in page.results]
        assert days == sorted(days) and all(name in (r.home_team, r.away_team) for r in page.results)
    assert any(p.squad for p in got.values()) and any(p.targets for p in got.values())
