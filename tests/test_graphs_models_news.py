"""Ratings, networks, estimates, text jobs and models against brute-force versions."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from pitchline.operators.current import current_bids, current_matches
from pitchline.plans import models as Mo
from pitchline.plans import news as N
from pitchline.plans import ratings as R
from pitchline.plans import transfers as T
from pitchline.schema import SCHEMAS
from pitchline.sources.tables import Tables


def _played(spark, base):
    m = current_matches(Tables(spark, base).match_result).where("home_team <> away_team")
    return sorted((r.match_date, r.home_team, r.away_team, r.home_score, r.away_score) for r in m.collect())


def test_elo_equals_sequential_loop(spark, odd_dir):
    rating, played = defaultdict(lambda: 1500.0), Counter()
    for _, h, a, hs, as_ in _played(spark, odd_dir):
        e = 1 / (1 + 10 ** ((rating[a] - rating[h]) / 400))
        s = 1.0 if hs > as_ else 0.5 if hs == as_ else 0.0
        rating[h], rating[a] = rating[h] + 20 * (s - e), rating[a] - 20 * (s - e)
        played[h] += 1
        played[a] += 1
    got = {r.team: (r.rating, r.matches) for r in R.elo_ratings_job(spark, odd_dir).collect()}
    assert set(got) == set(rating)
    for t in rating:
        assert abs(got[t][0] - rating[t]) < 1e-6 and got[t][1] == played[t]


def test_pagerank_equals_power_iteration(spark, sf_small):
    rows = _played(spark, sf_small)
    clubs = sorted({r[1] for r in rows} | {r[2] for r in rows})
    ix = {c: i for i, c in enumerate(clubs)}
    n = len(clubs)
    w = np.zeros((n, n))
    for _, h, a, hs, as_ in rows:
        if hs > as_:
            w[ix[a], ix[h]] += 1
        elif as_ > hs:
            w[ix[h], ix[a]] += 1
    out = w.sum(axis=1)
    p = np.full(n, 1 / n)
    for _ in range(2000):
        flow = np.where(out[:, None] > 0, w / np.where(out > 0, out, 1)[:, None], 0).T @ p
        p = 0.15 / n + 0.85 * (flow + p[out == 0].sum() / n)
    got = {r.team: (r.score, r.rank) for r in R.team_power_rank_job(spark, sf_small).collect()}
    assert abs(sum(s for s, _ in got.values()) - 1) < 1e-9
    for c in clubs:
        assert abs(got[c][0] - p[ix[c]]) < 1e-8
        assert got[c][1] == 1 + sum(1 for d in clubs if got[d][0] > got[c][0])


def test_club_network_equals_union_find(spark, odd_dir):
    bids = current_bids(Tables(spark, odd_dir).transfer).select("player_id", "team").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_player = defaultdict(list)
    for r in bids:
        by_player[r.player_id].append(r.team)
        find(r.team)
    for teams in by_player.values():
        for t in teams[1:]:
            a, b = find(teams[0]), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for t in parent:
        groups[find(t)].append(t)
    want = {t: (min(g), len(g)) for g in groups.values() for t in g}
    got = {r.team: (r.component, r.size) for r in T.club_transfer_network_job(spark, odd_dir).collect()}
    assert got == want


def test_estimates_within_their_bounds(spark, sf_mid):
    t = Tables(spark, sf_mid).transfer
    rows = t.select(F.rtrim("player_id").alias("p"), "team", "status", "offer").collect()
    clubs = defaultdict(set)
    for r in rows:
        clubs[r.p].add(r.team)
    est = {r.player_id: r.clubs_estimate for r in T.approx_bidding_clubs_job(spark, sf_mid).collect()}
    assert set(est) == set(clubs)
    assert all(abs(est[p] - len(c)) <= 0.05 * len(c) for p, c in clubs.items())
    counts = Counter(r.p for r in rows)
    n = len(rows)
    top = {r.player_id: r.reports_estimate for r in T.approx_top_rumoured_players_job(spark, sf_mid).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(top)
    assert all(counts[p] >= 0.005 * n and abs(v - counts[p]) <= 0.001 * n for p, v in top.items())
    offers = defaultdict(list)
    for r in rows:
        if r.offer is not None and r.status in ("SALTATO", "FAKE", "POSSIBILE", "EFFETTUATO"):
            offers[r.status].append(r.offer)
    for r in T.approx_offer_quantiles_job(spark, sf_mid).collect():
        v = sorted(offers[r.status])
        assert r.n == len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert min(abs(k - target) for k in ranks) <= 0.01 * len(v)


def _norm(s):
    return " ".join(s.lower().split())


def test_news_search_and_mentions_brute_force(spark, sf_mid):
    arts = {r.article_id: r for r in Tables(spark, sf_mid).article.distinct().collect()}
    term = N.DEFAULT_TERM
    want = {i: _norm(a.body).count(term) for i, a in arts.items() if term in _norm(a.body)}
    got = {r.article_id: r.occurrences for r in N.news_search_job(spark, sf_mid).collect()}
    assert got == want and got
    players = {(r.player_id.rstrip(), _norm(f"{r.first_name} {r.last_name}"))
               for r in Tables(spark, sf_mid).player.collect()}
    texts = {i: _norm(a.body) for i, a in arts.items()}
    want = {}
    for pid, name in players:
        pat = re.compile(r"(?<![^\W_])" + re.escape(name) + r"(?![^\W_])")
        hit = [i for i, tx in texts.items() if pat.search(tx)]
        if hit:
            want[pid] = (len(hit), min(arts[i].published for i in hit), max(arts[i].published for i in hit))
    got = {r.player_id: (r.mentions, r.first_seen, r.last_seen)
           for r in N.player_news_mentions_job(spark, sf_mid).collect()}
    assert got == want and got


def test_club_news_volume_brute_force(spark, odd_dir):
    arts = Tables(spark, odd_dir).article.distinct().collect()
    want = defaultdict(lambda: [set(), set(), 0])
    for a in arts:
        k = (a.team, a.published.replace(day=1))
        want[k][0].add(a.article_id)
        want[k][1].add(a.author)
        want[k][2] += len(a.body.split())
    got = {(r.team, r.month): (r.articles, r.authors, r.words) for r in N.club_news_volume_job(spark, odd_dir).collect()}
    assert got == {k: (len(v[0]), len(v[1]), v[2]) for k, v in want.items()}


def test_near_duplicates_brute_force(spark):
    # Made-up article bodies: exact copies, near copies and unrelated texts.
    base = " ".join(f"parola{i}" for i in range(60))
    bodies = [base, base, base + " fine", base.replace("parola7", "x"), "corto", "corto",
              " ".join(f"altro{i}" for i in range(60)), base[: len(base) // 2]]
    rows = [(i + 1, dt.date(2020, 1, 1), b, "a", "T") for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, SCHEMAS["article"])

    def sh(t):
        w = t.lower().split()
        return {" ".join(w)} if len(w) < 3 else {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}

    got = {(r.article_a, r.article_b): r.similarity for r in N.near_duplicate_articles(df).collect()}
    for i in range(len(bodies)):
        for j in range(i + 1, len(bodies)):
            a, b = sh(bodies[i]), sh(bodies[j])
            s = len(a & b) / len(a | b)
            if s >= 0.9:
                assert abs(got[(i + 1, j + 1)] - s) < 1e-12
            if s < 0.7:
                assert (i + 1, j + 1) not in got
    assert all(v >= 0.7 for v in got.values())


def test_outcome_model_beats_base_rates(spark, sf_mid):
    t = Tables(spark, sf_mid)
    pred = Mo.match_outcome_model(t.match_result).collect()
    labels = {(r.match_date, r.home_team): int(r.label)
              for r in Mo.match_features(t.match_result).select("match_date", "home_team", "label").collect()}
    days = sorted(k[0] for k in labels)
    cutoff = min(d for d in set(days) if sum(x < d for x in days) >= 0.8 * len(days))
    assert len(pred) == sum(d >= cutoff for d in days)
    train = [v for k, v in labels.items() if k[0] < cutoff]
    base = [train.count(i) / len(train) for i in range(3)]
    assert pred and all(k >= cutoff for k, _ in [(r.match_date, 0) for r in pred])
    ll = sum(-math.log(max((r.p_home, r.p_draw, r.p_away)[labels[(r.match_date, r.home_team)]], 1e-15))
             for r in pred) / len(pred)
    ll0 = sum(-math.log(base[labels[(r.match_date, r.home_team)]]) for r in pred) / len(pred)
    assert ll <= ll0 - 0.01
    assert all(abs(r.p_home + r.p_draw + r.p_away - 1) < 1e-9 for r in pred)


def _held_out_errors(spark, player, player_stat):
    known = player.where("market_value > 0").select(F.rtrim("player_id").alias("pid"), "market_value")
    held = {r.pid: r.market_value for r in known.where(F.xxhash64("pid") % 5 == 0).collect()}
    masked = player.withColumn(
        "market_value", F.when(F.rtrim("player_id").isin(list(held)), F.lit(None)).otherwise(F.col("market_value")))
    est = {r.player_id: r.estimated_value for r in Mo.player_value_model(masked, player_stat).collect()}
    train_logs = [math.log(r.market_value) for r in known.collect() if r.pid not in held]
    mean = sum(train_logs) / len(train_logs)
    err = sum((math.log(est[p]) - math.log(v)) ** 2 for p, v in held.items())
    err0 = sum((mean - math.log(v)) ** 2 for v in held.values())
    return err, err0


def test_value_model_learns_signal_on_held_out_players(spark):
    # Made-up players whose value grows with career goals, plus noise.
    rng = np.random.default_rng(3)
    players, stats = [], []
    for i in range(400):
        goals = int(rng.integers(0, 200))
        value = max(1, int(math.exp(1 + goals / 50 + rng.normal(0, 0.3))))
        pid = f"P{i:015d}"
        players.append((pid, "N", "C", dt.date(1990, 1, 1), "X", 9, ["POR", "DIF", "CEN", "ATT"][i % 4],
                        value, None, None, None))
        stats.append((dt.date(2020, 8, 20), pid, dt.date(2021, 5, 25), goals, 0, 0, 0, None))
    err, err0 = _held_out_errors(spark, spark.createDataFrame(players, SCHEMAS["player"]),
                                 spark.createDataFrame(stats, SCHEMAS["player_stat"]))
    assert err < 0.5 * err0


def test_value_model_stays_near_the_typical_value_without_signal(spark, sf_mid):
    t = Tables(spark, sf_mid)
    err, err0 = _held_out_errors(spark, t.player, t.player_stat)
    assert err < 1.05 * err0
