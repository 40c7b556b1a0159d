"""Scoring levels, news bursts, groups of mutual wins, typed lines and market balances against plain versions."""

import datetime as dt
import itertools
import math
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchline.operators.graph import strongly_connected_components
from pitchline.operators.ranking import global_rank, with_previous
from pitchline.plans import changes, leagues
from pitchline.schema import SCHEMAS
from pitchline.sources.feed_lines import LINE_FEEDS, load_feed_lines, type_feed_lines
from pitchline.sources.tables import Tables


def _cost(goals, starts, penalty):
    ends = [*starts[1:], len(goals)]
    parts = [(sum(goals[a:b]), b - a) for a, b in zip(starts, ends)]
    return sum(-2 * g * math.log(g / n) for g, n in parts if g) + penalty * (len(starts) - 1)


def test_scoring_levels_equal_trying_every_division():
    rng = random.Random(3)
    for _ in range(60):
        n, penalty = rng.randint(1, 10), rng.choice([0.5, 2, 8])
        goals = [rng.choice([0, 0, 1, 2, 6]) for _ in range(n)]
        every = [[0, *c] for k in range(n) for c in itertools.combinations(range(1, n), k)]
        want = min(every, key=lambda s: (round(_cost(goals, s, penalty), 7), len(s), s))
        assert changes.level_starts(np.array(goals), penalty) == want, goals


def test_scoring_levels_cover_every_match(spark, odd_dir):
    matches = Tables(spark, odd_dir).match_result
    rows = changes.scoring_level_changes(matches).collect()
    played = matches.where("home_score IS NOT NULL AND away_score IS NOT NULL AND home_team <> away_team")
    assert sum(r.matches for r in rows) == 2 * played.select("match_date", "home_team").distinct().count()
    assert len(changes.scoring_level_changes(matches, 0.5).collect()) > len(rows)
    assert changes.scoring_level_changes(matches.limit(0)).collect() == []


def test_busy_months_equal_trying_every_course():
    rng = np.random.default_rng(4)
    gain = np.round(rng.normal(0, 1, (80, 8)), 1)
    for row, got in zip(gain, changes.busy_months(gain, 0.7)):
        def value(course):
            runs = sum(b and not a for a, b in zip((0, *course), course))
            return round(float(np.dot(course, row)) - 0.7 * runs, 7), -sum(course)
        assert value(tuple(int(b) for b in got)) == max(value(c) for c in itertools.product((0, 1), repeat=8))


def test_a_planted_burst_is_found(spark):
    # Made-up news: one article a day for three years; "flood" is in most of two months and rare otherwise.
    days = [dt.date(2020, 1, 1) + dt.timedelta(n) for n in range(1096)]
    rows = [(n, d, "Match report" + (" on the FLOOD, flood" if (d.year, d.month) in {(2021, 4), (2021, 5)} or n % 40 == 0 else ""),
             "a", "t") for n, d in enumerate(days)]
    article = spark.createDataFrame(rows + rows[:50], SCHEMAS["article"])
    (burst,) = [r for r in changes.news_bursts(article).collect() if r.term == "flood"]
    assert (burst.first_month, burst.last_month, burst.articles) == (dt.date(2021, 4, 1), dt.date(2021, 5, 1), 61)
    assert burst.strength > 20
    assert changes.news_bursts(article.limit(0)).collect() == []


@pytest.mark.parametrize("seed", [1, 2])
def test_strong_components_equal_mutual_reach(spark, seed):
    rng = random.Random(seed)
    n = 40
    edges = {(rng.randrange(n), rng.randrange(n)) for _ in range(55)}
    reach = {v: {v} for v in range(n)}
    for _ in range(n):
        for a, b in edges:
            reach[a] |= reach[b]
    want = sorted((v, min(w for w in reach[v] if v in reach[w])) for v in range(n))
    got = strongly_connected_components(spark.createDataFrame(sorted(edges), "src int, dst int"), spark.range(n).toDF("node")
                                        .select(F.col("node").cast("int")))
    assert sorted(tuple(r) for r in got.collect()) == want


def test_mutual_win_groups_hold_every_club_of_a_season(spark, odd_dir):
    t = Tables(spark, odd_dir)
    rows = leagues.mutual_win_groups(t.match_result, t.competition).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.season, r.component), []).append(r)
    assert rows and all(len(g) == g[0].size and min(r.team for r in g) == g[0].component for g in groups.values())
    assert leagues.mutual_win_groups(t.match_result.limit(0), t.competition).collect() == []


def test_ranks_and_previous_rows_across_ranges(spark):
    rng = random.Random(6)
    rows = [(rng.choice("aab"), n, float(rng.randrange(60))) for n in rng.sample(range(1000), 300)]
    df = spark.createDataFrame(rows, "g string, n int, v double")
    assert {(r.n, r["rank"]) for r in global_rank(df, "v").collect()} == {(n, 1 + sum(w > v for *_, w in rows)) for _, n, v in rows}
    want = {n: max(((m, w) for h, m, w in rows if h == g and m < n), default=None) for g, n, _ in rows}
    got = {r.n: r.previous and tuple(r.previous) for r in with_previous(df, "g", [F.asc("n")], ["n", "v"]).collect()}
    assert got == want


def test_feed_lines_are_typed_one_by_one(spark):
    # Made-up lines: fields in any order, an unknown column, odd numbers and times, a column twice, one missing.
    good = [("status", " FAKE"), ("offer", " +07 "), ("reported_at", " 2024-02-29 23:59:59.5 "), ("team", None), ("player_id", "p "), ("x", "1")]
    lines = [(1, "transfer", good), (2, "transfer", [*good, ("team", "A")]), (3, "transfer", good[1:]), (4, "odd", good), (5, None, None),
             (6, "transfer", [("offer", "7\n"), ("reported_at", "2023-02-29 10:00:00"), *good[:1], *good[3:]]),
             (7, "transfer", [("offer", "40000"), ("reported_at", "2023-02-28 24:00:00"), *good[:1], *good[3:]]), (8, "transfer", None)]
    raw = spark.createDataFrame(lines, "line_id bigint, feed string, fields array<struct<column: string, value: string>>")
    got = {r.line_id: r for r in type_feed_lines(raw).collect()}
    assert tuple(got[1].transfer) == ("p ", None, " FAKE", 7, dt.datetime(2024, 2, 29, 23, 59, 59, 500000))
    assert {n: r.bad_columns for n, r in got.items()} == {
        1: [], 2: ["team"], 3: ["status"], 4: ["feed"], 5: ["feed"], 6: ["offer", "reported_at"], 7: ["offer", "reported_at"],
        8: SCHEMAS["transfer"].names}
    assert all(got[n][feed] is None for n in range(2, 9) for feed in LINE_FEEDS)


def test_loaded_feed_lines_split_into_tables_and_quarantine(spark, odd_dir):
    raw, folder = Tables(spark, odd_dir).raw_line, tempfile.mkdtemp(prefix="lines-")
    load_feed_lines(raw, folder)
    typed = [spark.read.parquet(os.path.join(folder, "tables", feed)) for feed in LINE_FEEDS]
    assert [t.drop("line_id").schema.simpleString() for t in typed] == [SCHEMAS[feed].simpleString() for feed in LINE_FEEDS]
    bad = spark.read.parquet(os.path.join(folder, "quarantine"))
    assert bad.count() and sum(t.count() for t in typed) + bad.count() == raw.count()
