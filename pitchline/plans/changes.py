"""When something changed: clubs' scoring levels, and words that are suddenly frequent in the news."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.operators.seasons import club_sides
from pitchline.plans.matches import played_matches
from pitchline.sources.tables import Tables

# Python functions of this module run inside tasks; ship their code with them.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["*"]))

#: Costs closer than this are equal; they are sums of logarithms.
SAME_COST = 1e-9


def level_starts(goals: np.ndarray, penalty: float) -> list[int]:
    """Where the stretches of constant scoring level start that explain ``goals`` at the least cost.

    The best division of each beginning of the history is built on those of
    shorter ones. A start that is already worse than the best division by more
    than it could ever gain is given up, so long histories stay fast.
    """
    total = np.concatenate([[0], np.cumsum(goals, dtype=np.int64)])
    cost, changes = np.zeros(len(goals) + 1), [()] * (len(goals) + 1)
    cost[0] = -penalty
    open_starts = np.array([0])
    for end in range(1, len(goals) + 1):
        scored, matches = total[end] - total[open_starts], end - open_starts
        stretch = -2 * scored * np.log(np.where(scored > 0, scored, 1) / np.where(scored > 0, matches, 1))
        whole = cost[open_starts] + stretch
        cost[end] = whole.min() + penalty
        best = open_starts[whole <= whole.min() + SAME_COST]
        changes[end] = min(((*changes[s], int(s)) for s in best), key=lambda c: (len(c), c))
        open_starts = np.append(open_starts[whole <= cost[end] + SAME_COST], end)
    return list(changes[-1])


def scoring_level_changes(match_result: DataFrame, penalty: float = 8.0) -> DataFrame:
    """Stretches of matches over which a club scored at one level: (team, stretch, first_date, last_date, matches, goals, level).

    A club's whole history is divided where its goals per match changed. Each
    further stretch costs ``penalty``, so a higher one gives fewer changes. One
    task holds the matches of one club, which are a few thousand at most.
    """
    def divide(history: pd.DataFrame) -> pd.DataFrame:
        history = history.sort_values(["match_date", "home_team"], kind="mergesort")
        starts = level_starts(history["scored"].to_numpy(), penalty)
        number = np.searchsorted(starts, np.arange(len(history)), side="right")
        out = history.groupby(number).agg(team=("team", "first"), first_date=("match_date", "first"), last_date=("match_date", "last"),
                                          matches=("scored", "size"), goals=("scored", "sum"))
        return out.assign(stretch=out.index, level=out["goals"] / out["matches"])

    sides = club_sides(played_matches(match_result)).select("team", "match_date", "home_team", "scored")
    return sides.groupBy("team").applyInPandas(
        divide, "team string, stretch int, first_date date, last_date date, matches bigint, goals bigint, level double")


def busy_months(gain: np.ndarray, switch: float) -> np.ndarray:
    """For each row of ``gain``, the months to call busy so that their gains less ``switch`` per run are greatest.

    Among equally good choices, the one with the fewest busy months is taken.
    """
    rows, months = gain.shape
    value, used = np.zeros((2, rows)), np.zeros((2, rows), dtype=np.int64)  # for calm and busy at the latest month
    value[1] = -np.inf
    from_busy = np.zeros((months, 2, rows), dtype=bool)
    for month in range(months):
        entered = value[0] - switch, value[0]
        for state in (0, 1):
            other = entered[1 - state]
            tie = np.abs(value[1] - other) <= SAME_COST
            from_busy[month, state] = np.where(tie, used[1] < used[0], value[1] > other)
        stay = from_busy[month]
        value = np.stack([np.where(stay[0], value[1], entered[1]), np.where(stay[1], value[1], entered[0]) + gain[:, month]])
        used = np.stack([np.where(stay[0], used[1], used[0]), np.where(stay[1], used[1], used[0]) + 1])
    tie = np.abs(value[1] - value[0]) <= SAME_COST
    busy, out = np.where(tie, used[1] < used[0], value[1] > value[0]), np.zeros((rows, months), dtype=bool)
    for month in reversed(range(months)):
        out[:, month] = busy
        busy = from_busy[month, busy.astype(int), np.arange(rows)]
    return out


def news_bursts(article: DataFrame) -> DataFrame:
    """Periods in which a word is unusually frequent in the news: (term, first_month, last_month, articles, strength).

    A word is either calm, at its usual share of articles, or busy, at twice
    that share; becoming busy has a price that grows with the months covered.
    The most likely course over all months decides. Words in half of all
    articles or more have no bursts. ``strength`` tells how much better busy
    explains the period than calm. Articles without a date are left out.
    """
    dated = article.where(F.col("published").isNotNull())
    month = (F.year("published") * 12 + F.month("published") - 1).alias("month")
    per_month = dict(dated.select("article_id", month).distinct().groupBy("month").count().collect())  # a row a month
    first, last = (min(per_month), max(per_month)) if per_month else (0, 0)
    written = np.array([per_month.get(m, 0) for m in range(first, last + 1)], dtype=np.float64)
    switch = 0.5 * math.log(len(written))

    def find(batches):
        for terms in batches:
            found = np.zeros((len(terms), len(written)))
            for row, (months, counts) in enumerate(zip(terms["months"], terms["counts"])):
                found[row, np.asarray(months) - first] = counts
            share = found.sum(axis=1, keepdims=True) / written.sum()
            gain = found * math.log(2) + (written - found) * (np.log1p(-2 * share) - np.log1p(-share))
            edges = np.diff(np.pad(busy_months(gain, switch), ((0, 0), (1, 1))).astype(np.int8), axis=1)
            (row, start), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
            until = lambda a: np.pad(np.cumsum(a, axis=1), ((0, 0), (1, 0)))
            over = lambda a: until(a)[row, end] - until(a)[row, start]
            yield pd.DataFrame({"term": terms["term"].to_numpy()[row], "first": start + first, "last": end - 1 + first,
                                "articles": over(found).astype(np.int64), "strength": over(gain)})

    words = F.array_distinct(F.regexp_extract_all(F.lower("body"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0))
    counts = (dated.select("article_id", month, F.explode(words).alias("term")).distinct()
              .groupBy("term", "month").agg(F.count("*").alias("n")))
    terms = counts.groupBy("term").agg(F.sum("n").alias("total"), F.collect_list(F.struct("month", "n")).alias("by_month"))
    bursts = (terms.where(F.col("total") * 2 < float(written.sum()))
              .select("term", F.col("by_month.month").alias("months"), F.col("by_month.n").alias("counts"))
              .mapInPandas(find, "term string, first int, last int, articles bigint, strength double"))
    day = lambda c: F.make_date(F.floor(F.col(c) / 12).cast("int"), F.col(c) % 12 + 1, F.lit(1))
    return bursts.select("term", day("first").alias("first_month"), day("last").alias("last_month"), "articles", "strength")


def scoring_level_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring_level_changes(Tables(spark, base_dir).match_result)


def news_bursts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return news_bursts(Tables(spark, base_dir).article)
