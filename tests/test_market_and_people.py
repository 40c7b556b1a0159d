"""Bid survival, board changes and near names, on made-up rows and against plain versions."""

import datetime as dt
import random

import pytest

from pitchline.plans import people
from pitchline.schema import SCHEMAS


def _reports(spark, rows):
    return spark.createDataFrame([(p, c, s, o, dt.datetime(2024, 1, day, 12)) for p, c, s, o, day in rows], SCHEMAS["transfer"])


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_names_are_joined_without_a_broadcast(spark, capsys):
    people.near_names(spark.createDataFrame([("a", "Ada B", dt.date(1990, 1, 1))], "id string, name string, born date")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_names_against_all_pairs(spark):
    rng, names = random.Random(3), ["Zoë Ångström", "Al Li", "Ann", "", "ab", "Maria de la Cruz", "O'Neill Seán"]
    rows = []
    for i in range(400):
        name = list(rng.choice(names))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(name))
            name[at:at + rng.randint(0, 1)] = rng.choice(["", "é", "a", " ", "X"])
        rows.append((f"{i:03}", "".join(name), dt.date(1990 + rng.randint(0, 1), rng.randint(1, 2), rng.randint(1, 3))))
    want = set()
    for i, (a, x, d) in enumerate(rows):
        for b, y, e in rows[i + 1:]:
            n = _edits(x.lower(), y.lower())
            if n <= 2 and (d.year == e.year) + (d.month == e.month) + (d.day == e.day) >= 2:
                want.add((a, b, x, y, n))
    odd = [("n", None, dt.date(1990, 1, 1)), ("m", "Ann", None), (None, "Ann", dt.date(1990, 1, 1))]
    found = people.near_names(spark.createDataFrame(rows + rows[:50] + odd, "id string, name string, born date")).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want
