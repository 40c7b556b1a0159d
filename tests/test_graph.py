"""Connected components and near-copy pairs on made-up input with known answers."""

import random

from pitchline.operators.graph import connected_components, links_through
from pitchline.operators.similarity import near_duplicates


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1000)] + [(5000, 5000)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1001)} | {5000: 5000}


def test_links_through_shared_values(spark):
    rows = spark.createDataFrame([("x", 1), ("y", 1), ("y", 2), ("z", 2), ("w", 3)], "club string, player int")
    found = {r.node: r.component for r in connected_components(links_through(rows, "club", "player")).collect()}
    assert found == {"x": "x", "y": "x", "z": "x", "w": "w"}


def test_no_near_copy_is_missed(spark):
    # Made-up texts: each has a copy with a few words changed.
    rng, texts = random.Random(4), []
    for _ in range(600):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.randint(40, 90))]
        copy = list(words)
        copy[rng.choice([0, -1, len(copy) // 2])] = "changed"
        texts += [" ".join(words), " ".join(copy)]

    def shingles(t):
        w = t.split()
        return {tuple(w[i:i + 3]) for i in range(len(w) - 2)}

    sets = [shingles(t) for t in texts]
    want = {(i, i + 1) for i in range(0, 1200, 2) if len(sets[i] & sets[i + 1]) >= 0.9 * len(sets[i] | sets[i + 1])}
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, body string")
    assert {(r.a, r.b) for r in near_duplicates(docs, "id", "body").collect()} == want and len(want) > 400


def test_near_copies_of_every_size_and_threshold(spark):
    # Made-up texts of few words, so that unrelated ones share many shingles too.
    rng, texts = random.Random(6), [""]
    for size in list(range(1, 40)) * 4:
        words = [rng.choice("ab") for _ in range(size)] if size % 3 else [f"w{rng.randrange(99)}" for _ in range(size)]
        texts += [" ".join(words), " ".join(words + ["more"]), " ".join(words[1:])]
    sets = [{tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} for w in (t.split() for t in texts)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, body string")
    for threshold in (0.4, 0.75, 0.9, 1.0):
        want = {(i, j) for j in range(len(sets)) for i in range(j) if len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j])}
        found = near_duplicates(docs, "id", "body", threshold)
        assert {(r.a, r.b) for r in found.collect()} == want and want


def test_near_copies_are_joined_without_a_broadcast(spark, capsys):
    near_duplicates(spark.createDataFrame([(1, "a b c d"), (2, "a b c d")], "id long, body string"), "id", "body").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
