"""Search of all documents for every item, against scoring each pair in a loop."""

import math
import random
import re
from collections import Counter

from pitchline.llm.reversed_search import search_documents, terms


def plain_terms(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


def plainly_ranked(docs, items, top):
    words = [plain_terms(t) for _, t in docs]
    N, L = sum(map(bool, words)), sum(map(len, words))
    df = Counter(w for own in words for w in set(own))
    out = []
    for item, text in items:
        asked = set(plain_terms(text))
        scored = []
        for (i, _), own in zip(docs, words):
            m = 10 + 90 * len(own) * N // L if own else 0
            tf = Counter(own)
            score = sum(math.floor(1000 * math.log((2 * N + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m))
                        for t in asked if tf[t])
            if score > 0 and i is not None:
                scored.append((-score, i))
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def test_equals_scoring_every_pair(spark):
    rng = random.Random(8)
    words = [*"abcdefghij", "Été", "日本", "x1"] + [f"rare{i}" for i in range(40)]
    text = lambda most: " -".join(rng.choice(words[:rng.choice([5, 13, 53])]) for _ in range(rng.randint(1, most)))
    docs = [(i, text(60)) for i in range(400)] + [(900 + i, "a b rare1") for i in range(30)]
    docs += [(7, docs[7][1]), (None, "rare2 rare2"), (2000, None), (2001, ""), (2002, " .. "), (-5, "a b rare1")]
    items = [(f"q{i}", text(12)) for i in range(30)] + [("none", None), ("blank", " !"), ("unknown", "zzz")]
    given = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(6)
    asked = spark.createDataFrame(items, "item_id string, text string")
    want = plainly_ranked(docs, items, 10)
    assert sorted(map(tuple, search_documents(given, asked).collect())) == want
    # An index of a few items at a time gives the same.
    assert sorted(map(tuple, search_documents(given, asked, top=3, index_entries=80).collect())) == plainly_ranked(docs, items, 3)


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "a b")], "item_id string, text string")
    assert search_documents(docs.limit(0), items).collect() == []
    assert search_documents(docs, items.limit(0)).collect() == []


def test_terms():
    assert terms("It's A-1, ÉTÉ_x") == ["it".encode(), b"s", b"a", b"1", "ÉtÉ".encode(), b"x"]
