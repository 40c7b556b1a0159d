"""Collocations against plain counting, on small made-up texts with odd rows."""

import random
import re
from collections import Counter

import numpy as np

from pitchline.llm import collocations
from pitchline.llm.collocations import count_pairs, find_collocations, phrases_of

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plainly_found(docs, max_words=3, min_count=10, top=2000):
    counts, total = {}, Counter()
    for text, lang in docs:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                own.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        some = {p: a for p, a in f.items() if a >= min_count and len(p) > 1}
        rows = []
        for p, a in some.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in some.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def made_up_docs(n):
    rng = random.Random(3)
    words = ["Red", "red", "car", "fast", "é", "日本", "new", "york", "city", "x" * 300]
    odd = [(None, "en"), ("", "en"), (" . ,\n", None), ("one", "fr"), ("red car\tred car", None)]
    return odd + [("".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\r\n"])
                           for _ in range(rng.randint(1, 60))), rng.choice(["en", "fr", None])) for _ in range(n)]


def test_equals_plain_counting(spark, monkeypatch):
    docs = made_up_docs(300)
    given = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, phrase int").repartition(5)
    want = plainly_found(docs)
    assert len(want) > 50
    assert sorted(map(tuple, find_collocations(given).collect())) == want
    short = find_collocations(given, top=7, max_words=4, min_count=3)
    assert sorted(map(tuple, short.collect())) == plainly_found(docs, 4, 3, 7)


def test_no_texts(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert find_collocations(empty).collect() == []
    assert find_collocations(spark.createDataFrame([(None, None), ("one", "en")], empty.schema)).collect() == []


def test_crowded_and_sparse_tiles_count_alike():
    rng = np.random.default_rng(1)
    a, b = (np.concatenate([rng.integers(0, 300, 90_000), rng.integers(0, 40_000, 5_000)]) for _ in range(2))
    which, left, right, n = count_pairs(a, b)
    assert Counter(zip(a.tolist(), b.tolist())) == dict(zip(zip(left.tolist(), right.tolist()), n.tolist()))
    assert (left[which] == a).all() and (right[which] == b).all()


def test_phrases_with_a_rare_part_are_left_out():
    none = np.zeros(collocations._BITS // 8, np.uint8)
    tokens = [b"a", b"b", b"\n", b"a", b"b", b"c"]
    assert len(phrases_of(tokens, 2, "en", [none])[0]) == 0
    phrases, n = phrases_of(tokens, 2, "en", [~none])
    assert dict(zip(phrases.to_pylist(), n.tolist())) == {b"a b": 2, b"b c": 1}
