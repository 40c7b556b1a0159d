"""Token counts over many edits, revisits with repeated headers, and licence notices as they are written."""

import random

import pytest

from pitchline.llm import bpe, edited_counts, licenses, revisits, simhash

ARCHIVED = "capture_id long, url string, captured_at timestamp, revisit boolean, headers map<string,string>"


def test_a_grown_document_is_not_encoded_again():
    codec, rng = bpe.BytePairs(bpe.codec_parts(bpe.default_definition())), random.Random(4)
    text = "It begins here."
    tree = edited_counts.CountTree.of(text, codec)
    for i in range(1000):
        text, _ = tree.edit(text, len(text), 0, " " + " ".join(rng.choice(["match", "goal", "away,", "12"]) for _ in range(150)), codec)
    assert tree.tokens[1] == len(codec.encode(text)) and tree.chars[1] == len(text)
    for _ in range(50):
        at = rng.randrange(len(text))
        text, encoded = tree.edit(text, at, 1, "x", codec)
        assert encoded < 5 * edited_counts.LEAF_CHARS
    assert tree.tokens[1] == len(codec.encode(text))


def test_counts_of_a_table(spark):
    definition = bpe.default_definition()
    rows = [(1, "one two", [(3, 4, " three"), (99, 0, "!")]), (1, "one two", [(3, 4, " three"), (99, 0, "!")]),
            (2, None, None), (3, "", [(0, 0, "new text"), None]), (None, "é" * 50, [(None, None, None)])]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, edits array<struct<at:int,remove:int,insert:string>>, counted int")
    docs = docs.withColumn("tree", edited_counts.count_trees(docs.text, definition, spark))
    out = edited_counts.count_after_edits(docs, definition)
    codec = bpe.BytePairs(bpe.codec_parts(definition))
    want = [len(codec.encode(t)) for t in ("one three!", "one three!", "", "new text", "é" * 50)]
    assert sorted(r["counted_"]["n_tokens"] for r in out.collect()) == sorted(want)
    assert edited_counts.count_after_edits(docs.limit(0), definition).collect() == []


def plainly_resolved(captures):
    """The latest earlier response of each revisit, and what becomes of its headers."""
    def tidy(headers):
        out = {}
        for name in sorted(headers or {}):
            value = headers[name]
            own = out.setdefault(name.lower(), [])
            if value is not None and value not in own:
                own.append(value)
        return {k: ", ".join(v) if v else None for k, v in out.items()}

    out = []
    for i, url, at, revisit, headers in captures:
        if revisit:
            earlier = [(c[2], c[0], c[4]) for c in captures if not c[3] and c[1] == url and c[2] < at]
            if not earlier:
                out.append((i, None, "missing", None))
                continue
            _, found, old = max(earlier, key=lambda c: c[:2])
            old, new = tidy(old), tidy(headers)
            a, b = ((old.get(k), new.get(k)) for k in ("etag", "last-modified"))
            a = [x and x.removeprefix("W/") for x in a]
            same = a[0] == a[1] if None not in a else None in b or b[0] == b[1]
            merged = old | {k: v for k, v in new.items() if k in revisits.UPDATED_HEADERS}
            out.append((i, found, "resolved", merged) if same else (i, None, "changed", None))
    return out


def test_revisits_with_repeated_headers(spark):
    import datetime

    rng, start = random.Random(6), datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    names = ["ETag", "etag", "Vary", "vary", "VARY", "Last-Modified", "Date", "Content-Type"]
    captures = [(i, f"http://a.com/{rng.randint(0, 9)}", start + datetime.timedelta(hours=rng.randint(0, 99)), rng.random() < 0.6,
                 {n: rng.choice(["1", "2", "W/1", None]) for n in rng.sample(names, rng.randint(0, 6))}) for i in range(400)]
    found = revisits.resolve_revisits(spark.createDataFrame(captures, ARCHIVED))
    key = lambda r: r[0]
    assert sorted(map(tuple, found.collect()), key=key) == sorted(plainly_resolved(captures), key=key)
    # A capture stored twice is answered twice; no captures, no answers.
    twice = spark.createDataFrame(captures + captures[:9], ARCHIVED)
    assert revisits.resolve_revisits(twice).count() == sum(c[3] for c in captures + captures[:9])
    assert revisits.resolve_revisits(twice.limit(0)).collect() == []


@pytest.mark.parametrize("text, want", [
    ("// SPDX-License-Identifier: Apache-2.0\nint main()", ["Apache-2.0"]),
    ("SPDX-License-Identifier: (MIT OR Apache-2.0)", ["Apache-2.0", "MIT"]),
    ("SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0-or-later"]),
    ("This project is licensed under the MIT License - see the LICENSE file for details.", ["MIT"]),
    ("License: MIT", ["MIT"]),
    ("name = x\nlicense = \"BSD-3-Clause\"\n", ["BSD-3-Clause"]),
    ("Licensed under the Apache License 2.0.", ["Apache-2.0"]),
    ("It is licensed under either MIT or Apache-2.0, as you like.", ["Apache-2.0", "MIT"]),
    ("Released under the terms of the GNU General Public License, version 2 or later.", ["GPL-2.0-or-later"]),
    ("Distributed under GPLv3.", ["GPL-3.0-only"]),
    ("This is not released under the MIT License.", []),
    ("It isn't licensed under Apache-2.0 any more.", []),
    ("It was never publicly available under the MIT License.", []),
    ("A talk was held, available under mit roof.", []),
    ("The MIT License is short. License plates: none.", []),
])
def test_usual_notices(spark, text, want):
    df = spark.createDataFrame([(text, 1)], "text string, licenses int")
    assert sorted(licenses.find_licenses(df).first()["licenses_"]) == want


def test_shards_stay_small_with_a_small_sample(spark, monkeypatch):
    rows = spark.range(40_000).selectExpr("xxhash64(id) AS fp")
    sizes = []
    build = simhash.build_tree
    monkeypatch.setattr(simhash, "build_tree", lambda sample, mask, leaf: sizes.append((len(sample), leaf)) or build(sample, mask, leaf))
    simhash.near_links(rows, sample_rows=50, shard_rows=400).count()
    assert all(leaf * 40_000 / n < 800 for n, leaf in sizes)
