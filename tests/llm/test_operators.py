"""Corpus operators against brute force, on small made-up texts with odd rows."""

import os
import random
import re
import textwrap

import numpy as np
import pytest
from tokenizers import Tokenizer

from pitchline.llm import (
    bpe,
    decontamination,
    edited_counts,
    language_id,
    licenses,
    quality_classifier,
    quality_rules,
    revisits,
    simhash,
    toxicity,
)

TEXT = "doc_id long, text string, n_chars long, score string, stats string"
ODD = [None, "", " \n\t", "!!! 123", "one", "A b c d e f g h i j k l m n o p q r s t u v w x y z " * 3, "x" * 70_000,
       "é ß 日本 😀 <|endoftext|> it's\n\n  done", "same line\nsame line\nother"]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, one of them twice, one without an id, and columns named like the results."""
    rows = [(i, t, len(t or ""), "mine", None) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows + [rows[4], (None, "no id", None, None, None)], TEXT).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], TEXT)


@pytest.fixture(scope="module")
def definition():
    return bpe.default_definition()


def test_language(spark, odd, empty):
    rows = [(i, w, w[:2]) for i, w in enumerate(["the house and the garden " * 5, "das haus und der garten " * 5] * 5)]
    train = spark.createDataFrame(rows + [(90, None, "xx"), (91, "text", None)], "doc_id long, text string, lang string")
    model = language_id.train_language_filters(train)
    asked = spark.createDataFrame([(1, "the garden", 0), (2, "der garten und", 0), (3, "12 ?", 0), (4, None, 0)],
                                  "doc_id long, text string, score int")
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(asked, model).collect()}
    assert found == {1: "th", 2: "da", 3: "und", 4: "und"}
    assert language_id.identify_languages(odd, model).count() == odd.count()
    none = language_id.train_language_filters(train.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(odd, none).collect()} == {"und"}
    assert language_id.identify_languages(empty, model).count() == 0


def test_a_rare_language_is_known_however_many_documents_there_are(spark):
    rows = [(i, "the house and the garden", "en") for i in range(3000)] + [(-1, "дом и сад у реки", "ru")]
    train = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train_language_filters(train, max_documents=20)
    assert model.languages == ["en", "ru"]
    asked = spark.createDataFrame([(1, "сад и дом у реки"), (2, "the garden")], "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.score > 0.2) for r in language_id.identify_languages(asked, model).collect()}
    assert found == {1: ("ru", True), 2: ("en", True)}


def test_trees_find_every_near_fingerprint(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 400, np.int64).view(np.uint64)
    near = [b ^ np.uint64(sum(1 << int(k) for k in rng.choice(64, rng.integers(1, 7), replace=False))) for b in base for _ in range(4)]
    values = np.unique(np.concatenate([base, np.array(near, np.uint64)]))
    parent = list(range(len(values)))

    def root(parent, x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, v in enumerate(values):
        for j in np.flatnonzero(np.bitwise_count(values[:i] ^ v) <= 4):
            parent[root(parent, int(j))] = root(parent, i)
    df = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fp long")
    at = {int(v): i for i, v in enumerate(values.view(np.int64))}
    other = list(range(len(values)))
    for r in simhash.near_links(df, shard_rows=40).collect():
        assert bin((r.a ^ r.b) & (2**64 - 1)).count("1") <= 4
        other[root(other, at[r.a])] = root(other, at[r.b])
    pairs = {(root(parent, i), root(other, i)) for i in range(len(values))}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_near_copy_groups(odd, empty):
    found = [(r.doc_id, r.fp, r.component) for r in simhash.group_near_copies(odd).collect()]
    assert len(found) == odd.count()
    assert {c for d, fp, c in found if fp == 0} == {0} and sum(fp == 0 for _, fp, _ in found) == 3
    assert simhash.group_near_copies(empty).count() == 0
    kept = simhash.keep_one_of_each_group(odd.sparkSession, odd, "")
    assert kept.columns == odd.columns and kept.where("doc_id = 4").count() == 1 and kept.where("doc_id is null").count() == 1


def test_tokens_equal_the_library(spark, odd, empty, definition):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for size in (bpe.SEGMENT_CHARS, 50):
        got = bpe.encode_documents(odd, definition, segment_chars=size, decode=True)
        got = got.withColumn("back", bpe.decoded("ids", definition, spark))
        assert got.where("not text <=> back").count() == 0
        rows = sorted(((r.doc_id, list(r.ids), r.back) for r in got.collect() if r.doc_id is not None))
        want = [(i, library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in enumerate(ODD)]
        assert rows == sorted([*want, want[4]])
    assert bpe.encode_documents(empty, definition).count() == 0


def test_joined_and_edited_tokens(definition, monkeypatch):
    codec, rng = bpe.BytePairs(bpe.codec_parts(definition)), random.Random(2)
    monkeypatch.setattr(edited_counts, "LEAF_CHARS", 40)
    parts = ["a", "the", " ", "  ", "\n", "'s", "'ll", "!!", "é", "日本", "😀", "12", " word", "ing", "<|endoftext|>", "<|endof"]
    for _ in range(500):
        text = "".join(rng.choices(parts, k=rng.randint(0, 200)))
        size = rng.choice([7, 50, 150])
        cut = [text[i:i + size] for i in range(0, max(1, len(text)), size)]
        assert list(codec.join_all([(c.encode(), codec.encode(c)) for c in cut])) == list(codec.encode(text))
        tree = edited_counts.CountTree.of(text, codec)
        for _ in range(4):
            text, _ = tree.edit(text, rng.randint(0, len(text) + 2), rng.choice([0, 1, 60]), "".join(rng.choices(parts, k=3)), codec)
            assert (tree.tokens[1], tree.chars[1]) == (len(codec.encode(text)), len(text))


def _statistics(text):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    words = word.findall(text or "")
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {j for v in places.values() if len(v) > 1 for i in v for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if word.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_quality_statistics_and_rules(spark, odd):
    got = quality_rules.with_text_statistics(odd)
    assert got.count() == odd.count() and got.columns == [*odd.columns, "stats_"]
    for r in got.collect():
        assert tuple(r.stats_)[:5] == _statistics(r.text)
    texts = [("good words here and there " * 3 + str(i), True) for i in range(60)]
    texts += [("bad## wor$$ds here** and## there%% " * 3 + str(i), False) for i in range(60)]
    rows = spark.createDataFrame([(t, g, i % 3 == 0) for i, (t, g) in enumerate(texts)], "text string, good boolean, prune boolean")
    rows = quality_rules.with_text_statistics(rows)
    rules = quality_rules.learn_rules(rows)
    judged = rows.select("good", (quality_rules.rule_number(rules, "stats") == 0).alias("kept")).collect()
    assert rules and all(r.good == r.kept for r in judged)
    assert quality_rules.learn_rules(rows.limit(0)) == []


def test_benchmark_overlap(spark, odd, empty):
    rng = random.Random(6)
    draw = lambda n: [rng.choice("abcdefgh") + rng.choice("ijk") for _ in range(n)]
    items = [(f"i{k}", draw(n)) for k, n in enumerate([30, 12, 10, 9, 4, 1, 0, 25])]
    docs = []
    for k in range(60):
        words = draw(rng.choice([0, 5, 40, 200]))
        if k % 2:
            source = rng.choice(items)[1]
            at = rng.randint(0, len(words))
            words[at:at] = source[rng.randint(0, 3):][:rng.randint(8, 20)]
        docs.append((k, words))
    bench = spark.createDataFrame([(i, " ".join(w).upper()) for i, w in items] + [("n", None), (None, "aa bb")], "item_id string, text string")
    found = decontamination.find_benchmark_text(spark.createDataFrame([(k, "-".join(w)) for k, w in docs], "doc_id long, text string"), bench)
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    for k, words in docs:
        hit, names = set(), set()
        for name, item in items:
            n = min(10, len(item))
            windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in windows:
                    names.add(name)
                    hit |= set(range(i, i + n))
        assert got[k] == (len(words), len(hit), sorted(names))
    assert decontamination.find_benchmark_text(odd, bench).count() == odd.count()
    assert decontamination.find_benchmark_text(odd, bench.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.find_benchmark_text(empty, bench).count() == 0


def test_rows_are_kept_by_their_own_text(spark, tmp_path):
    # Made-up texts; ids are missing or repeated.
    leak, a, b, c = (" ".join(f"{name}{i}" for i in range(40)) for name in ("leak", "apple", "bear", "cloud"))
    spark.createDataFrame([("q", leak)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, leak), (None, a), (None, a), (1, b), (1, leak), (1, c), (2, c), (None, c)],
                                 "doc_id long, text string")
    clean = decontamination.keep_uncontaminated(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns
    assert sorted(clean.collect(), key=str) == sorted([r for r in docs.collect() if r.text != leak], key=str)
    one_each = simhash.keep_one_of_each_group(spark, docs, str(tmp_path))
    assert one_each.columns == docs.columns
    kept = {(r.doc_id, r.text) for r in one_each.collect()}
    assert kept == {(1, leak), (None, a), (1, b), (1, c)} and one_each.count() == 4


def test_classifiers_learn_and_take_odd_rows(spark, odd):
    # Made-up labels: shouting texts are poor, texts with the word "blorkish" are toxic.
    rows = [(f"calm text number {i} about gardens", 30, 1, 0) for i in range(80)] + [(f"SHOUT!! {i} NOISE!! BLORKISH!!", 30, 0, 1) for i in range(80)]
    df = spark.createDataFrame(rows, "text string, n_chars int, good int, toxic int")
    quality = quality_classifier.train_quality_model(df.withColumnRenamed("good", "label"))
    toxic = toxicity.train_toxicity_model(df.withColumnRenamed("toxic", "label"))
    assert all((r.score >= 0.5) == (r.good == 1) for r in quality_classifier.score_quality(df, quality).collect())
    assert all(r.predicted == r.toxic for r in toxicity.score_toxicity(df, toxic).collect())
    for scored in (quality_classifier.score_quality(odd, quality), toxicity.score_toxicity(odd, toxic)):
        assert [0 <= r.score_ <= 1 for r in scored.collect()] == [True] * odd.count()
    nothing = df.limit(0)
    assert quality_classifier.train_quality_model(nothing.withColumnRenamed("good", "label")).bias == 0
    assert toxicity.train_toxicity_model(nothing.withColumnRenamed("toxic", "label")).bias < 0


def test_licenses(spark, odd):
    grant, condition = [s for s, name in licenses.SENTENCES.items() if name in ("mit-grant", "mit-condition")]
    texts = ["Hello.\nReleased under the MIT License.", f"{grant}:\n{condition}.", f"{condition}. {grant}:",
             "Licensed under the Apache License, Version 2.0. Fine.\nAll rights reserved.", "MIT License is nice."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r.licenses for r in licenses.find_licenses(df).orderBy("doc_id").collect()]
    assert found == [["MIT"], ["MIT"], [], ["Apache-2.0", "LicenseRef-all-rights-reserved"], []]
    assert licenses.find_licenses(odd).count() == odd.count()


# Published notices, shortened to the part that names the licence. Names and years are made up.
BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
       "the following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, "
       "this list of conditions and the following disclaimer.\n\n2. Redistributions in binary form must reproduce the "
       "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
       "materials provided with the distribution.")
NAMES = ("the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
         "derived from this software without specific prior written permission.")
GNU = ("This program is free software{} you can redistribute it and/or modify it under the terms of the GNU {} Public "
       "License as published by the Free Software Foundation{} version {} of the License{}.")
LATER = ", or (at your option) any later version"
NOTICES = [
    ("MIT", 'Copyright (c) 2020 A. Nyone. All rights reserved.\n\nPermission is hereby granted, free of charge, to any '
            'person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the '
            'Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
            'distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is '
            'furnished to do so, subject to the following conditions:\n\nThe above copyright notice and this permission '
            'notice shall be included in all copies or substantial portions of the Software.'),
    ("BSD-2-Clause", f"Copyright (c) 2020, A. Nyone\nAll rights reserved.\n\n{BSD}"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   'compliance with the License. You may obtain a copy of the License at'),
    ("Apache-2.0", 'The authors license this file to You under the Apache License, Version 2.0 (the "License"); you may '
                   'not use this file except in compliance with the License.'),
    ("BSD-3-Clause", f"{BSD}\n\n3. Neither {NAMES}"),
    ("BSD-4-Clause", f"{BSD}\n\n3. All advertising materials mentioning features or use of this software must display the "
                     f"following acknowledgement: This product includes software by A. Nyone.\n\n4. Neither {NAMES}"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
             'granted.\n\nTHE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES.'),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
             "alter it and redistribute it freely, subject to the following restrictions:"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
                'and accompanying documentation covered by this license (the "Software") to use it.'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
                "2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, A. Nyone has waived all copyright and related or neighboring rights to "
                "This Work."),
    ("LGPL-3.0-or-later", GNU.format(":", "Lesser General", ", either", 3, LATER)),
    ("LGPL-3.0-only", "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007"),
    ("LGPL-2.1-or-later", GNU.format(";", "Lesser General", "; either", 2.1, LATER)),
    ("LGPL-2.1-only", GNU.format(";", "Lesser General", ";", 2.1, "")),
    ("LGPL-2.0-or-later", GNU.format(";", "Library General", "; either", 2, LATER)),
    ("LGPL-2.0-only", GNU.format(";", "Library General", ";", 2, "")),
    ("AGPL-3.0-or-later", GNU.format(":", "Affero General", ", either", 3, LATER)),
    ("AGPL-3.0-only", GNU.format(":", "Affero General", ",", 3, "")),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under CC BY-NC-ND 4.0."),
    ("GPL-3.0-or-later", GNU.format(":", "General", ", either", 3, LATER)),
    ("GPL-3.0-only", GNU.format(":", "General", ",", 3, "")),
    ("GPL-2.0-or-later", GNU.format(";", "General", "; either", 2, LATER)),
    ("GPL-2.0-only", GNU.format(";", "General", ";", 2, "")),
    ("MIT", "This software is released under the MIT License."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("LicenseRef-all-rights-reserved", "Copyright 2020 A. Nyone. All rights reserved."),
]


def test_every_licence_notice_however_it_is_set(spark):
    assert {licence for licence, _ in NOTICES} == {licence for licence, _ in licenses.RULES}
    rows = []
    for licence, notice in NOTICES:
        rows.append((licence, "as it is", notice))
        for mark in ("", "    ", "# ", " * ", "// ", "dnl ", "> "):
            lines = [mark + line for part in notice.split("\n") for line in textwrap.wrap(part, 60) or [""]]
            rows.append((licence, mark, "\r\n".join(["Some text", *lines, "", "More text."])))
    df = spark.createDataFrame(rows, "licence string, mark string, text string")
    wrong = [(r.licence, r.mark, r.licenses) for r in licenses.find_licenses(df).collect() if r.licenses != [r.licence]]
    assert wrong == []


def test_revisits(spark):
    # Made-up captures: address, day, revisit, headers.
    rows = [(1, "HTTP://A.com:80", 1, False, {"ETag": "x", "Type": "html"}), (2, "http://a.com/#top", 9, True, {"etag": "W/x", "Date": "now"}),
            (3, "http://a.com/", 1, True, {}), (4, "http://a.com/", 20, True, {"etag": "y"}), (5, None, 3, True, None),
            (6, "http://a.com/", 30, False, None), (7, "http://a.com/", 31, True, None)]
    df = spark.createDataFrame(rows, "capture_id long, url string, day int, revisit boolean, headers map<string,string>")
    df = df.selectExpr("*", "timestamp_seconds(day * 86400) AS captured_at")
    found = {r.capture_id: (r.response_id, r.outcome, r.headers) for r in revisits.resolve_revisits(df).collect()}
    assert found == {2: (1, "resolved", {"etag": "W/x", "type": "html", "date": "now"}), 3: (None, "missing", None),
                     4: (None, "changed", None), 5: (None, "missing", None), 7: (6, "resolved", {})}
