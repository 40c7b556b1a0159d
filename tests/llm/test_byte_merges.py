"""Byte-level encoding by ranked merges, compared with a plain loop and with the public encoder."""

import random

import pytest
import tiktoken

from pitchline.llm import byte_merges
from pitchline.llm.byte_merges import SPLIT, ByteMerges, joined_pairs, merge

ODD = ["", " ", "\n\n  x", "it's we'll", "a" * 3000, "漢字" * 900, "𐤀 é ß", "\x00\x1c\t", "𐺀 new letters 𑷠"]


@pytest.fixture(scope="module")
def ranks():
    return byte_merges.default_ranks()


def plainly_merged(part, ranks):
    parts = [part[i:i + 1] for i in range(len(part))]
    while True:
        found = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        if not found:
            return [ranks[p] for p in parts]
        i = min(found)[1]
        parts[i:i + 2] = [parts[i] + parts[i + 1]]


def random_texts(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice("aaabcde  '\n\t12.é漢stl") for _ in range(rng.randint(0, 90))) for _ in range(n)]


def test_merges_like_a_plain_loop():
    rng = random.Random(5)
    ranks = {bytes([b]): b for b in range(256)}
    while len(ranks) < 300:  # tokens over three letters, many of which overlap
        ranks.setdefault(b"".join(rng.choice([k for k in ranks if not k.strip(b"abc")]) for _ in range(2)), len(ranks))
    parts = ["".join(rng.choice("abc") for _ in range(rng.randint(1, 60))).encode() for _ in range(500)]
    want = [[ranks[p]] if p in ranks else plainly_merged(p, ranks) for p in parts]
    assert [merge(p, ranks) for p in parts] == want
    codec = ByteMerges(ranks, joined_pairs(ranks))
    assert [ids.tolist() for ids in codec.encode([p.decode() for p in parts])] == want


def test_same_tokens_as_the_public_encoder(ranks):
    public = tiktoken.Encoding("public", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    codec = ByteMerges(ranks, joined_pairs(ranks), byte_merges._newer_letters())
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    texts = [*random_texts(400, 1), *ODD, every]
    assert [ids.tolist() for ids in codec.encode(texts)] == [public.encode_ordinary(t) for t in texts]


def test_columns_keep_every_row_and_decode_to_the_text(spark, ranks):
    texts = [*random_texts(50, 2), *ODD, None, "twice", "twice"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, ids string")
    coded = docs.select("text", byte_merges.encoded("text", ranks, spark).alias("coded"))
    rows = coded.select("text", "coded", byte_merges.decoded("coded", ranks, spark).alias("back")).collect()
    assert sorted(r["text"] or "" for r in rows) == sorted(t or "" for t in texts)
    assert all(bytes(r["back"]).decode() == (r["text"] or "") for r in rows)
    assert all(r["coded"] == [] for r in rows if not r["text"])
    assert coded.limit(0).select(byte_merges.decoded("coded", ranks, spark)).collect() == []
