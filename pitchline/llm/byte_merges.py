"""Byte-pair encoding by ranked merges, kept in a segment tree over byte positions.

A text is split by a pattern and every match is encoded by itself: its bytes
are the first parts, and the two neighbouring parts whose joined bytes have the
lowest rank are merged, the leftmost of equals first, until no neighbours have
one. A segment tree holds the rank of every part with its right neighbour, so
the next merge is found and its neighbours are updated in logarithmic time. A
match of a million letters thus takes little longer per byte than a short word.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain, filterfalse, islice

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchline.llm.text import read_corpus_table

# How the vocabulary's texts are split before bytes are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NONE = 2**31 - 1
# Matches encoded together, the longest (in bytes) of those merged side by side, and how many bytes of them at a time.
_AT_ONCE, _WIDE, _CELLS = 1 << 18, 1 << 10, 1 << 19
# Characters of distinct matches whose ids are remembered before they are forgotten.
_REMEMBERED = 3 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a vocabulary file with one token per line, in base64, and its rank."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def merge(part: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of the tokens of one match. Every single byte must have a rank."""
    if part in ranks:
        return [ranks[part]]
    n = len(part)
    size = 1 << (n - 1).bit_length()
    # The leaf of a position holds the rank of the part that starts there joined with the next.
    tree = array("i", [_NONE]) * (2 * size)
    for i in range(n - 1):
        tree[size + i] = ranks.get(part[i:i + 2], _NONE)
    for k in range(size - 1, 0, -1):
        tree[k] = min(tree[2 * k], tree[2 * k + 1])
    end, before = array("i", range(1, n + 1)), array("i", range(-1, n - 1))

    def put(i: int, rank: int) -> None:
        k = size + i
        tree[k] = rank
        while k > 1:
            k //= 2
            low = min(tree[2 * k], tree[2 * k + 1])
            if tree[k] == low:
                break
            tree[k] = low

    def rank_at(i: int) -> int:
        return ranks.get(part[i:end[end[i]]], _NONE) if end[i] < n else _NONE

    while tree[1] != _NONE:
        k = 1
        while k < size:
            k = 2 * k if tree[2 * k] == tree[k] else 2 * k + 1
        left, right = k - size, end[k - size]
        end[left] = end[right]
        if end[left] < n:
            before[end[left]] = left
        put(right, _NONE)
        put(left, rank_at(left))
        if before[left] >= 0:
            put(before[left], rank_at(before[left]))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[part[at:end[at]]])
        at = end[at]
    return ids


def _newer_letters() -> str:
    """Ranges of letters and digits added to Unicode after the version by which tokenizers split.

    They are written as in a set of a regular expression. Splitting has to treat them as other characters, or else tokens differ
    from those that models are trained on.
    """
    known = "".join(regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))))
    byte = {bytes([b]): b for b in range(256)}
    unassigned = tiktoken.Encoding("unassigned", pat_str=r"\p{Cn}+", mergeable_ranks=byte, special_tokens={})
    codes = np.array([*map(ord, unassigned.decode(unassigned.encode_ordinary(known)))])
    runs = np.split(codes, np.flatnonzero(np.diff(codes) != 1) + 1)
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs if len(run))


def joined_pairs(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Every two tokens that together are a token, as one sorted number each, and the token that they make."""
    pairs = {ranks[token[:k]] << 32 | ranks[token[k:]]: i for token, i in ranks.items()
             for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks}
    codes = sorted(pairs)
    return np.array([*codes, np.iinfo(np.int64).max]), np.array([*map(pairs.get, codes), _NONE], np.int32)


class ByteMerges:
    """Encoder for one vocabulary and its :func:`joined_pairs`. ``newer`` has the ranges of characters to be split like signs."""

    def __init__(self, ranks: dict[bytes, int], pairs: tuple[np.ndarray, np.ndarray], newer: str = "", split: str = SPLIT):
        self.ranks, self.split = ranks, regex.compile(split)
        self.newer = re.compile(f"[{newer}]") if newer else None
        self.first_newer = ord(newer[0]) if newer else 0
        self.pairs, self.joined = pairs
        self.no_part = max(ranks.values()) + 1
        self.byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self._forget()

    def _forget(self) -> None:
        """Start with no match remembered: neither its number nor, by that, its ids."""
        self.number, self.held = {}, 0
        self.ids, self.starts, self.sizes = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def _matches(self, text: str) -> Iterator[str]:
        if self.newer and not text.isascii():
            codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            if codes.max() >= self.first_newer and self.newer.search(text):
                plain = self.newer.sub("\N{SECTION SIGN}", text)
                return (text[m.start():m.end()] for m in self.split.finditer(plain))
        if len(text) <= _AT_ONCE:
            return iter(self.split.findall(text))
        return (m[0] for m in self.split.finditer(text))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of every text."""
        out, matches, owners = [[np.empty(0, np.int32)] for _ in texts], [], []
        for text, ids in zip(texts, out):
            found = self._matches(text)
            while some := list(islice(found, _AT_ONCE - len(matches))):
                matches += some
                owners.append((ids, len(some)))
                if len(matches) == _AT_ONCE:
                    self._encode(matches, owners)
                    matches, owners = [], []
        if matches:
            self._encode(matches, owners)
        return [np.concatenate(ids) for ids in out]

    def _encode(self, matches: list[str], owners: list[tuple[list, int]]) -> None:
        """Encode every match that is not remembered, and add the ids to their texts."""
        if new := list(dict.fromkeys(filterfalse(self.number.__contains__, matches))):
            ids, starts, sizes = self._merge_all(pa.array(new, pa.string()).cast(pa.binary()))
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            self.starts = np.concatenate([self.starts, starts + len(self.ids)])
            self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
            self.held += sum(map(len, new))
        which = np.fromiter(map(self.number.__getitem__, matches), np.int64, len(matches))
        size = self.sizes[which]
        ends = np.cumsum(size)
        flat, start, match = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[which] - ends + size, size)], 0, 0
        for to, n in owners:
            match += n
            to.append(flat[start:ends[match - 1]])
            start = ends[match - 1]
        if self.held > _REMEMBERED:
            self._forget()

    def _merge_all(self, parts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all parts one after the other, and where those of each part start and how many they are."""
        offsets = np.frombuffer(parts.buffers()[1], np.int32)[:len(parts) + 1].astype(np.int64)
        text, length = np.frombuffer(parts.buffers()[2], np.uint8), np.diff(offsets)
        whole = np.array([self.ranks.get(p, -1) for p in parts.to_pylist()], np.int32)
        todo = [(at := np.flatnonzero(whole >= 0), whole[at], np.ones(len(at), np.int64))]
        for i in np.flatnonzero((whole < 0) & (length > _WIDE)):
            ids = np.array(merge(parts[i].as_py(), self.ranks), np.int32)
            todo.append((np.array([i]), ids, np.array([len(ids)])))
        width, shortest = 4, 0
        while width <= _WIDE:
            which, rows = np.flatnonzero((whole < 0) & (length > shortest) & (length <= width)), max(1, _CELLS // width)
            for start in range(0, len(which), rows):
                some = which[start:start + rows]
                todo.append((some, *self._merge_rows(text, offsets[some], length[some], width)))
            width, shortest = 2 * width, width
        order, sizes = (np.concatenate([x[k] for x in todo]) for k in (0, 2))
        size, starts = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        size[order], starts[order] = sizes, np.cumsum(sizes) - sizes
        return np.concatenate([x[1] for x in todo]), starts, size

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.joined[at], _NONE)

    def _merge_rows(self, text: np.ndarray, start: np.ndarray, length: np.ndarray,
                    width: int) -> tuple[np.ndarray, np.ndarray]:
        """What :func:`merge` does, for many matches of up to ``width`` bytes side by side, each with a tree of its own.

        Returns their ids one after the other, and how many each has.
        """
        n, wide = len(start), width + 1
        places = np.arange(wide)
        part = self.byte[text[np.minimum(start[:, None] + places, len(text) - 1)]]
        part[places >= length[:, None]] = self.no_part
        tree = np.full((n, 2 * width), _NONE, np.int32)
        tree[:, width:] = self._rank(part[:, :-1], part[:, 1:])
        for k in range(width - 1, 0, -1):
            tree[:, k] = np.minimum(tree[:, 2 * k], tree[:, 2 * k + 1])
        after = np.tile(np.minimum(np.arange(1, wide + 1), width), (n, 1))
        before = np.tile(np.maximum(np.arange(-1, wide - 1), 0), (n, 1))
        part, tree, after, before = (x.reshape(-1) for x in (part, tree, after, before))
        row = np.arange(n)
        while len(row := row[tree[row * 2 * width + 1] != _NONE]):
            root, base = row * 2 * width, row * wide
            low, k = tree[root + 1], np.ones(len(row), np.int64)
            while k[0] < width:
                k = 2 * k + (tree[root + 2 * k] != low)
            left = k - width
            right = after[base + left]
            end = after[base + right]
            part[base + left], part[base + right] = low, self.no_part
            after[base + left], before[base + end] = end, left
            for i in (right, left, before[base + left]):
                k = i + width
                tree[root + k] = _NONE if i is right else self._rank(part[base + i], part[base + after[base + i]])
                while k[0] > 1:
                    k >>= 1
                    tree[root + k] = np.minimum(tree[root + 2 * k], tree[root + 2 * k + 1])
        kept = part.reshape(n, wide) != self.no_part
        return part.reshape(n, wide)[kept], kept.sum(axis=1)


def _rows(batches: Iterator[pa.Array], rows: int = 256) -> Iterator[pa.Array]:
    """The same rows in smaller batches, so that few texts and tokens are held at a time."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def encoded(text: str | Column, ranks: dict[bytes, int], spark: SparkSession) -> Column:
    """Token ids of a text column, an array of integers; null and empty texts have none."""
    shared, newer = spark.sparkContext.broadcast((ranks, joined_pairs(ranks))), _newer_letters()

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = ByteMerges(*shared.value, newer)
        for texts in _rows(batches):
            ids = codec.encode([t or "" for t in texts.to_pylist()])
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int32), *ids])))

    return encode(text)


def decoded(ids: str | Column, ranks: dict[bytes, int], spark: SparkSession) -> Column:
    """The bytes that a column of token ids stands for; null for null. Unknown ids fail."""
    shared = spark.sparkContext.broadcast({i: token for token, i in ranks.items()})

    @F.arrow_udf(T.BinaryType())
    def decode(ids: pa.Array) -> pa.Array:
        token = shared.value.__getitem__
        return pa.array([None if x.values is None else b"".join(map(token, x.values.to_numpy().tolist())) for x in ids],
                        pa.binary())

    return decode(ids)


@F.arrow_udf(T.BinaryType())
def id_bytes(ids: pa.Array) -> pa.Array:
    """Token ids as little-endian unsigned 32-bit integers, one after the other."""
    return pa.array([None if x.values is None else x.values.to_numpy().astype("<u4").tobytes() for x in ids], pa.binary())


def default_ranks() -> dict[bytes, int]:
    """The byte-level vocabulary of 50,256 tokens in the folder named by TOKENIZER_DIR."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def document_byte_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's tokens and of the bytes decoded from them:
    doc_id, n_tokens, ids_sha256, decoded_sha256. Every row is kept, repeated ones too."""
    ranks = default_ranks()
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", encoded("text", ranks, spark).alias("ids"))
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(id_bytes("ids"), 256).alias("ids_sha256"),
                       F.sha2(decoded("ids", ranks, spark), 256).alias("decoded_sha256"))
