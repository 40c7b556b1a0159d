"""Token counts of edited documents, without encoding the whole text again.

A document's text is cut where every tokenizer of this kind splits it anyway:
before a single blank between two other characters. The pieces' lengths and
token counts are the leaves of a segment tree that holds sums. An edit finds its
pieces by descending through the sums, encodes only them, with a neighbour as
context where the edit has changed a cut, and updates the sums above. Pieces
that have grown are cut again, into free leaves beside them; when there are
none, the leaves move to a larger tree, without encoding anything.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm.bpe import BytePairs, codec_parts
from pitchline.llm.text import free_name

LEAF_CHARS = 1024
_CUT = re.compile(r"(?<=\S) (?=\S)")
TREE = "struct<chars:array<int>,tokens:array<int>>"


def _is_cut(text: str, at: int) -> bool:
    """Whether splitting at ``at`` leaves the tokens on both sides as they are."""
    return at in (0, len(text)) or (text[at] == " " and at + 1 < len(text) and not text[at - 1].isspace()
                                    and not text[at + 1].isspace())


class CountTree:
    """Sums of characters and tokens: node k has the children 2k and 2k + 1, the root is node 1."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of(cls, text: str, codec: BytePairs) -> CountTree:
        tree = cls(np.zeros(2, np.int32), np.zeros(2, np.int32))
        tree._spread(*_pieces(text, codec))
        return tree

    def _spread(self, chars: list[int], tokens: list[int]) -> None:
        """Make these the leaves of a new tree, with a free leaf or more after each but a single one."""
        n = len(chars)
        size = 1 if n == 1 else 1 << (2 * n - 1).bit_length()
        at = size + np.arange(n) * size // n
        self.chars, self.tokens = np.zeros(2 * size, np.int32), np.zeros(2 * size, np.int32)
        self.chars[at], self.tokens[at] = chars, tokens
        while size > 1:
            half = size // 2
            for sums in (self.chars, self.tokens):
                sums[half:size] = sums[size:2 * size].reshape(-1, 2).sum(axis=1)
            size = half

    def _add_up(self, k: int) -> None:
        self.chars[k] = self.chars[2 * k] + self.chars[2 * k + 1]
        self.tokens[k] = self.tokens[2 * k] + self.tokens[2 * k + 1]

    def _leaf(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, and where it starts."""
        k, start = 1, 0
        while 2 * k < len(self.chars):
            k *= 2
            if at >= start + self.chars[k] and self.chars[k + 1]:
                start += int(self.chars[k])
                k += 1
        return k, start

    def edit(self, text: str, at: int, remove: int, insert: str, codec: BytePairs) -> tuple[str, int]:
        """Replace ``remove`` characters from ``at`` by ``insert``: the new text, and how many characters were encoded.

        Positions beyond the text mean its end.
        """
        at = min(max(at, 0), len(text))
        remove = min(max(remove, 0), len(text) - at)
        (first, start), (last, last_start) = self._leaf(at), self._leaf(max(at, at + remove - 1))
        end = last_start + int(self.chars[last])
        grown = len(insert) - remove
        text = text[:at] + insert + text[at + remove:]
        while not _is_cut(text, start):
            first, start = self._leaf(start - 1)
        while not _is_cut(text, end + grown):
            last, last_start = self._leaf(end)
            end = last_start + int(self.chars[last])
        size = len(self.chars) // 2
        while last + 1 < 2 * size and not self.chars[last + 1]:
            last += 1
        chars, tokens = _pieces(text[start:end + grown], codec)
        if len(chars) > last + 1 - first:
            before, after = (k[self.chars[k] > 0] for k in (np.arange(size, first), np.arange(last + 1, 2 * size)))
            self._spread(*([*own[before].tolist(), *new, *own[after].tolist()]
                           for own, new in ((self.chars, chars), (self.tokens, tokens))))
            return text, end + grown - start
        self.chars[first:last + 1] = self.tokens[first:last + 1] = 0
        self.chars[first:first + len(chars)], self.tokens[first:first + len(chars)] = chars, tokens
        while first > 1:
            first, last = first // 2, last // 2
            for k in range(first, last + 1):
                self._add_up(k)
        return text, end + grown - start


def _pieces(text: str, codec: BytePairs) -> tuple[list[int], list[int]]:
    """Characters and tokens of the pieces that a text is cut into."""
    cuts = [0]
    while len(text) - cuts[-1] > LEAF_CHARS and (found := _CUT.search(text, cuts[-1] + LEAF_CHARS)):
        cuts.append(found.start())
    cuts.append(len(text))
    return [b - a for a, b in zip(cuts, cuts[1:])], [len(codec.encode(text[a:b])) for a, b in zip(cuts, cuts[1:])]


def count_trees(text: Column, definition: str, spark: SparkSession) -> Column:
    """The count tree of a text column; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(codec_parts(definition))

    @F.arrow_udf(TREE)
    def build(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = BytePairs(shared.value)
        for texts in batches:
            trees = [CountTree.of(t or "", codec) for t in texts.to_pylist()]
            yield _to_arrow(trees)

    return build(text)


def _to_arrow(trees: list[CountTree]) -> pa.Array:
    numbers = pa.list_(pa.int32())
    return pa.StructArray.from_arrays([pa.array([t.chars for t in trees], numbers),
                                       pa.array([t.tokens for t in trees], numbers)], ["chars", "tokens"])


def count_after_edits(docs: DataFrame, definition: str, text: str = "text", tree: str = "tree",
                      edits: str = "edits") -> DataFrame:
    """``docs`` with a struct ``counted`` added (underscores appended if taken).

    ``edits`` is an array of (at, remove, insert), applied in order, each to
    the text that the one before left. ``counted`` holds n_tokens of the
    edited text, n_encoded (characters encoded for that) and the new
    ``tree``. Null edits, and null fields of an edit, change nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec_parts(definition))

    @F.arrow_udf(f"struct<n_tokens:bigint,n_encoded:bigint,tree:{TREE}>")
    def apply(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        codec = BytePairs(shared.value)
        for texts, trees, changes in batches:
            done, encoded = [], []
            for t, kept, todo in zip(texts.to_pylist(), trees, changes.to_pylist()):
                t, n = t or "", 0
                one = CountTree(*(kept[k].values.to_numpy().copy() for k in ("chars", "tokens")))
                for e in todo or []:
                    if e:
                        t, more = one.edit(t, e["at"] or 0, e["remove"] or 0, e["insert"] or "", codec)
                        n += more
                done.append(one)
                encoded.append(n)
            totals = pa.array([int(x.tokens[1]) for x in done], pa.int64())
            yield pa.StructArray.from_arrays([totals, pa.array(encoded, pa.int64()), _to_arrow(done)],
                                             ["n_tokens", "n_encoded", "tree"])

    return docs.withColumn(free_name(docs, "counted"), apply(text, tree, edits))
