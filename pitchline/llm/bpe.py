"""Byte-pair encoding and decoding of documents, with long texts encoded in parallel.

A text longer than a segment is cut anywhere and its segments are encoded as
separate rows, so that one huge document keeps many tasks busy. Segments are
then joined in pairs, as a tree: around each join a window of text is encoded
again, and grown until its first and last token agree with the tokens already
there. An encoding is right exactly if every two neighbouring tokens are what
encoding the two together gives; so once both ends agree, the joined tokens are
those of the whole text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm.text import read_corpus_table
from pitchline.session import checkpointed

SEGMENT_CHARS = 1 << 16
# How byte-level vocabularies split text before pairs are merged.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_char() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the characters from
    256 on for the remaining bytes in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def codec_parts(definition: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of the text of a ``tokenizer.json`` with a byte-level vocabulary, and the bytes in each token."""
    d = json.loads(definition)
    vocab, merges = d["model"]["vocab"], d["model"]["merges"]
    merges = [m if isinstance(m, list) else m.split(" ") for m in merges]
    made = [vocab[a + b] for a, b in merges]
    pre = d["pre_tokenizer"]
    if (d["normalizer"] or pre["type"] != "ByteLevel" or pre["add_prefix_space"] or not pre["use_regex"]
            or made != sorted(made)):
        raise ValueError("not a plain byte-level vocabulary with ids in merge order")
    byte = _byte_of_char()
    special = {t["content"]: t["id"] for t in d["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in vocab.items() if token not in special}
    codec = tiktoken.Encoding("byte-pairs", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
    bytes_of = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
    for token, i in [*ranks.items(), *((k.encode(), v) for k, v in special.items())]:
        bytes_of[i] = len(token)
    return codec, bytes_of


class BytePairs:
    """Encoder and decoder of a byte-level vocabulary.

    ``parts`` come from :func:`codec_parts`. Sent to the tasks as a broadcast
    value, they are built once per Python worker, not once per task.
    """

    def __init__(self, parts: tuple[tiktoken.Encoding, np.ndarray]):
        self.codec, self.bytes_of = parts

    def encode(self, text: str) -> np.ndarray:
        return self.codec.encode_to_numpy(text, allowed_special="all").astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self.codec.decode_bytes(ids).decode("utf-8", "replace")

    def join(self, left: tuple[bytes, np.ndarray], right: tuple[bytes, np.ndarray],
             reach: int = 64) -> tuple[bytes, np.ndarray]:
        """Tokens of ``left`` followed by ``right``, each given as UTF-8 text and its tokens."""
        (a, ids_a), (b, ids_b) = left, right
        ends_a, ends_b = self._ends(a, ids_a), self._ends(b, ids_b)
        while True:
            i = max(0, int(np.searchsorted(ends_a[0], len(a) - reach, "right")) - 1)
            j = min(len(ends_b[0]) - 1, int(np.searchsorted(ends_b[0], reach)))
            (from_a, i), (to_b, j) = (ends_a[0][i], ends_a[1][i]), (ends_b[0][j], ends_b[1][j])
            middle = self.encode((a[from_a:] + b[:to_b]).decode())
            if (i == 0 or middle[0] == ids_a[i]) and (j == len(ids_b) or middle[-1] == ids_b[j - 1]):
                return a + b, np.concatenate([ids_a[:i], middle, ids_b[j:]])
            reach *= 2

    def _ends(self, text: bytes, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte positions between tokens that do not cut a character, and the tokens before each."""
        at = np.concatenate([[0], np.cumsum(self.bytes_of[ids])]).astype(np.int64)
        whole = np.ones(len(at), bool)
        whole[:-1] = np.frombuffer(text + b" ", np.uint8)[at[:-1]] & 0xC0 != 0x80
        return at[whole], np.flatnonzero(whole)

    def join_all(self, parts: list[tuple[bytes, np.ndarray]]) -> np.ndarray:
        """Tokens of consecutive parts of a text, joined in pairs until one is left."""
        while len(parts) > 1:
            pairs = [self.join(*parts[k:k + 2]) for k in range(0, len(parts) - 1, 2)]
            parts = pairs + parts[len(pairs) * 2:]
        return parts[0][1]


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def _parts(batches: Iterator[pa.Array], rows: int = 64) -> Iterator[pa.Array]:
    """The same rows in smaller batches, so that few texts and tokens are held at a time."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def _encoded(text: Column, shared: Broadcast, decode: bool) -> Column:
    """A struct of the token ids of a text, and of what they decode to, if asked for.

    One Python worker does both, so that a task needs the memory of one.
    """
    @F.arrow_udf("ids array<int>, text string")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = BytePairs(shared.value)
        for texts in _parts(batches):
            ids = [codec.encode(t or "") for t in texts.to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int32), *ids])))
            again = pa.array([codec.decode(i) if decode else None for i in ids], pa.string())
            yield pa.StructArray.from_arrays([tokens, again], ["ids", "text"])

    return encode(text)


def decoded(ids: str | Column, definition: str, spark: SparkSession) -> Column:
    """The text of a column of token ids, special tokens included; null for null."""
    shared = spark.sparkContext.broadcast(codec_parts(definition))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = BytePairs(shared.value)
        for ids in _parts(batches):
            yield pa.array([None if x.values is None else codec.decode(x.values.to_numpy()) for x in ids], pa.string())

    return decode(ids)


def encode_documents(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text",
                     segment_chars: int = SEGMENT_CHARS, decode: bool = False) -> DataFrame:
    """Token ids of every row's whole text: (key, ids), and with ``decode`` the text that they decode to.

    ``definition`` is the text of a ``tokenizer.json``. Strings of special
    tokens in a text become these tokens; no others are added. Null and empty
    texts have no tokens. Every row is kept, repeated ones too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec_parts(definition))
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    short = rows.where(F.length("text") <= segment_chars).select("key", _encoded(F.col("text"), shared, decode).alias("of"))

    # Numbered in the shared folder, so that a repeated task sees the same numbers.
    long = checkpointed(rows.where(F.length("text") > segment_chars).withColumn("row", F.monotonically_increasing_id()))
    size = F.lit(segment_chars)
    starts = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / size).cast("int"))
    segments = long.select("row", "key", F.explode(F.transform(
        starts, lambda i: F.struct(i.alias("no"), F.substring(F.col("text"), i * size + 1, size).alias("text")))).alias("s"))
    segments = segments.select("row", "key", "s.*").repartition("row", "no")
    encoded = segments.select("row", "key", "no", "text", _encoded(F.col("text"), shared, False)["ids"].alias("ids"))

    def join(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("no")
        codec = BytePairs(shared.value)
        ids = codec.join_all([(t.encode(), i) for t, i in zip(parts["text"], parts["ids"])])
        return pd.DataFrame({"key": parts["key"].iloc[:1].to_list(), "ids": [ids], "text": [codec.decode(ids) if decode else None]})

    kind = rows.schema["key"].dataType.simpleString()
    joined = encoded.groupBy("row").applyInPandas(join, f"key {kind}, ids array<int>, text string")
    every = short.select("key", "of.ids", "of.text").unionByName(joined)
    return every.select(F.col("key").alias(key), "ids", *["text"] * decode)


def default_definition() -> str:
    """The byte-level vocabulary of 50,257 tokens in the folder named by TOKENIZER_DIR."""
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's tokens and of the text decoded from them:
    doc_id, n_tokens, ids_sha256, decoded_sha256."""
    ids = encode_documents(read_corpus_table(spark, folder, "documents"), default_definition(), decode=True)
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                      F.sha2("text", 256).alias("decoded_sha256"))


def encode_corpus(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training input of the documents: doc_id, ids, n_tokens, and the text that the ids decode to."""
    ids = encode_documents(docs, default_definition(), decode=True)
    return ids.select("doc_id", "ids", F.size("ids").alias("n_tokens"), "text")
