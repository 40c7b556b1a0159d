"""Near-duplicate documents by SimHash, linked exactly with vantage-point trees.

Each text becomes a 64-bit fingerprint; texts whose fingerprints differ in few
bits are near copies. All such pairs are found by vantage-point trees: a node
splits fingerprints by their Hamming distance to one chosen fingerprint, and by
the triangle inequality only those near the splitting distance have to be
looked up on both sides. Each leaf of the tree is a shard that one task
searches, with the fingerprints near its boundary as guests.

Distances between random 64-bit fingerprints are nearly all alike, so a tree
over all bits would send most of them to both sides. The bits are therefore
cut into bands with a tree each: two fingerprints within ``max_bits`` differ in
at most ``max_bits // bands`` bits of one band, so the boundaries are thin.
Candidates are always compared in all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchline.llm.text import bounded_sample, free_name, numbered, read_corpus_table
from pitchline.operators.graph import connected_components
from pitchline.session import checkpointed

SHINGLE_WORDS = 4
MAX_BITS = 4
_SHINGLES_AT_ONCE = 1 << 16


def simhash(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text: bit i is set if it is set in over half of its shingles' hashes.

    Shingles are runs of ``size`` words, repeats included; a shorter text is
    one shingle, and a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()  # on bytes, both only know ASCII
    if not words:
        return 0
    n = max(1, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, _SHINGLES_AT_ONCE):
        part = words[start:min(start + _SHINGLES_AT_ONCE, n) + size - 1]
        grams = map(b" ".join, zip(*(part[k:] for k in range(size)))) if len(part) >= size else [b" ".join(part)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(g, 42) for g in grams), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


@F.arrow_udf(T.LongType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """SimHash of a text column, as a signed 64-bit number."""
    return pa.array(np.array([simhash(t) for t in texts.to_pylist()], np.uint64).view(np.int64))


def _distance(a: np.ndarray, b: int | np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


@dataclass
class Node:
    """A vantage point: fingerprints within ``radius`` of it go inside, the others outside."""

    point: np.uint64
    radius: int
    inside: int
    outside: int


def _split(values: np.ndarray, mask: np.uint64, rng: np.random.Generator) -> tuple[np.uint64, int] | None:
    """The vantage point and radius that best halve ``values`` with few at the boundary."""
    best = None
    for point in rng.choice(values, min(8, len(values)), replace=False):
        d = _distance(values & mask, point & mask)
        radius = int(np.median(d))
        for r in (radius - 1, radius):
            inside = int((d <= r).sum())
            cost = max(inside, len(values) - inside) + int((d == r + 1).sum())
            if 0 < inside < len(values) and (best is None or cost < best[0]):
                best = cost, point, r
    return best and best[1:]


def build_tree(sample: np.ndarray, mask: int, leaf_size: int) -> list[Node | None]:
    """A vantage-point tree over the masked bits; None marks a leaf, node 0 is the root."""
    tree: list[Node | None] = [None]
    rng, todo = np.random.default_rng(7), [(0, sample)]
    while todo:
        at, values = todo.pop()
        found = _split(values, np.uint64(mask), rng) if len(values) > leaf_size else None
        if found:
            point, radius = found
            near = _distance(values & np.uint64(mask), point & np.uint64(mask)) <= radius
            tree[at] = Node(point, radius, len(tree), len(tree) + 1)
            todo += [(len(tree), values[near]), (len(tree) + 1, values[~near])]
            tree += [None, None]
    return tree


def place(tree: list[Node | None], mask: int, values: np.ndarray,
          reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Send fingerprints down a tree: (leaf, indices, whether each is at home there).

    Every fingerprint has one home leaf. It is also a guest in the leaves
    that may hold a fingerprint within ``reach`` of it, but of two neighbours
    with different homes only one visits the other.
    """
    m = np.uint64(mask)
    todo = [(0, np.arange(len(values)), np.ones(len(values), bool))]
    while todo:
        at, who, home = todo.pop()
        node = tree[at]
        if node is None:
            if len(who):
                yield at, who, home
            continue
        d = _distance(values[who] & m, node.point & m).astype(np.int64)
        # Those at home outside visit the inside; guests go wherever the triangle bound allows.
        inner = d <= node.radius + reach
        outer = np.where(home, d > node.radius, d > node.radius - reach)
        todo.append((node.inside, who[inner], home[inner] & (d[inner] <= node.radius)))
        todo.append((node.outside, who[outer], home[outer]))


def links_of_shard(values: np.ndarray, home: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all fingerprints of a shard that lie within ``max_bits``.

    A walk from each unvisited home fingerprint reaches its neighbours, their
    neighbours and so on, and yields one link per fingerprint reached; so a
    group of k near copies gives k - 1 links, not a link for every pair.
    """
    order = np.argsort(~home, kind="stable")
    rest, n_home = values[order], int(home.sum())
    is_home = home[order]
    while n_home:
        todo, rest, is_home = [rest[0]], rest[1:], is_home[1:]
        n_home -= 1
        while todo and len(rest):
            at = todo.pop()
            near = _distance(rest, at) <= max_bits
            if near.any():
                found = rest[near]
                yield np.full(len(found), at), found
                todo.extend(found)
                n_home -= int(is_home[near].sum())
                rest, is_home = rest[~near], is_home[~near]


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS, bands: int = 3, shard_rows: int = 4000,
               sample_rows: int = 50_000) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` bits of each other.

    ``fingerprints`` has one column ``fp`` of distinct values. The trees are
    built on the driver from a sample of them: ``sample_rows``, or eight for
    every shard of ``shard_rows`` if that is more, so shards stay as small in
    a large table. Every fingerprint is then placed and searched.
    """
    spark, n = fingerprints.sparkSession, fingerprints.count()
    chosen = bounded_sample(fingerprints.select("fp"), "fp", max(sample_rows, 8 * n // shard_rows))
    sample = chosen.toArrow().column(0).to_numpy().view(np.uint64)
    leaf = max(4, shard_rows * len(sample) // max(1, n))
    masks = [sum(1 << bit for bit in range(k, 64, bands)) for k in range(bands)]
    forest = [[None if x is None else (x.point, x.radius, x.inside, x.outside) for x in build_tree(sample, mask, leaf)]
              for mask in masks]
    shared = spark.sparkContext.broadcast(forest)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [[x and Node(*x) for x in tree] for tree in shared.value]
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for band, (tree, mask) in enumerate(zip(trees, masks)):
                for leaf_no, who, home in place(tree, mask, values, max_bits // bands):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(who), leaf_no * bands + band)), pa.array(values[who].view(np.int64)),
                         pa.array(home)], ["shard", "fp", "home"])

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        found = list(links_of_shard(shard["fp"].to_numpy().view(np.uint64), shard["home"].to_numpy(), max_bits))
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*found)) if found else ([], [])
        return pd.DataFrame({"a": a, "b": b}, dtype="int64")

    placed = fingerprints.select("fp").mapInArrow(spread, "shard long, fp long, home boolean")
    return placed.groupBy("shard").applyInPandas(search, "a long, b long").distinct()


def group_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      max_bits: int = MAX_BITS) -> DataFrame:
    """Near-copy groups: (key, fp, component) for every row of ``docs``.

    ``fp`` is the text's fingerprint as a signed number and ``component`` the
    smallest key reachable through links. Null and blank texts have
    fingerprint 0 and are linked like any other. Repeated rows stay; null
    keys are never the smallest unless a group has no other.
    """
    rows = checkpointed(docs.select(F.col(key).alias("key"), fingerprint(F.col(text)).alias("fp")))
    nodes = checkpointed(rows.groupBy("fp").agg(F.min("key").alias("first")))
    parts = connected_components(near_links(nodes.select("fp"), max_bits))
    joined = nodes.join(parts.withColumnRenamed("node", "fp"), "fp", "left")
    joined = joined.withColumn("part", F.coalesce("component", "fp"))
    first = joined.groupBy("part").agg(F.min("first").alias("component"))
    labels = joined.drop("component").join(first, "part").select("fp", "component")
    return rows.join(labels, "fp").select(F.col("key").alias(key), "fp", "component")


def _hex(fp: str) -> Column:
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def near_copy_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document: doc_id, fingerprint, component_id."""
    groups = group_near_copies(read_corpus_table(spark, folder, "documents"))
    return groups.select("doc_id", _hex("fp").alias("fingerprint"), F.col("component").alias("component_id"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every near-copy group; columns as given.

    Of several rows with that id one is kept. A row without an id is kept only
    if no row of its group has one. Unlike texts with the same id all stay.
    """
    row = free_name(docs, "row")
    rows = numbered(docs, row)
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(row).alias("row"))
    groups = group_near_copies(rows.select(key.alias("key"), "text"), "key")
    first = groups.where(F.col("key.row") == F.col("component.row")).select(F.col("key.row").alias(row))
    return rows.join(first, row, "left_semi").select(docs.columns)
