"""Near-duplicate detection: exact, by parts of the word shingles of each text.

Two sets of shingles with a high Jaccard similarity differ in few shingles.
Shingles are dealt by their hash to one part more than that, so at least one part
of both sets is the same. Joining on whole parts finds every such pair and few
others, however common the single shingles are. Exact copies are collapsed to one
representative first, so a large group of copies never meets in the join; its pairs
come from a join on the group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.session import checkpointed


def shingles(text: Column) -> Column:
    """Distinct, sorted 3-word shingles of lower-cased text split at whitespace.

    A text of fewer than three words gives its whole word sequence as the
    single shingle. The word array is zipped with itself shifted by one and
    two places, so each text is split a fixed number of times, not once
    per word.
    """
    words = F.filter(F.split(F.lower(text), r"(?U)\s+"), lambda w: w != "")
    n = F.size(words)
    pairs = F.zip_with(words, F.slice(words, 2, n), lambda a, b: F.concat(a, F.lit(" "), b))
    triples = F.zip_with(pairs, F.slice(words, 3, n), lambda ab, c: F.concat(ab, F.lit(" "), c))
    grams = F.filter(triples, lambda g: g.isNotNull())
    whole = F.array(F.array_join(words, " "))
    return F.array_sort(F.array_distinct(F.when(n < 3, whole).otherwise(grams)))


def jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def _parts(sets: DataFrame, threshold: float) -> DataFrame:
    """(rep, n, key) with a key for every part of a set ``h`` of ``n`` hashes.

    The number of parts depends on the size, so sizes are banded: sets alike
    enough are in the same band or in neighbouring ones. Each set is cut up for
    its own band and for the next, where it may meet a larger set.
    """
    # A little wider than the ratio of sizes, so that rounding never puts a band between two alike sets.
    width = max(-math.log(threshold), 1e-6) * (1 + 1e-6)
    own = F.floor(F.ln("n") / width)
    banded = sets.withColumn("band", F.explode(F.array(own, own + 1)))
    differing = 2 * F.exp((F.col("band") + 1) * width) * (1 - threshold) / (1 + threshold)
    banded = banded.withColumn("parts", F.floor(differing + 1e-6) + 1)
    dealt = F.transform("h", lambda h: F.struct(F.pmod(h, F.col("parts")).alias("part"), h.alias("h")))
    # A part may be empty in both sets, so each has a row of its own.
    empty = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda p: F.struct(p.alias("part"), F.lit(0).cast("long").alias("h")))
    rows = banded.select("rep", "n", "band", F.inline(F.concat(dealt, empty)))
    parts = rows.groupBy("rep", "n", "band", "part").agg(F.bit_xor("h").alias("h"))
    return parts.select("rep", "n", F.xxhash64("band", "part", "h").alias("key"))


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, threshold: float = 0.9) -> DataFrame:
    """All pairs (a, b, similarity), a < b, whose shingle sets have a Jaccard of at least ``threshold``.

    The joins are told to merge: shingles take many times the memory that the
    size of the stored texts lets Spark expect, too much to broadcast.
    """
    d = docs.select(F.col(id_col).alias("id"), shingles(F.col(text_col)).alias("sh"))
    d = checkpointed(d.withColumn("set_key", F.xxhash64("sh")))
    # One representative (smallest id) per exact shingle set.
    reps = checkpointed(d.groupBy("set_key", "sh").agg(F.min("id").alias("rep")))
    members = checkpointed(d.join(reps.hint("merge"), ["set_key", "sh"]).select("id", "rep"))

    hashed = reps.select("rep", F.size("sh").alias("n"), F.transform("sh", lambda s: F.xxhash64(s)).alias("h"))
    parts = checkpointed(_parts(hashed, threshold))
    left, right = parts.alias("l"), parts.hint("merge").alias("r")
    alike = (F.least("l.n", "r.n") >= threshold * F.greatest("l.n", "r.n") - 1e-9)
    cand = (left.join(right, (F.col("l.key") == F.col("r.key")) & (F.col("l.rep") < F.col("r.rep")) & alike)
            .select(F.col("l.rep").alias("ra"), F.col("r.rep").alias("rb")).distinct())
    sets = reps.select("rep", "sh").hint("merge")
    scored = (cand.join(sets.select(F.col("rep").alias("ra"), F.col("sh").alias("sa")), "ra")
              .join(sets.select(F.col("rep").alias("rb"), F.col("sh").alias("sb")), "rb")
              .select("ra", "rb", jaccard(F.col("sa"), F.col("sb")).alias("similarity"))
              .where(F.col("similarity") >= threshold))
    ma, mb = members.alias("ma"), members.hint("merge").alias("mb")
    across = (scored.join(ma.hint("merge"), F.col("ra") == F.col("ma.rep")).join(mb, F.col("rb") == F.col("mb.rep"))
              .select(F.least("ma.id", "mb.id").alias("a"), F.greatest("ma.id", "mb.id").alias("b"),
                      "similarity"))
    within = (ma.join(mb, (F.col("ma.rep") == F.col("mb.rep")) & (F.col("ma.id") < F.col("mb.id")))
              .select(F.col("ma.id").alias("a"), F.col("mb.id").alias("b"), F.lit(1.0).alias("similarity")))
    return across.unionByName(within)
