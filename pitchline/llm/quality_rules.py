"""Learned quality rules: an ordered list of threshold conjunctions over text statistics.

Sequential covering learns one rule at a time. A rule grows by the condition
that best separates poor documents from good ones, is pruned on documents it
has not seen, and leaves the documents it covers out of the search for the next
rule. The list is one Spark conditional expression; no Python runs on the data.

Labelled documents reach the learner as counts: each statistic is cut into a
few ranges, and Spark counts good and poor documents per combination of ranges. The
number of combinations does not depend on the number of documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm.text import free_name, labelled_sample, read_corpus_table
from pitchline.session import checkpointed

_BLANKS = r"[\x20\x09-\x0D]+"
_REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper"]


def with_text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``stats`` of whole-text counts; a null text has none of anything.

    n_words: runs of characters other than ASCII blanks; word_chars: their
    characters; n_symbols: characters of ``#*$%&|<>``; n_dup_lines: lines
    with a word that equal an earlier line; n_repeat_words: words inside
    eight-word windows that occur twice or more; n_upper: capital letters.
    Windows are compared by 64-bit hashes.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    rest = [F.col(f"`{c}`") for c in docs.columns]
    name = free_name(docs, "stats")
    words = F.array_remove(F.split(t, _BLANKS), "")
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    simple = {"word_chars": F.length(F.regexp_replace(t, _BLANKS, "")), "n_symbols": F.regexp_count(t, F.lit(r"[#*$%&|<>]")),
              "n_upper": F.regexp_count(t, F.lit(r"\p{Lu}"))}

    def step(df: DataFrame, before: list[str], **new: Column) -> DataFrame:
        """One projection a step: each array is computed once, though the next step uses it twice."""
        return df.select(F.struct(*rest).alias("row") if df is docs else "row", *before,
                         *[c.alias(k) for k, c in new.items()])

    kept = [*simple, "n_lines", "n_distinct_lines", "n_words"]
    d = step(docs, [], **simple, lines=lines, hashes=F.transform(words, lambda w: F.xxhash64(w)))
    d = step(d, [*simple, "hashes"], n_lines=F.size("lines"), n_distinct_lines=F.size(F.array_distinct("lines")),
             n_words=F.size("hashes"))
    for shift in (1, 2, 4):  # hashes of 2, 4 and 8 words
        later = F.slice("hashes", F.lit(shift + 1), F.greatest(F.size("hashes"), F.lit(1)))
        d = step(d, kept, hashes=F.zip_with("hashes", later, lambda a, b: F.xxhash64(a, b)))
    d = step(d, kept, windows=F.slice("hashes", F.lit(1), F.greatest(F.col("n_words") - _REPEAT_WINDOW + 1, F.lit(0))))
    # Most texts repeat nothing; for them the arrays below are empty.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    d = step(d, kept, placed=F.when(repeats, placed))
    pairs = F.zip_with("placed", F.slice("placed", F.lit(2), F.size("placed")),
                       lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    d = step(d, kept, starts=F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull())))))
    covered = F.zip_with("starts", F.slice("starts", F.lit(2), F.size("starts")),
                         lambda a, b: F.least(F.lit(_REPEAT_WINDOW), F.coalesce(b - a, F.lit(_REPEAT_WINDOW))))
    d = step(d, kept, n_repeat_words=F.coalesce(F.aggregate(covered, F.lit(0), lambda s, x: s + x), F.lit(0)),
             n_dup_lines=F.col("n_lines") - F.col("n_distinct_lines"))
    # A row number is never negative. But Spark does not move a filter below an expression that numbers
    # rows, where it would compute every array again for each of its uses.
    once = F.when(F.monotonically_increasing_id() >= 0, F.struct(*[F.col(c).cast("long").alias(c) for c in STATISTICS]))
    return d.select("row.*", once.alias(name))


def base_failed(stats: str) -> Column:
    """Too few words, or too many of them in repeated windows."""
    s = F.col(stats)
    return (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEAT_PERCENT * s["n_words"])


def measures(stats: str) -> dict[str, Column]:
    """What rules may compare: shares that do not depend on the text's length."""
    s = F.col(stats)
    words, chars = F.greatest(s["n_words"], F.lit(1)), F.greatest(s["word_chars"], F.lit(1))
    return {"symbols per character": s["n_symbols"] / chars, "capitals per character": s["n_upper"] / chars,
            "repeated words per word": s["n_repeat_words"] / words, "repeated lines per word": s["n_dup_lines"] / words,
            "characters per word": s["word_chars"] / words}


@dataclass(frozen=True)
class Condition:
    """``measure`` at least ``cut``, or below it."""

    measure: str
    at_least: bool
    cut: float

    def column(self, stats: str) -> Column:
        value = measures(stats)[self.measure]
        return value >= self.cut if self.at_least else value < self.cut


Rule = tuple[Condition, ...]


def learn_rules(labelled: DataFrame, stats: str = "stats", good: str = "good", prune: str = "prune", cuts: int = 8,
                min_precision: float = 0.9, max_conditions: int = 4) -> list[Rule]:
    """Rules that find poor documents, learnt from every row of ``labelled``.

    ``good`` marks good documents and ``prune`` those that only prune and
    judge rules. A rule is kept if at least ``min_precision`` of the pruning
    documents it covers are poor. Without poor documents there is no rule.
    """
    values = measures(stats)
    rows = checkpointed(labelled.select(*[v.alias(k) for k, v in values.items()], F.col(good).alias("good"),
                                        F.col(prune).alias("prune")).where(F.col("good").isNotNull()))
    shares = [(k + 0.5) / cuts for k in range(cuts)]
    limits = rows.where(~F.col("good")).agg(*[F.percentile_approx(F.col(f"`{m}`"), shares, 10_000).alias(m)
                                             for m in values]).first()
    limits = {m: sorted(set(limits[m] or [])) for m in values}
    ranges = [sum([(F.col(f"`{m}`") >= c).cast("int") for c in limits[m]], F.lit(0)).alias(m) for m in values]
    cells = rows.select(*ranges, "good", "prune").groupBy(*[f"`{m}`" for m in values]).agg(
        *[F.count_if((F.col("prune") == p) & (F.col("good") == g)) for p in (False, True) for g in (False, True)])
    names = list(values)
    left = np.array([tuple(r) for r in cells.collect()], np.int64).reshape(-1, len(names) + 4)
    choices = [Condition(m, side, c) for m in names for c in limits[m] for side in (True, False)]

    def covers(c: Condition, cells: np.ndarray) -> np.ndarray:
        return (cells[:, names.index(c.measure)] > limits[c.measure].index(c.cut)) == c.at_least

    def within(rule: Rule, cells: np.ndarray) -> np.ndarray:
        for condition in rule:
            cells = cells[covers(condition, cells)]
        return cells

    def count(cells: np.ndarray, pruning: bool) -> tuple[int, int]:
        """Poor and good documents in cells."""
        poor, fine = cells[:, len(names) + 2 * pruning:][:, :2].sum(axis=0)
        return int(poor), int(fine)

    def gain(c: Condition, cells: np.ndarray) -> float:
        """Information gained about the poor documents that a further condition keeps."""
        (poor, fine), (p, f) = count(cells, False), count(cells[covers(c, cells)], False)
        return p * (math.log2(p / (p + f)) - math.log2(poor / (poor + fine))) if p else 0.0

    def worth(rule: Rule) -> float:
        poor, fine = count(within(rule, left), True)
        return (poor - fine) / (poor + fine) if poor + fine else -1.0

    rules: list[Rule] = []
    while True:
        rule: Rule = ()
        while len(rule) < max_conditions and all(count(cells_in := within(rule, left), False)):
            best = max(choices, key=lambda c: gain(c, cells_in))
            if gain(best, cells_in) <= 0:
                break
            rule = (*rule, best)
        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        poor, fine = count(within(rule, left), True)
        if not rule or not poor or poor < min_precision * (poor + fine):
            return rules
        rules.append(rule)
        kept = np.ones(len(left), bool)
        for condition in rule:
            kept &= covers(condition, left)
        left = left[~kept]


def rule_number(rules: list[Rule], stats: str) -> Column:
    """Number, from 1, of the first rule that rejects a document; 0 if none does."""
    out = F.lit(0)
    for k, rule in reversed(list(enumerate(rules, 1))):
        hit = F.lit(True)
        for condition in rule:
            hit = hit & condition.column(stats)
        out = F.when(hit, k).otherwise(out)
    return out


def learnt_from(spark: SparkSession, folder: str, max_documents: int = 50_000) -> list[Rule]:
    """Rules learnt from about ``max_documents`` labelled documents under ``folder``, none held out."""
    rows = labelled_sample(spark, folder, "quality", max_documents).select("doc_id", "text", "label")
    third = F.pmod(F.xxhash64(F.lit("prune"), F.col("doc_id")), F.lit(3)) == 0
    rows = with_text_statistics(rows).where(~base_failed("stats"))
    return learn_rules(rows.select("stats", (F.col("label") == 1).alias("good"), third.alias("prune")))


def document_quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, kept, rule (the one that rejects it, or 0)."""
    rules = learnt_from(spark, folder)
    docs = with_text_statistics(read_corpus_table(spark, folder, "documents").select("doc_id", "text"))
    out = docs.select("doc_id", "stats", base_failed("stats").alias("base_failed"), rule_number(rules, "stats").alias("rule"))
    return out.select("doc_id", *[F.col("stats")[c].alias(c) for c in STATISTICS[:5]], "base_failed",
                      (~F.col("base_failed") & (F.col("rule") == 0)).alias("kept"), "rule")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that pass the base check and every rule; columns as given."""
    rules, stats = learnt_from(spark, folder), free_name(docs, "stats")
    return with_text_statistics(docs).where(~base_failed(stats) & (rule_number(rules, stats) == 0)).drop(stats)
