"""News analyses over the article table: coverage, authors, search, mentions
and near-copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.functions import normalize_text, trim_id, word_count
from pitchline.operators.similarity import near_duplicates
from pitchline.session import checkpointed, run_dir
from pitchline.sources.tables import Tables

# Example search term used when the search job is run without one.
DEFAULT_TERM = "derby"

# A letter or digit; a name or term must not touch one on either side.
_ALNUM = r"[\p{L}\p{Nd}]"


def distinct_articles(article: DataFrame) -> DataFrame:
    return article.distinct()


def club_news_volume(article: DataFrame) -> DataFrame:
    """Monthly articles, distinct authors and words written about each club.

    Words are counted where each row is read; repeated rows of an article
    are copies, so only the small per-article facts are shuffled to drop
    them, never the bodies.
    """
    facts = (article.select("article_id", "team", "author",
                            F.trunc("published", "month").alias("month"),
                            word_count("body").alias("words"))
             .dropDuplicates(["article_id"]))
    return facts.groupBy("team", "month").agg(
        F.count("*").alias("articles"),
        F.count_distinct("author").alias("authors"),
        F.sum("words").cast("bigint").alias("words"))


def author_activity(article: DataFrame) -> DataFrame:
    """Articles, clubs covered and active period of each author."""
    a = article.select("article_id", "published", "author", "team").distinct()
    return a.groupBy("author").agg(
        F.count_distinct("article_id").alias("articles"),
        F.count_distinct("team").alias("teams"),
        F.min("published").alias("first_published"),
        F.max("published").alias("last_published"))


def _literal(c):
    """A regular expression matching the text of column ``c`` literally."""
    return F.concat(F.lit(r"\Q"), F.replace(c, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def news_search(article: DataFrame, term: str) -> DataFrame:
    """Articles containing ``term`` (case-insensitive), with occurrence counts.

    Body and term are lower-cased with whitespace runs collapsed to one
    space; occurrences are counted left to right without overlap.
    """
    t = " ".join(term.lower().split())
    if not t:
        raise ValueError("term must not be empty")
    pattern = _literal(F.lit(t))
    counted = article.select("article_id", "published", "team",
                             F.regexp_count(normalize_text("body"), pattern).cast("bigint").alias("occurrences"))
    return counted.where(F.col("occurrences") > 0).dropDuplicates(["article_id"])


def _tokens(c) -> Column:
    """Maximal runs of letters and digits of a normalised text, in order."""
    return F.regexp_extract_all(c, F.lit(rf"{_ALNUM}+"), 0)


def _word_pairs(texts: DataFrame, key: str, text: str) -> DataFrame:
    """(key, pair): the distinct hashes of each text's neighbouring words, and of its single words."""
    words = texts.select(key, _tokens(F.col(text)).alias("words"))
    pairs = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.xxhash64(a, b))
    # The outer form keeps Spark from computing the pairs once more, to filter out texts without words.
    singles = F.transform("words", lambda w: F.xxhash64(w))
    return words.select(key, F.explode_outer(F.array_distinct(F.concat(singles, pairs))).alias("pair"))


def player_news_mentions(player: DataFrame, article: DataFrame) -> DataFrame:
    """How many articles mention each player's full name, first and last seen.

    A full name is matched in the normalised body with no letter or digit
    directly before or after it. Articles meet names in an equi-join on a word
    or two neighbouring words: those of each name that the fewest other names
    have. A common first name is never one, so candidates grow with the
    mentions. Only candidates run the exact match, once for all players of a
    name.
    """
    players = player.select(trim_id("player_id").alias("player_id"),
                            normalize_text(F.concat_ws(" ", "first_name", "last_name")).alias("name")).distinct()
    pairs = _word_pairs(players.select("name", F.col("name").alias("text")).distinct(), "name", "text")
    shared = pairs.groupBy("pair").agg(F.count("*").alias("names"))
    names = pairs.join(shared, "pair").groupBy("name").agg(F.min_by("pair", F.struct("names", "pair")).alias("pair"))
    arts = article.select("article_id", "published", normalize_text("body").alias("text")).dropDuplicates(["article_id"])
    found = _word_pairs(arts, "article_id", "text").join(names, "pair")
    pattern = F.concat(F.lit(f"(?<!{_ALNUM})"), _literal(F.col("name")), F.lit(f"(?!{_ALNUM})"))
    hits = found.join(arts, "article_id").where(F.regexp_like("text", pattern))
    mentioned = hits.groupBy("name").agg(
        F.count("*").alias("mentions"),
        F.min("published").alias("first_seen"),
        F.max("published").alias("last_seen"))
    return players.join(mentioned, "name").drop("name")


def news_search_index(article: DataFrame) -> DataFrame:
    """Every term of every article with its count and weight: (term, article_id, occurrences, articles, weight).

    Terms are runs of letters, combining marks and numbers in lower case.
    ``weight`` is high for terms that are frequent in the article and rare in
    the others, and 0 for terms that every article has.
    """
    bodies = article.select("article_id", F.lower("body").alias("body")).dropDuplicates(["article_id"])
    terms = bodies.select("article_id", F.explode(F.regexp_extract_all("body", F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)).alias("term"))
    counts = checkpointed(terms.groupBy("term", "article_id").agg(F.count("*").alias("occurrences")))
    spread = counts.groupBy("term").agg(F.count("*").alias("articles"))
    total = article.agg(F.count_distinct("article_id").alias("total"))
    weight = F.col("occurrences") * F.ln(F.col("total") / F.col("articles"))
    return counts.join(spread, "term").crossJoin(total).select(
        "term", "article_id", "occurrences", "articles", weight.alias("weight"))


def write_search_index(index: DataFrame, path: str) -> None:
    """Write the index sorted by term, so that a lookup skips all files and row groups but those of its term.

    The article id extends the sort key, so a very common term spreads over
    several files.
    """
    index.repartitionByRange("term", "article_id").sortWithinPartitions("term", "article_id").write.parquet(path)


def near_duplicate_articles(article: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Pairs of different articles whose bodies are near copies (3-word shingles)."""
    a = distinct_articles(article).select("article_id", "body").dropDuplicates(["article_id"])
    pairs = near_duplicates(a, "article_id", "body", threshold)
    return pairs.select(F.col("a").alias("article_a"), F.col("b").alias("article_b"), "similarity")


# ---------------------------------------------------------------- jobs

def club_news_volume_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return club_news_volume(Tables(spark, base_dir).article)


def author_activity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return author_activity(Tables(spark, base_dir).article)


def news_search_job(spark: SparkSession, base_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    return news_search(Tables(spark, base_dir).article, term)


def news_search_index_job(spark: SparkSession, base_dir: str) -> DataFrame:
    path = f"{run_dir(spark, 'news_search_index')}/index"
    write_search_index(news_search_index(Tables(spark, base_dir).article), path)
    return spark.read.parquet(path)


def near_duplicate_articles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return near_duplicate_articles(Tables(spark, base_dir).article)


def player_news_mentions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return player_news_mentions(t.player, t.article)


# ---------------------------------------------------------------- result SQL
# DuckDB SQL for the default parameters; tables are views under their names.

AUTHOR_ACTIVITY_SQL = """
SELECT author, count(DISTINCT article_id) AS articles, count(DISTINCT team) AS teams,
       min(published) AS first_published, max(published) AS last_published
FROM (SELECT DISTINCT * FROM article) GROUP BY author"""
