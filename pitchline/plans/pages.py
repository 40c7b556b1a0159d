"""Club pages for the site: everything known about a club in one document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.functions import trim_id
from pitchline.operators.current import current_bids, current_matches
from pitchline.session import run_dir
from pitchline.sources.tables import Tables


def _sorted(order: list[Column], *fields: str) -> Column:
    """All rows of a group as structs of ``fields``, in the given order."""
    keyed = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)], F.struct(*fields).alias("row"))
    return F.transform(F.array_sort(F.collect_list(keyed)), lambda x: x["row"])


def club_pages(team: DataFrame, stadium: DataFrame, coach: DataFrame, player: DataFrame, match_result: DataFrame,
               transfer: DataFrame, article: DataFrame) -> DataFrame:
    """One row per club: city, capacity, coach, squad, results, transfer targets and news.

    Lists are complete, and empty where a club has nothing to list. The squad
    is in order of shirt numbers, results and news have the latest first.
    """
    clubs = team.withColumn("coach_id", trim_id("coach_id")).distinct()
    grounds = stadium.groupBy(F.col("name").alias("stadium"), "city").agg(F.max("capacity").alias("capacity"))
    coaches = coach.select(trim_id("coach_id").alias("coach_id"), F.concat("first_name", F.lit(" "), "last_name").alias("coach"))
    squads = (player.withColumn("player_id", trim_id("player_id")).distinct().groupBy("team")
              .agg(_sorted([F.col("shirt_number"), F.col("player_id")],
                           "player_id", "first_name", "last_name", "role", "shirt_number").alias("squad")))
    sides = current_matches(match_result).withColumn("team", F.explode(F.array_distinct(F.array("home_team", "away_team"))))
    results = sides.groupBy("team").agg(
        _sorted([-F.unix_date("match_date"), F.col("home_team")],
                "match_date", "home_team", "away_team", "home_score", "away_score").alias("results"))
    targets = (current_bids(transfer).where(F.col("status") == "POSSIBILE")
               .groupBy("team").agg(F.array_sort(F.collect_list("player_id")).alias("targets")))
    news = article.select("team", "published", "article_id").distinct().groupBy("team").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("published", "article_id")), asc=False),
                    lambda x: x["article_id"]).alias("news"))
    page = clubs.join(grounds, ["stadium", "city"], "left").join(coaches, "coach_id", "left")
    page = page.withColumnRenamed("name", "team")
    for part in (squads, results, targets, news):
        page = page.join(part, "team", "left")
    lists = [F.coalesce(c, F.array().cast(page.schema[c].dataType)).alias(c) for c in ("squad", "results", "targets", "news")]
    return page.select("team", "city", "capacity", "coach", *lists)


def publish_club_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write one JSON document per club, nulls included, and return the published pages."""
    pages.write.option("ignoreNullFields", False).json(path)
    return pages.sparkSession.read.schema(pages.schema).json(path)


def publish_club_pages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    pages = club_pages(t.team, t.stadium, t.coach, t.player, t.match_result, t.transfer, t.article)
    return publish_club_pages(pages, f"{run_dir(spark, 'club_pages')}/pages")
