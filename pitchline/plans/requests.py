"""Answers a queue of menu requests whose arguments were typed as text.

All requests are answered together: the distinct analyses they ask for are
joined with what each kind of analysis computes once for everybody, so the
work does not grow with the number of requests.
"""

from __future__ import annotations

import os
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from pitchline.functions import month_day
from pitchline.operators.current import current_matches
from pitchline.operators.seasons import with_templates
from pitchline.plans.players import coaches_of, home_attack, top_career_goals
from pitchline.plans.seasons import season_tables, season_winners
from pitchline.plans.transfers import transfer_rumours
from pitchline.session import checkpointed, run_dir
from pitchline.sources.tables import Tables

CALENDAR, STANDINGS, CUP_WINNERS, RUMOURS, SCORERS, HOME_ATTACK = range(1, 7)
# What tells one analysis from another; parts that an analysis does not have are empty or 0.
ANALYSIS = ["menu_item", "zone_name", "start_year", "number", "multiplier"]
SEASON = ["zone_name", "division", "season"]


def typed_integer(text: Column) -> Column:
    """A 32-bit integer typed as an optional sign and ASCII digits, blanks around it ignored; else null."""
    t = F.trim(text)
    digits = F.regexp_replace(F.regexp_replace(t, r"^\+", ""), r"^(-?)0+(?=[0-9])", "$1")
    n = F.when(t.rlike(r"\A[+-]?[0-9]+\z"), digits.try_cast("bigint"))
    return F.when(n.between(-2**31, 2**31 - 1), n)


def typed_decimal(text: Column) -> Column:
    """A decimal number, exponent allowed, as ``<digits>e<exponent>``; null if it is none.

    Equal numbers have equal text, however they were written: the digits have
    no zeros at either end, and zero is "0".
    """
    t = F.trim(text)
    part = lambda k: F.regexp_extract(t, r"\A([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\z", k)
    digits = F.regexp_replace(F.concat(part(2), part(3)), "^0+", "")
    short = F.regexp_replace(digits, "0+$", "")
    # An exponent beyond 64 bits stands for any that is out of reach.
    exponent = F.when(part(4) == "", F.lit(0)).otherwise(F.coalesce(
        part(4).try_cast("bigint"), F.when(part(4).startswith("-"), F.lit(-10**17)).otherwise(F.lit(10**17))))
    exponent = exponent - F.length(part(3)) + F.length(digits) - F.length(short)
    number = F.concat(F.when(part(1) == "-", "-").otherwise(""), short, F.lit("e"), exponent.cast("string"))
    is_number = t.rlike(r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z")
    return F.when(is_number, F.when(short == "", "0").otherwise(number))


@F.udf(BooleanType(), useArrow=True)
def _exceeds(numerator: Decimal, denominator: Decimal, multiplier: str) -> bool:
    """Whether a positive fraction is greater than a number from ``typed_decimal``, without rounding."""
    digits, _, exponent = multiplier.partition("e")
    if digits == "0" or digits.startswith("-"):
        return True
    magnitude = len(digits) + int(exponent)
    if abs(magnitude) > 80:  # beyond any fraction of 38-digit numbers
        return magnitude < 0
    return Fraction(int(numerator), int(denominator)) > Fraction(Decimal(multiplier))


def read_requests(request: DataFrame) -> DataFrame:
    """Requests as (request_id, *ANALYSIS, reason); ``reason`` is null for those that can be answered."""
    item = F.col("menu_item")
    seasonal = item.isin(CALENDAR, STANDINGS, CUP_WINNERS)
    integer, multiplier = typed_integer(F.col("argument")), typed_decimal(F.col("argument"))
    takes_integer = item.isin(CALENDAR, RUMOURS, SCORERS)
    reason = (F.when(item.isNull() | ~item.between(CALENDAR, HOME_ATTACK), "unknown_menu_item")
              .when(takes_integer & integer.isNull(), "not_an_integer")
              .when((item == HOME_ATTACK) & multiplier.isNull(), "not_a_number"))
    return request.select(
        "request_id", item.cast("int").alias("menu_item"),
        F.when(seasonal, F.col("zone_name")).otherwise("").alias("zone_name"),
        F.when(item.isin(CALENDAR, STANDINGS), F.col("start_year")).otherwise(0).alias("start_year"),
        F.when(takes_integer, integer).when(item == STANDINGS, 1).otherwise(0).alias("number"),
        F.when(item == HOME_ATTACK, multiplier).otherwise("").alias("multiplier"), reason.alias("reason"))


def season_rows(matches: DataFrame, competition: DataFrame) -> DataFrame:
    """Matches with the start year of every season window they lie in.

    A competition whose season ends after the month-day it starts on has
    overlapping windows, so a match may be in two.
    """
    y, md = F.year("match_date"), month_day("match_date")
    seasons = F.array_compact(F.array(F.when(md >= F.col("start_md"), y), F.when(md <= F.col("end_md"), y - 1)))
    return with_templates(matches, competition).withColumn("season", F.explode(seasons)).drop("start_md", "end_md")


def _at_least(asked: DataFrame, rows: DataFrame, level: str, more: int = 0) -> DataFrame:
    """The rows whose ``level`` is at least each asked number plus ``more``.

    Numbers are compared with the distinct levels, which are few; the rows
    then join on their level, so only rows of an answer are made.
    """
    rows = checkpointed(rows)
    levels = rows.select(level).distinct()
    return asked.join(levels, F.col(level) >= F.col("number") + more).join(rows, level)


def menu_answers(asked: DataFrame, t: Tables) -> dict[str, DataFrame]:
    """Answer rows of the distinct analyses ``asked``, by kind of analysis; each row names its analysis."""
    of = lambda item: asked.where(F.col("menu_item") == item)
    season = of(CALENDAR).unionByName(of(STANDINGS)).select(
        "*", F.col("number").alias("division"), F.col("start_year").alias("season"))
    matches = checkpointed(current_matches(t.match_result))
    played = season_rows(matches, t.competition)
    tables = season_tables(played.join(season.where(F.col("menu_item") == STANDINGS), SEASON, "left_semi"))
    cups = of(CUP_WINNERS).withColumn("division", F.col("number"))
    attack = home_attack(matches)
    beaten = _exceeds(F.col("numerator"), F.col("denominator"), F.col("multiplier"))
    scorers = top_career_goals(t.player_stat, t.player)
    return {
        "season_calendar": season.where(F.col("menu_item") == CALENDAR).join(played, SEASON).select(
            *ANALYSIS, "match_date", "home_team", "home_score", "away_score", "away_team"),
        "standings": season.where(F.col("menu_item") == STANDINGS).join(tables, SEASON).select(
            *ANALYSIS, "team", "points", "wins", "draws", "losses"),
        "cup_winners": cups.join(season_winners(matches, t.competition), ["zone_name", "division"]).select(
            *ANALYSIS, "winner", "year"),
        "transfer_rumours": _at_least(of(RUMOURS), transfer_rumours(t.transfer, t.player, 1), "n_transfers").select(
            *ANALYSIS, "player_id", "first_name", "last_name", "n_transfers"),
        "coaches_of_scorers": _at_least(of(SCORERS), coaches_of(scorers, t.team, t.coach).join(scorers, "team"), "goals", 1)
        .select(*ANALYSIS, "first_name", "last_name", "team"),
        "coaches_of_home_attack": of(HOME_ATTACK).join(coaches_of(attack, t.team, t.coach).join(attack, "team"), beaten)
        .select(*ANALYSIS, "first_name", "last_name", "team"),
    }


def answer_menu_requests(request: DataFrame, t: Tables, folder: str) -> DataFrame:
    """Whether each request was accepted, and how many rows its answer has.

    Writes the answers to ``folder/answers/<analysis>``, each distinct
    analysis once, and refused requests with their reason to
    ``folder/refused``. ``answer_rows`` is null for a refused request.
    """
    spark = request.sparkSession
    requests = checkpointed(read_requests(request))
    requests.where(F.col("reason").isNotNull()).select("request_id", "reason").write.parquet(os.path.join(folder, "refused"))
    asked = requests.where(F.col("reason").isNull()).select(*ANALYSIS).distinct()
    counts = None
    for name, rows in menu_answers(asked, t).items():
        path = os.path.join(folder, "answers", name)
        rows.write.parquet(path)
        n = spark.read.schema(rows.schema).parquet(path).groupBy(*ANALYSIS).agg(F.count("*").alias("answer_rows"))
        counts = n if counts is None else counts.unionByName(n)
    accepted = F.col("reason").isNull()
    return requests.join(counts, ANALYSIS, "left").select(
        "request_id", accepted.alias("accepted"),
        F.when(accepted, F.coalesce("answer_rows", F.lit(0))).alias("answer_rows"))


def answer_menu_requests_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return answer_menu_requests(t.request, t, run_dir(spark, "menu_requests"))
