"""People who were probably entered twice, under slightly different names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.functions import trim_id
from pitchline.sources.tables import Tables

MAX_EDITS = 2


def _with_key(people: DataFrame, length: Column, shifts: range) -> DataFrame:
    """(id, lowered, name, born, key) with a key for every part of a name and every two parts of the birth date.

    Names of ``length`` characters are cut into one part more than there may
    be edits. Two near names share a part, moved by no more characters than
    there are edits, so they share a key.
    """
    each = (people.withColumn("n", F.explode(length)).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(MAX_EDITS))))
            .withColumn("shift", F.explode(F.array(*map(F.lit, shifts)))))
    size = F.floor(F.col("n") / (MAX_EDITS + 1)).cast("int")
    at = F.col("part") * size + F.col("shift")
    taken = F.when(F.col("part") < MAX_EDITS, size).otherwise(F.col("n") - MAX_EDITS * size)
    # The edits before the part move it by ``shift``; those after it make up the rest of the difference in length.
    possible = F.abs("shift") + F.abs(F.length("lowered") - F.col("n") - F.col("shift")) <= MAX_EDITS
    dates = F.array(*[F.date_format("born", form) for form in ("yyyy-MM", "yyyy--dd", "MM-dd")])
    cut = each.where(possible & (at >= 0) & (at + taken <= F.length("lowered"))).withColumn("dated", F.explode(dates))
    return cut.select("id", "lowered", "name", "born", F.xxhash64("n", "part", F.substring("lowered", at + 1, taken), "dated").alias("key"))


def near_names(people: DataFrame) -> DataFrame:
    """Pairs of people (id, name, born) with near names and birth dates: (id_a, id_b, name_a, name_b, edits).

    Lower-cased names differ by at most two edits, and birth dates agree in
    two of year, month and day. Only people who share a part of their names
    and of their birth dates are compared, and no such pair is missed. Rows
    with a null in any of the three columns match nobody.
    """
    people = people.dropna().distinct().withColumn("lowered", F.lower("name"))
    size = F.length("lowered")
    shorter = _with_key(people, F.array(size), range(1)).alias("s")
    longer = _with_key(people, F.sequence(F.greatest(size - MAX_EDITS, F.lit(0)), size), range(-MAX_EDITS, MAX_EDITS + 1)).alias("l")
    edits = F.levenshtein("s.lowered", "l.lowered", MAX_EDITS)
    agree = sum((part("s.born") == part("l.born")).cast("int") for part in (F.year, F.month, F.day))
    # A merge join: the keys are many times larger than the people's size lets Spark expect, too large to broadcast.
    found = longer.join(shorter.hint("merge"), "key").where((F.col("s.id") != F.col("l.id")) & (edits >= 0) & (agree >= 2))
    one, other = F.struct("s.id", "s.name"), F.struct("l.id", "l.name")
    pairs = found.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b"), edits.alias("edits")).distinct()
    return pairs.select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"), F.col("a.name").alias("name_a"),
                        F.col("b.name").alias("name_b"), "edits")


def misspelt_people(tables: dict[str, DataFrame]) -> DataFrame:
    """Near names within each of the tables player, coach and referee: (kind, id_a, id_b, name_a, name_b, edits)."""
    found = [near_names(people.select(trim_id(f"{kind}_id").alias("id"), F.concat_ws(" ", "first_name", "last_name").alias("name"),
                                      F.col("birth_date").alias("born"))).select(F.lit(kind).alias("kind"), "*")
             for kind, people in tables.items()]
    return reduce(DataFrame.unionByName, found)


def misspelt_people_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return misspelt_people({"player": t.player, "coach": t.coach, "referee": t.referee})
