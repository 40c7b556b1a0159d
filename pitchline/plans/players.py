"""Player, squad and coach analyses."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.functions import trim_id
from pitchline.operators.current import CURRENT_MATCHES_SQL as _CUR
from pitchline.operators.current import current_matches
from pitchline.operators.ranking import top_k_with_ties
from pitchline.sources.tables import Tables

# Example parameters used when a job is run without them.
DEFAULT_AS_OF = dt.date(2025, 7, 1)
DEFAULT_EXPIRY_RANGE = (dt.date(2025, 1, 1), dt.date(2026, 6, 30))
DEFAULT_MAX_AGE = 23


def distinct_players(player: DataFrame) -> DataFrame:
    """Player rows with ids unpadded, exact repeats once."""
    return player.withColumn("player_id", trim_id("player_id")).distinct()


def distinct_stats(player_stat: DataFrame) -> DataFrame:
    """Statistics rows with ids unpadded, exact repeats once."""
    return player_stat.withColumn("player_id", trim_id("player_id")).distinct()


def age_at(born: str, as_of: dt.date) -> Column:
    """Whole years completed between ``born`` and ``as_of``."""
    b = F.col(born)
    before_birthday = (F.month(b) * 100 + F.dayofmonth(b)) > (as_of.month * 100 + as_of.day)
    return (F.lit(as_of.year) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def player_career_totals(player_stat: DataFrame) -> DataFrame:
    """Career totals of every player found in the statistics."""
    s = distinct_stats(player_stat)
    return s.groupBy("player_id").agg(
        F.count_distinct("period_start").alias("periods"),
        F.sum("goals").cast("bigint").alias("goals"),
        F.sum("assists").cast("bigint").alias("assists"),
        F.sum("yellow_cards").cast("bigint").alias("yellow_cards"),
        F.sum("red_cards").cast("bigint").alias("red_cards"),
        F.sum("goals_conceded").cast("bigint").alias("goals_conceded"),
        F.min("period_start").alias("first_start"),
        F.max("period_end").alias("last_end"))


def top_scorers_by_season(player_stat: DataFrame, k: int = 10) -> DataFrame:
    """The k best scorers of each season (from July), ties included."""
    s = distinct_stats(player_stat)
    season = (F.year("period_start") - F.when(F.month("period_start") < 7, 1).otherwise(0)).cast("int")
    goals = s.groupBy(season.alias("season"), "player_id").agg(
        F.sum("goals").cast("bigint").alias("goals"))
    return top_k_with_ties(goals, ["season"], "goals", k).select("season", "player_id", "goals", "rank")


def squad_composition(team: DataFrame, player: DataFrame, as_of: dt.date) -> DataFrame:
    """Current squad size by role and mean age of every club."""
    p = distinct_players(player).where(F.col("team").isNotNull())
    role = F.col("role")
    squads = p.groupBy("team").agg(
        F.count("*").alias("squad_size"),
        F.count_if(role == "POR").alias("goalkeepers"),
        F.count_if(role == "DIF").alias("defenders"),
        F.count_if(role == "CEN").alias("midfielders"),
        F.count_if(role == "ATT").alias("forwards"),
        F.count_if(~role.isin("POR", "DIF", "CEN", "ATT") | role.isNull()).alias("other_role"),
        F.avg(age_at("birth_date", as_of)).alias("mean_age"))
    counts = ["squad_size", "goalkeepers", "defenders", "midfielders", "forwards", "other_role"]
    j = team.select(F.col("name").alias("team")).join(squads, "team", "left")
    return j.select("team", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts], "mean_age")


def contract_expiries(player: DataFrame, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Players whose contract ends between two days, inclusive."""
    p = distinct_players(player)
    return (p.where(F.col("contract_end").between(F.lit(from_date), F.lit(to_date)))
            .select("player_id", "team", "contract_end", "market_value").distinct())


def free_agents(player: DataFrame, as_of: dt.date, max_age: int) -> DataFrame:
    """Players without a club, at most ``max_age`` years old on ``as_of``."""
    p = distinct_players(player).where(F.col("team").isNull())
    return (p.select("player_id", "first_name", "last_name", "role",
                     age_at("birth_date", as_of).alias("age"), "market_value")
            .where(F.col("age") <= max_age).distinct())


def goalkeeper_records(player_stat: DataFrame) -> DataFrame:
    """Goals conceded per goalkeeper over all recorded periods."""
    s = distinct_stats(player_stat).where(F.col("goals_conceded").isNotNull())
    return (s.groupBy("player_id")
            .agg(F.count("*").alias("periods"), F.sum("goals_conceded").cast("bigint").alias("goals_conceded"))
            .withColumn("per_period", F.col("goals_conceded") / F.col("periods")))


def coaches_of(teams: DataFrame, team: DataFrame, coach: DataFrame) -> DataFrame:
    """Coach names of the given clubs (column ``team``)."""
    t = (team.select(F.col("name").alias("team"), trim_id("coach_id").alias("coach_id"))
         .join(teams, "team", "left_semi"))
    c = coach.select(trim_id("coach_id").alias("coach_id"), "first_name", "last_name")
    return t.join(c, "coach_id").select("first_name", "last_name", "team").distinct()


def top_career_goals(player_stat: DataFrame, player: DataFrame) -> DataFrame:
    """Per club (``team``), the career ``goals`` of its present player who has scored most.

    Goals are summed before the join, so it sees one row per player.
    """
    career = distinct_stats(player_stat).groupBy("player_id").agg(F.sum("goals").alias("goals"))
    clubs = distinct_players(player).where(F.col("team").isNotNull()).select("player_id", "team")
    return clubs.join(career, "player_id").groupBy("team").agg(F.max("goals").alias("goals"))


def coaches_of_scorers(player_stat: DataFrame, player: DataFrame, team: DataFrame,
                       coach: DataFrame, goals: int = 50) -> DataFrame:
    """Coaches whose club has a player with more than ``goals`` career goals."""
    clubs = top_career_goals(player_stat, player).where(F.col("goals") > goals)
    return coaches_of(clubs, team, coach)


def home_attack(matches: DataFrame) -> DataFrame:
    """Per club (``team``) with a home win, its mean home score in home wins divided by
    the mean home score of all ``matches``, as exact numerator and denominator."""
    wins = (matches.where(F.col("home_score") > F.col("away_score")).groupBy(F.col("home_team").alias("team"))
            .agg(F.sum("home_score").alias("club_sum"), F.count("*").alias("club_n")))
    totals = matches.agg(F.sum("home_score").alias("all_sum"), F.count("*").alias("all_n"))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    return wins.crossJoin(F.broadcast(totals)).select(
        "team", (exact("club_sum") * exact("all_n")).cast("decimal(38,0)").alias("numerator"),
        (exact("all_sum") * exact("club_n")).cast("decimal(38,0)").alias("denominator"))


def coaches_of_home_attack(match_result: DataFrame, team: DataFrame, coach: DataFrame,
                           multiplier: Decimal | str | int = 2) -> DataFrame:
    """Coaches of clubs whose mean home score in home wins exceeds ``multiplier``
    times the mean home score of all current matches.

    The multiplier is an exact fraction and the test runs on whole numbers,
    so no rounding of either mean can flip a boundary case.
    """
    frac = Fraction(Decimal(str(multiplier)))
    times = lambda c, n: F.col(c) * F.lit(n).cast("decimal(38,0)")
    clubs = home_attack(current_matches(match_result)).where(
        times("numerator", frac.denominator) > times("denominator", frac.numerator))
    return coaches_of(clubs, team, coach)


def stadium_sharing(team: DataFrame) -> DataFrame:
    """Stadiums (stadium, city as stored in the club table) used by two or more clubs.

    The clubs of one stadium are few, so their sorted names are gathered
    into one array per stadium.
    """
    return (team.groupBy("stadium", "city")
            .agg(F.count("*").alias("n_teams"), F.array_sort(F.collect_list("name")).alias("teams"))
            .where(F.col("n_teams") >= 2))


# ---------------------------------------------------------------- jobs

def stadium_sharing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stadium_sharing(Tables(spark, base_dir).team)


def player_career_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return player_career_totals(Tables(spark, base_dir).player_stat)


def top_scorers_by_season_job(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return top_scorers_by_season(Tables(spark, base_dir).player_stat, k)


def squad_composition_job(spark: SparkSession, base_dir: str,
                          as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, base_dir)
    return squad_composition(t.team, t.player, as_of)


def contract_expiries_job(spark: SparkSession, base_dir: str,
                          from_date: dt.date = DEFAULT_EXPIRY_RANGE[0],
                          to_date: dt.date = DEFAULT_EXPIRY_RANGE[1]) -> DataFrame:
    return contract_expiries(Tables(spark, base_dir).player, from_date, to_date)


def free_agents_job(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                    max_age: int = DEFAULT_MAX_AGE) -> DataFrame:
    return free_agents(Tables(spark, base_dir).player, as_of, max_age)


def goalkeeper_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return goalkeeper_records(Tables(spark, base_dir).player_stat)


def coaches_of_scorers_job(spark: SparkSession, base_dir: str, goals: int = 50) -> DataFrame:
    t = Tables(spark, base_dir)
    return coaches_of_scorers(t.player_stat, t.player, t.team, t.coach, goals)


def coaches_of_home_attack_job(spark: SparkSession, base_dir: str,
                               multiplier: Decimal | str | int = 2) -> DataFrame:
    t = Tables(spark, base_dir)
    return coaches_of_home_attack(t.match_result, t.team, t.coach, multiplier)


# ---------------------------------------------------------------- result SQL
# DuckDB SQL for the default parameters; tables are views under their names.

_STATS = "SELECT DISTINCT * REPLACE (rtrim(player_id) AS player_id) FROM player_stat"
_PLAYERS = "SELECT DISTINCT * REPLACE (rtrim(player_id) AS player_id) FROM player"


def _age_sql(as_of: dt.date) -> str:
    return (f"CAST({as_of.year} - year(birth_date) - CASE WHEN month(birth_date) * 100 + day(birth_date)"
            f" > {as_of.month * 100 + as_of.day} THEN 1 ELSE 0 END AS INT)")


PLAYER_CAREER_TOTALS_SQL = f"""
SELECT player_id, count(DISTINCT period_start) AS periods, CAST(sum(goals) AS BIGINT) AS goals,
       CAST(sum(assists) AS BIGINT) AS assists, CAST(sum(yellow_cards) AS BIGINT) AS yellow_cards,
       CAST(sum(red_cards) AS BIGINT) AS red_cards, CAST(sum(goals_conceded) AS BIGINT) AS goals_conceded,
       min(period_start) AS first_start, max(period_end) AS last_end
FROM ({_STATS}) GROUP BY player_id"""

TOP_SCORERS_BY_SEASON_SQL = f"""
WITH g AS (SELECT CAST(year(period_start) - CASE WHEN month(period_start) < 7 THEN 1 ELSE 0 END AS INT) AS season,
                  player_id, CAST(sum(goals) AS BIGINT) AS goals
           FROM ({_STATS}) GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY season ORDER BY goals DESC) AS INT) AS rank FROM g)
SELECT season, player_id, goals, rank FROM r WHERE rank <= 10"""

SQUAD_COMPOSITION_SQL = f"""
WITH s AS (SELECT team, count(*) AS squad_size, count_if(role = 'POR') AS goalkeepers,
                  count_if(role = 'DIF') AS defenders, count_if(role = 'CEN') AS midfielders,
                  count_if(role = 'ATT') AS forwards,
                  count_if(role IS NULL OR role NOT IN ('POR', 'DIF', 'CEN', 'ATT')) AS other_role,
                  avg({_age_sql(DEFAULT_AS_OF)}) AS mean_age
           FROM ({_PLAYERS}) WHERE team IS NOT NULL GROUP BY team)
SELECT t.name AS team, coalesce(squad_size, 0) AS squad_size, coalesce(goalkeepers, 0) AS goalkeepers,
       coalesce(defenders, 0) AS defenders, coalesce(midfielders, 0) AS midfielders,
       coalesce(forwards, 0) AS forwards, coalesce(other_role, 0) AS other_role, mean_age
FROM team t LEFT JOIN s ON s.team = t.name"""

CONTRACT_EXPIRIES_SQL = f"""
SELECT DISTINCT player_id, team, contract_end, market_value FROM ({_PLAYERS})
WHERE contract_end BETWEEN DATE '{DEFAULT_EXPIRY_RANGE[0]}' AND DATE '{DEFAULT_EXPIRY_RANGE[1]}'"""

FREE_AGENTS_SQL = f"""
SELECT DISTINCT player_id, first_name, last_name, role, {_age_sql(DEFAULT_AS_OF)} AS age, market_value
FROM ({_PLAYERS}) WHERE team IS NULL AND {_age_sql(DEFAULT_AS_OF)} <= {DEFAULT_MAX_AGE}"""

GOALKEEPER_RECORDS_SQL = f"""
SELECT player_id, count(*) AS periods, CAST(sum(goals_conceded) AS BIGINT) AS goals_conceded,
       sum(goals_conceded) / count(*) AS per_period
FROM ({_STATS}) WHERE goals_conceded IS NOT NULL GROUP BY player_id"""

_COACHES = """
SELECT DISTINCT c.first_name, c.last_name, t.name AS team
FROM team t JOIN coach c ON rtrim(t.coach_id) = rtrim(c.coach_id)
WHERE t.name IN ({clubs})"""

COACHES_OF_SCORERS_SQL = _COACHES.format(clubs=f"""
  SELECT p.team FROM ({_PLAYERS}) p
  WHERE p.team IS NOT NULL AND p.player_id IN (
    SELECT player_id FROM ({_STATS}) GROUP BY player_id HAVING sum(goals) > 50)""")

COACHES_OF_HOME_ATTACK_SQL = _COACHES.format(clubs=f"""
  SELECT home_team FROM ({_CUR}) WHERE home_score > away_score GROUP BY home_team
  HAVING avg(home_score) > 2 * (SELECT avg(home_score) FROM ({_CUR}))""")

STADIUM_SHARING_SQL = """
SELECT stadium, city, count(*) AS n_teams, list_sort(list(name)) AS teams
FROM team GROUP BY stadium, city HAVING count(*) >= 2"""
