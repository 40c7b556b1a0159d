"""Season analyses: calendars, league tables, cup winners and season labels.

Each analysis is a function from DataFrames to a DataFrame; the ``*_job``
functions read the tables from a folder and call it with the given
parameters. ``literal`` variants reproduce the classic view-based SQL formulation as
written, including its quirks (null club names, split rows, inferred losses,
cup finals picked by month order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchline.functions import month_day, points, result_letter
from pitchline.operators.current import CURRENT_MATCHES_SQL as _CUR
from pitchline.operators.current import current_matches
from pitchline.operators.seasons import (
    club_sides,
    label_seasons,
    season_slice,
    with_templates,
)
from pitchline.sources.tables import Tables

# Example competition season used when a job is run without parameters.
DEFAULT_ZONE = "Eguzania"
DEFAULT_DIVISION = 1
DEFAULT_START_YEAR = 2011

SEASON_VIEW = "standings_season"
WINS_VIEW = "standings_wins"
DRAWS_VIEW = "standings_draws"

GROUP = ["zone_name", "division", "season"]


# ---------------------------------------------------------------- one season

def season_matches(match_result: DataFrame, competition: DataFrame, zone: str,
                   division: int, start_year: int) -> DataFrame:
    """Current matches of one competition inside one season window."""
    cur = current_matches(match_result)
    s = season_slice(cur, competition, zone, division, start_year)
    return s.select("match_date", "home_team", "home_score", "away_score", "away_team")


def season_calendar(match_result: DataFrame, competition: DataFrame, zone: str,
                    division: int, start_year: int) -> DataFrame:
    """One season's results in date order, then home club."""
    return season_matches(match_result, competition, zone, division, start_year).orderBy(
        "match_date", "home_team")


def _count_per_club(season: DataFrame, test) -> DataFrame:
    sides = club_sides(season)
    return sides.groupBy("team").agg(F.count_if(test(F.col("scored"), F.col("conceded"))).alias("n"))


def team_wins(season: DataFrame) -> DataFrame:
    """Wins per club, home and away together; clubs without a win are left out."""
    n = _count_per_club(season, lambda s, c: s > c)
    return (n.where(F.col("n") > 0).select("team", F.col("n").alias("wins"))
            .orderBy(F.desc("wins"), F.asc("team")))


def team_draws(season: DataFrame) -> DataFrame:
    """Drawn matches per club, home and away together; clubs without a draw are left out.

    A club's match against itself is one match.
    """
    drawn = season.where(F.col("home_score") == F.col("away_score"))
    clubs = drawn.select(F.explode(F.array_distinct(F.array("home_team", "away_team"))).alias("team"))
    return clubs.groupBy("team").agg(F.count("*").alias("draws")).orderBy(F.desc("draws"), F.asc("team"))


def league_table(season: DataFrame) -> DataFrame:
    """Points, wins, draws and losses of every club that played in ``season``.

    One unpivot and one aggregation over a single scan of the season.
    """
    sides = club_sides(season)
    t = sides.groupBy("team").agg(
        F.count_if(F.col("scored") > F.col("conceded")).alias("wins"),
        F.count_if(F.col("scored") == F.col("conceded")).alias("draws"),
        F.count_if(F.col("scored") < F.col("conceded")).alias("losses"))
    return (t.select("team", (F.col("wins") * 3 + F.col("draws")).alias("points"),
                     "wins", "draws", "losses")
            .orderBy(F.desc("points"), F.asc("team")))


def _literal_view(season: DataFrame, test, name: str) -> DataFrame:
    """Home counts full-joined with away counts, keeping the home side's name."""
    home = (season.where(test(F.col("home_score"), F.col("away_score")))
            .groupBy("home_team").agg(F.count("*").alias("h")))
    away = (season.where(test(F.col("away_score"), F.col("home_score")))
            .groupBy("away_team").agg(F.count("*").alias("a")))
    j = home.join(away, home["home_team"] == away["away_team"], "full")
    return j.select(F.col("home_team").alias("team"),
                    (F.coalesce(F.col("h"), F.lit(0)) + F.coalesce(F.col("a"), F.lit(0))).alias(name))


def team_wins_literal(season: DataFrame) -> DataFrame:
    return _literal_view(season, lambda a, b: a > b, "wins").orderBy(
        F.desc("wins"), F.asc_nulls_first("team"))


def team_draws_literal(season: DataFrame) -> DataFrame:
    return _literal_view(season, lambda a, b: a == b, "draws").orderBy(
        F.desc("draws"), F.asc_nulls_first("team"))


def league_table_literal(season: DataFrame) -> DataFrame:
    """The league table as the classic view-based SQL computes it.

    Wins and draws views are full-joined on non-null club names, keeping the
    wins side's name; losses are inferred from a balanced-schedule formula,
    (matches div distinct home clubs) * 2 - wins - draws.
    """
    wins = _literal_view(season, lambda a, b: a > b, "wins")
    draws = _literal_view(season, lambda a, b: a == b, "draws").withColumnRenamed("team", "d_team")
    j = wins.join(draws, wins["team"] == draws["d_team"], "full")
    totals = season.agg(F.count("*").alias("n_matches"),
                        F.count_distinct("home_team").alias("n_home"))
    per_club = F.expr("n_matches div nullif(n_home, 0)")
    t = (j.crossJoin(F.broadcast(totals))
         .select(F.col("team"),
                 F.coalesce(F.col("wins"), F.lit(0)).alias("wins"),
                 F.coalesce(F.col("draws"), F.lit(0)).alias("draws"), per_club.alias("per_club")))
    return (t.select("team", (F.col("wins") * 3 + F.col("draws")).alias("points"), "wins", "draws",
                     (F.col("per_club") * 2 - F.col("wins") - F.col("draws")).alias("losses"))
            .orderBy(F.desc("points"), F.asc_nulls_first("team")))


def standings(match_result: DataFrame, competition: DataFrame, zone: str, division: int,
              start_year: int, literal: bool = False) -> DataFrame:
    """League table of one competition season.

    The season, wins and draws views are replaced in the session catalog
    first, so that other SQL in the session reads the same slice.
    """
    season = season_matches(match_result, competition, zone, division, start_year)
    spark = season.sparkSession
    for name in (DRAWS_VIEW, WINS_VIEW, SEASON_VIEW):
        spark.catalog.dropTempView(name)
    season.createOrReplaceTempView(SEASON_VIEW)
    s = spark.table(SEASON_VIEW)
    if literal:
        _literal_view(s, lambda a, b: a > b, "wins").createOrReplaceTempView(WINS_VIEW)
        _literal_view(s, lambda a, b: a == b, "draws").createOrReplaceTempView(DRAWS_VIEW)
        return league_table_literal(s)
    team_wins(s).createOrReplaceTempView(WINS_VIEW)
    team_draws(s).createOrReplaceTempView(DRAWS_VIEW)
    return league_table(s)


# ---------------------------------------------------------------- all seasons

def match_season_labels(match_result: DataFrame, competition: DataFrame) -> DataFrame:
    """Every current match with the start year of the season it falls in."""
    lab = label_seasons(current_matches(match_result), competition)
    return lab.select("match_date", "home_team", "zone_name", "division", "season")


def labelled_matches(match_result: DataFrame, competition: DataFrame) -> DataFrame:
    """Current matches that fall inside a season of their competition."""
    return label_seasons(current_matches(match_result), competition).where(
        F.col("season").isNotNull())


def season_tables(matches: DataFrame) -> DataFrame:
    """League tables of every (zone_name, division, season) in ``matches``.

    ``matches`` carries a season column. Positions are ranks by points, ties
    sharing a position; the window is partitioned by competition season, so
    one task holds one league's clubs, never the whole table.
    """
    sides = club_sides(matches, GROUP)
    t = sides.groupBy(*GROUP, "team").agg(
        F.count_if(F.col("scored") > F.col("conceded")).alias("wins"),
        F.count_if(F.col("scored") == F.col("conceded")).alias("draws"),
        F.count_if(F.col("scored") < F.col("conceded")).alias("losses"),
        F.sum("scored").cast("bigint").alias("goals_for"),
        F.sum("conceded").cast("bigint").alias("goals_against"))
    t = t.withColumn("points", F.col("wins") * 3 + F.col("draws"))
    w = Window.partitionBy(*GROUP).orderBy(F.desc("points"))
    return t.select(*GROUP, "team", F.rank().over(w).alias("position"), "points", "wins",
                    "draws", "losses", "goals_for", "goals_against")


def all_season_standings(match_result: DataFrame, competition: DataFrame) -> DataFrame:
    return season_tables(labelled_matches(match_result, competition))


def points_progression(match_result: DataFrame, competition: DataFrame) -> DataFrame:
    """Running points of each club after each of its matches in a season."""
    sides = club_sides(labelled_matches(match_result, competition), GROUP)
    # A club recorded as playing itself has two rows for one match: home first.
    w = Window.partitionBy(*GROUP, "team").orderBy("match_date", "home_team", F.desc("is_home"))
    pts = points(F.col("scored"), F.col("conceded"))
    return sides.select(
        *GROUP, "team", F.row_number().over(w).alias("match_no"), "match_date",
        result_letter(F.col("scored"), F.col("conceded")).alias("result"),
        F.sum(pts).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .cast("bigint").alias("points_total"))


def home_away_split(match_result: DataFrame, competition: DataFrame) -> DataFrame:
    """Home and away results and goals of each club in each competition season."""
    sides = club_sides(labelled_matches(match_result, competition), GROUP)
    home, s, c = F.col("is_home"), F.col("scored"), F.col("conceded")
    return sides.groupBy(*GROUP, "team").agg(
        F.count_if(home & (s > c)).alias("home_wins"),
        F.count_if(home & (s == c)).alias("home_draws"),
        F.count_if(home & (s < c)).alias("home_losses"),
        F.count_if(~home & (s > c)).alias("away_wins"),
        F.count_if(~home & (s == c)).alias("away_draws"),
        F.count_if(~home & (s < c)).alias("away_losses"),
        F.sum(F.when(home, s).otherwise(0)).cast("bigint").alias("home_goals"),
        F.sum(F.when(~home, s).otherwise(0)).cast("bigint").alias("away_goals"))


# ---------------------------------------------------------------- cups

def _winner():
    h, a = F.col("home_score"), F.col("away_score")
    return F.when(h > a, F.col("home_team")).when(h < a, F.col("away_team"))


def season_winners(matches: DataFrame, competition: DataFrame) -> DataFrame:
    """Winner of each season of every competition: the result of the season's last match.

    ``year`` is the season's end year. The last match has the greatest date,
    ties going to the smallest home club. Two partial aggregations (last date
    per season, then smallest home club on that date) replace a window sort,
    so a season with many matches never sorts in one task.
    """
    lab = label_seasons(matches, competition).where(F.col("season").isNotNull())
    last_day = lab.groupBy(*GROUP).agg(F.max("match_date").alias("match_date"))
    finals = lab.join(last_day, [*GROUP, "match_date"], "left_semi")
    final = finals.groupBy(*GROUP).agg(
        F.min(F.struct("home_team", "home_score", "away_score", "away_team")).alias("m"))
    return (final.select("zone_name", "division", F.col("m.*"), (F.col("season") + 1).alias("end_year"))
            .select("zone_name", "division", _winner().alias("winner"),
                    F.lpad(F.col("end_year").cast("string"), 4, "0").alias("year")))


def cup_winners(match_result: DataFrame, competition: DataFrame, zone: str,
                division: int = 0) -> DataFrame:
    """Winner of each season of a cup, latest first; see ``season_winners``.

    Only matches with a report of this cup can belong to it, so their keys
    are selected first and the rest of the feed is not aggregated.
    """
    here = (F.col("zone_name") == zone) & (F.col("division") == division)
    keys = match_result.where(here).select("match_date", "home_team").distinct()
    reports = match_result.join(keys, ["match_date", "home_team"], "left_semi")
    winners = season_winners(current_matches(reports).where(here), competition.where(here))
    return winners.select("winner", "year").orderBy(F.desc("year"))


def cup_winners_literal(match_result: DataFrame, competition: DataFrame, zone: str,
                        division: int = 0, day_order: str = "desc") -> DataFrame:
    """Cup winners as the classic view-based SQL computes them.

    Matches are sorted by month, year and day (day direction per
    ``day_order``), then home club, and the first K are kept, K being the
    number of distinct calendar years. K is one scalar fetched to the
    driver; the cut then plans as a top-K, never a full sort.
    """
    if day_order not in ("desc", "asc"):
        raise ValueError("day_order must be 'desc' or 'asc'")
    comp = competition.where((F.col("zone_name") == zone) & (F.col("division") == division))
    cur = current_matches(match_result).where(
        (F.col("zone_name") == zone) & (F.col("division") == division))
    cup = cur.join(comp.select("zone_name", "division").distinct(),
                   ["zone_name", "division"], "left_semi")
    k = cup.agg(F.count_distinct(F.year("match_date"))).first()[0]
    day = F.dayofmonth("match_date")
    top = cup.orderBy(F.month("match_date").desc(), F.year("match_date").desc(),
                      day.desc() if day_order == "desc" else day.asc(),
                      F.asc("home_team")).limit(int(k))
    return top.select(_winner().alias("winner"),
                      F.lpad(F.year("match_date").cast("string"), 4, "0").alias("year"))


# ---------------------------------------------------------------- jobs

def _season_args(zone, division, start_year):
    return (zone or DEFAULT_ZONE, DEFAULT_DIVISION if division is None else division,
            start_year or DEFAULT_START_YEAR)


def season_matches_job(spark: SparkSession, base_dir: str, zone: str | None = None,
                       division: int | None = None, start_year: int | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return season_matches(t.match_result, t.competition, *_season_args(zone, division, start_year))


def season_calendar_job(spark: SparkSession, base_dir: str, zone: str | None = None,
                        division: int | None = None, start_year: int | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return season_calendar(t.match_result, t.competition, *_season_args(zone, division, start_year))


def standings_job(spark: SparkSession, base_dir: str, zone: str | None = None,
                  division: int | None = None, start_year: int | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return standings(t.match_result, t.competition, *_season_args(zone, division, start_year))


def standings_literal_job(spark: SparkSession, base_dir: str, zone: str | None = None,
                          division: int | None = None, start_year: int | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return standings(t.match_result, t.competition, *_season_args(zone, division, start_year),
                     literal=True)


def _season_job(fn, spark, base_dir, zone, division, start_year):
    t = Tables(spark, base_dir)
    return fn(season_matches(t.match_result, t.competition, *_season_args(zone, division, start_year)))


def team_wins_job(spark: SparkSession, base_dir: str, zone: str | None = None,
                  division: int | None = None, start_year: int | None = None) -> DataFrame:
    return _season_job(team_wins, spark, base_dir, zone, division, start_year)


def team_draws_job(spark: SparkSession, base_dir: str, zone: str | None = None,
                   division: int | None = None, start_year: int | None = None) -> DataFrame:
    return _season_job(team_draws, spark, base_dir, zone, division, start_year)


def team_wins_literal_job(spark: SparkSession, base_dir: str, zone: str | None = None,
                          division: int | None = None, start_year: int | None = None) -> DataFrame:
    return _season_job(team_wins_literal, spark, base_dir, zone, division, start_year)


def team_draws_literal_job(spark: SparkSession, base_dir: str, zone: str | None = None,
                           division: int | None = None, start_year: int | None = None) -> DataFrame:
    return _season_job(team_draws_literal, spark, base_dir, zone, division, start_year)


def match_season_labels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return match_season_labels(t.match_result, t.competition)


def all_season_standings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return all_season_standings(t.match_result, t.competition)


def points_progression_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return points_progression(t.match_result, t.competition)


def home_away_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return home_away_split(t.match_result, t.competition)


def cup_winners_job(spark: SparkSession, base_dir: str, zone: str | None = None,
                    division: int = 0) -> DataFrame:
    t = Tables(spark, base_dir)
    return cup_winners(t.match_result, t.competition, zone or DEFAULT_ZONE, division)


def cup_winners_literal_job(spark: SparkSession, base_dir: str, zone: str | None = None,
                            division: int = 0, day_order: str = "desc") -> DataFrame:
    t = Tables(spark, base_dir)
    return cup_winners_literal(t.match_result, t.competition, zone or DEFAULT_ZONE, division,
                               day_order)


# ---------------------------------------------------------------- result SQL
# DuckDB SQL stating what the analyses return for the default parameters;
# tables are views under their own names.

_MD = "(month({0}) * 100 + day({0}))"
_TEMPLATES = f"""
SELECT DISTINCT zone_name, division, {_MD.format('season_start')} AS smd,
       {_MD.format('season_end')} AS emd
FROM competition"""
_SEASON = f"""
SELECT c.* FROM ({_CUR}) c JOIN ({_TEMPLATES}) p USING (zone_name, division)
WHERE zone_name = '{DEFAULT_ZONE}' AND division = {DEFAULT_DIVISION}
  AND ((year(match_date) = {DEFAULT_START_YEAR} AND {_MD.format('match_date')} >= smd)
    OR (year(match_date) = {DEFAULT_START_YEAR + 1} AND {_MD.format('match_date')} <= emd))"""
_SIDES = """
SELECT home_team AS team, home_score AS scored, away_score AS conceded FROM season
UNION ALL
SELECT away_team, away_score, home_score FROM season"""

SEASON_MATCHES_SQL = f"""
SELECT match_date, home_team, home_score, away_score, away_team FROM ({_SEASON})"""

SEASON_CALENDAR_SQL = SEASON_MATCHES_SQL + "\nORDER BY match_date, home_team"

STANDINGS_SQL = f"""
WITH season AS ({_SEASON}), sides AS ({_SIDES})
SELECT team, 3 * count_if(scored > conceded) + count_if(scored = conceded) AS points,
       count_if(scored > conceded) AS wins, count_if(scored = conceded) AS draws,
       count_if(scored < conceded) AS losses
FROM sides GROUP BY team ORDER BY points DESC, team"""

TEAM_WINS_SQL = f"""
WITH season AS ({_SEASON}), sides AS ({_SIDES})
SELECT team, count_if(scored > conceded) AS wins FROM sides GROUP BY team
HAVING count_if(scored > conceded) > 0 ORDER BY wins DESC, team"""

TEAM_DRAWS_SQL = f"""
WITH drawn AS (SELECT * FROM ({_SEASON}) WHERE home_score = away_score)
SELECT team, count(*) AS draws
FROM (SELECT home_team AS team FROM drawn UNION ALL SELECT away_team FROM drawn WHERE away_team <> home_team)
GROUP BY team ORDER BY draws DESC, team"""

_LIT_VIEW = """
SELECT h.home_team AS team, coalesce(h.n, 0) + coalesce(a.n, 0) AS {name}
FROM (SELECT home_team, count(*) AS n FROM season WHERE home_score {op} away_score GROUP BY home_team) h
FULL JOIN (SELECT away_team, count(*) AS n FROM season WHERE away_score {op} home_score GROUP BY away_team) a
ON h.home_team = a.away_team"""

TEAM_WINS_LITERAL_SQL = f"""
WITH season AS ({_SEASON})
{_LIT_VIEW.format(name='wins', op='>')} ORDER BY wins DESC"""

TEAM_DRAWS_LITERAL_SQL = f"""
WITH season AS ({_SEASON})
{_LIT_VIEW.format(name='draws', op='=')} ORDER BY draws DESC"""

STANDINGS_LITERAL_SQL = f"""
WITH season AS ({_SEASON}),
w AS ({_LIT_VIEW.format(name='wins', op='>')}),
d AS ({_LIT_VIEW.format(name='draws', op='=')}),
n AS (SELECT count(*) // nullif(count(DISTINCT home_team), 0) AS per_club FROM season)
SELECT w.team, 3 * coalesce(w.wins, 0) + coalesce(d.draws, 0) AS points,
       coalesce(w.wins, 0) AS wins, coalesce(d.draws, 0) AS draws,
       n.per_club * 2 - coalesce(w.wins, 0) - coalesce(d.draws, 0) AS losses
FROM w FULL JOIN d ON w.team = d.team CROSS JOIN n
ORDER BY points DESC"""

LABELLED_MATCHES_SQL = f"""
SELECT c.*, CAST(CASE WHEN {_MD.format('match_date')} >= p.smd THEN year(match_date)
                      WHEN {_MD.format('match_date')} <= p.emd THEN year(match_date) - 1 END AS INT) AS season
FROM ({_CUR}) c LEFT JOIN ({_TEMPLATES}) p USING (zone_name, division)"""

MATCH_SEASON_LABELS_SQL = f"""
SELECT match_date, home_team, zone_name, division, season FROM ({LABELLED_MATCHES_SQL})"""

_GROUP_SIDES = f"""
WITH lab AS (SELECT * FROM ({LABELLED_MATCHES_SQL}) WHERE season IS NOT NULL),
sides AS (
  SELECT zone_name, division, season, match_date, home_team AS mkey, home_team AS team,
         home_score AS scored, away_score AS conceded, true AS is_home FROM lab
  UNION ALL
  SELECT zone_name, division, season, match_date, home_team, away_team,
         away_score, home_score, false FROM lab)"""

ALL_SEASON_STANDINGS_SQL = f"""
{_GROUP_SIDES},
t AS (SELECT zone_name, division, season, team,
        count_if(scored > conceded) AS wins, count_if(scored = conceded) AS draws,
        count_if(scored < conceded) AS losses,
        CAST(sum(scored) AS BIGINT) AS goals_for, CAST(sum(conceded) AS BIGINT) AS goals_against
      FROM sides GROUP BY ALL)
SELECT zone_name, division, season, team,
       CAST(rank() OVER (PARTITION BY zone_name, division, season
                         ORDER BY 3 * wins + draws DESC) AS INT) AS position,
       3 * wins + draws AS points, wins, draws, losses, goals_for, goals_against
FROM t"""

POINTS_PROGRESSION_SQL = f"""
{_GROUP_SIDES}
SELECT zone_name, division, season, team,
       CAST(row_number() OVER w AS INT) AS match_no, match_date,
       CASE WHEN scored > conceded THEN 'W' WHEN scored = conceded THEN 'D' ELSE 'L' END AS result,
       CAST(sum(CASE WHEN scored > conceded THEN 3 WHEN scored = conceded THEN 1 ELSE 0 END)
            OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS points_total
FROM sides
WINDOW w AS (PARTITION BY zone_name, division, season, team ORDER BY match_date, mkey, is_home DESC)"""

HOME_AWAY_SPLIT_SQL = f"""
{_GROUP_SIDES}
SELECT zone_name, division, season, team,
       count_if(is_home AND scored > conceded) AS home_wins,
       count_if(is_home AND scored = conceded) AS home_draws,
       count_if(is_home AND scored < conceded) AS home_losses,
       count_if(NOT is_home AND scored > conceded) AS away_wins,
       count_if(NOT is_home AND scored = conceded) AS away_draws,
       count_if(NOT is_home AND scored < conceded) AS away_losses,
       CAST(sum(CASE WHEN is_home THEN scored ELSE 0 END) AS BIGINT) AS home_goals,
       CAST(sum(CASE WHEN NOT is_home THEN scored ELSE 0 END) AS BIGINT) AS away_goals
FROM sides GROUP BY ALL"""

_CUP = f"""
SELECT c.* , p.smd, p.emd FROM ({_CUR}) c JOIN ({_TEMPLATES}) p USING (zone_name, division)
WHERE zone_name = '{DEFAULT_ZONE}' AND division = 0"""

CUP_WINNERS_SQL = f"""
WITH lab AS (
  SELECT *, CASE WHEN {_MD.format('match_date')} >= smd THEN year(match_date) + 1
                 WHEN {_MD.format('match_date')} <= emd THEN year(match_date) END AS label
  FROM ({_CUP})),
last AS (SELECT * FROM lab WHERE label IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY label ORDER BY match_date DESC, home_team) = 1)
SELECT CASE WHEN home_score > away_score THEN home_team
            WHEN home_score < away_score THEN away_team END AS winner,
       lpad(CAST(label AS VARCHAR), 4, '0') AS year
FROM last ORDER BY year DESC"""

CUP_WINNERS_LITERAL_SQL = f"""
SELECT CASE WHEN home_score > away_score THEN home_team
            WHEN home_score < away_score THEN away_team END AS winner,
       lpad(CAST(year(match_date) AS VARCHAR), 4, '0') AS year
FROM ({_CUP})
ORDER BY month(match_date) DESC, year(match_date) DESC, day(match_date) DESC, home_team
LIMIT (SELECT count(DISTINCT year(match_date)) FROM ({_CUP}))"""
