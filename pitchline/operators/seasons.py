"""Season windows and per-club views of matches.

A competition stores its season as a month-day template (the years of the
template carry no meaning). A season with start year Y covers the days of
Y from the start month-day on and the days of Y+1 up to the end month-day,
both inclusive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.functions import month_day


def competition_templates(competition: DataFrame) -> DataFrame:
    """(zone_name, division, start_md, end_md): one row per competition key."""
    return (competition
            .select("zone_name", "division",
                    month_day("season_start").alias("start_md"),
                    month_day("season_end").alias("end_md"))
            .dropDuplicates(["zone_name", "division"]))


def with_templates(matches: DataFrame, competition: DataFrame, how: str = "inner") -> DataFrame:
    """Attach each match's competition template (a small, size-checked broadcast)."""
    return matches.join(competition_templates(competition),
                        ["zone_name", "division"], how)


def in_window(start_year: int) -> Column:
    """The season-window test on a row carrying match_date, start_md and end_md."""
    y = F.year("match_date")
    md = month_day("match_date")
    return (((y == start_year) & (md >= F.col("start_md")))
            | ((y == start_year + 1) & (md <= F.col("end_md"))))


def season_slice(matches: DataFrame, competition: DataFrame, zone: str, division: int,
                 start_year: int) -> DataFrame:
    """Matches of one competition inside one season window.

    Literal bounds on the zone, division and date (1 January of Y to
    31 December of Y+1) reach the Parquet scan as pushed filters; the exact
    month-day window is applied after the template join.
    """
    comp = competition.where((F.col("zone_name") == zone) & (F.col("division") == division))
    rows = matches.where(
        (F.col("zone_name") == zone) & (F.col("division") == division)
        & (F.col("match_date") >= F.lit(dt.date(start_year, 1, 1)))
        & (F.col("match_date") <= F.lit(dt.date(start_year + 1, 12, 31))))
    return with_templates(rows, comp).where(in_window(start_year)).drop("start_md", "end_md")


def season_label(year_col: Column, md: Column) -> Column:
    """Start year of the season a day falls in, or null when off-season."""
    return (F.when(md >= F.col("start_md"), year_col)
            .when(md <= F.col("end_md"), year_col - 1))


def label_seasons(matches: DataFrame, competition: DataFrame) -> DataFrame:
    """Every match with ``season`` = its season's start year (null off-season
    or without a competition row)."""
    j = with_templates(matches, competition, "left")
    return j.withColumn(
        "season", season_label(F.year("match_date"), month_day("match_date")).cast("int")
    ).drop("start_md", "end_md")


def club_sides(matches: DataFrame, extra: list[str] = ()) -> DataFrame:
    """One row per club and match, home and away: team, opponent, scored,
    conceded, is_home, plus the match key and ``extra`` columns.

    Built with ``inline(array(...))``, a single pass over the input with no
    union and no second scan.
    """
    keep = ["match_date", "home_team"] + [c for c in extra if c not in ("match_date", "home_team")]
    home = F.struct(F.col("home_team").alias("team"), F.col("away_team").alias("opponent"),
                    F.col("home_score").alias("scored"), F.col("away_score").alias("conceded"),
                    F.lit(True).alias("is_home"))
    away = F.struct(F.col("away_team").alias("team"), F.col("home_team").alias("opponent"),
                    F.col("away_score").alias("scored"), F.col("home_score").alias("conceded"),
                    F.lit(False).alias("is_home"))
    return matches.select(*keep, F.inline(F.array(home, away)))
