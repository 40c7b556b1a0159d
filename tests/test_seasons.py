"""Season analyses against their result SQL, plus the laws a league table obeys."""

import pytest
from pyspark.sql import functions as F

from pitchline.plans import seasons as S
from tests.support import assert_same

CASES = [
    (S.season_matches_job, S.SEASON_MATCHES_SQL, False),
    (S.season_calendar_job, S.SEASON_CALENDAR_SQL, True),
    (S.standings_job, S.STANDINGS_SQL, True),
    (S.team_wins_job, S.TEAM_WINS_SQL, True),
    (S.team_draws_job, S.TEAM_DRAWS_SQL, True),
    (S.team_wins_literal_job, S.TEAM_WINS_LITERAL_SQL, False),
    (S.team_draws_literal_job, S.TEAM_DRAWS_LITERAL_SQL, False),
    (S.standings_literal_job, S.STANDINGS_LITERAL_SQL, False),
    (S.match_season_labels_job, S.MATCH_SEASON_LABELS_SQL, False),
    (S.all_season_standings_job, S.ALL_SEASON_STANDINGS_SQL, False),
    (S.points_progression_job, S.POINTS_PROGRESSION_SQL, False),
    (S.home_away_split_job, S.HOME_AWAY_SPLIT_SQL, False),
    (S.cup_winners_job, S.CUP_WINNERS_SQL, True),
    (S.cup_winners_literal_job, S.CUP_WINNERS_LITERAL_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_result_sql(spark, request, which, job, sql, ordered):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), base, sql, ordered=ordered)


def test_standings_laws(spark, sf_mid):
    t = S.standings_job(spark, sf_mid)
    season = S.season_matches_job(spark, sf_mid)
    tot = t.agg(F.sum("wins"), F.sum("losses"), F.sum("points")).first()
    decisive = season.where("home_score <> away_score").count()
    drawn = season.where("home_score = away_score").count()
    assert tot[0] == tot[1]
    assert tot[2] == 3 * decisive + 2 * drawn


def test_standings_replaces_views(spark, sf_mid):
    S.standings_job(spark, sf_mid).collect()
    names = {t.name for t in spark.catalog.listTables()}
    assert {S.SEASON_VIEW, S.WINS_VIEW, S.DRAWS_VIEW} <= names


def test_empty_season_gives_no_rows(spark, sf_mid):
    assert S.standings_job(spark, sf_mid, start_year=1800).count() == 0
    assert S.standings_literal_job(spark, sf_mid, start_year=1800).count() == 0
