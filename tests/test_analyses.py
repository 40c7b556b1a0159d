"""Match, player, transfer and officiating analyses against their result SQL."""

import pytest

from pitchline.plans import leagues as L
from pitchline.plans import matches as M
from pitchline.plans import news as N
from pitchline.plans import officials as O
from pitchline.plans import players as P
from pitchline.plans import transfers as T
from tests.support import assert_same

CASES = [
    (M.head_to_head_job, M.HEAD_TO_HEAD_SQL),
    (M.team_form_job, M.TEAM_FORM_SQL),
    (M.unbeaten_runs_job, M.UNBEATEN_RUNS_SQL),
    (M.biggest_wins_job, M.BIGGEST_WINS_SQL),
    (M.scoreline_frequencies_job, M.SCORELINE_FREQUENCIES_SQL),
    (M.scoreline_lookup_job, M.SCORELINE_LOOKUP_SQL),
    (P.player_career_totals_job, P.PLAYER_CAREER_TOTALS_SQL),
    (P.top_scorers_by_season_job, P.TOP_SCORERS_BY_SEASON_SQL),
    (P.squad_composition_job, P.SQUAD_COMPOSITION_SQL),
    (P.contract_expiries_job, P.CONTRACT_EXPIRIES_SQL),
    (P.free_agents_job, P.FREE_AGENTS_SQL),
    (P.goalkeeper_records_job, P.GOALKEEPER_RECORDS_SQL),
    (P.stadium_sharing_job, P.STADIUM_SHARING_SQL),
    (P.coaches_of_scorers_job, P.COACHES_OF_SCORERS_SQL),
    (P.coaches_of_home_attack_job, P.COACHES_OF_HOME_ATTACK_SQL),
    (T.transfer_rumours_job, T.TRANSFER_RUMOURS_SQL),
    (T.transfer_market_activity_job, T.TRANSFER_MARKET_ACTIVITY_SQL),
    (T.transfer_status_mix_job, T.TRANSFER_STATUS_MIX_SQL),
    (T.bid_status_history_job, T.BID_STATUS_HISTORY_SQL),
    (T.bids_against_value_job, T.BIDS_AGAINST_VALUE_SQL),
    (L.club_season_form_job, L.CLUB_SEASON_FORM_SQL),
    (L.fixture_gaps_job, L.FIXTURE_GAPS_SQL),
    (O.referee_workload_job, O.REFEREE_WORKLOAD_SQL),
    (O.referee_home_win_rate_job, O.REFEREE_HOME_WIN_RATE_SQL),
    (O.match_crews_job, O.MATCH_CREWS_SQL),
    (N.author_activity_job, N.AUTHOR_ACTIVITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_result_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    rows = assert_same(job(spark, base), base, sql)
    if which == "sf_mid":
        assert rows, "expected a non-empty result on the mid-size tables"
