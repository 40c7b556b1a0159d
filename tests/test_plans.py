"""Physical plans: one scan of the match feed, pushed filters, no Python in the
relational jobs, no window over a whole table."""

import re

from pitchline.plans import integrity, seasons, transfers


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_standings_scans_the_feed_once_with_pushed_bounds(spark, sf_mid):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = _plan(seasons.standings_job(spark, sf_mid))
    scans = [line for line in plan.split("\n") if "FileScan" in line and "match_result" in line]
    assert len(scans) == 1
    assert "GreaterThanOrEqual(match_date" in scans[0] and "LessThanOrEqual(match_date" in scans[0]
    assert "ReadSchema: struct<match_date:date,home_team:string,away_team:string,home_score:smallint" in scans[0]


def test_no_python_in_relational_jobs(spark, sf_mid):
    for df in (seasons.all_season_standings_job(spark, sf_mid), transfers.transfer_rumours_job(spark, sf_mid),
               integrity.check_foreign_key_job(spark, sf_mid)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_windows_are_partitioned(spark, sf_mid):
    plan = _plan(seasons.all_season_standings_job(spark, sf_mid))
    windows = [line for line in plan.split("\n") if re.search(r"\bWindow \[", line)]
    assert windows and all("zone_name" in w.split("windowspecdefinition(")[1] for w in windows)
