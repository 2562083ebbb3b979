"""Physical plans: filters and columns reach the scan, no Python UDFs, NOT IN is not a nested loop."""

from __future__ import annotations

from encore.operators.keys import new_keys_only
from encore.operators.star import stored_meanwhile
from encore.plans import activity, reports
from tests.conftest import sf_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_scan_prunes_and_pushes(spark):
    text = reports.plays_by_level(spark, sf_dir())._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)" in text
    scan = [line for line in text.splitlines() if "play_log.parquet" in line][0]
    assert "registration" not in scan and "firstName" not in scan


def test_no_python_udfs(spark):
    for job in (reports.plays_by_level, activity.level_changes, activity.sessions_by_inactivity):
        text = plan_text(job(spark, sf_dir()))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_not_in_is_an_anti_join(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        source = spark.range(1000).selectExpr("id AS k")
        target = spark.range(500).selectExpr("id * 2 AS k")
        text = plan_text(new_keys_only(source, target, "k"))
        assert "BroadcastNestedLoopJoin" not in text
        assert "LeftAnti" in text
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_hot_user_window_is_bucketed(spark):
    text = plan_text(activity.level_changes(spark, sf_dir()))
    assert "_bucket" in text


def test_a_repeatable_load_reads_only_its_time_range(spark, tmp_path):
    stored = spark.sql("SELECT TIMESTAMP_NTZ'2025-09-01 00:00:00' + make_interval(0, 0, 0, id) AS start_time FROM range(30)")
    stored.union(spark.sql("SELECT CAST(NULL AS timestamp_ntz)")).write.parquet(str(tmp_path / "fact"))
    fact = spark.read.parquet(str(tmp_path / "fact"))
    events = spark.sql("SELECT explode(array(TIMESTAMP_NTZ'2025-09-03 08:00:00', TIMESTAMP_NTZ'2025-09-05 00:00:00')) AS ts")
    kept = stored_meanwhile(fact, events)
    assert "GreaterThanOrEqual(start_time,2025-09-03T08:00)" in plan_text(kept)
    assert kept.count() == 2
    assert stored_meanwhile(fact, events.union(spark.sql("SELECT CAST(NULL AS timestamp_ntz)"))).count() == 3
    assert stored_meanwhile(fact, events.where("false")).count() == 0
