"""Physical plans of the batch jobs: no Python in the hot path, top-k without a global sort, pruned scans."""

import pytest

from authwatch.plans import archive_jobs, dashboard_jobs, serving_jobs, topic_jobs
from tests.paths import tables

JOBS = {
    "burst_alerts": topic_jobs.burst_alerts,
    "all_alerts": topic_jobs.all_alerts,
    "late_events": topic_jobs.late_events,
    "decode_events": topic_jobs.decode_events,
    "blocklist_hits": archive_jobs.blocklist_hits,
    "unique_ips_approx": archive_jobs.unique_ips_approx,
    "counts_reconcile": archive_jobs.counts_reconcile,
    "latest_alerts": serving_jobs.latest_alerts,
    "dashboard_kpis": dashboard_jobs.dashboard_kpis,
    "top_ips": dashboard_jobs.top_ips,
    "recent_alerts": dashboard_jobs.recent_alerts,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_evaluation(spark, name):
    plan = _plan(JOBS[name](spark, tables("sf0.001")))
    for node in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]:
        assert node not in plan


@pytest.mark.parametrize("name", ["top_ips", "recent_alerts"])
def test_top_k_takes_per_partition(spark, name):
    plan = _plan(JOBS[name](spark, tables("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(archive_jobs.top_offenders(spark, tables("sf0.001")))
    assert "ReadSchema: struct<ip:string,action:string,event_time:timestamp>" in plan
    plan = _plan(topic_jobs.burst_alerts(spark, tables("sf0.001")))
    assert "ReadSchema: struct<value:binary>" in plan


def test_blocklist_join_is_broadcast_while_small(spark):
    plan = _plan(archive_jobs.blacklisted_events(spark, tables("sf0.001")))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


TOP_K = {"top_ips", "top_ips_ranked", "recent_alerts", "top_offenders"}
