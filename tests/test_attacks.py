"""Attack studies, dashboard history, backfill and the live dashboard on small made-up rows."""

from authwatch.operators import attacks, dashboard
from authwatch.plans import archive_jobs
from authwatch.sources.tables import read_table
from tests.paths import tables
from tests.rows import BASE, alerts, counts, events, topic, utc


def _fails(ip, *times):
    return [(ip, "login_fail", t) for t in times]


def test_next_login_after_a_burst(spark):
    ev = events(
        spark,
        _fails("same", 1.0, 2.0, 3.0, 4.0, 5.0, 6.0)
        + [("same", "login_ok", t) for t in (0.5, 6.0, 7.5, 9.0, 40.0)]
        + _fails("later", *[10.0] * 6, *[70.0] * 7)
        + [("later", "login_ok", t) for t in (5.0, 500.0, 900.0)]
        + _fails("never", *[1.0] * 6)
        + [("never", "LOGIN_OK", 9.0), ("never", "login_ok", None)]
        + _fails("quiet", *[1.0] * 5)
        + _fails(None, *[1.0] * 6),
    )
    found = {(r.ip, r.failures): r.delay_us for r in attacks.logins_after_bursts(ev).collect()}
    assert found == {("same", 6): 1_500_000, ("later", 6): 490_000_000, ("later", 7): 430_000_000, ("never", 6): None}


def test_incidents_join_windows_that_touch(spark):
    rows = alerts(
        spark,
        [
            (1, "s", 0, "a", "r1", 3, "low", 1),
            (2, "t", 0, "a", "r1", 9, "medium", 1),
            (3, "s", 30, "a", "r2", 1, "odd", None),
            (4, "s", 90, "a", "r1", 1, "odd", 1),
            (5, "s", 60, "b", "r1", 1, "critical", 1),
        ],
    )
    found = sorted((r.ip, r.n_windows, r.n_rules, r.peak_count, r.worst_severity) for r in attacks.alert_incidents(rows).collect())
    assert found == [("a", 1, 1, 1, None), ("a", 2, 2, 9, "medium"), ("b", 1, 1, 1, "critical")]


def test_split_bursts_cross_an_edge(spark):
    ev = events(
        spark,
        _fails("split", 25.0, 26.0, 27.0, 31.0, 32.0, 33.0)
        + _fails("apart", 1.0, 2.0, 3.0, 57.0, 58.0, 59.0)
        + _fails("loud", *[29.0] * 6, 31.0)
        + _fails("wide", 1.0, 2.0, 3.0, 30.0, 30.5, 31.0)  # the sixth comes exactly 30 s after the first
        + _fails(None, *[29.0] * 5, *[30.0] * 5),
    )
    assert {(r.ip, r["count"]) for r in attacks.split_bursts(ev).collect()} == {("split", 6), (None, 10)}


def test_thresholds_count_alerts_and_addresses(spark):
    ev = events(spark, _fails("a", 1.0, 2.0, 31.0) + _fails("b", 1.0) + _fails(None, *[1.0] * 12))
    found = {(r.window_seconds, r.threshold): (r.n_alerts, r.n_high, r.n_ips) for r in attacks.burst_thresholds(ev).collect()}
    assert len(found) == 24
    assert found[30, 0] == (4, 1, 2) and found[30, 1] == (2, 1, 1) and found[30, 11] == (1, 1, 0)
    assert found[60, 0] == (3, 1, 2) and found[60, 2] == (2, 1, 1) and found[60, 3] == (1, 1, 0)


def test_history_includes_both_ends_of_the_range(spark):
    shown = dashboard.refresh_history(
        alerts(spark, [(1, "s", 0, "a", "r", 1, "critical", 0), (2, "s", 0, "a", "r", 1, "high", 1), (3, "s", 0, "a", "r", 1, "high", None)]),
        counts(spark, [(1, "s", 7200, 30, "connect", 4, 0)]),
    )
    rows = {r.refresh_time.timestamp() - BASE: r for r in shown.collect()}
    assert len(rows) == 121 + 121
    assert (rows[0].total_alerts, rows[30].total_alerts, rows[3600].total_alerts) == (1, 2, 2)
    assert rows[0].critical_status == "orange" and rows[0].total_events is None
    assert (rows[7200].total_events, rows[7200].top_count, rows[7200].alerts_status) == (4, 0, "green")


def test_a_second_backfill_adds_nothing(spark, tmp_path):
    source, serving_dir = tables("sf0.001"), str(tmp_path)
    for name in ("alerts", "event_counts"):
        read_table(spark, source, name).write.parquet(f"{serving_dir}/{name}.parquet")
    before = read_table(spark, serving_dir, "alerts").count()
    first = archive_jobs.backfill_job(spark, source, serving_dir=serving_dir)
    added = first.where("table_name = 'alerts'").count()
    after = read_table(spark, serving_dir, "alerts")
    assert first.count() > 0 and after.count() == before + added == after.select("id").distinct().count()
    assert archive_jobs.backfill_job(spark, source, serving_dir=serving_dir).count() == 0
