"""Dashboard panels: inclusive ranges, empty ranges, ordering, severity orders and bands."""

from authwatch.operators import dashboard as panels
from tests.rows import BASE, alerts, counts, utc

START, END = utc(BASE + 60), utc(BASE + 660)


def _alerts(spark):
    return alerts(
        spark,
        [
            (1, "s", 0, "a", "failed_login_burst", 6, "medium", 59),  # before the range
            (2, "s", 60, "a", "failed_login_burst", 6, "medium", 60),  # on the start
            (3, "s", 60, "a", "failed_login_burst", 11, "high", 70),
            (4, "s", 90, "b", "blacklisted_ip", 1, "high", 660),  # on the end
            (5, "s", 90, "c", "blacklisted_ip", 2, "critical", 661),  # after the range
            (6, "s", 120, "d", "failed_login_burst", 7, "medium", None),  # never matches
            (7, "s", 120, "e", "failed_login_burst", 7, "low", 300),
            (8, "s", 120, "e", "failed_login_burst", 8, "weird", 300),
        ],
    )


def _counts(spark):
    return counts(
        spark,
        [
            (1, "s", 30, 30, "login_ok", 5, 40),
            (2, "s", 60, 30, "login_ok", 7, 70),
            (3, "s", 60, 30, "login_ok", 9, 80),
            (4, "s", 660, 30, "connect", 4, 670),
            (5, "s", 690, 30, "connect", 1, 700),
        ],
    )


def test_stats_include_both_ends(spark):
    a = _alerts(spark)
    assert panels.total_alerts(a, START, END).first()[0] == 5
    assert panels.severity_count(a, START, END, "high").first()["high"] == 2
    assert panels.severity_count(a, START, END, "critical").first()["critical"] == 0
    assert panels.unique_ips(a, START, END).first()[0] == 3
    assert panels.total_events(_counts(spark), START, END).first()[0] == 20


def test_empty_range(spark):
    a, c = _alerts(spark), _counts(spark)
    far = utc(BASE + 10**6)
    assert panels.total_alerts(a, far, far).first()[0] == 0
    assert panels.unique_ips(a, far, far).first()[0] == 0
    assert panels.total_events(c, far, far).first()[0] is None
    assert panels.severity_share(a, far, far).count() == 0
    k = panels.dashboard_kpis(a, c, far, far).first()
    assert (k.total_alerts, k.critical, k.high, k.unique_ips, k.total_events) == (0, 0, 0, 0, None)


def test_open_range_skips_null_times(spark):
    assert panels.total_alerts(_alerts(spark)).first()[0] == 7


def test_series_are_ordered_and_wide_has_nulls(spark):
    c = _counts(spark)
    series = panels.events_over_time(c, START, END).collect()
    assert [(r.action, r.event_count) for r in series] == [("login_ok", 16), ("connect", 4)]
    wide = panels.events_series_wide(c, START, END).collect()
    assert [(r.login_ok, r.connect, r.login_fail) for r in wide] == [(16, None, None), (None, 4, None)]
    # The series ranges over window starts, so the row with no insert time counts.
    aw = panels.alerts_series_wide(_alerts(spark), START, END).orderBy("time").collect()
    assert [(r.critical, r.high, r.medium, r.low) for r in aw] == [(None, 1, 1, None), (1, 1, None, None), (None, None, 1, 1)]


def test_top_ips_lexical_and_rank(spark):
    a = _alerts(spark)
    lexical = panels.top_ips(a, START, END).collect()
    assert [(r.ip, r["count"], r.max_severity) for r in lexical] == [("a", 2, "medium"), ("e", 2, "weird"), ("b", 1, "high")]
    ranked = panels.top_ips(a, START, END, severity_order="rank").collect()
    assert [(r.ip, r.max_severity) for r in ranked] == [("a", "high"), ("e", "low"), ("b", "high")]
    assert panels.top_ips(a, START, END, k=1).count() == 1


def test_recent_alerts_order(spark):
    rows = panels.recent_alerts(_alerts(spark), START, END, k=3).collect()
    assert [(r.ip, r["count"]) for r in rows] == [("b", 1), ("e", 8), ("e", 7)]


def test_shares_sum_to_one(spark):
    shares = panels.severity_share(_alerts(spark), START, END).collect()
    assert abs(sum(r.share for r in shares) - 1.0) < 1e-12
    ashares = panels.action_share(_counts(spark), START, END).collect()
    assert {r.action: round(r.share, 3) for r in ashares} == {"login_ok": 0.8, "connect": 0.2}


def test_kpi_bands(spark):
    def status(n_alerts, n_critical, n_ips):
        rows = [(i, "s", 60, f"ip{i % n_ips}", "r", 6, "critical" if i < n_critical else "high", 100) for i in range(n_alerts)]
        a = alerts(spark, rows)
        return {r.stat: (r.value, r.status) for r in panels.kpi_status(a, _counts(spark), START, END).collect()}

    s = status(9, 0, 4)
    assert s["total_alerts"] == (9, "green") and s["critical"] == (0, "green") and s["unique_ips"] == (4, "green")
    assert s["total_events"] == (20, "blue")
    s = status(10, 1, 5)
    assert s["total_alerts"][1] == "yellow" and s["critical"][1] == "orange" and s["unique_ips"][1] == "yellow"
    s = status(50, 10, 20)
    assert s["total_alerts"][1] == "red" and s["critical"][1] == "red" and s["unique_ips"][1] == "red"


def test_range_reaches_the_scan(spark, tmp_path):
    path = str(tmp_path / "alerts")
    _alerts(spark).write.parquet(path)
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = panels.alerts_in_range(spark.read.parquet(path), START, END)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at," in plan
    assert "LessThanOrEqual(created_at," in plan


def test_table_counts(spark):
    rows = panels.table_counts(_alerts(spark), _counts(spark)).collect()
    assert sorted(tuple(r) for r in rows) == [("alerts", 8), ("event_counts", 5)]


def test_refresh_returns_every_panel_for_one_range(spark):
    a, c = _alerts(spark), _counts(spark)
    panels_ = panels.dashboard_refresh(a, c, START, END)
    assert set(panels_) == {
        "kpis", "alerts_over_time", "events_over_time", "events_per_step", "alerts_by_severity", "volume_by_action",
        "severity_share", "action_share", "top_ips", "recent_alerts",
    }
    k = panels_["kpis"].first()
    assert k.total_alerts == panels.total_alerts(a, START, END).first()[0] == 5
    assert k.total_events == panels.total_events(c, START, END).first()[0] == 20
    assert sum(r["count"] for r in panels_["alerts_by_severity"].collect()) == k.total_alerts
    steps = {}
    for r in panels_["events_over_time"].collect():
        steps[r.time] = steps.get(r.time, 0) + r.event_count
    assert {r.time: r.total for r in panels_["events_per_step"].collect()} == steps
    many = a.where("ip is not null").limit(1).crossJoin(spark.range(20).select()).unionByName(a.limit(0))
    assert [r.status for r in panels.dashboard_refresh(many, c)["top_ips"].collect()] == ["red"]
    assert {r.status for r in panels_["top_ips"].collect()} == {"green"}
