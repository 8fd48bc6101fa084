"""Detector boundaries: thresholds, window edges, exact matching, rule union."""

from pyspark.sql import functions as F

from authwatch.operators import detect
from tests.rows import events


def _fails(n, t=1.0, ip="192.168.0.1"):
    return [(ip, "login_fail", t)] * n


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_burst_thresholds(spark):
    ev = events(spark, _fails(5, ip="a") + _fails(6, ip="b") + _fails(10, ip="c") + _fails(11, ip="d"))
    out = detect.burst_alerts(ev)
    assert _rows(out, "ip", "count", "severity", "rule") == [
        ("b", 6, "medium", "failed_login_burst"),
        ("c", 10, "medium", "failed_login_burst"),
        ("d", 11, "high", "failed_login_burst"),
    ]


def test_burst_split_by_window_edge(spark):
    ev = events(spark, _fails(5, t=29.0) + _fails(5, t=30.0))
    assert detect.burst_alerts(ev).count() == 0
    windows = detect.action_counts(ev).select(F.unix_seconds("window_start") - 1704067200, "count").collect()
    assert sorted(tuple(r) for r in windows) == [(0, 5), (30, 5)]


def test_exact_action_and_null_groups(spark):
    ev = events(
        spark,
        _fails(6, ip=None)
        + [("a", "LOGIN_FAIL", 1.0)] * 6
        + [("a", "login_fail ", 1.0)] * 6
        + [("a", None, 1.0)] * 2
        + [("a", "login_ok", None)] * 3,
    )
    bursts = detect.burst_alerts(ev).collect()
    assert [(r.ip, r["count"]) for r in bursts] == [(None, 6)]
    counts = {r.action: r["count"] for r in detect.action_counts(ev).collect()}
    assert counts == {"login_fail": 6, "LOGIN_FAIL": 6, "login_fail ": 6, None: 2}


def test_blacklist_any_action_and_listed_twice(spark):
    blocklist = spark.createDataFrame(
        [("10.66.66.6", "tor_exit"), ("10.66.66.6", "scanner"), ("45.137.21.9 ", "manual"), ("45.137.21.9/32", "manual")],
        "ip string, list_name string",
    )
    ev = events(spark, [("10.66.66.6", "login_ok", 1.0), ("45.137.21.9", "connect", 2.0), (None, "connect", 2.0)])
    out = detect.blacklist_alerts(ev, blocklist).collect()
    assert [(r.ip, r["count"], r.severity, r.rule) for r in out] == [("10.66.66.6", 1, "high", "blacklisted_ip")]


def test_blacklisted_burst_gives_one_alert_per_rule(spark):
    blocklist = spark.createDataFrame([("10.66.66.6", "tor_exit")], "ip string, list_name string")
    ev = events(spark, _fails(6, ip="10.66.66.6"))
    union = detect.all_alerts(detect.burst_alerts(ev), detect.blacklist_alerts(ev, blocklist))
    assert _rows(union, "rule", "count", "severity") == [("blacklisted_ip", 6, "high"), ("failed_login_burst", 6, "medium")]
    overlap = detect.burst_blacklist_overlap(ev, blocklist).collect()
    assert [(r.ip, r.burst_count, r.blacklist_count) for r in overlap] == [("10.66.66.6", 6, 6)]


def test_python_list_blocklist(spark):
    ev = events(spark, [("10.66.66.6", "login_ok", 1.0), ("1.2.3.4", "login_ok", 1.0)])
    assert detect.on_blocklist(ev, ["10.66.66.6"]).count() == 1


def test_one_minute_windows(spark):
    ev = events(spark, _fails(3, t=10.0) + _fails(3, t=40.0))
    assert detect.burst_alerts(ev, window="30 seconds").count() == 0
    assert [r["count"] for r in detect.burst_alerts(ev, window="1 minute").collect()] == [6]


def test_both_rules_in_one_pass_equals_the_union(spark):
    blocklist = spark.createDataFrame([("10.66.66.6", "a"), ("10.66.66.6", "b"), ("7.7.7.7", "c")], "ip string, list_name string")
    ev = events(
        spark,
        _fails(6, ip="10.66.66.6")
        + _fails(12, ip="x")
        + _fails(7, ip=None)
        + [("7.7.7.7", "login_ok", 3.0), ("7.7.7.7", None, 40.0), ("x", "login_fail", None)],
    )
    one = detect.both_rules(ev, blocklist)
    two = detect.all_alerts(detect.burst_alerts(ev), detect.blacklist_alerts(ev, blocklist))
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0
    assert one.count() == 6
