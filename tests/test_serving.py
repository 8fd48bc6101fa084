"""Serving-table rules, appends with fresh ids, and bulk reloads."""

import pytest
from pyspark.sql import functions as F

from authwatch.operators import serving
from authwatch.plans import archive_jobs, serving_jobs
from tests.paths import tables
from tests.rows import BASE, utc


def test_conform_alert_reasons(spark):
    rows = [
        (utc(BASE), utc(BASE + 30), None, "failed_login_burst", 6, "medium"),
        (utc(BASE), utc(BASE + 30), "x" * 65, "failed_login_burst", 6, "medium"),
        (utc(BASE), utc(BASE + 30), "a", "failed_login_burst", 2**31, "high"),
        (utc(BASE), utc(BASE + 30), "a", "failed_login_burst", 6, "medium"),
    ]
    df = spark.createDataFrame(rows, "window_start timestamp, window_end timestamp, ip string, rule string, count long, severity string")
    flagged = serving.conform_alerts(df).collect()
    assert [r.reason for r in flagged] == ["null_ip", "ip_too_long", "count_overflow", None]
    valid, rejected = serving.split(serving.conform_alerts(df))
    assert valid.count() == 1 and rejected.count() == 3 and "reason" not in valid.columns


def test_conform_count_reasons(spark):
    rows = [(utc(BASE), utc(BASE + 30), None, 1), (utc(BASE), utc(BASE + 30), "a" * 33, 1), (utc(BASE), utc(BASE + 30), "a" * 32, 1)]
    df = spark.createDataFrame(rows, "window_start timestamp, window_end timestamp, action string, count long")
    assert [r.reason for r in serving.conform_event_counts(df).collect()] == ["null_action", "action_too_long", None]


def test_serving_append_adds_fresh_rows(spark, tmp_path):
    folder = tables("sf0.001")
    out = archive_jobs.serving_append(spark, folder, table_location=str(tmp_path / "alerts"))
    before = spark.read.parquet(f"{folder}/alerts.parquet")
    replayed, _ = archive_jobs.replay(spark.read.parquet(f"{folder}/event_archive.parquet"), spark.read.parquet(f"{folder}/blocked_ips.parquet"))
    max_id = before.agg(F.max("id")).first()[0]
    cols = ["id", "sensor", "window_start", "window_end", "ip", "rule", "count", "severity", "created_at"]
    assert out.count() == before.count() + replayed.count()
    assert before.select(*cols).exceptAll(out).count() == 0
    new = out.where(F.col("id") > max_id)
    assert new.count() == replayed.count()
    assert new.select("id").distinct().count() == new.count()
    assert new.where(F.col("created_at").isNull()).count() == 0


def test_seed_reload_twice_keeps_counts(spark, tmp_path):
    folder = tables("sf0.001")
    given = {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in ("alerts", "event_counts")}
    for name, rows in given.items():
        serving.create_table(spark, f"twice_{name}", rows, str(tmp_path / name))
    for _ in range(2):
        loaded = serving_jobs.seed_reload_job(spark, folder, "twice_alerts", "twice_event_counts").collect()
        assert {r.table_name: r.n_rows for r in loaded} == {name: rows.count() for name, rows in given.items()}


def test_reload_refuses_rows_that_break_the_table_rules(spark, tmp_path):
    row = lambda action: (1, utc(BASE), utc(BASE + 30), action, 5, None)
    columns = "id long, window_start timestamp, window_end timestamp, action string, count int, created_at timestamp"
    good = spark.createDataFrame([row("connect")], columns)
    serving.create_table(spark, "strict_counts", good, str(tmp_path / "strict"))
    serving.reload_table(good, "strict_counts", serving.conform_event_counts)
    for action in (None, "a" * 33):
        with pytest.raises(ValueError, match="refuses"):
            serving.reload_table(spark.createDataFrame([row(action)], columns), "strict_counts", serving.conform_event_counts)
    assert [r.action for r in spark.table("strict_counts").collect()] == ["connect"]


def test_reload_replaces_rows_and_keeps_the_definition(spark, tmp_path):
    a = spark.createDataFrame([(1, "x", None), (2, "y", None)], "id long, ip string, created_at timestamp")
    serving.create_table(spark, "reload_probe", a, str(tmp_path / "probe"))
    serving.reload_table(a, "reload_probe")
    serving.reload_table(a.where("id = 2").select("created_at", "ip", "id"), "reload_probe")
    rows = spark.table("reload_probe").collect()
    assert [(r.id, r.ip) for r in rows] == [(2, "y")] and rows[0].created_at is not None
    assert spark.table("reload_probe").columns == ["id", "ip", "created_at"]
