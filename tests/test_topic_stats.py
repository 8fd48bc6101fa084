"""Topic health: late records against a brute-force scan, duplicates and skew."""

import random

from pyspark.sql import functions as F

from authwatch.operators import topic_stats
from tests.rows import BASE, payload, topic


def _brute_late(items, listed, window=30, delay=30, ahead=600):
    """Walk records in arrival order and keep each detector's running maximum."""
    records = []
    for rid, (raw, broker) in enumerate(items):
        records.append((broker, rid, raw))
    records.sort()
    best = {}
    late = set()
    import json

    for broker, rid, raw in records:
        try:
            obj = json.loads(raw)
        except Exception:
            continue
        t = obj.get("ts")
        if not isinstance(t, float) or t > broker + ahead:
            continue
        us = int(t * 1_000_000)
        dets = ["counts"]
        if obj.get("action") == "login_fail":
            dets.append("burst")
        if obj.get("ip") in listed:
            dets.append("blacklist")
        end = us - us % (window * 1_000_000) + window * 1_000_000
        for d in dets:
            if d in best and end <= best[d] - delay * 1_000_000:
                late.add((rid, d))
            best[d] = max(best.get(d, us), us)
    return late


def test_late_events_match_brute_force(spark):
    rng = random.Random(7)
    items = []
    broker = BASE
    for _ in range(400):
        broker += rng.choice([0.2, 0.5, 1.0, 3.0])
        lag = rng.choice([0.05] * 8 + [40.0, 200.0, 5000.0, -30.0, -900.0])
        items.append((payload(ip=rng.choice(["a", "b", "10.66.66.6"]), action=rng.choice(["login_fail", "login_ok"]), ts=broker - lag), broker))
    listed = {"10.66.66.6"}
    blocklist = spark.createDataFrame([("10.66.66.6", "x")], "ip string, list_name string")
    # Several ranges so that the maximum of earlier ranges is used.
    out = topic_stats.late_events(topic(spark, items), blocklist)
    got = {(r.record_id, r.detector) for r in out.collect()}
    assert got == _brute_late(items, listed)
    assert out.where(F.col("lateness_us") < 0).count() == 0
    assert len(got) > 10


def test_duplicate_records(spark):
    p = payload()
    items = [(p, BASE), (payload(ts=BASE + 2.0), BASE + 1), (p, BASE + 3), (None, BASE + 4), (None, BASE + 5)]
    rows = topic_stats.duplicate_records(topic(spark, items)).collect()
    assert [(r.copies, r.first_record_id, r.last_record_id, r.spread_us) for r in rows] == [(2, 0, 2, 3_000_000)]


def test_event_time_skew(spark):
    items = [(payload(ts=BASE + 1.0), BASE + 1.05), (payload(ts=BASE + 1.0), BASE + 40), (payload(ts=BASE + 9.0), BASE + 1), (b"junk", BASE)]
    r = topic_stats.event_time_skew(topic(spark, items)).first()
    assert (r.n_records, r.n_timed, r.n_late_30s, r.n_ahead, r.max_delay_us) == (4, 3, 1, 1, 39_000_000)


def test_late_event_summary_against_exact(spark):
    from tests.paths import tables

    folder = tables("sf0.01")
    records = spark.read.parquet(f"{folder}/topic_records.parquet")
    blocklist = spark.read.parquet(f"{folder}/blocked_ips.parquet")
    late = topic_stats.late_events(records, blocklist)
    summary = {(r.detector, r.day): r for r in topic_stats.late_event_summary(late).collect()}
    exact = late.groupBy("detector", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.max("lateness_us").alias("mx"), F.median("lateness_us").alias("med")
    )
    rows = exact.collect()
    assert rows and len(rows) == len(summary)
    for r in rows:
        s = summary[(r.detector, r.day)]
        assert (s.n_late, s.max_lateness_us) == (r.n, r.mx)
        assert s.p50_lateness_us <= s.p99_lateness_us <= s.max_lateness_us
        # The approximate median is an observed value near the exact one.
        below = late.where((F.col("detector") == r.detector) & (F.to_date("event_time") == r.day) & (F.col("lateness_us") <= s.p50_lateness_us)).count()
        assert abs(below - r.n / 2) <= max(2, 0.02 * r.n)
