"""Small hand-built inputs for unit tests; every address and event in them is made up."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
BASE = 1704067200  # 2024-01-01 00:00:00 UTC


def utc(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def payload(ip="192.168.0.1", action="login_fail", port=22, ts=BASE + 1.0, **extra) -> bytes:
    obj = {"ip": ip, "action": action, "port": port, "ts": ts, **extra}
    return json.dumps({k: v for k, v in obj.items() if v is not ...}).encode()


def topic(spark: SparkSession, items: list[tuple[bytes | None, float]], partition: int = 0) -> DataFrame:
    """topic_records rows from (payload, broker epoch seconds) pairs, offsets in list order."""
    rows = [
        (partition * 2**36 + i, "auth-events", partition, i, utc(b), None, None if v is None else bytearray(v))
        for i, (v, b) in enumerate(items)
    ]
    return spark.createDataFrame(
        rows,
        "record_id long, topic string, topic_partition int, topic_offset long, broker_time timestamp, "
        "record_key binary, value binary",
    )


def events(spark: SparkSession, items: list[tuple]) -> DataFrame:
    """Decoded events from (ip, action, ts seconds after BASE) triples; event_time from ts."""
    rows = [(ip, action, 22, None if t is None else BASE + t) for ip, action, t in items]
    df = spark.createDataFrame(rows, "ip string, action string, port int, ts double")
    return df.withColumn("event_time", df.ts.cast("timestamp"))


def alerts(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """alerts rows: (id, sensor, window_start s, ip, rule, count, severity, created_at s or None)."""
    data = [
        (i, s, utc(BASE + w), utc(BASE + w + 30), ip, r, c, sev, None if ca is None else utc(BASE + ca))
        for i, s, w, ip, r, c, sev, ca in rows
    ]
    return spark.createDataFrame(
        data,
        "id long, sensor string, window_start timestamp, window_end timestamp, ip string, rule string, "
        "count int, severity string, created_at timestamp",
    )


def counts(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """event_counts rows: (id, sensor, window_start s, length s, action, count, created_at s or None)."""
    data = [
        (i, s, utc(BASE + w), utc(BASE + w + n), a, c, None if ca is None else utc(BASE + ca))
        for i, s, w, n, a, c, ca in rows
    ]
    return spark.createDataFrame(
        data,
        "id long, sensor string, window_start timestamp, window_end timestamp, action string, count int, "
        "created_at timestamp",
    )
