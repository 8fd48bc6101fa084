"""Jobs over the serving tables' changelogs: collapse, dedup, rollups and reload."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.functions.columns import in_range, to_micros
from authwatch.operators import archive as arch
from authwatch.operators import changelog, serving
from authwatch.operators.dashboard import table_counts
from authwatch.session import run_dir
from authwatch.sources.keyed import HISTORY, LIVE, KeyedTable
from authwatch.sources.tables import read_table


def _alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "alerts")


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_counts")


def latest_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changelog.latest_alerts(_alerts(spark, tables_dir))


LATEST_ALERTS_SQL = """
SELECT sensor, window_start, ip, rule, window_end, count, severity, created_at FROM alerts
QUALIFY row_number() OVER (PARTITION BY sensor, window_start, ip, rule
                           ORDER BY count DESC, created_at DESC NULLS LAST, id DESC) = 1
"""


def latest_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changelog.latest_event_counts(_counts(spark, tables_dir))


LATEST_EVENT_COUNTS_SQL = """
SELECT sensor, window_start, action, window_end, count, created_at FROM event_counts
QUALIFY row_number() OVER (PARTITION BY sensor, window_start, action
                           ORDER BY count DESC, created_at DESC NULLS LAST, id DESC) = 1
"""


def dedup_alert_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changelog.dedup_retries(_alerts(spark, tables_dir))


DEDUP_ALERT_RETRIES_SQL = """
SELECT id, sensor, window_start, window_end, ip, rule, count, severity, created_at FROM alerts
QUALIFY row_number() OVER (PARTITION BY sensor, window_start, window_end, ip, rule, count, severity ORDER BY id) = 1
"""


def total_events_latest(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Total events counting each (sensor, window, action) once at its final count."""
    finals = changelog.final_counts(_counts(spark, tables_dir), window_seconds=None)
    return finals.where(in_range("window_start", start, end)).agg(F.sum("count").cast("bigint").alias("total_events"))


TOTAL_EVENTS_LATEST_SQL = """
SELECT CAST(sum(c) AS BIGINT) AS total_events FROM (
  SELECT max(count) AS c FROM event_counts WHERE window_start IS NOT NULL GROUP BY sensor, window_start, action)
"""


def events_over_time_latest(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Event series from final counts: each window counted once per sensor."""
    finals = changelog.final_counts(_counts(spark, tables_dir), window_seconds=None)
    rows = finals.where(in_range("window_start", start, end))
    series = rows.groupBy(F.col("window_start").alias("time"), "action").agg(
        F.sum("count").cast("bigint").alias("event_count")
    )
    return series.orderBy("time", "action")


EVENTS_OVER_TIME_LATEST_SQL = """
SELECT window_start AS time, action, CAST(sum(c) AS BIGINT) AS event_count FROM (
  SELECT window_start, action, max(count) AS c FROM event_counts WHERE window_start IS NOT NULL
  GROUP BY sensor, window_start, action)
GROUP BY 1, 2 ORDER BY 1
"""


def hourly_action_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arch.hourly_action_rollup(_counts(spark, tables_dir))


HOURLY_ACTION_ROLLUP_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, window_start) AS hour_start,
       action, CAST(sum(c) AS BIGINT) AS total
FROM (SELECT window_start, action, max(count) AS c FROM event_counts
      WHERE window_end - window_start = INTERVAL 30 SECOND GROUP BY sensor, window_start, action)
GROUP BY 1, 2
"""


def daily_alert_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arch.daily_alert_trend(_alerts(spark, tables_dir))


DAILY_ALERT_TREND_SQL = """
WITH c AS (""" + LATEST_ALERTS_SQL + """)
SELECT CAST(timezone('UTC', window_start) AS DATE) AS day, rule, severity, count(*) AS n_alerts,
       count(DISTINCT ip) AS n_ips, max(count) AS max_count
FROM c GROUP BY 1, 2, 3
"""


def offender_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arch.offender_timeline(_alerts(spark, tables_dir))


OFFENDER_TIMELINE_SQL = """
WITH c AS (SELECT sensor, window_start, ip, rule, max(count) AS count FROM alerts GROUP BY 1, 2, 3, 4)
SELECT ip, rule, count(*) AS n_alerts, min(window_start) AS first_window, max(window_start) AS last_window,
       max(count) AS peak_count, count(DISTINCT sensor) AS n_sensors
FROM c GROUP BY ip, rule
"""


def reload_tables(spark: SparkSession, alerts: DataFrame, counts: DataFrame, alerts_table: str, counts_table: str) -> DataFrame:
    """Replace both serving tables' rows (each in one overwrite) and report their row counts."""
    serving.reload_table(alerts, alerts_table, serving.conform_alerts)
    serving.reload_table(counts, counts_table, serving.conform_event_counts)
    return table_counts(spark.table(alerts_table), spark.table(counts_table))


def seed_reload_job(
    spark: SparkSession,
    tables_dir: str,
    alerts_table: str | None = None,
    counts_table: str | None = None,
) -> DataFrame:
    """Bulk reload both serving tables from the given tables' rows and report counts.

    Without table names, a fresh pair of tables is created for this run under
    the work folder.
    """
    alerts, counts = _alerts(spark, tables_dir), _counts(spark, tables_dir)
    if alerts_table is None or counts_table is None:
        root = run_dir(spark, "serving_tables")
        suffix = root.rsplit("-", 1)[-1]
        alerts_table, counts_table = f"serving_alerts_{suffix}", f"serving_event_counts_{suffix}"
        serving.create_table(spark, alerts_table, alerts, f"{root}/alerts")
        serving.create_table(spark, counts_table, counts, f"{root}/event_counts")
    return reload_tables(spark, alerts, counts, alerts_table, counts_table)


SEED_RELOAD_SQL = """
SELECT 'alerts' AS table_name, count(*) AS n_rows FROM alerts
UNION ALL SELECT 'event_counts', count(*) FROM event_counts
"""


def upkept_tables(spark: SparkSession, location: str) -> dict[str, KeyedTable]:
    """The serving tables as upkeep leaves them: one row per result, in slices of time."""
    keys = {
        "alerts": ["sensor", "window_start", "window_end", "ip", "rule"],
        "event_counts": ["sensor", "window_start", "window_end", "action"],
    }
    types = {
        "alerts": "id long, sensor string, window_start timestamp, window_end timestamp, ip string, rule string, count int, severity string, created_at timestamp",
        "event_counts": "id long, sensor string, window_start timestamp, window_end timestamp, action string, count int, created_at timestamp",
    }
    return {name: KeyedTable(spark, f"{location}/{name}", keys[name], types[name]) for name in keys}


def serving_upkeep_job(
    spark: SparkSession, tables_dir: str, now: dt.datetime | None = None, keep: dt.timedelta = dt.timedelta(days=7), location: str | None = None
) -> DataFrame:
    """Upkeep of the live tables: the final row of each result stays, and old results move to history.

    The rows of the serving tables are merged by key into the tables at ``location``, by default new
    ones. Results whose window ended before ``now`` minus ``keep`` are history; ``now`` is by default the latest insert.
    """
    tables = upkept_tables(spark, location or run_dir(spark, "upkept"))
    served = {name: read_table(spark, tables_dir, name) for name in tables}
    if now is None:
        inserts = [rows.agg(F.unix_micros(F.max("created_at"))).first()[0] for rows in served.values()]
        latest_insert = max((moment for moment in inserts if moment is not None), default=None)
    else:
        latest_insert = to_micros(now)
    results = []
    for name, table in tables.items():
        table.upsert(served[name])
        if latest_insert is not None:
            table.retain(latest_insert - int(keep.total_seconds() * 1_000_000))
        version = table.version()
        for place in (LIVE, HISTORY):
            rows = table.read(place=place, version=version)
            results.append(rows.select(F.lit(name).alias("table_name"), "id", "window_start", F.lit(place).alias("place")))
    return reduce(DataFrame.unionByName, results)


SERVING_UPKEEP_SQL = """
WITH latest AS (SELECT max(created_at) AS now FROM (SELECT created_at FROM alerts UNION ALL SELECT created_at FROM event_counts)),
ranked AS (
  SELECT 'alerts' AS table_name, id, window_start, window_end,
         row_number() OVER (PARTITION BY sensor, window_start, window_end, ip, rule ORDER BY count DESC, created_at DESC NULLS LAST, id DESC) AS n
  FROM alerts
  UNION ALL
  SELECT 'event_counts', id, window_start, window_end,
         row_number() OVER (PARTITION BY sensor, window_start, window_end, action ORDER BY count DESC, created_at DESC NULLS LAST, id DESC)
  FROM event_counts
)
SELECT table_name, id, window_start, CASE WHEN window_end < now - INTERVAL 168 HOUR THEN 'history' ELSE 'live' END AS place
FROM ranked, latest WHERE n = 1
"""
