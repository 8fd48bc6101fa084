"""Jobs over the decoded-event archive: filters, profiles, replay, re-layout, republish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.functions.columns import in_range, ts_literal
from authwatch.functions.schema import ALERT_COLUMNS, ARCHIVE_COLUMNS, COUNT_COLUMNS
from authwatch.operators import archive as arch
from authwatch.operators import decode as dec
from authwatch.operators import detect, serving
from authwatch.session import run_dir
from authwatch.sources.hour_index import HourIndex
from authwatch.sources.tables import read_table, table_path


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_archive")


def _blocklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "blocked_ips")


def failed_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arch.failed_logins(_archive(spark, tables_dir))


FAILED_LOGINS_SQL = "SELECT * FROM event_archive WHERE action = 'login_fail'"


def blacklisted_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arch.blacklisted_events(_archive(spark, tables_dir), _blocklist(spark, tables_dir))


BLACKLISTED_EVENTS_SQL = "SELECT * FROM event_archive WHERE ip IN (SELECT ip FROM blocked_ips)"


def top_offenders(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return arch.top_offenders(_archive(spark, tables_dir), k)


TOP_OFFENDERS_SQL = """
SELECT ip, count(*) AS failures, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM event_archive WHERE action = 'login_fail' AND ip IS NOT NULL GROUP BY ip ORDER BY 2 DESC, 1 LIMIT 20
"""


def blocklist_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arch.blocklist_hits(_archive(spark, tables_dir), _blocklist(spark, tables_dir))


BLOCKLIST_HITS_SQL = """
WITH entries AS (SELECT DISTINCT list_name, ip FROM blocked_ips WHERE ip IS NOT NULL),
seen AS (
  SELECT ip, count(*) AS events, max(event_time) AS last_event FROM event_archive
  WHERE ip IN (SELECT ip FROM entries) GROUP BY ip
)
SELECT list_name, count(*) AS n_entries, count(s.events) AS n_seen,
       CAST(coalesce(sum(s.events), 0) AS BIGINT) AS events, max(s.last_event) AS last_event
FROM entries e LEFT JOIN seen s USING (ip) GROUP BY list_name
"""


def unique_ips_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arch.unique_ips_approx(_archive(spark, tables_dir))


def ip_action_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arch.ip_action_profile(_archive(spark, tables_dir))


IP_ACTION_PROFILE_SQL = """
SELECT ip, count(*) AS n_events,
       count(*) FILTER (WHERE action = 'login_ok') AS n_login_ok,
       count(*) FILTER (WHERE action = 'login_fail') AS n_login_fail,
       count(*) FILTER (WHERE action = 'connect') AS n_connect,
       count(*) FILTER (WHERE action = 'port_scan') AS n_port_scan,
       count(*) FILTER (WHERE action IS NULL OR action NOT IN ('login_ok', 'login_fail', 'connect', 'port_scan')) AS n_other,
       CASE WHEN count(*) FILTER (WHERE action IN ('login_ok', 'login_fail')) > 0
            THEN count(*) FILTER (WHERE action = 'login_fail') / count(*) FILTER (WHERE action IN ('login_ok', 'login_fail'))
       END AS fail_ratio
FROM event_archive WHERE ip IS NOT NULL GROUP BY ip
"""


def burst_alerts_one_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The burst rule with one-minute windows over the archive."""
    return detect.burst_alerts(_archive(spark, tables_dir), window="1 minute")


BURST_ALERTS_ONE_MINUTE_SQL = """
SELECT time_bucket(INTERVAL 60 SECOND, event_time) AS window_start,
       time_bucket(INTERVAL 60 SECOND, event_time) + INTERVAL 60 SECOND AS window_end,
       ip, 'failed_login_burst' AS rule, count(*) AS count,
       CASE WHEN count(*) > 10 THEN 'high' ELSE 'medium' END AS severity
FROM event_archive WHERE action = 'login_fail' AND event_time IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 5
"""


def write_by_date(archive: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the archive as Parquet partitioned by ``event_date``.

    Rows are range-partitioned on (event_date, event_time, row id) first, so a
    busy day, or a mass of rows without a time, spreads over several tasks and
    files while each task writes few dates. The row id only breaks ties: it is
    unique per row and fixed by the input splits, so a retried task sees the
    same boundaries. Each file is sorted by event time, so Parquet row-group
    statistics let a replay of part of a day skip the rest.
    """
    dated = arch.with_event_date(archive).withColumn("_row", F.monotonically_increasing_id())
    ranged = dated.repartitionByRange("event_date", "event_time", "_row").sortWithinPartitions("event_date", "event_time")
    ranged.drop("_row").write.mode(mode).partitionBy("event_date").parquet(path)


def archive_by_date(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Rewrite the archive partitioned by event date and read it back."""
    target = output_path or run_dir(spark, "archive_by_date")
    write_by_date(_archive(spark, tables_dir), target)
    return spark.read.parquet(target).select(*ARCHIVE_COLUMNS, "event_date")


ARCHIVE_BY_DATE_SQL = """
SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS event_date FROM event_archive
"""


def replay(
    archive: DataFrame,
    blocklist: DataFrame,
    start=None,
    end=None,
    window_seconds: int = 30,
) -> tuple[DataFrame, DataFrame]:
    """Recompute alerts and per-action counts from archived events.

    A window belongs to the range when its end lies in [start, end]. The
    bounds are first turned into an event-time predicate (and, for an archive
    partitioned by ``event_date``, a date predicate) so that the scan skips
    files and row groups outside the range; the exact window-end test follows
    the aggregation. Every archived row counts: a replay has no lateness cut.
    """
    window = f"{window_seconds} seconds"
    events = archive
    if start is not None or end is not None:
        coarse = F.col("event_time").isNotNull()
        if start is not None:
            coarse = coarse & (F.col("event_time") >= ts_literal(start) - F.expr(f"INTERVAL {window_seconds} SECONDS"))
        if end is not None:
            coarse = coarse & (F.col("event_time") < ts_literal(end))
        if "event_date" in archive.columns:
            if start is not None:
                coarse = coarse & (F.col("event_date") >= F.to_date(ts_literal(start) - F.expr("INTERVAL 1 DAY")))
            if end is not None:
                coarse = coarse & (F.col("event_date") <= F.to_date(ts_literal(end) + F.expr("INTERVAL 1 DAY")))
        events = archive.where(coarse)
    alerts = detect.both_rules(events, blocklist, window=window).where(in_range("window_end", start, end))
    counts = detect.action_counts(events, window=window).where(in_range("window_end", start, end))
    return alerts.select(*ALERT_COLUMNS), counts.select(*COUNT_COLUMNS)


def archive_replay_job(
    spark: SparkSession,
    tables_dir: str,
    start=None,
    end=None,
    archive_path: str | None = None,
    counts_path: str | None = None,
    index_path: str | None = None,
) -> DataFrame:
    """Alerts recomputed from the archive; the per-action counts of the same range go to ``counts_path``.

    With ``index_path``, the folder ``archive_path`` is indexed there by hours of event time, and
    only files that hold events of the range are opened.
    """
    if archive_path and index_path:
        index = HourIndex(spark, archive_path, index_path)
        index.refresh()
        archive = index.read(start, end, before_seconds=30)
    else:
        archive = spark.read.parquet(archive_path) if archive_path else _archive(spark, tables_dir)
    alerts, counts = replay(archive, _blocklist(spark, tables_dir), start, end)
    counts.write.mode("errorifexists").parquet(counts_path or run_dir(spark, "replayed-counts"))
    return alerts


ARCHIVE_REPLAY_SQL = """
WITH ev AS (
  SELECT *, time_bucket(INTERVAL 30 SECOND, event_time) AS ws
  FROM event_archive WHERE event_time IS NOT NULL
)
SELECT ws AS window_start, ws + INTERVAL 30 SECOND AS window_end, ip, 'failed_login_burst' AS rule,
       count(*) AS count, CASE WHEN count(*) > 10 THEN 'high' ELSE 'medium' END AS severity
FROM ev WHERE action = 'login_fail' GROUP BY ws, ip HAVING count(*) > 5
UNION ALL
SELECT ws, ws + INTERVAL 30 SECOND, ip, 'blacklisted_ip', count(*), 'high'
FROM ev WHERE ip IN (SELECT ip FROM blocked_ips) GROUP BY ws, ip
"""


def encode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived events as JSON payload bytes; rows of all NULLs are skipped."""
    return dec.encode(_archive(spark, tables_dir), skip_empty=True)


def republish(events: DataFrame, topic: str, servers: str | None = None, path: str | None = None) -> DataFrame:
    """Publish events as topic records: to a broker when ``servers`` is given,
    else as Parquet files of Kafka-shaped records (``key, value, topic``) in ``path``."""
    records = dec.encode(events, skip_empty=False).select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit(topic).alias("topic")
    )
    if servers:
        records.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
    elif path:
        records.write.mode("append").parquet(path)
    return records.select("value")


def republish_archive(spark: SparkSession, tables_dir: str, topic: str = "auth-events", output_path: str | None = None) -> DataFrame:
    """Every archived row, repeats included, written back as topic records."""
    target = output_path or run_dir(spark, "republish")
    republish(_archive(spark, tables_dir), topic, path=target)
    return spark.read.parquet(target).select("value")


def counts_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arch.counts_reconcile(_archive(spark, tables_dir), read_table(spark, tables_dir, "event_counts"))


COUNTS_RECONCILE_SQL = """
WITH replayed AS (
  SELECT time_bucket(INTERVAL 30 SECOND, event_time) AS window_start,
         action, count(*) AS replayed
  FROM event_archive WHERE event_time IS NOT NULL AND action IS NOT NULL GROUP BY 1, 2
), finals AS (
  SELECT sensor, window_start, action, max(count) AS count FROM event_counts
  WHERE window_end - window_start = INTERVAL 30 SECOND GROUP BY 1, 2, 3
), served AS (
  SELECT window_start, action, CAST(sum(count) AS BIGINT) AS served
  FROM finals WHERE action IS NOT NULL GROUP BY 1, 2
)
SELECT window_start, action, coalesce(replayed, 0) AS replayed, coalesce(served, 0) AS served,
       coalesce(replayed, 0) - coalesce(served, 0) AS diff
FROM replayed FULL OUTER JOIN served USING (window_start, action)
WHERE coalesce(replayed, 0) <> coalesce(served, 0)
"""


def serving_append(
    spark: SparkSession,
    tables_dir: str,
    table_location: str | None = None,
    rejected_location: str | None = None,
    sensor: str = "replay",
) -> DataFrame:
    """Append alerts replayed from the archive to a copy of the alerts table.

    The copy is written once to ``table_location`` (a fresh work folder by
    default); new rows get ids above the table's maximum and the write time.
    Rows the table cannot hold (a NULL or over-long ip) go to
    ``rejected_location`` instead. Returns the table afterwards.
    """
    target = table_location or run_dir(spark, "serving_alerts")
    read_table(spark, tables_dir, "alerts").write.mode("errorifexists").parquet(target)
    alerts, _ = replay(_archive(spark, tables_dir), _blocklist(spark, tables_dir))
    flagged = serving.conform_alerts(alerts).persist()
    valid, rejected = serving.split(flagged)
    rejected.write.mode("errorifexists").parquet(rejected_location or f"{target}_rejected")
    columns = ["id", "sensor", *ALERT_COLUMNS, "created_at"]
    new_rows = serving.for_table(valid.withColumn("sensor", F.lit(sensor)), ["sensor", *ALERT_COLUMNS])
    serving.append_parquet(spark, target, new_rows, columns)
    flagged.unpersist()
    return spark.read.parquet(target).select(*columns)


def backfill(
    archive: DataFrame, blocklist: DataFrame, serving_dir: str, start=None, end=None, sensor: str = "replay", rejected_path: str | None = None
) -> DataFrame:
    """Append to the serving tables in ``serving_dir`` the replayed alerts and counts they lack.

    A row is lacking when no stored row has its window and its ip and rule, or its action,
    whatever the sensor and count. What the tables cannot hold goes to ``rejected_path``.
    Stored rows stay as they are, so an interrupted run can simply be repeated. Returns
    the appended rows.
    """
    spark = archive.sparkSession
    work = run_dir(spark, "backfill")
    alerts, counts = replay(archive, blocklist, start, end)
    tables = [
        ("alerts", alerts, ALERT_COLUMNS, ["window_start", "window_end", "ip", "rule"], serving.conform_alerts),
        ("event_counts", counts, COUNT_COLUMNS, ["window_start", "window_end", "action"], serving.conform_event_counts),
    ]
    added = []
    for name, rows, columns, key, conform in tables:
        stored = read_table(spark, serving_dir, name).select(*key)
        conform(rows.join(stored, key, "left_anti")).write.parquet(f"{work}/{name}")
        valid, rejected = serving.split(spark.read.parquet(f"{work}/{name}"))
        rejected.write.mode("errorifexists").parquet(f"{rejected_path or f'{work}/rejected'}/{name}")
        new_rows = serving.for_table(valid.withColumn("sensor", F.lit(sensor)), ["sensor", *columns])
        serving.append_parquet(spark, table_path(serving_dir, name), new_rows, ["id", "sensor", *columns, "created_at"])
        added.append(valid.withColumn("table_name", F.lit(name)))
    appended = added[0].withColumnRenamed("ip", "source").unionByName(added[1].withColumnRenamed("action", "source"), allowMissingColumns=True)
    return appended.select("table_name", "window_start", "window_end", "source", "rule", "count", "severity")


def backfill_job(spark: SparkSession, tables_dir: str, start=None, end=None, serving_dir: str | None = None) -> DataFrame:
    """Fill gaps of the serving tables from the archive, as after an outage.

    Works on the tables in ``serving_dir``, by default on a fresh copy of those in ``tables_dir``.
    """
    if serving_dir is None:
        serving_dir = run_dir(spark, "backfilled")
        for name in ("alerts", "event_counts"):
            read_table(spark, tables_dir, name).write.parquet(table_path(serving_dir, name))
    return backfill(_archive(spark, tables_dir), _blocklist(spark, tables_dir), serving_dir, start, end)


BACKFILL_SQL = f"""
WITH replayed AS ({ARCHIVE_REPLAY_SQL}), counted AS (
  SELECT time_bucket(INTERVAL 30 SECOND, event_time) AS window_start, action, count(*) AS count
  FROM event_archive WHERE event_time IS NOT NULL GROUP BY 1, 2
)
SELECT 'alerts' AS table_name, window_start, window_end, ip AS source, rule, count, severity FROM replayed r
WHERE length(ip) <= 64 AND NOT EXISTS (
  SELECT 1 FROM alerts a WHERE a.window_start = r.window_start AND a.window_end = r.window_end AND a.ip = r.ip AND a.rule = r.rule)
UNION ALL
SELECT 'event_counts', window_start, window_start + INTERVAL 30 SECOND, action, NULL, count, NULL FROM counted r
WHERE length(action) <= 32 AND NOT EXISTS (
  SELECT 1 FROM event_counts c
  WHERE c.window_start = r.window_start AND c.window_end = r.window_start + INTERVAL 30 SECOND AND c.action = r.action)
"""


def alerts_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert keys where the archive replay and the served final alerts disagree."""
    return arch.alerts_reconcile(_archive(spark, tables_dir), read_table(spark, tables_dir, "alerts"), _blocklist(spark, tables_dir))


ALERTS_RECONCILE_SQL = """
WITH ev AS (
  SELECT *, time_bucket(INTERVAL 30 SECOND, event_time) AS ws
  FROM event_archive WHERE event_time IS NOT NULL AND ip IS NOT NULL
), replayed AS (
  SELECT ws AS window_start, ip, 'failed_login_burst' AS rule, count(*) AS replayed
  FROM ev WHERE action = 'login_fail' GROUP BY ws, ip HAVING count(*) > 5
  UNION ALL
  SELECT ws, ip, 'blacklisted_ip', count(*) FROM ev WHERE ip IN (SELECT ip FROM blocked_ips) GROUP BY ws, ip
), finals AS (
  SELECT sensor, window_start, ip, rule, max(count) AS c FROM alerts
  WHERE window_end - window_start = INTERVAL 30 SECOND GROUP BY 1, 2, 3, 4
), served AS (
  SELECT window_start, ip, rule, CAST(sum(c) AS BIGINT) AS served FROM finals GROUP BY 1, 2, 3
), j AS (
  SELECT window_start, ip, rule, coalesce(replayed, 0) AS replayed, coalesce(served, 0) AS served
  FROM replayed FULL OUTER JOIN served USING (window_start, ip, rule)
)
SELECT window_start, ip, rule, replayed, served, replayed - served AS diff,
       CASE WHEN served = 0 THEN 'missing' WHEN replayed = 0 THEN 'extra' ELSE 'count_diff' END AS status
FROM j WHERE replayed <> served
"""
