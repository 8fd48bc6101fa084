"""Jobs that study attacks: guessed passwords, incidents, split bursts and burst thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.functions.columns import utc_date
from authwatch.operators import attacks, busiest
from authwatch.session import run_dir
from authwatch.sources.tables import read_table


def logins_after_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Password guessing that may have worked: the next login after each archived burst."""
    return attacks.logins_after_bursts(read_table(spark, tables_dir, "event_archive"))


LOGINS_AFTER_BURSTS_SQL = """
WITH ev AS (
  SELECT *, time_bucket(INTERVAL 30 SECOND, event_time) AS ws
  FROM event_archive WHERE ip IS NOT NULL AND event_time IS NOT NULL
), bursts AS (
  SELECT ws AS window_start, ip, count(*) AS failures, max(event_time) AS last_failure
  FROM ev WHERE action = 'login_fail' GROUP BY 1, 2 HAVING count(*) > 5
), logins AS (SELECT ip, event_time FROM ev WHERE action = 'login_ok')
SELECT b.*, l.event_time AS next_login, epoch_us(l.event_time) - epoch_us(b.last_failure) AS delay_us
FROM bursts b ASOF LEFT JOIN logins l ON b.ip = l.ip AND b.last_failure < l.event_time
"""


def alert_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive alert windows of each address as one incident."""
    return attacks.alert_incidents(read_table(spark, tables_dir, "alerts"))


ALERT_INCIDENTS_SQL = """
WITH a AS (
  SELECT *, max(window_end) OVER (PARTITION BY ip ORDER BY window_start, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
  FROM alerts WHERE window_end > window_start
), numbered AS (
  SELECT *, sum(CASE WHEN reached >= window_start THEN 0 ELSE 1 END) OVER (PARTITION BY ip ORDER BY window_start, id ROWS UNBOUNDED PRECEDING) AS n
  FROM a
)
SELECT ip, min(window_start) AS started, max(window_end) AS ended, count(DISTINCT window_start) AS n_windows,
       count(DISTINCT rule) AS n_rules, max(count) AS peak_count,
       CASE WHEN bool_or(severity = 'critical') THEN 'critical' WHEN bool_or(severity = 'high') THEN 'high'
            WHEN bool_or(severity = 'medium') THEN 'medium' WHEN bool_or(severity = 'low') THEN 'low' END AS worst_severity
FROM numbered GROUP BY ip, n
"""


def split_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived failed-login bursts that a window edge hides from the burst rule."""
    return attacks.split_bursts(read_table(spark, tables_dir, "event_archive"))


SPLIT_BURSTS_SQL = """
WITH f AS (
  SELECT ip, event_time AS t, time_bucket(INTERVAL 30 SECOND, event_time) AS ws
  FROM event_archive WHERE action = 'login_fail' AND event_time IS NOT NULL
), loud AS (SELECT ip, ws FROM f GROUP BY 1, 2 HAVING count(*) > 5
), spans AS (
  SELECT a.ip, a.ws, a.t, count(*) AS n FROM (SELECT DISTINCT * FROM f) a
  JOIN f b ON a.ip IS NOT DISTINCT FROM b.ip AND b.t >= a.t AND b.t < a.t + INTERVAL 30 SECOND
  GROUP BY 1, 2, 3 HAVING count(*) > 5
)
SELECT ip, ws + INTERVAL 30 SECOND AS edge, max(n) AS count FROM spans s
WHERE NOT EXISTS (SELECT 1 FROM loud l WHERE l.ip IS NOT DISTINCT FROM s.ip AND l.ws = s.ws)
  AND NOT EXISTS (SELECT 1 FROM loud l WHERE l.ip IS NOT DISTINCT FROM s.ip AND l.ws = s.ws + INTERVAL 30 SECOND)
GROUP BY 1, 2
"""


def burst_threshold_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each burst threshold would have raised over the archive, for 30 s and 60 s windows."""
    return attacks.burst_thresholds(read_table(spark, tables_dir, "event_archive"))


BURST_THRESHOLD_TUNING_SQL = """
WITH g AS (
  SELECT s AS window_seconds, time_bucket(to_seconds(s), event_time) AS ws, ip, count(*) AS c
  FROM event_archive, (VALUES (30), (60)) AS lengths(s)
  WHERE action = 'login_fail' AND event_time IS NOT NULL GROUP BY 1, 2, 3
), t AS (SELECT window_seconds, unnest(range(0, max(c))) AS threshold FROM g GROUP BY 1)
SELECT t.window_seconds, t.threshold, count(*) AS n_alerts, count(*) FILTER (c > 10) AS n_high, count(DISTINCT ip) AS n_ips
FROM t JOIN g ON g.window_seconds = t.window_seconds AND c > threshold GROUP BY 1, 2
"""


def incident_evidence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each incident with what its address did meanwhile and the blocklists it is on."""
    archive, blocklist = (read_table(spark, tables_dir, name) for name in ("event_archive", "blocked_ips"))
    return attacks.incident_evidence(read_table(spark, tables_dir, "alerts"), archive, blocklist)


INCIDENT_EVIDENCE_SQL = f"""
WITH incidents AS (SELECT ip, started, ended FROM ({ALERT_INCIDENTS_SQL})),
found AS (
  SELECT i.ip, started, count(*) AS n_events, count(*) FILTER (WHERE action = 'login_fail') AS n_failed,
         count(*) FILTER (WHERE action = 'login_ok') AS n_ok, min(event_time) FILTER (WHERE action = 'login_ok') AS first_ok,
         list_sort(list(DISTINCT port) FILTER (WHERE port IS NOT NULL)) AS ports
  FROM incidents i JOIN event_archive e ON e.ip = i.ip AND e.event_time >= started AND e.event_time < ended GROUP BY 1, 2
), listed AS (SELECT ip, list_sort(list(DISTINCT list_name)) AS lists FROM blocked_ips GROUP BY ip)
SELECT i.ip, i.started, i.ended, coalesce(n_events, 0) AS n_events, coalesce(n_failed, 0) AS n_failed, coalesce(n_ok, 0) AS n_ok,
       first_ok, coalesce(ports, []) AS ports, coalesce(lists, []) AS lists
FROM incidents i LEFT JOIN found f ON f.ip = i.ip AND f.started = i.started LEFT JOIN listed l ON l.ip = i.ip
"""


def unusual_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours whose events per action differ from the usual level at that time of day."""
    return attacks.unusual_hours(read_table(spark, tables_dir, "event_archive"))


UNUSUAL_HOURS_SQL = """
WITH used AS (SELECT *, time_bucket(INTERVAL 1 HOUR, event_time) AS h FROM event_archive WHERE action IS NOT NULL AND event_time IS NOT NULL),
counts AS (SELECT h, action, count(*) AS events, count(DISTINCT ip) AS n_ips FROM used GROUP BY 1, 2),
earlier AS (
  SELECT c.h, c.action, p.h AS past_hour FROM counts c, (SELECT DISTINCT h FROM counts) p
  WHERE p.h IN (SELECT c.h - d * INTERVAL 24 HOUR FROM range(1, 8) r(d))
), usual AS (
  SELECT e.h, e.action, count(*) AS n_days, median(coalesce(p.events, 0)) AS usual
  FROM earlier e LEFT JOIN counts p ON p.h = e.past_hour AND p.action = e.action GROUP BY 1, 2
)
SELECT c.h AS hour_start, c.action, events, n_ips, coalesce(n_days, 0) AS n_days, usual, events / nullif(usual, 0) AS ratio
FROM counts c LEFT JOIN usual u ON u.h = c.h AND u.action = c.action
"""


def busiest_sources_job(spark: SparkSession, tables_dir: str, summaries_path: str | None = None) -> DataFrame:
    """Per UTC day the addresses that sent at least a hundredth of the events, from stored hourly summaries."""
    path = summaries_path or run_dir(spark, "hourly_sources")
    busiest.hourly_summaries(read_table(spark, tables_dir, "event_archive")).write.parquet(path)
    found = busiest.busiest_sources(spark.read.parquet(path), utc_date("hour_start"))
    return found.select(F.col("period").alias("day"), "ip", "events", "total")
