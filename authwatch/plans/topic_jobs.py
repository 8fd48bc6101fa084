"""Jobs over the raw topic dump (``topic_records``): decoding, detection, topic health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.functions.schema import FAILED_LOGIN
from authwatch.operators import decode as dec
from authwatch.operators import detect, serving, topic_stats
from authwatch.session import run_dir
from authwatch.sources.tables import read_table

# DuckDB decoding of the payload with the same rules as the Spark decoder: a
# field of the wrong JSON type is NULL, anything but a JSON object gives NULLs.
# DuckDB decoding of the payload with the same rules as the Spark decoder: a
# field of the wrong JSON type is NULL, anything but a JSON object gives NULLs.
# Raw control characters are escaped first, as the decoder reads them inside
# strings (payloads here carry none outside strings).
DECODED_TOPIC_SQL = """
WITH text AS (
  SELECT record_id, topic_partition, broker_time, value,
         replace(replace(replace(TRY(decode(value)), chr(9), '\\t'), chr(10), '\\n'), chr(13), '\\r') AS t
  FROM topic_records
), raw AS (
  SELECT record_id, topic_partition, broker_time, value,
         CASE WHEN value IS NOT NULL AND json_valid(t) THEN t::JSON END AS j
  FROM text
), obj AS (
  SELECT *, j IS NOT NULL AND json_type(j) = 'OBJECT' AS is_obj FROM raw
), fields AS (
  SELECT record_id, topic_partition, broker_time, value,
         CASE WHEN is_obj AND json_type(j, '$.ip') NOT IN ('NULL') THEN json_extract_string(j, '$.ip') END AS ip,
         CASE WHEN is_obj AND json_type(j, '$.action') NOT IN ('NULL') THEN json_extract_string(j, '$.action') END AS action,
         CASE WHEN is_obj AND json_type(j, '$.port') IN ('BIGINT', 'UBIGINT')
                   AND TRY_CAST(json_extract_string(j, '$.port') AS BIGINT) BETWEEN -2147483648 AND 2147483647
              THEN CAST(json_extract_string(j, '$.port') AS INTEGER) END AS port,
         CASE WHEN is_obj AND json_type(j, '$.ts') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(json_extract_string(j, '$.ts') AS DOUBLE) END AS ts
  FROM obj
), decoded AS (
  SELECT *, CASE WHEN ts IS NOT NULL AND NOT isnan(ts) AND abs(ts) < 9.2e12
                 THEN timezone('UTC', make_timestamp(CAST(trunc(ts * 1000000) AS BIGINT))) END AS event_time
  FROM fields
)
"""


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_records")


def _events(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    return dec.decode(_records(spark, tables_dir), keep=keep)


def decode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record decoded to ip, action, port, ts and event time."""
    return dec.decode(_records(spark, tables_dir), keep=["record_id"])


DECODE_EVENTS_SQL = DECODED_TOPIC_SQL + "SELECT record_id, ip, action, port, ts, event_time FROM decoded"


def decode_quarantine(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Validate decoded records and split them into clean and quarantined folders.

    Returns one row per record with ``quarantined`` and the first failing
    ``reason``. The records are decoded once and written partitioned by
    ``quarantined``; the quarantined side keeps its raw payload in ``value``.
    """
    flagged = dec.quarantine(_records(spark, tables_dir))
    target = output_path or run_dir(spark, "quarantine")
    split = flagged.withColumn("value", F.when(F.col("quarantined"), F.col("value")))
    split.write.mode("errorifexists").partitionBy("quarantined").parquet(target)
    back = spark.read.parquet(target)
    return back.select("record_id", "ip", "action", "event_time", F.col("quarantined").cast("boolean").alias("quarantined"), "reason")


DECODE_QUARANTINE_SQL = DECODED_TOPIC_SQL + """
, flagged AS (
  SELECT d.record_id, d.ip, d.action, d.event_time,
         CASE WHEN d.ip IS NULL AND d.action IS NULL AND d.port IS NULL AND d.ts IS NULL
                   AND NOT coalesce(o.is_obj, false) THEN 'undecodable'
              WHEN d.ip IS NULL OR d.ip = '' THEN 'no_ip'
              WHEN d.action IS NULL THEN 'no_action'
              WHEN d.event_time IS NULL THEN 'bad_time'
              WHEN d.event_time > d.broker_time + INTERVAL 600 SECOND THEN 'future_time'
              WHEN length(d.ip) > 64 THEN 'long_ip'
              WHEN length(d.action) > 32 THEN 'long_action' END AS reason
  FROM decoded d JOIN obj o USING (record_id)
)
SELECT record_id, ip, action, event_time, reason IS NOT NULL AS quarantined, reason FROM flagged
"""


def action_counts(spark: SparkSession, tables_dir: str, window: str = "30 seconds") -> DataFrame:
    """Events per (30 s window, exact action) over the decoded topic."""
    return detect.action_counts(_events(spark, tables_dir), window=window)


ACTION_COUNTS_SQL = DECODED_TOPIC_SQL + """
SELECT time_bucket(INTERVAL 30 SECOND, event_time) AS window_start,
       time_bucket(INTERVAL 30 SECOND, event_time) + INTERVAL 30 SECOND AS window_end,
       action, count(*) AS count
FROM decoded WHERE event_time IS NOT NULL GROUP BY ALL
"""


def burst_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed-login bursts per (30 s window, ip) over the decoded topic.

    Payloads that cannot hold the failed-login action skip the JSON parse.
    """
    records = _records(spark, tables_dir).where(dec.may_hold_text("value", FAILED_LOGIN))
    return detect.burst_alerts(dec.decode(records))


BURST_ALERTS_SQL = DECODED_TOPIC_SQL + """
SELECT time_bucket(INTERVAL 30 SECOND, event_time) AS window_start,
       time_bucket(INTERVAL 30 SECOND, event_time) + INTERVAL 30 SECOND AS window_end,
       ip, 'failed_login_burst' AS rule, count(*) AS count,
       CASE WHEN count(*) > 10 THEN 'high' ELSE 'medium' END AS severity
FROM decoded WHERE action = 'login_fail' AND event_time IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 5
"""


def blacklist_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic from blocklisted addresses per (30 s window, ip) over the decoded topic."""
    return detect.blacklist_alerts(_events(spark, tables_dir), read_table(spark, tables_dir, "blocked_ips"))


BLACKLIST_ALERTS_SQL = DECODED_TOPIC_SQL + """
SELECT time_bucket(INTERVAL 30 SECOND, event_time) AS window_start,
       time_bucket(INTERVAL 30 SECOND, event_time) + INTERVAL 30 SECOND AS window_end,
       ip, 'blacklisted_ip' AS rule, count(*) AS count, 'high' AS severity
FROM decoded WHERE event_time IS NOT NULL AND ip IN (SELECT ip FROM blocked_ips)
GROUP BY 1, 2, 3
"""


def all_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both detectors' alerts over one decoded scan of the topic."""
    return detect.both_rules(_events(spark, tables_dir), read_table(spark, tables_dir, "blocked_ips"))


ALL_ALERTS_SQL = DECODED_TOPIC_SQL + """
, ev AS (
  SELECT *, time_bucket(INTERVAL 30 SECOND, event_time) AS ws FROM decoded
  WHERE event_time IS NOT NULL
)
SELECT ws AS window_start, ws + INTERVAL 30 SECOND AS window_end, ip, 'failed_login_burst' AS rule,
       count(*) AS count, CASE WHEN count(*) > 10 THEN 'high' ELSE 'medium' END AS severity
FROM ev WHERE action = 'login_fail' GROUP BY ws, ip HAVING count(*) > 5
UNION ALL
SELECT ws, ws + INTERVAL 30 SECOND, ip, 'blacklisted_ip', count(*), 'high'
FROM ev WHERE ip IN (SELECT ip FROM blocked_ips) GROUP BY ws, ip
"""


def burst_blacklist_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(window, ip) pairs that fire both the burst and the blocklist rule."""
    return detect.burst_blacklist_overlap(_events(spark, tables_dir), read_table(spark, tables_dir, "blocked_ips"))


BURST_BLACKLIST_OVERLAP_SQL = DECODED_TOPIC_SQL + """
, ev AS (
  SELECT *, time_bucket(INTERVAL 30 SECOND, event_time) AS ws FROM decoded
  WHERE event_time IS NOT NULL
), b AS (
  SELECT ws, ip, count(*) AS burst_count FROM ev WHERE action = 'login_fail' GROUP BY ALL HAVING count(*) > 5
), l AS (
  SELECT ws, ip, count(*) AS blacklist_count FROM ev WHERE ip IN (SELECT ip FROM blocked_ips) GROUP BY ALL
)
SELECT b.ws AS window_start, b.ip, burst_count, blacklist_count FROM b JOIN l USING (ws, ip)
"""


def _sorted_out(flagged: DataFrame, target: str) -> DataFrame:
    """Write flagged rows once, valid and rejected ones to folders of their own, and read them back."""
    flagged.write.mode("errorifexists").partitionBy("valid").parquet(target)
    back = flagged.sparkSession.read.parquet(target)
    return back.withColumn("valid", F.col("valid").cast("boolean")).select(*flagged.columns)


def conform_alerts(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Burst alerts checked against the alerts table's column rules.

    Rows the table can hold go to ``valid=true`` under the output folder, the
    others with their reason to ``valid=false``; all are returned.
    """
    flagged = serving.conform_alerts(detect.burst_alerts(_events(spark, tables_dir)))
    return _sorted_out(flagged, output_path or run_dir(spark, "alerts")).select("window_start", "ip", "count", "severity", "valid", "reason")


CONFORM_ALERTS_SQL = DECODED_TOPIC_SQL + """
, b AS (
  SELECT time_bucket(INTERVAL 30 SECOND, event_time) AS window_start, ip, count(*) AS count
  FROM decoded WHERE action = 'login_fail' AND event_time IS NOT NULL GROUP BY ALL HAVING count(*) > 5
)
SELECT window_start, ip, count, CASE WHEN count > 10 THEN 'high' ELSE 'medium' END AS severity,
       ip IS NOT NULL AND length(ip) <= 64 AS valid,
       CASE WHEN ip IS NULL THEN 'null_ip' WHEN length(ip) > 64 THEN 'ip_too_long' END AS reason
FROM b
"""


def conform_event_counts(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Per-action window counts checked against the event_counts table's rules.

    Written as ``conform_alerts`` does.
    """
    flagged = serving.conform_event_counts(detect.action_counts(_events(spark, tables_dir)))
    return _sorted_out(flagged, output_path or run_dir(spark, "event-counts"))


CONFORM_EVENT_COUNTS_SQL = DECODED_TOPIC_SQL + """
, c AS (
  SELECT time_bucket(INTERVAL 30 SECOND, event_time) AS window_start, action, count(*) AS count
  FROM decoded WHERE event_time IS NOT NULL GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, action, count,
       action IS NOT NULL AND length(action) <= 32 AND count <= 2147483647 AS valid,
       CASE WHEN action IS NULL THEN 'null_action' WHEN length(action) > 32 THEN 'action_too_long' END AS reason
FROM c
"""


def duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads stored more than once in the topic (producer retries)."""
    return topic_stats.duplicate_records(read_table(spark, tables_dir, "topic_records"))


DUPLICATE_RECORDS_SQL = """
SELECT value, count(*) AS copies, min(record_id) AS first_record_id, max(record_id) AS last_record_id,
       epoch_us(max(broker_time)) - epoch_us(min(broker_time)) AS spread_us
FROM topic_records WHERE value IS NOT NULL GROUP BY value HAVING count(*) > 1
"""


def event_time_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: how far event time trails broker time."""
    return topic_stats.event_time_skew(_records(spark, tables_dir))


EVENT_TIME_SKEW_SQL = DECODED_TOPIC_SQL + """
, d AS (SELECT topic_partition, event_time, epoch_us(broker_time) - epoch_us(event_time) AS delay FROM decoded)
SELECT topic_partition, count(*) AS n_records, count(event_time) AS n_timed,
       count(*) FILTER (WHERE delay > 30000000) AS n_late_30s, count(*) FILTER (WHERE delay < 0) AS n_ahead,
       max(delay) AS max_delay_us
FROM d GROUP BY topic_partition
"""


def late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records each detector's 30 s watermark would drop, with their lateness."""
    return topic_stats.late_events(_records(spark, tables_dir), read_table(spark, tables_dir, "blocked_ips"))


LATE_EVENTS_SQL = DECODED_TOPIC_SQL + """
, ev AS (
  SELECT record_id, broker_time, event_time, action, ip FROM decoded
  WHERE event_time IS NOT NULL AND event_time <= broker_time + INTERVAL 600 SECOND
), tagged AS (
  SELECT record_id, broker_time, event_time, 'burst' AS detector FROM ev WHERE action = 'login_fail'
  UNION ALL
  SELECT record_id, broker_time, event_time, 'blacklist' FROM ev WHERE ip IN (SELECT ip FROM blocked_ips)
  UNION ALL
  SELECT record_id, broker_time, event_time, 'counts' FROM ev
), wm AS (
  SELECT *, max(event_time) OVER (PARTITION BY detector ORDER BY broker_time, record_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM tagged
), judged AS (
  SELECT record_id, detector, event_time,
         epoch_us(prior_max) - 30000000
           - (epoch_us(time_bucket(INTERVAL 30 SECOND, event_time)) + 30000000) AS lateness_us
  FROM wm WHERE prior_max IS NOT NULL
)
SELECT * FROM judged WHERE lateness_us >= 0
"""



def late_event_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per detector and day: records a 30 s watermark drops, with lateness quantiles."""
    late = topic_stats.late_events(_records(spark, tables_dir), read_table(spark, tables_dir, "blocked_ips"))
    return topic_stats.late_event_summary(late)
