"""Dashboard panels as jobs over the serving tables ``alerts`` and ``event_counts``.

``start`` and ``end`` bound the panel's time column, both ends included;
``None`` leaves a side open, so the defaults cover the whole table (rows with
a NULL time never match). Alert stats, top addresses and recent alerts use the
insert time; time series and event totals use the window start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from authwatch.operators import dashboard as panels
from authwatch.session import run_dir
from authwatch.sources.tables import read_table


def _alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "alerts")


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_counts")


def alerts_in_range(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Alert rows inserted in the range, all columns; the range reaches the scan."""
    return panels.alerts_in_range(_alerts(spark, tables_dir), start, end)


ALERTS_IN_RANGE_SQL = "SELECT * FROM alerts WHERE created_at IS NOT NULL"


def total_alerts(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return panels.total_alerts(_alerts(spark, tables_dir), start, end)


TOTAL_ALERTS_SQL = "SELECT count(*) AS total_alerts FROM alerts WHERE created_at IS NOT NULL"


def critical_alerts(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return panels.severity_count(_alerts(spark, tables_dir), start, end, "critical")


CRITICAL_ALERTS_SQL = "SELECT count(*) AS critical FROM alerts WHERE created_at IS NOT NULL AND severity = 'critical'"


def severity_count(spark: SparkSession, tables_dir: str, start=None, end=None, severity: str = "high") -> DataFrame:
    return panels.severity_count(_alerts(spark, tables_dir), start, end, severity)


HIGH_SEVERITY_COUNT_SQL = "SELECT count(*) AS high FROM alerts WHERE created_at IS NOT NULL AND severity = 'high'"


def total_events(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return panels.total_events(_counts(spark, tables_dir), start, end)


TOTAL_EVENTS_SQL = "SELECT CAST(sum(count) AS BIGINT) AS total_events FROM event_counts WHERE window_start IS NOT NULL"


def unique_ips(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return panels.unique_ips(_alerts(spark, tables_dir), start, end)


UNIQUE_IPS_SQL = "SELECT count(DISTINCT ip) AS unique_ips FROM alerts WHERE created_at IS NOT NULL"


def alerts_over_time(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return panels.alerts_over_time(_alerts(spark, tables_dir), start, end)


ALERTS_OVER_TIME_SQL = """
SELECT window_start AS time, severity, count(*) AS alert_count
FROM alerts WHERE window_start IS NOT NULL GROUP BY 1, 2 ORDER BY 1
"""


def alerts_by_severity(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return panels.alerts_by_severity(_alerts(spark, tables_dir), start, end)


ALERTS_BY_SEVERITY_SQL = """
SELECT severity, count(*) AS count FROM alerts WHERE created_at IS NOT NULL GROUP BY 1 ORDER BY 2 DESC
"""


def events_over_time(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return panels.events_over_time(_counts(spark, tables_dir), start, end)


EVENTS_OVER_TIME_SQL = """
SELECT window_start AS time, action, CAST(sum(count) AS BIGINT) AS event_count
FROM event_counts WHERE window_start IS NOT NULL GROUP BY 1, 2 ORDER BY 1
"""


def events_step_totals(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Height of the stacked event chart at each time step."""
    return panels.events_per_step(_counts(spark, tables_dir), start, end)


EVENTS_STEP_TOTALS_SQL = """
SELECT window_start AS time, CAST(sum(count) AS BIGINT) AS total FROM event_counts
WHERE window_start IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def volume_by_action(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return panels.volume_by_action(_counts(spark, tables_dir), start, end)


VOLUME_BY_ACTION_SQL = """
SELECT action, CAST(sum(count) AS BIGINT) AS total FROM event_counts WHERE window_start IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC
"""


def top_ips(spark: SparkSession, tables_dir: str, start=None, end=None, k: int = 20) -> DataFrame:
    return panels.top_ips(_alerts(spark, tables_dir), start, end, k, "lexical")


TOP_IPS_SQL = """
SELECT ip, rule, count(*) AS count, max(severity) AS max_severity
FROM alerts WHERE created_at IS NOT NULL GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 20
"""


def top_ips_ranked(spark: SparkSession, tables_dir: str, start=None, end=None, k: int = 20) -> DataFrame:
    return panels.top_ips(_alerts(spark, tables_dir), start, end, k, "rank")


TOP_IPS_RANKED_SQL = """
SELECT ip, rule, count(*) AS count,
       max(struct_pack(s := CASE severity WHEN 'critical' THEN 4 WHEN 'high' THEN 3 WHEN 'medium' THEN 2
                                           WHEN 'low' THEN 1 ELSE 0 END, v := severity)).v AS max_severity
FROM alerts WHERE created_at IS NOT NULL GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 20
"""


def recent_alerts(spark: SparkSession, tables_dir: str, start=None, end=None, k: int = 50) -> DataFrame:
    return panels.recent_alerts(_alerts(spark, tables_dir), start, end, k)


RECENT_ALERTS_SQL = """
SELECT created_at, ip, rule, severity, count FROM alerts WHERE created_at IS NOT NULL
ORDER BY created_at DESC, ip, rule, count DESC LIMIT 50
"""


def severity_share(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return panels.severity_share(_alerts(spark, tables_dir), start, end)


SEVERITY_SHARE_SQL = """
SELECT severity, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM alerts WHERE created_at IS NOT NULL GROUP BY 1
"""


def action_share(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return panels.action_share(_counts(spark, tables_dir), start, end)


ACTION_SHARE_SQL = """
SELECT action, CAST(sum(count) AS BIGINT) AS total, sum(count) / sum(sum(count)) OVER () AS share
FROM event_counts WHERE window_start IS NOT NULL GROUP BY 1
"""


def alerts_series_wide(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return panels.alerts_series_wide(_alerts(spark, tables_dir), start, end)


ALERTS_SERIES_WIDE_SQL = """
SELECT window_start AS time,
       CAST(sum(CASE WHEN severity = 'critical' THEN 1 END) AS BIGINT) AS critical,
       CAST(sum(CASE WHEN severity = 'high' THEN 1 END) AS BIGINT) AS high,
       CAST(sum(CASE WHEN severity = 'medium' THEN 1 END) AS BIGINT) AS medium,
       CAST(sum(CASE WHEN severity = 'low' THEN 1 END) AS BIGINT) AS low
FROM alerts WHERE window_start IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def events_series_wide(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return panels.events_series_wide(_counts(spark, tables_dir), start, end)


EVENTS_SERIES_WIDE_SQL = """
SELECT window_start AS time,
       CAST(sum(CASE WHEN action = 'login_ok' THEN count END) AS BIGINT) AS login_ok,
       CAST(sum(CASE WHEN action = 'login_fail' THEN count END) AS BIGINT) AS login_fail,
       CAST(sum(CASE WHEN action = 'connect' THEN count END) AS BIGINT) AS connect,
       CAST(sum(CASE WHEN action = 'port_scan' THEN count END) AS BIGINT) AS port_scan
FROM event_counts WHERE window_start IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def series_totals(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return panels.series_totals(_alerts(spark, tables_dir), _counts(spark, tables_dir), start, end)


SERIES_TOTALS_SQL = """
SELECT 'alerts' AS panel, severity AS label, count(*) AS total FROM alerts WHERE window_start IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'events', action, CAST(sum(count) AS BIGINT) FROM event_counts WHERE window_start IS NOT NULL GROUP BY 2
"""


def write_panels(alerts: DataFrame, counts: DataFrame, path: str, start=None, end=None) -> None:
    """Every panel of the dashboard, written to a folder of its name in ``path``."""
    for name, panel in panels.dashboard_refresh(alerts, counts, start, end).items():
        panel.write.mode("errorifexists").parquet(f"{path}/{name}")


def dashboard_kpis(spark: SparkSession, tables_dir: str, start=None, end=None, output_path: str | None = None) -> DataFrame:
    """All stat panels in one row; every panel is written to a folder of its name in ``output_path``."""
    target = output_path or run_dir(spark, "dashboard")
    write_panels(_alerts(spark, tables_dir), _counts(spark, tables_dir), target, start, end)
    return spark.read.parquet(f"{target}/kpis")


DASHBOARD_KPIS_SQL = """
SELECT (SELECT count(*) FROM alerts WHERE created_at IS NOT NULL) AS total_alerts,
       (SELECT count(*) FROM alerts WHERE created_at IS NOT NULL AND severity = 'critical') AS critical,
       (SELECT count(*) FROM alerts WHERE created_at IS NOT NULL AND severity = 'high') AS high,
       (SELECT count(DISTINCT ip) FROM alerts WHERE created_at IS NOT NULL) AS unique_ips,
       (SELECT CAST(sum(count) AS BIGINT) FROM event_counts WHERE window_start IS NOT NULL) AS total_events
"""


def kpi_status(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return panels.kpi_status(_alerts(spark, tables_dir), _counts(spark, tables_dir), start, end)


KPI_STATUS_SQL = """
WITH k AS (""" + DASHBOARD_KPIS_SQL + """), s AS (
  SELECT 'total_alerts' AS stat, total_alerts AS value FROM k
  UNION ALL SELECT 'critical', critical FROM k
  UNION ALL SELECT 'total_events', total_events FROM k
  UNION ALL SELECT 'unique_ips', unique_ips FROM k
)
SELECT stat, value,
       CASE WHEN stat = 'total_events' THEN 'blue'
            WHEN value IS NULL THEN 'green'
            WHEN stat = 'total_alerts' THEN CASE WHEN value >= 50 THEN 'red' WHEN value >= 10 THEN 'yellow' ELSE 'green' END
            WHEN stat = 'critical' THEN CASE WHEN value >= 10 THEN 'red' WHEN value >= 1 THEN 'orange' ELSE 'green' END
            WHEN stat = 'unique_ips' THEN CASE WHEN value >= 20 THEN 'red' WHEN value >= 5 THEN 'yellow' ELSE 'green' END
       END AS status
FROM s
"""


def dashboard_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the last-hour view looked at every refresh of the past."""
    return panels.refresh_history(_alerts(spark, tables_dir), _counts(spark, tables_dir))


DASHBOARD_HISTORY_SQL = """
WITH a AS (SELECT *, epoch_us(created_at) AS t FROM alerts WHERE created_at IS NOT NULL
), c AS (SELECT *, epoch_us(window_start) AS t FROM event_counts WHERE window_start IS NOT NULL
), r AS (
  SELECT DISTINCT 30000000 * unnest(range((t + 29999999) // 30000000, (t + 3600000000) // 30000000 + 1)) AS r
  FROM (SELECT t FROM a UNION SELECT t FROM c)
), pairs AS (
  SELECT r, ip, rule, count(*) AS n, count(*) FILTER (severity = 'critical') AS critical
  FROM r JOIN a ON t BETWEEN r - 3600000000 AND r GROUP BY ALL
), s AS (
  SELECT r, CAST(sum(n) AS BIGINT) AS total_alerts, CAST(sum(critical) AS BIGINT) AS critical,
         count(DISTINCT ip) AS unique_ips, max(n) AS top_count FROM pairs GROUP BY r
), e AS (SELECT r, CAST(sum(count) AS BIGINT) AS total_events FROM r JOIN c ON t BETWEEN r - 3600000000 AND r GROUP BY r
), k AS (
  SELECT r, coalesce(total_alerts, 0) AS total_alerts, coalesce(critical, 0) AS critical,
         coalesce(unique_ips, 0) AS unique_ips, coalesce(top_count, 0) AS top_count, total_events
  FROM r LEFT JOIN s USING (r) LEFT JOIN e USING (r)
)
SELECT to_timestamp(r // 1000000) AS refresh_time,
       total_alerts, CASE WHEN total_alerts >= 50 THEN 'red' WHEN total_alerts >= 10 THEN 'yellow' ELSE 'green' END AS alerts_status,
       critical, CASE WHEN critical >= 10 THEN 'red' WHEN critical >= 1 THEN 'orange' ELSE 'green' END AS critical_status,
       unique_ips, CASE WHEN unique_ips >= 20 THEN 'red' WHEN unique_ips >= 5 THEN 'yellow' ELSE 'green' END AS ips_status,
       top_count, CASE WHEN top_count >= 20 THEN 'red' ELSE 'green' END AS top_status, total_events
FROM k
"""


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panels.table_counts(_alerts(spark, tables_dir), _counts(spark, tables_dir))


TABLE_COUNTS_SQL = """
SELECT 'alerts' AS table_name, count(*) AS n_rows FROM alerts
UNION ALL SELECT 'event_counts', count(*) FROM event_counts
"""
