"""Dashboard panels over the serving tables.

Every panel takes a time range, inclusive at both ends, on the column the
dashboard uses: the insert time ``created_at`` for alert stats, top addresses
and recent alerts; the window start for time series and event totals. The
range is a literal predicate, so it is pushed into the Parquet or JDBC scan.
Panels count stored rows as they are; the ``*_latest`` variants in
``authwatch.operators.changelog`` collapse running updates first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authwatch.functions.columns import band, in_range, severity_score, window_start_micros
from authwatch.functions.schema import KNOWN_ACTIONS, RULE_BLACKLIST, RULE_BURST, SEVERITY_SCALE


def alerts_in_range(alerts: DataFrame, start=None, end=None, column: str = "created_at") -> DataFrame:
    return alerts.where(in_range(column, start, end))


def total_alerts(alerts: DataFrame, start=None, end=None) -> DataFrame:
    """Alert rows inserted in the range; 0 when none."""
    return alerts_in_range(alerts, start, end).agg(F.count(F.lit(1)).alias("total_alerts"))


def severity_count(alerts: DataFrame, start=None, end=None, severity: str = "critical") -> DataFrame:
    """Alert rows at one exact severity inserted in the range, in a column named after it."""
    rows = alerts_in_range(alerts, start, end).where(F.col("severity") == F.lit(severity))
    return rows.agg(F.count(F.lit(1)).alias(severity))


def total_events(counts: DataFrame, start=None, end=None) -> DataFrame:
    """Sum of stored counts over windows starting in the range; NULL when none."""
    rows = counts.where(in_range("window_start", start, end))
    return rows.agg(F.sum("count").cast("bigint").alias("total_events"))


def unique_ips(alerts: DataFrame, start=None, end=None) -> DataFrame:
    """Exact number of distinct alerting addresses inserted in the range."""
    return alerts_in_range(alerts, start, end).agg(F.count_distinct("ip").alias("unique_ips"))


def alerts_over_time(alerts: DataFrame, start=None, end=None) -> DataFrame:
    """Alert rows per (window_start, severity) for windows starting in the range, oldest first."""
    rows = alerts.where(in_range("window_start", start, end))
    series = rows.groupBy(F.col("window_start").alias("time"), "severity").agg(F.count(F.lit(1)).alias("alert_count"))
    return series.orderBy("time", "severity")


def alerts_by_severity(alerts: DataFrame, start=None, end=None) -> DataFrame:
    """Alert rows inserted in the range per severity, largest first."""
    rows = alerts_in_range(alerts, start, end)
    return rows.groupBy("severity").agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), "severity")


def events_over_time(counts: DataFrame, start=None, end=None) -> DataFrame:
    """Sum of stored counts per (window_start, action), oldest first."""
    rows = counts.where(in_range("window_start", start, end))
    series = rows.groupBy(F.col("window_start").alias("time"), "action").agg(F.sum("count").cast("bigint").alias("event_count"))
    return series.orderBy("time", "action")


def events_per_step(counts: DataFrame, start=None, end=None) -> DataFrame:
    """Height of the stacked event chart: stored counts of all actions per window, oldest first."""
    rows = counts.where(in_range("window_start", start, end))
    return rows.groupBy(F.col("window_start").alias("time")).agg(F.sum("count").cast("bigint").alias("total")).orderBy("time")


def volume_by_action(counts: DataFrame, start=None, end=None) -> DataFrame:
    """Sum of stored counts per action over windows starting in the range, largest first."""
    rows = counts.where(in_range("window_start", start, end))
    return rows.groupBy("action").agg(F.sum("count").cast("bigint").alias("total")).orderBy(F.desc("total"), "action")


def top_ips(alerts: DataFrame, start=None, end=None, k: int = 20, severity_order: str = "lexical") -> DataFrame:
    """The ``k`` (ip, rule) pairs with the most alert rows inserted in the range.

    ``severity_order="lexical"`` takes the greatest severity as text (so
    ``medium`` beats ``high``), as the dashboard's SQL does; ``"rank"`` takes
    the most severe on the critical > high > medium > low scale, with values
    off the scale below ``low`` and among themselves by text. Ties in count go
    to the smaller ip, then rule. The top-k runs as a per-partition take plus
    a merge (``TakeOrderedAndProject``), not a global sort.
    """
    rows = alerts_in_range(alerts, start, end)
    # Count per (ip, rule, severity) first: fixed-width buffers, so Spark hashes
    # it; the string maximum then runs over a few rows per (ip, rule).
    per_severity = rows.groupBy("ip", "rule", "severity").agg(F.count(F.lit(1)).alias("n"))
    if severity_order == "rank":
        worst = F.max(F.struct(severity_score("severity").alias("s"), F.col("severity").alias("v")))["v"]
    elif severity_order == "lexical":
        worst = F.max("severity")
    else:
        raise ValueError(f"severity_order must be 'lexical' or 'rank', not {severity_order!r}")
    grouped = per_severity.groupBy("ip", "rule").agg(F.sum("n").alias("count"), worst.alias("max_severity"))
    return grouped.orderBy(F.desc("count"), "ip", "rule").limit(k)


def recent_alerts(alerts: DataFrame, start=None, end=None, k: int = 50) -> DataFrame:
    """The ``k`` newest alert rows inserted in the range.

    Ties in insert time go to the smaller ip, then rule, then the larger count.
    """
    rows = alerts_in_range(alerts, start, end)
    ordered = rows.orderBy(F.desc("created_at"), "ip", "rule", F.desc("count"))
    return ordered.limit(k).select("created_at", "ip", "rule", "severity", "count")


def _with_share(grouped: DataFrame, value: str) -> DataFrame:
    total = grouped.agg(F.sum(value)).scalar()
    return grouped.withColumn("share", F.try_divide(F.col(value).cast("double"), total.cast("double")))


def severity_share(alerts: DataFrame, start=None, end=None) -> DataFrame:
    """Each severity's share of the alert rows inserted in the range (pie chart)."""
    grouped = alerts_in_range(alerts, start, end).groupBy("severity").agg(F.count(F.lit(1)).alias("count"))
    return _with_share(grouped, "count")


def action_share(counts: DataFrame, start=None, end=None) -> DataFrame:
    """Each action's share of stored event volume over windows starting in the range (donut)."""
    rows = counts.where(in_range("window_start", start, end))
    grouped = rows.groupBy("action").agg(F.sum("count").cast("bigint").alias("total"))
    return _with_share(grouped, "total")


def to_wide(series: DataFrame, time: str, label: str, value, labels: Sequence[str]) -> DataFrame:
    """Long (time, label, value) rows to one column per label; absent cells stay NULL.

    ``value`` is a column whose sum fills a cell (``F.lit(1)`` counts rows).
    Labels outside ``labels`` are left out.
    """
    v = F.col(value) if isinstance(value, str) else value
    cells = [F.sum(F.when(F.col(label) == F.lit(name), v)).cast("bigint").alias(name) for name in labels]
    return series.groupBy(F.col(time).alias("time")).agg(*cells).orderBy("time")


def alerts_series_wide(alerts: DataFrame, start=None, end=None) -> DataFrame:
    """Alert rows per window in wide form, one column per severity on the scale."""
    rows = alerts.where(in_range("window_start", start, end))
    return to_wide(rows, "window_start", "severity", F.lit(1), SEVERITY_SCALE)


def events_series_wide(counts: DataFrame, start=None, end=None) -> DataFrame:
    """Stored event counts per window in wide form, one column per known action."""
    rows = counts.where(in_range("window_start", start, end))
    return to_wide(rows, "window_start", "action", "count", KNOWN_ACTIONS)


def series_totals(alerts: DataFrame, counts: DataFrame, start=None, end=None) -> DataFrame:
    """Legend totals of both time-series panels: rows per severity, sum per action."""
    a = (
        alerts.where(in_range("window_start", start, end))
        .groupBy(F.col("severity").alias("label"))
        .agg(F.count(F.lit(1)).alias("total"))
        .select(F.lit("alerts").alias("panel"), "label", "total")
    )
    e = (
        counts.where(in_range("window_start", start, end))
        .groupBy(F.col("action").alias("label"))
        .agg(F.sum("count").cast("bigint").alias("total"))
        .select(F.lit("events").alias("panel"), "label", "total")
    )
    return a.unionByName(e)


def dashboard_kpis(alerts: DataFrame, counts: DataFrame, start=None, end=None) -> DataFrame:
    """All stat panels for one range as a single row.

    The two tables are tagged and unioned so that one aggregation computes
    every stat in a single pass, with no join between one-row results.
    """
    a = alerts_in_range(alerts, start, end).select(
        F.lit(True).alias("is_alert"), "severity", "ip", F.lit(None).cast("long").alias("count")
    )
    c = counts.where(in_range("window_start", start, end)).select(
        F.lit(False).alias("is_alert"),
        F.lit(None).cast("string").alias("severity"),
        F.lit(None).cast("string").alias("ip"),
        F.col("count").cast("long").alias("count"),
    )
    return a.unionByName(c).agg(
        F.count_if("is_alert").alias("total_alerts"),
        F.count_if(F.col("is_alert") & (F.col("severity") == "critical")).alias("critical"),
        F.count_if(F.col("is_alert") & (F.col("severity") == "high")).alias("high"),
        F.count_distinct("ip").alias("unique_ips"),
        F.sum("count").alias("total_events"),
    )


# Stat thresholds of the dashboard: (threshold, colour) steps over a base colour.
KPI_BANDS = {
    "total_alerts": ("green", [(10, "yellow"), (50, "red")]),
    "critical": ("green", [(1, "orange"), (10, "red")]),
    "total_events": ("blue", []),
    "unique_ips": ("green", [(5, "yellow"), (20, "red")]),
}


# Colour of a count in the top-address table.
TOP_COUNT_BAND = [(20, "red")]


def kpi_status(alerts: DataFrame, counts: DataFrame, start=None, end=None) -> DataFrame:
    """One row per stat with its value and colour band."""
    kpis = dashboard_kpis(alerts, counts, start, end)
    names = list(KPI_BANDS)
    stacked = kpis.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("stat"), F.col(n).cast("bigint").alias("value")) for n in names])).alias("k")
    ).select("k.stat", "k.value")
    status = None
    for name, (base, steps) in KPI_BANDS.items():
        colour = band("value", steps, base)
        status = F.when(F.col("stat") == name, colour) if status is None else status.when(F.col("stat") == name, colour)
    return stacked.withColumn("status", status)


def dashboard_refresh(alerts: DataFrame, counts: DataFrame, start=None, end=None) -> dict[str, DataFrame]:
    """Every panel of the dashboard for one range, keyed by panel name.

    The caller may ``persist`` the two range-filtered inputs when running all
    panels together; each panel is still an independent lazy DataFrame.
    """
    return {
        "kpis": dashboard_kpis(alerts, counts, start, end),
        "alerts_over_time": alerts_over_time(alerts, start, end),
        "events_over_time": events_over_time(counts, start, end),
        "events_per_step": events_per_step(counts, start, end),
        "alerts_by_severity": alerts_by_severity(alerts, start, end),
        "volume_by_action": volume_by_action(counts, start, end),
        "severity_share": severity_share(alerts, start, end),
        "action_share": action_share(counts, start, end),
        "top_ips": top_ips(alerts, start, end).withColumn("status", band("count", TOP_COUNT_BAND)),
        "recent_alerts": recent_alerts(alerts, start, end),
    }


def refresh_history(alerts: DataFrame, counts: DataFrame, range_seconds: int = 3600, every_seconds: int = 30) -> DataFrame:
    """The stats and their colours at every past refresh of a dashboard that shows the last hour.

    Refreshes are multiples of ``every_seconds``; those whose range holds no row are left
    out. Rows that enter and leave the range at the same refreshes are added up before
    they are laid out over them.
    """
    every = every_seconds * 1_000_000

    def shown(rows: DataFrame, time: str) -> DataFrame:
        t = F.unix_micros(time)
        last = t + range_seconds * 1_000_000
        return rows.where(F.col(time).isNotNull()).select("*", (-window_start_micros(-t, every)).alias("first"), window_start_micros(last, every).alias("last"))

    at = F.explode(F.sequence("first", "last", F.lit(every))).alias("refresh")
    pairs = (
        shown(alerts, "created_at")
        .groupBy("first", "last", "ip", "rule")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("severity") == "critical").alias("critical"))
        .select(at, "ip", "rule", "n", "critical")
        .groupBy("refresh", "ip", "rule")
        .agg(F.sum("n").alias("n"), F.sum("critical").alias("critical"))
    )
    stats = pairs.groupBy("refresh").agg(
        F.sum("n").alias("total_alerts"),
        F.sum("critical").alias("critical"),
        F.count_distinct("ip").alias("unique_ips"),
        F.max("n").alias("top_count"),
    )
    events = (
        shown(counts, "window_start")
        .groupBy("first", "last")
        .agg(F.sum("count").alias("count"))
        .select(at, "count")
        .groupBy("refresh")
        .agg(F.sum("count").alias("total_events"))
    )
    both = stats.join(events, "refresh", "full_outer").fillna(0, ["total_alerts", "critical", "unique_ips", "top_count"])

    def colour(stat: str):
        base, steps = KPI_BANDS[stat]
        return band(stat, steps, base)

    return both.select(
        F.timestamp_micros("refresh").alias("refresh_time"),
        "total_alerts",
        colour("total_alerts").alias("alerts_status"),
        "critical",
        colour("critical").alias("critical_status"),
        "unique_ips",
        colour("unique_ips").alias("ips_status"),
        "top_count",
        band("top_count", TOP_COUNT_BAND).alias("top_status"),
        "total_events",
    )


def served_windows(alerts: DataFrame, counts: DataFrame) -> DataFrame:
    """Per window: addresses alerting under each rule, and events over all actions at their greatest counts."""

    def addresses(rule: str):
        return F.count_distinct(F.when(F.col("rule") == rule, F.col("ip")))

    alerting = alerts.groupBy("window_start").agg(
        addresses(RULE_BURST).alias("bursts"), addresses(RULE_BLACKLIST).alias("blacklisted")
    )
    final = counts.groupBy("window_start", "action").agg(F.max("count").alias("count"))
    events = final.groupBy("window_start").agg(F.sum("count").cast("bigint").alias("events"))
    return alerting.join(events, "window_start", "full_outer").fillna(0, ["bursts", "blacklisted", "events"])


def table_counts(alerts: DataFrame, counts: DataFrame) -> DataFrame:
    """Row count of each serving table."""
    a = alerts.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("alerts").alias("table_name"), "n_rows")
    c = counts.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("event_counts").alias("table_name"), "n_rows")
    return a.unionByName(c)
