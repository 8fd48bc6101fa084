"""Studies of attacks over the archive and the alerts: incidents, split bursts, thresholds.

Rows are first reduced to one per source and window (or alert key), so a source that
sends a large share of all events costs no more than a quiet one active as long. What
then runs along a source's time line is a running value over those reduced rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authwatch.functions.columns import severity_score, window_start_micros
from authwatch.functions.schema import BURST_THRESHOLD, FAILED_LOGIN, HIGH_ABOVE, SEVERITY_SCALE, WINDOW
from authwatch.operators.detect import only_action

LOGIN = "login_ok"


def logins_after_bursts(archive: DataFrame, threshold: int = BURST_THRESHOLD, window: str = WINDOW) -> DataFrame:
    """Each failed-login burst with the next successful login of its address, if any.

    The login may come in the burst's own window, after the last failure, or any time later.
    """
    known = F.col("ip").isNotNull() & F.col("event_time").isNotNull()
    events = archive.where(known & F.col("action").isin(FAILED_LOGIN, LOGIN)).select(
        F.window("event_time", window)["start"].alias("window_start"), "ip", "action", "event_time"
    )
    failure = F.when(F.col("action") == FAILED_LOGIN, F.col("event_time"))
    login = F.when(F.col("action") == LOGIN, F.col("event_time"))
    windows = events.groupBy("window_start", "ip").agg(
        F.count(failure).alias("failures"),
        F.max(failure).alias("last_failure"),
        F.min(login).alias("first_login"),
        F.max(login).alias("last_login"),
    )
    # From the latest window back, so that the frame only ever grows.
    later = Window.partitionBy("ip").orderBy(F.desc("window_start")).rowsBetween(Window.unboundedPreceding, -1)
    bursts = windows.withColumn("later_login", F.min("first_login").over(later)).where(F.col("failures") > threshold)
    ended = bursts.where(F.col("last_login") > F.col("last_failure")).select("window_start", "ip", "last_failure")
    same_window = (
        only_action(events, LOGIN)
        .join(ended, ["window_start", "ip"])
        .where(F.col("event_time") > F.col("last_failure"))
        .groupBy("window_start", "ip")
        .agg(F.min("event_time").alias("same_window_login"))
    )
    found = bursts.join(same_window, ["window_start", "ip"], "left").withColumn(
        "next_login", F.coalesce("same_window_login", "later_login")
    )
    delay = F.unix_micros("next_login") - F.unix_micros("last_failure")
    return found.select("window_start", "ip", "failures", "last_failure", "next_login", delay.alias("delay_us"))


def alert_incidents(alerts: DataFrame) -> DataFrame:
    """Alert windows of an address that overlap or touch, joined into one row per incident.

    Windows of all sensors and rules count together. ``worst_severity`` is NULL where
    no severity of the incident is on the scale.
    """
    keyed = alerts.where(F.col("window_end") > F.col("window_start")).groupBy("ip", "window_start", "rule").agg(
        F.max("window_end").alias("window_end"),
        F.max("count").alias("count"),
        F.max(severity_score("severity")).alias("score"),
    )
    in_order = Window.partitionBy("ip").orderBy("window_start", "rule")
    reached = F.max("window_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opening = F.when(F.col("reached").isNull() | (F.col("window_start") > F.col("reached")), F.col("window_start"))
    started = F.max("opening").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = keyed.withColumn("reached", reached).withColumn("opening", opening).withColumn("started", started)
    names = F.array(*[F.lit(name) for name in reversed(SEVERITY_SCALE)])
    return placed.groupBy("ip", "started").agg(
        F.max("window_end").alias("ended"),
        F.count_distinct("window_start").alias("n_windows"),
        F.count_distinct("rule").alias("n_rules"),
        F.max("count").alias("peak_count"),
        F.get(names, F.max("score") - 1).alias("worst_severity"),
    )


def split_bursts(archive: DataFrame, threshold: int = BURST_THRESHOLD, window_seconds: int = 30) -> DataFrame:
    """Bursts that no window shows because the edge between two windows splits them.

    Only edges whose two windows are silent alone but exceed the threshold together can
    hide one; they have at most twice the threshold of events, which are then compared.
    A NULL ip is a source of its own.
    """
    length = window_seconds * 1_000_000
    failures = only_action(archive).where(F.col("event_time").isNotNull()).select("ip", F.unix_micros("event_time").alias("t"))
    failures = failures.withColumn("start", window_start_micros(F.col("t"), length))
    windows = failures.groupBy("ip", "start").agg(F.count(F.lit(1)).alias("n"))
    edges = (
        windows.select("ip", "n", F.explode(F.array("start", F.col("start") + length)).alias("edge"))
        .groupBy("ip", "edge")
        .agg(F.max("n").alias("most"), F.sum("n").alias("both"))
        .where((F.col("most") <= threshold) & (F.col("both") > threshold))
    )
    beside = edges.select(
        F.col("ip").alias("edge_ip"), "edge", F.explode(F.array(F.col("edge") - length, F.col("edge"))).alias("edge_start")
    )
    at_edge = F.col("ip").eqNullSafe(F.col("edge_ip")) & (F.col("start") == F.col("edge_start"))
    times = failures.join(beside, at_edge).groupBy("ip", "edge").agg(F.collect_list("t").alias("times"))
    in_span = F.transform("times", lambda s: F.size(F.filter("times", lambda t: (t >= s) & (t < s + length))))
    found = times.select("ip", F.timestamp_micros("edge").alias("edge"), F.array_max(in_span).cast("bigint").alias("count"))
    return found.where(F.col("count") > threshold)


def burst_thresholds(
    archive: DataFrame, lengths: Sequence[int] = (30, 60), step_seconds: int = 30, high_above: int = HIGH_ABOVE
) -> DataFrame:
    """Alerts and addresses that each burst threshold would give, per window length.

    ``lengths`` are multiples of ``step_seconds``, so events are counted once per step.
    The running totals go over the distinct counts only. Counts that differ add up to
    the events, so there are at most about the square root of twice the events of them.
    """
    failures = only_action(archive).where(F.col("event_time").isNotNull())
    micros = F.unix_micros("event_time")
    steps = failures.groupBy("ip", window_start_micros(micros, step_seconds * 1_000_000).alias("step")).agg(
        F.count(F.lit(1)).alias("n")
    )
    sized = [
        F.struct(F.lit(s).alias("window_seconds"), window_start_micros(F.col("step"), s * 1_000_000).alias("start"))
        for s in lengths
    ]
    groups = (
        steps.select("ip", "n", F.inline(F.array(*sized)))
        .groupBy("window_seconds", "start", "ip")
        .agg(F.sum("n").alias("count"))
    )
    peaks = groups.where(F.col("ip").isNotNull()).groupBy("window_seconds", "ip").agg(F.max("count").alias("count"))
    key = ["window_seconds", "count"]
    sizes = groups.groupBy(key).agg(F.count(F.lit(1)).alias("alerts")).join(
        peaks.groupBy(key).agg(F.count(F.lit(1)).alias("ips")), key, "left"
    )
    falling = Window.partitionBy("window_seconds").orderBy(F.desc("count"))
    so_far = falling.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = sizes.select(
        "window_seconds",
        F.sequence(F.lead("count", 1, 0).over(falling), F.col("count") - 1).alias("thresholds"),
        F.sum("alerts").over(so_far).alias("n_alerts"),
        F.sum(F.when(F.col("count") > high_above, F.col("alerts")).otherwise(0)).over(so_far).alias("n_high"),
        F.sum(F.coalesce("ips", F.lit(0))).over(so_far).alias("n_ips"),
    )
    return totals.select("window_seconds", F.explode("thresholds").alias("threshold"), "n_alerts", "n_high", "n_ips")


def incident_evidence(alerts: DataFrame, archive: DataFrame, blocklist: DataFrame) -> DataFrame:
    """What the address of each incident did meanwhile, by the archive, and the lists it is on.

    Incidents meet the events of their address hour by hour, so a busy address is spread over the
    hours of its incidents.
    """
    incidents = alert_incidents(alerts).select("ip", "started", "ended")
    hour = lambda moment: F.floor(F.unix_seconds(moment) / 3600)
    hours = incidents.withColumn("hour", F.explode(F.sequence(hour("started"), hour("ended"))))
    events = archive.select("ip", "event_time", "action", "port", hour("event_time").alias("hour"))
    during = (F.col("event_time") >= F.col("started")) & (F.col("event_time") < F.col("ended"))
    login_time = F.when(F.col("action") == LOGIN, F.col("event_time"))
    found = events.join(hours, ["ip", "hour"]).where(during).groupBy("ip", "started").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("action") == FAILED_LOGIN).alias("n_failed"),
        F.count(login_time).alias("n_ok"),
        F.min(login_time).alias("first_ok"),
        F.sort_array(F.collect_set("port")).alias("ports"),
    )
    lists = blocklist.groupBy("ip").agg(F.sort_array(F.collect_set("list_name")).alias("lists"))
    evidence = incidents.join(found, ["ip", "started"], "left").join(lists, "ip", "left")
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("n_events", "n_failed", "n_ok")]
    return evidence.select(
        "ip",
        "started",
        "ended",
        *counts,
        "first_ok",
        F.coalesce("ports", F.array().cast("array<int>")).alias("ports"),
        F.coalesce("lists", F.array().cast("array<string>")).alias("lists"),
    )


def unusual_hours(archive: DataFrame, days: int = 7) -> DataFrame:
    """Events per hour and action beside their usual number at that hour, the median of the ``days`` before.

    Earlier hours without any event are left out, as nothing may have been recorded then. In the others an
    action without events counts as 0.
    """
    used = archive.where(F.col("action").isNotNull() & F.col("event_time").isNotNull())
    hour = F.floor(F.unix_seconds("event_time") / 3600)
    counts = used.groupBy(hour.alias("hour"), "action").agg(F.count(F.lit(1)).alias("events"), F.count_distinct("ip").alias("n_ips"))
    later = F.explode(F.sequence(F.col("hour") + 24, F.col("hour") + 24 * days, F.lit(24).cast("long"))).alias("hour")
    past = counts.select("action", F.col("events").alias("past"), later).groupBy("hour", "action").agg(F.collect_list("past").alias("past"))
    recorded = counts.select("hour").distinct().select(later).groupBy("hour").agg(F.count(F.lit(1)).alias("n_days"))
    seen = counts.join(past, ["hour", "action"], "left").join(recorded, "hour", "left")
    n_days = F.coalesce("n_days", F.lit(0))
    past = F.coalesce("past", F.array().cast("array<bigint>"))
    in_order = F.sort_array(F.concat(past, F.array_repeat(F.lit(0).cast("long"), (n_days - F.size(past)).cast("int"))))
    middle = F.get("in_order", F.floor((F.col("n_days") - 1) / 2)) + F.get("in_order", F.floor(F.col("n_days") / 2))
    usual = F.when(F.col("n_days") > 0, middle / 2)
    return (
        seen.withColumn("in_order", in_order)
        .withColumn("n_days", n_days)
        .withColumn("usual", usual)
        .select(
            F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
            "action",
            "events",
            "n_ips",
            "n_days",
            "usual",
            F.when(F.col("usual") != 0, F.col("events") / F.col("usual")).alias("ratio"),
        )
    )
