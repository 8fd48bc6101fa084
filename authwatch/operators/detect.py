"""Windowed detectors: failed-login bursts, blocklisted sources, action counters.

Each detector is one DataFrame transform used unchanged on batch input (replay,
reports, tests) and on streaming input (the live job). On a stream, pass
``watermark`` so that window state is bounded and late rows are dropped; on a
batch the watermark has no effect and every row counts.

Grouping keys are (window, ip) or (window, action). Spark aggregates each task's
rows before the shuffle, so a source that sends a large share of all traffic
reaches the exchange as one partial row per task and window, not as raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authwatch.functions.columns import grade
from authwatch.functions.schema import (
    BURST_THRESHOLD,
    FAILED_LOGIN,
    HIGH_ABOVE,
    RULE_BLACKLIST,
    RULE_BURST,
    WINDOW,
)
from authwatch.sources.tables import blocked_addresses


def only_action(events: DataFrame, action: str = FAILED_LOGIN) -> DataFrame:
    """Rows whose action equals ``action`` exactly; case, padding and look-alikes differ."""
    return events.where(F.col("action") == F.lit(action))


def on_blocklist(events: DataFrame, blocklist: DataFrame | list[str]) -> DataFrame:
    """Rows whose ip equals a listed address exactly, any action.

    A Python list becomes an ``IN`` predicate. A DataFrame becomes a left semi
    join on the distinct listed addresses, so an address on two lists still
    passes a row once. Catalyst broadcasts the list when its estimated size is
    under ``spark.sql.autoBroadcastJoinThreshold`` (the blocklist is a few
    thousand rows) and falls back to a shuffle join, with AQE skew splitting,
    when it is not.
    """
    if isinstance(blocklist, (list, tuple, set)):
        return events.where(F.col("ip").isin(list(blocklist)))
    return events.join(blocked_addresses(blocklist), on="ip", how="left_semi")


def _watermarked(events: DataFrame, watermark: str | None) -> DataFrame:
    return events.withWatermark("event_time", watermark) if watermark else events


def window_counts(events: DataFrame, key: str, window: str = WINDOW, watermark: str | None = None) -> DataFrame:
    """Rows per (tumbling event-time window, key); NULL event times fall in no window."""
    grouped = _watermarked(events, watermark).groupBy(F.window("event_time", window).alias("w"), F.col(key))
    return grouped.agg(F.count(F.lit(1)).alias("count")).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col(key),
        F.col("count"),
    )


def burst_alerts(
    events: DataFrame,
    window: str = WINDOW,
    threshold: int = BURST_THRESHOLD,
    high_above: int = HIGH_ABOVE,
    watermark: str | None = None,
    action: str = FAILED_LOGIN,
) -> DataFrame:
    """Failed-login bursts: more than ``threshold`` failures per ip and window.

    A count equal to the threshold is silent. NULL ip is its own group. A burst
    split by a window edge is judged per window.
    """
    counts = window_counts(only_action(events, action), "ip", window, watermark)
    return counts.where(F.col("count") > threshold).select(
        "window_start",
        "window_end",
        "ip",
        F.lit(RULE_BURST).alias("rule"),
        "count",
        grade("count", high_above).alias("severity"),
    )


def blacklist_alerts(
    events: DataFrame,
    blocklist: DataFrame | list[str],
    window: str = WINDOW,
    watermark: str | None = None,
) -> DataFrame:
    """Any traffic from a listed address, counted per ip and window; always ``high``."""
    return listed_alerts(on_blocklist(events, blocklist), window, watermark)


def listed_alerts(matches: DataFrame, window: str = WINDOW, watermark: str | None = None) -> DataFrame:
    """Alerts for events that are known to come from listed addresses."""
    counts = window_counts(matches, "ip", window, watermark)
    return counts.select(
        "window_start",
        "window_end",
        "ip",
        F.lit(RULE_BLACKLIST).alias("rule"),
        "count",
        F.lit("high").alias("severity"),
    )


def action_counts(events: DataFrame, window: str = WINDOW, watermark: str | None = None) -> DataFrame:
    """Rows per (window, action); NULL action is a group and empty windows have no row."""
    return window_counts(events, "action", window, watermark)


def all_alerts(*alert_frames: DataFrame) -> DataFrame:
    """Union of detector outputs; a source firing two rules keeps one alert per rule."""
    first, *rest = alert_frames
    out = first
    for frame in rest:
        out = out.unionByName(frame)
    return out


def listed_flag(events: DataFrame, blocklist: DataFrame | list[str]) -> DataFrame:
    """The events with a boolean ``listed``: the ip equals a listed address exactly."""
    if isinstance(blocklist, (list, tuple, set)):
        return events.withColumn("listed", F.coalesce(F.col("ip").isin(list(blocklist)), F.lit(False)))
    listed = blocked_addresses(blocklist).select("ip", F.lit(True).alias("listed"))
    return events.join(listed, on="ip", how="left").withColumn("listed", F.coalesce(F.col("listed"), F.lit(False)))


def both_rules(
    events: DataFrame,
    blocklist: DataFrame | list[str],
    window: str = WINDOW,
    threshold: int = BURST_THRESHOLD,
    high_above: int = HIGH_ABOVE,
    action: str = FAILED_LOGIN,
) -> DataFrame:
    """Burst and blocklist alerts of a batch in one pass; the same rows as
    ``all_alerts(burst_alerts(...), blacklist_alerts(...))``.

    Only rows either rule can use (failed logins, listed sources) reach one
    aggregation per (window, ip) that counts both, so the input is scanned
    and decoded once. Each rule then keeps its own watermark-free count. Use
    the separate detectors on streams, where each rule needs its own
    watermark.
    """
    flagged = listed_flag(events, blocklist)
    is_fail = F.col("action") == F.lit(action)
    relevant = flagged.where(is_fail | F.col("listed"))
    counts = relevant.groupBy(F.window("event_time", window).alias("w"), F.col("ip")).agg(
        F.count_if(is_fail).alias("burst"), F.count_if("listed").alias("blacklist")
    )
    burst = F.when(
        F.col("burst") > threshold,
        F.struct(F.lit(RULE_BURST).alias("rule"), F.col("burst").alias("count"), grade("burst", high_above).alias("severity")),
    )
    blacklist = F.when(
        F.col("blacklist") > 0,
        F.struct(F.lit(RULE_BLACKLIST).alias("rule"), F.col("blacklist").alias("count"), F.lit("high").alias("severity")),
    )
    fired = counts.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "ip",
        F.explode(F.filter(F.array(burst, blacklist), lambda a: a.isNotNull())).alias("a"),
    )
    return fired.select("window_start", "window_end", "ip", "a.rule", "a.count", "a.severity")


def burst_blacklist_overlap(
    events: DataFrame,
    blocklist: DataFrame | list[str],
    window: str = WINDOW,
    threshold: int = BURST_THRESHOLD,
    action: str = FAILED_LOGIN,
) -> DataFrame:
    """(window, ip) pairs that fire both rules, with both counts.

    Both rules group by (window, ip), and a blocklist alert needs a listed ip,
    so one aggregation over the listed sources gives both counts at once.
    """
    listed = on_blocklist(events, blocklist)
    counts = listed.groupBy(F.window("event_time", window).alias("w"), F.col("ip")).agg(
        F.count_if(F.col("action") == F.lit(action)).alias("burst_count"),
        F.count(F.lit(1)).alias("blacklist_count"),
    )
    return counts.where(F.col("burst_count") > threshold).select(
        F.col("w.start").alias("window_start"), "ip", "burst_count", "blacklist_count"
    )
