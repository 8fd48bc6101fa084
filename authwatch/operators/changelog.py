"""Collapsing the appended changelogs of the serving tables.

The live job appends every update-mode emission of a window key, so a window
holds rows with rising running counts, and a retried batch inserts its rows
again. These operators turn that log back into one row per key. They are single
aggregations (``max`` of a struct), which Spark splits into partial and final
steps, so a hot key never travels the shuffle as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALERT_KEY = ["sensor", "window_start", "ip", "rule"]
COUNT_KEY = ["sensor", "window_start", "action"]
ALERT_CONTENT = ["sensor", "window_start", "window_end", "ip", "rule", "count", "severity"]

# Orders NULL insert times before every real one.
_OLDEST = -(2**63)


def latest(changelog: DataFrame, keys: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest count, then the latest
    ``created_at`` (NULL oldest), then the greatest ``id``.

    ``carry`` names the columns taken from that row.
    """
    rank = [F.col("count")]
    if "created_at" in changelog.columns:
        rank.append(F.coalesce(F.unix_micros("created_at"), F.lit(_OLDEST)))
    if "id" in changelog.columns:
        rank.append(F.col("id"))
    best = F.max(F.struct(*[r.alias(f"r{i}") for i, r in enumerate(rank)], F.struct(*carry).alias("row")))
    return changelog.groupBy(*keys).agg(best.alias("best")).select(*keys, "best.row.*")


def latest_alerts(alerts: DataFrame) -> DataFrame:
    """Latest row per (sensor, window_start, ip, rule) of the alerts changelog."""
    return latest(alerts, ALERT_KEY, ["window_end", "count", "severity", "created_at"])


def latest_event_counts(counts: DataFrame) -> DataFrame:
    """Final count per (sensor, window_start, action) of the counts changelog."""
    return latest(counts, COUNT_KEY, ["window_end", "count", "created_at"])


def final_counts(counts: DataFrame, window_seconds: int | None = 30) -> DataFrame:
    """Greatest count per (sensor, window_start, action), optionally only for
    windows exactly ``window_seconds`` long (bulk-loaded hourly rows differ)."""
    if window_seconds is not None:
        length = F.unix_micros("window_end") - F.unix_micros("window_start")
        counts = counts.where(length == window_seconds * 1_000_000)
    return counts.groupBy(*COUNT_KEY).agg(F.max("count").alias("count"))


def dedup_retries(alerts: DataFrame) -> DataFrame:
    """Drop alert rows a retried batch inserted again, keeping the smallest id.

    Rows are copies when all content columns are equal, whatever their id and
    insert time.
    """
    first = F.min(F.struct(F.col("id"), F.col("created_at"))).alias("first")
    return alerts.groupBy(*ALERT_CONTENT).agg(first).select(
        "first.id", *ALERT_CONTENT, "first.created_at"
    )
