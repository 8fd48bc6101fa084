"""Health of the raw topic: retry duplicates, event-time skew, late records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authwatch.functions.columns import utc_date, window_start_micros
from authwatch.functions.schema import FAILED_LOGIN, MAX_AHEAD_SECONDS
from authwatch.operators.decode import decode, timed
from authwatch.sources.tables import blocked_addresses

_SECOND = 1_000_000
DETECTORS = ["burst", "blacklist", "counts"]


def duplicate_records(records: DataFrame) -> DataFrame:
    """Payloads stored more than once, with copies, first/last record and time spread."""
    grouped = records.where(F.col("value").isNotNull()).groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("record_id").alias("first_record_id"),
        F.max("record_id").alias("last_record_id"),
        (F.unix_micros(F.max("broker_time")) - F.unix_micros(F.min("broker_time"))).alias("spread_us"),
    )
    return grouped.where(F.col("copies") > 1)


def event_time_skew(records: DataFrame, late_after_seconds: int = 30) -> DataFrame:
    """Per topic partition: how far event time trails broker time (microseconds)."""
    events = decode(records, keep=["topic_partition", "broker_time"])
    delay = F.unix_micros("broker_time") - F.unix_micros("event_time")
    return events.withColumn("delay", delay).groupBy("topic_partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count("event_time").alias("n_timed"),
        F.count_if(F.col("delay") > late_after_seconds * _SECOND).alias("n_late_30s"),
        F.count_if(F.col("delay") < 0).alias("n_ahead"),
        F.max("delay").alias("max_delay_us"),
    )


def _by_detector(events: DataFrame, blocklist: DataFrame, *keep: str) -> DataFrame:
    """Per event its time (``at``) for each detector that counts it, and the ``second`` it reached the broker."""
    listed = blocked_addresses(blocklist).select("ip", F.lit(True).alias("listed"))
    at = F.struct(
        F.when(F.col("action") == F.lit(FAILED_LOGIN), F.col("event_time")).alias("burst"),
        F.when(F.col("listed"), F.col("event_time")).alias("blacklist"),
        F.col("event_time").alias("counts"),
    )
    second = F.unix_seconds("broker_time").alias("second")
    return events.join(listed, on="ip", how="left").select(*keep, second, "broker_time", "event_time", at.alias("at"))


def _newest(at: DataFrame, second: str = "second") -> DataFrame:
    """Per second, the newest event time each detector has seen ``before`` it and ``by`` its end.

    The running maximum goes over one row per second, however many records arrived in it.
    """
    per_second = at.groupBy(second).agg(*[F.max(f"at.{name}").alias(name) for name in DETECTORS])
    so_far = Window.partitionBy(F.lit(0)).orderBy(second)
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    by = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    newest = [F.struct(*[F.max(name).over(frame).alias(name) for name in DETECTORS]).alias(label) for frame, label in ((before, "before"), (by, "by"))]
    return per_second.select(second, *newest)


def late_events(
    records: DataFrame,
    blocklist: DataFrame,
    window_seconds: int = 30,
    delay_seconds: int = 30,
    max_ahead_seconds: int = MAX_AHEAD_SECONDS,
) -> DataFrame:
    """Records each detector's watermark would drop, with how late they are.

    A detector sees its matching records in arrival order (broker_time,
    record_id). A record's watermark is the greatest event time among earlier
    matching records minus the delay; it is late when its window ends at or
    before that watermark.

    The greatest event time so far has two levels: over the seconds in which records
    arrived, and over the records of a second. So records are dealt by second, and
    nothing but one row per second meets in one task.
    """
    events = timed(decode(records, keep=["record_id", "broker_time"]), "broker_time", max_ahead_seconds)
    rows = _by_detector(events, blocklist, "record_id")
    earlier = Window.partitionBy("second").orderBy("broker_time", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    within = F.struct(*[F.max(f"at.{name}").over(earlier).alias(name) for name in DETECTORS]).alias("within")
    seen = rows.select("record_id", "second", "event_time", "at", within).join(_newest(rows).select("second", "before"), "second")
    window_us = window_seconds * _SECOND
    window_end = window_start_micros(F.unix_micros("event_time"), window_us) + window_us

    def lateness(name: str) -> Column:
        watermark = F.unix_micros(F.greatest(f"within.{name}", f"before.{name}")) - delay_seconds * _SECOND
        late = F.struct(F.lit(name).alias("detector"), (watermark - window_end).alias("lateness_us"))
        return F.when(F.col(f"at.{name}").isNotNull() & (watermark >= window_end), late)

    found = F.filter(F.array(*map(lateness, DETECTORS)), lambda late: late.isNotNull())
    return seen.select("record_id", "event_time", F.inline(found)).select("record_id", "detector", "event_time", "lateness_us")


def windows_with_late_events(
    events: DataFrame, blocklist: DataFrame, window_seconds: int = 30, delay_seconds: int = 30
) -> DataFrame:
    """``(detector, window_start)`` of all windows that a detector may have closed too early.

    ``events`` are decoded, with their ``broker_time``. Records that arrived in the same second count as
    earlier ones, so a few windows without late events can be among them but none is missing.
    """
    rows = _by_detector(events, blocklist)
    window_us = window_seconds * _SECOND
    start = window_start_micros(F.unix_micros("event_time"), window_us)
    late = [
        F.when(F.col(f"at.{name}").isNotNull() & (F.unix_micros(f"by.{name}") - delay_seconds * _SECOND >= start + window_us), F.lit(name))
        for name in DETECTORS
    ]
    seen = rows.join(_newest(rows).select("second", "by"), "second")
    return seen.select(F.timestamp_micros(start).alias("window_start"), F.explode(F.array_compact(F.array(*late))).alias("detector")).distinct()


def late_event_summary(late: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per detector and UTC day of event time: how many records the watermark drops and how late.

    Takes the output of ``late_events``. Quantiles are approximate (bounded
    memory per group, relative rank error about 1/accuracy); the count and
    maximum are exact.
    """
    return late.groupBy("detector", utc_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_late"),
        F.percentile_approx("lateness_us", 0.5, accuracy).alias("p50_lateness_us"),
        F.percentile_approx("lateness_us", 0.99, accuracy).alias("p99_lateness_us"),
        F.max("lateness_us").alias("max_lateness_us"),
    )
