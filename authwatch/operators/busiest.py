"""The busiest addresses of any period, from one small summary of traffic per hour.

A summary is a frequent-items sketch and the exact number of events. Its size has a limit, whatever
the number of addresses, and summaries of several hours combine into one. With
``TRACKED`` items an estimate is off by less than 0.03% of the events of its period, and exact as
long as the period has no more addresses than that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authwatch.functions.columns import utc_hour

TRACKED = 10_000


def hourly_summaries(archive: DataFrame) -> DataFrame:
    """``(hour_start, total, sources)``: events with an address and a time, per UTC hour."""
    known = archive.where(F.col("ip").isNotNull() & F.col("event_time").isNotNull())
    return known.groupBy(utc_hour("event_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k_accumulate(ip, {TRACKED})").alias("sources")
    )


def busiest_sources(summaries: DataFrame, period: Column, share: float = 0.01) -> DataFrame:
    """Per period the addresses that sent at least ``share`` of its events, with their estimated number.

    ``period`` is computed from ``hour_start``. An address close to the limit may be in or out.
    """
    most = int(2 / share)
    combined = summaries.groupBy(period.alias("period")).agg(
        F.sum("total").alias("total"), F.expr(f"approx_top_k_combine(sources, {TRACKED})").alias("sources")
    )
    found = combined.select("period", "total", F.inline(F.expr(f"approx_top_k_estimate(sources, {most})")))
    return found.where(F.col("count") >= F.col("total") * share).select(
        "period", F.col("item").alias("ip"), F.col("count").alias("events"), "total"
    )
