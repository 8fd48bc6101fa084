"""Completing the live job's results after late records.

A detector drops records that come after their window was closed. The archive holds them, so
the windows they fall into are counted once more, whole, and replace what the live job stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authwatch.functions.schema import WINDOW
from authwatch.operators import detect, serving
from authwatch.operators.decode import timed
from authwatch.operators.topic_stats import windows_with_late_events
from authwatch.sources.keyed import KeyedTable


def repair_late_windows(
    archive: DataFrame, blocklist: DataFrame, alerts: KeyedTable, counts: KeyedTable, work_path: str, window: str = WINDOW
) -> None:
    """Recount the windows that late events touched and put the results into both tables.

    ``archive`` holds decoded events with their ``broker_time``. The recounted rows are written below
    ``work_path``, those that the tables cannot hold under ``rejected``. Stored counts never
    exceed the full ones, so a second repair changes nothing.
    """
    spark = archive.sparkSession
    events = timed(archive)
    windows_with_late_events(events, blocklist).write.parquet(f"{work_path}/windows")
    touched = spark.read.parquet(f"{work_path}/windows")

    def in_windows_of(*detectors: str) -> DataFrame:
        chosen = touched.where(F.col("detector").isin(*detectors)).select("window_start").distinct()
        return events.withColumn("window_start", F.window("event_time", window)["start"]).join(chosen, "window_start", "left_semi").drop("window_start")

    recounted = [
        ("alerts", alerts, serving.conform_alerts, detect.both_rules(in_windows_of("burst", "blacklist"), blocklist, window)),
        ("event_counts", counts, serving.conform_event_counts, detect.action_counts(in_windows_of("counts"), window)),
    ]
    for name, table, conform, rows in recounted:
        conform(rows).write.parquet(f"{work_path}/recounted/{name}")
        valid, rejected = serving.split(spark.read.parquet(f"{work_path}/recounted/{name}"))
        rejected.write.parquet(f"{work_path}/rejected/{name}")
        table.upsert(valid)
