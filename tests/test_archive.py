"""Archive questions, date layout, replay ranges and approximate distinct counts."""

import datetime as dt

from pyspark.sql import functions as F
from authwatch.plans import archive_jobs
from tests.paths import tables
from tests.rows import BASE, events


def test_archive_by_date_round_trip_and_pruned_replay(spark, tmp_path):
    folder = tables("sf0.001")
    target = str(tmp_path / "by_date")
    out = archive_jobs.archive_by_date(spark, folder, output_path=target)
    src = spark.read.parquet(f"{folder}/event_archive.parquet")
    norm = lambda df: df.select("ip", "action", "port", F.col("ts").cast("string"), F.unix_micros("event_time"))
    assert norm(out).exceptAll(norm(src)).count() == 0 and norm(src).exceptAll(norm(out)).count() == 0
    assert out.where(F.col("event_time").isNull() != F.col("event_date").isNull()).count() == 0

    start, end = dt.datetime(2026, 2, 5, 12, tzinfo=dt.timezone.utc), dt.datetime(2026, 2, 6, tzinfo=dt.timezone.utc)
    blocklist = spark.read.parquet(f"{folder}/blocked_ips.parquet")
    pruned_alerts, pruned_counts = archive_jobs.replay(spark.read.parquet(target), blocklist, start, end)
    full_alerts, full_counts = archive_jobs.replay(src, blocklist)
    in_range = F.col("window_end").between(F.lit(start), F.lit(end))
    assert pruned_alerts.exceptAll(full_alerts.where(in_range)).count() == 0
    assert full_alerts.where(in_range).exceptAll(pruned_alerts).count() == 0
    assert pruned_counts.exceptAll(full_counts.where(in_range)).count() == 0
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = pruned_counts._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PartitionFilters: [isnotnull(event_date" in plan
