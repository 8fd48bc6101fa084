"""Replays of a few hours open only the archive files that hold them."""

import datetime as dt

from pyspark.sql import functions as F

from authwatch.plans import archive_jobs
from authwatch.sources.hour_index import HourIndex, _path
from tests.paths import tables
from tests.rows import BASE, events, utc


def test_replay_by_index_equals_a_full_replay(spark, tmp_path):
    folder, archive, index = tables("sf0.001"), str(tmp_path / "arch ive"), str(tmp_path / "index")
    source = spark.read.parquet(f"{folder}/event_archive.parquet")
    # Small files in order of arrival, as the live job writes them.
    source.coalesce(1).write.option("maxRecordsPerFile", 60).parquet(archive)
    start, end = dt.datetime(2026, 2, 5, 12, tzinfo=dt.timezone.utc), dt.datetime(2026, 2, 5, 18, tzinfo=dt.timezone.utc)
    alerts = archive_jobs.archive_replay_job(
        spark, folder, start, end, archive_path=archive, counts_path=str(tmp_path / "counts"), index_path=index
    )
    blocklist = spark.read.parquet(f"{folder}/blocked_ips.parquet")
    full_alerts, full_counts = archive_jobs.replay(source, blocklist, start, end)
    counts = spark.read.parquet(str(tmp_path / "counts"))
    assert full_counts.count() > 0
    for found, expected in ((alerts, full_alerts), (counts, full_counts)):
        assert found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0

    opened = {_path(f) for f in HourIndex(spark, archive, index).read(start, end).inputFiles()}
    hour = F.floor(F.unix_seconds("event_time") / 3600)
    first = int(start.timestamp()) // 3600
    holding = spark.read.parquet(archive).where(hour.between(first, first + 6)).select("_metadata.file_path").distinct().collect()
    assert opened == {_path(r.file_path) for r in holding}
    assert 0 < len(opened) < len(spark.read.parquet(archive).inputFiles()) / 2


def test_wrong_clocks_missing_times_and_new_files(spark, tmp_path):
    archive, index = str(tmp_path / "archive"), HourIndex(spark, str(tmp_path / "archive"), str(tmp_path / "index"))

    def arrive(*seconds):
        events(spark, [("a", "connect", s) for s in seconds]).coalesce(1).write.mode("append").parquet(archive)

    def seen(start, end, **options):
        rows = index.read(utc(BASE + start), utc(BASE + end), **options).select("ts").collect()
        return sorted(r.ts - BASE for r in rows if r.ts is not None)

    arrive(10.0, 1e12)  # a clock far ahead stands beside a right one
    arrive(None, None)
    arrive(7200.0, 7300.0)
    assert index.refresh() == 3 and index.refresh() == 0
    assert seen(3600, 7000) == []
    assert seen(7200, 7201) == [7200.0, 7300.0]
    assert seen(0, 5) == [10.0, 1e12]
    assert seen(3600, 3601, before_seconds=30) == [10.0, 1e12]
    arrive(20_000.0)
    assert seen(3600, 7000) == [20_000.0]  # not indexed yet, so it is read
    assert index.refresh() == 1 and seen(3600, 7000) == []
    assert index.read().count() == 5
