"""Busiest addresses from hourly summaries against exact counts."""

import random

from pyspark.sql import functions as F

from authwatch.functions.columns import utc_date
from authwatch.operators.busiest import busiest_sources, hourly_summaries
from authwatch.plans.attack_jobs import busiest_sources_job
from tests.paths import tables
from tests.rows import events


def check(found, archive):
    exact = {}
    for r in archive.groupBy(utc_date("event_time").alias("day"), "ip").count().where("day IS NOT NULL AND ip IS NOT NULL").select(F.unix_date("day"), "ip", "count").collect():
        exact.setdefault(r[0], {})[r.ip] = r["count"]
    got = {}
    for r in found.select(F.unix_date("day").alias("day"), "ip", "events", "total").collect():
        got.setdefault(r.day, {})[r.ip] = r.events
        assert r.total == sum(exact[r.day].values())
    assert got.keys() <= exact.keys()
    for day, counts in exact.items():
        total, mine = sum(counts.values()), got.get(day, {})
        assert all(abs(n - counts[ip]) <= total / 1000 for ip, n in mine.items())
        assert {ip for ip, n in counts.items() if n >= total / 100} <= mine.keys()
        assert all(counts[ip] >= total / 100 - total / 1000 for ip in mine)


def test_many_addresses_stay_within_the_error(spark):
    """More addresses than a summary tracks, a few of them busy."""
    pick = random.Random(1)
    rows = [(f"ip{pick.randrange(60_000)}" if pick.random() < 0.8 else f"busy{pick.randrange(12)}", "connect", float(pick.randrange(86_400))) for _ in range(150_000)]
    archive = events(spark, rows + [(None, "connect", 5.0), ("x", "connect", None)])
    found = busiest_sources(hourly_summaries(archive), utc_date("hour_start")).withColumnRenamed("period", "day")
    check(found, archive)


def test_job_on_the_archive(spark):
    for scale in ("sf0.001", "odd"):
        folder = tables(scale)
        check(busiest_sources_job(spark, folder), spark.read.parquet(f"{folder}/event_archive.parquet"))
