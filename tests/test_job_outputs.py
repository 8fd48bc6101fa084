"""Folders that jobs write beside what they return."""

import pytest
from pyspark.sql import functions as F

from authwatch.functions.schema import COUNT_COLUMNS
from authwatch.operators.decode import decode
from authwatch.plans import archive_jobs, dashboard_jobs, topic_jobs
from authwatch.session import work_dir
from tests.paths import tables


@pytest.mark.parametrize("job", [topic_jobs.conform_alerts, topic_jobs.conform_event_counts])
def test_valid_and_rejected_rows_are_written_apart(spark, tmp_path, job):
    returned = job(spark, tables("sf0.001"), output_path=str(tmp_path / "out"))
    sides = {r.valid: r["count"] for r in returned.groupBy("valid").count().collect()}
    assert sides[True] == spark.read.parquet(str(tmp_path / "out" / "valid=true")).count() > 0
    if False in sides:
        rejected = spark.read.parquet(str(tmp_path / "out" / "valid=false"))
        assert rejected.where("reason is not null").count() == sides[False]


def test_replay_writes_the_counts_of_its_range(spark, tmp_path):
    location, path = tables("sf0.001"), str(tmp_path / "counts")
    archive_jobs.archive_replay_job(spark, location, counts_path=path)
    counts = spark.read.parquet(path)
    timed = spark.read.parquet(f"{location}/event_archive.parquet").where("event_time is not null")
    assert counts.columns == COUNT_COLUMNS and counts.agg(F.sum("count")).first()[0] == timed.count()


def test_every_panel_is_written(spark, tmp_path):
    path = str(tmp_path / "panels")
    assert dashboard_jobs.dashboard_kpis(spark, tables("sf0.001"), output_path=path).count() == 1
    assert spark.read.parquet(f"{path}/top_ips").count() > 0
    assert {p.name for p in (tmp_path / "panels").iterdir()} >= {"kpis", "recent_alerts", "action_share", "alerts_over_time"}


def test_only_json_objects_decode(spark):
    # Deliberately malformed payloads, made up for the test.
    payloads = ["{'ip': '10.0.0.1'}", '{"ip": "10.0.0.1"} tail', '{"ip": "10.0.0.1"}\n']
    raw = spark.createDataFrame([(i, p.encode()) for i, p in enumerate(payloads)], "record_id long, value binary")
    assert {r.record_id: r.ip for r in decode(raw, keep=["record_id"]).collect()} == {0: None, 1: None, 2: "10.0.0.1"}


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(RuntimeError):
        work_dir(Session())
