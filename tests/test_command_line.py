"""Options of the command line and what they start."""

import pytest

from authwatch import __main__ as command
from authwatch.streaming import pipeline
from tests.paths import tables


def test_live_options_reach_the_pipeline(spark, tmp_path, monkeypatch):
    """No broker is contacted: the topic reader and the queries are replaced."""
    seen = {}
    monkeypatch.setattr(command, "build_session", lambda master: spark)
    monkeypatch.setattr(pipeline, "read_topic", lambda spark, servers, topic, **options: seen.update(servers=servers, topic=topic, **options))
    monkeypatch.setattr(pipeline.Pipeline, "start", lambda self, raw: seen.update(pipeline=self))
    monkeypatch.setattr(pipeline.Pipeline, "await_any", lambda self: None)
    folder = tables("sf0.001")
    command.main(["live", "broker:9092", "events", folder, str(tmp_path), "--upsert", "--reports", "--sensor", "north", "--rate", "5000"])
    job = seen["pipeline"]
    assert (seen["servers"], seen["topic"], seen["starting"], seen["max_offsets_per_trigger"]) == ("broker:9092", "events", "latest", 5000)
    assert (job.upsert, job.reports, job.sensor, job.layout.root) == (True, True, "north", str(tmp_path))
    assert job.blocklist.count() > 0


def test_last_hours_need_an_end():
    with pytest.raises(SystemExit):
        command.main(["total_alerts", "folder", "--last-hours", "1"])
