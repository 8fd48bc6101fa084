"""Streaming queries of the live job and their wiring.

The job runs four queries: the archive and three detectors. The archive query decodes
the topic, and the detectors read what it has written, so each payload is parsed once;
without the archive they decode the topic themselves. Each detector filters to
its own rows before its watermark, so each rule keeps its own watermark (a union of
detectors in one query would share the slowest). Every query has its own checkpoint
folder; restarting with the same folders resumes from the stored offsets and window state.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from authwatch.functions.schema import (
    ALERT_COLUMNS,
    ALERT_KEYS,
    ARCHIVE_COLUMNS,
    COUNT_COLUMNS,
    COUNT_KEYS,
    EVENT_SCHEMA,
    KEYED_ALERTS,
    KEYED_COUNTS,
    MAX_AHEAD_SECONDS,
    WATERMARK_DELAY,
    WINDOW,
)
from authwatch.operators import decode as dec
from authwatch.operators import detect, serving
from authwatch.operators.changelog import latest
from authwatch.operators.rolling import rolling_bursts
from authwatch.session import file_system, path_exists
from authwatch.sources.keyed import KeyedTable
from authwatch.sources.topic import read_topic
from authwatch.streaming.sinks import ChangelogSink, ListedSink, UpsertSink, jdbc_writer


def decoded_stream(raw: DataFrame) -> DataFrame:
    """Kafka-shaped records decoded to events; the broker time is kept as ``broker_time``."""
    return dec.decode(raw.withColumnRenamed("timestamp", "broker_time"), keep=["broker_time"])


def detector_input(events: DataFrame, max_ahead_seconds: int = MAX_AHEAD_SECONDS) -> DataFrame:
    """Rows the detectors count: a known event time at most ``max_ahead_seconds`` past the broker."""
    return dec.timed(events, "broker_time", max_ahead_seconds)


def burst_stream(events: DataFrame, window: str = WINDOW, delay: str = WATERMARK_DELAY) -> DataFrame:
    return detect.burst_alerts(detector_input(events), window=window, watermark=delay)


def blacklist_stream(events: DataFrame, blocklist: DataFrame, window: str = WINDOW, delay: str = WATERMARK_DELAY) -> DataFrame:
    return detect.blacklist_alerts(detector_input(events), blocklist, window=window, watermark=delay)


def counts_stream(events: DataFrame, window: str = WINDOW, delay: str = WATERMARK_DELAY) -> DataFrame:
    return detect.action_counts(detector_input(events), window=window, watermark=delay)


class CheckpointMismatch(RuntimeError):
    """A new checkpoint was pointed at an archive another checkpoint already wrote."""


def guard_archive(spark: SparkSession, archive_path: str, checkpoint: str) -> None:
    """Refuse to start the archive query on a fresh checkpoint over an existing archive.

    The file sink's ``_spark_metadata`` log records batch ids; a new checkpoint
    restarts batch ids at 0 and the sink would silently skip them as already
    written.
    """
    if path_exists(spark, f"{archive_path}/_spark_metadata") and not path_exists(spark, f"{checkpoint}/offsets"):
        raise CheckpointMismatch(
            f"archive {archive_path} already has a sink log but checkpoint {checkpoint} is new; "
            "resume with the original checkpoint or archive to a new folder"
        )


def archived_stream(spark: SparkSession, path: str) -> DataFrame:
    """The decoded events of an archive as a stream, each once.

    The stream follows the log of the archive query, so it never sees files of an unfinished batch.
    """
    fs, folder = file_system(spark, path)
    fs.mkdirs(folder)
    schema = T.StructType([*EVENT_SCHEMA.fields, *(T.StructField(name, T.TimestampType()) for name in ("event_time", "broker_time"))])
    return spark.readStream.schema(schema).parquet(path)


def matched_stream(spark: SparkSession, path: str) -> DataFrame:
    """Events of listed addresses as a stream; each batch of them appears whole."""
    fs, folder = file_system(spark, path)
    fs.mkdirs(folder)
    return spark.readStream.schema("ip string, event_time timestamp").parquet(f"{path}/*")


def start_archive(events: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every decoded row, malformed and late ones included, to Parquet, with its broker time."""
    guard_archive(events.sparkSession, path, checkpoint)
    writer = (
        events.select(*ARCHIVE_COLUMNS, "broker_time")
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .queryName("archive")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_batches(
    name: str,
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Run an update-mode aggregation into a micro-batch sink."""
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


@dataclass
class Layout:
    """Folders of one deployment of the live job."""

    root: str
    archive: str = ""
    alerts: str = ""
    counts: str = ""
    rejected: str = ""
    reports: str = ""
    upserts: str = ""
    count_upserts: str = ""
    matches: str = ""
    rolling: str = ""
    checkpoints: str = ""

    def __post_init__(self):
        r = self.root.rstrip("/")
        self.archive = self.archive or f"{r}/archive"
        self.alerts = self.alerts or f"{r}/serving/alerts"
        self.counts = self.counts or f"{r}/serving/event_counts"
        self.rejected = self.rejected or f"{r}/serving/rejected"
        self.reports = self.reports or f"{r}/serving/batch_reports"
        self.upserts = self.upserts or f"{r}/serving/alerts_by_key"
        self.count_upserts = self.count_upserts or f"{r}/serving/event_counts_by_key"
        self.matches = self.matches or f"{r}/blocklist_matches"
        self.rolling = self.rolling or f"{r}/serving/rolling_bursts"
        self.checkpoints = self.checkpoints or f"{r}/checkpoints"

    def keyed_alerts(self, spark: SparkSession) -> KeyedTable:
        """Alerts by (window, ip, rule), as the job keeps them with ``upsert``."""
        return KeyedTable(spark, self.upserts, ALERT_KEYS, KEYED_ALERTS)

    def keyed_counts(self, spark: SparkSession) -> KeyedTable:
        """Event counts by (window, action), as the job keeps them with ``upsert``."""
        return KeyedTable(spark, self.count_upserts, COUNT_KEYS, KEYED_COUNTS)


@dataclass
class Pipeline:
    """Which queries to run and where their outputs go.

    ``blocklist`` is fixed while the job runs. ``blocklist_path`` names a folder of entries
    (ip, added_at) instead, to which new ones can be added at any time. With ``upsert`` results
    are kept by key; ``reject`` then keeps out rows that break the rules of the serving tables.
    """

    layout: Layout
    blocklist: DataFrame | None = None
    blocklist_path: str | None = None
    archive: bool = True
    burst: bool = True
    blacklist: bool = True
    counts: bool = True
    rolling: bool = False
    upsert: bool = False
    reject: bool = False
    reports: bool = False
    jdbc_url: str | None = None
    jdbc_properties: dict[str, str] | None = None
    sensor: str = "authwatch"
    trigger: dict | None = None
    queries: list[StreamingQuery] = field(default_factory=list)
    _spark: SparkSession | None = field(default=None, repr=False)

    def start(self, raw: DataFrame) -> list[StreamingQuery]:
        """Start the selected queries over a Kafka-shaped record stream."""
        if self.blacklist and self.blocklist is None and self.blocklist_path is None:
            raise ValueError("the blocklist detector needs a blocklist")
        self._spark = raw.sparkSession
        # Forget queries that ended earlier in this session, so that waiting
        # for "any" termination waits for one of these.
        self._spark.streams.resetTerminated()
        events = decoded_stream(raw)
        lay = self.layout
        cp = lay.checkpoints
        started = []
        if self.archive:
            started.append(start_archive(events, lay.archive, f"{cp}/archive", self.trigger))
            events = archived_stream(self._spark, lay.archive)
        alert_writer = count_writer = None
        if self.jdbc_url:
            # The database tables hold the serving columns; it fills id and created_at.
            alert_writer = jdbc_writer(self.jdbc_url, "alerts", ALERT_COLUMNS, self.jdbc_properties)
            count_writer = jdbc_writer(self.jdbc_url, "event_counts", COUNT_COLUMNS, self.jdbc_properties)
        alert_sink_args = dict(
            table_path=lay.alerts,
            columns=ALERT_COLUMNS,
            conform=serving.conform_alerts,
            rejected_path=f"{lay.rejected}/alerts",
            report_path=lay.reports if self.reports else None,
            sensor=self.sensor,
            writer=alert_writer,
        )

        def alert_sink(name: str):
            if self.upsert:
                return UpsertSink(lay.keyed_alerts(self._spark), serving.conform_alerts if self.reject else None, f"{lay.rejected}/alerts/query={name}")
            return ChangelogSink(name, **alert_sink_args, writer_number=["burst", "blacklist"].index(name))

        if self.burst:
            started.append(start_batches("burst", burst_stream(events), alert_sink("burst"), f"{cp}/burst", self.trigger))
        if self.blacklist:
            if self.blocklist_path:
                listed = ListedSink(self.blocklist_path, lay.matches)
                started.append(start_batches("listed", detector_input(events), listed, f"{cp}/listed", self.trigger))
                hits = detect.listed_alerts(matched_stream(self._spark, lay.matches), watermark=WATERMARK_DELAY)
            else:
                hits = blacklist_stream(events, self.blocklist)
            started.append(start_batches("blacklist", hits, alert_sink("blacklist"), f"{cp}/blacklist", self.trigger))
        if self.rolling:
            sink = ChangelogSink("rolling", lay.rolling, ["ip", "started", "ended", "failures", "peak", "severity", "over"], sensor=self.sensor)
            started.append(start_batches("rolling", rolling_bursts(detector_input(events)), sink, f"{cp}/rolling", self.trigger))
        if self.counts:
            if self.upsert:
                table = lay.keyed_counts(self._spark)
                sink = UpsertSink(table, serving.conform_event_counts if self.reject else None, f"{lay.rejected}/event_counts/query=counts")
            else:
                sink = ChangelogSink(
                    "counts",
                    lay.counts,
                    COUNT_COLUMNS,
                    conform=serving.conform_event_counts,
                    rejected_path=f"{lay.rejected}/event_counts",
                    report_path=lay.reports if self.reports else None,
                    sensor=self.sensor,
                    writer=count_writer,
                )
            started.append(start_batches("counts", counts_stream(events), sink, f"{cp}/counts", self.trigger))
        self.queries = started
        return started

    def process_available(self) -> None:
        """Block until every query has processed all input released so far."""
        for q in self.queries:
            q.processAllAvailable()
            if q.exception() is not None:
                raise RuntimeError(f"query {q.name} failed: {q.exception()}")

    def stop(self) -> None:
        for q in self.queries:
            q.stop()

    def await_any(self) -> None:
        """Run until any query ends; then stop the others and re-raise a failure."""
        try:
            if self.queries and self._spark is not None:
                self._spark.streams.awaitAnyTermination()
        finally:
            self.stop()


def run_live(
    spark: SparkSession,
    servers: str,
    topic: str,
    blocklist: DataFrame,
    layout: Layout,
    starting: str = "latest",
    trigger: dict | None = None,
    jdbc_url: str | None = None,
    jdbc_properties: dict[str, str] | None = None,
    max_offsets_per_trigger: int | None = None,
    **options,
) -> None:
    """The whole live job on a Kafka topic; returns when any query stops or fails.

    ``max_offsets_per_trigger`` bounds the records of a micro-batch; ``options``
    are further fields of ``Pipeline``, such as ``upsert``, ``reports`` and ``sensor``.

    With ``jdbc_url`` the alert and count updates are appended to the database
    tables ``alerts`` and ``event_counts``; otherwise to Parquet folders of the
    layout.
    """
    pipeline = Pipeline(
        layout=layout, blocklist=blocklist, trigger=trigger, jdbc_url=jdbc_url, jdbc_properties=jdbc_properties, **options
    )
    pipeline.start(read_topic(spark, servers, topic, starting=starting, max_offsets_per_trigger=max_offsets_per_trigger))
    pipeline.await_any()


def collapse_changelog(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Final state of a changelog folder: the greatest emitted count per key."""
    carry = [c for c in changelog.columns if c not in keys and c not in ("sensor", "batch_id", "created_at")]
    return latest(changelog.drop("created_at"), keys, carry)
