"""An index of the hours of event time that each file of an event archive holds.

A live archive is written in order of arrival. Late events and senders with a wrong
clock stretch the least and greatest event time of nearly every file, so those tell
little about what a file holds. The index lists each hour that occurs in a file
instead, and a replay of a few hours opens only the files that hold some of them.
"""

from __future__ import annotations

from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.functions.columns import ts_literal
from authwatch.session import path_exists


def _hour(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / 3600)


def _path(uri: str) -> str:
    """The path of a file, however its URI is written."""
    return unquote(urlparse(uri).path)


class HourIndex:
    """Rows ``(file, hour)`` in a folder of their own, beside an archive folder.

    Files are never changed once they are in the archive, so each is indexed once. A file
    without any event time has one row with a NULL hour. Only file names reach Spark's driver,
    which lists them for any scan.
    """

    def __init__(self, spark: SparkSession, archive_path: str, index_path: str):
        self.spark = spark
        self.archive_path = archive_path
        self.index_path = index_path

    def _rows(self) -> DataFrame:
        schema = "file string, hour long"
        if not path_exists(self.spark, self.index_path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.index_path)

    def _files(self, archive: DataFrame, paths: list[str]) -> DataFrame:
        """Some files of the archive, with the columns of the whole."""
        if not paths:
            return archive.where(F.lit(False))
        return self.spark.read.schema(archive.schema).option("basePath", self.archive_path).parquet(*paths)

    def refresh(self) -> int:
        """Index the files that came since the last time; returns their number.

        An interrupted refresh can be repeated, and rows that two refreshes add twice do no harm.
        """
        archive = self.spark.read.parquet(self.archive_path)
        known = {_path(row.file) for row in self._rows().select("file").distinct().toLocalIterator()}
        new = [unquote(file) for file in archive.inputFiles() if _path(file) not in known]
        if new:
            hours = self._files(archive, new).select(F.col("_metadata.file_path").alias("file"), _hour(F.col("event_time")).alias("hour"))
            # A file without rows would be asked for again each time, which costs one footer.
            hours.distinct().write.mode("append").parquet(self.index_path)
        return len(new)

    def read(self, start=None, end=None, before_seconds: int = 0) -> DataFrame:
        """The files that can hold events from ``before_seconds`` before ``start`` up to ``end``.

        Both ends count and can be open. Rows outside the range come along with their files.
        Files that are not indexed yet are read too.
        """
        archive = self.spark.read.parquet(self.archive_path)
        inside = F.col("hour").isNotNull()
        if start is not None:
            inside = inside & (F.col("hour") >= _hour(ts_literal(start) - F.expr(f"INTERVAL {before_seconds} SECONDS")))
        if end is not None:
            inside = inside & (F.col("hour") <= _hour(ts_literal(end)))
        files = self._rows().groupBy("file").agg(F.max(inside).alias("wanted"))
        skipped = {_path(row.file) for row in files.where("NOT wanted").select("file").toLocalIterator()}
        return self._files(archive, [unquote(file) for file in archive.inputFiles() if _path(file) not in skipped])
