"""Serving tables, the event archive and the blocklist as DataFrames.

Tables live either as Parquet folders (``<location>/<name>.parquet``) or in a
database reached over JDBC. Readers return lazy DataFrames so that range
filters and column pruning reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """One table of a Parquet table folder."""
    return spark.read.parquet(table_path(location, name))


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A serving table over JDBC; filters on its columns are pushed to the database.

    With ``partition_column`` (``id`` or a timestamp) the scan is split into
    ``num_partitions`` parallel range queries instead of one connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load()


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The decoded-event archive, flat or partitioned by ``event_date``."""
    return spark.read.parquet(path)


def blocked_addresses(blocklist: DataFrame) -> DataFrame:
    """Distinct listed address texts; an address on several lists appears once."""
    return blocklist.select("ip").where(F.col("ip").isNotNull()).distinct()
