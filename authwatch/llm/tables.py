"""Readers of the text tables, and tables written between the steps of a job."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from authwatch.session import run_dir
from authwatch.sources.tables import read_table


def documents(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "documents")


def written(df: DataFrame, name: str, free: bool = False) -> DataFrame:
    """``df`` written to a fresh folder of the shared work folder and read back.

    Later steps read the files, so a lost executor never repeats the work that
    led to them, and rows keep the ids and order they were written with. Nothing needs
    the shuffle files of that work any more. Spark deletes them when the driver collects its
    garbage; ``free`` asks for that at once, which pays after large shuffles. One
    collection leaves the files of the last write, so there are two.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    if free:
        for _ in range(2):
            spark.sparkContext._jvm.System.gc()
            time.sleep(0.5)
    return spark.read.schema(df.schema).parquet(path)
