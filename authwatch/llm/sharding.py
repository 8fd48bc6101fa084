"""Reproducible shuffle of documents into equal shards.

Every row gets a global number from 0 to N-1. A Feistel network, applied again
while its result falls outside that range (cycle walking), permutes the numbers
without any table, so the shard and slot of a row follow from its number, N and
a seed. Shard counts differ by at most one and slots have no gaps.

Rows are numbered in the order of a hash of (doc_id, size, checksum), so the
same rows get the same shards however the input is split. Equal rows are
counted before they are numbered and take a run of numbers together; NULL texts
count as empty. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authwatch.llm.tables import documents, written

BUCKETS = 4096
ROUNDS = 4
# Walking leaves the range [0, N) with a chance below 2/sqrt(N) per step.
WALK = 32


def permuted(number: Column, total: Column, seed: int) -> Column:
    """Where a seeded permutation of ``[0, total)`` sends ``number``."""
    side = F.ceil(F.sqrt(total.cast("double"))).cast("long")

    def once(value: Column) -> Column:
        start = F.struct(((value - value % side) / side).cast("long").alias("l"), (value % side).alias("r"))
        mixed = F.aggregate(
            F.sequence(F.lit(1), F.lit(ROUNDS)),
            start,
            lambda x, k: F.struct(x["r"].alias("l"), F.pmod(x["l"] + F.pmod(F.xxhash64(x["r"], k, F.lit(seed)), side), side).alias("r")),
            lambda x: x["l"] * side + x["r"],
        )
        return mixed

    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(WALK)),
        once(number),
        lambda value, _: F.when(value < total, value).otherwise(once(value)),
    )
    return F.transform(
        F.array(walked),
        lambda v: F.when(v < total, v).otherwise(F.raise_error(F.lit("permutation left its range")).cast("long")),
    )[0]


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with ``number``, a gapless global row number, and ``total``.

    Equal rows are counted first, so a row that repeats without limit still
    reaches the window once. The offsets of the hash buckets are one small
    table of at most ``BUCKETS`` rows.
    """
    keys = rows.columns
    bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS))
    counted = written(rows.groupBy(*keys).agg(F.count("*").alias("_n")).withColumn("_bucket", bucket), "row-counts")
    sizes = counted.groupBy("_bucket").agg(F.sum("_n").alias("_size"))
    every = Window.partitionBy(F.lit(0))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_size").over(every.orderBy("_bucket")) - F.col("_size")).alias("_offset"),
        F.sum("_size").over(every).alias("total"),
    )
    before = Window.partitionBy("_bucket").orderBy(*keys)
    start = F.sum("_n").over(before) - F.col("_n") + F.col("_offset")
    placed = counted.join(F.broadcast(offsets), "_bucket").withColumn("_start", start)
    numbers = F.explode(F.sequence(F.col("_start"), F.col("_start") + F.col("_n") - 1))
    return placed.select(*keys, "total", numbers.alias("number"))


def sharded(docs: DataFrame, shards: int = 16, seed: int = 20) -> DataFrame:
    """Per document: its size, text checksum, shard and gapless slot in the shard."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    placed = numbered(rows).withColumn("place", permuted(F.col("number"), F.col("total"), seed))
    shard = F.col("place") % shards
    return placed.select(
        *rows.columns,
        shard.cast("int").alias("shard"),
        ((F.col("place") - shard) / shards).cast("long").alias("slot"),
    )


def document_shards(spark, location: str) -> DataFrame:
    """All documents in sixteen shards whose row counts differ by at most one."""
    return sharded(documents(spark, location)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
