"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authwatch.llm.tables import written

AT_ONCE = 100_000  # links that a task joins in memory


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of a task as stars around the smallest id of what they join, ``AT_ONCE`` links at a time."""
    root = {}

    def top(one):
        while root[one] != one:
            root[one] = one = root[root[one]]
        return one

    def stars(kind: pa.DataType) -> pa.RecordBatch:
        found = [(one, top(one)) for one in root]
        found = [(one, least) for one, least in found if one != least]
        return pa.RecordBatch.from_arrays([pa.array([pair[k] for pair in found], kind) for k in (0, 1)], ["u", "v"])

    links, kind = 0, None
    for batch in batches:
        kind = batch.schema.field(0).type
        for one, other in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            root.setdefault(one, one)
            root.setdefault(other, other)
            one, other = top(one), top(other)
            if one != other:
                root[max(one, other)] = min(one, other)
        links += batch.num_rows
        if links >= AT_ONCE:
            yield stars(kind)
            root.clear()
            links = 0
    if root:
        yield stars(kind)


def _stars(links: DataFrame) -> DataFrame:
    """What ``_joined`` makes of written links, with about ``AT_ONCE`` of them or more in a task."""
    tasks = links.count() // AT_ONCE + 1
    return written(links.coalesce(tasks).mapInArrow(_joined, links.schema), "links")


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for all ends of ``links`` (a, b); the component is its smallest id.

    Each task joins the links it reads. Then links are turned towards ever smaller
    neighbours until every component is a star around its smallest id. A step shuffles each
    link a constant number of times, however many links one id has. Ids can be of any ordered type.
    """
    edges = _stars(written(links.where("a <> b").select(F.col("a").alias("u"), F.col("b").alias("v")), "links"))
    while True:
        # In a star, the centre has no smaller neighbour and the others have only the centre.
        ends = edges.unionByName(edges.select(F.col("v").alias("u"), "v"))
        centres = written(ends.groupBy("u").agg(F.min("v").alias("low"), F.max("v").alias("high")), "centres")
        if centres.where("low <> high").isEmpty():
            return centres.select(F.col("u").alias("id"), F.col("low").alias("component"))
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = _stars(written(small.unionByName(least.select("u", F.col("m").alias("v"))), "links"))
