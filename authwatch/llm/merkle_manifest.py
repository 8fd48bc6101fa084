"""A Merkle tree over a collection, and proofs that a document belongs to it.

The leaves are digests of whole rows. The leaves of a language form a tree in the
order of ``doc_id``, and the roots of the languages, in order, another one above them.
A node is the digest of its two children, or of one where a level ends with a single node.

The tree is stored as records from a digest to what lies below it. A record spans
some levels: it lists the nodes at its lower end, and those between follow from them.
Proofs are read from the root down. A record is opened once for all requests that pass through
it, the digits of a leaf's number choose the way, and the nodes beside the way are
collected. Turned around, they prove the leaf from the bottom up.

NULL values and languages are values of their own, so they are proven like others. Equal rows
have equal leaves and each a place in the tree. An empty collection has no root and no
proofs. Columns other than the five of a leaf are ignored unless they are asked for.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authwatch.llm.tables import written

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Tree levels that one record spans; it lists at most 2**LEVELS nodes.
LEVELS = 8
PATH = T.ArrayType(T.StructType([T.StructField("sibling", T.StringType()), T.StructField("left", T.BooleanType())]))


def leaf(*fields: str) -> Column:
    """Digest of a row: each field with its length in bytes before it, ``-`` for NULL."""

    def value(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(value, fields or FIELDS)), 256)


def folded(leaf: str, proof: str = "proof") -> Column:
    """The root that a leaf and its proof lead to."""

    def up(node: Column, step: Column) -> Column:
        sibling = F.coalesce(step["sibling"], F.lit(""))
        return F.sha2(F.when(step["left"], F.concat(sibling, node)).otherwise(F.concat(node, sibling)), 256)

    return F.aggregate(proof, F.col(leaf), up)


def _up(nodes: list[str]) -> list[str]:
    return [hashlib.sha256("".join(nodes[i : i + 2]).encode()).hexdigest() for i in range(0, len(nodes), 2)]


def _between(nodes: list[str], levels: int) -> list[list[str]]:
    """The nodes of a record by level, from its lower end up to just below its own digest."""
    rows = [nodes]
    for _ in range(levels - 1):
        rows.append(_up(rows[-1]))
    return rows


def _record(nodes: pa.Table, span: int) -> pa.Table:
    """The record above the nodes of one group. The top of a tree ends where one node is left."""
    below = nodes.sort_by("number")
    digests = below["digest"].to_pylist()
    tree, number, total = (below[name][0].as_py() for name in ("tree", "number", "total"))
    levels = min(span, (total - 1).bit_length())
    digest = _up(_between(digests, levels)[-1])[0]
    row = {"tree": tree, "number": number >> span, "total": -(-total >> span), "digest": digest, "levels": levels, "children": digests}
    return pa.Table.from_pylist([row], _RECORD)


_RECORD = pa.schema(
    [("tree", pa.int64()), ("number", pa.int64()), ("total", pa.int64()), ("digest", pa.string()), ("levels", pa.int32()), ("children", pa.list_(pa.string()))]
)
_RECORD_DDL = "tree long, number long, total long, digest string, levels int, children array<string>"


def grown(nodes: DataFrame, span: int = LEVELS) -> tuple[list[DataFrame], DataFrame]:
    """Records above ``nodes`` (tree, number, total, digest), bottom first, and each tree's top.

    ``tops`` holds (tree, digest, height), the height being the number of records above a leaf.
    """
    stored, tops = [], [nodes.where("total = 1").select("tree", "digest", F.lit(0).alias("height"))]
    nodes = nodes.where("total > 1").select("tree", "number", "total", "digest")
    while not nodes.isEmpty():
        groups = nodes.groupBy("tree", F.shiftright("number", span))
        above = groups.applyInArrow(lambda group: _record(group, span), _RECORD_DDL)
        records = written(above, "merkle")
        stored.append(records)
        tops.append(records.where("total = 1").select("tree", "digest", F.lit(len(stored)).alias("height")))
        nodes = records.where("total > 1").select("tree", "number", "total", "digest")
    return stored, reduce(DataFrame.unionByName, tops)


def _opened(wanted: pa.Table, record: pa.Table, span: int) -> pa.Table:
    """Follow the last digit of each wanted node through the record above it.

    The nodes beside the way come before the path that led to the record.
    """
    wanted = wanted.drop_columns(["_record"]).slice(0, wanted.num_rows if record.num_rows else 0)
    siblings, left, digests, top = [], [], [], None
    if wanted.num_rows:
        above = record.to_pylist()[0]
        top, path, rows = above["top"], above["path"], _between(above["children"], above["levels"])
        for number in wanted["number"].to_pylist():
            at = number % (1 << span)
            digests.append(rows[0][at])
            for nodes in rows:
                siblings.append(nodes[at ^ 1] if at ^ 1 < len(nodes) else None)
                left.append(at & 1 == 1)
                at >>= 1
            siblings.extend(step["sibling"] for step in path)
            left.extend(step["left"] for step in path)
    steps = pa.StructArray.from_arrays([pa.array(siblings, pa.string()), pa.array(left, pa.bool_())], ["sibling", "left"])
    each = len(steps) // max(1, wanted.num_rows)
    paths = pa.ListArray.from_arrays(pa.array(range(0, len(steps) + 1, each or 1), pa.int32()), steps)
    found = {"digest": pa.array(digests, pa.string()), "top": pa.array([top] * len(digests), pa.string()), "path": paths}
    for name, values in found.items():
        wanted = wanted.append_column(name, values)
    return wanted


def descended(records: Sequence[DataFrame], starts: DataFrame, leaves: DataFrame, span: int = LEVELS) -> DataFrame:
    """``leaves`` (tree, number, and more) with their ``digest``, the ``top`` of their tree and the ``path`` up.

    ``starts`` are the tops of the trees (tree, digest, height) with the path above them.
    """
    wanted = [leaves]
    for _ in records[1:]:
        wanted.append(wanted[-1].select("tree", F.shiftright("number", span).alias("number")).distinct())
    reached = None
    for height in range(len(records), 0, -1):
        here = starts.where(F.col("height") == height).select(
            "tree", F.lit(0).cast("long").alias("number"), "digest", F.col("digest").alias("top"), "path"
        )
        reached = here if reached is None else reached.unionByName(here)
        opened = reached.join(records[height - 1].select("digest", "levels", "children").dropDuplicates(["digest"]), "digest")
        below = wanted[height - 1]
        schema = T.StructType([*below.schema.fields, T.StructField("digest", T.StringType()), T.StructField("top", T.StringType()), T.StructField("path", PATH)])
        asked = below.withColumn("_record", F.shiftright("number", span)).groupBy("tree", "_record")
        # Both sides may come from the same tables, so one gets names of its own.
        opened = opened.toDF(*[f"{name}_" if name in ("tree", "number") else name for name in opened.columns])
        reached = asked.cogroup(opened.groupBy("tree_", "number_")).applyInArrow(lambda below, above: _opened(below, above, span), schema)
    alone = starts.where("height = 0").select("tree", "digest", F.col("digest").alias("top"), "path")
    alone = leaves.join(alone, "tree").select(*leaves.columns, "digest", "top", "path")
    return alone if reached is None else reached.unionByName(alone)


def _placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their ``tree``, one per language from 0, their ``number`` in it and its ``total``.

    Ranges of sorted rows are numbered each by itself. Where the numbers of a range begin follows
    from the sizes of those before it, one row per range and language.
    """
    order = ["lang", "doc_id", "leaf"]
    ranges = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges = written(ranges.withColumn("range", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()), "merkle-leaves")
    sizes = ranges.groupBy("lang", "range").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    language = Window.partitionBy("lang")
    earlier = F.sum("n").over(language.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    begins = sizes.select(
        F.col("lang").alias("_lang"),
        F.col("range").alias("_range"),
        (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(language).alias("total"),
        (F.dense_rank().over(Window.partitionBy(F.lit(0)).orderBy("lang")) - 1).cast("long").alias("tree"),
    )
    same = F.col("lang").eqNullSafe(F.col("_lang")) & (F.col("range") == F.col("_range"))
    return ranges.join(begins, same).select("tree", (F.col("place") + F.col("shift")).alias("number"), "total", "leaf", "row")


def proofs(docs: DataFrame, keep: Sequence[str] = (), span: int = LEVELS) -> DataFrame:
    """Per row its ``leaf``, the ``subroot`` of its language, the ``root`` and the ``proof`` up to it.

    ``keep`` names columns that come along. A proof lists the nodes beside the way from the leaf up,
    NULL where there is none, and whether each stands on the left. Stored records span ``span`` levels.
    """
    row = F.struct("doc_id", *keep).alias("row")
    leaves = written(_placed(docs.select("lang", "doc_id", leaf().alias("leaf"), row)), "merkle-places")
    records, tops = grown(leaves.withColumnRenamed("leaf", "digest"), span)
    tops = written(tops, "merkle-tops")
    languages = tops.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("number"), F.lit(tops.count()).alias("total"), "digest")
    upper, top = grown(languages, span)
    root = top.withColumn("path", F.array().cast(PATH))
    ways = descended(upper, root, languages.select("tree", "number"), span).select(F.col("number").alias("tree"), "path", F.col("top").alias("root"))
    starts = tops.join(ways, "tree")
    proven = descended(records, starts, leaves.select("tree", "number", "leaf", "row"), span)
    roots = [r.digest for r in top.select("digest").take(1)]
    return proven.select(
        "row.*", "leaf", F.col("top").alias("subroot"), F.lit(roots[0] if roots else None).cast("string").alias("root"), F.col("path").alias("proof")
    )
