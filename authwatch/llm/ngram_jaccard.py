"""Groups of near-duplicate documents by an exact join on shingle sets.

A document's set holds its distinct five-word shingles, over words in lower case
(A-Z only); with fewer words, the whole sequence is its one shingle. Two
documents link when their sets' Jaccard similarity is at least 75 %.

1. Shingles are counted over all documents, in slices of the hash range. A
   document of whose shingles over a quarter occur nowhere else links with
   nothing. Of the others, any linked pair shares one of each one's rarest
   quarter of shingles (its prefix).
2. Equal sets become one. Similar sets are put into groups of bounded size and
   compared within them; what links there is a component.
3. The token-group matrix lists the groups that hold each prefix shingle. Two
   groups that share one are compared if they can still join components: the
   overlap of a set with the other group's union bounds its overlap with every
   member, and only groups that reach the bound are opened.

Copies are never expanded into pairs. Documents without words (or a NULL text)
have an empty set and link with nothing. Repeated rows are copies of each other.
Columns other than ``doc_id`` and ``text`` pass through ``one_of_each``.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authwatch.llm.components import components
from authwatch.llm.shingles import with_counts
from authwatch.llm.tables import documents, written
from authwatch.llm.words import column

PERCENT = 75
GROUP = 64  # sets in a group


def _least_overlap(size: int) -> int:
    """Shingles that a set of ``size`` shares at least with any set it links with."""
    return -(-PERCENT * size // 100)


def _with_prefixes(docs: DataFrame) -> DataFrame:
    """Per document: set size, and for possible members of a link the set, its key and its prefix."""

    def chosen(table: pa.Table, texts: list[np.ndarray], counts: list[np.ndarray]) -> pa.Table:
        sizes, keys, members, prefixes = [], [], [], []
        for text, count in zip(texts, counts):
            one, first = np.unique(text, return_index=True)
            count, spare = count[first], len(one) - _least_overlap(len(one))
            possible = len(one) > 0 and np.count_nonzero(count == 1) <= spare
            sizes.append(len(one))
            keys.append(hashlib.blake2b(one.tobytes(), digest_size=16).digest() if possible else None)
            members.append(one.tobytes() if possible else None)
            rarest = np.lexsort((one, count))[: spare + 1] if possible else []
            prefixes.append(one[rarest][count[rarest] > 1].view(np.int64) if possible else None)
        return pa.table(
            {
                "doc_id": column(table, "doc_id"),
                "n_shingles": pa.array(sizes, pa.int64()),
                "id": pa.array(keys, pa.binary()),
                "members": pa.array(members, pa.binary()),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            }
        )

    return with_counts(docs, chosen, "doc_id long, n_shingles long, id binary, members binary, prefix array<long>")


def links_between(left: list[tuple[bytes, np.ndarray]], right: list[tuple[bytes, np.ndarray]] | None) -> list[tuple[bytes, bytes]]:
    """Linked sets within a group, or between two groups; enough of them to connect all that link."""
    other = left if right is None else right
    union, place = np.unique(np.concatenate([s for _, s in other]), return_inverse=True)
    holders = np.repeat(np.arange(len(other)), [len(s) for _, s in other])
    order = np.argsort(place, kind="stable")
    starts = np.append(np.searchsorted(place[order], np.arange(len(union))), len(place))
    sizes = np.array([len(s) for _, s in other])
    root = {key: key for key, _ in [*left, *other]}

    def top(key: bytes) -> bytes:
        while root[key] != key:
            root[key] = key = root[root[key]]
        return key

    found = []
    for i, (key, one) in enumerate(left):
        at = np.minimum(np.searchsorted(union, one), len(union) - 1)
        at = at[union[at] == one]
        if len(at) < _least_overlap(len(one)):  # no member can share enough
            continue
        lengths = starts[at + 1] - starts[at]
        each = np.arange(lengths.sum()) + np.repeat(starts[at] - (np.cumsum(lengths) - lengths), lengths)
        common = np.bincount(holders[order[each]], minlength=len(other))
        linked = 100 * common >= PERCENT * (len(one) + sizes - common)
        for j in np.flatnonzero(linked):
            a, b = top(key), top(other[j][0])
            if (right is not None or j > i) and a != b:
                root[max(a, b)] = min(a, b)
                found.append((key, other[j][0]))
    return found


def _members(ids: list[bytes], sets: list[bytes]) -> list[tuple[bytes, np.ndarray]]:
    return [(key, np.frombuffer(one, np.uint64)) for key, one in zip(ids, sets)]


def _link_table(found: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([pair[k] for pair in found], pa.binary()) for k in (0, 1)], ["a", "b"])


def _grouped(sets: DataFrame, family: list[str]) -> DataFrame:
    """``sets`` with ``group``: rows alike in ``family``, dealt into groups of about ``GROUP``."""
    sizes = sets.groupBy(*family).agg(F.ceil(F.count("*") / GROUP).alias("_parts"))
    part = F.pmod(F.xxhash64("id"), F.col("_parts"))
    return sets.join(sizes, family).withColumn("group", F.xxhash64(*family, part)).drop("_parts")


def linked_sets(sets: DataFrame) -> DataFrame:
    """``(id, component)`` for sets that link with another; ``sets`` are distinct (id, members, prefix)."""

    def within(table: pa.Table) -> pa.Table:
        found = links_between(_members(column(table, "id").to_pylist(), column(table, "members").to_pylist()), None)
        return pa.Table.from_batches([_link_table(found)])

    def between(batches):
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                found += links_between(_members(row["ids"], row["sets"]), _members(row["other_ids"], row["other_sets"]))
            yield _link_table(found)

    # The most widely shared prefix shingle is the one that a family has in common.
    postings = sets.select("id", F.explode("prefix").alias("shingle"))
    spread = postings.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    family = postings.join(spread, "shingle").groupBy("id").agg(F.max(F.struct("n", "shingle")).alias("most"))
    sets = written(_grouped(sets.join(family.select("id", F.col("most.shingle").alias("family")), "id"), ["family"]), "set-groups")
    near = written(sets.select("group", "id", "members").groupBy("group").applyInArrow(within, "a binary, b binary"), "near-links")

    # Large components get groups of their own; whatever is left shares groups.
    joined = components(near)
    large = joined.groupBy("component").agg(F.count("*").alias("n")).where(F.col("n") >= GROUP // 2)
    label = joined.join(large, "component").select("id", "component")
    sets = sets.drop("group").join(label, "id", "left").withColumn("component", F.coalesce("component", F.lit(b"")))
    sets = written(_grouped(sets, ["family", "component"]), "set-groups")
    matrix = written(sets.select("group", "component", F.explode("prefix").alias("shingle")).distinct(), "shingle-groups")
    other = matrix.select("shingle", F.col("group").alias("other"), F.col("component").alias("other_component"))
    apart = (F.col("component") != F.col("other_component")) | (F.col("component") == F.lit(b""))
    pairs = matrix.join(other, "shingle").where((F.col("group") < F.col("other")) & apart).select("group", "other").distinct()
    groups = sets.groupBy("group").agg(F.collect_list("id").alias("ids"), F.collect_list("members").alias("sets"))
    groups = written(groups, "set-groups")
    opened = pairs.join(groups, "group").join(groups.toDF("other", "other_ids", "other_sets"), "other").drop("group", "other")
    far = opened.mapInArrow(between, "a binary, b binary")
    within_mixed = sets.where(F.col("component") == F.lit(b"")).select("group", "id", "members")
    mixed = within_mixed.groupBy("group").applyInArrow(within, "a binary, b binary")
    return components(near.unionByName(far).unionByName(mixed))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: the smallest ``doc_id`` that links reach."""
    sized = written(_with_prefixes(docs), "shingle-sets", free=True)
    possible = sized.where("id is not null").groupBy("id")
    copies = possible.agg(F.min("doc_id").alias("first"), F.any_value("members").alias("members"), F.any_value("prefix").alias("prefix"))
    copies = written(copies, "distinct-sets")
    linked = linked_sets(copies.drop("first"))
    named = copies.select("id", "first").join(linked, "id", "left").withColumn("component", F.coalesce("component", "id"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    found = named.join(smallest, "component").select("id", "component_id")
    joined = sized.select("doc_id", "n_shingles", "id").join(found, "id", "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without those that a linked document with a smaller ``doc_id`` stands for.

    Rows without a ``doc_id`` stay; of repeated rows, all stay or none.
    """
    extra = near_duplicates(docs).where(F.col("component_id") < F.col("doc_id")).select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti")


def document_groups(spark, location: str) -> DataFrame:
    """All documents with the group of near duplicates that each belongs to."""
    return near_duplicates(documents(spark, location))
