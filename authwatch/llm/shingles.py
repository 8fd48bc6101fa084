"""Word shingles of documents, and how many documents hold each.

Words are maximal runs of characters other than ASCII white space, in lower case
(A-Z only). A text with fewer words than a shingle has the whole sequence as its
one shingle; a text without words has none.

Counting all shingles of a collection shuffles them as packed arrays: each block
of documents sends its distinct shingles in slices of the hash range, and each
slice returns the counts in the same order. A frequent shingle is sent once per
block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from authwatch.llm.words import column, in_blocks, packed_blocks, split_words, unpacked_block

SHINGLE = 5
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _word_hashes(words: pa.Array) -> np.ndarray:
    """A hash of each word without its white space, in lower case; 0 if nothing is left."""
    if not len(words):
        return np.zeros(0, np.uint64)
    edges = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].tolist()
    raw = words.buffers()[2].to_pybytes().lower()
    digests = b"".join([xxhash.xxh3_64_digest(raw[start:end].strip()) for start, end in zip(edges[:-1], edges[1:])])
    hashes = np.frombuffer(digests, ">u8").astype(np.uint64)
    return np.where(hashes == xxhash.xxh3_64_intdigest(b""), np.uint64(0), hashes | np.uint64(1))


def _runs(text: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words; without words there is none."""
    runs = np.full(max(len(text) - length + 1, 0) if length else 0, length, dtype=np.uint64)
    for k in range(length):
        runs ^= text[k : k + len(runs)]
        runs *= FACTOR
        runs ^= runs >> np.uint64(29)
    return runs


def shingles(texts: pa.Array) -> list[np.ndarray]:
    """The shingle hashes of each text, in text order."""
    words = split_words(texts, wide_space=False)
    hashes = _word_hashes(words.distinct)
    text = hashes[words.codes]
    kept = text > 0
    bounds = np.append(0, np.cumsum(kept))[words.bounds]
    text = text[kept]
    # Runs that reach into the next text are left out below.
    runs = _runs(text, SHINGLE)
    found = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        length = end - start
        found.append(runs[start : end - SHINGLE + 1] if length >= SHINGLE else _runs(text[start:end], length))
    return found


def _counted(blocks: DataFrame, slices: int) -> DataFrame:
    """``(block, slice, counts)``: documents per shingle, in the order of the block's shingles."""

    def sliced(table: pa.Table) -> pa.Table:
        found = shingles(column(unpacked_block(table), "text"))
        distinct, counts = np.unique(np.concatenate([np.unique(one) for one in found]), return_counts=True)
        owner = (distinct >> np.uint64(32)) % np.uint64(slices)
        order = np.argsort(owner, kind="stable")
        used, starts = np.unique(owner[order], return_index=True)
        # The slice and 32 bits stand for a shingle here; a chance match only raises a count.
        low, counts = distinct.astype(np.uint32)[order], np.minimum(counts, 65535).astype(np.uint16)[order]
        ends = np.append(starts, len(low))[1:]
        return pa.table(
            {
                "block": np.full(len(used), table.column("block")[0].as_py()),
                "slice": used.astype(np.int32),
                "shingles": pa.array([low[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                "counts": pa.array([counts[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
            }
        )

    def summed(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(b, np.uint32) for b in column(table, "shingles").to_pylist()]
        counts = np.concatenate([np.frombuffer(b, np.uint16) for b in column(table, "counts").to_pylist()])
        _, place = np.unique(np.concatenate(parts), return_inverse=True)
        total = np.minimum(np.bincount(place, weights=counts), 65535).astype(np.uint16)[place]
        cuts = np.cumsum([len(p) for p in parts])[:-1]
        return pa.table(
            {"block": column(table, "block"), "slice": column(table, "slice"), "counts": pa.array([c.tobytes() for c in np.split(total, cuts)], pa.binary())}
        )

    listed = blocks.groupBy("block").applyInArrow(sliced, "block long, slice int, shingles binary, counts binary")
    return listed.groupBy("slice").applyInArrow(summed, "block long, slice int, counts binary")


def with_counts(docs: DataFrame, combine: Callable[[pa.Table, list[np.ndarray], list[np.ndarray]], pa.Table], schema: str) -> DataFrame:
    """Process documents together with their shingles' document counts.

    ``combine`` gets a block's documents with their ``block``, and for each of them its shingles in
    text order and their counts. Counts stop at 65535.
    """
    slices = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = packed_blocks(in_blocks(docs), level=1)

    def combined(table: pa.Table, counted: pa.Table) -> pa.Table:
        table = unpacked_block(table)
        found = shingles(column(table, "text"))
        distinct, place = np.unique(np.concatenate(found), return_inverse=True)
        owner = (distinct >> np.uint64(32)) % np.uint64(slices)
        in_order = sorted(zip(column(counted, "slice").to_pylist(), column(counted, "counts").to_pylist()))
        total = np.zeros(len(distinct), dtype=np.int64)
        total[np.argsort(owner, kind="stable")] = np.frombuffer(b"".join(c for _, c in in_order), np.uint16)
        return combine(table, found, np.split(total[place], np.cumsum([len(one) for one in found])[:-1]))

    return blocks.groupBy("block").cogroup(_counted(blocks, slices).groupBy("block")).applyInArrow(combined, schema)
