"""Distinct words of blocks of documents, exchanged between blocks by word.

Work that depends on a word alone is done once per distinct word of the whole
collection: every block lists its distinct words, the words are shuffled
together, and the answers return to the blocks that hold them. A word travels
once per block, not once per occurrence, so frequent words are no hot keys. The
words of a block that go the same way travel as one packed array, and the texts of
a block as compressed rows.

A word here is a run of white space with the text after it, up to the next white
space. Joined again, the words of a text give back the text.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


BLOCK_BITS = 11
LONG_TEXT = 32_768  # bytes

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ALNUM = np.array([chr(c).isalnum() and c < 128 for c in range(256)])
_SYMBOL = np.array([32 < c < 127 and not chr(c).isalnum() for c in range(256)])
# White space outside ASCII, as the big-endian number of its last three UTF-8 bytes.
_WIDE_SPACE = np.array([int.from_bytes(chr(c).encode(), "big") for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)])


@dataclass
class Words:
    """The words of some texts: ``distinct`` ones, and ``codes`` into them in text order.

    Text ``i`` holds ``codes[bounds[i]:bounds[i + 1]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array, wide_space: bool = True, symbols: bool = False) -> Words:
    """Cut texts before every ASCII white space that follows something else.

    ``wide_space`` tells whether white space outside ASCII counts as such, so
    that a run of both kinds is not cut. With ``symbols``, texts are also cut
    where an ASCII symbol follows a letter or digit.
    """
    count = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + count + 1]
    data = texts.buffers()[2]
    if count == 0 or data is None or offsets[0] == offsets[-1]:
        return Words(pa.array([], pa.binary()), np.zeros(0, np.int32), np.zeros(count + 1, np.int64))
    raw = np.frombuffer(data, dtype=np.uint8)[: offsets[-1]]
    space = _SPACE[raw]
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    if wide_space:
        after = np.flatnonzero(cut)
        after = after[(after >= 2) & (raw[after - 1] >= 0x80)]
        two = raw[after - 2].astype(np.int64) << 8 | raw[after - 1]
        three = np.where(after >= 3, raw[after - 3].astype(np.int64), 0) << 16 | two
        cut[after[np.isin(two, _WIDE_SPACE) | np.isin(three, _WIDE_SPACE)]] = False
    if symbols:
        cut[1:] |= _SYMBOL[raw[1:]] & _ALNUM[raw[:-1]]
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    cut[: offsets[0]] = False
    starts = np.flatnonzero(cut)
    edges = np.append(starts, offsets[-1]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(edges), data]).dictionary_encode()
    return Words(words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, offsets))


def in_blocks(docs: DataFrame) -> DataFrame:
    """``(block, doc_id, text)`` with NULL texts empty; neighbours in storage share a block.

    A block holds at most ``2**BLOCK_BITS`` texts. Longer texts form blocks of their own, of
    half as many each time their length doubles, so a block stays below 128 MB unless
    one text alone is longer. ``docs`` must come in the same order each time they are read,
    as tables do.
    """
    text = F.coalesce("text", F.lit(""))
    doublings = F.ceil(F.log2(F.octet_length(text) / F.lit(LONG_TEXT))).cast("int")
    longer = F.least(F.greatest(F.coalesce(doublings, F.lit(0)), F.lit(0)), F.lit(BLOCK_BITS))
    neighbours = F.call_function("shiftright", F.monotonically_increasing_id(), F.lit(BLOCK_BITS) - longer)
    return docs.select((neighbours * (BLOCK_BITS + 1) + longer).alias("block"), "doc_id", text.alias("text"))


def column(table: pa.Table, name: str) -> pa.Array:
    """A column of a group as one array."""
    joined = table.column(name).combine_chunks()
    return joined.chunk(0) if isinstance(joined, pa.ChunkedArray) else joined


def _packed_rows(batch: pa.RecordBatch, level: int = 6) -> bytes:
    """Rows as compressed bytes."""
    sink = pa.BufferOutputStream()
    codec = pa.Codec("zstd", compression_level=level)
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=codec)) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _packed(array: pa.Array) -> bytes:
    """An array as compressed bytes."""
    return _packed_rows(pa.record_batch([array], ["_"]))


def _unpacked_rows(packed: pa.Array) -> list[pa.RecordBatch]:
    return [pa.ipc.open_stream(part.as_buffer()).read_next_batch() for part in packed]


def _unpacked(table: pa.Table, name: str) -> list[pa.Array]:
    return [rows.column(0) for rows in _unpacked_rows(column(table, name))]


def packed_blocks(blocks: DataFrame, level: int = 6) -> DataFrame:
    """``(block, part, rows)``: the rows of each block in compressed parts, numbered in order.

    A higher ``level`` makes them smaller and takes longer.
    """

    def compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, batch in enumerate(batches):
            if not batch.num_rows:
                continue
            # Longer texts lie between those of other blocks.
            order = np.argsort(batch.column("block").to_numpy(), kind="stable")
            batch = batch.take(pa.array(order))
            used, starts = np.unique(batch.column("block").to_numpy(), return_index=True)
            ends = np.append(starts, batch.num_rows)[1:]
            rows = batch.drop_columns(["block"])
            packed = [_packed_rows(rows.slice(start, end - start), level) for start, end in zip(starts.tolist(), ends.tolist())]
            yield pa.record_batch(
                [pa.array(used), pa.array(np.full(len(used), part)), pa.array(packed, pa.binary())], ["block", "part", "rows"]
            )

    return blocks.mapInArrow(compressed, "block long, part long, rows binary")


def unpacked_block(table: pa.Table) -> pa.Table:
    """The rows of a packed block, in the order they had in storage."""
    rows = pa.Table.from_batches(_unpacked_rows(column(table.sort_by("part"), "rows")))
    return rows.add_column(0, "block", pa.array(np.full(len(rows), table.column("block")[0].as_py())))


def _slices(words: pa.Array, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The slices that words belong to, where each begins in slice order, and that order."""
    owner = np.array([zlib.crc32(word) % count for word in words.to_pylist()], dtype=np.int32)
    order = np.argsort(owner, kind="stable")
    used, starts = np.unique(owner[order], return_index=True)
    return used, starts, order


def with_answers(
    blocks: DataFrame,
    answer: Callable[[list[bytes]], pa.Array],
    combine: Callable[[pa.Table, Words, pa.Array], pa.Table],
    schema: str,
    symbols: bool = False,
) -> DataFrame:
    """Process blocks of documents with an answer for each of their distinct words.

    ``answer`` takes distinct words and gives one value each; every word of the
    collection is asked for once. ``combine`` gets a block's documents, their
    words, and the answers of the distinct ones. ``symbols`` is as in ``split_words``.
    """
    count = 4 * int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = packed_blocks(blocks)

    def sent(table: pa.Table) -> pa.Table:
        words = split_words(column(unpacked_block(table), "text"), symbols=symbols).distinct
        used, starts, order = _slices(words, count)
        parts = [_packed(words.take(pa.array(part))) for part in np.split(order, starts[1:])] if len(used) else []
        block = np.full(len(used), table.column("block")[0].as_py())
        return pa.table({"block": block, "slice": used, "words": pa.array(parts, pa.binary())})

    def answered(table: pa.Table) -> pa.Table:
        parts = _unpacked(table, "words")
        words = pa.concat_arrays(parts).dictionary_encode()
        answers = answer(words.dictionary.to_pylist()).take(words.indices)
        starts = np.cumsum([0, *map(len, parts)])
        packed = [_packed(answers.slice(start, len(part))) for start, part in zip(starts, parts)]
        return pa.table({"block": column(table, "block"), "slice": column(table, "slice"), "answers": pa.array(packed, pa.binary())})

    def combined(table: pa.Table, returned: pa.Table) -> pa.Table:
        docs = unpacked_block(table)
        words = split_words(column(docs, "text"), symbols=symbols)
        if not len(words.distinct):
            return combine(docs, words, answer([]))
        parts = _unpacked(returned.sort_by("slice"), "answers")
        place = np.argsort(_slices(words.distinct, count)[2])
        return combine(docs, words, pa.concat_arrays(parts).take(pa.array(place)))

    listed = blocks.groupBy("block").applyInArrow(sent, "block long, slice int, words binary")
    answers = listed.groupBy("slice").applyInArrow(answered, "block long, slice int, answers binary")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(combined, schema)
