"""Byte-level BPE encoding and decoding of documents.

Documents are cut into words; each distinct word of the whole collection is
encoded once, and its ids return to every position the word holds. A word starts
at white space, or at a symbol after a letter or digit. No match of the split
pattern reaches over such a place, so the words' ids in order are the text's.

Decoding looks ids up in the table of token bytes, which the vocabulary bounds.

NULL and empty texts have no ids and decode to no bytes. Repeated rows are
encoded each. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authwatch.llm.tables import documents
from authwatch.llm.words import Words, column, in_blocks, with_answers

RANKS = "byte_bpe_50k.tiktoken"
# How a text is split before merging: contractions, letters, numbers, other
# symbols (each with an optional space before it), and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _ranks(data: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


@lru_cache(maxsize=2)
def _encoding(data: bytes):
    import tiktoken

    return tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=_ranks(data), special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(data: bytes) -> pa.Array:
    """The bytes of each token, at the place of its id."""
    ranks = _ranks(data)
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return pa.array(table, pa.binary())


def _decoded(ids: pa.ListArray, data: bytes) -> pa.Array:
    """The bytes that lists of ids stand for: those of all tokens in a row, cut where the lists end."""
    first, last = ids.offsets[0].as_py(), ids.offsets[-1].as_py()
    tokens = _token_bytes(data).take(ids.values.slice(first, last - first))
    ends = np.frombuffer(tokens.buffers()[1], np.int32)[: len(tokens) + 1]
    cuts = np.ascontiguousarray(ends[ids.offsets.to_numpy() - first])
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(cuts), tokens.buffers()[2]])


def _assembled(docs: pa.Table, words: Words, ids: pa.Array) -> pa.Table:
    """Lay the words' ids out in text order."""
    flat = ids.flatten().to_numpy()
    lengths = ids.value_lengths().to_numpy()
    first = np.cumsum(lengths, dtype=np.int32) - lengths
    each = lengths[words.codes]
    ends = np.cumsum(each, dtype=np.int32)
    places = np.repeat(first[words.codes] - (ends - each), each)
    places += np.arange(len(places), dtype=np.int32)
    bounds = np.append(np.int32(0), ends)[words.bounds]
    return pa.table({"doc_id": column(docs, "doc_id"), "ids": pa.ListArray.from_arrays(bounds, flat[places])})


def encode(docs: DataFrame, ranks: bytes, decoded: bool = False) -> DataFrame:
    """``(doc_id, ids)`` by the contents of a file of token ranks.

    With ``decoded``, the ids are decoded again in the same step, as ``decode`` does.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def word_ids(words: list[bytes]) -> pa.Array:
        # A block without words asks for nothing and needs no vocabulary.
        encoding = _encoding(shared.value) if words else None
        return pa.array([encoding.encode_ordinary(w.decode()) for w in words], pa.list_(pa.int32()))

    def combine(docs: pa.Table, words: Words, ids: pa.Array) -> pa.Table:
        out = _assembled(docs, words, ids)
        return out.append_column("decoded", _decoded(column(out, "ids"), shared.value)) if decoded else out

    schema = "doc_id long, ids array<int>" + (", decoded binary" if decoded else "")
    return with_answers(in_blocks(docs), word_ids, combine, schema, symbols=True)


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes its ``ids`` stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, _decoded(batch.column("ids"), shared.value)], [*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes)
    return encoded.mapInArrow(added, f"{fields}, decoded binary")


def read_ranks(tokenizers: str | None = None) -> bytes:
    """The rank file in a folder of tokenizers, by default TOKENIZER_DIR."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return file.read()


def digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Length and checksum of each document's ids, and the checksum of their decoded bytes."""
    both = encode(docs, ranks, decoded=True)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_encodings(spark, location: str, tokenizers: str | None = None) -> DataFrame:
    """All documents encoded and decoded again."""
    return digests(documents(spark, location), read_ranks(tokenizers))
