"""Benchmark items that leaked into documents, as exact or edited copies.

Every run of three words of a benchmark item is a seed, so a copy is found by
whichever of them its edits left whole. Where a document holds a seed, a
Smith-Waterman alignment over words scores the passage around it against the whole
item. Common phrases start many searches; those whose passage holds too few of
the item's words to reach ``LEAST_SCORE`` are dropped before the alignment.

Words are compared in lower case without punctuation around them. An item
under three words has no seed and never matches. NULL and empty texts match
nothing; repeated rows are scored each. The benchmark is a query set: it is read
in blocks of ``ITEMS_PER_BLOCK`` items, each compared with all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from authwatch.llm.tables import documents
from authwatch.llm.words import split_words
from authwatch.sources.tables import read_table

RUN = 3
ITEMS_PER_BLOCK = 20_000
LEAST_SCORE = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1
CELLS = 4_000_000  # of alignment matrices held at once
PUNCTUATION = b" \t\n\r\v\f.,;:!?\"'()[]{}*_-"


def _normal(word: bytes) -> bytes:
    return word.strip(PUNCTUATION).lower()


def _runs(ids: np.ndarray) -> np.ndarray:
    """A number for each run of three word ids; ids are below 2**21."""
    return ids[:-2] << 42 | ids[1:-1] << 21 | ids[2:]


@dataclass
class Items:
    """Benchmark items as word ids, with their seeds sorted by number."""

    item_ids: list
    words: list[np.ndarray]
    vocabulary: dict[bytes, int]
    seeds: np.ndarray
    owner: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, rows) -> Items:
        vocabulary: dict[bytes, int] = {}
        ids, words = [], []
        for row in rows:
            found = [w for w in map(_normal, (row.text or "").encode().split()) if w]
            ids.append(row.item_id)
            words.append(np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in found], dtype=np.int64))
        runs = [_runs(w) if len(w) >= RUN else np.zeros(0, np.int64) for w in words]
        seeds = np.concatenate([np.zeros(0, np.int64), *runs])
        owner = np.repeat(np.arange(len(runs)), [len(r) for r in runs]) if runs else np.zeros(0, np.int64)
        place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(r)) for r in runs)])
        order = np.argsort(seeds, kind="stable")
        return cls(ids, words, vocabulary, seeds[order], owner[order], place[order])


def _document_words(texts: pa.Array, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Word ids of all texts, 0 for words of no item, and the document of each word."""
    words = split_words(texts)
    known = [items.vocabulary.get(w, 0) if (w := _normal(word)) else -1 for word in words.distinct.to_pylist()]
    ids = np.array(known, dtype=np.int64)[words.codes] if known else np.zeros(0, np.int64)
    document = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    return ids[ids >= 0], document[ids >= 0]


def _hits(ids: np.ndarray, document: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of the texts where a seed begins, and the number of that seed."""
    if len(ids) < RUN or not len(items.seeds):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.flatnonzero((ids[:-2] > 0) & (ids[1:-1] > 0) & (ids[2:] > 0) & (document[:-2] == document[2:]))
    runs = ids[at] << 42 | ids[at + 1] << 21 | ids[at + 2]
    near = np.minimum(np.searchsorted(items.seeds, runs), len(items.seeds) - 1)
    found = items.seeds[near] == runs
    return at[found], runs[found]


def aligned(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Best local alignment score of each row of ``items`` with the same row of ``passages``.

    Both are matrices of word ids; -1 fills up items, -2 passages.
    """
    width = np.arange(passages.shape[1])
    score = np.zeros(passages.shape, dtype=np.int32)
    best = np.zeros(len(items), dtype=np.int32)
    for word in items.T:
        diagonal = np.zeros_like(score)
        diagonal[:, 1:] = score[:, :-1]
        diagonal += np.where(passages == word[:, None], MATCH, MISMATCH)
        score = np.maximum(np.maximum(diagonal, score + GAP), 0)
        # Gaps along the passage: the best earlier cell, less one gap per step.
        score = np.maximum.accumulate(score - GAP * width, axis=1) + GAP * width
        best = np.maximum(best, score.max(axis=1))
    return best


def _can_match(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Whether each passage holds enough words of its item to score ``LEAST_SCORE``."""
    search = np.arange(len(items))[:, None] << 21
    held = np.isin((search | items)[items > 0], (search | passages)[passages > 0])
    count = np.bincount(np.nonzero(items > 0)[0], weights=held, minlength=len(items))
    return count >= LEAST_SCORE * (items > 0).sum(axis=1)


def _leaks(texts: pa.Array, items: Items) -> dict[tuple[int, int], float]:
    """``{(row, item): score}`` for passages that score at least ``LEAST_SCORE``."""
    ids, document = _document_words(texts, items)
    at, runs = _hits(ids, document, items)
    first, last = np.searchsorted(items.seeds, runs), np.searchsorted(items.seeds, runs, side="right")
    found: dict[tuple[int, int], float] = {}
    parts = np.flatnonzero(np.diff(np.cumsum(last - first) // CELLS)) + 1
    for hits, low, high in zip(*(np.split(values, parts) for values in (at, first, last))):
        _search(ids, document, items, hits, low, high, found)
    return found


def _search(ids: np.ndarray, document: np.ndarray, items: Items, at: np.ndarray, first: np.ndarray, last: np.ndarray, found: dict) -> None:
    """Align the items of the seeds ``first`` to ``last`` around each position ``at``; add the best scores to ``found``."""
    seed = np.arange((last - first).sum()) + np.repeat(first - (np.cumsum(last - first) - (last - first)), last - first)
    at, item = np.repeat(at, last - first), items.owner[seed]
    length = np.array([len(w) for w in items.words], dtype=np.int64)
    begin = at - items.place[seed]
    # Seeds of one copy agree on where the item begins, up to inserted words.
    near = begin // np.maximum(length[item] // 4, 1) + 2**31
    searches = np.unique((document[at] * len(length) + item) << 32 | near, return_index=True)[1]
    searches = searches[np.argsort(length[item[searches]])]
    words, starts = np.concatenate([np.zeros(0, np.int64), *items.words]), np.cumsum(length) - length
    while len(searches):
        cells = (length[item[searches]] * 2) * np.arange(1, len(searches) + 1)
        group, searches = np.split(searches, [max(1, int(np.searchsorted(cells, CELLS)))])
        wide = length[item[group]].max()
        passage = (begin[group] - wide // 2)[:, None] + np.arange(2 * wide)
        inside = (passage >= 0) & (passage < len(ids))
        passage = np.where(inside, passage, 0)
        inside &= document[passage] == document[at[group]][:, None]
        passage = np.where(inside, ids[passage], -2)
        place = np.arange(wide)
        rows = np.minimum(starts[item[group]][:, None] + place, len(words) - 1)
        rows = np.where(place < length[item[group]][:, None], words[rows], -1)
        likely = _can_match(rows, passage)
        group = group[likely]
        scores = aligned(rows[likely], passage[likely]) / (MATCH * length[item[group]])
        for row, one, score in zip(document[at[group]].tolist(), item[group].tolist(), scores.tolist()):
            if score >= max(LEAST_SCORE, found.get((row, one), 0)):
                found[row, one] = score


def _text(batch: pa.RecordBatch) -> pa.Array:
    return batch.column("text").fill_null("")


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark in blocks of bounded size."""
    rows = benchmark.select("item_id", "text").toLocalIterator()
    while block := [row for _, row in zip(range(ITEMS_PER_BLOCK), rows)]:
        yield Items.of(block)


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, score)`` for every benchmark item that a document holds.

    A score of 1 is an exact copy; edits and missing parts lower it.
    """
    result = None
    for items in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def scored(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = _leaks(_text(batch), shared.value)
                rows, ones = ([key[k] for key in found] for k in (0, 1))
                item_ids = pa.array([shared.value.item_ids[one] for one in ones], pa.int64())
                columns = [batch.column("doc_id").take(pa.array(rows, pa.int64())), item_ids, pa.array(found.values(), pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "score"])

        part = docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, item_id long, score double")
        result = part if result is None else result.unionByName(part)
    if result is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, score double")
    return result


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    for items in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kept = np.ones(batch.num_rows, dtype=bool)
                kept[[row for row, _ in _leaks(_text(batch), shared.value)]] = False
                yield batch.filter(pa.array(kept))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark, location: str) -> DataFrame:
    """Documents that hold items of the benchmark table."""
    return contamination(documents(spark, location), read_table(spark, location, "benchmark"))
