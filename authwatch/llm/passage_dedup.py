"""Passages of fifty words or more that repeat across documents.

Exact copies: every run of ``LEAST_WORDS`` words whose shingles all repeat is
looked up in all documents. Neighbouring runs with the same first document form
one passage, whatever text stands beside it.

Near copies:

1. Shingles are counted over all documents. Only stretches of ``LEAST_WORDS``
   words whose shingles occur in several documents can repeat; edits may
   interrupt them as far as ``SIMILARITY`` allows.
2. A stretch is a paragraph as a whole, so edits weigh as much as in the passage.
   It is also cut into paragraphs where a shingle's hash is the least around it,
   so a passage is cut alike wherever it stands in a text.
3. Paragraphs whose MinHash signatures agree in a band are compared by the exact
   Jaccard similarity of their shingles; the bands are chosen to find nearly
   all pairs at the threshold. Links form components, one for each passage.

The earliest document keeps a passage (smallest ``doc_id``; of a component, also the
first word); the other places are marked for removal. Words can lie in an exact
and in a near copy; they go when either is marked. Repetition inside one document
does not count. NULL and empty texts have no passages. Rows that repeat an id and
a text repeat their places.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authwatch.llm.components import components
from authwatch.llm.ngram_jaccard import links_between
from authwatch.llm.shingles import FACTOR, SHINGLE, with_counts
from authwatch.llm.tables import documents, written
from authwatch.llm.words import column

PASSAGES = "doc_id long, start_word int, n_words int, kept_doc_id long, removed boolean"
LEAST_WORDS = 50
SIMILARITY = 0.75
REACH = 12  # shingles on either side that a cut is the least of
HASHES = 48
SHARES = 16
PART = 64  # paragraphs of a band that are compared at once
NO_ID = -(2**63)  # stands for a NULL id, which comes first


def tuned_rows(similarity: float = SIMILARITY, hashes: int = HASHES, missed: float = 0.001) -> int:
    """Most rows a band can have so that pairs at ``similarity`` are missed at most this often."""
    fitting = [r for r in range(1, hashes + 1) if hashes % r == 0 and (1 - similarity**r) ** (hashes // r) <= missed]
    return max(fitting, default=1)


def _long_runs(inside: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of the runs of true values that are as long as a passage."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts > LEAST_WORDS - SHINGLE
    return list(zip(starts[long].tolist(), ends[long].tolist()))


def _stretches(repeated: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of long runs of repeated shingles, with gaps of one edit bridged,
    and with every gap bridged that leaves a share of ``SIMILARITY`` repeated.

    No run reaches over the places ``ends``, where texts end.
    """
    places = np.flatnonzero(repeated)
    if not len(places):
        return []
    narrow = np.zeros(len(repeated) + 1, dtype=np.int32)
    bridged = np.flatnonzero((np.diff(places) <= SHINGLE + 1) & (np.diff(np.searchsorted(ends, places)) == 0))
    narrow[places] += 1
    narrow[places + 1] -= 1
    narrow[places[bridged] + 1] += 1
    narrow[places[bridged + 1]] -= 1
    # A shingle lies in a wide stretch if some part around it has a balance of at least 0. No part outweighs an end.
    steps = np.where(repeated, 1 - SIMILARITY, -SIMILARITY)
    steps[ends] = -np.diff(ends, prepend=0).max(initial=0) - 1
    balance = np.cumsum(np.append(0, steps))
    wide = np.maximum.accumulate(balance[:0:-1])[::-1] >= np.minimum.accumulate(balance[:-1])
    wide[ends] = False
    found = set(_long_runs(np.cumsum(narrow[:-1]) > 0))
    for start, end in _long_runs(wide):
        first, last = places[np.searchsorted(places, start)], places[np.searchsorted(places, end) - 1] + 1
        if last - first > LEAST_WORDS - SHINGLE:
            found.add((int(first), int(last)))
    return sorted(found)


def _windows(text: np.ndarray, repeated: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """(first word, hashes) of neighbouring runs of ``LEAST_WORDS`` words whose shingles all repeat."""
    span = LEAST_WORDS - SHINGLE + 1
    single = np.cumsum(np.append(0, ~repeated))
    begin = np.flatnonzero(single[span:] == single[:-span])
    if not len(begin):
        return []
    hashes = np.zeros(len(begin), dtype=np.uint64)
    for k in range(0, LEAST_WORDS, SHINGLE):
        hashes = (hashes ^ text[begin + k]) * FACTOR
        hashes ^= hashes >> np.uint64(29)
    apart = np.flatnonzero(np.diff(begin) > 1) + 1
    return list(zip(begin[np.append(0, apart)].tolist(), np.split(hashes, apart)))


def _cuts(hashes: np.ndarray) -> list[int]:
    """Places at least ``REACH`` apart whose hash is the least around them, with both ends."""
    padded = np.pad(hashes, REACH, constant_values=np.iinfo(np.uint64).max)
    least, span = padded, 1
    while span < 2 * REACH + 1:  # the least of ``span`` neighbours
        step = min(span, 2 * REACH + 1 - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    cuts = [0]
    for place in np.flatnonzero(hashes == least).tolist():
        if cuts[-1] + REACH <= place <= len(hashes) - REACH:
            cuts.append(place)
    return [*cuts, len(hashes)]


def _signatures(members: pa.ListArray) -> np.ndarray:
    """MinHash values of sets, joined band by band into keys; a row for each set."""
    hashes, starts = members.flatten().to_numpy().view(np.uint32).astype(np.uint64), members.offsets.to_numpy()[:-1] - members.offsets[0].as_py()
    rows, seeds = tuned_rows(), np.arange(1, HASHES + 1, dtype=np.uint64) * FACTOR
    keys = np.tile(np.arange(HASHES // rows, dtype=np.uint64), (len(members), 1))
    for k, seed in enumerate(seeds):
        mixed = (hashes ^ seed) * FACTOR
        mixed ^= mixed >> np.uint64(32)
        mixed *= FACTOR
        key = (keys[:, k // rows] ^ np.minimum.reduceat(mixed, starts)) * FACTOR
        keys[:, k // rows] = key ^ (key >> np.uint64(29))
    return keys.view(np.int64)


def candidates(docs: DataFrame) -> DataFrame:
    """What can repeat: paragraphs, and rows without an ``id`` with the hashes of ``_windows``.

    The first place of a paragraph in a block of documents has its distinct shingles.
    """

    def chosen(table: pa.Table, texts: list[np.ndarray], counts: list[np.ndarray]) -> pa.Table:
        # All texts in one row, with a shingle that does not repeat after each.
        text = np.concatenate([part for one in texts for part in (one, np.zeros(1, np.uint64))])
        repeated = np.concatenate([part for one in counts for part in (one > 1, np.zeros(1, bool))])
        ends = np.cumsum([len(one) + 1 for one in texts]) - 1
        places, ids, members, windows, known = [], [], [], [], set()
        for start, hashes in _windows(text, repeated):
            windows.append(hashes)
            members.append(np.zeros(0, np.uint32))
            ids.append(None)
            places.append((start, len(hashes) + LEAST_WORDS - 1))
        parts = set()
        for start, end in _stretches(repeated, ends):
            cuts = [start + cut for cut in _cuts(text[start:end])]
            parts |= {(start, end), *zip(cuts[:-1], cuts[1:])}
        # 32 bits tell the shingles of two paragraphs apart.
        short = text.astype(np.uint32)
        for first, last in sorted(parts):
            one = np.sort(short[first:last])
            one = one[np.append(True, one[1:] != one[:-1])]
            ids.append(hashlib.blake2b(one.tobytes(), digest_size=16).digest())
            members.append(one[:0] if ids[-1] in known else one)
            known.add(ids[-1])
            windows.append(np.zeros(0, np.uint64))
            places.append((first, last - first + SHINGLE - 1))
        place, n_words = np.array(places, dtype=np.int64).reshape(-1, 2).T
        row = np.searchsorted(ends, place)
        start_word = place - np.append(0, ends + 1)[row]

        def lists(parts: list[np.ndarray], kind: type, signed: type) -> pa.ListArray:
            bounds = np.cumsum([0, *map(len, parts)]).astype(np.int32)
            return pa.ListArray.from_arrays(bounds, np.concatenate([np.zeros(0, kind), *parts]).view(signed))

        return pa.table(
            {
                "block": column(table, "block").take(pa.array(row)),
                "doc_id": column(table, "doc_id").take(pa.array(row)),
                "start_word": start_word.astype(np.int32),
                "n_words": n_words.astype(np.int32),
                "id": pa.array(ids, pa.binary()),
                "members": lists(members, np.uint32, np.int32),
                "windows": lists(windows, np.uint64, np.int64),
            }
        )

    return with_counts(docs, chosen, "block long, doc_id long, start_word int, n_words int, id binary, members array<int>, windows array<long>")


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each set's band keys."""
    for batch in batches:
        if batch.num_rows:
            bands = _signatures(batch.column("members"))
            bounds = np.arange(batch.num_rows + 1, dtype=np.int32) * bands.shape[1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(bounds, bands.ravel())], ["id", "members", "bands"])


def _shared_bands(distinct: DataFrame) -> DataFrame:
    """``(id, size, band, other, other_size, n)``: the bands that paragraphs share, with the least of the ``n`` that do.

    Band keys travel in slices of their range, packed, as most of them belong to one paragraph only.
    """
    slices = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _signed(batches):
            count = np.diff(batch.column("bands").offsets.to_numpy())
            ids = np.repeat(batch.column("id").to_numpy(), count)
            sizes = np.repeat(np.diff(batch.column("members").offsets.to_numpy()), count)
            bands = batch.column("bands").flatten().to_numpy()
            owner = (bands.view(np.uint64) >> np.uint64(32)) % np.uint64(slices)
            order = np.argsort(owner, kind="stable")
            used, starts = np.unique(owner[order], return_index=True)
            packed = [pa.array([part.tobytes() for part in np.split(values[order], starts[1:])], pa.binary()) for values in (ids, sizes, bands)]
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *packed], ["slice", "ids", "sizes", "bands"])

    def met(table: pa.Table) -> pa.Table:
        parts = {"ids": np.int64, "sizes": np.int32, "bands": np.int64}
        ids, sizes, bands = (np.frombuffer(b"".join(column(table, name).to_pylist()), kind) for name, kind in parts.items())
        order = np.lexsort((ids, bands))
        ids, sizes, bands = ids[order], sizes[order], bands[order]
        start = np.flatnonzero(np.append(True, bands[1:] != bands[:-1]))
        count = np.diff(np.append(start, len(bands)))
        least, n = np.repeat(start, count), np.repeat(count, count)
        later = np.flatnonzero(least != np.arange(len(bands)))
        least = least[later]
        found = [ids[later], sizes[later], bands[later], ids[least], sizes[least], n[later]]
        return pa.table(found, names=["id", "size", "band", "other", "other_size", "n"])

    packed = distinct.select("id", "members").mapInArrow(sent, "slice int, ids binary, sizes binary, bands binary")
    return packed.groupBy("slice").applyInArrow(met, "id long, size int, band long, other long, other_size int, n long")


def _flat(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All hashes of a block's rows, the row of each, and the documents of the rows."""
    members = column(table, "windows")
    row = np.repeat(np.arange(len(members)), np.diff(members.offsets.to_numpy()))
    return members.flatten().to_numpy().view(np.uint64), row, column(table, "doc_id").to_numpy()


def _holders(hashes: np.ndarray, first: np.ndarray, several: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes, their first document, whether several hold them, and the place of each hash among them."""
    distinct, place = np.unique(hashes, return_inverse=True)
    least = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(least, place, first)
    more = np.zeros(len(distinct), dtype=bool)
    more[place[several | (first != least[place])]] = True
    return distinct, least, more, place


def exact_copies(windows: DataFrame) -> DataFrame:
    """Passages whose every run of ``LEAST_WORDS`` words stands in several documents.

    Each block of documents asks for its distinct runs in slices of the hash
    range, so a frequent run is sent once per block.
    """
    slices = 4 * int(windows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def sliced(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        owner = (hashes >> np.uint64(32)) % np.uint64(slices)
        order = np.argsort(owner, kind="stable")
        used, starts = np.unique(owner[order], return_index=True)
        return order, used.astype(np.int32), starts

    def sent(table: pa.Table) -> pa.Table:
        hashes, row, docs = _flat(table)
        distinct, first, several, _ = _holders(hashes, docs[row], np.zeros(len(row), bool))
        order, used, starts = sliced(distinct)
        packed = {
            name: pa.array([part.tobytes() for part in np.split(values[order], starts[1:])], pa.binary())
            for name, values in (("hashes", distinct), ("first", first), ("several", several))
        }
        return pa.table({"block": np.full(len(used), table.column("block")[0].as_py()), "slice": used, **packed})

    def answered(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(b, np.uint64) for b in column(table, "hashes").to_pylist()]
        first = np.frombuffer(b"".join(column(table, "first").to_pylist()), np.int64)
        several = np.frombuffer(b"".join(column(table, "several").to_pylist()), bool)
        _, first, several, place = _holders(np.concatenate(parts), first, several)
        cuts = np.cumsum([len(part) for part in parts])[:-1]
        packed = {
            name: pa.array([part.tobytes() for part in np.split(values[place], cuts)], pa.binary())
            for name, values in (("first", first), ("several", several))
        }
        return pa.table({"block": column(table, "block"), "slice": column(table, "slice"), **packed})

    def joined(table: pa.Table, answers: pa.Table) -> pa.Table:
        hashes, row, docs = _flat(table)
        distinct, place = np.unique(hashes, return_inverse=True)
        order, answers = sliced(distinct)[0], answers.sort_by("slice")
        first, several = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), bool)
        first[order] = np.frombuffer(b"".join(column(answers, "first").to_pylist()), np.int64)
        several[order] = np.frombuffer(b"".join(column(answers, "several").to_pylist()), bool)
        first, several = first[place], several[place]
        # A passage begins where the row, the first document or the answer changes.
        edge = (np.diff(row) != 0) | (np.diff(first) != 0) | np.diff(several)
        start = np.append(0, np.flatnonzero(edge) + 1)
        length = np.diff(np.append(start, len(row)))
        start, length = start[several[start]], length[several[start]]
        offset = start - np.searchsorted(row, row[start])
        doc, kept = docs[row[start]], first[start]
        return pa.table(
            {
                "doc_id": doc,
                "start_word": (column(table, "start_word").to_numpy()[row[start]] + offset).astype(np.int32),
                "n_words": (length + LEAST_WORDS - 1).astype(np.int32),
                "kept_doc_id": kept,
                "removed": doc != kept,
            }
        )

    asked = windows.groupBy("block").applyInArrow(sent, "block long, slice int, hashes binary, first binary, several binary")
    answers = asked.groupBy("slice").applyInArrow(answered, "block long, slice int, first binary, several binary")
    return windows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(joined, PASSAGES)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Every place of a repeated passage: ``doc_id``, ``start_word``, ``n_words``,
    ``kept_doc_id`` (the document that keeps it) and ``removed``."""
    found = written(candidates(docs), "passage-candidates", free=True)
    windows = found.where("id IS NULL").select("block", F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "start_word", "windows")
    exact = exact_copies(windows)
    exact = exact.withColumns({name: F.nullif(name, F.lit(NO_ID)) for name in ("doc_id", "kept_doc_id")})
    return exact.unionByName(near_copies(found.where("id IS NOT NULL")))


def _sets(rows: pa.RecordBatch, ids: str, sets: str) -> list[list[tuple[int, np.ndarray]]]:
    """The (id, set) pairs of each row."""
    held = rows.column(sets)
    keys, members = rows.column(ids).flatten().to_pylist(), held.flatten()
    edges = (members.offsets.to_numpy() - members.offsets[0].as_py()).tolist()
    hashes = members.flatten().to_numpy().view(np.uint32)
    pairs = [(key, hashes[start:end]) for key, start, end in zip(keys, edges[:-1], edges[1:])]
    bounds = (held.offsets.to_numpy() - held.offsets[0].as_py()).tolist()
    return [pairs[start:end] for start, end in zip(bounds[:-1], bounds[1:])]


def _joining(left: list[tuple[int, np.ndarray]], right: list[tuple[int, np.ndarray]] | None) -> list[tuple[int, int]]:
    """``links_between`` sets named by their component; those of a component that most belong to are not compared with each other."""
    (most, count), *others = Counter(key for key, _ in [*left, *(right or [])]).most_common()
    if not others:
        return []
    if 2 * count <= len(left) + len(right or []):
        return links_between(left, right)
    same, rest = [one for one in left if one[0] == most], [one for one in left if one[0] != most]
    pairs = [(rest, None), (rest, same)] if right is None else [(rest, right), (same, [one for one in right if one[0] != most])]
    return [link for one, other in pairs if one and (other is None or other) for link in links_between(one, other)]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the two parts of a band in each row, or within one part.

    Paragraphs go by their component, so only links that join two components are given.
    """
    for batch in batches:
        found = []
        within = pc.equal(batch.column("part"), batch.column("other")).to_pylist()
        for alone, left, right in zip(within, _sets(batch, "ids", "sets"), _sets(batch, "other_ids", "other_sets")):
            found += _joining(left, None if alone else right)
        yield pa.RecordBatch.from_arrays([pa.array([pair[k] for pair in found], pa.int64()) for k in (0, 1)], ["a", "b"])


def _alike(distinct: DataFrame) -> DataFrame:
    """``(id, component)`` of the paragraphs that are alike, by comparing those that collide in a band.

    Each paragraph first meets the least one of its bands, which joins most copies. Where the
    others of a band are still of several components, they all meet, in parts of ``PART``, so no link is lost.
    Copies of one text are joined before all parts meet, so their links do not grow with the pairs of parts.
    """
    shared = written(_shared_bands(distinct), "shared-bands")
    members = distinct.select("id", "members")
    # Sets whose sizes are too far apart cannot be alike, so theirs are not fetched.
    near_sizes = F.least("size", "other_size") >= SIMILARITY * F.greatest("size", "other_size")
    pairs = shared.where(near_sizes).select("id", "other").distinct()
    both = pairs.join(members, "id").join(members.toDF("other", "other_members"), "other")
    common = F.size(F.array_intersect("members", "other_members"))
    alike = common >= SIMILARITY * (F.size("members") + F.size("other_members") - common)
    near = written(both.where(alike).select(F.col("id").alias("a"), F.col("other").alias("b")), "paragraph-links", free=True)
    joined = components(near)

    others = shared.where("n > 2").select("id", "band")
    mixed = written(_mixed_bands(others, joined), "mixed-bands", free=True)
    links = written(_band_links(others, joined, members, mixed, F.col("part") == 0), "band-links", free=True)
    joined = _merged(joined, links)
    # In large bands, parts have met the first part only. Most copies are joined by now; the rest all meet.
    large = others.join(mixed.where("parts > 1").select("band"), "band", "left_semi")
    mixed = written(_mixed_bands(large, joined), "mixed-bands")
    if mixed.isEmpty():
        return joined
    return _merged(joined, written(_band_links(large, joined, members, mixed, F.lit(True)), "band-links", free=True))


def _labelled(others: DataFrame, joined: DataFrame) -> DataFrame:
    return others.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))


def _mixed_bands(others: DataFrame, joined: DataFrame) -> DataFrame:
    """Bands (id, band) of several components, with their number of parts; of bands with the same paragraphs, one."""
    held = [F.bit_xor(F.xxhash64("id", F.lit(k))).alias(f"held_{k}") for k in range(2)]
    bands = _labelled(others, joined).groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"), *held)
    distinct = bands.where("low <> high").groupBy("n", "held_0", "held_1").agg(F.min("band").alias("band"))
    return distinct.select("band", F.ceil(F.col("n") / PART).cast("int").alias("parts"))


def _band_links(others: DataFrame, joined: DataFrame, members: DataFrame, mixed: DataFrame, meets_all: Column) -> DataFrame:
    """Links between components in ``mixed`` bands. Each part is compared within itself, and those of ``meets_all`` with all later ones."""
    dealt = _labelled(others, joined).join(mixed, "band").join(members, "id")
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    grouped = dealt.groupBy("band", "parts", "part").agg(F.collect_list(F.struct("component", "members")).alias("all"))
    parts = written(grouped.select("band", "parts", "part", F.col("all.component").alias("ids"), F.col("all.members").alias("sets")), "band-parts", free=True)
    nothing = [F.array().cast("array<long>").alias("other_ids"), F.array().cast("array<array<int>>").alias("other_sets")]
    within = parts.select("part", "ids", "sets", F.col("part").alias("other"), *nothing)
    later = parts.where(meets_all & (F.col("part") < F.col("parts") - 1))
    later = later.select("band", "part", "ids", "sets", F.explode(F.sequence(F.col("part") + 1, F.col("parts") - 1)).alias("other"))
    others_of = parts.where("parts > 1").select("band", F.col("part").alias("other"), F.col("ids").alias("other_ids"), F.col("sets").alias("other_sets"))
    met = later.join(others_of, ["band", "other"]).select(within.columns)
    return within.mapInArrow(_compared, "a long, b long").unionByName(met.mapInArrow(_compared, "a long, b long"))


def _merged(joined: DataFrame, links: DataFrame) -> DataFrame:
    """``joined`` after ``links`` between its components, or with paragraphs that had none."""
    into = components(links)
    moved = joined.join(into.toDF("component", "into"), "component", "left").select("id", F.coalesce("into", "component").alias("component"))
    return written(moved.unionByName(into.join(joined, "id", "left_anti")), "paragraph-components")


def near_copies(found: DataFrame) -> DataFrame:
    """The places of paragraphs that are alike in several documents."""
    distinct = found.where(F.size("members") > 0).groupBy("id").agg(F.any_value("members").alias("members"))
    # Short numbers stand for the paragraphs from here on.
    numbered = distinct.withColumnRenamed("id", "digest").withColumn("id", F.monotonically_increasing_id())
    distinct = written(numbered, "distinct-paragraphs", free=True)
    named = distinct.select("id", "digest").join(_alike(distinct), "id", "left")
    named = named.select(F.col("digest").alias("id"), F.coalesce("component", "id").alias("component"))
    placed = found.select("doc_id", "start_word", "n_words", "id").join(named, "id")
    place = F.struct("doc_id", "start_word")
    groups = placed.groupBy("component").agg(F.min(place).alias("kept"), F.max("doc_id").alias("last"))
    groups = groups.where(F.col("last") != F.col("kept.doc_id"))
    # A component can hold a large part of all places, so its places are dealt over several tasks.
    groups = groups.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    placed = placed.withColumn("share", F.pmod(F.xxhash64("doc_id", "start_word"), F.lit(SHARES)).cast("int"))
    return placed.join(groups, ["component", "share"]).select(
        "doc_id", "start_word", "n_words", F.col("kept.doc_id").alias("kept_doc_id"), (place != F.col("kept")).alias("removed")
    )


def document_passages(spark, location: str) -> DataFrame:
    """All passages that repeat across the documents."""
    return repeated_passages(documents(spark, location))
