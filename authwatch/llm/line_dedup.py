"""Removal of lines that equal, or nearly equal, an earlier line of any document.

Two lines are near duplicates when one edit of a character (replaced, inserted
or deleted) turns one into the other. They are found by their deletion
neighbourhoods: each line emits a hashed key per text left after deleting one
character. Equal keys with the same deleted position mean a replacement; a key
equal to a whole line means an insertion.

Only lines that can have a neighbour emit keys. An edit falls into one piece of a
line and leaves the rest unchanged, so a line that shares no such rest with
another line has none. Halves are compared first, then eighths.

Order is by ``doc_id``, then line number (NULL ids first). A line goes when any
earlier line is equal or one edit away. Lines under ``MIN_CHARS`` characters only
repeat equal ones, as one edit makes another word of a short line; without a word
they never repeat. Rows repeating both id and text are one document and are treated
alike. NULL and empty texts have no lines to remove.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authwatch.llm.tables import documents, written

MIN_CHARS = 20
PLACE = ("doc_id", "text_hash", "line_no")


def _lines(docs: DataFrame, least_chars: int = 0) -> DataFrame:
    text_hash = F.xxhash64("text")
    lines = docs.select("doc_id", text_hash.alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.where(F.length("line") >= least_chars)
    return lines.where((F.length("line") >= MIN_CHARS) | F.col("line").rlike(r"[^\x20\x09-\x0D]"))


def _identity(line: Column) -> Column:
    """128 bits that stand for a line."""
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"))


def _pieces(line: Column, count: int) -> list[tuple[Column, Column]]:
    """For each piece of a line: a key of the text around it, and the piece.

    An edit falls into one piece, and the text around it stays. Cuts follow the
    shorter line's length, so a line is cut for its own length and one less.
    """
    found = []
    for shorter in (0, 1):
        length = F.length(line) - shorter
        cuts = [F.floor(length * k / count).cast("int") for k in range(count + 1)]
        for k in range(count):
            around = F.xxhash64(F.lit(k), length, F.substring(line, F.lit(1), cuts[k]), F.right(line, length - cuts[k + 1]))
            found.append((around, F.substring(line, cuts[k] + 1, cuts[k + 1] - cuts[k] + shorter)))
    return found


def _sharing(keyed: DataFrame) -> DataFrame:
    """The rows whose ``around`` also occurs in another row."""
    shared = keyed.groupBy("around").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    return keyed.join(shared, "around", "left_semi")


def _variants(text: Column) -> Column:
    """(position, key) of a text itself (-1) and of each deletion of one character."""
    deleted = F.transform(
        F.slice(F.sequence(F.lit(0), F.length(text)), F.lit(1), F.length(text)),
        lambda i: F.struct(
            i.alias("at"),
            F.xxhash64(F.concat(F.substring(text, F.lit(1), i), F.substring(text, i + 2, F.length(text)))).alias("left"),
        ),
    )
    return F.concat(F.array(F.struct(F.lit(-1).alias("at"), F.xxhash64(text).alias("left"))), deleted)


def near_lines(lines: DataFrame) -> DataFrame:
    """``(id, earlier)`` for lines with an earlier line one edit away.

    ``lines`` are distinct, with ``id``, ``first`` (their first place) and
    ``line``. Each line meets the earliest of its key, never every other one.
    """
    pieces = F.array(*(F.struct(around.alias("around"), piece.alias("piece")) for around, piece in _pieces(F.col("line"), 8)))
    close = _sharing(written(lines.select("id", "first", F.inline(pieces)), "line-pieces"))
    keys = written(close.select("id", "first", "around", F.inline(_variants(F.col("piece")))), "line-variants")
    deleted, whole = keys.where(F.col("at") >= 0), keys.where(F.col("at") < 0)
    key = ["around", "left"]
    earliest = deleted.groupBy(*key, "at").agg(F.min(F.struct("first", "id")).alias("other"), F.count("*").alias("n"))
    replaced = deleted.join(earliest.where(F.col("n") > 1), [*key, "at"]).select("id", "first", "other")
    longer = deleted.select(*key, F.struct("first", "id").alias("long"))
    inserted = longer.join(whole.select(*key, F.struct("first", "id").alias("short")), key)
    later, other = F.greatest("long", "short"), F.least("long", "short")
    inserted = inserted.select(later["id"].alias("id"), later["first"].alias("first"), other.alias("other"))
    pairs = replaced.unionByName(inserted).where(F.col("other.first") < F.col("first"))
    pairs = pairs.groupBy("id").agg(F.min("other").alias("other"))
    texts = lines.select("id", "line")
    checked = (
        pairs.join(texts, "id")
        .join(texts.select(F.col("id").alias("other_id"), F.col("line").alias("other_line")), F.col("other.id") == F.col("other_id"))
        .where(F.levenshtein("line", "other_line", 1) == 1)
    )
    return checked.select("id", F.col("other.first").alias("earlier"))


def repeated_lines(docs: DataFrame, least_chars: int = 0) -> DataFrame:
    """Every line that repeats an earlier one: its place, and the place of that line.

    Lines under ``least_chars`` characters are left out.
    """
    line = F.col("line")
    halves = F.when(F.length(line) >= MIN_CHARS, F.array(*(around for around, _ in _pieces(line, 2))))
    places = written(
        _lines(docs, least_chars).select(F.struct(*PLACE).alias("place"), _identity(line).alias("id"), halves.alias("halves")), "line-places"
    )
    distinct = places.groupBy("id").agg(F.min("place").alias("first"), F.count("*").alias("n"), F.any_value("halves").alias("halves"))
    distinct = written(distinct, "distinct-lines")
    similar = _sharing(distinct.select("id", "first", F.explode("halves").alias("around")))
    wanted = similar.select(F.col("first").alias("place"), "id", "first").distinct()
    texts = _lines(docs).select(F.struct(*PLACE).alias("place"), "line").join(wanted, "place")
    near = near_lines(written(texts.select("id", "first", "line").dropDuplicates(["id"]), "similar-lines"))
    decided = distinct.join(near, "id", "left").where((F.col("n") > 1) | F.col("earlier").isNotNull())
    decided = decided.select("id", F.coalesce("earlier", "first").alias("kept"))
    removed = places.join(decided, "id").where(F.col("place") > F.col("kept"))
    return removed.select("place.*", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line_no").alias("kept_line_no"))


def without_repeated_lines(docs: DataFrame, least_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``; documents left without a word go.

    Lines under ``least_chars`` characters stay. All other columns stay as they are. Documents that had no text to begin
    with stay.
    """
    gone = repeated_lines(docs, least_chars).groupBy("doc_id", "text_hash").agg(F.collect_set("line_no").alias("gone"))
    gone = gone.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("gone").alias("_gone"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    joined = docs.join(gone, same, "left")
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_gone", i))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias(c) if c == "text" else F.col(c) for c in docs.columns]
    cut = joined.select(*columns, F.col("_gone").isNotNull().alias("_cut"))
    return cut.where(~F.col("_cut") | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)


def document_lines(spark, location: str) -> DataFrame:
    """Every repeated line of the documents, with the earlier line that stays."""
    return repeated_lines(documents(spark, location))
