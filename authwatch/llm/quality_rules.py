"""Quality rules for documents, kept as a ledger of measurements and failure bits.

Every rule is evaluated once per document. The ledger stores what was measured
and one bit per failed rule; a policy is a named set of rules, so accepting
documents under another policy, or asking what a single rule costs, reads the
ledger and never the texts again.

Words are maximal runs of characters other than ASCII white space. A NULL text
measures like an empty one: no words, so it fails ``few_words``. Repeated rows
are measured independently; columns other than ``doc_id`` and ``text`` are
ignored by ``ledger`` and passed through untouched by ``accepted``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authwatch.llm.tables import documents

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Bit positions of the rules; a bit is never reused for another rule.
RULES = {
    "few_words": 0,
    "repeated_words": 1,
    "symbols": 2,
    "duplicate_lines": 3,
    "word_length": 4,
}


@dataclass(frozen=True)
class Policy:
    """A version of the acceptance policy: documents failing any named rule are rejected."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << RULES[name] for name in self.rules)


BASE = Policy("base", ("few_words", "repeated_words"))
STANDARD = Policy("standard", tuple(RULES))


def let(value: Column, body) -> Column:
    """A one-element array of ``body(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), body)


def _repeat_words(words: Column) -> Column:
    """Words inside five-word windows that occur at least twice in the text."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            same = lambda x, other: x["h"] == F.get(s, other)["h"]
            repeated = F.filter(s, lambda x, k: same(x, k - 1) | same(x, k + 1))
            return F.sort_array(F.transform(repeated, lambda x: x["i"]))

        def length(p: Column) -> Column:
            steps = F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW))))
            return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

        return let(let(ordered, starts)[0], length)[0]

    def count(windows: Column) -> Column:
        # Most texts repeat nothing, and then no sort is needed.
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered(windows))

    def windows(hashes: Column) -> Column:
        firsts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))
        return F.transform(firsts, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, WINDOW))))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return let(let(hashes, windows)[0], count)[0]


def _measured(text: Column) -> Column:
    """One-element array with the measurements of a text that is not NULL."""
    words = F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    duplicates = let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("d")))[0]
    chars = F.length(F.regexp_replace(text, WHITE_SPACE, ""))
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))

    def measures(w: Column, line: Column) -> Column:
        long = lambda c, name: c.cast("long").alias(name)
        return F.struct(
            long(F.size(w), "n_words"),
            long(chars, "word_chars"),
            long(symbols, "n_symbols"),
            long(line["n"], "n_lines"),
            long(line["d"], "n_dup_lines"),
            long(_repeat_words(w), "n_repeat_words"),
        )

    return let(words, lambda w: let(duplicates, lambda line: measures(w, line))[0])


def _failed(m: Column) -> Column:
    """Failure bits of a measurement struct; thresholds are percentages in whole numbers."""
    fails = {
        "few_words": m["n_words"] < 10,
        "repeated_words": 100 * m["n_repeat_words"] > 20 * m["n_words"],
        "symbols": 100 * m["n_symbols"] > 10 * m["n_words"],
        "duplicate_lines": 100 * m["n_dup_lines"] > 50 * m["n_lines"],
        "word_length": (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"]),
    }
    bits = F.lit(0).cast("long")
    for name, fail in fails.items():
        bits = bits.bitwiseOR(F.when(fail, F.lit(1 << RULES[name])).otherwise(F.lit(0)).cast("long"))
    return bits


def ledger(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the measurements, and ``failed`` (a bit per rule)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    # inline() computes the measurements once, whatever later reads them.
    measured = docs.select("doc_id", F.inline(_measured(text)))
    return measured.withColumn("failed", _failed(F.struct(*measured.columns[1:])))


def fails(failed: Column, policy: Policy) -> Column:
    """Whether failure bits reject a document under a policy."""
    return failed.bitwiseAND(F.lit(policy.mask)) != 0


def accepted(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The documents a policy accepts, with all their columns."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.where(F.transform(_measured(text), lambda m: ~fails(_failed(m), policy))[0])


def ablation(rows: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy costs, from the ledger's failure bits alone.

    Per rule: ``failing`` documents, and ``only_this``, those that would be
    accepted if the rule were dropped. The bits are counted first, so at most
    one row per combination of failures is shuffled.
    """
    patterns = rows.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("bits")).count()
    bits = F.array(*(F.struct(F.lit(n).alias("rule"), F.lit(1 << RULES[n]).cast("long").alias("bit")) for n in policy.rules))
    per_rule = patterns.select("bits", "count", F.inline(bits))
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return per_rule.groupBy("rule").agg(
        F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("only_this"),
    )


def document_quality(spark, location: str) -> DataFrame:
    """Every document's measurements and verdict under the standard policy."""
    rows = ledger(documents(spark, location))
    base_failed = fails(F.col("failed"), BASE)
    return rows.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~fails(F.col("failed"), STANDARD)).alias("kept"),
        "n_lines",
        "failed",
    )
