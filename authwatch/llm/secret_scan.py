"""Secrets in documents, found through a trigram index.

Each rule is a regular expression. From its literal parts follows a Boolean
query over trigrams that every match must contain; the postings of those
trigrams are intersected per document, and only the documents left are searched
with the expression. A rule without mandatory trigrams searches every text.

The index folds case and holds the trigrams that some rule asks for. A NULL
text holds nothing. Rows that share a ``doc_id`` share candidates but are
verified each on its own text, so repeated ids change no result.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authwatch.llm.tables import documents


@dataclass(frozen=True)
class Rule:
    """A secret's pattern. With ``least``, matches whose ``group`` is shorter are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# A run of one character class is matched whole or not at all, so its least
# length can stand in the pattern; an assignment's value is checked afterwards.
BASE_RULES = (
    Rule("assign", ASSIGN, group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + MORE_RULES


def _literals(nodes) -> set[str] | None:
    """The strings a part of an expression can match, when they are few and fixed."""
    found = {""}
    for op, value in nodes:
        name = str(op)
        if name == "LITERAL":
            ends = {chr(value)}
        elif name == "SUBPATTERN":
            ends = _literals(value[3])
        elif name == "BRANCH":
            branches = [_literals(branch) for branch in value[1]]
            ends = None if None in branches else set().union(*branches)
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            inner = _literals(value[2])
            ends = None if inner is None else inner | {""}
        else:
            ends = None
        if ends is None:
            return None
        found = {a + b for a in found for b in ends}
    return found


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """What a match must contain: all parts, each by one alternative, each a list of trigrams."""
    parts, run = [], []
    for node in [*regex_parser.parse(pattern), None]:
        if node is not None and _literals([node]) is not None:
            run.append(node)
            continue
        words = _literals(run)
        if min(map(len, words)) >= 3:
            parts.append([sorted({w.lower()[i : i + 3] for i in range(len(w) - 2)}) for w in sorted(words)])
        run = []
    return parts


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """``(trigram, doc_id)`` for every listed trigram that a document's text contains."""
    listed = F.array(*map(F.lit, trigrams))
    found = F.transform(F.array(F.lower("text")), lambda text: F.filter(listed, lambda t: F.contains(text, t)))[0]
    return docs.select("doc_id", F.explode(found).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Per ``doc_id``: ``kinds``, the rules whose trigram query its postings satisfy."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    queries = {kind: query for kind, query in queries.items() if query}
    trigrams = sorted({t for query in queries.values() for part in query for word in part for t in word})
    held = postings(docs, trigrams).groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))

    def satisfied(query) -> Column:
        both = F.lit(True)
        for part in query:
            either = F.lit(False)
            for word in part:
                wanted = F.array(*map(F.lit, word))
                either = either | (F.size(F.array_except(wanted, F.col("held"))) == 0)
            both = both & either
        return both

    kinds = F.array_compact(F.array(*(F.when(satisfied(q), F.lit(kind)) for kind, q in queries.items())))
    return held.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Matches of a rule as (start, rank, kind, end) in characters, end exclusive.

    The texts between the matches and the matches themselves add up to the
    positions.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    parts = F.struct(F.split(text, rule.pattern, -1).alias("between"), matches.alias("found"), values.alias("value"))

    def placed(p: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            start = state["at"] + F.length(F.get(p["between"], i))
            end = start + F.length(F.get(p["found"], i))
            span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
            long_enough = F.length(F.get(p["value"], i)) >= rule.least
            return F.struct(end.alias("at"), F.when(long_enough, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

        none = F.lit([]).cast("array<struct<start:int,rank:int,kind:string,end:int>>")
        each = F.slice(F.sequence(F.lit(0), F.size(p["found"])), F.lit(1), F.size(p["found"]))
        return F.aggregate(each, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])

    return F.transform(F.array(parts), placed)[0]


def secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``found``, all secrets of each document ordered by start, then rule."""
    text = F.coalesce(F.col("text"), F.lit(""))
    picked = candidates(docs, rules).select(F.col("doc_id").alias("_id"), "kinds")
    joined = docs.select("doc_id", text.alias("text")).join(picked, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    none = F.lit([]).cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    each = []
    for rank, rule in enumerate(rules):
        if trigram_query(rule.pattern):
            open_it = F.array_contains("kinds", rule.kind)
        else:
            open_it = F.col("text").rlike(rule.pattern)
        each.append(F.when(open_it, _spans(F.col("text"), rule, rank)).otherwise(none))
    return joined.select("doc_id", F.inline(F.array(F.struct(F.sort_array(F.concat(*each)).alias("found")))))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark, location: str) -> DataFrame:
    """Secrets of every document: counts, a digest of the base rules' spans, and all spans."""
    found = secrets(documents(spark, location))
    base = F.filter("found", lambda s: s["rank"] < len(BASE_RULES))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *(count(rule.kind) for rule in BASE_RULES),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def matches_in(text: str, rule: Rule) -> list[tuple[int, int]]:
    """One rule applied to one text without an index, for checking results."""
    found = re.finditer(rule.pattern, text, re.ASCII)
    return [m.span() for m in found if len(m[rule.group]) >= rule.least]
