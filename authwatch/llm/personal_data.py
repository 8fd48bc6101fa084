"""Personal data in documents: e-mail and network addresses, card and phone numbers.

Exact patterns give the base spans, which always stay. Looser patterns propose
further candidates: numbers glued to others, phone numbers without a country
code, addresses spelled out. Labelers then vote on every candidate: its shape, its
check digits or ranges, a gazetteer of known beginnings and endings, and the
words before it. Expectation-maximisation over the counts of vote patterns in the
whole collection estimates how reliable each labeler is, and a logistic
regression trained on the resulting probabilities decides on candidates.

Positions are in characters, ends exclusive. NULL and empty texts hold nothing;
repeated rows are searched each. Columns other than ``doc_id`` and ``text`` are
ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authwatch.llm.tables import documents, written

KINDS = ("email", "ip", "card", "phone")
LABELERS = 4

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is taken whole, so a search may start at its first digit only.
ADDRESS = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

LOOSE = (
    re.compile(r"[A-Za-z0-9._%+-]{1,64}\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]{1,63}(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]{1,63})+"),
    re.compile(r"(?<![0-9])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])"),
    re.compile(r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?![0-9])"),
    re.compile(r"(?<![0-9+])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])"),
)
SHAPES = (
    re.compile(r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"),
    re.compile(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"),
    re.compile(r"[0-9]{13,19}|[0-9]{4}(?:([\x20-])[0-9]{4})(?:\1[0-9]{4}){2}"),
    re.compile(r"\+[0-9]{1,3}[\x20.-]?\(?[0-9]{2,4}\)?(?:[\x20.-]?[0-9]{2,4}){2,4}"),
)
# Gazetteer: common top-level domains, first digits of card issuers, country codes.
ENDINGS = frozenset("com org net edu gov info io de fr es it uk eu us".split())
ISSUERS = ("3", "4", "5", "6")
COUNTRIES = ("+1", "+33", "+34", "+39", "+44", "+49")
CUES = (
    re.compile(r"mail|contact|write", re.I),
    re.compile(r"\bip\b|address|host|server", re.I),
    re.compile(r"card|visa|credit|payment", re.I),
    re.compile(r"phone|call|tel|mobile|fax", re.I),
)


def luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _valid(kind: int, text: str) -> bool:
    if kind == 0:
        return "." in text
    if kind == 1:
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in text.split(".")))
    digits = _digits(text)
    return 13 <= len(digits) <= 19 and luhn(digits) if kind == 2 else 9 <= len(digits) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their @."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) by the exact patterns, in order."""
    found = [(0, *span) for span in _emails(text)]
    for kind, pattern in ((1, ADDRESS), (2, CARD), (3, PHONE)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return found


def _votes(text: str, kind: int, start: int, end: int) -> int:
    """One base-3 digit per labeler: 0 against, 1 no opinion, 2 for."""
    span = text[start:end]
    if kind == 0:
        known = span.rpartition(".")[2].lower() in ENDINGS
    elif kind == 1:
        known = not span.startswith(("0.", "127.", "255."))
    else:
        known = span.startswith(ISSUERS if kind == 2 else COUNTRIES)
    glued = text[start - 1 : start].isalnum() or text[end : end + 1].isalnum() or text[end : end + 2].strip(".")[:1].isdigit()
    context = 0 if glued else 2 if CUES[kind].search(text, max(0, start - 30), start) else 1
    votes = (2 * bool(SHAPES[kind].fullmatch(span)), 2 * _valid(kind, span), 2 * known, context)
    return sum(vote * 3**i for i, vote in enumerate(votes))


def candidates(text: str) -> list[dict]:
    """Base spans and further candidates, each with its votes."""
    base = base_spans(text)
    found = [(*span, True) for span in base]
    for kind, pattern in enumerate(LOOSE):
        if kind == 0 and "at" not in text:
            continue
        taken = [(start, end) for k, start, end in base if k == kind]
        spans = (m.span() for m in pattern.finditer(text) if kind == 0 or _valid(kind, m[0]))
        at = 0
        for start, end in spans:
            while at < len(taken) and taken[at][1] <= start:
                at += 1
            if at == len(taken) or taken[at][0] >= end:
                found.append((kind, start, end, False))
    return [{"kind": k, "start": s, "end": e, "base": b, "votes": _votes(text, k, s, e)} for k, s, e, b in sorted(found)]


def _one_hot(kinds: np.ndarray, votes: np.ndarray) -> np.ndarray:
    """Classifier inputs: a constant, the kind, and each labeler's vote for or against."""
    opinions = votes[:, None] // 3 ** np.arange(LABELERS) % 3
    return np.column_stack([np.ones(len(kinds)), kinds[:, None] == np.arange(1, len(KINDS)), opinions == 0, opinions == 2]).astype(float)


def estimated(votes: np.ndarray, counts: np.ndarray, steps: int = 50) -> np.ndarray:
    """Probability that a vote pattern is personal data, by expectation-maximisation.

    Each labeler has its own rate of votes for and against, for true and for
    false candidates. The start is the majority vote.
    """
    opinions = votes[:, None] // 3 ** np.arange(LABELERS) % 3
    true = np.clip((opinions - 1).sum(axis=1) / (2 * LABELERS) + 0.5, 0.05, 0.95)
    for _ in range(steps):
        odds = np.zeros(len(votes))
        for sign, share in ((1, true), (-1, 1 - true)):
            weight = share * counts
            odds += sign * np.log(weight.sum() + 1)
            for labeler in opinions.T:
                rates = np.bincount(labeler, weights=weight, minlength=3) + 1
                odds += sign * np.log(rates / rates.sum())[labeler]
        true = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return true


def trained(inputs: np.ndarray, true: np.ndarray, counts: np.ndarray, steps: int = 30) -> np.ndarray:
    """Logistic regression weights for soft labels, by Newton's method."""
    weights = np.zeros(inputs.shape[1])
    share = counts / max(counts.sum(), 1)
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (share * (guess - true)) + 1e-4 * weights
        curve = (inputs * (share * guess * (1 - guess))[:, None]).T @ inputs + 1e-4 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)``: base spans, and the candidates the classifier accepts."""
    span = "array<struct<kind:int,start:int,end:int,base:boolean,votes:int>>"

    def proposed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_()), ("votes", pa.int32())]))
        for batch in batches:
            found = [candidates(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])

    found = written(docs.select("doc_id", "text").mapInArrow(proposed, f"doc_id long, spans {span}"), "span-candidates")
    # At most one row per kind and vote pattern reaches the driver.
    patterns = found.select(F.inline("spans")).groupBy("kind", "votes").count().orderBy("kind", "votes").collect()
    kinds, votes, counts = (np.array([row[i] for row in patterns], dtype=np.int64) for i in range(3))
    accepted = F.lit([]).cast("array<int>")
    if patterns:
        inputs = _one_hot(kinds, votes)
        sure = inputs @ trained(inputs, estimated(votes, counts), counts) > 0
        if sure.any():
            accepted = F.array(*(F.lit(int(code)) for code in (votes * len(KINDS) + kinds)[sure]))
    kept = F.filter("spans", lambda s: s["base"] | F.array_contains(accepted, s["votes"] * len(KINDS) + s["kind"]))
    return found.select("doc_id", kept.alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    name = lambda kind: F.get(F.array(*map(F.lit, KINDS)), kind)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark, location: str) -> DataFrame:
    """Personal data of every document: counts and digest of the base spans, and all spans."""
    found = personal_data(documents(spark, location))
    base = F.filter("spans", lambda s: s["base"])
    count = lambda i: F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == i))).cast("long")
    return found.select(
        "doc_id",
        *(count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
