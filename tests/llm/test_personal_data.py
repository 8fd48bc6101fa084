"""Personal data; all addresses and numbers are made up for the test."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from authwatch.llm import personal_data
from tests.llm.texts import ODD, table

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


@settings(max_examples=300, deadline=None)
@given(st.text("ab@.-_+ 0129()é", max_size=40))
def test_base_spans_are_those_of_the_patterns(text):
    found = [(kind, *m.span()) for kind, p in enumerate(PATTERNS) for m in re.finditer(p, text) if personal_data._valid(kind, m[0])]
    assert personal_data.base_spans(text) == found


def test_base_spans_stay_and_glued_numbers_are_added(spark):
    mail = [(i, f"mail user{i}@example.com or call +1 (202) 555-0{i}") for i in range(100, 160)]
    cards = [(i, "card 4111111111111111 paid") for i in range(160, 200)]
    rows = [*ODD, *mail, *cards, (200, "card 123 4111111111111111 paid")]
    found = personal_data.personal_data(table(spark, rows))
    spans = {r.doc_id: [(s.kind, s.start, s.end, s.base) for s in r.spans] for r in found.collect()}
    assert len(spans) == len({i for i, _ in rows})
    assert all(len(spans[i]) == 2 for i, _ in mail) and spans[1] == spans[2] == []
    assert spans[200] == [(2, 9, 25, False)]
    assert personal_data.personal_data(table(spark, ODD).limit(0)).count() == 0


def test_reliable_labelers_outweigh_noise():
    """Held-out truth: the estimate recovers it from votes of which one labeler is random."""
    pick = np.random.default_rng(4)
    truth = pick.random(20_000) < 0.6
    right = pick.random((20_000, 4)) < np.array([0.95, 0.9, 0.5, 0.9])
    votes = (np.where(right, truth[:, None], ~truth[:, None]) * 2 * 3 ** np.arange(4)).sum(axis=1)
    patterns, place, counts = np.unique(votes, return_inverse=True, return_counts=True)
    assert ((personal_data.estimated(patterns, counts)[place] > 0.5) == truth).mean() > 0.95
