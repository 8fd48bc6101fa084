"""Quality rules, sharding, secrets and repeated lines against plain Python."""

import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from authwatch.llm import line_dedup, quality_rules, secret_scan, sharding
from tests.llm.texts import ODD, prose, table

REPEATING = " ".join(prose(1, 12) * 3 + prose(2, 20))
ROWS = [*ODD, (10, REPEATING), (11, "# a | b\n# a | b\n\nother line"), (12, " ".join(prose(3, 40)))]


def measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(repeated)


def test_ledger_matches_plain_python(spark):
    found = quality_rules.ledger(table(spark, ROWS)).collect()
    assert Counter((r[0], *r[1:7]) for r in found) == Counter((i, *measured(t)) for i, t in ROWS)


def test_policies_and_ablation_read_the_ledger(spark):
    docs = table(spark, ROWS)
    assert [r.doc_id for r in quality_rules.accepted(docs).collect()] == [12]
    assert quality_rules.accepted(docs).columns == docs.columns
    ledger = quality_rules.ledger(docs)
    cost = {r.rule: (r.failing, r.only_this) for r in quality_rules.ablation(ledger, quality_rules.BASE).collect()}
    assert cost == {"few_words": (8, 8), "repeated_words": (1, 1)}
    assert quality_rules.accepted(docs.limit(0)).count() == 0


def test_shards_are_even_and_reproducible(spark):
    docs = table(spark, [*ODD, *((i, f"text {i % 3}") for i in range(20, 95))])
    rows = sharding.sharded(docs, shards=4).collect()
    assert rows and Counter(rows) == Counter(sharding.sharded(docs.repartition(5), shards=4).collect())
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert all(slot == list(range(len(slot))) for slot in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    texts = {i: t or "" for i, t in ODD if i != 4}
    assert all(r.text_crc32 == zlib.crc32(texts[r.doc_id].encode()) for r in rows if r.doc_id in texts)
    assert sharding.sharded(docs.limit(0)).count() == 0


@pytest.mark.parametrize("total", [1, 2, 3, 17, 100])
def test_permutation_is_complete(spark, total):
    places = spark.range(total).select(sharding.permuted(F.col("id"), F.lit(total).cast("long"), 5).alias("p"))
    assert sorted(r.p for r in places.collect()) == list(range(total))


def test_trigram_queries():
    assert secret_scan.trigram_query("x(abc|abcd)y+") == [[["abc", "xab"], ["abc", "bcd", "xab"]]]
    assert secret_scan.trigram_query("[0-9a-f]{24,}") == []


def test_secrets_match_a_plain_search(spark):
    # All secrets here are made up for the test.
    texts = [
        "é token = 'abcdef123' then Password:short",
        "AKIA" + "Q" * 16 + " and " + "0f" * 13,
        "secret=token: abcdefgh",
        "xoxb-" + "1a" * 8 + " api_key=" + "9c" * 14,
    ]
    rows = [*ODD, *enumerate(texts, start=50)]
    expected = Counter()
    for doc_id, text in rows:
        spans = [(s, k, e) for k, rule in enumerate(secret_scan.RULES) for s, e in secret_scan.matches_in(text or "", rule)]
        expected[doc_id, tuple(sorted(spans))] += 1
    found = secret_scan.secrets(table(spark, rows)).collect()
    assert Counter((r.doc_id, tuple((s.start, s.rank, s.end) for s in r.found)) for r in found) == expected


LINE = "This line is long enough to count as boilerplate"


def test_lines_one_edit_from_an_earlier_line_go(spark):
    rows = [
        *ODD,
        (20, f"{LINE}\nshort\nsomething entirely different here"),
        (21, f"{LINE}!\nshort\nkept because it is new to everyone"),
        (22, LINE.replace("long", "lonk")),
        (23, LINE.replace("long", "wide")),
        (24, f"new text of its own stands here\n{LINE}"),
    ]
    docs = table(spark, rows)
    gone = {(r.doc_id, r.line_no, r.kept_doc_id) for r in line_dedup.repeated_lines(docs).collect()}
    assert gone == {(21, 0, 20), (21, 1, 20), (22, 0, 20), (24, 1, 20)}
    left = line_dedup.without_repeated_lines(docs)
    texts = {r.doc_id: r.text for r in left.collect()}
    assert texts[21] == "short\nkept because it is new to everyone" and texts[24] == "new text of its own stands here"
    assert 22 not in texts and left.count() == len(rows) - 1 and left.columns == docs.columns
