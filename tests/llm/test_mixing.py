"""The source mix against a plain computation of the targets."""

import pytest

from authwatch.llm.mixing import copies, mixed
from tests.llm.texts import ODD


def plain_targets(sizes, weights, share, most):
    """Share by weight, cut what exceeds a source's limit, and share again until nothing does."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped = {}
    while True:
        left = share * sum(sizes.values()) - sum(capped.values())
        open_ = [s for s in order if s not in capped]
        total = sum(weight[s] for s in open_)
        over = [s for s in open_ if left * weight[s] / total > most * sizes[s]]
        if not over:
            return capped | {s: left * weight[s] / total for s in open_}
        capped |= {s: most * sizes[s] for s in over}


def table(spark, rows):
    return spark.createDataFrame([(*row, 1, 2.0) for row in rows], "doc_id long, text string, source string, size int, target double")


def test_targets_and_taken_words(spark):
    sizes = {"a": 40, "b": 900, "c": 30, "d": 2000, None: 500, "é": 700, "no words": 0}
    rows = [(i, " ".join(["w"] * 10), s) for s, n in sizes.items() for i in range(n)]
    rows += [(i, text, "no words") for i, text in [(1, None), (2, ""), (3, " \n")]]
    docs = table(spark, rows)
    got = copies(docs).collect()
    assert len(got) == len(rows)
    expected = plain_targets({s: 10 * n for s, n in sizes.items()}, (3, 1, 2), 1.5, 2)
    for source, target in expected.items():
        mine = [r for r in got if r.source == source]
        assert {r.source_size for r in mine} == {10 * sizes[source]}
        assert mine[0].target == pytest.approx(target)
        assert {r.copies for r in mine} <= {0, 1, 2}
        assert sum(r.size * r.copies for r in mine) == pytest.approx(target, rel=0.15)
    assert sorted(got, key=str) == sorted(copies(docs).collect(), key=str)


def test_mix_repeats_whole_rows(spark):
    docs = table(spark, [(i, text, f"s{n % 3}") for n, (i, text) in enumerate(ODD * 20)])
    taken = sum(r.copies for r in copies(docs).collect())
    out = mixed(docs)
    assert out.schema == docs.schema
    assert out.count() == taken
    assert out.exceptAll(docs.union(docs)).isEmpty()


def test_empty_collection(spark):
    assert copies(table(spark, [])).count() == 0 and mixed(table(spark, [])).count() == 0
