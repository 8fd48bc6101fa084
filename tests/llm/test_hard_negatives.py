"""Mined negatives against scores of all pairs."""

import math
import random

import numpy as np
import pytest

from authwatch.llm import hard_negatives
from authwatch.llm.hard_negatives import mined

SCHEMA = "vec_id long, label int, embedding array<float>, score int, rank string"


def plain(rows, anchors):
    rows = {r[:2] + (tuple(r[2]),) for r in rows if None not in r[:3] and all(x is not None and math.isfinite(x) for x in r[2])}
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows]
    out = []
    for anchor, label, v in rows:
        if anchor not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, l) for i, l, w in rows if i != anchor)
        for s, i, _ in [x for x in scored if x[2] == label][:5]:
            fits = [x for x in scored if x[2] != label and 50 * -s <= 100 * -x[0] <= 95 * -s][:3]
            out += [(anchor, i, rank + 1, n, -s, -t) for rank, (t, n, _) in enumerate(fits)]
    return sorted(out)


def clustered(seed, count, scale):
    """Vectors around a few centres, with ties, equal vectors and odd rows."""
    pick = random.Random(seed)
    centres = [[pick.gauss(0, 1) for _ in range(6)] for _ in range(8)]
    rows = []
    for i in range(count):
        vector = [scale * (x + pick.gauss(0, 0.1)) for x in pick.choice(centres)]
        rows.append((i, pick.randrange(3), [float(np.float32(round(x, 1))) for x in vector], 0, "x"))
    rows += [(1000 + i, i % 2, rows[5][2], 0, "x") for i in range(40)] + rows[:3]
    return rows + [
        (2000, None, [1.0], 0, "x"),
        (2001, 1, None, 0, "x"),
        (2002, 1, [None], 0, "x"),
        (2003, 1, [math.nan], 0, "x"),
        (2004, 1, [math.inf], 0, "x"),
        (2005, 1, [], 0, "x"),
        (2006, 1, [0.5], 0, "x"),
    ]


@pytest.mark.parametrize("scale", [1, 300, 100_000])
def test_equals_all_pairs(spark, monkeypatch, scale):
    """Small trees and blocks; the scales need 32-bit, 64-bit and whole numbers to be exact."""
    monkeypatch.setattr(hard_negatives, "TREE", 100)
    monkeypatch.setattr(hard_negatives, "QUERIES", 50)
    rows = clustered(scale, 300, scale)
    table = spark.createDataFrame(rows, SCHEMA)
    got = mined(table, table.where("vec_id % 10 = 0")).collect()
    want = plain(rows, {r[0] for r in rows if r[0] % 10 == 0})
    assert len(want) > 100
    assert sorted(map(tuple, got)) == want


def test_nothing_to_search(spark):
    empty = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(1, 1, [1.0], 0, "x")], SCHEMA)
    assert mined(empty, empty).count() == mined(one, one).count() == mined(one, empty).count() == 0
