"""Proofs of the manifest against a tree built in one piece."""

import hashlib

import pytest
from pyspark.sql import functions as F

from authwatch.llm import merkle_manifest
from authwatch.llm.merkle_manifest import folded, proofs

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, number int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("levels", [2, 8])
def test_proofs_lead_to_the_root(spark, levels):
    """With records of two levels, small trees are several records high."""
    rows = [(i, f"s{i % 3}", "en", i, f"text é {i}", "x", 1) for i in range(77)]
    rows += [(i, None, None, None, None, "x", 1) for i in range(17)] + [(5, "s", "one", 3, "", "x", 1)]
    rows += [(7, "s", "equal", 1, "again", "x", 1)] * 9
    got = proofs(spark.createDataFrame(rows, SCHEMA), keep=["text"], span=levels).withColumn("up", folded("leaf")).collect()
    assert sorted(r.leaf for r in got) == sorted(map(plain_leaf, rows))
    trees = {}
    for row in sorted(rows, key=lambda r: r[0]):
        trees.setdefault(row[2], []).append(plain_leaf(row))
    subroots = [plain_root(trees[k]) for k in sorted(trees, key=lambda k: (k is not None, k or ""))]
    assert {r.subroot for r in got} == set(subroots)
    assert {r.root for r in got} == {r.up for r in got} == {plain_root(subroots)}


def test_changed_rows_fail(spark):
    rows = [(i, "s", "en", i, "t", "x", 1) for i in range(20)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("seen", merkle_manifest.leaf("doc_id", "source", "lang", "doc_id", "text"))
    changed = docs.withColumn("seen", F.when(F.col("doc_id") == 3, F.lit("0")).otherwise(F.col("seen")))
    got = proofs(changed, keep=["seen"]).select("doc_id", (folded("seen") == F.col("root")).alias("ok")).collect()
    assert {r.doc_id for r in got if not r.ok} == {3}


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, None, None, None, None, "x", 1)], SCHEMA)
    (row,) = proofs(one).collect()
    assert row.leaf == row.subroot == row.root and row.proof == []
    assert proofs(one.where("doc_id = 2")).count() == 0
