"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

The score of two rows is the inner product of their vectors, rounded down to whole steps
first so that it is exact. Candidates are dealt over cover trees of at most about
``TREE`` rows. Vectors get one more component that gives them all the same norm; then
the distance from a node to everything below it bounds the scores below it. A search
opens nodes in the order of the best score they may hold and passes over those that
cannot reach the wanted scores. What it finds is exact.

Anchors meet the trees in blocks, so a task holds one block and one tree. Of rows with the
same vector and label only the first few by id can be among the best, and only those become
candidates; all rows can be anchors.

Rows with a NULL label or vector, or a NULL or infinite component or NaN, take no part. Equal
rows count once. Shorter vectors are read with zeros at the end. Equal scores go by id. Scores
must fit 63 bits. Other columns are ignored.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authwatch.llm.tables import written

TREE = 16_384
QUERIES = 16_384
# Scores computed at once.
CELLS = 1 << 24


def points(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, label, vector)`` of the usable rows, with components in whole steps of 1/``scale``."""
    component = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", component)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return rows.where(usable).select("vec_id", "label", vector.alias("vector")).distinct()


def _matrix(vectors: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Vectors as rows, filled up with zeros, in the fastest type that keeps their inner products exact."""
    vectors = vectors.combine_chunks()
    vectors = vectors.chunk(0) if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), max(width, sizes.max(initial=1))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _exact(*matrices: np.ndarray) -> type:
    bound = max(float((m.astype(float) ** 2).sum(axis=1).max(initial=0)) for m in matrices)
    return np.float32 if bound < 2**23 else np.float64 if bound < 2**52 else np.int64


def _on_sphere(matrix: np.ndarray) -> np.ndarray:
    """The vectors with one more component, which makes their norms equal."""
    matrix = matrix.astype(float)
    squares = (matrix**2).sum(axis=1)
    return np.column_stack([matrix, np.sqrt(squares.max(initial=0) - squares)])


def _cover(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parent and covering radius of every point in a cover tree; the first point is the root.

    Below a node, children of each level are further apart than the level's radius, and each
    covers the points within it. The radius halves from level to level. Radii in the result are the
    true distances to the farthest point below.
    """
    parent, radius = np.full(len(points), -1), np.zeros(len(points))
    away = np.linalg.norm(points - points[0], axis=1)
    todo = [(0, np.arange(1, len(points)), away[1:])]
    while todo:
        node, below, away = todo.pop()
        if not len(below):
            continue
        radius[node] = away.max()
        reach = radius[node] / 2
        while len(below):
            if reach < 1e-6:
                parent[below] = node
                break
            far = away > reach
            rest = below[far]
            while len(rest):
                block = rest[:256]
                gaps = np.sqrt(np.maximum(0, 2 * (points[0] @ points[0] - points[block] @ points[rest].T)))
                free = np.ones(len(rest), bool)
                for i, centre in enumerate(block):
                    if free[i]:
                        near = free & (gaps[i] <= reach)
                        near[i] = free[i] = False
                        parent[centre] = node
                        todo.append((centre, rest[near], gaps[i, near]))
                        free &= ~near
                rest = rest[len(block) :][free[len(block) :]]
            below, away, reach = below[~far], away[~far], reach / 2
    return parent, radius


def _tree(rows: pa.Table) -> pa.Table:
    """The rows of a tree with their place in it."""
    rows = rows.sort_by("vec_id")
    parent, radius = _cover(_on_sphere(_matrix(rows["vector"])))
    return rows.append_column("node", pa.array(np.arange(len(parent)))).append_column("parent", pa.array(parent)).append_column("radius", pa.array(radius))


def index(candidates: DataFrame, keep: int) -> DataFrame:
    """``candidates`` in cover trees; of those with equal vectors and labels, the first ``keep`` by id."""
    first = F.row_number().over(Window.partitionBy("vector", "label").orderBy("vec_id"))
    kept = written(candidates.withColumn("_first", first).where(F.col("_first") <= keep).drop("_first"), "candidates")
    trees = max(1, -(-kept.count() // TREE))
    dealt = kept.withColumn("tree", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(trees)).cast("int"))
    schema = "vec_id long, label int, vector array<long>, tree int, node long, parent long, radius double"
    return written(dealt.groupBy("tree").applyInArrow(_tree, schema), "cover-trees")


@dataclass
class _Best:
    """The best scores so far of each query, as rows of (query, score, id)."""

    least: np.ndarray
    keep: int
    query: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    score: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    id: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def add(self, query: np.ndarray, score: np.ndarray, id: np.ndarray) -> None:
        query, score, id = (np.concatenate(pair) for pair in ((self.query, query), (self.score, score), (self.id, id)))
        order = np.lexsort((id, -score, query))
        query, score, id = query[order], score[order], id[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.keep - 1
        self.least[query[last]] = np.maximum(self.least[query[last]], score[last])
        top = rank < self.keep
        self.query, self.score, self.id = query[top], score[top], id[top]


def _search(queries: pa.Table, tree: pa.Table, same: bool, keep: int) -> _Best:
    """The best ``keep`` rows of the tree for each query, with the query's label or only with others.

    Scores lie between the query's ``lowest`` and ``highest``.
    """
    tree = tree.sort_by("node")
    rows = _matrix(tree["vector"])
    asked = _matrix(queries["vector"], rows.shape[1])
    rows = np.pad(rows, ((0, 0), (0, asked.shape[1] - rows.shape[1])))
    kind = _exact(rows, asked)
    rows, asked = rows.astype(kind), asked.astype(kind)
    labels, ids, radius, parent = (tree[name].to_numpy() for name in ("label", "vec_id", "radius", "parent"))
    own, anchor, highest = (queries[name].to_numpy() for name in ("label", "anchor_id", "highest"))
    norm = np.sqrt((rows.astype(float) ** 2).sum(axis=1).max())
    # Queries stretched to the norm of the candidates lie on the same sphere as they do.
    stretch = norm / np.maximum(np.sqrt((asked.astype(float) ** 2).sum(axis=1)), 1e-9)
    by_parent = np.argsort(parent, kind="stable")
    bounds = np.searchsorted(parent[by_parent], np.arange(-1, len(parent) + 1))
    best = _Best(queries["lowest"].to_numpy().copy(), keep)
    ahead = [(0.0, -1, np.arange(len(asked)), np.full(len(asked), np.inf))]
    while ahead:
        _, node, who, most = heapq.heappop(ahead)
        who = who[most >= best.least[who]]
        children = by_parent[bounds[node + 1] : bounds[node + 2]]
        step = max(1, CELLS // max(1, len(who)))
        for some in (children[i : i + step] for i in range(0, len(children) if len(who) else 0, step)):
            scores = asked[who] @ rows[some].T
            fits = (scores >= best.least[who, None]) & (scores <= highest[who, None])
            fits &= (labels[some] == own[who, None]) == same
            if fits.sum() > 4 * keep * len(who) and len(some) > keep:
                high = np.where(fits, scores, np.iinfo(np.int64).min if kind is np.int64 else -np.inf)
                fits &= scores >= np.partition(high, -keep - 1, axis=1)[:, -keep - 1, None]
            q, c = np.nonzero(fits)
            other = anchor[who[q]] != ids[some[c]]
            q, c = q[other], c[other]
            best.add(who[q], scores[q, c].astype(np.int64), ids[some[c]])
            for j in np.flatnonzero(radius[some] > 0):
                score, r, s = scores[:, j].astype(float), radius[some[j]], stretch[who]
                gap = np.sqrt(np.maximum(0, 2 * (norm**2 - s * score)))
                slack = 1 + 1e-6 * np.abs(score)
                most = score + np.where(gap > r, gap * r - r * r / 2, gap * gap / 2) / s + slack
                least = score - (gap * r + r * r / 2) / s - slack
                open_ = (most >= best.least[who]) & (least <= highest[who])
                if open_.any():
                    heapq.heappush(ahead, (-most[open_].max(), int(some[j]), who[open_], most[open_]))
    return best


def search(queries: DataFrame, trees: DataFrame, same: bool, keep: int) -> DataFrame:
    """``queries`` with ``rank``, ``found_id`` and ``score`` of their best ``keep`` rows.

    ``queries`` has (query, anchor_id, label, vector, lowest, highest); ``query`` tells them apart. ``same``
    asks for rows of the query's label, else for all others. The anchor itself is never found.
    """
    blocks = max(1, -(-queries.count() // QUERIES))
    count = int(trees.agg(F.coalesce(F.max("tree"), F.lit(-1)) + 1).first()[0])
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    if not count:
        trees, count = trees.limit(0), 1
    dealt = queries.withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int")).withColumn("in_tree", every(count))
    copied = trees.withColumn("of_block", every(blocks))

    def found(asked: pa.Table, tree: pa.Table) -> pa.Table:
        if not asked.num_rows or not tree.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in ("query", "found_id", "score")})
        best = _search(asked, tree, same, keep)
        return pa.table({"query": asked["query"].to_numpy()[best.query], "found_id": best.id, "score": best.score})

    pairs = dealt.groupBy("block", "in_tree").cogroup(copied.groupBy("of_block", "tree"))
    each = pairs.applyInArrow(found, "query long, found_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "found_id"))
    return each.withColumn("rank", rank).where(F.col("rank") <= keep)


def _queries(rows: DataFrame, lowest: Column, highest: Column) -> DataFrame:
    numbered = rows.select(
        F.monotonically_increasing_id().alias("query"), "*", lowest.cast("long").alias("lowest"), highest.cast("long").alias("highest")
    )
    return written(numbered, "searches")


def mined(
    rows: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    scale: int = 256,
) -> DataFrame:
    """The best ``negatives`` rows of other labels for each anchor and each of its best ``positives``.

    A negative's score lies between ``least_percent`` and ``most_percent`` of the positive's. ``anchors`` has the
    columns of ``rows`` (vec_id, label, embedding).
    """
    trees = index(points(rows, scale), max(positives, negatives) + 1)
    wanted = points(anchors, scale).withColumnRenamed("vec_id", "anchor_id")
    unbounded = F.lit(2**62)
    asked = _queries(wanted, -unbounded, unbounded)
    near = search(asked, trees, True, positives).select("query", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    pairs = near.join(asked.select("query", "anchor_id", "label", "vector"), "query").drop("query")
    score = F.col("positive_score")
    windows = _queries(pairs, F.ceil(score * least_percent / 100), F.floor(score * most_percent / 100))
    found = search(windows, trees, False, negatives)
    return found.join(windows.select("query", "anchor_id", "positive_id", "positive_score"), "query").select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
