"""Hard negatives for embedding training, found with cover trees by inner product.

A candidate's vector gets one more component, which brings all candidates of a tree to the
same length. Candidates then lie on a sphere, and a node's covering radius, the largest angle
between its centre and anything below it, bounds the inner product of a query with
everything in the node from both sides. Radii halve from level to level.

Queries descend through a tree together, one level at a time. Nodes that lie outside a
query's window of scores are left. Each query first reads its most promising leaf; of the
others, it then reads only those that can still improve its best results. What is in a leaf is
compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitekpi.session import materialize

# Rows in a tree, queries that are asked together, and rows in a leaf that isn't split further.
TREE_ROWS = 16_384
QUERY_ROWS = 4_096
LEAF_ROWS = 64
# Allowance for rounding in angles, as a share of the largest possible score.
SLACK = 1e-6
NOTHING = -(1 << 62)


@dataclass
class Level:
    """Nodes of one level: the row of each centre, covering radius (angle), range of rows, and parent."""

    centre: np.ndarray
    radius: np.ndarray
    start: np.ndarray
    end: np.ndarray
    parent: np.ndarray
    leaf: np.ndarray


def _cover(points: np.ndarray, radius: float) -> np.ndarray:
    """For each point the index of a centre within ``radius``; centres are more than that apart, and point 0 is one."""
    near, owner = np.cos(min(radius, np.pi)), np.full(len(points), -1)
    left = np.arange(len(points))
    while len(left):
        some = left[:256]
        close = points[some] @ points[some].T >= near
        free, centres = np.ones(len(some), bool), []
        for i in range(len(some)):
            if free[i]:
                centres.append(i)
                free &= ~close[i]
        found = points[left] @ points[some[centres]].T
        best = found.argmax(1)
        hit = found[np.arange(len(left)), best] >= near
        hit[centres], best[centres] = True, np.arange(len(centres))  # a centre covers itself whatever the rounding
        owner[left[hit]] = some[centres][best[hit]]
        left = left[~hit]
    return owner


class CoverTree:
    """A cover tree over the rows of ``vectors``, which ``order`` lists leaf by leaf."""

    def __init__(self, vectors: np.ndarray):
        squares = (vectors * vectors).sum(1)
        self.length = np.sqrt(squares.max(initial=0)) or 1.0
        sphere = np.column_stack([vectors, np.sqrt(np.maximum(self.length**2 - squares, 0))]) / self.length
        self.order = np.arange(len(vectors))
        self.levels: list[Level] = []
        nodes, radius = [(0, len(vectors), -1)], np.pi
        while nodes:
            rows = []
            for start, end, parent in nodes:
                own = self.order[start:end]
                widest = np.arccos(np.clip((sphere[own] @ sphere[own[0]]).min(), -1, 1))
                rows.append((own[0], widest, start, end, parent, end - start <= LEAF_ROWS or widest < 1e-4))
            level = Level(*(np.array(c) for c in zip(*rows)))
            self.levels.append(level)
            radius /= 2
            following = []
            for number in np.flatnonzero(~level.leaf):
                start, end = level.start[number], level.end[number]
                own = self.order[start:end]
                owner = _cover(sphere[own], radius)
                if 2 * len(np.unique(owner)) > len(own):
                    # Too scattered: most centres would stand for one row alone.
                    level.leaf[number] = True
                    continue
                # The parent's centre stays the first one, and each centre the first of its rows.
                ranked = np.lexsort([np.arange(len(own)) != owner, owner])
                self.order[start:end] = own[ranked]
                edges = np.flatnonzero(np.diff(owner[ranked], prepend=-1, append=-1))
                following += [(start + a, start + b, number) for a, b in zip(edges[:-1], edges[1:])]
            nodes = following
        self.vectors = vectors[self.order]


def search(tree: CoverTree, asked: np.ndarray, low: np.ndarray, high: np.ndarray, most: int, allowed, tie: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """(query, row, score, n_read): up to ``most`` best rows of the tree with a score from ``low`` to ``high`` for each query.

    ``allowed(queries, rows)`` says which rows a query may have; of equal scores, the lower
    ``tie`` comes first. n_read is the number of scores computed in leaves.
    """
    n, rows = len(asked), len(tree.order)
    rank = np.empty(rows, np.int64)
    rank[np.lexsort([np.arange(rows), tie])] = np.arange(rows)[::-1]
    by_rank = np.argsort(rank)
    size = np.sqrt((asked * asked).sum(1))
    widest = size * tree.length
    best = np.full((n, most), NOTHING)  # score * rows + rank: one number to compare
    read = 0

    def promise(level, nodes, queries):
        centre = tree.vectors[level.start[nodes]]
        angle = np.arccos(np.clip(asked[queries] @ centre.T / np.maximum(widest[queries], 1e-300)[:, None], -1, 1))
        most_, least = (np.cos(np.clip(angle + s * level.radius[nodes], 0, np.pi)) * widest[queries][:, None] for s in (-1, 1))
        margin = SLACK * widest[queries][:, None] + 1e-9
        return most_ + margin, (most_ + margin >= low[queries][:, None]) & (least - margin <= high[queries][:, None])

    def visit(queries, start, end):
        nonlocal read
        own = tree.order[start:end]
        scores = np.rint(asked[queries] @ tree.vectors[start:end].T).astype(np.int64)
        read += scores.size
        fits = (scores >= low[queries][:, None]) & (scores <= high[queries][:, None]) & allowed(queries, own)
        keys = np.where(fits, scores * rows + rank[own], NOTHING)
        both = np.concatenate([best[queries], keys], 1)
        best[queries] = -np.partition(-both, most - 1, 1)[:, :most] if both.shape[1] > most else both

    leaves, bounds = [], []
    alive = np.ones((n, 1), bool)
    for depth, level in enumerate(tree.levels):
        nodes = np.arange(len(level.start)) if not depth else np.flatnonzero(alive.any(0)[level.parent])
        open_, bound = np.zeros((n, len(level.start)), bool), np.full((n, len(nodes)), -np.inf)
        if len(nodes):
            bound, inside = promise(level, nodes, np.arange(n))
            open_[:, nodes] = inside if not depth else inside & alive[:, level.parent[nodes]]
            ends = level.leaf[nodes]
            leaves += zip(level.start[nodes[ends]], level.end[nodes[ends]])
            bounds.append(np.where(open_[:, nodes[ends]], bound[:, ends], -np.inf))
        alive = open_
    if not leaves:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.int64), 0
    bounds = np.concatenate(bounds, 1)
    first = bounds.argmax(1)
    for leaf in np.unique(first):
        visit(np.flatnonzero((first == leaf) & np.isfinite(bounds[:, leaf])), *leaves[leaf])
    bounds[np.arange(n), first] = -np.inf
    for leaf in np.argsort(-bounds.max(0), kind="stable"):
        worst = best.min(1)
        open_ = np.isfinite(bounds[:, leaf]) & ((worst == NOTHING) | (bounds[:, leaf] >= worst // rows))
        if open_.any():
            visit(np.flatnonzero(open_), *leaves[leaf])
    query, place = np.nonzero(best > NOTHING)
    score, at = np.divmod(best[query, place], rows)
    return query, by_rank[at], score, read


def _best_rows(queries: DataFrame, rows: DataFrame, n_rows: int, n_queries: int, most: int, same_label: bool) -> DataFrame:
    """(_query, vec_id, _row, score, rank): the ``most`` best rows of all for each query, in blocks of rows and queries."""
    trees, blocks = -(-n_rows // TREE_ROWS) or 1, -(-n_queries // QUERY_ROWS) or 1
    held = rows.select("_row", "vec_id", "label", "vector", F.pmod(F.xxhash64("_row"), F.lit(trees)).cast("long").alias("tree"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = queries.select("_query", "vec_id", "label", "vector", "low", "high", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(trees - 1).cast("long"))).alias("tree"), F.pmod(F.xxhash64("_query"), F.lit(blocks)).cast("int").alias("block"))

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        names = ["_query", "vec_id", "_row", "score"]
        if asked.empty or held.empty:
            return pd.DataFrame(columns=names, dtype="int64")
        ids, labels, own, of = (x.to_numpy() for x in (held["vec_id"], held["label"], asked["vec_id"], asked["label"]))

        def allowed(queries, rows):
            same = of[queries][:, None] == labels[rows]
            return same & (own[queries][:, None] != ids[rows]) if same_label else ~same

        tree = CoverTree(np.stack(held["vector"].to_numpy()).astype(float))
        query, row, score, _ = search(tree, np.stack(asked["vector"].to_numpy()).astype(float), asked["low"].to_numpy(), asked["high"].to_numpy(), most, allowed, ids)
        return pd.DataFrame(dict(zip(names, (asked["_query"].to_numpy()[query], ids[row], held["_row"].to_numpy()[row], score))))

    found = asked.groupBy("tree", "block").cogroup(held.groupBy("tree", "block")).applyInPandas(compare, "_query long, vec_id long, _row long, score long")
    order = Window.partitionBy("_query").orderBy(F.desc("score"), "vec_id", "_row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: str = "vec_id % 100 = 0",
    n_positives: int = 5,
    n_negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``anchors``
    selects, a condition on vec_id and label.

    Components are scaled and rounded down to integers, so scores are exact inner products.
    An anchor's positives are the ``n_positives`` best other rows of its label; the
    negatives of a positive are the ``n_negatives`` best rows of other labels whose score is
    within ``window`` percent of the positive's. Equal scores are ordered by id. Rows without
    id, label or vector, or with a null or non-finite component, take no part; all
    vectors need the same length. Of rows with one id, each counts, and none is a positive of
    another; equal rows count once. An empty table gives an empty result.
    """
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull()
    sound = F.forall(vector_col, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.where(usable & sound).select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"), whole.alias("vector")).distinct()
    rows = materialize(rows.withColumn("_row", F.monotonically_increasing_id()), "labelled-vectors")
    own = rows.where(anchors)
    n_rows, n_anchors = rows.count(), own.count()

    any_score = (F.lit(-(1 << 62)).alias("low"), F.lit(1 << 62).alias("high"))
    asked = own.select(F.col("_row").alias("_query"), "vec_id", "label", "vector", *any_score)
    positives = _best_rows(asked, rows, n_rows, n_anchors, n_positives, True)
    positives = positives.select(F.col("_query").alias("_anchor"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    # A window holds integers from the lower share, rounded up, to the upper share, rounded down.
    low, high = (F.expr(f"CAST({r}(CAST(positive_score AS DECIMAL(20, 0)) * {int(p)} / 100) AS LONG)") for r, p in zip(("ceil", "floor"), window))
    pairs = positives.withColumn("low", low).withColumn("high", high).where("low <= high").join(own, F.col("_anchor") == F.col("_row"))
    pairs = materialize(pairs.drop("_row").withColumn("_query", F.monotonically_increasing_id()), "anchor-positives")

    negatives = _best_rows(pairs, rows, n_rows, n_positives * n_anchors, n_negatives, False)
    negatives = negatives.select("_query", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return pairs.select("_query", F.col("vec_id").alias("anchor_id"), "positive_id", "positive_score").join(negatives, "_query").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
