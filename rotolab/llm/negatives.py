"""Hard negatives: rows of other labels that score nearly as high as an anchor's own kind.

The anchors of a chunk are joined by a minimum spanning tree.  A row's score at an anchor
differs from its score at the parent anchor by at most the length of the edge times the
row's own length.  Walking down the tree, each anchor starts from these bounds and computes
exact scores only for rows whose bounds reach a window that still matters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotolab.llm.common import saved

CHUNK = 1024  # anchors that share a tree
BLOCK = 2048  # rows scored together


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimum spanning tree of the rows of ``points``: visiting order, parents (-1 at the root) and edge lengths."""
    n = len(points)
    squares = np.square(points).sum(axis=1)
    order, parent, edge = np.zeros(n, int), np.full(n, -1), np.full(n, np.inf)
    reached = np.zeros(n, bool)
    edge[0] = 0
    for step in range(n):
        at = int(np.where(reached, np.inf, edge).argmin())
        order[step], reached[at] = at, True
        away = np.sqrt(np.maximum(0, squares + squares[at] - 2 * points @ points[at]))
        nearer = ~reached & (away < edge)
        edge[nearer], parent[nearer] = away[nearer], at
    return order, parent, edge


class BoundedScores:
    """Scores of all rows at each anchor, exact where asked for and bounded by the parent's elsewhere."""

    def __init__(self, anchors: np.ndarray, rows: np.ndarray):
        self.anchors, self.rows = anchors, rows
        self.lengths = np.sqrt(np.square(rows).sum(axis=1)) * (1 + 1e-9)
        self.order, self.parent, self.edge = spanning_tree(anchors)
        self.low = np.empty((len(anchors), len(rows)))
        self.high = np.empty((len(anchors), len(rows)))
        self.computed = 0

    def enter(self, at: int) -> None:
        """Start an anchor from its parent's bounds; the root knows only the lengths."""
        up = self.parent[at]
        away = (self.edge[at] if up >= 0 else np.sqrt(np.square(self.anchors[at]).sum())) * self.lengths * (1 + 1e-9) + 1e-6
        self.low[at] = (self.low[up] if up >= 0 else 0) - away
        self.high[at] = (self.high[up] if up >= 0 else 0) + away

    def score(self, at: int, wanted: np.ndarray) -> np.ndarray:
        """Exact scores of the wanted row numbers, which also close their bounds."""
        whole = 2 * len(wanted) > len(self.rows)
        exact = (self.rows @ self.anchors[at])[wanted] if whole else self.rows[wanted] @ self.anchors[at]
        self.low[at, wanted] = self.high[at, wanted] = exact
        self.computed += len(wanted)
        return exact


def best_in_windows(scores: BoundedScores, at: int, allowed: np.ndarray, windows: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores, its ``k`` best allowed rows and their scores; equal scores in row order.

    The ``k`` rows with the highest bounds in a window are scored first; the lowest of those
    found inside raises the floor that the bounds of all others have to reach.
    """
    low, high, floors = scores.low[at], scores.high[at], []
    for bottom, top in windows:
        open_rows = np.flatnonzero(allowed & (high >= bottom) & (low <= top))
        if len(open_rows) > k:
            centre = np.minimum(high[open_rows], top) + np.minimum(low[open_rows], top)
            open_rows = open_rows[np.argpartition(-centre, k)[:k]]
            first = scores.score(at, open_rows)
            inside = first[(first >= bottom) & (first <= top)]
            if len(inside) == k:  # less what the last bits of a repeated product may lose
                bottom = max(bottom, inside.min() - 1e-9 * (1 + abs(inside.min())))
        floors.append((bottom, top))
    reach = np.zeros(len(allowed), bool)
    for bottom, top in floors:
        reach |= (high >= bottom) & (low <= top)
    near = np.flatnonzero(reach & allowed)
    exact, found = scores.score(at, near), []
    for bottom, top in floors:
        inside = np.flatnonzero((exact >= bottom) & (exact <= top))
        inside = inside[np.argsort(-exact[inside], kind="stable")[:k]]
        found.append((near[inside], exact[inside]))
    return found


def _search(pairs: pa.Table, block: pa.Table, k: int, same: bool, percent: float) -> pa.Table:
    """The best rows of one block for each anchor of one chunk: of its own label, or of others within each positive's window."""
    block = block.sort_by("id")
    names, kept = ["anchor_id", "positive_id", "positive_score", "id", "score"], [[], [], [], [], []]
    ids, labels = np.array(block["id"].to_pylist()), np.array(block["label"].to_pylist())
    if len(pairs) and len(block):
        scores = BoundedScores(_matrix(pairs["vector"]), _matrix(block["vector"]))
        anchors, own, goals = pairs["id"].to_pylist(), pairs["label"].to_pylist(), pairs["goals"].to_pylist()
        for at in scores.order.tolist():
            scores.enter(at)
            allowed = (labels == own[at]) & (ids != anchors[at]) if same else labels != own[at]
            windows = [(-np.inf, np.inf)] if same else [(g["score"] * percent / 100 - 1e-6, g["score"]) for g in goals[at]]
            for goal, (rows, exact) in zip(goals[at] or [{"id": None, "score": None}], best_in_windows(scores, at, allowed, windows, k)):
                for column, values in zip(kept, ([anchors[at]] * len(rows), [goal["id"]] * len(rows), [goal["score"]] * len(rows), ids[rows].tolist(), exact.tolist())):
                    column.extend(values)
    kind = block.schema.field("id").type
    return pa.table([pa.array(values, t) for values, t in zip(kept, (kind, kind, pa.float64(), kind, pa.float64()))], names=names)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def mine_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", *, positives: int = 5, negatives: int = 5, percent: float = 80) -> DataFrame:
    """Negatives for each row where ``is_anchor`` holds and each of its best ``positives`` rows of the same label.

    A score is the inner product with the anchor.  A positive's negatives are the best
    ``negatives`` rows of other labels that score at most as high as it and at least
    ``percent`` of that; equal scores rank by smaller id.  Returns ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score`` (double; exact for whole-number components whose products stay
    below 2**53).  Rows with a null id or label, or a vector that is null, empty or holds
    a null or non-finite component, take no part; vectors of different lengths never
    meet.  Of rows that share an id, the one with the smallest label and vector counts.
    Anchors and positives without negatives return no rows.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    named = rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    usable = named.where("id is not null and label is not null and size(vector) > 0").where(F.forall("vector", finite))
    table = usable.groupBy("id").agg(F.min(F.struct("label", "vector", "asks")).alias("x")).select("id", "x.*", F.size("x.vector").alias("width"))
    table = saved(table, "negative-rows")
    parts = table.groupBy("width").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.ceil(F.count_if("asks") / CHUNK).cast("int").alias("chunks")).where("chunks > 0")
    placed = table.join(parts, "width")
    block, chunk = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"), F.pmod(F.xxhash64("id", F.lit(1)), F.col("chunks")).cast("int")
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    keys = ("width", "chunk", "block")
    blocks = placed.select("id", "label", "vector", "width", block.alias("block"), numbers("chunks").alias("chunk")).groupBy(*keys)
    anchors = placed.where("asks").select(*(F.col(x).alias(x) for x in ("id", "label", "vector", "width")), chunk.alias("chunk"), numbers("blocks").alias("block"))
    kind = table.schema["id"].dataType.simpleString()
    form = f"anchor_id {kind}, positive_id {kind}, positive_score double, id {kind}, score double"

    def search(asking: DataFrame, k: int, same: bool, *group: str) -> DataFrame:
        found = asking.groupBy(*keys).cogroup(blocks).applyInArrow(lambda a, b: _search(a, b, k, same, percent), form)
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    goal = f"array<struct<score: double, id: {kind}>>"
    best = search(anchors.withColumn("goals", F.lit(None).cast(goal)), positives, True, "anchor_id")
    goals = saved(best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("score", "id")).alias("goals")), "positives")
    found = search(anchors.join(goals, "id"), negatives, False, "anchor_id", "positive_id").where(percent * F.col("positive_score") <= 100 * F.col("score"))
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
