"""Exact top-k search by inner product as a Voronoi join.

Vectors are grouped by their nearest pivot.  Each group's summary (rows, largest distance
to its pivot, largest length) bounds the scores that a query can find there from above and
below.  A query is sent only to groups whose upper bound reaches the k-th best score that
the lower bounds already guarantee.  Large groups are cut into blocks and many queries into
shares, so that a task compares a bounded number of each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotolab.llm.common import saved

BLOCK = 2048  # vectors solved together; a crowded group becomes many blocks
QUERIES = 8192  # queries that meet a block at once, on average; more are dealt into shares


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _usable(vector: str):
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(vector, finite)


def assign_pivots(rows: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """The nearest pivot of each vector of ``rows(id, vector)``: adds pivot, radius and norm.

    ``pivots`` holds a matrix for each number of components; vectors of other lengths
    share the zero vector.
    """

    def nearest(batches):
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                x, p = _matrix(part.column(1)), pivots.get(int(size), np.zeros((1, size)))
                norms = np.square(x).sum(axis=1)
                apart = norms[:, None] - 2 * x @ p.T + np.square(p).sum(axis=1)
                best = apart.argmin(axis=1)
                radius = np.sqrt(np.square(x - p[best]).sum(axis=1))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.full(len(x), size, np.int32)), pa.array(best.astype(np.int32)), pa.array(radius), pa.array(np.sqrt(norms))], ["id", "vector", "width", "pivot", "radius", "norm"])

    return rows.mapInArrow(nearest, f"id {rows.schema['id'].dataType.simpleString()}, vector array<double>, width int, pivot int, radius double, norm double")


def top_matches(data: DataFrame, is_query, k: int, id_col: str = "vec_id", vector_col: str = "embedding", *, pivots: int = 32) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row where ``is_query`` holds, never the row itself.

    Returns ``query_id``, ``rank`` from 1, the match's id as ``id_col`` and ``score``
    (double; exact for whole-number components whose products sum below 2**53).  Equal
    scores rank by smaller id; queries with fewer candidates return them all.  Vectors
    that are null, empty or hold a null or non-finite component take no part, and
    vectors of different lengths never match.
    """
    rows = data.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")).where("id is not null").where(_usable("vector"))
    chosen: dict[int, list] = {}
    for r in rows.orderBy(F.xxhash64("id"), "id").limit(pivots).select("vector").collect():
        chosen.setdefault(len(r["vector"]), []).append(r["vector"])
    points = {size: np.array(p) for size, p in chosen.items()}
    placed = assign_pivots(rows.select("id", "vector"), points)
    counts = placed.groupBy("width", "pivot").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    home = saved(placed.join(F.broadcast(counts), ["width", "pivot"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).drop("blocks"), "vectors")
    summary = home.groupBy("width", "pivot").agg(F.count("*").alias("n"), F.max("radius").alias("radius"), F.max("norm").alias("norm"), (F.max("block") + 1).alias("blocks")).toArrow()
    shipped = data.sparkSession.sparkContext.broadcast({name: summary[name].to_numpy() for name in summary.column_names})

    def visit(batches):
        about = shipped.value
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                q, mine = _matrix(part.column(1)), np.flatnonzero(about["width"] == size)
                centre = q @ points.get(int(size), np.zeros((1, size)))[about["pivot"][mine]].T
                length = np.sqrt(np.square(q).sum(axis=1))[:, None]
                slack = length * about["radius"][mine] * (1 + 1e-9) + 1e-6
                upper = np.minimum(centre + slack, length * about["norm"][mine] * (1 + 1e-9) + 1e-6)
                order = np.argsort(slack - centre, axis=1)
                sure = np.take_along_axis(centre - slack, order, axis=1)
                held = np.cumsum(about["n"][mine][order], axis=1) >= k + 1  # one of them may be the query itself
                floor = np.where(held.any(axis=1), sure[np.arange(len(q)), held.argmax(axis=1)], -np.inf)
                row, group = np.nonzero(upper >= floor[:, None])
                found = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*found.columns, *(pa.array(about[x][mine][group]) for x in ("width", "pivot", "blocks"))], ["id", "vector", "width", "pivot", "blocks"])

    kind = rows.schema["id"].dataType.simpleString()
    asking = rows.where("asks").select("id", "vector")
    shares = -(-asking.count() // QUERIES) or 1
    asked = asking.mapInArrow(visit, f"id {kind}, vector array<double>, width int, pivot int, blocks int")
    asked = asked.withColumn("share", F.pmod(F.xxhash64("id"), F.lit(shares)).cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = home.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))

    def solve(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        asks, ids = np.array(queries["id"].to_pylist()), np.array(vectors["id"].to_pylist())
        out: list[list] = [[], [], []]
        if len(asks) and len(ids):
            x = _matrix(vectors["vector"])
            for at in range(0, len(asks), 256):
                scores = _matrix(queries["vector"].slice(at, 256)) @ x.T
                for ask, score in zip(asks[at : at + 256], scores):
                    others = np.flatnonzero(ids != ask)
                    if len(others) > k:
                        others = others[score[others] >= np.partition(score[others], -k)[-k]]
                    best = others[np.lexsort((ids[others], -score[others]))[:k]]
                    for column, values in zip(out, ([ask] * len(best), ids[best], score[best])):
                        column.extend(values)
        types = (queries.schema.field("id").type, queries.schema.field("id").type, pa.float64())
        return pa.table([pa.array([getattr(v, "item", lambda v=v: v)() for v in c], t) for c, t in zip(out, types)], names=["query_id", "id", "score"])

    keys = ("width", "pivot", "block", "share")
    found = asked.select("id", "vector", *keys).groupBy(*keys).cogroup(met.select("id", "vector", *keys).groupBy(*keys)).applyInArrow(solve, f"query_id {kind}, id {kind}, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
