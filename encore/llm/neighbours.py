"""Exact top-k by inner product as a Voronoi join.

Vectors are grouped by their nearest pivot. From each group's summary (size, radius about
the pivot) follow bounds on the product of any query near one pivot with any vector near
another: a query group's k-th best score is at least the level that groups with k vectors
reach for sure, and a data group whose upper bound lies below that level is not sent to it.
What remains is solved in blocks, and the blocks' winners are ranked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.session import table_path

PIVOTS = 16
BLOCK_ROWS = 4096  # of data or queries in one local problem


def to_integers(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component in double precision; null for a vector that is
    null or holds a null, infinite or undefined component."""
    usable = vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.when(usable, F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long")))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _assign(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Adds the nearest pivot's number (lowest on ties) and the distance to it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch["vector"])
                squares = (x**2).sum(1)[:, None] - 2 * x @ pivots.T + (pivots**2).sum(1)
                cell = squares.argmin(1)
                away = np.sqrt(np.maximum(squares[np.arange(len(x)), cell], 0))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(away)], [*batch.schema.names, "cell", "away"])

    return vectors.mapInArrow(run, vectors.select("*", F.lit(0).cast("long").alias("cell"), F.lit(0.0).alias("away")).schema)


def _needed(cells: pd.DataFrame, queries: pd.DataFrame, pivots: np.ndarray, k: int) -> dict[int, list[int]]:
    """By query cell: the data cells that can hold one of the k best."""
    out = {}
    for q in queries.itertuples():
        centre, norm = pivots[q.cell], np.linalg.norm(pivots[q.cell])
        middle = pivots[cells.cell] @ centre
        # |<q, x> - <centre, pivot>| is at most this for q and x within their radii
        slack = norm * cells.radius + q.radius * np.linalg.norm(pivots[cells.cell], axis=1) + q.radius * cells.radius
        low, high = (middle - slack).to_numpy(), (middle + slack).to_numpy()
        order = np.argsort(-low)
        enough = np.cumsum(cells["size"].to_numpy()[order]) > k  # one more, as a query's own row does not count
        level = low[order][enough.argmax()] if enough.any() else -np.inf
        out[int(q.cell)] = [int(c) for c in cells.cell[high >= level - 1e-6 * max(1.0, abs(level))]]
    return out


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's k highest products, ties to the smaller id.

    Both inputs hold ``vec_id`` (unique) and ``vector`` (array of long, one length throughout);
    a query's own row is no candidate. Rows with a null vector take no part. Fewer than k
    candidates are all returned; no vectors give no rows.
    """
    queries, vectors = (df.select("vec_id", "vector").where(F.col("vector").isNotNull() & F.col("vec_id").isNotNull()) for df in (queries, vectors))
    spread = vectors.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(PIVOTS).collect()
    if not spread:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = np.array([r.vector for r in spread], float)
    data, asked = _assign(vectors, pivots), _assign(queries, pivots)
    cells, groups = (df.groupBy("cell").agg(F.count("*").alias("size"), F.max("away").alias("radius")).toPandas() for df in (data, asked))
    routes = _needed(cells, groups, pivots, k)
    data_blocks, query_blocks = ({int(c): -(-int(n) // BLOCK_ROWS) for c, n in zip(df["cell"], df["size"], strict=True)} for df in (cells, groups))
    to_data = {q: [(d, data_blocks[d]) for d in wanted] for q, wanted in routes.items()}
    to_queries = {d: [(q, query_blocks[q]) for q, wanted in routes.items() if d in wanted] for d in data_blocks}
    left = _dealt(asked, query_blocks, to_data).groupBy("own", "own_block", "other", "other_block")
    right = _dealt(data, data_blocks, to_queries).groupBy("other", "other_block", "own", "own_block")

    def solve(some: pa.Table, others: pa.Table) -> pa.Table:
        ids, query_ids = others["vec_id"].to_numpy(), some["vec_id"].to_numpy()
        order = np.argsort(ids)[::-1]  # on equal scores the later place, the smaller id, wins
        ids = ids[order]
        found = []
        if len(ids) and len(query_ids):
            x, y = _matrix(some["vector"].combine_chunks()), _matrix(others["vector"].combine_chunks())[order]
            for at in range(0, len(x), 256):
                scores = (x[at : at + 256] @ y.T).astype(np.int64)
                keys = scores * len(ids) + np.arange(len(ids))
                keys[query_ids[at : at + 256, None] == ids] = -np.iinfo(np.int64).max
                best = np.argpartition(-keys, min(k, len(ids)) - 1, axis=1)[:, :k]
                rows = np.repeat(np.arange(len(scores)), best.shape[1])
                found.append((query_ids[at + rows], ids[best.ravel()], scores[rows, best.ravel()]))
        columns = [np.concatenate([f[i] for f in found]) if found else np.empty(0, np.int64) for i in range(3)]
        table = pa.table(columns, ["query_id", "vec_id", "score"])
        return table.filter(pa.array(columns[0] != columns[1]))

    winners = left.cogroup(right).applyInArrow(solve, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return winners.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _dealt(df: DataFrame, blocks: dict[int, int], routes: dict[int, list[tuple[int, int]]]) -> DataFrame:
    """One copy of each row for every opposite block that its cell meets; a cell's rows are
    split into blocks by a hash of the id, so equal vectors do not gather in one."""
    plan = df.sparkSession.createDataFrame([(c, blocks[c], o, n) for c, met in routes.items() for o, n in met], "own long, blocks long, other long, others long")
    met = df.join(F.broadcast(plan), df["cell"] == plan["own"])  # at most PIVOTS squared rows
    return met.select("vec_id", "vector", "own", F.pmod(F.xxhash64("vec_id"), "blocks").alias("own_block"), "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("others") - 1)).alias("other_block"))


def nearest_vectors(spark: SparkSession, tables_dir: str, k: int = 10, every: int = 100) -> DataFrame:
    """The k best matches of each vector whose id is divisible by ``every``, among all others."""
    table = spark.read.parquet(table_path(tables_dir, "embeddings"))
    vectors = table.select("vec_id", to_integers(F.col("embedding")).alias("vector"))
    return top_products(vectors.where(F.col("vec_id") % every == 0), vectors, k)
