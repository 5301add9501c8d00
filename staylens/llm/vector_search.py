"""Exact top-k search by inner product with multi-resolution segment bounds.

A vector is cut into equal segments, each summed up by its mean and deviation.
For two vectors these give a lower bound of their distance, and with the norms an
upper bound of their inner product. Bounds over few, long segments discard most
rows; finer segments discard more; only the survivors are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 32_768
QUERY_ROWS = 2_048
TILE_ROWS = 4_096
SEGMENTS = (4, 16)


def whole_components(vector: Column, scale: float) -> Column:
    """``floor(scale * x)`` of every component; null if one isn't finite."""
    doubles = vector.cast("array<double>")
    usable = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(usable & (F.size(doubles) > 0), F.transform(doubles, lambda x: F.floor(x * scale)))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of every query vector with all other rows.

    ``vectors`` has ``vec_id`` and ``vector`` (array of long; null takes no part).
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores
    rank by smaller ``vec_id``, and all rows are returned if there are fewer than
    ``k``. Rows with a query's own ``vec_id`` are never its candidates; repeated
    candidates rank once each, and a repeated query id is asked once, with its
    smallest vector. Vectors of another length than the query's don't compare.

    Rows are packed into blocks of bounded size, and every block of queries meets
    every block of rows in a task of its own.
    """
    rows = vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL").withColumn("length", F.size("vector"))
    queries = rows.where(is_query).groupBy("vec_id", "length").agg(F.min("vector").alias("vector"))
    row_blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    query_blocks = max(1, -(-queries.count() // QUERY_ROWS))
    pairs = (
        _blocks(rows, row_blocks, "row").withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
        .join(
            _blocks(queries, query_blocks, "query")
            .withColumn("row_block", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1)))),
            ["length", "row_block", "query_block"],
        )
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples(index=False):
                yield block_top_k(
                    np.frombuffer(pair.query_ids, "<i8"), np.frombuffer(pair.query_data, "<i8").reshape(-1, pair.length),
                    np.frombuffer(pair.row_ids, "<i8"), np.frombuffer(pair.row_data, "<i8").reshape(-1, pair.length), k,
                )

    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = pairs.mapInPandas(search, "query_id long, vec_id long, score long")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _blocks(rows: DataFrame, count: int, kind: str) -> DataFrame:
    """Rows dealt evenly into ``count`` blocks for each vector length, as matrices."""
    dealt = rows.withColumn(f"{kind}_block", (F.monotonically_increasing_id() % count).cast("int"))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        order = np.argsort(group["vec_id"].to_numpy(), kind="stable")
        return pd.DataFrame({
            "length": group["length"].iloc[:1].astype("int32"), f"{kind}_block": group[f"{kind}_block"].iloc[:1],
            f"{kind}_ids": [group["vec_id"].to_numpy("<i8")[order].tobytes()],
            f"{kind}_data": [np.stack(group["vector"].to_numpy())[order].astype("<i8").tobytes()],
        })

    schema = f"length int, {kind}_block int, {kind}_ids binary, {kind}_data binary"
    return dealt.groupBy("length", f"{kind}_block").applyInPandas(pack, schema)


def segment_summary(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, scaled so that the inner product of
    two summaries is at least that of the vectors."""
    edges = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    parts = [vectors[:, a:b].astype(np.float64) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    scaled = [f(part, axis=1) * np.sqrt(part.shape[1]) for part in parts for f in (np.mean, np.std)]
    return np.stack(scaled, axis=1)


def block_top_k(query_ids: np.ndarray, queries: np.ndarray, row_ids: np.ndarray, rows: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best rows of one block for each query, as query, row and score.

    ``row_ids`` ascend, so an equal score later in the block never wins. The bound
    follows from |q - r|^2 >= sum of length * ((mean_q - mean_r)^2 + (dev_q - dev_r)^2).
    """
    exact = float(np.abs(queries).max()) * float(np.abs(rows).max()) * rows.shape[1] < 2.0**53
    kind = np.float64 if exact else object  # doubles hold these sums exactly; otherwise Python's integers do
    asked, given = queries.astype(kind), rows.astype(kind)
    levels = [(segment_summary(queries, n), segment_summary(rows, n)) for n in SEGMENTS]
    best = np.full((len(queries), k), -np.inf, kind)
    ids = np.zeros((len(queries), k), np.int64)
    for at in range(0, len(rows), TILE_ROWS):
        tile = np.arange(at, min(at + TILE_ROWS, len(rows)))
        open_queries = np.arange(len(queries))
        for summary, of_rows in levels:
            bound = summary[open_queries] @ of_rows[tile].T
            bound += 1e-9 * np.abs(bound) + 1e-6 * (1 + np.abs(bound).max(initial=0) * 1e-6)
            hopeful = bound >= best[open_queries, -1:].astype(np.float64)
            open_queries, tile = open_queries[hopeful.any(axis=1)], tile[hopeful.any(axis=0)]
        if not len(tile) or not len(open_queries):
            continue
        scores = asked[open_queries] @ given[tile].T
        scores[query_ids[open_queries, None] == row_ids[tile]] = -np.inf
        scores = np.concatenate([best[open_queries], scores], axis=1)
        names = np.concatenate([ids[open_queries], np.broadcast_to(row_ids[tile], (len(open_queries), len(tile)))], axis=1)
        order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        best[open_queries] = np.take_along_axis(scores, order, axis=1)
        ids[open_queries] = np.take_along_axis(names, order, axis=1)
    found = best != -np.inf
    return pd.DataFrame({
        "query_id": np.repeat(query_ids, found.sum(axis=1)), "vec_id": ids[found],
        "score": np.array([int(score) for score in best[found]], np.int64),
    })
