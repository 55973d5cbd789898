"""Searches of a query set against all vectors, block by block.

Vectors fall into blocks of bounded size and queries into chunks; a task holds
one block and one chunk, builds the block's index and returns each query's
best rows there. The best of all blocks are then ranked per query.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.session import ensure_checkpoint_dir

BLOCK_VECTORS = 1 << 14
CHUNK_QUERIES = 512

# (ids, vectors) of a block and (ids, vectors) of a chunk -> (query number, row number, score)
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(embeddings: DataFrame, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """(vec_id, v) of the rows whose vector is not null and holds finite numbers only."""
    numbers = F.col(column).cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.select(F.col(id_column).cast("long").alias("vec_id"), numbers.alias("v")).where(F.col("vec_id").isNotNull() & finite & (F.size("v") > 0))


def search_blocks(vectors: DataFrame, queries: DataFrame, search: Search, score_type: str, k: int, largest: bool) -> DataFrame:
    """(query_id, rank, vec_id, score): every query's k best rows, ties to the smaller vec_id.

    Vectors of different lengths are compared as if the shorter had zeros at its end.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vectors = vectors.checkpoint()
    counts = [vectors.count(), queries.count()]
    blocks, chunks = counts[0] // BLOCK_VECTORS + 1, counts[1] // CHUNK_QUERIES + 1
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = vectors.select("vec_id", "v", deal(blocks).alias("block"), spread(chunks).alias("chunk"))
    right = queries.select("vec_id", "v", deal(chunks).alias("chunk"), spread(blocks).alias("block"))
    kind = pa.int64() if score_type == "long" else pa.float64()

    def best(block: pa.Table, chunk: pa.Table) -> pa.Table:
        ids, rows = _matrix(block.sort_by("vec_id"))
        asked, asking = _matrix(chunk)
        width = max(rows.shape[1], asking.shape[1])
        rows, asking = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (rows, asking))
        q, r, score = search(ids, rows, asked, asking) if len(ids) and len(asked) else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        return pa.table({"query_id": pa.array(asked[q], pa.int64()), "vec_id": pa.array(ids[r], pa.int64()), "score": pa.array(score, kind)})

    found = left.groupBy("block", "chunk").cogroup(right.groupBy("block", "chunk")).applyInArrow(best, f"query_id long, vec_id long, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score") if largest else F.asc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    lists = table.column("v").to_numpy()
    width = max(map(len, lists), default=0)
    matrix = np.zeros((len(lists), width))
    for i, values in enumerate(lists):
        matrix[i, : len(values)] = values
    return table.column("vec_id").to_numpy(), matrix
