"""Approximate nearest neighbours through a few stable random projections.

A Gaussian projection to a few dimensions keeps distances in proportion: the
squared projected distance over the squared true one follows a chi-square
distribution. A kd-tree yields a query's neighbours in the projected space,
nearest first; each is measured in full, until the distribution says that a
nearer one would have appeared by now.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.vectors import search_blocks, usable_vectors

PROJECTED = 8  # even, for the closed form of the chi-square distribution
CERTAINTY = 0.97
LEAF = 32


def chi_square(x: float, degrees: int) -> float:
    """Distribution function for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))


def stopping_ratio(certainty: float, degrees: int) -> float:
    """The chi-square value that a share ``certainty`` stays below."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle, degrees) < certainty else (low, middle)
    return high


class ProjectedTree:
    """A kd-tree over projected points, as its leaves and their bounding boxes."""

    def __init__(self, vectors: np.ndarray, seed: int = 7) -> None:
        self.vectors = vectors
        self.axes = np.random.default_rng(seed).standard_normal((vectors.shape[1], PROJECTED))
        points = vectors @ self.axes
        leaves, open_ = [], [np.arange(len(points))]
        while open_:
            rows = open_.pop()
            if len(rows) <= LEAF:
                leaves.append(rows)
                continue
            inside = points[rows]
            axis = np.argmax(np.ptp(inside, axis=0))
            order = np.argpartition(inside[:, axis], len(rows) // 2)
            open_ += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
        self.rows = np.concatenate(leaves)
        self.ends = np.cumsum([len(leaf) for leaf in leaves])
        self.low = np.stack([points[leaf].min(axis=0) for leaf in leaves])
        self.high = np.stack([points[leaf].max(axis=0) for leaf in leaves])

    def nearest(self, query: np.ndarray, k: int, ratio: float, without: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and distances of the k nearest rows found."""
        point = query @ self.axes
        away = np.square(np.maximum(0, np.maximum(self.low - point, point - self.high))).sum(axis=1)
        order = np.argsort(away, kind="stable")
        rows, squares = np.zeros(0, dtype=np.int64), np.zeros(0)
        for first in range(0, len(order), 16):
            if len(rows) == k and away[order[first]] > ratio * squares[-1]:
                break
            new = np.concatenate([self.rows[self.ends[leaf - 1] if leaf else 0 : self.ends[leaf]] for leaf in order[first : first + 16]])
            new = new[new != without] if without is not None else new
            rows = np.append(rows, new)
            squares = np.append(squares, np.square(self.vectors[new] - query).sum(axis=1))
            best = np.lexsort((rows, squares))[:k]
            rows, squares = rows[best], squares[best]
        return rows, np.sqrt(squares)


def nearest_neighbours(embeddings: DataFrame, every: int = 100, k: int = 10, certainty: float = CERTAINTY) -> DataFrame:
    """(query_id, rank, vec_id, score) for the rows whose vec_id is divisible by ``every``, against all other rows.

    Score is the Euclidean distance of the original vectors, in double
    precision. Rows whose vector is null, empty or zero, or holds a null or
    non-finite component take no part. Other columns are ignored.
    """
    vectors = usable_vectors(embeddings).where(F.exists("v", lambda x: x != 0))
    ratio = stopping_ratio(certainty, PROJECTED)

    def search(ids, rows, asked, asking):
        tree = ProjectedTree(rows)
        places = {vec_id: i for i, vec_id in enumerate(ids.tolist())}
        found = [tree.nearest(query, k, ratio, places.get(vec_id)) for vec_id, query in zip(asked.tolist(), asking)]
        numbers = np.repeat(np.arange(len(asked)), [len(r) for r, _ in found])
        return numbers, np.concatenate([r for r, _ in found]), np.concatenate([s for _, s in found])

    return search_blocks(vectors, vectors.where(F.col("vec_id") % every == 0), search, "double", k, largest=False)
