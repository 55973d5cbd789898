"""Exact top-k inner products through a bit-sliced index.

Each attribute of a block's rows is stored as bitmaps, one for each binary
digit. A query multiplies and adds attributes with bitwise operations on those
bitmaps, 64 rows in a machine word, and then picks its best rows from the most
significant digit of the sums downward.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.vectors import search_blocks, usable_vectors

STEPS = 64  # a component x counts as floor(STEPS * x)
EXACT = 1 << 53  # whole numbers up to this are exact as doubles


def _bitmaps(flags: np.ndarray) -> np.ndarray:
    """Rows packed into words along the last axis."""
    flags = np.pad(flags, [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)])
    return np.ascontiguousarray(np.packbits(flags, axis=-1, bitorder="little")).view(np.uint64)


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


class BitSlicedIndex:
    def __init__(self, values: np.ndarray) -> None:
        """values: integers, one row per row and one column per attribute."""
        self.count = len(values)
        self.low = int(values.min())
        raised = (values - self.low).T
        self.digits = max(1, int(raised.max()).bit_length())
        slices = np.stack([_bitmaps((raised >> d & 1).astype(bool)) for d in range(self.digits)], axis=1)
        self.slices = np.stack([slices, ~slices])  # the complement serves negative factors
        self.every = _bitmaps(np.ones(self.count, dtype=bool))

    def sums(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Bitmaps of the inner products' binary digits, lowest first, and what to add to them."""
        negative, size = (query < 0).astype(int), np.abs(query)
        columns: list[list[np.ndarray]] = []
        for shift in range(int(size.max()).bit_length()):
            used = np.flatnonzero(size >> shift & 1)
            if not len(used):
                continue
            for digit in range(self.digits):
                while len(columns) <= shift + digit:
                    columns.append([])
                columns[shift + digit].append(self.slices[negative[used], used, digit])
        digits, place = [], 0
        while place < len(columns):
            terms = np.concatenate(columns[place]) if columns[place] else np.zeros((1, len(self.every)), dtype=np.uint64)
            carries = []
            while len(terms) > 1:  # add three bitmaps (at the end two) into a sum and a carry
                third = max(1, len(terms) // 3)
                a, b = terms[:third], terms[third : 2 * third]
                c = terms[2 * third : 3 * third] if len(terms) > 2 else np.zeros_like(a)
                either = a ^ b
                carries.append(a & b | either & c)
                terms = np.concatenate([either ^ c, terms[3 * third :]])
            if carries:
                if place + 1 == len(columns):
                    columns.append([])
                columns[place + 1] += carries
            digits.append(terms[0])
            place += 1
        top = (1 << self.digits) - 1
        return digits, self.low * int(query.sum()) - top * int(size[query < 0].sum())

    def best(self, query: np.ndarray, k: int, without: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and inner products of the k best rows; of equal rows the first."""
        digits, added = self.sums(query)
        tied = self.every.copy()
        if without is not None:
            tied[without // 64] &= ~np.uint64(1 << (without % 64))
        sure, certain = np.zeros_like(tied), 0
        for bitmap in reversed(digits):
            higher = tied & bitmap
            count = int(np.bitwise_count(higher).sum())
            if certain + count > k:
                tied = higher
            else:
                sure, certain, tied = sure | higher, certain + count, tied & ~bitmap
        rows = np.concatenate([_rows(sure), _rows(tied)[: k - certain]])  # rows still tied have equal sums
        # What leaves 64 bits on the way comes back with the last sum, for the result fits them.
        total = np.full(len(rows), added % (1 << 64), dtype=np.uint64)
        for place, bitmap in enumerate(digits[:64]):
            total += ((bitmap[rows // 64] >> (rows % 64).astype(np.uint64)) & np.uint64(1)) << np.uint64(place)
        return rows, total.view(np.int64)


def top_inner_products(embeddings: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score) for the rows whose vec_id is divisible by ``every``, against all other rows.

    Score is the inner product of the quantised vectors. Rows whose vector is
    null or empty, or holds a null or non-finite component, take no part. Nor do
    those with a component so large that scores could leave 64 bits, if the
    table has two rows whose score could. Each row of a repeated vec_id is a
    candidate; as queries they are ranked together. Other columns are ignored.
    """
    quantised = usable_vectors(embeddings).select("vec_id", F.transform("v", lambda x: F.floor(x * STEPS).cast("double")).alias("v"))
    largest = F.array_max(F.transform("v", F.abs))
    sizes = quantised.select(largest.alias("largest"))
    top = [row.largest for row in sizes.orderBy(F.desc("largest")).limit(2).collect()]
    width = quantised.agg(F.max(F.size("v"))).first()[0]
    if top and (top[0] > EXACT or width * int(top[0]) * int(top[-1]) >= 1 << 63):
        most = min(EXACT, math.isqrt(((1 << 63) - 1) // width))
        quantised = quantised.where(F.forall("v", lambda x: F.abs(x) <= most))

    def search(ids, rows, asked, asking):
        index = BitSlicedIndex(rows.astype(np.int64))
        places = {vec_id: i for i, vec_id in enumerate(ids.tolist())}
        found = [index.best(query, k, places.get(vec_id)) for vec_id, query in zip(asked.tolist(), asking.astype(np.int64))]
        numbers = np.repeat(np.arange(len(asked)), [len(r) for r, _ in found])
        return numbers, np.concatenate([r for r, _ in found]), np.concatenate([s for _, s in found])

    return search_blocks(quantised, quantised.where(F.col("vec_id") % every == 0), search, "long", k, largest=True)
