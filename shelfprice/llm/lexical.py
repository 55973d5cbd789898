"""Rank documents for short query texts by scanning the documents for the queries' terms.

No index of the documents is built. All terms of the queries form one
Aho-Corasick automaton with a blank on both sides of each term, so that only
whole terms match, and every task runs its texts through it: once to count in
how many documents each term occurs, and once more to score the documents with
these counts. A task hands on only its best documents for each query.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP = 20
# Queries that share one automaton; more are searched in several passes, which bounds what a task holds.
QUERIES_AT_ONCE = 1000

# Terms consist of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
_TERM_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)
)


def spaced_terms(text: str | None) -> bytes:
    """The text's terms in UTF-8, with blanks between them and at both ends."""
    return b" " + (text or "").encode().translate(_TERM_BYTES) + b" "


class Queries:
    """The terms of some queries: their automaton, and how often each query holds them."""

    def __init__(self, texts: dict[int | None, list[str]]) -> None:
        held = [Counter(b" ".join(map(spaced_terms, several)).decode().split(" ")) for several in texts.values()]
        self.ids = list(texts)
        self.terms = sorted(set().union(*held) - {""})
        places = {term: k for k, term in enumerate(self.terms)}
        self.repeats = np.zeros((len(self.terms), len(self.ids)), dtype=np.int64)
        for column, counts in enumerate(held):
            for term in counts.keys() - {""}:
                self.repeats[places[term], column] = counts[term]


@lru_cache(maxsize=1)
def _automaton(terms: tuple[str, ...]) -> ahocorasick.Automaton:
    """Built once in each worker process."""
    automaton = ahocorasick.Automaton()
    for k, term in enumerate(terms):
        automaton.add_word(f" {term} ", k)
    automaton.make_automaton()
    return automaton


def _scan(texts: pa.Array, terms: tuple[str, ...]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per text: its number of terms, and which of the given terms it holds how often."""
    automaton = _automaton(terms) if terms else None
    for text in texts:
        spaced = spaced_terms(text.as_py())
        found = Counter(map(itemgetter(1), automaton.iter(spaced.decode()))) if automaton else {}
        yield len(spaced.split()), np.fromiter(found.keys(), np.int64, len(found)), np.fromiter(found.values(), np.int64, len(found))


def rank_documents(documents: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` best documents for each row of queries (item_id, text).

    A term's weight is floor(1000 ln((2N+2) / (2df+1))), for N documents with
    terms, df of them with this one. A document with n terms, where documents
    have L in all, has m = 75 + 25nN div L, and scores the sum of weight *
    (10^9 tf div (1000 tf + 12m)) over the query's terms, repeats included.
    Only scores above 0 rank; equal ones go by doc_id, null last. Rows that
    repeat a doc_id rank each for itself. Queries with the same item_id count
    as one text, and one without terms gets no rows.
    """
    blocks = queries.select("item_id").distinct().count() // QUERIES_AT_ONCE + 1
    texts = queries.select(F.col("item_id").cast("long").alias("item_id"), "text", F.pmod(F.xxhash64("item_id"), F.lit(blocks)).alias("_block"))
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = []
    for block in range(blocks):
        held: dict[int | None, list[str]] = {}
        for item_id, text in texts.where(F.col("_block") == block).select("item_id", "text").collect():
            held.setdefault(item_id, []).append(text)
        found.append(_best_documents(documents, Queries(held), top))
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best_first))
    return ranked.where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def _statistics(documents: DataFrame, terms: tuple[str, ...]) -> tuple[int, int, list[int]]:
    """Documents with any terms, all their terms, and for each given term the documents that hold it."""
    n = len(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n + 2, dtype=np.int64)
        for batch in batches:
            for size, held, _ in _scan(batch.column("text"), terms):
                totals[held] += 1
                totals[n] += size > 0
                totals[n + 1] += size
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], ["place", "total"])

    totals = dict.fromkeys(range(n + 2), 0)
    partial = documents.select("text").mapInArrow(count, "place long, total long")
    totals.update(partial.groupBy("place").agg(F.sum("total")).collect())
    return totals[n], totals[n + 1], [totals[k] for k in range(n)]


def _best_documents(documents: DataFrame, queries: Queries, top: int) -> DataFrame:
    """(item_id, doc_id, score): each task's best documents for every query."""
    terms, ids, repeats = tuple(queries.terms), queries.ids, queries.repeats
    n_documents, n_terms, holders = _statistics(documents, terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for df in holders], dtype=np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros((3, 0), dtype=np.int64)] * len(ids)  # score, whether doc_id is null, doc_id
        for batch in batches:
            for first in range(0, len(batch), 1024):
                some = batch.slice(first, 1024)
                scores = np.zeros((len(ids), len(some)), dtype=np.int64)
                for row, (n, held, tf) in enumerate(_scan(some.column("text"), terms)):
                    if len(held):
                        m = 75 + 25 * n * n_documents // n_terms
                        scores[:, row] = (weights[held] * (1_000_000_000 * tf // (1000 * tf + 12 * m))) @ repeats[held]
                names = some.column("doc_id")
                names = np.array([names.is_null().to_numpy(zero_copy_only=False), names.fill_null(0).to_numpy()], dtype=np.int64)
                for query, (kept, found) in enumerate(zip(best, scores)):
                    least = kept[0, -1] if kept.shape[1] == top else 1
                    good = np.flatnonzero(found >= least)
                    if len(good):
                        kept = np.hstack([kept, np.vstack([found[good], names[:, good]])])
                        best[query] = kept[:, np.lexsort((kept[2], kept[1], -kept[0]))[:top]]
        if ids:
            score, null, doc_id = np.hstack(best)
            yield pa.RecordBatch.from_arrays([
                pa.array([item for item, kept in zip(ids, best) for _ in range(kept.shape[1])], pa.int64()),
                pa.array(doc_id, mask=null.astype(bool)), pa.array(score),
            ], ["item_id", "doc_id", "score"])

    return documents.mapInArrow(search, "item_id long, doc_id long, score long")
