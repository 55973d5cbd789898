"""Documents linked by the Jaccard similarity of their word shingles.

Exact for any data: no similar pair is missed and none is added (up to 64-bit
hash collisions). The steps, each one shuffle of bounded groups:

1. Documents with equal shingle sets share one set from here on.
2. A set with a similar partner shares at least ``percent`` % of its shingles
   with it. So among its first shingles in hash order some must occur in
   another set too. Counting those drops most sets that have no partner.
3. The rest order their shingles by how many sets hold them. Similar sets must
   share one of their first, rarest shingles; sets that do form a block.
4. Each block's sets go into prefix trees of at most a few hundred sets, which
   find the links. A larger block is split: all its chunks first meet one of
   them, which links most sets with one central set, and then only the sets
   not linked with the block's centre meet all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.llm.trie import similar_groups
from shelfprice.llm.words import SHINGLE_WORDS, each_shingle_set, mix
from shelfprice.operators.components import connected_components, shuffled_join
from shelfprice.session import ensure_checkpoint_dir

SIMILAR_PERCENT = 80
CHUNK_SETS = 100  # sets of one chunk of a block; a prefix tree holds two chunks
BROADCAST_SETS = 100_000  # ids whose table every process holds; more are joined by a shuffle of the texts
BUFFERED = 1 << 18  # shingles that a task gathers before it passes them on; sorting them takes many times their memory
PART_SHINGLES = 1 << 22  # shingles of all sets for each task that counts them


def _key(shingles: np.ndarray) -> int:
    """A set's identity: a 64-bit hash of its members and their number."""
    total = mix(shingles ^ np.uint64(0xA5A5A5A55A5A5A5A)).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total], dtype=np.uint64)).view(np.int64)[0])


def shingle_sets(documents: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, set_key) per document; equal sets have equal keys, empty ones null."""

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), _key(s) if len(s) else None) for s in each_shingle_set(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([n for n, _ in sets], pa.int64()), pa.array([k for _, k in sets], pa.int64()),
            ], ["doc_id", "n_shingles", "set_key"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        summary, "doc_id long, n_shingles long, set_key long",
    )


def _unshared(n: Column | int, percent: int) -> Column | int:
    """Most shingles of a set of n that a similar set can lack."""
    least = (F.ceil(n * percent / F.lit(100)) if isinstance(n, Column) else -(-n * percent // 100))
    return n - least


def _probes(n: int, percent: int) -> int:
    """How many of a set's shingles are looked up in step 2."""
    return min(n, _unshared(n, percent) + -(-n // 10))


def shared_counts(documents: DataFrame, parts: int, percent: int, width: int) -> DataFrame:
    """(set_key, hits): how many of a set's first shingles in hash order other sets hold too.

    A task passes each shingle on once: those it has seen in several sets are
    counted at once and leave one mark for the other tasks. So no shingle has
    more entries than there are tasks, however common it is.
    """

    def passed_on(held: list[np.ndarray], owners: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        shingles, keys = np.concatenate(held), np.concatenate(owners)
        held.clear()
        owners.clear()
        order = np.lexsort((keys, shingles))
        shingles, keys = shingles[order], keys[order]
        new = np.append(True, (shingles[1:] != shingles[:-1]) | (keys[1:] != keys[:-1]))
        shingles, keys = shingles[new], keys[new]
        _, at, counts = np.unique(shingles, return_index=True, return_counts=True)
        several = np.repeat(counts > 1, counts)
        hit_keys, hits = np.unique(keys[several], return_counts=True)
        keys = np.where(several, 0, keys)[at]
        shingles = shingles[at]
        to, hit_to = (shingles % np.uint64(parts)).astype(np.int64), hit_keys % parts
        by, hit_by = np.argsort(to, kind="stable"), np.argsort(hit_to, kind="stable")
        cuts, hit_cuts = np.searchsorted(to[by], np.arange(parts + 1)), np.searchsorted(hit_to[hit_by], np.arange(parts + 1))

        def cut(values: np.ndarray, limits: np.ndarray) -> pa.Array:
            return pa.array([values[a:b].tobytes() for a, b in zip(limits[:-1], limits[1:])], pa.binary())

        yield pa.RecordBatch.from_arrays([
            pa.array(np.arange(parts, dtype=np.int32)), cut(shingles[by], cuts), cut(keys[by], cuts),
            cut(hit_keys[hit_by], hit_cuts), cut(hits[hit_by], hit_cuts),
        ], ["part", "shingles", "keys", "hit_keys", "hits"])

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, keys, size = [], [], 0
        for batch in batches:
            for s in each_shingle_set(batch.column(0), width):
                if len(s):
                    held.append(s[: _probes(len(s), percent)].copy())  # a view would keep the whole set
                    keys.append(np.full(len(held[-1]), _key(s)))
                    size += len(held[-1])
                if size >= BUFFERED:
                    yield from passed_on(held, keys)
                    size = 0
        if size:
            yield from passed_on(held, keys)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blobs: list[list[bytes]] = [[], [], [], []]
        for batch in batches:
            for k, column in enumerate(("shingles", "keys", "hit_keys", "hits")):
                blobs[k] += batch.column(column).to_pylist()
        shingles = np.frombuffer(b"".join(blobs[0]), dtype=np.uint64)
        keys, hit_keys, hits = (np.frombuffer(b"".join(x), dtype=np.int64) for x in blobs[1:])
        blobs, batch = [], None  # free the pieces before sorting
        order = np.argsort(shingles, kind="stable")
        shingles, keys = shingles[order], keys[order]
        edges = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1])) if len(shingles) else np.zeros(0, dtype=np.int64)
        if len(edges):
            several = np.minimum.reduceat(keys, edges) != np.maximum.reduceat(keys, edges)
            found = keys[np.repeat(several, np.diff(np.append(edges, len(keys)))) & (keys != 0)]
            hit_keys, hits = np.append(hit_keys, found), np.append(hits, np.ones(len(found), dtype=np.int64))
        unique, at = np.unique(hit_keys, return_inverse=True)
        sums = np.bincount(at, weights=hits, minlength=len(unique)).astype(np.int64)
        for a in range(0, len(unique), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(unique[a : a + 100_000]), pa.array(sums[a : a + 100_000])], ["set_key", "hits"])

    scattered = documents.select(F.col("text").cast("string")).mapInArrow(
        first_shingles, "part int, shingles binary, keys binary, hit_keys binary, hits binary",
    )
    found = scattered.repartition(parts, "part").mapInArrow(counted, "set_key long, hits long")
    return found.groupBy("set_key").agg(F.sum("hits").alias("hits"))


def held_sets(documents: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(set_key, n, shingles) of the documents in wanted (doc_id, set_key)."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, kept = [], []
            for key, s in zip(batch.column(0).to_pylist(), each_shingle_set(batch.column(1), width)):
                if len(s) and _key(s) == key:  # another row of a repeated id may hold another text
                    keys.append(key)
                    kept.append(s.view(np.int64))
            lengths = [len(s) for s in kept]
            lists = pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(lengths, dtype=np.int64)).astype(np.int32)),
                pa.array(np.concatenate(kept) if kept else np.zeros(0, dtype=np.int64)),
            )
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(lengths, pa.int64()), lists], ["set_key", "n", "shingles"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # a hashed join doesn't sort the texts
    way = "broadcast" if wanted.count() <= BROADCAST_SETS else "shuffle_hash"
    return texts.join(wanted.hint(way), "doc_id").select("set_key", "text").mapInArrow(sets, "set_key long, n long, shingles array<long>")


def blocks_of(held: DataFrame, percent: int) -> DataFrame:
    """(node, label): sets that share one of their rarest shingles, directly or through others."""
    entries = held.select("set_key", "n", F.explode("shingles").alias("shingle"))
    counts = entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1").checkpoint()
    own = Window.partitionBy("set_key")
    ranked = shuffled_join(entries, counts, "shingle").select(
        "set_key", "n", "shingle", F.count(F.lit(1)).over(own).alias("shared"),
        F.row_number().over(own.orderBy("holders", "shingle")).alias("place"),
    )
    # the shingles that only this set holds come first in its order
    rare = ranked.where(F.col("place") <= _unshared(F.col("n"), percent) + 1 - (F.col("n") - F.col("shared")))
    rare = rare.select("set_key", "shingle").checkpoint()
    leaders = rare.groupBy("shingle").agg(F.min("set_key").alias("dst")).checkpoint()
    stars = shuffled_join(rare, leaders, "shingle").where("set_key <> dst").select(F.col("set_key").alias("src"), "dst")
    return connected_components(stars)


def _linked(tasks: DataFrame, held: DataFrame, percent: int) -> DataFrame:
    """Links (block, src, dst) within each task's sets.

    tasks has set_key, block, the chunk numbers i and j, and ``leads``. dst is
    the first of all sets that src is linked with; those that lead come first.
    """

    def link(table: pa.Table) -> pa.Table:
        keys, leads = table.column("set_key").to_numpy(), table.column("leads").to_numpy()
        order = np.lexsort((keys, ~leads))
        lists = table.column("shingles").combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        members, limits = lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
        labels = similar_groups([members[limits[k] : limits[k + 1]] for k in order], percent)
        linked = labels != np.arange(len(labels))
        keys = keys[order]
        return pa.table({"block": table.column("block").to_numpy()[: linked.sum()], "src": keys[linked], "dst": keys[labels[linked]]})

    sets = shuffled_join(tasks, held.select("set_key", "shingles"), "set_key")
    return sets.groupBy("block", "i", "j").applyInArrow(link, "block long, src long, dst long")


def _chunked(sets: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """sets (set_key, block) with their chunk and its block's number of chunks; and that number per block."""
    sizes = sets.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / CHUNK_SETS).alias(f"{name}s")).checkpoint()
    return shuffled_join(sets, sizes, "block").withColumn(name, F.pmod(F.xxhash64("set_key"), F.col(f"{name}s"))), sizes


def set_links(held: DataFrame, blocks: DataFrame, percent: int) -> DataFrame:
    """Links (src, dst) that join all sets that similarity connects; not every similar pair is listed."""
    members, spans = _chunked(blocks.select(F.col("node").alias("set_key"), F.col("label").alias("block")), "chunk")
    members = members.checkpoint()
    meets = F.when((F.col("chunks") > 1) & (F.col("chunk") == 0), F.sequence(F.lit(1), F.col("chunks") - 1)).otherwise(F.array("chunk"))
    tasks = members.select("set_key", "block", F.explode(meets).alias("i"), F.lit(0).alias("j"), (F.col("chunk") == 0).alias("leads"))
    links = _linked(tasks, held, percent).checkpoint()
    large = members.where("chunks > 1")
    if large.isEmpty():
        return links.select("src", "dst")
    # the set that most others of its block are linked with stands for them all
    counts = links.groupBy("block", "dst").agg(F.count(F.lit(1)).alias("sets"))
    centres = counts.groupBy("block").agg(F.max_by("dst", F.struct("sets", "dst")).alias("centre")).checkpoint()
    joined = shuffled_join(links, centres, "block").where("dst = centre").select(F.col("src").alias("set_key"))
    joined = joined.unionByName(centres.select(F.col("centre").alias("set_key")))
    apart = shuffled_join(large, joined, "set_key", "left_anti").select("set_key", "block").checkpoint()
    if apart.isEmpty():
        return links.select("src", "dst")
    apart, others = _chunked(apart, "other")
    every = shuffled_join(large, others, "block").select("set_key", "block", F.col("chunk").alias("i"), F.explode(F.sequence(F.lit(0), F.col("others") - 1)).alias("j"))
    again = shuffled_join(apart, spans, "block").select("set_key", "block", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("i"), F.col("other").alias("j"))
    tasks = every.unionByName(again).distinct().withColumn("leads", F.lit(False))
    return links.unionByName(_linked(tasks, held, percent)).select("src", "dst")


def similar_documents(documents: DataFrame, percent: int = SIMILAR_PERCENT, width: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of documents (doc_id, text).

    Two documents link when their sets of distinct shingles of ``width`` words
    have a Jaccard similarity of at least ``percent`` / 100. component_id is
    the smallest doc_id that links lead to. A text with fewer words is one
    shingle; a null text or one without words has no shingle and links with
    nothing. Repeated rows are returned as often as they occur. Other columns
    are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    sets = shingle_sets(documents, width).checkpoint()
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    parts = total // PART_SHINGLES + 1
    firsts = sets.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n")).checkpoint()
    hits = shared_counts(documents, parts, percent, width)
    n = F.col("n")
    probes = F.least(n, _unshared(n, percent) + F.ceil(n / 10))
    wanted = shuffled_join(firsts, hits, "set_key").where(F.col("hits") >= probes - _unshared(n, percent)).select("doc_id", "set_key").checkpoint()
    held = held_sets(documents, wanted, width).checkpoint()
    labels = connected_components(set_links(held, blocks_of(held, percent), percent)).withColumnRenamed("node", "set_key")
    linked = shuffled_join(labels, firsts, "set_key").select("set_key", "label", "doc_id").checkpoint()
    smallest = linked.groupBy("label").agg(F.min("doc_id").alias("component_id")).checkpoint()
    linked = shuffled_join(linked, smallest, "label").select("set_key", "component_id")
    ids = shuffled_join(firsts, linked, "set_key", "left").select("set_key", F.coalesce("component_id", "doc_id").alias("component_id")).checkpoint()
    return shuffled_join(sets, ids, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
