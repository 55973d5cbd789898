"""Mix sources to target weights, in fixed-length blocks of words.

Each source's documents, one after another, are cut into blocks of equal
length. Every output shard draws how many blocks it takes of each source. A
source's slots run through a pseudorandom permutation of its blocks, again and
again if the target exceeds the source, so nothing needs to be shuffled in
memory and reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfprice.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
WHITE = " \t\n\x0b\f\r"  # what stands between words
BLOCK_WORDS = 256
SHARDS = 64
MOST_REPEATS = 3
RUN_DOCUMENTS = 128  # documents whose words are numbered in one go


class Source(NamedTuple):
    name: str | None
    size: int
    target: float


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (1, 2, 3), most_repeats: float = MOST_REPEATS) -> list[Source]:
    """Share the total of all sizes by weight; no source gets over ``most_repeats`` times its size.

    Sources take the weights in turn, by code point with null last. What a
    full source can't take is shared among the others by weight.
    """
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode("utf-8")) + [None] * (None in sizes)
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    given, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if share * weight[s] > most_repeats * sizes[s]}
        if not full:
            given |= {s: share * weight[s] for s in free}
            break
        given |= {s: float(most_repeats * sizes[s]) for s in full}
        left -= sum(given[s] for s in full)
        free -= full
    return [Source(s, sizes[s], given[s]) for s in names]


def draw_slots(sources: list[Source], shards: int = SHARDS, block: int = BLOCK_WORDS, seed: int = 1) -> list[tuple[int, int, int, int]]:
    """(shard, source number, first slot, slots): multinomial draws that end at every source's target.

    The odds are what is left of each target, so a shard's counts vary but
    their sums don't.
    """
    random = np.random.default_rng(seed)
    left = np.zeros(len(sources), dtype=np.int64)
    for k, source in enumerate(sources):
        if source.size:
            passes, rest = divmod(round(source.target), source.size)
            left[k] = passes * -(-source.size // block) + -(-rest // block)
    first, drawn = np.zeros_like(left), []
    for shard in range(shards):
        due = -(-int(left.sum()) // (shards - shard))
        while due > 0:
            counts = np.minimum(random.multinomial(due, left / left.sum()), left)
            drawn += [(shard, int(k), int(first[k]), int(counts[k])) for k in np.flatnonzero(counts)]
            first, left, due = first + counts, left - counts, due - int(counts.sum())
    return drawn


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Pseudorandom permutation of 0..size-1 for each key: a Feistel network, repeated until it lands inside."""
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))).astype(np.int64) + 1) // 2)
    mask, out, todo = (1 << half) - 1, index.astype(np.int64), np.arange(len(index))
    while len(todo):
        h, m = half[todo], mask[todo]
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(4):
            mixed = (right + key[todo] * 31 + turn + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
            mixed *= np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(20)).astype(np.int64) & m)
        out[todo] = left << h | right
        todo = todo[out[todo] >= size[todo]]
    return out


def mixed_spans(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: float = MOST_REPEATS,
                block: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """The sizes of documents (doc_id, source, text), and the spans of their words that the mix takes.

    The first result has doc_id, size, source_size and target; the second
    doc_id, size, start and length (in words of that document), repeat (0 for
    a source's first pass) and shard. A source's last slot takes only as many
    words as its target still lacks. Rows that repeat a doc_id count as one
    document, the longest; a null source is one source. The sources' names and
    sizes are listed on the driver: a mixture names its sources, so they are few.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    size = F.regexp_count(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(WORD)).cast("long")
    counted = documents.select("doc_id", F.struct(size.alias("size"), F.col("source").cast("string").alias("source")).alias("_row"))
    counted = counted.groupBy("doc_id").agg(F.max("_row").alias("_row")).select("doc_id", "_row.*").checkpoint()
    totals = counted.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    sources = targets({r.source: r.size for r in totals}, weights, most_repeats)
    # from Arrow tables no Python worker is started
    numbers = spark.createDataFrame(pa.table({
        "number": pa.array(range(len(sources)), pa.int32()), "_name": pa.array([s.name for s in sources], pa.string()),
        "source_size": pa.array([s.size for s in sources], pa.int64()), "target": pa.array([float(s.target) for s in sources], pa.float64()),
    }))
    runs = min(1 << 16, max((r.rows for r in totals), default=0) // RUN_DOCUMENTS + 1)
    sized = counted.join(F.broadcast(numbers), F.col("source").eqNullSafe(F.col("_name"))).select(
        "doc_id", "size", "source_size", "target", "number", F.pmod(F.xxhash64("doc_id"), F.lit(runs)).alias("run"),
    )
    before = Window.partitionBy("number").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = sized.groupBy("number", "run").agg(F.sum("size").alias("_words")).select(
        "number", "run", F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_start"),
    ).checkpoint()
    inside = Window.partitionBy("number", "run").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.where("size > 0").join(starts, ["number", "run"]).select(
        "doc_id", "number", "size", (F.col("_start") + F.coalesce(F.sum("size").over(inside), F.lit(0))).alias("at"),
    )
    pieces = placed.withColumn("block", F.explode(F.sequence(F.expr(f"at div {block}"), F.expr(f"(at + size - 1) div {block}"))))
    taken = chosen_blocks(spark, sources, shards, block, seed)
    low = F.greatest("at", F.col("block") * block)
    high = F.least(F.col("at") + F.col("size"), F.col("block") * block + F.col("words"))
    # blocks grow with the corpus, which their few draws don't show, so without the hint each process would get all of them
    spans = pieces.join(taken.hint("merge"), ["number", "block"]).where(high > low).select(
        "doc_id", "size", (low - F.col("at")).alias("start"), (high - low).alias("length"), "repeat", "shard",
    )
    return sized.select("doc_id", "size", "source_size", "target"), spans


def chosen_blocks(spark: SparkSession, sources: list[Source], shards: int, block: int, seed: int) -> DataFrame:
    """(shard, number, repeat, block, words): the block that each slot takes, and how many of its words."""
    drawn = [(shard, k, first, count, sources[k].size, round(sources[k].target)) for shard, k, first, count in draw_slots(sources, shards, block, seed)]
    columns = np.array(drawn, dtype=np.int64).reshape(-1, 6).T
    draws = spark.createDataFrame(pa.table(dict(zip(("shard", "number", "first", "count", "size", "due"), map(pa.array, columns)))))

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if not len(rows):
                continue
            slot, size, number = (rows[c].to_numpy() for c in ("slot", "size", "number"))
            many = -(-size // block)
            repeat, place = slot // many, slot % many
            full = place < many - 1  # a pass ends with the source's last block, which may be short
            chosen = place.copy()
            chosen[full] = permuted(place[full], many[full] - 1, seed + 1009 * number[full] + repeat[full])
            words = np.minimum(np.where(full, block, size - (many - 1) * block), rows.due.to_numpy() - repeat * size - place * block)
            yield pd.DataFrame({"shard": rows.shard, "number": number, "repeat": repeat, "block": chosen, "words": words})

    draws = draws.withColumns({c: F.col(c).cast("int") for c in ("shard", "number")})
    slots = draws.repartition("shard", "number").withColumn("slot", F.explode(F.sequence("first", F.expr("first + count - 1"))))
    return slots.mapInPandas(blocks, "shard int, number int, repeat long, block long, words long")


def mix_report(documents: DataFrame, **settings) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every document; taken counts repeated words again."""
    sized, spans = mixed_spans(documents, **settings)
    taken = spans.groupBy("doc_id").agg(F.sum("length").alias("taken"))
    return sized.join(taken, "doc_id", "left").withColumn("taken", F.coalesce("taken", F.lit(0).cast("long")))


def mix_sources(documents: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: documents cut to the words that the mix takes, once for each pass over their source.

    A text taken whole stays as it is; cuts keep the white space between
    words. n_chars, if there, follows the text. Texts without words are in no
    block and so in no mix. Of rows that repeat a doc_id the longest is mixed.
    Columns named _spans, _repeat, _whole and _place are left out.
    """
    _, spans = mixed_spans(documents, **settings)
    documents = _longest_of_each(documents)
    taken = spans.withColumnRenamed("repeat", "_repeat").groupBy("doc_id", "_repeat").agg(
        F.sort_array(F.collect_list(F.struct("start", "length"))).alias("_spans"), (F.sum("length") == F.max("size")).alias("_whole"),
    )
    columns = [c for c in documents.columns if c not in ("_spans", "_repeat", "_whole", "_place")]
    text = F.col("text").cast("string")
    mixed = documents.select(*columns).where("text is not null").join(taken, "doc_id").withColumn(
        "text", F.when(F.col("_whole"), text).otherwise(_cut(text, F.col("_spans"))),
    )
    if "n_chars" in columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast("long"))
    return mixed.select(*columns)


def _cut(text: Column, spans: Column) -> Column:
    """The words of a text's spans (start, length), in order; a line break stands for words left out between two spans."""

    def joined(words: Column) -> Column:
        def part(span: Column, place: Column) -> Column:
            following = F.get(spans, place + 1)["start"]
            taken = F.array_join(F.slice(words, (span["start"] + 1).cast("int"), span["length"].cast("int")), "")
            ended = F.rtrim(taken, F.lit(WHITE))
            return F.when(following == span["start"] + span["length"], taken).when(following.isNull(), ended).otherwise(F.concat(ended, F.lit("\n")))

        return F.array_join(F.transform(spans, part), "")

    words = F.regexp_extract_all(text, F.lit(rf"{WORD}[\x20\x09-\x0D]*"), F.lit(0))  # each with the white space after it
    return F.transform(F.array(words), joined)[0]  # so that the text is split once, not once for each span


def _longest_of_each(documents: DataFrame) -> DataFrame:
    """One row for each doc_id: that with the most words, then the last source and text."""
    repeated = documents.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return documents  # the usual case, in which no text is moved
    words = F.regexp_count(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(WORD))
    first = Window.partitionBy("doc_id").orderBy(F.desc(words), F.desc("source"), F.desc("text"))
    several = documents.join(repeated, "doc_id", "left_semi").withColumn("_place", F.row_number().over(first)).where("_place = 1")
    return documents.join(repeated, "doc_id", "left_anti").unionByName(several.select(*documents.columns))
