"""Pack token pieces into as few fixed-length sequences as possible.

Pieces are dealt into cells of a few hundred. In each cell several islands
evolve packings with a grouping genetic algorithm: a child takes over whole
well-filled sequences of one parent, drops the other parent's sequences that
share pieces with them, and best-fits the displaced pieces. After every epoch
each island hands its best packing on to the cell's other islands. At the end
the loosest sequence of every cell is packed as one piece with those of others.
"""

from __future__ import annotations

import json
import os
import random
import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfprice.session import ensure_checkpoint_dir, new_run_dir

SEQUENCE_TOKENS = 2048
CELL_PIECES = 512
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 8
CACHED_WORDS = 500_000

# Between a letter or digit and one of these the tokenizer always parts a word.
_SEAM = re.compile(r"(?=[.,;:!?#$%&*()])(?<=[^\W_])")
# White space for str.split that the tokenizer takes as symbols.
_SEPARATORS = re.compile("[\x1c-\x1f]")
# Texts with other letters, or with one that gains a mark in lower case, are parted at white space only.
_BEYOND_LATIN = re.compile("[^\x00-\u012f\u0131-\u02ff]")


class WordCache(dict):
    """Token ids of texts, encoded word by word.

    The tokenizer drops white space and case and never joins tokens across
    white space, so a word's ids are the same in every text.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.older: dict[str, bytes] = {}  # a full cache steps back to here; words still in use return from it
        vocabulary = tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def add(self, words: set[str]) -> None:
        """Encode new words; those of letters only go as one text, which is cut after each word's end."""
        plain = [word for word in words if word.isalpha()]
        data = self.encode([" ".join(plain)])[0]
        ends = (4 * (np.flatnonzero(self.ends[np.frombuffer(data, dtype="<u4")]) + 1)).tolist()
        if len(ends) == len(plain):
            self.update(zip(plain, map(data.__getitem__, map(slice, [0, *ends], ends))))
            words = words.difference(plain)
        rest = list(words)
        self.update(zip(rest, self.encode(rest)))

    def words(self, text: str) -> list[str]:
        if _SEPARATORS.search(text):
            return []
        return text.split() if _BEYOND_LATIN.search(text) else _SEAM.sub(" ", text.lower()).split()

    def texts(self, texts: list[str]) -> list[bytes]:
        """Per text, its ids as little-endian unsigned 32-bit integers."""
        words = [self.words(text) for text in texts]
        if len(self) > CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        # Look the words up one by one: set.difference and set.intersection would walk the whole cache.
        missing = {word for word in set().union(*words) if word not in self}
        known = {word: self.older[word] for word in missing if word in self.older}
        self.update(known)
        self.add(missing.difference(known))
        return [b"".join(map(self.__getitem__, w)) if w or not text else self.encode([text])[0] for w, text in zip(words, texts)]


@lru_cache(maxsize=1)
def _word_cache(description: str) -> WordCache:
    """One cache for all tasks of a worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark keeps every core busy with tasks already
    return WordCache(Tokenizer.from_str(description))


def token_pieces(documents: DataFrame, tokenizer_file: str, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids) of documents (doc_id, text).

    A document is its text's token ids and a final id 0; a null text counts as
    empty. Only documents over ``longest`` ids are cut, into pieces of that
    length and a rest. ids holds little-endian unsigned 32-bit integers.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        description = json.dumps(json.load(file))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _word_cache(description)
        size = 4 * longest
        for batch in batches:
            for first in range(0, len(batch), 256):
                some = batch.slice(first, 256)
                rows = []
                for doc_id, ids in zip(some.column(0).to_pylist(), cache.texts([t or "" for t in some.column(1).to_pylist()])):
                    ids += bytes(4)
                    rows += [(doc_id, k, a // 4, min(size, len(ids) - a) // 4, ids[a : a + size]) for k, a in enumerate(range(0, len(ids), size))]
                yield pa.RecordBatch.from_arrays([
                    pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))
                ], ["doc_id", "piece", "start", "length", "ids"])
        cache.older = {}  # an idle worker keeps one generation of words at most

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary",
    )


Packing = list[list[int]]  # the pieces of every sequence


def best_fit(packing: Packing, pieces: list[int], lengths: list[int], capacity: int) -> Packing:
    """Add pieces, longest first, each to the fullest sequence that has room."""
    packing = [list(s) for s in packing]
    room = sorted((capacity - sum(lengths[p] for p in s), k) for k, s in enumerate(packing))
    for piece in sorted(pieces, key=lambda p: -lengths[p]):
        at = bisect_left(room, (lengths[piece], -1))
        left, k = room.pop(at) if at < len(room) else (capacity, len(packing))
        if k == len(packing):
            packing.append([])
        packing[k].append(piece)
        insort(room, (left - lengths[piece], k))
    return packing


def fitness(packing: Packing, lengths: list[int], capacity: int) -> float:
    """Mean squared filling: fewer and unevenly filled sequences score higher."""
    return sum((sum(lengths[p] for p in s) / capacity) ** 2 for s in packing) / max(1, len(packing))


def cross(one: Packing, other: Packing, lengths: list[int], capacity: int, chance: random.Random) -> Packing:
    """A child of both: whole well-filled sequences of one inside the other."""
    full = sorted(one, key=lambda s: -sum(lengths[p] for p in s))[: max(1, len(one) // 2)]
    taken = [s for s in full if chance.random() < 0.7] or full[:1]
    inside = {p for s in taken for p in s}
    kept = [s for s in other if inside.isdisjoint(s)]
    loosest = min(kept, key=lambda s: sum(lengths[p] for p in s), default=None)
    kept = [s for s in kept if s is not loosest]  # its pieces may fit elsewhere
    placed = inside.union(*kept)
    return best_fit(taken + kept, [p for p in range(len(lengths)) if p not in placed], lengths, capacity)


def evolve(lengths: list[int], elites: list[Packing], capacity: int, seed: int, generations: int = GENERATIONS, members: int = 4) -> Packing:
    """The best packing that one island finds, starting from the elites it was handed."""
    chance = random.Random(seed)
    least = -(-sum(lengths) // capacity)
    everything = list(range(len(lengths)))
    population = elites or [best_fit([], everything, lengths, capacity)]
    if min(map(len, population)) == least:
        return min(population, key=len)
    while len(population) < members:
        some = chance.sample(everything, len(everything) // 3)
        population.append(best_fit(best_fit([], some, lengths, capacity), list(set(everything).difference(some)), lengths, capacity))
    score = lambda packing: (-len(packing), fitness(packing, lengths, capacity))
    for _ in range(generations):
        population.sort(key=score, reverse=True)
        if len(population[0]) == least:
            break
        child = cross(population[0], chance.choice(population[1:]), lengths, capacity, chance)
        other = cross(chance.choice(population[1:]), population[0], lengths, capacity, chance)
        population = population[: members - 2] + [child, other]
    return max(population, key=score)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, islands: int = ISLANDS, epochs: int = EPOCHS) -> DataFrame:
    """pieces with ``sequence_id`` and ``offset``: their place in sequences of at most ``capacity`` tokens.

    ``pieces`` has ``length``, from 1 to ``capacity``; columns of the added
    names are replaced. Equal rows are different pieces. Offsets of a sequence
    start at 0 and leave no gaps. A piece of full length is a sequence of its own.
    """
    spark = pieces.sparkSession
    ensure_checkpoint_dir(spark)
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset", "_row")]
    rows = pieces.select(*columns, F.monotonically_increasing_id().alias("_row"))
    # Compressed and by column, unlike a checkpoint: the search reads only lengths, and token ids are large.
    path = new_run_dir(spark, "packing") + "/pieces"
    rows.write.parquet(path, compression="zstd")
    rows = spark.read.schema(rows.schema).parquet(path)
    loose = rows.where(F.col("length") < capacity).select("_row", F.col("length").cast("int").alias("length"))
    places = _places(loose, capacity, islands, epochs)
    alone = -1 - F.col("_row")
    return rows.join(places, "_row", "left").select(*columns, F.coalesce("sequence_id", alone).alias("sequence_id"), F.coalesce("offset", F.lit(0).cast("long")).alias("offset"))


def _places(loose: DataFrame, capacity: int, islands: int, epochs: int) -> DataFrame:
    """(_row, sequence_id, offset) of pieces (_row, length); _row is unique."""
    cells = loose.count() // CELL_PIECES + 1
    dealt = loose.groupBy(F.pmod(F.xxhash64("_row"), F.lit(cells)).alias("cell")).agg(
        F.sort_array(F.collect_list(F.struct("_row", "length"))).alias("members"),
    ).checkpoint()

    def epoch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = [m["length"] for m in row["members"]]
                elites = [_unflat(e) for e in row["elites"] or []]
                found = evolve(lengths, elites, capacity, hash((row["cell"], row["island"], len(elites))))
                flat = np.empty(len(lengths), dtype=np.int32)
                for k, sequence in enumerate(found):
                    flat[sequence] = k
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["cell"]], pa.int64()), pa.array([flat.tolist()], pa.list_(pa.int32())),
                    pa.array([fitness(found, lengths, capacity) - len(found)]),
                ], ["cell", "packing", "score"])

    elites = dealt.select("cell", F.lit(None).cast("array<array<int>>").alias("elites"))
    for _ in range(epochs):
        tasks = dealt.join(elites, "cell").select("cell", "members", "elites", F.explode(F.sequence(F.lit(1), F.lit(islands))).alias("island"))
        tasks = tasks.repartition("cell", "island")
        found = tasks.mapInArrow(epoch, "cell long, packing array<int>, score double").checkpoint()
        elites = found.groupBy("cell").agg(F.collect_set("packing").alias("elites"))
    best = found.groupBy("cell").agg(F.max_by("packing", F.struct("score", "packing")).alias("packing"))
    placed = dealt.join(best, "cell").select("cell", F.explode(F.arrays_zip("members", "packing")).alias("_p"))
    in_order = Window.partitionBy("cell", "_sequence").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.select("cell", F.col("_p.members._row").alias("_row"), F.col("_p.members.length").alias("_length"), F.col("_p.packing").alias("_sequence"))
    places = placed.select(
        "cell", "_row", "_length", (F.col("cell") * CELL_PIECES * 8 + F.col("_sequence")).alias("sequence_id"),
        F.coalesce(F.sum("_length").over(in_order), F.lit(0)).cast("long").alias("offset"),
    )
    if cells == 1:
        return places.select("_row", "sequence_id", "offset")
    places = places.checkpoint()
    filled = places.groupBy("cell", "sequence_id").agg(F.sum("_length").cast("int").alias("length"))
    loosest = filled.groupBy("cell").agg(F.min(F.struct("length", "sequence_id")).alias("_s")).select(F.col("_s.sequence_id").alias("_row"), "_s.length").checkpoint()
    merged = _places(loosest, capacity, islands, epochs).checkpoint()
    # a merged sequence goes by the number of one that it is made of
    names = merged.groupBy("sequence_id").agg(F.min("_row").alias("_name"))
    merged = merged.join(names, "sequence_id").select(F.col("_row").alias("sequence_id"), "_name", F.col("offset").alias("_shift"))
    return places.join(merged, "sequence_id", "left").select(
        "_row", F.coalesce("_name", "sequence_id").alias("sequence_id"), (F.col("offset") + F.coalesce("_shift", F.lit(0))).alias("offset"),
    )


def _unflat(packing: list[int]) -> Packing:
    sequences: Packing = [[] for _ in range(max(packing, default=-1) + 1)]
    for piece, k in enumerate(packing):
        sequences[k].append(piece)
    return sequences
