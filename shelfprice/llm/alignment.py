"""Align the tokens that two tokenizers make of the same texts.

Wherever a token of both ends, the text is cut; the tokens between two cuts are
a group, of either tokenizer, that covers the same bytes. A long text is dealt
over tasks in byte ranges, whose borders may lie inside a token or a group. Each
range gives a fragment: tokens up to its first cut, which may go on with a group
of the range before, whole groups, and tokens after its last cut. Joining
neighbouring fragments is associative, so they are joined in a tree.

Groups are written as text, ``a1,a2|b1;a3|b2,b3``: the ids of both tokenizers.
The last two tokens of a group, which end together, are linked.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfprice.session import new_run_dir

RANGE_CHARS = 1 << 16
JOINED_AT_ONCE = 16
SLICE_CHARS = 1 << 21  # texts tokenized at once

# Before a blank that follows no white space both tokenizers end a token, and what follows
# is cut the same whatever comes before. No text ends in such a blank here, because the
# second tokenizer makes no token of an empty text.
_SEAM = re.compile(r"(?<=\S)(?= .)", re.DOTALL)
# In texts without these every blank is a seam, and so are blanks put between them. The last one never keeps its bytes.
_NOT_ONLY_SEAMS = re.compile(r"\s |^ |\s$|^$|▁")
# A range ends anywhere if seams are this close on both sides; else the next range is added to it.
_NEAR_CHARS = 1024

# How the byte-level tokenizer parts a text before it joins bytes.
_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Tokens(NamedTuple):
    """Tokens in order: the byte after each, and its id."""

    ends: np.ndarray
    ids: np.ndarray

    def within(self, first: int, last: int) -> Tokens:
        """Those that end after byte ``first`` and not after byte ``last``."""
        inside = slice(*np.searchsorted(self.ends, [first, last], side="right"))
        return Tokens(self.ends[inside], self.ids[inside])


class Fragment(NamedTuple):
    """The aligned tokens of a byte range.

    ``head_*`` are the tokens up to the first end that both tokenizers share,
    ``groups`` the groups after it, and ``tail_*`` what follows the last shared
    end. Without any, ``groups`` is None and the head holds everything.
    """

    head_a: list[int]
    head_b: list[int]
    groups: str | None
    tail_a: list[int]
    tail_b: list[int]

    def text(self) -> str:
        """All groups, if the range is a whole text."""
        return ";".join(filter(None, [group_text(self.head_a, self.head_b), self.groups]))


def group_text(a: list[int], b: list[int]) -> str:
    return f"{','.join(map(str, a))}|{','.join(map(str, b))}"


# Ids with what follows them in a written group: another id or the group's other half, and another id or group.
_IDS_A, _IDS_B = (pa.array([f"{k}{after}" for after in afters for k in range(1 << 16)]) for afters in (",|", ",;"))


def _write_groups(a: Tokens, b: Tokens, shared: np.ndarray, limits: np.ndarray) -> pa.Array:
    """The groups of every text, given the bytes where both tokenizers' tokens end and where texts end.

    The last token of either tokenizer ends at the last shared byte.
    """
    until_a, until_b = (np.concatenate([[0], np.searchsorted(side.ends, shared, side="right")]) for side in (a, b))
    parts = []
    for side, before in ((a, until_b[:-1]), (b, until_a[1:])):
        group = np.searchsorted(shared, side.ends)
        # a token's place, and its id with a mark if it is the group's last of its side
        parts.append((np.arange(len(group)) + before[group], side.ids + (shared[group] == side.ends) * (1 << 16)))
    order = np.empty(len(a.ids) + len(b.ids), dtype=np.int64)
    order[parts[0][0]] = np.arange(len(a.ids))
    order[parts[1][0]] = np.arange(len(a.ids), len(order))
    tokens = pa.concat_arrays([_IDS_A.take(pa.array(parts[0][1])), _IDS_B.take(pa.array(parts[1][1]))]).take(pa.array(order))
    ends = np.searchsorted(a.ends, limits, side="right") + np.searchsorted(b.ends, limits, side="right")
    texts = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), tokens)
    return pc.utf8_rtrim(pc.binary_join(texts, ""), ";")


def shared_ends(a: Tokens, b: Tokens) -> np.ndarray:
    return np.intersect1d(a.ends, b.ends, assume_unique=True)


def align(a: Tokens, b: Tokens) -> Fragment:
    """The fragment of the tokens that end in one range."""
    shared = shared_ends(a, b)
    if not len(shared):
        return Fragment(a.ids.tolist(), b.ids.tolist(), None, [], [])
    first, last, everything = shared[0], shared[-1], np.iinfo(np.int64).max
    [groups] = _write_groups(a.within(first, last), b.within(first, last), shared[1:], shared[-1:]).to_pylist()
    heads, tails = ([side.within(*border).ids.tolist() for side in (a, b)] for border in ((-1, first), (last, everything)))
    return Fragment(*heads, groups, *tails)


def join(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges."""
    if left.groups is None:
        return right._replace(head_a=left.head_a + right.head_a, head_b=left.head_b + right.head_b)
    a, b = left.tail_a + right.head_a, left.tail_b + right.head_b
    if right.groups is None:
        return left._replace(tail_a=a, tail_b=b)
    return Fragment(left.head_a, left.head_b, ";".join(filter(None, [left.groups, group_text(a, b), right.groups])), right.tail_a, right.tail_b)


def _symbol_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level token stands for.

    Printable characters of Latin-1 stand for themselves, the other bytes in
    order for the characters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (byte for byte in range(256) if byte not in plain)
    return {chr(byte): byte for byte in plain} | {chr(0x100 + k): byte for k, byte in enumerate(others)}


MADE = ["n_a", "n_b", "groups", "links"]


class Aligner:
    """Both tokenizers and the bytes of their tokens."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        symbols = _symbol_bytes()
        vocabulary = {bytes(map(symbols.get, token)): k for token, k in json.loads(byte_level)["model"]["vocab"].items()}
        # Ids follow the order of merges. Special tokens are left out: their strings in a text are ordinary text.
        self.a = tiktoken.Encoding("byte level", pat_str=_PARTS, mergeable_ranks=vocabulary, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.bytes_a = pa.array(sorted(vocabulary, key=vocabulary.get), pa.binary())
        self.bytes_b = pa.array([
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(k) else piece.replace("▁", " ").encode()
            for k, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ], pa.binary())

    def tokens(self, texts: list[str]) -> tuple[np.ndarray, Tokens, Tokens]:
        """Which texts' bytes the tokens of both give back, with a blank before each, and the tokens of these in a row."""
        spaced = pa.array([f" {text}".encode() for text in texts], pa.binary())
        same, sides = np.array([text != "" for text in texts], dtype=bool), []
        for encode, vocabulary in ((lambda text: self.a.encode_to_numpy(f" {text}"), self.bytes_a), (self.b.encode, self.bytes_b)):
            ids = [np.asarray(encode(text), dtype=np.int64) for text in texts]
            tokens = vocabulary.take(pa.array(np.concatenate(ids)))
            limits = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            same &= pc.equal(pc.binary_join(pa.ListArray.from_arrays(limits, tokens), b""), spaced).to_numpy(zero_copy_only=False)
            sides.append((ids, pc.binary_length(tokens).to_numpy()))
        found = []
        for ids, sizes in sides:
            kept = np.repeat(same, [len(some) for some in ids])
            found.append(Tokens(np.cumsum(sizes[kept], dtype=np.int64), np.concatenate(ids)[kept]))
        return same, *found

    def whole(self, texts: list[str], words: pa.Array | None = None) -> pa.RecordBatch | None:
        """What the tokens of each text make, or of each of the words that all texts consist of."""
        same, a, b = self.tokens(texts)
        if words is None:
            limits = np.cumsum([kept * (1 + len(text.encode())) for kept, text in zip(same.tolist(), texts)], dtype=np.int64)
        elif same.all():
            limits = np.cumsum(1 + pc.binary_length(words).to_numpy(), dtype=np.int64)
        else:
            return None
        shared = shared_ends(a, b)
        counts = [np.diff(np.searchsorted(side.ends, limits, side="right"), prepend=0) for side in (a, b)]
        last_a, last_b = (side.ids[np.searchsorted(side.ends, shared)] for side in (a, b))
        links = np.concatenate([[0], 4 * np.searchsorted(shared, limits, side="right")]).astype(np.int32)
        links = pa.Array.from_buffers(pa.binary(), len(limits), [None, pa.py_buffer(links), pa.py_buffer(pair(last_a, last_b).astype("<u4"))])
        return pa.RecordBatch.from_arrays([*map(pa.array, counts), _write_groups(a, b, shared, limits), links], MADE)

    def texts(self, texts: list[str]) -> pa.RecordBatch:
        """What the tokens of each text make; a word that texts share is tokenized once."""
        plain = np.array([not _NOT_ONLY_SEAMS.search(text) for text in texts], dtype=bool)
        words = pc.split_pattern(pa.array([text for text, simple in zip(texts, plain) if simple], pa.string()), " ")
        distinct = words.flatten().dictionary_encode()
        some = distinct.dictionary.to_pylist()
        # short texts, because the second tokenizer slows down on long ones
        made = self.whole([" ".join(some[k : k + 256]) for k in range(0, len(some), 256)], distinct.dictionary) if some else None
        if made is None:
            return self.whole(texts)
        made, limits = made.take(distinct.indices), words.offsets
        n_a, n_b = (np.add.reduceat(made.column(k).to_numpy(), limits.to_numpy()[:-1]) for k in (0, 1))
        groups, links = (pc.binary_join(pa.ListArray.from_arrays(limits, made.column(k)), between) for k, between in ((2, ";"), (3, b"")))
        made = pa.RecordBatch.from_arrays([pa.array(n_a), pa.array(n_b), groups, links], MADE)
        if plain.all():
            return made
        others = self.whole([text for text, simple in zip(texts, plain) if not simple])
        order = np.argsort(np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)]))
        return pa.Table.from_batches([made, others]).combine_chunks().to_batches()[0].take(pa.array(order))


def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One number for the ids of two linked tokens."""
    return (a << 16) + b


def links_of(groups: str) -> bytes:
    """The pairs of written groups, as little-endian unsigned 32-bit integers."""
    ids = np.array(re.findall(r"(\d+)\|(?:\d+,)*(\d+)", groups), dtype=np.int64).reshape(-1, 2)
    return pair(*ids.T).astype("<u4").tobytes()


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    """One for all tasks of a worker process."""
    return Aligner(byte_level, pieces)


def ranges(text: str, size: int = RANGE_CHARS) -> Iterator[tuple[str, int, int]]:
    """Byte ranges of a text with a blank before it, each as (window, first, last).

    The window, less its first blank, is tokenized; the range's tokens are those
    that end after byte ``first`` of the window and not after byte ``last``.
    """
    text = f" {text}"
    borders = [(0, 0, 0)]
    for at in range(size, len(text), size):
        seams = [seam.start() for seam in _SEAM.finditer(text, max(0, at - _NEAR_CHARS), at + _NEAR_CHARS)]
        if seams and seams[0] <= at <= seams[-1]:
            borders.append((max(s for s in seams if s <= at), at, min(s for s in seams if s >= at)))
    borders.append((len(text),) * 3)
    for (start, first, _), (_, last, stop) in pairwise(borders):
        yield text[start:stop], len(text[start:first].encode()), len(text[start:last].encode())


_FRAGMENT = "head_a array<int>, head_b array<int>, groups string, tail_a array<int>, tail_b array<int>"
_RANGE_SCHEMA = f"_row long, doc_id long, number int, same boolean, n_a long, n_b long, {_FRAGMENT}"
_ALIGNED = "doc_id long, n_a long, n_b long, groups string, links binary"
_INTS = pa.list_(pa.int32())
_ARROW_RANGE = pa.schema([
    ("_row", pa.int64()), ("doc_id", pa.int64()), ("number", pa.int32()), ("same", pa.bool_()), ("n_a", pa.int64()), ("n_b", pa.int64()),
    ("head_a", _INTS), ("head_b", _INTS), ("groups", pa.string()), ("tail_a", _INTS), ("tail_b", _INTS),
])


def align_tokens(documents: DataFrame, byte_level_file: str, piece_file: str, range_chars: int = RANGE_CHARS) -> DataFrame:
    """(doc_id, n_a, n_b, groups, links) of documents (doc_id, text), one row for each.

    ``a`` is the byte-level tokenizer of the first file, ``b`` the piece model of
    the second, both without special tokens and with a blank before the text.
    A text that is null or empty, or whose tokens don't give back its bytes, has
    no tokens and empty groups. ``links`` holds the ``pair`` of every group as a
    little-endian unsigned 32-bit integer.
    """
    with open(byte_level_file, encoding="utf-8") as file:
        byte_level = file.read()
    with open(piece_file, "rb") as file:
        pieces = file.read()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, pieces)
        for batch in batches:
            slices = np.cumsum(pc.utf8_length(batch.column("text")).to_numpy(), dtype=np.int64) // SLICE_CHARS
            borders = sorted({0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(batch)})
            for first, last in pairwise(borders):
                some = batch.slice(first, last - first)
                made = aligner.texts(some.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), *made.columns], ["doc_id", *MADE])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for number, (window, first, last) in enumerate(ranges(row["text"], range_chars)):
                    yield pa.RecordBatch.from_pylist([{
                        "_row": row["_row"], "doc_id": row["doc_id"], "number": number, "text": window, "first": first, "last": last,
                    }], schema=pa.schema([("_row", pa.int64()), ("doc_id", pa.int64()), ("number", pa.int32()), ("text", pa.string()), ("first", pa.int64()), ("last", pa.int64())]))

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, pieces)
        for batch in batches:
            for row in batch.to_pylist():
                [same], *tokens = aligner.tokens([row["text"][1:]])
                a, b = (side.within(row["first"], row["last"]) for side in tokens)
                found = {"same": bool(same), "n_a": len(a.ids), "n_b": len(b.ids)} | align(a, b)._asdict()
                yield pa.RecordBatch.from_pylist([{k: row[k] for k in ("_row", "doc_id", "number")} | found], schema=_ARROW_RANGE)

    def join_neighbours(group: pa.Table) -> pa.Table:
        rows = sorted(group.to_pylist(), key=lambda row: row["number"])
        joined = reduce(join, (Fragment(*(row[k] for k in Fragment._fields)) for row in rows))
        return pa.Table.from_pylist([{
            "_row": rows[0]["_row"], "doc_id": rows[0]["doc_id"], "number": rows[0]["number"] // JOINED_AT_ONCE, "same": all(r["same"] for r in rows),
            "n_a": sum(r["n_a"] for r in rows), "n_b": sum(r["n_b"] for r in rows),
        } | joined._asdict()], schema=_ARROW_RANGE)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                groups = Fragment(*(row[k] for k in Fragment._fields)).text() if row["same"] else ""
                made = [[row["doc_id"]], *([row[k] if row["same"] else 0] for k in ("n_a", "n_b")), [groups], [links_of(groups)]]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, made, (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))), ["doc_id", *MADE])

    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    short = documents.where(F.length("text") <= range_chars).mapInArrow(whole, _ALIGNED)
    longest = documents.agg(F.max(F.length("text"))).first()[0] or 0
    if longest <= range_chars:
        return short
    long = documents.where(F.length("text") > range_chars).withColumn("_row", F.monotonically_increasing_id())
    parts = long.mapInArrow(cut, "_row long, doc_id long, number int, text string, first long, last long").repartition("_row", "number")
    parts = parts.mapInArrow(fragments, _RANGE_SCHEMA)
    neighbours = longest // range_chars + 1
    while neighbours > 1:
        parts = parts.groupBy("_row", F.floor(F.col("number") / JOINED_AT_ONCE).alias("_next")).applyInArrow(join_neighbours, _RANGE_SCHEMA)
        neighbours = -(-neighbours // JOINED_AT_ONCE)
    return short.unionByName(parts.mapInArrow(finish, _ALIGNED))


def rate_links(aligned: DataFrame) -> DataFrame:
    """aligned (links, ...) with ``n_links``, ``n_best`` and ``count_sum``.

    ``count_sum`` adds up, over the row's links, how many links of all rows hold
    the same two ids; ``n_best`` counts the links whose ids occur together at
    least as often as any other ``a`` with the same ``b``.
    """
    path = new_run_dir(aligned.sparkSession, "alignment") + "/aligned"
    aligned = aligned.select(*(c for c in aligned.columns if c not in ("n_links", "n_best", "count_sum")))
    aligned.write.parquet(path, compression="zstd")
    aligned = aligned.sparkSession.read.schema(aligned.schema).parquet(path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, totals = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for batch in batches:
            for first in range(0, len(batch), 500):
                some, n = np.unique(_links(batch.column(0).slice(first, 500))[0], return_counts=True)
                pairs, places = np.unique(np.concatenate([pairs, some]), return_inverse=True)
                sums = np.zeros(len(pairs), dtype=np.int64)
                np.add.at(sums, places, np.concatenate([totals, n]))
                totals = sums
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(totals)], ["pair", "total"])

    # Of two tokens that end together one ends the other, so there are fewer such pairs than bytes in both vocabularies.
    counted = aligned.select("links").mapInArrow(count, "pair long, total long").groupBy("pair").agg(F.sum("total").alias("total"))
    pairs, totals = (column.to_numpy() for column in counted.orderBy("pair").toArrow().columns)
    highest = np.zeros(1 << 16, dtype=np.int64)
    np.maximum.at(highest, pairs % (1 << 16), totals)
    best = totals == highest[pairs % (1 << 16)]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                some = batch.slice(first, 500)
                links, limits = _links(some.column("links"))
                places = np.searchsorted(pairs, links)
                sums = (np.diff(np.concatenate([[0], np.cumsum(rated[places])])[limits]) for rated in (best, totals))
                yield pa.RecordBatch.from_arrays([*some.columns, *map(pa.array, (np.diff(limits), *sums))], [*some.schema.names, "n_links", "n_best", "count_sum"])

    schema = T.StructType([*aligned.schema, *(T.StructField(name, T.LongType()) for name in ("n_links", "n_best", "count_sum"))])
    return aligned.mapInArrow(rate, schema)


def _links(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a column of links, and where each row's begin and end."""
    sizes = pc.binary_length(column).to_numpy()
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<u4").astype(np.int64), np.concatenate([[0], np.cumsum(sizes // 4, dtype=np.int64)])
