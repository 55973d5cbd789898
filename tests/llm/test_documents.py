"""Document operators against brute-force versions. All texts are made up for the tests."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from shelfprice.llm import jaccard, lines, mixing, packing, queries, toxicity

ODD = [
    (1, None, None, "x"), (2, "", "a", "x"), (3, " \n\t ", "a", None), (4, "one", "b", "x"), (5, "ONE", None, "x"),
    (6, "word " * 30_000, "a", "x"), (7, "a\x1cb c\x85d", "b", "x"), (7, "a\x1cb c\x85d", "b", "x"), (8, "Ein größerer Satz, mit fünf Wörtern.", "b", "x"),
]
SCHEMA = "doc_id long, text string, source string, _row string"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles(text: str | None) -> frozenset:
    w = words(text)
    return frozenset(tuple(w[i : i + 5]) for i in range(len(w) - 4)) if len(w) >= 5 else frozenset([tuple(w)] if w else [])


def components(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {i: shingles(t) for i, t in texts.items()}
    label = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if v == high else v for i, v in label.items()}
    return label


def near_copies(seed: int, count: int) -> dict[int, str]:
    rng = np.random.default_rng(seed)
    base = [f"w{k}" for k in rng.integers(0, 10_000, 120)]
    texts = {}
    for i in range(count):
        text = list(base)
        for at in rng.integers(0, len(text), rng.integers(0, 5)):
            text[at] = f"x{rng.integers(0, 50)}"
        texts[i + 100] = " ".join(text)
    return texts


@pytest.mark.parametrize("count", [60, 260])  # one prefix tree, and a block that is split
def test_similar_documents_equal_all_pairs(spark, count):
    texts = near_copies(count, count) | {i: t for i, t, _, _ in ODD} | {50: "a b c d e f g", 51: "A b C d e f g", 52: "b c d e f g h"}
    got = jaccard.similar_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == components(texts)
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(shingles(t)) for i, t in texts.items()}


@pytest.mark.parametrize("rows", [ODD, []])
def test_odd_and_empty_tables(spark, rows, tmp_path):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert jaccard.similar_documents(docs).count() == len(rows)
    assert lines.drop_boilerplate(docs).count() == len(rows)
    assert mixing.mix_report(docs).count() == len({r[0] for r in rows})
    assert mixing.mix_sources(docs).columns == docs.columns
    assert queries.pack_documents(docs, queries.tokenizer_file()).select("doc_id").distinct().count() == len({r[0] for r in rows})
    model = toxicity.train(docs.withColumn("toxic", F.lit(0)))
    assert toxicity.score_toxicity(docs, model).where("score between 0 and 1").count() == len(rows)


def test_packing_keeps_all_tokens(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").unionByName(
        spark.createDataFrame([(-r[0], r[1]) for r in ODD if r[0] < 7] + [(-7, ODD[6][1])], "doc_id long, text string"))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    want = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0] for r in docs.collect()}
    sequences, found = defaultdict(list), defaultdict(list)
    for r in queries.pack_documents(docs, queries.tokenizer_file()).collect():
        ids = want[r.doc_id][r.start : r.start + r.length]
        assert zlib.crc32(np.array(ids, dtype="<u4").tobytes()) == r.ids_crc32
        sequences[r.sequence_id].append((r.offset, r.length))
        found[r.doc_id].append((r.piece, r.start, r.length))
    assert {i: sum(n for *_, n in p) for i, p in found.items()} == {i: len(ids) for i, ids in want.items()}
    assert all(start == 2048 * piece for p in found.values() for piece, start, _ in p)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    total = sum(map(len, want.values()))
    assert len(sequences) <= 1.03 * total / 2048 + 1


def test_short_pieces_fill_their_sequences(spark):
    pieces = spark.range(6000).select("id", (10 + F.pmod(F.xxhash64("id"), F.lit(51))).alias("length"))
    places = defaultdict(list)
    for r in packing.pack_pieces(pieces).collect():
        places[r.sequence_id].append((r.offset, r.length))
    assert sum(map(len, places.values())) == 6000
    for place in places.values():
        place.sort()
        assert [offset for offset, _ in place] == [sum(n for _, n in place[:k]) for k in range(len(place))] and sum(place[-1]) <= 2048
    assert len(places) <= sum(n for place in places.values() for _, n in place) / 2048 + 2


def test_cached_words_equal_direct_encoding():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    texts = ["Don't stop, it's 'S a'll <|endoftext|>! x_,y ²,3 J\u030c İ,İ ΣΑΣ. ñ,Ñ “q”,a ß!ẞ", "a\x1cb", "\xa0 \x85", "é,É ,,, a,b,c 1,000.5", "", "a|b|c ###, x###,"]
    want = [np.array(tokenizer.encode(t, add_special_tokens=False).ids, dtype="<u4").tobytes() for t in texts]
    cache = packing.WordCache(tokenizer)
    assert cache.texts(texts) == want == cache.texts(texts)


def test_mix_reaches_targets(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = mixing.mix_report(docs).join(docs.select("doc_id", "source", "text"), "doc_id").collect()
    assert all(r.size == len(words(r.text)) and 0 <= r.taken <= 3 * r.size for r in rows)
    taken = Counter()
    for r in rows:
        taken[r.source] += r.taken
    assert all(abs(taken[r.source] - r.target) <= 1 for r in rows)
    assert sorted((r.doc_id, r.taken) for r in mixing.mix_report(docs.repartition(5)).collect()) == sorted((r.doc_id, r.taken) for r in rows)
    mixed = Counter()
    for r in mixing.mix_sources(docs).select("source", "text").collect():
        mixed[r.source] += len(words(r.text))
    assert mixed == taken


def test_targets_reshare_what_full_sources_refuse():
    found = mixing.targets({"b": 100, "a": 1, None: 100, "c": 99})
    assert [s.name for s in found] == ["a", "b", "c", None]
    assert [round(s.target, 2) for s in found] == [3.0, 99.0, 148.5, 49.5]


def test_boilerplate_lines_go_and_content_stays(spark):
    pages = [(i, f"Menu \nText {i}\n\nown {i} line that is much longer than the menu", "site") for i in range(40)]
    pages += [(100, "Menu\nText of another host", "other"), (101, "Menu", "site"), (102, None, "site")]
    got = {r.doc_id: (r.text, r.dropped_lines) for r in lines.drop_boilerplate(spark.createDataFrame(pages, "doc_id long, text string, source string")).collect()}
    assert got[3] == ("Text 3\n\nown 3 line that is much longer than the menu", 1)
    assert got[100] == ("Menu\nText of another host", 0)
    assert got[101] == ("", 1)  # nothing but boilerplate
    assert got[102] == (None, 0)


def test_boilerplate_goes_from_short_pages_and_copies_keep_their_content(spark):
    notice = "A notice on the use of this site that is longer than most of its pages"
    pages = [(i, f"{notice}\nOwn {i}\n{notice}", "site") for i in range(40)] + [(i, "Copied\ncontent", "site") for i in range(40, 60)]
    got = {r.doc_id: (r.text, r.dropped_lines) for r in lines.drop_boilerplate(spark.createDataFrame(pages, "doc_id long, text string, source string")).collect()}
    assert got == {i: (f"Own {i}", 2) if i < 40 else ("Copied\ncontent", 0) for i in range(60)}


def test_toxicity_on_held_out_documents(spark, sf001):
    root = os.path.join(os.path.dirname(sf001), "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = queries.toxic_documents(spark, root).where("held_out").join(labels, "doc_id").collect()
    hits = sum(r.predicted and r.toxic for r in rows)
    assert hits >= 0.7 * sum(r.toxic for r in rows) and hits >= 0.9 * sum(r.predicted for r in rows)


def test_control_characters_have_tokens(spark):
    docs = spark.createDataFrame([(1, "\x1c"), (2, "\x1d \x1e"), (3, " \n ")], "doc_id long, text string")
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    got = {r.doc_id: r.length for r in packing.token_pieces(docs, queries.tokenizer_file()).collect()}
    assert got == {r.doc_id: len(tokenizer.encode(r.text, add_special_tokens=False).ids) + 1 for r in docs.collect()}
    assert got[1] == 2


def test_repeated_documents_are_mixed_once(spark):
    rows = [(1, "a b c d e", "x", "kept"), (1, "a b", "x", "no"), (1, "a b c d e", "x", "kept"), (2, "f g h", "x", "kept")]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string, repeat string"))
    assert sorted(map(tuple, mixed.collect())) == [(1, "a b c d e", "x", "kept"), (2, "f g h", "x", "kept")]


def test_mixed_texts_are_cut_without_python_workers(spark):
    text = "  a\tb \n c\x1cd  e f\x0b g  "
    docs = spark.createDataFrame([(0, text, [(0, 2), (2, 1), (4, 2)]), (1, text, [(1, 1)]), (2, text, [(0, 6)])], "doc_id long, text string, spans array<struct<start: long, length: long>>")
    got = docs.select("doc_id", mixing._cut(F.col("text"), F.col("spans")).alias("text")).collect()
    assert dict(map(tuple, got)) == {0: "a\tb \n c\x1cd\nf\x0b g", 1: "b", 2: "a\tb \n c\x1cd  e f\x0b g"}
    mixed = mixing.mix_sources(docs.select("doc_id", "text", F.lit("s").alias("source")))
    assert sorted(r.text for r in mixed.collect()) == [text] * 3  # taken whole
    assert "EvalPython" not in mixed._jdf.queryExecution().executedPlan().toString()


def test_long_tables_are_joined_by_shuffles(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"w{i % 7} a b c d e f g", "s") for i in range(40)], "doc_id long, text string, source string")
    plan = lambda df: df._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin [number" in plan(mixing.mixed_spans(docs)[1])  # the blocks of the mix
    rows = sorted(map(tuple, jaccard.similar_documents(docs).collect()))
    monkeypatch.setattr(jaccard, "BROADCAST_SETS", 0)
    wanted = docs.select("doc_id", F.col("doc_id").alias("set_key"))
    assert "ShuffledHashJoin" in plan(jaccard.held_sets(docs, wanted, 5))
    assert sorted(map(tuple, jaccard.similar_documents(docs).collect())) == rows


def test_growing_tables_are_not_copied_to_every_process(spark):
    docs = spark.createDataFrame(list(near_copies(3, 20).items()), "doc_id long, text string")
    found = jaccard.similar_documents(docs)
    assert found.count() == docs.count()
    found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
