"""The language of web pages from several pieces of evidence, joined by Bayes' rule.

A page's text, the language that its markup declares and the suffix of its
host's address each say how likely a language is; the host's other pages give
the prior, in which the page itself has no say. A host with few pages leans on its domain, and that on all pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.words import mix, text_buffers
from shelfprice.session import ensure_checkpoint_dir

GRAM_BYTES = 3
BUCKETS = 1 << 14
SAMPLE = 20_000
DECLARED_RIGHT = 0.9  # how often declared languages are taken to be right
TEXT_WEIGHT = 0.1  # neighbouring byte grams repeat most of what one says
PRIOR_PAGES = 5.0  # pages' worth of weight that a host's domain, and a domain's total, keep

_HIDDEN = re.compile(r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>|<[^>]*>")


def gram_counts(column: pa.Array) -> Iterator[np.ndarray]:
    """Per text, the hash buckets of its three-byte grams."""
    data, limits = text_buffers(column)
    for a, b in zip(limits[:-1], limits[1:]):
        text = data[a:b].astype(np.uint64)
        text[(text >= 65) & (text <= 90)] += np.uint64(32)
        grams = text[:-2] << np.uint64(16) | text[1:-1] << np.uint64(8) | text[2:] if b - a >= GRAM_BYTES else text[:0]
        yield (mix(grams) % np.uint64(BUCKETS)).astype(np.int64)


def learn_languages(documents: DataFrame, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages, and the log likelihood of every gram bucket in each.

    Learned from documents (doc_id, text, lang) with a language: at most about
    ``sample`` of them, by a hash of their ids. Tasks count, the driver gets
    one row of counts for each language and task.
    """
    known = documents.where("lang is not null and lang <> '' and text is not null").select("doc_id", "lang", "text")
    rows = known.select("doc_id").count()
    if rows > sample:
        known = known.where(F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_003)) < int(1_000_003 * sample / rows))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, grams in zip(batch.column(0).to_pylist(), gram_counts(batch.column(1))):
                totals.setdefault(lang, np.zeros(BUCKETS))
                totals[lang] += np.bincount(grams, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.string()), pa.array([v.tobytes() for v in totals.values()], pa.binary())], ["lang", "counts"])

    sums: dict[str, np.ndarray] = {}
    for row in known.select("lang", "text").mapInArrow(count, "lang string, counts binary").toLocalIterator():
        sums[row.lang] = sums.get(row.lang, 0) + np.frombuffer(row.counts)
    names = sorted(sums)
    counts = np.array([sums[n] for n in names]) + 0.5 if names else np.ones((0, BUCKETS))
    return names, np.log(counts / counts.sum(axis=1, keepdims=True)) if names else counts


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def identify_languages(pages: DataFrame, names: list[str], likelihood: np.ndarray) -> DataFrame:
    """(page_id, url, host, declared, text_language, language, probability) for every row of pages (page_id, url, html).

    text_language is the text's verdict alone. A page without text, markup or
    address gets what its host, its domain or all pages speak mostly. Without
    known languages the result is null.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    if not names:
        none = F.lit(None).cast("string")
        return pages.select("page_id", "url", _host(F.col("url")).alias("host"), none.alias("declared"), none.alias("text_language"),
                            none.alias("language"), F.lit(None).cast("double").alias("probability"))

    @F.pandas_udf("array<double>")
    def text_evidence(html: pd.Series) -> pd.Series:
        texts = pa.array([_HIDDEN.sub(" ", page) for page in html], pa.large_string())
        return pd.Series([(TEXT_WEIGHT * likelihood[:, grams].sum(axis=1)).tolist() for grams in gram_counts(texts)])

    page = F.coalesce(F.col("html").cast("string"), F.lit(""))
    declared = F.lower(F.regexp_extract(page, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    known = F.array(*map(F.lit, names))
    wrong = (1 - DECLARED_RIGHT) / max(1, len(names) - 1)
    host = _host(F.col("url"))
    read = pages.select("page_id", "url", host.alias("host"), declared.alias("declared"), text_evidence(page).alias("_text")).withColumns({
        "domain": F.regexp_extract("host", r"([^.]*\.[^.]*)$", 1), "suffix": F.regexp_extract("host", r"([^.]*)$", 1),
    })
    said = F.when(F.array_contains(known, F.col("declared")), F.transform(known, lambda n: F.log(F.when(n == F.col("declared"), DECLARED_RIGHT).otherwise(wrong))))
    read = read.withColumn("_seen", F.zip_with("_text", F.coalesce(said, F.array_repeat(F.lit(0.0), len(names))), lambda a, b: a + b))
    read = read.withColumn("_odds", _shares("_seen")).checkpoint()

    # what the other pages of each host, domain and suffix speak; each level is smoothed by the one above it
    sums = [F.sum(F.element_at("_odds", i + 1)) for i in range(len(names))]
    every = read.agg(F.array(*sums).alias("s")).first().s
    levels = {}
    for level in ("suffix", "domain", "host"):
        keys = ["suffix", "domain", "host"][: ["suffix", "domain", "host"].index(level) + 1]
        levels[level] = read.groupBy(*keys).agg(F.array(*sums).alias(f"_{level}"))
    sites = levels["host"].join(levels["domain"], ["suffix", "domain"]).join(levels["suffix"], "suffix")
    sites = sites.select(F.col("host").alias("_site"), "_host", "_domain", "_suffix").checkpoint()
    total = lambda c: F.aggregate(c, F.lit(0.0), lambda s, x: s + x)
    others = lambda c: F.zip_with(c, "_odds", lambda all_pages, own: F.greatest(all_pages - own, F.lit(0.0)))
    joined = read.join(sites, F.col("host") == F.col("_site"))
    joined = joined.withColumn("_others", others(F.array(*[F.lit(float(x or 0)) for x in every])))
    joined = joined.withColumn("_prior", F.transform("_others", lambda x: (x + 1 / len(names)) / (total("_others") + 1)))
    for level in ("_suffix", "_domain", "_host"):
        joined = joined.withColumn("_others", others(F.col(level)))
        joined = joined.withColumn("_prior", F.zip_with("_others", "_prior", lambda a, b: (a + PRIOR_PAGES * b) / (total("_others") + PRIOR_PAGES)))
    joined = joined.withColumn("_final", _shares(F.zip_with("_seen", "_prior", lambda a, p: a + F.log(p))))
    best = lambda c: F.element_at(known, F.array_position(c, F.array_max(c)).cast("int"))
    return joined.select("page_id", "url", "host", F.nullif("declared", F.lit("")).alias("declared"), best("_text").alias("text_language"),
                         best("_final").alias("language"), F.array_max("_final").alias("probability"))


def _shares(logs: str | Column) -> Column:
    """Log likelihoods as shares of 1."""
    powers = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(powers, lambda x: x / F.aggregate(powers, F.lit(0.0), lambda s, y: s + y))
