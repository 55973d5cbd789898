"""Boilerplate lines by how many of a host's pages carry them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.session import ensure_checkpoint_dir

BOILERPLATE_RATIO = 0.05  # of the host's pages
LEAST_PAGES = 3


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n", -1)


def boilerplate_lines(pages: DataFrame, ratio: float = BOILERPLATE_RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """(host, lines): per host the sorted hashes of its lines on more than ``ratio`` of its pages.

    Every host holds fewer than lines-per-page / ratio of them, so the list
    stays short whatever the number of pages. Pages of a host with the same
    lines count as one, so a page's copies don't make its content boilerplate.
    ``pages`` has host and text.
    """
    hashed = F.transform(F.array_distinct(_lines(F.col("text"))), lambda line: F.xxhash64(F.trim(line)))
    keyed = pages.select("host", F.array_distinct(hashed).alias("_lines")).distinct()
    # a host's total rides along as an entry without a line
    entries = keyed.select("host", F.explode(F.concat(F.array(F.lit(None).cast("long")), F.col("_lines"))).alias("line"))
    counted = entries.groupBy("host", "line").agg(F.count(F.lit(1)).alias("pages")).checkpoint()
    totals = counted.where("line is null").select("host", F.col("pages").alias("_total")).checkpoint()
    common = counted.where(F.col("line").isNotNull() & (F.col("pages") >= least_pages)).join(totals, "host")
    return common.where(F.col("pages") > ratio * F.col("_total")).groupBy("host").agg(F.sort_array(F.collect_list("line")).alias("lines"))


def drop_boilerplate(documents: DataFrame, host: str = "source", ratio: float = BOILERPLATE_RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """documents with their host's boilerplate lines cut out of ``text``, and ``dropped_lines`` added.

    A line is boilerplate when it stands on more than ``ratio`` of the
    different pages of its host and on at least ``least_pages``; blanks around
    a line don't count, and blank lines stay. No row is dropped: a page of
    nothing but boilerplate keeps an empty text. A null text stays null, and
    rows with a null host form one host.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    kept = documents.select(*[c for c in documents.columns if c not in ("dropped_lines", "_host", "_boilerplate", "_kept")])
    site = F.coalesce(F.concat(F.lit("="), F.col(host).cast("string")), F.lit(""))
    pages = kept.select(site.alias("host"), "text")
    found = boilerplate_lines(pages, ratio, least_pages).select(F.col("host").alias("_host"), F.col("lines").alias("_boilerplate")).checkpoint()
    joined = kept.withColumn("_host", site).join(found, "_host", "left")
    lines = _lines(F.col("text"))
    content = F.filter(lines, lambda line: (F.trim(line) == "") | ~F.array_contains("_boilerplate", F.xxhash64(F.trim(line))))
    joined = joined.withColumn("_kept", F.when(F.col("_boilerplate").isNotNull(), content))
    text = F.array_join("_kept", "\n")
    framed = F.col("_kept").isNotNull()
    return joined.select(
        *[F.when(framed & F.col("text").isNotNull(), text).otherwise(F.col("text")).alias(c) if c == "text" else F.col(f"`{c}`") for c in kept.columns],
        F.when(framed, F.size(lines) - F.size("_kept")).otherwise(0).alias("dropped_lines"),
    )
