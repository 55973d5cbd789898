"""Landed shop pages -> rows, with one Python pass per page.

The per-page HTML reading runs in ``mapInArrow``: Arrow batches of
(page id, url, body) go to Python workers, and flat rows come back. Only the
needed columns are selected before the pass (column pruning stops at Python),
and everything after it (stock, prices, imputation, audits) is Spark
expressions. Pages are independent. They compress to few bytes but take long
to read, so they are first dealt out to all cores, in tasks of a few hundred
pages each: a worker receives a task's pages at once, so its memory doesn't grow
with the table. A body is at most a few hundred kilobytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.html import PageReader, card_sku, origin_of
from ..functions.pickers import card_pack_options

CARD_FIELDS = "card_index int, n_cards int, sku string, name string, product_url string, tokens array<string>"
TOKEN_FIELDS = "tokens array<string>"
NAV_FIELDS = "rank int, href string, text string"
PICKER_FIELDS = "position int, product_id string, sku string, pack_options array<int>"
PAGES_AT_ONCE = 64
PAGES_PER_TASK = 256
_LAYOUT_KEYS = ["li_item_product", "li_product_item", "div_product_item", "sku_attr", "grid_item", "product_product_item"]
LAYOUT_FIELDS = ", ".join(f"n_{k} int" for k in _LAYOUT_KEYS)


def _card_rows(url: str, body: str):
    cards = PageReader(cards=True).read(body).cards
    yield (None, len(cards), None, None, None, None)
    for i, c in enumerate(cards, 1):
        yield (i, len(cards), card_sku(c), c["name"] or "", c["product_url"], c["tokens"])


def _token_rows(url: str, body: str):
    yield (PageReader(cards=False, tokens=True).read(body).tokens,)


def _nav_rows(url: str, body: str):
    links = PageReader(origin=origin_of(url), cards=False, nav=True).read(body).nav_links
    seen = set()
    for href, text in links:
        if href not in seen:
            seen.add(href)
            yield (len(seen), href, text)


def _layout_rows(url: str, body: str):
    lay = PageReader(cards=False, layout=True).read(body).layout
    yield tuple(lay[k] for k in _LAYOUT_KEYS)


def _picker_rows(url: str, body: str):
    yield from card_pack_options(body)


def _page_pass(rows_of, fields: pa.Schema, carried: list[str]):
    """A mapInArrow function: carried columns repeat for each produced row."""

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        bodies = batch.column("body").to_pylist()
        urls = batch.column("url").to_pylist() if "url" in batch.schema.names else [None] * batch.num_rows
        source, produced = [], []
        for i, (url, body) in enumerate(zip(urls, bodies)):
            for row in rows_of(url or "", body or ""):
                source.append(i)
                produced.append(row)
        kept = batch.select(carried).take(pa.array(source, type=pa.int64()))
        columns = list(zip(*produced)) if produced else [[] for _ in fields]
        arrays = [pa.array(list(col), type=f.type) for col, f in zip(columns, fields)]
        return pa.RecordBatch.from_arrays(
            list(kept.columns) + arrays, schema=pa.schema(list(kept.schema) + list(fields))
        )

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_AT_ONCE):
                yield rows(batch.slice(start, PAGES_AT_ONCE))

    return run


def _apply(pages: DataFrame, rows_of, fields_ddl: str, carry: list[str]) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema

    new = StructType.fromDDL(fields_ddl)
    carried = pages.select(*carry)
    out_schema = StructType(list(carried.schema.fields) + list(new.fields))
    arrow_fields = to_arrow_schema(new)
    inputs = sorted(set(carry) | {"body"} | ({"url"} if "url" in pages.columns else set()), key=pages.columns.index)
    tasks = max(pages.sparkSession.sparkContext.defaultParallelism, pages.count() // PAGES_PER_TASK + 1)
    # dealt by whole rows: page ids may be missing or repeat
    return pages.select(*inputs).repartition(tasks, *inputs).mapInArrow(_page_pass(rows_of, arrow_fields, carry), out_schema)


def read_cards(pages: DataFrame, carry: list[str] = ("page_id",)) -> DataFrame:
    """Per page: one summary row (``card_index`` null, ``n_cards``) and one row per card."""
    return _apply(pages, _card_rows, CARD_FIELDS, list(carry))


def read_page_tokens(pages: DataFrame, carry: list[str] = ("page_id",)) -> DataFrame:
    """Per page: all text tokens in document order."""
    return _apply(pages, _token_rows, TOKEN_FIELDS, list(carry))


def read_nav_links(pages: DataFrame, carry: list[str] = ("page_id",)) -> DataFrame:
    """Per page: distinct same-site menu links, ranked in document order."""
    return _apply(pages, _nav_rows, NAV_FIELDS, list(carry))


def read_layout_counts(pages: DataFrame, carry: list[str] = ("page_id",)) -> DataFrame:
    """Per page: counts of elements matching the six card layouts."""
    return _apply(pages, _layout_rows, LAYOUT_FIELDS, list(carry))


def read_pack_options(pages: DataFrame, carry: list[str] = ("page_id",)) -> DataFrame:
    """Per page: one row per card with the pack sizes that its option pickers offer."""
    return _apply(pages, _picker_rows, PICKER_FIELDS, list(carry))


def listing_pages(shop_pages: DataFrame) -> DataFrame:
    """Successful listing fetches with a body."""
    return shop_pages.where(
        (F.col("kind") == "listing") & F.col("fetch_ok") & F.col("body").isNotNull()
    )


def sitemap_locs(sitemaps: DataFrame) -> DataFrame:
    """Every ``loc`` text of each sitemap row, entities decoded, trimmed."""
    locs = F.regexp_extract_all(F.col("body"), F.lit(r"(?s)<loc(?:\s[^>]*)?>(.*?)</loc>"), F.lit(1))
    exploded = sitemaps.select("page_id", "store", "url", F.explode(locs).alias("loc"))
    text = F.col("loc")
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return exploded.withColumn("loc", F.trim(text))
