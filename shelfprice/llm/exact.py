"""Find exact copies of texts step by step: by length, by their beginning, then whole.

Each step looks only at rows that a cheaper step could not tell apart, so a
text is hashed whole only if another one has its length and its beginning.
Rows never leave their place for that: what a step hands to the next is a set
of remainders of the keys that repeat, which can't outgrow ``SLOTS`` numbers.
Two keys may share a remainder; then a row is merely hashed for nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_CHARS = 64
SLOTS = 1 << 20

# The same result for a table documents (doc_id, text) with unique ids.
EXACT_COPIES_SQL = r"""
WITH texts AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents
), copies AS (
  SELECT text_sha256, min(doc_id) AS keep_id, count(*) AS group_size FROM texts GROUP BY text_sha256
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM texts JOIN copies USING (text_sha256)
"""


def normalised(text: Column) -> Column:
    """The text with one space for each run of ASCII white space; a null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_hash(text: Column) -> Column:
    return F.sha2(normalised(text), 256)


def find_copies(documents: DataFrame) -> DataFrame:
    """documents (doc_id, text, ...) with ``keep_id``, ``group_size`` and ``kept``.

    Texts are copies if they are equal once normalised. ``keep_id`` is the
    smallest doc_id among a text's copies, itself included, and ``kept`` marks
    the rows that have it: rows that repeat a doc_id and its text are all kept
    or all dropped, and a null doc_id is kept only where no copy has an id.
    Other columns stay; columns of the added names are replaced.
    """
    columns = [c for c in documents.columns if c not in ("keep_id", "group_size", "kept", "_hash")]
    rows = documents.select(*columns, normalised(F.col("text")).alias("_text"))
    rows = rows.withColumn("_length", F.length("_text"))
    rows = _with_repeats(rows, "_length", rows)
    rows = rows.withColumn("_beginning", F.when(F.col("_length_repeats"), F.xxhash64("_length", F.left("_text", F.lit(PREFIX_CHARS)))))
    rows = _with_repeats(rows, "_beginning", rows.where("_length_repeats"))
    whole = F.coalesce(F.sha2("_text", 256), F.lit(""))  # never null, see below
    candidates = rows.where("_beginning_repeats").select("doc_id", whole.alias("_hash"))
    groups = candidates.groupBy("_hash").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    # a row that was ruled out gets a key of its own, so that such rows don't meet in one task
    key = F.when(F.col("_beginning_repeats"), whole).otherwise(F.xxhash64("doc_id").cast("string"))
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.select(*columns, key.alias("_hash")).join(groups, "_hash", "left").select(
        *columns, keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _with_repeats(rows: DataFrame, key: str, counted: DataFrame) -> DataFrame:
    """rows with ``<key>_repeats``: true wherever at least two of the counted rows have the row's key, else mostly null."""
    # never null: else the optimizer adds a null check that works the key out once more, for every row
    slot = F.coalesce(F.pmod(F.col(key), F.lit(SLOTS)), F.lit(-1)).cast("long").alias("_slot")
    repeated = counted.groupBy(key).count().where("count > 1").select(slot).distinct().withColumn(f"{key}_repeats", F.lit(True))
    return rows.select("*", slot).join(F.broadcast(repeated), "_slot", "left").drop("_slot")
