"""The operators of this package, applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.llm import alignment, article, exact, jaccard, language, lexical, licences, lines, mixing, neighbours, packing, topk, toxicity
from shelfprice.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.Model:
    """Fitted on the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.train(documents.where(~held_out()).join(labels, "doc_id"))


def held_out():
    """True for the quarter of all documents that no model learns from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, and whether it was held out of learning."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(documents, toxicity_model(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that a large part of its source repeats."""
    return lines.drop_boilerplate(read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return jaccard.similar_documents(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix with set source weights takes."""
    return mixing.mix_report(read_table(spark, data_dir, "documents"))


def pack_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Every piece's place in the packed sequences, with a checksum of its token ids."""
    pieces = packing.token_pieces(documents, tokenizer_file)
    return packing.pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def tokenizer_file(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file())


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth embedding."""
    return topk.top_inner_products(read_table(spark, data_dir, "embeddings"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest neighbours of every hundredth embedding."""
    return neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licences.find_licences(read_table(spark, data_dir, "documents"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's language; the text model learns from the documents' languages."""
    names, likelihood = language.learn_languages(read_table(spark, data_dir, "documents"))
    return language.identify_languages(read_table(spark, data_dir, "pages"), names, likelihood)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return article.extract_articles(read_table(spark, data_dir, "pages"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return lexical.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of exact copies, with the hash of its text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", exact.text_hash(F.col("text")).alias("text_sha256"))
    return exact.find_copies(documents).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' tokens of every document align, with the hash of their groups."""
    return alignment_report(read_table(spark, data_dir, "documents"))


def alignment_report(documents: DataFrame) -> DataFrame:
    aligned = alignment.align_tokens(documents, tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_TOKENIZER))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    n_groups = F.when(F.col("groups") == "", 0).otherwise(1 + F.length("groups") - F.length(F.replace("groups", F.lit(";"), F.lit(""))))
    rated = alignment.rate_links(aligned.select("doc_id", "n_a", "n_b", "links", digest.alias("groups_sha256"), n_groups.cast("long").alias("n_groups")))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
