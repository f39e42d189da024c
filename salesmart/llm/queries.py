"""Ready-to-run jobs over a folder of corpus tables: ``job(spark, data_dir) -> DataFrame``.

``documents`` (doc_id, text, lang, source, n_chars), ``embeddings`` (vec_id, embedding,
label) and ``pages`` (page_id, url, html) are Parquet tables in that folder. The
tokenizer files lie in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (digest_runs, edited_counts, language_id, lattice_dedup, license_scan, main_text, mixing, piece_tokens, pivot_search, shingle_join,
                           training_shards)

PIECE_MODEL = "piece_bpe_32k.model"
RANKS = "byte_bpe_50k.tiktoken"
# E-mail addresses and phone numbers.
PERSONAL = r"[\w.+-]+@[\w-]+\.[\w.]+|\+?\d[\d ()-]{7,}\d"
MIX_WEIGHTS = [5, 2, 1]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shingle count and group of documents that share four fifths of their five-word shingles."""
    return shingle_join.shingle_groups(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled documents."""
    docs = _table(spark, data_dir, "documents")
    model = language_id.train(docs.where(~language_id.is_held_out()), tokenizer_file(PIECE_MODEL))
    return language_id.predict(docs.select("doc_id", language_id.is_held_out().alias("held_out"), "text"), model).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters a mix of one and a half times all words, with sources weighted 5, 2, 1 in turn."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"), MIX_WEIGHTS)


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, with digests of its piece ids and of the text decoded from them."""
    return piece_tokens.round_trip_digests(_table(spark, data_dir, "documents"), tokenizer_file(PIECE_MODEL))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's links of cosine 0.93 or more within its label, its group and whether it is kept."""
    return lattice_dedup.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    return pivot_search.top_scores(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page and its length in characters."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as shards of token ids in training order; one row for each sequence."""
    return training_shards.write_training_shards(_table(spark, data_dir, "documents"), tokenizer_file(RANKS))


def counts_after_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's token count before and after its e-mail addresses and phone numbers are hidden."""
    edits = edited_counts.replacements(F.col("text"), PERSONAL, "<hidden>")
    return edited_counts.count_edited(_table(spark, data_dir, "documents"), tokenizer_file(RANKS), edits)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states, and where."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the one that stays of all that have the same text but for white space."""
    return digest_runs.duplicate_texts(_table(spark, data_dir, "documents"))
