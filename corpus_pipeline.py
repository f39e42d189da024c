"""Turns raw documents into training token ids: language filter, near-duplicate removal, source mix, encoding.

Every stage is ``stage(spark, docs, data_dir) -> DataFrame``. ``run`` writes each stage's
result to the cluster's shared folder and starts the next one from those files, so a
lost executor or a restart never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import language_id, mixing, piece_tokens, queries, shingle_join
from salesmart.llm.tables import keep_keys, stored

# A text in which fewer words than this share are likely in any language is no running text.
LEAST_LIKELY = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those whose words fit no language. Without any labels all stay."""
    model = language_id.train(docs, queries.tokenizer_file(queries.PIECE_MODEL))
    if not model.languages:
        return docs
    found = language_id.predict(docs, model, names=("_found_lang", "_found_score", "_found_likely"))
    return found.where((F.col("_found_lang") != language_id.UNDETERMINED) & (F.col("_found_likely") >= LEAST_LIKELY)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once. Rows without an id stay."""
    # Different documents may share an id, so rows are told apart by a number of their own.
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = shingle_join.shingle_groups(rows, key="_row").select("_row", "component_id")
    members = stored(groups.join(rows.where("doc_id IS NOT NULL").select("_row", "doc_id"), "_row"), "groups")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "_row")).alias("first")).select("first._row")
    copies = stored(members.select("_row").join(first, "_row", "left_anti"), "copies")
    return keep_keys(rows, copies, "_row", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their shares of the words."""
    return mixing.repeat_to_mix(docs, queries.MIX_WEIGHTS)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's piece ids, ending with the end id."""
    return piece_tokens.encode_texts(docs, queries.tokenizer_file(queries.PIECE_MODEL))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; returns ``(doc_id, ids)``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
