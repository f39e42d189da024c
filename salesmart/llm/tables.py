"""Stored intermediate tables, size-checked semi joins and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import scratch_dir

# Tables up to this size in memory are sent to every executor; larger ones are shuffled.
BROADCAST_BYTES = 12 << 20


def stored(df: DataFrame, purpose: str, zstd_level: int | None = None) -> DataFrame:
    """Write to a new table in the cluster's shared folder and read it back.

    Later steps start from the files, so a lost executor costs only its own tasks.
    ``zstd_level`` packs the files tighter than Spark's default does.
    """
    path = scratch_dir(df.sparkSession, purpose)
    packing = {} if zstd_level is None else {"compression": "zstd", "parquet.compression.codec.zstd.level": str(zstd_level)}
    df.write.options(**packing).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(table: DataFrame, row_bytes: int = 24) -> DataFrame:
    """A stored table, marked for broadcast only if its rows, counted now, fit the limit."""
    return F.broadcast(table) if table.count() * row_bytes <= BROADCAST_BYTES else table


def keep_keys(df: DataFrame, keys: DataFrame, on: str, how: str = "left_semi") -> DataFrame:
    """Join ``df`` with a stored table of keys, without moving ``df`` if the table is small."""
    return df.join(sized(keys), on, how)


def components(links: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of the links ``(a, b)``; the label is the smallest node it can reach.

    In each round a node, and the node that its label names, take the smallest
    label next to them; then every label is replaced by its own label. The number
    of rounds grows with the logarithm of the longest chain, and the loop ends
    only when no label changes.
    """
    links = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        near = (links.join(labels.withColumnsRenamed({"node": "b", "label": "near"}), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near")))
        seen = labels.join(near, "node")
        offers = (seen.select("node", "near").union(seen.where(F.col("near") < F.col("label")).select("label", "near"))
                  .union(labels).groupBy("node").agg(F.min("near").alias("next")))
        jump = offers.select(F.col("node").alias("next"), F.col("next").alias("last"))
        moved = stored(offers.join(jump, "next").join(labels, "node").select(
            "node", F.col("last").alias("label"), (F.col("last") < F.col("label")).alias("changed")), "labels")
        labels = moved.select("node", "label")
        if moved.where("changed").isEmpty():
            return labels
