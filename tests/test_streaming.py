"""Stream jobs: restarts neither lose nor repeat deliveries."""

import pytest

from salesmart import jobs
from salesmart.session import scratch_dir
from salesmart.sources.files import read_landed


def test_dedup_keeps_first_delivery(spark, sf001):
    kept = jobs.stream_dedup_order_feed(spark, sf001)
    feed = read_landed(spark, sf001, "order_feed")
    assert kept.count() == feed.select("partition_no", "offset_no").distinct().count()
    assert kept.groupBy("partition_no", "offset_no").count().where("count > 1").count() == 0


def split_feed(spark, sf001, parts=4):
    """The feed written as several files in arrival order, so a stream sees several micro-batches."""
    from pyspark.sql import functions as F

    folder = scratch_dir(spark, "feed-parts")
    feed = read_landed(spark, sf001, "order_feed")
    bounds = feed.approxQuantile("delivery_id", [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    for i in range(parts):
        part = feed
        if edges[i] is not None:
            part = part.where(F.col("delivery_id") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("delivery_id") <= edges[i + 1])
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i}")
    return folder


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def folder_tables(spark, sf001):
    """The tables that the stream jobs read, each stored as a folder of several files."""
    folder = scratch_dir(spark, "folder-tables")
    for name in ["order_feed", "order_feed_backlog", "product_rows"]:
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", ["stream_category_running_totals", "stream_dedup_order_feed", "stream_feed_lateness", "stream_ingest_order_feed", "stream_late_messages", "stream_profit_hourly"])
def test_streams_read_tables_stored_as_folders(spark, sf001, folder_tables, job):
    assert same_rows(getattr(jobs, job)(spark, folder_tables), getattr(jobs, job)(spark, sf001))
