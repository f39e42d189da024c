"""Keyed merges: customer history, latest customers and order lines from the feed."""

from salesmart import jobs


def test_latest_customers_equal_full_rebuild(spark, sf001):
    merged = jobs.upsert_customers_latest(spark, sf001)
    silver = jobs.silver_customers(spark, sf001)
    cols = [c for c in merged.columns if c != "processing_timestamp"]
    assert merged.select(*cols).exceptAll(silver.select(*cols)).count() == 0
    assert silver.select(*cols).exceptAll(merged.select(*cols)).count() == 0
