"""Rows that come late, out of order or with odd values are neither lost nor misread."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from salesmart.functions import dates, money
from salesmart.plans import analytics, gold, identity
from salesmart.session import scratch_dir
from salesmart.sinks.layout import order_key, refresh_partitions
from salesmart.sources.schemas import ORDER_FEED

UPSERT = '{"Order ID":"ORD-1","Line No":1,"op":"upsert","event_time":"2024-01-01T00:00:00Z","Product ID":"P1","Profit":2.5}'


def _deliver(spark, folder, name, rows, age_days=0):
    """Put one file of made-up deliveries ``(offset, arrival day, payload)`` into the folder."""
    part = scratch_dir(spark, "delivery").removeprefix("file:")
    data = [(i, 0, o, dt.datetime(2024, 1, day), p) for i, (o, day, p) in enumerate(rows)]
    spark.createDataFrame(data, "delivery_id long, partition_no int, offset_no long, arrived_at timestamp, payload string").select(
        [F.col(f.name).cast(f.dataType) for f in ORDER_FEED.fields]).coalesce(1).write.parquet(part)
    source = next(f for f in os.listdir(part) if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    os.link(f"{part}/{source}", f"{folder}/{name}.parquet")
    then = time.time() - age_days * 86400
    os.utime(f"{folder}/{name}.parquet", (then, then))


def test_a_year_without_rows_is_emptied(spark, tmp_store):
    rows = spark.createDataFrame([(1, 2020), (2, 2021), (3, None)], "id int, year int")
    tmp_store.replace("years", rows, partition_by=["year"])
    touched = spark.createDataFrame([(2020,), (2021,), (None,)], "year int")
    left = refresh_partitions(tmp_store, "years", rows.where("id = 2"), touched, "year")
    assert [tuple(r) for r in left.collect()] == [(2, 2021)]


def test_identity_chains_of_any_length_are_one_cluster(spark):
    ids = [f"C-{i * 37 % 301:04d}" for i in range(301)]
    edges = spark.createDataFrame([(c, f"k{i + d}") for i, c in enumerate(ids) for d in (0, 1)], "customer_id string, key string")
    labels = identity.connected_components(edges.select("customer_id").distinct(), edges)
    assert labels.select("label").distinct().count() == 1 and labels.count() == 301


def test_odd_amounts_prices_and_serials(spark):
    rows = spark.createDataFrame([(float("inf"), "12.50\n", -3.0), (float("nan"), "12.50", 0.5), (1.25, "$1,000.00", 61.0)], "profit double, price string, serial double")
    assert rows.select(money.total_cents("profit")).first()[0] == rows.select(money.total_exact("profit")).first()[0] == 1.25
    assert [r[0] is not None for r in rows.select(money.parse_price("price")).collect()] == [False, True, True]
    stamps = [r[0] for r in rows.select(F.when(dates.is_serial("serial"), dates.serial_to_timestamp("serial", F.lit(False)))).collect()]
    assert None not in stamps and stamps[1] == dt.datetime(1899, 12, 30, 12)


def test_a_hot_customer_is_split_in_the_fact_join(spark):
    keys = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        orders = spark.range(40000).repartition(8).select(F.when(F.col("id") % 2 == 0, "C-hot").otherwise(F.concat(F.lit("C-"), "id")).alias("customer_id"), F.lit("P").alias("product_id"), "id")
        customers = orders.groupBy("customer_id").agg(F.first("product_id").alias("customer_name"), F.first("product_id").alias("country"))
        products = spark.createDataFrame([("P", "a", "b")], "product_id string, category string, sub_category string")
        fact = gold.enrich(orders, customers, products)
        assert len(fact.collect()) == 40000
        assert "skew=true" in fact._jdf.queryExecution().executedPlan().toString()
        orphans = analytics.orphan_orders(orders.select(F.col("id").alias("order_id"), "customer_id", "product_id", F.lit(2020).alias("year")), customers.where("customer_id != 'C-1'"), products)
        assert len(orphans.collect()) == 1
        assert "skew=true" in orphans._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_long_ids_keep_their_order_in_clustered_files(spark):
    ids = [f"ORD-{i:013d}" for i in range(0, 9 * 10**12, 10**12 - 7)]
    rows = spark.createDataFrame([(i,) for i in ids], "id string").select("id", order_key("id").alias("key")).orderBy("key").collect()
    assert [r["id"] for r in rows] == ids and len({r["key"] for r in rows}) == len(ids)
