"""Table store semantics: schema checks, evolution, partition refreshes and clustered layout."""


import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.sinks.layout import refresh_partitions, write_clustered
from salesmart.sinks.tables import SchemaMismatch


def test_overwrite_keeps_schema(spark, tmp_store):
    tmp_store.overwrite("t", spark.createDataFrame([(1, "a")], "id long, v string"))
    tmp_store.overwrite("t", spark.createDataFrame([(2, "b")], "id long, v string"))
    assert [tuple(r) for r in tmp_store.read("t").collect()] == [(2, "b")]
    with pytest.raises(SchemaMismatch):
        tmp_store.overwrite("t", spark.createDataFrame([(2, 1)], "id long, v int"))
    with pytest.raises(SchemaMismatch):
        tmp_store.overwrite("t", spark.createDataFrame([(2, "b", 1)], "id long, v string, extra int"))


def test_append_evolves_schema(spark, tmp_store):
    tmp_store.replace("t", spark.createDataFrame([(1, "a")], "id long, v string"))
    out = tmp_store.append("t", spark.createDataFrame([(2, "SAVE10")], "id long, coupon string"), evolve=True)
    rows = sorted(tuple(r) for r in out.collect())
    assert out.columns == ["id", "v", "coupon"]
    assert rows == [(1, "a", None), (2, None, "SAVE10")]
    with pytest.raises(SchemaMismatch):
        tmp_store.append("t", spark.createDataFrame([("x",)], "id string"), evolve=True)


def test_partition_refresh_leaves_other_files(spark, tmp_store):
    df = spark.createDataFrame([(2020, 1.0), (2021, 2.0), (None, 3.0)], "order_year int, v double")
    tmp_store.replace("p", df, partition_by=["order_year"])
    before = {f[0]: f[2] for f in tmp_store.files("p")}
    rebuilt = spark.createDataFrame([(2020, 1.0), (2021, 5.0), (None, 7.0)], "order_year int, v double")
    touched = spark.createDataFrame([(2021,), (None,)], "order_year int")
    out = refresh_partitions(tmp_store, "p", rebuilt, touched, "order_year")
    assert sorted((r.order_year or 0, r.v) for r in out.collect()) == [(0, 7.0), (2020, 1.0), (2021, 5.0)]
    after = {f[0]: f[2] for f in tmp_store.files("p")}
    kept = [p for p in before if "order_year=2020" in p]
    assert kept and all(after.get(p) == before[p] for p in kept)


def test_refresh_years_equals_full_rebuild(spark, sf001):
    refreshed = jobs.gold_profit_refresh_years(spark, sf001)
    full = jobs.gold_profit(spark, sf001)
    cols = ["order_year", "customer_name", "category", "sub_category", "total_profit", "total_orders"]
    assert refreshed.select(*cols).exceptAll(full.select(*cols)).count() == 0
    assert full.select(*cols).exceptAll(refreshed.select(*cols)).count() == 0


def test_clustered_write_narrows_files(spark, sf001, tmp_store):
    gold = jobs.gold_orders(spark, sf001)
    out = write_clustered(tmp_store, "g", gold, ["year"], ["order_id", "customer_id"], rows_per_file=gold.count() // 100)
    assert out.select(*gold.columns).exceptAll(gold).count() == 0 and out.count() == gold.count()
    files = tmp_store.files("g")
    assert any("year=__HIVE_DEFAULT_PARTITION__" in f[0] for f in files)
    per_file = (
        spark.read.parquet(tmp_store.path("g"))
        .groupBy(F.input_file_name().alias("f"))
        .agg(F.min("order_id").alias("lo"), F.max("order_id").alias("hi"))
        .collect()
    )
    # Within a year, files hold disjoint order-id ranges more often than not.
    overlaps = sum(1 for a in per_file for b in per_file if a.f < b.f and a.lo <= b.hi and b.lo <= a.hi)
    assert overlaps < len(per_file) * len(per_file) / 4
    # A filter on the customer alone reads few files, as their minimum and maximum tell.
    held = (
        spark.read.parquet(tmp_store.path("g")).where("customer_id IS NOT NULL")
        .groupBy(F.input_file_name().alias("f")).agg(F.min("customer_id").alias("lo"), F.max("customer_id").alias("hi")).collect()
    )
    customers = [r.customer_id for r in gold.where("customer_id IS NOT NULL").select("customer_id").distinct().collect()]
    read = sum(f.lo <= c <= f.hi for f in held for c in customers) / len(customers)
    assert read < len(held) / 2


def test_partition_filter_prunes(spark, sf001):
    profit = jobs.gold_profit(spark, sf001)
    plan = profit.where(F.col("order_year") == 2020)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_year" in plan
