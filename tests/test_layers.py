"""Bronze, silver and gold layers: values against the reference layer SQL, laws and orderings."""

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans import reference_sql
from salesmart.sources.files import read_landed

from tests.test_reference_sql import duck, normalise

CHAIN = (reference_sql.SQL_DIR / "_gold_chain.sql").read_text()


def chain_rows(folder, select):
    con = duck(folder)
    rows = con.execute(CHAIN + "\n" + select).fetchall()
    return rows, [d[0] for d in con.description]


@pytest.mark.parametrize(
    "job, relation",
    [
        ("silver_orders", "silver_orders"),
        ("silver_customers", "silver_customers"),
        ("silver_products", "silver_products"),
        ("gold_orders", "gold_orders EXCLUDE (source_file)"),
    ],
)
def test_layer_values_match_reference(spark, sf001, job, relation):
    table, _, rest = relation.partition(" ")
    expected, columns = chain_rows(sf001, f"SELECT * {rest} FROM {table}")
    got = getattr(jobs, job)(spark, sf001).select(*columns).collect()
    assert normalise([tuple(r) for r in got]) == normalise(expected)


def test_layer_columns_in_declared_order(spark, sf001):
    gold = jobs.gold_orders(spark, sf001)
    assert gold.columns[:4] == ["product_id", "customer_id", "row_id", "order_id"]
    assert gold.columns[-5:] == ["processing_timestamp", "customer_name", "country", "category", "sub_category"]
    products = jobs.silver_products(spark, sf001)
    assert products.columns == [
        "product_id", "product_name", "category", "sub_category", "product_state", "unit_price",
        "source_file", "ingestion_timestamp", "processing_timestamp",
    ]
    nb = jobs.silver_products_nb(spark, sf001)
    assert "state" in nb.columns and "product_state" not in nb.columns


def test_bronze_keeps_every_row_unchanged(spark, odd_dir):
    raw = read_landed(spark, odd_dir, "order_rows")
    bronze = jobs.bronze_orders(spark, odd_dir)
    assert bronze.select(*raw.columns).exceptAll(raw).count() == 0
    assert raw.exceptAll(bronze.select(*raw.columns)).count() == 0
    assert bronze.select("ingestion_timestamp").distinct().count() == 1


def test_bronze_products_record_the_file_read(spark, sf001):
    bronze = jobs.bronze_products(spark, sf001)
    files = [r[0] for r in bronze.select("source_file").distinct().collect()]
    assert files == [f"{sf001}/product_rows.parquet"]


def test_gold_profit_law_and_partitions(spark, sf001):
    profit = jobs.gold_profit(spark, sf001)
    gold = jobs.gold_orders(spark, sf001)
    assert profit.agg(F.sum("total_orders")).first()[0] == gold.where(F.col("order_id").isNotNull()).count()
    assert profit.columns == [
        "order_year", "customer_name", "category", "sub_category", "total_profit", "total_orders", "processing_timestamp",
    ]


def test_report_orderings(spark, sf001):
    years = [r.year for r in jobs.profit_by_year(spark, sf001).collect()]
    assert years[0] is None and years[1:] == sorted(years[1:])
    totals = [r.total_profit for r in jobs.profit_by_customer(spark, sf001).collect()]
    present = [t for t in totals if t is not None]
    assert present == sorted(present, reverse=True) and totals[: len(present)] == present
    missing = [r.missing_orders for r in jobs.orders_missing_customer(spark, sf001).collect()]
    assert missing == sorted(missing, reverse=True)


def test_reports_reconcile(spark, sf001):
    rows = {r.metric: r.value for r in jobs.layer_reconciliation(spark, sf001).collect()}
    assert rows["silver_rows"] == rows["gold_rows"]
    totals = {k: v for k, v in rows.items() if k.endswith("_total") or k == "fact_profit"}
    assert len(set(round(v, 2) for v in totals.values())) == 1


def test_results_survive_repartitioning(spark, sf001):
    from salesmart.plans import reports
    from salesmart.plans.layers import Layers
    from salesmart.config import landing_config

    layers = Layers(spark, landing_config(sf001, "unused"))
    a = reports.profit_by_year(layers.gold_orders).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = reports.profit_by_year(Layers(spark, landing_config(sf001, "unused")).gold_orders).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
