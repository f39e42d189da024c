"""Gold layer: the order fact widened with customer and product attributes, and its profit aggregate."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import dates, money
from salesmart.operators.columns import add_processing_time, drop_if_present

CUSTOMER_ATTRIBUTES = ["customer_name", "country"]
PRODUCT_ATTRIBUTES = ["category", "sub_category"]


def enrich(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Left-join orders to the customer and product dimensions on exact key text.

    Unknown and NULL keys keep the order with NULL attributes; the dimensions
    hold one row per key, so the row count is unchanged. Only the key and the
    attributes of each dimension are read. Spark picks the join strategy from
    the dimensions' measured size: a broadcast when small, otherwise a sort-merge
    join. Adaptive execution splits a hot key's partition only if both sides come
    straight from a shuffle, so the deduplicated dimensions are checkpointed first.
    """
    customers = customers.select("customer_id", *CUSTOMER_ATTRIBUTES).checkpoint()
    products = products.select("product_id", *PRODUCT_ATTRIBUTES).checkpoint()
    return orders.join(customers, "customer_id", "left").join(products, "product_id", "left")


def orders(
    silver_orders: DataFrame,
    silver_customers: DataFrame,
    silver_products: DataFrame,
    run_time: datetime | None = None,
    round_profit: bool = False,
) -> DataFrame:
    """The gold order fact: one row per silver order, ``source_file`` dropped.

    ``round_profit`` rounds profit to cents here (the notebook profile, whose
    silver keeps profit as landed).
    """
    fact = add_processing_time(enrich(silver_orders, silver_customers, silver_products), run_time)
    if round_profit:
        fact = fact.withColumn("profit", money.round_cents("profit"))
    return drop_if_present(fact, "source_file")


def order_year(fact: DataFrame):
    """The parsed order year of a fact row: ``year`` when the fact has it, else parsed from ``order_date``."""
    return F.col("year") if "year" in fact.columns else dates.dmy_year("order_date")


def profit(fact: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Profit and order count by order year, customer name, category and sub-category.

    The year is re-read from the raw ``order_date`` so the aggregate is the same
    for either profile. NULL is a value of every key. Profits are summed exactly.
    """
    agg = (
        fact.groupBy(
            dates.dmy_year("order_date").alias("order_year"), "customer_name", "category", "sub_category"
        )
        .agg(money.total_cents("profit").alias("total_profit"), F.count("order_id").alias("total_orders"))
    )
    return add_processing_time(agg, run_time)
