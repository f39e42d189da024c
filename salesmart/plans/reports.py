"""Profit reports over the gold order fact.

Every report takes the fact as a DataFrame (never a table name spliced into
SQL). ``total_profit`` is always the exact sum of the fact's cent-rounded
profits, rounded to 2 places, NULL for a group without a profit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import money
from salesmart.functions.dates import dmy_year
from salesmart.plans.gold import order_year


def profit_by_year(fact: DataFrame) -> DataFrame:
    """Total profit per order year, earliest first, the unparsed-date year (NULL) first."""
    return (
        fact.groupBy(order_year(fact).alias("year"))
        .agg(money.total_cents("profit").alias("total_profit"))
        .orderBy(F.col("year").asc_nulls_first())
    )


def profit_by_year_category(fact: DataFrame) -> DataFrame:
    """Total profit per order year and category (exact category text), sorted by both."""
    return (
        fact.groupBy(order_year(fact).alias("year"), "category")
        .agg(money.total_cents("profit").alias("total_profit"))
        .orderBy(F.col("year").asc_nulls_first(), F.col("category").asc_nulls_first())
    )


def profit_by_customer(fact: DataFrame) -> DataFrame:
    """Total profit per (customer id, name), most profitable first; namesakes stay apart."""
    return (
        fact.groupBy("customer_id", "customer_name")
        .agg(money.total_cents("profit").alias("total_profit"))
        .orderBy(F.col("total_profit").desc_nulls_last(), "customer_id")
    )


def profit_by_customer_year(fact: DataFrame) -> DataFrame:
    """Total profit per customer and order year, sorted by name then year."""
    return (
        fact.groupBy("customer_id", "customer_name", order_year(fact).alias("year"))
        .agg(money.total_cents("profit").alias("total_profit"))
        .orderBy(F.col("customer_name").asc_nulls_first(), F.col("year").asc_nulls_first(), "customer_id")
    )


def profit_by_customer_name(fact: DataFrame) -> DataFrame:
    """Total profit per customer name: namesakes merge and all unnamed orders form one NULL row."""
    return (
        fact.groupBy("customer_name")
        .agg(money.total_cents("profit").alias("total_profit"))
        .orderBy(F.col("total_profit").desc_nulls_last(), "customer_name")
    )


def profit_by_customer_name_year(fact: DataFrame) -> DataFrame:
    """Total profit per customer name and order year (re-parsed from the raw date)."""
    return (
        fact.groupBy("customer_name", dmy_year("order_date").alias("order_year"))
        .agg(money.total_cents("profit").alias("total_profit"))
        .orderBy(F.col("customer_name").asc_nulls_first(), F.col("order_year").asc_nulls_first())
    )


def orders_missing_customer(fact: DataFrame) -> DataFrame:
    """Orders without a customer name per customer id, most affected first.

    Catches unknown and NULL ids as well as known customers whose cleaned name
    is NULL, which an anti-join against the dimension would miss.
    """
    return (
        fact.where(F.col("customer_name").isNull())
        .groupBy("customer_id", "customer_name")
        .agg(F.count(F.lit(1)).alias("missing_orders"))
        .orderBy(F.col("missing_orders").desc(), "customer_id")
    )
