"""Appending feed upserts to landed order lines with schema evolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Landed order-line columns kept in the evolving table.
BASE_COLUMNS = [
    "row_id", "order_id", "line_no", "order_date", "customer_id", "product_id",
    "quantity", "price", "discount", "profit",
]


def feed_upserts(parsed_feed: DataFrame) -> DataFrame:
    """Each well-formed upsert delivery as an order line, with the feed's extra ``coupon_code``
    and its ``delivery_id``; redeliveries each give a row and ``row_id`` is NULL."""
    upserts = parsed_feed.where(F.col("well_formed") & (F.col("op") == "upsert"))
    return upserts.select(
        F.lit(None).cast("long").alias("row_id"),
        *BASE_COLUMNS[1:],
        "coupon_code",
        "delivery_id",
    )
