"""Declared schemas of the landed inputs.

Reading with a declared schema skips the inference pass over text files and
pins the column types the later layers rely on.
"""

from __future__ import annotations

from pyspark.sql import types as T

ORDER_ROWS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("ship_date", T.StringType()),
        T.StructField("ship_mode", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("profit", T.DoubleType()),
        T.StructField("order_note", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("file_modified_at", T.TimestampType()),
    ]
)

PRODUCT_ROWS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("unit_price", T.StringType()),
    ]
)

CUSTOMER_ROWS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

ORDER_FEED = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("partition_no", T.IntegerType()),
        T.StructField("offset_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

SHEET_CELLS = T.StructType(
    [
        T.StructField("workbook_path", T.StringType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("col_no", T.IntegerType()),
        T.StructField("cell_ref", T.StringType()),
        T.StructField("cell_type", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("number_format", T.StringType()),
        T.StructField("date_1904", T.BooleanType()),
    ]
)

# Keys of a change message in the order feed, and the names they take once landed.
FEED_FIELDS = {
    "Order ID": "order_id",
    "Line No": "line_no",
    "op": "op",
    "event_time": "event_time",
    "Order Date": "order_date",
    "Customer ID": "customer_id",
    "Product ID": "product_id",
    "Quantity": "quantity",
    "Price": "price",
    "Discount": "discount",
    "Profit": "profit",
    "Coupon Code": "coupon_code",
}

# Raw-input table names inside a landing folder of Parquet files.
LANDED = {
    "order_rows": ORDER_ROWS,
    "product_rows": PRODUCT_ROWS,
    "customer_rows": CUSTOMER_ROWS,
    "order_feed": ORDER_FEED,
    "sheet_cells": SHEET_CELLS,
}
