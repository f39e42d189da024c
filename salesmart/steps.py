"""Single-step jobs: each applies one operator of the pipeline to the landed tables.

Where :mod:`salesmart.jobs` runs whole reports and tables, these run one
building block (a cleaner, a join, a grouping, a sort, a sink) over the full
landed inputs, so a step can be checked, timed or reused on its own.
Every function takes a session and a landing folder of Parquet inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import dates, money, text
from salesmart.jobs import open_run
from salesmart.operators import columns
from salesmart.operators.dedup import keep_first
from salesmart.plans import bronze, gold, silver
from salesmart.sources.files import read_landed, read_path

# ------------------------------------------------------------------ stored tables


def scan_table(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store the bronze customers, then read them back by table name."""
    layers, store = open_run(spark, landing_dir, "scan_table")
    store.overwrite("bronze_customers", layers.bronze_customers)
    return store.read("bronze_customers")


def scan_path(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store the bronze customers, then read them back by storage path."""
    layers, store = open_run(spark, landing_dir, "scan_path")
    store.overwrite("bronze_customers", layers.bronze_customers)
    return read_path(spark, store.path("bronze_customers"))


def sink_overwrite(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Replace a table's rows twice with the same schema; a changed schema would be rejected."""
    layers, store = open_run(spark, landing_dir, "sink_overwrite")
    store.overwrite("bronze_customers", layers.bronze_customers)
    return store.overwrite("bronze_customers", layers.bronze_customers)


# ------------------------------------------------------------------ headers and lineage


def sanitize_columns(spark: SparkSession, landing_dir: str) -> DataFrame:
    return columns.sanitize_columns(read_landed(spark, landing_dir, "order_rows"))


def lowercase_columns(spark: SparkSession, landing_dir: str) -> DataFrame:
    return columns.lowercase_columns(read_landed(spark, landing_dir, "order_rows"))


def rename_columns(spark: SparkSession, landing_dir: str) -> DataFrame:
    rows = read_landed(spark, landing_dir, "product_rows")
    return columns.rename_columns(rows, {"state": "product_state", "sub-category": "sub_category"})


def select_columns(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The customer dimension narrowed to its key and the two attributes the fact takes."""
    layers, _ = open_run(spark, landing_dir, "select_columns")
    return layers.silver_customers.select("customer_id", *gold.CUSTOMER_ATTRIBUTES)


def drop_if_present(spark: SparkSession, landing_dir: str) -> DataFrame:
    layers, _ = open_run(spark, landing_dir, "drop_if_present")
    return columns.drop_if_present(layers.silver_orders, "source_file", "not_a_column")


def add_lineage(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed products with the file read and one ingestion time."""
    layers, _ = open_run(spark, landing_dir, "add_lineage")
    return columns.add_lineage(layers.product_rows, layers.run_time, layers.config.sources.products)


def add_processing_time(spark: SparkSession, landing_dir: str) -> DataFrame:
    layers, _ = open_run(spark, landing_dir, "add_processing_time")
    return columns.add_processing_time(read_landed(spark, landing_dir, "product_rows"), layers.run_time)


def force_string(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customer phones as text, whatever type the spreadsheet cell had."""
    return bronze.customers(read_landed(spark, landing_dir, "customer_rows")).select("customer_id", "phone")


# ------------------------------------------------------------------ rows, joins and groups


def filter_is_null(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Gold orders whose customer name is NULL."""
    layers, _ = open_run(spark, landing_dir, "filter_is_null")
    return layers.gold_orders.where(F.col("customer_name").isNull()).select("order_id", "customer_id", "customer_name")


def join_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver orders with customer attributes. The dimension is checkpointed so that a hot customer can be split."""
    layers, _ = open_run(spark, landing_dir, "join_customers")
    dim = layers.silver_customers.select("customer_id", *gold.CUSTOMER_ATTRIBUTES).checkpoint()
    return layers.silver_orders.select("order_id", "customer_id").join(dim, "customer_id", "left")


def join_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    layers, _ = open_run(spark, landing_dir, "join_products")
    dim = layers.silver_products.select("product_id", *gold.PRODUCT_ATTRIBUTES).checkpoint()
    return layers.silver_orders.select("order_id", "product_id").join(dim, "product_id", "left")


def dedup_by_key(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One landed order line per order id, chosen by the silver survivor rule."""
    return keep_first(read_landed(spark, landing_dir, "order_rows"), ["order_id"], silver.order_survivor())


def grouped_sum(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Exact profit total per (order year, category), NULL keys included."""
    layers, _ = open_run(spark, landing_dir, "grouped_sum")
    fact = layers.gold_orders
    return fact.groupBy(gold.order_year(fact).alias("year"), "category").agg(
        money.total_cents("profit").alias("total_profit")
    )


def grouped_count(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders with an id per (order year, customer name): NULL ids are not counted."""
    layers, _ = open_run(spark, landing_dir, "grouped_count")
    fact = layers.gold_orders
    return fact.groupBy(gold.order_year(fact).alias("year"), "customer_name").agg(F.count("order_id").alias("orders"))


def grouped_count_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """All fact rows per customer id."""
    layers, _ = open_run(spark, landing_dir, "grouped_count_rows")
    return layers.silver_orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))


def sort_by_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct (year, category) of the fact in ascending order, NULLs first."""
    layers, _ = open_run(spark, landing_dir, "sort_by_keys")
    fact = layers.gold_orders
    keys = fact.select(gold.order_year(fact).alias("year"), "category").distinct()
    return keys.orderBy(F.col("year").asc_nulls_first(), F.col("category").asc_nulls_first())


def sort_by_measure_desc(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Products by number of fact rows, most first, NULL ids last among equals."""
    layers, _ = open_run(spark, landing_dir, "sort_by_measure_desc")
    counts = layers.silver_orders.groupBy("product_id").agg(F.count(F.lit(1)).alias("rows"))
    return counts.orderBy(F.col("rows").desc(), F.col("product_id").asc_nulls_last())


# ------------------------------------------------------------------ column functions


def clean_text_letters(spark: SparkSession, landing_dir: str) -> DataFrame:
    rows = read_landed(spark, landing_dir, "customer_rows")
    return rows.select("customer_id", "customer_name", text.clean_text("customer_name").alias("cleaned"))


def clean_text_alnum(spark: SparkSession, landing_dir: str) -> DataFrame:
    rows = read_landed(spark, landing_dir, "customer_rows")
    return rows.select("customer_id", "customer_name", text.clean_text("customer_name", keep_digits=True).alias("cleaned"))


def title_case(spark: SparkSession, landing_dir: str) -> DataFrame:
    rows = read_landed(spark, landing_dir, "product_rows")
    return rows.select("product_id", "product_name", text.title_case("product_name").alias("titled"))


def null_if_error(spark: SparkSession, landing_dir: str) -> DataFrame:
    rows = read_landed(spark, landing_dir, "customer_rows")
    return rows.select("customer_id", "phone", text.null_if_error("phone").alias("checked"))


def phone_digits(spark: SparkSession, landing_dir: str) -> DataFrame:
    rows = read_landed(spark, landing_dir, "customer_rows")
    digits = text.digit_count("phone")
    return rows.select("customer_id", "phone", digits.cast("int").alias("digits"), (digits >= text.MIN_PHONE_DIGITS).alias("enough"))


def phone_extension(spark: SparkSession, landing_dir: str) -> DataFrame:
    rows = read_landed(spark, landing_dir, "customer_rows")
    return rows.select("customer_id", "phone", F.coalesce(text.phone_extension("phone"), F.lit("")).alias("extension"))


def parse_date(spark: SparkSession, landing_dir: str) -> DataFrame:
    rows = read_landed(spark, landing_dir, "order_rows")
    return rows.select("row_id", "order_date", dates.parse_dmy("order_date").alias("parsed"))


def extract_year(spark: SparkSession, landing_dir: str) -> DataFrame:
    rows = read_landed(spark, landing_dir, "order_rows")
    return rows.select("row_id", "order_date", dates.dmy_year("order_date").alias("year"))


def round_money(spark: SparkSession, landing_dir: str) -> DataFrame:
    rows = read_landed(spark, landing_dir, "order_rows")
    return rows.select("row_id", "profit", money.round_cents("profit").alias("rounded"))


def serial_to_timestamp(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Number cells of the signup-date column as timestamps (1900 or 1904 system)."""
    cells = read_landed(spark, landing_dir, "sheet_cells").where((F.col("col_no") == 7) & (F.col("cell_type") == "n"))
    serial = F.col("value").try_cast("double")
    return cells.select(
        "workbook_path", "row_no", "value", "date_1904",
        F.when(dates.is_serial(serial), dates.serial_to_timestamp(serial, F.col("date_1904"))).alias("stamp"),
    )
