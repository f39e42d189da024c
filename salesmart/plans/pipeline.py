"""Stage jobs: bronze, silver and gold runs over a configuration, and the full run.

Each stage reads its inputs (raw files for bronze, stored tables after that),
writes its tables in a fixed order and returns one (table_name, row_count) row
per table written, counted from the stored tables. One run time stamps every
table of a run. A stage that fails raises, so later stages never start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.config import PipelineConfig
from salesmart.plans import bronze, gold, reports, silver
from salesmart.plans.layers import Layers
from salesmart.sinks.tables import TableStore
from salesmart.sources.raw_files import READERS


def row_counts(store: TableStore, names: list[tuple[str, str]]) -> DataFrame:
    """(table_name, row_count) for stored tables, each counted by a Spark aggregate."""
    parts = [store.read(stored).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(label).alias("table_name"), "row_count") for label, stored in names]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def land(spark: SparkSession, config: PipelineConfig, table: str) -> DataFrame:
    """Land one bronze table (``bronze_orders``, ``bronze_products`` or ``bronze_customers``) from its
    configured source and return the stored table; a changed schema is rejected."""
    config = config.with_run_time()
    layers = Layers(spark, config)
    store = TableStore(spark, config.warehouse, config.database)
    return _write_bronze(config, store)(getattr(config.tables, table), getattr(layers, table))


def _write_bronze(config: PipelineConfig, store: TableStore):
    """How bronze tables are replaced: with new columns if the sources may bring some, else only with the same ones."""
    return store.replace if config.sources.open_schema else store.overwrite


def run_bronze(spark: SparkSession, config: PipelineConfig) -> DataFrame:
    """Land orders, products and customers; reject a run whose columns differ from the stored tables, unless the schema is open.

    Raw files that can't be read are listed in the table ``rejected_files``.
    """
    config = config.with_run_time()
    layers = Layers(spark, config)
    store = TableStore(spark, config.warehouse, config.database)
    t = config.tables
    write = _write_bronze(config, store)
    write(t.bronze_orders, layers.bronze_orders)
    write(t.bronze_products, layers.bronze_products)
    write(t.bronze_customers, layers.bronze_customers)
    if {config.sources.orders_format, config.sources.products_format, config.sources.customers_format} & set(READERS):
        store.replace(t.rejected_files, layers.rejected_files)
    return row_counts(
        store,
        [("bronze_orders", t.bronze_orders), ("bronze_products", t.bronze_products), ("bronze_customers", t.bronze_customers)],
    )


def run_silver(spark: SparkSession, config: PipelineConfig) -> DataFrame:
    """Rebuild the silver tables from the stored bronze tables (rows and schema replaced)."""
    config = config.with_run_time()
    store = TableStore(spark, config.warehouse, config.database)
    t, p, rt = config.tables, config.profile, config.run_time
    store.replace(t.silver_customers, silver.customers(store.read(t.bronze_customers), p, rt))
    store.replace(t.silver_products, silver.products(store.read(t.bronze_products), p, rt))
    store.replace(t.silver_orders, silver.orders(store.read(t.bronze_orders), p, rt))
    return row_counts(
        store,
        [("silver_customers", t.silver_customers), ("silver_products", t.silver_products), ("silver_orders", t.silver_orders)],
    )


def run_gold(spark: SparkSession, config: PipelineConfig) -> DataFrame:
    """Build the fact from stored silver tables, then the aggregate and four reports from the stored fact."""
    config = config.with_run_time()
    store = TableStore(spark, config.warehouse, config.database)
    t, rt = config.tables, config.run_time
    fact = gold.orders(
        store.read(t.silver_orders),
        store.read(t.silver_customers),
        store.read(t.silver_products),
        rt,
        round_profit=config.profile == silver.NOTEBOOK,
    )
    stored_fact = store.replace(t.gold_orders, fact)
    store.replace(t.gold_profit, gold.profit(stored_fact, rt), partition_by=list(config.layout.aggregate_partition_by))
    store.replace(t.gold_profit_by_year, reports.profit_by_year(stored_fact))
    store.replace(t.gold_profit_by_year_category, reports.profit_by_year_category(stored_fact))
    store.replace(t.gold_profit_by_customer, reports.profit_by_customer(stored_fact))
    store.replace(t.gold_profit_by_customer_year, reports.profit_by_customer_year(stored_fact))
    names = [
        "gold_orders", "gold_profit", "gold_profit_by_year", "gold_profit_by_year_category",
        "gold_profit_by_customer", "gold_profit_by_customer_year",
    ]
    return row_counts(store, [(n, getattr(t, n)) for n in names])


def run_all_layers(spark: SparkSession, config: PipelineConfig) -> DataFrame:
    """Raw files to all twelve tables in one session with one run time: bronze, then silver, then gold."""
    config = config.with_run_time()
    counts = [run_bronze(spark, config), run_silver(spark, config), run_gold(spark, config)]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])
