"""Runnable jobs: each takes a session and a landing folder of raw Parquet inputs.

A landing folder holds ``order_rows``, ``product_rows``, ``customer_rows``,
``order_feed`` and ``sheet_cells`` as Parquet. Each job builds its plan from
those inputs, writes the tables its step owns into a fresh warehouse folder
under the session's shared folder (``spark.checkpoint.dir``), and returns the
result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.config import landing_config
from salesmart.functions import money
from salesmart.operators import quality
from salesmart.plans import analytics, audits, dependencies, evolve, history, identity, line_changes, monitoring, order_lines, pipeline, refresh, reports, segments
from salesmart.plans.layers import Layers
from salesmart.session import scratch_dir
from salesmart.sinks.layout import write_clustered
from salesmart.sinks.tables import TableStore
from salesmart.sources import workbooks
from salesmart.sources.files import read_landed
from salesmart.streaming import feed, profit_upkeep
from salesmart.streaming import jobs as streams


def open_run(spark: SparkSession, landing_dir: str, purpose: str, profile: str = "standard"):
    """Layers and a fresh table store for one run of one job, pinned to one run time."""
    warehouse = scratch_dir(spark, purpose)
    config = landing_config(landing_dir, warehouse, profile=profile).with_run_time()
    return Layers(spark, config), TableStore(spark, warehouse)


def _stored(store: TableStore, name: str, df: DataFrame, sort: list) -> DataFrame:
    """Store a report and return it read back in its report order."""
    return store.replace(name, df).orderBy(*sort)


# ---------------------------------------------------------------- gold


def gold_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build and store the gold order fact (standard profile)."""
    layers, store = open_run(spark, landing_dir, "gold_orders")
    return store.replace("gold_orders", layers.gold_orders)


def gold_orders_nb(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build and store the notebook-profile gold fact (profit rounded in gold)."""
    layers, store = open_run(spark, landing_dir, "gold_orders_nb", profile="notebook")
    return store.replace("gold_orders", layers.gold_orders)


def gold_profit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build and store the profit aggregate, partitioned by order year."""
    layers, store = open_run(spark, landing_dir, "gold_profit")
    return store.replace("gold_profit", layers.gold_profit, partition_by=["order_year"])


# ---------------------------------------------------------------- reports


def profit_by_year(spark: SparkSession, landing_dir: str) -> DataFrame:
    layers, store = open_run(spark, landing_dir, "profit_by_year")
    return _stored(store, "gold_profit_by_year", reports.profit_by_year(layers.silver_orders), sort=[F.col("year").asc_nulls_first()])


def profit_by_year_category(spark: SparkSession, landing_dir: str) -> DataFrame:
    layers, store = open_run(spark, landing_dir, "profit_by_year_category")
    return _stored(
        store,
        "gold_profit_by_year_category",
        reports.profit_by_year_category(layers.gold_orders),
        sort=[F.col("year").asc_nulls_first(), F.col("category").asc_nulls_first()],
    )


def profit_by_customer(spark: SparkSession, landing_dir: str) -> DataFrame:
    layers, store = open_run(spark, landing_dir, "profit_by_customer")
    return _stored(
        store,
        "gold_profit_by_customer",
        reports.profit_by_customer(layers.gold_orders),
        sort=[F.col("total_profit").desc_nulls_last(), "customer_id"],
    )


def profit_by_customer_year(spark: SparkSession, landing_dir: str) -> DataFrame:
    layers, store = open_run(spark, landing_dir, "profit_by_customer_year")
    return _stored(
        store,
        "gold_profit_by_customer_year",
        reports.profit_by_customer_year(layers.gold_orders),
        sort=[F.col("customer_name").asc_nulls_first(), F.col("year").asc_nulls_first(), "customer_id"],
    )


def profit_by_customer_name(spark: SparkSession, landing_dir: str) -> DataFrame:
    layers, _ = open_run(spark, landing_dir, "profit_by_customer_name")
    return reports.profit_by_customer_name(layers.gold_orders)


def profit_by_customer_name_year(spark: SparkSession, landing_dir: str) -> DataFrame:
    layers, _ = open_run(spark, landing_dir, "profit_by_customer_name_year")
    return reports.profit_by_customer_name_year(layers.gold_orders)


def orders_missing_customer(spark: SparkSession, landing_dir: str) -> DataFrame:
    layers, _ = open_run(spark, landing_dir, "orders_missing_customer")
    return reports.orders_missing_customer(layers.gold_orders)


# ---------------------------------------------------------------- bronze


def _bronze(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    layers, store = open_run(spark, landing_dir, name)
    return store.overwrite(name, getattr(layers, name))


def bronze_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Land order lines as bronze: values unchanged, safe headers, one run time, per-row source file."""
    return _bronze(spark, landing_dir, "bronze_orders")


def bronze_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Land product rows as bronze with the path of the file read."""
    return _bronze(spark, landing_dir, "bronze_products")


def bronze_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Land decoded customer spreadsheet rows as bronze, phone kept as text."""
    return _bronze(spark, landing_dir, "bronze_customers")


def bronze_customers_from_workbooks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Decode workbook cells into typed customer rows and store them."""
    _, store = open_run(spark, landing_dir, "bronze_customers_wb")
    cells = read_landed(spark, landing_dir, "sheet_cells")
    return store.replace("bronze_customers_wb", workbooks.customer_rows_from_cells(cells))


def workbook_headers(spark: SparkSession, landing_dir: str) -> DataFrame:
    return workbooks.workbook_headers(read_landed(spark, landing_dir, "sheet_cells"))


def run_bronze(spark: SparkSession, landing_dir: str) -> DataFrame:
    return pipeline.run_bronze(spark, landing_config(landing_dir, scratch_dir(spark, "run_bronze")))


def run_silver(spark: SparkSession, landing_dir: str) -> DataFrame:
    config = landing_config(landing_dir, scratch_dir(spark, "run_silver")).with_run_time()
    pipeline.run_bronze(spark, config)
    return pipeline.run_silver(spark, config)


def run_gold(spark: SparkSession, landing_dir: str) -> DataFrame:
    config = landing_config(landing_dir, scratch_dir(spark, "run_gold")).with_run_time()
    pipeline.run_bronze(spark, config)
    pipeline.run_silver(spark, config)
    return pipeline.run_gold(spark, config)


def run_all_layers(spark: SparkSession, landing_dir: str) -> DataFrame:
    return pipeline.run_all_layers(spark, landing_config(landing_dir, scratch_dir(spark, "run_all_layers")))


# ---------------------------------------------------------------- silver


def _silver(spark: SparkSession, landing_dir: str, name: str, profile: str = "standard") -> DataFrame:
    layers, store = open_run(spark, landing_dir, name, profile)
    return store.replace(name, getattr(layers, name))


def silver_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _silver(spark, landing_dir, "silver_customers")


def silver_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _silver(spark, landing_dir, "silver_products")


def silver_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _silver(spark, landing_dir, "silver_orders")


def silver_customers_nb(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _silver(spark, landing_dir, "silver_customers", "notebook")


def silver_products_nb(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _silver(spark, landing_dir, "silver_products", "notebook")


def silver_orders_nb(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _silver(spark, landing_dir, "silver_orders", "notebook")


# ---------------------------------------------------------------- analytics over the fact


def _fact(spark: SparkSession, landing_dir: str, purpose: str) -> Layers:
    layers, _ = open_run(spark, landing_dir, purpose)
    return layers


def customer_order_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.customer_order_summary(_fact(spark, landing_dir, "summary").gold_orders)


def top_customers_by_year(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.top_customers_by_year(_fact(spark, landing_dir, "top_customers").gold_orders)


def top_products_by_category(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.top_products_by_category(_fact(spark, landing_dir, "top_products").gold_orders)


def profit_rollup_year_category(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.profit_rollup_year_category(_fact(spark, landing_dir, "rollup").gold_orders)


def profit_cube_country_category(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.profit_cube_country_category(_fact(spark, landing_dir, "cube").gold_orders)


def profit_pivot_category_year(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.profit_pivot_category_year(_fact(spark, landing_dir, "pivot").gold_orders)


def monthly_profit_running_total(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.monthly_profit_running_total(_fact(spark, landing_dir, "monthly").silver_orders)


def category_profit_yoy(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.category_profit_yoy(_fact(spark, landing_dir, "yoy").gold_orders)


def ship_lead_times(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.ship_lead_times(_fact(spark, landing_dir, "lead_times").silver_orders)


def discount_profit_bands(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.discount_profit_bands(_fact(spark, landing_dir, "discounts").silver_orders)


def profit_by_country(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.profit_by_country(_fact(spark, landing_dir, "country").gold_orders)


def loss_making_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.loss_making_products(_fact(spark, landing_dir, "loss_products").gold_orders)


def orphan_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    layers = _fact(spark, landing_dir, "orphans")
    return analytics.orphan_orders(layers.silver_orders, layers.silver_customers, layers.silver_products)


def customer_cohort_retention(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.customer_cohort_retention(_fact(spark, landing_dir, "cohorts").silver_orders)


def repeat_customer_rate(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.repeat_customer_rate(_fact(spark, landing_dir, "repeat").silver_orders)


def profit_outliers_by_category(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.profit_outliers_by_category(_fact(spark, landing_dir, "outliers").gold_orders)


def approx_profit_quantiles_by_category(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.approx_profit_quantiles_by_category(_fact(spark, landing_dir, "quantiles").gold_orders)


def sample_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    layers = _fact(spark, landing_dir, "sample")
    return analytics.sample_orders(layers.gold_orders, layers.config.sample_size)


def rfm_customer_segments(spark: SparkSession, landing_dir: str) -> DataFrame:
    return segments.rfm_segments(_fact(spark, landing_dir, "rfm").silver_orders)


# ---------------------------------------------------------------- analytics over landed lines


def order_basket_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.order_basket_stats(read_landed(spark, landing_dir, "order_rows"))


def product_pair_affinity(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.product_pair_affinity(read_landed(spark, landing_dir, "order_rows"))


def approx_distinct_customers_by_year(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.approx_distinct_customers_by_year(read_landed(spark, landing_dir, "order_rows"))


def approx_top_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.approx_top_products(read_landed(spark, landing_dir, "order_rows"))


# ---------------------------------------------------------------- quality and audits


def validate_schema_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    return audits.validate_schema_orders(read_landed(spark, landing_dir, "order_rows"))


def cast_order_columns(spark: SparkSession, landing_dir: str) -> DataFrame:
    return audits.cast_order_columns(read_landed(spark, landing_dir, "order_rows"))


def cast_product_prices(spark: SparkSession, landing_dir: str) -> DataFrame:
    return audits.cast_product_prices(read_landed(spark, landing_dir, "product_rows"))


def validate_order_rules(spark: SparkSession, landing_dir: str) -> DataFrame:
    return audits.validate_order_rules(
        read_landed(spark, landing_dir, "order_rows"),
        read_landed(spark, landing_dir, "customer_rows"),
        read_landed(spark, landing_dir, "product_rows"),
    )


def quarantine_bad_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write clean rows, quarantined rows with reasons, and failures per rule; return the quarantine."""
    _, store = open_run(spark, landing_dir, "quarantine")
    tagged, clean, quarantined = audits.split_quarantine(
        read_landed(spark, landing_dir, "order_rows"),
        read_landed(spark, landing_dir, "customer_rows"),
        read_landed(spark, landing_dir, "product_rows"),
    )
    store.replace("orders_clean", clean)
    stored = store.replace("orders_quarantine", quarantined)
    store.replace("orders_rule_counts", audits.rule_counts(tagged))
    return stored


def clean_phones(spark: SparkSession, landing_dir: str) -> DataFrame:
    return audits.clean_phones(read_landed(spark, landing_dir, "customer_rows"))


def customer_phone_quality(spark: SparkSession, landing_dir: str) -> DataFrame:
    layers = _fact(spark, landing_dir, "phone_quality")
    return audits.customer_phone_quality(layers.bronze_customers)


def duplicate_report_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    return quality.duplicate_report(read_landed(spark, landing_dir, "order_rows"), ["order_id"])


def duplicate_report_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    return quality.duplicate_report(read_landed(spark, landing_dir, "customer_rows"), ["customer_id"])


def duplicate_report_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    return quality.duplicate_report(read_landed(spark, landing_dir, "product_rows"), ["product_id"])


def product_state_conflicts(spark: SparkSession, landing_dir: str) -> DataFrame:
    return audits.product_state_conflicts(read_landed(spark, landing_dir, "product_rows"))


def namesake_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    return audits.namesake_customers(_fact(spark, landing_dir, "namesakes").silver_customers)


def misspelt_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customers that may have been entered twice because of a typing error in the name."""
    return identity.misspelt_names(_fact(spark, landing_dir, "misspelt").silver_customers)


def column_dependencies(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Columns that identify the rows of each landed table or determine other columns."""
    found = [dependencies.determined_columns(read_landed(spark, landing_dir, name)).select(F.lit(name).alias("table_name"), "*")
             for name in ("order_rows", "customer_rows", "product_rows")]
    return found[0].union(found[1]).union(found[2])


def file_ingestion_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    return audits.file_ingestion_audit(read_landed(spark, landing_dir, "order_rows"))


def late_landing_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    return audits.late_landing_report(read_landed(spark, landing_dir, "order_rows"))


def lost_order_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    return audits.lost_order_lines(read_landed(spark, landing_dir, "order_rows"))


def line_profit_by_year(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Profit per year at line grain against the order-level silver, and the difference."""
    layers = _fact(spark, landing_dir, "line_profit")
    return audits.line_profit_by_year(layers.order_rows, layers.silver_orders)


def order_line_profit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Profit of every landed order line, in its latest version."""
    return order_lines.line_profit(read_landed(spark, landing_dir, "order_rows"))


def profit_restatements(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per landing month: profit of new order lines, and what re-sent lines changed."""
    return order_lines.restatements(read_landed(spark, landing_dir, "order_rows"))


def layer_reconciliation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Row counts and profit totals of every layer and report, read back from the stored tables."""
    config = landing_config(landing_dir, scratch_dir(spark, "reconcile")).with_run_time()
    pipeline.run_all_layers(spark, config)
    store = TableStore(spark, config.warehouse)
    t = config.tables
    fact = store.read(t.gold_orders)

    def total(df: DataFrame, col: str) -> DataFrame:
        return df.agg(money.total_cents(col).alias("value"))

    def rows(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("value"))

    metrics = {
        "bronze_rows": rows(store.read(t.bronze_orders)),
        "silver_rows": rows(store.read(t.silver_orders)),
        "gold_rows": rows(fact),
        "gold_profit_orders": store.read(t.gold_profit).agg(F.sum("total_orders").alias("value")),
        "fact_profit": total(fact, "profit"),
        "gold_profit_total": total(store.read(t.gold_profit), "total_profit"),
        "by_year_total": total(store.read(t.gold_profit_by_year), "total_profit"),
        "by_year_category_total": total(store.read(t.gold_profit_by_year_category), "total_profit"),
        "by_customer_total": total(store.read(t.gold_profit_by_customer), "total_profit"),
        "by_customer_year_total": total(store.read(t.gold_profit_by_customer_year), "total_profit"),
        "by_customer_name_total": total(reports.profit_by_customer_name(fact), "total_profit"),
    }
    return audits.layer_reconciliation(metrics)


# ---------------------------------------------------------------- changes between runs


def gold_order_changes(spark: SparkSession, landing_dir: str, since: str = "2023-01-01T00:00:00Z") -> DataFrame:
    """Gold orders that rows landed or saved from ``since`` on add or change, and in which columns."""
    later = _fact(spark, landing_dir, "order_changes")
    old = F.lit(since).cast("timestamp")
    earlier = Layers(spark, later.config, order_rows=later.order_rows.where(F.col("file_modified_at") < old), customer_rows=later.customer_rows.where(F.col("updated_at") < old))
    return monitoring.order_changes(earlier.gold_orders, later.gold_orders)


def order_value_drift(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landing months whose amounts are spread differently from the month before."""
    return monitoring.value_drift(read_landed(spark, landing_dir, "order_rows"))


def customers_and_profit_by_year_span(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store one summary per order year, then answer every span of years from the summaries."""
    _, store = open_run(spark, landing_dir, "year_summaries")
    return monitoring.year_spans(store.replace("year_summaries", monitoring.year_summaries(read_landed(spark, landing_dir, "order_rows"))))


# ---------------------------------------------------------------- stored-table maintenance


def clustered_gold_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store the fact partitioned by year, with files narrow in both order_id and customer_id."""
    layers, store = open_run(spark, landing_dir, "clustered_gold_orders")
    layout = layers.config.layout
    out = write_clustered(
        store, "gold_orders", layers.gold_orders, list(layout.fact_partition_by), list(layout.fact_cluster_by)
    )
    return out.select(*layers.gold_orders.columns)


def gold_profit_refresh_years(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build gold profit from orders landed before a cutoff, then refresh only the order years touched since."""
    warehouse = scratch_dir(spark, "gold_profit_refresh")
    store = TableStore(spark, warehouse)
    full = Layers(spark, landing_config(landing_dir, warehouse).with_run_time())
    cutoff = refresh.median_landing_time(full.order_rows)
    before = Layers(spark, full.config, order_rows=full.order_rows.where(F.col("file_modified_at") < F.lit(cutoff)))
    store.replace("gold_profit", before.gold_profit, partition_by=["order_year"])
    return refresh.refresh_gold_profit(store, "gold_profit", before.gold_orders, full.gold_orders, full.order_rows, cutoff)


def upsert_customers_latest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Seed silver customers from versions saved before a cutoff, then merge all versions by id."""
    layers, store = open_run(spark, landing_dir, "upsert_customers")
    cutoff = refresh.median_time(layers.customer_rows, "updated_at")
    early = layers.bronze_customers.where(F.col("updated_at") < F.lit(cutoff))
    history.upsert_latest_customers(store, "silver_customers", early, layers.run_time)
    return history.upsert_latest_customers(store, "silver_customers", layers.bronze_customers, layers.run_time)


def customer_history_scd2(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Keep the type-2 customer history: earlier versions first, then all rows (a rerun adds nothing)."""
    layers, store = open_run(spark, landing_dir, "customer_history")
    cutoff = refresh.median_time(layers.customer_rows, "updated_at")
    history.merge_customer_history(store, "customer_history", layers.customer_rows.where(F.col("updated_at") < F.lit(cutoff)))
    return history.merge_customer_history(store, "customer_history", layers.customer_rows)


def orders_with_customer_as_of(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver orders with the customer record that was valid on the order date."""
    layers = _fact(spark, landing_dir, "as_of")
    return history.orders_with_customer_as_of(layers.silver_orders, layers.customer_rows)


def profit_after_order_edits(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Profit per order year and category before and after the order edits of the feed."""
    layers = _fact(spark, landing_dir, "order_edits")
    return line_changes.profit_after_edits(layers.order_rows, feed.parse_feed(read_landed(spark, landing_dir, "order_feed")), layers.silver_products)


def upsert_order_lines_from_feed(spark: SparkSession, landing_dir: str) -> DataFrame:
    _, store = open_run(spark, landing_dir, "order_lines")
    parsed = feed.parse_feed(read_landed(spark, landing_dir, "order_feed"))
    out = history.apply_feed_to_order_lines(store, "order_lines", read_landed(spark, landing_dir, "order_rows"), parsed)
    return history.visible_order_lines(out)


def evolve_order_lines_schema(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Append feed upserts to landed order lines, adding the feed's new columns to the table."""
    _, store = open_run(spark, landing_dir, "evolve")
    base = read_landed(spark, landing_dir, "order_rows").select(*evolve.BASE_COLUMNS)
    store.replace("order_lines", base)
    upserts = evolve.feed_upserts(feed.parse_feed(read_landed(spark, landing_dir, "order_feed")))
    return store.append("order_lines", upserts, evolve=True)


def customer_identity_clusters(spark: SparkSession, landing_dir: str) -> DataFrame:
    return identity.customer_clusters(read_landed(spark, landing_dir, "customer_rows"))


# ---------------------------------------------------------------- streams


def _stream_run(spark: SparkSession, landing_dir: str, purpose: str):
    _, store = open_run(spark, landing_dir, purpose)
    stream = streams.read_feed_stream(spark, landing_dir, "order_feed.parquet")
    return store, stream, f"{store.root}/_checkpoints/{purpose}"


def stream_ingest_order_feed(spark: SparkSession, landing_dir: str) -> DataFrame:
    store, stream, ckpt = _stream_run(spark, landing_dir, "feed_ingest")
    streams.ingest_feed(stream, store, "bronze_feed", "feed_quarantine", ckpt)
    return streams.read_batches(spark, store.path("bronze_feed"))


def stream_dedup_order_feed(spark: SparkSession, landing_dir: str) -> DataFrame:
    store, stream, ckpt = _stream_run(spark, landing_dir, "feed_dedup")
    path = store.path("feed_first_deliveries")
    streams.keep_first_deliveries(stream, path, ckpt)
    return streams.read_batches(spark, path)


def _final_windows(spark: SparkSession, landing_dir: str, purpose: str, aggregate) -> DataFrame:
    """Run a windowed aggregate over all of the feed and return its windows, the last ones closed."""
    store, stream, ckpt = _stream_run(spark, landing_dir, purpose)
    streams.write_final_windows(stream, aggregate, store.path(purpose), ckpt, end_of_input=True)
    return spark.read.schema(aggregate(stream).schema).parquet(store.path(purpose))


def stream_profit_hourly(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _final_windows(spark, landing_dir, "feed_profit_hourly", streams.hourly_profit)


def stream_customer_sessions(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _final_windows(spark, landing_dir, "feed_customer_sessions", streams.customer_sessions)


def stream_feed_lateness(spark: SparkSession, landing_dir: str) -> DataFrame:
    store, stream, ckpt = _stream_run(spark, landing_dir, "feed_lateness")
    streams.write_keyed_updates(streams.feed_lateness(stream), store, "feed_lateness", ["arrival_date"], ckpt)
    return streams.read_keyed_updates(store, "feed_lateness", ["arrival_date"])


def stream_category_running_totals(spark: SparkSession, landing_dir: str) -> DataFrame:
    store, stream, ckpt = _stream_run(spark, landing_dir, "feed_categories")
    products = _fact(spark, landing_dir, "feed_products").silver_products
    store.replace("silver_products", products)
    totals = streams.category_totals(stream, store.read("silver_products"))
    streams.write_complete(totals, store, "feed_category_totals", ckpt)
    return store.read("feed_category_totals")


def stream_late_messages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per arrival day, the messages of both feeds that a 72-hour watermark would drop."""
    _, store = open_run(spark, landing_dir, "feed_late")
    path = store.path("feed_messages")
    streams.land_messages(streams.read_both_feeds(spark, landing_dir), path, f"{store.root}/_checkpoints/feed_late")
    return streams.late_messages(spark.read.parquet(path))


def stream_gold_profit_upkeep(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Gold profit at line grain, kept current by the edits of both feeds."""
    layers, store = open_run(spark, landing_dir, "profit_upkeep")
    upkeep = profit_upkeep.ProfitUpkeep(store, layers.order_rows, layers.silver_customers, layers.silver_products)
    return profit_upkeep.keep_gold_profit(streams.read_both_feeds(spark, landing_dir), upkeep, f"{store.root}/_checkpoints/profit_upkeep")


def stream_upsert_order_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    store, stream, ckpt = _stream_run(spark, landing_dir, "feed_upserts")
    rows = read_landed(spark, landing_dir, "order_rows")
    return streams.apply_feed_stream(stream, store, "order_lines", lambda: history.base_order_lines(rows), ckpt)
