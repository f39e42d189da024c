"""Audits and checks on landed and cleaned data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import dates, money, text
from salesmart.operators.dedup import keep_first
from salesmart.operators.quality import ColumnContract, cast_columns, tag_rules, validate_schema
from salesmart.plans import silver
from salesmart.plans.history import base_order_lines

# Declared contract of landed order lines.
ORDER_CONTRACT = [
    ColumnContract("row_id", "bigint"),
    ColumnContract("order_id", "string"),
    ColumnContract("line_no", "int"),
    ColumnContract("order_date", "date"),
    ColumnContract("ship_date", "date"),
    ColumnContract("ship_mode", "string"),
    ColumnContract("customer_id", "string"),
    ColumnContract("product_id", "string"),
    ColumnContract("quantity", "bigint"),
    ColumnContract("price", "double"),
    ColumnContract("discount", "double"),
    ColumnContract("profit", "double"),
]

# Rules for landed order lines, in reporting order. The last two need the dimensions.
ORDER_RULES = [
    "profit_missing",
    "quantity_not_positive",
    "discount_out_of_range",
    "order_date_invalid",
    "customer_unknown",
    "product_unknown",
    "order_id_missing",
]
# Rules that only warn: their rows still go on to silver.
WARNING_RULES = {"customer_unknown", "product_unknown"}


def validate_schema_orders(order_rows: DataFrame) -> DataFrame:
    return validate_schema(order_rows, ORDER_CONTRACT)


def cast_order_columns(order_rows: DataFrame) -> DataFrame:
    """Landed order lines with typed dates and cent-rounded profit (NULL where a value does not convert)."""
    typed = cast_columns(order_rows, {"order_date": "date", "ship_date": "date"})
    return typed.withColumn("profit", money.round_cents("profit")).select(
        "row_id", "order_id", "line_no", "order_date", "ship_date", "customer_id", "product_id",
        "quantity", "price", "discount", "profit",
    )


def cast_product_prices(product_rows: DataFrame) -> DataFrame:
    return product_rows.select("product_id", "unit_price", money.parse_price("unit_price").alias("price"))


def _known_keys(dim: DataFrame, key: str, flag: str) -> DataFrame:
    return dim.where(F.col(key).isNotNull()).select(key).distinct().withColumn(flag, F.lit(True)).checkpoint()


def order_rule_predicates(customer_known: Column, product_known: Column) -> list[tuple[str, Column]]:
    p, q, d = F.col("profit"), F.col("quantity"), F.col("discount")
    return [
        ("profit_missing", p.isNull() | F.isnan(p)),
        ("quantity_not_positive", q.isNull() | (q <= 0)),
        ("discount_out_of_range", d.isNull() | F.isnan(d) | (d < 0) | (d > 1)),
        ("order_date_invalid", ~dates.is_valid_dmy("order_date")),
        ("customer_unknown", F.col("customer_id").isNull() | customer_known.isNull()),
        ("product_unknown", F.col("product_id").isNull() | product_known.isNull()),
        ("order_id_missing", F.col("order_id").isNull()),
    ]


def tag_order_rules(order_rows: DataFrame, customer_rows: DataFrame, product_rows: DataFrame) -> DataFrame:
    """Every landed order line with ``failed`` (rule names, in rule order).

    Known ids are the distinct ids of the dimension inputs, joined by key;
    Spark broadcasts them when small and otherwise shuffles. They are checkpointed
    first, so that adaptive execution can split the hot customer's partition.
    """
    joined = order_rows.join(_known_keys(customer_rows, "customer_id", "_kc"), "customer_id", "left").join(
        _known_keys(product_rows, "product_id", "_kp"), "product_id", "left"
    )
    tagged = tag_rules(joined, order_rule_predicates(F.col("_kc"), F.col("_kp")))
    return tagged.drop("_kc", "_kp")


def validate_order_rules(order_rows: DataFrame, customer_rows: DataFrame, product_rows: DataFrame) -> DataFrame:
    tagged = tag_order_rules(order_rows, customer_rows, product_rows)
    return tagged.select("row_id", "order_id", "source_file", "failed", (F.size("failed") == 0).alias("passed"))


QUARANTINE_COLUMNS = [
    "row_id", "order_id", "line_no", "order_date", "customer_id", "product_id",
    "quantity", "price", "discount", "profit", "source_file",
]


def split_quarantine(order_rows: DataFrame, customer_rows: DataFrame, product_rows: DataFrame):
    """(tagged rows, clean rows, quarantined rows with ``reasons``).

    Rows failing a blocking rule are quarantined; unknown customers and
    products only warn. Clean rows keep all landed columns. The tagged rows
    are checkpointed once, since three outputs read them.
    """
    tagged = tag_order_rules(order_rows, customer_rows, product_rows).checkpoint()
    blocking = F.filter("failed", lambda r: ~r.isin(*WARNING_RULES))
    tagged = tagged.withColumn("_blocking", blocking)
    bad = F.size("_blocking") > 0
    clean = tagged.where(~bad).select(*order_rows.columns)
    quarantined = tagged.where(bad).select(*QUARANTINE_COLUMNS, F.array_join("_blocking", ",").alias("reasons"))
    return tagged, clean, quarantined


def rule_counts(tagged: DataFrame) -> DataFrame:
    """Rows failing each rule (one pass), one row per rule."""
    counts = tagged.agg(*[F.count_if(F.array_contains("failed", r)).alias(r) for r in ORDER_RULES])
    pairs = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("rows")) for r in ORDER_RULES])
    return counts.select(F.explode(pairs).alias("p")).select("p.*")


def clean_phones(customer_rows: DataFrame) -> DataFrame:
    """Every landed phone with its cleaned form, digit count, extension and rejection reason."""
    raw = F.col("phone")
    return customer_rows.select(
        "customer_id",
        raw.alias("raw_phone"),
        text.clean_phone(raw).alias("clean_phone"),
        text.digit_count(raw).cast("int").alias("digits"),
        text.phone_extension(raw).alias("extension"),
        text.phone_reject_reason(raw).alias("reason"),
    )


def customer_phone_quality(bronze_customers: DataFrame) -> DataFrame:
    """Phone quality per cleaned country over silver customers (one row per customer id)."""
    survivors = keep_first(bronze_customers, ["customer_id"], silver.customer_survivor())
    cleaned = survivors.select(
        text.title_case("country").alias("country"),
        text.clean_phone("phone").alias("_clean"),
        text.has_extension("phone").alias("_ext"),
    )
    return (
        cleaned.groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count("_clean").alias("valid_phones"),
            F.count_if(F.col("_clean").isNull()).alias("missing_phones"),
            F.count_if(F.col("_clean").isNotNull() & F.col("_ext")).alias("with_extension"),
        )
        .withColumn("valid_share", F.col("valid_phones") / F.col("customers"))
    )


def product_state_conflicts(product_rows: DataFrame) -> DataFrame:
    """Products listed with two or more distinct states; ``kept_state`` is the one silver keeps."""
    return (
        product_rows.groupBy("product_id")
        .agg(
            F.array_sort(F.collect_set("state")).alias("states"),
            F.count(F.lit(1)).alias("rows"),
            F.min("state").alias("kept_state"),
        )
        .where(F.size("states") >= 2)
    )


def namesake_customers(silver_customers: DataFrame) -> DataFrame:
    """Cleaned names held by two or more customer ids."""
    return (
        silver_customers.where(
            F.col("customer_id").isNotNull() & F.col("customer_name").isNotNull() & (F.col("customer_name") != "")
        )
        .groupBy("customer_name")
        .agg(F.array_sort(F.collect_set("customer_id")).alias("customer_ids"))
        .withColumn("ids", F.size("customer_ids").cast("long"))
        .where(F.col("ids") >= 2)
    )


def file_ingestion_audit(order_rows: DataFrame) -> DataFrame:
    """Per landed order file: rows, distinct row ids, bad dates, missing profit, date range, landing time."""
    parsed = dates.parse_dmy("order_date")
    p = F.col("profit")
    return order_rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("row_id").alias("distinct_row_ids"),
        F.count_if(parsed.isNull()).alias("bad_dates"),
        F.count_if(p.isNull() | F.isnan(p)).alias("missing_profit"),
        F.min(parsed).alias("first_order_date"),
        F.max(parsed).alias("last_order_date"),
        F.max("file_modified_at").alias("landed_at"),
        F.max(F.col("source_file").endswith("-resend.json")).alias("resend"),
    )


def late_landing_report(order_rows: DataFrame, late_days: int = 7) -> DataFrame:
    """Per order year: rows, rows landing more than ``late_days`` after the order date, worst lag."""
    parsed = dates.parse_dmy("order_date")
    lag = F.datediff(dates.utc_date("file_modified_at"), parsed)
    return (
        order_rows.where(parsed.isNotNull())
        .select(F.year(parsed).alias("order_year"), lag.alias("_lag"))
        .groupBy("order_year")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_lag") > late_days).alias("late_rows"),
            F.max("_lag").cast("int").alias("max_lag_days"),
        )
        .withColumn("late_share", (F.col("late_rows") / F.col("rows")).cast("double"))
    )


def lost_order_lines(bronze_orders: DataFrame) -> DataFrame:
    """Per order year: orders, distinct lines, and the lines that order-level dedup drops.

    Both branches reduce before they shuffle: the survivor through the
    partial per-partition top-1 of :func:`keep_first`, the line count through
    a map-side distinct of (order, line), so a hot order never lands whole in
    one task.
    """
    keyed = bronze_orders.where(F.col("order_id").isNotNull())
    survivors = keep_first(keyed, ["order_id"], silver.order_survivor()).select(
        "order_id", dates.dmy_year("order_date").alias("order_year")
    )
    lines = keyed.select("order_id", "line_no").distinct().groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"))
    return (
        lines.join(survivors, "order_id")
        .groupBy("order_year")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("_lines").alias("lines"))
        .withColumn("lost_lines", F.col("lines") - F.col("orders"))
    )


def layer_reconciliation(metrics: dict[str, DataFrame]) -> DataFrame:
    """Stack one-row metric aggregates (each with a single column ``value``) into (metric, value) rows."""
    parts = [df.select(F.lit(name).alias("metric"), F.col("value").cast("double").alias("value")) for name, df in metrics.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def line_profit_by_year(order_rows: DataFrame, silver_orders: DataFrame) -> DataFrame:
    """Per order year: profit at line grain next to the profit the order-level silver keeps.

    Each (order, line) counts once in its latest landed version (re-sends win),
    with the year of its own order date; the order side sums silver orders by
    their year. ``dropped_profit`` is what order-level deduplication leaves out.
    Both sides are exact cent totals; a year missing on one side counts as 0.
    """
    line_side = (
        base_order_lines(order_rows)
        .groupBy(dates.dmy_year("order_date").alias("order_year"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(money.to_cents(money.round_cents("profit"))).alias("_line_cents"),
        )
    )
    order_side = (
        silver_orders.where(F.col("order_id").isNotNull())
        .groupBy(F.col("year").alias("_year"))
        .agg(F.sum(money.to_cents("profit")).alias("_order_cents"))
    )
    joined = line_side.join(order_side, line_side["order_year"].eqNullSafe(order_side["_year"]), "full_outer")
    line_cents = F.coalesce(F.col("_line_cents"), F.lit(0))
    order_cents = F.coalesce(F.col("_order_cents"), F.lit(0))
    return joined.select(
        F.coalesce(F.col("order_year"), F.col("_year")).alias("order_year"),
        F.coalesce(F.col("lines"), F.lit(0)).alias("lines"),
        (line_cents / 100.0).alias("line_profit"),
        (order_cents / 100.0).alias("order_profit"),
        ((line_cents - order_cents) / 100.0).alias("dropped_profit"),
    )
