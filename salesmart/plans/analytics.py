"""Analytical views over the gold order fact and the landed order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import dates, money, text
from salesmart.operators.quantiles import exact_medians
from salesmart.plans.gold import order_year


def _total(col: str = "profit"):
    return money.total_cents(col)


def customer_order_summary(fact: DataFrame) -> DataFrame:
    """Per customer: orders, first and last order date, total profit."""
    return (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("customer_name").alias("customer_name"),
            F.count_distinct("order_id").alias("orders"),
            F.min("order_date_clean").alias("first_order_date"),
            F.max("order_date_clean").alias("last_order_date"),
            _total().alias("total_profit"),
        )
    )


def top_customers_by_year(fact: DataFrame, top: int = 10) -> DataFrame:
    """Customers ranked by total profit within each year; ties at the boundary are kept.

    ``rank() <= top`` lets Spark add a partial per-partition top-k before the
    shuffle by year, so each year's task receives a bounded number of rows.
    """
    per_customer = (
        fact.where(F.col("customer_id").isNotNull() & order_year(fact).isNotNull())
        .groupBy(order_year(fact).alias("year"), "customer_id")
        .agg(F.max("customer_name").alias("customer_name"), _total().alias("total_profit"))
        .where(F.col("total_profit").isNotNull())
    )
    w = Window.partitionBy("year").orderBy(F.col("total_profit").desc())
    return (
        per_customer.withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= top)
        .select("year", "customer_id", "customer_name", "total_profit", F.col("rank").cast("int"))
    )


def top_products_by_category(fact: DataFrame, top: int = 5) -> DataFrame:
    """Products ranked by number of orders within each category (exact text); ties kept."""
    per_product = (
        fact.where(F.col("category").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("category", "product_id")
        .agg(F.count("order_id").alias("orders"), _total().alias("total_profit"))
    )
    w = Window.partitionBy("category").orderBy(F.col("orders").desc())
    return (
        per_product.withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= top)
        .select("category", "product_id", "orders", "total_profit", F.col("rank").cast("int"))
    )


def profit_rollup_year_category(fact: DataFrame) -> DataFrame:
    """Profit per (year, category), per year and in total; ``level`` tells subtotals from NULL data."""
    return (
        fact.withColumn("year", order_year(fact))
        .rollup("year", "category")
        .agg(
            (F.grouping("year") + F.grouping("category")).cast("int").alias("level"),
            _total().alias("total_profit"),
            F.count("order_id").alias("orders"),
        )
        .select("level", "year", "category", "total_profit", "orders")
    )


def profit_cube_country_category(fact: DataFrame) -> DataFrame:
    """Profit for every grouping set of (country, category), flags telling which columns group."""
    return (
        fact.cube("country", "category")
        .agg(
            (F.grouping("country") == 0).alias("by_country"),
            (F.grouping("category") == 0).alias("by_category"),
            _total().alias("total_profit"),
            F.count("order_id").alias("orders"),
        )
        .select("by_country", "by_category", "country", "category", "total_profit", "orders")
    )


PIVOT_YEARS = list(range(2016, 2024))


def profit_pivot_category_year(fact: DataFrame, years: list[int] = PIVOT_YEARS) -> DataFrame:
    """One row per category, one profit column per year, plus other and unknown years.

    The pivot values are given, so Spark needs no extra job to find them.
    """
    y = order_year(fact)
    bucket = (
        F.when(y.isNull(), F.lit("y_unknown"))
        .when(y.isin(*years), F.concat(F.lit("y"), y.cast("string")))
        .otherwise(F.lit("y_other"))
    )
    columns = [f"y{v}" for v in years] + ["y_other", "y_unknown"]
    return (
        fact.withColumn("_bucket", bucket)
        .groupBy("category")
        .pivot("_bucket", columns)
        .agg(_total())
        .select("category", *columns)
    )


def monthly_profit_running_total(fact: DataFrame) -> DataFrame:
    """Monthly profit and its running total in date order (exact cent sums).

    The running total is a window over the monthly rows only, a few hundred at
    most, so its single ordered partition is small.
    """
    monthly = (
        fact.where(F.col("order_date_clean").isNotNull())
        .groupBy(F.trunc("order_date_clean", "month").alias("month"))
        .agg(F.count("order_id").alias("orders"), F.sum(money.to_cents("profit")).alias("_cents"))
    )
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "month",
        "orders",
        (F.col("_cents") / 100.0).alias("monthly_profit"),
        (F.sum(F.coalesce(F.col("_cents"), F.lit(0))).over(w) / 100.0).alias("running_profit"),
    )


def category_profit_yoy(fact: DataFrame) -> DataFrame:
    """Profit per (category, year) with the previous year's total and the relative change."""
    yearly = (
        fact.where(order_year(fact).isNotNull())
        .groupBy("category", order_year(fact).alias("year"))
        .agg(F.sum(money.to_cents("profit")).alias("_cents"))
    )
    prev_year = Window.partitionBy("category").orderBy("year").rangeBetween(-1, -1)
    out = yearly.select(
        "category",
        "year",
        (F.col("_cents") / 100.0).alias("total_profit"),
        (F.sum("_cents").over(prev_year) / 100.0).alias("prev_profit"),
    )
    growth = F.when(
        F.col("total_profit").isNotNull() & F.col("prev_profit").isNotNull() & (F.col("prev_profit") != 0),
        (F.col("total_profit") - F.col("prev_profit")) / F.abs(F.col("prev_profit")),
    )
    return out.withColumn("growth", growth)


def ship_lead_times(fact: DataFrame) -> DataFrame:
    """Days from order to shipment per (trimmed, title-cased) ship mode."""
    order_day = dates.parse_dmy("order_date")
    ship_day = dates.parse_dmy("ship_date")
    lead = F.datediff(ship_day, order_day)
    return (
        fact.where(order_day.isNotNull() & ship_day.isNotNull())
        .groupBy(text.title_case("ship_mode").alias("ship_mode"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg(lead).cast("double").alias("avg_days"),
            F.min(lead).cast("int").alias("min_days"),
            F.max(lead).cast("int").alias("max_days"),
        )
    )


def discount_profit_bands(fact: DataFrame) -> DataFrame:
    """Lines, profit and share of loss-making lines per discount value."""
    return (
        fact.groupBy("discount")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            _total().alias("total_profit"),
            F.count(F.when(F.col("profit") < 0, 1)).alias("loss_orders"),
        )
        .withColumn("loss_share", F.col("loss_orders") / F.col("orders"))
    )


def profit_by_country(fact: DataFrame) -> DataFrame:
    """Profit, orders and distinct customers per customer country."""
    return fact.groupBy("country").agg(
        _total().alias("total_profit"),
        F.count("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )


def loss_making_products(fact: DataFrame) -> DataFrame:
    """Products whose orders lose money in total, worst first."""
    return (
        fact.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.max("category").alias("category"),
            F.max("sub_category").alias("sub_category"),
            F.count(F.lit(1)).alias("orders"),
            _total().alias("total_profit"),
        )
        .where(F.col("total_profit") < 0)
        .orderBy("total_profit", "product_id")
    )


def orphan_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders whose customer or product id is NULL or absent from its dimension.

    ``orders`` is the silver (or gold) order table; a known customer with a
    NULL name is not missing, so presence is a key match, not a NULL attribute. The keys
    are checkpointed so that adaptive execution can split a hot one.
    """
    known_c = customers.where(F.col("customer_id").isNotNull()).select("customer_id", F.lit(True).alias("_known_c")).checkpoint()
    known_p = products.where(F.col("product_id").isNotNull()).select("product_id", F.lit(True).alias("_known_p")).checkpoint()
    flagged = (
        orders.select("order_id", "customer_id", "product_id", order_year(orders).alias("year"))
        .join(known_c, "customer_id", "left")
        .join(known_p, "product_id", "left")
        .select(
            "order_id",
            "customer_id",
            "product_id",
            "year",
            F.col("_known_c").isNull().alias("missing_customer"),
            F.col("_known_p").isNull().alias("missing_product"),
        )
    )
    return flagged.where(F.col("missing_customer") | F.col("missing_product"))


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers grouped by first order year, and how many of each cohort order in each later year.

    One pass over the fact: the active (customer, year) pairs are deduplicated
    with a map-side partial aggregation (so a hot customer is reduced before
    any shuffle), the cohort year is a window over each customer's few years,
    and cohort sizes are a window over the small (cohort, year) table (a
    customer is active in its own cohort year exactly once).
    """
    active = (
        fact.where(F.col("customer_id").isNotNull() & order_year(fact).isNotNull())
        .select("customer_id", order_year(fact).alias("order_year"))
        .distinct()
    )
    cohorts = active.withColumn("cohort_year", F.min("order_year").over(Window.partitionBy("customer_id")))
    cells = cohorts.groupBy("cohort_year", "order_year").agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.sum(F.when(F.col("order_year") == F.col("cohort_year"), F.col("active_customers")))
    return cells.select(
        "cohort_year",
        "order_year",
        size.over(Window.partitionBy("cohort_year")).alias("cohort_size"),
        "active_customers",
    ).withColumn("retention", F.col("active_customers") / F.col("cohort_size"))


def repeat_customer_rate(fact: DataFrame) -> DataFrame:
    """Per year: customers, customers with two or more distinct orders, and their share."""
    per_customer = (
        fact.where(F.col("customer_id").isNotNull() & F.col("order_id").isNotNull() & order_year(fact).isNotNull())
        .groupBy(order_year(fact).alias("year"), "customer_id")
        .agg(F.count_distinct("order_id").alias("_orders"))
    )
    return (
        per_customer.groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count(F.when(F.col("_orders") >= 2, 1)).alias("repeat_customers"),
        )
        .withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))
    )


def order_basket_stats(order_rows: DataFrame) -> DataFrame:
    """How many orders have each number of distinct lines, and their share of all orders.

    The share's denominator is a window over the size histogram, a handful of rows.
    """
    sizes = (
        order_rows.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count_distinct("line_no").alias("lines"))
    )
    hist = sizes.groupBy("lines").agg(F.count(F.lit(1)).alias("orders"))
    return hist.select(
        "lines", "orders", (F.col("orders") / F.sum("orders").over(Window.partitionBy())).alias("share")
    )


def product_pair_affinity(order_rows: DataFrame) -> DataFrame:
    """Co-purchase counts and lift for every product pair sharing an order.

    Baskets are distinct (order, product) pairs, so copies and re-sends change
    nothing; the dedup is combined map-side before its shuffle, and the
    baskets are checkpointed once because four branches read them. Pairs come
    from a self-join on the order id (``a < b``), so each basket yields only its
    own pairs; adaptive execution splits a hot order's join partition. Basket
    counts per product are an aggregate joined back by key, and the number of
    orders is one scalar.
    """
    baskets = (
        order_rows.where(F.col("order_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
        .checkpoint()
    )
    total = baskets.select(F.count_distinct("order_id")).first()[0]
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    a = baskets.select("order_id", F.col("product_id").alias("product_a"))
    b = baskets.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    na = per_product.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a"))
    nb = per_product.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b"))
    return pairs.join(na, "product_a").join(nb, "product_b").select(
        "product_a",
        "product_b",
        "orders",
        "orders_a",
        "orders_b",
        (F.col("orders").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )


def profit_outliers_by_category(fact: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Orders far from their category's median profit by the median-absolute-deviation rule.

    Medians are exact and distributed (:func:`exact_medians`): no category is
    gathered into one task, however many rows it holds. The three narrow
    columns used are checkpointed once, since both medians and the scoring
    read them.
    """
    rows = (
        fact.where(F.col("profit").isNotNull() & ~F.isnan("profit"))
        .select("order_id", "category", "profit")
        .checkpoint()
    )
    medians = exact_medians(rows, "category", "profit").select(
        F.col("category").alias("_mc"), F.col("median").alias("median_profit")
    )
    dev = (
        rows.join(medians, F.col("category").eqNullSafe(F.col("_mc")))
        .drop("_mc")
        .withColumn("_dev", F.abs(F.col("profit") - F.col("median_profit")))
        .checkpoint()
    )
    mads = exact_medians(dev, "category", "_dev").select(F.col("category").alias("_dc"), F.col("median").alias("mad"))
    scored = dev.join(mads, F.col("category").eqNullSafe(F.col("_dc"))).drop("_dc")
    return scored.where((F.col("mad") > 0) & (F.col("_dev") > threshold * F.col("mad"))).select(
        "order_id", "category", "profit", "median_profit", "mad", (F.col("_dev") / F.col("mad")).alias("score")
    )


def approx_distinct_customers_by_year(order_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per order year from a HyperLogLog++ sketch (relative error ``rsd``)."""
    year = dates.dmy_year("order_date")
    return (
        order_rows.where(year.isNotNull())
        .groupBy(year.alias("order_year"))
        .agg(
            F.approx_count_distinct("customer_id", rsd).alias("customers_est"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def approx_profit_quantiles_by_category(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile profit per category with rank error below 1/accuracy."""
    q = F.percentile_approx("profit", [0.5, 0.9, 0.99], accuracy)
    return (
        fact.where(F.col("profit").isNotNull() & ~F.isnan("profit"))
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_top_products(order_rows: DataFrame, support: float = 0.01) -> DataFrame:
    """Products on at least ``support`` of all order lines, with their line counts.

    Counting per product is a map-side-combined aggregation whose shuffle
    carries one row per product per input partition, so the counts are exact
    at the cost of a sketch. The counts are checkpointed and the total is one
    scalar summed from them (partially per partition), not a second scan.
    """
    counts = order_rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines_est")).checkpoint()
    total = counts.agg(F.sum("lines_est")).first()[0] or 0
    return counts.where(F.col("lines_est") >= F.lit(total * support)).select("product_id", "lines_est")


def sample_orders(fact: DataFrame, size: int = 1000, seed: int = 17) -> DataFrame:
    """A uniform sample of ``size`` fact rows without replacement, reproducible by seed.

    Each row gets a seeded 64-bit hash of its order id; the rows with the
    smallest hashes form the sample. Spark plans this as a per-partition top-k
    followed by a merge of those candidates, so no stage sees more than
    ``size`` rows per partition.
    """
    key = F.xxhash64(F.lit(seed), F.col("order_id"), F.col("row_id"))
    return (
        fact.select("order_id", order_year(fact).alias("year"), "customer_id", "product_id", "profit", key.alias("_k"))
        .orderBy("_k", "order_id")
        .limit(size)
        .drop("_k")
    )
