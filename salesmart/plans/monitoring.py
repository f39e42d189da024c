"""What changed between runs: orders, the spread of landed amounts, and stored summaries of whole years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import dates
from salesmart.operators.ordered import running_sums

RUN_COLUMNS = ("ingestion_timestamp", "processing_timestamp")


def order_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Orders that the later gold fact adds or changes, with the names of the changed columns.

    NULL equals only NULL, also as an order id. Unchanged orders don't appear.
    """
    columns = sorted(c for c in later.columns if c not in RUN_COLUMNS)
    old = earlier.select(F.col("order_id").alias("_id"), F.struct(*columns).alias("old"))
    both = later.select("order_id", F.struct(*columns).alias("new")).join(old, F.col("order_id").eqNullSafe(F.col("_id")), "left")
    added = F.col("old").isNull()
    differs = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]))
    found = both.select("order_id", F.when(added, "added").otherwise("changed").alias("change"), F.when(added, F.array().cast("array<string>")).otherwise(differs).alias("changed_columns"),
                        F.col("old.profit").alias("old_profit"), F.col("new.profit").alias("new_profit"))
    return found.where((F.col("change") == "added") | (F.size("changed_columns") > 0))


AMOUNTS = ["price", "quantity", "discount", "profit"]
# Two equal spreads differ by more than this, times the root below, once in a thousand times.
RARE = 1.95


def value_drift(order_rows: DataFrame) -> DataFrame:
    """Per landing month and amount: values, missing ones, and the greatest distance to the month before.

    The distance is the largest difference, over all amounts, between the shares of values
    up to that amount. Values are counted first, and each month's counts are summed along
    the amounts in ranges, so a month of any size is spread over many tasks. A month is
    compared with the last one before it that has values.
    """
    month = F.trunc(dates.utc_date("file_modified_at"), "month")
    amounts = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in AMOUNTS]))
    rows = order_rows.select(month.alias("month"), amounts.alias("a")).select("month", "a.*")
    known = F.when(~F.isnan("value"), F.col("value") + F.lit(0.0))  # -0.0 is 0.0
    counts = rows.groupBy("month", "column_name", known.alias("value")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    has = F.col("value").isNotNull()
    months = counts.groupBy("month", "column_name").agg(F.sum(F.when(has, F.col("n")).otherwise(0)).alias("value_count"), F.sum(F.when(has, 0).otherwise(F.col("n"))).alias("missing_count")).checkpoint()
    # One row for each month and column.
    by_column = Window.partitionBy("column_name").orderBy("month")
    filled = months.where("value_count > 0").select("month", "column_name", "value_count", F.lead("month").over(by_column).alias("next"), F.lag("value_count").over(by_column).alias("before"))
    placed = counts.where(has).join(filled, ["month", "column_name"])
    as_new = placed.where("before IS NOT NULL").select("column_name", "month", "value", F.col("n").alias("new"), F.lit(0).cast("long").alias("old"))
    as_old = placed.where("next IS NOT NULL").select("column_name", F.col("next").alias("month"), "value", F.lit(0).cast("long").alias("new"), F.col("n").alias("old"))
    steps = as_new.union(as_old).groupBy("column_name", "month", "value").agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
    shares = running_sums(steps, ["column_name", "month"], "value", ["new", "old"]).join(filled.select("month", "column_name", "value_count", "before"), ["month", "column_name"])
    gap = F.abs(F.col("new") / F.col("value_count") - F.col("old") / F.col("before"))
    far = shares.groupBy("month", "column_name").agg(F.max(gap).alias("distance"), F.first(F.sqrt(1 / F.col("value_count") + 1 / F.col("before"))).alias("_root"))
    return months.join(far, ["month", "column_name"], "left").select("month", "column_name", "value_count", "missing_count", "distance", (F.col("distance") > RARE * F.col("_root")).alias("shifted"))


# Sizes of the summaries: about 1 % error for customers, and ranks within 0.2 % of the rows.
CUSTOMER_SKETCH, PROFIT_SKETCH = 14, 2000


def year_summaries(order_rows: DataFrame) -> DataFrame:
    """One small row per order year: exact counts, and mergeable sketches of customers and profits."""
    profit = F.when(~F.isnan("profit"), F.col("profit"))
    dated = order_rows.select(dates.dmy_year("order_date").alias("order_year"), "customer_id", profit.alias("profit")).where("order_year IS NOT NULL")
    return dated.groupBy("order_year").agg(
        F.count(F.lit(1)).alias("rows"), F.count("profit").alias("n"), F.hll_sketch_agg("customer_id", F.lit(CUSTOMER_SKETCH)).alias("customers"),
        F.kll_sketch_agg_double("profit", F.lit(PROFIT_SKETCH)).alias("profits"))


def year_spans(summaries: DataFrame) -> DataFrame:
    """Rows, distinct customers and profit quantiles of every span of years, from the stored summaries alone."""
    years = F.array(*[F.lit(r["order_year"]) for r in summaries.select("order_year").collect()]).cast("array<int>")
    spans = (summaries.withColumn("from_year", F.explode(F.filter(years, lambda y: y <= F.col("order_year"))))
             .withColumn("to_year", F.explode(F.filter(years, lambda y: y >= F.col("order_year")))))
    merged = spans.groupBy("from_year", "to_year").agg(
        F.sum("rows").alias("rows"), F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers_est"), F.sum("n").alias("n"),
        F.kll_merge_agg_double("profits").alias("profits"))
    quantile = lambda q: F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("profits", F.lit(q)))
    return merged.select("from_year", "to_year", "rows", "customers_est", "n", *[quantile(q).alias(name) for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99"))])
