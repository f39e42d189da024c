"""Profit at line grain: every landed order line, and how re-sent lines restate earlier profit.

A line is one (order id, line number); without an order id, every row id is a line of its own,
so that unrelated rows stay apart. A line's rows count from the earliest landed to the latest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import dates, money
from salesmart.operators.dedup import keep_first

LINE = ["order_id", "line_no", "_unordered"]
LANDED = ["file_modified_at", "row_id", "source_file"]


def _keyed(order_rows: DataFrame) -> DataFrame:
    return order_rows.withColumn("_unordered", F.when(F.col("order_id").isNull(), F.col("row_id")))


def line_profit(order_rows: DataFrame) -> DataFrame:
    """One row per line, taken from its latest landed row; copies count once and NULL profits stay."""
    latest = keep_first(_keyed(order_rows), LINE, [F.col(c).desc() for c in LANDED])
    return latest.select(
        "row_id", "order_id", "line_no", "customer_id", "product_id",
        dates.dmy_year("order_date").alias("year"), money.round_cents("profit").alias("profit"),
    )


def restatements(order_rows: DataFrame) -> DataFrame:
    """Per UTC month of landing: new lines and their profit, corrections by re-sent rows, and the total known by then.

    A line's first row brings its profit; each later one the difference from the row before.
    """
    w = Window.partitionBy(*LINE).orderBy(*LANDED)
    cents = F.coalesce(money.to_cents(money.round_cents("profit")), F.lit(0))
    rows = _keyed(order_rows).select(*LINE, *[c for c in LANDED], cents.alias("_cents"))
    steps = rows.select(*LINE, F.trunc(dates.utc_date("file_modified_at"), "month").alias("month"), "_cents", F.lag("_cents").over(w).alias("_before"))
    new, change = F.col("_before").isNull(), F.coalesce(F.col("_cents") - F.col("_before"), F.lit(0))
    # By line first: the rows already lie together, and a line corrected twice in a month counts once.
    lines = steps.groupBy(*LINE, "month").agg(
        F.bool_or(new).alias("_new"), F.bool_or(change != 0).alias("_corrected"),
        F.sum(F.when(new, F.col("_cents")).otherwise(0)).alias("_first"), F.sum(change).alias("_change"))
    months = lines.groupBy("month").agg(
        F.count_if("_new").alias("new_lines"), F.count_if("_corrected").alias("corrected_lines"),
        F.sum("_first").alias("_first"), F.sum("_change").alias("_change"))
    known = F.sum(F.col("_first") + F.col("_change")).over(Window.orderBy("month"))
    return months.select("month", "new_lines", "corrected_lines", (F.col("_first") / 100.0).alias("new_profit"),
                         (F.col("_change") / 100.0).alias("corrections"), (known / 100.0).alias("known_profit"))
