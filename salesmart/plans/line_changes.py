"""How changes of order lines move reported profit: each change takes off the old line and adds the new one.

A line version is ``(order_id, line_no, version, line)``. ``version`` orders the versions of
a line: landed rows by landing time, row id and file, then feed changes by event time,
arrival and delivery id. ``line`` holds what reports need, and whether the line is deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import dates, money
from salesmart.streaming import feed

KEY = ["order_id", "line_no"]


def _version(*parts: Column) -> Column:
    kinds = {"event_time": "timestamp", "at": "timestamp", "id": "bigint", "feed": "int", "file": "string"}
    return F.struct(*[p.cast(kind).alias(name) for p, (name, kind) in zip(parts, kinds.items())]).alias("version")


def _line(deleted: Column) -> Column:
    cents = money.to_cents(money.round_cents("profit"))
    return F.struct(dates.dmy_year("order_date").alias("year"), "customer_id", "product_id", cents.alias("cents"), deleted.alias("deleted")).alias("line")


def landed_versions(order_rows: DataFrame) -> DataFrame:
    """All landed rows that belong to an order line."""
    keyed = order_rows.where(F.col("order_id").isNotNull() & F.col("line_no").isNotNull())
    none = F.lit(None)
    return keyed.select(*KEY, _version(none, F.col("file_modified_at"), F.col("row_id"), none, F.col("source_file")), _line(F.lit(False)))


def feed_versions(parsed: DataFrame, feed_rank: Column | None = None) -> DataFrame:
    """All changes that can be applied. Of changes that are otherwise equally new, the one of the smallest ``feed_rank`` wins."""
    rank = F.lit(0) if feed_rank is None else feed_rank
    version = _version(F.col("event_time"), F.col("arrived_at"), F.col("delivery_id"), -rank, F.lit(None))
    return feed.valid_changes(parsed).select(*KEY, version, _line(F.col("op") == "delete"))


def newest(versions: DataFrame) -> DataFrame:
    """One version for each line, the newest; combined in each task before lines are gathered."""
    return versions.groupBy(*KEY).agg(F.max("version").alias("version"), F.max_by("line", "version").alias("line"))


def totals(sign: Column) -> list[Column]:
    """Aggregates of lines that count ``sign`` times: lines, lines with a profit, and their cents."""
    known = F.col("cents").isNotNull()
    return [F.sum(sign).alias("lines"), F.sum(F.when(known, sign).otherwise(0)).alias("known"), F.sum(F.when(known, sign * F.col("cents")).otherwise(0)).alias("cents")]


def profit_of(cents: Column, known: Column) -> Column:
    """A total as an amount of money, NULL if no line has a profit."""
    return F.when(known > 0, cents / F.lit(100.0))


def profit_after_edits(order_rows: DataFrame, parsed_feed: DataFrame, products: DataFrame) -> DataFrame:
    """Lines and profit per order year and category, as landed and after the feed's edits.

    An edit can move a line to another year or category. Lines are totalled by product
    before they meet the product dimension, so a frequent product is no hot join key.
    """
    both = landed_versions(order_rows).withColumn("landed", F.lit(True)).union(feed_versions(parsed_feed).withColumn("landed", F.lit(False)))
    lines = both.groupBy(*KEY).agg(F.max_by("line", F.when(F.col("landed"), F.col("version"))).alias("before"), F.max_by("line", "version").alias("after"))
    sides = lines.select(F.explode(F.array(*[F.struct(F.lit(i).alias("current"), F.col(c).alias("line")) for i, c in enumerate(["before", "after"])])).alias("side"))
    shown = sides.where("side.line IS NOT NULL AND NOT side.line.deleted").select("side.current", "side.line.*")
    counts = shown.groupBy("current", "year", "product_id").agg(*totals(F.lit(1)))
    found = counts.join(products.select("product_id", "category"), "product_id", "left")
    pick = lambda column, side: F.sum(F.when(F.col("current") == side, F.col(column)).otherwise(0))
    groups = found.groupBy("year", "category").agg(*[pick(c, i).alias(f"{c}{i}") for c in ("lines", "known", "cents") for i in (0, 1)])
    return groups.select(
        "year", "category", F.col("lines0").alias("landed_lines"), F.col("lines1").alias("current_lines"),
        profit_of(F.col("cents0"), F.col("known0")).alias("landed_profit"), profit_of(F.col("cents1"), F.col("known1")).alias("current_profit"),
        ((F.col("cents1") - F.col("cents0")) / F.lit(100.0)).alias("change"))
