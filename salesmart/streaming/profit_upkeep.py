"""Gold profit kept current while order edits stream in.

The store holds the newest landed version of every order line and the profit totals made
from them. Each batch of edits then writes, in a folder of its own, the line versions that
it brings and new totals for the groups that they touch: the old line's profit is taken
off its group and the new one's added. A batch reads only what earlier batches wrote, so
one that is repeated after a restart writes the same again and no edit counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.plans import line_changes
from salesmart.plans.line_changes import KEY, totals
from salesmart.sinks.tables import TableStore, path_exists
from salesmart.streaming import feed
from salesmart.streaming.jobs import run_to_end

GROUP = ["order_year", "customer_name", "category", "sub_category"]
SUMS = ["lines", "known", "cents"]


def _grouped(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Totals per report group of ``(sign, line)`` rows. Lines meet the dimensions as totals per customer and product."""
    counts = lines.select("sign", "line.*").groupBy("year", "customer_id", "product_id").agg(*totals(F.col("sign")))
    named = counts.join(customers.select("customer_id", "customer_name"), "customer_id", "left").join(products.select("product_id", "category", "sub_category"), "product_id", "left")
    return named.groupBy(F.col("year").alias("order_year"), *GROUP[1:]).agg(*[F.sum(c).alias(c) for c in SUMS])


class ProfitUpkeep:
    """The stored tables behind one kept ``gold_profit``; the dimensions are those of the silver layer."""

    def __init__(self, store: TableStore, order_rows: DataFrame, customers: DataFrame, products: DataFrame):
        self.store = store
        # The totals come last, so an interrupted start begins again.
        if not store.exists("profit_totals"):
            store.replace("customers", customers.select("customer_id", "customer_name"))
            store.replace("products", products.select("product_id", "category", "sub_category"))
            lines = store.replace("profit_lines", line_changes.newest(line_changes.landed_versions(order_rows)))
            store.replace("profit_totals", _grouped(lines.withColumn("sign", F.lit(1)), store.read("customers"), store.read("products")))

    def _with_batches(self, name: str, before: int | None = None) -> DataFrame:
        """A table's first rows, as batch -1, and those of all batches, or of the ones before a given one."""
        first = self.store.read(name)
        path = f"{self.store.path(name)}__batches"
        rows = first.withColumn("batch_id", F.lit(-1))
        if path_exists(self.store.spark, path):
            written = self.store.spark.read.schema(rows.schema).parquet(path)
            rows = rows.union(written if before is None else written.where(F.col("batch_id") < before))
        return rows

    def _write(self, name: str, rows: DataFrame, batch_id: int) -> DataFrame:
        path = f"{self.store.path(name)}__batches/batch_id={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        return self.store.spark.read.schema(rows.schema).parquet(path)

    def apply(self, deliveries: DataFrame, batch_id: int) -> None:
        """Apply one batch of deliveries; ``feed_rank`` tells which feed each comes from."""
        earlier = self._with_batches("profit_lines", batch_id)
        new = self._write("profit_lines", line_changes.newest(line_changes.feed_versions(feed.parse_feed(deliveries), F.col("feed_rank"))), batch_id)
        old = line_changes.newest(earlier.join(new.select(*KEY), KEY, "left_semi")).select(*KEY, F.col("version").alias("old_version"), F.col("line").alias("old_line"))
        moved = new.join(old, KEY, "left").where("old_version IS NULL OR version > old_version")
        sides = F.array(F.struct(F.lit(-1).alias("sign"), F.col("old_line").alias("line")), F.struct(F.lit(1).alias("sign"), F.col("line").alias("line")))
        shown = moved.select(F.explode(sides).alias("side")).select("side.*").where("line IS NOT NULL AND NOT line.deleted")
        deltas = _grouped(shown, self.store.read("customers"), self.store.read("products"))
        known = self._with_batches("profit_totals", batch_id)
        both = known.union(deltas.select(*known.columns[:-1], F.lit(None).cast("int").alias("batch_id")))
        last = F.max_by(F.struct(*SUMS), "batch_id")  # a delta has no batch id and is never the last total
        change = [F.sum(F.when(F.col("batch_id").isNull(), F.col(c))).alias(f"new_{c}") for c in SUMS]
        touched = both.groupBy(*GROUP).agg(last.alias("last"), *change).where("new_lines IS NOT NULL")
        self._write("profit_totals", touched.select(*GROUP, *[(F.coalesce(f"last.{c}", F.lit(0)) + F.col(f"new_{c}")).alias(c) for c in SUMS]), batch_id)

    def current(self) -> DataFrame:
        """Profit and lines per group as of the last batch."""
        rows = self._with_batches("profit_totals")
        latest = rows.groupBy(*GROUP).agg(F.max_by(F.struct(*SUMS), "batch_id").alias("last")).where("last.lines > 0")
        return latest.select(*GROUP, line_changes.profit_of(F.col("last.cents"), F.col("last.known")).alias("total_profit"), F.col("last.lines").alias("total_lines"))


def keep_gold_profit(stream: DataFrame, upkeep: ProfitUpkeep, checkpoint: str) -> DataFrame:
    """Apply all deliveries that are there, from where the checkpoint stands, and return the totals."""
    run_to_end(stream.writeStream.foreachBatch(upkeep.apply), checkpoint)
    return upkeep.current()
