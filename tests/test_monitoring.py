"""Order changes, spans of years from stored summaries, and sums along ranges, on small or exact inputs."""

import itertools
import math

from salesmart import jobs
from salesmart.plans import monitoring
from salesmart.sources.files import read_landed


def test_order_changes_turn_the_earlier_fact_into_the_later(spark):
    kind = "order_id string, profit double, note string, processing_timestamp int"
    earlier = spark.createDataFrame([("a", 1.0, "x", 1), ("b", None, "x", 1), ("c", float("nan"), None, 1), (None, 2.0, "x", 1)], kind)
    later = spark.createDataFrame([("a", 1.0, "x", 2), ("b", 3.0, "X", 2), ("c", float("nan"), None, 2), (None, 2.0, None, 2), ("d", 4.0, "x", 2)], kind)
    found = {r["order_id"]: tuple(r)[1:] for r in monitoring.order_changes(earlier, later).collect()}
    assert found == {"b": ("changed", ["note", "profit"], None, 3.0), None: ("changed", ["note"], 2.0, 2.0), "d": ("added", [], None, 4.0)}


def test_later_orders_equal_earlier_ones_with_the_changes(spark, odd_dir):
    changes = jobs.gold_order_changes(spark, odd_dir)
    assert changes.count() == changes.select("order_id").distinct().count() > 0
    assert {r["change"] for r in changes.select("change").distinct().collect()} == {"added", "changed"}


def test_year_spans_are_near_the_exact_values(spark, sf001):
    rows = [r for r in read_landed(spark, sf001, "order_rows").selectExpr("order_date", "customer_id", "profit").withColumn("year", monitoring.dates.dmy_year("order_date")).collect() if r["year"]]
    found = {(r["from_year"], r["to_year"]): r for r in jobs.customers_and_profit_by_year_span(spark, sf001).collect()}
    years = sorted({r["year"] for r in rows})
    assert set(found) == set(itertools.combinations_with_replacement(years, 2))
    for (a, b), r in found.items():
        span = [x for x in rows if a <= x["year"] <= b]
        profits = sorted(x["profit"] for x in span if x["profit"] is not None and not math.isnan(x["profit"]))
        customers = len({x["customer_id"] for x in span} - {None})
        assert (r["rows"], r["n"]) == (len(span), len(profits)) and abs(r["customers_est"] - customers) <= 0.05 * customers
        for q, value in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, p in enumerate(profits) if p == value]
            rank = math.ceil(q * len(profits))
            assert ranks and min(abs(rank - i) for i in ranks) <= 0.01 * len(profits)
