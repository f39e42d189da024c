"""Jobs without exact SQL: sketches against exact counts, the sample, segments and plan shape."""

from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.functions import dates
from salesmart.sources.files import read_landed


def test_distinct_customers_within_five_percent(spark, sf001):
    est = {r.order_year: r for r in jobs.approx_distinct_customers_by_year(spark, sf001).collect()}
    rows = read_landed(spark, sf001, "order_rows")
    year = dates.dmy_year("order_date")
    exact = rows.where(year.isNotNull()).groupBy(year.alias("y")).agg(
        F.count_distinct("customer_id").alias("n"), F.count(F.lit(1)).alias("rows")
    )
    for r in exact.collect():
        assert abs(est[r.y].customers_est - r.n) <= 0.05 * r.n
        assert est[r.y].rows == r.rows


def test_quantiles_within_rank_error(spark, sf001):
    gold = jobs.gold_orders(spark, sf001).where(F.col("profit").isNotNull())
    for r in jobs.approx_profit_quantiles_by_category(spark, sf001).collect():
        values = sorted(
            x[0] for x in gold.where(F.col("category").eqNullSafe(F.lit(r.category))).select("profit").collect()
        )
        assert len(values) == r.n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = -(-q * r.n // 1)
            lo = values.index(v) + 1
            hi = len(values) - values[::-1].index(v)
            assert lo - 0.01 * r.n <= target <= hi + 0.01 * r.n


def test_heavy_hitters(spark, sf001):
    rows = read_landed(spark, sf001, "order_rows")
    n = rows.count()
    exact = {r.product_id: r["count"] for r in rows.groupBy("product_id").count().collect()}
    found = {r.product_id: r.lines_est for r in jobs.approx_top_products(spark, sf001).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(found)
    assert all(exact[p] >= 0.005 * n and abs(found[p] - exact[p]) <= 0.001 * n for p in found)


def test_sample_is_reproducible_and_sized(spark, sf001):
    a = jobs.sample_orders(spark, sf001)
    b = jobs.sample_orders(spark, sf001)
    assert a.count() == 1000
    assert a.select("order_id").distinct().count() == 1000
    assert sorted(r.order_id for r in a.collect()) == sorted(r.order_id for r in b.collect())


def test_rfm_segments_cover_customers(spark, sf001):
    seg = jobs.rfm_customer_segments(spark, sf001)
    assert seg.select("segment").distinct().count() == 4
    assert seg.groupBy("customer_id").count().where("count > 1").count() == 0
    assert seg.where(F.col("recency_days") < 0).count() == 0


def test_no_python_in_report_plans(spark, sf001):
    plan = jobs.top_customers_by_year(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_cross_joins_or_nested_loops(spark, sf001):
    for job in [
        jobs.product_pair_affinity, jobs.approx_top_products, jobs.customer_cohort_retention,
        jobs.orphan_orders, jobs.profit_outliers_by_category, jobs.validate_order_rules, jobs.lost_order_lines,
    ]:
        plan = _plan(job(spark, sf001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__


def test_dedup_reduces_before_its_shuffle(spark, sf001):
    from salesmart.plans.layers import Layers
    from salesmart.config import landing_config

    layers = Layers(spark, landing_config(sf001, "unused"))
    plan = _plan(layers.silver_orders)
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_scans_read_only_needed_columns(spark, sf001):
    from salesmart.plans import reports
    from salesmart.plans.layers import Layers
    from salesmart.config import landing_config

    plan = _plan(reports.profit_by_year(Layers(spark, landing_config(sf001, "unused")).gold_orders))
    order_scan = [line for line in plan.split("\n") if "order_rows.parquet" in line][0]
    assert "order_note" not in order_scan and "ship_mode" not in order_scan


def test_sample_year_shares_follow_the_fact(spark, sf001):
    from salesmart.plans import analytics
    from salesmart.plans.layers import Layers
    from salesmart.config import landing_config

    fact = Layers(spark, landing_config(sf001, "unused")).gold_orders.checkpoint()
    total = fact.count()
    population = {r.year: r["count"] / total for r in fact.groupBy("year").count().collect()}
    shares: dict = {}
    seeds = range(12)
    for seed in seeds:
        sample = analytics.sample_orders(fact, 1000, seed)
        for r in sample.groupBy("year").count().collect():
            shares[r.year] = shares.get(r.year, 0) + r["count"] / 1000 / len(seeds)
    for year, share in population.items():
        assert abs(shares.get(year, 0) - share) < 0.02, year
