"""The full run from one configuration file."""

import os

import yaml

from salesmart.config import PipelineConfig
from salesmart.plans import pipeline
from salesmart.session import scratch_dir
from salesmart.sinks.tables import TableStore


def test_run_all_layers_from_yaml(spark, sf001, tmp_path):
    warehouse = scratch_dir(spark, "yaml-run")
    settings = {
        "sources": {
            "orders": os.path.join(sf001, "order_rows.parquet"),
            "products": os.path.join(sf001, "product_rows.parquet"),
            "customers": os.path.join(sf001, "customer_rows.parquet"),
        },
        "warehouse": warehouse,
        "profile": "standard",
        "sample_size": 1000,
    }
    path = tmp_path / "pipeline.yaml"
    path.write_text(yaml.safe_dump(settings))
    config = PipelineConfig.from_file(str(path))
    first = {r.table_name: r.row_count for r in pipeline.run_all_layers(spark, config).collect()}
    assert list(first) == [
        "bronze_orders", "bronze_products", "bronze_customers",
        "silver_customers", "silver_products", "silver_orders",
        "gold_orders", "gold_profit", "gold_profit_by_year", "gold_profit_by_year_category",
        "gold_profit_by_customer", "gold_profit_by_customer_year",
    ]
    store = TableStore(spark, warehouse)
    fact = store.read("gold_orders").drop("ingestion_timestamp", "processing_timestamp").checkpoint()
    again = {r.table_name: r.row_count for r in pipeline.run_all_layers(spark, config).collect()}
    assert again == first
    rerun = store.read("gold_orders").drop("ingestion_timestamp", "processing_timestamp")
    assert fact.exceptAll(rerun).count() == 0 and rerun.exceptAll(fact).count() == 0
    assert first["silver_orders"] == first["gold_orders"]


def test_unknown_setting_is_rejected():
    import pytest

    with pytest.raises(ValueError):
        PipelineConfig.from_dict({"sources": {"orders": "a", "products": "b", "customers": "c", "oops": 1}, "warehouse": "w"})
