"""Pipeline configuration: where the raw inputs are, where tables go, and run options."""

from __future__ import annotations

import json
from dataclasses import dataclass, field, fields, replace
from datetime import datetime, timezone

# Names of the twelve tables one full run writes, in write order.
BRONZE_TABLES = ["bronze_orders", "bronze_products", "bronze_customers"]
SILVER_TABLES = ["silver_customers", "silver_products", "silver_orders"]
GOLD_TABLES = [
    "gold_orders",
    "gold_profit",
    "gold_profit_by_year",
    "gold_profit_by_year_category",
    "gold_profit_by_customer",
    "gold_profit_by_customer_year",
]


@dataclass(frozen=True)
class Sources:
    """Raw inputs. Each is a path; ``*_format`` says how it is stored.

    Formats are ``parquet``, ``json`` (one record a line), ``json_documents`` (one
    array a file), ``csv`` and ``xlsx``; the last three find columns by raw header.

    With ``open_schema``, files may lack declared columns and bring new ones, which reach
    the tables of every layer; the stored bronze tables then take on the new columns.
    """

    orders: str
    products: str
    customers: str
    orders_format: str = "parquet"
    products_format: str = "parquet"
    customers_format: str = "parquet"
    orders_root: str | None = None
    open_schema: bool = False


@dataclass(frozen=True)
class TableNames:
    bronze_orders: str = "bronze_orders"
    bronze_products: str = "bronze_products"
    bronze_customers: str = "bronze_customers"
    silver_customers: str = "silver_customers"
    silver_products: str = "silver_products"
    silver_orders: str = "silver_orders"
    gold_orders: str = "gold_orders"
    gold_profit: str = "gold_profit"
    gold_profit_by_year: str = "gold_profit_by_year"
    gold_profit_by_year_category: str = "gold_profit_by_year_category"
    gold_profit_by_customer: str = "gold_profit_by_customer"
    gold_profit_by_customer_year: str = "gold_profit_by_customer_year"
    rejected_files: str = "rejected_files"


@dataclass(frozen=True)
class Layout:
    """Physical layout of the fact and the aggregate."""

    fact_partition_by: tuple[str, ...] = ("year",)
    fact_cluster_by: tuple[str, ...] = ("order_id", "customer_id")
    aggregate_partition_by: tuple[str, ...] = ("order_year",)


@dataclass(frozen=True)
class PipelineConfig:
    """One run's settings. With a ``database``, Spark's catalog knows every table by name."""

    sources: Sources
    warehouse: str
    database: str | None = None
    tables: TableNames = field(default_factory=TableNames)
    layout: Layout = field(default_factory=Layout)
    profile: str = "standard"
    sample_size: int = 1000
    run_time: datetime | None = None

    def with_run_time(self, run_time: datetime | None = None) -> "PipelineConfig":
        """A copy pinned to one run time (now, when not given)."""
        return replace(self, run_time=run_time or self.run_time or datetime.now(timezone.utc))

    @classmethod
    def from_dict(cls, data: dict) -> "PipelineConfig":
        def build(kind, value):
            if value is None:
                return kind()
            names = {f.name for f in fields(kind)}
            unknown = set(value) - names
            if unknown:
                raise ValueError(f"unknown {kind.__name__} settings: {sorted(unknown)}")
            return kind(**{k: tuple(v) if isinstance(v, list) else v for k, v in value.items()})

        run_time = data.get("run_time")
        if isinstance(run_time, str):
            run_time = datetime.fromisoformat(run_time)
        return cls(
            sources=build(Sources, data["sources"]),
            warehouse=data["warehouse"],
            database=data.get("database"),
            tables=build(TableNames, data.get("tables")),
            layout=build(Layout, data.get("layout")),
            profile=data.get("profile", "standard"),
            sample_size=int(data.get("sample_size", 1000)),
            run_time=run_time,
        )

    @classmethod
    def from_file(cls, path: str) -> "PipelineConfig":
        """Load a JSON or YAML configuration file."""
        with open(path, encoding="utf-8") as handle:
            raw = handle.read()
        if path.endswith((".yaml", ".yml")):
            import yaml

            return cls.from_dict(yaml.safe_load(raw))
        return cls.from_dict(json.loads(raw))


def landing_config(landing_dir: str, warehouse: str, **options) -> PipelineConfig:
    """Configuration for a landing folder holding ``order_rows``, ``product_rows`` and
    ``customer_rows`` as Parquet."""
    base = landing_dir.rstrip("/")
    sources = Sources(
        orders=f"{base}/order_rows.parquet",
        products=f"{base}/product_rows.parquet",
        customers=f"{base}/customer_rows.parquet",
    )
    return PipelineConfig(sources=sources, warehouse=warehouse, **options)
