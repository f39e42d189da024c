"""The layer chain as lazy DataFrames: raw inputs → bronze → silver → gold.

Nothing is computed until an action; a report built on ``gold_orders`` is
one Catalyst plan from the raw scans, so columns a report does not use are
pruned at the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from salesmart.config import PipelineConfig
from salesmart.plans import bronze, gold, silver
from salesmart.sources import schemas
from salesmart.sources.files import read_json_files
from salesmart.sources.raw_files import READERS


def _with_new(schema, found):
    """``schema`` and the fields of ``found`` that it lacks."""
    names = {n.lower() for n in schema.fieldNames()}
    return type(schema)([*schema.fields, *[f for f in found.fields if f.name.lower() not in names]])


def read_source(spark: SparkSession, path: str, fmt: str, schema, root: str | None = None, open_schema: bool = False) -> DataFrame:
    """Read one raw input with its declared schema; with ``open_schema``, the columns it doesn't declare follow."""
    if fmt == "parquet":
        return spark.read.schema(_with_new(schema, spark.read.option("mergeSchema", True).parquet(path).schema) if open_schema else schema).parquet(path)
    if fmt == "json":
        if open_schema:
            schema = _with_new(schema, spark.read.option("recursiveFileLookup", True).json(path).schema)
        declared = type(schema)([f for f in schema.fields if f.name != "source_file"])
        rows = read_json_files(spark, path, declared, root=root or path)
        return rows.select(*schema.fieldNames())
    raise ValueError(f"unsupported source format {fmt!r}")


class Layers:
    """Lazily built layers of one run (one run time, one profile)."""

    def __init__(
        self,
        spark: SparkSession,
        config: PipelineConfig,
        order_rows: DataFrame | None = None,
        product_rows: DataFrame | None = None,
        customer_rows: DataFrame | None = None,
    ):
        """``order_rows``, ``product_rows`` and ``customer_rows`` replace the configured sources when given
        (for example, the orders landed before some time)."""
        self.spark = spark
        self.config = config
        self.profile = config.profile
        self.run_time: datetime | None = config.run_time
        self._raw_inputs: dict[tuple, tuple[DataFrame, DataFrame]] = {}
        for name, given in (("order_rows", order_rows), ("product_rows", product_rows), ("customer_rows", customer_rows)):
            if given is not None:
                self.__dict__[name] = given

    def _raw(self, path: str, fmt: str, schema, root: str | None = None, open_schema: bool = False) -> tuple[DataFrame, DataFrame]:
        """The rows and the rejected files of one raw input, which is read once for both."""
        key = (path, fmt, schema.simpleString(), root, open_schema)
        if key not in self._raw_inputs:
            self._raw_inputs[key] = READERS[fmt](self.spark, path, schema, root, open_schema)
        return self._raw_inputs[key]

    def _source(self, path: str, fmt: str, schema, root: str | None = None, open_schema: bool = False) -> DataFrame:
        if fmt in READERS:
            return self._raw(path, fmt, schema, root, open_schema)[0]
        return read_source(self.spark, path, fmt, schema, root, open_schema)

    @cached_property
    def rejected_files(self) -> DataFrame:
        """``(source_file, reason)`` for every configured raw file that adds no rows."""
        s = self.config.sources
        inputs = [(s.orders, s.orders_format, schemas.ORDER_ROWS), (s.products, s.products_format, schemas.PRODUCT_ROWS),
                  (s.customers, s.customers_format, schemas.CUSTOMER_ROWS)]
        out = self.spark.createDataFrame([], "source_file string, reason string")
        for path, fmt, schema in inputs:
            if fmt in READERS:
                # Which JSON documents are whole doesn't depend on their columns.
                out = out.unionByName(self._raw(path, fmt, schema, open_schema=s.open_schema and fmt != "json_documents")[1])
        return out

    @cached_property
    def order_rows(self) -> DataFrame:
        s = self.config.sources
        return self._source(s.orders, s.orders_format, schemas.ORDER_ROWS, s.orders_root, s.open_schema)

    @cached_property
    def product_rows(self) -> DataFrame:
        s = self.config.sources
        return self._source(s.products, s.products_format, schemas.PRODUCT_ROWS, open_schema=s.open_schema)

    @cached_property
    def customer_rows(self) -> DataFrame:
        s = self.config.sources
        return self._source(s.customers, s.customers_format, schemas.CUSTOMER_ROWS, open_schema=s.open_schema)

    @cached_property
    def bronze_orders(self) -> DataFrame:
        return bronze.orders(self.order_rows, self.run_time)

    @cached_property
    def bronze_products(self) -> DataFrame:
        return bronze.products(self.product_rows, self.config.sources.products, self.run_time)

    @cached_property
    def bronze_customers(self) -> DataFrame:
        return bronze.customers(self.customer_rows, self.run_time)

    @cached_property
    def silver_customers(self) -> DataFrame:
        return silver.customers(self.bronze_customers, self.profile, self.run_time)

    @cached_property
    def silver_products(self) -> DataFrame:
        return silver.products(self.bronze_products, self.profile, self.run_time)

    @cached_property
    def silver_orders(self) -> DataFrame:
        return silver.orders(self.bronze_orders, self.profile, self.run_time)

    @cached_property
    def gold_orders(self) -> DataFrame:
        return gold.orders(
            self.silver_orders,
            self.silver_customers,
            self.silver_products,
            self.run_time,
            round_profit=self.profile == silver.NOTEBOOK,
        )

    @cached_property
    def gold_profit(self) -> DataFrame:
        return gold.profit(self.gold_orders, self.run_time)
