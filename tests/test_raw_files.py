"""One configured run over raw files: JSON documents, CSV files and workbooks with raw headers."""

import json
import os

import pytest

from salesmart.config import PipelineConfig
from salesmart.plans import pipeline
from salesmart.session import scratch_dir
from salesmart.sinks.tables import TableStore
from salesmart.sources import schemas
from salesmart.sources.raw_files import READERS, read_csv_by_header, read_json_documents
from test_sources import build_workbook, local


def header(name):
    return name.replace("_", " ").title()


@pytest.fixture()
def raw(spark):
    """Made-up orders, products and customers; one order file is cut off."""
    root = local(scratch_dir(spark, "raw"))
    for folder in ("orders", "products", "customers"):
        os.makedirs(f"{root}/{folder}")
    order = {"Row ID": 1, "Order ID": "ORD-1", "Line No": 1, "Order Date": "1/2/2020", "Customer ID": "007", "Product ID": "P-1", "Profit": 1.005}
    other = {"Profit": float("nan"), "Product ID": "P-2", "Customer ID": "", "Order Date": "1/2/2020", "Order ID": "ORD-2", "Order Note": "a\n\"b\""}
    for name, rows in {"a": [order], "b": [other]}.items():
        with open(f"{root}/orders/{name}.json", "w") as f:
            json.dump(rows, f, indent=2)
    with open(f"{root}/orders/cut.json", "w") as f:
        f.write(json.dumps([order, order], indent=2)[:-30])
    with open(f"{root}/products/a.csv", "w") as f:
        f.write('Product ID,Product Name,Category,Sub-Category,State,Unit Price\nP-1,"Desk, ""XL""",Furniture,Tables,Ohio,$1.00\n')
    with open(f"{root}/products/b.csv", "w") as f:
        f.write('State,Unit Price,Sub-Category,Category,Product Name,Product ID\n,"","Pho\nnes",Technology,Phone,P-2\n')
    names = [n for n in schemas.CUSTOMER_ROWS.fieldNames() if n != "source_file"]
    values = {"customer_id": "007", "customer_name": "Ann", "updated_at": "2020-01-01T00:00:00Z"}
    build_workbook(f"{root}/customers/a.xlsx", [[("inlineStr", header(n)) for n in names],
                                                [("inlineStr", values[n]) if n in values else (None, None) for n in names]])
    return root


def test_all_layers_from_raw_files(spark, raw):
    database = "raw_files_test"
    sources = {"orders": f"{raw}/orders", "products": f"{raw}/products", "customers": f"{raw}/customers",
               "orders_format": "json_documents", "products_format": "csv", "customers_format": "xlsx"}
    config = PipelineConfig.from_dict({"sources": sources, "warehouse": scratch_dir(spark, "warehouse"), "database": database})
    for _ in range(2):  # a second run replaces the tables
        counts = {r.table_name: r.row_count for r in pipeline.run_all_layers(spark, config).collect()}
    assert len(counts) == 12 and counts["bronze_orders"] == 2 and counts["bronze_customers"] == 1
    orders = {r.order_id: r for r in spark.table(f"{database}.bronze_orders").collect()}
    assert orders["ORD-1"].customer_id == "007" and orders["ORD-1"].line_no == 1 and orders["ORD-1"].discount is None
    assert orders["ORD-2"].customer_id == "" and orders["ORD-2"].profit != orders["ORD-2"].profit and orders["ORD-2"].order_note == 'a\n"b"'
    products = {r.product_id: r for r in spark.table(f"{database}.bronze_products").collect()}
    assert products["P-1"].product_name == 'Desk, "XL"' and products["P-1"].state == "Ohio"
    assert products["P-2"].state is None and products["P-2"].unit_price == "" and products["P-2"].sub_category == "Pho\nnes"
    profit = spark.sql(f"SELECT order_year, customer_name, category, total_profit FROM {database}.gold_profit WHERE order_year = 2020")
    assert sorted(map(tuple, profit.collect()), key=str) == [(2020, "Ann", "Furniture", 1.01), (2020, None, "Technology", None)]
    rejected = spark.table(f"{database}.rejected_files").collect()
    assert [os.path.basename(r.source_file) for r in rejected] == ["cut.json"]


def test_a_json_document_is_parsed_once_for_its_rows(spark, raw):
    rows, rejected = read_json_documents(spark, f"{raw}/orders", schemas.ORDER_ROWS)
    for part in (rows, rejected):
        assert part._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
    assert rows.count() == 2 and rejected.count() == 1


def test_workbooks_are_read_once_for_rows_and_rejected_files(spark, raw, monkeypatch):
    calls, read = [], READERS["xlsx"]
    monkeypatch.setitem(READERS, "xlsx", lambda *args, **named: calls.append(1) or read(*args, **named))
    sources = {"orders": f"{raw}/orders", "products": f"{raw}/products", "customers": f"{raw}/customers",
               "orders_format": "json_documents", "products_format": "csv", "customers_format": "xlsx"}
    config = PipelineConfig.from_dict({"sources": sources, "warehouse": scratch_dir(spark, "warehouse")})
    assert pipeline.run_bronze(spark, config).count() == 3 and calls == [1]


def test_files_with_new_and_missing_columns(spark, raw):
    order = {"Order ID": "ORD-3", "Row ID": 3, "Customer ID": "007", "Product ID": "P-3", "Order Date": "2/2/2021"}
    for name, new in {"c": {"Packs": 2, "Gift": True, "Code": 7, "Year": 1}, "d": {"Packs": 1.5, "Gift": None, "Code": "x1"}}.items():
        with open(f"{raw}/orders/{name}.json", "w") as f:
            json.dump([order | {"Order ID": f"ORD-{name}"} | new], f)
    with open(f"{raw}/products/wide.csv", "w") as f:
        f.write("Supplier,Note,Product Name,Rank,Product ID,Category,More,Even More\n007,,Lamp,1,P-3,Furniture,a,b\n")
    with open(f"{raw}/products/no_key.csv", "w") as f:
        f.write("Supplier,Category\nx,y\n")
    sources = {"orders": f"{raw}/orders", "products": f"{raw}/products", "customers": f"{raw}/customers",
               "orders_format": "json_documents", "products_format": "csv", "customers_format": "xlsx", "open_schema": True}
    config = PipelineConfig.from_dict({"sources": sources, "warehouse": scratch_dir(spark, "warehouse")}).with_run_time()
    pipeline.run_all_layers(spark, config)
    store = TableStore(spark, config.warehouse)
    gold = store.read("gold_orders")
    assert {c: t for c, t in gold.dtypes if c in ("packs", "gift", "code", "landed_year", "year")} == {
        "packs": "double", "gift": "boolean", "code": "string", "landed_year": "bigint", "year": "int"}
    found = {r.order_id: (r.packs, r.gift, r.code, r.landed_year, r.year, r.category) for r in gold.collect()}
    assert found["ORD-c"] == (2.0, True, "7", 1, 2021, "Furniture") and found["ORD-d"] == (1.5, None, "x1", None, 2021, "Furniture")
    assert found["ORD-1"] == (None, None, None, None, 2020, "Furniture")
    products = {r.product_id: r for r in store.read("silver_products").collect()}
    assert (products["P-3"].supplier, products["P-3"].rank, products["P-3"].even_more, products["P-3"].product_state) == ("007", "1", "b", None)
    assert products["P-1"].supplier is None and products["P-1"].product_name == 'Desk, "xl"'
    rejected = {os.path.basename(r.source_file) for r in store.read("rejected_files").collect()}
    assert rejected == {"cut.json", "no_key.csv"}


def test_wider_files_land_without_an_open_schema(spark, raw):
    with open(f"{raw}/products/wide.csv", "w") as f:
        f.write("A,B,C,D,E,F,G,Product ID,Product Name,Category,Sub-Category,State,Unit Price\n1,2,3,4,5,6,7,P-9,Lamp,Furniture,Lamps,Ohio,$2\n")
    rows, rejected = read_csv_by_header(spark, f"{raw}/products", schemas.PRODUCT_ROWS)
    assert rows.where("product_id = 'P-9'").first().unit_price == "$2" and rows.count() == 3 and rejected.count() == 0
