"""Silver layer: one cleaned row per business key.

Two profiles exist. ``standard`` is the packaged job: names reduced to
letters, country and product names title-cased, ``state`` renamed, dates
parsed and profit rounded here. ``notebook`` is the exploratory variant: names
and countries keep their digits, product names lose punctuation, ``state``
keeps its name, and dates and profit stay as landed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import dates, money, text
from salesmart.operators.columns import add_processing_time, lowercase_columns, rename_columns
from salesmart.operators.dedup import keep_first

STANDARD = "standard"
NOTEBOOK = "notebook"

# Survivor orderings: which landed row a key keeps.


def customer_survivor():
    return [
        F.col("updated_at").desc_nulls_last(),
        F.col("customer_name").asc_nulls_first(),
        F.col("phone").asc_nulls_first(),
        F.col("email").asc_nulls_first(),
    ]


def product_survivor():
    return [
        F.col("state").asc_nulls_first(),
        F.col("product_name").asc_nulls_first(),
        F.col("unit_price").asc_nulls_first(),
        F.col("category").asc_nulls_first(),
        F.col("sub_category").asc_nulls_first(),
    ]


def order_survivor():
    """Profit sorts NULL first and NaN last (NaN is the greatest double in Spark)."""
    return [
        F.col("line_no").asc_nulls_first(),
        F.col("product_id").asc_nulls_first(),
        F.col("profit").asc_nulls_first(),
        F.col("row_id").asc_nulls_first(),
        F.col("file_modified_at").asc_nulls_first(),
    ]


def _check_profile(profile: str) -> None:
    if profile not in (STANDARD, NOTEBOOK):
        raise ValueError(f"unknown profile {profile!r}")


def customers(bronze: DataFrame, profile: str = STANDARD, run_time: datetime | None = None) -> DataFrame:
    """One row per ``customer_id``: the latest saved version, cleaned."""
    _check_profile(profile)
    df = keep_first(lowercase_columns(bronze), ["customer_id"], customer_survivor())
    if profile == STANDARD:
        cleaned = {
            "customer_name": text.clean_text("customer_name"),
            "phone": text.clean_phone("phone"),
            "country": text.title_case("country"),
        }
    else:
        cleaned = {
            "customer_name": text.clean_text("customer_name", keep_digits=True),
            "phone": text.clean_phone("phone"),
            "country": text.clean_text("country", keep_digits=True),
        }
    return add_processing_time(df.withColumns(cleaned), run_time)


def products(bronze: DataFrame, profile: str = STANDARD, run_time: datetime | None = None) -> DataFrame:
    """One row per ``product_id``: the first listing by state, name cleaned; categories as given."""
    _check_profile(profile)
    df = keep_first(lowercase_columns(bronze), ["product_id"], product_survivor())
    df = rename_columns(df, {"sub-category": "sub_category"})
    if profile == STANDARD:
        df = rename_columns(df.withColumn("product_name", text.title_case("product_name")), {"state": "product_state"})
    else:
        df = df.withColumn("product_name", text.clean_text("product_name", keep_digits=True))
    lineage = [c for c in ("source_file", "ingestion_timestamp") if c in df.columns]
    df = df.select(*[c for c in df.columns if c not in lineage], *lineage)
    return add_processing_time(df, run_time)


def orders(bronze: DataFrame, profile: str = STANDARD, run_time: datetime | None = None) -> DataFrame:
    """One row per ``order_id`` (other lines of an order are dropped, as landed jobs did).

    The standard profile adds ``order_date_clean`` and ``year`` and rounds
    profit to cents; the notebook profile only stamps the processing time.
    """
    _check_profile(profile)
    df = keep_first(lowercase_columns(bronze), ["order_id"], order_survivor())
    if profile == STANDARD:
        df = df.withColumns(
            {
                "order_date_clean": dates.parse_dmy("order_date"),
                "profit": money.round_cents("profit"),
            }
        ).withColumn("year", F.year("order_date_clean"))
    return add_processing_time(df, run_time)
