"""Bronze layer: land raw rows with safe headers and lineage, values unchanged."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame

from salesmart.operators.columns import add_lineage, sanitize_columns


def orders(raw: DataFrame, run_time: datetime | None = None, source_file: str | Column | None = None) -> DataFrame:
    """Landed order lines: headers sanitised, ``ingestion_timestamp`` added.

    Each row keeps the ``source_file`` it arrived in; pass ``source_file`` when
    the input does not carry one. Copies, re-sent rows, NULLs and NaN stay.
    """
    df = sanitize_columns(raw)
    if source_file is not None or "source_file" not in df.columns:
        return add_lineage(df, run_time, source_file, order="timestamp_first")
    return add_lineage(df, run_time)


def products(raw: DataFrame, source_path: str, run_time: datetime | None = None) -> DataFrame:
    """Landed product rows: headers sanitised, then ``ingestion_timestamp`` and the file path read."""
    return add_lineage(sanitize_columns(raw), run_time, source_path, order="timestamp_first")


def customers(raw: DataFrame, run_time: datetime | None = None, source_file: str | Column | None = None) -> DataFrame:
    """Landed customer spreadsheet rows: phone as text, headers sanitised, ``ingestion_timestamp`` added."""
    df = sanitize_columns(raw)
    if "phone" in df.columns:
        df = df.withColumn("phone", df["phone"].cast("string"))
    if source_file is not None or "source_file" not in df.columns:
        return add_lineage(df, run_time, source_file, order="source_first")
    return add_lineage(df, run_time)
