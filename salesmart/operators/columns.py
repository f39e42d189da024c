"""Header and lineage operators on whole DataFrames."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import sanitize_header


class DuplicateColumn(ValueError):
    """Two headers map to the same cleaned name."""


def _rename_all(df: DataFrame, names: list[str]) -> DataFrame:
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        key = new.lower()
        if key in seen:
            raise DuplicateColumn(f"headers {seen[key]!r} and {old!r} both become {new!r}")
        seen[key] = old
    return df.toDF(*names)


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Make every header a safe column name (see :func:`sanitize_header`)."""
    return _rename_all(df, [sanitize_header(c) for c in df.columns])


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every header."""
    return _rename_all(df, [c.lower() for c in df.columns])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns; names absent from ``df`` are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def drop_if_present(df: DataFrame, *columns: str) -> DataFrame:
    return df.drop(*[c for c in columns if c in df.columns])


def run_time_col(run_time: datetime | None) -> Column:
    """One timestamp for a whole run: the given instant, else the query's start time."""
    if run_time is None:
        return F.current_timestamp()
    return F.lit(run_time).cast("timestamp")


def add_lineage(
    df: DataFrame,
    run_time: datetime | None = None,
    source_file: str | Column | None = None,
    order: str = "timestamp_first",
) -> DataFrame:
    """Add ``ingestion_timestamp`` and ``source_file``.

    ``source_file`` may be a literal path (one file read), a Column, or None to
    keep a per-row ``source_file`` the input already carries. ``order`` sets
    which of the two columns comes first when both are added.
    """
    stamp = run_time_col(run_time)
    if source_file is None:
        return df.withColumn("ingestion_timestamp", stamp)
    src = F.lit(source_file) if isinstance(source_file, str) else source_file
    body = drop_if_present(df, "source_file", "ingestion_timestamp")
    if order == "timestamp_first":
        return body.withColumns({"ingestion_timestamp": stamp, "source_file": src})
    return body.withColumns({"source_file": src, "ingestion_timestamp": stamp})


def add_processing_time(df: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Add ``processing_timestamp`` (or replace it in place)."""
    return df.withColumn("processing_timestamp", run_time_col(run_time))
