"""Data-quality operators: schema contracts, duplicate reports, typed casts and rule tags."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions import dates


@dataclass(frozen=True)
class ColumnContract:
    """A declared column: its name and expected Spark SQL type name."""

    name: str
    type_name: str


def _bad_value(c: Column, type_name: str) -> Column:
    """True for a non-NULL value that does not convert to the declared type."""
    if type_name == "date":
        return c.isNotNull() & ~dates.is_valid_dmy(c.cast("string"))
    return F.lit(False)


def validate_schema(df: DataFrame, contract: list[ColumnContract]) -> DataFrame:
    """One row per contract column: presence, actual type, type check, NULL and bad counts.

    All counts come from one aggregation pass over ``df``; the per-column rows
    are then unpivoted from that single result row with ``stack``.
    """
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    aggs = []
    for i, col in enumerate(contract):
        if col.name in actual:
            c = F.col(f"`{col.name}`")
            aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
            aggs.append(F.count_if(_bad_value(c, col.type_name)).alias(f"b{i}"))
        else:
            aggs.append(F.lit(None).cast("long").alias(f"n{i}"))
            aggs.append(F.lit(None).cast("long").alias(f"b{i}"))
    counts = df.agg(*aggs)
    parts = []
    for i, col in enumerate(contract):
        found = actual.get(col.name)
        type_ok = found is not None and (found == col.type_name or (col.type_name == "date" and found == "string"))
        parts.append(
            F.struct(
                F.lit(col.name).alias("column_name"),
                F.lit(col.type_name).alias("expected_type"),
                F.lit(found).cast("string").alias("actual_type"),
                F.lit(found is not None).alias("present"),
                F.lit(type_ok).alias("type_ok"),
                F.col(f"n{i}").cast("long").alias("null_count"),
                F.col(f"b{i}").cast("long").alias("bad_count"),
            )
        )
    return counts.select(F.explode(F.array(*parts)).alias("r")).select("r.*")


def duplicate_report(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys held by more than one row, with row and distinct-version counts.

    Two aggregations: whole rows first (exact copies collapse map-side, NULL
    equals NULL and NaN equals NaN as grouping values), then per key. A hot key
    is split across tasks by the first aggregation.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy(*keys)
        .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") > 1)
        .select(*keys, "rows", "versions", (F.col("rows") - F.col("versions")).alias("exact_copies"))
    )


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Give columns their declared types; a value that does not convert becomes NULL.

    ``date`` columns are parsed as ``d/M/yyyy`` text; other types use ``try_cast``.
    """
    out = {}
    for name, type_name in types.items():
        c = F.col(f"`{name}`")
        if type_name == "date":
            out[name] = dates.parse_dmy(c.cast("string"))
        else:
            out[name] = c.try_cast(type_name)
    return df.withColumns(out)


def tag_rules(df: DataFrame, rules: list[tuple[str, Column]], column: str = "failed") -> DataFrame:
    """Add an array of the names of the rules (name, failure predicate) a row fails, in rule order."""
    names = [F.when(F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in rules]
    return df.withColumn(column, F.array_compact(F.array(*names)).cast(T.ArrayType(T.StringType())))
