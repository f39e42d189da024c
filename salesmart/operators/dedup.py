"""Keep one row per business key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """One row per key: the first by ``order_by``; all-NULL keys form one group.

    Planned as ``row_number() = 1`` over the key, which Spark runs as one
    shuffle with a partial per-partition top-1 (``WindowGroupLimit``) before it,
    so even a hot key sends at most one row per input partition.
    """
    rn = "__keep_first_rn"
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)
