"""Exact medians per group, computed without gathering a group into one task.

Values are first counted per (group, value), which collapses repeats
map-side. The counts are range-partitioned by (group, value) and pinned with a
checkpoint, so a group with many distinct values spreads over several
partitions. Per (partition, group) block totals (a small table) locate the
partition holding each wanted rank, and only that partition's slice of the
group is scanned in order to pick the value. The median of an even count is
the mean of the two middle values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# NULL is a group of its own: groups are compared through this tag so that joins treat NULL as a key.
_NULL_GROUP = "_g_is_null"


def _keyed(df: DataFrame, group: str) -> DataFrame:
    return df.withColumn(_NULL_GROUP, F.col(group).isNull())


def exact_medians(df: DataFrame, group: str, value: str, partitions: int | None = None) -> DataFrame:
    """``(group, median)`` for every group with at least one non-NULL, non-NaN value."""
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = df.where(F.col(value).isNotNull() & ~F.isnan(value)).select(group, value)
    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    ranged = (
        counts.repartitionByRange(parts, F.col(group).asc_nulls_first(), F.col(value).asc())
        .withColumn("_pid", F.spark_partition_id())
        .transform(lambda d: _keyed(d, group))
        .checkpoint()
    )
    blocks = ranged.groupBy("_pid", group, _NULL_GROUP).agg(F.sum("_c").alias("_bc"))
    by_group = Window.partitionBy(group, _NULL_GROUP).orderBy("_pid")
    blocks = blocks.withColumn(
        "_before", F.coalesce(F.sum("_bc").over(by_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).withColumn("_n", F.sum("_bc").over(Window.partitionBy(group, _NULL_GROUP)))
    # The two middle ranks (1-based); equal for an odd count.
    ranks = F.array((F.floor((F.col("_n") + 1) / 2)).cast("long"), (F.ceil((F.col("_n") + 1) / 2)).cast("long"))
    targets = (
        blocks.withColumn("_k", F.explode(F.array_distinct(ranks)))
        .where((F.col("_before") < F.col("_k")) & (F.col("_k") <= F.col("_before") + F.col("_bc")))
        .select("_pid", group, _NULL_GROUP, "_k", (F.col("_k") - F.col("_before")).alias("_local"), "_n")
    )
    keys = ["_pid", _NULL_GROUP, group]
    slices = ranged.join(targets.select(*keys).distinct(), _join_keys(ranged, targets, keys), "left_semi")
    in_slice = Window.partitionBy("_pid", group, _NULL_GROUP).orderBy(value)
    cumulative = slices.withColumn("_cum", F.sum("_c").over(in_slice.rowsBetween(Window.unboundedPreceding, 0)))
    t = targets.alias("t")
    c = cumulative.alias("c")
    cond = (
        (F.col("c._pid") == F.col("t._pid"))
        & (F.col(f"c.{_NULL_GROUP}") == F.col(f"t.{_NULL_GROUP}"))
        & F.col(f"c.{group}").eqNullSafe(F.col(f"t.{group}"))
        & (F.col("c._cum") - F.col("c._c") < F.col("t._local"))
        & (F.col("t._local") <= F.col("c._cum"))
    )
    picked = c.join(t, cond).select(F.col(f"t.{group}").alias(group), F.col(f"t.{_NULL_GROUP}").alias(_NULL_GROUP), F.col(f"c.{value}").alias("_v"), F.col("t._k").alias("_k"))
    medians = picked.groupBy(group, _NULL_GROUP).agg(F.avg("_v").alias("median"))
    return medians.select(group, "median")


def _join_keys(left: DataFrame, right: DataFrame, keys: list[str]):
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(right[k])
        cond = part if cond is None else cond & part
    return cond
