"""Physical layout for data skipping: partitioned, range-clustered writes and partition refreshes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.sinks.tables import TableStore

KEY_DIGITS = 18  # as many as a long holds


def order_key(col) -> Column:
    """An order-preserving integer for an id made of a fixed prefix and digits (``ORD-00-0002219``).

    The digits of the id, read as a number, keep the ids' text order when the
    format is fixed; only the first 18 digits count. Text without digits maps to 0.
    """
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_replace(c, r"[^0-9]", "")
    return F.coalesce(F.substring(digits, 1, KEY_DIGITS).try_cast("long"), F.lit(0).cast("long"))


def winding_order(df: DataFrame, keys: list[Column], files: int) -> list[Column]:
    """Sort columns under which ``files`` equal ranges of rows are each narrow in every integer key.

    All keys but the last are cut into slices of equal size, and each key runs back and
    forth: where a slice ends, the next one goes on from the same end. A range that
    crosses from one slice to the next therefore stays narrow too.
    """
    slices = max(1, round(files ** (1 / len(keys))))
    columns, backward = [], F.lit(False)
    for key in keys[:-1]:
        cuts = df.agg(F.percentile_approx(key, [i / slices for i in range(1, slices)])).first()[0] if slices > 1 else None
        slice_no = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= key)) if cuts else F.lit(0)
        columns.append(F.when(backward, -slice_no).otherwise(slice_no))
        backward = backward != (slice_no % 2 == 1)
    return [*columns, F.when(backward, -keys[-1]).otherwise(keys[-1])]


def write_clustered(
    store: TableStore,
    name: str,
    df: DataFrame,
    partition_by: list[str],
    cluster_by: list[str],
    rows_per_file: int = 1_000_000,
) -> DataFrame:
    """Write ``df`` partitioned by ``partition_by``, its files narrow in every column of ``cluster_by``.

    ``df`` is computed once, into a checkpoint. ``repartitionByRange`` samples it to choose
    boundaries, so each task, and therefore each file, holds about ``rows_per_file`` rows of
    one range of the :func:`winding_order`; sorted files keep Parquet's row groups narrow too.
    """
    df = df.checkpoint()
    files = max(1, -(-df.count() // rows_per_file))
    parts = max(1, df.select(*partition_by).distinct().count()) if partition_by else 1
    order = {f"_order{i}": c for i, c in enumerate(winding_order(df, [order_key(c) for c in cluster_by], -(-files // parts)))}
    by = [*partition_by, *order]
    ranged = df.withColumns(order).repartitionByRange(files, *by).sortWithinPartitions(*by).drop(*order)
    return store.replace(name, ranged, partition_by=partition_by)


def refresh_partitions(store: TableStore, name: str, rebuilt: DataFrame, touched: DataFrame, partition_col: str) -> DataFrame:
    """Overwrite only the partitions listed in ``touched`` with their rebuilt rows.

    ``touched`` is a one-column DataFrame of partition values (NULL included);
    other partitions keep their files untouched. A touched partition without
    rebuilt rows is overwritten with an empty file.
    """
    values = touched.select(F.col(partition_col).alias("_p")).distinct()
    fresh = rebuilt.join(values, rebuilt[partition_col].eqNullSafe(values["_p"]), "left_semi")
    left = fresh.select(F.col(partition_col).alias("_left")).distinct()
    emptied = [row["_p"] for row in values.join(left, F.col("_p").eqNullSafe(F.col("_left")), "left_anti").collect()]
    table = store.overwrite_partitions(name, fresh, [partition_col])
    for value in emptied:
        store.empty_partition(name, partition_col, value)
    return table if not emptied else store.read(name)
