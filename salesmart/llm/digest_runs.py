"""Exact duplicate texts, found by merging sorted runs of digests in a tree.

Each input partition makes a run: its texts' digests in order, once each, with the row that
stays and how many rows there are. Partitions then exchange runs in rounds. In round ``i``,
partitions whose numbers differ only in digit ``i`` share out their digests by digit ``i``
of the digest's own place, and each merges the runs that it gets. After as many rounds as
partition numbers have digits, every digest is in one place. Equal digests are joined at
every level on the way, so a text that fills a third of the table still arrives as at most
one entry from each partition of the round before.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tables import stored
from salesmart.session import ship_package

WHITE_SPACE = " \t\n\x0b\f\r"
FAN_IN = 16  # most runs that one task merges


def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join neighbouring entries of one text: the first stays and the counts add up.

    Entries come in order, those of one text with the row to keep in front. Texts are the
    same if both their whole digests and their sizes are equal.
    """
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        if not table.num_rows:
            continue
        new = np.ones(table.num_rows, bool)
        for i, name in enumerate(["digest", "size"]):
            column = table[name].chunk(0)
            differs = pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
            new[1:] = differs if i == 0 else new[1:] | differs
        first = np.flatnonzero(new)
        merged = table.take(first)
        merged = merged.set_column(table.schema.get_field_index("n"), table.schema.field("n"), pa.array(np.add.reduceat(table["n"].to_numpy(), first)))
        *done, held = merged.slice(0, len(first) - 1).to_batches() + merged.slice(len(first) - 1).combine_chunks().to_batches()
        yield from done
    if held is not None:
        yield held


def _merged(runs: DataFrame) -> DataFrame:
    order = [F.col("digest"), F.col("size"), F.col("chars").desc(), F.col("keep_id").asc_nulls_last(), F.col("keep_row")]
    return runs.sortWithinPartitions(*order).mapInArrow(merge_runs, runs.schema)


def duplicate_texts(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, keep_id, group_size, kept, text_sha256)`` for every row of ``df``.

    Texts are equal if they are the same without ASCII white space; NULL counts as empty
    text. Of equal texts the longest stays, white space included, then the one with the
    smallest key, a NULL key last. ``kept`` marks exactly one row of each group, also if
    several rows share its key. Other columns of ``df`` are ignored.
    """
    ship_package(df.sparkSession)
    whole = F.coalesce(df[text].cast("string"), F.lit(""))
    bare = F.translate(whole, WHITE_SPACE, "")
    rows = stored(df.select(
        df[key].alias("key"), F.spark_partition_id().alias("home"), F.monotonically_increasing_id().alias("row"),
        F.unhex(F.sha2(bare, 256)).alias("digest"), F.octet_length(bare).cast("long").alias("size"), F.char_length(whole).cast("long").alias("chars")), "text-digests")

    partitions = (rows.agg(F.max("home")).first()[0] or 0) + 1
    rounds = max(1, math.ceil(math.log(partitions, FAN_IN)))
    fan = max(2, math.ceil(partitions ** (1 / rounds)))
    runs = _merged(rows.select("digest", "size", "chars", F.col("key").alias("keep_id"), F.col("row").alias("keep_row"), F.lit(1).cast("long").alias("n"), F.col("home").alias("node")))
    place = F.pmod(F.xxhash64("digest"), F.lit(fan ** rounds))
    for i in range(rounds):
        digit = lambda number: F.floor(number / fan ** i).cast("int") % fan
        moved = F.col("node") + ((digit(place) - digit(F.col("node"))) * fan ** i)
        runs = _merged(runs.withColumn("node", moved.cast("int")).repartitionById(fan ** rounds, F.col("node")))

    # Back to the rows by way of their partitions, so that no task gets all rows of a frequent text.
    several = stored(runs.where("n > 1").select("digest", "size", "keep_id", "keep_row", "n"), "repeated-texts")
    homes = rows.select("home", "digest", "size").distinct().join(several, ["digest", "size"])
    found = rows.join(homes, ["home", "digest", "size"], "left")
    alone = F.col("n").isNull()
    return found.select(
        F.col("key").alias(key), F.when(alone, F.col("key")).otherwise(F.col("keep_id")).alias("keep_id"), F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
