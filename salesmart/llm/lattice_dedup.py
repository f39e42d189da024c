"""Near-duplicate embeddings by lattice hashing.

Several random projections take each vector to 8 dimensions, where it falls into a
cell of the E8 lattice. Vectors with a common cell, their own or one of the nearest
neighbouring cells that a vector also visits, are compared by cosine in double
precision. With the default 6 tables and 2 neighbours a pair of cosine 0.93 meets with
a probability of about 0.997, closer pairs almost surely; no reported link is wrong.

Equal vectors count once and bring their number. A cell with many vectors is dealt out
in chunks, every pair of chunks on its own, so each task stays small and no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tables import components, sized, stored
from salesmart.llm.vectors import matrix, sorted_groups, usable
from salesmart.session import ship_package

CHUNK = 1024
CELL = ["label", "cell", "low", "high"]


def _shortest() -> np.ndarray:
    """The lattice's 240 shortest vectors, which lead to the neighbouring cells."""
    whole = [np.eye(8)[i] * a + np.eye(8)[j] * b for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    halves = [np.array(x) for x in product((0.5, -0.5), repeat=8) if sum(v < 0 for v in x) % 2 == 0]
    return np.array(whole + halves)


def _even_point(x: np.ndarray) -> np.ndarray:
    """Nearest point with whole coordinates of an even sum."""
    point = np.rint(x)
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    off = x[odd] - point[odd]
    worst = np.abs(off).argmax(axis=1)
    point[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
    return point


def nearest_point(x: np.ndarray) -> np.ndarray:
    """Nearest point of E8: whole or half coordinates with an even sum."""
    whole, half = _even_point(x), _even_point(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def _cells(points: np.ndarray, table: int) -> np.ndarray:
    key = np.full(len(points), table + 1, np.uint64)
    for c in (points.T * 2).astype(np.int64):
        key = (key ^ c.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return key.view(np.int64)


def near_duplicate_vectors(df: DataFrame, least: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                           tables: int = 6, neighbours: int = 2, scale: float = 4.0, seed: int = 7) -> DataFrame:
    """``(key, n_links, component_id, kept)`` for every row of ``df``.

    Vectors link when their labels are equal and their cosine is ``least`` or more.
    A row without a label, or whose vector is NULL, empty, zero or not finite, has no
    links. ``component_id`` is the smallest key of the group, and ``kept`` marks its row.
    Vectors of different lengths never link.
    """
    spark = df.sparkSession
    ship_package(spark)
    rows = stored(df.select(df[key].alias("key"), df[label].cast("string").alias("label"), df[vector].alias("vector")), "vectors")
    valid = rows.where(F.col("label").isNotNull() & usable(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    equal = stored(valid.groupBy("label", "vector").agg(F.min("key").alias("class"), F.count(F.lit(1)).alias("copies")), "vector-classes")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roots = _shortest()
        for batch in batches:
            lengths = batch.column(2).value_lengths().to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                x = matrix(part.column(2)).astype(np.float64)
                x /= np.abs(x).max(axis=1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                for table in range(tables):
                    random = np.random.default_rng([seed, table, int(length)])
                    at = x @ np.linalg.qr(random.normal(size=(max(int(length), 8), 8)))[0][:length] * scale * np.sqrt(length / 64)
                    own = nearest_point(at)
                    order = np.argsort(-(at - own) @ roots.T, axis=1)[:, :neighbours]
                    for n in range(neighbours + 1):
                        cells = _cells(own if n == 0 else own + roots[order[:, n - 1]], table)
                        yield pa.RecordBatch.from_arrays(
                            [part.column(0), part.column(1), part.column(2), pa.array(cells), pa.array(np.full(len(x), n == 0))],
                            ["key", "label", "vector", "cell", "own"])

    kind, list_kind = (rows.schema[c].dataType.simpleString() for c in ("key", "vector"))
    known = equal.where("class IS NOT NULL").select(F.col("class").alias("key"), "label", "vector")
    spots = stored(known.mapInArrow(hashed, f"key {kind}, label string, vector {list_kind}, cell long, own boolean"), "vector-cells")
    full = spots.groupBy("label", "cell").agg(F.count(F.lit(1)).alias("n"), F.count_if("own").alias("homes")).where("n > 1 AND homes > 0")
    full = stored(full.select("label", "cell", F.ceil(F.col("n") / CHUNK).cast("int").alias("chunks")), "vector-full")
    chunk = F.pmod(F.xxhash64("key"), F.col("chunks")).cast("int")
    dealt = (spots.join(sized(full, 64), ["label", "cell"]).withColumn("chunk", chunk)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .select("key", "label", "cell", "own", "vector", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, CELL):
            group = group.combine_chunks()
            ids, own = group["key"].to_numpy(), group["own"].to_numpy(zero_copy_only=False)
            lengths = group["vector"].combine_chunks().value_lengths().to_numpy()
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                x = matrix(group["vector"].combine_chunks().take(pa.array(at))).astype(np.float64)
                x /= np.abs(x).max(axis=1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                home = np.flatnonzero(own[at])
                a, b = np.nonzero(x[home] @ x.T >= least)
                a, b = ids[at][home[a]], ids[at][b]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)[a != b]), pa.array(np.maximum(a, b)[a != b])], ["a", "b"])

    links = dealt.repartition(*CELL).sortWithinPartitions(*CELL).mapInArrow(compare, f"a {kind}, b {kind}")
    links = stored(links.distinct(), "vector-links")
    copies = equal.select(F.col("class").alias("b"), "copies")
    both = links.union(links.select("b", "a"))
    counts = both.join(copies, "b").groupBy(F.col("a").alias("class")).agg(F.sum("copies").alias("linked"))
    groups = components(links).withColumnsRenamed({"node": "class", "label": "least"})
    found = stored(equal.join(counts, "class", "left").join(groups, "class", "left").select(
        "label", "vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("least", "class").alias("component_id")), "vector-groups")
    component = F.coalesce("component_id", "key")
    return rows.join(found, ["label", "vector"], "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("key") == component, F.lit(True)).alias("kept"))
