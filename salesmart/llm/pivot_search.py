"""Exact top-k search by inner product: a Voronoi join of queries and data.

Queries are grouped by their nearest pivot. A group's summary holds its radius and the
k-th best score that every one of its queries reaches against the pivots alone. A data
vector whose greatest possible score with the group stays below that is not needed
there; all others are sent to the group, in blocks, and each block is solved locally.

Of equal data vectors only the first ``k + 1`` by key can appear in a result, so the
rest are left out before anything is sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesmart.llm.tables import stored
from salesmart.llm.vectors import matrix, usable
from salesmart.session import ship_package

QUERIES_PER_GROUP = 2048
BLOCK = 16384


def top_scores(df: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding", factor: int = 256) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` best rows of ``df``, its own row excluded.

    Components are compared as ``floor(factor * x)``, so scores are whole numbers. Equal
    scores go to the smaller key. Fewer candidates give fewer rows. Rows without a
    key, or whose vector is NULL, empty or not finite, take no part. All vectors must
    have one length; rows that share a key count as one row's versions.
    """
    spark = df.sparkSession
    ship_package(spark)
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("long"))
    rows = stored(df.where(df[key].isNotNull() & usable(F.col(vector))).select(df[key].cast("long").alias("key"), whole.alias("vector"), is_query.alias("query")), "search")
    queries = rows.where("query").select("key", "vector")
    turn = F.row_number().over(Window.partitionBy("vector").orderBy("key"))
    data = stored(rows.select("key", "vector").withColumn("turn", turn).where(F.col("turn") <= k + 1).drop("turn"), "search-data")

    # One pivot for so many queries, and enough of them to bound the k-th score.
    pivots = data.orderBy(F.xxhash64("key")).limit(max(8 * (k + 1), queries.count() // QUERIES_PER_GROUP)).collect()
    if not pivots:
        return spark.range(0).select(*(F.col("id").cast(t).alias(c) for c, t in (("query_id", "long"), ("rank", "int"), ("vec_id", "long"), ("score", "long"))))
    points, ids = np.array([p["vector"] for p in pivots], np.float64), np.array([p["key"] for p in pivots])
    centres = points[:max(4, len(points) // (k + 1) // 2)]

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, own = matrix(batch.column(1)).astype(np.float64), batch.column(0).to_numpy()
            distance = (x ** 2).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres ** 2).sum(axis=1)
            group = distance.argmin(axis=1)
            scores = np.where(own[:, None] == ids, -np.inf, x @ points.T)
            reached = np.sort(scores, axis=1)[:, -k] if len(ids) >= k else np.full(len(x), -np.inf)
            radius = np.linalg.norm(x - centres[group], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, (group, reached, radius))], ["key", "vector", "group", "reached", "radius"])

    near = stored(queries.mapInArrow(grouped, "key long, vector array<long>, group long, reached double, radius double"), "search-queries")
    bounds = near.groupBy("group").agg(F.min("reached").alias("reached"), F.max("radius").alias("radius"), F.count(F.lit(1)).alias("n")).collect()
    parts = {b["group"]: -(-b["n"] // (2 * QUERIES_PER_GROUP)) for b in bounds}
    blocks = -(-data.count() // BLOCK)

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1)).astype(np.float64)
            size = np.linalg.norm(x, axis=1)
            for b in bounds:
                most = x @ centres[b["group"]] + b["radius"] * size
                kept = batch.filter(pa.array(most * (1 + 1e-9) + 1 >= b["reached"]))
                for part in range(parts[b["group"]]):
                    yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(np.full(len(kept), b["group"])), pa.array(np.full(len(kept), part))],
                                                     ["key", "vector", "group", "part"])

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if left.num_rows and right.num_rows:
            asked, x = left["key"].to_numpy(), matrix(left["vector"].combine_chunks()).astype(np.float64)
            order = np.argsort(right["key"].to_numpy(), kind="stable")
            ids, y = right["key"].to_numpy()[order], matrix(right["vector"].combine_chunks()).astype(np.float64)[order]
            for a in range(0, len(x), 256):
                scores = x[a:a + 256] @ y.T
                scores[asked[a:a + 256, None] == ids] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                score = np.take_along_axis(scores, best, axis=1)
                found = np.isfinite(score)
                out.append((np.repeat(asked[a:a + 256], found.sum(axis=1)), ids[best][found], score[found].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    block = F.pmod(F.xxhash64("key"), F.lit(blocks))
    sent = data.mapInArrow(needed, "key long, vector array<long>, group long, part long").withColumn("block", block)
    parts_of = F.create_map(*(F.lit(v).cast("long") for pair in parts.items() for v in pair)) if parts else F.lit(None)
    asking = (near.select("key", "vector", "group", F.pmod(F.xxhash64("key"), parts_of[F.col("group")] if parts else F.lit(1)).alias("part"))
              .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))))
    on = ["group", "part", "block"]
    found = asking.groupBy(*on).cogroup(sent.groupBy(*on)).applyInArrow(solve, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
