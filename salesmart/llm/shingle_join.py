"""Near-duplicate documents by a Jaccard join over word shingles.

Two documents link when their shingle sets have a Jaccard similarity of at least
``p / q``. All sets are sorted by one order, rarest shingles first. Two similar sets
then share a shingle within their first ``n - ceil(n * p / q) + 1`` ones, so only these
prefixes are joined. Before a pair's whole sets are compared, once, it must pass

* the length filter: the smaller set has at least ``p / q`` of the larger one's size;
* the positional filter: enough shingles follow the first one in common;
* the suffix filter: split into parts by hash, the sets' sizes still allow enough overlap.

Documents with equal sets count once. The result is each document's group, so not
every pair is needed: in a first pass a document meets only the best-placed member of
its shingles' lists, and in a second one only documents that are still in other groups.
A group of copies therefore costs about as much as it has members.

Rarity is judged by counts of all shingles in ``2**20`` buckets. Shared buckets change
the order a little, never the result, and frequent shingles stand out at any scale.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesmart.llm.flat_text import SMALL_BLOCK, blocks, mix, span_hashes
from salesmart.llm.tables import components, keep_keys, sized, stored
from salesmart.session import ship_package

BUCKET_BITS = 20
PIECES = 16  # of the bucket counts, summed in parallel
PARTS = 32  # of a set in the suffix filter

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_BYTE = mix(_LOWER + np.uint64(1))
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


def shingle_sets(offsets: np.ndarray, data: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after the other, and where each text's begin."""
    white = np.r_[True, _WHITE[data], True]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(~white[1:] & (white[:-1] | edge))
    ends = np.flatnonzero(~white[:-1] & (white[1:] | edge))
    word = span_hashes(_BYTE[data], starts, ends)
    first = np.searchsorted(starts, offsets)
    out, sizes = [], np.zeros(len(offsets), np.int64)
    count = np.diff(first)
    if len(word) >= words:
        at = np.arange(len(word) - words + 1)
        runs = span_hashes(word, at, at + words)
    for i in np.flatnonzero(count):
        a, b = first[i], first[i + 1]
        if b - a < words:
            found = span_hashes(word[a:b], np.array([0]), np.array([b - a]))
        else:
            found = np.sort(runs[a:b - words + 1])
            found = found[np.r_[True, found[1:] != found[:-1]]]
        out.append(found)
        sizes[i + 1] = len(found)
    return np.concatenate(out) if out else np.empty(0, np.uint64), np.cumsum(sizes)


def _lists(first: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values.view(np.int64)))


def _summaries(words: int) -> Callable:
    """Each text's set size and fingerprint; at a task's end the counts of all its shingles by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        kind = None
        for batch in batches:
            kind = batch.column(0).type
            for row, stop, offsets, data in blocks(batch.column(1), SMALL_BLOCK):
                found, first = shingle_sets(offsets, data, words)
                counts += np.bincount((found >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), minlength=len(counts))
                sums = [np.r_[np.uint64(0), np.cumsum(x)] for x in (found, mix(found ^ np.uint64(0x5851F42D4C957F2D)))]
                a, b = ((s[first[1:]] - s[first[:-1]]).view(np.int64) for s in sums)
                rows = stop - row
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:stop], pa.array(np.diff(first)), pa.array(a), pa.array(b),
                     pa.nulls(rows, pa.int32()), pa.nulls(rows, pa.int32()), pa.nulls(rows, pa.binary())],
                    ["key", "n", "a", "b", "task", "piece", "counts"])
        if kind is not None:
            parts = [x.astype(np.uint64).tobytes() for x in np.split(counts, PIECES)]
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(PIECES, kind), *[pa.nulls(PIECES, pa.int64())] * 3,
                 pa.array([TaskContext.get().partitionId()] * PIECES, pa.int32()), pa.array(range(PIECES), pa.int32()), pa.array(parts)],
                ["key", "n", "a", "b", "task", "piece", "counts"])

    return run


def _add(table: pa.Table) -> pa.Table:
    total = np.zeros((1 << BUCKET_BITS) // PIECES, np.uint64)
    for part in table["counts"]:
        total += np.frombuffer(part.as_py(), np.uint64)
    return table.slice(0, 1).set_column(table.schema.get_field_index("counts"), "counts", pa.array([total.tobytes()]))


def _bucket_counts(rows: DataFrame) -> np.ndarray:
    """Sum the tasks' counts, at most 256 at a time. The result has 8 MB at any input size."""
    parts = rows.where(F.col("piece").isNotNull()).select("task", "piece", "counts")
    wide = parts.withColumn("task", F.floor(F.col("task") / 256).cast("int")).groupBy("task", "piece").applyInArrow(_add, parts.schema)
    found = wide.groupBy("piece").applyInArrow(_add, parts.schema).select("piece", "counts").collect()
    counts = np.zeros((PIECES, (1 << BUCKET_BITS) // PIECES), np.uint64)
    for row in found:
        counts[row["piece"]] = np.frombuffer(row["counts"], np.uint64)
    return counts.ravel()


def _set_table(docs: DataFrame, words: int, pick: Callable) -> DataFrame:
    """``(key, n, tokens, parts)``: what ``pick`` leaves of each text's set, and the sizes of the set's parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, offsets, data in blocks(batch.column(1), SMALL_BLOCK):
                found, first = shingle_sets(offsets, data, words)
                text = np.repeat(np.arange(stop - row), np.diff(first))
                parts = np.bincount(text * PARTS + (found % np.uint64(PARTS)).astype(np.int64), minlength=(stop - row) * PARTS)
                left = [pick(found[a:b]) for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:stop], pa.array(np.diff(first)),
                     _lists(np.r_[0, np.cumsum([len(x) for x in left])], np.concatenate(left)),
                     pa.ListArray.from_arrays(pa.array(np.arange(stop - row + 1) * PARTS, pa.int32()), pa.array(parts, pa.int32()))],
                    ["key", "n", "tokens", "parts"])

    return docs.mapInArrow(run, f"key {docs.schema['key'].dataType.simpleString()}, n long, tokens array<long>, parts array<int>")


def _packed(docs: DataFrame) -> DataFrame:
    """``(key, text)`` with compressed texts. They take a fraction of the space of their shingles' hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [zlib.compress(t.as_py() or b"") for t in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], ["key", "text"])

    return docs.mapInArrow(run, f"key {docs.schema['key'].dataType.simpleString()}, text binary")


def _alike(words: int, p: int, q: int) -> Callable:
    """Of pairs ``(a, b, x, y)`` with packed texts, the keys of those whose whole sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = np.zeros(batch.num_rows, bool)
            texts = [[zlib.decompress(t.as_py()) for t in batch.column(i)] for i in (2, 3)]
            ends = np.cumsum([len(x) + len(y) for x, y in zip(*texts)])
            row = 0
            while row < batch.num_rows:
                stop = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + SMALL_BLOCK, side="right")))
                both = [t for pair in zip(texts[0][row:stop], texts[1][row:stop]) for t in pair]
                found, first = shingle_sets(np.cumsum([0, *map(len, both)]), np.frombuffer(b"".join(both), np.uint8), words)
                for i in range(stop - row):
                    a, b, c = first[2 * i:2 * i + 3]
                    kept[row + i] = (p + q) * len(np.intersect1d(found[a:b], found[b:c], assume_unique=True)) >= p * (c - a)
                row = stop
            yield batch.select([0, 1]).filter(pa.array(kept))

    return run


def _leaders(links: DataFrame) -> DataFrame:
    """``(node, label)`` along at most two links ``a`` to ``b``, of which each ``a`` has one.

    Equal labels mean the same group, not the other way round. Two nodes that lead
    each other take the smaller one.
    """
    up = links.select(F.col("a").alias("at"), F.col("b").alias("up"))
    two = links.join(up, links["b"] == up["at"], "left").select("a", "b", F.coalesce("up", "b").alias("top"))
    end = two.select(F.col("a").alias("at"), F.when(F.col("top") == F.col("a"), F.least("a", "b")).otherwise(F.col("a")).alias("label"))
    led = two.join(end, two["top"] == end["at"], "left").select(F.col("a").alias("node"), F.coalesce("label", "top").alias("label"))
    return led.union(links.join(links.select(F.col("a").alias("at")), F.col("b") == F.col("at"), "left_anti").select("b", "b").distinct())


def shingle_groups(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, p: int = 4, q: int = 5) -> DataFrame:
    """``(key, n_shingles, component_id)`` for every row of ``df``.

    ``component_id`` is the smallest key that links of similarity ``p / q`` or more
    lead to, the row's own included. A text with fewer than ``words`` words is one
    shingle; without words, or NULL, it has none and links with nothing. A row
    whose key is NULL takes the smallest key of its group, if there is one. Rows
    that share a key may be linked through it.
    """
    ship_package(df.sparkSession)
    docs = df.select(df[key].alias("key"), df[text].cast("string").alias("text"))
    kind = docs.schema["key"].dataType.simpleString()
    first = stored(docs.mapInArrow(_summaries(words), f"key {kind}, n long, a long, b long, task int, piece int, counts binary"), "shingle-sets")
    counts = df.sparkSession.sparkContext.broadcast(_bucket_counts(first))
    sizes = first.where(F.col("piece").isNull()).select("key", "n", "a", "b")
    equal = stored(sizes.where("n > 0").groupBy("n", "a", "b").agg(F.min("key").alias("class")), "shingle-classes")

    def prefix(found: np.ndarray) -> np.ndarray:
        rare = counts.value[(found >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)]
        return found[np.lexsort((found, rare))[:len(found) - -(-len(found) * p // q) + 1]]

    classes = equal.select(F.col("class").alias("key")).distinct()
    prefixes = stored(_set_table(keep_keys(docs, classes, "key"), words, prefix), "shingle-prefixes")
    tokens = prefixes.select(F.col("key"), "n", F.posexplode("tokens").alias("i", "token"))
    # One shuffle finds the shingles of several documents, and the best-placed member of each one's list:
    # it has the fewest rarer shingles of its own.
    list_of = Window.partitionBy("token")
    best = F.min(F.struct(F.col("i") / F.col("n"), "n", "i", "key")).over(list_of).alias("best")
    # Dealt out first, as the window would otherwise shuffle the structs with the rows.
    shared = stored(tokens.repartition("token").select("token", "key", "n", "i", F.count(F.lit(1)).over(list_of).alias("members"), best).where("members > 1")
                    .select("token", "key", "n", "i", F.col("best.key").alias("hub"), F.col("best.n").alias("m"), F.col("best.i").alias("j")), "shingle-postings")

    enough = lambda overlap: (p + q) * overlap >= p * (F.col("n") + F.col("m"))
    fits = (q * F.least("n", "m") >= p * F.greatest("n", "m")) & enough(F.least(F.col("n") - F.col("i"), F.col("m") - F.col("j")))

    def similar(pairs: DataFrame) -> DataFrame:
        """Pairs ``(a, b)`` of classes whose whole sets are similar enough."""
        parts = prefixes.select("key", "parts")
        near = pairs.join(parts.withColumnsRenamed({"key": "a", "parts": "x"}), "a").join(parts.withColumnsRenamed({"key": "b", "parts": "y"}), "b")
        room = F.aggregate(F.zip_with("x", "y", lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
        near = stored(near.where(enough(room)).select("a", "b", "n", "m"), "shingle-pairs")
        others = stored(near.select(F.col("b").alias("key")).distinct(), "shingle-others")
        others = stored(_packed(keep_keys(docs, others, "key")).withColumnsRenamed({"key": "b", "text": "y"}), "shingle-texts")
        row_bytes = 32 + (others.agg(F.avg(F.octet_length("y"))).first()[0] or 0)
        members = keep_keys(docs, stored(near.select(F.col("a").alias("key")).distinct(), "shingle-members"), "key")
        # Stored, so that no task needs two Python workers at a time, one to pack texts and one to compare them.
        members = stored(_packed(members), "shingle-texts")
        both = members.withColumnsRenamed({"key": "a", "text": "x"}).join(sized(near.select("a", "b"), 32), "a").join(sized(others, row_bytes), "b")
        return both.select("a", "b", "x", "y").mapInArrow(_alike(words, p, q), f"a {kind}, b {kind}")

    # First pass: each document and the member that leads most of its shingles' lists.
    led = (shared.where(fits & (F.col("key") != F.col("hub"))).groupBy("key", "hub", "n", "m").agg(F.count(F.lit(1)).alias("lists"))
           .groupBy("key", "n").agg(F.max(F.struct("lists", "hub", "m")).alias("best")))
    links = stored(similar(led.select(F.col("key").alias("a"), F.col("best.hub").alias("b"), "n", F.col("best.m").alias("m"))), "shingle-links")
    labels = _leaders(links)

    # Second pass: every pair of documents in different groups.
    named = (shared.select("token", "key", "n", "i").join(labels.withColumnRenamed("node", "key"), "key", "left")
             .withColumn("label", F.coalesce("label", "key")))
    ends = [end("label").over(list_of).alias(name) for end, name in ((F.min, "low"), (F.max, "high"))]
    left = stored(named.select("*", *ends).where("low < high").drop("low", "high"), "shingle-mixed")
    sides = {"a": "x.key", "b": "y.key", "n": "x.n", "m": "y.n", "i": "x.i", "j": "y.i"}
    open_pairs = (left.alias("x").join(left.alias("y"), "token").where("x.label < y.label")
                  .select(*[F.col(column).alias(name) for name, column in sides.items()]).where(fits))
    links = links.union(similar(open_pairs.select("a", "b", "n", "m").distinct()))

    groups = components(links).withColumnsRenamed({"node": "class", "label": "least"})
    found = equal.join(groups, "class", "left").select("n", "a", "b", F.coalesce("least", "class").alias("component_id"))
    return (sizes.join(found, ["n", "a", "b"], "left")
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id")))
