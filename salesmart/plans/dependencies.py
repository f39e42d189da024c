"""Which columns of a table identify its rows or determine other columns, found from the data."""

from __future__ import annotations

import json
from functools import reduce
from itertools import chain, combinations, count, repeat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The first looks at sets of columns take one in so many of their groups, each with all its rows.
SLICES = (1024, 16)
# Columns whose differences one look can name: each has four bits of a long.
NAMED = 16


def _value(field: T.StructField) -> Column:
    """A value that hashes alike exactly when values are equal."""
    c = F.col(f"`{field.name}`")
    return c + F.lit(0.0) if isinstance(field.dataType, (T.DoubleType, T.FloatType)) else c  # -0.0 is 0.0


def _look(table: DataFrame, sets: dict[tuple[int, ...], set[int]], width: int, slices: int, turn: int) -> dict[tuple[int, ...], tuple[int, bool, set[int]]]:
    """For each set of columns: its values found in different rows, whether its open columns differ within a group, and columns that do.

    A group keeps only the least and greatest hash of its rows and of their open columns, so
    that little is shuffled. Four bits of every column tell which ones differ; they miss one
    difference in 16 and are others in the next ``turn``.
    """
    order = list(sets)
    named = [(turn * NAMED + k) % width for k in range(min(width, NAMED))]
    bits = [F.shiftleft(F.hash(F.get("values", F.lit(i)), F.lit(turn)).bitwiseAND(15).cast("long"), 4 * k) for k, i in enumerate(named)]
    chosen = F.from_json(F.lit(json.dumps([{"set": n, "columns": s, "open": [i in sets[s] for i in range(width)]} for n, s in enumerate(order)])),
                         "array<struct<set: int, columns: array<int>, open: array<boolean>>>")
    places = [F.get("s.columns", F.lit(k)) for k in range(len(order[0]))]
    opened = [F.when(F.get("s.open", F.lit(i)), F.coalesce(F.get("values", F.lit(i)), F.lit(0))) for i in range(width)]
    keyed = (table.withColumn("bits", reduce(Column.bitwiseOR, bits)).withColumn("s", F.explode(chosen))
             .where(reduce(Column.__and__, [F.get("values", p).isNotNull() for p in places], F.lit(True)))
             .withColumn("key", F.xxhash64("s.set", *[F.get("values", p) for p in places])).where(F.pmod("key", F.lit(slices)) == 0))
    groups = (keyed.select("s.set", "key", F.hash("s.set", *[F.get("checks", p) for p in places]).alias("check"), "row", F.hash(*opened).alias("open"), "bits")
              .groupBy("set", "key", "check").agg((F.min("row") != F.max("row")).alias("several"), (F.min("open") != F.max("open")).alias("differs"),
                                                  F.bit_or("bits").bitwiseXOR(F.bit_and("bits")).alias("bits")))
    found = groups.groupBy("set").agg(F.count_if("several").alias("repeats"), F.bool_or("differs").alias("differs"), F.bit_or("bits").alias("bits")).collect()
    return {order[r["set"]]: (r["repeats"], r["differs"], {i for k, i in enumerate(named) if r["bits"] >> 4 * k & 15}) for r in found}


def determined_columns(rows: DataFrame, most: int = 2) -> DataFrame:
    """``(determinants, dependent, repeats)``: the smallest sets of up to ``most`` columns that determine another one.

    A set determines a column if no two rows agree in the whole set, without NULLs, and differ
    in the column, where NULL equals only NULL. Repeated rows count once. ``repeats`` counts
    the set's values that occur in several rows; with 0 the set identifies a row. A column
    with the same value everywhere is determined by the empty set.

    Sets are tried by size, without those that a smaller one makes needless. One
    contradiction rules a dependency out, so most fall in a slice of the groups; what is left
    is checked on all rows until nothing contradicts it. ``rows`` is read for each look. The
    driver holds one row for each set. Values are compared by hashes: 96 bits for those of a set.
    """
    fields = sorted(rows.schema.fields, key=lambda f: f.name)
    names, width = [f.name for f in fields], len(fields)
    values = [F.when(F.col(f"`{f.name}`").isNotNull(), F.xxhash64(_value(f))) for f in fields]
    table = (rows.select(F.array(*values).alias("values"), F.array(*[F.hash(_value(f)) for f in fields]).alias("checks"))
             .withColumn("row", F.xxhash64(*[F.coalesce(F.get("values", F.lit(i)), F.lit(0)) for i in range(width)])))
    known: dict[tuple[int, ...], set[int]] = {}
    result = []
    for size in range(most + 1):
        open_sets = {}
        for s in combinations(range(width), size):
            smaller = (known.get(part, set()) for n in range(size) for part in combinations(s, n))
            if left := set(range(width)).difference(s, *smaller):
                open_sets[s] = left
        found = {}
        for turn, slices in zip(count(), chain(SLICES if size else (), repeat(1))):
            if not open_sets:
                break
            looked = _look(table, open_sets, width, slices, turn)
            # A set without any group has a NULL in every row, and nothing contradicts it.
            seen = {s: looked.get(s, (0, False, set())) for s in open_sets}
            if slices == 1:
                found |= {s: (open_sets.pop(s), repeats) for s, (repeats, differs, _) in seen.items() if not differs}
            open_sets = {s: left for s, every in open_sets.items() if (left := every - seen[s][2])}
        known |= {s: left for s, (left, _) in found.items()}
        result += [([names[i] for i in s], names[d], repeats) for s, (left, repeats) in found.items() for d in sorted(left)]
    return rows.sparkSession.createDataFrame(result, "determinants array<string>, dependent string, repeats long")
