"""Misspelt names and column dependencies against plain comparisons of all pairs."""

import os
import random
from itertools import combinations

import pytest

from salesmart import jobs
from salesmart.plans import dependencies, identity
from salesmart.sources.files import read_landed


def one_error(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) < len(b):
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    off = [i for i in range(len(a)) if a[i] != b[i]]
    return len(a) == len(b) and (len(off) == 1 or len(off) == 2 and off[1] == off[0] + 1 and a[off[0]] + a[off[1]] == b[off[1]] + b[off[0]])


def test_every_pair_of_names_with_one_typing_error_is_found(spark):
    r = random.Random(5)
    # Made-up names of few letters, so that many are near each other.
    rows = [(f"c{i}", "".join(r.choice("abAB ") for _ in range(r.randrange(7)))) for i in range(150)] + [(None, "Abba"), ("x", None), ("c1", "Mary Ann"), ("y", "Marya Nn")]
    held = {}
    for i, name in rows:
        if i and name and name.strip():
            held.setdefault(name.replace(" ", "").lower(), set()).add(i)
    expected = {(a, b): (sorted(held[a]), sorted(held[b])) for a, b in combinations(sorted(held), 2) if len(b) - len(a) in (-1, 0, 1) and one_error(a, b)}
    found = identity.misspelt_names(spark.createDataFrame(rows, "customer_id string, customer_name string")).collect()
    assert len(found) == len(expected) and {(x["name_a"], x["name_b"]): (x["customers_a"], x["customers_b"]) for x in found} == expected


def plain_dependencies(rows, names):
    clean = lambda v: "NaN" if v != v else v
    rows = {tuple(clean(r[n]) for n in names) for r in rows}
    found, result = {}, set()
    for size in range(3):
        for s in combinations(range(len(names)), size):
            groups = {}
            for r in rows:
                if None not in (key := tuple(r[i] for i in s)):
                    groups.setdefault(key, []).append(r)
            repeats = sum(len(g) > 1 for g in groups.values())
            found[s] = {d for d in range(len(names)) if d not in s and all(len({r[d] for r in g}) == 1 for g in groups.values())}
            smaller = set().union(*(found[p] for n in range(size) for p in combinations(s, n)))
            result |= {(tuple(names[i] for i in s), names[d], repeats) for d in found[s] - smaller}
    return result


def as_set(df):
    rows = df.collect()
    assert len(rows) == len({(tuple(r["determinants"]), r["dependent"]) for r in rows})
    return {(tuple(r["determinants"]), r["dependent"], r["repeats"]) for r in rows}


def test_dependencies_on_small_rows(spark):
    nan = float("nan")
    rows = [(1, "a", 1.0, None, "k"), (1, "b", nan, None, "k"), (2, "a", nan, None, "k"), (2, "a", nan, None, "k"), (None, "b", -0.0, None, "k"), (3, "c", 0.0, None, "k"), (3, None, 0.0, None, "k")]
    df = spark.createDataFrame(rows, "`id.x` int, word string, amount double, never string, same string")
    assert as_set(dependencies.determined_columns(df)) == plain_dependencies(df.collect(), sorted(df.columns))
    assert as_set(dependencies.determined_columns(df.limit(1))) == {((), c, 0) for c in df.columns}


@pytest.mark.parametrize("table", ["customer_rows", "product_rows"])
def test_dependencies_of_landed_tables(spark, odd_dir, table):
    rows = read_landed(spark, odd_dir, table)
    assert as_set(dependencies.determined_columns(rows)) == plain_dependencies(rows.collect(), sorted(rows.columns))


def test_dependencies_of_all_tables(spark, odd_dir):
    found = jobs.column_dependencies(spark, odd_dir)
    orders = read_landed(spark, odd_dir, "order_rows")
    assert found.columns == ["table_name", "determinants", "dependent", "repeats"]
    assert as_set(found.where("table_name = 'order_rows'").drop("table_name")) == plain_dependencies(orders.collect(), sorted(orders.columns))


def test_dependencies_store_no_copy_of_the_rows(spark):
    """Hashes of every value would take several times the space of the table."""
    def stored():
        return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(spark.conf.get("spark.checkpoint.dir")) for f in files)

    before = stored()
    found = dependencies.determined_columns(spark.range(2000).selectExpr("id", "id % 7 AS day", "id % 7 + 1 AS next"), most=1)
    assert as_set(found) == {(("id",), "day", 0), (("id",), "next", 0), (("day",), "next", 7), (("next",), "day", 7)}
    assert stored() == before


def test_clusters_send_no_labels_to_the_driver(spark):
    # Made-up customers; ten each share an email.
    rows = spark.range(300).selectExpr("string(id) AS customer_id", "string(id div 10) AS email", "string(null) AS phone")
    found = identity.customer_clusters(rows)
    assert found.select("cluster_id", "cluster_size").distinct().count() == 30
    found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
