"""The Merkle manifest, exact duplicates and periodic runs against brute force on small made-up rows."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import digest_runs, merkle, word_runs

DOCS = "doc_id long, text string, source string, key string, n int, digest string, at int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def made_docs(seed=1, count=150):
    """Made-up documents: copies with other white space, odd texts, repeated and missing ids."""
    r = random.Random(seed)
    rows = []
    for i in range(count):
        text = r.choice([None, "", " \n", "same words here", "same  words\there\n", "é\x0bx", "long " * 5000, f"own text {i}"])
        rows.append((i if i % 11 else None if i % 2 else 5, text, r.choice([None, "", "web", "web", "web", "zoo", "Äpfel"]), "clash", 1, "clash", 2))
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_docs(), DOCS).repartition(7).checkpoint()


# ------------------------------------------------------------------ manifest


def levels_over(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i:i + 3])) for i in range(0, len(levels[-1]), 3)])
    return levels


def brute_proofs(rows, changed):
    """(id, leaf, subroot, root, digest of siblings, folded root) by building the whole tree in memory."""
    def leaf(i, t, s):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, t, s)))

    groups = {}
    for i, t, s in rows:
        groups.setdefault(s, []).append((i is not None, i or 0, leaf(i, t, s), leaf(i, changed(t), s), i))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels_over([m[2] for m in sorted(groups[s], key=lambda m: m[:3])]) for s in names}
    top = levels_over([trees[s][-1][0] for s in names])
    out = []
    for place, s in enumerate(names):
        for at, (_, _, digest, now, i) in enumerate(sorted(groups[s], key=lambda m: m[:3])):
            siblings = []
            for tree, j in ((trees[s], at), (top, place)):
                for level in tree[:-1]:
                    before, after = level[j - j % 3:j], level[j + 1:j - j % 3 + 3]
                    siblings += before + after
                    now, j = sha("".join([*before, now, *after])), j // 3
            out.append((i, digest, trees[s][-1][0], top[-1][0], sha("".join(siblings)), now, now == top[-1][0]))
    return sorted(out, key=str)


@pytest.mark.parametrize("levels", [1, 2, 5])
def test_proofs_match_a_tree_built_in_memory(docs, levels):
    lost = F.translate("text", "\n", "")
    found = merkle.prove(merkle.build_manifest(docs, ["doc_id", "text", "source"], "doc_id", "source", {"text": lost}, levels)).collect()
    expected = brute_proofs(docs.select("doc_id", "text", "source").collect(), lambda t: t and t.replace("\n", ""))
    assert sorted(map(tuple, found), key=str) == expected
    assert {r[-1] for r in expected} == {True, False}


def test_manifest_of_one_row_and_of_none(spark, docs):
    one = merkle.prove(merkle.build_manifest(docs.where("doc_id = 1"), ["text"], "doc_id", "source")).first()
    assert one["leaf"] == one["subroot"] == one["root"] == one["folded_root"] and one["proof_sha256"] == sha("") and one["verified"]
    assert merkle.prove(merkle.build_manifest(docs.where("false"), ["text"], "doc_id", "source")).collect() == []


# ------------------------------------------------------------------ exact duplicates


def test_exact_duplicates_match_brute_force(docs):
    found = digest_runs.duplicate_texts(docs).collect()
    groups = {}
    for i, t in docs.select("doc_id", "text").collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i is None, i))
    expected = [(m[2], min(g)[2], len(g), sha(bare)) for bare, g in groups.items() for m in g]
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found), key=str) == sorted(expected, key=str)
    kept = [r["text_sha256"] for r in found if r["kept"]]
    assert len(kept) == len(set(kept)) == len(groups)
    assert all(r["doc_id"] == r["keep_id"] for r in found if r["kept"])


def test_exact_duplicates_over_many_partitions_and_none(spark, docs):
    many = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot text").otherwise(F.col("id").cast("string")).alias("text")).repartition(40)
    found = digest_runs.duplicate_texts(many)
    assert found.where("kept").count() == 4001 and found.where("group_size = 2000 AND keep_id = 0").count() == 2000
    assert digest_runs.duplicate_texts(docs.where("false")).collect() == []


def test_exact_duplicates_across_arrow_batches(spark):
    few = spark.range(0, 30000, 1, 2).select(F.col("id").alias("doc_id"), (F.col("id") % 12000).cast("string").alias("text"))
    found = digest_runs.duplicate_texts(few)
    assert found.where("kept").agg(F.count("*"), F.sum("group_size"), F.max("keep_id")).first()[:] == (12000, 30000, 11999)


# ------------------------------------------------------------------ periodic runs


def brute_runs(words, least):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(least, 3 * q):
                found.setdefault((start, i - start + q), q)
            i += i == start
    return sorted((s, n, q) for (s, n), q in found.items())


def made_words(r):
    words = []
    while len(words) < r.choice([10, 60, 200]):
        part = [r.randrange(r.choice([1, 2, 3, 9])) for _ in range(r.randrange(1, 12))] * r.randrange(1, 6)
        words += (part + [7] + part) * r.randrange(1, 5) if r.random() < 0.4 else part
    return words


@pytest.mark.parametrize("least", [3, 6, 24])
def test_runs_match_brute_force(least):
    r = random.Random(least)
    texts = [made_words(r) for _ in range(200)] + [[]]
    expected = [brute_runs(words, least) for words in texts]
    assert [list(map(tuple, word_runs.periodic_runs(np.array(words), least).tolist())) for words in texts] == expected
    together = word_runs.text_runs([[b"%d" % w for w in words] for words in texts], least)
    assert [list(map(tuple, runs.tolist())) for runs in together] == expected


def test_described_runs_and_collapsed_texts(spark):
    text = "start " + "a b\tc\n" * 10 + "end " + "x " * 40
    rows = [(1, text), (2, None), (3, ""), (4, "only a few words"), (4, " \n"), (None, "x " * 24), (6, "y " * 23)]
    df = spark.createDataFrame([(*row, "clash", 1) for row in rows], "doc_id long, text string, start string, period int")
    found = {(r["doc_id"], r["n_runs"]): r for r in word_runs.describe_runs(df).collect()}
    best = found[1, 2]
    assert (best["start"], best["length"], best["period"], best["exponent_milli"]) == (32, 40, 1, 40000)
    assert best["runs_sha256"] == sha("1,30,3\n32,40,1\n") and best["collapsed_sha256"] == sha("start a b c end x")
    assert found[None, 1]["length"] == 24 and found[2, 0]["start"] is None and found[2, 0]["collapsed_sha256"] == sha("") and len(found) == 6
    left = [r["text"] for r in word_runs.collapse_runs(df).orderBy("doc_id").collect()]
    assert "start a b c end x" in left and None in left
    assert word_runs.describe_runs(df.where("false")).collect() == []
