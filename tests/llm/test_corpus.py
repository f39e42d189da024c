"""Corpus operators against brute force, the tokenizer libraries and known answers, with odd rows among them."""

import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salesmart.llm import (edited_counts, flat_text, language_id, lattice_dedup, license_scan, main_text, mixing, piece_tokens, pivot_search,
                           shingle_join, training_shards)
from salesmart.llm.tables import components

PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
DOCS = "doc_id long, text string, lang string, source string, key string, tokens int"


def made_texts(seed=1, count=60):
    """Made-up texts with near copies, exact copies and odd ones."""
    r = random.Random(seed)
    words = [w + e for w in ("alpha", "Beta", "gamma", "delta", "omega", "kappa", "Sigma") for e in ("", "s", "ed", "ing", "1")]
    texts = [" ".join(r.choice(words) for _ in range(r.choice([2, 5, 40, 120]))) for _ in range(count)]
    for t in list(texts[:20]):
        parts = t.split()
        parts[r.randrange(len(parts))] = "changed"
        texts += ["\t".join(parts), t.upper(), t]
    return [*texts, None, "", "   ", "\n", "é", "word " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 4 else None, "clash", 1) for i, t in enumerate(made_texts())]
    return spark.createDataFrame(rows, DOCS)


def brute_groups(rows):
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if label[a] > label[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a], changed = label[b], True
                elif label[b] > label[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[b], changed = label[a], True
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_shingle_groups_match_brute_force(docs):
    found = {r[0]: (r[1], r[2]) for r in shingle_join.shingle_groups(docs).collect()}
    assert found == brute_groups(docs.select("doc_id", "text").collect())


def test_shingles_are_shuffled_once(docs, monkeypatch):
    plans, keep = [], shingle_join.stored
    monkeypatch.setattr(shingle_join, "stored", lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or keep(df, name))
    shingle_join.shingle_groups(docs)
    assert sum("Generate posexplode" in plan for plan in plans) == 1


def test_documents_that_share_an_id_stay(spark):
    long = " ".join(f"word{i}" for i in range(60))
    rows = [(1, long), (1, "quite another text under the same id"), (2, long + " end"), (2, "a third text of its own"), (3, long), (3, long), (None, long)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[1], rows[3], rows[6]], key=str)


def test_short_texts_of_several_languages_stay(spark, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(PIECES))
    # Made-up sentences: the names occur in all four languages alike.
    words = {"en": "the house and with water", "de": "der haus und mit wasser", "es": "la casa y con agua", "fr": "le maison et avec eau"}
    rows = [(10 * i + n, f"{text} paris menu " * 20, lang) for i, (lang, text) in enumerate(words.items()) for n in range(10)]
    rows += [(100, "Paris.", None), (101, "Menu", None), (102, "xqzjv kqxwz zzxqj vvkxq", None), (103, "12 !", None)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert {r["doc_id"] for r in kept.collect() if r["doc_id"] >= 100} == {100, 101}


def test_components_follow_long_chains(spark):
    order = random.Random(2).sample(range(200), 200)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(500, 501)], "a long, b long")
    found = dict(components(links).collect())
    assert {found[i] for i in range(200)} == {0} and found[501] == 500 and len(found) == 202


def test_pieces_match_the_library_and_round_trip(spark, docs):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    r = random.Random(3)
    parts = ["How", "re", "act", " ", "  ", "▁", "é", "你好", "😀", "\n", "\x00", "<s>", "1234", "ing", "a"]
    texts = ["", None, " " * 40 + "x", "aaaaaaaaa", *("".join(r.choice(parts) for _ in range(r.randrange(40))) for _ in range(500))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ids = piece_tokens.encode_texts(df, PIECES)
    assert {k: list(v) for k, v in ids.collect()} == {i: library.encode(t or "", add_eos=True) for i, t in enumerate(texts)}
    assert dict(piece_tokens.decode_ids(ids, PIECES).collect()) == {i: (t or "").replace("▁", " ") for i, t in enumerate(texts)}
    assert piece_tokens.round_trip_digests(docs, PIECES).count() == docs.count()


def test_languages_are_told_apart_on_held_out_texts(spark):
    r = random.Random(4)
    # Made-up labelled sentences from two small word lists.
    words = {"en": "the house and of with water they have been through morning".split(), "de": "der haus und von mit wasser sie haben gewesen durch morgen".split()}
    rows = [(i, " ".join(r.choice(words[lang]) for _ in range(12)), lang) for i in range(200) for lang in [r.choice(["en", "de"])]]
    rows += [(900, None, "en"), (901, "123 !?", "de"), (902, "the water", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    model = language_id.train(df.where(~language_id.is_held_out()), PIECES)
    found = {x["doc_id"]: x for x in language_id.predict(df, model).collect()}
    assert all(found[i]["lang_pred"] == lang and 0.5 <= found[i]["score"] <= 1 for i, _, lang in rows[:200])
    assert [(found[i]["lang_pred"], found[i]["score"]) for i in (900, 901)] == [("und", 0.0)] * 2 and found[902]["lang_pred"] == "en"


def test_long_runs_of_foreign_letters_keep_the_language(spark):
    r = random.Random(8)
    # Made-up labelled sentences; some quote a long run of letters that neither language uses.
    words = {"en": "the house and of with water they have been through morning".split(), "de": "der haus und von mit wasser sie haben gewesen durch morgen".split()}
    rows = [(i, " ".join(r.choice(words[lang]) for _ in range(12)) + (" " + "ꙮ" * 56 if i % 10 < 2 else ""), lang) for i in range(100) for lang in [["en", "de"][i % 2]]]
    rows += [(200, "they have been through the house " + "天地玄黃宇宙洪荒" * 7, "en"), (201, "sie haben durch das haus " + "天地玄黃宇宙洪荒" * 7, "de")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.predict(df, language_id.train(df.where("doc_id < 200"), PIECES)).collect()
    assert all(x["lang_pred"] == x["lang"] and 0.9 < x["score"] <= 1 for x in found)


def test_languages_are_learned_from_texts_without_an_id(spark):
    # Made-up labelled sentences.
    rows = [(None, f"the house and water {'of ' * i}", "en") for i in range(30)] + [(i, f"der haus und wasser {'von ' * i}", "de") for i in range(30)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), PIECES, rows_per_language=20)
    assert model.languages == ["de", "en"]


def test_all_segmentations_are_summed():
    vocabulary = language_id.Vocabulary(PIECES)
    chance = np.random.default_rng(1).random((len(vocabulary.pieces) + 1, 1))
    chance[-1] = language_id.UNKNOWN_LETTER
    known = dict(zip(vocabulary.pieces, chance[:, 0]))

    def total(word):
        return 1.0 if not word else sum(known.get(word[:n], language_id.UNKNOWN_LETTER if n == 1 else 0) * total(word[n:]) for n in range(1, len(word) + 1))

    for word in ("nation", "the", "ñandu"):
        codes = np.frombuffer(word.encode("utf-32-le"), np.uint32)
        x = language_id.lattice(vocabulary, codes, np.array([0]), np.array([len(word)]))
        assert np.exp(language_id.forward(x, np.log(chance))[x.last[0], 0]) == pytest.approx(total("▁" + word))
        assert np.exp(language_id.backward(x, np.log(chance))[x.first[0], 0]) == pytest.approx(total("▁" + word))


def test_mix_meets_its_targets(docs):
    rows = mixing.mix_sources(docs, [5, 2, 1]).join(docs.select("doc_id", "source"), "doc_id").collect()
    again = {r["doc_id"]: r["taken"] for r in mixing.mix_sources(docs.repartition(5), [5, 2, 1]).collect()}
    assert len(rows) == docs.count() and again == {r["doc_id"]: r["taken"] for r in rows}
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 0.02 * own[0]["target"] + 5


def test_equal_sizes_reach_the_target_by_a_cutoff(spark):
    # One source whose documents all have the same size, beside one that a single huge document fills up.
    rows = [(i, f"w{i} b c", "a") for i in range(900)] + [(1000 + i, f"w{i}", "b") for i in range(400)] + [(2000, "big " * 700, "b")]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), [1, 2]).collect()
    for low, high in ((0, 1000), (1000, 2001)):
        own = [r for r in found if low <= r["doc_id"] < high]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 3


def test_documents_that_share_an_id_are_mixed_on_their_own(spark):
    # Made-up documents: all of one source have the same id, those of another none.
    rows = [(7 if i % 2 else None, f"text number {i}", "ab"[i % 2], "clash") for i in range(400)] + [(1, None, None, None), (2, "", "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string")
    taken = corpus_pipeline.mix_to_weights(spark, docs, "")
    texts = [r["text"] for r in taken.collect()]
    assert taken.columns == docs.columns and len(texts) == 600 and {texts.count(t) for t in texts} <= {1, 2}
    shares = mixing.mix_sources(docs, [5, 2, 1]).groupBy("target").agg(F.sum("taken").alias("taken")).collect()
    assert all(abs(r["taken"] - r["target"]) <= 3 for r in shares)


def test_targets_reshare_what_exceeds_a_source():
    targets = mixing.word_targets({"a": 10, "b": 100, None: 100}, [5, 2, 1], 1.5, 2)
    assert targets["a"] == 20
    assert sum(targets.values()) == pytest.approx(315) and targets["b"] <= 200 and targets[None] <= 200


def test_vector_links_and_search_match_brute_force(spark):
    r = np.random.default_rng(5)
    base = r.normal(size=(40, 64))
    x = np.concatenate([base, base[:20] + 0.1 * r.normal(size=(20, 64)), base[:5], base[:3] * 2]).astype(np.float32)
    rows = [(i, v.tolist(), i % 2 if i < 50 else 0) for i, v in enumerate(x)]
    rows += [(900, None, 1), (901, [0.0] * 64, 1), (902, [float("nan")] * 64, 1), (903, x[0].tolist(), None), (904, [], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    label = np.array([row[2] for row in rows[:len(x)]])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    found = {v["vec_id"]: v for v in lattice_dedup.near_duplicate_vectors(df).collect()}
    assert [found[i]["n_links"] for i in range(len(x))] == (near.sum(axis=1) - 1).tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(900, 905))

    whole = {i: np.floor(256 * np.array(v, float)) for i, v, _ in rows if v and np.isfinite(v).all()}
    best = {(q, n + 1): (i, int(-s)) for q in whole if q % 10 == 0 for n, (s, i) in enumerate(sorted((-(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5])}
    got = pivot_search.top_scores(df, F.col("vec_id") % 10 == 0).collect()
    assert {(g["query_id"], g["rank"]): (g["vec_id"], g["score"]) for g in got} == best


def test_lattice_points_are_nearest():
    x = np.random.default_rng(6).normal(size=(50, 8)) * 2
    own = lattice_dedup.nearest_point(x)
    around = own[:, None, :] + lattice_dedup._shortest()
    assert (((x - own) ** 2).sum(axis=1)[:, None] <= ((x[:, None] - around) ** 2).sum(axis=2) + 1e-9).all()


def test_main_text_of_a_page(spark):
    html = ("<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href='/'>Home</a></li><li><a href='/b'>Shop now</a></li></ul></nav>"
            "<div class='ad'>Buy this.</div><article><h1>A  title &amp; more</h1><p>First <b>paragraph</b> of the text, with many words in it.<br><p>Second\n one, also of some length.</p>"
            "</article><div class='comments'><p>Nice!</p></div><footer>&copy; 2020 Some company</footer></body></html>")
    open_heads = [html.replace("</head>", ""), html.replace("</head><body>", "")]
    pages = [(1, "u", html), (2, "u", None), (3, "u", ""), (4, None, "<<p>& <div"), *((5 + i, "u", h) for i, h in enumerate(open_heads))]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages, trees=main_text.fit_trees(spark, pages=400, trees=10)).collect()}
    assert found[1] == "A title & more\nFirst paragraph of the text, with many words in it.\nSecond one, also of some length."
    assert found[2] == found[3] == "" and len(found) == 6
    assert found[5] == found[6] == found[1]


def test_text_ends_an_open_head():
    page = main_text.Page("<head><title>T</title>\n<noscript><img></noscript> Some text<p>More</p>")
    assert {page.tags[at] for at, data in page.pieces if data.strip() and data != "T"} == {"html", "p"}
    assert page.parents[page.tags.index("p")] == 0 and page.tags[page.parents[page.tags.index("noscript")]] == "head"


@pytest.mark.parametrize("markup, text", [
    ("<![foo[x]]>", ""), ("<![ ", ""), ("<![endif]-->", ""), ("<!--[if !IE]>-->", ""), ("<!-->", ""), ("<!DOCTYPE x [<!ENTITY a>", ""), ("<?php x ?>", ""), ("<!-- never closed", None)])
def test_broken_markup_leaves_no_trace(markup, text):
    page = main_text.Page(f"<p>One.</p>{markup}<p>Two.</p>")
    assert [data for at, data in page.pieces if data.strip()] == (["One."] if text is None else ["One.", "Two."])


def test_unclosed_and_unmatched_tags_take_linear_time(spark):
    pages = [("<span>x" * 100_000,), ("<b>" + "</i>x" * 100_000,), ("<div>x" * 100_000,), ("<p>x<b>" * 50_000,), ("<" * 100_000,), ("<!-" * 100_000,)]
    start = time.monotonic()
    for (html,) in pages:
        page = main_text.Page(html)
        assert len(page.features()[0]) <= 100_001
    assert time.monotonic() - start < 60
    df = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_text.extract_main_text(df, trees=[(1.0, np.zeros((1, 5)))]).collect() == []


def test_training_shards_hold_every_token_once(spark, docs):
    rows = training_shards.write_training_shards(docs, RANKS, length=64, per_shard=50).orderBy("slot").collect()
    with open(RANKS, "rb") as file:
        encoding = training_shards.ByteEncoding(file.read())
    texts = [t or "" for _, t in docs.select("doc_id", "text").collect()]
    assert [r["slot"] for r in rows] == list(range(len(rows)))
    written = []
    for r in rows:
        with open(r["path"], "rb") as file:
            file.seek(r["position"] * 128)
            written += np.frombuffer(file.read(128), np.uint16)[:r["n_tokens"]].tolist()
    expected = [i for t in texts for i in [*encoding.encode(t), encoding.end]]
    assert sorted(written) == sorted(expected)
    assert {i for r in rows for i in r["doc_ids"]} == set(range(len(texts)))


@pytest.mark.parametrize("count", [1, 2, 7, 1000])
def test_slots_are_a_permutation(count):
    slots = training_shards.training_slots(np.arange(count), count, 9)
    assert sorted(slots) == list(range(count)) and (count < 100 or list(slots) != sorted(slots))


def test_white_space_of_any_length_is_encoded(spark):
    with open(RANKS, "rb") as file:
        encoding = training_shards.ByteEncoding(file.read())
    for spaces in (" " * 150_000, "\n " * 75_000):
        for text in (f"a b{spaces}", f"{spaces}c", f"a{spaces}b c{spaces}\u00e9"):
            assert encoding.encode(text) == encoding._texts.encode_ordinary(text)
    texts = ["one" + " " * 1_200_000 + "two", "\n" * 1_200_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = {r["doc_id"]: r for r in edited_counts.count_edited(df, RANKS, edited_counts.replacements(F.col("text"), "two", "2")).collect()}
    assert [counts[i]["n_tokens"] for i in (0, 1)] == [len(encoding.encode(t)) for t in texts] and counts[0]["n_edits"] == 1
    written = training_shards.write_training_shards(df, RANKS).agg(F.sum("n_tokens")).first()[0]
    assert written == sum(len(encoding.encode(t)) + 1 for t in texts)


def test_edited_counts_equal_a_full_count(spark):
    with open(RANKS, "rb") as file:
        counter = edited_counts.TokenCounter(file.read())
    r, parts = random.Random(7), ["a", "word", " ", "  ", "\n", "12", "é", ".", "'s", "😀", " the"]
    for _ in range(300):
        tree = edited_counts.CountTree("".join(r.choice(parts) for _ in range(r.choice([0, 5, 300]))), counter)
        for _ in range(4):
            a = r.randint(0, len(tree.text))
            tree.edit(a, min(len(tree.text), a + r.choice([0, 2, 50])), "".join(r.choice(parts) for _ in range(r.choice([0, 1, 90]))))
            assert tree.tokens[1] == edited_counts.CountTree(tree.text, counter).tokens[1] and tree.chars[1] == len(tree.text)
    # A made-up address, to be hidden.
    df = spark.createDataFrame([(1, "😀 write to joe@example.org, or ann@example.org"), (2, None), (3, "")], "doc_id long, text string")
    hidden = edited_counts.replacements(F.col("text"), r"\w+@[\w.]+\w", "<hidden>")
    found = {x["doc_id"]: x for x in edited_counts.count_edited(df, RANKS, hidden).collect()}
    assert found[1]["n_edits"] == 2 and found[1]["n_tokens_edited"] == edited_counts.CountTree("😀 write to <hidden>, or <hidden>", counter).tokens[1]
    assert found[2]["n_tokens_edited"] == found[3]["n_tokens"] == 0


def test_licenses_are_found_over_several_lines(spark):
    long = next(t for n, t in license_scan.read_templates() if n == "MIT" and len(t) > 600).split()
    wrapped = "\n".join(" ".join(long[i:i + 9]) for i in range(0, len(long), 9))
    rows = [(1, f"Intro.\n{wrapped}\nint main() {{}}"), (2, "About bees.\nReleased under the MIT license\nMore."), (3, "The license of the driver was released."), (4, None), (5, "")]
    found = {r["doc_id"]: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i]["licenses"] for i in (1, 2, 3, 4, 5)] == [["MIT"], ["MIT"], [], [], []]
    assert (found[1]["matches"][0]["first_line"], found[2]["matches"][0]["first_line"]) == (2, 2)


def test_each_license_text_gets_its_own_identifier(spark):
    templates = license_scan.read_templates()
    assert {"GPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "BSD-3-Clause", "CC-BY-ND-4.0", "CC-BY-NC-SA-4.0", "CC-BY-NC-ND-3.0"} <= {n for n, _ in templates}
    texts = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(templates)], "doc_id long, text string")
    found = {r["doc_id"]: r["licenses"] for r in license_scan.scan_licenses(texts).collect()}
    assert [found[i] for i in range(len(templates))] == [[n] for n, _ in templates]


def test_licenses_are_found_inside_longer_lines(spark):
    texts = dict(license_scan.read_templates())
    # Made-up paragraphs around the statements.
    before, after = "The parser reads one file after another and keeps a list of names. ", " Questions go to the mailing list, where most people answer within a few days."
    rows = [(1, before + "Released under the MIT License." + after), (2, before * 9 + texts["GPL-2.0"] + after * 9),
            (3, f"{before}Released under the MIT License. Licensed under CC BY-SA 4.0.{after}"), (4, before + after),
            (5, before + next(t for n, t in license_scan.read_templates() if n == "BSD-3-Clause").replace("the copyright holder", "Example Company Inc.") + after)]
    found = {r["doc_id"]: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()}
    assert [found[i]["licenses"] for i in range(1, 6)] == [["MIT"], ["GPL-2.0"], ["CC-BY-SA-4.0", "MIT"], [], ["BSD-3-Clause"]]
    assert [(m["first_line"], m["last_line"], m["dice"]) for m in found[3]["matches"]] == [(1, 1, 1.0)] * 2


def test_equal_spans_have_equal_hashes():
    values = np.array([5, 6, 7, 5, 6, 7, 5, 6], np.uint64)
    hashes = flat_text.span_hashes(values, np.array([0, 3, 0, 6]), np.array([3, 6, 2, 8]))
    assert hashes[0] == hashes[1] and hashes[2] == hashes[3] and hashes[0] != hashes[2]


def test_operators_take_empty_tables(spark, docs):
    none = docs.where("false")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    model = language_id.train(none, PIECES)
    for result in (shingle_join.shingle_groups(none), mixing.mix_sources(none, [1]), piece_tokens.encode_texts(none, PIECES), language_id.predict(none, model),
                   lattice_dedup.near_duplicate_vectors(vectors), pivot_search.top_scores(vectors, F.lit(True)), license_scan.scan_licenses(none),
                   training_shards.write_training_shards(none, RANKS)):
        assert result.count() == 0
