"""Corpus operators on small made-up rows, odd ones included."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlab.llm import decontaminate, html_text, language, licenses, metric_tree, mixing, preferences, sharding, tokens
from eventlab.session import work_folder

DOCS = "doc_id long, text string, shard string, copies int"


def test_shards_are_even_and_their_places_have_no_gaps(spark):
    rows = [(i, "é" * (i * 37 % 900), None, 1) for i in range(3000)] + [(None, None, None, 1), (5, "", None, 1), (5, "", None, 1)]
    docs = spark.createDataFrame(rows, DOCS)
    found = sharding.shard_index(docs, 7, work_folder(spark, "map")).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == len(rows) and len(sizes) == 7 and sizes.max() < 1.02 * sizes.min()
    assert all(sorted(places) == list(range(len(places))) for _, places in found.groupby("shard")["slot"])
    text = found[found.doc_id == 10].iloc[0]
    assert text.text_crc32 == zlib.crc32(("é" * 370).encode()) and text["size"] == 740 + 16
    dealt = sharding.shard_records(docs, 7, work_folder(spark, "map"))
    assert dealt.columns == ["doc_id", "text", "copies", "shard"] or set(dealt.columns) == set(docs.columns)
    assert dealt.count() == len(rows)
    assert sharding.shard_index(docs.limit(0), 7, work_folder(spark, "map")).count() == 0


def test_a_further_shard_moves_few_slots(spark):
    sizes = spark.range(500).select(F.col("id").cast("int").alias("virtual_slot"), (F.col("id") % 9 + 50).alias("bytes"), F.lit(1).alias("rows"))
    first = sharding.edit_slot_map(sizes, 9)
    store = work_folder(spark, "map")
    sharding.store_slot_map(first, store, 1)
    sharding.store_slot_map(sharding.edit_slot_map(sizes, 10, sharding.load_slot_map(spark, store)), store, 2)
    old, new = (sharding.load_slot_map(spark, store, v).toPandas().set_index("virtual_slot") for v in (1, 2))
    moved = (old.shard != new.shard.reindex(old.index)).mean()
    loads = new.groupby("shard").bytes.sum()
    assert moved < 0.15 and len(loads) == 10 and loads.max() < 1.1 * loads.min()


def test_items_are_found_exactly_where_enough_of_them_is(spark):
    item = [f"w{i}" for i in range(40)]
    texts = ["x y z " * 500 + " ".join(item) + " tail" * 900, " ".join(item[:20]), " ".join(item[:34]), "W0, w1; " + " ".join(item[2:]), None, "", "short item", "w1 w2"]
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)], DOCS)
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "short item"), (4, "")], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id) for r in decontaminate.find_test_items(docs, items).collect())
    assert found == [(0, 1), (2, 1), (3, 1), (6, 3)]
    clean = decontaminate.without_test_items(docs, items)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {1, 4, 5, 7}
    assert decontaminate.find_test_items(docs, items.limit(0)).count() == 0


def test_short_items_are_found_inside_texts(spark):
    texts = ["Say: why is it so? " * 300, "it is so", "so", "so it", None, "why, is", "is it why so it is"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = [(1, "Why is it so?"), (2, "it so"), (3, "so"), (4, "so it"), (4, "so it"), (5, "never seen")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = [decontaminate._words(t).tolist() for t in texts]
    inside = lambda own, text: any(text[i : i + len(own)] == own for i in range(len(text) - len(own) + 1))
    expected = sorted((d, i) for d, text in enumerate(words) for i, item in items if inside(decontaminate._words(item).tolist(), text))
    found = decontaminate.find_test_items(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == expected and (0, 1) in expected and (6, 4) in expected
    assert {r.doc_id for r in decontaminate.without_test_items(docs, benchmark).collect()} == {1, 4, 5, 6}


def test_languages_of_plain_mixed_and_odd_texts(spark):
    english, german = "the cat sat on the mat and then went home ", "der hund lief durch den wald und schlief dann ein "
    rows = [(english * 5, "en"), (german * 5, "de"), (None, "de"), ("text", None)]
    names, model = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert names == ["de", "en"]
    assert language.detect(english, names, model)[0] == "en" and language.detect(german, names, model)[0] == "de"
    main, share, both = language.detect(english * 6 + german * 4, names, model)
    assert main == "en" and 0.5 < share < 0.75 and set(both) == {"en", "de"}
    docs = spark.createDataFrame([(1, None, "s", 1), (2, "12 -- 3", "s", 1), (3, english, "s", 1)], DOCS)
    found = {r.doc_id: r.lang_pred for r in language.detect_languages(docs, names, model).collect()}
    assert found == {1: "und", 2: "und", 3: "en"}
    assert [r.doc_id for r in language.with_known_language(docs, names, model).collect()] == [3]
    assert language.detect(english, [], np.empty((0, language.BUCKETS)))[0] == "und"


def test_held_out_languages(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = language.learn_languages(docs.where("doc_id % 3 <> 1"))
    found = language.detect_languages(docs.where("doc_id % 3 = 1"), *model)
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()


def test_rates_bring_the_domains_to_their_targets(spark):
    rows = [(i, ("spam offer " if i % 4 == 0 else "calm prose ") + f"word{i} text " * 9, None, 1) for i in range(400)] + [(None, None, None, 1), (900, "", None, 1)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, "bad" if i % 4 == 0 else "good") for i in range(0, 400, 3)], "doc_id long, domain string")
    targets = {"good": 0.9, "bad": 0.1}
    rates = mixing.fit_rates(docs, labels, targets).toPandas()
    tokens_used = (rates.rate * rates.n_tokens).to_numpy()
    shares = (np.stack(rates.posteriors) * tokens_used[:, None]).sum(axis=0) / rates.n_tokens.sum()
    assert len(rates) == len(rows) and (rates.rate >= 0).all() and np.allclose(shares, [0.9, 0.1], atol=0.005)
    mixed = mixing.mix(docs, labels, targets)
    assert mixed.columns == docs.columns and 330 < mixed.count() < 470
    assert mixing.fit_rates(docs.limit(0), labels, targets).count() == 0
    assert (rates.target_miss <= mixing.TOLERANCE).all()


def test_targets_out_of_reach_end_the_fit_and_are_told(spark):
    docs = spark.createDataFrame([(1, "calm prose"), (2, "calm prose too"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, "good"), (2, "good")], "doc_id long, domain string")
    rates = mixing.fit_rates(docs, labels, {"good": 0.2, "bad": 0.8}).toPandas()
    assert len(rates) == 3 and rates.target_miss.min() > 0.1 and (rates.rate >= 0).all()


def test_harmless_documents_are_not_taken_for_toxic_ones(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").otherwise("poor")
    labels = labels.select("doc_id", domain.alias("domain"))
    model = mixing.learn_domains(docs, labels.where("doc_id % 2 = 0"), ["good", "poor", "toxic"])
    held_out = docs.join(labels.where("doc_id % 2 = 1"), "doc_id")
    found = held_out.select("domain", mixing.domain_scores(*model)["posteriors"][2].alias("toxic")).toPandas()
    taken = (found.toxic > 0.5).groupby(found.domain).mean()
    assert taken["good"] < 0.01 and taken["poor"] < 0.03 and taken["toxic"] > 0.6


def test_page_text_is_the_article(spark):
    page = """<html><head><title>T</title><body><div id=cookie-notice>We use cookies</div><nav><a href=1>Home</a></nav>
      <article><header><h1>Head &amp; line</h1></header><p>One <a href=x>link</a>   two<p>Short.<aside>See also</aside></article>
      <section class="comments"><p>Great post, I liked it very much.</p></section><script>var a = "<p>";</script><footer>c</footer>"""
    pages = spark.createDataFrame([(1, page, "old"), (2, None, ""), (3, "", ""), (4, "<p>cut <b", "")], "page_id long, html string, text string")
    found = {r.page_id: r.text for r in html_text.extract_main_text(pages).collect()}
    assert found[1] == "Head & line\nOne link two\nShort." and found[2] == found[3] == ""


@pytest.mark.parametrize("wrapper", ["content-sidebar-wrap", "has-sidebar", "no-sidebar", "elementor-widget-container", "page"])
def test_articles_in_wrappers_and_outside_article_elements(wrapper):
    long, short = "plain words of a long story " * 15, "It was late."
    story = f"<div class=entry-header><h1>Headline</h1></div><p>{long}<p>{short}<p>{long}"
    expected = "\n".join((long.strip(), short, long.strip()))
    menu = "<div class=menu><p>Read our other pages</div>"
    assert html_text.main_text(f"<body>{menu}<div class={wrapper}><article>{story}</article></div>") == f"Headline\n{expected}"
    assert expected in (found := html_text.main_text(f"<body>{menu}<div class={wrapper}>{story}</div>")) and "other pages" not in found
    assert expected in html_text.main_text(f"<body><div class={wrapper}>{story}</div><hr><article><p>A teaser.</article>")


@pytest.mark.parametrize("equal", [False, True])
def test_nearest_vectors_equal_those_of_all_pairs(spark, equal):
    r = np.random.default_rng(3)
    vectors = np.ones((900, 6), int) if equal else r.integers(-50, 50, (900, 6)) * r.integers(1, 5, (900, 1))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(7000, [1, 2])], "vec_id long, vector array<long>")
    found = metric_tree.top_matches(rows, rows.where("vec_id % 50 = 0"), 5).toPandas()
    ids = np.arange(len(vectors))
    for i in range(0, 900, 50):
        scores = vectors @ vectors[i]
        best = [j for j in np.lexsort((ids, -scores)) if j != i][:5]
        own = found[found.query_id == i].sort_values("rank")
        assert own.vec_id.tolist() == best and own.score.tolist() == scores[best].tolist()
    assert not (found.query_id == 7000).any()


def test_common_turns_are_the_prompt(spark):
    talk = [(0, "user", "Hi"), (1, "assistant", "Hello"), (2, "user", "Why?")]
    rows = [(1, side, *t) for side in ("chosen", "rejected") for t in talk]
    rows += [(1, "chosen", 3, "assistant", "Because."), (1, "chosen", 3, "assistant", "Because."), (1, "rejected", 3, "assistant", None)]
    rows += [(2, "chosen", 0, "user", "Alone"), (3, "chosen", None, None, None), (3, "rejected", None, None, None)]
    turns = spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string")
    found = {r.pair_id: r for r in preferences.preference_examples(turns).collect()}
    assert found[1].prompt == "<|user|>\nHi\n<|assistant|>\nHello\n<|user|>\nWhy?\n"
    assert [found[1].chosen[s.start : s.end] for s in found[1].chosen_spans] == ["Because.\n"]
    assert found[1].rejected == "<|assistant|>\n\n" and found[2].prompt == "" and found[3].chosen == ""


def test_licences_are_found_and_inherited(spark):
    rows = [
        ("a/LICENSE", "The MIT License\nReleased under the MIT License.", 1), ("a/b/c.py", "code", 1), ("a/b/d.py", "x\nLicensed under the Apache License, Version 2.0.\ny", 1),
        ("e.py", "the license of this is under discussion, version two is here", 1), ("a/b/LICENSE.txt", "All rights reserved.", 1), ("f/g.py", None, 1), (None, "text", 1),
    ]
    found = {r.path: (r.licence, r.origin) for r in licenses.scan_licences(spark.createDataFrame(rows, "path string, text string, score int")).collect()}
    assert found["a/LICENSE"] == ("MIT", "a/LICENSE") and found["a/b/c.py"] == ("proprietary", "a/b/LICENSE.txt")
    assert found["a/b/d.py"] == ("Apache-2.0", "a/b/d.py") and found["e.py"] == found["f/g.py"] == found[None] == (None, None)


def test_declared_identifiers_are_read(spark):
    rows = [
        ("a/x.c", "// SPDX-License-Identifier: MIT\nint x;"), ("a/y.py", "# Copyright A. Name. All rights reserved.\n# SPDX-License-Identifier: GPL-2.0-or-later\n"),
        ("a/z.rs", "/* SPDX-License-Identifier: (MIT OR Apache-2.0) */"), ("a/LICENSE", "Released under the ISC License."),
        ("a/own.h", "SPDX-License-Identifier: Zlib"), ("a/none.h", "SPDX-License-Identifier: \nint y;"),
    ]
    found = {r.path: r.licence for r in licenses.scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {"a/x.c": "MIT", "a/y.py": "GPL-2.0", "a/z.rs": "MIT OR Apache-2.0", "a/LICENSE": "ISC", "a/own.h": "Zlib", "a/none.h": "ISC"}


def test_whole_headers_and_licence_files_tell_near_relatives_apart(spark):
    texts = {f"{i}/{name}": text for i, (name, text, full) in enumerate(licenses._templates()) if full}
    gpl = licenses.GNU_HEADER.format(name="", version="2", what="program")
    rows = [(f"{name}/LICENSE", f"Copyright (c) 2020 A. Name\nAll rights reserved.\n\n{text}") for name, text in texts.items()]
    rows += [("p/a.py", "# Copyright A. Name\n" + "".join(f"# {line}\n" for line in gpl.splitlines()) + "import os\n"), ("p/b.c", f"/* {gpl}\n*/\nint x;")]
    rows += [("LICENSE", "Released under the MIT License."), ("other/COPYING", "Do what seems right to you."), ("other/c.py", "x = 1"), ("d/e.py", "x = 1")]
    found = {r.path: (r.licence, r.origin) for r in licenses.scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {name: found[f"{name}/LICENSE"][0] for name in texts} == {name: name.split("/")[1] for name in texts}
    assert found["p/a.py"][0] == found["p/b.c"][0] == "GPL-2.0"
    assert found["other/c.py"] == (None, None) and found["d/e.py"] == ("MIT", "LICENSE")


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_librarys(spark, file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    texts = [None, "", "Hello  world", " a\n\n  b \t c", "x\x1c y   z", "<|endoftext|> and <|endoftext|>", "don't stop" * 400, "Hello  world"]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], DOCS)
    if file.endswith(".json"):
        from tokenizers import Tokenizer
        own = Tokenizer.from_file(path)
        expected = [len(own.encode(t or "", add_special_tokens=False).ids) for t in texts]
    else:
        from sentencepiece import SentencePieceProcessor
        expected = [len(x) for x in SentencePieceProcessor(model_file=path).encode([t or "" for t in texts])]
    cache = work_folder(spark, "counts")
    for _ in range(2):
        found = {r.doc_id: r.n_tokens for r in tokens.count_tokens(docs, path, cache).collect()}
        assert [found[i] for i in range(len(texts))] == expected
        assert tokens.read_cache(spark, cache).count() == 6  # one for each distinct text, and none anew


@pytest.mark.parametrize("page", [
    "<body><article><p>{story}</p><div class='comments'><p>{other}</p></div></article>",
    "<body><article><p>{story}</p></article><div id='comments'><p>{other}</p><p>{other}</p></div>",
    "<body><article><p>{story}</p></article><ol class='comment-list'><li><article class='comment-body'><p>{other}</p></article></ol>",
    "<body><article><p>{story}</p><div class='advert'>{other}</div></article>",
    "<body><div class='cookie-notice'><p>{other}</p></div><div><p>{story}</p></div>",
    "<html><head><title>{other}</title><meta charset=utf8><p>{story}</p>",
    "<title>{other}</title><p>{story}</p>",
    "<body><div class='content-sidebar-wrap has-comments'><article><p>{story}</p></article></div>",
])
def test_long_comments_adverts_and_notices_are_no_story(page):
    story, other = " ".join(["story"] * 80), " ".join(["other"] * 80)
    assert html_text.main_text(page.format(story=story, other=other)) == story


def test_digits_and_signs_are_no_letters():
    model = np.log(np.full((1, language.BUCKETS), 1 / language.BUCKETS))
    assert [language.detect(t, ["en"], model)[0] for t in ("½ ² 12 ①", "ª", "x½")] == ["und", "en", "en"]


def test_words_without_spaces_are_counted_but_not_remembered(spark):
    texts = ["字" * 5000 + " end", "x" * 300, "a b", "字" * 5000 + " end"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    expected = [len(Tokenizer.from_file(path).encode(t, add_special_tokens=False)) for t in texts]
    found = tokens.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, work_folder(spark, "counts"))
    assert [r.n_tokens for r in found.orderBy("doc_id").collect()] == expected
