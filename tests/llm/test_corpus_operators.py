"""Language identification, near copies, token files, placement, mixing and page texts. All texts are made up for the tests."""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from runwatch.llm import graph, language, mixing, ngram_join, pages, placement, token_files
from runwatch.llm.jobs import tokenizer_file


def test_language_on_held_out_documents(documents):
    model = language.fit(documents.filter(~language.held_out(F.col("doc_id"))))
    test = documents.filter(language.held_out(F.col("doc_id")))
    right = language.predict(test, model).join(test, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.98
    assert test.filter(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 != 2).isEmpty()


def test_unknown_words_back_off_to_shorter_runs(spark):
    texts = [(1, "strength length width", "en"), (2, "strength length width", "en"), (3, "gleichheit freiheit", "de"), (4, "gleichheit freiheit", "de")]
    model = language.fit(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    asked = [(1, "klugheit"), (2, "tenth"), (3, "freiheit STRENGTH freiheit"), (4, "123 ..."), (5, None), (6, "th")]
    found = {r["doc_id"]: r for r in language.predict(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert [found[i]["lang_pred"] for i in range(1, 7)] == ["de", "en", "de", "und", "und", "en"]
    assert found[4]["score"] == 0 and all(0 <= r["score"] <= 1 for r in found.values())


def test_a_small_language_keeps_its_words(spark):
    big = [(i, " ".join(f"wort{chr(97 + i % 26)}{chr(97 + j)}" for j in range(20)), "big") for i in range(200)]
    model = language.fit(spark.createDataFrame([*big, (999, "mare tanta luce", "small")], "doc_id long, text string, lang string"), entries=50)
    texts = spark.createDataFrame([(1, "tanta mare"), (2, "wortaa wortbb")], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in language.predict(texts, model).collect()} == {1: "small", 2: "big"}


def test_language_of_odd_rows(odd, empty):
    assert language.predict(odd, language.fit(odd)).count() == 9
    assert {r["lang_pred"] for r in language.predict(odd, language.fit(empty)).collect()} == {"und"}


def brute_components(texts, size, percent):
    sets, parent = {}, {i: i for i in texts}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j : j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in texts:
        for j in texts:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), root(i)) for i in texts}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_similar_documents_match_all_pairs(spark, documents, size, percent):
    rng = np.random.default_rng(size)
    texts = {r["doc_id"]: r["text"] for r in documents.select("doc_id", "text").limit(120).collect()}
    base = [f"w{i}" for i in range(140)]
    for i in range(90):  # a crowd of near copies, and copies of those
        source = texts[10_000 + int(rng.integers(i))].split() if i % 3 == 2 else base
        texts[10_000 + i] = " ".join(f"v{rng.integers(9999)}" if rng.random() < rng.choice([0, 0.005, 0.02, 0.05]) else w for w in source)
    for i in range(40):  # short texts that differ in a word
        texts[20_000 + i] = " ".join(base[: 4 + i % 20] + [f"end{i % 3}"] * (i % 2))
    texts |= {30_000: None, 30_001: "", 30_002: " ", 30_003: "one", 30_004: "ONE", 30_005: "one two"}
    found = ngram_join.similar_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), size, percent)
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == brute_components(texts, size, percent)


def test_similar_documents_in_odd_rows(odd, empty):
    found = ngram_join.similar_documents(odd).collect()
    assert len(found) == 9 and all(r["component_id"] == r["doc_id"] for r in found)
    assert ngram_join.similar_documents(empty).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = {r["node"]: r["component"] for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}


@pytest.mark.parametrize("ends", [[], [0], [1], [0, 0, 0], [5, 5, 9], [1, 2, 3, 4], [10**9], list(range(0, 99_999, 7)), [3] * 50 + [10**12]])
def test_bounds_round_trip(ends):
    code = token_files.pack_bounds(np.array(ends, np.int64))
    bounds = token_files.Bounds(code)
    assert bounds.all().tolist() == ends
    assert [bounds.select(i) for i in range(0, len(ends), max(1, len(ends) // 20))] == ends[:: max(1, len(ends) // 20)]


def test_bounds_take_little_space():
    ends = np.cumsum(np.random.default_rng(0).integers(1, 2000, 10_000))
    assert 8 * len(token_files.pack_bounds(ends)) < 13 * len(ends)


def test_token_files_hold_the_tokenizers_ids(spark, documents, scratch):
    from tokenizers import Tokenizer

    odd = ["a  b   c", "\n\n x \t y\n", "it's  we'll  \tb", "a  b\x1c c", "", None, " ", "x\r\n  y", "<|endoftext|> tail", "é́ 漢字 🙂 ok"]
    docs = documents.unionByName(spark.createDataFrame([(10_000 + i, t, None, "s", 0) for i, t in enumerate(odd)], documents.schema))
    found = token_files.tokenise(docs.repartition(5), tokenizer_file(), path=f"{scratch}/tokens").orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(tokenizer_file()), 0
    for row, r in zip(docs.orderBy("doc_id").collect(), found, strict=True):
        ids = np.array([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(r) == (row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())), row["text"]
        start += len(ids)


def test_token_files_of_odd_rows(odd, empty):
    found = token_files.tokenise(odd, tokenizer_file()).collect()
    assert Counter(r["doc_id"] for r in found) == {1: 2, 2: 1, 3: 1, None: 1, 4: 1, 5: 1, 6: 1, 7: 1}
    assert token_files.tokenise(empty, tokenizer_file()).count() == 0
    assert sum(r["n_tokens"] for r in token_files.tokenise(odd, tokenizer_file(), sort=False).collect()) == sum(r["n_tokens"] for r in found)


def test_lookup_table_is_even_and_steady():
    shards = [f"s{i}" for i in range(20)]
    table = placement.lookup_table(shards, 4093)
    sizes = Counter(table).values()
    assert max(sizes) - min(sizes) <= 1
    fewer = placement.lookup_table(shards[:-1], 4093)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 19)
    assert moved < 0.1 * len(table)
    with pytest.raises(ValueError):
        placement.lookup_table(shards, 4095)


def test_placement(spark, documents, odd, empty):
    shards = ["a", "b", "c"]
    placed = placement.place(documents, shards, 101).collect()
    assert len(placed) == documents.count() and {r["shard"] for r in placed} == set(shards)
    assert placement.place(odd, shards, 101).count() == 9 and placement.place(empty, shards, 101).count() == 0


def test_shards_hold_whole_documents(spark, documents, scratch):
    placed = placement.place(documents, ["a", "b", "c"], 101, path=f"{scratch}/shards")
    held = [(r["doc_id"], s) for s in "abc" for r in spark.read.parquet(f"{scratch}/shards/shard={s}").select("doc_id").collect()]
    assert sorted(held) == sorted((r["doc_id"], r["shard"]) for r in placed.collect())
    assert spark.read.parquet(f"{scratch}/shards").select(documents.columns).exceptAll(documents).isEmpty() and len(held) == documents.count()


def test_poisson_steps(spark):
    rates = spark.createDataFrame([(0.0,), (0.3,), (4.0,), (480.0,)], "rate double")
    for rate, steps in rates.select("rate", mixing._poisson_steps(F.col("rate"))).collect():
        draws = np.searchsorted(steps, np.random.default_rng(1).random(20_000), side="right")
        assert abs(draws.mean() - rate) <= 0.03 * rate + 0.001 and abs(draws.var() - rate) <= 0.06 * rate + 0.001


def test_sources_reach_their_weights(spark):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.lit("x" * 10).alias("text"), F.when(F.col("id") % 10 < 7, "big").when(F.col("id") % 10 < 9, "small").alias("source"))
    weights = spark.createDataFrame([("big", 1.0), ("small", 2.0), (None, 1.0), ("absent", 5.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights, epochs=2.0)
    sizes = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(sizes[s] - expected) < 0.04 * expected for s, expected in {"big": 15_000, "small": 30_000, None: 15_000}.items())
    order = [r["doc_id"] for r in mixed.collect()]
    assert order == [r["doc_id"] for r in mixing.mix_sources(docs, weights, epochs=2.0).collect()]
    assert abs(np.corrcoef(order, np.arange(len(order)))[0, 1]) < 0.05


def test_mixing_odd_rows(odd, empty):
    mixed = mixing.mix_sources(odd, mixing.tempered_weights(odd, 0.5), epochs=50.0)
    assert mixed.columns == odd.columns and mixed.count() > 9
    assert mixing.mix_sources(empty, mixing.tempered_weights(empty, 0.5)).count() == 0


PAGE = """<!doctype html><html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
<header><a href=/>Home</a></header><nav><ul><li><a href=/a>News</a></li><li><a href=/b>More</a></li></ul></nav>
<div class="cookie-notice">We use cookies to make this site work for all of its readers.</div>
<article><h1>A title &amp; more</h1><p>First   paragraph with\n<b>bold</b> and <a href=/x>a link</a> in it.<br>Next line.</p><p>Short.
<p>Last paragraph, &eacute;t&eacute; &#8212; with enough words to count as text.</article>
<aside>Related stories that readers liked</aside><div id="comments"><p>I liked this article a lot, thank you for it.</p></div>
<form><label>Your mail</label><input></form><footer>&copy; Example, all rights reserved by the owner of this page</footer></body></html>"""
TEXT = "A title & more\nFirst paragraph with bold and a link in it. Next line.\nShort.\nLast paragraph, été — with enough words to count as text."


def test_main_text_of_pages(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", PAGE[: PAGE.index("<aside>")]), (None, "u", "<p>unclosed <b>text & more")]
    found = {r["page_id"]: r for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1]["text"] == found[4]["text"] == TEXT and found[1]["n_chars"] == len(TEXT)
    assert found[2]["text"] == found[3]["text"] == "" and found[None]["text"] == "unclosed text & more"


def marked_blocks(html):
    return {text: aside for text, _, _, aside, _ in pages._Blocks().blocks(html)}


@pytest.mark.parametrize("opening", ['<div class="content has-sidebar">', '<div class="page-sidebar-left">', "<form action=/>", '<form><div id="widget-area">'])
@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_wrappers_do_not_mark_the_article(opening, inner):
    text, side, notice = "The story goes on for a while. " * 9, "Other stories that readers liked", "We use cookies on all of these pages"
    found = marked_blocks(f'<div class="notice">{notice}</div>{opening}<{inner}><p>{text}</{inner}><div class="sidebar">{side}</div>')
    assert found == {notice: True, text.strip(): False, side: True}


@pytest.mark.parametrize("html, expected", [
    ('<main><header><h1>Title</h1></header><p>Some text of the page that goes on.</p></main>', "Title\nSome text of the page that goes on."),
    ('<article><h1><a href="/x">A title that is a link</a></h1><p>Some text of the page that goes on and on.</p></article>',
     "A title that is a link\nSome text of the page that goes on and on."),
    ('<article><h1>Title</h1><p>First a paragraph of plain words, longer than others.</p><p><a href="/x">Then one that is a link from its first word to its last.</a></p>'
     '<p>And one more without any link, to end the text.</p></article>',
     "Title\nFirst a paragraph of plain words, longer than others.\nThen one that is a link from its first word to its last.\nAnd one more without any link, to end the text."),
    ('<h1>Title</h1><a name="s1"><p>Some text of the page that goes on and on.</p><p>More text, which no link holds either.</p>',
     "Title\nSome text of the page that goes on and on.\nMore text, which no link holds either."),
])
def test_links_in_articles_are_text(spark, html, expected):
    assert pages.main_text(html, pages.train(spark)) == expected


def test_pages_of_odd_tables(spark):
    schema = "page_id long, url string, html string, text string, n_chars string"
    rows = spark.createDataFrame([(1, None, None, "x", "y"), (None, "u", "", "x", "y"), (1, "u", "<p>Some plain text.</p>", None, None)], schema)
    assert sorted(tuple(r)[2:] for r in pages.extract(rows).collect()) == [("", 0), ("", 0), ("Some plain text.", 16)]
    assert pages.extract(rows.limit(0)).collect() == []


def test_asides_longer_than_the_article_stay_marked():
    story, long = "A short story of seven words.", "I have read this and have much to say. " * 9
    for aside in ('<div id="comments"><article>{}</article></div>', '<div class="related">{}</div>', "<footer>{}</footer>"):
        assert marked_blocks(f"<main><article>{story}</article>{aside.format(long)}</main>") == {story: False, long.strip(): True}


@pytest.mark.parametrize(("html", "expected"), [
    ("<html><head><meta charset=utf-8><title>T</title><body><p>One two.", {"One two.": False}),
    ("<head><title>T</title><style>p{}</style><p>One two.<p>Three.", {"One two.": False, "Three.": False}),
    ("<head><title>T</title>One two.", {"One two.": False}),
    ("<title>T</title><p>One two.", {"One two.": False}),
    ("<p class=ad>Buy this.<p>One two three.<div>Four.</div>", {"Buy this.": True, "One two three.": False, "Four.": False}),
    ("<ul><li class=ad>Buy<ul><li>now</ul><li>One two three four.</ul>", {"Buy": True, "now": True, "One two three four.": False}),
    ("<table><tr class=ad><td>Buy<tr><td class=ad>this<td>One two three four.</table>", {"Buy": True, "this": True, "One two three four.": False}),
    ("<dl><dt hidden>No<dd>One two.</dl>", {"One two.": False}),
])
def test_elements_end_without_end_tags(html, expected):
    assert marked_blocks(html) == expected


def test_unmarked_notices_are_told_by_length_and_neighbours(spark):
    def used(node):
        return {node[0]} | used(node[2]) | used(node[3]) if isinstance(node, tuple) else set()

    tree = pages.train(spark)
    assert {0, 1, 3, 5, 6} <= used(tree)  # length, link densities of the block and its neighbours, mark
    link, story = "<div><a href=/>Home</a></div>", "The story goes on for a while. " * 9
    page = f"<p>We use cookies here.</p>{link}<h1>A title</h1><p>Short.</p><p>{story}</p><p>The end.</p>{link}<p>&copy; Example, all rights reserved</p>"
    assert pages.main_text(page, tree) == f"A title\nShort.\n{story.strip()}\nThe end."
    assert pages.main_text(f"{link}<article><p>Short.</p></article>{link}", tree) == "Short."


def test_bundled_pages_give_their_article(spark):
    table = spark.read.parquet(f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.001/pages.parquet")
    for r in pages.extract(table).join(table.select("page_id", "html"), "page_id").collect():
        article = re.sub("<br>", " ", r["html"].split("<article>")[1].split("</article>")[0])
        import html

        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split("</?(?:p|h1)>", article)]
        assert r["text"] == "\n".join(b for b in blocks if b), json.dumps(r["url"])
