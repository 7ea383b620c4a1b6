"""Filters, duplicate search, sharding and fingerprints against brute force on small made-up tables."""

from __future__ import annotations

import itertools
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm_docs import doc_frame, words
from tillcast.llm import inner_product_search, line_chunks, near_duplicates, page_text, sharding, spot_signatures, toxicity
from tillcast.llm.components import connected_components
from tillcast.session import run_folder


def test_shards_are_near_equal_and_gapless(spark, odd_texts):
    texts = [words(i % 40, 20 + i % 7) for i in range(600)] + ["same text"] * 300 + odd_texts[:7]
    rows = sharding.shard_rows(doc_frame(spark, texts), 4, run_folder(spark, "test"), tolerance=0.02).toPandas()
    assert sorted(rows.doc_id) == list(range(len(texts)))
    assert (rows.n_tokens == "kept").all()
    sizes = []
    for _, shard in rows.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
        sizes.append(sum(len((t or "").encode()) + 1 for t in shard.text))
    assert len(sizes) == 4 and max(sizes) - min(sizes) < 0.05 * max(sizes)
    assert sharding.shard_rows(doc_frame(spark, []), 4, run_folder(spark, "test")).count() == 0


def brute_groups(texts, size, percent):
    def shingles(text):
        found = (text or "").encode().lower().split()
        return {tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_near_duplicate_groups_equal_brute_force(spark, odd_texts, size, percent):
    rng, texts = random.Random(size), list(odd_texts)
    for seed in range(12):
        text = words(seed, rng.choice([2, 30, 120])).split()
        for _ in range(rng.choice([1, 3, 9])):
            text = list(text)
            for _ in range(rng.choice([0, 1, 2])):
                text[rng.randrange(len(text))] = "edited"
            texts.append(" ".join(text))
    found = near_duplicates.near_duplicate_groups(doc_frame(spark, texts), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(texts, size, percent)


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_variants_of_one_text_are_grouped_as_by_brute_force(spark, size, percent):
    """Most variants lie just below the threshold to the original; some are alike through edits that they share."""
    rng, base = random.Random(size), words(3, 70).split()
    texts = [" ".join(base)]
    for i in range(150):
        text = list(base)
        for place in rng.sample(range(0, 70, 3), rng.choice([1, 2, 3])):
            text[place] = f"edit{rng.randrange(3)}"
        texts.append(" ".join(text))
        if i % 5 == 0:
            texts.append(" ".join([*text, "end"]))
    found = near_duplicates.near_duplicate_groups(doc_frame(spark, texts), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(texts, size, percent)


@pytest.mark.parametrize("percent", [50, 75, 80, 90, 97])
def test_alike_sets_have_a_part_in_common(percent):
    """Pairs that differ in as many shingles as the threshold allows, of equal and of unequal sizes."""
    rng = np.random.default_rng(percent)
    for size in [*range(2, 70), 127, 128, 129, 500, 1100] * 4:
        either = (100 - percent) * size // 100
        lacking = int(rng.integers(0, either + 1))
        whole = np.unique(rng.integers(-2**63, 2**63 - 1, size))
        one, two = np.sort(rng.permutation(whole)[lacking:]), whole
        if either > lacking:
            two = np.sort(np.setdiff1d(whole, rng.permutation(one)[:either - lacking]))
        assert 100 * len(np.intersect1d(one, two)) >= percent * len(np.union1d(one, two))
        if 0 < len(np.setxor1d(one, two)):
            assert len(np.intersect1d(near_duplicates.part_keys(one, percent), near_duplicates.part_keys(two, percent)))


@pytest.mark.parametrize("percent", [80, 90])
def test_texts_that_share_common_shingles_only_are_not_paired(percent):
    """A third of each set is drawn from shingles that very many sets hold, as in texts of few frequent words."""
    rng = np.random.default_rng(percent)
    frequent = rng.integers(-2**63, 2**63 - 1, 300)
    keys = [near_duplicates.part_keys(np.unique(np.concatenate([
        rng.permutation(frequent)[:100], rng.integers(-2**63, 2**63 - 1, 200)])), percent) for _ in range(400)]
    assert np.unique(np.concatenate(keys), return_counts=True)[1].max() < 20


def test_sketches_rule_out_unlike_sets_only(spark):
    rng, rows = np.random.default_rng(3), []
    base = rng.integers(-2**62, 2**62, 300)
    for edits in (0, 0, 5, 14, 15, 17, 60, 300):
        found = np.unique(np.concatenate([base[edits:], rng.integers(-2**62, 2**62, edits)]))
        rows.append((len(rows), len(found), near_duplicates.parity_sketch(found).tolist()))
    classes = spark.createDataFrame(rows, "class bigint, n bigint, parity array<bigint>")
    pairs = spark.createDataFrame([(0, i) for i in range(1, len(rows))], "a bigint, b bigint")
    kept = {r.b for r in near_duplicates._maybe_alike(pairs, classes, 90).collect()}
    assert {1, 2, 3, 4} <= kept and not kept & {6, 7}


def test_one_document_of_each_group_stays(spark):
    docs = doc_frame(spark, [words(1, 80), words(2, 80), words(1, 80) + " more", None])
    kept = near_duplicates.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3]


def test_one_row_of_each_group_stays_where_ids_repeat_or_are_missing(spark):
    a, b, c = (words(i, 80) for i in (1, 2, 3))
    rows = [(1, a), (1, a), (2, a + " more"), (2, b), (None, c), (None, c), (None, a), (3, ""), (3, "")]
    docs = doc_frame(spark, [text for _, text in rows], [i for i, _ in rows])
    kept = near_duplicates.keep_one_of_each_group(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(1, a), (2, b), (0, c), (3, ""), (3, "")])


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 120)}}


def test_repeated_passages_go_from_all_but_the_first_text(spark):
    passage = "\n".join(f"passage line {i} of some text" for i in range(30))
    long_line = words(9, 60)
    texts = [f"own start\n{passage}\nown end", f"other\nstart\n{passage}\nother end", None, "", "own start", f"x\n{long_line}", long_line]
    docs = doc_frame(spark, texts)
    rows = {r.doc_id: r for r in line_chunks.drop_repeated_chunks(docs).collect()}
    assert [rows[i].text for i in (0, 2, 3, 4, 5, 6)] == [texts[0], None, "", "own start", texts[5], ""]
    assert rows[1].text.startswith("other\nstart") and rows[1].text.endswith("other end")
    assert rows[1].text.count("passage") <= 6
    assert rows[1].hash == "h1"
    kept = line_chunks.drop_repeated_passages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4, 5]


def test_each_text_is_cut_once(spark, capsys):
    line_chunks.drop_repeated_passages(spark, doc_frame(spark, [words(1, 60), words(1, 60), words(2, 9)]), "").explain()
    assert sum("ArrowEvalPython [_cut_out" in line for line in capsys.readouterr().out.split("\n")) == 1


def test_short_passages_of_many_words_go_as_a_whole(spark):
    notice = "\n".join(words(100 + i, 30) for i in range(4))
    uneven = "\n".join([words(200, 3), words(201, 40), "", words(202, 45), words(203, 2)])
    row = "\n".join(["- - -"] * 60)
    texts = [f"{words(i, 20)}\n{notice}\n{words(50 + i, 20)}\n{uneven}\n{words(80 + i, 9)}" for i in range(12)] + [row]
    rows = {r.doc_id: r for r in line_chunks.drop_repeated_chunks(doc_frame(spark, texts)).collect()}
    assert rows[0].text == texts[0]
    for i in range(1, 12):
        assert (rows[i].text, rows[i].removed_chunks) == (f"{words(i, 20)}\n{words(50 + i, 20)}\n{words(80 + i, 9)}", 2)
    assert rows[12].text.count("- - -") >= 17


def test_severity_finds_held_out_toxic_texts(spark):
    rng = random.Random(4)
    marks, grades = [["rotten", "vile"], ["vermin", "filth"]], [rng.choice([0, 0, 0, 1, 2]) for _ in range(600)]
    texts = [f"{words(i, 30)} {rng.choice(marks[g - 1]) if g else ''} {words(i + 999, 30)}" for i, g in enumerate(grades)]
    docs = doc_frame(spark, texts)
    labels = spark.createDataFrame([(i, g) for i, g in enumerate(grades) if i < 400] + [(None, 1), (5, None)], "doc_id bigint, grade int")
    model = toxicity.fit_severity(docs, labels)
    assert len(model.thresholds) == 2 and model.thresholds[0] < model.thresholds[1]
    scored = toxicity.add_severity(docs, model).where("doc_id >= 400").collect()
    assert np.mean([(r.toxicity > 0.5) == (grades[r.doc_id] > 0) for r in scored]) > 0.97
    means = [np.mean([r.severity for r in scored if grades[r.doc_id] == g]) for g in range(3)]
    assert means[0] < 0.3 < means[1] < means[2]
    empty = toxicity.fit_severity(docs, labels.limit(0))
    assert toxicity.add_severity(doc_frame(spark, [None, ""]), empty).where("toxicity < 0.5").count() == 2


def test_scoring_many_words_takes_no_more_memory():
    model = toxicity.SeverityModel({"rotten": 2.0, "vermi-": 1.0, "bad": 0.5}, (1.0,))
    score = model.scorer()
    assert [score(t) for t in ("Rotten VERMIN", "vermi bad", "badly verm", "")] == [3.0, 0.5, 0.0, 0.0]
    texts = [words(i, 1000) for i in range(20)]
    tracemalloc.start()
    assert not any(map(score, texts))
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 100_000


def test_fingerprints_tell_edits_from_other_texts(spark):
    ids = [5, 900, 17, 100_000]
    rows = spot_signatures.with_next_text(doc_frame(spark, ["five", None, "seventeen", "last"], ids=ids))
    assert {r.doc_id: r.next_text for r in rows.collect()} == {5: "seventeen", 17: "", 900: "last", 100_000: "five"}
    text = "The cat sat near the old door while a dog was asleep on the warm red mat."
    pair = spark.createDataFrame([(text, text.replace("dog", "fox"), words(3, 20), "")], "a string, b string, c string, d string")
    sets = pair.select(*[spot_signatures.signatures(pair[c]).alias(c) for c in "abcd"])
    like = sets.select(*[spot_signatures.likeness(sets.a, sets[c]).alias(c) for c in "abcd"]).first()
    assert like.a == 1.0 and 0.4 < like.b < 1.0 and like.c == like.d == 0.0


def test_next_texts_spread_over_ranges_where_one_id_lies_far_off(spark):
    ids = [*range(40_000), 10**13]
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id bigint, text string").repartition(4)
    rows = spot_signatures.with_next_text(docs).collect()
    assert {r.doc_id: r.next_text for r in rows} == {i: str(following) for i, following in zip(ids, [*ids[1:], 0])}
    ranges = docs.select(spot_signatures.id_ranges(docs)[1].alias("range")).groupBy("range").count().collect()
    assert max(r["count"] for r in ranges) < 1000


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [(int(i) // 2 * 2 if i % 7 == 0 else int(i), rng.integers(-50, 50, 6).tolist()) for i in range(300)]
    odd = [(None, [1] * 6), (3, None), (4, [1, None, 1, 1, 1, 1]), (20, [1, 2])]
    frame = spark.createDataFrame(vectors + odd, "vec_id bigint, parts array<bigint>")
    found = inner_product_search.top_products(frame, F.col("vec_id") % 20 == 0, k=5).collect()
    want = []
    for i, (q, x) in enumerate(vectors):
        if q % 20 == 0:
            scores = sorted((-int(np.dot(x, y)), v) for j, (v, y) in enumerate(vectors) if j != i)[:5]
            want += [(q, rank, v, -s) for rank, (s, v) in enumerate(scores, 1)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_page_text_keeps_the_article_only(spark):
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><header>Site</header><nav><ul><li>Home</ul></nav>"
            "<div class='cookie-notice'>We use cookies</div><article><h1>Big &amp; small</h1><p>One<b>two</b>\n three<br>four"
            "<div class=ad>Buy</div><p>&eacute;nd</p><section id='comments'><p>First!</p></section></article><footer>(c)</footer></body>")
    frame = spark.createDataFrame([(1, "http://a.b/1", page), (2, None, None), (3, "http://a.b/2", "")], "page_id bigint, url string, html string")
    texts = {r.page_id: r.text for r in page_text.extract_main_text(frame).collect()}
    assert texts == {1: "Big & small Onetwo three four énd", 2: "", 3: ""}


@pytest.mark.parametrize("html, text", [
    ("<head><title>T</title><body><article>One</article>", "One"),
    ("<head><meta charset=utf-8><article>One</article>", "One"),
    ("<head><title>T</title>One", "One"),
    ("<article><p class=ad>Buy<p>One<p class=ad>Buy<div>two</div></article>", "One two"),
    ("<article><ul><li class=ad>Buy<li>One<ul><li class=ad>Buy</ul>two</ul><dl><dt class=ad>Buy<dd>three</dl></article>", "One two three"),
    ("<article><table><tr><td class=ad>Buy<td>One<tr class=ad><td>Buy<tr><td>two</table></article>", "One two"),
])
def test_elements_without_end_tag_end_where_the_next_begins(html, text):
    assert page_text.bundle_texts([html]) == [text]


@pytest.mark.parametrize("html, text", [
    ("<div class='content-sidebar-wrap'><main><article>One</article></main></div>", "One"),
    ("<div class='layout no-sidebar'><article>One</article></div>", "One"),
    ("<form id=page><div class=sidebar><main>One<form>Search</form></main></div></form>", "One"),
    ("<div class=social><article>One</article></div><p>two", "One"),
    ("<article>One<section id=related-work>two</section><h2 id=social>three</h2><div id=social-history>four</div></article>", "One two three four"),
    ("<article>One</article><div class='sidebar'><article>Other</article></div><div id=comments><article>First!</article></div>", "One"),
    ("<main><div class=sidebar><article>One</article></div></main>", "One"),
])
def test_names_do_not_hide_the_article(html, text):
    assert page_text.bundle_texts([html]) == [text]


def test_repeated_runs_are_boilerplate_where_markup_says_nothing():
    menu = "<div>Home News Sport Weather Contact us</div>"
    pages = [f"<body>{menu}<p>{words(i, 30)}</p></body>" for i in range(5)]
    assert page_text.bundle_texts(pages) == [words(i, 30) for i in range(5)]


def test_articles_that_few_pages_copy_stay():
    menu, copied = "Home News Sport Weather Contact us", words(99, 80)
    bodies = [f"{copied}</div><div>{words(i, 12)}" if i < 3 else words(i, 30) for i in range(20)]
    texts = page_text.bundle_texts([f"<body><div>{menu}</div><div>{body}</div></body>" for body in bodies])
    assert texts == [body.replace("</div><div>", " ") for body in bodies]
    assert page_text.bundle_texts([f"<div>{copied}</div><p>{i}" for i in range(2)]) == [f"{copied} {i}" for i in range(2)]


def test_repeated_runs_leave_articles_too(spark, monkeypatch):
    monkeypatch.setattr(page_text, "BUNDLE_PAGES", 20)
    notice, copied = words(98, 12), words(99, 80)  # made up for the test
    bodies = [words(i, 30) for i in range(60)]
    pages = [(i, f"http://a.b/{i}", f"<article><p>{body}</p><div>{notice}</div></article>") for i, body in enumerate(bodies)]
    pages += [(60 + i, f"http://c.d/{i}", f"<article><p>{copied}</p><p>{i}</p></article>") for i in range(5)]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    texts = {r.page_id: r.text for r in page_text.extract_main_text(frame).collect()}
    assert texts == dict(enumerate([*bodies, *(f"{copied} {i}" for i in range(5))]))
    assert page_text.bundle_texts([html for _, _, html in pages[:60]]) == bodies


def test_boilerplate_is_counted_over_the_whole_host(spark, monkeypatch):
    monkeypatch.setattr(page_text, "BUNDLE_PAGES", 4)
    notice = words(98, 12)
    bodies = [words(i, 30) for i in range(61)]
    pages = [(i, f"http://a.b/{i}", f"<div>{body}</div>" + f"<div>{notice}</div>" * (i % 5 == 0)) for i, body in enumerate(bodies)]
    pages.append((61, "http://c.d/", f"<div>{notice}</div>"))
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    texts = {r.page_id: r.text for r in page_text.extract_main_text(frame).collect()}
    assert texts == dict(enumerate([*bodies, notice]))


def test_suffix_array_equals_sorted_suffixes():
    rng = random.Random(8)
    for _ in range(50):
        stream = [rng.randrange(3) for _ in range(rng.randint(1, 40))]
        order, shared = page_text.suffix_array(np.array(stream))
        assert order.tolist() == sorted(range(len(stream)), key=lambda i: stream[i:])
        for k in range(1, len(stream)):
            a, b = stream[order[k - 1]:], stream[order[k]:]
            assert shared[k] == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))

