"""Vector search, page texts and conversations. All inputs are made up for the tests."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm.pages import extract, main_text
from sluice.llm.quotes import _positions, conversations
from sluice.llm.top_k import Groups, best, pivot_table, top_k
from sluice.llm import vector_copies as vector_copies_module
from sluice.llm.vector_copies import vector_copies

ODD = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]


def table(spark, vectors, name):
    return spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], f"vec_id long, {name} array<double>, block int")


def test_top_k_equals_brute_force_with_ties(spark):
    x = np.random.default_rng(1).integers(-3, 4, (600, 16)).astype(float)
    x[300:] = x[:300]
    got = top_k(table(spark, [*x.tolist(), *ODD], "vector"), F.col("vec_id") % 20 == 0, 5).collect()
    ids = np.arange(603)
    every = np.vstack([x, np.full((3, 16), 0.0)])
    for q in range(0, 600, 20):
        score = every @ every[q]
        score[[q, 600, 601]] = -np.inf
        best = np.lexsort((ids, -score))[:5]
        assert [(r.vec_id, r.score) for r in sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])] == \
            [(602 if i == 602 else i, score[i]) for i in best]
    assert top_k(table(spark, [], "vector"), F.lit(True)).collect() == []


def test_queries_are_not_multiplied_with_groups_out_of_reach():
    r = np.random.default_rng(4)
    near, far = r.integers(90, 110, (256, 8)).astype(float), r.integers(-110, -90, (256, 8)).astype(float)
    pivots, ids = np.stack([near[0], far[0]]), np.arange(512)
    groups = Groups(ids, np.vstack([far, near]), pivots)
    groups.vectors[groups.ids < 256] = np.nan
    query, found, scores = best(near[:50], ids[256:306], pivot_table(near[:50], pivots), groups, 3)
    assert np.isfinite(scores).all() and query.tolist() == np.repeat(np.arange(50), 3).tolist()
    for q in range(50):
        score = near @ near[q]
        score[q] = -np.inf
        assert found[query == q].tolist() == (256 + np.lexsort((ids[:256], -score))[:3]).tolist()


def test_vector_copies_against_all_pairs(spark):
    r = np.random.default_rng(2)
    x = r.normal(size=(1500, 16))
    x[700:1400] = x[:700] + r.normal(size=(700, 16)) * r.uniform(0, 0.4, (700, 1))
    x[1400:] = x[0] + r.normal(size=(100, 16)) * 0.02
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = unit @ unit.T >= 0.95
    got = sorted(vector_copies(table(spark, [*x.tolist(), *ODD], "embedding")).collect(), key=lambda r: r.vec_id)
    found, there = np.array([r.n_links for r in got[:1500]]), links.sum(1) - 1
    assert (found <= there).all() and found.sum() >= 0.99 * there.sum()
    assert all(r.n_links == 0 and r.component_id == r.vec_id and r.kept for r in got[1500:])
    assert {got[i].component_id for i in range(1400, 1500)} == {got[0].component_id}
    assert vector_copies(table(spark, [], "embedding")).collect() == []


def test_vector_links_take_bounded_memory_however_many_rows_are_alike():
    ids, unit = np.arange(100_000), np.tile([1.0, 0.0], (100_000, 1))
    tracemalloc.start()
    found = vector_copies_module.linked(ids[:500], unit[:500], np.arange(500), np.zeros(500, int), ids, unit, np.array([0, 100_000]), 0.95)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["n"].to_pylist() == [99_999] * 500 + [0] * 500
    assert peak < 150e6


def test_vector_copies_across_many_small_shards(spark, monkeypatch):
    monkeypatch.setattr(vector_copies_module, "SHARD_SIZE", 500)
    monkeypatch.setattr(vector_copies_module, "QUERY_SIZE", 1500)
    x = np.random.default_rng(3).normal(size=(300, 16))
    x[150:] = 2 * x[:150]
    got = sorted(vector_copies(table(spark, [*x.tolist(), *ODD], "embedding")).collect(), key=lambda r: r.vec_id)
    assert [(r.n_links, r.component_id) for r in got[:300]] == [(1, i % 150) for i in range(300)]


PAGE = """<html><head><title>T</title><script>var a = "</p><p>no";</script></head><body>
<header>Site name</header><nav><ul><li>Home</li></ul></nav><div class="cookie notice">We use cookies, many of them, all day.</div>
<article><h1>Bread &amp; salt</h1><p>The first   paragraph is of a fair length, with <b>bold</b> words.<p>Short.
<form>Your name</form><p>The last one closes the article in a long and quiet sentence.</article>
<aside>More to read</aside><section id="comments"><p>I disagree with all of this, said a reader at length.</p></section>
<footer>&copy; nobody</footer></body></html>"""


def test_page_text_is_the_article(spark):
    pages = spark.createDataFrame([(1, PAGE, "old"), (2, None, "old"), (3, "", "old"), (4, "<p>Only &lt;this&gt;", "old"),
                                   (4, "<p>Only &lt;this&gt;", "old"), (5, "<nav>Home</nav>", "old")], "page_id long, html string, text string")
    got = sorted((r.page_id, r.text) for r in extract(pages).collect())
    assert got == [(1, "Bread & salt\nThe first paragraph is of a fair length, with bold words.\nShort.\n"
                       "The last one closes the article in a long and quiet sentence."),
                   (2, ""), (3, ""), (4, "Only <this>"), (4, "Only <this>"), (5, "")]
    assert extract(pages.limit(0)).collect() == []


LONG = "This paragraph goes on for long enough to count as running text of the page."


def test_page_text_has_all_parts_of_an_article_without_its_own_element():
    titled = f"<body><div>Site</div><div class=post><h1>Title</h1><div class=entry><p>{LONG}<p>{LONG}</div></div></body>"
    assert main_text(titled) == f"Title\n{LONG}\n{LONG}"
    items = f"<li>{LONG}" * 8
    listed = f"<body><div><p>{LONG}</p><ul>{items}</ul><p>{LONG}</p></div></body>"
    assert main_text(listed) == "\n".join([LONG] * 10)
    assert main_text(f"<body><div><p>Few words.</p><ul>{items}</ul></div></body>") == "\n".join(["Few words.", *[LONG] * 8])


def test_page_text_keeps_articles_and_headings_with_telling_names():
    article = f"<article><h2 id=related-work>Related work</h2><p id=search-trees>{LONG}<p>{LONG}<div class=ad>Buy this</div></article>"
    side = f"<div class=sidebar><p>{LONG[:40]}</div><div id=comments><article class=comment-body comments><p>{LONG * 4}</article></div>"
    text = f"Related work\n{LONG}\n{LONG}"
    for name in ("layout has-sidebar", "layout sidebar left", "no-menu"):
        assert main_text(f"<body><div class='{name}'>{article}{side}</div></body>") == text
        assert main_text(f"<body><div class='{name}'>{article.replace('article', 'div')}</div></body>") == text
    assert main_text(f"<body>{article.replace('<article', '<article class=comments-open')}<div><p>{LONG}</div></body>").startswith(text)


def test_quotes_give_the_order_of_replies(spark):
    rows = [("m", 1, "Shall we bake?"), ("m", 2, "> Shall we  bake?\nYes, bread."), ("m", 3, "> shall we bake?\nNo."),
            ("m", 4, ">> Shall we bake?\n> Yes, bread.\nWith salt."), ("m", 4, ">> Shall we bake?\n> Yes, bread.\nWith salt."),
            ("m", 5, "> Never written\nHello"), ("m", 6, None), ("n", 7, "> Yes, bread.\nOther box")]
    mail = spark.createDataFrame([(*r, 9) for r in rows], "box string, sent int, body string, depth int")
    got = conversations(mail, ["box"], "sent", "body").collect()
    assert sorted((r.sent, r.parent_order, r.depth, r.position, r.own_text) for r in got if r.sent < 5) == [
        (1, None, 0, 1, "Shall we bake?"), (2, 1, 1, 2, "Yes, bread."), (3, 1, 1, 3, "No."),
        (4, 2, 2, 4, "With salt."), (4, 2, 2, 4, "With salt.")]
    assert all(r.parent_order is None and r.position == 1 for r in got if r.sent >= 5)
    assert len({r.thread for r in got}) == 4
    assert conversations(mail.limit(0), ["box"], "sent", "body").collect() == []


@pytest.fixture
def many_ranges(spark):
    """Small tables are cut into as many ranges as large ones."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_quotes_lead_to_the_latest_message_with_their_lines(spark, many_ranges):
    # An invented chat in which the same short answers come again and again.
    rows = [(i, "Yes." if i % 3 == 1 else f"> Yes.\nAnd {i}?") for i in range(1, 301)]
    rows += [(301, "Hello\nIs it warm?"), (302, "Hello\nIs it cold?"), (303, "> Hello\n> Is it warm?\nIt is.")]
    got = conversations(spark.createDataFrame(rows, "sent int, text string").repartition(7), [], "sent").collect()
    assert {r.sent: r.parent_order for r in got} == {
        i: None if i % 3 == 1 else i - (i - 1) % 3 for i in range(1, 301)} | {301: None, 302: None, 303: 301}


def test_a_large_conversation_is_numbered_in_several_ranges(spark, many_ranges):
    rows = [(i * 7919 % 1000, i, 5 if i < 900 else i, i % 3) for i in range(1000)]
    placed = _positions(spark.createDataFrame(rows, "_key long, _order int, root long, depth int"))
    assert "windowspecdefinition(_part" in placed._jdf.queryExecution().toString()
    got = placed.collect()
    large = sorted((r for r in got if r.root == 5), key=lambda r: r.position)
    assert [r.position for r in large] == list(range(1, 901))
    assert [r._order for r in large] == sorted(range(900), key=lambda i: (i % 3, i))
    assert all(r.position == 1 for r in got if r.root != 5)
