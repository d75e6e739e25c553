from __future__ import annotations

import itertools
import os
import random
import time

import duckdb
import pytest

from shoplens.llm import page_cut, queries, site_lines, transcripts

WEIGHTS = page_cut.PRIOR
# Made up for the test.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><h1>My site</h1></header>
<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies.</div>
<div id="content"><h1>Fish &amp; chips</h1><p>First with <b>bo</b>ld<br>text&nbsp;here. <!-- <p>no</p> --><p>Second   one.
<div class="ad">Buy now</div><ul><li>one<li>two</ul><script>var a="</p>";</script><div class="comments"><p>Nice!</p></div></div>
<aside>More</aside><form>Mail <input></form><footer>&copy; me</footer><p cla"""


def test_main_text_of_a_page():
    assert page_cut.main_text(PAGE, WEIGHTS) == "Fish & chips\nFirst with bold text here.\nSecond one.\none\ntwo"
    heads = '<div class="site-header">My site</div><div class="post"><div class="post-header">Fish</div><p>One.</p></div>'
    assert page_cut.main_text(heads, WEIGHTS) == "Fish\nOne."
    for start in ("<svg-icon name='x'></svg-icon>", "<button-group><b>", "<svg viewBox='0 > 1'/>", "<SVG/>", "<select>", "<svg>", "<title-bar>"):
        assert page_cut.main_text(f"<article><p>One.</p>{start}<p>Two.</p></article>", WEIGHTS) == "One.\nTwo.", start
    hidden = "<svg a='/'><title>no</title></svg ><Button>no</button><script>'<p>no</p>'</SCRIPT\n><p>Two.</p><script>no"
    assert page_cut.main_text(f"<article><p>One.</p>{hidden}", WEIGHTS) == "One.\nTwo."
    assert page_cut.main_text("", WEIGHTS) == page_cut.main_text("<nav>x</nav>", WEIGHTS) == ""


SENTENCE = "The quick brown fox jumps over the lazy dog and then sleeps under the old tree."
# Made-up pages whose article is T and the sentence, with parts that only their names or their text give away.
P = f"<p>{SENTENCE}</p>"
PAGES = {
    "qualified names": f'<nav><a href="/">Home</a></nav><div class="ad-free-story"><h1>T</h1>{P}</div><footer>x</footer>',
    "name of the only article": f'<div class="ad-free"><h1>T</h1>{P}</div>',
    "names of paragraphs": f'<article><h1>T</h1>{P.replace("<p", "<p class=share-price")}</article>',
    "comments after it": f'<article><h1>T</h1>{P}</article><div id="responses"><p>I liked it.</p></div><div id="disqus_thread">{P}</div>',
    "comments inside": f'<div class="post"><h1>T</h1>{P}<div id="responses">{P}</div></div>',
    "comments as articles": f'<main><article class="post"><h1>T</h1>{P}</article><section id="comments"><article>{P}</article></section></main>',
    "plain parts": f'<article><h1>T</h1>{P}</article><div><h3>Popular</h3><div><a href="a">Ten tips</a></div></div><div>Copyright 2024 Us</div>',
    "nothing but plain parts": f'<div><a href="a">Home</a></div><div><h1>T</h1>{P}</div><div>Popular</div><div><a href="a">Ten tips</a></div><div>© Us</div>',
    "title outside": f'<h1>T</h1><div class="entry-content has-sidebar">{P}</div><div class="share-buttons">Share</div>',
}


@pytest.mark.parametrize("page", PAGES)
def test_names_and_text_decide_together(page):
    assert page_cut.main_text(PAGES[page], WEIGHTS) == f"T\n{SENTENCE}"


def test_pages_of_very_many_blocks():
    pages = [(P + '<div><a href="a">Some link</a></div><div>Word word</div>') * 33_000, "<div>x</b></p>" * 100_000]
    start = time.process_time()
    texts = [page_cut.main_text(page, WEIGHTS) for page in pages]
    assert texts[0].count(SENTENCE) == 33_000
    assert time.process_time() - start < 60


def test_cut_is_the_cheapest_labelling():
    draw = random.Random(1)
    for _ in range(200):
        n = draw.randint(1, 7)
        costs = [draw.uniform(-2, 2) for _ in range(n)]
        edges = [(a, b, draw.uniform(0, 2)) for a in range(n) for b in range(a) if draw.random() < 0.5]
        price = lambda labels: (sum(-c if keep else 0 for c, keep in zip(costs, labels))
                                + sum(w for a, b, w in edges if labels[a] != labels[b]))
        best = min(map(price, itertools.product([False, True], repeat=n)))
        assert abs(price(page_cut.content_side(costs, edges)) - best) < 1e-6


def test_pages_with_odd_rows(spark):
    schema = "page_id bigint, url string, html string, text string"
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (2, None, None, None), (None, "v", "", ""),
                                   (3, "w", "plain words < 5 > 4 & more", ""), (4, "x", "<p " * 20_000 + "'" * 9999, "")], schema)
    found = page_cut.extract(pages, page_cut.train(pages))
    assert found.columns == ["page_id", "url", "text"] and found.count() == 6
    assert found.where("page_id = 2").first().text == ""
    none = spark.createDataFrame([], schema)
    assert page_cut.extract(none, page_cut.train(none)).count() == 0


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01", "odd"])
def test_site_lines_equal_sql(spark, data_root, sample):
    path = f"{data_root}/{sample}/documents.parquet"
    if not os.path.exists(path):
        pytest.skip("no such sample")
    found = site_lines.drop_site_boilerplate(spark.read.parquet(path), "source")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    expected = con.execute(site_lines.SITE_LINES_SQL).fetchall()
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_copied_pages_keep_their_lines(spark):
    # Made-up site: 100 different pages under one menu line, one of them there five times.
    rows = [(i, "s", f"Menu\nstory {i}\nend of {i}") for i in [*range(100), 7, 7, 7, 7]]
    found = site_lines.drop_site_boilerplate(spark.createDataFrame(rows, "doc_id bigint, source string, text string"), "source")
    assert sorted(r.text for r in found.collect()) == sorted(f"story {i}\nend of {i}" for i, _, _ in rows)


def test_boilerplate_of_small_and_large_hosts(spark, tmp_path):
    """Made-up pages: a footer on all pages of a small and on 60 % of those of a large host, and a quote on three pages of each."""
    page = lambda n, *blocks: "<body><script>x='<p>no</p>'</script><h1>Page <b>%d</b></h1>%s</body>" % (n, "".join(f"<p class=a>{b}</p>" for b in blocks))
    rows = [(n, f"https://small.example/{n}", page(n, *["A quote"] * (n < 3), "Small &copy; footer")) for n in range(12)]
    rows += [(n, f"http://large.example:80/{n}", page(n, *["A quote"] * (n < 103), *["Large footer"] * (n % 5 < 3))) for n in range(100, 700)]
    rows += [(900, "https://one.example/", page(900, "Alone")), (901, None, None), (902, "no address", ""), (903, "http://[", "<p>Bad")]
    spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(4).write.parquet(f"{tmp_path}/pages.parquet")
    found = queries.site_line_dedup(spark, str(tmp_path))
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
    texts = {row.page_id: (row.site, row.text, row.n_dropped) for row in found.collect()}
    assert len(texts) == len(rows)
    assert texts[1] == ("small.example", "Page 1\nA quote", 1) and texts[11] == ("small.example", "Page 11", 1)
    assert texts[101] == ("large.example", "Page 101\nA quote", 1) and texts[104] == ("large.example", "Page 104", 0)
    assert texts[900] == ("one.example", "Page 900\nAlone", 0) and texts[901] == ("", "", 0) and texts[903] == ("", "Bad", 0)


def test_site_lines_run_without_python(spark, odd, empty):
    found = site_lines.drop_site_boilerplate(odd, "lang")
    assert found.count() == odd.count() and site_lines.drop_site_boilerplate(empty, "lang").count() == 0
    assert "Python" not in found._jdf.queryExecution().toString() and "Arrow" not in found._jdf.queryExecution().toString()


# A made-up chat; the answer to the second question has no marker.
TURNS = [(c, t, role, text) for c in range(20) for t, (role, text) in enumerate([
    ("user", "How do I boil an egg?"), ("assistant", "Put it in boiling water for eight minutes, then cool it under the tap at once." * 2),
    ("user", "And a soft one?"), ("assistant", "Take it out after five minutes, as the yolk is still soft by then; salt it well." * 2)])]


def test_roles_are_recovered(spark):
    schema = "conv_id bigint, turn int, role string, text string"
    model = transcripts.train(spark.createDataFrame([*TURNS, (None, None, None, None), (1, 1, "narrator", "x")], schema))
    said = [text for _, _, _, text in TURNS[:4]]
    chat = f"\nHuman: {said[0]}\nNote: yes, I am new\n**AI:** {said[1]}\nHuman: {said[2]}\n{said[3]}"
    assert transcripts.parse(chat, model) == [("user", f"{said[0]}\nNote: yes, I am new"), ("assistant", said[1]),
                                              ("user", said[2]), ("assistant", said[3])]
    rows = spark.createDataFrame([(1, chat, "x"), (1, chat, "x"), (2, None, None), (None, " \n", "")], "conv_id bigint, text string, roles string")
    found = transcripts.format_transcripts(rows, model)
    assert sorted(r.n_turns for r in found.collect()) == [0, 0, 4, 4]
    assert found.where("n_turns = 4").first().text.startswith("<|user|>\nHow do I boil an egg?")
    untrained = transcripts.train(spark.createDataFrame([], schema))
    assert transcripts.parse("Q: a?\nA: b", untrained) == [("user", "a?"), ("assistant", "b")]


def test_a_chat_goes_on_from_its_context(spark):
    schema = "conv_id bigint, turn int, role string, text string"
    model = transcripts.train(spark.createDataFrame(TURNS, schema))
    # Made-up lines without markers: alone they read as a user's first words.
    rows = spark.createDataFrame([(1, "Fine.", None), (2, "Fine.", "User: Is it done?\nAI: Yes."), (3, " ", "User: How is it?")],
                                 "conv_id bigint, text string, before string")
    found = {r.conv_id: (r.roles, r.text) for r in transcripts.format_transcripts(rows, model, context="before").collect()}
    assert found == {1: (["user"], "<|user|>\nFine."), 2: (["assistant"], "<|assistant|>\nFine."), 3: ([], "")}
