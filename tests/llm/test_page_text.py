"""Main text of pages made up for the test, with and without a marked article."""

from __future__ import annotations

import time

import pytest

from casebook.llm.page_text import page_blocks, page_texts


def test_marked_article():
    html = """<!DOCTYPE html><html><head><title>T &amp; x</title><style>p{}</style><script>var t="</p><article>";</script></head>
    <body class="search"><nav><ul><li><a href="/a>b">Menu</a></li></ul></nav><!-- <p>ad</p> --><div class="top ad">Buy</div>
    <article><header><h1>Title</h1></header><p><b>One &lt;two&gt;&nbsp; three<br>four
    <p>F&eacute;&#233; <i>in</i>line</p><div id='comments'><p>First!</p></div><form>Name<input></form><p class="lead-text">Last</article>
    <aside>Side</aside><footer>&copy; me</footer></body>"""
    assert page_blocks(html) == (["Title", "One <two> three four", "Féé inline", "Last"], True)


@pytest.mark.parametrize("wrapper", ['div class="content-sidebar-wrap"', 'div class="layout has-sidebar"', "form action='/'",
                                     'div id="search"', 'div class="has-comments"'])
@pytest.mark.parametrize("tag", ["main", "article"])
def test_wrappers_named_like_boilerplate(wrapper, tag):
    end = wrapper.split()[0]
    page = (f"<{wrapper}><nav>Menu</nav><div class=sidebar>Side</div><{tag}><p>Text<div class=comments><article>First!</article></div>"
            f"<p>More</{tag}><p>After</{end}><footer>Foot</footer>")
    assert page_blocks(page) == (["Text", "More"], True)
    # What follows in a plain wrapper is part of the main text around it.
    after = ["After"] if "has-" in wrapper else []
    assert page_blocks(f"<main><h1>Title</h1>{page}</main>") == (["Title", "Text", "More", *after], True)
    assert page_blocks('<div class="layout has-sidebar"><p>Text</div>') == (["Text"], False)


def test_teasers_beside_the_article():
    teaser = "<div class=sidebar><article>Teaser</article></div>"
    assert page_blocks(f"{teaser}<article>Text</article>{teaser}") == (["Text"], True)


def test_odd_markup():
    assert page_blocks("") == ([], False)
    assert page_blocks("plain <b>text") == (["plain text"], False)
    assert page_blocks("<article></article>") == ([], True)
    assert page_blocks("a < b and <3 <p>c</div></p>d<!-- open") == (["a < b and <3", "c", "d"], False)
    assert page_blocks("<script>never closed <p>x") == ([], False)
    assert page_blocks("<b>" * 50_000 + "deep" + "</i>" * 50_000) == (["deep"], False)


@pytest.mark.parametrize("html,blocks", [
    ('<article><p class="ad">Buy<p>Real text</article>', ["Real text"]),
    ("<main><ul><li class=share>Share<li>Item<ul><li class=ad>Ad</ul>rest<li>Last</ul></main>", ["Item", "rest", "Last"]),
    ("<main><table><tr><td class=ad>Ad<td>Cell<tr><td>Row</table></main>", ["Cell", "Row"]),
    ('<article><h2 id="search-algorithms">Search</h2><section id="header-files">Files</section><h2 id="search">More</h2></article>',
     ["Search", "Files", "More"]),
    ('<main><header class="entry-header"><h1>Title</h1></header><div class="header">Lead</div><p>Text</main>', ["Title", "Lead", "Text"]),
    ('<div class="entry-header"><h1>Title</h1></div><div class="site-header">Site</div><p id="binary-search">Text', ["Title", "Text"]),
    ('<article><p>Text<div class="comments-area"><p>First!</div><div id="sidebar-left">Side</div></article>', ["Text"]),
    ('<p title="a > b">One<p title="open>Two', ["One", "Two"]),
])
def test_ordinary_markup_keeps_the_text(html, blocks):
    assert page_blocks(html)[0] == blocks


@pytest.mark.parametrize("broken", ["<a ", "<a '", '<a "', "<!-", "<p class=", "</", "<script ", "<p>", "<li class=ad>", "&amp"])
@pytest.mark.parametrize("end", ["", ">", "\"'>\""])
def test_broken_pages_take_linear_time(broken, end):
    began = time.process_time()
    page_blocks("<p>Text</p>" + broken * (1_000_000 // len(broken)) + end)
    assert time.process_time() - began < 10


def test_text_that_few_pages_share_stays(spark):
    quote = "A sentence that two pages of the host quote in full, though it is nobody's boilerplate at all."
    own = lambda i: " ".join(f"{word}{i}" for word in "some words of one page alone that no other page of this host holds".split())
    rows = [(i, f"http://one.example.com/{i}", f"<p>{own(i)}</p><p>{quote if i < 2 else own(i + 50)}</p>") for i in range(12)]
    got = page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sum(quote in r.text for r in got) == 2 and all(own(r.page_id) in r.text for r in got)


def test_hosts_repeat_boilerplate(spark):
    shared = "Welcome to our little site, please read the rules before you write to us."
    page = lambda i: f"<body><div>{shared}</div><p>Own text number {i} of this page, unlike any other: {'abcdefgh'[i] * 60}.</p></body>"
    rows = [(i, f"http://one.example.com/{i}", page(i), "x") for i in range(5)]
    rows += [(7, "http://two.example.com/7", page(7), "x"), (8, None, None, "x"), (None, "http://one.example.com/", "", "x"),
             (9, "http://one.example.com/9", f"<article><p>{shared}</p></article>", "x")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(2)
    got = {r.page_id: r.text for r in page_texts(df).collect()}
    assert len(got) == 9 and got[8] == got[None] == ""
    assert all("Welcome" not in got[i] and "abcdefgh"[i] * 60 in got[i] for i in range(5))
    assert got[7].startswith(shared + "\n\nOwn text") and got[9] == shared
    assert page_texts(df.limit(0)).count() == 0


def test_a_page_of_two_addresses_keeps_its_text(spark):
    text = "An article without markup of its own, long enough to be taken for a text that the host repeats."
    rows = [(i, f"http://one.example.com/page{end}", f"<div><p>{text}</div>") for i, end in enumerate(["", "?utm_source=feed", "#top"])]
    got = page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in got) == [(i, text) for i in range(3)]


@pytest.mark.parametrize("known", [True, False])
def test_marked_articles_lose_what_the_host_repeats_around_them(spark, known):
    notice = "Support our newsroom today and read every story without any interruption for a month."
    story = "A story that the host prints in several versions, which differ in a few words at their end only."
    own = lambda i: f"Report {i} tells what happened on day {i} in town number {i}, as seen by witness {i}. {notice if i == 0 else ''}".strip()
    html = lambda i: (f"<article><p>{own(i)}</p>{f'<p>{notice}</p>' if i < 4 else ''}<p>{story}</p></article>"
                      f"<footer>{notice if known and i > 3 else i}</footer>")
    rows = [(i, f"http://one.example.com/{i}", html(i)) for i in range(10)]
    # On another host only one article has the notice that stands around the others.
    rows += [(i + 10, f"http://two.example.com/{i}", html(i)) for i in range(3, 10)]
    got = {r.page_id: r.text for r in page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: "\n\n".join([own(i % 10), *([notice] if i == 13 or i < 4 and not known else []), story])
                   for i in [*range(10), *range(13, 20)]}
