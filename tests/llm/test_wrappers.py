"""Main text of pages.  All pages are made up for the tests."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from meterflow.llm.wrappers import extract_text, fold_repeats, main_text, parse_page

WORDS = "river stone light paper garden winter coffee number silent orange window market".split()


def texts(spark, pages):
    rows = [(i, u, h, "clash") for i, (u, h) in enumerate(pages)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(4))
    assert found.columns == ["page_id", "url", "html", "text", "n_chars"]
    out = {r.page_id: r for r in found.collect()}
    assert all(r.n_chars == len(r.text) for r in out.values())
    return [out[i].text for i in range(len(pages))]


def sentence(rng, n=12):
    return " ".join(rng.choices(WORDS, k=n)) + str(rng.random())


def test_marked_articles(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
      <header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
      <article class=post><header><h1>Caf&eacute; &amp;&nbsp;bar</h1></header><p>One <b>bold</b>
      line<br>and more.<p>Two&#8217;s <a href="x?a>b">link</a><script>var t = "<p>no</p>";</script>
      <ul><li>first<li>second</ul><div class="shareButtons">Share</div><form>Mail <input></form><!-- <p>hidden</p> -->
      <section id="comments"><article class="comment"><p>Nice!</p></article></section></article>
      <aside>More</aside><footer>&copy; us</footer></body></html>"""
    want = "Café & bar\nOne bold line and more.\nTwo’s link\nfirst\nsecond"
    assert texts(spark, [("http://a.example/1", page), (None, page), ("no url", page), ("http://a.example/2", page[:page.index("<aside>")])]) == [want] * 4


def test_unmarked_pages_follow_what_changes_on_their_host(spark):
    rng = random.Random(1)
    pages, want = [], []
    for i in range(12):
        body = [sentence(rng) for _ in range(rng.randint(2, 6))]
        extra = "<div>Please log in to vote</div>" if i % 2 else ""
        pages.append(("http://b.example/" + str(i), f"""<html><body><div><ul><li><a href=/>Start</a></li><li><a href=/n>News</a></li></ul></div>{extra}
          <div><h1>{body[0]}</h1><div>Our readers like this</div>{''.join(f'<p>{p}</p>' for p in body[1:])}</div><div><span>Imprint and contact</span></div></body></html>"""))
        want.append("\n".join(body))
    assert texts(spark, pages) == want


def test_copies_of_one_page_keep_their_text(spark):
    page = "<html><body><nav>Menu</nav><article><h1>Title</h1><p>Same text</p></article></body></html>"
    assert texts(spark, [("http://c.example/", page)] * 9) == ["Title\nSame text"] * 9


def test_odd_pages(spark):
    odd = [None, "", "just  text", "<p>a</b></p></p><p>b", "<script>x", "a < b &lt; c", "<p>" * 3000 + "deep", "<div>" * 1500 + "deep"]
    assert texts(spark, [("http://d.example/", h) for h in odd]) == ["", "", "just text", "a\nb", "", "a < b < c", "deep", "deep"]
    assert extract_text(spark.createDataFrame([], "url string, html string")).count() == 0


def test_repeats_fold_to_one_group():
    assert fold_repeats(list("hppphppx")) == (list("hpx"), [0, 1, 1, 1, 0, 1, 1, 2], {0, 1})
    assert fold_repeats([]) == ([], [], set())


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="<>/pdiva \"'=&;!-x", max_size=80))
def test_any_markup_is_read(page):
    parse_page(page)
    assert "\n\n" not in main_text(page, [])
