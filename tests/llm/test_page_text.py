import random
import time

import numpy as np

from graphloom.llm import page_text
from graphloom.llm.page_text import blocks, extract_text, repeated
from tests.llm.conftest import prose

MENU = "<nav><ul><li><a href='/a'>Home</a></li><li>News</li></ul></nav>"


def main_texts(pages):
    return page_text.main_texts([blocks(p) for p in pages])


def only(page):
    return main_texts([page])[0][0]


def test_declared_article_without_clutter():
    page = f"""<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var t="</p>";</script></head>
    <body class="has-sidebar">{MENU}<!-- <p>no</p> --><div class="ad">Buy</div><header><h1>Site</h1></header>
    <article><h1>A  &amp;&nbsp;B&copy</h1><p><b>One<br>two.<p>Th<i>r</i>ee &lt;x&gt;</p>
    <aside>Also read</aside><form><p>Mail</p></form><p>Four</p><div id="user-comments"><p>First!</p></div></article>
    <div class="cookie-notice">We use</div><footer>&copy; site</footer></body></html>"""
    assert only(page) == "A & B©\nOne two.\nThr" + "ee <x>\nFour"


def test_broken_and_empty_pages():
    assert [only(p) for p in (None, "", "<p", "plain text", "<article><p>a", '<p class="x>never closed')] == ["", "", "", "plain text", "a", "never closed"]
    assert only("<main><p>kept</p><script>cut off") == "kept"


def test_repeated_runs_are_clutter_where_nothing_is_declared():
    notice = prose(3, 12).replace("\n", " ")
    own = [prose(k, 25, 25) for k in range(30, 34)]
    pages = [f"<div>{notice}</div><p>{t}</p>" for t in own]
    assert [t for t, _ in main_texts(pages)] == own
    assert all(n == 12 for _, n in main_texts(pages))
    quoted = [f"<article><p>{notice}</p><p>{t}</p></article>" for t in own]
    assert [t for t, _ in main_texts(quoted)] == [f"{notice}\n{t}" for t in own]
    assert [t for t, _ in main_texts([pages[0]] * 3)] == [f"{notice}\n{own[0]}"] * 3  # copies of a whole page


def test_tables(spark):
    pages = [(k, f"https://Big.example.com/{k}", f"<main>text {k}</main>", "h") for k in range(50)]
    pages += [(60, None, "<main>x</main>", "h"), (61, "nowhere", None, None), (61, "nowhere", None, None), (None, "http://b.example", "<p>y</p>", "h")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, host string")
    found = extract_text(frame, per_array=20)
    assert dict(found.dtypes)["page_id"] == "bigint"
    rows = sorted(((r["page_id"], r["url"], r["text"]) for r in found.collect()), key=str)
    expected = [(k, u, f"text {k}") for k, u, _, _ in pages[:50]] + [(60, None, "x"), (61, "nowhere", ""), (61, "nowhere", ""), (None, "http://b.example", "y")]
    assert rows == sorted(expected, key=str)
    assert extract_text(frame.limit(0)).count() == 0


def test_repeats_are_found_over_the_whole_host(spark):
    notice = prose(3, 12).replace("\n", " ")
    pages = [f"<p>{prose(k, 25, 25)}</p>" + f"<div>{notice}</div>" * (k % 20 == 0) for k in range(100, 160)]
    frame = spark.createDataFrame([(k, f"http://a.example/{k}", p) for k, p in enumerate(pages)], "page_id long, url string, html string")
    found = {r["page_id"]: (r["text"], r["n_repeated"]) for r in extract_text(frame, per_array=2).collect()}
    assert found == dict(enumerate(main_texts(pages)))
    assert [n for _, n in found.values()].count(12) == 3


def test_wrappers_of_the_main_article_are_no_clutter():
    article = "<article><p>The story</p><div class='share'>Share</div></article>"
    remark = "<div id='comments'><article><p>A long remark by a reader</p></article></div>"
    for names in ("has-sidebar", "content no-sidebar", "layout sidebar-right", "widget"):
        assert only(f"{MENU}<div class='{names}'><div class='sidebar'>Links</div>{article}{remark}</div>") == "The story"
    assert only(f"<form>{article}</form>") == "The story"
    assert only(f"<p>A story that no element declares</p><div class='related'>{article}</div>") == "A story that no element declares"
    assert only(f"{article}{remark}") == "The story"


def test_formulas_stay_and_self_closed_elements_end():
    assert only("<article><p>One <svg width='1'/>two <math/>three</p><svg><text>no</text></svg><p>Four</p></article>") == "One two three\nFour"
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></mrow><annotation>x=\\frac12</annotation></semantics></math>"
    assert only(f"<main><p>Let {formula} hold</p></main>") == "Let x = 1 2 hold"


def test_apostrophes_in_tags_open_no_quote():
    page = "<article><p title=Bob's>First</p><p>It's fine</p><p it's data-x = 'a > b'>Third</p></article>"
    assert only(page) == "First\nIt's fine\nThird"


def test_repeats_decide_on_elements_whose_names_only_hint_at_clutter():
    own = [prose(k, 20, 20) for k in range(40, 44)]
    same = prose(9, 15, 15)
    pages = [
        f"<article><p>Story</p><section id='related-work'>{t}</section><div class='share-prices'>{same}</div>"
        f"<div class='comment-by-reader'>{t}</div></article>"
        for t in own
    ]
    assert [t for t, _ in main_texts(pages)] == [f"Story\n{t}" for t in own]
    assert only(pages[0]) == f"Story\n{own[0]}\n{same}"


def test_time_grows_with_the_length_of_a_block():
    def seconds(n):
        start = time.process_time()
        assert only("<article><p>" + "<b>word</b> " * n + "</p></article>").count("word") == n
        return time.process_time() - start

    seconds(1000)
    assert seconds(160_000) < 16 * seconds(20_000)


def test_repeated_runs_match_a_plain_search():
    rng = random.Random(2)
    for _ in range(60):
        passage = [rng.randrange(4) for _ in range(12)]
        pages = [[rng.randrange(4) for _ in range(rng.randrange(14))] + passage[: rng.randrange(13)] for _ in range(5)]
        runs = [{tuple(p[i : i + 8]) for i in range(len(p) - 7)} for p in pages]
        expected = []
        for k, p in enumerate(pages):
            elsewhere = set().union(*runs[:k], *runs[k + 1 :])
            starts = [i for i in range(len(p) - 7) if tuple(p[i : i + 8]) in elsewhere]
            expected += [any(i <= at < i + 8 for i in starts) for at in range(len(p))]
        words = np.array([w for p in pages for w in p], np.int64)
        found = repeated(words, np.repeat(np.arange(5), [len(p) for p in pages]))
        assert found.tolist() == expected
