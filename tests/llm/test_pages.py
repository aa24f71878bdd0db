"""Archives read back byte by byte, and main text of made-up pages."""

import base64
import hashlib
import html
import re
import time

import pytest

from tallyframe.llm.archives import page_of, read_archives, record_id, write_archives
from tallyframe.llm.main_text import extract_main_text, main_text


def test_record_ids_hold_page_ids():
    for i in (0, 1, -1, 2**62, 2**63 - 1, -(2**63)):
        assert page_of(record_id(i)) == i


@pytest.mark.parametrize("least", [0, 5])
def test_archives_round_trip(spark, scratch, least):
    rows = [(i, f"http://host/{i}", f"<p>page {i % 50} é {'text ' * (i % 7)}</p>" * 20) for i in range(300)]
    rows += [(1000, None, None), (1001, "u\nx", ""), (1002, "u", "\r\n\r\nWARC/1.1\r\n"), (1003, "u", "P*M\x18\x00\x00\x00\x00"), (-5, "u", "P*M\x18\x00\x00\x00\x00")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    path = f"{scratch}/archives-{least}"
    write_archives(df, path, least_revisit=least)
    payloads = {i: (h or "").encode() for i, _, h in rows}
    first = {}
    for i in sorted(payloads):
        first.setdefault(payloads[i], i)
    got = {r.page_id: r for r in read_archives(spark, path).collect()}
    assert len(got) == len(rows)
    for i, payload in payloads.items():
        full = first[payload] == i or len(payload) < least
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if full else ("revisit", first[payload]))
        assert got[i].payload_bytes == len(payload)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[i].payload == (payload if full else None)


def test_each_payload_of_a_repeated_id_can_be_read(spark, scratch):
    rows = [(0, "u", "same"), (1, "u", "same"), (1, "u", "its own"), (1, "u", "same")]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/repeated")
    got = [(r.page_id, r.refers_to, r.payload and bytes(r.payload)) for r in read_archives(spark, f"{scratch}/repeated").collect()]
    assert sorted(got, key=str) == [(0, None, b"same"), (1, 0, None), (1, 0, None), (1, None, b"its own")]


def test_empty_archive(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/nothing")
    assert read_archives(spark, f"{scratch}/nothing").count() == 0


def test_main_text():
    page = """<!doctype html><html><head><title>T</title><script>var x="</p>";</script></head><body>
    <header><h1>Site name</h1></header><nav><ul><li><a href=/a>Menu</a></ul></nav><div class="cookie-notice">We use cookies, always.</div>
    <article><h1>Head line</h1><p>First   paragraph,<br>with a&nbsp;break &amp; more text. <b>Bold<p>Second one, not closed. It goes on.
    <ul><li>Point one.<li>Point two.</ul><form><p>Your mail, please.</form><div class=comments><p>Nice article, thanks. I liked it.</div></article>
    <div class="ad">Buy this, now. Really, buy it!</div><footer>&copy; 2024, all rights.</footer></body></html>"""
    assert main_text(page) == "Head line\n\nFirst paragraph, with a break & more text. Bold\n\nSecond one, not closed. It goes on.\n\nPoint one.\n\nPoint two."
    loose = "<body><div><a href=1>One</a> <a href=2>Two</a> <a href=3>Three</a></div><div class=x><p>" + "Some words, and more. " * 9 + "</p><p>Short.</p></div></body>"
    assert main_text(loose) == ("Some words, and more. " * 9).strip() + "\n\nShort."
    assert main_text(None) == main_text("") == main_text("<p></p><!-- x") == main_text("<script>x</script>") == ""
    assert main_text("plain text") == "plain text"


@pytest.mark.parametrize(
    "before",
    ['<script>if(s.indexOf("<!--")<0)go();</script>', "<style><!-- p{}</style>", "<head><title>What <!-- means</title></head>", '<p title="<!--"></p>', "<!-->", "<!--->", "<!-- a --!>"],
)
def test_only_real_comments_hide_text(before):
    assert main_text(f"{before}<article><p>First, all of it.</p><!-- x --><p>Second, too.</p></article>") == "First, all of it.\n\nSecond, too."
    assert main_text(f"{before}<article><p>First, all of it.</p></article>") == "First, all of it."
    assert main_text(f"{before}<article><p>First, all of it.</p><!-- never > ends <p>Hidden, too.</p></article>") == "First, all of it."


@pytest.mark.parametrize("around", ["article", "main", 'div role="main"', 'div class="post"'])
def test_sections_named_by_their_titles_stay(around):
    page = f"""<body><div id="sidebar"><p>Side text, not wanted. Really, not.</p></div><{around}><h1>Head line</h1><p>First paragraph, with text. It goes on.</p>
    <section id="related-work"><h2 id="related-work-1">Related work</h2><p>Others did this, too. And that.</p></section>
    <h2 id="social-impact">Social impact</h2><p>It is large, they say. We agree.</p>
    <h2 id="recommendations">Recommendations</h2><p>Do this, then that. Not both.</p></{around.split()[0]}></body>"""
    assert main_text(page).split("\n\n") == [
        "Head line", "First paragraph, with text. It goes on.", "Related work", "Others did this, too. And that.",
        "Social impact", "It is large, they say. We agree.", "Recommendations", "Do this, then that. Not both.",
    ]


def test_side_parts_within_an_article_go():
    parts = ["comments", "comments-area", "related-posts", "share", "entry-footer", "ad-slot-3", "cookie-notice", "x newsletter_signup"]
    text = "Long text, with marks. It goes on, and on."
    page = "".join(f'<div class="{name}"><p>{text}</p></div>' for name in parts)
    assert main_text(f'<article><section id="recommendations"><p>{text}</p></section>{page}<div role="search"><p>{text}</p></div></article>') == text


@pytest.mark.parametrize("around", ["article", "main", "div class=post"])
def test_linked_headline_and_sources_stay(around):
    page = f"""<body><div><ul><li><a href=1>Home</a><li><a href=2>News</a></ul></div><{around}><h1><a href=3>Head line</a></h1>
    <p>First paragraph, with text. It goes on.</p><ul><li><a href=4>Source one</a><li><a href=5>Source two</a></ul></{around.split()[0]}><div><a href=6>Imprint</a></div></body>"""
    assert main_text(page) == "Head line\n\nFirst paragraph, with text. It goes on.\n\nSource one\n\nSource two"


def test_extract_keeps_other_columns(spark):
    df = spark.createDataFrame([(1, "u", "<p>Hello, you.</p>", 3), (None, None, None, None)], "page_id long, url string, html string, text int")
    out = extract_main_text(df)
    assert out.columns == ["page_id", "url", "text"] and {r.text for r in out.collect()} == {"Hello, you.", ""}
    assert extract_main_text(df.limit(0)).count() == 0


LONG = "Long text, with marks. It goes on, and on. It has more to say, in the end."


@pytest.mark.parametrize("name", ["content has-sidebar", "post social-science", "page-login", "no-comments"])
def test_names_that_only_mention_side_parts_hide_nothing(name):
    assert main_text(f'<body><div class="{name}"><p>{LONG}</p></div></body>') == LONG


def test_missing_end_tags_hide_nothing():
    assert main_text(f"<html><head><title>T</title><body><p>{LONG}</p></body></html>") == LONG
    assert main_text(f"<head><title>T</title><div><p>{LONG}</p></div>") == LONG
    assert main_text(f"<body><nav><ul><li><a href=1>Home</a></ul><div><p>{LONG}</p></div></body>") == LONG
    assert main_text(f'<form id="page"><article><p>{LONG}</p><form><p>Your mail, please.</p></form></article></form>') == LONG


def test_inline_adverts_go():
    assert main_text(f'<article><p>{LONG} <span class="ad">Buy <span>it</span> now.</span> Then <span class="name">more</span>.</p></article>') == f"{LONG} Then more."


def test_ratios_decide_where_no_name_tells():
    """Menu, notice and imprint have the same tags as the text, and no names."""
    page = f"""<body><div><ul><li><a href=1>Home</a><li><a href=2>News</a></ul></div>
    <div><h1>Head line</h1><p>{LONG}</p><p>{LONG}</p><ul><li>One<li>Two</ul></div>
    <div><p>We use cookies.</p></div><div>All rights reserved.</div></body>"""
    assert main_text(page) == f"Head line\n\n{LONG}\n\n{LONG}\n\nOne\n\nTwo"
    assert main_text("<body><div><a href=1>Home</a></div><div><a href=2>News</a></div></body>") == ""


@pytest.mark.parametrize("part", ["<div>some text, here ", "<div><li>x</p></li></section>", "<form><article>x", "<table><tr><td>x"])
def test_deep_nesting_takes_linear_time(part):
    def seconds(n):
        start = time.perf_counter()
        assert main_text(part * n)
        return time.perf_counter() - start

    seconds(100)
    assert seconds(20_000) < 40 * seconds(2_000) + 0.1


def test_equals_the_article_element_of_whole_pages(spark, sf001):
    """These pages mark their article, so its text can be cut out of the markup directly."""
    for (page,) in spark.read.parquet(f"{sf001}/pages.parquet").select("html").collect():
        article = re.search(r"<article>(.*)</article>", page, re.DOTALL)[1].replace("<br>", " ")
        blocks = (" ".join(html.unescape(re.sub("<[^>]+>", "", block)).split()) for block in re.split("</?(?:p|h1)[^>]*>", article))
        assert main_text(page) == "\n\n".join(filter(None, blocks))
