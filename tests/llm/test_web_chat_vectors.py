"""Pages, URLs, conversations and vectors on small invented rows."""

from __future__ import annotations

import math
import time

from pyspark.sql import functions as F

from staylens.llm import chat, page_text, url_filter, vector_search


def test_longest_url_entry_decides(spark):
    urls = [
        (1, "http://a.Example.NET/en/x?q"), (2, "https://example.net/de/"), (3, "http://net.org/fr/1#t"), (4, None),
        (5, "no scheme"), (6, "http://x.net"), (7, "ftp://example.com/de"), (8, "http://example.com/de/a"), (9, "http://anet/"),
    ]
    pages = spark.createDataFrame(urls, "page_id long, url string").withColumn("host", F.lit("clash"))
    judged = url_filter.judge_urls(pages, ["example.net/en/", "org/fr/"], ["net/", "example.com/de/"])
    assert [tuple(row)[2:] for row in judged.orderBy("page_id").select("page_id", "url", "host", "path", "rule", "verdict").collect()] == [
        ("a.example.net", "/en/x", "example.net/en/", "allow"), ("example.net", "/de/", "net/", "block"),
        ("net.org", "/fr/1", "org/fr/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("x.net", "", None, "allow"), ("example.com", "/de", None, "allow"),
        ("example.com", "/de/a", "example.com/de/", "block"), ("anet", "/", None, "allow"),
    ]


# Pages made up for the tests: one template with and without an article element.
def page(body, extra=""):
    return (
        "<!DOCTYPE html><html><head><title>T</title><script>var a='<p>no</p>';</script></head><body><nav><ul><li>Home</ul></nav>"
        f"<div>About this site</div>{extra}{body}<footer>&copy; us</footer></body></html>")


def test_template_text_is_left_out():
    bodies = [f"<div class='text'><h1>Title {n}</h1><p>Body&nbsp; &amp; <b>more</b> {n}<p>End.</div>" for n in range(3)]
    texts = page_text.extract_texts([page(body, "<form>Search</form>") for body in bodies])
    assert texts == [f"Title {n}\nBody & more {n}\nEnd." for n in range(3)]


def test_articles_survive_copies_and_odd_markup(spark):
    article = "<article><h1>One</h1><p>a\n b<br>c<div class='comments'><p>first!</div><p>last</article>"
    pages = [(1, "http://h.org/1", page(article)), (2, "http://h.org/2", page(article)), (3, None, None), (4, "x", ""),
             (5, "http://g.org/", "plain < text"), (5, "http://g.org/", "plain < text")]
    found = page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert sorted((row["page_id"], row["text"]) for row in found.collect()) == [
        (1, "One\na b c\nlast"), (2, "One\na b c\nlast"), (3, ""), (4, ""), (5, "plain < text"), (5, "plain < text")]


def texts_of(body, extra=""):
    return page_text.extract_texts([page(body.replace("#", str(n)), extra) for n in range(3)])


def test_main_text_may_lie_beside_articles():
    body = "<div class='text'>The main story # in all its words</div><article>Teaser #</article><article>Offer</article>"
    assert texts_of(body) == [f"The main story {n} in all its words\nTeaser {n}" for n in range(3)]


def test_names_do_not_drop_what_holds_the_text():
    expected = [f"Title {n}\nStory {n} is told" for n in range(3)]
    text = "<h1>Title #</h1><p>Story # is told</p>"
    assert texts_of("<article><header class='entry-header'><h1>Title #</h1></header><p>Story # is told</p></article>") == expected
    assert texts_of(f"<div class='content has-sidebar'>{text}<div class='sidebar'>Hot #</div></div>") == expected
    assert texts_of(f"<form><div>{text}</div></form>") == expected


def test_quotes_outside_values_lose_no_text():
    # Markup made up for the test: an apostrophe in an unquoted value, a quote never closed, and ends of tags in values.
    body = ("<p title=it's>Hello, it's page #</p><p title=\"open>Kept #</p><p class=\"b\">Also #</p>"
            "<p title=\"a > b\" id='c>d'>Last #</p>")
    assert texts_of(f"<article>{body}</article>") == [
        f"Hello, it's page {n}\nKept {n}\nAlso {n}\nLast {n}" for n in range(3)]


def test_shared_subheadings_stay_with_their_text():
    body = "<h1>Soup #</h1><h2>Ingredients</h2><ul><li>Leek #</li></ul><h2>Steps</h2><p>Boil #</p><h2>Follow us</h2><p>Daily</p>"
    assert texts_of(f"<article>{body}</article>") == [f"Soup {n}\nIngredients\nLeek {n}\nSteps\nBoil {n}" for n in range(3)]


def test_pages_with_very_many_sections():
    posts = ["".join(f"<div class='post'><p>Post {at} of {n}</p></div>" for at in range(20_000 + n)) for n in range(3)]
    started = time.monotonic()
    texts = page_text.extract_texts([page(f"<div class='text'>{body}</div>") for body in posts])
    assert [text.count("\n") + 1 for text in texts] == [20_000, 20_001, 20_002]
    assert time.monotonic() - started < 60


def test_long_pages_are_aligned_like_short_ones():
    for size in (20, 400):
        posts = ["".join(f"<div class='post'><p>Post {at} of {n}</p></div>" for at in range(size + n)) for n in range(3)]
        box = "<div class='post'><ul><li>Shop</ul></div>"
        texts = page_text.extract_texts([page(f"<div class='text'>{body}{box}</div>") for body in posts])
        assert texts == ["\n".join(f"Post {at} of {n}" for at in range(size + n)) for n in range(3)]


def test_constant_blocks_beside_varying_ones_are_template():
    blocks = "<ul><li>Start<li>Shop</ul><p class='info'>We have moved.</p><p>Story #</p><p>More #"
    for tag in ("div", "article"):
        assert texts_of(f"<{tag}>{blocks}</{tag}>") == [f"Story {n}\nMore {n}" for n in range(3)]


def test_templates_are_learned_from_all_pages_of_a_host(spark):
    # One page in twenty has a notice, and a group made up of copies has a text of its own.
    rows = []
    for n in range(400):
        notice = "<p class='info'>We have moved.</p>" if n % 20 == 0 else ""
        rows.append((n, f"http://h.org/{n}", page(f"<div>{notice}<p>Story {n}</p></div>")))
    rows += [(None, f"http://h.org/copy{n}", page("<div><p>Copied story</p></div>")) for n in range(64)]
    found = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted(row["text"] for row in found) == sorted([f"Story {n}" for n in range(400)] + ["Copied story"] * 64)


def test_logged_beginnings_collapse(spark):
    # Conversations made up for the tests.
    turns = [
        (1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "bot", "hello"), (3, 0, "user", "hi"), (3, 1, "bot", "hello"),
        (4, 0, "user", "hi"), (4, 1, "bot", None), (5, 0, "bot", "hello"), (5, 0, "bot", "hello"), (None, 0, "user", "lost"),
    ]
    found = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    assert sorted(map(tuple, found.collect())) == [
        (2, 2, "<|user|>\nhi\n<|bot|>\nhello\n"), (4, 2, "<|user|>\nhi\n<|bot|>\n\n"), (5, 1, "<|bot|>\nhello\n")]


def test_top_k_matches_brute_force(spark):
    raw = [(n, [math.sin(n * k + k) for k in range(1, 20)]) for n in range(130)]
    raw += [(130, None), (131, [float("nan")] * 19), (132, [1.0, None] + [0.0] * 17), (133, raw[7][1]), (133, raw[7][1])]
    rows = spark.createDataFrame(raw, "vec_id long, embedding array<double>")
    vectors = rows.select("vec_id", vector_search.whole_components(F.col("embedding"), 1024).alias("vector"))
    found = vector_search.top_inner_products(vectors, F.col("vec_id") % 10 == 0, k=5)
    whole = [(n, [math.floor(1024 * x) for x in v]) for n, v in raw if v and all(x is not None and math.isfinite(x) for x in v)]
    expected = []
    for query, q in whole:
        if query % 10 == 0:
            scored = sorted((-sum(a * b for a, b in zip(q, v, strict=True)), n) for n, v in whole if n != query)[:5]
            expected += [(query, rank, n, -score) for rank, (score, n) in enumerate(scored, 1)]
    assert sorted(map(tuple, found.collect())) == expected
