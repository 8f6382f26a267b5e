"""Main text of pages made up for the tests: names inside articles, formulas, broken markup and deep nesting."""

import time

import pytest

from contrail.llm.html_text import extracted, main_text

PAGE = """<html><body><nav class="menu"><a href="/">Home</a></nav><article><h1>Title</h1>
<p>A long text, with marks. And more text, too.</p>{}</article><footer>Imprint</footer></body></html>"""
ARTICLE = "Title\nA long text, with marks. And more text, too."


@pytest.mark.parametrize(
    ("part", "text"),
    [
        ('<section id="related-work"><p>Others did it before.</p></section>', "\nOthers did it before."),
        ('<div class="cookie-recipe"><p>Mix sugar, and salt.</p></div>', "\nMix sugar, and salt."),
        ('<div class="share-price"><p>Up, by ten.</p></div>', "\nUp, by ten."),
        ('<div class="related-posts"><p>Other, posts.</p></div>', ""),
        ('<div class="ad-slot-2"><p>Buy, now.</p></div>', ""),
        ("<ul><li class=ad>Buy, now.<li>A point.</ul>", "\nA point."),
        ("<p>It is <math><msup><mi>b</mi><mn>2</mn></msup><annotation>b^2</annotation></math>, as said.</p>", "\nIt is b2, as said."),
        ('<p>See <svg><title>Icon</title><g><path d="1"/></g></svg>this <script>x("<p>")</script>text.</p>', "\nSee this text."),
        ('<p title="a > b">An attribute.</p>', "\nAn attribute."),
    ],
)
def test_only_the_article_is_text(part, text):
    assert main_text(PAGE.format(part)) == ARTICLE + text


@pytest.mark.parametrize(
    "html",
    ["a <b c " * 150_000, '<b c ">" ' * 100_000, "x <b c " * 100_000 + '">', "<div>x." * 20_000, "<div>" * 20_000 + "x" + "</div>" * 20_000],
    ids=["no end", "ends in quotes", "one end", "nested text", "nested"],
)
def test_broken_and_deep_pages_take_no_longer_than_their_length(html):
    begun = time.process_time()
    assert "x" in main_text(html) or "b" in html
    assert time.process_time() - begun < 20


def test_rows_repeat_and_other_columns_do_not_matter(spark):
    schema = "page_id long, url string, html string, text string, n_chars string"
    rows = [(1, "u", PAGE.format(""), "x", "y"), (1, "u", PAGE.format(""), "x", "y"), (2, None, None, None, None), (None, "v", "", "", "")]
    pages = spark.createDataFrame(rows, schema)
    found = [tuple(r) for r in extracted(pages).orderBy("page_id").collect()]
    assert found == [(None, "v", "", 0), (1, "u", ARTICLE, len(ARTICLE)), (1, "u", ARTICLE, len(ARTICLE)), (2, None, "", 0)]
    assert extracted(pages.where("false")).collect() == []
