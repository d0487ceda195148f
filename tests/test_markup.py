"""Tests for HTML parsing and field extraction on a single page. The malformed markup is synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flatledger.functions.fields import (
    attribute,
    count,
    select_all,
    first,
    matches_any,
    record,
    next_sibling,
    tag_name,
    text,
)
from flatledger.functions.markup import Page


def read(html, field):
    page = Page(html, is_sought=matches_any(field.selectors))
    return field.read(page, page.document)


@pytest.mark.parametrize(
    "html, selector, texts",
    [
        ("<p> 30 <b>m²</b></p>", "p", ["30m²"]),
        ("<p>a  b<!-- c --> d&nbsp;</p>", "p", ["a  bd"]),
        ("<p>a<p>b<div>c</div>d</p>", "p", ["a", "b", ""]),
        (
            "<ul><li>a<ul><li>b<li>c</ul><li><p>d<li>e</ul>f",
            "li",
            ["abc", "b", "c", "d", "e"],
        ),
        ("<dl><dt>a<dd>b<dt>c</dl>d", "dt, dd", ["a", "b", "c"]),
        ("<h1>a<h2>b</h1>c", "h1, h2", ["a", "b"]),
        ("<table><tr><td>a<td><b>b<tr><td>c</table>d", "tr, b", ["ab", "b", "c"]),
        ("<p><b>a<p>b</b>c", "b", ["a", "b"]),
        ("<a>a<a>b</a>c", "a", ["a", "b"]),
        ("<b><i>a</b>b</i>c", "i", ["a", "b"]),
        ("<p>a </span> b</body> c", "p", ["a  b c"]),
        ("<span><div>a</span>b</div>c", "span", ["abc"]),
        ("<div/>a<br/>b", "div", ["ab"]),
        ("<svg><path/>a</svg>", "path", [""]),
        ("<p>1 < 2 <3 &lt; &amp &am &#322;", "p", ["1 < 2 <3 < & &am ł"]),
        ("<p>a\r\nb\rc", "p", ["a\nb\nc"]),
        ('<script>"<p>a</p>"</script><!-- <p>b --><p>c<script>d</script>', "p", ["c"]),
        ("<title>a <b> &amp; c</title>", "title, b", ["a <b> & c"]),
        ('<p>a<b title="x>y', "p, b", ["a"]),
        ("<p>a<!-- b <p>c", "p", ["a"]),
        ("<p>a<!-->b", "p", ["ab"]),
        (
            "<svg><title/><style/></svg><h1>real</h1><a href=/x>link",
            "h1, a",
            ["real", "link"],
        ),
        ("<title/><h1>still the title</title>", "h1", []),
        (
            "<div><template><h1>fake<b><td></template><h1>real</h1></div>",
            "div, h1, b",
            ["real", "real"],
        ),
        ("<script><!--<script>x</script><p>fake</p>--></script><p>real", "p", ["real"]),
        ("<script><!-- x</script><p>real", "p", ["real"]),
        ("<script><!--><script></script><p>real", "p", ["real"]),
        (
            "<noframes><p>a</noframes><noembed><p>b</noembed><xmp><p>&amp;</xmp>",
            "p, xmp",
            ["<p>&amp;"],
        ),
        (
            "<P CLASS=ad>a</P><p class='AD'>b<p class='ad x'>c<p title='>' class = \"ad\">d",
            "[class=ad]",
            ["a", "d"],
        ),
        (
            '<li aria-label="a, b">x</li><p aria-label="a, b">y',
            "li[aria-label=a, b]",
            ["x"],
        ),
    ],
)
def test_extracts_text_of_matching_elements(html, selector, texts):
    assert read(html, select_all(selector, text())) == texts


def test_style_text_is_included_only_when_requested():
    html = "<p><style>.a{}</style>b</p>"
    assert read(
        html, first("p", record(plain=text(), styled=text(with_style=True)))
    ) == ("b", ".a{}b")
    assert read("<p><style>.cut-off{", first("p", text(with_style=True))) == ".cut-off{"


def test_extracts_attributes():
    html = "<a href='/a?x=1&amp;y=2&copy=3&region'><a HREF=/b/ href=c><a href><a>"
    assert read(html, select_all("a", attribute("href"))) == [
        "/a?x=1&y=2&copy=3&region",
        "/b/",
        "",
        None,
    ]
    assert (
        read("<p><html lang=pl><html lang=en>", first("html", attribute("lang")))
        == "pl"
    )


def test_next_sibling_matches_only_later_children_of_same_parent():
    html = "<div><i>label</i> text <span><div>inner</div></span><div>value</div></div><p>outside"
    sibling_fields = record(
        any=next_sibling(None, tag_name()),
        div=next_sibling("div", text()),
        p=next_sibling("p", text()),
    )
    assert read(html, first("i", sibling_fields)) == ("span", "value", None)


def test_nested_fields_are_scoped_to_matched_element():
    assert read(
        "<li><b>a</b><li></li><b>c</b>", select_all("li", first("b", text()))
    ) == ["a", None]


@pytest.mark.parametrize("selector", ["", "div p", ".ad", "[class]", "p,,a"])
def test_unsupported_selector_raises(selector):
    with pytest.raises(ValueError, match="not a selector"):
        count(selector)


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<span>", "<b>", "<ul><li>", "<p><button>", "<b><div></b>", "<div></x>"],
)
def test_deeply_nested_text_is_extracted_once_in_linear_time(opening):
    start_time = time.process_time()
    assert read(opening * 20_000 + "<h1>hello</h1>", select_all("h1", text())) == [
        "hello"
    ]
    assert time.process_time() - start_time < 5


def test_unclosed_formatting_tags_add_overhead_only_when_selected():
    n_paragraphs = 10_000
    html = "".join(f"<p><font id={n}>{n}" for n in range(n_paragraphs))
    field = record(all=select_all("p", text()), marked=select_all("[id=7]", text()))
    page = Page(html, is_sought=matches_any(field.selectors))
    assert len(page.inside(page.document)) < 15 * n_paragraphs
    assert field.read(page, page.document) == (
        [*map(str, range(n_paragraphs))],
        [*map(str, range(7, n_paragraphs))],
    )


def test_unmatched_sibling_lookups_take_linear_time():
    start_time = time.process_time()
    assert (
        read("<dl>" + "<dt>x" * 40_000, select_all("dt", next_sibling("dd", text())))
        == [None] * 40_000
    )
    assert time.process_time() - start_time < 2


@pytest.mark.parametrize(
    "piece", ["<div>", "<p><b>x", "<a ", "<!--", "</x>", "<", "<script ", "&#1", "9"]
)
def test_pathological_pages_parse_within_time_limit(piece):
    start_time = time.process_time()
    Page("&#" + piece * 40_000)
    assert time.process_time() - start_time < 5


HTML_FRAGMENTS = "<p> </p> <b> </b> <a> </a> <li> <table> <td> </table> <body> </html> <svg/>".split()
HTML_FRAGMENTS += '<!-- --> <script> < > / " = & x'.split()


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS) | st.text(max_size=3)).map("".join))
def test_parses_arbitrary_input(html):
    assert read(
        html, select_all("*", record(text=text(), next=next_sibling(None, text())))
    )
