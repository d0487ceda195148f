"""Check that vectorized parsing matches per-page parsing. All markup and invalid bytes are synthetic."""

import cProfile
import random

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_type

from flatledger.functions import page_batch
from flatledger.functions.fields import (
    attribute,
    select_all,
    first,
    record,
    next_sibling,
    text,
)
from flatledger.functions.markup import Page
from flatledger.functions.page_batch import PageBatch
from flatledger.operators import extract
from flatledger.operators.crawl import ALL_PARTS, MULTI_PARTS
from flatledger.operators.pages import page_fields
from flatledger.plans import crawl
from flatledger.portal import DEFAULT_PORTAL
from tests.support.tables import list_data_files, make_utc_timestamp, week, write_tables

ELEMENT_SPEC = record(
    plain=text(),
    styled=text(with_style=True),
    id=attribute("id"),
    next=next_sibling(None, text()),
    next_div=next_sibling("div", attribute("id")),
    inner=first("p, [id=1]", text()),
    items=select_all("b, li", attribute("id")),
)
ALL_ELEMENTS_SPEC = record(own=text(), elements=select_all("*", ELEMENT_SPEC))

TAGS = "p b i a li ul dl dt dd div span h1 h2 table tr td body html head svg br script style title xmp template".split()
HTML_FRAGMENTS = [
    template.format(tag)
    for tag in TAGS
    for template in ("<{}>", "</{}>", "<{} ID=1>", "</{} id=1>", "<{} id=2 />")
]
HTML_FRAGMENTS += """<!-- --> <!--> <!x> <? </ </> < > / " = & &amp; &am p; &#322; &nbsp; ż <P>""".split()
HTML_FRAGMENTS += [
    "\r",
    "\r\n",
    "\x85",
    '<p id=">">',
    '<div id="<b>">',
    "<a ",
    "</script ",
    *[" x ", "y", " "] * 15,
]


def check_and_flag_misnested_pages(pages: list[bytes]) -> list[bool]:
    """Return each page's misnested flag, after asserting that unflagged pages match the per-page parser."""
    batch = PageBatch(pa.array(pages, pa.binary()))
    dtype = to_arrow_type(ALL_ELEMENTS_SPEC.dtype)
    parsed_pages = [
        Page(html.decode("utf-8", "replace"))
        for html, misnested in zip(pages, batch.tangled)
        if not misnested
    ]
    expected = pa.array(
        [ALL_ELEMENTS_SPEC.read(page, page.document) for page in parsed_pages], dtype
    )
    assert (
        ALL_ELEMENTS_SPEC.read_all(batch, batch.documents[~batch.tangled])
        .cast(dtype)
        .to_pylist()
        == expected.to_pylist()
    )
    return batch.tangled.tolist()


def test_common_markup_errors_are_not_flagged_as_misnested():
    pages = [
        b"",
        b"<!DOCTYPE html><html id=1><head><title>a <b> &amp;</title></head><body><p>a </span> b</body> c",
        b"<ul><li>a<ul><li>b<li>c</ul><li><p>d<br>e</ul><dl><dt>f<dd>g</dl></p>",
        b'<div><script>if (a<b) "<p>"</script><style>a>b{}</style><!-- <p> --><p id="1>2">1 < 2\r\n3',
        b'<p>cut<b id="off',
        b'">off<p>\xc5',
        b"\xbc<p>\xff",
    ]
    assert not any(check_and_flag_misnested_pages(pages))


@pytest.mark.parametrize("seed", range(10))
def test_batch_parser_matches_per_page_parser_on_random_markup(seed):
    rng = random.Random(seed)
    fragments = HTML_FRAGMENTS if seed % 2 else rng.sample(HTML_FRAGMENTS, 25)
    assert not all(
        check_and_flag_misnested_pages(
            [
                "".join(rng.choices(fragments, k=rng.randrange(25))).encode()
                for _ in range(500)
            ]
        )
    )


def test_pages_over_nesting_limits_are_flagged_for_per_page_parsing(monkeypatch):
    assert check_and_flag_misnested_pages([b"<div>" * 300, b"<p>a"]) == [True, False]
    monkeypatch.setattr(page_batch, "MOST_NESTINGS", 10)
    assert check_and_flag_misnested_pages([b"<p>a", b"<div>" * 20, b"<p>b"]) == [
        False,
        True,
        False,
    ]


@pytest.mark.parametrize(
    "fewest, most_kinds", [(1, 512), (100, 512), (1000, 512), (1, 5)]
)
def test_vectorized_nesting_matches_sequential_nesting(monkeypatch, fewest, most_kinds):
    rng = random.Random(0)
    pages = [
        b"<div>" * 300,
        *(
            "".join(rng.choices(HTML_FRAGMENTS, k=rng.randrange(30))).encode()
            for _ in range(300)
        ),
    ]
    baseline_flags = check_and_flag_misnested_pages(pages)
    monkeypatch.setattr(page_batch, "FEWEST_ABREAST", fewest)
    monkeypatch.setattr(page_batch, "MOST_KINDS_ABREAST", most_kinds)
    assert check_and_flag_misnested_pages(pages) == baseline_flags


def test_attribute_selector_matches_any_attribute_syntax():
    hits = [
        'id="ab"',
        "ID='ab'",
        "id=ab",
        'id="&#97;b"',
        'hidden  id="ab" id="c"',
        'x=">"\nid = "ab"',
        'id="ab"/',
    ]
    misses = [
        'id="abc"',
        'id="AB"',
        'id="c" id="ab"',
        'x="ab"',
        """x=' id="ab"'""",
        'id="&amp;"',
        "ab",
    ]
    pages = [f'<p {attrs}>x</p></p id="ab">'.encode() for attrs in hits + misses]
    batch = PageBatch(pa.array(pages))
    actual = select_all("p[id=ab]", text()).read_all(batch, batch.documents)
    assert actual.to_pylist() == [["x"]] * len(hits) + [[]] * len(misses) and not any(
        check_and_flag_misnested_pages(pages)
    )


def test_python_call_count_does_not_grow_with_search_page_tags_or_irrelevant_links():
    card_template = '<li><div data-sentry-component="{}"><a data-cy="listing-item-link" href="/{}">Flat</a></div>'
    field = page_fields(DEFAULT_PORTAL, MULTI_PARTS)["search"]

    def count_calls(n_pages):
        pages = [
            card_template.format("AdvertCard", n)
            + card_template.format("CombinedInvestmentCard", "i")
            for n in range(n_pages)
        ]
        with cProfile.Profile() as profile:
            batch = PageBatch(pa.array(pages, pa.binary()))
            actual = field.read_all(batch, batch.documents)
        assert (
            actual.to_pylist()
            == [{"counter": None, "investments": [{"href": "/i"}]}] * n_pages
        )
        return sum(entry.callcount for entry in profile.getstats())

    small_batch_calls = count_calls(200)
    large_batch_calls = count_calls(2000)
    assert large_batch_calls < 1.1 * small_batch_calls


def test_all_crawl_fields_support_vectorized_reads():
    assert all(
        field.read_all for field in page_fields(DEFAULT_PORTAL, ALL_PARTS).values()
    )


def test_only_misnested_pages_fall_back_to_per_page_parsing(spark):
    marked_field = text()._replace(
        read=lambda page, element: f"singly {page.text(element, False)}"
    )
    pages_df = spark.createDataFrame(
        [(1, html) for html in ("<b>a</b>", "<p><b>b<p>c", "<b>d")],
        "n int, html string",
    )
    actual = extract.extract_fields(
        pages_df, {"bold": select_all("b", marked_field)}
    ).collect()
    assert sorted(row.bold for row in actual) == [
        ["a"],
        ["d"],
        ["singly b", "singly c"],
    ]


@pytest.mark.parametrize("n_bytes", [1, 100, 10**6])
def test_extracted_values_stay_aligned_with_rows_at_any_batch_size(
    spark, monkeypatch, n_bytes
):
    monkeypatch.setattr(extract, "PAGE_BATCH_BYTES", n_bytes)
    templates = [
        "<p>{0}<b>{0}</b>",
        "<p><b>{0}<p>x",
        None,
        "<div>" * 200 + "<p><b>{0}",
        "",
    ]
    rows = [
        (
            n,
            ["p", "b", "other", None][n % 4],
            templates[n % 5] and templates[n % 5].format(n),
        )
        for n in range(200)
    ]
    fields = {tag: select_all(tag, text()) for tag in ("p", "b")}

    def extract_per_page(name, kind, html):
        return (
            fields[name].read(page := Page(html), page.document)
            if name == kind and html is not None
            else None
        )

    actual_df = extract.extract_fields(
        spark.createDataFrame(rows, "n int, kind string, html string"),
        fields,
        chosen_by="kind",
    )
    expected = [
        (n, kind, *(extract_per_page(name, kind, html) for name in fields))
        for n, kind, html in rows
    ]
    assert sorted(actual_df.collect()) == expected


def test_multi_snapshot_is_built_without_per_page_parsing(spark, tmp_path, monkeypatch):
    origin = "https://portal.example"
    unit_html = """<h1 data-cy=adPageAdTitle>Flat</h1><b aria-label=Cena>9 zł</b><a data-sentry-component=MapLink>A,B</a>
        <p aria-label="Cena za metr kwadratowy">3 zł<p data-sentry-element=DetailsProperty>ID<!-- -->: <!-- -->17
        <div><div data-sentry-element=Item>Powierzchnia:</div><div>3m&sup2;</div></div>"""
    pages = [
        (
            "investment",
            f"/i?priceMax={DEFAULT_PORTAL.investment_price_cap}",
            "<a data-sentry-element=Link href=/u>",
        ),
        ("unit", "/u", unit_html),
    ]
    capture_defaults = {
        "search_id": 1,
        "crawl_date": week(0),
        "page_no": 1,
        "fetched_at": make_utc_timestamp(week(0)),
    }
    source = write_tables(
        tmp_path / "source",
        searches=[{"search_id": 1, "origin": origin, "path": "/s"}],
        link_files=[{"search_id": 1, "content": f"{origin}/i"}],
        captures=[
            capture_defaults
            | {
                "capture_id": capture_id,
                "kind": kind,
                "url": origin + path,
                "html": html,
            }
            for capture_id, (kind, path, html) in enumerate(pages)
        ],
    )
    monkeypatch.setattr(extract, "Page", None)
    listings_df = crawl.multi_snapshot(spark, source, f"{tmp_path}/output").select(
        "id", "price", "area", "city", "link"
    )
    assert listings_df.collect() == [("17", "9 zł", "3m²", "A", f"{origin}/u")]
    assert len(list_data_files(tmp_path / "output/multi")) == 1
