"""Tests for other page layouts: configurable selectors and selectors learned after a redesign. The pages are synthetic."""

import re
from datetime import timedelta

from flatledger.plans import crawl, web_pages
from tests.support.tables import make_utc_timestamp, week, write_tables


def make_offer_capture(advert_id, week_number, price_markup):
    html = (
        f'<i class="advert">1 zł</i>{price_markup}<div aria-label="Cena za metr kwadratowy">9 zł/m²</div>'
        f'<p data-sentry-element="DetailsContainer">ID: {advert_id}'
    )
    page = {
        "search_id": 1,
        "crawl_date": week(week_number),
        "kind": "offer",
        "url": f"/o/{advert_id}",
        "page_no": 1,
    }
    return page | {
        "capture_id": 100 * week_number + advert_id,
        "fetched_at": make_utc_timestamp(week(week_number)),
        "http_status": 200,
        "html": html,
    }


def make_redesigned_captures(captures):
    """Return two copies of the latest crawl's successful captures, dated a week later.

    The first keeps the original HTML; the second renames the attributes that selectors match on.
    """
    latest_date = max(row["crawl_date"] for row in captures)
    recrawled = [
        row
        | {
            "crawl_date": latest_date + timedelta(7),
            "capture_id": -row["capture_id"] - 1,
        }
        for row in captures
        if row["crawl_date"] == latest_date and row["http_status"] == 200
    ]
    attribute_pattern = re.compile(
        "(data-sentry-component|data-sentry-element|data-cy|aria-label)=", re.IGNORECASE
    )
    return recrawled, [
        row | {"html": attribute_pattern.sub(r"new-\1=", row["html"])}
        for row in recrawled
    ]


def test_selectors_are_configurable(spark, tmp_path):
    html = '<img src="a.png" alt="a@b"><h2>One</h2><em id="x">Two</em>'
    source = write_tables(tmp_path, pages=[{"page_id": 1, "html": html}])
    selectors = {"image": "[alt=a@b]@src", "caption": "[alt=a@b]", "none": "h1"}
    fields_df = web_pages.page_first_fields(spark, source, selectors)
    assert fields_df.first().asDict() == {
        "page_id": 1,
        "image": "a.png",
        "caption": "",
        "none": None,
    }
    texts_df = web_pages.page_element_texts(spark, source, "[id=x], h2")
    assert sorted(map(tuple, texts_df.collect())) == [
        (1, 1, "h2", "One"),
        (1, 2, "em", "Two"),
    ]
