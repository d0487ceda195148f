"""Deduplicate the fetcher's captures to one per page and parse the portal's fields from them.

A page may be fetched several times. The latest capture with HTML is used, regardless of its HTTP status; a page
with no such capture is treated as missing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, explode, ltrim, struct

from flatledger.functions import labels
from flatledger.functions.fields import (
    Field,
    attribute,
    select_all,
    first,
    field_map,
    record,
    next_sibling,
    text,
)
from flatledger.functions.text import drop_leading
from flatledger.operators.extract import extract_fields
from flatledger.operators.skew import first_per_key
from flatledger.portal import Portal
from flatledger.schema import PAGE_KEY, RUN_KEY

CAPTURE_COLUMNS = [*PAGE_KEY, "capture_id", "fetched_at", "http_status"]

# Include style text, because it is how an undisclosed rent is detected on the portal's pages.
PORTAL_TEXT = text(with_style=True)
ID_PREFIX_LENGTH = len("ID:")


def label_value_field(portal: Portal, kind: str) -> Field:
    """Build a field that extracts each label on a search, offer or unit page and its value from a sibling element."""
    label_selector = portal.selectors(kind).get("label", "dt")
    value_tag = {"search": "dd", "offer": None, "unit": "div"}[kind]
    return select_all(
        label_selector,
        record(label=PORTAL_TEXT, value=next_sibling(value_tag, PORTAL_TEXT)),
    )


def text_fields(portal: Portal, kind: str) -> dict[str, Field]:
    """Build the offer or unit page fields that are simply the text of their selector's first match."""
    return {
        name: first(selector, PORTAL_TEXT)
        for name, selector in portal.selectors(kind).items()
        if name != "label"
    }


def page_fields(portal: Portal, parts: list[str]) -> dict[str, Field]:
    """Build the field to extract for each page kind in `parts`. Add `cards` to include search pages' advert cards."""
    search_selectors = portal.selectors("search")
    investment_selectors = portal.selectors("investment")
    card_href = first(search_selectors["card_link"], attribute("href"))
    card = record(
        title=first(search_selectors["card_title"], PORTAL_TEXT),
        address=first(search_selectors["card_address"], PORTAL_TEXT),
        href=card_href,
        facts=label_value_field(portal, "search"),
    )
    card_fields = (
        {"cards": select_all(search_selectors["advert_card"], card)}
        if "cards" in parts
        else {}
    )
    fields_by_kind = {
        "search": record(
            counter=first(search_selectors["counter"], PORTAL_TEXT),
            investments=select_all(
                search_selectors["investment_card"], record(href=card_href)
            ),
            **card_fields,
        ),
        "offer": record(
            **text_fields(portal, "offer"), facts=label_value_field(portal, "offer")
        ),
        "investment": record(
            hrefs=select_all(investment_selectors["unit_anchor"], attribute("href")),
            next_button=first(
                investment_selectors["next_button"],
                record(disabled=attribute("aria-disabled")),
            ),
        ),
        "unit": record(
            **text_fields(portal, "unit"), facts=label_value_field(portal, "unit")
        ),
    }
    return {kind: field for kind, field in fields_by_kind.items() if kind in parts}


def latest_first_order() -> list[Column]:
    return [desc("fetched_at"), desc("capture_id")]


def get_latest_captures(captures: DataFrame) -> DataFrame:
    """Return the latest capture of each page. The input must already be filtered to captures that had HTML."""
    return first_per_key(captures, PAGE_KEY, latest_first_order())


def parse_captures(captures: DataFrame, fields_by_kind: dict[str, Field]) -> DataFrame:
    """Parse the captures of the requested kinds that have HTML, replacing `html` with one column per kind."""
    with_html = captures.filter(
        col("html").isNotNull() & col("kind").isin(list(fields_by_kind))
    )
    content_columns = [
        name for name in ("html", "stand_ins") if name in captures.columns
    ]
    return extract_fields(
        with_html.select(*CAPTURE_COLUMNS, *content_columns),
        fields_by_kind,
        chosen_by="kind",
    )


def parse_pages(captures: DataFrame, fields_by_kind: dict[str, Field]) -> DataFrame:
    """Return the latest parsed capture of each page of the requested kinds.

    Parsing the few superseded captures as well is cheaper than shuffling all the HTML to deduplicate first.
    """
    return get_latest_captures(parse_captures(captures, fields_by_kind))


def extract_ok_page_values(
    captures: DataFrame,
    fields_by_kind: dict[str, dict[str, Field]],
    name: str,
    value: str,
) -> DataFrame:
    """Return one row per page and field requested for its kind, in the columns named by `name` and `value`.

    Only pages whose latest capture with HTML has status 200 are included.
    """
    pages = parse_pages(
        captures, {kind: field_map(fields) for kind, fields in fields_by_kind.items()}
    ).filter("http_status = 200")
    return pages.select(
        *PAGE_KEY, "capture_id", explode(coalesce(*fields_by_kind)).alias(name, value)
    )


def pages_by_url(pages: DataFrame, kind: str, url_alias: str = "url") -> DataFrame:
    """Select the parsed fields of the pages of one kind (page 1 only), keyed by run and URL."""
    first_pages = pages.filter((col("kind") == kind) & (col("page_no") == 1))
    return first_pages.select(*RUN_KEY, col("url").alias(url_alias), f"{kind}.*")


def offer_details(pages: DataFrame) -> DataFrame:
    """Return one row per parsed offer page. `lone_rent` flags a rent label that has no value."""
    label_values = col("facts")
    targets = col("targets")
    offers = pages_by_url(pages, "offer", "link").withColumn(
        "targets", labels.offer_target_columns(label_values)
    )
    return offers.select(
        *RUN_KEY,
        "link",
        ltrim(drop_leading("id", ID_PREFIX_LENGTH)).alias("id"),
        "price",
        "price_per_m2",
        *(
            labels.last_value(label_values, targets, name).alias(name)
            for name in ("area", "rooms", "elevator")
        ),
        labels.clean_rent(labels.last_value(label_values, targets, "rent")).alias(
            "rent"
        ),
        labels.has_missing_value(label_values, targets, "rent").alias("lone_rent"),
    )


def unit_details(pages: DataFrame) -> DataFrame:
    """Return one row per parsed unit page."""
    label_values = col("facts")
    targets = col("targets")
    units = pages_by_url(pages, "unit", "link").withColumn(
        "targets", labels.unit_target_columns(label_values)
    )
    return units.select(
        *RUN_KEY,
        "link",
        drop_leading("id", ID_PREFIX_LENGTH).alias("id"),
        "price",
        "price_per_m2",
        "address",
        "title",
        labels.last_value(label_values, targets, "area").alias("area"),
        labels.last_value(label_values, targets, "rooms").alias("rooms"),
        labels.clean_rent(labels.last_value(label_values, targets, "rent")).alias(
            "rent"
        ),
        labels.last_value(label_values, targets, "elevator").alias("elevator"),
        labels.clean_floor(labels.last_value(label_values, targets, "floor")).alias(
            "floor"
        ),
    )


def fetch_outcomes(captures: DataFrame) -> DataFrame:
    """Summarize each page's fetches: `n_attempts`, whether any returned HTML (`answered`) and the `http_status`.

    The status comes from the latest capture with HTML, or from the latest attempt if none has any.
    """
    attempts = captures.select(
        *CAPTURE_COLUMNS, col("html").isNotNull().alias("answered")
    ).distinct()
    best_attempt = F.max(struct("answered", "fetched_at", "capture_id", "http_status"))
    outcomes = attempts.groupBy(*PAGE_KEY).agg(
        count("*").alias("n_attempts"), best_attempt.alias("best")
    )
    return outcomes.select(*PAGE_KEY, "n_attempts", "best.answered", "best.http_status")
