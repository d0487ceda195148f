"""Jobs that extract data from any table of web pages (`pages`) using configurable selectors."""

from pyspark.sql import DataFrame, SparkSession

from flatledger.functions import fields
from flatledger.operators.extract import (
    extract_first_matches,
    link_targets,
    extract_all_matches,
)
from flatledger.sources.inputs import read_table

PAGE_SUMMARY_SELECTORS = {
    "title": "title",
    "heading": "h1",
    "ad_text": "[class=ad]",
    "lang": "html@lang",
    "first_href": "a@href",
}


def page_first_fields(
    spark: SparkSession, source: str, selectors: dict[str, str] | None = None
) -> DataFrame:
    """Extract one column per selector from each page, using the selector's first match.

    The value is the matched element's text or, for `selector@name`, its `name` attribute.
    """
    pages = read_table(spark, source, "pages").select("page_id", "html")
    return extract_first_matches(pages, selectors or PAGE_SUMMARY_SELECTORS)


def page_element_texts(
    spark: SparkSession, source: str, selector: str = "h1, p, li"
) -> DataFrame:
    """Return one row per element that matches the selector, with its position, tag and text."""
    pages = read_table(spark, source, "pages").select("page_id", "html")
    return extract_all_matches(
        pages, selector, tag=fields.tag_name(), text=fields.text()
    )


def page_link_targets(
    spark: SparkSession, source: str, selector: str = "a"
) -> DataFrame:
    """Return the distinct links across all pages with their counts, prefixing each href with its page's origin."""
    return link_targets(read_table(spark, source, "pages"), selector)
