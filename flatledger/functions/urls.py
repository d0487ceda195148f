"""Column functions for building and parsing URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    get,
    lit,
    regexp_extract,
    substring_index,
    transform,
    url_encode,
    when,
)

from flatledger.functions.text import to_column, null_if_empty


def query_string(params: Column | str) -> Column:
    """Build a form-encoded `?key=value&...`, skipping entries with a null key or value. Empty if none remain."""
    entries = transform(
        params, lambda p: concat(url_encode(p.key), lit("="), url_encode(p.value))
    )
    joined = null_if_empty(array_join(entries, "&"))
    return coalesce(concat(lit("?"), joined), lit(""))


def first_param(params: Column | str, key: str) -> Column:
    return get(F.filter(params, lambda p: p.key == key), 0).value


def resolve_link(origin: Column | str, href: Column | str) -> Column:
    """Prepend the origin to the href, even an absolute one, because pages are captured under exactly this URL."""
    return concat(origin, href)


def with_price_cap(url: Column | str, price_cap: int) -> Column:
    """Append a maximum price filter to the URL of an investment's unit list."""
    return concat(url, lit(f"?priceMax={price_cap}"))


def origin_of(url: Column | str) -> Column:
    """Extract the scheme and host, or return null if the URL has no `://`."""
    return null_if_empty(regexp_extract(url, r"(?s)\A(.*?://[^/?#]*)", 1))


def advert_slug(link: Column | str) -> Column:
    """Extract the slug from a link ending in `/<slug>-ID<token>`, or return null."""
    slug = regexp_extract(substring_index(link, "/", -1), r"(?s)\A(.*)-ID", 1)
    return when(to_column(link).contains("/"), null_if_empty(slug))
