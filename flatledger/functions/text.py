"""Column functions for whitespace handling, line splitting, slugs and HTML escaping."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    replace,
    substr,
    translate,
)

from flatledger.functions.markup import WHITE_SPACE

# Line breaks are escaped too: an HTML parser would normalize CR to LF, and each page is stored as a single line.
HTML_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\r": "&#13;",
    "\n": "&#10;",
}


def to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's `trim` only removes spaces."""
    return btrim(text, lit(WHITE_SPACE))


def remove_whitespace(text: Column | str) -> Column:
    """Remove all Unicode whitespace."""
    return translate(text, WHITE_SPACE, "")


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def null_if_blank(text: Column | str) -> Column:
    """Strip the text and return null if the result is empty."""
    return null_if_empty(strip(text))


def drop_leading(text: Column | str, n_characters: int) -> Column:
    return substr(text, lit(n_characters + 1))


def lines(content: Column | str) -> Column:
    """Split file content into lines terminated by LF, CRLF, CR or end of file. An empty file has no lines."""
    return regexp_extract_all(content, lit(r"(?!\z)([^\r\n]*+)(?:\r\n?|\n|\z)"), 1)


def place_slug(name: Column | str) -> Column:
    """Slugify a place name for search paths: lowercase, no Polish diacritics, hyphens instead of spaces."""
    return translate(lower(name), "ąćęłńóśźż ", "acelnoszz-")


def escape_html(text: Column | str) -> Column:
    """Escape text so that it round-trips through an HTML parser. Null becomes an empty string."""
    escaped = coalesce(text, lit(""))
    for character, entity in HTML_ESCAPES.items():
        escaped = replace(escaped, lit(character), lit(entity))
    return escaped
