"""Composable field extractors for HTML pages, each with its own Spark data type.

    record(title=first("h1", text()), links=select_all("a", attribute("href")))

A selector is `tag`, `[attribute=value]`, `tag[attribute=value]`, `*`, or a comma-separated list of these.
Attribute values must match exactly.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from flatledger.functions.markup import Element, Page
from flatledger.functions.page_batch import PageBatch

_SELECTOR_ALTERNATIVE = (
    r"\s*(?=[\w*\[])(?:\*|([\w-]+))?(?:\[([^\s=\]]+)=([^\]]*)\])?\s*(?:,|\Z)"
)
_ATTRIBUTE_NAME = re.compile(r"[^\s=\]]+")


class Field(NamedTuple):
    """A field extractor: its Spark type, the function that reads it from a page element, and the selectors it uses.

    `read_all` is an optional vectorized equivalent of `read` that handles many elements across a batch of pages.
    """

    dtype: DataType
    read: Callable[[Page, Element], Any]
    selectors: tuple[str, ...] = ()
    read_all: Callable[[PageBatch, np.ndarray], pa.Array] | None = None


def collect_selectors(fields: dict[str, Field]) -> tuple[str, ...]:
    return tuple(selector for field in fields.values() for selector in field.selectors)


def matches_any(selectors: Iterable[str]) -> Callable[[Element], bool]:
    alternatives = [
        alternative
        for selector in selectors
        for alternative in _parse_selector(selector)
    ]
    return lambda element: any(
        not name or element.attributes.get(name) == value
        for tag, name, value in alternatives
        if tag in ("", element.tag)
    )


def _parse_selector(selector: str) -> list[tuple[str, str, str]]:
    """Parse a selector into one (tag, attribute, value) tuple per alternative. Omitted parts are empty strings."""
    if not re.fullmatch(f"(?:{_SELECTOR_ALTERNATIVE})+", selector):
        raise ValueError(f"not a selector: {selector!r}")
    return [
        (tag.lower(), name.lower(), value)
        for tag, name, value in re.findall(_SELECTOR_ALTERNATIVE, selector)
    ]


def _make_finder(selector: str) -> Callable[[Page, Element], list[Element]]:
    """Build a function that finds an element's descendants matching the selector, or the page's override for it."""
    default_matcher = _make_matcher(selector)
    matcher_cache = {}

    def find(page: Page, scope: Element) -> list[Element]:
        if selector not in page.stand_ins:
            return default_matcher(page.inside(scope))
        override = page.stand_ins[selector]
        return (
            matcher_cache.get(override)
            or matcher_cache.setdefault(override, _make_matcher(override))
        )(page.inside(scope))

    return find


def _make_matcher(selector: str) -> Callable[[list[Element]], list[Element]]:
    """Build a function that filters a list of elements by the selector, preserving order."""

    def make_filter(
        tag: str, name: str, value: str
    ) -> Callable[[list[Element]], list[Element]]:
        if not name:
            return lambda elements: (
                [element for element in elements if element.tag == tag]
                if tag
                else elements
            )
        return lambda elements: [
            element
            for element in elements
            if name in element.attributes
            and element.attributes[name] == value
            and tag in ("", element.tag)
        ]

    filters = [make_filter(*alternative) for alternative in _parse_selector(selector)]

    def filter_any(elements: list[Element]) -> list[Element]:
        matches = {element for filter_fn in filters for element in filter_fn(elements)}
        return [element for element in elements if element in matches]

    return filters[0] if len(filters) == 1 else filter_any


def _read_field_or_null(
    field: Field, pages: PageBatch, elements: np.ndarray
) -> pa.Array:
    """Read the field from each element, returning null where the element index is -1."""
    is_found = elements >= 0
    return field.read_all(pages, elements[is_found]).take(
        pa.array(np.cumsum(is_found) - 1, mask=~is_found)
    )


def text(with_style: bool = False) -> Field:
    """Extract the element's text. Scripts are always excluded; style sheets are included only if `with_style`."""
    return Field(
        StringType(),
        lambda page, element: page.text(element, with_style),
        read_all=lambda pages, elements: pages.texts(elements, with_style),
    )


def tag_name() -> Field:
    return Field(StringType(), lambda page, element: element.tag)


def position() -> Field:
    """Extract the element's position as an integer that increases in document order."""
    return Field(IntegerType(), lambda page, element: element.start)


def attribute(name: str) -> Field:
    """Extract the attribute's value, or null if it is missing."""
    key = name.lower()
    return Field(
        StringType(),
        lambda page, element: element.attributes.get(key),
        read_all=lambda pages, elements: pages.attributes(elements, key),
    )


def concat_fields(*fields: Field) -> Field:
    """Concatenate string fields of the same element without a separator."""
    return Field(
        StringType(),
        lambda page, element: "".join([field.read(page, element) for field in fields]),
    )


def attribute_selectors(ignored_attributes: frozenset[str] = frozenset()) -> Field:
    """Extract the distinct `[attribute=value]` selectors of all descendants, excluding `ignored_attributes`."""
    return Field(
        ArrayType(StringType()),
        lambda page, scope: list(
            _group_by_selector(page.inside(scope), ignored_attributes)
        ),
    )


def by_attribute(
    field: Field, ignored_attributes: frozenset[str] = frozenset()
) -> Field:
    """Map each selector from `attribute_selectors` to the field values of its matching elements."""

    def read(page: Page, scope: Element) -> list:
        matches_by_selector = _group_by_selector(page.inside(scope), ignored_attributes)
        values = {
            element: field.read(page, element)
            for element in set().union(*matches_by_selector.values())
        }
        return [
            (selector, [values[element] for element in matches])
            for selector, matches in matches_by_selector.items()
        ]

    return Field(MapType(StringType(), ArrayType(field.dtype)), read, ("*",))


def _group_by_selector(
    elements: list[Element], ignored_attributes: frozenset[str]
) -> dict[str, list[Element]]:
    elements_by_attribute = defaultdict(list)
    for element in elements:
        if element.attributes:
            for pair in element.attributes.items():
                elements_by_attribute[pair].append(element)
    return {
        f"[{name}={value}]": matches
        for (name, value), matches in elements_by_attribute.items()
        if name not in ignored_attributes
        and "]" not in value
        and _ATTRIBUTE_NAME.fullmatch(name)
    }


def record(**fields: Field) -> Field:
    """Combine fields of the same element into a struct."""
    dtype = StructType(
        [StructField(name, field.dtype) for name, field in fields.items()]
    )
    readers = [field.read for field in fields.values()]

    def read_all(pages: PageBatch, elements: np.ndarray) -> pa.Array:
        return pa.StructArray.from_arrays(
            [field.read_all(pages, elements) for field in fields.values()], list(fields)
        )

    return Field(
        dtype,
        lambda page, element: tuple([read(page, element) for read in readers]),
        collect_selectors(fields),
        (
            read_all
            if fields and all(field.read_all for field in fields.values())
            else None
        ),
    )


def field_map(fields: dict[str, Field]) -> Field:
    """Combine fields of the same element into a map. All fields must have the same type."""
    dtype = next((field.dtype for field in fields.values()), StringType())
    return Field(
        MapType(StringType(), dtype),
        lambda page, element: [
            (name, field.read(page, element)) for name, field in fields.items()
        ],
        collect_selectors(fields),
    )


def first(selector: str, field: Field) -> Field:
    """Extract the field from the first matching descendant, or null if there is none."""
    find = _make_finder(selector)
    alternatives = _parse_selector(selector)
    read = field.read
    return Field(
        field.dtype,
        lambda page, scope: (
            read(page, matches[0]) if (matches := find(page, scope)) else None
        ),
        (selector, *field.selectors),
        field.read_all
        and (
            lambda pages, scopes: _read_field_or_null(
                field, pages, pages.first_inside(scopes, alternatives)
            )
        ),
    )


def select_all(selector: str, field: Field) -> Field:
    """Extract the field from every matching descendant, as an array in document order."""
    find = _make_finder(selector)
    alternatives = _parse_selector(selector)
    read = field.read

    def read_all(pages: PageBatch, scopes: np.ndarray) -> pa.Array:
        offsets, matches = pages.all_inside(scopes, alternatives)
        return pa.LargeListArray.from_arrays(offsets, field.read_all(pages, matches))

    return Field(
        ArrayType(field.dtype),
        lambda page, scope: [read(page, element) for element in find(page, scope)],
        (selector, *field.selectors),
        field.read_all and read_all,
    )


def count(selector: str) -> Field:
    """Count the descendants that match the selector."""
    find = _make_finder(selector)
    return Field(IntegerType(), lambda page, scope: len(find(page, scope)), (selector,))


def next_sibling(tag: str | None, field: Field) -> Field:
    """Extract the field from the first following sibling with this tag (any tag if None), or null if there is none.

    The sibling does not have to be adjacent.
    """

    def read(page: Page, element: Element) -> Any:
        sibling = page.next_sibling(element, tag)
        return sibling and field.read(page, sibling)

    def read_all(pages: PageBatch, elements: np.ndarray) -> pa.Array:
        return _read_field_or_null(field, pages, pages.next_siblings(elements, tag))

    return Field(field.dtype, read, field.selectors, field.read_all and read_all)
