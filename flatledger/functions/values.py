"""Parse scraped text into numbers, booleans and address levels. Malformed text yields null, never an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    regexp_extract,
    replace,
    split,
    try_divide,
    try_element_at,
    when,
)

from flatledger.functions.text import (
    to_column,
    null_if_blank,
    null_if_empty,
    remove_whitespace,
)
from flatledger.schema import ADDRESS_LEVELS

MONEY = "decimal(14,2)"
SQUARE_METRES = "decimal(8,2)"

# Prices below this threshold, in PLN per square metre, are treated as data entry errors.
MIN_PLAUSIBLE_PRICE_PER_M2 = 2000


def parse_integer(text: Column, max_digits: int, dtype: str = "int") -> Column:
    """Parse a string of 1 to `max_digits` ASCII digits."""
    return null_if_empty(regexp_extract(text, rf"\A[0-9]{{1,{max_digits}}}\z", 0)).cast(
        dtype
    )


def _parse_amount(text: Column | str, unit: str, dtype: str) -> Column:
    """Parse a number with up to two decimal places (comma or point separator), followed by exactly `unit`."""
    normalized = replace(remove_whitespace(text), lit(","), lit("."))
    return null_if_empty(
        regexp_extract(normalized, rf"\A([0-9]++(?:\.[0-9]{{1,2}})?){unit}\z", 1)
    ).try_cast(dtype)


def money(text: Column | str) -> Column:
    """Parse a PLN amount such as `255 000,50 zł`."""
    return _parse_amount(text, "zł", MONEY)


def money_per_m2(text: Column | str) -> Column:
    return _parse_amount(text, "zł/m²", MONEY)


def square_metres(text: Column | str) -> Column:
    return _parse_amount(text, "m²", SQUARE_METRES)


def room_count(text: Column | str) -> Column:
    return parse_integer(remove_whitespace(text), 3)


def floor_number(text: Column | str) -> Column:
    """Parse the floor from values such as `3`, `3/5` or `-1`. The ground floor, `parter`, maps to 0."""
    floor_text = null_if_empty(
        regexp_extract(remove_whitespace(text), r"\A(parter|-?[0-9]{1,3})(?:/|\z)", 1)
    )
    return replace(floor_text, lit("parter"), lit("0")).cast("int")


def yes_or_no(text: Column | str) -> Column:
    normalized = remove_whitespace(text)
    return when(normalized == "tak", True).when(normalized == "nie", False)


VALUE_PARSERS = {
    "price": money,
    "area": square_metres,
    "price_per_m2": money_per_m2,
    "rooms": room_count,
    "floor": floor_number,
    "elevator": yes_or_no,
    "rent": money,
}


def typed_column(name: str) -> Column:
    """Parse a listing column to its target type. IDs and address levels are stripped; columns with no parser pass through."""
    if name in VALUE_PARSERS:
        return VALUE_PARSERS[name](name).alias(name)
    if name == "id" or name in ADDRESS_LEVELS:
        return null_if_blank(name).alias(name)
    return col(name)


def to_hundredths(amount: Column | str) -> Column:
    """Convert a price or area to an exact integer number of hundredths."""
    return (to_column(amount) * 100).cast("bigint")


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide two amounts as doubles, returning null if the divisor is 0."""
    return try_divide(
        to_column(dividend).cast("double"), to_column(divisor).cast("double")
    )


def rate(price: Column, area: Column) -> Column:
    """Return the price in PLN per square metre, or null if it is undefined or implausibly low."""
    is_plausible = (area > 0) & (price >= area * MIN_PLAUSIBLE_PRICE_PER_M2)
    return when(is_plausible, safe_divide(price, area))


def price_per_m2_sort_key(price: Column, area: Column) -> Column:
    """Return a sort key for price / area with enough precision to distinguish any two different ratios."""
    return try_divide((price * 10**12).cast("decimal(26,2)"), area)


def part_number(position: str, rows_per_part: int) -> Column:
    """Return the 1-based number of the part or page that contains a position."""
    return expr(f"int(({position} - 1) div {rows_per_part} + 1)")


def split_address(address: Column | str) -> dict[str, Column]:
    """Split a comma-separated address into levels, assigned from the right. Whitespace is preserved."""
    parts = split(address, ",")
    return {
        level: try_element_at(parts, lit(index - len(ADDRESS_LEVELS)))
        for index, level in enumerate(ADDRESS_LEVELS)
    }
