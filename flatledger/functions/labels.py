"""Column expressions that map a page's facts, an array of (label, value) structs, to listing columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    get,
    lit,
    lower,
    map_from_arrays,
    replace,
    reverse,
    substring_index,
    transform,
    try_element_at,
    when,
)

from flatledger.portal import (
    CARD_FLOOR_LABEL,
    NO_INFORMATION,
    OFFER_LABELS,
    STYLE_RULE_PREFIX,
    UNIT_LABELS,
)


def offer_label(label: Column) -> Column:
    """Normalize an offer label for matching by removing colons. Case is preserved."""
    return replace(label, lit(":"), lit(""))


def unit_label(label: Column) -> Column:
    """Normalize a unit label for matching by lowercasing it. Colons are preserved."""
    return lower(label)


def offer_target(label: Column) -> Column:
    """Return the target column name for a normalized offer label, or null if it is unmapped."""
    return try_element_at(
        map_from_arrays(lit([*OFFER_LABELS.values()]), lit([*OFFER_LABELS])), label
    )


def unit_target(label: Column) -> Column:
    """Return the target column name for a normalized unit label, or null if it is unmapped."""
    return coalesce(
        *(
            when(label.contains(substring), name)
            for name, substring in UNIT_LABELS.items()
        )
    )


def offer_target_columns(facts: Column) -> Column:
    """Return the target column name for each of an offer's facts."""
    return transform(transform(facts.label, offer_label), offer_target)


def unit_target_columns(facts: Column) -> Column:
    """Return the target column name for each of a unit's facts."""
    return transform(transform(facts.label, unit_label), unit_target)


def last_value(facts: Column, target_columns: Column, name: str) -> Column:
    """Return the value of the last fact mapped to column `name`, even if that value is null."""
    return get(
        facts,
        (array_size(facts) - array_position(reverse(target_columns), name)).cast("int"),
    ).value


def has_missing_value(facts: Column, target_columns: Column, name: str) -> Column:
    """Return whether any fact mapped to column `name` has a null value."""
    return (
        array_position(
            F.filter(target_columns, lambda _, index: facts[index].value.isNull()), name
        )
        > 0
    )


def card_floor(facts: Column) -> Column:
    """Return the last floor value on an advert card. Unlike on advert pages, null values are skipped."""
    floor_facts = F.filter(
        facts,
        lambda fact: fact.label.contains(CARD_FLOOR_LABEL) & fact.value.isNotNull(),
    )
    return try_element_at(floor_facts, lit(-1)).value


def clean_rent(rent: Column) -> Column:
    """Return the rent, or the portal's `NO_INFORMATION` placeholder if the page shows a button instead of a value."""
    return when(rent.startswith(STYLE_RULE_PREFIX), NO_INFORMATION).otherwise(rent)


def clean_floor(floor: Column) -> Column:
    """Strip the building's floor count from a floor value, e.g. `3/5` becomes `3`."""
    return substring_index(floor, "/", 1)
