"""Canonical JSON serialization, and validation against the JSON Schema subset used by tool definitions."""

import json
import operator
import re
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from typing import Any

# Integers with more digits are serialized in exponent notation, so that `1e999999999` does not exhaust memory.
MAX_PLAIN_DIGITS = 100

_TYPE_NAMES = {
    type(None): {"null"},
    bool: {"boolean"},
    int: {"integer", "number"},
    float: {"number"},
    Decimal: {"number"},
    str: {"string"},
    list: {"array"},
    dict: {"object"},
}
# Maps each keyword to the type it applies to and the operator that compares a value (or its length) with the limit.
_LIMIT_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
_VALIDATED_KEYWORDS = {
    "type",
    "enum",
    "const",
    "pattern",
    "anyOf",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
_ENCODER = json.JSONEncoder(
    sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False
)


def parse(text: str) -> Any:
    """Parse JSON, preserving exact numeric values. Raise ValueError if it is invalid or cannot be re-serialized."""
    try:
        value = json.loads(text, parse_float=_parse_number, parse_int=_parse_number)
        canonical(value).encode()
    except RecursionError:
        raise ValueError("nested too deeply") from None
    except InvalidOperation:
        raise ValueError("an exponent is out of range") from None
    return value


def canonical(value: Any) -> str:
    """Serialize a value as canonical JSON: keys sorted by code point, no whitespace and minimal escaping."""
    try:
        return _ENCODER.encode(value)
    except TypeError:
        return _encode_with_decimals(value)


def check_schema(schema: dict | bool) -> None:
    """Raise ValueError if a schema uses an unsupported keyword, which `iter_violations` would silently ignore."""
    if isinstance(schema, bool):
        return
    if (
        unsupported := schema.keys()
        - _VALIDATED_KEYWORDS
        - _LIMIT_KEYWORDS.keys()
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(
            f"unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    subschemas = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in [
        *subschemas,
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", []),
    ]:
        check_schema(subschema)


def iter_violations(value: Any, schema: dict | bool, path: str = "$") -> Iterator[str]:
    """Yield `<path>: <keyword>` for each schema violation in a value."""
    if isinstance(schema, bool):
        yield from [] if schema else [f"{path}: not allowed"]
        return
    yield from (
        f"{path}: {keyword}"
        for keyword in sorted(schema)
        if not _satisfies_keyword(value, keyword, schema[keyword])
    )
    if isinstance(value, dict):
        yield from (
            f"{path}.{key}: required"
            for key in schema.get("required", [])
            if key not in value
        )
        for key in sorted(value):
            subschema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from iter_violations(value[key], subschema, f"{path}.{key}")
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )


def _satisfies_keyword(value: Any, keyword: str, constraint: Any) -> bool:
    types = _TYPE_NAMES[
        (
            int
            if type(value) is Decimal and value.as_tuple().exponent >= 0
            else type(value)
        )
    ]
    if keyword == "type":
        return not types.isdisjoint(
            [constraint] if isinstance(constraint, str) else constraint
        )
    if keyword in ("enum", "const"):
        allowed = parse(canonical(constraint if keyword == "enum" else [constraint]))
        return canonical(value) in map(canonical, allowed)
    if keyword == "pattern":
        return "string" not in types or re.search(constraint, value) is not None
    if keyword == "anyOf":
        return any(
            not any(iter_violations(value, subschema)) for subschema in constraint
        )
    if keyword in _LIMIT_KEYWORDS:
        applies_to, compare = _LIMIT_KEYWORDS[keyword]
        return applies_to not in types or compare(
            _to_decimal(value) if applies_to == "number" else len(value),
            _to_decimal(constraint),
        )
    return True


def _parse_number(text: str) -> int | float | Decimal:
    """Parse a number as an int or float if it round-trips exactly, otherwise as a Decimal.

    The resulting type depends only on the numeric value, not on its notation.
    """
    number = Decimal(text)
    sign, digits, exponent = number.as_tuple()
    significant_digits = tuple(bytes(digits).rstrip(b"\0"))
    exponent += len(digits) - len(significant_digits)
    if not significant_digits:
        return 0
    if exponent >= 0 and len(significant_digits) + exponent <= MAX_PLAIN_DIGITS:
        return int(number)
    if exponent < 0 and _to_decimal(float(number)) == number:
        return float(number)
    return Decimal((sign, significant_digits, exponent))


def _to_decimal(number: int | float | Decimal) -> Decimal:
    """Convert a number to Decimal via its string form, which for a float can differ from its exact binary value."""
    return Decimal(str(number))


def _encode_with_decimals(value: Any) -> str:
    """Serialize a value containing Decimals. Slower fallback for `canonical`, as the standard encoder rejects them."""
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_ENCODER.encode(key)}:{_encode_with_decimals(value[key])}"
                for key in sorted(value)
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_encode_with_decimals, value)) + "]"
    return str(value).lower() if isinstance(value, Decimal) else _ENCODER.encode(value)
