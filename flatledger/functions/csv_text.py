"""Column expressions that parse CSV text into records and cells.

Spark's CSV reader cannot number the records in a file, reject a single file out of many, or distinguish a short
record from one with empty cells, and it rewrites line breaks inside quotes. These expressions avoid those limitations
and run entirely in the JVM. All regex quantifiers are possessive, so matching runs in linear time and cannot
overflow the stack.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_PLAIN_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
# A quote is special only at the start of a cell. An unclosed quote extends to the end of the file.
_CELL = rf'(?:"{_QUOTED_TEXT}"?+)?+{_PLAIN_TEXT}'
_RECORD = rf"(?:\A\ufeff)?+({_CELL}(?:,{_CELL})*+)(?:\r?\n|\z)"


def records(content: Column | str) -> Column:
    """Split file content into raw records, dropping a leading byte-order mark and empty lines."""
    return array_remove(regexp_extract_all(content, lit(_RECORD), 1), "")


def cells(record: Column) -> Column:
    """Split a record into unquoted cell values."""
    raw_cells = regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_CELL}),"), 1)
    return when(record.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(record, ",")
    )


def has_unclosed_quote(record: Column) -> Column:
    return record.contains('"') & record.rlike(rf'\A(?:{_CELL},)*+"{_QUOTED_TEXT}\z')


def _unquote(cell: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"(.*)'
    unescaped = replace(regexp_extract(cell, pattern, 1), lit('""'), lit('"'))
    return when(
        cell.startswith('"'), concat(unescaped, regexp_extract(cell, pattern, 2))
    ).otherwise(cell)
