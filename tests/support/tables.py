"""Helpers for writing input tables from lists of dicts and comparing results."""

import csv
import math
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from flatledger.schema import LISTING_COLUMNS
from flatledger.statements import get_sql_statement

_TEXT = pa.string()
_ID = pa.int64()
_DATE = pa.date32()
_TIME = pa.timestamp("us", "UTC")
_SNAPSHOT_KEY_FIELDS = {"search_id": _ID, "feed": _TEXT, "snapshot_date": _DATE}
SCHEMAS = {
    "searches": {
        "search_id": _ID,
        "origin": _TEXT,
        "path": _TEXT,
        "params": pa.list_(pa.struct({"key": _TEXT, "value": _TEXT})),
    },
    "captures": {
        "capture_id": _ID,
        "search_id": _ID,
        "crawl_date": _DATE,
        "kind": _TEXT,
        "url": _TEXT,
        "page_no": pa.int32(),
        "fetched_at": _TIME,
        "stored_at": _TIME,
        "http_status": pa.int32(),
        "html": _TEXT,
    },
    "listing_snapshots": {
        **_SNAPSHOT_KEY_FIELDS,
        "line_no": _ID,
        **dict.fromkeys(LISTING_COLUMNS, _TEXT),
    },
    "snapshot_manifest": {**_SNAPSHOT_KEY_FIELDS, "completed_at": _TIME},
    "snapshot_files": {
        "search_id": _ID,
        "file_name": _TEXT,
        "saved_on": _DATE,
        "content": _TEXT,
    },
    "link_files": {"search_id": _ID, "content": _TEXT},
    "recipient_files": {"search_id": _ID, "content": _TEXT},
    "pages": {"page_id": _ID, "url": _TEXT, "html": _TEXT},
}
SCHEMAS["redesign_captures"] = SCHEMAS["captures"]


def week(number: int) -> date:
    return date(2025, 1, 6) + timedelta(weeks=number)


def make_utc_timestamp(day: date, minutes: float = 0) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc) + timedelta(
        minutes=minutes
    )


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the input table's schema. Missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table])), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables, leaving unspecified ones empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_rows(source: str, table: str) -> list[dict]:
    return pq.read_table(f"{source}/{table}.parquet").to_pylist()


def collect_as_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def query(source: str, name: str) -> list[dict]:
    """Run one of the library's SQL statements in DuckDB and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{source}/{table}.parquet").create_view(table)
        relation = connection.sql(get_sql_statement(name))
        return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal as multisets, with a small tolerance for floats."""
    actual = collect_as_dicts(actual) if isinstance(actual, DataFrame) else actual
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        close_values = {
            name: expected_row[name]
            for name in actual_row.keys() & expected_row.keys()
            if _is_close(actual_row[name], expected_row[name])
        }
        assert actual_row | close_values == expected_row
    assert len(actual) == len(expected)


def list_data_files(folder: Path) -> list[Path]:
    """List the data files under a folder, sorted by path with numbers in numeric order."""
    return sorted(
        folder.rglob("part-*"),
        key=lambda path: [(len(segment), segment) for segment in path.parts],
    )


def read_csv_parts(folder: Path) -> list[list[list[str]]]:
    """Return the records of each CSV part file under a folder."""
    parts = []
    for path in list_data_files(folder):
        with path.open(encoding="utf-8", newline="") as file:
            parts.append(list(csv.reader(file)))
    return parts


def _is_close(actual, expected) -> bool:
    return (
        isinstance(actual, float)
        and expected is not None
        and math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    )


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.timestamp()
    return value.normalize() if isinstance(value, Decimal) else value


def _sort_key(row: dict) -> list:
    """Build a sort key with non-float values first, so that float rounding cannot change the order."""
    values = [value for _, value in sorted(row.items())]
    exact_values = [
        _normalize_value(value) for value in values if type(value) is not float
    ]
    return [
        repr(exact_values),
        [round(value, 6) for value in values if type(value) is float],
    ]
