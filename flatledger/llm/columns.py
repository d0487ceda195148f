"""Column expressions shared by the operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    transform,
    when,
    xxhash64,
)

from flatledger.llm.arrays import CHUNK_BYTES, chunk_slices

WORD = r"[^\x20\x09-\x0D]+"


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def row_key(*columns: Column | str) -> Column:
    """Build a non-null join key that distinguishes rows that share a `doc_id` but differ in `columns`."""
    return F.struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(*columns).alias("content"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def quoted_columns(
    df: DataFrame, without: list[str] | tuple[str, ...] = ()
) -> list[Column]:
    """Return the columns not listed in `without`, backtick-quoted so that special characters are safe."""
    return [
        col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in without
    ]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append the fields of an expensive struct expression, replacing any columns with the same names.

    Expanding it with a generator stops the optimizer from duplicating it in downstream filters and projections.
    """
    field_names = df.select(struct).schema[0].dataType.names
    return df.select(*quoted_columns(df, without=field_names), inline(array(struct)))


def replace_text(documents: DataFrame, text: Column) -> DataFrame:
    """Replace `text` where it is not null, and update `n_chars` if that column exists."""
    updates = {"text": when(col("text").isNotNull(), text)}
    if "n_chars" in documents.columns:
        length = F.length(text).cast(documents.schema["n_chars"].dataType)
        updates["n_chars"] = when(text != col("text"), length).otherwise(col("n_chars"))
    return documents.withColumns(updates)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once. Inlined in a lambda, it would be re-evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def map_texts(
    compute: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    dtype: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute a column from the full `text` with an Arrow UDF. `compute` is called once per task with an iterator of chunks."""

    def compute_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from compute(
            texts[chunk].cast(pa.string())
            for texts in batches
            for chunk in chunk_slices(texts, chunk_bytes)
        )

    return arrow_udf(compute_in_chunks, dtype)(sanitized_text())
