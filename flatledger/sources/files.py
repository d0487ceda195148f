"""Readers and writers for overwrite-mode outputs: Parquet tables and CSV, text and HTML exports.

Sorted exports are split into part files so that no single task has to write, and no reader has to load, all the rows
of a large search. Most outputs have a single part.

On a mounted file system, tasks write new export directories directly; see `mounted`. Overwriting an existing
directory, or writing to any other storage, uses Spark's overwrite mode. Both produce the same content.
"""

import re
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    replace,
    substring_index,
    translate,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from flatledger.functions.values import part_number
from flatledger.operators.skew import join_lookup
from flatledger.scratch import materialize, materialize_with_stats
from flatledger.session import full_parallelism
from flatledger.sources.mounted import (
    create_files,
    held_files,
    mounted_path,
    walk_files,
)
from flatledger.sources.paths import exists, listed_files, write_text

RECORDS_PER_PART = 50_000
MARKER_EXTENSION = "nil"

# Escape quotes by doubling them, write empty strings unquoted, preserve whitespace, and treat `#` as a normal character.
CSV_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "comment": "\0",
}

# Makes the CSV writer output a single column verbatim, unless the value contains a line break or starts with a quote.
_PLAIN_TEXT_DIALECT = CSV_DIALECT | {"sep": "\r", "escapeQuotes": "false"}

# On local disks, Hadoop writes a checksum next to each file and then refuses to read files that were edited manually.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class _PartFiles(NamedTuple):
    """Rows to write as one file per distinct value of `keys`. The last key is the part number."""

    rows: DataFrame
    keys: list[str]
    order: list[str]
    content: list[str]
    lines_per_part: int


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        path, partitionBy=partition_by
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_csv(
    df: DataFrame,
    partitions_df: DataFrame,
    position_col: str,
    headers: dict[str, str],
    path: str,
    records_per_part: int = RECORDS_PER_PART,
    keep_others: bool = False,
) -> None:
    """Write one CSV per row of `partitions_df`, with the matching rows of `df` sorted by the 1-based `position_col`.

    The header is written as a regular first row of each part, so empty partitions also get a header.
    """
    keys = partitions_df.columns
    is_data = col("_is_data")
    starts_next_part = ((col(position_col) - 1) % records_per_part == 0) & (
        col(position_col) > 1
    )
    is_data_flags = when(starts_next_part, lit([False, True])).otherwise(lit([True]))
    first_headers_df = partitions_df.withColumns(
        {position_col: lit(1), "_is_data": lit(False)}
    )
    lines_df = (
        df.select(
            *keys, position_col, *headers, explode(is_data_flags).alias("_is_data")
        )
        .unionByName(first_headers_df, allowMissingColumns=True)
        .withColumn("part", part_number(position_col, records_per_part))
        .withColumns(
            {
                name: when(is_data, col(name)).otherwise(header)
                for name, header in headers.items()
            }
        )
    )
    parts = _PartFiles(
        lines_df,
        [*keys, "part"],
        ["_is_data", position_col],
        list(headers),
        records_per_part + 1,
    )
    _write_parts(parts, path, "csv", partitions_df if keep_others else None)


def write_lines(
    df: DataFrame, partitions_df: DataFrame, position_col: str, line_col: str, path: str
) -> None:
    """Write one text file per row of `partitions_df`, even if it is empty, and leave other partitions unchanged.

    Spark only creates a file if there is a row to write, so empty partitions get a null placeholder row. The CSV
    writer, unlike the text writer, outputs nothing for it. Line breaks within values are stripped, as URLs ignore them.
    """
    keys = partitions_df.columns
    lines_df = df.select(
        *keys, position_col, translate(line_col, "\r\n", "").alias(line_col)
    )
    blanks_df = partitions_df.join(
        df.filter(col(position_col) == 1), keys, "left_anti"
    ).withColumn(position_col, lit(1))
    parts_df = lines_df.unionByName(blanks_df, allowMissingColumns=True).withColumn(
        "part", part_number(position_col, RECORDS_PER_PART)
    )
    _write_parts(
        _PartFiles(
            parts_df, [*keys, "part"], [position_col], [line_col], RECORDS_PER_PART
        ),
        path,
        "txt",
        partitions_df,
    )


def write_documents(
    documents_df: DataFrame, keys: list[str], path: str, keep_others: bool = False
) -> None:
    """Write each row's `html`, which must be a single line, as a UTF-8 `.htm` file partitioned by `keys`.

    Uses the CSV writer because it is the only Spark writer with a configurable extension (three letters only).
    """
    partitions_df = documents_df.select(*keys[:-1]) if keep_others else None
    _write_parts(
        _PartFiles(documents_df, keys, [], ["html"], 1), path, "htm", partitions_df
    )


def replace_with_markers(
    partitions_df: DataFrame, dates: list[date], path: str, reason: str
) -> None:
    """Overwrite any existing output of the given partitions with a one-line `.nil` marker file stating the reason.

    The first column of `partitions_df` must contain values from `dates`. Unlike a header-only CSV, a marker cannot
    be mistaken for an empty result.
    """
    spark = partitions_df.sparkSession
    keys = partitions_df.columns
    existing_dirs = [
        date_dir
        for date_dir in (f"{path}/{keys[0]}={day}" for day in dates)
        if exists(spark, date_dir)
    ]
    if not existing_dirs or partitions_df.isEmpty():
        return
    root = mounted_path(spark, path)
    files_df = (
        held_files(partitions_df, root)
        if root
        else list_files(spark, path, partitions_df.schema.toDDL(), within=existing_dirs)
    )
    data_files_df = files_df.filter(~col("file_name").endswith(f".{MARKER_EXTENSION}"))
    targets_df = materialize(partitions_df.join(data_files_df, keys, "left_semi"))
    markers_df = targets_df.withColumns(
        {"part": lit(1), "notice": lit(f"withdrawn: {reason}")}
    )
    _overwrite_parts(
        _PartFiles(markers_df, [*keys, "part"], [], ["notice"], 1),
        path,
        MARKER_EXTENSION,
        keep_others=True,
    )


def list_files(
    spark: SparkSession,
    path: str,
    partition_schema: str,
    within: list[str] | None = None,
) -> DataFrame:
    """List the partition columns and `file_name` of non-empty files under `path`, or only `within` given directories."""
    if not exists(spark, path):
        return empty_table(spark, f"{partition_schema}, file_name string")
    files_df = spark.read.format("binaryFile").load(within or path, basePath=path)
    return files_df.select(*_file_columns(files_df, partition_schema)).drop(
        "modified_at"
    )


def list_parts(
    spark: SparkSession, path: str, partition_schema: str, extension: str
) -> DataFrame:
    """List the partition columns and `file_name` of the part files with the given extension."""
    if root := mounted_path(spark, path):
        return walk_files(
            spark, root, partition_schema, extension, with_content=False
        ).drop("content")
    return list_files(spark, path, partition_schema).filter(
        col("file_name").endswith(f".{extension}")
    )


def read_parts(
    spark: SparkSession, path: str, partition_schema: str, extension: str
) -> DataFrame:
    """Read the partition columns and `content` of the part files with the given extension."""
    if (root := mounted_path(spark, path)) and exists(spark, path):
        return walk_files(
            spark, root, partition_schema, extension, with_content=True
        ).drop("file_name")
    return read_whole_files(spark, path, partition_schema, f"*.{extension}").drop(
        "file_name", "modified_at"
    )


def read_documents(spark: SparkSession, path: str, partition_schema: str) -> DataFrame:
    """Read the partition columns and `html` of the files written by `write_documents`."""
    return read_parts(spark, path, partition_schema, "htm").withColumnRenamed(
        "content", "html"
    )


def read_whole_files(
    spark: SparkSession,
    path: str,
    partition_schema: str | None,
    pattern: str = "*",
    max_bytes: int | None = None,
) -> DataFrame:
    """Read each non-empty file of at most `max_bytes` as one row.

    Returns the partition columns, `file_name`, `modified_at` and `content`. Without `partition_schema`, `path` is
    searched recursively regardless of directory names, and `file_name` is the full path.
    """
    files_df = spark.read.text(
        path,
        wholetext=True,
        pathGlobFilter=pattern,
        recursiveFileLookup=not partition_schema,
    )
    filtered_df = (
        files_df
        if max_bytes is None
        else files_df.filter(col("_metadata.file_size") <= max_bytes)
    )
    return filtered_df.select(
        *_file_columns(files_df, partition_schema), col("value").alias("content")
    )


def read_all_files(
    spark: SparkSession,
    path: str,
    partition_schema: str,
    pattern: str,
    max_bytes: int | None = None,
) -> DataFrame:
    """Read files like `read_whole_files`, but include zero-byte files, with a null `modified_at`.

    The only wildcard supported in `pattern` is `*`.
    """
    paths_df = listed_files(spark.read.text(path)).select(
        _decode_url("url").alias("path")
    )
    schema = StructType.fromDDL(partition_schema)
    names_df = paths_df.select(
        *(
            regexp_extract("path", f".*/{key.name}=([^/]*)", 1).try_cast(key.dataType)
            for key in schema
        ),
        substring_index("path", "/", -1),
    ).toDF(*schema.names, "file_name")
    matched_df = names_df.filter(
        col("file_name").rlike(rf"\A{'.*'.join(map(re.escape, pattern.split('*')))}\z")
    )
    empty_files_df = matched_df.dropna().join(
        list_files(spark, path, partition_schema), names_df.columns, "left_anti"
    )
    non_empty_files_df = read_whole_files(
        spark, path, partition_schema, pattern, max_bytes
    )
    return non_empty_files_df.unionByName(
        empty_files_df.withColumn("content", lit("")), allowMissingColumns=True
    )


def read_file_lines(
    spark: SparkSession,
    path: str,
    partition_schema: str | None,
    pattern: str,
    over_bytes: int,
) -> DataFrame:
    """Read files larger than `over_bytes` line by line, in parallel according to Spark's split size.

    Returns one row per `line`, without its line feed or a leading byte-order mark, along with the partition columns,
    `file_name`, `modified_at` and `file_size`. Sort by `block`, then `index`, to restore line order. `file_name` is
    the same as in `read_whole_files`.
    """
    files_df = spark.read.text(
        path,
        lineSep="\n",
        pathGlobFilter=pattern,
        recursiveFileLookup=not partition_schema,
    )
    lines_df = files_df.filter(col("_metadata.file_size") > over_bytes).select(
        *_file_columns(files_df, partition_schema),
        "_metadata.file_size",
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line"),
    )
    return lines_df.withColumn("index", monotonically_increasing_id())


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).filter(lit(False))


def _file_columns(files_df: DataFrame, partition_schema: str | None) -> list[Column]:
    """Return the columns that identify each row's source file.

    A scan that finds no files has no partition columns, so missing ones default to null.
    """
    columns_by_name = {name: col(name) for name in files_df.columns}
    keys = StructType.fromDDL(partition_schema) if partition_schema else []
    return [
        *(
            columns_by_name.get(key.name, lit(None)).cast(key.dataType).alias(key.name)
            for key in keys
        ),
        _decode_url(
            "_metadata.file_name" if partition_schema else "_metadata.file_path"
        ).alias("file_name"),
        col("_metadata.file_modification_time").alias("modified_at"),
    ]


def _decode_url(url_col: str) -> Column:
    return url_decode(replace(url_col, lit("+"), lit("%2B")))


def _write_parts(
    parts: _PartFiles, path: str, extension: str, partitions_df: DataFrame | None
) -> None:
    """Write each part's rows to a single sorted file.

    By default, each part gets its own directory and the entire output is overwritten. If `partitions_df` is given
    (all keys except the part number), only those partitions are overwritten, and each contains its part files
    directly, ordered by file name.
    """
    spark, df, keep_others = (
        parts.rows.sparkSession,
        parts.rows,
        partitions_df is not None,
    )
    root = mounted_path(spark, path)
    is_new = not exists(spark, path)
    if not root or not (is_new or keep_others):
        return _overwrite_parts(parts, path, extension, keep_others)
    if not is_new:
        existing = materialize_with_stats(
            held_files(partitions_df, root).drop("file_name").distinct()
        )
        if existing.n_rows:
            overwrite_df, df = (
                join_lookup(df, existing, parts.keys[:-1], parts.keys[-1:], how)
                for how in ("semi", "anti")
            )
            _overwrite_parts(
                parts._replace(rows=overwrite_df), path, extension, keep_others
            )
    lines_df = df.select(
        *parts.keys, *parts.order, _format_line(parts.content, extension).alias("_line")
    )
    create_files(
        lines_df,
        parts.keys,
        parts.order,
        root,
        extension,
        depth=len(parts.keys) - keep_others,
    )
    write_text(spark, f"{path}/_SUCCESS")


def _overwrite_parts(
    parts: _PartFiles, path: str, extension: str, keep_others: bool
) -> None:
    """Write the same output as `_write_parts` using Spark's built-in writer.

    The number of shuffle partitions is fixed because the cost depends on the file count, whereas adaptive query
    execution would coalesce partitions by size in bytes.
    """
    df, keys = parts.rows, parts.keys
    repartition, partition_cols = (
        (df.repartitionByRange, keys[:-1]) if keep_others else (df.repartition, keys)
    )
    sorted_df = repartition(
        full_parallelism(df.sparkSession), *keys
    ).sortWithinPartitions(*keys, *parts.order)
    writer = (
        sorted_df.select(*partition_cols, *parts.content)
        .write.partitionBy(*partition_cols)
        .mode("overwrite")
    )
    overwrite_mode = "dynamic" if keep_others else "static"
    writer.options(
        partitionOverwriteMode=overwrite_mode,
        maxRecordsPerFile=parts.lines_per_part,
        **_NO_CHECKSUM_OPTIONS,
    )
    writer.options(
        **(CSV_DIALECT if extension == "csv" else _PLAIN_TEXT_DIALECT),
        extension=extension,
    ).csv(path)


def _format_line(content_cols: list[str], extension: str) -> Column:
    """Format a row as Spark's CSV writer would in the extension's dialect, or return null if it would write no line."""
    needs_quotes_pattern = r'[",\r\n]' if extension == "csv" else r'\A"|[\r\n]'

    def format_field(name: str) -> Column:
        value = coalesce(col(name).cast("string"), lit(""))
        quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        return when(value.rlike(needs_quotes_pattern), quoted).otherwise(value)

    return nullif(
        make_valid_utf8(concat_ws(",", *map(format_field, content_cols))), lit("")
    )
