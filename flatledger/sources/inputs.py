"""Readers for the input tables, each loaded with its declared schema from `<source>/<name>.parquet`.

If the Parquet file is missing, two fallback layouts are supported. The three tables that hold file contents can be
read from the raw files, in one working directory per search: `<source>/folders/search_id=<n>/`. The snapshots and
their manifest can be read from the store maintained by the weekly jobs, `<source>/store`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, to_date, when
from pyspark.sql.types import StructType

from flatledger.operators.snapshot_files import parse_files, parse_lines
from flatledger.schema import INPUT_SCHEMAS, LISTING_COLUMNS
from flatledger.session import whole_file_bytes
from flatledger.sources.files import read_all_files, read_file_lines, read_whole_files
from flatledger.sources.paths import exists
from flatledger.sources.stores import SnapshotStore

FILE_PATTERNS = {
    "snapshot_files": "*.csv",
    "link_files": "investments.txt",
    "recipient_files": "recipients.txt",
}
STORE_TABLES = ["listing_snapshots", "snapshot_manifest"]


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read an input table from whichever layout exists under `source`."""
    table_dir = _find_table_folder(spark, source, name)
    if table_dir is None:
        return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{source}/{name}.parquet"
        )
    if name in FILE_PATTERNS:
        df = _with_saved_on(
            read_all_files(spark, table_dir, "search_id bigint", FILE_PATTERNS[name])
        )
    else:
        store = SnapshotStore(spark, table_dir)
        df = store.manifest() if name == "snapshot_manifest" else store.rows()
    return df.select(*_declared_schema(name).names)


def has_table(spark: SparkSession, source: str, name: str) -> bool:
    return (
        exists(spark, f"{source}/{name}.parquet")
        or _find_table_folder(spark, source, name) is not None
    )


def has_snapshot_store(spark: SparkSession, source: str) -> bool:
    return any(has_table(spark, source, name) for name in STORE_TABLES)


def read_store(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    """Read the stored snapshot rows and the manifest of complete snapshots."""
    return read_table(spark, source, "listing_snapshots"), read_table(
        spark, source, "snapshot_manifest"
    )


def read_snapshot_files(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return the `snapshot_files` small enough to read whole, and the lines of the larger ones (None if there are none)."""
    table_dir = _find_table_folder(spark, source, "snapshot_files")
    if table_dir is None:
        return read_table(spark, source, "snapshot_files"), None
    read_args = (
        table_dir,
        "search_id bigint",
        FILE_PATTERNS["snapshot_files"],
        whole_file_bytes(spark),
    )
    lines_df = _with_saved_on(read_file_lines(spark, *read_args))
    return _with_saved_on(read_all_files(spark, *read_args)), (
        None if lines_df.isEmpty() else lines_df
    )


def read_snapshot_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read listings from a CSV file or a directory of CSV files of any size. An invalid header raises an error.

    Large files are split across tasks. Use this only for trusted files: short records are padded with nulls and
    long records lose their extra fields. `import_snapshot_csv` quarantines such records instead.
    """
    read_args = (path, None, "*", whole_file_bytes(spark))
    parsed_df = parse_files(read_whole_files(spark, *read_args))
    lines_df = read_file_lines(spark, *read_args)
    if not lines_df.isEmpty():
        parsed_df = parsed_df.unionByName(parse_lines(lines_df))
    header_error = raise_error(
        concat("file_name", lit(": the header does not conform to that of a snapshot"))
    )
    is_listing = when(col("record_no") > 0, True).when(
        col("reason") == "wrong_header", header_error
    )
    return parsed_df.filter(is_listing).select(*LISTING_COLUMNS)


def validate_table_schemas(
    spark: SparkSession, source: str, table_names: list[str]
) -> None:
    """Raise if a table is missing, or if a declared column is missing or has the wrong type.

    Spark would otherwise silently read a missing column as null.
    """
    errors = []
    for name in table_names:
        if not has_table(spark, source, name):
            errors.append(f"{name} is missing")
        if not exists(spark, f"{source}/{name}.parquet"):
            continue
        actual_types = dict(spark.read.parquet(f"{source}/{name}.parquet").dtypes)
        for field in _declared_schema(name):
            expected = field.dataType.simpleString()
            actual = actual_types.get(field.name, "missing")
            if actual != expected and (actual, expected) != ("int", "bigint"):
                errors.append(f"{name}.{field.name} is {actual}, expected {expected}")
    if errors:
        raise ValueError(f"invalid input in {source}: {'; '.join(errors)}")


def _with_saved_on(files_df: DataFrame) -> DataFrame:
    return files_df.withColumn("modified_at", to_date("modified_at")).withColumnRenamed(
        "modified_at", "saved_on"
    )


def _declared_schema(name: str) -> StructType:
    return StructType.fromDDL(INPUT_SCHEMAS[name])


def _find_table_folder(spark: SparkSession, source: str, name: str) -> str | None:
    """Return the fallback directory for a table that has no Parquet file, or None if there is none."""
    if name not in [*FILE_PATTERNS, *STORE_TABLES] or exists(
        spark, f"{source}/{name}.parquet"
    ):
        return None
    table_dir = f"{source}/folders" if name in FILE_PATTERNS else f"{source}/store"
    return table_dir if exists(spark, table_dir) else None
