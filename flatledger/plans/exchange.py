"""Jobs that import, compare and export snapshot CSV files for the searches' working folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from flatledger.operators import snapshot_files
from flatledger.operators.diff import diff_stored, order_changes
from flatledger.operators.reports import render_pages
from flatledger.operators.skew import add_group_row_number
from flatledger.operators.snapshots import (
    latest_comparisons,
    latest_snapshots,
    read_snapshot_rows,
)
from flatledger.schema import (
    CHANGE_COLUMNS,
    CHANGE_HEADERS,
    LISTING_COLUMNS,
    LISTING_HEADERS,
    LISTING_SCHEMA,
    SNAPSHOT_KEY,
    SNAPSHOT_SCHEMA,
)
from flatledger.scratch import materialize, resolve_output_dir
from flatledger.sources.batches import ReplaceTable
from flatledger.sources.files import (
    RECORDS_PER_PART,
    read_parts,
    write_csv,
    write_documents,
    write_table,
)
from flatledger.sources.inputs import read_snapshot_files, read_store
from flatledger.sources.reporting import Reporting

_FILE_KEY = ["search_id", "file_name"]
_RECORD_SCHEMA = "search_id bigint, file_name string, saved_on date, record_no bigint"


def import_snapshot_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Import snapshot CSV files into a table, reading all fields as strings.

    A file with an invalid header is rejected entirely; a record with the wrong field count or an unclosed quote
    is quarantined. Updates `imported` and `import_quarantine`: re-importing a file replaces only that file's
    rows. A large file in a working folder is split across several tasks. Returns `imported`.
    """
    output = resolve_output_dir(spark, output)
    imported = ReplaceTable(
        spark,
        f"{output}/imported",
        f"{_RECORD_SCHEMA}, {LISTING_SCHEMA}",
        _FILE_KEY,
        ["record_no"],
    )
    quarantine_schema = f"{_RECORD_SCHEMA}, reason string, record string"
    quarantine = ReplaceTable(
        spark,
        f"{output}/import_quarantine",
        quarantine_schema,
        _FILE_KEY,
        ["record_no"],
    )

    parsed = materialize(_parse_snapshot_files(*read_snapshot_files(spark, source)))
    files = parsed.filter("record_no = 0")
    quarantine.replace(files, snapshot_files.quarantined_records(parsed))
    imported.replace(files, snapshot_files.accepted_records(parsed))
    quarantine.tidy()
    return imported.tidy().read()


def publish_snapshot_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the working folders' readable CSV files to `store`, so that `weekly_run` can continue from them.

    `weekly_run` also regenerates any reports derived from a snapshot that a file replaces.
    Returns each published file with its snapshot and its row count in the store.
    """
    reporting = Reporting(spark, resolve_output_dir(spark, output))
    snapshots, rows = snapshot_files.files_to_snapshots(
        _parse_folders(spark, source, LISTING_COLUMNS)
    )
    reporting.reopen(snapshots)
    reporting.store.publish(snapshots, rows, "file")
    row_counts = (
        reporting.store.rows().groupBy(*SNAPSHOT_KEY).agg(count("*").alias("n_rows"))
    )
    return snapshots.join(row_counts, SNAPSHOT_KEY, "left").fillna(0, "n_rows")


def snapshot_file_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report the status of each working folder's four files: absent, refused, header-only, damaged or ok."""
    files, lines = read_snapshot_files(spark, source)
    folders = (
        files
        if lines is None
        else files.select("search_id").union(lines.select("search_id"))
    )
    return snapshot_files.audit_files(
        _parse_snapshot_files(files, lines, snapshot_files.FOLDER_FILE_NAMES), folders
    )


def compare_snapshot_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Diff the old and new CSV files of both feeds in every working folder.

    A feed is skipped unless both its files are readable. Writes each compared search's changes, even if empty,
    as CSV to `folder_changes` and as an HTML table to `folder_tables`. Unparseable input goes to
    `folder_quarantine`.
    """
    output = resolve_output_dir(spark, output)
    parsed = _parse_folders(spark, source, ["id", "price", "link"])
    compared_feeds, changes = snapshot_files.diff_files(parsed)
    searches = materialize(compared_feeds.select("search_id").distinct())
    ordered_changes = order_changes(changes, ["search_id"])

    write_table(
        snapshot_files.quarantined_records(parsed), f"{output}/folder_quarantine"
    )
    write_csv(
        ordered_changes, searches, "pos", CHANGE_HEADERS, f"{output}/folder_changes"
    )
    html_tables = render_pages(
        ordered_changes, searches, rows_per_page=RECORDS_PER_PART
    )
    write_documents(
        html_tables, ["search_id", "report_page"], f"{output}/folder_tables"
    )
    return ordered_changes.select("search_id", "pos", "feed", *CHANGE_COLUMNS)


def export_snapshot_csv(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    records_per_part: int = RECORDS_PER_PART,
) -> DataFrame:
    """Export the latest complete snapshot of every search and feed as CSV, then read it back and return it.

    Overwrites `export`. The round trip is lossless, except that empty strings become null.
    """
    path = f"{resolve_output_dir(spark, output)}/export"
    stored_rows, manifest = read_store(spark, source)
    current_snapshots = latest_snapshots(manifest)
    records = add_group_row_number(
        read_snapshot_rows(stored_rows, current_snapshots),
        SNAPSHOT_KEY,
        ["line_no"],
        "record_no",
    )
    write_csv(
        records, current_snapshots, "record_no", LISTING_HEADERS, path, records_per_part
    )

    parts = read_parts(spark, path, f"{SNAPSHOT_SCHEMA}, part bigint", "csv")
    record_no = ((col("part") - 1) * records_per_part + col("record_no")).alias(
        "record_no"
    )
    return snapshot_files.accepted_records(snapshot_files.parse_files(parts)).select(
        *SNAPSHOT_KEY, record_no, *LISTING_COLUMNS
    )


def export_changes_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export each search's latest changes in both feeds as one CSV, in report order.

    Overwrites `latest_changes`. A search without changes gets a header-only file.
    """
    stored_rows, manifest = read_store(spark, source)
    comparisons = latest_comparisons(manifest)
    ordered_changes = order_changes(
        diff_stored(stored_rows, comparisons), ["search_id"]
    )
    searches = comparisons.select("search_id").distinct()
    write_csv(
        ordered_changes,
        searches,
        "pos",
        CHANGE_HEADERS,
        f"{resolve_output_dir(spark, output)}/latest_changes",
    )
    return ordered_changes.select("search_id", "pos", "feed", *CHANGE_COLUMNS)


def _parse_folders(spark: SparkSession, source: str, needed: list[str]) -> DataFrame:
    parsed = _parse_snapshot_files(
        *read_snapshot_files(spark, source), snapshot_files.FOLDER_FILE_NAMES
    )
    return materialize(
        parsed.drop(*(name for name in LISTING_COLUMNS if name not in needed))
    )


def _parse_snapshot_files(
    files: DataFrame, lines: DataFrame | None, file_names: list[str] | None = None
) -> DataFrame:
    file_filter = col("file_name").isin(file_names) if file_names else lit(True)
    parsed = snapshot_files.parse_files(files.filter(file_filter))
    return (
        parsed
        if lines is None
        else parsed.unionByName(snapshot_files.parse_lines(lines.filter(file_filter)))
    )
