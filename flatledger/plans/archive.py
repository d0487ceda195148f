"""Retention job that bounds the size of the captured page archive."""

from pyspark.sql import DataFrame, SparkSession

from flatledger.scratch import resolve_output_dir
from flatledger.sources.inputs import validate_table_schemas, has_table, read_table
from flatledger.sources.page_archive import PageArchive

CAPTURE_TABLES = ["captures", "redesign_captures"]


def expire_page_archive(
    spark: SparkSession, source: str, output: str | None = None, keep_runs: int = 2
) -> DataFrame:
    """Retain the pages from each search's latest runs in `page_archive`, with HTML deduplicated, and expire the rest.

    First loads the source's capture tables in sequence; if there are none, only expires the existing archive.
    Then drops runs older than each search's last `keep_runs`, compacts small files, and deletes unreferenced HTML
    after verifying that every remaining page still resolves to its HTML. Files written by an earlier Spark
    application are not deleted, but are listed in each table's `_superseded.txt`.

    Returns each HTML document's digest, size, the captures and remaining pages that reference it, and its `state`:
    `kept`, `expired` with a dropped run, or `superseded` by later captures of its pages.
    """
    tables = [name for name in CAPTURE_TABLES if has_table(spark, source, name)]
    validate_table_schemas(spark, source, tables)
    archive = PageArchive(spark, f"{resolve_output_dir(spark, output)}/page_archive")
    for name in tables:
        archive.load(read_table(spark, source, name))
    return archive.expire(keep_runs)
