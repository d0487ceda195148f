"""Parse snapshot CSV files, read either as a single `content` value or line by line, into validated records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    col,
    count_if,
    date_sub,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract,
    when,
)

from flatledger.functions import csv_text
from flatledger.functions.text import null_if_blank, null_if_empty
from flatledger.operators.csv_blocks import assemble_records
from flatledger.operators.diff import diff_sides
from flatledger.operators.skew import join_lookup, repartition_to_cores
from flatledger.schema import LISTING_COLUMNS, LISTING_HEADERS, SERIES_KEY
from flatledger.scratch import materialize_with_stats

# Files expected in a working folder: the new and the old snapshot of each feed.
FOLDER_FILE_NAMES = ["single.csv", "single_old.csv", "multi.csv", "multi_old.csv"]


def parse_files(files: DataFrame) -> DataFrame:
    """Parse files into one row per record: file metadata, `record_no`, the listing columns, `reason` and `record`.

    Record 0 is the header and represents the file itself; it is the only row for a rejected file. When a file is
    rejected or a record is quarantined, `reason` holds the cause and `record` holds the raw text.
    """
    file_keys = [name for name in files.columns if name != "content"]
    with_records = repartition_to_cores(files, file_keys).select(
        *file_keys, csv_text.records("content").alias("records")
    )
    header = get("records", 0)
    checked = with_records.withColumn("refusal", _file_reject_reason(header))
    output_records = when(isnull("refusal"), col("records")).otherwise(array(header))
    return _validate_records(
        checked.select(
            *file_keys,
            "refusal",
            posexplode_outer(output_records).alias("record_no", "record"),
        ),
        file_keys,
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse files of any size from the lines of their blocks. The output is identical to that of `parse_files`."""
    files, records = assemble_records(lines)
    file_keys = files.columns
    headers = files.join(records.filter("record_no = 0"), file_keys, "left").fillna(
        0, "record_no"
    )
    checked = materialize_with_stats(
        headers.withColumn("refusal", _file_reject_reason(col("record")))
    )
    valid_files = checked.narrowed(
        checked.rows.filter(isnull("refusal")).select(*file_keys, "refusal")
    )
    data_records = join_lookup(
        records.filter("record_no > 0"), valid_files, file_keys, ["record_no"]
    )
    return _validate_records(checked.rows.unionByName(data_records), file_keys)


def _file_reject_reason(header: Column) -> Column:
    is_invalid = csv_text.has_unclosed_quote(header) | (
        csv_text.cells(header) != lit([*LISTING_HEADERS.values()])
    )
    return when(header.isNull(), "empty_file").when(is_invalid, "wrong_header")


def _validate_records(records: DataFrame, file_keys: list[str]) -> DataFrame:
    reason = (
        when(isnotnull("refusal"), col("refusal"))
        .when(csv_text.has_unclosed_quote(col("record")), "unclosed_quote")
        .when(array_size("cells") < len(LISTING_COLUMNS), "too_few_cells")
        .when(array_size("cells") > len(LISTING_COLUMNS), "too_many_cells")
    )
    validated = records.withColumn("cells", csv_text.cells(col("record"))).withColumn(
        "reason", reason
    )
    return validated.select(
        *file_keys,
        col("record_no").cast("bigint"),
        *(
            null_if_empty(get("cells", index)).alias(name)
            for index, name in enumerate(LISTING_COLUMNS)
        ),
        "reason",
        when(isnotnull("reason"), col("record")).alias("record"),
    )


def accepted_records(parsed: DataFrame) -> DataFrame:
    """Return the valid records, excluding headers."""
    return parsed.filter("record_no > 0 and reason is null").drop("reason", "record")


def quarantined_records(parsed: DataFrame) -> DataFrame:
    """Return rejected files (record 0) and malformed records, with their reason and raw text."""
    return parsed.dropna(subset="reason").drop(*LISTING_COLUMNS)


def audit_files(parsed: DataFrame, folders: DataFrame) -> DataFrame:
    """Return the status and record counts of the four expected files for each search in `folders`."""
    is_data_record = col("record_no") > 0
    is_accepted = is_data_record & isnull("reason")
    count_conditions = {
        "n_accepted": is_accepted,
        "n_quarantined": is_data_record & isnotnull("reason"),
        "n_blank_ids": is_accepted & null_if_blank("id").isNull(),
        "n_missing_prices": is_accepted & isnull("price"),
    }
    file_stats = parsed.groupBy("search_id", "file_name").agg(
        bool_or(~is_data_record & isnotnull("reason")).alias("refused"),
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
    )
    expected_files = (
        folders.select("search_id")
        .distinct()
        .withColumn("file_name", explode(lit(FOLDER_FILE_NAMES)))
    )
    status = (
        when(isnull("refused"), "absent")
        .when(col("refused"), "refused")
        .when(col("n_quarantined") > 0, "damaged")
        .when(col("n_accepted") == 0, "header_only")
        .otherwise("ok")
    )
    audited = expected_files.join(file_stats, ["search_id", "file_name"], "left")
    return audited.select(
        "search_id", "file_name", status.alias("status"), *count_conditions
    ).fillna(0, list(count_conditions))


def diff_files(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the series whose new and old files are both readable, and the changes between those files."""
    files, records = _readable_feed_files(parsed)
    comparable_series = (
        files.groupBy(*SERIES_KEY).count().filter("count = 2").select(*SERIES_KEY)
    )
    return comparable_series, diff_sides(
        records.join(comparable_series, SERIES_KEY, "left_semi"), SERIES_KEY
    )


def files_to_snapshots(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one snapshot per readable file, dated by when the file was saved, and the rows of those snapshots.

    An old file dated on or after the new one lost its timestamp when copied, so it is dated a week before the new one.
    """
    files, records = _readable_feed_files(parsed)
    new_file_date = F.max(when(col("is_new"), col("saved_on"))).over(
        Window.partitionBy(*SERIES_KEY)
    )
    is_misdated = ~col("is_new") & (col("saved_on") >= new_file_date)
    snapshot_date = when(is_misdated, date_sub(new_file_date, 7)).otherwise(
        col("saved_on")
    )
    snapshots = files.select(
        *SERIES_KEY, "file_name", snapshot_date.alias("snapshot_date")
    )
    return snapshots, records.join(
        snapshots, [*SERIES_KEY, "file_name"]
    ).withColumnRenamed("record_no", "line_no")


def _readable_feed_files(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the readable working folder files and their accepted records, both with `feed` and `is_new` added."""
    feed_records = parsed.filter(col("file_name").isin(FOLDER_FILE_NAMES)).withColumns(
        {
            "feed": regexp_extract("file_name", "^[a-z]+", 0),
            "is_new": ~col("file_name").endswith("_old.csv"),
        }
    )
    return feed_records.filter("record_no = 0 and reason is null"), accepted_records(
        feed_records
    )
