"""Jobs that build reports and emails about the latest changes. A separate tool sends the emails."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower

from flatledger.operators import reports
from flatledger.operators.diff import diff_stored, order_changes
from flatledger.operators.reports import ROWS_PER_PAGE, SENDER, SUBJECT
from flatledger.operators.snapshots import latest_comparisons
from flatledger.plans.changes import snapshot_diff
from flatledger.scratch import materialize, resolve_output_dir
from flatledger.sources.files import read_documents, write_documents, write_table
from flatledger.sources.inputs import read_store, read_table


def change_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rows_per_page: int = ROWS_PER_PAGE,
) -> DataFrame:
    """Render each search's latest changes in both feeds as HTML pages. A search without changes still gets one page.

    Overwrites `reports` with one file per page. The returned `html` column is read back from those files.
    """
    stored_rows, manifest = read_store(spark, source)
    comparisons = latest_comparisons(manifest)
    ordered_changes = order_changes(
        diff_stored(stored_rows, comparisons), ["search_id"]
    )
    pages = materialize(
        reports.render_pages(
            ordered_changes, comparisons.select("search_id"), rows_per_page
        )
    )

    path = f"{resolve_output_dir(spark, output)}/reports"
    page_key = ["search_id", "report_page"]
    write_documents(pages, page_key, path)
    return pages.drop("html").join(
        read_documents(spark, path, "search_id bigint, report_page int"), page_key
    )


def mail_outbox(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    sender: str = SENDER,
    subject: str = SUBJECT,
) -> DataFrame:
    """Write the report pages and build one email per page and line of the search's recipient file.

    Overwrites `reports` and `latest_outbox`. Recipient lines are passed through unchanged, including blank
    and duplicate ones.
    """
    output = resolve_output_dir(spark, output)
    recipients = reports.recipient_lines(read_table(spark, source, "recipient_files"))
    outbox = reports.build_outbox(
        change_report(spark, source, output), recipients, ["search_id"], sender, subject
    )
    return write_table(outbox, f"{output}/latest_outbox")


def recipient_audit(spark: SparkSession, source: str) -> DataFrame:
    """Validate every line of the recipient files, since the outbox uses them without validation.

    A line is `blank`, `malformed`, `repeated` (a case-insensitive duplicate of an earlier address in its file) or `ok`.
    """
    return reports.audit_recipients(
        reports.recipient_lines(read_table(spark, source, "recipient_files"))
    )


def recipient_digest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build one digest per recipient of the latest changes across all the searches they subscribe to.

    Addresses are compared in lower case. Non-blank lines that are not valid addresses go to `recipient_rejects`.
    """
    recipients = reports.recipient_lines(
        read_table(spark, source, "recipient_files")
    ).filter("recipient != ''")
    is_valid = reports.is_mail_address(col("recipient"))
    rejects = recipients.filter(~is_valid).withColumn(
        "reason", lit("malformed_address")
    )
    write_table(rejects, f"{resolve_output_dir(spark, output)}/recipient_rejects")
    subscriptions = recipients.filter(is_valid).select(
        "search_id", lower("recipient").alias("recipient")
    )
    return reports.digest(snapshot_diff(spark, source), subscriptions)
