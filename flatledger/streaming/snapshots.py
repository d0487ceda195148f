"""Streaming jobs that process snapshots as they are stored and announced in the manifest.

A listing is only known to have ended once the snapshot is complete, so diffs are triggered by the manifest
rather than by a watermark. Each stream persists its state in its own tables, versioned by batch id.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    greatest,
    isnotnull,
    lag,
    lit,
    struct,
)

from flatledger.functions.values import MONEY, money
from flatledger.operators.diff import diff_stored, order_changes
from flatledger.operators.reports import (
    SENDER,
    SUBJECT,
    address_messages,
    recipient_lines,
    render_pages,
)
from flatledger.operators.skew import broadcast_if_small, first_per_key
from flatledger.operators.snapshots import complete_snapshots, filter_valid_ids
from flatledger.schema import (
    COMPARISON_KEY,
    INPUT_SCHEMAS,
    MULTI,
    SERIES_KEY,
    SINGLE,
    SNAPSHOT_KEY,
    SNAPSHOT_SCHEMA,
)
from flatledger.scratch import materialize, materialize_with_stats, resolve_output_dir
from flatledger.sources.batches import AppendTable, UpsertTable
from flatledger.sources.inputs import read_table
from flatledger.sources.stores import change_log_table
from flatledger.streaming.runner import run_stream

_REPORT_KEY = ["search_id", "snapshot_date"]
_MESSAGE_SCHEMA = (
    "search_id bigint, snapshot_date date, line_no int, recipient string, sender string, subject string, "
    "ready_at timestamp, n_changes bigint"
)
_PRICE_LOW_SCHEMA = f"search_id bigint, id string, snapshot_date date, price {MONEY}"


def diff_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    arrivals: str | None = None,
) -> DataFrame:
    """Incrementally update the `changes` table as snapshots are announced. The result equals `diff_history`.

    A late-arriving snapshot adds its own changes and replaces those of its successor. While the stream runs,
    the affected feeds and dates are compacted and their obsolete files deleted.
    """
    job_dir = f"{resolve_output_dir(spark, output)}/diff_stream"
    announced = AppendTable(spark, f"{job_dir}/announced", SNAPSHOT_SCHEMA)
    changes = change_log_table(spark, f"{job_dir}/changes")

    def process_batch(manifest: DataFrame, batch: int) -> None:
        by_date = Window.partitionBy(*SERIES_KEY).orderBy("snapshot_date")
        with_previous = _record_announcements(
            announced, complete_snapshots(manifest), batch
        ).withColumns(
            {
                "previous_date": lag("snapshot_date").over(by_date),
                "previous_batch": lag("batch").over(by_date),
            }
        )
        pending = with_previous.filter(
            isnotnull("previous_date") & (greatest("batch", "previous_batch") == batch)
        )
        pending = pending.select(*COMPARISON_KEY)
        changes.replace(
            pending,
            diff_stored(read_table(spark, source, "listing_snapshots"), pending),
            batch,
        )
        changes.tidy()

    run_stream(spark, source, "snapshot_manifest", job_dir, arrivals, process_batch)
    announced.tidy()
    return changes.read()


def _record_announcements(
    announced: AppendTable, snapshots: DataFrame, batch: int
) -> DataFrame:
    """Append unseen snapshots. Return all announcements for the given searches, each with its first `batch`."""
    history = announced.tidy(before=batch).read_log(before=batch)
    existing = history.join(snapshots.select("search_id"), "search_id", "left_semi")
    combined = existing.unionByName(snapshots.withColumn("batch", lit(batch)))
    first_seen = materialize(first_per_key(combined, SNAPSHOT_KEY, ["batch"]))
    announced.append(first_seen.filter(col("batch") == batch), batch)
    return first_seen


def outbox_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    arrivals: str | None = None,
    sender: str = SENDER,
    subject: str = SUBJECT,
) -> DataFrame:
    """Queue a search's weekly message in `outbox` exactly once, as soon as both its feeds are announced.

    Announcements must arrive in `completed_at` order. Each feed is diffed against its previous snapshot as of
    that time, and report pages are written to `reports` before their messages are queued.
    """
    job_dir = f"{resolve_output_dir(spark, output)}/outbox_stream"
    announced = AppendTable(
        spark, f"{job_dir}/announced", INPUT_SCHEMAS["snapshot_manifest"]
    )
    outbox = AppendTable(spark, f"{job_dir}/outbox", _MESSAGE_SCHEMA)
    reports = AppendTable(
        spark,
        f"{job_dir}/reports",
        "search_id bigint, snapshot_date date, report_page int, n_rows int, html string",
    )

    def process_batch(manifest: DataFrame, batch: int) -> None:
        earliest = manifest.groupBy(*SNAPSHOT_KEY).agg(
            F.min("completed_at").alias("completed_at")
        )
        feeds = materialize(
            _newly_ready_snapshots(
                _record_announcements(announced, earliest, batch), batch
            )
        )
        ready = feeds.select(*_REPORT_KEY, "ready_at").distinct()

        comparisons = feeds.select(*COMPARISON_KEY).dropna()
        changes = diff_stored(
            read_table(spark, source, "listing_snapshots"), comparisons
        )
        reports.append(
            render_pages(
                order_changes(changes, _REPORT_KEY), ready.select(*_REPORT_KEY)
            ),
            batch,
        )

        counts = (
            reports.read_batches([batch])
            .groupBy(*_REPORT_KEY)
            .agg(F.sum("n_rows").alias("n_changes"))
        )
        recipients = recipient_lines(read_table(spark, source, "recipient_files"))
        outbox.append(
            address_messages(
                ready.join(counts, _REPORT_KEY),
                recipients,
                _REPORT_KEY,
                sender,
                subject,
            ),
            batch,
        )

    run_stream(
        spark,
        source,
        "snapshot_manifest",
        job_dir,
        arrivals,
        process_batch,
        in_order=True,
    )
    announced.tidy()
    return outbox.read()


def _newly_ready_snapshots(announced: DataFrame, batch: int) -> DataFrame:
    """Return both snapshots of each date completed by this batch, with `ready_at` and the `previous_date` as of then."""
    by_report = Window.partitionBy(*_REPORT_KEY)
    preceding = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("snapshot_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    feeds = announced.filter(col("feed").isin(SINGLE, MULTI)).repartition("search_id")
    annotated = feeds.withColumns(
        {
            "is_due": (count("*").over(by_report) == 2)
            & (F.max("batch").over(by_report) == batch),
            "ready_at": F.max("completed_at").over(by_report),
            "earlier": collect_list(struct("snapshot_date", "completed_at")).over(
                preceding
            ),
        }
    )
    completed_snapshots = F.filter(
        "earlier", lambda snapshot: snapshot.completed_at <= col("ready_at")
    )
    previous_date = array_max(completed_snapshots.snapshot_date).alias("previous_date")
    return annotated.filter("is_due").select(*SNAPSHOT_KEY, previous_date, "ready_at")


def price_low_alert_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    arrivals: str | None = None,
) -> DataFrame:
    """Emit an alert whenever a listing's price in a search drops below its previous minimum.

    Dates must arrive complete and in order. Alerts are appended to `alerts`. The only state is each listing's
    lowest price so far in `lows`, and a batch looks up only the listings it has a price for.
    """
    job_dir = f"{resolve_output_dir(spark, output)}/price_low_alert_stream"
    lows = UpsertTable(spark, f"{job_dir}/lows", _PRICE_LOW_SCHEMA, ["search_id", "id"])
    alerts = AppendTable(
        spark, f"{job_dir}/alerts", f"{_PRICE_LOW_SCHEMA}, previous_low {MONEY}"
    )

    def process_batch(rows: DataFrame, batch: int) -> None:
        new_lows = materialize(
            _find_new_price_lows(rows, lows.read_log(before=batch).drop("batch"))
        )
        alerts.append(new_lows.dropna(subset="previous_low"), batch)
        lows.append(first_per_key(new_lows, lows.key, ["price"]), batch)

    run_stream(
        spark,
        source,
        "listing_snapshots",
        job_dir,
        arrivals,
        process_batch,
        in_order=True,
    )
    lows.tidy()
    return alerts.read()


def _find_new_price_lows(rows: DataFrame, known_lows: DataFrame) -> DataFrame:
    keys = ["search_id", "id", "snapshot_date"]
    priced = (
        filter_valid_ids(rows)
        .select(*keys, money("price").alias("price"))
        .filter("price > 0")
    )
    daily_lows = materialize_with_stats(
        priced.groupBy(*keys).agg(
            F.min("price").alias("price"), lit(True).alias("is_new")
        )
    )
    matched_lows = known_lows.join(
        broadcast_if_small(daily_lows), ["search_id", "id"], "left_semi"
    )
    preceding = (
        Window.partitionBy("search_id", "id")
        .orderBy("snapshot_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history = daily_lows.rows.unionByName(matched_lows, allowMissingColumns=True)
    with_previous_low = history.withColumn(
        "previous_low", F.min("price").over(preceding)
    )
    return with_previous_low.filter(
        "is_new and (previous_low is null or price < previous_low)"
    )
