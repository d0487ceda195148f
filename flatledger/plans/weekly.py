"""Jobs that load a weekly crawl into the stores, and the end-to-end weekly pipeline."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    try_element_at,
    when,
)

from flatledger.operators.crawl import ALL_PARTS, Crawl
from flatledger.operators.reports import SENDER, SUBJECT, recipient_lines
from flatledger.operators.snapshots import snapshot_states
from flatledger.plans.crawl import open_crawl, write_link_lists, write_rejects
from flatledger.portal import DEFAULT_PORTAL, Portal
from flatledger.schema import SERIES_KEY, SNAPSHOT_KEY
from flatledger.scratch import materialize, resolve_output_dir
from flatledger.sources.inputs import (
    STORE_TABLES,
    validate_table_schemas,
    has_snapshot_store,
    read_store,
    read_table,
)
from flatledger.sources.reporting import Reporting
from flatledger.sources.stores import PageStore, SnapshotStore


def page_store(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert the fetcher's captures into `pages`, a table with the latest content of each page.

    The load is idempotent, and an older capture never overwrites newer content. Returns every
    attempted page with a content hash instead of its HTML.
    """
    store = PageStore(spark, f"{resolve_output_dir(spark, output)}/pages")
    store.load(read_table(spark, source, "captures"))
    return store.read().drop("html")


def publish_snapshots(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    crawl_dates: list[date] | None = None,
    portal: Portal = DEFAULT_PORTAL,
) -> DataFrame:
    """Backfill missing snapshots from the source's history into `store`, then publish each run's two snapshots.

    Reports derived from a replaced snapshot are refreshed by the next `weekly_run`.
    Returns every complete snapshot in the store with its `source`, row counts and `role`: `new` for the
    latest in a series, `old` for the previous one, otherwise `archive`.
    """
    _validate_inputs(spark, source)
    crawl = open_crawl(spark, source, ALL_PARTS, portal, crawl_dates)
    store = _publish_snapshots(spark, source, resolve_output_dir(spark, output), crawl)

    snapshot_source = when(bool_or(col("source") == "crawl"), "crawl").otherwise(
        "stored"
    )
    recency_rank = row_number().over(
        Window.partitionBy(*SERIES_KEY).orderBy(desc("snapshot_date"))
    )
    role = coalesce(try_element_at(lit(["new", "old"]), recency_rank), lit("archive"))
    complete_df = (
        store.manifest()
        .groupBy(*SNAPSHOT_KEY)
        .agg(snapshot_source.alias("source"))
        .withColumn("role", role)
    )
    row_counts_df = (
        store.rows()
        .groupBy(*SNAPSHOT_KEY)
        .agg(count("*").alias("n_rows"), count_if(col("price") != "").alias("n_priced"))
    )
    return complete_df.join(row_counts_df, SNAPSHOT_KEY, "left").fillna(
        0, ["n_rows", "n_priced"]
    )


def weekly_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    crawl_dates: list[date] | None = None,
    portal: Portal = DEFAULT_PORTAL,
    sender: str = SENDER,
    subject: str = SUBJECT,
) -> DataFrame:
    """Run the weekly pipeline from captured pages to outbox, and return the changes for the snapshots it built.

    Writes `link_lists` and `rejects`, adds the snapshots to `store` and their changes to `changes`, and
    writes `changes_csv`, `weekly_reports` and `weekly_outbox`. Every stage overwrites its previous output for the
    same runs, so an interrupted job can safely be rerun.

    Weeks may arrive out of order. A late or reprocessed week also refreshes the next week's changes, report and
    messages. If a reprocessed run no longer has a valid result counter, its `single` feed snapshot is retracted
    from all of these.
    """
    _validate_inputs(spark, source, "recipient_files")
    output = resolve_output_dir(spark, output)
    crawl = open_crawl(spark, source, ALL_PARTS, portal, crawl_dates)
    write_link_lists(crawl, f"{output}/link_lists")
    write_rejects(crawl.rejects, crawl, f"{output}/rejects")
    _publish_snapshots(spark, source, output, crawl)

    recipients_df = recipient_lines(read_table(spark, source, "recipient_files"))
    return crawl.in_snapshots(
        Reporting(spark, output).refresh(recipients_df, sender, subject), ["id", "link"]
    )


def compact_snapshot_store(
    spark: SparkSession, source: str, grace_days: int = 28
) -> DataFrame:
    """Compact the `<source>/store` maintained by `weekly_run`, without changing any complete snapshot.

    A snapshot with no manifest entry is `abandoned` once its series has a complete one dated `grace_days` later,
    and its rows move to the store's `set_aside`. Until then it is `pending`, since manifest entries may arrive late.
    Each complete snapshot is `kept` with its earliest manifest entry. Returns every snapshot with its `state`, the
    counts of remaining and moved rows, and the number of duplicate manifest entries removed.
    """
    store = SnapshotStore(spark, f"{source}/store")
    states_df = materialize(snapshot_states(store.rows(), store.manifest(), grace_days))
    abandoned_df = states_df.filter("state = 'abandoned'").select(*SNAPSHOT_KEY)
    store.compact(abandoned_df)

    remaining_counts = (
        store.rows().groupBy(*SNAPSHOT_KEY).agg(count("*").alias("n_rows"))
    )
    moved_counts = (
        store.set_aside()
        .groupBy(*SNAPSHOT_KEY)
        .agg(count("*").alias("n_set_aside"))
        .join(abandoned_df, SNAPSHOT_KEY)
    )
    manifest_stats = (
        store.manifest()
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.min("completed_at").alias("at"), count("*").alias("n"))
    )
    for stats_df in (remaining_counts, moved_counts, manifest_stats):
        states_df = states_df.join(stats_df, SNAPSHOT_KEY, "left")
    manifest_cols = [
        col("at").alias("completed_at"),
        (col("n_announcements") - col("n")).alias("n_folded"),
    ]
    return states_df.select(
        *SNAPSHOT_KEY, "state", "n_rows", "n_set_aside", *manifest_cols
    ).fillna(0)


def _validate_inputs(spark: SparkSession, source: str, *further: str) -> None:
    history_tables = STORE_TABLES if has_snapshot_store(spark, source) else []
    validate_table_schemas(
        spark, source, ["searches", "captures", "link_files", *history_tables, *further]
    )


def _publish_snapshots(
    spark: SparkSession, source: str, output: str, crawl: Crawl
) -> SnapshotStore:
    reporting = Reporting(spark, output)
    reporting.reopen(crawl.snapshots.unionByName(crawl.failed_snapshots))
    store = reporting.store
    # Retract first, so that a historical snapshot replaced by an earlier run is backfilled again.
    store.retract(crawl.failed_snapshots, "crawl", "bad_counter")
    if has_snapshot_store(spark, source):
        store.adopt(*read_store(spark, source))
    store.publish(crawl.snapshots, crawl.snapshot_rows, "crawl")
    return store
