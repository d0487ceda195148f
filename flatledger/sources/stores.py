"""Shared tables maintained by multiple jobs: pages, snapshots, changes and rejects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    isnull,
    lit,
    max_by,
    sha2,
    struct,
)

from flatledger.operators.pages import get_latest_captures
from flatledger.operators.skew import join_lookup
from flatledger.operators.snapshots import complete_snapshots, read_snapshot_rows
from flatledger.schema import (
    CHANGE_LOG_SCHEMA,
    INPUT_SCHEMAS,
    PAGE_KEY,
    PAGE_SCHEMA,
    RUN_KEY,
    RUN_SCHEMA,
    SNAPSHOT_KEY,
    SNAPSHOT_SCHEMA,
)
from flatledger.scratch import materialize_with_stats, materialize_with_dates
from flatledger.sources.batches import AppendTable, ReplaceTable, UpsertTable


def change_log_table(spark: SparkSession, path: str) -> ReplaceTable:
    """Return the change log table for all compared snapshots, which is overwritten per snapshot."""
    return ReplaceTable(
        spark,
        path,
        CHANGE_LOG_SCHEMA,
        SNAPSHOT_KEY,
        ["id", "link"],
        ["feed", "snapshot_date"],
    )


def rejects_table(spark: SparkSession, path: str) -> ReplaceTable:
    """Return the table of records rejected while building snapshots, which is overwritten per run."""
    schema = f"{RUN_SCHEMA}, feed string, link string, reason string"
    return ReplaceTable(spark, path, schema, RUN_KEY, ["link"], ["crawl_date"])


class PageStore:
    """Stores the latest content of each page and a log of all fetch attempts.

    Attempts are stored separately from content so that another failed attempt does not rewrite the page's HTML.
    """

    def __init__(self, spark: SparkSession, path: str):
        content_schema = "capture_id bigint, fetched_at timestamp, http_status int, html_sha256 string, html string"
        partition_cols = ["crawl_date", "kind"]
        self.contents = UpsertTable(
            spark,
            f"{path}/contents",
            f"{PAGE_SCHEMA}, {content_schema}",
            PAGE_KEY,
            partition_cols,
        )
        self.attempts = AppendTable(
            spark,
            f"{path}/attempts",
            f"{PAGE_SCHEMA}, capture_id bigint",
            partition_cols,
        )

    def load(self, captures_df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert captures. The result does not depend on ordering, batching or duplicate deliveries.

        The affected crawl date and kind partitions are compacted every few loads.
        """
        incoming, dates = materialize_with_dates(
            captures_df.select(*PAGE_KEY, "capture_id").distinct(), "crawl_date"
        )
        date_filter = col("crawl_date").isin(dates)
        existing_attempts_df = self.attempts.read().filter(date_filter)
        self.attempts.append(
            incoming.rows.join(existing_attempts_df, "capture_id", "left_anti"),
            batch_id,
        )

        version = struct("fetched_at", "capture_id")
        stored_versions_df = (
            self.contents.read()
            .filter(date_filter)
            .select(*PAGE_KEY, version.alias("held"))
        )
        candidates_df = get_latest_captures(captures_df.dropna(subset="html")).join(
            stored_versions_df, PAGE_KEY, "left"
        )
        upserts_df = candidates_df.filter(isnull("held") | (version > col("held")))
        self.contents.append(
            upserts_df.withColumn("html_sha256", sha2("html", 256)), batch_id
        )
        self.attempts.tidy()
        self.contents.tidy()

    def read(self) -> DataFrame:
        """Return one row per page with at least one fetch attempt. Content columns are null for missing pages."""
        attempt_counts_df = (
            self.attempts.read().groupBy(*PAGE_KEY).agg(count("*").alias("n_attempts"))
        )
        return attempt_counts_df.join(self.contents.read(), PAGE_KEY, "left")


class SnapshotStore:
    """Stores snapshot rows, partitioned by feed and date, and the manifest of complete snapshots.

    Deleting a committed snapshot writes a tombstone first, then removes its manifest entries and finally its rows.
    After an interruption, the snapshot is either intact or excluded from comparisons, and a retry completes the delete.
    """

    def __init__(self, spark: SparkSession, path: str):
        row_schema = INPUT_SCHEMAS["listing_snapshots"]
        partition_cols = ["feed", "snapshot_date"]
        manifest_schema = f"{INPUT_SCHEMAS['snapshot_manifest']}, source string"
        tombstone_schema = (
            f"{SNAPSHOT_SCHEMA}, reason string, is_final boolean, recorded_at timestamp"
        )
        self._rows = ReplaceTable(
            spark, f"{path}/rows", row_schema, SNAPSHOT_KEY, ["line_no"], partition_cols
        )
        self._manifest = ReplaceTable(
            spark, f"{path}/manifest", manifest_schema, SNAPSHOT_KEY, ["completed_at"]
        )
        self._set_aside = ReplaceTable(
            spark, f"{path}/set_aside", row_schema, SNAPSHOT_KEY, ["line_no"]
        )
        self._tombstones = AppendTable(spark, f"{path}/tombstones", tombstone_schema)

    def exists(self) -> bool:
        return bool(self._manifest.batches())

    def load(
        self, rows_df: DataFrame, manifest_df: DataFrame, source: str = "stored"
    ) -> None:
        """Load snapshots, including incomplete ones, then append their manifest entries as is."""
        rows_df = self._admitted(rows_df, "line_no")
        self._rows.replace(rows_df.select(*SNAPSHOT_KEY).distinct(), rows_df)
        self._manifest.append(
            self._admitted(manifest_df).withColumn("source", lit(source))
        )

    def adopt(self, rows_df: DataFrame, manifest_df: DataFrame) -> None:
        """Import another store's complete snapshots that are missing from this one. A new store gets a full load."""
        if not self.exists():
            return self.load(rows_df, manifest_df)
        new_entries_df = self._admitted(manifest_df).join(
            self.manifest(), SNAPSHOT_KEY, "left_anti"
        )
        new_entries, dates = materialize_with_dates(new_entries_df, "snapshot_date")
        if dates:
            new_snapshots_df = complete_snapshots(new_entries.rows)
            self._rows.replace(
                new_snapshots_df, read_snapshot_rows(rows_df, new_snapshots_df)
            )
            self._manifest.append(new_entries.rows.withColumn("source", lit("stored")))

    def publish(self, snapshots_df: DataFrame, rows_df: DataFrame, source: str) -> None:
        """Overwrite the given snapshots with `rows_df`, and only then commit them to the manifest under `source`."""
        self._rows.replace(snapshots_df, self._admitted(rows_df, "line_no"))
        uncommitted_df = self.lacking(snapshots_df, [source])
        self._manifest.append(
            uncommitted_df.withColumns(
                {"completed_at": current_timestamp(), "source": lit(source)}
            )
        )
        self._rows.tidy()

    def lacking(self, snapshots_df: DataFrame, sources: list[str]) -> DataFrame:
        """Return the given snapshots that are neither committed by one of `sources` nor withdrawn."""
        return self._admitted(snapshots_df).join(
            self.announced_from(sources), SNAPSHOT_KEY, "left_anti"
        )

    def retract(self, snapshots_df: DataFrame, source: str, reason: str) -> None:
        """Delete the given snapshots if `source` published them. They can be published or imported again."""
        if not self.exists():
            return
        tombstoned_df = (
            self.tombstones()
            .join(self.manifest(), SNAPSHOT_KEY, "left_anti")
            .select(*SNAPSHOT_KEY, lit(False))
        )
        candidates_df = (
            self.announced_from([source])
            .withColumn("is_new", lit(True))
            .union(tombstoned_df.distinct())
        )
        self._bury(
            candidates_df.join(snapshots_df, SNAPSHOT_KEY, "left_semi"),
            reason,
            is_final=False,
        )

    def withdraw(self, snapshots_df: DataFrame, reason: str) -> None:
        """Permanently delete snapshots, committed or not. Later loads and publishes cannot restore them.

        Also completes any earlier withdrawal that was interrupted.
        """
        withdrawn_df = self._withdrawn().withColumn("is_new", lit(False))
        self._bury(
            complete_snapshots(snapshots_df)
            .join(withdrawn_df, SNAPSHOT_KEY, "full")
            .fillna(True),
            reason,
            is_final=True,
        )

    def rows(self) -> DataFrame:
        return self._rows.read()

    def manifest(self) -> DataFrame:
        return self._manifest.read()

    def announced_from(self, sources: list[str]) -> DataFrame:
        return complete_snapshots(self.manifest().filter(col("source").isin(sources)))

    def tombstones(self) -> DataFrame:
        """Return all retractions and withdrawals, with `reason` and `recorded_at`. Withdrawals have `is_final` set."""
        return self._tombstones.read()

    def set_aside(self) -> DataFrame:
        """Return the rows of abandoned snapshots that were quarantined during compaction."""
        return self._set_aside.read()

    def free_rows(self) -> None:
        """Compact the feed and date partitions that have superseded rows or small files, then vacuum the old files."""
        self._rows.compact().free()

    def compact(self, abandoned_df: DataFrame) -> None:
        """Quarantine abandoned snapshots, deduplicate the manifest to one entry per snapshot, and compact the files.

        Each step is atomic and idempotent, and rows are deleted only after they have been quarantined.
        """
        if not abandoned_df.isEmpty():
            self._set_aside.replace(
                abandoned_df, read_snapshot_rows(self.rows(), abandoned_df)
            )
            self._rows.remove(abandoned_df)
        self.free_rows()
        # The stored rows belong to the latest manifest entry, so keep that entry's source.
        deduped_manifest_df = (
            self._manifest.read_current()
            .groupBy(*SNAPSHOT_KEY)
            .agg(
                F.min("completed_at").alias("completed_at"),
                max_by("source", "batch").alias("source"),
            )
        )
        self._manifest.compact(deduped_manifest_df).free()
        self._tombstones.compact().free()

    def _withdrawn(self) -> DataFrame:
        return complete_snapshots(self.tombstones().filter("is_final"))

    def _admitted(self, df: DataFrame, salt_col: str = "search_id") -> DataFrame:
        """Filter out rows that belong to a withdrawn snapshot."""
        if not self._tombstones.batches():
            return df
        return join_lookup(df, self._withdrawn(), SNAPSHOT_KEY, [salt_col], "left_anti")

    def _bury(self, snapshots_df: DataFrame, reason: str, is_final: bool) -> None:
        """Write tombstones for snapshots flagged `is_new`, then delete the remaining data of all given snapshots."""
        deletes, dates = materialize_with_dates(
            snapshots_df, "snapshot_date", n_new=count_if("is_new")
        )
        if not dates:
            return
        if deletes.metrics["n_new"]:
            tombstone_cols = {
                "reason": lit(reason),
                "is_final": lit(is_final),
                "recorded_at": current_timestamp(),
            }
            self._tombstones.append(
                deletes.rows.filter("is_new").withColumns(tombstone_cols)
            )
        for table in (self._manifest, self._rows):
            existing_df = complete_snapshots(
                table.read().filter(col("snapshot_date").isin(dates))
            )
            remaining = materialize_with_stats(
                existing_df.join(deletes.rows, SNAPSHOT_KEY, "left_semi")
            )
            if remaining.n_rows:
                table.remove(remaining.rows)
