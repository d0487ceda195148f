"""A content-addressed archive of captured pages that deduplicates HTML by its SHA-256 digest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)

from flatledger.operators.pages import CAPTURE_COLUMNS
from flatledger.operators.skew import join_lookup
from flatledger.operators.snapshots import build_calendar
from flatledger.schema import PAGE_KEY, PAGE_SCHEMA, RUN_KEY
from flatledger.scratch import Measured, materialize_with_stats, materialize_with_dates
from flatledger.sources.batches import ReplaceTable

DIGEST_COLUMN = "html_sha256"
# Estimated size of a `contents` row, excluding its HTML.
_CONTENT_ROW_BYTES = 96


class PageArchive:
    """Stores fetch attempts in `captures`, partitioned by crawl date and kind, and their HTML in `contents`, by digest.

    Content is written before any capture references it and deleted only after the last page that needs it, so
    referential integrity holds even if a job is interrupted.
    """

    def __init__(self, spark: SparkSession, path: str):
        capture_schema = f"{PAGE_SCHEMA}, capture_id bigint, fetched_at timestamp, http_status int, {DIGEST_COLUMN} string"
        content_schema = f"{DIGEST_COLUMN} string, n_bytes bigint, html string"
        partition_cols = ["crawl_date", "kind"]
        self.path = path
        self.captures = ReplaceTable(
            spark,
            f"{path}/captures",
            capture_schema,
            [*RUN_KEY, "kind"],
            ["capture_id"],
            partition_cols,
        )
        self.contents = ReplaceTable(
            spark, f"{path}/contents", content_schema, [DIGEST_COLUMN], [DIGEST_COLUMN]
        )

    def load(self, captures_df: DataFrame) -> None:
        """Append captures and contents that are not yet archived. Loads are idempotent and order-independent."""
        hashed_df = captures_df.withColumn(DIGEST_COLUMN, sha2("html", 256))
        incoming, dates = materialize_with_dates(
            hashed_df.select(*CAPTURE_COLUMNS, DIGEST_COLUMN).distinct(), "crawl_date"
        )
        existing_df = self.captures.read().filter(col("crawl_date").isin(dates))
        new_captures = materialize_with_stats(
            incoming.rows.join(existing_df, "capture_id", "left_anti")
        )
        if not new_captures.n_rows:
            return
        # Common pages, such as error pages, are deduplicated map-side before the HTML is shuffled.
        deduped_df = (
            hashed_df.select(DIGEST_COLUMN, "html")
            .dropna()
            .dropDuplicates([DIGEST_COLUMN])
        )
        new_contents_df = deduped_df.join(
            self.contents.read().select(DIGEST_COLUMN).hint("merge"),
            DIGEST_COLUMN,
            "left_anti",
        )
        self.contents.append(
            new_contents_df.withColumn("n_bytes", octet_length("html").cast("bigint"))
        )
        self.captures.append(new_captures.rows)

    def pages(self) -> DataFrame:
        """Return one row per page with its latest capture that has HTML, and its digest. Both are null for a missing page."""
        capture = struct("fetched_at", "capture_id", "http_status", DIGEST_COLUMN)
        pages_df = (
            self.captures.read()
            .groupBy(*PAGE_KEY)
            .agg(F.max(when(isnotnull(DIGEST_COLUMN), capture)).alias("counting"))
        )
        return pages_df.select(*PAGE_KEY, "counting.*")

    def read(self) -> DataFrame:
        """Return `pages` joined with their `html`."""
        contents_df = self.contents.read()
        n_rows, n_bytes = contents_df.agg(
            count("*"), F.sum(col("n_bytes") + _CONTENT_ROW_BYTES)
        ).first()
        lookup = Measured(contents_df.drop("n_bytes"), n_rows, n_bytes or 0, {})
        return join_lookup(
            self.pages(), lookup, [DIGEST_COLUMN], PAGE_KEY, "left"
        ).select(*CAPTURE_COLUMNS, DIGEST_COLUMN, "html")

    def expire(self, keep_runs: int) -> DataFrame:
        """Retain the latest `keep_runs` runs of each search and garbage-collect content that no page references.

        Returns one row per digest archived before the call, with `n_bytes`, `n_captures` (captures that referenced it),
        `n_pages` (pages that still do) and `state`: `kept`, `expired` with a dropped run, or `superseded` by later
        captures. If a retained page is missing its content, raises an error without deleting any files.
        """
        if keep_runs < 1:
            raise ValueError("keep_runs must be at least 1")
        captures_df = self.captures.read()
        runs_df = build_calendar(captures_df, ["search_id"], "crawl_date")
        expired_runs = materialize_with_stats(
            runs_df.filter(col("age") >= keep_runs).select(
                *RUN_KEY, lit(True).alias("is_dropped")
            )
        )
        metrics = {"n_lost": count_if(expr("state = 'kept' and n_bytes is null"))}
        states = materialize_with_stats(
            self._content_states(expired_runs),
            n_unneeded=count_if(col("state") != "kept"),
            **metrics,
        )
        self._require_contents(states.metrics["n_lost"])

        if expired_runs.n_rows:
            self.captures.remove(
                join_lookup(
                    captures_df.select(*RUN_KEY, "kind").distinct(),
                    expired_runs,
                    RUN_KEY,
                    ["kind"],
                )
            )
        if states.metrics["n_unneeded"]:
            self.contents.remove(states.rows.filter("state != 'kept'"))
        self.captures.compact()
        self.contents.compact()

        ref_counts_df = (
            self.pages()
            .dropna(subset=DIGEST_COLUMN)
            .groupBy(DIGEST_COLUMN)
            .agg(count("*").alias("n_pages"))
        )
        joined_df = ref_counts_df.join(
            self.contents.read().select(DIGEST_COLUMN, lit(True).alias("is_held")),
            DIGEST_COLUMN,
            "left",
        )
        retained = materialize_with_stats(joined_df, n_lost=count_if(isnull("is_held")))
        self._require_contents(retained.metrics["n_lost"])
        self.captures.free()
        self.contents.free()
        report_df = states.rows.join(retained.rows, DIGEST_COLUMN, "left").fillna(
            0, "n_pages"
        )
        return report_df.select(
            DIGEST_COLUMN, "n_bytes", "n_captures", "n_pages", "state"
        )

    def _content_states(self, expired_runs: Measured) -> DataFrame:
        """Return the retention state of each stored or required digest. `n_bytes` is null if its content is not stored."""
        pages_df = join_lookup(self.pages(), expired_runs, RUN_KEY, ["url"], "left")
        refs_df = pages_df.select(DIGEST_COLUMN, isnull("is_dropped").alias("stays"))
        for digests_df in (
            self.captures.read().select(DIGEST_COLUMN, "capture_id"),
            self.contents.read().drop("html"),
        ):
            refs_df = refs_df.unionByName(digests_df, allowMissingColumns=True)
        state = (
            when(bool_or("stays"), "kept")
            .when(count("stays") > 0, "expired")
            .otherwise("superseded")
        )
        aggs = [
            F.max("n_bytes").alias("n_bytes"),
            count("capture_id").alias("n_captures"),
            state.alias("state"),
        ]
        return (
            refs_df.dropna(subset=DIGEST_COLUMN)
            .groupBy(DIGEST_COLUMN)
            .agg(*aggs)
            .filter("n_bytes is not null or state = 'kept'")
        )

    def _require_contents(self, n_missing: int) -> None:
        if n_missing:
            raise OSError(
                f"{self.path} lacks {n_missing} contents of pages that are to stay, so nothing was freed"
            )
