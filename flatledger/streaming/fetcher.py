"""Stateful streaming aggregations for monitoring the fetcher.

No watermark is set, because a capture may be stored days late or duplicated and must still count exactly once.
State holds one entry per capture id and one per window; html is reduced to its length before any shuffle.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lag,
    lit,
    octet_length,
    window,
)

from flatledger.schema import RUN_KEY, RUN_SCHEMA
from flatledger.scratch import resolve_output_dir
from flatledger.sources.batches import UpsertTable
from flatledger.streaming.runner import run_stream

WATERMARK_DELAY = "10 minutes"
SESSION_GAP = "10 minutes"
REFUSED_STATUS_CODES = [403, 429]

_HOURLY_SCHEMA = (
    "hour_start timestamp, kind string, n_captures bigint, n_ok bigint, n_refused bigint, "
    "n_no_answer bigint, n_late bigint, html_bytes bigint"
)
_SLOT_SCHEMA = (
    f"{RUN_SCHEMA}, slot timestamp, first_fetched_at timestamp, last_fetched_at timestamp, "
    "n_captures bigint, n_failed bigint"
)


def _store_updates(table: UpsertTable, updates: DataFrame, batch: int) -> None:
    """Upsert a micro-batch. One already written before a restart goes to a noop sink, so its state is not lost."""
    if table.has(batch):
        updates.write.format("noop").mode("append").save()
    else:
        table.append(updates, batch)


def fetch_health_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    arrivals: str | None = None,
) -> DataFrame:
    """Count fetches, refusals and late captures per UTC hour and kind in `hours`, to detect a blocked crawl."""
    job_dir = f"{resolve_output_dir(spark, output)}/fetch_health_stream"
    hourly_table = UpsertTable(
        spark, f"{job_dir}/hours", _HOURLY_SCHEMA, ["hour_start", "kind"]
    )
    run_stream(
        spark,
        source,
        "captures",
        job_dir,
        arrivals,
        partial(_store_updates, hourly_table),
        _count_per_hour,
    )
    return hourly_table.tidy().read()


def _count_per_hour(captures: DataFrame) -> DataFrame:
    is_late = (
        col("stored_at") > col("fetched_at") + expr(f"interval {WATERMARK_DELAY}")
    ).alias("is_late")
    columns = [
        "kind",
        "fetched_at",
        "http_status",
        is_late,
        octet_length("html").alias("size"),
    ]
    deduped = captures.select("capture_id", *columns).dropDuplicates(["capture_id"])
    return deduped.groupBy(
        window("fetched_at", "1 hour").start.alias("hour_start"), "kind"
    ).agg(
        count("*").alias("n_captures"),
        count_if(col("http_status") == 200).alias("n_ok"),
        count_if(col("http_status").isin(REFUSED_STATUS_CODES)).alias("n_refused"),
        count_if(isnull("size")).alias("n_no_answer"),
        count_if("is_late").alias("n_late"),
        coalesce(F.sum("size"), lit(0)).alias("html_bytes"),
    )


def crawl_sessions_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    arrivals: str | None = None,
) -> DataFrame:
    """Split each run into sessions at gaps of over ten minutes, showing where the fetcher stalled.

    Spark's session window would sort a whole run in one task. Instead, the stream pre-aggregates into `slots`,
    tumbling windows as long as the gap. All captures in a slot share a session, so only the slots need merging.
    """
    job_dir = f"{resolve_output_dir(spark, output)}/crawl_sessions_stream"
    slots = UpsertTable(spark, f"{job_dir}/slots", _SLOT_SCHEMA, [*RUN_KEY, "slot"])
    run_stream(
        spark,
        source,
        "captures",
        job_dir,
        arrivals,
        partial(_store_updates, slots),
        _count_per_slot,
    )
    return _sessionize_slots(slots.tidy().read())


def _count_per_slot(captures: DataFrame) -> DataFrame:
    deduped = captures.select(
        "capture_id", *RUN_KEY, "fetched_at", "http_status"
    ).dropDuplicates(["capture_id"])
    return deduped.groupBy(
        *RUN_KEY, window("fetched_at", SESSION_GAP).start.alias("slot")
    ).agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        count("*").alias("n_captures"),
        count_if(~col("http_status").eqNullSafe(200)).alias("n_failed"),
    )


def _sessionize_slots(slots: DataFrame) -> DataFrame:
    run_window = Window.partitionBy(*RUN_KEY).orderBy("slot")
    session_expiry = lag("last_fetched_at").over(run_window) + expr(
        f"interval {SESSION_GAP}"
    )
    return (
        slots.withColumn("after_pause", col("first_fetched_at") > session_expiry)
        .withColumn("session", count_if("after_pause").over(run_window))
        .groupBy(*RUN_KEY, "session")
        .agg(
            F.min("first_fetched_at").alias("first_fetched_at"),
            F.max("last_fetched_at").alias("last_fetched_at"),
            F.sum("n_captures").alias("n_captures"),
            F.sum("n_failed").alias("n_failed"),
        )
        .drop("session")
    )
