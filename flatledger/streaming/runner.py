"""Run a streaming query over the incoming Parquet files of an input table.

A job reads from `arrivals`, the landing directory for new input files. Without one, it backfills from the
table stored in `source` in a few micro-batches. A table with many files is streamed in place if ordering does
not matter. Otherwise its rows are replayed in arrival order through `<output>/<job>/arrivals/batch=<n>`. Either
way, later calls incrementally process whatever has been added to the table since.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from flatledger.schema import INPUT_SCHEMAS, SNAPSHOT_KEY
from flatledger.session import RECOMMENDED_SETTINGS, STATE_STORE_PROVIDER_CONF
from flatledger.sources.batches import AppendTable
from flatledger.sources.inputs import read_table
from flatledger.sources.paths import exists, get_content_summary

# Numeric arrival time expression for each streamed table. Rows with equal values land in the same batch.
ARRIVAL_TIME_EXPRS = {
    "captures": "unix_micros(stored_at)",
    "snapshot_manifest": "unix_micros(completed_at)",
    "listing_snapshots": "unix_date(snapshot_date)",
}
# Deduplication key for each streamed table. Only duplicate rows share a key.
ROW_KEYS = {
    "captures": ["capture_id"],
    "snapshot_manifest": [*SNAPSHOT_KEY, "completed_at"],
    "listing_snapshots": [*SNAPSHOT_KEY, "line_no"],
}
BACKFILL_BATCHES = 3


def run_stream(
    spark: SparkSession,
    source: str,
    table: str,
    job_dir: str,
    arrivals: str | None,
    process_batch: Callable[[DataFrame, int], None],
    transform: Callable[[DataFrame], DataFrame] = lambda stream: stream,
    in_order: bool = False,
) -> None:
    """Stream all available data for `table` through `transform` to `process_batch`, then stop.

    Offsets and state are checkpointed in `job_dir`. After a restart Spark replays the uncommitted batch with the
    same batch id, so `process_batch` must be idempotent. Set `in_order` if arrival order matters.
    """
    landing = AppendTable(spark, f"{job_dir}/arrivals", INPUT_SCHEMAS[table])
    table_path = f"{source}/{table}.parquet"
    checkpoint_dir = f"{job_dir}/progress"

    def process_available(path: str, **options: int) -> None:
        stream = (
            spark.readStream.schema(INPUT_SCHEMAS[table])
            .options(**options)
            .parquet(path)
        )
        writer = (
            transform(stream.select(*landing.columns))
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
        with _rocksdb_state_store(spark):
            writer.trigger(availableNow=True).start(
                checkpointLocation=checkpoint_dir
            ).awaitTermination()

    if arrivals:
        return process_available(arrivals)
    df = read_table(spark, source, table)
    n_files = (
        get_content_summary(spark, table_path)[0] if exists(spark, table_path) else 0
    )
    # A checkpoint is tied to its source directory, so a resumed stream must keep reading the same one.
    prefer_in_place = n_files >= BACKFILL_BATCHES or exists(spark, checkpoint_dir)
    if (
        prefer_in_place
        and not in_order
        and exists(spark, table_path)
        and not exists(spark, landing.path)
    ):
        return process_available(
            table_path, maxFilesPerTrigger=max(1, ceil(n_files / BACKFILL_BATCHES))
        )
    if landing.batches():
        if not exists(spark, landing.folder(landing.next_batch())):
            process_available(landing.path)
        df = df.join(
            landing.read().select(*ROW_KEYS[table]).distinct(),
            ROW_KEYS[table],
            "left_anti",
        )
    for batch_df in _split_by_arrival_time(df, ARRIVAL_TIME_EXPRS[table]):
        landing.append(batch_df)
        process_available(landing.path)


@contextmanager
def _rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store instead of the on-heap default, unless the user has configured a provider."""
    if spark.conf.get(STATE_STORE_PROVIDER_CONF, None):
        yield
        return
    spark.conf.set(
        STATE_STORE_PROVIDER_CONF, RECOMMENDED_SETTINGS[STATE_STORE_PROVIDER_CONF]
    )
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_PROVIDER_CONF)


def _split_by_arrival_time(df: DataFrame, arrival_time_expr: str) -> list[DataFrame]:
    """Split the rows into equal-width ranges of arrival time."""
    arrival_time = expr(arrival_time_expr)
    first, last = df.agg(F.min(arrival_time), F.max(arrival_time)).first()
    if first is None:
        return []
    period = (last - first) // BACKFILL_BATCHES + 1
    return [
        df.filter(arrival_time.between(start, start + period - 1))
        for start in range(first, last + 1, period)
    ]
