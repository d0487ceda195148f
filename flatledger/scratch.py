"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from dataclasses import dataclass, replace
from datetime import date
from threading import Thread
from typing import Any
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
OBSERVATION_TIMEOUT_SECONDS = 10


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None) or current_dir or ""
    ).rstrip("/")
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="flatledger-")
    # Spark only reads this setting at session startup, so apply later changes explicitly.
    if not current_dir or f"{urlparse(checkpoint_dir).path}/" not in unquote(
        f"{current_dir}/"
    ):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return the given output directory, or a unique path under the checkpoint directory."""
    return (
        output.rstrip("/")
        if output
        else f"{get_checkpoint_dir(spark)}/flatledger-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame for reuse and truncate its lineage.

    A checkpoint inherits its plan's size estimate, which joins multiply. In an iterative job the estimate would
    grow to millions of digits and stall the planner, so it is discarded once it exceeds the range of a long.
    """
    spark = rows.sparkSession
    get_checkpoint_dir(spark)
    checkpointed_df = rows.checkpoint()
    plan = checkpointed_df._jdf.queryExecution().analyzed()
    if plan.stats().sizeInBytes() < 2**63:
        return checkpointed_df
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(plan.rdd(), plan.schema(), False),
        spark,
    )


def materialize_by(rows: DataFrame, column: str) -> DataFrame:
    """Materialize a DataFrame as Parquet partitioned by `column`, so readers can prune partitions and columns."""
    spark = rows.sparkSession
    output_dir = resolve_output_dir(spark, None)
    rows.write.parquet(output_dir, partitionBy=[column])
    return spark.read.schema(rows.schema).parquet(output_dir)


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame with its measured size, used to choose a join or aggregation strategy."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    metrics: dict[str, Any]

    def narrowed(self, rows: DataFrame) -> "Measured":
        """Wrap a subset of these rows, reusing the statistics as upper bounds to avoid a second checkpoint."""
        return replace(self, rows=rows)


def materialize_with_stats(rows: DataFrame, **metrics: Column) -> Measured:
    """Materialize a DataFrame, collecting its row count, size and any extra metrics in the same pass."""
    agg_exprs = [
        F.expr("count(*) as n_rows"),
        _estimate_size_bytes(rows),
        *(expr.alias(name) for name, expr in metrics.items()),
    ]
    observation = Observation()
    checkpointed_df = materialize(rows.observe(observation, *agg_exprs))
    stats = (
        _wait_for_observation(observation)
        or checkpointed_df.agg(*agg_exprs).first().asDict()
    )
    return Measured(
        checkpointed_df, stats.pop("n_rows"), stats.pop("n_bytes") or 0, stats
    )


def measure_without_checkpoint(rows: DataFrame) -> Measured:
    """Compute the row count and size of a DataFrame that is read directly from files and needs no checkpoint."""
    n_rows, n_bytes = rows.agg(count("*"), _estimate_size_bytes(rows)).first()
    return Measured(rows, n_rows, n_bytes or 0, {})


def materialize_with_dates(
    rows: DataFrame, column: str, **metrics: Column
) -> tuple[Measured, list[date]]:
    """Run `materialize_with_stats` and also return the sorted distinct dates in `column`.

    Using the dates as a literal filter lets a scan skip files.
    """
    measured = materialize_with_stats(rows, dates=collect_set(column), **metrics)
    return measured, sorted(measured.metrics["dates"] or [])


def _wait_for_observation(observation: Observation) -> dict[str, Any]:
    """Return the observed metrics, or an empty dict on timeout.

    Metrics are delivered through Spark's listener bus, which drops events when it is overloaded.
    """
    metrics = {}
    thread = Thread(target=lambda: metrics.update(observation.get), daemon=True)
    thread.start()
    thread.join(OBSERVATION_TIMEOUT_SECONDS)
    return dict(metrics)


def _estimate_size_bytes(rows: DataFrame) -> Column:
    """Build an aggregate that estimates in-memory size: 8 bytes per value plus the length of variable-width values."""
    variable_width_cols = [
        name
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary") or "<" in dtype
    ]
    length_terms = "".join(
        f" + coalesce(octet_length(string(`{name}`)), 0)"
        for name in variable_width_cols
    )
    return F.expr(f"sum({8 * (len(rows.columns) + 1)}L{length_terms}) as n_bytes")
