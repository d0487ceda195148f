"""Skew-resistant joins, row numbering and medians for data where one key holds a large share of the rows.

Regular keys use a plain join, window or aggregation. Hot keys are detected by row count and take a separate path
that splits them across tasks. Both paths are exact, so the thresholds only affect performance.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    median,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from flatledger.scratch import Measured, materialize, materialize_with_stats
from flatledger.session import (
    broadcast_bytes,
    full_parallelism,
    rows_per_task,
    shuffle_partitions,
)

# Caps the size of the broadcast hot key table. Any key beyond the cap holds under 1/100,000 of the rows.
MAX_HOT_KEYS = 100_000

# Rows per slice for joins whose cost per key is quadratic in its row count.
SALTED_JOIN_SLICE_ROWS = 500

# Stored as at most about half a million rows of one 64-bit word each.
BITMAP_BITS = 2**25

HASHED_BYTES_PER_TASK = 32 * 1024 * 1024


@dataclass(frozen=True)
class HotKeys:
    """Hot key hashes, each with the number of slices (salt buckets) to split the key into.

    Hashes are fixed-size and never null. Collisions are harmless: the colliding key is just salted too.
    """

    key_hash: Column
    table: DataFrame
    n_slices: int

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add `_n_slices`, which is null for regular keys."""
        return (
            rows.withColumn("_hash", self.key_hash)
            .join(broadcast(self.table), "_hash", "left")
            .drop("_hash")
        )

    def slice(self, rows: DataFrame, salt_cols: list[str]) -> DataFrame:
        """Add the salt column `_slice`. It is a hash of `salt_cols`, so it is deterministic across task retries."""
        salt = pmod(xxhash64(*salt_cols), coalesce("_n_slices", lit(1)))
        return self.mark(rows).withColumn("_slice", salt).drop("_n_slices")

    def copy_to_slices(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per `_slice` of its key."""
        slices = sequence(lit(0), coalesce("_n_slices", lit(1)) - 1)
        return self.mark(rows).withColumn("_slice", explode(slices)).drop("_n_slices")

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the input into rows with regular keys and rows with hot keys."""
        marked = self.mark(rows)
        is_hot = col("_n_slices").isNotNull()
        return marked.filter(~is_hot).drop("_n_slices"), marked.filter(is_hot).drop(
            "_n_slices"
        )


def find_hot_keys(
    rows: DataFrame | Measured, keys: list[str], rows_per_slice: int | None = None
) -> HotKeys | None:
    """Return the keys with more rows than one task should process, or None if there are none."""
    df = rows.rows if isinstance(rows, Measured) else rows
    max_task_rows = rows_per_task(df.sparkSession)
    rows_per_slice = min(rows_per_slice or max_task_rows, max_task_rows)
    if isinstance(rows, Measured) and rows.n_rows <= rows_per_slice:
        return None
    # Cast so that keys on the other side of a join hash the same even if they have a narrower type.
    key_hash = xxhash64(*(col(key).cast(dict(df.dtypes)[key]) for key in keys))
    key_counts = (
        df.groupBy(key_hash.alias("_hash"))
        .count()
        .filter(col("count") > rows_per_slice)
    )
    top_keys = key_counts.orderBy(desc("count")).limit(MAX_HOT_KEYS)
    slice_counts = top_keys.select(
        "_hash", F.ceil(col("count") / rows_per_slice).alias("_n_slices")
    )
    hot_keys = materialize_with_stats(slice_counts, n_slices=F.sum("_n_slices"))
    return (
        HotKeys(key_hash, hot_keys.rows, hot_keys.metrics["n_slices"])
        if hot_keys.n_rows
        else None
    )


def _ensure_measured(table: DataFrame | Measured) -> Measured:
    return table if isinstance(table, Measured) else materialize_with_stats(table)


def can_broadcast(table: Measured) -> bool:
    return table.n_bytes <= broadcast_bytes(table.rows.sparkSession)


def broadcast_if_small(table: DataFrame | Measured) -> DataFrame:
    """Hint a broadcast join if the table is small enough, else a sort-merge join. Join keys must not be skewed."""
    table = _ensure_measured(table)
    return table.rows.hint("broadcast" if can_broadcast(table) else "merge")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | Measured,
    keys: list[str],
    salt_cols: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join possibly skewed `rows` to a lookup table with few rows per key (inner, left, semi or anti).

    The lookup is broadcast if its measured size allows. Otherwise the join is salted: a hot key's rows are split
    into slices by `salt_cols`, which should vary within a key, and its lookup rows are replicated to every slice.
    Hot key detection evaluates `rows` a second time, but only the key columns.
    """
    lookup = _ensure_measured(lookup)
    if can_broadcast(lookup):
        return rows.join(broadcast(lookup.rows), keys, how)

    # Use a shuffle hash join when each lookup partition fits in memory, to avoid sorting the large side.
    bytes_per_partition = lookup.n_bytes / shuffle_partitions(rows.sparkSession)
    strategy = (
        "shuffle_hash" if bytes_per_partition <= HASHED_BYTES_PER_TASK else "merge"
    )
    hot_keys = find_hot_keys(rows, keys)
    if hot_keys is None:
        return rows.join(lookup.rows.hint(strategy), keys, how)
    replicated = hot_keys.copy_to_slices(lookup.rows).hint(strategy)
    return (
        hot_keys.slice(rows, salt_cols)
        .join(replicated, [*keys, "_slice"], how)
        .drop("_slice")
    )


def join_sparse(
    rows: DataFrame, lookup: DataFrame | Measured, key: str, how: str
) -> DataFrame:
    """Join wide rows, most of which have no match, to a lookup on a non-skewed key (`left`, `semi` or `anti`).

    The lookup is broadcast if its measured size allows. Otherwise its keys are hashed into a fixed-size bitmap,
    and only the rows that hit the bitmap are shuffled; the rest come from a second scan with no shuffle. A fuller
    bitmap shuffles more false positives but does not change the result.
    """
    lookup = _ensure_measured(lookup)
    if can_broadcast(lookup):
        return rows.join(broadcast(lookup.rows), key, how)

    def bitmap_position(df: DataFrame) -> tuple[Column, Column]:
        bit_index = pmod(xxhash64(df[key]), lit(BITMAP_BITS)).cast("int")
        return shiftright(bit_index, 6), bit_index % 64

    word, bit = bitmap_position(lookup.rows)
    bits = bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit))
    bitmap = materialize(
        lookup.rows.groupBy(word.alias("word")).agg(bits.alias("bits"))
    )
    word, bit = bitmap_position(rows)
    is_hit = (word == bitmap["word"]) & (bit_get(bitmap["bits"], bit) == 1)
    hits, misses = (
        rows.join(broadcast(bitmap), is_hit, join_type)
        for join_type in ("semi", "anti")
    )
    joined = hits.join(lookup.rows.hint("merge"), key, how)
    return (
        joined
        if how == "semi"
        else joined.unionByName(misses, allowMissingColumns=True)
    )


def salted_join(
    rows: Measured, other: DataFrame | Measured, keys: list[str], salt_cols: list[str]
) -> DataFrame:
    """Perform a salted many-to-many inner join, where keys may be skewed on both sides.

    A key is salted on each side where it is hot, and every slice is joined to every slice of the other side. Slices
    are much smaller than in `join_lookup` and use a fixed partition count, because adaptive query execution would
    otherwise coalesce them based on their small input size.
    """
    other_measured = _ensure_measured(other)
    left = rows.rows
    right = other_measured.rows
    slice_cols = []
    if hot_keys := find_hot_keys(rows, keys, SALTED_JOIN_SLICE_ROWS):
        salted = hot_keys.slice(left, salt_cols), hot_keys.copy_to_slices(right)
        left, right = (
            side.withColumnRenamed("_slice", "_left_slice") for side in salted
        )
        slice_cols.append("_left_slice")
    if hot_keys := find_hot_keys(other_measured, keys, SALTED_JOIN_SLICE_ROWS):
        left = hot_keys.copy_to_slices(left)
        right = hot_keys.slice(right, other_measured.rows.columns)
        slice_cols.append("_slice")
    if slice_cols:
        left = left.repartition(full_parallelism(left.sparkSession), *keys, *slice_cols)
    return left.join(right.hint("merge"), [*keys, *slice_cols]).drop(*slice_cols)


def bitmap_prefilter(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    segment_col: str,
    n_segments: int,
) -> DataFrame:
    """Drop most rows whose keys are not in `lookup` before a shuffle, with no false negatives.

    The lookup keys are hashed into a fixed-size bitmap, which can be broadcast regardless of the key count. Each
    `segment_col` value gets its own segment, so dense segments do not raise the false positive rate of sparse ones.
    """
    bit = f"pmod(xxhash64(concat_ws('/', {', '.join(keys)})), {max(BITMAP_BITS // n_segments, 1)})"
    word = expr(f"{bit} div 64")
    mask = expr(f"shiftleft(1L, int({bit} % 64))")
    bitmap = lookup.groupBy(segment_col, word.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed = rows.withColumn("_word", word).join(
        broadcast(materialize(bitmap)), [segment_col, "_word"]
    )
    return probed.filter(col("_bits").bitwiseAND(mask) != 0).select(*rows.columns)


def top_k_per_key(
    rows: DataFrame,
    keys: list[str],
    order_by: list[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows per key, with their row number in `rank_col`.

    Spark pushes a small row number limit below the shuffle, so each input partition
    emits at most `k` rows for a hot key.
    """
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= k)


def first_per_key(
    rows: DataFrame, keys: list[str], order_by: list[Column | str]
) -> DataFrame:
    """Deduplicate to the first row per key. As in `top_k_per_key`, rows are pruned before the shuffle."""
    return top_k_per_key(rows, keys, order_by, 1, "_rank").drop("_rank")


def add_group_row_number(
    rows: DataFrame | Measured, keys: list[str], order_by: list[Column | str], name: str
) -> DataFrame:
    """Add a bigint column that numbers the rows of each group consecutively from 1."""
    measured = _ensure_measured(rows)
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("bigint")
    )
    hot_keys = find_hot_keys(measured, keys)
    if hot_keys is None:
        return measured.rows.withColumn(name, row_number)
    regular_rows, hot_rows = hot_keys.split(measured.rows)
    numbered = _range_sort_row_number(
        materialize(hot_rows) if measured is rows else hot_rows,
        keys,
        order_by,
        hot_keys.n_slices,
    )
    return regular_rows.withColumn(name, row_number).unionByName(
        numbered.drop("_group_size").withColumnRenamed("_position", name)
    )


def add_global_row_number(
    rows: Measured, order_by: list[Column | str], name: str, total: str
) -> DataFrame:
    """Add a global 1-based row number as `name` and the total row count as `total`, using a range-partitioned sort."""
    spark = rows.rows.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism, ceil(rows.n_rows / rows_per_task(spark))
    )
    numbered = _range_sort_row_number(
        rows.rows.withColumn("_all", lit(0)), ["_all"], order_by, n_partitions
    )
    return numbered.drop("_all").withColumnsRenamed(
        {"_position": name, "_group_size": total}
    )


def aggregate_with_medians(
    measured: Measured, keys: list[str], medians: dict[str, str], *aggregates: Column
) -> DataFrame:
    """Group by `keys` and compute `aggregates` plus exact `medians` (a mapping of output name to input column).

    Spark's built-in median holds all of a group's values in one task's memory. Hot groups use a distributed sort
    instead, keeping only their middle rows.
    """
    builtin_medians = [median(column).alias(name) for name, column in medians.items()]
    hot_keys = find_hot_keys(measured, keys)
    if hot_keys is None:
        return measured.rows.groupBy(*keys).agg(*aggregates, *builtin_medians)
    regular_rows, hot_rows = hot_keys.split(measured.rows)
    values = hot_rows.select(
        *keys,
        *(col(column).cast("double").alias(name) for name, column in medians.items()),
    )
    values = values.unpivot(keys, list(medians), "_median", "_value").dropna(
        subset="_value"
    )
    numbered = _range_sort_row_number(
        values, [*keys, "_median"], ["_value"], hot_keys.n_slices
    )
    middle_rows = numbered.filter(
        F.abs(2 * col("_position") - col("_group_size") - 1) <= 1
    )
    hot_medians = (
        middle_rows.groupBy(struct(*keys).alias("_group"))
        .pivot("_median", list(medians))
        .avg("_value")
    )
    hot_aggregates = hot_rows.groupBy(*keys).agg(
        *aggregates, struct(*keys).alias("_group")
    )
    return (
        regular_rows.groupBy(*keys)
        .agg(*aggregates, *builtin_medians)
        .unionByName(hot_aggregates.join(hot_medians, "_group", "left").drop("_group"))
    )


def _range_sort_row_number(
    rows: DataFrame, keys: list[str], order_by: list[Column | str], n_partitions: int
) -> DataFrame:
    """Add `_position` and `_group_size` using a range-partitioned sort and cumulative per-partition offsets.

    `rows` must come from a checkpoint, whose fixed row order makes the tie-breaker deterministic. The sorted
    rows are materialized because range boundaries differ between evaluations.
    """
    sort_cols = [*keys, *order_by, "_tie"]
    sorted_rows = materialize(
        rows.withColumn("_tie", monotonically_increasing_id())
        .repartitionByRange(n_partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_task": spark_partition_id(), "_index": monotonically_increasing_id()}
        )
        .drop("_tie")
    ).withColumn("_group", struct(*keys))
    partition_stats = sorted_rows.groupBy("_group", "_task").agg(
        F.min("_index").alias("start"), F.count("*").alias("n")
    )
    group_window = Window.partitionBy("_group")
    n_preceding = F.sum("n").over(group_window.orderBy("_task")) - col("n")
    offsets = partition_stats.select(
        "_group",
        "_task",
        (n_preceding + 1 - col("start")).alias("_shift"),
        F.sum("n").over(group_window).alias("_group_size"),
    )
    with_offsets = join_lookup(sorted_rows, offsets, ["_group", "_task"], ["_index"])
    return with_offsets.select(
        *rows.columns, (col("_index") + col("_shift")).alias("_position"), "_group_size"
    )


def repeat_rows(rows: DataFrame, count: str, name: str, largest: int) -> DataFrame:
    """Repeat each row `count` times, numbering the copies from 1. `largest` is the maximum value of `count`.

    Counts above the per-task row limit are split into blocks, which are repartitioned before being exploded.
    """
    spark = rows.sparkSession
    rows = rows.filter(col(count) > 0)
    block_size = rows_per_task(spark)
    if largest <= block_size:
        return rows.withColumn(name, explode(sequence(lit(1).cast("bigint"), count)))
    blocks = rows.withColumn(
        "_first", explode(sequence(lit(1).cast("bigint"), count, lit(block_size)))
    )
    repartitioned = blocks.repartition(full_parallelism(spark), *blocks.columns)
    block_end = least(col("_first") + (block_size - 1), count)
    return repartitioned.withColumn(name, explode(sequence("_first", block_end))).drop(
        "_first"
    )


def repartition_to_cores(rows: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Repartition an input that has fewer partitions than cores, to parallelize expensive per-row work.

    Larger inputs are returned unchanged, without a shuffle.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(n_cores, *partition_cols)
        if rows.rdd.getNumPartitions() < n_cores
        else rows
    )
