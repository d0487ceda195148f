"""Parquet tables that are updated incrementally by adding numbered batch directories, `<path>/batch=<n>/`.

A batch is committed once Spark writes its `_SUCCESS` marker, and its files are immutable. As a result, an update
writes only its own rows, an interrupted write leaves the table unchanged, and a stream can replay a batch without
creating duplicates. A table supports one writer at a time.

Compaction after batch n leaves each partition in a single directory containing only its current rows. Partitions
already in that state stay in place; the rest are rewritten to `<path>/_compacted/batch=<n>/`. Its `_partitions.json`
manifest maps each partition to its directory, and readers then scan only those directories and later batches.

Vacuuming (`free`) deletes unreferenced directories written by the current application. Those written by earlier
applications are listed in `<path>/_superseded.txt` for external cleanup. A DataFrame read from a table remains
valid until the table is next vacuumed.
"""

import json
from collections import defaultdict
from typing import NamedTuple, Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, desc, lit
from pyspark.sql.types import StructType

from flatledger.operators.skew import first_per_key, join_lookup
from flatledger.sources.files import empty_table
from flatledger.sources.paths import (
    exists,
    get_content_summary,
    list_dir,
    register_owned_folder,
    qualify_path,
    read_text,
    remove_owned_folder,
    write_text,
)

# `tidy` compacts a table when reading one partition may require scanning more than this many directories,
MOST_FOLDERS = 8
# or when updates have grown its partitions beyond this multiple of their largest directories' size.
MAX_GROWTH_FACTOR = 1.5
# Compaction merges a partition's files if their average size is below this threshold.
SMALL_FILE_BYTES = 16 * 1024 * 1024

_COMPACTED_MARKER = "_compacted"


class Piece(NamedTuple):
    """A partition fragment written by one batch or compaction. `folder` is relative to the table root."""

    folder: str
    batch: int
    n_bytes: int
    is_merged: bool


class AppendTable:
    """An append-only table whose content is the union of all its batches."""

    supersedes_rows = False

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: list[str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.types = schema
        self.partition_by = partition_by or []
        self.columns = StructType.fromDDL(schema).names

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def has(self, batch_id: int) -> bool:
        return batch_id < self.next_batch()

    def batches(self) -> list[int]:
        """Return the active batch IDs in order: the last compacted batch, then the batches committed after it."""
        base_id, delta_ids = self._state()
        return delta_ids if base_id is None else [base_id, *delta_ids]

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Write the given batch, or the next one by default. Skip it if it is already committed."""
        batch_id = self.next_batch() if batch_id is None else batch_id
        if not self.has(batch_id):
            self.write(rows, self.folder(batch_id))

    def write(self, rows: DataFrame, folder: str, finish: bool = True) -> None:
        """Write to an uncommitted directory, overwriting any partial output from an interrupted attempt."""
        writer = (
            rows.select(*self.columns)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", finish)
        writer.parquet(folder, partitionBy=self.partition_by)
        register_owned_folder(self.spark, folder)

    def read_batches(self, batch_ids: list[int]) -> DataFrame:
        """Read the rows added by the given batches, with a `batch` column. The batches must not have been compacted."""
        return self._scan([f"batch={batch_id}" for batch_id in batch_ids])

    def read_log(self, before: int | None = None) -> DataFrame:
        """Read all rows of the active batches, including superseded rows, with a `batch` column."""
        return self._scan(self._folders(*self._state(before)))

    def read_current(self, before: int | None = None) -> DataFrame:
        """Read the active batches, excluding superseded rows, with a `batch` column."""
        base_id, delta_ids = self._state(before)
        return self._current(
            self._scan(self._folders(base_id, delta_ids)),
            _update_batches(base_id, delta_ids),
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch `before`, which must not have been compacted."""
        return self.read_current(before).drop("batch")

    def folders(self) -> list[str]:
        """Return the directories that readers scan. After `compact` they are plain Parquet with only current rows."""
        return [f"{self.path}/{folder}" for folder in self._folders(*self._state())]

    def compact(self, rows: DataFrame | None = None) -> Self:
        """Rewrite partitions that have multiple directories, small files or superseded rows.

        If given, `rows` replaces the entire table. The new directory is committed only after its row count is verified,
        so an interruption leaves the table unchanged. This is a no-op if there are no new batches to compact.
        """
        base_id, delta_ids = self._state()
        if not delta_ids:
            return self
        fragments = self._pieces(base_id, delta_ids)
        update_ids = _update_batches(base_id, delta_ids)
        target_dir = f"{_COMPACTED_MARKER}/batch={delta_ids[-1]}"
        compacted = self._settled(fragments, update_ids) if rows is None else {}
        if dirs_to_rewrite := [
            fragment.folder
            for partition, partition_fragments in fragments.items()
            if partition not in compacted
            for fragment in partition_fragments
        ]:
            rows = (
                self._current(self._scan(dirs_to_rewrite), update_ids)
                if rows is None
                else rows
            )
        if rows is not None:
            self.write(
                rows.hint("rebalance", *self.partition_by),
                f"{self.path}/{target_dir}",
                finish=False,
            )
            if self._scan([target_dir]).count() != rows.count():
                raise OSError(
                    f"{self.path}/{target_dir} does not hold the rows that were written to it"
                )
            compacted |= self._pieces_in(target_dir, delta_ids[-1])
        elif not exists(self.spark, f"{self.path}/{target_dir}"):
            register_owned_folder(self.spark, f"{self.path}/{target_dir}")
        manifest = {
            partition: fragment._asdict()
            for partition, fragment in sorted(compacted.items())
        }
        write_text(
            self.spark,
            f"{self.path}/{target_dir}/_partitions.json",
            json.dumps(manifest),
        )
        write_text(self.spark, f"{self.path}/{target_dir}/_SUCCESS")
        return self

    def free(self) -> list[str]:
        """Delete superseded directories written by this application. Return the rest and record them on disk."""
        remaining_dirs = [
            qualify_path(self.spark, folder)
            for folder in self.superseded()
            if not remove_owned_folder(self.spark, folder)
        ]
        if remaining_dirs or exists(self.spark, f"{self.path}/_superseded.txt"):
            write_text(
                self.spark,
                f"{self.path}/_superseded.txt",
                "".join(f"{folder}\n" for folder in remaining_dirs),
            )
        return remaining_dirs

    def superseded(self) -> list[str]:
        """Return the directories that are no longer referenced as of the last compaction."""
        base_id, _ = self._state()
        if base_id is None:
            return []
        referenced_dirs, stale_dirs = {
            fragment.folder for fragment in self._listing(base_id).values()
        }, []
        candidate_dirs = [
            f"batch={batch_id}"
            for batch_id in self._begun(self.path)
            if batch_id <= base_id
        ]
        candidate_dirs += [
            f"{_COMPACTED_MARKER}/batch={batch_id}"
            for batch_id in self._begun(f"{self.path}/{_COMPACTED_MARKER}")
            if batch_id < base_id
        ]
        for folder in candidate_dirs:
            partition_dirs = set(self._partitions_in(folder).values())
            stale_dirs += (
                sorted(partition_dirs - referenced_dirs)
                if partition_dirs & referenced_dirs
                else [folder]
            )
        return [f"{self.path}/{folder}" for folder in stale_dirs]

    def tidy(self, before: int | None = None) -> Self:
        """Compact and vacuum the table if it exceeds the directory count or size growth threshold.

        Streams pass the batch ID they are about to write as `before`. If that batch is a replay, the table is left
        unchanged so that its state prior to that batch can still be read.
        """
        base_id, delta_ids = self._state()
        n_updates = len(_update_batches(base_id, delta_ids))
        if before is not None and before <= max(delta_ids, default=-1):
            return self
        if (
            n_updates >= MOST_FOLDERS
            or n_updates > 1
            and self.supersedes_rows
            and self._has_grown(base_id, delta_ids)
        ):
            self.compact().free()
        return self

    def _current(self, log_df: DataFrame, update_ids: list[int]) -> DataFrame:
        """Filter out rows superseded by the batches in `update_ids`. `log_df` must contain whole partitions."""
        return log_df

    def _settled(
        self, fragments: dict[str, list[Piece]], update_ids: list[int]
    ) -> dict[str, Piece]:
        """Return the partitions that need no compaction, each mapped to its only fragment."""
        return {
            partition: first
            for partition, (first, *rest) in fragments.items()
            if first.is_merged and not rest
        }

    def _has_grown(self, base_id: int | None, delta_ids: list[int]) -> bool:
        sizes = [
            [fragment.n_bytes for fragment in fragments]
            for fragments in self._pieces(base_id, delta_ids).values()
        ]
        return sum(map(sum, sizes)) > MAX_GROWTH_FACTOR * sum(map(max, sizes))

    def _state(self, before: int | None = None) -> tuple[int | None, list[int]]:
        """Return the last compacted batch ID (the base), if any, and the IDs committed after it (the deltas)."""
        base_id = max(self._finished(f"{self.path}/{_COMPACTED_MARKER}"), default=None)
        if None not in (base_id, before) and before <= base_id:
            raise ValueError(f"{self.path} has been compacted beyond batch {before}")
        delta_ids = [
            batch_id
            for batch_id in self._finished(self.path)
            if base_id is None or batch_id > base_id
        ]
        return base_id, [
            batch_id for batch_id in delta_ids if before is None or batch_id < before
        ]

    def _begun(self, parent_dir: str) -> list[int]:
        dir_names = [
            name
            for name in list_dir(self.spark, parent_dir)
            if name.startswith("batch=")
        ]
        return sorted(int(name.removeprefix("batch=")) for name in dir_names)

    def _finished(self, parent_dir: str) -> list[int]:
        """List the batch IDs under `parent_dir`, excluding trailing uncommitted batches."""
        batch_ids = self._begun(parent_dir)
        while batch_ids and not exists(
            self.spark, f"{parent_dir}/batch={batch_ids[-1]}/_SUCCESS"
        ):
            batch_ids.pop()
        return batch_ids

    def _folders(self, base_id: int | None, delta_ids: list[int]) -> list[str]:
        return [
            *(fragment.folder for fragment in self._listing(base_id).values()),
            *(f"batch={batch_id}" for batch_id in delta_ids),
        ]

    def _listing(self, base_id: int | None) -> dict[str, Piece]:
        """Load a compaction's partition manifest. Without one, all partitions are in the compaction's own directory."""
        if base_id is None:
            return {}
        folder = f"{_COMPACTED_MARKER}/batch={base_id}"
        if not exists(
            self.spark, manifest_path := f"{self.path}/{folder}/_partitions.json"
        ):
            return self._pieces_in(folder, base_id)
        return {
            partition: Piece(**entry)
            for partition, entry in json.loads(
                read_text(self.spark, manifest_path)
            ).items()
        }

    def _pieces(
        self, base_id: int | None, delta_ids: list[int]
    ) -> dict[str, list[Piece]]:
        fragments = defaultdict(list)
        for batch_fragments in [
            self._listing(base_id),
            *(self._pieces_in(f"batch={batch_id}", batch_id) for batch_id in delta_ids),
        ]:
            for partition, fragment in batch_fragments.items():
                fragments[partition].append(fragment)
        return fragments

    def _pieces_in(self, folder: str, batch_id: int) -> dict[str, Piece]:
        fragments = {}
        n_markers = 0 if self.partition_by else 1
        for partition, partition_dir in self._partitions_in(folder).items():
            n_files, n_bytes = get_content_summary(
                self.spark, f"{self.path}/{partition_dir}"
            )
            is_merged = folder.startswith(
                _COMPACTED_MARKER
            ) or n_files - n_markers <= max(1, n_bytes // SMALL_FILE_BYTES)
            fragments[partition] = Piece(partition_dir, batch_id, n_bytes, is_merged)
        return fragments

    def _partitions_in(self, folder: str) -> dict[str, str]:
        """Map each partition name, such as `feed=multi/snapshot_date=2025-01-06`, to its directory."""
        partition_dirs = [folder]
        for column in self.partition_by:
            children = [
                (parent, name)
                for parent in partition_dirs
                for name in list_dir(self.spark, f"{self.path}/{parent}")
            ]
            partition_dirs = [
                f"{parent}/{name}"
                for parent, name in children
                if name.startswith(f"{column}=")
            ]
        return {
            partition_dir.removeprefix(folder).lstrip("/"): partition_dir
            for partition_dir in partition_dirs
        }

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = f"{self.types}, batch int"
        paths_by_parent = defaultdict(list)
        for folder in folders:
            paths_by_parent[folder.partition("batch=")[0]].append(
                f"{self.path}/{folder}"
            )
        result_df = None
        for parent, paths in paths_by_parent.items():
            df = (
                self.spark.read.schema(schema)
                .option("basePath", f"{self.path}/{parent}")
                .parquet(*paths)
            )
            result_df = df if result_df is None else result_df.unionByName(df)
        return (
            empty_table(self.spark, schema) if result_df is None else result_df
        ).select(*self.columns, "batch")


class UpsertTable(AppendTable):
    """A table that keeps the most recently appended row per key. The key must include the partition columns."""

    supersedes_rows = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: list[str],
        partition_by: list[str] | None = None,
    ):
        super().__init__(spark, path, schema, partition_by)
        self.key = key

    def _current(self, log_df: DataFrame, update_ids: list[int]) -> DataFrame:
        return (
            first_per_key(log_df, self.key, [desc("batch")]) if update_ids else log_df
        )


class ReplaceTable(AppendTable):
    """A table in which a batch can overwrite or delete whole groups of rows, such as a snapshot.

    The keys of replaced groups are stored as tombstones, separately from the data, in `<path>/_replaced/batch=<n>/`.
    `group_cols` must be non-null and include the partition columns. `salt_cols` are columns that vary within a group,
    used to split a large group across tasks on read.
    """

    supersedes_rows = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        group_cols: list[str],
        salt_cols: list[str],
        partition_by: list[str] | None = None,
    ):
        super().__init__(spark, path, schema, partition_by)
        self.group = group_cols
        self.spread_by = salt_cols
        parsed_schema = StructType.fromDDL(schema)
        group_schema = ", ".join(
            f"{name} {parsed_schema[name].dataType.simpleString()}"
            for name in group_cols
        )
        self._replaced = AppendTable(spark, f"{path}/_replaced", group_schema)

    def replace(
        self, group_keys: DataFrame, rows: DataFrame, batch_id: int | None = None
    ) -> None:
        """Overwrite the groups in `group_keys` with `rows`. Tombstones take effect only once the rows are committed."""
        next_batch_id = self.next_batch()
        batch_id = next_batch_id if batch_id is None else batch_id
        if 0 < next_batch_id <= batch_id:
            self._replaced.write(group_keys, self._replaced.folder(batch_id))
        super().append(rows, batch_id)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows, clearing any tombstones left by an interrupted `replace` so they are not committed too."""
        batch_id = self.next_batch() if batch_id is None else batch_id
        if exists(self.spark, self._replaced.folder(batch_id)):
            self.replace(empty_table(self.spark, self._replaced.types), rows, batch_id)
        else:
            super().append(rows, batch_id)

    def remove(self, group_keys: DataFrame) -> None:
        self.replace(group_keys, empty_table(self.spark, self.types))

    def update(self, group_keys: DataFrame, rows: DataFrame) -> DataFrame:
        """Run `replace` and `tidy`, then return the stored rows of the given groups."""
        batch_id = self.next_batch()
        self.replace(group_keys, rows, batch_id)
        if batch_id in self.tidy()._state()[1]:
            return self.read_batches([batch_id]).drop("batch")
        stored_df = join_lookup(
            self.read(),
            group_keys.select(*self.group),
            self.group,
            self.spread_by,
            "left_semi",
        )
        return stored_df.select(*self.columns)

    def superseded(self) -> list[str]:
        base_id, _ = self._state()
        compacted_ids = [
            batch_id
            for batch_id in self._begun(self._replaced.path)
            if base_id is not None and batch_id <= base_id
        ]
        return [*super().superseded(), *map(self._replaced.folder, compacted_ids)]

    def _replacing(self, update_ids: list[int]) -> list[int]:
        return (
            sorted(set(update_ids) & set(self._begun(self._replaced.path)))
            if update_ids
            else []
        )

    def _current(self, log_df: DataFrame, update_ids: list[int]) -> DataFrame:
        if tombstone_batch_ids := self._replacing(update_ids):
            tombstones_df = (
                self._replaced.read_batches(tombstone_batch_ids)
                .groupBy(*self.group)
                .agg(F.max("batch").alias("newest"))
            )
            log_df = join_lookup(
                log_df, tombstones_df, self.group, self.spread_by, "left"
            )
            log_df = log_df.filter(
                col("newest").isNull() | (col("batch") >= col("newest"))
            )
        return log_df.select(*self.columns, "batch")

    def _settled(
        self, fragments: dict[str, list[Piece]], update_ids: list[int]
    ) -> dict[str, Piece]:
        """Also exclude single-fragment partitions from which a later batch deleted rows without adding any."""
        compacted = super()._settled(fragments, update_ids)
        tombstone_batch_ids = self._replacing(update_ids)
        if not compacted or not tombstone_batch_ids:
            return compacted
        path_segments = [
            concat(lit(f"{name}="), col(name).cast("string"))
            for name in self.partition_by
        ]
        latest_tombstones = dict(
            self._replaced.read_batches(tombstone_batch_ids)
            .groupBy(concat_ws("/", *path_segments))
            .max("batch")
            .collect()
        )
        return {
            partition: fragment
            for partition, fragment in compacted.items()
            if latest_tombstones.get(unquote(partition), -1) <= fragment.batch
        }


def _update_batches(base_id: int | None, delta_ids: list[int]) -> list[int]:
    """Return the IDs of batches that may supersede rows: every active batch except the first."""
    return delta_ids[1:] if base_id is None else delta_ids
