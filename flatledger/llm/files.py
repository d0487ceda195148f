"""Binary file I/O from Spark tasks, on any filesystem that both Spark and Arrow support.

A file's name and content depend only on its task's input, and the file is renamed to its final path only once it
is fully written. Task retries and job restarts are therefore idempotent. The folder's `manifest` table is written
last and marks the output as complete.
"""

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from flatledger.session import full_parallelism
from flatledger.sources.paths import exists, list_dir, qualify_path, write_text

BUFFER_BYTES = 256 * 1024
_STARTED_MARKER = "_begun"


def init_output_folder(spark: SparkSession, folder: str) -> str:
    """Initialize an output folder and return its fully qualified path.

    The folder must be empty or left over from an interrupted run of the same job, since existing files are never
    deleted. Folders that only Spark can access, such as a mount defined in its Hadoop configuration, are rejected
    up front; otherwise tasks would fail only after doing their work.
    """
    folder, entries = qualify_path(spark, folder), list_dir(spark, folder)
    if is_finished(spark, folder) or entries and _STARTED_MARKER not in entries:
        raise FileExistsError(f"{folder} is not empty")
    try:
        filesystem, fs_path = _resolve_filesystem(folder)
        write_text(spark, f"{folder}/{_STARTED_MARKER}")
        filesystem.open_input_file(f"{fs_path}/{_STARTED_MARKER}").close()
    except (OSError, ValueError) as exc:
        raise ValueError(
            f"tasks cannot reach {folder}: name it by its file, hdfs, s3a or gs address"
        ) from exc
    return folder


def is_finished(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/manifest/_SUCCESS")


def write_manifest(files: DataFrame, folder: str) -> DataFrame:
    writer = files.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    writer.parquet(f"{folder}/manifest", mode="overwrite")
    return read_manifest(files.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/manifest")


def distribute_files(files: DataFrame) -> DataFrame:
    """Repartition a file listing across the cluster. Its rows are small, but each is expensive to process."""
    return files.repartition(
        max(1, min(files.count(), full_parallelism(files.sparkSession)))
    )


@contextmanager
def create(path: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file and rename it to `path` if the block exits without an error."""
    filesystem, fs_path = _resolve_filesystem(path)
    parent_dir = fs_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)


def open_file(path: str, buffer_bytes: int = BUFFER_BYTES) -> BinaryIO:
    filesystem, fs_path = _resolve_filesystem(path)
    return io.BufferedReader(filesystem.open_input_file(fs_path), buffer_bytes)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    uri = f"s3{path[3:]}" if path.startswith("s3a:") else path
    return fs.FileSystem.from_uri(quote(uri, safe="/:@") if ":/" in uri else uri)
