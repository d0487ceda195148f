"""Store a tokenized corpus as wavelet-matrix shards, each a compressed file that supports scans, counts and lookups.

The corpus is a single stream of token ids in ascending `doc_id` order. Positions are 0-based offsets into that stream.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, lit, size, spark_partition_id, xxhash64

from flatledger.llm.arrays import to_binary_array
from flatledger.llm.files import (
    init_output_folder,
    create,
    distribute_files,
    open_file,
    read_manifest,
    write_manifest,
)
from flatledger.llm.tokens import DocumentEncoder, select_texts_with_id
from flatledger.llm.wavelet import BLOCK_BITS, WaveletMatrix, write_matrix
from flatledger.operators.skew import join_lookup
from flatledger.scratch import materialize
from flatledger.sources.paths import qualify_path

SHARD_TOKENS = 2**23
# Range partitioning collects key samples on the driver, so sort keys include only this many characters of the text.
KEY_CHARACTERS = 32

_SHARD_SCHEMA = (
    "file string, task bigint, start bigint, n_tokens bigint, n_documents bigint, first_doc_id bigint, "
    "last_doc_id bigint, n_bytes bigint"
)


def write_token_shards(
    documents: DataFrame,
    folder: str,
    encoder: DocumentEncoder,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenShards":
    """Tokenize `documents` (doc_id, text) and write the shards to an empty folder.

    The texts are range-sorted once. Each task then encodes its partition and splits it at document boundaries into
    shards of about `shard_tokens` tokens. A null or empty text encodes to just the end id. Rows with the same doc_id
    are all written, ordered by text prefix and then by text hash, and may span several tasks. Rows with a null doc_id
    are dropped. Other columns are ignored.
    """
    spark = documents.sparkSession
    folder = init_output_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        start = 0
        for shard_index, shard in enumerate(encoder.in_groups(batches, shard_tokens)):
            entry = {
                "file": f"shard-{partition_id:07}-{shard_index:04}.tokens",
                "task": partition_id,
                "start": start,
                "n_tokens": len(shard.ids),
                "n_documents": len(shard.doc_ids),
                "first_doc_id": shard.doc_ids[0],
                "last_doc_id": shard.doc_ids[-1],
            }
            with create(f"{folder}/{entry['file']}") as stream:
                write_matrix(stream, shard)
                entry["n_bytes"] = stream.tell()
            start += len(shard.ids)
            yield pa.RecordBatch.from_pylist([entry])

    sorted_texts = _range_sort_texts(select_texts_with_id(documents))
    write_manifest(
        _add_global_offsets(
            materialize(sorted_texts.mapInArrow(write_partition, _SHARD_SCHEMA))
        ),
        folder,
    )
    return TokenShards(spark, folder)


def _range_sort_texts(texts: DataFrame) -> DataFrame:
    """Range-sort the rows, allowing partition boundaries within a doc_id and even between exact duplicates.

    The source partition id breaks ties between duplicates, and it is stable across task retries.
    """
    sort_keys = ["doc_id", left("text", lit(KEY_CHARACTERS)), xxhash64("text")]
    partitioned = texts.withColumn("origin", spark_partition_id()).repartitionByRange(
        *sort_keys, "origin"
    )
    return partitioned.drop("origin").sortWithinPartitions(*sort_keys, "text")


def _add_global_offsets(shards: DataFrame) -> DataFrame:
    """Offset each shard's `start` by the token count of earlier tasks. The global window has only one row per task."""
    task_totals = shards.groupBy("task").agg(F.sum("n_tokens").alias("n"))
    task_offsets = task_totals.select(
        "task", (F.sum("n").over(Window.orderBy("task")) - col("n")).alias("before")
    )
    with_offsets = join_lookup(shards, task_offsets, ["task"], ["file"])
    return with_offsets.withColumn("start", col("start") + col("before")).drop(
        "task", "before"
    )


class TokenShards:
    """Reader for the token shards in a folder. Queries run on the shards in parallel, without shuffling tokens."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = qualify_path(spark, folder)
        self.manifest = read_manifest(spark, folder)

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` in the corpus, `n_tokens`, and `ids` as little-endian uint32."""

        def read(matrix: WaveletMatrix, shard: dict) -> dict:
            offsets = matrix.doc_bounds
            return {
                "doc_id": matrix.doc_ids,
                "start": shard["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(matrix.all_tokens(), offsets),
            }

        return self._ask(
            self.manifest,
            read,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def count(self, tokens: list[int]) -> DataFrame:
        """Return the occurrence count `n` of each of the `tokens`, using two rank queries per level and shard."""
        unique_tokens = sorted(set(tokens))

        def read(matrix: WaveletMatrix, _: dict) -> dict:
            return {
                "token": np.array(unique_tokens, np.int64),
                "n": np.fromiter(map(matrix.count, unique_tokens), np.int64),
            }

        return (
            self._ask(self.manifest, read, "token bigint, n bigint")
            .groupBy("token")
            .agg(F.sum("n").alias("n"))
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return every `position` of a token, with its `doc_id` and its `offset` in that document."""

        def read(matrix: WaveletMatrix, shard: dict) -> dict:
            local_positions = matrix.occurrences(token)
            doc_indices = (
                np.searchsorted(matrix.doc_bounds, local_positions, side="right") - 1
            )
            return {
                "position": shard["start"] + local_positions,
                "doc_id": matrix.doc_ids[doc_indices],
                "offset": local_positions - matrix.doc_bounds[doc_indices],
            }

        return self._ask(
            self.manifest, read, "position bigint, doc_id bigint, offset bigint"
        )

    def tokens_at(self, positions: list[int]) -> DataFrame:
        """Return the `token` at each in-range `position`. Only shards containing a requested position are opened."""

        def read(matrix: WaveletMatrix, shard: dict) -> dict:
            tokens = [
                matrix.token_at(position - shard["start"])
                for position in shard["wanted"]
            ]
            return {"position": shard["wanted"], "token": tokens}

        requested = lit(sorted(set(positions))).cast("array<bigint>")
        shard_positions = F.filter(
            requested,
            lambda position: (position - col("start")).between(0, col("n_tokens") - 1),
        )
        shards = self.manifest.withColumn("wanted", shard_positions).filter(
            size("wanted") > 0
        )
        return self._ask(shards, read, "position bigint, token bigint")

    def _ask(
        self,
        shards: DataFrame,
        read: Callable[[WaveletMatrix, dict], dict],
        schema: str,
    ) -> DataFrame:
        folder = self.folder

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in (shard for batch in batches for shard in batch.to_pylist()):
                with open_file(f"{folder}/{shard['file']}", BLOCK_BITS // 8) as file:
                    yield pa.record_batch(read(WaveletMatrix(file), shard))

        return distribute_files(shards).mapInArrow(read_shards, schema)
