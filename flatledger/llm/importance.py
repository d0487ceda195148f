"""Importance resampling of a corpus towards a target distribution, with weights summed using bit planes.

Each text is represented as a bag of hashed word n-grams. Each hash bucket is assigned the log-ratio of its relative
frequency in the target to that in the corpus, and a document's weight is the sum of its features' log-ratios. Taking
the top documents by weight plus Gumbel noise gives a sample without replacement (Xie et al., "Data Selection for
Language Models via Importance Resampling", 2023).

Log-ratios and noise are fixed-point integers (thousandths), so weights are exact and independent of summation order.
The texts are scanned twice, once for the bucket counts and once for the weights, and are never shuffled.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    desc,
    floor,
    isnotnull,
    lit,
    ln,
    sha2,
    substring,
    when,
)

from flatledger.llm.arrays import chunk_slices, offsets_to_row_indices, to_string_list
from flatledger.llm.bit_planes import SignedPlanes
from flatledger.llm.columns import (
    map_texts,
    row_key,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
)
from flatledger.llm.words import (
    split_normalized_words,
    build_ngrams,
    count_remaining_words,
)
from flatledger.operators.skew import join_sparse, add_global_row_number
from flatledger.scratch import materialize_with_stats

# Fixed-point scale factor for log-ratios, weights and noise, which are all natural-log values.
SCALE = 1000


@dataclass(frozen=True)
class FeatureConfig:
    """Space-joined n-grams of 1 to `longest` words from `split_normalized_words`, bucketed by their CRC-32."""

    longest: int = 1
    n_buckets: int = 10_000

    def __post_init__(self):
        if self.longest < 1 or self.n_buckets < 1:
            raise ValueError("longest and n_buckets must be at least 1")

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word count of each text, and the row index and bucket of each feature."""
        words, offsets = split_normalized_words(texts)
        row_indices = offsets_to_row_indices(offsets)
        remaining_words = count_remaining_words(offsets)
        features = [(row_indices, self._buckets(words))]
        for width in range(2, self.longest + 1):
            starts = np.flatnonzero(remaining_words >= width)
            features.append(
                (
                    row_indices[starts],
                    self._buckets(
                        build_ngrams(words, starts, width).dictionary_encode()
                    ),
                )
            )
        return np.diff(offsets), *map(np.concatenate, zip(*features))

    def _buckets(self, ngrams: pa.DictionaryArray) -> np.ndarray:
        checksums = np.fromiter(
            map(zlib.crc32, to_string_list(ngrams.dictionary.view(pa.binary()))),
            np.int64,
        )
        return (checksums % self.n_buckets)[ngrams.indices.to_numpy()]


@dataclass(frozen=True)
class SamplingConfig:
    """Settings for sampling `percent` (rounded down) of the documents with at least `min_words` words.

    The Gumbel noise is a deterministic function of `seed` and doc_id.
    """

    percent: int = 10
    min_words: int = 20
    seed: int = 2024

    def __post_init__(self):
        if not 0 <= self.percent <= 100:
            raise ValueError("percent must be from 0 to 100")

    def noise(self, doc_id: Column) -> Column:
        digest = sha2(concat(lit(f"{self.seed}:"), doc_id.cast("string")), 256)
        uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
        return floor(-SCALE * ln(-ln(uniform)))


def compute_importance_scores(
    documents: DataFrame,
    target: DataFrame,
    feature_config: FeatureConfig = FeatureConfig(),
    sampling_config: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_features`, `weight`, `score` and `rank` for each row of `documents` (doc_id, text).

    `target` (text) defines the distribution that the sample should match. `rank` numbers the sampled documents from
    1 by descending score, breaking ties by the smaller doc_id, and is null for documents that are not sampled.

    A text that is null or has no words has no features and a weight of 0. Long texts are never truncated. Duplicate
    rows are counted and ranked as separate documents. A row with a null doc_id is counted and weighted, but has no
    score and is not eligible for sampling. An empty target is treated as uniform. Other columns are ignored.
    """
    ranked = _rank_documents(documents, target, feature_config, sampling_config)
    return ranked.select(
        "row.doc_id", "n_words", "n_features", "weight", "score", "rank"
    )


def resample(
    documents: DataFrame,
    target: DataFrame,
    feature_config: FeatureConfig = FeatureConfig(),
    sampling_config: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return the documents sampled by `compute_importance_scores`, unchanged.

    All exact duplicates of a sampled row are kept.
    """
    key_col = unique_column_name(documents, "_row")
    sampled_keys = (
        _rank_documents(documents, target, feature_config, sampling_config)
        .dropna(subset="rank")
        .select(col("row").alias(key_col))
    )
    return join_sparse(
        documents.withColumn(key_col, row_key(sanitized_text())),
        sampled_keys,
        key_col,
        "semi",
    ).drop(key_col)


def count_bucket_features(
    documents: DataFrame, feature_config: FeatureConfig
) -> np.ndarray:
    """Count the features in each bucket across all texts. Each task emits one vector of partial counts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(feature_config.n_buckets, np.int64)
        for texts in (batch["text"] for batch in batches):
            for chunk in chunk_slices(texts):
                counts += np.bincount(
                    feature_config.of(texts[chunk].cast(pa.string()))[2],
                    minlength=feature_config.n_buckets,
                )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            [nonzero_buckets, counts[nonzero_buckets]], ["bucket", "n"]
        )

    partial_counts = documents.select(sanitized_text().alias("text")).mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    bucket_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    totals = np.zeros(feature_config.n_buckets, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["n"].to_numpy()
    return totals


def compute_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's scaled log-ratio of target to corpus relative frequency, with add-one smoothing."""
    smoothed_corpus = corpus_counts + 1
    smoothed_target = target_counts + 1
    ratios = (smoothed_target * float(smoothed_corpus.sum())) / (
        smoothed_corpus * float(smoothed_target.sum())
    )
    return np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios], np.int64)


def add_importance_weights(
    documents: DataFrame, log_ratios: np.ndarray, feature_config: FeatureConfig
) -> DataFrame:
    """Add `n_words`, `n_features` and `weight` to `documents` (text), replacing any columns with those names."""
    if len(log_ratios) != feature_config.n_buckets:
        raise ValueError("there must be one gain per bucket")
    planes = SignedPlanes(log_ratios)
    field_names = ["n_words", "n_features", "weight"]

    def compute_weights(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunks:
            n_words, row_indices, buckets = feature_config.of(texts)
            fields = [
                n_words,
                np.bincount(row_indices, minlength=len(texts)),
                planes.sums(row_indices, buckets, len(texts)),
            ]
            yield pa.StructArray.from_arrays(fields, field_names)

    return with_struct_fields(
        documents,
        map_texts(compute_weights, ", ".join(f"{name} bigint" for name in field_names)),
    )


def _rank_documents(
    documents: DataFrame,
    target: DataFrame,
    feature_config: FeatureConfig,
    sampling_config: SamplingConfig,
) -> DataFrame:
    log_ratios = compute_log_ratios(
        count_bucket_features(documents, feature_config),
        count_bucket_features(target, feature_config),
    )
    texts = documents.select(row_key(sanitized_text()).alias("row"), "text")
    weighted = add_importance_weights(texts, log_ratios, feature_config).drop("text")
    scored = materialize_with_stats(
        weighted.withColumn(
            "score", col("weight") + sampling_config.noise(col("row.doc_id"))
        )
    )

    is_eligible = (col("n_words") >= sampling_config.min_words) & isnotnull("score")
    numbered = add_global_row_number(
        scored.narrowed(scored.rows.filter(is_eligible)),
        [desc("score"), "row"],
        "place",
        "n_places",
    )
    rank = when(
        100 * col("place") <= sampling_config.percent * col("n_places"), col("place")
    )
    ranked = numbered.select(*scored.rows.columns, rank.alias("rank"))
    return ranked.unionByName(
        scored.rows.filter(~is_eligible), allowMissingColumns=True
    )
