"""Jobs that run each operator on a full table from a source directory, using production settings.

Jobs with large outputs return digests instead, which can be used to compare runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size, sort_array

from flatledger.llm.decontamination import BenchmarkOverlap
from flatledger.llm.files import is_finished, read_manifest
from flatledger.llm.importance import compute_importance_scores
from flatledger.llm.jaccard_join import JaccardJoin
from flatledger.llm.line_frequency import apply_line_rules
from flatledger.llm.packing import pack_documents
from flatledger.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from flatledger.llm.sentence_pieces import encode_pieces
from flatledger.llm.token_shards import TokenShards, write_token_shards
from flatledger.llm.tokens import DocumentEncoder, tokenizer_file
from flatledger.llm.top_k import quantize, top_inner_products
from flatledger.llm.warc import (
    extract_pages,
    normalize_archives,
    read_index,
    read_records,
    write_archives,
)
from flatledger.scratch import resolve_output_dir

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1
MIN_QUALITY = 0.3


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def nearest_vectors(
    spark: SparkSession, source: str, k: int = 10, query_stride: int = 100
) -> DataFrame:
    """Return the top `k` inner products for each embedding whose id is divisible by `query_stride`.

    Embeddings are quantized in steps of 1/1024.
    """
    embeddings = read_corpus_table(spark, source, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 1024).alias("vector"))
    return top_inner_products(
        vectors.filter(col("vec_id") % query_stride == 0), vectors, k
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 100 = 0 AND q.vec_id <> v.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def archive_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Archive all pages to `monolithic`, normalize them into `archives`, and return metadata for the records read back.

    Rerunning with the same output skips completed steps.
    """
    output = resolve_output_dir(spark, output)
    monolithic_dir = f"{output}/monolithic"
    archives_dir = f"{output}/archives"
    if not is_finished(spark, monolithic_dir):
        write_archives(read_corpus_table(spark, source, "pages"), monolithic_dir)
    if not is_finished(spark, archives_dir):
        normalize_archives(read_manifest(spark, monolithic_dir), archives_dir)
    if (
        corrupt_archive := read_manifest(spark, archives_dir)
        .dropna(subset="damage")
        .first()
    ):
        raise OSError(f"{corrupt_archive.source} is damaged: {corrupt_archive.damage}")
    pages = extract_pages(read_records(read_index(spark, archives_dir), archives_dir))
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def line_rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's metrics, the effect of per-source boilerplate removal, and whether it is kept."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = apply_line_rules(read_corpus_table(spark, source, "documents"))
    return results.select(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_words_left",
    )


def sentence_piece_ids(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece `ids` and whether they decode back to the original text."""
    encoded = encode_pieces(
        read_corpus_table(spark, source, "documents"),
        tokenizer_file(PIECE_MODEL, tokenizers),
    )
    return encoded.select(
        "doc_id", size("ids").cast("bigint").alias("n_pieces"), "round_trip", "ids"
    )


def shard_tokens(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents to `tokens` as wavelet-matrix shards, and return metadata for the documents read back.

    Rerunning with the same output skips the write if the shards are complete.
    """
    shards_dir = f"{resolve_output_dir(spark, output)}/tokens"
    if not is_finished(spark, shards_dir):
        write_token_shards(
            read_corpus_table(spark, source, "documents"),
            shards_dir,
            word_encoder(tokenizers),
        )
    documents = TokenShards(spark, shards_dir).documents()
    return documents.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's probability of being high quality, using a model trained without the held-out labels."""
    documents = read_corpus_table(spark, source, "documents")
    scored = score_quality(documents, train_quality_model(documents, source))
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster, linking pairs at 85% Jaccard similarity on 4-word shingles."""
    return JaccardJoin(
        read_corpus_table(spark, source, "documents"), width=4, percent=85
    ).groups()


def packed_pieces(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the position of each document piece within training sequences of up to 2048 tokens."""
    pieces = pack_documents(
        read_corpus_table(spark, source, "documents"), word_encoder(tokenizers)
    )
    return with_piece_digests(pieces).drop("ids")


def importance_ranks(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's importance weight and score against the benchmark, and its rank in the 10% sample."""
    scored = compute_importance_scores(
        *(read_corpus_table(spark, source, name) for name in ("documents", "benchmark"))
    )
    return scored.select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and include a digest of the matched items."""
    overlap = BenchmarkOverlap(
        *(read_corpus_table(spark, source, name) for name in ("documents", "benchmark"))
    )
    items = sort_array(col("items").cast("array<string>"))
    return overlap.per_document().select(
        "doc_id",
        "n_words",
        "n_hit",
        size(items).cast("bigint").alias("n_items"),
        sha2(array_join(items, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
    )
), runs AS (
    SELECT is_item, id, width,
           unnest(range(len(words) - width + 1)) AS start,
           unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS run
    FROM texts, (SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0)
    WHERE NOT is_item OR width = least(len(words), 10)
), hit_words AS (
    SELECT d.id, i.id AS item_id, unnest(range(d.start, d.start + d.width)) AS position
    FROM runs d JOIN runs i ON d.run = i.run AND i.is_item AND NOT d.is_item
), hits AS (
    SELECT id, count(DISTINCT position) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
"""


def with_piece_digests(pieces: DataFrame) -> DataFrame:
    leading_columns = ["doc_id", "start", "length"]
    return pieces.select(
        *leading_columns,
        crc32("ids").alias("ids_crc32"),
        *pieces.drop(*leading_columns).columns,
    )


def word_encoder(tokenizers: str | None = None) -> DocumentEncoder:
    return DocumentEncoder(tokenizer_file(WORD_TOKENIZER, tokenizers), END_ID)


def train_quality_model(documents: DataFrame, source: str) -> QualityModel:
    """Fit a quality model on the source's labels, excluding the 20% held out for evaluation."""
    labels = read_corpus_table(documents.sparkSession, source, "labels")
    return fit_quality_model(documents, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
