"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the source table directory. All stages except the last
preserve the input columns, regardless of their names. Every stage accepts empty input, processes texts of any length
without truncation, and gives duplicate rows no special treatment unless documented otherwise.
"""

from pyspark.sql import DataFrame, SparkSession

from flatledger.llm.jaccard_join import JaccardJoin
from flatledger.llm.line_frequency import remove_boilerplate
from flatledger.llm.packing import pack_documents
from flatledger.llm.quality_classifier import filter_by_quality
from flatledger.llm.queries import (
    MIN_QUALITY,
    read_corpus_table,
    train_quality_model,
    with_piece_digests,
    word_encoder,
)
from flatledger.llm.secret_scan import redact_secrets
from flatledger.scratch import resolve_output_dir
from flatledger.sources.paths import exists, qualify_path, read_text, write_text


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents.

    Null text is scored as an empty string. If there are no labels, all documents are kept.
    """
    return filter_by_quality(docs, train_quality_model(docs, sf_dir), MIN_QUALITY)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and drop texts that are null, short, repetitive or mostly boilerplate.

    When a source has many near-duplicates, the one with the smallest doc_id is kept intact.
    """
    return remove_boilerplate(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity over five-word shingles.

    Keeps one row per connected component: the one with the smallest doc_id. Texts that are null or contain no
    words never match and are always kept.
    """
    return JaccardJoin(docs, width=5, percent=80).one_of_each_group()


def scan_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in the texts. No rows are dropped, and null text stays null."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a packed sequence.

    Documents without a doc_id are skipped. Null or empty text is encoded as just the end-of-document token, and
    long text is split into chunks.
    """
    return with_piece_digests(pack_documents(docs, word_encoder()))


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", scan_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each result to `<output>/<stage>`.

    Rerunning with the same output skips completed stages, so changed input needs a new output directory.
    Raises FileExistsError if the output was initialized for a different source or holds results from another tool.
    """
    output = resolve_output_dir(spark, output)
    _init_output_dir(spark, output, qualify_path(spark, sf_dir))
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not exists(spark, f"{output}/{name}/_SUCCESS"):
            writer = stage(spark, docs, sf_dir).write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.parquet(f"{output}/{name}", mode="overwrite")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


def _init_output_dir(spark: SparkSession, output: str, source: str) -> None:
    marker_path = f"{output}/_source"
    if not any(
        exists(spark, path)
        for path in [marker_path, *(f"{output}/{name}" for name, _ in STAGES)]
    ):
        write_text(spark, marker_path, source)
    if not exists(spark, marker_path) or read_text(spark, marker_path) != source:
        raise FileExistsError(
            f"{output} holds results that were not made from {source}"
        )
