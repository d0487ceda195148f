"""Quality rules for repetition within a text and for boilerplate lines that recur across a host's documents.

Only built-in Spark functions are used. Counting shuffles only line hashes. Texts are shuffled only when the caller
selects them and the list of lines to remove is too large to broadcast, and even then only the texts that pass a
bitmap prefilter built from that list.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    equal_null,
    get,
    inline,
    isnull,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from flatledger.llm.columns import (
    WORD,
    quoted_columns,
    let,
    row_key,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
    replace_text,
)
from flatledger.operators.skew import join_lookup, join_sparse
from flatledger.scratch import materialize

SYMBOLS = "[#*$%&|<>]+"
WINDOW_WORDS = 8


@dataclass(frozen=True)
class LineThresholds:
    """Thresholds for removing boilerplate lines and rejecting documents.

    A line is removed if it appears in more than `max_documents` documents of its host. For small hosts, it is also
    removed if it appears in more than `max_host_percent` of the documents and in at least `min_documents`. A document
    must have at least `min_words` both before and after removal, must retain `min_percent_left` of its words, and may
    have at most `max_repeat_percent` of them in repeated windows.

    A document with more than `copy_percent` of its words in frequent lines is considered a near-duplicate. If a line
    appears in at most one document other than near-duplicates, it is treated as their content rather than as
    boilerplate, and the first near-duplicate retains it.
    """

    max_documents: int = 6
    max_host_percent: int = 50
    min_documents: int = 4
    min_words: int = 20
    min_percent_left: int = 25
    max_repeat_percent: int = 30
    copy_percent: int = 50


def apply_line_rules(
    documents: DataFrame,
    host: Column | str = "source",
    thresholds: LineThresholds = LineThresholds(),
) -> DataFrame:
    """Add quality metrics, `clean_text` and filter flags to `documents` (doc_id, text and the host column).

    Adds the `text_metrics` columns; `base_failed`, true if the text is too short or too repetitive;
    `n_removed_lines` and `n_words_left`; `clean_text`, the text without boilerplate; and `kept`, false if the base
    checks failed or too little text remains. Existing columns with these names are replaced. All documents count
    towards line frequencies, including rejected ones.

    A null text is treated as empty and fails. Rows with a null host are grouped as one host; a null doc_id is
    allowed. Exact copies and duplicate rows count as one document and get the same result. If they were counted
    separately, a heavily duplicated text would lose all its lines in every copy instead of surviving once after
    deduplication. For the same reason, the near-duplicate with the smallest doc_id is left intact.
    """
    host = col(host) if isinstance(host, str) else host
    key_col = unique_column_name(documents, "_document")
    removed_col = unique_column_name(documents, "_removed")
    document_key = row_key(xxhash64(host), sanitized_text())

    texts = documents.select(document_key, xxhash64(host), sanitized_text()).toDF(
        "document", "host", "text"
    )
    lines = materialize(hash_lines(texts))
    boilerplate = _find_boilerplate(lines, thresholds)
    removals = (
        boilerplate.groupBy("document")
        .agg(collect_set(struct("position", "n_words")))
        .toDF(key_col, removed_col)
    )

    with_metrics = with_struct_fields(
        documents.withColumn(key_col, document_key), text_metrics(sanitized_text())
    )
    joined = join_sparse(with_metrics, removals, key_col, "left")

    n_words = col("n_words")
    words_removed = aggregate(
        col(removed_col)["n_words"], lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    words_left = n_words - coalesce(words_removed, lit(0))
    base_failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    too_few_words_left = (words_left < thresholds.min_words) | (
        100 * words_left < thresholds.min_percent_left * n_words
    )
    result_cols = {
        "base_failed": base_failed,
        "kept": ~(base_failed | too_few_words_left),
        "n_removed_lines": coalesce(array_size(removed_col), lit(0)).cast("bigint"),
        "n_words_left": words_left,
        "clean_text": _remove_lines(sanitized_text(), col(removed_col)["position"]),
    }
    return joined.withColumns(result_cols).drop(key_col, removed_col)


def remove_boilerplate(
    documents: DataFrame,
    host: Column | str = "source",
    thresholds: LineThresholds = LineThresholds(),
) -> DataFrame:
    """Return the documents that pass `apply_line_rules`, with their original columns and the cleaned text."""
    host = col(host) if isinstance(host, str) else host
    other_cols = struct(*quoted_columns(documents, without=["text"]))
    packed = documents.select(
        "doc_id", "text", host.alias("host"), other_cols.alias("others")
    )
    filtered = apply_line_rules(packed, "host", thresholds).filter("kept")
    clean_text_col = unique_column_name(documents, "_clean")
    unpacked = filtered.select(
        "others.*", "text", col("clean_text").alias(clean_text_col)
    )
    return replace_text(unpacked, col(clean_text_col)).select(
        *quoted_columns(documents)
    )


def hash_lines(texts: DataFrame) -> DataFrame:
    """Return `document`, `host`, `position`, `n_words` and a per-host `line` hash for each line that contains a word.

    Lines have the same hash if they differ only in case, punctuation, whitespace or the digits of their numbers.
    """
    lines = texts.select(
        "document", "host", posexplode(split("text", "\n")).alias("position", "text")
    )
    normalized = regexp_replace(
        regexp_replace(lower("text"), "[0-9]+", "0"), r"[^\p{L}\p{M}\p{N}]+", " "
    )
    return lines.filter(col("text").rlike(WORD)).select(
        "document",
        "host",
        "position",
        regexp_count("text", lit(WORD)).alias("n_words"),
        xxhash64("host", trim(normalized)).alias("line"),
    )


def find_frequent_lines(lines: DataFrame, thresholds: LineThresholds) -> DataFrame:
    """Return the `line` hashes that exceed the thresholds, with their `host` and document frequency (`n_documents`)."""
    n_distinct_texts = count_distinct("document.content")
    line_counts = lines.groupBy("host", "line").agg(
        n_distinct_texts.alias("n_documents")
    )
    n_documents = col("n_documents")
    candidates = line_counts.filter(
        n_documents >= min(thresholds.min_documents, thresholds.max_documents + 1)
    )
    with_host_counts = join_lookup(
        candidates,
        lines.groupBy("host").agg(n_distinct_texts.alias("n_in_host")),
        ["host"],
        ["line"],
    )
    exceeds_host_percent = 100 * n_documents > thresholds.max_host_percent * col(
        "n_in_host"
    )
    return with_host_counts.filter(
        (n_documents > thresholds.max_documents) | exceeds_host_percent
    )


def text_metrics(text: Column) -> Column:
    """Return a struct of counts for a text, where words are delimited by ASCII whitespace.

    The fields are `n_words`; `word_chars`, the number of code points in those words; `n_symbols`; `n_dup_lines`, the
    number of lines that contain a word and duplicate an earlier line; and `n_repeat_words`, the number of words
    covered by an eight-word window that occurs more than once.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def build_metrics(words: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": octet_length(text)
            - octet_length(regexp_replace(text, SYMBOLS, "")),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": when(
                size(words) > WINDOW_WORDS,
                let(_windows(words), _count_repeated_window_words),
            ).otherwise(0),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in metrics.items())
        )

    return let(regexp_extract_all(text, lit(WORD), 0), build_metrics)


def _find_boilerplate(lines: DataFrame, thresholds: LineThresholds) -> DataFrame:
    """Return the frequent lines, excluding those retained by the first document in a group of near-duplicates."""
    frequent_lines = find_frequent_lines(lines, thresholds).select(
        "line", lit(True).alias("is_frequent")
    )
    flagged_lines = join_lookup(lines, frequent_lines, ["line"], ["document"], "left")
    is_frequent = col("is_frequent")
    is_near_duplicate = 100 * F.sum(
        when(is_frequent, col("n_words"))
    ) > thresholds.copy_percent * F.sum("n_words")
    frequent_line_set = collect_set(
        when(is_frequent, struct("line", "position", "n_words"))
    )
    per_document = flagged_lines.groupBy("document").agg(
        is_near_duplicate.alias("is_copy"), frequent_line_set.alias("found")
    )
    occurrences = materialize(
        per_document.select("document", "is_copy", inline("found"))
    )

    non_duplicate_content = when(~col("is_copy"), col("document.content"))
    first_near_duplicate = F.min(
        when(col("is_copy"), struct(isnull("document.doc_id"), "document"))
    )["document"]
    exempt_content = when(
        equal_null(F.min(non_duplicate_content), F.max(non_duplicate_content)),
        first_near_duplicate["content"],
    )
    exemptions = (
        occurrences.groupBy("line").agg(exempt_content.alias("keeper")).dropna()
    )
    return join_lookup(occurrences, exemptions, ["line"], ["document"], "left").filter(
        "not keeper <=> document.content"
    )


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _windows(words: Column) -> Column:
    starts = sequence(lit(0), size(words) - WINDOW_WORDS)
    return transform(
        starts,
        lambda start: concat_ws(" ", *(words[start + k] for k in range(WINDOW_WORDS))),
    )


def _count_repeated_window_words(windows: Column) -> Column:
    """Count the words covered by repeated windows. Sorting makes equal windows adjacent, avoiding quadratic cost."""

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, i: Column) -> Column:
            return window["words"].isin(
                get(sorted_windows, i - 1)["words"], get(sorted_windows, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(lit(WINDOW_WORDS), start - get(starts, i - 1)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    indexed_windows = transform(
        windows, lambda words, start: struct(words.alias("words"), start.alias("start"))
    )
    return when(_count_duplicates(windows) == 0, 0).otherwise(
        let(let(sort_array(indexed_windows), find_repeated_starts), count_covered_words)
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(
            transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return when(positions.isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining_lines)
    )
