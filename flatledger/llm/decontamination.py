"""Detect benchmark passages in a corpus using a prefix-filtered containment join on word shingles.

1. Split benchmark items into passages, and passages into shingles. A single scan of the corpus finds every occurrence
   of those shingles. Document text is never shuffled; the remaining steps use only the occurrence positions.
2. Order the shingles globally by corpus frequency, rarest first.
3. Prefix filter: a window containing `needed` shingles of a passage must contain one that precedes the passage's last
   `needed - 1`. Only these prefix tokens are joined to the documents, so boilerplate that a passage shares with half
   the corpus generates no candidates (Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins in Data
   Cleaning", 2006).
4. Length and positional filters: prune a candidate if the document is too short, or has too few shingles remaining
   from the joined token onward (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
5. Verify the remaining candidates: a sweep over the document counts the passage's shingles in each passage-sized window.

Shingles are compared as strings, so hash collisions cannot cause false positives.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    expr,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
)

from flatledger.llm.columns import (
    row_key,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
)
from flatledger.llm.shingle_screen import MAX_CELLS, find_matching_shingles
from flatledger.llm.words import normalized_word_array
from flatledger.operators.skew import broadcast_if_small, join_lookup, join_sparse
from flatledger.scratch import Measured, materialize, materialize_with_stats

_PAIR_KEY = ["row", "passage"]
# A passage has `length` words and `span` shingles, of which `size` are distinct. A window must contain `needed` of them.
_MEASURE_COLUMNS = ["length", "span", "size", "needed"]


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for a contamination match. Text is tokenized as in `split_normalized_words`.

    An item's passages are all its n-grams of `passage_words` words; a shorter item, or any item if that is None, is a
    single passage. A passage-length window of a document matches if it contains at least `percent` percent of the
    passage's distinct shingles of `shingle_words` words. A passage shorter than that is a single shingle, and a document
    shorter than the passage is a single window. With `verbatim`, the window must also equal the passage word for word.
    """

    passage_words: int | None = 10
    shingle_words: int = 5
    percent: int = 100
    verbatim: bool = True

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.passage_words is not None
            and self.passage_words < 1
        ):
            raise ValueError("passages and shingles must have at least one word")
        if not 0 < self.percent <= 100 or self.verbatim and self.percent < 100:
            raise ValueError(
                "percent must be from 1 to 100, and 100 for verbatim matches"
            )


class BenchmarkOverlap:
    """Find passages of `benchmark` (item_id, text) in `documents` (doc_id, text). Both are read in full.

    Text that is null or has no words yields no passages or windows. Rows with a duplicate or null doc_id are separate
    documents, and exact duplicates get the same result. Rows that share an item_id form one item; an item with a null
    item_id is still matched, but has no ID to report. An empty benchmark matches nothing. Other columns are ignored.
    """

    def __init__(
        self,
        documents: DataFrame,
        benchmark: DataFrame,
        config: MatchConfig = MatchConfig(),
        most_cells: int = MAX_CELLS,
    ):
        self._documents = documents
        self._passages = materialize(extract_passages(benchmark, config.passage_words))
        shingles = materialize_with_stats(
            _passage_shingles(self._passages, config.shingle_words),
            widths=collect_set("width"),
        )
        hits = find_matching_shingles(
            shingles, shingles.metrics["widths"] or [config.shingle_words], most_cells
        )
        texts = documents.select(row_key(sanitized_text()).alias("row"), "text")
        self._rows = materialize(with_struct_fields(texts, hits).drop("text"))

        grouped_hits = self._rows.select("row", "n_words", inline("hits")).groupBy(
            "row", "n_words", "shingle"
        )
        postings = materialize(
            grouped_hits.agg(sort_array(collect_set("position")).alias("positions"))
        )
        frequencies = materialize_with_stats(
            postings.groupBy("shingle").agg(count("*").alias("frequency"))
        )
        tokens = materialize_with_stats(
            _ordered_tokens(shingles.rows, frequencies, config.percent)
        )
        self._candidates = _candidates(postings, frequencies, tokens, config)
        windows = _verify_candidates(self._candidates, tokens, postings)
        self._windows = materialize(
            windows.filter("verbatim") if config.verbatim else windows
        )

    def matches(self) -> DataFrame:
        """Return one row per matching window and item: `doc_id`, `item_id`, `start`, `end`, `containment` and `verbatim`.

        `start` and `end` are 0-based word offsets, with `end` exclusive. Scores come from the item's best-matching passage.
        """
        with_items = join_lookup(
            self._windows, self._items(), ["passage"], ["row", "start"]
        )
        best_scores = [
            F.max("containment").alias("containment"),
            bool_or("verbatim").alias("verbatim"),
        ]
        best_matches = with_items.groupBy("row", "item_id", "start", "end").agg(
            *best_scores
        )
        return best_matches.select("row.doc_id", *best_matches.drop("row").columns)

    def per_document(self) -> DataFrame:
        """Return one row per document: `doc_id`, `n_words`, `n_hit` (words in matching windows), `spans` and `items`.

        `spans` holds the sorted (start, end) ranges of the matched words, and `items` the sorted item_ids.
        """
        with_items = join_lookup(
            self._windows.select(*_PAIR_KEY).distinct(),
            self._items(),
            ["passage"],
            ["row"],
        )
        items = with_items.groupBy("row").agg(
            sort_array(collect_set("item_id")).alias("items")
        )
        match_summary = _merge_windows(self._windows).join(items.hint("merge"), "row")
        joined = self._rows.drop("hits").join(
            broadcast_if_small(match_summary), "row", "left"
        )
        array_columns = [
            coalesce(name, array()).alias(name) for name in ("spans", "items")
        ]
        return joined.select(
            "row.doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            *array_columns,
        )

    def clean_documents(self) -> DataFrame:
        """Return the documents that have no matching window, unchanged."""
        join_key = unique_column_name(self._documents, "_row")
        contaminated = self._windows.select(col("row").alias(join_key)).distinct()
        return join_sparse(
            self._documents.withColumn(join_key, row_key(sanitized_text())),
            contaminated,
            join_key,
            "anti",
        ).drop(join_key)

    def n_candidates(self) -> int:
        """Count the (document, passage) pairs that passed the filters. Useful for comparing configurations."""
        return self._candidates.count()

    def _items(self) -> DataFrame:
        return self._passages.select("passage", "item_id").distinct()


def extract_passages(benchmark: DataFrame, passage_words: int | None) -> DataFrame:
    """Return each passage's `item_id`, `words` and `passage`, a 128-bit digest shared by identical passages."""
    items = with_struct_fields(
        benchmark.select("item_id", "text"),
        struct(normalized_word_array(sanitized_text()).alias("words")),
    )
    passages = _runs(items.filter(size("words") > 0), passage_words).select(
        "item_id", col("run").alias("words")
    )
    return passages.withColumn(
        "passage", unhex(sha2(array_join("words", " "), 256)).substr(1, 16)
    )


def _runs(df: DataFrame, max_words: int | None) -> DataFrame:
    """Explode `words` into n-grams (`run`) of `width` words, with their `offset` and the row's n-gram count (`span`)."""
    with_width = df.withColumn("width", least(size("words"), lit(max_words)))
    with_span = with_width.withColumn("span", size("words") - col("width") + 1)
    with_offset = with_span.withColumn(
        "offset", explode(sequence(lit(0), col("span") - 1))
    )
    return with_offset.withColumn(
        "run", F.slice("words", col("offset") + 1, col("width"))
    ).drop("words")


def _passage_shingles(passages: DataFrame, shingle_words: int) -> DataFrame:
    ngrams = _runs(
        passages.select("passage", "words", size("words").alias("length")),
        shingle_words,
    )
    shingles = ngrams.groupBy(
        "passage", "length", "span", "width", array_join("run", " ").alias("shingle")
    )
    return shingles.agg(collect_set("offset").alias("offsets"))


def _with_remaining_count(
    df: DataFrame, frequencies: Measured, partition_key: str
) -> DataFrame:
    """Add `n_left`, the number of shingles per `partition_key` at or after each shingle in the global order."""
    by_frequency_desc = Window.partitionBy(partition_key).orderBy(
        desc_nulls_last("frequency"), desc("shingle")
    )
    with_frequency = join_lookup(df, frequencies, ["shingle"], [partition_key], "left")
    return with_frequency.withColumn(
        "n_left", row_number().over(by_frequency_desc)
    ).drop("frequency")


def _ordered_tokens(
    shingles: DataFrame, frequencies: Measured, percent: int
) -> DataFrame:
    ordered = _with_remaining_count(shingles, frequencies, "passage")
    with_size = ordered.withColumn(
        "size", count("*").over(Window.partitionBy("passage"))
    )
    return with_size.withColumn("needed", expr(f"({percent} * size + 99) div 100"))


def _candidates(
    postings: DataFrame, frequencies: Measured, tokens: Measured, config: MatchConfig
) -> DataFrame:
    """Return the (`row`, `passage`) pairs that share a prefix token and pass the length and positional filters."""
    min_words = col("length") if config.verbatim else col("needed") + col("width") - 1
    prefixes = tokens.rows.filter("n_left >= needed").select(
        "shingle", "passage", "needed", min_words.alias("least")
    )
    probes = _with_remaining_count(postings.drop("positions"), frequencies, "row")
    joined = join_lookup(probes, tokens.narrowed(prefixes), ["shingle"], ["row"])
    return (
        joined.filter("n_words >= least and n_left >= needed")
        .select(*_PAIR_KEY)
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, tokens: Measured, postings: DataFrame
) -> DataFrame:
    """Return the candidates' matching windows with `start`, `end`, `containment` and a `verbatim` flag.

    Uses a sweep line. A shingle occurrence counts toward the windows in which it is the first occurrence of that
    shingle, and the starts of those windows form one interval. A running sum over the interval endpoints gives the
    overlap of every window. Each occurrence also votes for the starts that align it with its offset in the passage; a
    window that receives all votes is a verbatim match.
    """

    def make_event(at: Column, step: int, votes: int) -> Column:
        return struct(
            at.alias("at"), lit(step).alias("step"), lit(votes).alias("votes")
        )

    shared_shingles = join_lookup(candidates, tokens, ["passage"], ["row"]).join(
        postings.hint("merge"), ["row", "shingle"]
    )
    # Repartition by pair before exploding, so the expanded rows need no further shuffle.
    occurrences = shared_shingles.repartition(*_PAIR_KEY).select(
        "*", posexplode("positions").alias("nth", "position")
    )
    position = col("position")
    first_start = greatest(
        get("positions", col("nth") - 1) + 1, position - col("span") + 1, lit(0)
    )
    interval = array(make_event(first_start, 1, 0), make_event(position + 1, -1, 0))
    votes = transform("offsets", lambda offset: make_event(position - offset, 0, 1))
    events = occurrences.select(
        *_PAIR_KEY, "n_words", *_MEASURE_COLUMNS, inline(concat(interval, votes))
    )
    sums = [F.sum(name).alias(name) for name in ("step", "votes")]
    event_totals = events.groupBy(*_PAIR_KEY, "n_words", *_MEASURE_COLUMNS, "at").agg(
        *sums
    )

    by_position = Window.partitionBy(*_PAIR_KEY).orderBy("at")
    last_start = greatest(expr("n_words - length"), lit(0))
    segments = event_totals.withColumns(
        {
            "n_shared": F.sum("step").over(by_position),
            "until": least(lead("at").over(by_position) - 1, last_start),
        }
    )
    matching_segments = segments.filter("n_shared >= needed and at <= until")
    return matching_segments.withColumn(
        "start", explode(sequence("at", "until"))
    ).select(
        *_PAIR_KEY,
        "start",
        least(col("start") + col("length"), "n_words").alias("end"),
        (col("n_shared") / col("size")).alias("containment"),
        expr("start = at and votes = span").alias("verbatim"),
    )


def _merge_windows(windows: DataFrame) -> DataFrame:
    """Merge each row's overlapping or adjacent windows into `spans`, and count the words they cover as `n_hit`."""
    by_position = Window.partitionBy("row").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = windows.select("row", "start", "end").withColumn(
        "after_gap", col("start") > previous_max_end
    )
    with_span_id = with_gap_flag.withColumn(
        "span", count_if("after_gap").over(by_position)
    )
    spans = with_span_id.groupBy("row", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("row").agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
    )
