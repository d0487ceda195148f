"""Group the words of a corpus with their misspellings, using an edit-distance join on asymmetric q-chunks.

For a pair of words, the shorter one emits two disjoint chunks, each half its length, and the other emits its
positional q-grams of that length. One edit changes at most one chunk and shifts the other by at most one position, so
words one edit apart share a chunk and a q-gram within a shift of one (Qin et al., "Efficient Exact Edit Similarity
Query Processing with the Asymmetric Signature Scheme", 2011). The candidate pairs are then verified.

Common stems and endings produce skewed buckets. Words one edit apart remain so after their shared chunk is removed,
so an oversized bucket is split recursively instead of joined: the remainder of each word emits new chunks and
q-grams. This bounds the number of pairs in every joined bucket without losing any matches.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    left,
    length,
    levenshtein,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from flatledger.llm.columns import sanitized_text
from flatledger.llm.words import lower_ascii
from flatledger.operators.skew import join_lookup
from flatledger.scratch import materialize, materialize_with_stats

# Regex character class for ASCII letters and the upper quarter of Latin-1.
LETTERS = r"A-Za-zÀ-ÿ"
# Buckets that would produce more candidate pairs than this are split further.
MAX_PAIRS = 2048


@dataclass(frozen=True)
class VariantThresholds:
    """Thresholds for grouping spelling variants.

    A word needs at least `min_length` code points and `min_count` occurrences. Its canonical form must be at least
    `dominance` times as frequent.
    """

    min_length: int = 6
    min_count: int = 5
    dominance: int = 5

    def __post_init__(self):
        if self.min_length < 1 or self.dominance < 2:
            raise ValueError("min_length must be at least 1, and dominance at least 2")


def extract_letter_runs(
    documents: DataFrame, min_length: int = 1, letters: str = LETTERS
) -> DataFrame:
    """Return one row (doc_id, word) per maximal run of at least `min_length` letters, with A-Z lowercased.

    Texts are not truncated, and a null text yields no rows. Duplicate rows are kept, and other columns are ignored.
    """
    runs = regexp_extract_all(
        sanitized_text(), lit(f"[{letters}]{{{min_length},}}+"), 0
    )
    return documents.select("doc_id", explode(runs).alias("word")).withColumn(
        "word", lower_ascii(col("word"))
    )


def group_variants(
    occurrences: DataFrame,
    thresholds: VariantThresholds = VariantThresholds(),
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Return `form`, `root`, `n`, `n_near` and `form_n` for each distinct `word` that meets the thresholds.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. A word's canonical
    `form` is its most frequent neighbour (ties go to the first in code point order), provided that neighbour meets
    the dominance threshold; otherwise `form` and `form_n` are null. `root` is the last word in the chain of forms and
    identifies the group.

    Null words are dropped, empty input returns no rows, and other columns are ignored.
    """
    counts = (
        occurrences.filter(length("word") >= thresholds.min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    words = materialize(counts.filter(col("n") >= thresholds.min_count))

    def directed_edge(src: str, dst: str) -> Column:
        return struct(f"{src}.word", f"{src}.n", col(dst).alias("near"))

    neighbours = find_near_pairs(words, max_pairs).select(
        inline(array(directed_edge("a", "b"), directed_edge("b", "a")))
    )
    top_neighbour = F.min(
        when(isnotnull("near"), struct(-col("near.n"), "near.word", "near.n"))
    )
    grouped = neighbours.unionByName(words, allowMissingColumns=True).groupBy(
        "word", "n"
    )
    form = when(col("best.n") >= thresholds.dominance * col("n"), col("best"))
    word_forms = grouped.agg(
        count("near").alias("n_near"), top_neighbour.alias("best")
    ).withColumns({"form": form["word"], "form_n": form["n"]})
    return _with_roots(materialize(word_forms.drop("best"))).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def find_near_pairs(words: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Return each pair of the distinct `words` (word) at edit distance 1 once, as row structs `a` and `b`."""
    candidates = find_candidate_pairs(words, max_pairs)
    return candidates.filter(
        levenshtein("a.word", "b.word", threshold=1) == 1
    ).distinct()


def find_candidate_pairs(words: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Return the pairs that match on a chunk of `a`, the shorter word or, at equal length, the one that sorts first."""
    # A word emits chunks for words of the same length, and q-grams for words of the same length or one shorter.
    roles = [
        struct(lit(is_chunk), lit(extra))
        for is_chunk, extra in [(True, 0), (False, 0), (False, 1)]
    ]
    pending = words.select(
        struct("*").alias("entry"), inline(array(*roles)).alias("is_chunk", "extra")
    )
    pending = pending.withColumns(
        {"rest": col("entry.word"), "bucket": length("entry.word") - col("extra")}
    )

    n_pairs = count_if("is_chunk") * count_if(~col("is_chunk"))
    needs_split = (n_pairs > max_pairs) & (F.min(_chunk_length()) > 0)
    joinable_signatures = []
    while True:
        signatures = _extract_chunks(pending.filter("is_chunk")).unionByName(
            _positional_qgrams(pending.filter("not is_chunk"))
        )
        hot_buckets = materialize_with_stats(
            signatures.groupBy("bucket")
            .agg(needs_split.alias("cut"))
            .filter("cut")
            .drop("cut")
        )
        if not hot_buckets.n_rows:
            break
        joinable_signatures.append(
            join_lookup(signatures, hot_buckets, ["bucket"], ["entry"], "anti")
        )
        pending = materialize(
            join_lookup(
                signatures, hot_buckets, ["bucket"], ["entry"], "semi"
            ).distinct()
        )

    signatures = reduce(DataFrame.unionByName, joinable_signatures, signatures)
    chunks = signatures.filter("is_chunk").select("bucket", col("entry").alias("a"))
    qgrams = signatures.filter("not is_chunk").select(
        "bucket", col("entry").alias("b"), "extra"
    )
    return (
        chunks.join(qgrams.hint("merge"), "bucket")
        .filter("extra = 1 or a.word < b.word")
        .select("a", "b")
    )


def _chunk_length() -> Column:
    """Return half the remaining length of the bucket's shorter words. The others are longer by `extra`."""
    return expr("int((length(rest) - extra) div 2)")


def _extract_chunks(words: DataFrame) -> DataFrame:
    with_position = words.withColumn(
        "position", explode(array(lit(0), _chunk_length()))
    )
    return _extend_bucket_key(
        with_position.withColumn("q", _chunk_length()), col("position")
    )


def _positional_qgrams(words: DataFrame) -> DataFrame:
    """Assign each positional q-gram to the bucket of every chunk within a shift of one.

    The shift cannot exceed the length difference, because compensating for it would take a second edit.
    """
    with_q = words.withColumn("q", _chunk_length())
    with_position = with_q.withColumn(
        "position", explode(sequence(lit(0), length("rest") - col("q")))
    )
    with_shift = with_position.withColumn(
        "shift", explode(sequence(lit(0), col("extra")))
    )
    chunk_position = col("position") - col("shift")
    return _extend_bucket_key(
        with_shift.filter(chunk_position.isin(lit(0), col("q"))), chunk_position
    )


def _extend_bucket_key(df: DataFrame, chunk_position: Column) -> DataFrame:
    """Remove the `q` code points at `position` from `rest` and hash them into the `bucket` key."""
    rest = col("rest")
    position = col("position")
    q = col("q")
    bucket = xxhash64("bucket", chunk_position, substr(rest, position + 1, q))
    remainder = concat(left(rest, position), substr(rest, position + q + 1))
    return df.select(
        "entry", "is_chunk", "extra", remainder.alias("rest"), bucket.alias("bucket")
    )


def _with_roots(word_forms: DataFrame) -> DataFrame:
    """Add `root` by pointer doubling. Counts grow geometrically along a chain of forms, so few passes are needed."""
    pointers = materialize_with_stats(
        word_forms.dropna(subset="form").select("word", col("form").alias("root")),
        n_moved=count("*"),
    )
    while pointers.metrics["n_moved"]:
        with_next = join_lookup(
            pointers.rows,
            pointers.narrowed(pointers.rows.toDF("root", "next")),
            ["root"],
            ["word"],
            "left",
        )
        updated = with_next.select(
            "word", coalesce("next", "root").alias("root"), "next"
        )
        pointers = materialize_with_stats(updated, n_moved=count("next"))
        pointers = pointers.narrowed(pointers.rows.drop("next"))
    return join_lookup(word_forms, pointers, ["word"], ["n"], "left").withColumn(
        "root", coalesce("root", "word")
    )
