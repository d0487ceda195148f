"""Exact similarity join on advert titles within a district, with no false negatives.

Identical token sets are deduplicated first. Candidate pairs of distinct sets come from prefix filtering with
multi-token signatures (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012). Each title's tokens are
sorted by ascending frequency. If a title can have at most d tokens missing from the other title (its slack), the
first four shared tokens are among its first d + 4. Similar titles therefore share a four-token signature from
their prefixes, and only titles that do are compared. Long titles would generate too many combinations, so their
tokens are hashed into m classes: four of the first 3m + 1 shared tokens must fall in the same class, so signatures
are only generated within a class.

The shorter title of a pair has only about half the slack of the longer one. This keeps templated titles, which
differ by a number and fall below the threshold, from all becoming candidates for each other.
"""

import unicodedata
from fractions import Fraction
from math import ceil

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_size,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    lower,
    pandas_udf,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from flatledger.operators.skew import join_lookup, salted_join
from flatledger.schema import DISTRICT_KEY
from flatledger.scratch import Measured, materialize_with_stats

WORDS_PER_SIGNATURE = 4
SLACK_WORDS_PER_CLASS = 5


def find_similar_titles(adverts: DataFrame, threshold: float) -> DataFrame:
    """Return the advert pairs (id_a < id_b) whose token sets have a Jaccard `similarity` of at least `threshold`."""
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    non_null = adverts.select("id", *DISTRICT_KEY, "title").dropna()
    tokenized = non_null.select(
        "id",
        struct(*DISTRICT_KEY).alias("place"),
        tokenize_title(col("title")).alias("words"),
    )
    tokenized = materialize_with_stats(
        tokenized.withColumn(
            "title", unhex(sha2(to_json(struct("place", "words")), 256))
        )
    )
    advert_ids = tokenized.narrowed(tokenized.rows.select("title", "id"))
    titles = materialize_with_stats(
        _order_words_by_frequency(tokenized.rows.drop("id").distinct())
    )

    self_pairs = titles.rows.select(
        "title", col("title").alias("other_title"), lit(1.0).alias("similarity")
    )
    title_pairs = self_pairs.unionByName(
        _similar_word_sets(titles, Fraction(str(threshold)))
    )
    pairs_with_left_id = materialize_with_stats(
        salted_join(advert_ids, title_pairs, ["title"], ["id"])
    )
    other_advert_ids = advert_ids.narrowed(
        advert_ids.rows.toDF("other_title", "other_id")
    )
    pairs = salted_join(pairs_with_left_id, other_advert_ids, ["other_title"], ["id"])
    return pairs.where("title != other_title or id < other_id").select(
        least("id", "other_id").alias("id_a"),
        greatest("id", "other_id").alias("id_b"),
        "similarity",
    )


def tokenize_title(title: Column) -> Column:
    """Return a title's sorted, distinct alphanumeric tokens after NFKC normalization and lowercasing."""

    @pandas_udf("string")
    def normalize(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda text: unicodedata.normalize("NFKC", text), na_action="ignore"
        )

    tokens = regexp_extract_all(lower(normalize(title)), lit(r"[\p{L}\p{Nd}]++"), 0)
    return sort_array(array_distinct(tokens))


def _order_words_by_frequency(titles: DataFrame) -> DataFrame:
    """Sort each title's tokens by ascending document frequency in its district, dropping titles with no tokens.

    Each token is replaced by a 64-bit hash of district and token, so titles in different districts share no tokens.
    """
    tokens = titles.withColumn("word", explode("words")).select(
        "title", xxhash64("place", "word").alias("word")
    )
    with_counts = join_lookup(
        tokens, tokens.groupBy("word").count(), ["word"], ["title"]
    )
    return with_counts.groupBy("title").agg(
        sort_array(collect_list(struct("count", "word"))).word.alias("words")
    )


def _similar_word_sets(titles: Measured, threshold: Fraction) -> DataFrame:
    """Return one row per pair of distinct titles that meets the similarity threshold."""
    other_titles = titles.narrowed(titles.rows.toDF("other_title", "other_words"))
    candidates = join_lookup(
        candidate_pairs(titles.rows, threshold), titles, ["title"], ["other_title"]
    )
    candidates = join_lookup(candidates, other_titles, ["other_title"], ["title"])
    intersection_size = array_size(array_intersect("words", "other_words")).cast(
        "bigint"
    )
    union_size = array_size("words") + array_size("other_words") - intersection_size
    matches = candidates.where(
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    )
    return matches.select(
        "title", "other_title", (intersection_size / union_size).alias("similarity")
    )


def candidate_pairs(titles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs of `titles` (title, frequency-ordered words) that share a prefix signature.

    The shorter title of a pair determines the number of hash classes.
    """
    slack_if_longer = 1 - threshold
    slack_if_shorter = (1 - threshold) / (1 + threshold)
    # Two distinct similar titles share at least threshold / (1 - threshold) tokens.
    signature_size = min(WORDS_PER_SIGNATURE, ceil(threshold / slack_if_longer))
    n_words = col("n_words")
    with_length = titles.withColumn("n_words", array_size("words"))

    def class_bits(shorter_length: Column) -> Column:
        n_classes = (
            _floor_fraction(shorter_length, slack_if_longer / threshold)
            / SLACK_WORDS_PER_CLASS
        )
        return F.ceil(log2(greatest(n_classes, lit(1)))).cast("int")

    candidate_bits = explode(
        sequence(class_bits(_floor_fraction(n_words, threshold)), class_bits(n_words))
    )
    longer = _prefix_signatures(
        with_length.withColumn("bits", candidate_bits), slack_if_longer, signature_size
    )
    shorter = _prefix_signatures(
        with_length.withColumn("bits", class_bits(n_words)),
        slack_if_shorter,
        signature_size,
    )
    joined = salted_join(
        materialize_with_stats(longer),
        shorter.toDF("key", "n_other_words", "other_title"),
        ["key"],
        ["title"],
    )
    is_canonical_order = (
        "n_words > n_other_words or n_words = n_other_words and title > other_title"
    )
    return joined.where(is_canonical_order).select("title", "other_title").distinct()


def _prefix_signatures(
    titles: DataFrame, slack_ratio: Fraction, signature_size: int
) -> DataFrame:
    """Generate a signature `key` for each combination of `signature_size` same-class tokens in a title's prefix.

    Tokens are hashed into 2^`bits` classes.
    """
    n_classes = expr("shiftleft(1, bits)")
    prefix = F.slice(
        "words",
        1,
        _floor_fraction(col("n_words"), slack_ratio)
        + (signature_size - 1) * n_classes
        + 1,
    )
    signatures = titles.select(
        "title", "n_words", "bits", xxhash64("bits").alias("key"), prefix.alias("rest")
    )
    remaining_in_class = F.filter(
        "rest",
        lambda w, i: (i > col("at")) & (pmod(w, n_classes) == pmod("word", n_classes)),
    )
    for _ in range(signature_size):
        exploded = signatures.select("*", posexplode("rest").alias("at", "word"))
        signatures = exploded.withColumns(
            {"key": xxhash64("key", "word"), "rest": remaining_in_class}
        ).drop("at", "word")
    return signatures.select("key", "n_words", "title")


def _floor_fraction(count: Column, fraction: Fraction) -> Column:
    """Return `count * fraction`, rounded down."""
    return floor(count.cast("bigint") * fraction.numerator / fraction.denominator).cast(
        "int"
    )
