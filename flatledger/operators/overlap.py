"""Measure the overlap between the result sets of searches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, struct, xxhash64

from flatledger.operators.skew import join_lookup, salted_join
from flatledger.scratch import materialize, materialize_with_stats


def search_overlap(results: DataFrame) -> DataFrame:
    """Compute the Jaccard index for each pair of searches that share an id in `results` (search_id, id).

    Ids returned by the same set of searches are collapsed into one representative, weighted by their count, so
    the self-join scales with the number of distinct search sets rather than the number of adverts. Each set is
    identified by its size and a 128-bit fingerprint (the `audience` column), so it never has to be collected.
    """
    distinct_results = materialize(results.select("search_id", "id").distinct())
    fingerprint = struct(
        count("*").alias("size"),
        *(bit_xor(xxhash64(lit(seed), "search_id")) for seed in (1, 2))
    )
    shared_ids = (
        distinct_results.groupBy("id")
        .agg(fingerprint.alias("audience"))
        .filter("audience.size > 1")
    )
    representatives = (
        shared_ids.groupBy("audience")
        .agg(F.min("id").alias("id"), count("*").alias("weight"))
        .drop("audience")
    )
    weighted_results = materialize(
        join_lookup(distinct_results, representatives, ["id"], ["search_id"])
    )
    result_counts = distinct_results.groupBy("search_id").agg(count("*").alias("n"))
    left = materialize_with_stats(
        join_lookup(
            weighted_results, result_counts, ["search_id"], ["id"]
        ).withColumnsRenamed({"search_id": "search_a", "n": "n_a"})
    )

    right = left.rows.select(
        "id", col("search_a").alias("search_b"), col("n_a").alias("n_b")
    )
    pairs = salted_join(left, right, ["id"], ["search_a"]).filter("search_a < search_b")
    overlap = pairs.groupBy("search_a", "search_b", "n_a", "n_b").agg(
        F.sum("weight").alias("n_shared")
    )
    return overlap.withColumn(
        "jaccard", col("n_shared") / (col("n_a") + col("n_b") - col("n_shared"))
    )
