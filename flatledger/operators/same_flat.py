"""Exact clustering of adverts that appear to describe the same flat, without pairwise comparison.

Two adverts match if they have the same location, street, rooms and floor, and are close in both area and price.
Area and price are bucketed into grid cells small enough that all adverts in a cell match, as in grid-based DBSCAN.
Clustering then reduces to finding neighbouring cells with a matching pair and computing connected components.
"""

from decimal import Decimal
from functools import reduce
from math import log
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from flatledger.functions.values import to_hundredths
from flatledger.operators.components import connected_components
from flatledger.operators.skew import join_lookup
from flatledger.schema import CITY_KEY
from flatledger.scratch import materialize

_BLOCKING_KEY = [*CITY_KEY, "street", "rooms", "floor"]


def same_flat_clusters(
    adverts: DataFrame, area_tolerance: Decimal, price_tolerance_percent: int
) -> DataFrame:
    """Return each advert's `cluster_id` (the smallest id in its cluster) and `cluster_size`.

    Matching areas differ by at most `area_tolerance`, and prices by at most the given percentage of the higher price.
    """
    if area_tolerance < 0 or not 0 < price_tolerance_percent < 100:
        raise ValueError(
            "the area gap must not be negative, and the price gap must lie between 0 and 100"
        )
    max_area_diff = int(area_tolerance * 100)
    has_required_fields = reduce(and_, map(isnotnull, [*_BLOCKING_KEY, "rate"]))
    cell = struct(
        *_BLOCKING_KEY,
        expr(f"area div {max_area_diff + 1}").alias("strip"),
        _price_band(col("price"), price_tolerance_percent).alias("band"),
    )
    scaled = adverts.withColumns(
        {name: to_hundredths(name) for name in ("area", "price")}
    )
    points = materialize(
        scaled.select(
            "id", "area", "price", when(has_required_fields, cell).alias("cell")
        )
    )
    matchable = points.dropna(subset="cell")
    singletons = points.filter(isnull("cell"))

    components = connected_components(
        _find_matching_cell_pairs(matchable, max_area_diff, price_tolerance_percent)
    )
    members = join_lookup(
        matchable,
        components.withColumnRenamed("node", "cell"),
        ["cell"],
        ["id"],
        "left",
    )
    members = materialize(
        members.select("id", coalesce("component", "cell").alias("cluster"))
    )
    clusters = members.groupBy("cluster").agg(
        F.min("id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    clustered = join_lookup(members, clusters, ["cluster"], ["id"]).drop("cluster")
    return clustered.union(singletons.select("id", "id", lit(1)))


def _price_band(price: Column, tolerance_percent: int) -> Column:
    """Return the log-scale band of a price.

    Bands are slightly narrower than the tolerance, so rounding never puts non-matching prices in the same band.
    """
    return floor(F.log(price) / (-0.999 * log(1 - tolerance_percent / 100)))


def _find_matching_cell_pairs(
    points: DataFrame, max_area_diff: int, tolerance_percent: int
) -> DataFrame:
    """Return the cell pairs (a, b) that contain a matching pair of points.

    Each point probes its neighbouring cells, from its own price band up to the band of the highest price it can
    match. When the probe is sorted into a target cell at that price, the cell's points that precede it are exactly
    those that match on price. A running min and max of their areas show whether any also matches on area.

    Among a cell's points with equal area, only the lowest price matters as a target and the highest as a probe.
    Each cell therefore reduces to a few hundred rows, regardless of how many adverts it contains.
    """
    price_ranges = points.groupBy("cell", "area").agg(
        F.min("price").alias("price"), F.max("price").alias("dearest")
    )
    upper_bounds = price_ranges.withColumn(
        "price", expr(f"dearest * 100 div {100 - tolerance_percent}")
    )
    origin = col("cell")
    probes = (
        upper_bounds.withColumn(
            "strip", explode(sequence(origin.strip - 1, origin.strip + 1))
        )
        .withColumn(
            "band",
            explode(
                sequence(origin.band, _price_band(col("price"), tolerance_percent))
            ),
        )
        .select(
            origin.withField("strip", col("strip"))
            .withField("band", col("band"))
            .alias("cell"),
            "price",
            origin.alias("visitor"),
            col("area").alias("visitor_area"),
        )
        .filter("cell != visitor")
    )
    price_window = Window.partitionBy("cell").orderBy("price")
    area_bounds = price_ranges.unionByName(
        probes, allowMissingColumns=True
    ).withColumns(
        {
            "smallest": F.min("area").over(price_window),
            "largest": F.max("area").over(price_window),
        }
    )
    matches = area_bounds.filter(
        col("visitor_area").between(
            col("smallest") - max_area_diff, col("largest") + max_area_diff
        )
    )
    return matches.select(col("visitor").alias("a"), col("cell").alias("b")).distinct()
