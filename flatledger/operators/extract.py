"""Extract fields from any DataFrame of HTML pages.

Each page is parsed once, in the task that scans it, and only the extracted fields are passed downstream.
"""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, posexplode
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from flatledger.functions import fields, markup, page_batch
from flatledger.functions.fields import Field
from flatledger.functions.markup import Page
from flatledger.functions.page_batch import PageBatch, split_by_size
from flatledger.functions.urls import origin_of, resolve_link
from flatledger.operators.skew import repartition_to_cores

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(page_batch)
cloudpickle.register_pickle_by_value(fields)

# HTML compresses about 10x on disk, so Spark's default 128 MB split would take many minutes to parse.
PAGE_SPLIT_BYTES = 8 * 1024 * 1024
_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"

# Bytes of HTML that a task parses at once. The tokens take several times as much memory.
PAGE_BATCH_BYTES = 4 * 1024 * 1024


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so that each scan task gets few pages, as far as row groups allow."""
    original_value = spark.conf.get(_MAX_PARTITION_BYTES_CONF, None)
    effective_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(_MAX_PARTITION_BYTES_CONF)
        )
    )
    spark.conf.set(
        _MAX_PARTITION_BYTES_CONF, str(min(effective_bytes, PAGE_SPLIT_BYTES))
    )
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(_MAX_PARTITION_BYTES_CONF)
        else:
            spark.conf.set(_MAX_PARTITION_BYTES_CONF, original_value)


def extract_fields(
    pages: DataFrame, field_specs: dict[str, Field], chosen_by: str | None = None
) -> DataFrame:
    """Replace the `html` column with one column per field. Null HTML yields null fields.

    If `chosen_by` is set, only the field named in that column is extracted for each page. An optional
    `stand_ins` column holds per-page selector overrides, mapping each selector to its replacement.

    Pages are parsed in vectorized chunks. Those that the vectorized parser cannot handle (`PageBatch.tangled`)
    fall back to row-by-row parsing, as does the rest of a batch once an entire chunk has fallen back. All pages
    are parsed row by row if there is a `stand_ins` column or any field has no `read_all`.
    """
    has_overrides = "stand_ins" in pages.columns
    passthrough_columns = [
        column for column in pages.schema if column.name not in ("html", "stand_ins")
    ]
    passthrough_names = [column.name for column in passthrough_columns]
    schema = StructType(
        [
            *passthrough_columns,
            *(StructField(name, field.dtype) for name, field in field_specs.items()),
        ]
    )
    arrow_types = {
        name: to_arrow_type(field.dtype) for name, field in field_specs.items()
    }
    matches_selector = fields.matches_any(
        ["*"] if has_overrides else fields.collect_selectors(field_specs)
    )
    can_vectorize = not has_overrides and all(
        field.read_all for field in field_specs.values()
    )

    def parse_rows(
        batch: pa.RecordBatch, rows: np.ndarray, names: list[str]
    ) -> list[pa.Array]:
        """Return one array per named field, populated at the given row indices and null elsewhere."""
        vectorized_arrays = {name: [] for name in names}
        vectorized_rows = []
        for chunk_rows in (
            split_by_size(batch["html"], rows, PAGE_BATCH_BYTES)
            if can_vectorize
            else ()
        ):
            parsed = PageBatch(batch["html"].take(chunk_rows))
            for name in names:
                vectorized_arrays[name].append(
                    field_specs[name]
                    .read_all(parsed, parsed.documents[~parsed.tangled])
                    .cast(arrow_types[name])
                )
            vectorized_rows += chunk_rows[~parsed.tangled].tolist()
            if parsed.tangled.all():
                break

        fallback_rows = np.setdiff1d(rows, vectorized_rows, assume_unique=True).tolist()
        fallback_values = {name: [] for name in names}
        tag_cache = {}
        for row in fallback_rows:
            overrides = (
                dict(batch["stand_ins"][row].as_py() or ()) if has_overrides else None
            )
            page = Page(
                batch["html"][row].as_py().decode("utf-8", "replace"),
                tag_cache,
                overrides,
                matches_selector,
            )
            for name in names:
                fallback_values[name].append(
                    field_specs[name].read(page, page.document)
                )

        take_indices = np.full(batch.num_rows, -1)
        take_indices[vectorized_rows + fallback_rows] = np.arange(len(rows))
        columns = (
            pa.concat_arrays(
                [
                    *vectorized_arrays[name],
                    pa.array(fallback_values[name], arrow_types[name]),
                ]
            )
            for name in names
        )
        return [
            column.take(pa.array(take_indices, mask=take_indices < 0))
            for column in columns
        ]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.flatnonzero(batch["html"].is_valid())
            if chosen_by:
                selected_fields = (
                    batch[chosen_by].take(rows).to_numpy(zero_copy_only=False)
                )
                extracted = [
                    parse_rows(batch, rows[selected_fields == name], [name])[0]
                    for name in field_specs
                ]
            else:
                extracted = parse_rows(batch, rows, list(field_specs))
            yield pa.RecordBatch.from_arrays(
                [*batch.select(passthrough_names).columns, *extracted],
                names=schema.names,
            )

    binary_pages = pages.withColumn("html", col("html").cast("binary"))
    return repartition_to_cores(binary_pages, passthrough_names or ["html"]).mapInArrow(
        parse_batches, schema
    )


def extract_first_matches(pages: DataFrame, selectors: dict[str, str]) -> DataFrame:
    """Extract one column per selector: the first match's text or, for `selector@name`, its `name` attribute."""
    return extract_fields(
        pages,
        {
            name: fields.first(*_parse_selector(selector))
            for name, selector in selectors.items()
        },
    )


def extract_all_matches(
    pages: DataFrame, selector: str, **field_specs: Field
) -> DataFrame:
    """Return one row per match, with its `pos` on the page and the given fields extracted from within the match."""
    extracted = extract_fields(
        pages, {"matches": fields.select_all(selector, fields.record(**field_specs))}
    )
    return explode_structs(extracted, "matches")


def explode_structs(rows: DataFrame, array_column: str) -> DataFrame:
    """Explode an array of structs into one row per struct, with a 1-based `pos` and the struct's fields as columns."""
    other_columns = [name for name in rows.columns if name != array_column]
    exploded = rows.select(
        *other_columns, posexplode(array_column).alias("pos", "item")
    )
    return exploded.select(*other_columns, (col("pos") + 1).alias("pos"), "item.*")


def link_targets(pages: DataFrame, selector: str = "a") -> DataFrame:
    """Return the distinct links in `pages` (page_id, url, html), with counts of referring anchors and pages."""
    with_origin = pages.select(
        "page_id", origin_of("url").alias("origin"), "html"
    ).dropna()
    anchors = extract_all_matches(
        with_origin, selector, href=fields.attribute("href")
    ).dropna(subset="href")
    return anchors.groupBy(resolve_link("origin", "href").alias("link")).agg(
        count("*").alias("n_anchors"),
        count_distinct("page_id").alias("n_pages"),
        F.min("page_id").alias("first_page_id"),
    )


def _parse_selector(selector: str) -> tuple[str, Field]:
    element_selector, separator, attribute_name = selector.rpartition("@")
    return (
        (element_selector, fields.attribute(attribute_name))
        if separator and "]" not in attribute_name
        else (selector, fields.text())
    )
