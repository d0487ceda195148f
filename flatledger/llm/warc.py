"""Web archives (WARC 1.1): writing pages, making whole-file gzip archives seekable, and reading by offset.

An archive compressed as a single gzip stream is not splittable: one task must read it from the start.
`normalize_archives` decompresses it once and writes each record as a separate gzip member, with a sidecar index of
the members. Spark can then filter and partition the index, and each task reads only the records assigned to it.
"""

import gzip
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count, groupby
from json import dumps
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    conv,
    decode,
    format_string,
    lit,
    lpad,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha1,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from flatledger.llm.arrays import CHUNK_BYTES
from flatledger.llm.files import (
    init_output_folder,
    create,
    distribute_files,
    open_file,
    write_manifest,
)
from flatledger.operators.skew import join_lookup
from flatledger.sources.paths import qualify_path

ARCHIVE_BYTES = 1024**3
GZIP_WBITS = 31
# A longer header is treated as corruption: the stream is not a valid archive and must not be read into memory.
MAX_HEADER_BYTES = 16 * 1024 * 1024

RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX_SCHEMA = "file string, offset bigint, length bigint, record_id string, record_type string, url string"
_RECORD_SCHEMA = "file string, offset bigint, header string, block binary"
_NORMALIZED_SCHEMA = (
    "source string, file string, n_records bigint, n_bytes bigint, damage string"
)


def payload_digest(payload: Column) -> Column:
    """Return the SHA-1 as unprefixed uppercase base32. Every ten hex digits convert to eight base32 digits."""
    hex_chunks = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")), ""
    )
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def plan_records(pages: DataFrame, revisit_bytes: int = 0) -> DataFrame:
    """Build a record per row of `pages` (page_id, url, html) with `payload`, `digest`, `n_bytes` and `original`.

    Identical payloads of at least `revisit_bytes` are deduplicated: the page with the smallest page_id becomes a
    response, and the others become revisits of that `original` (page_id, url) with an empty payload. Only digests
    are grouped, never payloads.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    page_id = col("page_id").cast("bigint")
    records_df = pages.filter(page_id.isNotNull()).select(
        page_id.alias("page_id"),
        coalesce(nullif("url", lit("")), concat(lit("urn:page:"), page_id)).alias(
            "url"
        ),
        payload.alias("payload"),
        payload_digest(payload).alias("digest"),
        octet_length(payload).alias("n_bytes"),
    )
    by_digest = records_df.filter(col("n_bytes") >= revisit_bytes).groupBy("digest")
    duplicates_df = by_digest.agg(
        F.min(struct("page_id", "url")).alias("original"), F.count("*").alias("n")
    ).filter("n > 1")
    joined_df = join_lookup(
        records_df, duplicates_df.drop("n"), ["digest"], ["page_id"], "left"
    )
    is_revisit = col("original.page_id") < col("page_id")
    return joined_df.withColumns(
        {
            "payload": when(is_revisit, lit(b"")).otherwise(col("payload")),
            "original": when(is_revisit, col("original")),
        }
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per page (see `plan_records`) to whole-file gzip archives and return each archive's `path`.

    Null html becomes an empty payload, and a missing url becomes `urn:page:<page_id>`. Control characters and spaces
    in urls are percent-encoded. Rows that share a page_id are all written and never revisit each other; rows with
    a null page_id are dropped. Other columns are ignored. `fetched_at` defaults to now.
    """
    folder = init_output_folder(pages.sparkSession, folder)
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, 64)
            for batch in batches
            for start in range(0, len(batch), 64)
        )
        records = (
            _format_record(page, date) for chunk in chunks for page in chunk.to_pylist()
        )
        for file_number, first_record in zip(count(), records):
            path = f"{folder}/pages-{TaskContext.get().partitionId():07}-{file_number:04}.warc.gz"
            with create(path) as file, gzip.GzipFile(
                "", "wb", 1, file, mtime=0
            ) as archive:
                for record in chain([first_record], records):
                    archive.write(record)
                    if archive.tell() >= archive_bytes:
                        break
            yield pa.record_batch({"path": [path]})

    sorted_df = plan_records(pages, revisit_bytes).sortWithinPartitions(
        "page_id", "digest", "url"
    )
    return write_manifest(sorted_df.mapInArrow(write_partition, "path string"), folder)


def normalize_archives(
    archives_df: DataFrame, folder: str, level: int = 6
) -> DataFrame:
    """Rewrite each gzip archive in `archives_df` (path) with one member per record, and index it in `<file>.idx`.

    Records keep their bytes and order, and are streamed in chunks regardless of size. The input may have any
    number of members, so normalization is idempotent. Returns one row per archive with its `source`, the new `file`,
    `n_records` and `n_bytes`. For a truncated or corrupt archive, the records before the error are kept and `damage`
    holds the error message. Null paths are dropped and repeated paths are deduplicated.
    """
    folder = init_output_folder(archives_df.sparkSession, folder)

    def normalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for job in (job for batch in batches for job in batch.to_pylist()):
            target = f"{folder}/{job['file']}"
            with open_file(job["source"]) as source, create(
                f"{target}.idx"
            ) as index, create(target) as members:
                n_records, error = _rewrite_records(
                    gzip.open(source), members, index, job["file"], level
                )
                result = job | {"n_records": n_records, "n_bytes": members.tell()}
            yield pa.RecordBatch.from_pylist([result]).append_column(
                "damage", pa.array([error], pa.string())
            )

    # The hash suffix avoids collisions between archives with the same name in different folders.
    stem = regexp_replace(
        substring_index("source", "/", -1), r"^[._]+|(\.warc)?\.gz$", ""
    )
    sources_df = archives_df.select(col("path").alias("source")).dropna().distinct()
    jobs_df = sources_df.withColumn(
        "file", format_string("%s-%016x.warc.gz", stem, xxhash64("source"))
    )
    return write_manifest(
        distribute_files(jobs_df).mapInArrow(normalize_partition, _NORMALIZED_SCHEMA),
        folder,
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's sidecar indexes: `file`, `offset`, `length`, `record_id`, `record_type` and `url`."""
    return spark.read.schema(_INDEX_SCHEMA).json(
        folder, pathGlobFilter="*.idx", mode="FAILFAST"
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the `header` text and `block` of each record in `index`, which may be filtered beforehand."""
    folder = qualify_path(index.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        entries = (entry.values() for batch in batches for entry in batch.to_pylist())
        for name, file_entries in groupby(
            map(tuple, entries), key=lambda entry: entry[0]
        ):
            with open_file(f"{folder}/{name}") as file:
                for _, offset, length in file_entries:
                    file.seek(offset)
                    record = zlib.decompress(file.read(length), GZIP_WBITS)
                    header_end = re.search(rb"\n\r?\n", record).end()
                    header, block = (
                        record[:header_end].decode("utf-8", "replace"),
                        record[header_end : -len(RECORD_END)],
                    )
                    records.append(
                        {
                            "file": name,
                            "offset": offset,
                            "header": header,
                            "block": block,
                        }
                    )
                    buffered_bytes += len(record)
                    if buffered_bytes >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(records)
                        records, buffered_bytes = [], 0
        if records:
            yield pa.RecordBatch.from_pylist(records)

    return index.select("file", "offset", "length").mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def extract_pages(records_df: DataFrame) -> DataFrame:
    """Parse pages from records written by `write_archives`.

    Returns `page_id`, `url`, `record_type`, `payload`, `payload_bytes`, `payload_digest` and `refers_to`. A revisit
    has a null payload; it carries the original response's payload size and digest, and its page_id in `refers_to`.
    """

    def extract_field(name: str, value_pattern: str = r"([^\r\n]*)") -> Column:
        return nullif(
            regexp_extract("header", rf"\n{name}: {value_pattern}", 1), lit("")
        )

    block = col("block")
    is_response = extract_field("WARC-Type") == "response"
    http_header = substring_index(
        decode(substring(block, 1, 256), "ISO-8859-1"), RECORD_END.decode(), 1
    )
    payload = substring(
        block, F.length(http_header) + len(RECORD_END) + 1, octet_length(block)
    )
    declared_bytes = regexp_extract(http_header, r"Content-Length: (\d+)", 1).try_cast(
        "bigint"
    )
    declared_digest = extract_field("WARC-Payload-Digest", r"sha1:(\w+)")
    return records_df.select(
        extract_field("WARC-Record-ID", r"<urn:page:(-?\d+):")
        .cast("bigint")
        .alias("page_id"),
        extract_field("WARC-Target-URI").alias("url"),
        extract_field("WARC-Type").alias("record_type"),
        when(is_response, payload).alias("payload"),
        when(is_response, octet_length(payload))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        when(is_response, payload_digest(payload))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        extract_field("WARC-Refers-To", r"<urn:page:(-?\d+):")
        .cast("bigint")
        .alias("refers_to"),
    )


def _format_record(page: dict, date: str) -> bytes:
    original = page["original"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['n_bytes']}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}:{page['digest']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + len(page["payload"]),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<urn:page:{original['page_id']}:{page['digest']}>",
            "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    warc_header = "WARC/1.1\r\n" + "".join(
        f"{name}: {value}\r\n" for name, value in fields.items()
    )
    return f"{warc_header}\r\n{http_header}".encode() + page["payload"] + RECORD_END


def _escape_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _rewrite_records(
    source: BinaryIO, members: BinaryIO, index: BinaryIO, name: str, level: int
) -> tuple[int, str | None]:
    """Copy the records of a decompressed stream. Return the number of complete records and the error, if any."""
    for n_records in count():
        try:
            header, fields = _read_header(source)
            if not header:
                return n_records, None
            # Buffer only the compressed record, and write it once complete, so truncation leaves no partial output.
            compressor = zlib.compressobj(level, wbits=GZIP_WBITS)
            parts = chain(
                [header],
                _read_block(source, int(fields["content-length"])),
                [RECORD_END],
            )
            member = b"".join([*map(compressor.compress, parts), compressor.flush()])
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as exc:
            return n_records, str(exc)
        entry = {
            "file": name,
            "offset": members.tell(),
            "length": len(member),
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "url": fields.get("warc-target-uri"),
        }
        members.write(member)
        index.write(f"{dumps(entry)}\n".encode())


def _read_header(source: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """Return the next header's raw bytes and its fields keyed by lowercase name. Both are empty at end of stream."""
    while (line := source.readline(MAX_HEADER_BYTES)).isspace():
        pass
    if not line:
        return b"", {}
    if not line.startswith(b"WARC/"):
        raise ValueError("a record does not start with its WARC version")
    header, fields = bytearray(line), {}
    while line not in (b"\r\n", b"\n"):
        line = source.readline(MAX_HEADER_BYTES - len(header))
        if not line:
            raise ValueError("a record's header does not end")
        header += line
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.lower()] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record does not state its length")
    return bytes(header), fields


def _read_block(source: BinaryIO, length: int) -> Iterator[bytes]:
    while length:
        chunk = source.read(min(length, CHUNK_BYTES))
        if not chunk:
            raise ValueError("the last record is cut off")
        length -= len(chunk)
        yield chunk
