import base64
import gzip
import hashlib
import json
from pathlib import Path

import pyarrow.parquet as pq

from flatledger.llm.queries import archive_pages
from flatledger.llm.warc import (
    extract_pages,
    normalize_archives,
    read_index,
    read_records,
    write_archives,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text

PAGES_SCHEMA = "page_id bigint, url string, html string"


def expected_warc_rows(pages, revisit_bytes: int = 0) -> list[tuple]:
    first_id_by_payload, rows = {}, []
    for page_id, html in sorted((page_id, html or "") for page_id, html in pages):
        payload = html.encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= revisit_bytes
            else page_id
        )
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        rows.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *record_fields,
            )
        )
    return rows


def round_trip(pages_df, base_dir: Path, **options):
    archives_df = write_archives(pages_df, str(base_dir / "whole"), **options)
    seekable_dir = str(base_dir / "seekable")
    assert (
        not normalize_archives(archives_df, seekable_dir)
        .dropna(subset="damage")
        .collect()
    )
    return extract_pages(
        read_records(read_index(pages_df.sparkSession, seekable_dir), seekable_dir)
    ).collect()


def build_warc_record(record_number: int, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:{record_number}>\r\ncontent-length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_edge_case_pages_round_trip(spark, tmp_path, split_everything):
    # The payload that mimics a WARC record and the URL with an injected header are synthetic test data.
    htmls = [
        *EDGE_CASE_TEXTS,
        "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        random_text(0, 500_000),
    ]
    htmls += ["copy of it"] * 30 + ["one"]
    urls = [None, "", "https://example.org/ż ó\r\nWARC-Type: revisit"]
    rows = [(20 - i, urls[i % 3], html) for i, html in enumerate(htmls)]
    rows += [rows[5]]
    pages_df = spark.createDataFrame(
        [*rows, (None, None, "no id")], PAGES_SCHEMA
    ).selectExpr("*", "1 as digest", "2 as payload")
    actual = round_trip(pages_df, tmp_path, revisit_bytes=4, archive_bytes=2000)

    metadata = [
        (
            row.page_id,
            row.payload_bytes,
            row.payload_digest,
            row.record_type,
            row.refers_to,
        )
        for row in actual
    ]
    assert sorted(metadata) == expected_warc_rows(
        [(page_id, html) for page_id, _, html in rows], revisit_bytes=4
    )
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    assert all(
        row.payload == (None if row.record_type == "revisit" else payloads[row.page_id])
        for row in actual
    )
    assert {"urn:page:20", "https://example.org/ż%20ó%0D%0AWARC-Type:%20revisit"} < {
        row.url for row in actual
    }


def test_external_archives_are_made_seekable_and_corruption_is_reported(
    spark, tmp_path
):
    records = [
        build_warc_record(i, random_text(i, i * 700).encode()) for i in range(12)
    ]
    single_member_gzip = gzip.compress(b"".join(records))
    # The corrupt archives are synthetic test data.
    contents = {
        "whole": single_member_gzip,
        "members": b"".join(map(gzip.compress, records)),
        "empty": gzip.compress(b""),
        "cut": single_member_gzip[: len(single_member_gzip) * 9 // 10],
        "garbled": gzip.compress(records[0] + b"no record\r\n" + records[1]),
        "plain": b"not gzip",
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(content)
    paths = [(str(tmp_path / f"{name}.warc.gz"),) for name in [*contents, "whole"]] + [
        (None,)
    ]
    output_dir = tmp_path / "out"
    report = normalize_archives(
        spark.createDataFrame(paths, "path string"), str(output_dir)
    ).collect()

    outcomes = {
        row.file.split("-")[0]: (row.n_records, row.damage is not None)
        for row in report
    }
    assert len(report) == len(contents)
    assert outcomes == {
        "whole": (12, False),
        "members": (12, False),
        "empty": (0, False),
        "cut": (11, True),
        "garbled": (1, True),
        "plain": (0, True),
    }
    for row in report:
        content = (output_dir / row.file).read_bytes()
        index = [
            json.loads(line)
            for line in (output_dir / f"{row.file}.idx").read_text().splitlines()
        ]
        members = [content[entry["offset"] :][: entry["length"]] for entry in index]
        assert b"".join(members) == content
        assert list(map(gzip.decompress, members)) == records[: row.n_records]
    filtered_index_df = read_index(spark, str(output_dir)).filter(
        "record_id = '<urn:x:11>'"
    )
    assert [
        row.block for row in read_records(filtered_index_df, str(output_dir)).collect()
    ] == [random_text(11, 7700).encode()] * 2


def test_empty_input(spark, tmp_path):
    assert round_trip(spark.createDataFrame([], PAGES_SCHEMA), tmp_path) == []


def test_null_and_empty_pages_are_deduplicated_as_revisits(spark, tmp_path):
    pages = [(3, None), (1, ""), (2, "x")]
    spark.createDataFrame(
        [(page_id, None, html) for page_id, html in pages], PAGES_SCHEMA
    ).write.parquet(str(tmp_path / "pages.parquet"))
    assert sorted(archive_pages(spark, str(tmp_path)).collect()) == expected_warc_rows(
        pages
    )


def test_sample_matches_reference(spark, sample):
    columns = pq.read_table(f"{sample}/pages.parquet").to_pydict()
    assert sorted(archive_pages(spark, sample).collect()) == expected_warc_rows(
        zip(columns["page_id"], columns["html"])
    )
