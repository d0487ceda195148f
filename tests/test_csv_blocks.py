"""Tests that reading CSV files in parallel splits matches reading them whole. The corrupt data is synthetic."""

import csv
import io
from random import Random

import pytest

from flatledger.operators.snapshot_files import parse_files, parse_lines
from flatledger.plans import exchange
from flatledger.schema import LISTING_HEADERS
from flatledger.session import WHOLE_FILE_BYTES_CONF
from flatledger.sources.files import read_file_lines, read_whole_files
from flatledger.sources.inputs import read_snapshot_csv
from tests.support.expected import EXPECTED
from tests.support.tables import collect_as_dicts, assert_same_rows, read_rows

HEADER = ",".join(LISTING_HEADERS.values())
SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def small_blocks(spark):
    spark.conf.set(SPLIT_BYTES, "700")
    spark.conf.set(WHOLE_FILE_BYTES_CONF, "1000")
    yield
    spark.conf.unset(SPLIT_BYTES)
    spark.conf.unset(WHOLE_FILE_BYTES_CONF)


def write_file(root, search_id, name, content):
    folder = root / f"search_id={search_id}"
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(content.encode())


def test_parses_malformed_quotes_across_split_boundaries(spark, tmp_path, small_blocks):
    rng = Random(5)
    fragments = [
        '"',
        '"',
        '""',
        ',"',
        '",',
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "żó",
        " ",
        "1," * 14 + "x\r\n",
    ]
    bodies = [
        "".join(rng.choices(fragments, k=700)) + suffix
        for suffix in ("", "\n", "\r", '"x"\n\r')
    ]
    bodies += [
        '1,"' + "a line\r\n\n" * 300 + suffix
        for suffix in ("", "cut\r", '"' + ",2" * 13 + "\r")
    ]
    contents = [
        prefix + HEADER + "\r\n" + body
        for prefix, body in zip(["", "\N{BYTE ORDER MARK}", "\n"] * 3, bodies)
    ]
    contents += [
        HEADER,
        f"\N{BYTE ORDER MARK}{HEADER}\n\r",
        "\r",
        "\r\n" * 500,
        f'"{HEADER}\n1',
        "a;b\n" * 200,
    ]
    for index, content in enumerate(contents):
        write_file(tmp_path, index % 2, f"a+b %{index}.csv", content)

    lines_df = read_file_lines(
        spark, str(tmp_path), "search_id bigint", "*.csv", over_bytes=0
    )
    assert lines_df.rdd.getNumPartitions() > 2 * len(contents)
    expected = collect_as_dicts(
        parse_files(read_whole_files(spark, str(tmp_path), "search_id bigint"))
    )
    assert_same_rows(parse_lines(lines_df), expected)


def test_split_read_of_corrupt_sample_backups_matches_whole_file_read(
    spark, sample, tmp_path, small_blocks
):
    spark.conf.set(SPLIT_BYTES, "8k")
    backups = read_rows(sample, "backup_files")
    for file in backups:
        write_file(tmp_path, file["search_id"], file["file_name"], file["content"])

    lines_df = read_file_lines(
        spark, str(tmp_path), "search_id bigint", "*", over_bytes=0
    )
    assert lines_df.rdd.getNumPartitions() > len(backups)
    files_df = (
        spark.read.parquet(f"{sample}/backup_files.parquet")
        .filter("content != ''")
        .drop("saved_on")
    )
    expected = collect_as_dicts(parse_files(files_df))
    assert "unclosed_quote" in {row["reason"] for row in expected}
    assert_same_rows(parse_lines(lines_df).drop("modified_at"), expected)


def test_read_snapshot_csv_handles_any_file_size_and_folder_layout(
    spark, tmp_path, small_blocks
):
    def write_snapshot(folder, ids, header=HEADER):
        base_row = dict.fromkeys(LISTING_HEADERS) | {"title": 'two\r\nlines, "quoted"'}
        rows = [base_row | {"id": f"{advert_id:08}"} for advert_id in ids]
        buffer = io.StringIO()
        csv.DictWriter(buffer, list(base_row)).writerows(rows)
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / "single.csv").write_bytes(
            f"{header}\r\n{buffer.getvalue()}".encode()
        )
        return rows

    expected = (
        write_snapshot("a/x=1", range(200))
        + write_snapshot("b", range(100, 300))
        + write_snapshot("c/d/y=2", range(2))
        + write_snapshot("e", [])
    )
    assert_same_rows(read_snapshot_csv(spark, str(tmp_path)), expected)
    write_snapshot("other", range(200), HEADER.replace("Cena", "Kwota"))
    with pytest.raises(Exception, match="other/single.csv: the header"):
        read_snapshot_csv(spark, str(tmp_path / "other")).count()


def test_imports_and_audits_folders_with_small_large_and_empty_files(
    spark, awkward, tmp_path, small_blocks, monkeypatch
):
    monkeypatch.setattr(
        type(spark.range(1)),
        "inputFiles",
        lambda df: pytest.fail("paths have reached Python"),
    )
    for file in read_rows(awkward, "snapshot_files"):
        write_file(
            tmp_path / "folders", file["search_id"], file["file_name"], file["content"]
        )

    imported_df = exchange.import_snapshot_csv(spark, str(tmp_path)).drop("saved_on")
    expected = [
        {name: row[name] for name in imported_df.columns}
        for row in EXPECTED["import_snapshot_csv"](awkward)
    ]
    assert_same_rows(imported_df, expected)
    assert_same_rows(
        exchange.snapshot_file_audit(spark, str(tmp_path)),
        EXPECTED["snapshot_file_audit"](awkward),
    )
