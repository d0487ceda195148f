"""Test job input and output files as external tools see them. All email addresses are synthetic."""

from html.parser import HTMLParser

import pytest

from flatledger.operators.diff import diff
from flatledger.plans import crawl, exchange, reports
from flatledger.schema import (
    CHANGE_COLUMNS,
    CHANGE_HEADERS,
    ENDED,
    LISTING_COLUMNS,
    LISTING_HEADERS,
)
from flatledger.sources.batches import ReplaceTable
from flatledger.sources.files import write_csv, write_lines
from flatledger.sources.inputs import read_snapshot_csv
from flatledger.sources.stores import rejects_table
from tests.support import by_hand
from tests.support.expected import EXPECTED
from tests.support.tables import (
    collect_as_dicts,
    assert_same_rows,
    list_data_files,
    query,
    read_csv_parts,
    read_rows,
    week,
    write_tables,
)

LISTING_HEADER = list(LISTING_HEADERS.values())
CHANGE_HEADER = list(CHANGE_HEADERS.values())


class HtmlTableParser(HTMLParser):
    """Collect the cell text of an HTML table by row, preserving whitespace."""

    def __init__(self, html):
        super().__init__()
        self.rows, self.in_cell = [], False
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        self.in_cell = tag in ("td", "th")
        if tag == "tr":
            self.rows.append([])
        elif self.in_cell:
            self.rows[-1].append("")

    def handle_endtag(self, tag):
        self.in_cell = False

    def handle_data(self, data):
        if self.in_cell:
            self.rows[-1][-1] += data


def to_cell_values(rows, columns):
    return [[row[name] or "" for name in columns] for row in rows]


def test_single_snapshot_writes_csv_and_overwrites_on_rerun(spark, awkward, tmp_path):
    crawl.single_snapshot(spark, awkward, str(tmp_path))
    crawl.single_snapshot(spark, awkward, str(tmp_path), crawl_dates=[week(9)])

    expected_snapshots = {
        key: rows
        for key, rows in by_hand.crawl(awkward).built.items()
        if key[1] == "single"
    }
    assert [] in expected_snapshots.values() and len(
        list_data_files(tmp_path / "single")
    ) == len(expected_snapshots)
    for (search_id, _, crawl_date), rows in expected_snapshots.items():
        partition_dir = (
            tmp_path / f"single/crawl_date={crawl_date}/search_id={search_id}"
        )
        assert read_csv_parts(partition_dir) == [
            [LISTING_HEADER, *to_cell_values(rows, LISTING_COLUMNS)]
        ]
    expected_rejects = [
        row for row in EXPECTED["crawl_rejects"](awkward) if row["feed"] == "single"
    ]
    assert_same_rows(
        rejects_table(spark, f"{tmp_path}/single_rejects").read(), expected_rejects
    )


def test_multi_snapshot_reads_written_link_lists(spark, awkward, tmp_path):
    crawl.investment_link_list(spark, awkward, str(tmp_path))

    def get_partition_dir(run):
        return (
            tmp_path
            / f"link_lists/crawl_date={run['crawl_date']}/search_id={run['search_id']}"
        )

    expected_lists = {
        get_partition_dir(run): "" for run in EXPECTED["result_counters"](awkward)
    }
    for link in EXPECTED["investment_link_list"](awkward):
        expected_lists[get_partition_dir(link)] += link["url"] + "\n"
    assert {
        path.parent: path.read_text("utf-8")
        for path in list_data_files(tmp_path / "link_lists")
    } == expected_lists

    source_without_links = write_tables(
        tmp_path / "in",
        **{name: read_rows(awkward, name) for name in ("searches", "captures")},
    )
    units_df = crawl.multi_snapshot(
        spark, source_without_links, str(tmp_path), link_lists=f"{tmp_path}/link_lists"
    )
    assert_same_rows(units_df, EXPECTED["multi_snapshot"](awkward))
    assert (
        sum(len(part) - 1 for part in read_csv_parts(tmp_path / "multi"))
        == units_df.count()
    )


def test_large_export_is_split_into_part_files_with_headers(spark, awkward, tmp_path):
    expected = query(awkward, "export_snapshot_csv")
    assert_same_rows(
        exchange.export_snapshot_csv(spark, awkward, str(tmp_path), records_per_part=4),
        expected,
    )

    parts = read_csv_parts(tmp_path / "export")
    assert all(part[0] == LISTING_HEADER and len(part) <= 5 for part in parts)
    sorted_rows = sorted(
        expected, key=lambda row: (row["search_id"], row["feed"], row["record_no"])
    )
    assert [record for part in parts for record in part[1:]] == to_cell_values(
        sorted_rows, LISTING_COLUMNS
    )


def test_export_uses_minimal_quoting_and_writes_header_for_empty_snapshot(
    spark, tmp_path
):
    snapshot = {"search_id": 1, "feed": "single", "snapshot_date": week(0)}
    row = snapshot | {
        "line_no": 5,
        "id": "#01",
        "price": "1,5 zł",
        "city": " A ",
        "rent": "",
        "title": 'a"\\\r\nb',
    }
    manifest = [snapshot, snapshot | {"feed": "multi"}]
    source = write_tables(
        tmp_path / "in", listing_snapshots=[row], snapshot_manifest=manifest
    )
    exchange.export_snapshot_csv(spark, source, str(tmp_path))
    header = ",".join(LISTING_HEADER) + "\n"
    contents = [
        path.read_bytes().decode() for path in list_data_files(tmp_path / "export")
    ]
    assert contents == [header, header + '#01,"1,5 zł",,,,,,, A ,,,,,"a""\\\r\nb",\n']


def test_compares_snapshot_files_in_working_directories(spark, awkward, tmp_path):
    for file in read_rows(awkward, "snapshot_files"):
        search_dir = tmp_path / f"in/folders/search_id={file['search_id']}"
        search_dir.mkdir(parents=True, exist_ok=True)
        (search_dir / file["file_name"]).write_bytes(file["content"].encode())
    expected = EXPECTED["compare_snapshot_files"](awkward)
    assert_same_rows(
        exchange.compare_snapshot_files(spark, f"{tmp_path}/in", str(tmp_path)),
        expected,
    )

    for search_id in {row["search_id"] for row in expected}:
        table = [
            CHANGE_HEADER,
            *to_cell_values(
                [row for row in expected if row["search_id"] == search_id],
                CHANGE_COLUMNS,
            ),
        ]
        assert read_csv_parts(tmp_path / f"folder_changes/search_id={search_id}") == [
            table
        ]
        [page_path] = list_data_files(tmp_path / f"folder_tables/search_id={search_id}")
        assert HtmlTableParser(page_path.read_text("utf-8")).rows == table
    reasons = {
        row.reason
        for row in spark.read.parquet(f"{tmp_path}/folder_quarantine").collect()
    }
    assert reasons == {
        "empty_file",
        "wrong_header",
        "unclosed_quote",
        "too_few_cells",
        "too_many_cells",
    }
    assert_same_rows(
        exchange.snapshot_file_audit(spark, f"{tmp_path}/in"),
        EXPECTED["snapshot_file_audit"](awkward),
    )


def test_audits_directory_with_only_a_zero_byte_file(spark, tmp_path):
    (tmp_path / "folders/search_id=7").mkdir(parents=True)
    (tmp_path / "folders/search_id=7/multi.csv").touch()
    audit_rows = exchange.snapshot_file_audit(spark, str(tmp_path)).collect()
    assert len(audit_rows) == 4 and [
        row[:3] for row in audit_rows if row.status != "absent"
    ] == [(7, "multi.csv", "refused")]


def test_rerun_overwrites_its_own_files_and_rows_even_when_empty(spark, tmp_path):
    schema = "search_id bigint, day date, pos int, cell string, url string"
    table = ReplaceTable(
        spark, f"{tmp_path}/table", schema, ["search_id", "day"], ["pos"], ["day"]
    )

    def write_outputs(search_ids, n_rows):
        runs_df = spark.createDataFrame(
            [(search_id, week(search_id % 2)) for search_id in search_ids],
            "search_id bigint, day date",
        )
        df = runs_df.selectExpr("*", "explode(sequence(1, 5)) as pos").filter(
            f"pos <= {n_rows}"
        )
        df = df.selectExpr(
            "*", "string(pos) as cell", """concat('#"a", b\\\\ ', pos) as url"""
        )
        write_csv(
            df,
            runs_df,
            "pos",
            {"cell": "n"},
            f"{tmp_path}/csv",
            records_per_part=2,
            keep_others=True,
        )
        write_lines(df, runs_df, "pos", "url", f"{tmp_path}/lines")
        return table.update(runs_df, df)

    assert (
        write_outputs([1, 2, 3], 5).count() == 15
        and write_outputs([1, 2], 0).count() == 0
    )
    assert read_csv_parts(tmp_path / "csv") == [
        [list(cell) for cell in part] for part in "n n n12 n34 n5".split()
    ]
    retained_lines = "".join(f'#"a", b\\ {n}\n' for n in range(1, 6))
    assert [path.read_text() for path in list_data_files(tmp_path / "lines")] == [
        "",
        "",
        retained_lines,
    ]
    assert [row.search_id for row in table.read().collect()] == [3] * 5


def test_diffs_two_csv_files_directly(spark, tmp_path):
    def write_and_read_csv(name, *lines):
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
        return read_snapshot_csv(spark, str(tmp_path / name))

    header = ",".join(LISTING_HEADER)
    old_df = write_and_read_csv(
        "old.csv", header, '007,"1,50 zł"' + "," * 12 + '"two\nlines, ""quoted""",NA'
    )
    assert [
        tuple(row)
        for row in diff(write_and_read_csv("new.csv", header), old_df).collect()
    ] == [("007", ENDED, "1,50 zł", "NA")]
    with pytest.raises(Exception, match="header does not conform"):
        write_and_read_csv(
            "other.csv", header.replace("Cena", "Kwota"), "," * 14
        ).collect()


def test_reimported_file_replaces_only_its_own_rows(spark, tmp_path):
    def make_file_row(name, *ids):
        lines = [",".join(LISTING_HEADER), *(id + "," * 14 for id in ids)]
        return {
            "search_id": 1,
            "file_name": name,
            "saved_on": week(0),
            "content": "\n".join(lines),
        }

    initial_files = [
        make_file_row("single.csv", "1", "2"),
        make_file_row("multi.csv", "3"),
        make_file_row("multi_old.csv", "4"),
    ]
    exchange.import_snapshot_csv(
        spark, write_tables(tmp_path / "a", snapshot_files=initial_files), str(tmp_path)
    )
    updated_source = write_tables(
        tmp_path / "b",
        snapshot_files=[make_file_row("single.csv", "5"), make_file_row("multi.csv")],
    )
    assert sorted(
        row.id
        for row in exchange.import_snapshot_csv(
            spark, updated_source, str(tmp_path)
        ).collect()
    ) == ["4", "5"]


def test_report_pages_match_changes_and_rerun_removes_stale_pages(
    spark, awkward, tmp_path
):
    reports.change_report(spark, awkward, str(tmp_path), rows_per_page=5)
    pages = collect_as_dicts(
        reports.change_report(spark, awkward, str(tmp_path), rows_per_page=30)
    )

    changes = by_hand.sort_in_report_order(query(awkward, "snapshot_diff"))
    assert sum(page["n_rows"] for page in pages) == len(changes)
    assert (
        len(list_data_files(tmp_path / "reports"))
        == len(pages)
        > len({page["search_id"] for page in pages})
    )
    for page in pages:
        search_changes = [
            change for change in changes if change["search_id"] == page["search_id"]
        ]
        expected_rows = to_cell_values(
            search_changes[30 * (page["report_page"] - 1) :][:30], CHANGE_COLUMNS
        )
        assert HtmlTableParser(page["html"]).rows == [CHANGE_HEADER, *expected_rows]
        assert (page["n_rows"], page["ids"]) == (
            len(expected_rows),
            [row[0] for row in expected_rows],
        )
        assert '<meta charset="utf-8">' in page["html"]


def test_report_is_a_standalone_html_file(spark, tmp_path):
    link = ' "a",\r\n\n#b\\\t<ż> '
    snapshots = [
        {"search_id": 1, "feed": "single", "snapshot_date": week(week_no)}
        for week_no in (0, 1)
    ]
    listing = snapshots[1] | {"line_no": 1, "id": "7", "price": "1 zł", "link": link}
    source = write_tables(
        tmp_path / "in", listing_snapshots=[listing], snapshot_manifest=snapshots
    )
    reports.change_report(spark, source, str(tmp_path))

    [page_path] = list_data_files(tmp_path / "reports")
    html = page_path.read_bytes().decode()
    assert (
        page_path.suffix == ".htm"
        and html.startswith('<!DOCTYPE html><html lang="pl">')
        and html.endswith("</html>\n")
    )
    assert HtmlTableParser(html).rows == [CHANGE_HEADER, ["7", "Dodano", "1 zł", link]]


def test_outbox_has_one_message_per_recipient_line_and_page(spark, tmp_path):
    def make_snapshot(search_id, week_no):
        return {"search_id": search_id, "feed": "multi", "snapshot_date": week(week_no)}

    source = write_tables(
        tmp_path / "in",
        listing_snapshots=[
            make_snapshot(1, 1) | {"line_no": n, "id": str(n), "price": "1 zł"}
            for n in range(101)
        ],
        snapshot_manifest=[
            make_snapshot(search_id, n) for search_id in (1, 2, 4) for n in (0, 1)
        ]
        + [make_snapshot(3, 0)],
        recipient_files=[
            {"search_id": n, "content": " A@post.example\r\n\nA@post.example"}
            for n in (1, 2, 3)
        ],
    )
    reports.mail_outbox(spark, source, str(tmp_path))
    messages = reports.mail_outbox(spark, source, str(tmp_path)).collect()

    assert sorted(
        (m.search_id, m.report_page, m.n_rows, m.line_no, m.recipient) for m in messages
    ) == [
        (*page, *line)
        for page in [(1, 1, 100), (1, 2, 1), (2, 1, 0)]
        for line in [(1, "A@post.example"), (2, ""), (3, "A@post.example")]
    ]
    for message in messages:
        assert (
            message.text_body == message.html_body
            and len(HtmlTableParser(message.html_body).rows) == message.n_rows + 1
        )
        assert (message.sender, message.subject) == (
            "raport@lokale.example",
            "zmiana tydzień do tygodnia",
        )
