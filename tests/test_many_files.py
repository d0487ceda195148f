"""Tests that outputs partitioned by search are written and read on the executors and match Spark's built-in writer."""

from flatledger.plans import exchange
from flatledger.sources.files import (
    list_parts,
    read_documents,
    replace_with_markers,
    write_csv,
    write_documents,
    write_lines,
)
from tests.support.tables import assert_same_rows, list_data_files, query, week

# Synthetic cell values that cover every CSV quoting case.
CSV_CELL_VALUES = [
    None,
    "",
    " a ",
    "a,b",
    '"',
    'a"b',
    '"a"',
    "a\rb",
    "a\nb",
    "a\r\n",
    "\\",
    "#a",
    "\t",
    "ż😀 \x85",
    "'",
]


def contents(folder):
    return [
        (path.parent, path.suffix, path.read_bytes())
        for path in list_data_files(folder)
    ]


def test_new_partitions_are_written_in_place_and_match_overwritten_ones(
    spark, tmp_path
):
    partitions_df = spark.createDataFrame(
        [("a",), ("b/ %:=ż",), ("empty",)], "name string"
    )
    cells_df = spark.createDataFrame(
        list(enumerate(CSV_CELL_VALUES, 1)), "pos int, cell string"
    )
    rows_df = (
        partitions_df.filter("name != 'empty'")
        .crossJoin(cells_df)
        .selectExpr("*", "cell as other")
    )

    def write_outputs():
        for name, keep_others in [("whole", False), ("by_folder", True)]:
            write_csv(
                rows_df,
                partitions_df,
                "pos",
                {"cell": "A", "other": "B"},
                f"{tmp_path}/{name}",
                8,
                keep_others,
            )
        write_lines(rows_df, partitions_df, "pos", "cell", f"{tmp_path}/lines")
        return {path.stem for path in list_data_files(tmp_path)}, contents(tmp_path)

    (initial_names, initial_contents), (overwritten_names, overwritten_contents) = (
        write_outputs(),
        write_outputs(),
    )
    assert initial_names == {
        "part-00000001",
        "part-00000002",
    } and initial_names.isdisjoint(overwritten_names)
    assert initial_contents == overwritten_contents


def test_pages_are_added_overwritten_removed_and_listed_without_file_scan(
    spark, tmp_path
):
    partition_schema = "day date, name string"
    path = str(tmp_path)

    def write_pages(html, **page_counts):
        rows = [
            (week(0), f"{name}/%", page + 1, html)
            for name, n in page_counts.items()
            for page in range(n)
        ]
        df = spark.createDataFrame(rows, f"{partition_schema}, page int, html string")
        write_documents(df, ["day", "name", "page"], path, keep_others=True)

    write_pages("old", kept=2, shrunk=3, withdrawn=1)
    write_pages("new", shrunk=1, added=1)
    replace_with_markers(
        spark.createDataFrame(
            [(week(0), "withdrawn/%"), (week(0), "absent")], partition_schema
        ),
        [week(0)],
        path,
        "x",
    )
    parts_df = list_parts(spark, path, partition_schema, "htm")
    pages_df = read_documents(spark, path, partition_schema)
    expected = [
        ("added/%", "new\n"),
        ("kept/%", "old\n"),
        ("kept/%", "old\n"),
        ("shrunk/%", "new\n"),
    ]
    assert sorted(pages_df.collect()) == [(week(0), *page) for page in expected]
    assert sorted(row.name for row in parts_df.collect()) == [
        name for name, _ in expected
    ]
    assert (
        parts_df.inputFiles() == pages_df.inputFiles() == []
        and len(list_data_files(tmp_path)) == 5
    )


def test_export_is_read_back_without_collecting_paths_on_driver(
    spark, awkward, tmp_path
):
    exported_df = exchange.export_snapshot_csv(spark, awkward, f"{tmp_path}/a b")
    assert exported_df.inputFiles() == []
    assert_same_rows(exported_df, query(awkward, "export_snapshot_csv"))
