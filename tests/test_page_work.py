"""Check that pages are parsed in small tasks and without redundant work. All pages are synthetic."""

from flatledger.functions import markup
from flatledger.operators import crawl as steps
from flatledger.operators import pages
from flatledger.operators.extract import PAGE_SPLIT_BYTES, extract_fields
from flatledger.plans import crawl
from tests.support.tables import make_utc_timestamp, week, write_tables

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def test_captures_are_parsed_in_small_splits_and_session_conf_is_restored(
    spark, awkward, monkeypatch
):
    original_materialize = steps.materialize_by
    split_sizes = []
    monkeypatch.setattr(
        steps,
        "materialize_by",
        lambda *args: split_sizes.append(spark.conf.get(MAX_PARTITION_BYTES_KEY))
        or original_materialize(*args),
    )
    crawl.crawl_rejects(spark, awkward)
    assert (
        split_sizes == [str(PAGE_SPLIT_BYTES)]
        and spark.conf.get(MAX_PARTITION_BYTES_KEY, None) is None
    )


def write_price_layout_change(output_dir):
    """Write captures of ten offers over two weeks. In the second week, three use a different price attribute."""

    def make_capture(week_no, offer_no):
        price_attr = (
            'class="cost"'
            if week_no and offer_no < 3
            else 'data-sentry-element="Price"'
        )
        page = {
            "search_id": 1,
            "crawl_date": week(week_no),
            "kind": "offer",
            "url": f"/{offer_no}",
            "page_no": 1,
        }
        timestamps = dict.fromkeys(
            ["fetched_at", "stored_at"], make_utc_timestamp(week(week_no))
        )
        return (
            page
            | timestamps
            | {
                "capture_id": 10 * week_no + offer_no,
                "http_status": 200,
                "html": f"<p {price_attr}>{offer_no} zł",
            }
        )

    return write_tables(
        output_dir,
        captures=[
            make_capture(week_no, offer_no)
            for week_no in range(2)
            for offer_no in range(10)
        ],
    )


def test_cached_tags_use_fast_path_and_produce_same_nodes(monkeypatch):
    def parse_nodes(html, tag_cache):
        nodes = markup.Page(html, tag_cache).nodes
        return [
            (
                (n.tag, n.attributes, n.parent.start, n.end)
                if type(n) is markup.Element
                else n
            )
            for n in nodes
        ]

    simple_html = '<div id="a"><p>1 &amp; <b>2</b></p></div>'
    tag_cache = {}
    malformed_html = f'<!-- <p> --><a href="><p>">1 < 2<script><p></script><p><b>3{simple_html}<svg><title/></svg><p'
    first_pass = [
        parse_nodes(html, tag_cache) for html in (simple_html, malformed_html)
    ]
    assert (
        parse_nodes(malformed_html, tag_cache)
        == parse_nodes(malformed_html, {})
        == first_pass[1]
    )
    monkeypatch.delattr(markup.Page, "_start")
    assert parse_nodes(simple_html, tag_cache) == first_pass[0]
