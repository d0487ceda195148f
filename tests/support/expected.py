"""Expected output rows for every job with a fully specified result."""

import unicodedata
from collections import defaultdict
from functools import partial
from itertools import combinations, groupby

import numpy as np

from tests.support import by_hand
from tests.support.tables import query


def tokenize_title(title):
    text = unicodedata.normalize("NFKC", title).lower()
    return {
        "".join(chars)
        for is_word, chars in groupby(text, lambda c: c.isalpha() or c.isdecimal())
        if is_word
    }


def find_similar_pairs(adverts, threshold):
    adverts_by_district = defaultdict(list)
    for advert in sorted(adverts, key=lambda advert: advert["id"]):
        district_key = advert["province"], advert["city"], advert["district"]
        if None not in district_key and tokenize_title(advert["title"] or ""):
            adverts_by_district[district_key].append(
                (advert["id"], tokenize_title(advert["title"]))
            )
    pairs = [
        {
            "id_a": id_a,
            "id_b": id_b,
            "similarity": len(tokens_a & tokens_b) / len(tokens_a | tokens_b),
        }
        for district_adverts in adverts_by_district.values()
        for (id_a, tokens_a), (id_b, tokens_b) in combinations(district_adverts, 2)
    ]
    return [pair for pair in pairs if pair["similarity"] >= threshold]


def fit_repeat_sales_index(listings):
    """Fit a repeat-sales index per province by least squares on log price, with advert and date fixed effects."""
    rows_by_province, result = defaultdict(list), []
    for row in listings:
        if row["province"] is not None and row["rate"] is not None:
            rows_by_province[row["province"]].append(row)
    for province, rows in rows_by_province.items():
        dates = sorted({row["snapshot_date"] for row in rows})
        connected_dates = {dates[0]}
        for _ in dates:
            ids = {row["id"] for row in rows if row["snapshot_date"] in connected_dates}
            connected_dates = {row["snapshot_date"] for row in rows if row["id"] in ids}
        effects = [*dates[1:], *{row["id"] for row in rows}]
        design_matrix = np.array(
            [
                [effect in (row["snapshot_date"], row["id"]) for effect in effects]
                for row in rows
            ],
            float,
        )
        coefficients = np.linalg.lstsq(
            design_matrix, np.log([float(row["price"]) for row in rows])
        )[0]
        for day, effect in zip(dates, [0, *coefficients]):
            n_adverts = sum(row["snapshot_date"] == day for row in rows)
            index = float(100 * np.exp(effect)) if day in connected_dates else None
            result.append(
                {
                    "province": province,
                    "snapshot_date": day,
                    "n_adverts": n_adverts,
                    "price_index": index,
                }
            )
    return result


def _get_crawl_table(source, name):
    return by_hand.crawl(source).tables[name]


_SQL_REFERENCE_JOBS = """
    address_repair aligned_snapshots changed_pages city_price_trend comparable_listings diff_history
    district_bargains export_changes_csv export_snapshot_csv field_changes field_profile filter_listings guarded_diff
    listing_register_merge listing_spells location_price_rollup market_listings matched_price_index page_store
    price_history price_moves price_per_m2_check property_clusters recipient_audit recipient_digest reconcile_feeds
    relisting_chains relistings repeated_ids search_matches search_overlap search_urls snapshot_diff snapshot_health
    time_on_market_curve typed_listings weekly_change_counts
""".split()
_CRAWL_REFERENCE_JOBS = """
    advert_cards crawl_coverage crawl_rejects investment_link_list investment_paging investment_turnover
    investment_urls multi_snapshot offer_details refetch_queue result_counters run_summary search_page_plan
    single_snapshot unit_details unit_links
""".split()
_PYTHON_REFERENCE_JOBS = """
    audit_endings compare_snapshot_files early_change_stream import_snapshot_csv label_census label_value_pairs
    page_element_texts page_first_fields page_link_targets publish_snapshot_files publish_snapshots selector_health
    snapshot_file_audit weekly_run
""".split()

EXPECTED = {
    **{name: partial(query, name=name) for name in _SQL_REFERENCE_JOBS},
    **{name: partial(_get_crawl_table, name=name) for name in _CRAWL_REFERENCE_JOBS},
    **{name: getattr(by_hand, name) for name in _PYTHON_REFERENCE_JOBS},
    "expire_page_archive": partial(query, name="content_states"),
    "near_duplicate_adverts": lambda source: find_similar_pairs(
        query(source, "latest_adverts"), 0.8
    ),
    "repeat_price_index": lambda source: fit_repeat_sales_index(
        query(source, "market_listings")
    ),
    "page_store_stream": partial(query, name="page_store"),
    "single_snapshot_stream": partial(_get_crawl_table, name="single_snapshot"),
    "multi_snapshot_stream": partial(_get_crawl_table, name="multi_snapshot"),
    "diff_stream": partial(query, name="diff_history"),
    "outbox_stream": partial(query, name="queued_messages"),
    "price_low_alert_stream": partial(query, name="price_low_alerts"),
    "fetch_health_stream": partial(query, name="hourly_fetch_health"),
    "crawl_sessions_stream": partial(query, name="crawl_sessions"),
}
