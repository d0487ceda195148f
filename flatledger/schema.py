"""Column names, keys and schemas shared by the jobs."""

# Listing columns in file order, mapped to their CSV headers.
LISTING_HEADERS = {
    "id": "ID",
    "price": "Cena",
    "area": "Powierzchnia",
    "price_per_m2": "Cena za metr",
    "rooms": "Pokoje",
    "street": "Ulica",
    "district": "Dzielnica",
    "admin_area": "Obszar administracyjny",
    "city": "Miasto",
    "province": "Województwo",
    "floor": "Piętro",
    "elevator": "Winda",
    "rent": "Czynsz",
    "title": "Tytuł",
    "link": "Link",
}
LISTING_COLUMNS = list(LISTING_HEADERS)
ADDRESS_LEVELS = ["street", "district", "admin_area", "city", "province"]

# Change record columns mapped to their CSV and report headers, followed by the three change types.
CHANGE_HEADERS = {"id": "ID", "change": "Zmiana", "price": "Cena", "link": "Link"}
CHANGE_COLUMNS = list(CHANGE_HEADERS)
ADDED = "Dodano"
ENDED = "Zakończono"
REPRICED = "Zmiana ceny"

# Each search has two feeds: standalone adverts, and units within investments (property developments).
SINGLE = "single"
MULTI = "multi"

RUN_KEY = ["search_id", "crawl_date"]
PAGE_KEY = [*RUN_KEY, "kind", "url", "page_no"]
SERIES_KEY = ["search_id", "feed"]
SNAPSHOT_KEY = [*SERIES_KEY, "snapshot_date"]
COMPARISON_KEY = [*SNAPSHOT_KEY, "previous_date"]
REPORT_KEY = ["search_id", "snapshot_date"]
CITY_KEY = ["province", "city"]
DISTRICT_KEY = [*CITY_KEY, "district"]

RUN_SCHEMA = "search_id bigint, crawl_date date"
PAGE_SCHEMA = f"{RUN_SCHEMA}, kind string, url string, page_no int"
SNAPSHOT_SCHEMA = "search_id bigint, feed string, snapshot_date date"
REPORT_SCHEMA = "search_id bigint, snapshot_date date"
LISTING_SCHEMA = ", ".join(f"{name} string" for name in LISTING_COLUMNS)
CHANGE_LOG_SCHEMA = f"{SNAPSHOT_SCHEMA}, previous_date date, id string, change string, price string, link string"

_CAPTURE_SCHEMA = f"capture_id bigint, {PAGE_SCHEMA}, fetched_at timestamp, stored_at timestamp, http_status int, html string"

INPUT_SCHEMAS = {
    "searches": "search_id bigint, origin string, path string, params array<struct<key:string,value:string>>",
    "captures": _CAPTURE_SCHEMA,
    "redesign_captures": _CAPTURE_SCHEMA,
    "listing_snapshots": f"{SNAPSHOT_SCHEMA}, line_no bigint, {LISTING_SCHEMA}",
    "snapshot_manifest": f"{SNAPSHOT_SCHEMA}, completed_at timestamp",
    "snapshot_files": "search_id bigint, file_name string, saved_on date, content string",
    "link_files": "search_id bigint, content string",
    "recipient_files": "search_id bigint, content string",
    "pages": "page_id bigint, url string, html string",
}
