"""Reconstruct a crawl from its captured pages by joining on run and URL.

    counter page -> result pages -> advert cards -> offer pages                    -> single snapshot
                                 -> investments  -> investment pages -> unit pages -> multi snapshot

A run is one search on one crawl date. The functions implement individual stages; `Crawl` chains them together.
"""

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    element_at,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode,
    split,
    struct,
    try_add,
    try_divide,
    when,
)

from flatledger.functions.labels import card_floor
from flatledger.functions.text import drop_leading, lines, null_if_empty
from flatledger.functions.urls import query_string, resolve_link, with_price_cap
from flatledger.functions.values import split_address, parse_integer
from flatledger.operators.extract import small_splits, explode_structs
from flatledger.operators.pages import offer_details, pages_by_url, unit_details
from flatledger.operators.skew import (
    first_per_key,
    join_lookup,
    add_group_row_number,
    repeat_rows,
)
from flatledger.portal import DEFAULT_PORTAL, Portal
from flatledger.schema import (
    LISTING_COLUMNS,
    MULTI,
    PAGE_KEY,
    RUN_KEY,
    SINGLE,
    SNAPSHOT_KEY,
)
from flatledger.scratch import (
    Measured,
    materialize,
    materialize_by,
    materialize_with_stats,
    materialize_with_dates,
)

# The page parts that must be parsed for each feed; see `page_fields`.
SINGLE_PARTS = ["search", "cards", "offer"]
MULTI_PARTS = ["search", "investment", "unit"]
ALL_PARTS = [*SINGLE_PARTS, *MULTI_PARTS]


def search_urls(searches: DataFrame, portal: Portal) -> DataFrame:
    """Return each search's `origin`, `url` and `counter_url` (the page that shows the result count)."""
    urls = searches.select(
        "search_id",
        "origin",
        concat("origin", "path", query_string("params")).alias("url"),
    )
    return urls.withColumn("counter_url", concat("url", lit(portal.counter_suffix)))


def parse_result_counter(runs: DataFrame) -> DataFrame:
    """Parse `page_size`, `total` and `n_pages` from a `counter` such as `1-36 ogłoszeń z 217`.

    `n_pages` is null unless both numbers can be parsed and the page size is positive.
    """
    tokens = split(drop_leading("counter", len("1-")), " ")
    parsed = runs.withColumns(
        {
            "page_size": parse_integer(element_at(tokens, 1), 9),
            "total": parse_integer(element_at(tokens, -1), 9),
        }
    )
    return parsed.withColumn(
        "n_pages", ceil(try_divide("total", "page_size")).cast("int")
    )


def plan_result_pages(
    counters: DataFrame, most_pages: int, portal: Portal
) -> DataFrame:
    """Generate one row per `result_page` from 1 to `n_pages`, with that page's `url`."""
    planned = repeat_rows(counters, "n_pages", "result_page", most_pages)
    url = concat(
        "url", lit(portal.result_page_suffix), col("result_page").cast("string")
    )
    return planned.withColumns(
        {"result_page": col("result_page").cast("int"), "url": url}
    )


def advert_cards(result_pages: DataFrame) -> DataFrame:
    """Explode result pages into one row per card, including duplicate and invalid cards."""
    cards = explode_structs(
        result_pages.select(*RUN_KEY, "origin", "result_page", "cards"), "cards"
    )
    link = resolve_link("origin", "href").alias("link")
    floor = card_floor(col("facts")).alias("floor")
    return cards.select(*RUN_KEY, "result_page", "pos", "title", "address", link, floor)


def validate_cards(cards: DataFrame, offers: DataFrame) -> DataFrame:
    """Join each card to its offer's fields and add a reject `reason`, which is null for valid cards."""
    offers = offers.withColumn("has_page", lit(True))
    joined = join_lookup(
        cards, offers, [*RUN_KEY, "link"], ["result_page", "pos"], "left"
    )
    reason = _first_reject_reason(
        no_address=isnull("address"),
        no_href=isnull("link"),
        no_page=isnull("has_page"),
        lone_rent=col("lone_rent"),
        no_id=isnull("id"),
    )
    return joined.withColumn("reason", reason).drop("has_page", "lone_rent")


def deduplicate_cards(valid_cards: DataFrame) -> DataFrame:
    """Keep the first occurrence of each advert in a run, by result page and position."""
    return first_per_key(valid_cards, [*RUN_KEY, "id"], ["result_page", "pos"])


def parse_pinned_links(link_files: DataFrame) -> DataFrame:
    """Return the non-empty lines of each link file as `url`, unstripped, with their `pos` in the file."""
    keys = [name for name in RUN_KEY if name in link_files.columns]
    return link_files.select(
        *keys, posexplode(lines("content")).alias("pos", "url")
    ).filter(col("url") != "")


def extract_investment_links(result_pages: DataFrame) -> DataFrame:
    """Return the resolved `url` of each investment card that has an href."""
    cards = explode_structs(
        result_pages.select(*RUN_KEY, "origin", "result_page", "investments"),
        "investments",
    )
    return (
        cards.dropna(subset="href")
        .withColumn("url", resolve_link("origin", "href"))
        .drop("href")
    )


def merge_links(pinned: DataFrame, discovered: DataFrame) -> DataFrame:
    """Union and deduplicate each run's URLs, keeping the earliest `place`. Pinned links sort first, as page 0."""
    combined = pinned.withColumn("result_page", lit(0)).unionByName(discovered)
    links = combined.groupBy(*RUN_KEY, "origin", "url").agg(
        F.min(struct("result_page", "pos")).alias("place")
    )
    return links.withColumn(
        "source", when(col("place.result_page") == 0, "file").otherwise("found")
    )


def investment_urls(links: DataFrame, portal: Portal) -> DataFrame:
    """Return each link as `investment_url`, with the `url` under which its pages are captured."""
    url = with_price_cap("url", portal.investment_price_cap).alias("url")
    return links.select(*RUN_KEY, "origin", col("url").alias("investment_url"), url)


def paginate_investments(
    links: DataFrame, pages: DataFrame, portal: Portal
) -> DataFrame:
    """Return the linked investments' pages, marked `reached` up to and including the first `is_last` page."""
    next_button = col("investment.next_button")
    is_last = next_button.isNull() | next_button.disabled.eqNullSafe("true")
    captured = pages.filter(col("kind") == "investment").select(
        *RUN_KEY, "url", "page_no", is_last.alias("is_last"), "investment.hrefs"
    )
    last_pages = (
        captured.filter("is_last")
        .groupBy(*RUN_KEY, "url")
        .agg(F.min("page_no").alias("last_page"))
    )
    investments = investment_urls(links, portal).join(
        last_pages, [*RUN_KEY, "url"], "left"
    )
    joined = join_lookup(captured, investments, [*RUN_KEY, "url"], ["page_no"])
    return joined.withColumn(
        "reached", isnull("last_page") | (col("page_no") <= col("last_page"))
    )


def unit_links(investment_pages: DataFrame) -> DataFrame:
    """Return each run's distinct links on `reached` pages. Anchors without an href share one row with a null link."""
    anchors = investment_pages.filter("reached").withColumn("href", explode("hrefs"))
    return anchors.groupBy(*RUN_KEY, resolve_link("origin", "href").alias("link")).agg(
        F.min("investment_url").alias("investment_url"), count("*").alias("n_anchors")
    )


def validate_units(links: DataFrame, units: DataFrame) -> DataFrame:
    """Join each unit link to its page's fields and add a reject `reason`, which is null for valid units."""
    joined = links.join(
        units.withColumn("has_page", lit(True)), [*RUN_KEY, "link"], "left"
    )
    null_checks = {
        f"no_{name}": isnull(name)
        for name in ("id", "price", "price_per_m2", "address", "title")
    }
    reason = _first_reject_reason(
        no_href=isnull("link"), no_page=isnull("has_page"), **null_checks
    )
    return joined.withColumn("reason", reason).drop("has_page")


def assemble_listings(valid_df: DataFrame, keys: list[str]) -> DataFrame:
    """Select `keys` and the listing columns, splitting the address into levels and converting empty values to null."""
    with_address_parts = valid_df.withColumns(split_address("address"))
    return with_address_parts.select(
        *keys, *(null_if_empty(name).alias(name) for name in LISTING_COLUMNS)
    )


def _first_reject_reason(**conditions: Column) -> Column:
    return coalesce(
        *(when(condition, reason) for reason, condition in conditions.items())
    )


def _select_rejects(rows: DataFrame, feed: str, link: str, reason: Column) -> DataFrame:
    labelled = rows.select(
        *RUN_KEY,
        lit(feed).alias("feed"),
        col(link).alias("link"),
        reason.alias("reason"),
    )
    return labelled.dropna(subset="reason")


class Crawl:
    """The crawl stages for a set of runs. Stages are evaluated lazily, and shared ones are computed only once.

    Runs of unknown searches are dropped; the `runs` attribute holds the rest, with their URLs and counters.
    `pages` holds the effective captures, parsed for at least the parts that the requested stages read. `link_files`
    pins investments to a search or, if it has a crawl date, to one run; only the multi feed needs it.
    Set `is_stored` if the pages are read directly from files and so do not need to be materialized.
    """

    def __init__(
        self,
        runs: DataFrame,
        searches: DataFrame,
        pages: DataFrame,
        link_files: DataFrame | None = None,
        portal: Portal = DEFAULT_PORTAL,
        is_stored: bool = False,
    ):
        with small_splits(pages.sparkSession):
            self.pages = pages if is_stored else materialize_by(pages, "kind")
        self.link_files = link_files
        self.portal = portal

        known_runs = (
            runs.select(*RUN_KEY)
            .distinct()
            .join(search_urls(searches, portal), "search_id")
        )
        counters = pages_by_url(self.pages, "search", "counter_url").select(
            *RUN_KEY, "counter_url", "counter"
        )
        parsed_runs = parse_result_counter(
            known_runs.join(counters, [*RUN_KEY, "counter_url"], "left")
        )
        self._runs, self.dates = materialize_with_dates(
            parsed_runs, "crawl_date", most_pages=F.max("n_pages")
        )
        self.runs, self._most_pages = (
            self._runs.rows,
            self._runs.metrics["most_pages"] or 0,
        )

    @property
    def runs_with_counter(self) -> DataFrame:
        """Runs that produce a single-feed snapshot. Without a valid counter, a run's adverts are unknown."""
        return self.runs.dropna(subset="n_pages")

    @property
    def runs_without_counter(self) -> DataFrame:
        return self.runs.filter(isnull("n_pages"))

    @cached_property
    def result_pages(self) -> DataFrame:
        """The planned result pages, with the cards of those that were `captured`."""
        planned = plan_result_pages(
            self.runs.drop("counter_url", "counter"), self._most_pages, self.portal
        )
        joined = planned.join(
            pages_by_url(self.pages, "search").drop("counter"),
            [*RUN_KEY, "url"],
            "left",
        )
        return materialize(joined.withColumn("captured", isnotnull("investments")))

    @property
    def cards(self) -> DataFrame:
        return advert_cards(self.result_pages)

    @cached_property
    def _checked_cards(self) -> Measured:
        return materialize_with_stats(
            validate_cards(self.cards, offer_details(self.pages))
        )

    @property
    def checked_cards(self) -> DataFrame:
        return self._checked_cards.rows

    @cached_property
    def single_listings(self) -> DataFrame:
        """Single-feed listings, with `line_no` assigned in display order."""
        deduplicated = self._checked_cards.narrowed(
            deduplicate_cards(self.checked_cards.filter(isnull("reason")))
        )
        return assemble_listings(
            add_group_row_number(
                deduplicated, RUN_KEY, ["result_page", "pos"], "line_no"
            ),
            [*RUN_KEY, "line_no"],
        )

    @property
    def counter_rejects(self) -> DataFrame:
        return _select_rejects(
            self.runs, SINGLE, "counter_url", when(isnull("n_pages"), "bad_counter")
        )

    @property
    def single_rejects(self) -> DataFrame:
        """Rejects for unparseable counters, missing result pages and invalid cards."""
        page_rejects = _select_rejects(
            self.result_pages, SINGLE, "url", when(~col("captured"), "no_result_page")
        )
        card_rejects = _select_rejects(
            self.checked_cards, SINGLE, "link", col("reason")
        )
        return self.counter_rejects.unionByName(page_rejects).unionByName(card_rejects)

    @cached_property
    def _investments(self) -> Measured:
        links = parse_pinned_links(self.link_files)
        pinned = self.runs.select(*RUN_KEY, "origin").join(
            links, [name for name in RUN_KEY if name in links.columns]
        )
        return materialize_with_stats(
            merge_links(pinned, extract_investment_links(self.result_pages))
        )

    @property
    def investments(self) -> DataFrame:
        """Each run's investments, whether pinned to its search or discovered on its result pages."""
        return self._investments.rows

    @cached_property
    def link_list(self) -> DataFrame:
        """Investment links with their `pos` within each run."""
        return add_group_row_number(
            self._investments, RUN_KEY, ["place"], "pos"
        ).select(*RUN_KEY, "pos", "url", "source")

    @cached_property
    def paging(self) -> DataFrame:
        return paginate_investments(self.investments, self.pages, self.portal)

    @property
    def unit_links(self) -> DataFrame:
        return unit_links(self.paging)

    @cached_property
    def _checked_units(self) -> Measured:
        return materialize_with_stats(
            validate_units(self.unit_links, unit_details(self.pages))
        )

    @property
    def checked_units(self) -> DataFrame:
        return self._checked_units.rows

    @property
    def multi_listings(self) -> DataFrame:
        """Multi-feed listings: one row per valid unit link, not deduplicated by id."""
        return assemble_listings(self.checked_units.filter(isnull("reason")), RUN_KEY)

    @cached_property
    def numbered_multi_listings(self) -> DataFrame:
        """Multi-feed listings with `line_no`. Units have no natural order, so files and the store sort them by link."""
        return add_group_row_number(
            self._checked_units.narrowed(self.multi_listings),
            RUN_KEY,
            ["link"],
            "line_no",
        )

    @property
    def multi_rejects(self) -> DataFrame:
        """Rejects for investments with no captured pages and for invalid units."""
        captured_urls = self.paging.select(
            *RUN_KEY, col("investment_url").alias("url")
        ).distinct()
        uncaptured = self.investments.join(
            captured_urls, [*RUN_KEY, "url"], "left_anti"
        )
        unit_rejects = _select_rejects(self.checked_units, MULTI, "link", col("reason"))
        return _select_rejects(
            uncaptured, MULTI, "url", lit("no_investment_page")
        ).unionByName(unit_rejects)

    @property
    def rejects(self) -> DataFrame:
        return self.single_rejects.unionByName(self.multi_rejects)

    @property
    def snapshots(self) -> DataFrame:
        """Keys of the snapshots that the runs produce, including empty snapshots."""
        return _union_feeds(
            self.runs_with_counter.select(*RUN_KEY), self.runs.select(*RUN_KEY)
        )

    @property
    def failed_snapshots(self) -> DataFrame:
        """Keys of the snapshots that cannot be produced because the run has no valid counter."""
        return self.runs_without_counter.select(
            "search_id", lit(SINGLE), "crawl_date"
        ).toDF(*SNAPSHOT_KEY)

    def in_snapshots(self, rows: DataFrame, salt_columns: list[str]) -> DataFrame:
        """Filter `rows` to those that belong to one of `snapshots`."""
        return join_lookup(
            rows,
            self._runs.narrowed(self.snapshots),
            SNAPSHOT_KEY,
            salt_columns,
            "left_semi",
        )

    @property
    def snapshot_rows(self) -> DataFrame:
        """Listings from both feeds, in the snapshot store's schema."""
        return _union_feeds(self.single_listings, self.numbered_multi_listings)

    @property
    def needed_pages(self) -> DataFrame:
        """Distinct keys of the pages that the crawl requires, based on the pages captured so far."""
        page_one = lit(1)
        page_specs = [
            (self.runs, "search", "counter_url", page_one),
            (self.result_pages, "search", "url", page_one),
            (self.cards.dropna(subset="address"), "offer", "link", page_one),
            (
                investment_urls(self.investments, self.portal),
                "investment",
                "url",
                page_one,
            ),
            (
                self.paging.filter("reached and not is_last"),
                "investment",
                "url",
                try_add("page_no", page_one),
            ),
            (self.unit_links, "unit", "link", page_one),
        ]
        page_dfs = [
            df.select(*RUN_KEY, lit(kind), url, page_no).toDF(*PAGE_KEY)
            for df, kind, url, page_no in page_specs
        ]
        return reduce(DataFrame.unionByName, page_dfs).dropna().distinct()


def _union_feeds(single: DataFrame, multi: DataFrame) -> DataFrame:
    combined = single.withColumn("feed", lit(SINGLE)).unionByName(
        multi.withColumn("feed", lit(MULTI))
    )
    return combined.withColumnRenamed("crawl_date", "snapshot_date")
