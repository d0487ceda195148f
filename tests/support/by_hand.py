"""Row-by-row reference implementations of the HTML and CSV jobs, using the standard library's parsers."""

import csv
import io
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from functools import cache
from html.parser import HTMLParser
from urllib.parse import urlencode

from flatledger.schema import (
    ADDRESS_LEVELS,
    CHANGE_COLUMNS,
    LISTING_COLUMNS,
    LISTING_HEADERS,
    SNAPSHOT_KEY,
)
from tests.support.tables import read_rows

COMPONENT = "data-sentry-component"
ELEMENT = "data-sentry-element"
PRICE_PER_M2_SELECTOR = ("aria-label", "Cena za metr kwadratowy")
PRICE_CAP_QUERY = "?priceMax=355553"
OFFER_COLUMNS = {
    "Powierzchnia": "area",
    "Liczba pokoi": "rooms",
    "Winda": "elevator",
    "Czynsz": "rent",
}
UNIT_COLUMNS = {
    "powierzchnia": "area",
    "liczba pokoi": "rooms",
    "czynsz": "rent",
    "winda": "elevator",
    "piętro": "floor",
}


class Node:
    def __init__(self, tag, attrs=(), parent=None):
        self.tag = tag
        self.attrs = dict(reversed(attrs))
        self.parent = parent
        self.children = []

    def walk(self):
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.walk()

    def tagged(self, *tags):
        return [node for node in self.walk() if node.tag in tags]

    def marked(self, name, *values):
        return [node for node in self.walk() if node.attrs.get(name) in values]

    def text(self, skip_tags=("script",)):
        visible = [
            child
            for child in self.children
            if isinstance(child, str) or child.tag not in skip_tags
        ]
        return "".join(
            child.strip() if isinstance(child, str) else child.text(skip_tags)
            for child in visible
        )

    def value(self, tag):
        next_siblings = self.parent.children[self.parent.children.index(self) + 1 :]
        return get_first_text(
            [
                node
                for node in next_siblings
                if isinstance(node, Node) and tag in (None, node.tag)
            ]
        )


class _HtmlTreeParser(HTMLParser):
    """Build a Node tree, handling only the omitted end tags that occur in the test pages."""

    def __init__(self):
        super().__init__()
        self.open = [Node("")]

    def handle_starttag(self, tag, attrs):
        if tag in (
            "p",
            "div",
            "dl",
            "ul",
            "li",
            "h1",
            "section",
            "article",
            "aside",
            "footer",
        ):
            self._close({"p"})
        if tag == "li":
            self._close({"li"}, {"ul"})
        if tag in ("dt", "dd"):
            self._close({"dt", "dd"}, {"dl"})
        node = Node(tag, attrs, self.open[-1])
        self.open[-1].children.append(node)
        if tag not in ("br", "img", "meta"):
            self.open.append(node)

    def handle_endtag(self, tag):
        self._close({tag})

    def handle_data(self, data):
        self.open[-1].children.append(data)

    def _close(self, tags, stop_tags=()):
        for depth in reversed(range(len(self.open))):
            if self.open[depth].tag in stop_tags:
                return
            if self.open[depth].tag in tags:
                del self.open[depth:]
                return


def parse_html(html):
    parser = _HtmlTreeParser()
    # Append an end tag so the parser keeps the text of a truncated <style> element, as the HTML standard does.
    parser.feed(html + "</style>")
    parser.close()
    return parser.open[0]


def get_first_text(nodes, skip_tags=("script",)):
    return nodes[0].text(skip_tags) if nodes else None


def get_first_attribute(nodes, name):
    return nodes[0].attrs.get(name) if nodes else None


def extract_facts(page, kind):
    labels = page.tagged("dt") if kind == "search" else page.marked(ELEMENT, "Item")
    return [
        (
            label.text(),
            label.value({"search": "dd", "offer": None, "unit": "div"}[kind]),
        )
        for label in labels
    ]


def get_unit_column(label):
    return next(
        (
            column
            for keyword, column in UNIT_COLUMNS.items()
            if keyword in label.lower()
        ),
        None,
    )


def build_search_url(search):
    entries = [
        entry
        for entry in search["params"] or []
        if entry and None not in entry.values()
    ]
    query = urlencode(
        [(entry["key"], entry["value"]) for entry in entries], safe="*"
    ).replace("~", "%7E")
    return search["origin"] + search["path"] + (query and f"?{query}")


def split_lines(content):
    return [line.rstrip("\n") for line in io.StringIO(content, newline=None)]


def parse_amount(price):
    match = re.fullmatch(r"([0-9]+([.,][0-9]{1,2})?)zł", "".join((price or "").split()))
    amount = match and Decimal(match[1].replace(",", ".")).quantize(Decimal("0.01"))
    return amount if match and amount < 10**12 else None


def select_columns(row, *names):
    return {name: row[name] for name in names}


def _clean_rent(value):
    return "brak informacji" if (value or "").startswith(".css") else value


def parse_offer(page):
    facts = [
        (OFFER_COLUMNS.get(label.replace(":", "")), value)
        for label, value in extract_facts(page, "offer")
    ]
    values = dict(facts)
    raw_id = get_first_text(page.marked(ELEMENT, "DetailsContainer"))
    return {
        "id": raw_id and raw_id[3:].lstrip(" "),
        "price": get_first_text(page.marked(ELEMENT, "Price")),
        "price_per_m2": get_first_text(page.marked(*PRICE_PER_M2_SELECTOR)),
        **{name: values.get(name) for name in ("area", "rooms", "elevator")},
        "rent": _clean_rent(values.get("rent")),
        "lone_rent": ("rent", None) in facts,
    }


def parse_unit(page):
    values = {
        get_unit_column(label): value for label, value in extract_facts(page, "unit")
    }
    raw_id = get_first_text(page.marked(ELEMENT, "DetailsProperty"))
    return {
        "id": raw_id and raw_id[3:],
        "price": get_first_text(page.marked("aria-label", "Cena")),
        "price_per_m2": get_first_text(page.marked(*PRICE_PER_M2_SELECTOR)),
        "address": get_first_text(page.marked(COMPONENT, "MapLink")),
        "title": get_first_text(page.marked("data-cy", "adPageAdTitle")),
        **{name: values.get(name) for name in ("area", "rooms", "elevator")},
        "rent": _clean_rent(values.get("rent")),
        "floor": values.get("floor") and values["floor"].partition("/")[0],
    }


def _to_listing(values):
    levels = dict(zip(ADDRESS_LEVELS, ([""] * 5 + values["address"].split(","))[-5:]))
    return {name: (values | levels)[name] or None for name in LISTING_COLUMNS}


def diff_snapshots(new, old):
    def normalize(rows):
        return [
            ((row["id"] or "").strip() or None, row["price"] or None, row["link"])
            for row in rows
        ]

    new, old, null_row = normalize(new), normalize(old), (None, None, None)
    common_ids = ({row[0] for row in new} & {row[0] for row in old}) - {None}
    pairs = [(n, o) for n in new for o in old if n[0] == o[0] and n[0] in common_ids]
    pairs += [(n, null_row) for n in new if n[0] not in common_ids] + [
        (null_row, o) for o in old if o[0] not in common_ids
    ]
    changes = []
    for n, o in pairs:
        if n[1] is None or n[1] != o[1]:
            change = {(True, False): "Zakończono", (False, True): "Dodano"}.get(
                (not n[1], not o[1]), "Zmiana ceny"
            )
            _, price, link = o if change == "Zakończono" else n
            changes.append(
                {"id": n[0] or o[0], "change": change, "price": price, "link": link}
            )
    return changes


def sort_in_report_order(changes):
    def sort_key(change):
        return change["feed"] != "single", [
            (change[name] is None, change[name] or "") for name in CHANGE_COLUMNS
        ]

    return sorted(changes, key=sort_key)


class ReferenceCrawl:
    """Replay each crawl run page by page. `tables` holds the expected rows, keyed by job name."""

    def __init__(self, source):
        self.tables = defaultdict(list)
        self.attempts = defaultdict(set)
        self.counting = {}
        for capture in sorted(
            read_rows(source, "captures"),
            key=lambda c: (c["fetched_at"], c["capture_id"]),
        ):
            page_key = tuple(
                select_columns(
                    capture, "search_id", "crawl_date", "kind", "url", "page_no"
                ).values()
            )
            self.attempts[page_key].add(capture["capture_id"])
            if capture["html"] is not None:
                self.counting[page_key] = capture
        self.trees = {
            page_key: parse_html(capture["html"])
            for page_key, capture in self.counting.items()
        }
        self.page_numbers = defaultdict(list)
        for (search_id, day, kind, url, page_no), tree in sorted(
            self.trees.items(), key=lambda item: item[0]
        ):
            self.page_numbers[search_id, day, kind, url].append(page_no)
            if page_no == 1 and kind in ("offer", "unit"):
                details = parse_offer(tree) if kind == "offer" else parse_unit(tree)
                self.run = search_id, day
                self._emit(f"{kind}_details", link=url, **details)

        self.built, self.stock = {}, {}
        searches = {
            search["search_id"]: search for search in read_rows(source, "searches")
        }
        file_links = {
            file["search_id"]: split_lines(file["content"])
            for file in read_rows(source, "link_files")
        }
        for self.run in sorted(
            {page_key[:2] for page_key in self.attempts if page_key[0] in searches}
        ):
            self.search = searches[self.run[0]]
            self.needed = set()
            self.n_errors = Counter()
            result_pages = self._result_pages()
            self._single(result_pages)
            self._multi(self._links(file_links.get(self.run[0], []), result_pages))
            self._refetch()

    def _emit(self, table, **row):
        self.tables[table].append(
            {"search_id": self.run[0], "crawl_date": self.run[1], **row}
        )

    def _reject(self, feed, link, reason):
        self.n_errors[feed] += 1
        self._emit("crawl_rejects", feed=feed, link=link, reason=reason)

    def _open(self, kind, url):
        self.needed.add((kind, url, 1))
        return self.trees.get((*self.run, kind, url, 1))

    def _link(self, anchors):
        href = get_first_attribute(anchors, "href")
        return None if href is None else self.search["origin"] + href

    def _summarize(self, feed, n_listings, n_repeats):
        counts = {
            "n_listings": n_listings,
            "n_errors": self.n_errors[feed],
            "n_repeats": n_repeats,
        }
        total = sum(counts.values())
        self._emit(
            "run_summary",
            feed=feed,
            **counts,
            error_share=counts["n_errors"] / total if total else None,
        )

    def _result_pages(self):
        url = build_search_url(self.search)
        first_page = self._open("search", f"{url}/1")
        counter = first_page and get_first_text(
            first_page.marked(COMPONENT, "ItemsCounter")
        )
        tokens = (counter or "")[2:].split(" ")
        page_size, total = (
            int(token) if re.fullmatch("[0-9]{1,9}", token) else None
            for token in (tokens[0], tokens[-1])
        )
        plan = {
            "total": total,
            "n_pages": (
                -(-total // page_size) if page_size and total is not None else None
            ),
        }
        pages = {}
        self._emit("result_counters", counter=counter, page_size=page_size, **plan)
        if plan["n_pages"] is None:
            self._reject("single", f"{url}/1", "bad_counter")
            return {}
        self.built[self.run[0], "single", self.run[1]] = []
        for page_no in range(1, plan["n_pages"] + 1):
            page_url = f"{url}/&page={page_no}"
            page = self._open("search", page_url)
            plan_row = {
                "result_page": page_no,
                "url": page_url,
                "page_size": page_size,
                **plan,
            }
            self._emit("search_page_plan", **plan_row, captured=bool(page))
            if page:
                pages[page_no] = page
            else:
                self._reject("single", page_url, "no_result_page")
        if total:
            cards = [
                card
                for page in pages.values()
                for card in page.marked(COMPONENT, "AdvertCard")
            ]
            n_investments = sum(
                len(page.marked(COMPONENT, "CombinedInvestmentCard"))
                for page in pages.values()
            )
            links = {
                self._link(card.marked("data-cy", "listing-item-link"))
                for card in cards
            } - {None}
            counts = {
                "n_advert_cards": len(cards),
                "n_investment_cards": n_investments,
                "n_distinct_links": len(links),
            }
            coverage = (len(cards) + n_investments) / total
            self._emit(
                "crawl_coverage",
                **plan,
                n_captured=len(pages),
                **counts,
                coverage=coverage,
            )
        return pages

    def _single(self, result_pages):
        listings_by_id, n_repeats = {}, 0
        for page_no, page in result_pages.items():
            for pos, node in enumerate(page.marked(COMPONENT, "AdvertCard"), 1):
                floors = [
                    value
                    for label, value in extract_facts(node, "search")
                    if "Piętro" in label and value is not None
                ]
                card = {
                    "title": get_first_text(
                        node.marked("data-cy", "listing-item-title")
                    ),
                    "address": get_first_text(node.marked(COMPONENT, "Address")),
                    "link": self._link(node.marked("data-cy", "listing-item-link")),
                    "floor": floors[-1] if floors else None,
                }
                self._emit("advert_cards", result_page=page_no, pos=pos, **card)
                if card["address"] is None or card["link"] is None:
                    self._reject(
                        "single",
                        card["link"],
                        "no_address" if card["address"] is None else "no_href",
                    )
                elif not (offer_page := self._open("offer", card["link"])):
                    self._reject("single", card["link"], "no_page")
                elif (offer := parse_offer(offer_page))["lone_rent"] or offer[
                    "id"
                ] is None:
                    self._reject(
                        "single",
                        card["link"],
                        "lone_rent" if offer["lone_rent"] else "no_id",
                    )
                else:
                    n_repeats += offer["id"] in listings_by_id
                    listings_by_id.setdefault(offer["id"], _to_listing(card | offer))
        for line_no, listing in enumerate(listings_by_id.values(), 1):
            self._emit("single_snapshot", line_no=line_no, **listing)
            self.built[self.run[0], "single", self.run[1]].append(listing)
        self._summarize("single", len(listings_by_id), n_repeats)

    def _links(self, file_links, result_pages):
        source_by_url = dict.fromkeys(filter(None, file_links), "file")
        for page in result_pages.values():
            for card in page.marked(COMPONENT, "CombinedInvestmentCard"):
                if link := self._link(card.marked("data-cy", "listing-item-link")):
                    source_by_url.setdefault(link, "found")
        for pos, (url, source) in enumerate(source_by_url.items(), 1):
            self._emit("investment_link_list", pos=pos, url=url, source=source)
            self._emit("investment_urls", investment_url=url, url=url + PRICE_CAP_QUERY)
        return list(source_by_url)

    def _unit_links(self, investments):
        investments_by_link = defaultdict(list)
        for investment in investments:
            url, reached = investment + PRICE_CAP_QUERY, True
            self.needed.add(("investment", url, 1))
            if not self.page_numbers[*self.run, "investment", url]:
                self._reject("multi", investment, "no_investment_page")
            for page_no in self.page_numbers[*self.run, "investment", url]:
                page = self.trees[*self.run, "investment", url, page_no]
                anchors = page.marked(ELEMENT, "StyledAnchor", "Link")
                next_buttons = [
                    node
                    for node in page.marked("aria-label", "Go to next Page")
                    if node.tag == "li"
                ]
                is_last = (
                    not next_buttons
                    or get_first_attribute(next_buttons, "aria-disabled") == "true"
                )
                paging_state = {
                    "is_last": is_last,
                    "reached": reached,
                    "n_anchors": len(anchors),
                }
                self._emit(
                    "investment_paging",
                    investment_url=investment,
                    page_no=page_no,
                    **paging_state,
                )
                for anchor in anchors if reached else []:
                    investments_by_link[self._link([anchor])].append(investment)
                if reached := reached and not is_last:
                    self.needed.add(("investment", url, page_no + 1))
        return investments_by_link

    def _multi(self, investments):
        listings = []
        units_by_investment = {investment: [] for investment in investments}
        for link, investment_urls in self._unit_links(investments).items():
            self._emit(
                "unit_links",
                link=link,
                investment_url=min(investment_urls),
                n_anchors=len(investment_urls),
            )
            page = link and self._open("unit", link)
            if not page:
                self._reject("multi", link, "no_page" if link else "no_href")
                continue
            unit = parse_unit(page)
            if missing_fields := [
                name
                for name in ("id", "price", "price_per_m2", "address", "title")
                if unit[name] is None
            ]:
                self._reject("multi", link, f"no_{missing_fields[0]}")
                continue
            listings.append(_to_listing(unit | {"link": link}))
            self._emit("multi_snapshot", **listings[-1])
            if unit["id"].strip():
                units_by_investment[min(investment_urls)].append(unit)
        self.built[self.run[0], "multi", self.run[1]] = listings
        self._summarize("multi", len(listings), 0)
        self._turnover(units_by_investment)

    def _turnover(self, units_by_investment):
        previous_ids = self.stock.get(self.run[0], {})
        current_ids = self.stock[self.run[0]] = {
            url: {unit["id"].strip() for unit in units}
            for url, units in units_by_investment.items()
        }
        for url, units in units_by_investment.items():
            prices = [
                amount
                for unit in units
                if (amount := parse_amount(unit["price"])) is not None
            ]
            self._emit(
                "investment_turnover",
                investment_url=url,
                n_units=len(current_ids[url]),
                min_price=min(prices, default=None),
                max_price=max(prices, default=None),
                n_new=(
                    len(current_ids[url] - previous_ids[url])
                    if url in previous_ids
                    else None
                ),
                n_gone=(
                    len(previous_ids[url] - current_ids[url])
                    if url in previous_ids
                    else None
                ),
            )

    def _refetch(self):
        for kind, url, page_no in self.needed:
            page_key = (*self.run, kind, url, page_no)
            n_attempts = len(self.attempts.get(page_key, ()))
            capture = self.counting.get(page_key)
            if not capture or capture["http_status"] != 200:
                reason = (
                    "bad_status"
                    if capture
                    else "no_answer" if n_attempts else "never_fetched"
                )
                self._emit(
                    "refetch_queue",
                    kind=kind,
                    url=url,
                    page_no=page_no,
                    reason=reason,
                    n_attempts=n_attempts,
                )


crawl = cache(ReferenceCrawl)


def read_complete_snapshots(source):
    """Return the rows of each complete snapshot in line order, keyed by (search_id, feed, snapshot_date)."""
    snapshots = {
        (m["search_id"], m["feed"], m["snapshot_date"]): []
        for m in read_rows(source, "snapshot_manifest")
    }
    for row in sorted(
        read_rows(source, "listing_snapshots"), key=lambda row: row["line_no"]
    ):
        snapshots.get((row["search_id"], row["feed"], row["snapshot_date"]), []).append(
            row
        )
    return snapshots


def get_previous_snapshot_date(snapshots, search_id, feed, day):
    return max(
        (key[2] for key in snapshots if key[:2] == (search_id, feed) and key[2] < day),
        default=None,
    )


def weekly_run(source):
    snapshots = read_complete_snapshots(source) | crawl(source).built
    changes = []
    for search_id, feed, day in crawl(source).built:
        if previous_date := get_previous_snapshot_date(snapshots, search_id, feed, day):
            comparison_key = {
                "search_id": search_id,
                "feed": feed,
                "snapshot_date": day,
                "previous_date": previous_date,
            }
            new, old = (
                snapshots[search_id, feed, day],
                snapshots[search_id, feed, previous_date],
            )
            changes += [comparison_key | change for change in diff_snapshots(new, old)]
    return changes


def audit_endings(source):
    ended_links = defaultdict(set)
    reference_crawl = crawl(source)
    for change in weekly_run(source):
        if change["change"] == "Zakończono" and change["id"] is not None:
            ended_links[
                change["search_id"],
                change["feed"],
                change["snapshot_date"],
                change["id"],
            ].add(change["link"])
    listed_keys = {
        (*key, (row["id"] or "").strip())
        for key, rows in reference_crawl.built.items()
        for row in rows
    }

    def classify_cause(search_id, feed, day, advert_id, link):
        rejects, queue = (
            [
                row
                for row in reference_crawl.tables[name]
                if (row["search_id"], row["crawl_date"]) == (search_id, day)
            ]
            for name in ("crawl_rejects", "refetch_queue")
        )
        rejected_links = {
            row["link"].split("?")[0]
            for row in rejects
            if row["feed"] == feed and row["link"] is not None
        }
        conditions = {
            "still_listed": (search_id, feed, day, advert_id) in listed_keys,
            "rejected": link is not None and link.split("?")[0] in rejected_links,
            "seen_elsewhere": any(
                listed_key[2:] == (day, advert_id) for listed_key in listed_keys
            ),
            "crawl_gap": any(
                row["kind"] in ("search", feed == "multi" and "investment")
                for row in queue
            ),
        }
        return next(filter(conditions.get, conditions), "gone")

    rows = [
        (*key, min(links - {None}, default=None)) for key, links in ended_links.items()
    ]
    return [
        dict(zip([*SNAPSHOT_KEY, "id", "link", "cause"], [*row, classify_cause(*row)]))
        for row in rows
    ]


def publish_snapshots(source):
    snapshots = read_complete_snapshots(source) | crawl(source).built
    summary = []
    n_newer = Counter()
    for key in sorted(snapshots, reverse=True):
        summary.append(
            {
                **dict(zip(["search_id", "feed", "snapshot_date"], key)),
                "source": "crawl" if key in crawl(source).built else "stored",
                "role": ["new", "old", "archive"][min(n_newer[key[:2]], 2)],
                "n_rows": len(snapshots[key]),
                "n_priced": sum(bool(row["price"]) for row in snapshots[key]),
            }
        )
        n_newer[key[:2]] += 1
    return summary


def early_change_stream(source):
    snapshots = read_complete_snapshots(source)
    alerts = []
    get_baseline_date = cache(
        lambda search_id, day: get_previous_snapshot_date(
            snapshots, search_id, "single", day
        )
    )
    for offer in crawl(source).tables["offer_details"]:
        advert_id, previous_date = (offer["id"] or "").strip(), get_baseline_date(
            offer["search_id"], offer["crawl_date"]
        )
        if advert_id and offer["price"] and previous_date:
            baseline = snapshots[offer["search_id"], "single", previous_date]
            rows = [row for row in baseline if (row["id"] or "").strip() == advert_id]
            old_price = rows and rows[0]["price"] or None
            if old_price != offer["price"]:
                change = {
                    "id": advert_id,
                    "change": "Zmiana ceny" if old_price else "Dodano",
                    "old_price": old_price,
                }
                alerts.append(
                    select_columns(offer, "search_id", "crawl_date", "link", "price")
                    | change
                )
    return alerts


def _iter_facts(source):
    for page_key, capture in crawl(source).counting.items():
        if capture["kind"] != "investment":
            for pos, (label, value) in enumerate(
                extract_facts(crawl(source).trees[page_key], capture["kind"]), 1
            ):
                yield capture | {"pos": pos, "label": label, "value": value}


def label_value_pairs(source):
    return [
        select_columns(fact, "capture_id", "pos", "kind", "label", "value")
        for fact in _iter_facts(source)
    ]


def label_census(source):
    facts_by_label = defaultdict(list)
    for fact in _iter_facts(source):
        if fact["kind"] != "search":
            label = (
                fact["label"].replace(":", "")
                if fact["kind"] == "offer"
                else fact["label"].lower()
            )
            facts_by_label[fact["crawl_date"], fact["kind"], label].append(fact)
    return [
        {
            "crawl_date": day,
            "kind": kind,
            "label": label,
            "feeds_column": (
                OFFER_COLUMNS.get(label) if kind == "offer" else get_unit_column(label)
            ),
            "n_pairs": len(facts),
            "n_pages": len({fact["capture_id"] for fact in facts}),
            "n_null_values": sum(fact["value"] is None for fact in facts),
            "n_distinct_values": len({fact["value"] for fact in facts} - {None}),
        }
        for (day, kind, label), facts in facts_by_label.items()
    ]


def selector_health(source):
    shared_selectors = {
        "price_per_m2": PRICE_PER_M2_SELECTOR,
        "label": (ELEMENT, "Item"),
    }
    selectors = {
        "search": {
            "counter": (COMPONENT, "ItemsCounter"),
            "advert_card": (COMPONENT, "AdvertCard"),
            "investment_card": (COMPONENT, "CombinedInvestmentCard"),
            "card_link": ("data-cy", "listing-item-link"),
            "card_title": ("data-cy", "listing-item-title"),
            "card_address": (COMPONENT, "Address"),
        },
        "offer": {
            "id": (ELEMENT, "DetailsContainer"),
            "price": (ELEMENT, "Price"),
            **shared_selectors,
        },
        "investment": {
            "unit_anchor": (ELEMENT, "StyledAnchor", "Link"),
            "next_button": ("aria-label", "Go to next Page"),
        },
        "unit": {
            "id": (ELEMENT, "DetailsProperty"),
            "price": ("aria-label", "Cena"),
            "address": (COMPONENT, "MapLink"),
            "title": ("data-cy", "adPageAdTitle"),
            **shared_selectors,
        },
    }
    match_counts = defaultdict(list)
    rows = []
    previous_shares = {}
    for page_key, capture in crawl(source).counting.items():
        for selector_name, selector in (
            selectors[capture["kind"]].items() if capture["http_status"] == 200 else []
        ):
            matches = crawl(source).trees[page_key].marked(*selector)
            match_counts[capture["crawl_date"], capture["kind"], selector_name].append(
                len(matches)
            )
    for (day, kind, selector_name), counts in sorted(match_counts.items()):
        totals = {
            "n_pages": len(counts),
            "n_matched": sum(map(bool, counts)),
            "n_elements": sum(counts),
        }
        shares = {
            "share": totals["n_matched"] / len(counts),
            "previous_share": previous_shares.get((kind, selector_name)),
        }
        rows.append(
            {"crawl_date": day, "kind": kind, "mark": selector_name, **totals, **shares}
        )
        previous_shares[kind, selector_name] = shares["share"]
    return rows


def _parse_web_pages(source):
    return [
        (page["page_id"], page["url"], parse_html(page["html"] or ""))
        for page in read_rows(source, "pages")
    ]


def page_first_fields(source):
    skip_tags = ("script", "style")
    return [
        {
            "page_id": page_id,
            "title": get_first_text(tree.tagged("title"), skip_tags),
            "heading": get_first_text(tree.tagged("h1"), skip_tags),
            "ad_text": get_first_text(tree.marked("class", "ad"), skip_tags),
            "lang": get_first_attribute(tree.tagged("html"), "lang"),
            "first_href": get_first_attribute(tree.tagged("a"), "href"),
        }
        for page_id, _, tree in _parse_web_pages(source)
    ]


def page_element_texts(source):
    return [
        {
            "page_id": page_id,
            "pos": pos,
            "tag": node.tag,
            "text": node.text(("script", "style")),
        }
        for page_id, _, tree in _parse_web_pages(source)
        for pos, node in enumerate(tree.tagged("h1", "p", "li"), 1)
    ]


def page_link_targets(source):
    page_ids_by_link = defaultdict(list)
    for page_id, url, tree in _parse_web_pages(source):
        scheme, separator, rest = (url or "").partition("://")
        for anchor in tree.tagged("a"):
            if separator and "href" in anchor.attrs:
                page_ids_by_link[
                    scheme
                    + separator
                    + re.split("[/?#]", rest)[0]
                    + anchor.attrs["href"]
                ].append(page_id)
    return [
        {
            "link": link,
            "n_anchors": len(page_ids),
            "n_pages": len(set(page_ids)),
            "first_page_id": min(page_ids),
        }
        for link, page_ids in page_ids_by_link.items()
    ]


def parse_csv_records(content):
    """Return the records after the header, with None for each malformed one. Return None if the header is invalid."""
    # csv.reader silently accepts an unterminated quote. Detect it with a sentinel line, which the open field absorbs.
    text = content.removeprefix("\N{BYTE ORDER MARK}") + "\nlast line"
    records = [record for record in csv.reader(io.StringIO(text, newline="")) if record]
    records = records[:-1] if records[-1] == ["last line"] else [*records[:-1], []]
    if records[:1] != [list(LISTING_HEADERS.values())]:
        return None
    return [
        (
            {name: cell or None for name, cell in zip(LISTING_COLUMNS, record)}
            if len(record) == 15
            else None
        )
        for record in records[1:]
    ]


def _folders(source):
    folders = defaultdict(dict)
    for file in read_rows(source, "snapshot_files"):
        folders[file["search_id"]][file["file_name"]] = parse_csv_records(
            file["content"]
        )
    return folders


def import_snapshot_csv(source):
    return [
        {
            **select_columns(file, "search_id", "file_name", "saved_on"),
            "record_no": record_no,
            **record,
        }
        for file in read_rows(source, "snapshot_files")
        for record_no, record in enumerate(parse_csv_records(file["content"]) or [], 1)
        if record
    ]


def publish_snapshot_files(source):
    parsed_files = {
        (file["search_id"], file["file_name"]): (file["saved_on"], records)
        for file in read_rows(source, "snapshot_files")
        if (records := parse_csv_records(file["content"])) is not None
    }
    rows = []
    for (search_id, name), (day, records) in parsed_files.items():
        if name_match := re.fullmatch(r"(single|multi)(_old)?\.csv", name):
            new_day, _ = parsed_files.get(
                (search_id, f"{name_match[1]}.csv"), (date.max, None)
            )
            day = new_day - timedelta(7) if name_match[2] and day >= new_day else day
            snapshot_key = {
                "search_id": search_id,
                "feed": name_match[1],
                "snapshot_date": day,
            }
            rows.append(
                snapshot_key
                | {"file_name": name, "n_rows": len(records) - records.count(None)}
            )
    return rows


def snapshot_file_audit(source):
    rows = []
    for search_id, folder in _folders(source).items():
        for name in ("single.csv", "single_old.csv", "multi.csv", "multi_old.csv"):
            records = folder.get(name) or []
            valid_records = list(filter(None, records))
            conditions = {
                "absent": name not in folder,
                "refused": folder.get(name) is None,
                "header_only": not records,
            }
            conditions |= {"damaged": None in records, "ok": True}
            rows.append(
                {
                    "search_id": search_id,
                    "file_name": name,
                    "status": next(
                        status for status, applies in conditions.items() if applies
                    ),
                    "n_accepted": len(valid_records),
                    "n_quarantined": records.count(None),
                    "n_blank_ids": sum(
                        not (record["id"] or "").strip() for record in valid_records
                    ),
                    "n_missing_prices": sum(
                        record["price"] is None for record in valid_records
                    ),
                }
            )
    return rows


def compare_snapshot_files(source):
    rows = []
    for search_id, folder in _folders(source).items():
        changes = []
        for feed in ("single", "multi"):
            new = folder.get(f"{feed}.csv")
            old = folder.get(f"{feed}_old.csv")
            if new is not None and old is not None:
                feed_changes = diff_snapshots(filter(None, new), filter(None, old))
                changes += [
                    {"search_id": search_id, "feed": feed, **change}
                    for change in feed_changes
                ]
        rows += [
            {"pos": pos, **change}
            for pos, change in enumerate(sort_in_report_order(changes), 1)
        ]
    return rows
