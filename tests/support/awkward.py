"""Generate small random tables of edge cases. All addresses, pages and malformed files are synthetic."""

import csv
import io
from itertools import count, product
from random import Random

from flatledger.schema import LISTING_HEADERS
from tests.support.by_hand import PRICE_CAP_QUERY, build_search_url
from tests.support.tables import make_utc_timestamp, week

ORIGIN = "https://flats.example"
NBSP = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"

COLUMN_VALUES = {
    "id": [*map(str, range(1, 25)), "07", " 7", f"7{NBSP}", "\t8", "", " ", None],
    "price": ["300 000 zł"] * 8
    + [
        "291 000 zł",
        "290 999,99 zł",
        "309 000 zł",
        "300 000,00 zł",
        f"300{NBSP}000{EM_SPACE}zł",
        "355 553 zł",
    ]
    + [
        "355 553,01 zł",
        "0 zł",
        "30 zł",
        "70 000 €",
        "1.234 zł",
        "9999999999999 zł",
        "zapytaj",
        "",
        " ",
        None,
    ],
    "area": ["30m²", "30.5m²", "30,51 m²", "31m²", "29.5m²"] * 3
    + ["0m²", "1000000m²", "30", "", None],
    "price_per_m2": [
        "10 000 zł/m²",
        "10 001 zł/m²",
        "10 001,01 zł/m²",
        "2 000 €/m²",
        "",
        None,
    ],
    "rooms": ["2"] * 8 + [" 1", "002", "1000", "ponad 10", "٢", None],
    "street": ["ul. Próbna"] * 5 + [" os. Drugie", " ", None, None],
    "district": [" Zielona"] * 5 + ["Biała", "ul. Próbna", "UL. Próbna", "", None],
    "admin_area": [" Północ", " ul. Próbna", "al. Trzecia", None],
    "city": [" Źrelogród"] * 7 + ["źrelogród", "Nowa Wieś", None],
    "province": [" źrelańskie"] * 9 + ["drugie", None],
    "floor": ["1", "1/4", "1 / 4"] * 3
    + ["parter", "parter/2", "-1", "> 10", "Parter", "", None],
    "elevator": ["tak", " nie", "TAK", "brak informacji", None],
    "rent": ["450 zł", "450,5 zł", "450 zł/mies.", "brak informacji", None],
    "title": [
        "Jasne mieszkanie przy starym parku",
        "JASNE mieszkanie, przy parku starym!",
        "Jasne mieszkanie przy parku",
        "Jasne mieszkanie przy starym parku 30m²",
        'Dwa pokoje, "okazja"\r\nzadzwoń',
        "kuchnia\\salon <b>&amp;</b> 🏡\r",
        "#1",
        "NA",
        "?!",
        "",
        None,
    ],
    "link": [
        f"{ORIGIN}/a/{slug}-ID{n}" for slug in ("dom", "dom", "x-IDy") for n in range(4)
    ]
    + [f"{ORIGIN}/a/-ID1", "dom-ID1", f'{ORIGIN}/a/dom-ID1?a=<1>&b="2",', "", None],
}
FACT_LABELS = [
    "Powierzchnia:",
    "Powierzchnia balkonu:",
    "Liczba pokoi<!-- -->:",
    "Czynsz",
    "WINDA",
    "Winda:",
]
FACT_LABELS += ["Winda na piętro", "Piętro:", "Rynek"]
FACT_VALUES = [
    "30 <b>m&sup2;</b>",
    "2",
    "3/5",
    "tak",
    "<style>.css-1{color:red}</style>zapytaj",
    "",
]
CARD_FLOORS = [
    "<dt>Piętro<dd>1/4",
    "<dt>Piętro:</dt><dt>x</dt><dd>2</dd><dt>Piętro</dt>",
    "<dt>piętro<dd>3",
]
ADDRESSES = ["a, b, c, d, e", "x, a, b, c, d, e", "d, e", "e", ",,", ""]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    random = Random(seed)
    searches = _build_searches()
    rows, manifest = _generate_snapshot_store(random)
    return {
        "searches": searches,
        "captures": _generate_captures(
            random, [*searches, {**searches[0], "search_id": 99}]
        ),
        "listing_snapshots": rows,
        "snapshot_manifest": manifest,
        "snapshot_files": _generate_snapshot_files(random),
        "link_files": _build_file_rows(
            f"{ORIGIN}/i/3\r\n\n {ORIGIN}/i/1\r{ORIGIN}/i/3\n{ORIGIN}/i/0",
            "",
            "\n",
            f"{ORIGIN}/i/2\n",
        ),
        "recipient_files": _build_file_rows(
            f" Ala@Post.example{NBSP}\r\n\nala@post.example\rb c@post.example\n@x\nx@y@z",
            "ala@post.example\nola@post.example\n",
            "",
            "\n",
        ),
        "pages": _generate_web_pages(random),
    }


def _build_file_rows(*contents: str) -> list[dict]:
    return [
        {"search_id": search_id, "content": content}
        for search_id, content in enumerate(contents, 1)
    ]


def _build_searches() -> list[dict]:
    params = [
        [("priceMax", "300000"), ("priceMax", "1"), ("q", "zażółć & *~ a+b")],
        [("priceMax", None), (None, "x"), None, ("priceMax", "5"), ("empty", "")],
        [("priceMax", "1e9")],
        [],
        None,
    ]
    paths = ["/s/zrelanskie/zrelogrod"] * 2 + [
        "/s/zrelanskie/nowa-wies",
        "/s/zrelanskie/zrelogrod/",
        "nowhere",
    ]
    return [
        {
            "search_id": search_id,
            "origin": ORIGIN,
            "path": path,
            "params": entries
            and [entry and {"key": entry[0], "value": entry[1]} for entry in entries],
        }
        for search_id, (path, entries) in enumerate(zip(paths, params), 1)
    ]


def _listing(random: Random) -> dict:
    return {name: random.choice(values) for name, values in COLUMN_VALUES.items()}


def _generate_snapshot_store(random: Random) -> tuple[list[dict], list[dict]]:
    """Generate snapshots before, on and after the crawl dates. Some are empty or have missing or late manifest rows."""
    rows, manifest = [], []
    for search_id, feed, week_no in product(
        [1, 2, 3, 7], ["single", "multi"], [0, 1, 2, 3, 5, 6, 7, 9, 11]
    ):
        snapshot_key = {
            "search_id": search_id,
            "feed": feed,
            "snapshot_date": week(week_no),
        }
        for line_no in random.sample(
            range(1, 99), random.choice([0, 3, 12, 14, 16, 30])
        ):
            rows.append({**snapshot_key, "line_no": line_no, **_listing(random)})
        for _ in range(random.choice([0, 1, 1, 1, 1, 1, 2])):
            delay_weeks = random.choice([0, 0, 0, 0, 1, 3])
            manifest.append(
                {
                    **snapshot_key,
                    "completed_at": make_utc_timestamp(
                        week(week_no + delay_weeks), random.choice([1, 2])
                    ),
                }
            )
    random.shuffle(rows)
    return rows, manifest


def _generate_snapshot_files(random: Random) -> list[dict]:
    files = []
    file_names = [
        "single.csv",
        "single_old.csv",
        "multi.csv",
        "multi_old.csv",
        "Single.csv",
    ]
    for search_id, file_name in product(range(1, 9), file_names):
        buffer = io.StringIO()
        newline = random.choice(["\r\n", "\n"])
        writer = csv.writer(
            buffer,
            lineterminator=newline,
            quoting=random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(LISTING_HEADERS.values())
        for _ in range(random.choice([0, 6, 12, 12])):
            writer.writerow(
                [*_listing(random).values(), "extra"][
                    : random.choice([1, 14, 16] + [15] * 20)
                ]
            )
            buffer.write(
                random.choice(
                    [""] * 20
                    + [newline, f" {newline}", 'a"b,"c"d' + "," * 13 + newline]
                )
            )
        content = buffer.getvalue()
        variants = [
            content.removesuffix(newline),
            "\N{BYTE ORDER MARK}" + content,
            newline + content,
        ]
        variants += [
            content + "1," * 14 + '"open\nto the end',
            content + "1," * 15 + '"open',
        ]
        invalid_header_variants = [
            "",
            content.replace(",", ";"),
            content.replace("Cena", "cena"),
        ]
        if random.random() < 0.95:
            content = random.choice(
                [content] * 10 + variants * 2 + invalid_header_variants
            )
            files.append(
                {
                    "search_id": search_id,
                    "file_name": file_name,
                    "saved_on": week(-1),
                    "content": content,
                }
            )
    return files


def _maybe_include(random: Random, markup: str, probability: float = 0.92) -> str:
    return markup if random.random() < probability else ""


def _generate_href(random: Random, path_prefix: str, n_targets: int) -> str:
    hrefs = [f' href="/{path_prefix}/{n}"' for n in range(n_targets)]
    return random.choice(
        [
            *hrefs,
            *hrefs,
            f" HREF=/{path_prefix}/1",
            ' href=""',
            f" href='/{path_prefix}/1?a=1&amp;b=2'",
            "",
        ]
    )


def _generate_result_page(random: Random) -> str:
    cards = []
    for _ in range(random.randrange(9)):
        floor = random.choice(CARD_FLOORS)
        cards.append(
            '<li><article data-sentry-component="AdvertCard">'
            + _maybe_include(
                random,
                f'<a data-cy="listing-item-link"{_generate_href(random, "o", 12)}>zobacz</a>',
            )
            + _maybe_include(
                random,
                f'<span data-cy="listing-item-title">{random.choice(["A &amp; <i>B</i>", " "])}</span>',
            )
            + _maybe_include(
                random, f'<p data-sentry-component="Address">{random.choice(ADDRESSES)}'
            )
            + f"<dl>{floor}</dl></article>"
        )
    for _ in range(random.randrange(3)):
        link = _maybe_include(
            random,
            f'<a data-cy="listing-item-link"{_generate_href(random, "i", 4)}>osiedle</a>',
        )
        cards.append(
            f'<li><article data-sentry-component="CombinedInvestmentCard">{link}</article>'
        )
    random.shuffle(cards)
    return f"<ul>{''.join(cards)}</ul>"


def _generate_facts(random: Random, tag: str) -> str:
    facts = []
    for label in random.choices(FACT_LABELS, k=5):
        value = _maybe_include(random, "<span>i</span>", 0.1)
        value += _maybe_include(
            random, f"<{tag}>{random.choice(FACT_VALUES)}</{tag}>", 0.8
        )
        facts.append(
            f"<div><{tag} DATA-SENTRY-ELEMENT=Item>{label}</{tag}>{value}</div>"
        )
    return "".join(facts)


def _generate_offer_page(random: Random) -> str:
    return (
        "<script>'<b data-sentry-element=\"Price\">1 zł</b>'</script><!-- <b data-sentry-element='Price'> -->"
        + _maybe_include(
            random,
            f'<b data-sentry-element="Price">{random.choice(COLUMN_VALUES["price"]) or ""}</b>',
        )
        + _maybe_include(
            random,
            '<div aria-label="Cena za metr kwadratowy"> 9 z&#322;/m²&nbsp;</div>',
        )
        + _generate_facts(random, "p")
        + _maybe_include(
            random,
            f'<div data-sentry-element="DetailsContainer"><p>ID: {random.choice(COLUMN_VALUES["id"]) or ""}',
        )
    )


def _generate_unit_page(random: Random) -> str:
    return (
        _maybe_include(
            random,
            f'<h1 data-cy="adPageAdTitle">{random.choice(["Lokal, &quot;nowy&quot;", ""])}</h1>',
        )
        + _maybe_include(
            random,
            f'<b aria-label="Cena">{random.choice(COLUMN_VALUES["price"]) or ""}</b>',
        )
        + _maybe_include(
            random, '<div aria-label="Cena za metr kwadratowy">9 zł/m²</div>'
        )
        + _maybe_include(
            random, f'<a data-sentry-component="MapLink">{random.choice(ADDRESSES)}</a>'
        )
        + _generate_facts(random, "div")
        + _maybe_include(
            random,
            f'<p data-sentry-element="DetailsProperty">ID:{random.choice(COLUMN_VALUES["id"][15:]) or ""}',
        )
    )


def _generate_investment_page(random: Random) -> str:
    element_names = random.choices(["StyledAnchor", "Link"], k=random.randrange(5))
    anchors = "".join(
        f'<li><a data-sentry-element="{name}"{_generate_href(random, "u", 12)}>lokal</a>'
        for name in element_names
    )
    disabled_attr = random.choice(
        ['aria-disabled="true"', 'aria-disabled="false"', 'aria-disabled="TRUE"', ""]
    )
    return f"<ul>{anchors}" + _maybe_include(
        random, f'<li aria-label="Go to next Page" {disabled_attr}>', 0.8
    )


def _generate_captures(random: Random, searches: list[dict]) -> list[dict]:
    counters = ["1-4 ogłoszeń z 9", "1-4 ogłoszeń z 8", "1-4 ogłoszeń z 1 13"] * 3
    counters += ["1-3", "1-4 ogłoszeń z 0", "1-0 ogłoszeń z 5", "1-4 ogłoszeń z wielu"]
    captures, ids = [], count(1)
    for search, day in product(searches, [week(8), week(9), week(10)]):
        url, counter = (
            build_search_url(search),
            f'<b data-sentry-component="ItemsCounter">{random.choice(counters)}</b>',
        )
        pages = [
            (
                "search",
                f"{url}/1",
                1,
                lambda random: counter + _generate_result_page(random),
            )
        ]
        pages += [
            ("search", f"{url}/&page={n}", 1, _generate_result_page) for n in (1, 2, 3)
        ]
        pages += [
            ("offer", f"{ORIGIN}/o/{n % 12}", 1 + n // 12, _generate_offer_page)
            for n in range(13)
        ]
        pages += [
            ("unit", f"{ORIGIN}/u/{n % 12}", 1 + n // 12, _generate_unit_page)
            for n in range(13)
        ]
        pages += [
            (
                "investment",
                f"{ORIGIN}/i/{n // 3}{PRICE_CAP_QUERY}",
                1 + n % 3,
                _generate_investment_page,
            )
            for n in range(10)
        ]
        for kind, page_url, page_no, render in pages:
            for _ in range(random.choice([0] + [1] * 8 + [2, 3])):
                minutes = random.randrange(0, 400, 5)
                capture = {
                    "capture_id": next(ids) * 7919 % 100_003,
                    "search_id": search["search_id"],
                    "crawl_date": day,
                    "kind": kind,
                    "url": page_url,
                    "page_no": page_no,
                    "fetched_at": make_utc_timestamp(day, minutes),
                    "stored_at": make_utc_timestamp(
                        day, minutes + random.choice([0, 1, 10, 11, 9000, 25000])
                    ),
                    "http_status": random.choice([200] * 12 + [403, 429, 503, None]),
                    "html": random.choice(
                        [render(random)] * 20 + ["<h1>Błąd</h1>", "", None]
                    ),
                }
                captures += [capture] * random.choice([1, 1, 1, 2])
    random.shuffle(captures)
    return captures


def _generate_web_pages(random: Random) -> list[dict]:
    fragments = [
        "<title>A &amp B</title>",
        "<h1> Nagłówek <b>gruby</b></h1>",
        "<H1></H1>",
        "<p>jeden  dwa<p>trzy<!-- x -->cztery</p>",
        '<div class="ad">reklama<style>p{}</style></div>',
        '<div class="ad big">inna</div><div class="AD">inna</div>',
        "<ul><li>a<ul><li>b</ul><li><p>c</ul>",
        '<a href="/x?a=1&amp;b=2">x</a>',
        '<a>bez</a><a href="">pusty</a><a href=" /y">y</a>',
        '<script>"<p>nie</p>"</script>',
    ]
    urls = [
        "https://a.example/b/c",
        "https://a.example?q=/",
        "http://b.example#/",
        "http://b.example",
        "b",
        None,
    ]
    return [
        {
            "page_id": page_id,
            "url": random.choice(urls),
            "html": (
                random.choice(["<html LANG=pl>", "", ""])
                + "".join(random.choices(fragments, k=page_id % 7))
                if page_id
                else None
            ),
        }
        for page_id in range(30)
    ]
