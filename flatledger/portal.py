"""Configuration specific to the listing portal: CSS selectors, field labels and URL suffixes."""

from dataclasses import dataclass, field

# CSS selector for each extracted element, by page kind.
DEFAULT_SELECTORS = {
    "search": {
        "counter": "[data-sentry-component=ItemsCounter]",
        "advert_card": "[data-sentry-component=AdvertCard]",
        "investment_card": "[data-sentry-component=CombinedInvestmentCard]",
        "card_link": "[data-cy=listing-item-link]",
        "card_title": "[data-cy=listing-item-title]",
        "card_address": "[data-sentry-component=Address]",
    },
    "offer": {
        "id": "[data-sentry-element=DetailsContainer]",
        "price": "[data-sentry-element=Price]",
        "price_per_m2": "[aria-label=Cena za metr kwadratowy]",
        "label": "[data-sentry-element=Item]",
    },
    "investment": {
        "unit_anchor": "[data-sentry-element=StyledAnchor], [data-sentry-element=Link]",
        "next_button": "li[aria-label=Go to next Page]",
    },
    "unit": {
        "id": "[data-sentry-element=DetailsProperty]",
        "price": "[aria-label=Cena]",
        "price_per_m2": "[aria-label=Cena za metr kwadratowy]",
        "label": "[data-sentry-element=Item]",
        "address": "[data-sentry-component=MapLink]",
        "title": "[data-cy=adPageAdTitle]",
    },
}

# Page label for each listing column. Offer labels must match exactly; a unit label is lowercased and
# mapped to the first column whose text it contains.
OFFER_LABELS = {
    "area": "Powierzchnia",
    "rooms": "Liczba pokoi",
    "elevator": "Winda",
    "rent": "Czynsz",
}
UNIT_LABELS = {
    "area": "powierzchnia",
    "rooms": "liczba pokoi",
    "rent": "czynsz",
    "elevator": "winda",
    "floor": "piętro",
}
CARD_FLOOR_LABEL = "Piętro"

# When the rent is undisclosed, the portal shows a styled button whose text starts with its CSS rule.
STYLE_RULE_PREFIX = ".css"
NO_INFORMATION = "brak informacji"

STREET_PREFIXES = ["ul. ", "os. ", "al. "]
DEFAULT_PRICE_CAP = 355553


@dataclass(frozen=True)
class Portal:
    """Portal layout settings that can be overridden per job."""

    marks: dict[str, dict[str, str]] = field(default_factory=dict)
    counter_suffix: str = "/1"
    result_page_suffix: str = "/&page="
    investment_price_cap: int = DEFAULT_PRICE_CAP

    def selectors(self, page_kind: str) -> dict[str, str]:
        """Return the default selectors for a page kind, merged with the overrides in `marks`."""
        return DEFAULT_SELECTORS[page_kind] | self.marks.get(page_kind, {})


DEFAULT_PORTAL = Portal()
