"""Tests for scalar column expressions."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from flatledger.functions import csv_text, labels, text, urls, values

NBSP = "\N{NO-BREAK SPACE}"

CASES = {
    values.money: {
        "301 000 zł": Decimal(301000),
        f"255{NBSP}000,5 zł": Decimal("255000.50"),
        "0 zł": 0,
        "0" * 50 + "7zł": 7,
        "999 999 999 999.99 zł": Decimal("999999999999.99"),
        "1 000 000 000 000 zł": None,
        "9" * 50 + " zł": None,
        "1,234 zł": None,
        "-5 zł": None,
        "5 ZŁ": None,
        "450 zł/mies.": None,
        "٥ zł": None,
        None: None,
    },
    values.square_metres: {"30,5 m²": Decimal("30.5"), "1000000m²": None, "30m2": None},
    values.room_count: {" 2": 2, "007": 7, "1000": None, "dwa": None},
    values.floor_number: {
        "3/5": 3,
        "parter / 4": 0,
        "-1": -1,
        "> 10": None,
        "parterowy": None,
        "1234": None,
    },
    values.yes_or_no: {"tak": True, " nie\n": False, "Tak": None},
    text.null_if_blank: {
        f"\t a b{NBSP}\n": "a b",
        f" {NBSP}": None,
        "\N{ZERO WIDTH SPACE}": "\N{ZERO WIDTH SPACE}",
    },
    text.lines: {
        "": [],
        "\n": [""],
        "a\r\n\rb\nc": ["a", "", "b", "c"],
        "a\n\n": ["a", ""],
        "a\fb": ["a\fb"],
    },
    text.place_slug: {"Łódź nad Źrelą": "lodz-nad-zrela"},
    text.escape_html: {'<a>&amp;"\r\n': "&lt;a&gt;&amp;amp;&quot;&#13;&#10;", None: ""},
    urls.origin_of: {
        "https://a.example?x=/": "https://a.example",
        "/go?to=b://c/d": "/go?to=b://c",
        "a.example": None,
    },
    urls.advert_slug: {
        "/a/b-IDc-ID1?x": "b-IDc",
        "/a-ID1/b": None,
        "/-ID1": None,
        "a-ID1": None,
    },
    labels.clean_rent: {
        ".css-1{color:red}x": "brak informacji",
        "450 zł": "450 zł",
        None: None,
    },
    labels.clean_floor: {"3/5": "3", "parter": "parter"},
    csv_text.records: {
        "\N{BYTE ORDER MARK}a\r\n\r\nb\rc\n": ["a", "b\rc"],
        'a,"b\r\n""c"\nd"e\n"f\ng': ['a,"b\r\n""c"', 'd"e', '"f\ng'],
        '"' + '""x' * 200_000 + '"': ['"' + '""x' * 200_000 + '"'],
    },
    csv_text.cells: {
        ",a, b,": ["", "a", " b", ""],
        '"a,""b""\\",c"d,"e"f,""': ['a,"b"\\', 'c"d', "ef", ""],
    },
    csv_text.has_unclosed_quote: {'a,"b""': True, 'a,"b"""': False, 'a"b': False},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    input_df = spark.createDataFrame(
        [(value,) for value in CASES[function]], "value string"
    )
    assert (
        dict(input_df.select("value", function(col("value"))).collect())
        == CASES[function]
    )


def test_split_address_aligns_parts_from_the_right(spark):
    addresses_df = spark.createDataFrame(
        [("x, a, b, c, d, e",), ("d, e",)], "address string"
    )
    assert [
        tuple(row)
        for row in addresses_df.select(
            *values.split_address("address").values()
        ).collect()
    ] == [
        (" a", " b", " c", " d", " e"),
        (None, None, None, "d", " e"),
    ]


def test_price_per_m2_sort_key_orders_values_beyond_float_precision(spark):
    area = Decimal("999999.99")
    rows = [
        (area * 10**6 - Decimal("0.01"), area),
        ((area - 1) * 10**6 - Decimal("0.01"), area - 1),
    ]
    flats_df = spark.createDataFrame(
        rows, f"price {values.MONEY}, area {values.SQUARE_METRES}"
    )
    rates_df = flats_df.select(
        values.rate(flats_df.price, flats_df.area),
        values.price_per_m2_sort_key(flats_df.price, flats_df.area),
    )
    first, second = rates_df.collect()
    assert first[0] == pytest.approx(second[0], rel=1e-15) and first[1] > second[1]
