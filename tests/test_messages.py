"""Message validation outcomes, and encoding as the inverse of parsing.

The messages here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopstream import schemas
from shopstream.functions.messages import encode_sale_messages, parse_sale_messages, valid_sales
from shopstream.session import use_wall_clock

GOOD = {
    "Sale_ID": 1001,
    "Product": "Earbuds",
    "Quantity_Sold": 2,
    "Each_Price": 11.99,
    "Sale_Date": "2019-01-05 09:30:00",
    "Sales": 23.98,
}


def variant(**changes):
    body = dict(GOOD)
    for key, value in changes.items():
        if value is ...:
            body.pop(key)
        else:
            body[key] = value
    return json.dumps(body).encode()


CASES = [
    ("good", variant(), "valid"),
    ("extra key", variant(Till=5), "valid"),
    ("float noise", variant(Sales=23.980000000000004), "valid"),
    ("integer price", variant(Each_Price=12, Sales=24), "valid"),
    ("missing key", variant(Sales=...), "missing"),
    ("null product", variant(Product=None), "missing"),
    ("wrong case", json.dumps({**{k: v for k, v in GOOD.items() if k != "Product"}, "product": "x"}).encode(), "missing"),
    ("quantity as text", variant(Quantity_Sold="2"), "bad_value"),
    ("quantity as float", variant(Quantity_Sold=2.0), "bad_value"),
    ("quantity too large", variant(Quantity_Sold=99999999999), "bad_value"),
    ("id too large", variant(Sale_ID=2**64), "bad_value"),
    ("price as text", variant(Each_Price="11.99"), "bad_value"),
    ("product as number", variant(Product=12), "bad_value"),
    ("other date form", variant(Sale_Date="01/05/19 09:30"), "bad_value"),
    ("year 0000", variant(Sale_Date="0000-01-01 00:00:00"), "bad_value"),
    ("price not a number", variant(Each_Price=float("nan")), "malformed"),
    ("extra key not a number", variant(Till=float("inf")), "malformed"),
    ("impossible date", variant(Sale_Date="2019-02-30 09:30:00"), "bad_value"),
    ("truncated", variant()[:40], "malformed"),
    ("not json", b"heartbeat 1", "malformed"),
    ("array", b"[1, 2]", "malformed"),
    ("text after the object", variant() + b" and more", "malformed"),
    ("two objects", variant() + b" " + variant(), "malformed"),
    ("two objects with a comma", variant() + b"," + variant(), "malformed"),
    ("extra brace", variant() + b"}", "malformed"),
    ("array closed early", variant() + b"],[" + variant(), "malformed"),
    ("single quotes", variant().replace(b'"', b"'"), "malformed"),
    ("spaces around", b" " + variant() + b"\n", "valid"),
    ("bad utf8", b'{"Product": "\xc3\x28"}', "malformed"),
    ("empty", b"", "empty"),
    ("null", None, "empty"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    use_wall_clock(spark)
    rows = [("t", 0, i, dt.datetime(2024, 7, 1), value) for i, (_, value, _) in enumerate(CASES)]
    return parse_sale_messages(spark.createDataFrame(rows, schemas.MESSAGES))


def test_outcomes(parsed):
    got = {r.offset: r.Outcome for r in parsed.select("offset", "Outcome").collect()}
    for i, (name, _, expected) in enumerate(CASES):
        assert got[i] == expected, name


def test_valid_fields(parsed):
    rows = {r.Sales: r for r in valid_sales(parsed).collect()}
    good = rows[Decimal("23.98")]
    assert good.Sale_ID == 1001 and good.Quantity_Sold == 2 and good.Each_Price == Decimal("11.99")
    assert good.Sale_Date == dt.datetime(2019, 1, 5, 9, 30)
    assert Decimal("24.00") in rows


def test_encode_then_parse_is_identity(spark):
    use_wall_clock(spark)
    sales = spark.createDataFrame(
        [
            (1, "Café Press", 1, Decimal("28.50"), dt.datetime(2024, 7, 1, 8, 1, 52), Decimal("28.50")),
            (1, "Café Press", 1, Decimal("28.50"), dt.datetime(2024, 7, 1, 8, 1, 52), Decimal("28.50")),
            (2, ' "quoted", comma ', 3, Decimal("0.10"), dt.datetime(2024, 12, 31, 23, 59, 59), Decimal("0.30")),
        ],
        schemas.SALES,
    )
    encoded = encode_sale_messages(sales).selectExpr(
        "'t' AS topic", "0 AS partition", "0L AS offset", "current_timestamp() AS timestamp",
        "CAST(value AS BINARY) AS value",
    )
    back = valid_sales(parse_sale_messages(encoded))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, sales.collect()))
    keys = json.loads(encode_sale_messages(sales).first().value).keys()
    assert list(keys) == list(schemas.SALE_FIELDS)


# Generated messages, made up for the test: a good sale with one or more fields
# removed, renamed, nulled or retyped, and some payloads that are not JSON.

FIELD_VALUES = {
    "Sale_ID": [1001, 2**63 - 1, 2**63, -4, 2.0, "1001", None, True],
    "Product": ["Earbuds", "Café", "", 12, None, ["x"]],
    "Quantity_Sold": [2, 2**31 - 1, 2**31, 2.0, "2", None, False],
    "Each_Price": [11.99, 12, 0.015, "11.99", None, 1e12, float("nan")],
    "Sale_Date": ["2019-01-05 09:30:00", "2019-02-29 09:30:00", "01/05/19 09:30", "2019-1-05 09:30:00", 20190105, None],
    "Sales": [23.98, 23.980000000000004, 24, "23.98", None],
}


def no_json(name):
    raise ValueError(f"{name} is no JSON")


def python_outcome(value):
    if value is None or len(value) == 0:
        return "empty"
    try:
        body = json.loads(value.decode("utf-8"), parse_constant=no_json)
    except (UnicodeDecodeError, ValueError):
        return "malformed"
    if not isinstance(body, dict):
        return "malformed"
    if any(body.get(k) is None for k in schemas.SALE_FIELDS):
        return "missing"

    def is_int(x, bits):
        return isinstance(x, int) and not isinstance(x, bool) and -(2 ** (bits - 1)) <= x < 2 ** (bits - 1)

    def is_money(x, digits):
        if isinstance(x, bool) or not isinstance(x, (int, float)):
            return False
        return abs(Decimal(repr(x)).quantize(Decimal("0.01"), "ROUND_HALF_UP")) < Decimal(10) ** digits

    date = body["Sale_Date"]
    try:
        good_date = isinstance(date, str) and len(date) == 19 and bool(dt.datetime.strptime(date, "%Y-%m-%d %H:%M:%S"))
    except ValueError:
        good_date = False
    good = (
        is_int(body["Sale_ID"], 64)
        and is_int(body["Quantity_Sold"], 32)
        and isinstance(body["Product"], str)
        and is_money(body["Each_Price"], 10)
        and is_money(body["Sales"], 16)
        and good_date
    )
    return "valid" if good else "bad_value"


def message(changes):
    body = dict(GOOD)
    for key, action, pick in changes:
        if action == "drop":
            body.pop(key, None)
        elif action == "rename":
            body[key.lower()] = body.pop(key, None)
        else:
            values = FIELD_VALUES[key]
            body[key] = values[pick % len(values)]
    return json.dumps(body).encode()


payloads = st.one_of(
    st.lists(
        st.tuples(st.sampled_from(schemas.SALE_FIELDS), st.sampled_from(["drop", "rename", "set", "set", "set"]),
                  st.integers(min_value=0, max_value=50)),
        max_size=3,
    ).map(message),
    st.sampled_from([None, b"", b"[]", b"{", b"null", b'"text"', b"\xff\xfe"]),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(payloads, min_size=1, max_size=40))
def test_outcomes_match_a_plain_json_reading(spark, values):
    use_wall_clock(spark)
    rows = [("t", 0, i, dt.datetime(2024, 7, 1), v) for i, v in enumerate(values)]
    parsed = parse_sale_messages(spark.createDataFrame(rows, schemas.MESSAGES))
    got = {r.offset: r.Outcome for r in parsed.select("offset", "Outcome").collect()}
    assert got == {i: python_outcome(v) for i, v in enumerate(values)}
