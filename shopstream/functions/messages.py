"""Decode, validate and encode sale messages.

A message value is UTF-8 JSON text of one object with the six sale keys.
Validation parses each value with ``from_json`` twice, both JVM-side: once
into a struct of ``VARIANT`` fields, which keeps every field's JSON value and
type (a quantity sent as the string ``"3"`` stays a string), and once into
64- and 32-bit integers, which rejects ids and quantities written as floats
(``2.0``), as strings, or too large for their column. No Python code runs per
message.

Outcomes, checked in this order:

* ``empty``: the value is null or has no bytes;
* ``malformed``: the bytes are not UTF-8 text of a JSON object;
* ``missing``: one of the six keys is absent or JSON null;
* ``bad_value``: a field has the wrong JSON type or does not fit its column;
* ``valid``.

Keys match case-sensitively; other keys are ignored. When a key repeats, its
last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.dates import as_sale_time, format_wall_clock, parse_iso_wall_clock
from shopstream.schemas import MONEY, PRICE, SALE_FIELDS

EMPTY = "empty"
MALFORMED = "malformed"
MISSING = "missing"
BAD_VALUE = "bad_value"
VALID = "valid"

OUTCOMES = (EMPTY, MALFORMED, MISSING, BAD_VALUE, VALID)

_JSON_OBJECT_START = r"^[ \t\r\n]*\{"
_JSON_NUMBER_START = r"^-?[0-9]"
_CORRUPT = "_corrupt"
# The parser also takes single quotes and NaN unless told otherwise; neither is JSON.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT} | _STRICT
# A parser stops after the first object and ignores what follows. Read as an array that must end with
# a mark of our own, a text with anything after its object fails.
_END = "_end"
_AS_VARIANTS = "array<struct<" + ", ".join(f"{k}: variant" for k in SALE_FIELDS) + f", {_END}: int>>"
_ARRAY_OPTIONS = {"mode": "PERMISSIVE"} | _STRICT
_AS_INTEGERS = f"Sale_ID bigint, Quantity_Sold int, {_CORRUPT} string"


def message_text(value: Column) -> Column:
    """The message bytes decoded as UTF-8 text."""
    return value.cast("string")


def _is_json_string(field: Column) -> Column:
    return F.to_json(field).startswith('"')


def _is_json_number(field: Column) -> Column:
    return F.to_json(field).rlike(_JSON_NUMBER_START)


def parse_sale_messages(messages: DataFrame, value_column: str = "value") -> DataFrame:
    """Add ``Value`` (the decoded text), ``Outcome`` and the six typed sale fields.

    Works on batch and streaming DataFrames alike; the typed fields are null
    unless the outcome is ``valid``. The work is staged in three projections
    (parse, read fields, decide), so each value is parsed once per schema and
    each field is read once.
    """
    raw = F.col(value_column)
    text = message_text(raw)
    parsed = messages.withColumns(
        {
            "Value": text,
            "_empty": raw.isNull() | (F.length(raw) == 0),
            "_object": F.coalesce(F.is_valid_utf8(text) & text.rlike(_JSON_OBJECT_START), F.lit(False)),
            "_v": F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":1}}]')), _AS_VARIANTS, _ARRAY_OPTIONS),
            "_i": F.from_json(text, _AS_INTEGERS, _PARSE_OPTIONS),
        }
    )
    v = {key: F.get("_v", F.lit(0))[key] for key in SALE_FIELDS}
    whole = (F.size("_v") == 2) & F.get("_v", F.lit(0)).isNotNull() & (F.get("_v", F.lit(1))[_END] == 1)
    missing = F.lit(False)
    for key in SALE_FIELDS:
        missing = missing | v[key].isNull() | F.is_variant_null(v[key])
    fields = parsed.withColumns(
        {
            "_malformed": ~F.col("_object") | ~F.coalesce(whole, F.lit(False)),
            "_missing": missing,
            "_sale_id": F.col("_i.Sale_ID"),
            "_quantity": F.col("_i.Quantity_Sold"),
            "_product": F.when(_is_json_string(v["Product"]), F.try_variant_get(v["Product"], "$", "string")),
            "_price": F.when(
                _is_json_number(v["Each_Price"]), F.try_variant_get(v["Each_Price"], "$", PRICE.simpleString())
            ),
            "_amount": F.when(
                _is_json_number(v["Sales"]), F.try_variant_get(v["Sales"], "$", MONEY.simpleString())
            ),
            "_date": F.when(
                _is_json_string(v["Sale_Date"]),
                parse_iso_wall_clock(F.try_variant_get(v["Sale_Date"], "$", "string")),
            ),
        }
    )
    typed = ("_sale_id", "_quantity", "_product", "_price", "_amount", "_date")
    good = F.lit(True)
    for c in typed:
        good = good & F.col(c).isNotNull()
    outcome = (
        F.when(F.col("_empty"), F.lit(EMPTY))
        .when(F.col("_malformed"), F.lit(MALFORMED))
        .when(F.col("_missing"), F.lit(MISSING))
        .when(~good, F.lit(BAD_VALUE))
        .otherwise(F.lit(VALID))
    )
    decided = fields.withColumn("Outcome", outcome)
    is_valid = F.col("Outcome") == VALID
    return decided.withColumns(
        {
            "Sale_ID": F.when(is_valid, F.col("_sale_id")),
            "Product": F.when(is_valid, F.col("_product")),
            "Quantity_Sold": F.when(is_valid, F.col("_quantity")),
            "Each_Price": F.when(is_valid, F.col("_price")),
            "Sale_Date": F.when(is_valid, as_sale_time(F.col("_date"))),
            "Sales": F.when(is_valid, F.col("_amount")),
        }
    ).drop("_empty", "_object", "_v", "_i", "_malformed", "_missing", *typed)


def _rows_where(parsed: DataFrame, condition: Column, columns) -> DataFrame:
    """Rows meeting ``condition``, projected to ``columns``.

    Written as a generator over zero or one rows instead of a filter: a filter
    on ``Outcome`` would be pushed below the projection that computes it, and
    every reference to the parsed struct would parse the JSON text again.
    """
    row = F.struct(*[F.col(c) for c in columns])
    return parsed.select(F.inline(F.when(condition, F.array(row))))


def valid_sales(parsed: DataFrame) -> DataFrame:
    """The sale lines of valid messages, in the ``Sales`` schema."""
    return _rows_where(parsed, F.col("Outcome") == VALID, SALE_FIELDS)


def message_rejects(parsed: DataFrame) -> DataFrame:
    """Invalid messages with their position, original text and reason."""
    rejected = _rows_where(
        parsed, F.col("Outcome") != VALID, ["topic", "partition", "offset", "Value", "Outcome"]
    )
    return rejected.withColumnRenamed("Outcome", "Reason")


def encode_sale_messages(sales: DataFrame) -> DataFrame:
    """One JSON object per sale line, in a ``value`` text column.

    Money is written at cents, the sale time as ``yyyy-MM-dd HH:mm:ss`` wall
    clock text, and a missing sale time as JSON null.
    """
    payload = F.struct(
        F.col("Sale_ID").cast("bigint").alias("Sale_ID"),
        F.col("Product").alias("Product"),
        F.col("Quantity_Sold").cast("int").alias("Quantity_Sold"),
        F.col("Each_Price").alias("Each_Price"),
        format_wall_clock(F.col("Sale_Date")).alias("Sale_Date"),
        F.col("Sales").alias("Sales"),
    )
    return sales.select(F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"))
