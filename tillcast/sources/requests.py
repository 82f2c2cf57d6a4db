"""Lenient parsing of raw JSON forecast requests.

A request body is a JSON object whose ``history`` key lists daily records of
the eight model features. The body must be one JSON value and nothing else but
white space; fields within it are judged one by one:

- double fields take any finite number, or a string holding one;
- integer fields take whole numbers that fit 32 bits, or strings of digits
  such as ``3`` or ``5.0``, without an exponent;
- anything else, and a missing field, reads as null. A list element that is
  not an object reads as a null record; other keys are ignored, whatever they
  hold and however often they occur.

Malformed bodies (truncated, prefixed, trailing text, single quotes, empty)
give a null history, never a failed job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.schemas import FEATURE_ORDER, INT_FEATURES

DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
WHOLE = r"^[+-]?[0-9]+(\.0*)?\z"
BLANKS = " \t\n\r\x0b\f"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
#: Fields keep their JSON type until they are converted.
RECORD = f"struct<{', '.join(f'{name}: variant' for name in FEATURE_ORDER)}>"


def as_text(record: Column) -> Column:
    """A record's fields as text, read once each. A number in an integer field
    may be written with an exponent, a string may not, so those say which it is."""
    texts = [F.btrim(F.try_variant_get(record[name], "$", "string"), F.lit(BLANKS)).alias(name) for name in FEATURE_ORDER]
    numbers = [(F.schema_of_variant(record[name]) == "DOUBLE").alias(f"{name}_number") for name in INT_FEATURES]
    return F.when(record.isNotNull(), F.struct(*texts, *numbers))


def typed(record: Column) -> Column:
    """A record's texts as values of their fields' types."""

    def field(name: str) -> Column:
        number = record[name].try_cast("double")
        if name in INT_FEATURES:
            whole = record[name].rlike(WHOLE) | (record[f"{name}_number"] & (number == F.floor(number)))
            return F.when(whole, number.try_cast("int"))
        return F.when(record[name].rlike(DECIMAL) & (F.abs(number) < F.lit(float("inf"))), number)

    return F.when(record.isNotNull(), F.struct(*[field(name).alias(name) for name in FEATURE_ORDER]))


def parse_requests(requests: DataFrame, body: str = "body") -> DataFrame:
    """``request_id, received_at, n_records, history`` per input row.

    The parser ignores text after the first JSON value. So a body is read as the
    first element of a list that ends with the body's own digest: text that
    closes the list early would have to hold its own digest.
    """
    text = F.col(body)
    listed = F.concat(F.lit("["), text, F.lit(',{"digest":"'), F.md5(text), F.lit('"}]'))
    parsed = requests.select(
        "request_id", "received_at", text.alias("body"),
        F.from_json(listed, f"array<struct<history: array<{RECORD}>, digest: string>>", STRICT).alias("parts"),
    )
    whole = (F.size("parts") == 2) & (F.try_element_at("parts", F.lit(2))["digest"] == F.md5("body"))
    # A list with an element that is no object has no records; its elements are read one by one.
    mixed = F.from_json("body", "history array<variant>", STRICT)["history"]

    def record(element: Column) -> Column:
        members = F.try_variant_get(element, "$", "map<string,variant>")
        return F.when(members.isNotNull(), F.struct(*[members[name].alias(name) for name in FEATURE_ORDER]))

    records = F.when(whole, F.coalesce(F.col("parts")[0]["history"], F.transform(mixed, record)))
    parsed = parsed.select("request_id", "received_at", records.alias("records"))
    return parsed.select(
        "request_id",
        "received_at",
        F.when(F.col("records").isNotNull(), F.size("records")).cast("int").alias("n_records"),
        F.transform(F.transform("records", as_text), typed).alias("history"),
    )
