"""Validation of parsed forecast requests.

A request can be scored when its body is a JSON object with a ``history``
list, every element is an object, every record's eight fields convert, and
the list holds exactly ``lookback`` records. Structure and field problems
are reported before length problems. Invalid requests get an error text
instead of failing the job; record order, dates and value ranges are not
checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.schemas import FEATURE_ORDER, LOOKBACK

NOT_A_REQUEST = "body must be a JSON object whose history is a list of records"


def _record_error(record: Column, index: Column, features: Sequence[str]) -> Column:
    field_errors = [
        F.when(
            record[f].isNull(),
            F.format_string(f"history[%d].{f} is missing or not a valid number", index),
        )
        for f in features
    ]
    return F.when(
        record.isNull(), F.format_string("history[%d] is not an object", index)
    ).otherwise(F.coalesce(*field_errors))


def request_error(
    history: Column,
    n_records: Column,
    lookback: int = LOOKBACK,
    features: Sequence[str] = FEATURE_ORDER,
) -> Column:
    """Error text for a parsed request, null when it can be scored."""
    record_errors = F.filter(
        F.transform(history, lambda r, i: _record_error(r, i, features)),
        lambda e: e.isNotNull(),
    )
    length_error = F.when(
        n_records != lookback,
        F.format_string(f"history must contain exactly {lookback} records, got %d", n_records),
    )
    return F.when(history.isNull(), F.lit(NOT_A_REQUEST)).otherwise(
        F.coalesce(F.try_element_at(record_errors, F.lit(1)), length_error)
    )


def validate_requests(parsed: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """``request_id, received_at, valid, error`` per parsed request."""
    error = request_error(F.col("history"), F.col("n_records"), lookback)
    return parsed.select(
        "request_id", "received_at", error.isNull().alias("valid"), error.alias("error")
    )
