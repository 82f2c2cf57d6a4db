"""Store CSV uploads: one row per text line of each uploaded file.

Uploads arrive as ``feed_file, line_no, line, uploaded_at`` rows (a file's
lines in ``line_no`` order, line 1 the header). Everything here is column
expressions over those rows, so files are parsed in parallel however many
there are, and nothing passes through the driver except, for type
inference, one row of per-column flags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.schemas import FEED_COLUMNS

# Whole-cell patterns; ``\z`` anchors at the very end, where ``$`` would
# also match before a trailing line terminator.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INT_TEXT = r"^-?[0-9]+\z"
SIGNED_INT_TEXT = r"^[+-]?[0-9]+\z"
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"
NUMBER_TEXT = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|Inf)\z"


def without_cr(line: Column) -> Column:
    """The line with one trailing carriage return removed."""
    return F.regexp_replace(line, "\r\\z", "")


def unquote(cell: Column) -> Column:
    """Remove one pair of enclosing double quotes."""
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    return F.when(quoted, cell.substr(F.lit(2), F.length(cell) - 2)).otherwise(cell)


def cells(line: Column) -> Column:
    return F.split(without_cr(line), ",")


def cell_at(split: Column, i: int, trim: bool) -> Column:
    c = F.try_element_at(split, F.lit(i + 1))
    return unquote(F.trim(c) if trim else c)


def parse_date(text: Column) -> Column:
    """A real calendar date written ``yyyy-MM-dd``, else null."""
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def parse_long(text: Column) -> Column:
    return F.when(text.rlike(INT_TEXT), text.try_cast("bigint"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines other than each file's header and those of only white space."""
    return lines.filter((F.col("line_no") > 1) & F.col("line").rlike(r"\S"))


def scan_typed(lines: DataFrame) -> DataFrame:
    """Rows with the declared types; unparsable or missing cells are null,
    and no line is dropped for bad content."""
    split = cells(F.col("line"))
    c = [cell_at(split, i, trim=True) for i in range(len(FEED_COLUMNS))]
    return data_lines(lines).select(
        "feed_file",
        "line_no",
        parse_date(c[0]).alias("date"),
        parse_long(c[1]).alias("store_id"),
        parse_long(c[2]).alias("sku_id"),
        F.when(c[3].rlike(NUMBER_TEXT), c[3].try_cast("double")).alias("units_sold"),
        F.when(c[4].rlike(INT_TEXT), c[4].try_cast("int")).alias("promo_flag"),
    )


def _type_flags(text: Column, i: int) -> list[Column]:
    present = text.isNotNull()
    is_int = text.rlike(SIGNED_INT_TEXT)
    return [
        F.count_if(present & ~(is_int & text.try_cast("int").isNotNull())).alias(f"not_int{i}"),
        F.count_if(present & ~(is_int & text.try_cast("bigint").isNotNull())).alias(f"not_long{i}"),
        F.count_if(present & ~text.rlike(NUMBER_TEXT)).alias(f"not_num{i}"),
        F.count_if(present & parse_date(text).isNull()).alias(f"not_date{i}"),
    ]


def infer_types(raw: DataFrame, names: Sequence[str]) -> list[str]:
    """Narrowest type holding every non-null cell of each column: int,
    bigint, double, date, else string. One global aggregate."""
    flags = raw.agg(*[f for i, n in enumerate(names) for f in _type_flags(F.col(n), i)]).first()
    types = []
    for i, _ in enumerate(names):
        if flags[f"not_int{i}"] == 0:
            types.append("int")
        elif flags[f"not_long{i}"] == 0:
            types.append("bigint")
        elif flags[f"not_num{i}"] == 0:
            types.append("double")
        elif flags[f"not_date{i}"] == 0:
            types.append("date")
        else:
            types.append("string")
    return types


def scan_inferred(lines: DataFrame, names: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """Rows with column types inferred over all files together. Cells are
    not trimmed; empty and missing cells are null; extra cells ignored."""
    split = cells(F.col("line"))
    raw = data_lines(lines).select(
        "feed_file",
        "line_no",
        *[
            F.when(cell_at(split, i, trim=False) != "", cell_at(split, i, trim=False)).alias(n)
            for i, n in enumerate(names)
        ],
    )
    types = infer_types(raw, names)
    converters = {
        "int": lambda c: c.try_cast("int"),
        "bigint": lambda c: c.try_cast("bigint"),
        "double": lambda c: c.try_cast("double"),
        "date": lambda c: parse_date(c),
        "string": lambda c: c,
    }
    return raw.select(
        "feed_file",
        "line_no",
        *[converters[t](F.col(n)).alias(n) for n, t in zip(names, types)],
    )


def checked_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its parsed values and the first reason it
    cannot be ingested (null for a valid line)."""
    split = cells(F.col("line"))
    c = [cell_at(split, i, trim=True) for i in range(len(FEED_COLUMNS))]
    date = parse_date(c[0])
    store, sku = parse_long(c[1]), parse_long(c[2])
    units = F.when(c[3].rlike(PLAIN_DECIMAL), c[3].try_cast("double"))
    promo = F.when(c[4].rlike(r"^[01]\z"), c[4].cast("int"))
    n = F.size(split)
    reason = F.coalesce(
        F.when(n != 5, F.format_string("expected 5 cells, got %d", n)),
        F.when(date.isNull(), F.lit("date is not a real yyyy-MM-dd date")),
        F.when(store.isNull(), F.lit("store_id is not an integer")),
        F.when(sku.isNull(), F.lit("sku_id is not an integer")),
        F.when(units.isNull(), F.lit("units_sold is not a non-negative decimal")),
        F.when(promo.isNull(), F.lit("promo_flag is not 0 or 1")),
    )
    return data_lines(lines).select(
        "feed_file",
        "line_no",
        "line",
        "uploaded_at",
        date.alias("date"),
        store.alias("store_id"),
        sku.alias("sku_id"),
        units.alias("units_sold"),
        promo.alias("promo_flag"),
        reason.alias("reason"),
    )


def valid_rows(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNull()).select(
        "feed_file", "line_no", "date", "store_id", "sku_id", "units_sold", "promo_flag",
        "uploaded_at",
    )


def quarantined(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNotNull()).select(
        "feed_file", "line_no", "line", "reason", "uploaded_at"
    )
