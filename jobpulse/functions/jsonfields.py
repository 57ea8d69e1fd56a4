"""Typed field checks on JSON text, built on Spark's VARIANT type.

``try_parse_json`` parses each value once into a VARIANT; ``schema_of_variant``
then tells the JSON type of any member exactly (a JSON integer reads BIGINT,
``5.0`` reads DECIMAL, text reads STRING, a JSON null VOID, an absent member
NULL). That lets a decoder accept or reject a record by the same rules a strict
JSON schema would apply, without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


END = "end-of-record"


def parse_with_end(text: Column) -> Column:
    """VARIANT of JSON text followed by a marker in one array, null when that is not valid JSON.

    The parser ignores what follows a complete value; within an array nothing can follow
    unnoticed. Stage the result as a column and check it with ``alone``."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END}"]')))


def alone(parsed: Column) -> Column:
    """What ``parse_with_end`` gave, null unless the text held just one value. Read it with ``get``."""
    single = (F.try_variant_get(parsed, "$[1]", "string") == END) & F.variant_get(parsed, "$[2]", "variant").isNull()
    return F.when(single, parsed)


def get(v: Column, path: str, spark_type: str) -> Column:
    """A member of a parsed value by its path from ``$``, read in place; null if it has another type."""
    return F.try_variant_get(v, path.replace("$", "$[0]", 1), spark_type)


def text_date(s: Column) -> Column:
    """yyyy-MM-dd text as a DATE, null unless it is a valid calendar date."""
    return F.when(s.rlike(DATE_PATTERN), s.try_cast("date"))


def text_datetime(s: Column) -> Column:
    """yyyy-MM-dd HH:mm:ss text as a TIMESTAMP in the session zone, null unless valid."""
    return F.when(s.rlike(DATETIME_PATTERN), s.try_cast("timestamp"))
