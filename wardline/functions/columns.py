"""Column expressions shared by the operators; all stay inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading decimal number of a lab result once thousands commas are removed:
# '110 mg/dL' reads 110, 'pending' and '<5' read nothing.
LEADING_NUMBER = r"^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)"


def is_missing(value: Column) -> Column:
    """NULL or NaN."""
    return value.isNull() | F.isnan(value)


def parse_number(text: Column) -> Column:
    """US-formatted number with optional trailing text; NULL unless finite."""
    # Filters work out a column anew at each mention, so the text is searched in as few places as possible.
    value = F.regexp_extract(F.replace(text, F.lit(","), F.lit("")), LEADING_NUMBER, 1).try_cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def parse_instant(text: Column) -> Column:
    """ISO 8601 local time with a zone suffix (Z, +hh:mm, +hhmm, +hh) as an instant."""
    return F.try_to_timestamp(F.trim(text))


def utc_day(instant: Column) -> Column:
    """The day of an instant in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / 86_400_000_000).cast("int"))


def sigmoid(z: Column) -> Column:
    """Logistic function without overflow for large |z|."""
    return F.when(z >= 0, 1.0 / (1.0 + F.exp(-z))).otherwise(F.exp(z) / (1.0 + F.exp(z)))


def keyed_uniform(seed: int, key: Column, round_: Column | int = 0) -> Column:
    """A uniform draw in [0, 1) fixed by (seed, key, round).

    The first eight hex digits of md5('seed:key:round') over 2^32: independent of
    row order and partitioning, and repeatable in any SQL engine with md5.
    """
    token = F.concat_ws(":", F.lit(str(seed)), key.cast("string"), F.lit(round_).cast("string")
                        if isinstance(round_, int) else round_.cast("string"))
    return F.conv(F.substring(F.md5(token), 1, 8), 16, 10).cast("double") / float(2 ** 32)


def icd9_category(code: Column) -> Column:
    """ICD-9 roll-up: four characters for E codes, three for all others."""
    return F.when(code.startswith("E"), F.substring(code, 1, 4)).otherwise(F.substring(code, 1, 3))
