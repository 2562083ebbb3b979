"""Typing rules applied when raw JSON values become staging columns.

Raw values arrive either as JSON text (every leaf read as a string, so quoted and bare
numbers look alike) or as already-typed Parquet columns. The rules below give the same
result for both: an empty string in a numeric field is NULL, numbers land in
decimal(18,0) with half-up rounding, and a value that is not a number fails the job
(ANSI casts raise instead of returning NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.time import epoch_millis_to_ntz

DEC18 = T.DecimalType(18, 0)


def blank_to_null(c: Column) -> Column:
    """'' (after trimming) becomes NULL; other values pass through."""
    return F.when(F.trim(c.cast("string")) == "", F.lit(None)).otherwise(c)


def to_decimal18(c: Column, source_type: T.DataType) -> Column:
    """A JSON number (bare or quoted) to decimal(18,0), rounding half up."""
    if isinstance(source_type, T.StringType):
        return blank_to_null(c).cast(DEC18)
    if isinstance(source_type, (T.DoubleType, T.FloatType)):
        return F.round(c, 0).cast(DEC18)
    return c.cast(DEC18)


def to_epoch_timestamp(c: Column, source_type: T.DataType) -> Column:
    """Epoch milliseconds (bare or quoted) to a UTC timestamp_ntz."""
    if isinstance(source_type, T.StringType):
        ms = blank_to_null(c).cast(DEC18).cast("bigint")
    else:
        ms = c.cast("bigint")
    return epoch_millis_to_ntz(ms)


def to_int_strict(c: Column, source_type: T.DataType) -> Column:
    """A whole number, bare or quoted, to int; '' is NULL; anything else fails."""
    if isinstance(source_type, T.StringType):
        number = blank_to_null(c)
        whole = number.cast(DEC18)
        broken = F.raise_error(F.concat(F.lit("not a whole number: "), number))
        return F.when(number.cast("double") != whole.cast("double"), broken).otherwise(whole.cast("int"))
    return c.cast("int")


def to_double(c: Column, source_type: T.DataType) -> Column:
    if isinstance(source_type, T.StringType):
        return blank_to_null(c).cast("double")
    return c.cast("double")


def single_char(c: Column, name: str) -> Column:
    """Fail the job when a one-character column holds a longer value."""
    return F.when(
        F.length(c) > 1, F.raise_error(F.lit(f"value too long for {name} (one character)"))
    ).otherwise(c)


def fail_if_null(c: Column, message: str) -> Column:
    return F.when(c.isNull(), F.raise_error(F.lit(message))).otherwise(c)
