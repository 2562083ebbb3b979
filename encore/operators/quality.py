"""Key rules the star schema declares but appends do not enforce: audits and one row per key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.keys import null_safe_anti


def key_text(c: Column, data_type: T.DataType) -> Column:
    """A key value as text: integers in decimal, timestamps 'yyyy-MM-dd HH:mm:ss.SSS'."""
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSS")
    return c.cast("string")


def duplicate_keys(df: DataFrame, key: str, table: str) -> DataFrame:
    """(table_name, key_value, rows) for key values held by two or more rows."""
    dtype = df.schema[key].dataType
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit(table).alias("table_name"), key_text(F.col(key), dtype).alias("key_value"), "rows")
    )


def orphans(fact: DataFrame, dimensions: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """(dimension, key_value, fact_rows) for non-NULL fact keys missing from their dimension.

    ``dimensions`` gives each dimension's key and rows. One pass over the fact counts the values of
    all keys, each in a row that holds no other key, so the anti-join moves distinct keys only.
    """
    keys = [key for key, _ in dimensions.values()]
    types = {key: fact.schema[key].dataType for key in keys}
    counts = fact.groupingSets([[F.col(key)] for key in keys], *keys).agg(F.count(F.lit(1)).alias("fact_rows"))
    held = [df.select(*[(F.col(k) if k == key else F.lit(None)).cast(types[k]).alias(k) for k in keys]) for key, df in dimensions.values()]
    missing = null_safe_anti(counts.dropna(how="all", subset=keys), reduce(DataFrame.unionByName, held), keys)
    return missing.select(
        F.coalesce(*[F.when(F.col(key).isNotNull(), F.lit(name)) for name, (key, _) in dimensions.items()]).alias("dimension"),
        F.coalesce(*[key_text(F.col(key), types[key]) for key in keys]).alias("key_value"),
        "fact_rows",
    )


def ascending_nulls_last(cols: list[str]) -> Column:
    """A struct that orders rows by ``cols`` ascending with NULLs last (for min_by)."""
    parts = []
    for c in cols:
        parts += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(f"_v_{c}")]
    return F.struct(*parts)


def one_per_key(df: DataFrame, key: str, rank: Column, pick: str = "min") -> DataFrame:
    """One row per key: the row with the least (or greatest) ``rank`` struct.

    ``min_by``/``max_by`` are ordinary aggregates with map-side partial results, so a
    key with many rows is reduced before the shuffle rather than sorted in one task.
    """
    others = [c for c in df.columns if c != key]
    row = F.struct(*[F.col(c) for c in others])
    chosen = F.min_by(row, rank) if pick == "min" else F.max_by(row, rank)
    return df.groupBy(key).agg(chosen.alias("_row")).select(key, *[F.col(f"_row.{c}").alias(c) for c in others])
