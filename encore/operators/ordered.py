"""Ordered scans per key that stay distributed when one key holds a large share of rows.

A plain ``Window.partitionBy(user).orderBy(ts)`` sends every row of a user to one task;
with one user making a tenth of the log that task holds a tenth of the data. The scan
here works in two levels instead. Rows are windowed within (key, bucket), where the
bucket is a coarse step of the leading order column (a minute of event time, say), so
no task holds more than one bucket of one key. A summary with one row per non-empty
(key, bucket) - its last row and its flag totals - is then scanned per key; its size
per key is bounded by the number of buckets, not by the key's rows. Joining the
summary back gives each bucket's first row its true predecessor and each row its
running totals. The bucket must never decrease along the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_scan(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    bucket: Column,
    previous: list[str] = (),
    running: list[str] = (),
) -> DataFrame:
    """Add ``prev_<c>`` (value of c on the previous row of the key, NULL on the first),
    ``has_prev`` and ``run_<f>`` (inclusive running sum of numeric column f).

    ``order`` holds plain column expressions sorted ascending with NULLs first.
    """
    previous, running = list(previous), list(running)
    key_cols = [F.col(f"`{k}`") for k in keys]
    within = Window.partitionBy(*key_cols, F.col("_bucket")).orderBy(*order)
    cum = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_struct = F.struct(*[F.col(f"`{c}`").alias(c) for c in previous]) if previous else F.lit(1)
    order_struct = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])

    bucketed = df.withColumn("_bucket", bucket)
    rows = bucketed.select(
        "*",
        F.lag(prev_struct).over(within).alias("_lag"),
        *[F.sum(F.col(f"`{f}`")).over(cum).alias(f"_cum_{f}") for f in running],
    )
    summary = bucketed.groupBy(*key_cols, "_bucket").agg(
        F.max_by(prev_struct, order_struct).alias("_last"),
        *[F.sum(F.col(f"`{f}`")).alias(f"_tot_{f}") for f in running],
    )
    across = Window.partitionBy(*key_cols).orderBy("_bucket")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *key_cols,
        "_bucket",
        F.lag("_last").over(across).alias("_prev_bucket_last"),
        *[F.coalesce(F.sum(f"_tot_{f}").over(before), F.lit(0)).alias(f"_base_{f}") for f in running],
    )
    joined = rows.join(summary, [*keys, "_bucket"])
    prev = F.coalesce(F.col("_lag"), F.col("_prev_bucket_last"))
    out = [F.col(f"`{c}`") for c in df.columns]
    out.append(prev.isNotNull().alias("has_prev"))
    out += [prev.getField(c).alias(f"prev_{c}") for c in previous]
    out += [(F.col(f"_base_{f}") + F.col(f"_cum_{f}")).alias(f"run_{f}") for f in running]
    return joined.select(*out)


def gap_sessions(df: DataFrame, keys: list[str], ts: str, gap: int, bucket: Column) -> DataFrame:
    """Number each key's rows into sessions that break where ``ts`` jumps by more than ``gap``.

    One window within (key, bucket) gives each row its predecessor's ts and a running
    count of the breaks inside the bucket. A summary of each bucket (first and last ts,
    breaks inside) is aggregated on the window's own partitioning, and a scan over
    the buckets of a key decides whether each bucket opens a new session and how many
    sessions came before it. Adds ``session_no`` (1-based within the key).
    """
    key_cols = [F.col(f"`{k}`") for k in keys]
    t = F.col(f"`{ts}`")
    within = Window.partitionBy(*key_cols, F.col("_bucket")).orderBy(t)
    cum = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lagged = df.withColumn("_bucket", bucket).withColumn("_lag", F.lag(t).over(within))
    inner_break = (F.col("_lag").isNotNull() & (t - F.col("_lag") > gap)).cast("int")
    rows = lagged.withColumn("_inner", inner_break).withColumn("_cum", F.sum("_inner").over(cum))
    summary = rows.groupBy(*key_cols, "_bucket").agg(
        F.min(t).alias("_first"), F.max(t).alias("_last"), F.sum("_inner").alias("_breaks")
    )
    across = Window.partitionBy(*key_cols).orderBy("_bucket")
    opens = (F.lag("_last").over(across).isNull() | (F.col("_first") - F.lag("_last").over(across) > gap)).cast("int")
    summary = summary.withColumn("_opens", opens).withColumn("_count", F.col("_opens") + F.col("_breaks"))
    summary = summary.select(
        *key_cols,
        "_bucket",
        "_opens",
        F.coalesce(F.sum("_count").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    )
    joined = rows.join(summary, [*keys, "_bucket"])
    return joined.select(
        *[F.col(f"`{c}`") for c in df.columns],
        (F.col("_before") + F.col("_opens") + F.col("_cum")).alias("session_no"),
    )


def consecutive_pairs(df: DataFrame, keys: list[str], order: list[Column], bucket: Column, col: str) -> DataFrame:
    """One row (keys..., prev_<col>, <col>) per pair of consecutive rows of a key.

    Pairs inside a bucket come from one window within (key, bucket); a pair that
    straddles two buckets joins the last value of one bucket to the first of the next,
    both taken from a per-bucket summary, so the rows are never joined back. Rows that
    tie on every order column must agree on ``col`` (as when ``col`` is itself the last
    order column).
    """
    key_cols = [F.col(f"`{k}`") for k in keys]
    c = F.col(f"`{col}`")
    order_struct = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    bucketed = df.withColumn("_bucket", bucket)
    within = Window.partitionBy(*key_cols, F.col("_bucket")).orderBy(*order)
    inner = (
        bucketed.select(*key_cols, F.lag(c).over(within).alias(f"prev_{col}"), c, F.row_number().over(within).alias("_rn"))
        .where(F.col("_rn") > 1)
        .drop("_rn")
    )
    ends = bucketed.groupBy(*key_cols, "_bucket").agg(
        F.min_by(c, order_struct).alias("_first"), F.max_by(c, order_struct).alias("_last")
    )
    across = Window.partitionBy(*key_cols).orderBy("_bucket")
    boundary = (
        ends.select(
            *key_cols,
            F.lag("_last").over(across).alias(f"prev_{col}"),
            F.col("_first").alias(col),
            F.lag(F.lit(1)).over(across).isNotNull().alias("_has"),
        )
        .where("_has")
        .drop("_has")
    )
    return inner.unionByName(boundary)


def latest_before(df: DataFrame, keys: list[str], order: list[Column], bucket: Column, value: str) -> DataFrame:
    """Add ``latest_<value>``: the last ``value`` other than NULL on the rows of the key before each row.

    This joins each row to the latest earlier one that carries a value, without a range
    condition. NULL if there is none. Keys must not be NULL.
    """
    key_cols, v = [F.col(f"`{k}`") for k in keys], F.col(f"`{value}`")
    bucketed = df.withColumn("_bucket", bucket)
    within = Window.partitionBy(*key_cols, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(*key_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    order_struct = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    ends = bucketed.where(v.isNotNull()).groupBy(*key_cols, "_bucket").agg(F.max_by(v, order_struct).alias("_last"))
    every = bucketed.select(*key_cols, "_bucket").distinct().join(ends, [*keys, "_bucket"], "left")
    earlier = every.select(*key_cols, "_bucket", F.last("_last", ignorenulls=True).over(across).alias("_earlier"))
    rows = bucketed.withColumn("_own", F.last(v, ignorenulls=True).over(within))
    return rows.join(earlier, [*keys, "_bucket"]).select(
        *[F.col(f"`{c}`") for c in df.columns], F.coalesce("_own", "_earlier").alias(f"latest_{value}")
    )
