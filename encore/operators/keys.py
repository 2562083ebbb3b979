"""Key handling: NOT IN new-key filtering, required columns and dense surrogate ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import checkpoint_root


def new_keys_only(df: DataFrame, target: DataFrame | None, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is NOT IN the target's keys, with SQL semantics.

    An empty target keeps every row, NULL keys included; a target holding a NULL key
    keeps nothing; otherwise NULL keys drop and the rest is an anti-join. Spark plans a
    literal ``NOT IN`` subquery as a broadcast nested-loop join whatever the target's
    size, so the three cases are split here and the last one is an ordinary
    ``left_anti`` that adaptive execution can run as a sort-merge or broadcast join.
    The target's row and NULL counts come from one aggregate over its key column.
    """
    if target is None:
        return df
    keys = target.select(F.col(key).alias("_k"))
    stats = keys.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_k").isNull()).alias("nulls")).first()
    if stats["n"] == 0:
        return df
    if stats["nulls"] > 0:
        return df.limit(0)
    return df.where(F.col(key).isNotNull()).join(
        keys.where(F.col("_k").isNotNull()).distinct(), F.col(key) == F.col("_k"), "left_anti"
    )


def require_not_null(df: DataFrame, columns: list[str], table: str) -> DataFrame:
    """Fail the job (nothing is written) if a required column holds NULL."""
    out = []
    for f in df.columns:
        c = F.col(f"`{f}`")
        if f in columns:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"NULL in required column {table}.{f}"))).otherwise(c)
        out.append(c.alias(f))
    return df.select(*out)


def with_dense_ids(
    rows: DataFrame, id_col: str, order_cols: list[str], start: int = 0, distinct: bool = True
) -> DataFrame:
    """Number rows 0..n-1 (plus ``start``) in the ascending order of ``order_cols``.

    With ``distinct``, repeats are first removed by a hash aggregate that combines
    map-side; the range partitioner then samples that aggregate's shuffle output
    rather than recomputing the rows' whole lineage. The rows are range-partitioned
    on the order columns, sorted within partitions and checkpointed to the shared
    checkpoint folder. The checkpoint fixes partition
    contents and order, so a count per partition (one small row each) gives every
    partition its offset, and each row's id is its offset plus its position in the
    partition. No step gathers the rows into one task, and a retried task recomputes
    the same ids. NULLs sort first, as in an ascending SQL ``ORDER BY``.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    cols = [F.col(f"`{c}`") for c in order_cols]
    source = rows.distinct() if distinct else rows
    # No fixed partition count: adaptive execution merges neighbouring ranges of small
    # inputs, which keeps the global order, and keeps many ranges for large ones.
    ordered = source.repartitionByRange(*cols).sortWithinPartitions(*cols)
    ordered = ordered.checkpoint(eager=True)
    tagged, offsets = with_offsets(ordered, F.count(F.lit(1)))
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    ids = (F.lit(start).cast("bigint") + F.col("_offset") + position).alias(id_col)
    return tagged.join(F.broadcast(offsets), "_part").select(ids, *[F.col(f"`{c}`") for c in rows.columns])


def with_offsets(ordered: DataFrame, size: Column) -> tuple[DataFrame, DataFrame]:
    """Checkpointed rows with their partition and place, and per partition the ``size`` of those before it."""
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    counts = tagged.groupBy("_part").agg(size.alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return tagged, counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))


def with_first_ids(groups: DataFrame, key: str, size: str, start: int = 0) -> DataFrame:
    """(key, first_id): where the ids of each group begin if groups of ``size`` rows are numbered in the order of ``key``."""
    checkpoint_root(groups.sparkSession)
    ordered = groups.repartitionByRange(key).sortWithinPartitions(key).checkpoint(eager=True)
    tagged, offsets = with_offsets(ordered, F.sum(size))
    before = Window.partitionBy("_part").orderBy("_mono").rowsBetween(Window.unboundedPreceding, -1)
    within = tagged.withColumn("_within", F.coalesce(F.sum(size).over(before), F.lit(0)))
    first = F.lit(start).cast("bigint") + F.col("_offset") + F.col("_within")
    return within.join(F.broadcast(offsets), "_part").select(key, first.alias("first_id"))


def next_id(table: DataFrame, id_col: str) -> int:
    """max(id) + 1 of a stored table, or 0 when it is empty (one scalar aggregate)."""
    top = table.agg(F.max(id_col).alias("m")).first()["m"]
    return 0 if top is None else int(top) + 1


def null_safe_anti(df: DataFrame, stored: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of df with no stored row equal on all ``cols``, NULLs equal."""
    renamed = stored.select(*[F.col(f"`{c}`").alias(f"_s_{c}") for c in cols]).distinct()
    cond: Column | None = None
    for c in cols:
        e = F.col(f"`{c}`").eqNullSafe(F.col(f"_s_{c}"))
        cond = e if cond is None else cond & e
    return df.join(renamed, cond, "left_anti")
