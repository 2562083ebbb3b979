"""Pairs of time spans that overlap, found by equality joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import checkpoint_root


def overlapping_pairs(spans: DataFrame, keys: list[str], owner: str) -> DataFrame:
    """Each two spans of one key and different owners that share a moment: once, as ``a``, ``b``, ``since``, ``till``.

    Spans run from ``since`` (included) to ``till`` (excluded), both whole numbers. Of two spans
    that overlap, the later one starts within the earlier one. So each span lies in time buckets at
    least as wide as itself, two at most however long it is, and each start looks for spans in its
    own bucket of every width in use. ``since`` and ``till`` bound the common time; ``a`` is the
    smaller owner. Spans without a key or an owner, or of no length, meet nothing.
    """
    checkpoint_root(spans.sparkSession)
    length = F.col("till") - F.col("since")
    spans = spans.where(length > 0).withColumn("doublings", F.length(F.bin(length - 1))).checkpoint(eager=True)
    in_use = [r[0] for r in spans.select("doublings").distinct().collect()]  # one small number per doubling of length
    first, last = (F.expr(f"shiftright({x}, doublings)") for x in ("since", "till - 1"))
    held = spans.withColumn("bucket", F.explode(F.sequence(first, last)))
    starts = (
        spans.withColumn("doublings", F.explode(F.array(*map(F.lit, in_use)).cast("array<int>")))
        .withColumn("bucket", first)
        .withColumnsRenamed({"since": "since_2", "till": "till_2", owner: "owner_2"})
    )
    met = held.join(starts, [*keys, "doublings", "bucket"]).where(
        (F.col(owner) != F.col("owner_2")) & (F.col("since_2") < F.col("till"))
        & ((F.col("since") < F.col("since_2")) | ((F.col("since") == F.col("since_2")) & (F.col(owner) < F.col("owner_2"))))
    )
    return met.select(
        *keys, F.least(owner, "owner_2").alias("a"), F.greatest(owner, "owner_2").alias("b"),
        F.col("since_2").alias("since"), F.least("till", "till_2").alias("till"),
    )
