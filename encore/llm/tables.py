"""Small helpers that the training-data operators share: reading, saving and sizing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.session import scratch_path


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def save(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    The table on shared storage replaces the plan behind it: later steps neither repeat
    the work nor lose it with an executor.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def blocks_for(rows: int, rows_per_block: int) -> int:
    """How many hash blocks keep each at about ``rows_per_block`` rows; at least one."""
    return max(1, -(-rows // rows_per_block))
