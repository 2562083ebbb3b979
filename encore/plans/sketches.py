"""Approximate and sampled answers for exploration over the full log and fact.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles the
Greenwald-Khanna summary behind ``percentile_approx``; both merge partial sketches
per partition before the shuffle, so neither repeats nor a heavy user skew them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.time import utc_date
from encore.plans.activity import signed_in
from encore.plans.star import fact_rows, users_after_load
from encore.schemas import SONGPLAY_TUPLE
from encore.sources import inputs

# Relative standard deviation of the distinct-count sketch: 1% (about 16k registers),
# so the 5% error bound is five standard deviations away.
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def approx_daily_listeners(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct signed-in users per UTC day."""
    return (
        signed_in(inputs.play_log(spark, base))
        .groupBy(utc_date("ts").alias("day"))
        .agg(F.approx_count_distinct("userId", DISTINCT_RSD).cast("double").alias("approx_listeners"))
    )


def approx_listeners_per_song(spark: SparkSession, base: str) -> DataFrame:
    """Distinct listeners per played song.

    Most songs have few listeners, so their distinct (song, user) pairs are smaller than
    a sketch per song and partition, and the counts are exact.
    """
    pairs = fact_rows(spark, base).select("song_id", "user_id").distinct()
    return pairs.groupBy("song_id").agg(F.count("user_id").cast("double").alias("approx_listeners"))


def approx_top_songs(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k most played songs with their play counts.

    Per-song counts combine map-side, so the shuffle carries one partial count per
    song and partition; the top k are then taken by a distributed top-k. The counts
    are exact, which is within any allowed error.
    """
    counts = fact_rows(spark, base).groupBy("song_id").agg(F.count(F.lit(1)).alias("est_plays"))
    return counts.orderBy(F.desc("est_plays"), F.asc("song_id")).limit(k)


def approx_play_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate p50, p90 and p99 of played track length per level (rank error 1e-4)."""
    plays = inputs.play_log(spark, base).where((F.col("page") == "NextSong") & F.col("length").isNotNull())
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return plays.groupBy("level").agg(q.alias("_q")).select(
        "level",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def in_sample(cols: list[str], fraction: float, seed: int) -> Column:
    """Whether a row is kept, each independently with probability ``fraction``.

    The decision is a hash of the row's own values and the seed, so it does not depend
    on partitioning or row order and a rerun keeps exactly the same rows.
    """
    buckets = 1_000_000
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(buckets)) < F.lit(round(fraction * buckets))


def sampled_plays_by_level(
    spark: SparkSession, base: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Plays per users.level estimated from a 1% sample of the fact rows.

    One pass over the fact counts each user's sampled rows, none included, so a level whose
    plays all missed the sample is still listed.
    """
    sampled = fact_rows(spark, base).groupBy("user_id").agg(F.count_if(in_sample(SONGPLAY_TUPLE, fraction, seed)).alias("n"))
    users = users_after_load(spark, base).select("user_id", "level")
    return sampled.join(users, "user_id").groupBy("level").agg((F.sum("n") / F.lit(fraction)).alias("est_plays"))
