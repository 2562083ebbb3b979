"""Catalog checks and the catalog-match view of plays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.time import calendar_parts, utc_date
from encore.sources import inputs



def is_play() -> Column:
    return F.col("page") == "NextSong"



def squeeze(c: Column) -> Column:
    """Trim white space at both ends and lower-case (Unicode) for near-match checks."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def unmatched_plays(spark: SparkSession, base: str) -> DataFrame:
    """Played (artist, song) pairs without an exact catalog match, flagged for near misses.

    Plays are first reduced to one row per distinct (artist, song) with its count, so
    both catalog joins move one row per track rather than one per play.
    """
    tracks = (
        inputs.play_log(spark, base).where(is_play()).groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays"))
    )
    catalog = inputs.song_catalog(spark, base)
    exact = catalog.select(F.col("artist_name").alias("artist"), F.col("title").alias("song")).distinct()
    near = catalog.select(
        squeeze(F.col("artist_name")).alias("_a"), squeeze(F.col("title")).alias("_s")
    ).distinct().withColumn("near_match", F.lit(True))
    missed = tracks.join(exact, ["artist", "song"], "left_anti")
    return (
        missed.join(near, (squeeze(F.col("artist")) == F.col("_a")) & (squeeze(F.col("song")) == F.col("_s")), "left")
        .select("artist", "song", "plays", F.coalesce("near_match", F.lit(False)).alias("near_match"))
    )


UNMATCHED_PLAYS_SQL = """
WITH p AS (SELECT artist, song, count(*) AS plays FROM play_log WHERE page = 'NextSong' GROUP BY ALL),
m AS (SELECT * FROM p WHERE NOT EXISTS (SELECT 1 FROM song_catalog s WHERE s.artist_name = p.artist AND s.title = p.song))
SELECT artist, song, CAST(plays AS BIGINT) AS plays,
       EXISTS (SELECT 1 FROM song_catalog s
               WHERE lower(regexp_replace(s.artist_name, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(m.artist, '^\\s+|\\s+$', '', 'g'))
                 AND lower(regexp_replace(s.title, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(m.song, '^\\s+|\\s+$', '', 'g'))) AS near_match
FROM m
"""


def catalog_match_rate_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day, the share of play events with at least one exact catalog match."""
    plays = inputs.play_log(spark, base).where(is_play())
    per_track = plays.groupBy(utc_date("ts").alias("day"), "artist", "song").agg(F.count(F.lit(1)).alias("n"))
    exact = (
        inputs.song_catalog(spark, base)
        .select(F.col("artist_name").alias("artist"), F.col("title").alias("song"))
        .distinct()
        .withColumn("_hit", F.lit(1))
    )
    flagged = per_track.join(exact, ["artist", "song"], "left")
    return (
        flagged.groupBy("day")
        .agg(
            F.sum("n").cast("bigint").alias("plays"),
            F.sum(F.when(F.col("_hit") == 1, F.col("n")).otherwise(0)).cast("bigint").alias("matched"),
        )
        .withColumn("match_rate", F.col("matched") / F.col("plays"))
    )


CATALOG_MATCH_RATE_BY_DAY_SQL = """
WITH p AS (SELECT CAST(epoch_ms(ts) AS DATE) AS day,
                  EXISTS (SELECT 1 FROM song_catalog s WHERE s.artist_name = l.artist AND s.title = l.song) AS hit
           FROM play_log l WHERE page = 'NextSong')
SELECT day, CAST(count(*) AS BIGINT) AS plays, CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS matched,
       count(*) FILTER (WHERE hit) / count(*) AS match_rate
FROM p GROUP BY day
"""


def artist_location_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Artists whose catalog records disagree on location or coordinates."""
    variants = (
        inputs.song_catalog(spark, base)
        .select("artist_id", "artist_location", "artist_latitude", "artist_longitude")
        .distinct()
        .groupBy("artist_id")
        .agg(F.count(F.lit(1)).cast("int").alias("variants"))
    )
    return variants.where(F.col("variants") >= 2)


ARTIST_LOCATION_CONFLICTS_SQL = """
SELECT artist_id, CAST(count(*) AS INTEGER) AS variants
FROM (SELECT DISTINCT artist_id, artist_location, artist_latitude, artist_longitude FROM song_catalog)
GROUP BY artist_id HAVING count(*) >= 2
"""


def duplicate_catalog_tracks(spark: SparkSession, base: str) -> DataFrame:
    """(artist_name, title) pairs carried by two or more song ids."""
    return (
        inputs.song_catalog(spark, base)
        .select("artist_name", "title", "song_id")
        .distinct()
        .groupBy("artist_name", "title")
        .agg(F.count(F.lit(1)).alias("song_ids"))
        .where(F.col("song_ids") >= 2)
    )


DUPLICATE_CATALOG_TRACKS_SQL = """
SELECT artist_name, title, CAST(count(DISTINCT song_id) AS BIGINT) AS song_ids
FROM song_catalog GROUP BY artist_name, title HAVING count(DISTINCT song_id) >= 2
"""


def calendar_parts_of(dates: DataFrame, col: str) -> DataFrame:
    """Distinct non-NULL values of a date or timestamp column with the time dimension's parts."""
    stamps = (
        dates.select(F.col(col).cast("timestamp_ntz").alias("start_time"))
        .where(F.col("start_time").isNotNull())
        .distinct()
    )
    return stamps.select("start_time", *calendar_parts("start_time"))


def calendar_parts_orders(spark: SparkSession, base: str) -> DataFrame:
    """The time dimension's calendar parts over order dates spanning several years."""
    return calendar_parts_of(inputs.read(spark, base, "orders"), "o_orderdate")


CALENDAR_PARTS_ORDERS_SQL = """
SELECT DISTINCT CAST(o_orderdate AS TIMESTAMP) AS start_time,
       CAST(hour(o_orderdate) AS INTEGER) AS hour, CAST(day(o_orderdate) AS INTEGER) AS day,
       CAST(weekofyear(o_orderdate) AS INTEGER) AS week, CAST(month(o_orderdate) AS INTEGER) AS month,
       CAST(year(o_orderdate) AS INTEGER) AS year, CAST(dayofweek(o_orderdate) AS VARCHAR) AS weekday
FROM orders WHERE o_orderdate IS NOT NULL
"""
