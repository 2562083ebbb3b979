"""Dimensions with exactly one row per key, the user upsert and the level history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.time import epoch_millis_to_ntz, week_start
from encore.operators import star
from encore.operators.ordered import ordered_scan
from encore.operators.quality import ascending_nulls_last, one_per_key
from encore.plans.activity import file_day, signed_in, time_bucket
from encore.plans.star import PLAY_TUPLES_SQL
from encore.sources import inputs
from encore.sources.warehouse import Warehouse


def latest_users(log: DataFrame) -> DataFrame:
    """One row per user from their latest play event.

    Ties on ts go to the greater level ('paid' over 'free'), then the greater
    (first_name, last_name, gender) with NULLs lowest.
    """
    plays = signed_in(log).where(F.col("page") == "NextSong").select(
        F.col("userId").cast("int").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        "ts",
    )
    rank = F.struct("ts", "level", "first_name", "last_name", "gender")
    return one_per_key(plays, "user_id", rank, pick="max").select(
        "user_id", "first_name", "last_name", "gender", "level"
    )


def dim_users_latest(spark: SparkSession, base: str) -> DataFrame:
    return latest_users(inputs.play_log(spark, base))


DIM_USERS_LATEST_SQL = """
WITH p AS (SELECT CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name,
                  gender, level, ts FROM play_log WHERE page = 'NextSong' AND userId <> ''),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, level DESC NULLS LAST,
              first_name DESC NULLS LAST, last_name DESC NULLS LAST, gender DESC NULLS LAST) AS rn FROM p)
SELECT user_id, first_name, last_name, gender, level FROM r WHERE rn = 1
"""


def one_artist_per_key(artists: DataFrame) -> DataFrame:
    """First artist variant: a non-empty location, then a latitude, then by value."""
    rank = F.struct(
        (F.col("location").isNull() | (F.col("location") == "")).alias("_no_loc"),
        F.col("latitude").isNull().alias("_no_lat"),
        ascending_nulls_last(["name", "location", "latitude", "longitude"]).alias("_values"),
    )
    return one_per_key(artists, "artist_id", rank)


def dim_artists_one_per_key(spark: SparkSession, base: str) -> DataFrame:
    return one_artist_per_key(star.build_artists(inputs.staged_songs(spark, base)))


DIM_ARTISTS_ONE_PER_KEY_SQL = """
WITH a AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
                  artist_latitude AS latitude, artist_longitude AS longitude FROM song_catalog),
r AS (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY
              (location IS NULL OR location = ''), latitude IS NULL,
              name ASC NULLS LAST, location ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS rn
      FROM a)
SELECT artist_id, name, location, latitude, longitude FROM r WHERE rn = 1
"""


def one_song_per_key(songs: DataFrame) -> DataFrame:
    """First song variant: a known year (not 0), then by value."""
    rank = F.struct(
        F.coalesce(F.col("year") == 0, F.lit(False)).alias("_no_year"),
        ascending_nulls_last(["title", "artist_id", "year", "duration"]).alias("_values"),
    )
    return one_per_key(songs, "song_id", rank)


def dim_songs_one_per_key(spark: SparkSession, base: str) -> DataFrame:
    return one_song_per_key(star.build_songs(inputs.staged_songs(spark, base)))


DIM_SONGS_ONE_PER_KEY_SQL = """
WITH s AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog),
r AS (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY coalesce(year = 0, false),
              title ASC NULLS LAST, artist_id ASC NULLS LAST, year ASC NULLS LAST, duration ASC NULLS LAST) AS rn
      FROM s)
SELECT song_id, title, artist_id, year, duration FROM r WHERE rn = 1
"""


def merge_users(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert: updates replace stored rows of their user_id; other users keep one row.

    A stored user with two rows keeps the 'paid' one, then the greater
    (first_name, last_name, gender) with NULLs lowest.
    """
    rank = F.struct((F.col("level") == "paid").alias("_paid"), "first_name", "last_name", "gender")
    kept = one_per_key(stored, "user_id", rank, pick="max").join(updates.select("user_id"), "user_id", "left_anti")
    cols = ["user_id", "first_name", "last_name", "gender", "level"]
    return kept.select(*cols).unionByName(updates.select(*cols))


def upsert_users(spark: SparkSession, base: str) -> DataFrame:
    """Merge the log's latest user attributes into the stored user dimension.

    The stored table is rewritten from a checkpoint of the merged rows, since a
    Parquet table cannot be overwritten by a plan that reads it.
    """
    wh = Warehouse.scratch(spark, "upsert")
    wh.create_tables(["users"])
    wh.append(inputs.user_snapshot(spark, base), "users")
    merged = merge_users(wh.table("users"), latest_users(inputs.play_log(spark, base))).checkpoint(eager=True)
    merged.write.mode("overwrite").insertInto(wh.name("users"))
    return wh.table("users")


UPSERT_USERS_SQL = f"""
WITH l AS ({DIM_USERS_LATEST_SQL}),
s AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY level = 'paid' DESC NULLS LAST,
              first_name DESC NULLS LAST, last_name DESC NULLS LAST, gender DESC NULLS LAST) AS rn
      FROM user_snapshot)
SELECT user_id, first_name, last_name, gender, level FROM l
UNION ALL
SELECT user_id, first_name, last_name, gender, level FROM s
WHERE rn = 1 AND user_id NOT IN (SELECT user_id FROM l)
"""


def level_periods(log: DataFrame) -> DataFrame:
    """Runs of one level per user: (user_id, level, valid_from, item) of each run's first row.

    ``item`` is the row's place in its session, which orders runs that start at one moment.

    Exact repeats sit next to their original with the same level, so they never start
    a run and the log needs no de-duplication first.
    """
    rows = signed_in(log).select("userId", "ts", "itemInSession", "level")
    order = [F.col("ts"), F.col("itemInSession"), F.col("level")]
    scanned = ordered_scan(rows, ["userId"], order, time_bucket(), previous=["level"])
    starts = scanned.where(~F.col("has_prev") | (F.col("prev_level") != F.col("level")))
    return starts.select(
        F.col("userId").cast("int").alias("user_id"),
        "level",
        epoch_millis_to_ntz("ts").alias("valid_from"),
        F.col("itemInSession").cast("bigint").alias("item"),
    )


def merge_level_history(history: DataFrame, recent: DataFrame, since: int) -> DataFrame:
    """Bring a stored type-2 history up to date with the log's rows from ``since`` (epoch ms) on.

    ``recent`` holds every such row, those of earlier deliveries too, so a late row takes effect at its
    own time. Periods that ended before ``since`` stay as stored. The one then open is closed where
    the level next changes; a user whose level stays the same keeps it open. Only periods, a few per
    user, are windowed.
    """
    start = epoch_millis_to_ntz(F.lit(since))
    past = history.where(F.col("valid_from") < start)
    ended = F.coalesce(F.col("valid_to") < start, F.lit(False))
    still_open = past.where(~ended).select("user_id", F.col("level").alias("open_level"), F.col("valid_from").alias("open_from"))
    runs = level_periods(recent).join(still_open.select("user_id", "open_level"), "user_id", "left")
    in_order = Window.partitionBy("user_id").orderBy("valid_from", "item", "level")
    continues = (F.col("place") == 1) & F.col("level").eqNullSafe(F.col("open_level"))
    fresh = runs.withColumn("place", F.row_number().over(in_order)).where(~continues)
    following = F.lead("valid_from").over(in_order)
    fresh = fresh.select("user_id", "level", "valid_from", following.alias("valid_to"), following.isNull().alias("is_current"))
    changed = fresh.groupBy("user_id").agg(F.min("valid_from").alias("changed"))
    closed = still_open.join(changed, "user_id", "left").select(
        "user_id", F.col("open_level").alias("level"), F.col("open_from").alias("valid_from"),
        F.col("changed").alias("valid_to"), F.col("changed").isNull().alias("is_current"),
    )
    return past.where(ended).unionByName(closed).unionByName(fresh)


LEVEL_HISTORY = "user_level_history"
LEVEL_HISTORY_COLUMNS = "user_id int, level string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"


def update_level_history(wh: Warehouse, log: DataFrame, delivered: DataFrame) -> None:
    """Merge a delivery of the log into the stored history; ``log`` holds all rows so far, the delivery included."""
    since = delivered.agg(F.min("ts")).first()[0]
    if not wh.exists(LEVEL_HISTORY):
        wh.save_extra(wh.spark.createDataFrame([], LEVEL_HISTORY_COLUMNS), LEVEL_HISTORY)
    if since is None:
        return
    merged = merge_level_history(wh.table(LEVEL_HISTORY), log.where(F.col("ts") >= since), since)
    merged.checkpoint(eager=True).write.mode("overwrite").insertInto(wh.name(LEVEL_HISTORY))
    wh.refresh(LEVEL_HISTORY)


def scd2_user_levels(spark: SparkSession, base: str) -> DataFrame:
    """Type-2 history of user levels, kept up to date as the log arrives week by week."""
    wh, log = Warehouse.scratch(spark, "levels"), inputs.play_log(spark, base)
    week = week_start(file_day())
    for (last,) in log.select(week).distinct().orderBy(F.asc_nulls_first(week)).collect():
        so_far = log.where(week.isNull() | (week <= F.lit(last)))
        update_level_history(wh, so_far, log.where(week.eqNullSafe(F.lit(last))))
    return wh.table(LEVEL_HISTORY)


SCD2_USER_LEVELS_SQL = """
WITH r AS (SELECT DISTINCT * FROM play_log WHERE userId <> ''),
o AS (SELECT userId, level, ts, lag(level) OVER (PARTITION BY userId ORDER BY ts, itemInSession, level) AS prev,
             row_number() OVER (PARTITION BY userId ORDER BY ts, itemInSession, level) AS rn FROM r),
s AS (SELECT CAST(userId AS INTEGER) AS user_id, level, epoch_ms(ts) AS valid_from, rn FROM o
      WHERE rn = 1 OR prev <> level)
SELECT user_id, level, valid_from, lead(valid_from) OVER (PARTITION BY user_id ORDER BY rn) AS valid_to,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY rn) IS NULL AS is_current
FROM s
"""


PLAYS_BY_LEVEL_LATEST_SQL = f"""
WITH f AS ({PLAY_TUPLES_SQL}), u AS ({DIM_USERS_LATEST_SQL})
SELECT CAST(count(*) AS BIGINT) AS plays, u.level FROM f JOIN u ON f.user_id = u.user_id GROUP BY u.level
"""
