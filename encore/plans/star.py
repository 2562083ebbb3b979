"""Star-schema jobs over a folder of input tables (see ``encore.sources.inputs``).

Each job builds its rows with the transforms in ``encore.operators.star``, appends
them to a table of a fresh warehouse under the shared checkpoint folder, and returns
the appended rows read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import star
from encore.plans import pipeline
from encore.sources import inputs
from encore.sources.warehouse import Warehouse

# DuckDB SQL over the input tables stating what each job returns. Ids follow the
# ascending order of the eight tuple columns, NULLs first.
PLAY_TUPLES_SQL = """
SELECT DISTINCT epoch_ms(p.ts) AS start_time,
       CAST(NULLIF(p.userId, '') AS INTEGER) AS user_id,
       p.level, s.song_id, s.artist_id,
       CAST(p.sessionId AS INTEGER) AS session_id,
       p.location, p.userAgent AS user_agent
FROM play_log p
JOIN song_catalog s ON p.artist = s.artist_name AND p.song = s.title
WHERE p.page = 'NextSong'
"""

SONGPLAYS_SQL = f"""
WITH t AS ({PLAY_TUPLES_SQL})
SELECT CAST(row_number() OVER (ORDER BY start_time NULLS FIRST, user_id NULLS FIRST,
            level NULLS FIRST, song_id NULLS FIRST, artist_id NULLS FIRST,
            session_id NULLS FIRST, location NULLS FIRST, user_agent NULLS FIRST) - 1 AS BIGINT)
         AS songplay_id,
       start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM t
"""

NEW_USERS_SQL = """
SELECT DISTINCT CAST(NULLIF(userId, '') AS INTEGER) AS user_id,
       firstName AS first_name, lastName AS last_name, gender, level
FROM play_log
WHERE page = 'NextSong'
  AND CAST(NULLIF(userId, '') AS INTEGER) NOT IN (SELECT user_id FROM user_snapshot)
"""

USERS_AFTER_LOAD_SQL = f"""
SELECT user_id, first_name, last_name, gender, level FROM user_snapshot
UNION ALL
({NEW_USERS_SQL})
"""

SONGS_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog
"""

ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_catalog
"""

TIME_SQL = """
SELECT DISTINCT epoch_ms(ts) AS start_time,
       CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour,
       CAST(day(epoch_ms(ts)) AS INTEGER) AS day,
       CAST(weekofyear(epoch_ms(ts)) AS INTEGER) AS week,
       CAST(month(epoch_ms(ts)) AS INTEGER) AS month,
       CAST(year(epoch_ms(ts)) AS INTEGER) AS year,
       CAST(dayofweek(epoch_ms(ts)) AS VARCHAR) AS weekday
FROM play_log
"""


def _append_and_read(wh: Warehouse, rows: DataFrame, table: str) -> DataFrame:
    wh.create_tables([table])
    wh.append(rows, table)
    return wh.table(table)


def build_songplays(spark: SparkSession, base: str) -> DataFrame:
    """Song-play fact rows appended to an empty songplays table, read back."""
    wh = Warehouse.scratch(spark, "songplays")
    return _append_and_read(wh, fact_with_ids(spark, base), "songplays")


def build_users(spark: SparkSession, base: str) -> DataFrame:
    """User tuples of play events for ids the stored user dimension lacks.

    The stored dimension is seeded from ``user_snapshot``; the new rows are
    checkpointed before they are appended so the returned rows are exactly those
    written (re-evaluating the NOT IN after the append would find them stored).
    """
    wh = Warehouse.scratch(spark, "users")
    wh.create_tables(["users"])
    wh.append(inputs.user_snapshot(spark, base), "users")
    fresh = star.build_users(inputs.staged_events(spark, base), wh.table("users")).checkpoint(eager=True)
    wh.append(fresh, "users")
    return fresh


def build_songs(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse.scratch(spark, "songs")
    return _append_and_read(wh, star.build_songs(inputs.staged_songs(spark, base)), "songs")


def build_artists(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse.scratch(spark, "artists")
    return _append_and_read(wh, star.build_artists(inputs.staged_songs(spark, base)), "artists")


def build_time(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse.scratch(spark, "time")
    return _append_and_read(wh, star.build_time(inputs.staged_events(spark, base)), "time")


def users_after_load(spark: SparkSession, base: str) -> DataFrame:
    """The user dimension after one load: the stored snapshot plus the new tuples."""
    snapshot = inputs.user_snapshot(spark, base)
    fresh = star.build_users(inputs.staged_events(spark, base), snapshot)
    return snapshot.select(*fresh.columns).unionByName(fresh)


def log_parts(spark: SparkSession, base: str) -> int:
    return star.parts_for(inputs.play_log(spark, base).count())


def fact_rows(spark: SparkSession, base: str) -> DataFrame:
    """The distinct fact tuples (without ids) that reports aggregate."""
    return star.songplay_rows(inputs.staged_events(spark, base), inputs.staged_songs(spark, base), log_parts(spark, base))


def fact_with_ids(spark: SparkSession, base: str) -> DataFrame:
    return star.build_songplays(inputs.staged_events(spark, base), inputs.staged_songs(spark, base), parts=log_parts(spark, base))


def star_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The five star tables after one load, as DataFrames (nothing written)."""
    return {"songplays": fact_with_ids(spark, base)} | dimensions(spark, base)


def dimensions(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The four dimension tables after one load."""
    events, songs = inputs.staged_events(spark, base), inputs.staged_songs(spark, base)
    return {
        "users": users_after_load(spark, base),
        "songs": star.build_songs(songs),
        "artists": star.build_artists(songs),
        "time": star.build_time(events),
    }


def count_rows(df: DataFrame, label: str, name: str = "table_name", value: str = "row_count") -> DataFrame:
    return df.select(F.lit(label).alias(name), F.count(F.lit(1)).alias(value))


def staged_warehouse(spark: SparkSession, base: str, label: str) -> Warehouse:
    """A new warehouse before its first star load.

    Staging holds the log and catalog typed as the JSON loaders type them, users holds
    the stored snapshot, and the other star tables start empty.
    """
    wh = Warehouse.scratch(spark, label)
    pipeline.reset(wh)
    wh.append(inputs.staged_events(spark, base), "staging_events")
    wh.append(inputs.staged_songs(spark, base), "staging_songs")
    wh.append(inputs.user_snapshot(spark, base), "users")
    return wh


def load_star(spark: SparkSession, base: str) -> DataFrame:
    """Fill the five star tables from staging in one run; rows appended per table."""
    return pipeline.load_star(staged_warehouse(spark, base, "star"))


LOAD_STAR_SQL = f"""
SELECT 'songplays' AS table_name, CAST(count(*) AS BIGINT) AS rows_appended FROM ({PLAY_TUPLES_SQL})
UNION ALL SELECT 'users', count(*) FROM ({NEW_USERS_SQL})
UNION ALL SELECT 'songs', count(*) FROM ({SONGS_SQL})
UNION ALL SELECT 'artists', count(*) FROM ({ARTISTS_SQL})
UNION ALL SELECT 'time', count(*) FROM ({TIME_SQL})
"""
