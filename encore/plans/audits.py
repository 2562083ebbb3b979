"""Audits of the star after one load: duplicated primary keys and fact orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators.quality import duplicate_keys, orphans
from encore.plans.star import (
    ARTISTS_SQL,
    PLAY_TUPLES_SQL,
    SONGS_SQL,
    TIME_SQL,
    USERS_AFTER_LOAD_SQL,
    dimensions,
    fact_rows,
    star_tables,
)

PRIMARY_KEYS = {
    "songplays": "songplay_id",
    "users": "user_id",
    "songs": "song_id",
    "artists": "artist_id",
    "time": "start_time",
}


def audit_primary_keys_of(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [duplicate_keys(tables[t], k, t) for t, k in PRIMARY_KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_primary_keys(spark: SparkSession, base: str) -> DataFrame:
    """Primary-key values held by two or more rows in the star after one load."""
    return audit_primary_keys_of(star_tables(spark, base))


AUDIT_PRIMARY_KEYS_SQL = f"""
WITH u AS ({USERS_AFTER_LOAD_SQL}), s AS ({SONGS_SQL}), a AS ({ARTISTS_SQL}), t AS ({TIME_SQL})
SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS rows
FROM u GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'songs', song_id, count(*) FROM s GROUP BY song_id HAVING count(*) > 1
UNION ALL
SELECT 'artists', artist_id, count(*) FROM a GROUP BY artist_id HAVING count(*) > 1
UNION ALL
SELECT 'time', strftime(start_time, '%Y-%m-%d %H:%M:%S.%g'), count(*) FROM t GROUP BY start_time HAVING count(*) > 1
"""


def audit_foreign_keys_of(fact: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    return orphans(fact, {table: (PRIMARY_KEYS[table], tables[table]) for table in ("time", "users", "songs", "artists")})


def audit_foreign_keys(spark: SparkSession, base: str) -> DataFrame:
    """Fact rows whose time, user, song or artist key has no dimension row."""
    return audit_foreign_keys_of(fact_rows(spark, base), dimensions(spark, base))


AUDIT_FOREIGN_KEYS_SQL = f"""
WITH f AS ({PLAY_TUPLES_SQL}), u AS ({USERS_AFTER_LOAD_SQL}), s AS ({SONGS_SQL}), a AS ({ARTISTS_SQL}), t AS ({TIME_SQL})
SELECT 'time' AS dimension, strftime(start_time, '%Y-%m-%d %H:%M:%S.%g') AS key_value, CAST(count(*) AS BIGINT) AS fact_rows
FROM f WHERE start_time IS NOT NULL AND start_time NOT IN (SELECT start_time FROM t) GROUP BY start_time
UNION ALL
SELECT 'users', CAST(user_id AS VARCHAR), count(*) FROM f
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM u WHERE user_id IS NOT NULL) GROUP BY user_id
UNION ALL
SELECT 'songs', song_id, count(*) FROM f
WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM s WHERE song_id IS NOT NULL) GROUP BY song_id
UNION ALL
SELECT 'artists', artist_id, count(*) FROM f
WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM a WHERE artist_id IS NOT NULL) GROUP BY artist_id
"""
