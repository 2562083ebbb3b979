"""Table schemas of the staging layer and the star schema.

Column order matters: appends bind by position, so every writer selects these names in
this order first.
"""

from __future__ import annotations

from pyspark.sql import types as T

DEC = T.DecimalType(18, 0)

STAGING_EVENTS = T.StructType(
    [
        T.StructField("artist", T.StringType()),
        T.StructField("auth", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("item_session", DEC),
        T.StructField("last_name", T.StringType()),
        T.StructField("length", DEC),
        T.StructField("level", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("registration", DEC),
        T.StructField("session_id", DEC),
        T.StructField("song", T.StringType()),
        T.StructField("status", DEC),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("user_id", DEC),
    ]
)

STAGING_SONGS = T.StructType(
    [
        T.StructField("num_songs", T.IntegerType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_latitude", T.DoubleType()),
        T.StructField("artist_longitude", T.DoubleType()),
        T.StructField("artist_location", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
    ]
)

SONGPLAYS = T.StructType(
    [
        T.StructField("songplay_id", T.LongType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("level", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("session_id", T.IntegerType()),
        T.StructField("location", T.StringType()),
        T.StructField("user_agent", T.StringType()),
    ]
)

USERS = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("level", T.StringType()),
    ]
)

SONGS = T.StructType(
    [
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("duration", T.DoubleType()),
    ]
)

ARTISTS = T.StructType(
    [
        T.StructField("artist_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

TIME = T.StructType(
    [
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("weekday", T.StringType()),
    ]
)

# Star tables in the order a load fills them.
STAR_TABLES = {
    "songplays": SONGPLAYS,
    "users": USERS,
    "songs": SONGS,
    "artists": ARTISTS,
    "time": TIME,
}

ALL_TABLES = {"staging_events": STAGING_EVENTS, "staging_songs": STAGING_SONGS, **STAR_TABLES}

# The eight non-id fact columns; one fact row per distinct tuple of these.
SONGPLAY_TUPLE = [
    "start_time",
    "user_id",
    "level",
    "song_id",
    "artist_id",
    "session_id",
    "location",
    "user_agent",
]

# Columns that must be non-NULL when a row is appended.
REQUIRED = {
    "songplays": ["songplay_id", "user_id", "song_id", "artist_id", "session_id"],
    "users": ["user_id"],
    "songs": ["song_id", "artist_id"],
    "artists": ["artist_id"],
    "time": ["start_time"],
}

# JSON keys of the app's activity log, in the staging column order. This is the path
# list used when no other is given.
DEFAULT_EVENT_KEYS = [
    "artist",
    "auth",
    "firstName",
    "gender",
    "itemInSession",
    "lastName",
    "length",
    "level",
    "location",
    "method",
    "page",
    "registration",
    "sessionId",
    "song",
    "status",
    "ts",
    "userAgent",
    "userId",
]


def ddl(schema: T.StructType) -> str:
    """Column list for CREATE TABLE."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
