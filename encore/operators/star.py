"""The five star-schema transforms, from staging DataFrames to rows to append.

Each function takes staging-shaped DataFrames (see ``encore.schemas``) and, where a
dimension only takes new keys, the stored table, and returns the rows to append in the
table's column order. Duplicates are removed over the whole projected row, never by
key, so a user seen at two levels or an artist with two locations keeps one row per
variant.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.time import calendar_parts
from encore.operators.keys import new_keys_only, null_safe_anti, require_not_null, with_first_ids
from encore.schemas import REQUIRED
from encore.session import checkpoint_root, shuffle_partitions

PLAY_PAGE = "NextSong"


def plays(events: DataFrame) -> DataFrame:
    """Song-play events: page exactly 'NextSong' (a NULL page is not a play)."""
    return events.where(F.col("page") == PLAY_PAGE)


def catalog_keys(songs: DataFrame) -> DataFrame:
    """The catalog columns a play join needs, exact repeats removed before the join.

    Repeated catalog rows would only produce repeated fact tuples, which the fact's
    own de-duplication drops, so removing them first shrinks the join without changing
    its result.
    """
    return songs.select("artist_name", "title", "song_id", "artist_id").distinct()


# The log's columns of the fact; its order begins with the moment.
MOMENT = ["ts", "user_id", "level"]
PLAY_COLUMNS = [*MOMENT, "session_id", "location", "user_agent"]


# Log rows whose plays one task removes repeats from and sorts, in memory.
ROWS_IN_A_PART = 250_000
# Plays of one song in a share: small, so that parts that get several are not much larger than others.
PLAYS_IN_A_SHARE = ROWS_IN_A_PART // 8


def parts_for(log_rows: int) -> int:
    """In how many parts the plays of a log of this size are matched."""
    return math.ceil(log_rows / ROWS_IN_A_PART)


# By what the plays of a log in parts meet their tracks.
DEALT_BY = ["artist", "song", "share"]


def in_parts(played: DataFrame, parts: int) -> DataFrame:
    """Plays dealt by name into ``parts`` if the session's shuffles have fewer, and so larger, ones."""
    return played.repartition(parts, *DEALT_BY) if parts > shuffle_partitions(played.sparkSession) else played


def play_names(events: DataFrame) -> DataFrame:
    """What a play brings to the fact, repeats included: its columns and the names to find its tracks by."""
    return plays(events).select(*PLAY_COLUMNS, "artist", "song").dropna(subset=["artist", "song"])


def in_shares(played: DataFrame, tracks: DataFrame, parts: int) -> tuple[DataFrame, DataFrame]:
    """Add ``share`` to both, so that the plays of a popular song are dealt to several parts.

    A popular song's plays grow with the log, so they are split by moment, and each share gets a copy of
    the song's tracks. There are at most a few such songs for each part.
    """
    if parts <= shuffle_partitions(played.sparkSession):
        return played.withColumn("share", F.lit(0)), tracks.withColumn("share", F.lit(0))
    checkpoint_root(played.sparkSession)
    shares = F.ceil(F.count(F.lit(1)) / PLAYS_IN_A_SHARE).cast("int").alias("shares")
    popular = F.broadcast(played.groupBy("artist", "song").agg(shares).where("shares > 1").checkpoint(eager=True))
    share = F.coalesce(F.pmod(F.xxhash64(*MOMENT), "shares").cast("int"), F.lit(0)).alias("share")
    copies = F.explode(F.sequence(F.lit(0), F.coalesce("shares", F.lit(1)) - 1)).alias("share")
    named = popular.toDF("artist_name", "title", "shares")
    return (
        played.join(popular, ["artist", "song"], "left").select(*played.columns, share),
        tracks.join(named, ["artist_name", "title"], "left").select(*tracks.columns, copies),
    )


def match_songs(played: DataFrame, tracks: DataFrame) -> DataFrame:
    """Pair each play with every catalog song of equal artist name and title, both with their ``share``.

    Names compare exactly (case, blanks, Unicode); NULL never matches; duration is not
    compared. A play matching two song ids yields two rows. Adaptive execution picks
    broadcast or sort-merge from the catalog's runtime size and splits a partition
    made heavy by a popular song.
    """
    named = (F.col("artist") == F.col("artist_name")) & (F.col("song") == F.col("title"))
    return played.join(tracks.withColumnRenamed("share", "copy"), named & (F.col("share") == F.col("copy"))).drop("share", "copy")


def fact_columns() -> list[Column]:
    """The eight fact columns of a play joined with a track."""
    return [
        F.col("ts").alias("start_time"),
        F.col("user_id").cast("int").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("session_id").cast("int").alias("session_id"),
        "location",
        "user_agent",
    ]


def songplay_rows(events: DataFrame, songs: DataFrame, parts: int = 0) -> DataFrame:
    """The distinct eight-column fact tuples (no ids) - what every fact report reads.

    A play of a title that an artist recorded many times gives many tuples, so repeats are
    removed from plays and catalog before the join. After it, only tracks that the catalog
    has under several names can give a tuple twice, and only their rows are compared.
    ``parts`` (see ``parts_for``) keeps the memory of a task the same however long the log is.
    """
    names = F.count(F.lit(1)).over(Window.partitionBy("song_id", "artist_id"))
    played, tracks = in_shares(play_names(events), catalog_keys(songs).withColumn("names", names), parts)
    rows = match_songs(in_parts(played, parts).distinct(), tracks)
    renamed = rows.where("names > 1").select(*fact_columns()).distinct()
    return rows.where("names = 1").select(*fact_columns()).unionByName(renamed)


def stored_meanwhile(stored: DataFrame, events: DataFrame) -> DataFrame:
    """The stored rows of the time that ``events`` span, which are all that they can repeat.

    The bounds come from one column of the events and reach the scan of the stored table, so a
    daily load reads a day of a fact sorted by time, not all of it.
    """
    bounds = [f("ts").cast("string") for f in (F.min, F.max)]
    first, last, without = events.agg(*bounds, F.count_if(F.col("ts").isNull())).first()
    within = F.col("start_time").between(*[F.lit(x).cast("timestamp_ntz") for x in (first, last)])
    return stored.where(within | F.col("start_time").isNull() if without else within)


def build_songplays(
    events: DataFrame, songs: DataFrame, start_id: int = 0, stored: DataFrame | None = None, parts: int = 0
) -> DataFrame:
    """Fact rows with dense surrogate ids start_id .. start_id + n - 1.

    Ids follow the ascending order of the eight tuple columns, so the same input gives
    the same ids on every run. A NULL user_id, song_id, artist_id or session_id fails
    the job before anything is written. With ``stored`` (repeatable loads), tuples
    equal to a stored row on all eight columns, NULLs equal, are left out.
    """
    required = [c for c in REQUIRED["songplays"] if c != "songplay_id"]
    known = None if stored is None else stored_meanwhile(stored, events)
    if known is not None and known.isEmpty():
        known = None
    return require_not_null(numbered_songplays(events, songs, start_id, parts, known), required, "songplays")


# Up to so many moments are sent to every task to find the stored rows of partly stored plays.
MOMENTS_SENT = 1_000_000


def track_set() -> Column:
    """What tells sets of tracks apart: their number and two 64-bit digests that don't depend on order."""
    digests = [F.bit_xor(F.xxhash64(*c)) for c in (("song_id", "artist_id"), ("artist_id", "song_id"))]
    return F.struct(F.count(F.lit(1)).alias("n"), digests[0].alias("a"), digests[1].alias("b"))


def as_staged(stored: DataFrame, played: DataFrame) -> DataFrame:
    """Stored fact rows with the names and types that plays have."""
    known = stored.withColumnRenamed("start_time", "ts")
    return known.select(*[F.col(c).cast(played.schema[c].dataType).alias(c) for c in PLAY_COLUMNS], "song_id", "artist_id")


def plays_to_add(played: DataFrame, tracks: DataFrame, known: DataFrame) -> DataFrame:
    """Plays whose rows ``known`` doesn't hold, or holds only ``partly``.

    A play of a title with many recordings has many rows, which lie together in the stored table. So
    each play's stored rows become one small row where they are read, and only plays are compared.
    """
    held = known.groupBy(*[F.col(c).alias(f"held_{c}") for c in PLAY_COLUMNS]).agg(track_set().alias("held"))
    wanted = tracks.groupBy(F.col("artist_name").alias("artist"), F.col("title").alias("song")).agg(track_set().alias("wanted"))
    same_play = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"held_{c}")) for c in PLAY_COLUMNS])
    rows = played.join(wanted, ["artist", "song"]).join(held, same_play, "left").where(~F.col("held").eqNullSafe(F.col("wanted")))
    return rows.select(*played.columns, F.col("held").isNotNull().alias("partly"))


def rows_of_partly_stored(known: DataFrame, played: DataFrame) -> DataFrame:
    """The stored rows at the moments of plays that are partly stored."""
    times = played.where("partly").select(F.col("ts").alias("at")).distinct().checkpoint(eager=True)
    times = F.broadcast(times) if times.count() <= MOMENTS_SENT else times
    return known.join(times, F.col("ts").eqNullSafe(F.col("at")), "left_semi")


def numbered_songplays(events: DataFrame, songs: DataFrame, start_id: int, parts: int = 0, known: DataFrame | None = None) -> DataFrame:
    """The distinct fact tuples, less those in ``known``, numbered in their order without sorting them.

    Only moments are sorted: each gets the number of its first tuple from the sizes of those
    before it. A moment with one play has the tracks of one name, whose places are found once in
    the catalog. Tuples of moments with several plays, or with one that is partly stored, are compared
    and sorted among themselves.
    """
    others = [c for c in PLAY_COLUMNS if c not in MOMENT]
    named = Window.partitionBy("artist_name", "title")
    place = F.row_number().over(named.orderBy("song_id", "artist_id")) - 1
    keys, brought = catalog_keys(songs), play_names(events)
    if known is None:
        brought = brought.withColumn("partly", F.lit(False))
    else:
        known = as_staged(known, brought)
        checkpoint_root(events.sparkSession)
        brought = plays_to_add(brought, keys, known).checkpoint(eager=True)
    tracks = keys.select("*", place.alias("place"), F.count(F.lit(1)).over(named).alias("size"))
    named_plays, tracks = in_shares(brought, tracks, parts)
    moment = F.struct(*MOMENT).alias("moment")
    # A fixed number of parts keeps each small: their rows are hashed and sorted in memory.
    moments = max(parts, shuffle_partitions(events.sparkSession))
    played = named_plays.select(moment, *others, *DEALT_BY, "partly").repartition(moments, "moment").distinct()
    alone = (F.count(F.lit(1)).over(Window.partitionBy("moment")) == 1) & ~F.col("partly")
    played = played.withColumn("alone", alone)
    single, several = played.where("alone"), played.where("NOT alone")

    mixed = match_songs(several, tracks).select("moment", "song_id", "artist_id", *others).distinct()
    if known is not None:
        mixed = null_safe_anti(mixed, rows_of_partly_stored(known, brought).select(moment, "*"), mixed.columns)
    in_order = Window.partitionBy("moment").orderBy("song_id", "artist_id", *others)
    mixed = mixed.withColumn("place", F.row_number().over(in_order) - 1)
    names = in_parts(single.select("moment", *DEALT_BY), parts)
    sizes = match_songs(names, tracks.where("place = 0")).select("moment", "size")
    firsts = with_first_ids(sizes.unionByName(mixed.groupBy("moment").agg(F.count(F.lit(1)).alias("size"))), "moment", "size", start_id)

    rows = match_songs(in_parts(single.join(firsts, "moment"), parts), tracks), mixed.join(firsts, "moment")
    number = (F.col("first_id") + F.col("place")).alias("songplay_id")
    return reduce(DataFrame.unionByName, [df.select("*", "moment.*").select(number, *fact_columns()) for df in rows])


def user_rows(events: DataFrame) -> DataFrame:
    """Distinct user attribute tuples of play events, matched to the catalog or not."""
    return (
        plays(events)
        .select(
            F.col("user_id").cast("int").alias("user_id"),
            "first_name",
            "last_name",
            "gender",
            "level",
        )
        .distinct()
    )


def build_users(events: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """User tuples whose user_id the stored dimension does not hold (NOT IN)."""
    fresh = new_keys_only(user_rows(events), stored, "user_id")
    return require_not_null(fresh, REQUIRED["users"], "users")


def build_songs(songs: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Distinct song tuples of the catalog, played or not, for new song ids."""
    rows = songs.select("song_id", "title", "artist_id", "year", "duration").distinct()
    return require_not_null(new_keys_only(rows, stored, "song_id"), REQUIRED["songs"], "songs")


def build_artists(songs: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Distinct artist tuples of the catalog for new artist ids."""
    rows = songs.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()
    return require_not_null(new_keys_only(rows, stored, "artist_id"), REQUIRED["artists"], "artists")


def build_time(events: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One row per distinct event timestamp, on any page, with its calendar parts.

    Stored rows are not checked unless ``stored`` is given (repeatable loads), in which
    case timestamps already stored are left out.
    """
    stamps = events.select(F.col("ts").alias("start_time")).distinct()
    stamps = require_not_null(stamps, ["start_time"], "time")
    if stored is not None:
        stamps = stamps.join(stored_meanwhile(stored, events).select("start_time").distinct(), "start_time", "left_anti")
    return stamps.select("start_time", *calendar_parts("start_time"))
