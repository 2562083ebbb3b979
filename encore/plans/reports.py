"""Reports over the star schema: the fact table joined to, or grouped by, its dimensions.

The fact rows are the distinct play tuples of ``encore.operators.star``. Reports that
the time dimension would answer derive the calendar part from the fact's own
start_time with the same expressions: the time dimension is a pure function of the
timestamp, so joining a table as large as the event log would only add a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.places import region
from encore.functions.time import calendar_parts
from encore.operators.star import build_artists, build_songs
from encore.plans.dims import latest_users
from encore.plans.star import PLAY_TUPLES_SQL, USERS_AFTER_LOAD_SQL, fact_rows, users_after_load
from encore.session import checkpoint_root
from encore.sources import inputs


def plays_by_level_of(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Fact rows counted by the user dimension's level (a user with two rows counts twice).

    Fact and dimension meet on user_id; the fact side is pre-aggregated to one count
    per user so the join moves one row per user, not one per play, and the hot user
    cannot skew it.
    """
    per_user = fact.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_user.join(users.select("user_id", "level"), "user_id")
        .groupBy("level")
        .agg(F.sum("n").cast("bigint").alias("plays"))
        .select("plays", "level")
    )


def plays_by_level(spark: SparkSession, base: str) -> DataFrame:
    """Do free or paid users play more songs? Plays per users.level."""
    return plays_by_level_of(fact_rows(spark, base), users_after_load(spark, base))


PLAYS_BY_LEVEL_SQL = f"""
WITH f AS ({PLAY_TUPLES_SQL}), u AS ({USERS_AFTER_LOAD_SQL})
SELECT CAST(count(*) AS BIGINT) AS plays, u.level
FROM f JOIN u ON f.user_id = u.user_id
GROUP BY u.level
"""


def plays_by_level_latest(spark: SparkSession, base: str) -> DataFrame:
    """Plays by level with one user row per user (their latest play's attributes).

    The source dimension can hold a user once per level, which counts their plays
    under both levels; with one row per user every play is counted exactly once.
    """
    return plays_by_level_of(fact_rows(spark, base), latest_users(inputs.play_log(spark, base)))


def plays_by_user_of(fact: DataFrame) -> DataFrame:
    """Users by number of plays, most active first (ties by user_id)."""
    return (
        fact.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("plays"))
        .orderBy(F.desc("plays"), F.asc("user_id"))
    )


def plays_by_user(spark: SparkSession, base: str) -> DataFrame:
    return plays_by_user_of(fact_rows(spark, base))


PLAYS_BY_USER_SQL = f"""
WITH f AS ({PLAY_TUPLES_SQL})
SELECT user_id, CAST(count(*) AS BIGINT) AS plays FROM f GROUP BY user_id
ORDER BY plays DESC, user_id
"""


def plays_by_day_and_level(spark: SparkSession, base: str) -> DataFrame:
    """Daily plays and distinct listeners by the level recorded on each play."""
    return plays_by_day_and_level_of(fact_rows(spark, base))


def plays_by_day_and_level_of(fact: DataFrame) -> DataFrame:
    return fact.groupBy(F.to_date("start_time").alias("day"), "level").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")
    )


PLAYS_BY_DAY_AND_LEVEL_SQL = f"""
WITH f AS ({PLAY_TUPLES_SQL})
SELECT CAST(start_time AS DATE) AS day, level, CAST(count(*) AS BIGINT) AS plays,
       CAST(count(DISTINCT user_id) AS BIGINT) AS listeners
FROM f GROUP BY 1, 2
"""


def _with_calendar(fact: DataFrame) -> DataFrame:
    return fact.select("*", *calendar_parts("start_time"))


def plays_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Plays per hour of day (hours without plays are absent)."""
    return _with_calendar(fact_rows(spark, base)).groupBy("hour").agg(F.count(F.lit(1)).alias("plays"))


PLAYS_BY_HOUR_SQL = f"""
WITH f AS ({PLAY_TUPLES_SQL})
SELECT CAST(hour(start_time) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS plays FROM f GROUP BY 1
"""


def plays_by_weekday(spark: SparkSession, base: str) -> DataFrame:
    """Plays and listeners per weekday, '0' Sunday to '6' Saturday."""
    return (
        _with_calendar(fact_rows(spark, base))
        .groupBy("weekday")
        .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners"))
    )


PLAYS_BY_WEEKDAY_SQL = f"""
WITH f AS ({PLAY_TUPLES_SQL})
SELECT CAST(dayofweek(start_time) AS VARCHAR) AS weekday, CAST(count(*) AS BIGINT) AS plays,
       CAST(count(DISTINCT user_id) AS BIGINT) AS listeners
FROM f GROUP BY 1
"""


def _plays_and_listeners_by(spark: SparkSession, base: str, col: str) -> DataFrame:
    return (
        fact_rows(spark, base)
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners"))
    )


def plays_by_location(spark: SparkSession, base: str) -> DataFrame:
    """Plays and listeners per user location string, exactly as stored."""
    return _plays_and_listeners_by(spark, base, "location")


def plays_by_user_agent(spark: SparkSession, base: str) -> DataFrame:
    """Plays and listeners per client user-agent string, quotes included."""
    return _plays_and_listeners_by(spark, base, "user_agent")


PLAYS_BY_LOCATION_SQL = f"""
WITH f AS ({PLAY_TUPLES_SQL})
SELECT location, CAST(count(*) AS BIGINT) AS plays, CAST(count(DISTINCT user_id) AS BIGINT) AS listeners
FROM f GROUP BY location
"""

PLAYS_BY_USER_AGENT_SQL = f"""
WITH f AS ({PLAY_TUPLES_SQL})
SELECT user_agent, CAST(count(*) AS BIGINT) AS plays, CAST(count(DISTINCT user_id) AS BIGINT) AS listeners
FROM f GROUP BY user_agent
"""


def top_by_plays(counts: DataFrame, key: str, k: int) -> DataFrame:
    """Rows of ``counts`` (key, plays, ...) with rank <= k, rank = 1 + #keys with more plays.

    The per-key counts are checkpointed once (one row per key), then a distributed
    top-k (each partition keeps its k best before they merge) yields the k-th largest
    play count t as k scalars on the driver. Keys above t number fewer than k and are
    ranked by a window over at most k-1 rows; every key at t shares rank
    1 + (#keys above t). No step orders the whole key set in one task.
    """
    counts = counts.checkpoint(eager=True)
    best = [r["plays"] for r in counts.orderBy(F.desc("plays"), F.asc(key)).limit(k).select("plays").collect()]
    if not best:
        return counts.withColumn("rank", F.lit(1)).limit(0)
    cut = best[-1]
    n_above = sum(1 for p in best if p > cut)
    ranked_above = counts.where(F.col("plays") > cut).withColumn(
        "rank", F.rank().over(Window.orderBy(F.desc("plays"))).cast("int")
    )
    at_cut = counts.where(F.col("plays") == cut).withColumn("rank", F.lit(n_above + 1).cast("int"))
    return ranked_above.unionByName(at_cut)


def top_songs(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The k most played catalog songs, ties at the cut kept, with their smallest title."""
    checkpoint_root(spark)
    counts = fact_rows(spark, base).groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))
    top = top_by_plays(counts, "song_id", k)
    titles = inputs.song_catalog(spark, base).groupBy("song_id").agg(F.min("title").alias("title"))
    return top.join(titles, "song_id", "left").select("rank", "song_id", "title", "plays")


TOP_SONGS_SQL = f"""
WITH f AS ({PLAY_TUPLES_SQL}),
c AS (SELECT song_id, count(*) AS plays FROM f GROUP BY song_id),
r AS (SELECT song_id, plays, rank() OVER (ORDER BY plays DESC) AS rank FROM c)
SELECT CAST(r.rank AS INTEGER) AS rank, r.song_id,
       (SELECT min(title) FROM song_catalog s WHERE s.song_id = r.song_id) AS title,
       CAST(r.plays AS BIGINT) AS plays
FROM r WHERE r.rank <= 100
"""


def top_artists(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The k most played artists, ties kept, with distinct listeners and smallest name."""
    checkpoint_root(spark)
    counts = (
        fact_rows(spark, base)
        .groupBy("artist_id")
        .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners"))
    )
    top = top_by_plays(counts, "artist_id", k)
    names = inputs.song_catalog(spark, base).groupBy("artist_id").agg(F.min("artist_name").alias("name"))
    return top.join(names, "artist_id", "left").select("rank", "artist_id", "name", "plays", "listeners")


TOP_ARTISTS_SQL = f"""
WITH f AS ({PLAY_TUPLES_SQL}),
c AS (SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM f GROUP BY artist_id),
r AS (SELECT *, rank() OVER (ORDER BY plays DESC) AS rank FROM c)
SELECT CAST(r.rank AS INTEGER) AS rank, r.artist_id,
       (SELECT min(artist_name) FROM song_catalog s WHERE s.artist_id = r.artist_id) AS name,
       CAST(r.plays AS BIGINT) AS plays, CAST(r.listeners AS BIGINT) AS listeners
FROM r WHERE r.rank <= 100
"""


def plays_by_release_decade(spark: SparkSession, base: str) -> DataFrame:
    """Plays by release decade of the played song; year 0 or NULL is the NULL decade."""
    years = build_songs(inputs.staged_songs(spark, base)).select("song_id", "year").distinct()
    decade = F.when((F.col("year") == 0) | F.col("year").isNull(), F.lit(None)).otherwise(
        F.col("year") - F.col("year") % 10
    )
    per_song = fact_rows(spark, base).groupBy("song_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_song.join(years, "song_id")
        .groupBy(decade.cast("int").alias("decade"))
        .agg(F.sum("n").cast("bigint").alias("plays"))
    )


PLAYS_BY_RELEASE_DECADE_SQL = f"""
WITH f AS ({PLAY_TUPLES_SQL}), y AS (SELECT DISTINCT song_id, year FROM song_catalog)
SELECT CAST(CASE WHEN y.year = 0 OR y.year IS NULL THEN NULL ELSE y.year - y.year % 10 END AS INTEGER) AS decade,
       CAST(count(*) AS BIGINT) AS plays
FROM f JOIN y ON f.song_id = y.song_id GROUP BY 1
"""


def artist_geo_plays(spark: SparkSession, base: str) -> DataFrame:
    """Plays per one-degree map cell of the played artist's coordinates."""
    artists = (
        build_artists(inputs.staged_songs(spark, base))
        .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select(
            "artist_id",
            F.floor("latitude").cast("int").alias("lat_cell"),
            F.floor("longitude").cast("int").alias("lon_cell"),
        )
    )
    per_artist = fact_rows(spark, base).groupBy("artist_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_artist.join(artists, "artist_id")
        .groupBy("lat_cell", "lon_cell")
        .agg(F.sum("n").cast("bigint").alias("plays"), F.countDistinct("artist_id").alias("artists"))
    )


ARTIST_GEO_PLAYS_SQL = f"""
WITH f AS ({PLAY_TUPLES_SQL}),
a AS (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude AS latitude,
             artist_longitude AS longitude FROM song_catalog)
SELECT CAST(floor(a.latitude) AS INTEGER) AS lat_cell, CAST(floor(a.longitude) AS INTEGER) AS lon_cell,
       CAST(count(*) AS BIGINT) AS plays, CAST(count(DISTINCT a.artist_id) AS BIGINT) AS artists
FROM f JOIN a ON f.artist_id = a.artist_id
WHERE a.latitude IS NOT NULL AND a.longitude IS NOT NULL
GROUP BY 1, 2
"""


def plays_with_totals(fact: DataFrame) -> DataFrame:
    """Plays and listeners by day, level and region, with the totals over each of them.

    ``all_days``, ``all_levels`` and ``all_regions`` tell a total from a value that is missing. Plays are
    first added up per listener, so the eight groupings run over far fewer rows than the fact holds.
    """
    kept = {"day": "all_days", "level": "all_levels", "region": "all_regions"}
    listeners = fact.groupBy(F.to_date("start_time").alias("day"), "level", region("location").alias("region"), "user_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    totals = listeners.cube(*kept).agg(
        *[(F.grouping(c) == 1).alias(flag) for c, flag in kept.items()],
        F.sum("n").alias("plays"), F.count_distinct("user_id").alias("listeners"),
    )
    return totals.select(*kept, *kept.values(), "plays", "listeners")


def plays_report_with_totals(spark: SparkSession, base: str) -> DataFrame:
    return plays_with_totals(fact_rows(spark, base))


PLAYS_REPORT_WITH_TOTALS_SQL = f"""
WITH f AS (SELECT CAST(start_time AS DATE) AS day, level, trim(regexp_extract(location, '[^,]*$')) AS region, user_id FROM ({PLAY_TUPLES_SQL}))
SELECT day, level, region, grouping(day) = 1 AS all_days, grouping(level) = 1 AS all_levels, grouping(region) = 1 AS all_regions,
       CAST(count(*) AS BIGINT) AS plays, CAST(count(DISTINCT user_id) AS BIGINT) AS listeners
FROM f GROUP BY CUBE (day, level, region)
"""


def royalties(fact: DataFrame) -> DataFrame:
    """Each subscriber's monthly fee of 1, shared among artists by the subscriber's own paid plays."""
    month = F.trunc("start_time", "month").alias("month")
    shares = fact.where("level = 'paid'").groupBy(month, "user_id", "artist_id").agg(F.count(F.lit(1)).alias("n"))
    totals = shares.groupBy("month", "user_id").agg(F.sum("n").alias("total"))
    return shares.join(totals, ["month", "user_id"]).groupBy("month", "artist_id").agg(
        F.count(F.lit(1)).alias("subscribers"), F.sum(F.col("n") / F.col("total")).alias("royalty")
    )


def artist_royalties(spark: SparkSession, base: str) -> DataFrame:
    return royalties(fact_rows(spark, base))


ARTIST_ROYALTIES_SQL = f"""
WITH f AS (SELECT *, CAST(date_trunc('month', start_time) AS DATE) AS month FROM ({PLAY_TUPLES_SQL}) WHERE level = 'paid'),
p AS (SELECT month, artist_id, user_id, 1.0::DOUBLE / count(*) OVER (PARTITION BY month, user_id) AS part FROM f)
SELECT month, artist_id, CAST(count(DISTINCT user_id) AS BIGINT) AS subscribers, sum(part) AS royalty FROM p GROUP BY 1, 2
"""
