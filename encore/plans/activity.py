"""Reports over the raw activity log: activity, sessions, levels, retention and delivery.

Signed-in rows are those with a non-empty userId; where a report counts exact repeats
once, the log is de-duplicated over all its columns first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.time import epoch_millis_to_ntz, utc_date, week_start
from encore.operators.ordered import consecutive_pairs, gap_sessions, latest_before
from encore.sources import inputs



def is_play() -> Column:
    return F.col("page") == "NextSong"

# Bucket widths of the two-level ordered scans: one minute of event time, and
# 1024 positions of a session.
TIME_BUCKET_MS = 60_000
ITEM_BUCKET = 1024
SESSION_GAP_MS = 1_800_000


def signed_in(log: DataFrame) -> DataFrame:
    return log.where(F.col("userId") != "")


def user_int() -> Column:
    return F.col("userId").cast("int").alias("user_id")


def time_bucket(ms: str = "ts") -> Column:
    return F.floor(F.col(ms) / TIME_BUCKET_MS)


def daily_active_users_of(log: DataFrame) -> DataFrame:
    return (
        signed_in(log)
        .groupBy(utc_date("ts").alias("day"))
        .agg(
            F.countDistinct("userId").alias("active_users"),
            F.countDistinct(F.when(F.col("level") == "paid", F.col("userId"))).alias("paid_users"),
        )
    )


def daily_active_users(spark: SparkSession, base: str) -> DataFrame:
    """Distinct signed-in users per UTC day, and how many were on the paid level."""
    return daily_active_users_of(inputs.play_log(spark, base))


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(epoch_ms(ts) AS DATE) AS day, CAST(count(DISTINCT userId) AS BIGINT) AS active_users,
       CAST(count(DISTINCT CASE WHEN level = 'paid' THEN userId END) AS BIGINT) AS paid_users
FROM play_log WHERE userId <> '' GROUP BY 1
"""


def level_changes(spark: SparkSession, base: str) -> DataFrame:
    """Users whose level changed: first and last level and the number of switches.

    Exact repeats sort next to their original (equal ts, position and level), so they
    never add a switch or change the first and last level; the log is therefore not
    de-duplicated first, which saves a shuffle of every column.
    """
    rows = signed_in(inputs.play_log(spark, base)).select("userId", "ts", "itemInSession", "level")
    order = [F.col("ts"), F.col("itemInSession"), F.col("level")]
    pairs = consecutive_pairs(rows, ["userId"], order, time_bucket(), "level")
    switches = pairs.groupBy("userId").agg(
        F.sum((F.col("prev_level") != F.col("level")).cast("int")).cast("int").alias("switches")
    )
    key = F.struct(*order)
    ends = rows.groupBy("userId").agg(
        F.min_by("level", key).alias("first_level"),
        F.max_by("level", key).alias("last_level"),
        F.min("level").alias("_lo"),
        F.max("level").alias("_hi"),
    )
    return (
        ends.where(F.col("_lo") != F.col("_hi"))
        .join(switches, "userId")
        .select(user_int(), "first_level", "last_level", "switches")
    )


LEVEL_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT * FROM play_log WHERE userId <> ''),
o AS (SELECT userId, level,
             lag(level) OVER (PARTITION BY userId ORDER BY ts, itemInSession, level) AS prev,
             row_number() OVER (PARTITION BY userId ORDER BY ts, itemInSession, level) AS rn,
             row_number() OVER (PARTITION BY userId ORDER BY ts DESC, itemInSession DESC, level DESC) AS rd
      FROM r)
SELECT CAST(userId AS INTEGER) AS user_id,
       max(CASE WHEN rn = 1 THEN level END) AS first_level,
       max(CASE WHEN rd = 1 THEN level END) AS last_level,
       CAST(sum(CASE WHEN prev IS NOT NULL AND prev <> level THEN 1 ELSE 0 END) AS INTEGER) AS switches
FROM o GROUP BY userId HAVING count(DISTINCT level) > 1
"""


def session_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row per (sessionId, userId), guests included: span, events and plays."""
    rows = inputs.play_log(spark, base).distinct()
    return rows.groupBy(F.col("sessionId").alias("session_id"), F.col("userId").alias("user_id")).agg(
        epoch_millis_to_ntz(F.min("ts")).alias("start_time"),
        epoch_millis_to_ntz(F.max("ts")).alias("end_time"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play()).alias("plays"),
    )


SESSION_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM play_log)
SELECT sessionId AS session_id, userId AS user_id, epoch_ms(min(ts)) AS start_time,
       epoch_ms(max(ts)) AS end_time, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE page = 'NextSong') AS BIGINT) AS plays
FROM r GROUP BY sessionId, userId
"""


def user_activity_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per-user totals: events, plays, sessions, distinct tracks, first and last seen."""
    rows = signed_in(inputs.play_log(spark, base)).distinct()
    return rows.groupBy("userId").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play()).alias("plays"),
        F.countDistinct("sessionId").alias("sessions"),
        F.countDistinct(F.when(is_play(), F.struct("artist", "song"))).alias("tracks"),
        epoch_millis_to_ntz(F.min("ts")).alias("first_seen"),
        epoch_millis_to_ntz(F.max("ts")).alias("last_seen"),
    ).select(user_int(), "events", "plays", "sessions", "tracks", "first_seen", "last_seen")


USER_ACTIVITY_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM play_log WHERE userId <> '')
SELECT CAST(userId AS INTEGER) AS user_id, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE page = 'NextSong') AS BIGINT) AS plays,
       CAST(count(DISTINCT sessionId) AS BIGINT) AS sessions,
       CAST(count(DISTINCT CASE WHEN page = 'NextSong' THEN struct_pack(a := artist, s := song) END) AS BIGINT) AS tracks,
       epoch_ms(min(ts)) AS first_seen, epoch_ms(max(ts)) AS last_seen
FROM r GROUP BY userId
"""


def most_replayed_tracks(spark: SparkSession, base: str) -> DataFrame:
    """Each user's most played (artist, song), all ties kept.

    Counts per (user, track) are aggregated first; each user's maximum (one row per
    user) then meets them on (user, plays), a key that spreads even the heaviest
    user's tracks over many partitions.
    """
    rows = signed_in(inputs.play_log(spark, base)).distinct().where(is_play())
    counts = rows.groupBy("userId", "artist", "song").agg(F.count(F.lit(1)).alias("plays"))
    best = counts.groupBy("userId").agg(F.max("plays").alias("plays"))
    return counts.join(best, ["userId", "plays"]).select(user_int(), "artist", "song", "plays")


MOST_REPLAYED_TRACKS_SQL = """
WITH r AS (SELECT DISTINCT * FROM play_log WHERE userId <> '' AND page = 'NextSong'),
c AS (SELECT userId, artist, song, count(*) AS plays FROM r GROUP BY ALL),
m AS (SELECT userId, max(plays) AS plays FROM c GROUP BY userId)
SELECT CAST(c.userId AS INTEGER) AS user_id, c.artist, c.song, CAST(c.plays AS BIGINT) AS plays
FROM c JOIN m ON c.userId = m.userId AND c.plays = m.plays
"""


def churned_users(spark: SparkSession, base: str) -> DataFrame:
    """Users who confirmed a cancellation: when, at which level, plays before it."""
    log = inputs.play_log(spark, base)
    cancels = (
        signed_in(log)
        .where(F.col("page") == "Cancellation Confirmation")
        .groupBy("userId")
        .agg(F.min("ts").alias("cancel_ts"), F.min_by("level", F.struct("ts", "level")).alias("level"))
    )
    before = (
        signed_in(log)
        .where(is_play())
        .join(cancels.select("userId", "cancel_ts"), "userId")
        .where(F.col("ts") < F.col("cancel_ts"))
        .distinct()
        .groupBy("userId")
        .agg(F.count(F.lit(1)).alias("plays_before"))
    )
    return cancels.join(before, "userId", "left").select(
        user_int(),
        epoch_millis_to_ntz("cancel_ts").alias("cancel_time"),
        "level",
        F.coalesce("plays_before", F.lit(0)).cast("bigint").alias("plays_before"),
    )


CHURNED_USERS_SQL = """
WITH c AS (SELECT userId, min(ts) AS cancel_ts, arg_min(level, ts) AS level FROM play_log
           WHERE page = 'Cancellation Confirmation' AND userId <> '' GROUP BY userId),
p AS (SELECT DISTINCT * FROM play_log WHERE page = 'NextSong' AND userId <> '')
SELECT CAST(c.userId AS INTEGER) AS user_id, epoch_ms(c.cancel_ts) AS cancel_time, c.level,
       CAST((SELECT count(*) FROM p WHERE p.userId = c.userId AND p.ts < c.cancel_ts) AS BIGINT) AS plays_before
FROM c
"""


def file_day(col: str = "log_file") -> Column:
    """The yyyy-mm-dd date in a log file's name, or NULL when the name has none."""
    found = F.regexp_extract(F.col(col), r"(\d{4}-\d{2}-\d{2})", 1)
    return F.to_date(F.when(found != "", found))


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Rows delivered in a log file dated after the event's own UTC day, by delay."""
    log = inputs.play_log(spark, base)
    late = F.datediff(file_day(), utc_date("ts"))
    return (
        log.select(file_day().alias("file_day"), late.alias("late_days"))
        .where(F.col("late_days") > 0)
        .groupBy("file_day", "late_days")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


LATE_ARRIVALS_SQL = """
SELECT CAST(regexp_extract(log_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS file_day,
       CAST(CAST(regexp_extract(log_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) - CAST(epoch_ms(ts) AS DATE) AS INTEGER) AS late_days,
       CAST(count(*) AS BIGINT) AS rows
FROM play_log GROUP BY 1, 2 HAVING late_days > 0
"""


def exact_duplicate_events(spark: SparkSession, base: str) -> DataFrame:
    """Per log file: rows, distinct rows and exact repeats.

    One aggregate over all columns gives each distinct row its multiplicity (with
    map-side combining), and a second, much smaller one sums them per file.
    """
    log = inputs.play_log(spark, base)
    per_row = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("log_file")
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .select("log_file", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated"))
    )


EXACT_DUPLICATE_EVENTS_SQL = """
WITH d AS (SELECT log_file, count(*) AS n FROM play_log GROUP BY ALL)
SELECT log_file, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated
FROM (SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method,
             page, registration, sessionId, song, status, ts, userAgent, userId, log_file, count(*) AS n
      FROM play_log GROUP BY ALL) GROUP BY log_file
"""


def page_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Page-to-next-page moves within sessions, ordered by position, time and page."""
    rows = inputs.play_log(spark, base).distinct()
    order = [F.col("itemInSession"), F.col("ts"), F.col("page")]
    pairs = consecutive_pairs(
        rows, ["sessionId", "userId"], order, F.floor(F.col("itemInSession") / ITEM_BUCKET), "page"
    )
    return pairs.groupBy(F.col("prev_page").alias("from_page"), F.col("page").alias("to_page")).agg(
        F.count(F.lit(1)).alias("moves")
    )


PAGE_TRANSITIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM play_log),
o AS (SELECT lag(page) OVER (PARTITION BY sessionId, userId ORDER BY itemInSession, ts, page) AS from_page,
             page AS to_page,
             row_number() OVER (PARTITION BY sessionId, userId ORDER BY itemInSession, ts, page) AS rn
      FROM r)
SELECT from_page, to_page, CAST(count(*) AS BIGINT) AS moves FROM o WHERE rn > 1 GROUP BY 1, 2
"""


def sessions_by_inactivity(spark: SparkSession, base: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions rebuilt from event times: a user's activity splits at gaps over 30 minutes."""
    rows = signed_in(inputs.play_log(spark, base)).select("userId", "ts", "page", "sessionId")
    return inactivity_sessions(rows, gap_ms).select(
        user_int(),
        epoch_millis_to_ntz("start_ms").alias("session_start"),
        epoch_millis_to_ntz("end_ms").alias("session_end"),
        "events",
        "plays",
        "app_sessions",
    )


def inactivity_sessions(rows: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """(userId, start_ms, end_ms, events, plays, app_sessions) per inactivity session."""
    numbered = gap_sessions(rows, ["userId"], "ts", gap_ms, time_bucket())
    return numbered.groupBy("userId", "session_no").agg(
        F.min("ts").alias("start_ms"),
        F.max("ts").alias("end_ms"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play()).alias("plays"),
        F.countDistinct("sessionId").alias("app_sessions"),
    )


SESSIONS_BY_INACTIVITY_SQL = """
WITH r AS (SELECT * FROM play_log WHERE userId <> ''),
g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY userId ORDER BY ts) IS NULL
                       OR ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) > 1800000 THEN 1 ELSE 0 END AS s
      FROM r),
n AS (SELECT *, sum(s) OVER (PARTITION BY userId ORDER BY ts, s DESC ROWS UNBOUNDED PRECEDING) AS k FROM g)
SELECT CAST(userId AS INTEGER) AS user_id, epoch_ms(min(ts)) AS session_start, epoch_ms(max(ts)) AS session_end,
       CAST(count(*) AS BIGINT) AS events, CAST(count(*) FILTER (WHERE page = 'NextSong') AS BIGINT) AS plays,
       CAST(count(DISTINCT sessionId) AS BIGINT) AS app_sessions
FROM n GROUP BY userId, k
"""


def weekly_retention(spark: SparkSession, base: str) -> DataFrame:
    """Of the users first seen in a week, how many are active k weeks later (k >= 0)."""
    rows = signed_in(inputs.play_log(spark, base))
    weeks = rows.select("userId", week_start(utc_date("ts")).alias("week")).distinct()
    cohorts = weeks.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    last_week = inputs.play_log(spark, base).agg(F.max(week_start(utc_date("ts")))).first()[0]
    active = (
        weeks.join(cohorts, "userId")
        .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    sizes = active.where(F.col("week_offset") == 0).select("cohort_week", F.col("users").alias("size"))
    if last_week is None:
        return active.select("cohort_week", "week_offset", "users", F.lit(1.0).alias("retention")).limit(0)
    grid = sizes.select(
        "cohort_week",
        "size",
        F.explode(
            F.sequence(F.lit(0), (F.datediff(F.lit(last_week), "cohort_week") / 7).cast("int"))
        ).alias("week_offset"),
    )
    return grid.join(active, ["cohort_week", "week_offset"], "left").select(
        "cohort_week",
        "week_offset",
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
        (F.coalesce("users", F.lit(0)) / F.col("size")).alias("retention"),
    )


WEEKLY_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT userId, CAST(date_trunc('week', CAST(epoch_ms(ts) AS DATE)) AS DATE) AS week
           FROM play_log WHERE userId <> ''),
c AS (SELECT userId, min(week) AS cohort_week FROM w GROUP BY userId),
a AS (SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS users
      FROM w JOIN c USING (userId) GROUP BY 1, 2),
s AS (SELECT cohort_week, users AS size FROM a WHERE week_offset = 0),
g AS (SELECT s.cohort_week, s.size, CAST(k AS INTEGER) AS week_offset
      FROM s, range(0, CAST(((SELECT CAST(date_trunc('week', CAST(epoch_ms(max(ts)) AS DATE)) AS DATE) FROM play_log)
                             - s.cohort_week) / 7 AS BIGINT) + 1) t(k))
SELECT g.cohort_week, g.week_offset, CAST(coalesce(a.users, 0) AS BIGINT) AS users,
       coalesce(a.users, 0) / g.size AS retention
FROM g LEFT JOIN a USING (cohort_week, week_offset)
"""


def ratings(log: DataFrame) -> DataFrame:
    """Thumbs up and down per track, each credited to the track that was playing.

    That is the user's last play of the session before the click; at one moment the place in
    the session decides, then artist and song. Clicks before the first play count under a NULL track.
    """
    moment = ["userId", "sessionId", "ts", "itemInSession"]
    none = F.lit(None).cast("struct<artist: string, song: string>")
    clicks = log.where(F.col("page").isin("Thumbs Up", "Thumbs Down")).distinct().select(*moment, "page", none.alias("track"))
    plays = log.where(is_play()).select(*moment, "page", F.struct("artist", "song").alias("track"))
    order = [F.col("ts"), F.col("itemInSession"), F.col("track").isNotNull(), F.col("track.artist"), F.col("track.song")]
    rated = latest_before(clicks.unionByName(plays), ["userId", "sessionId"], order, time_bucket(), "track").where("track IS NULL")
    return rated.groupBy("latest_track.artist", "latest_track.song").agg(
        F.count_if(F.col("page") == "Thumbs Up").alias("thumbs_up"), F.count_if(F.col("page") == "Thumbs Down").alias("thumbs_down")
    )


def track_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Which tracks do listeners like?"""
    return ratings(inputs.play_log(spark, base))


TRACK_RATINGS_SQL = """
WITH c AS (SELECT DISTINCT * FROM play_log WHERE page IN ('Thumbs Up', 'Thumbs Down')),
i AS (SELECT *, row_number() OVER () AS id FROM c),
j AS (SELECT i.id, i.page, p.artist, p.song, row_number() OVER (PARTITION BY i.id ORDER BY p.ts DESC, p.itemInSession DESC,
             p.artist DESC NULLS LAST, p.song DESC NULLS LAST) AS place
      FROM i LEFT JOIN play_log p ON p.page = 'NextSong' AND p.userId = i.userId AND p.sessionId = i.sessionId
           AND (p.ts < i.ts OR (p.ts = i.ts AND p.itemInSession < i.itemInSession)))
SELECT artist, song, CAST(count(*) FILTER (page = 'Thumbs Up') AS BIGINT) AS thumbs_up,
       CAST(count(*) FILTER (page = 'Thumbs Down') AS BIGINT) AS thumbs_down
FROM j WHERE place = 1 GROUP BY artist, song
"""
