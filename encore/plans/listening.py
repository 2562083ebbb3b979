"""Who listens at the same time: peaks, friends and shared accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.places import region
from encore.functions.time import epoch_millis_to_ntz
from encore.operators.intervals import overlapping_pairs
from encore.operators.ordered import ordered_scan
from encore.plans.activity import is_play, signed_in, time_bucket, user_int
from encore.sources import inputs

HOUR_MS = 3_600_000


def running_plays(log: DataFrame) -> DataFrame:
    """(userId, hour, since, till) in epoch milliseconds: plays of signed-in users, cut at full hours."""
    length = F.col("length").cast("decimal(18,0)").cast("bigint") * 1000
    plays = signed_in(log).where(is_play()).select("userId", F.col("ts").alias("since"), (F.col("ts") + length).alias("till"))
    hours = F.sequence(F.floor(F.col("since") / HOUR_MS), F.floor((F.col("till") - 1) / HOUR_MS))
    cut = plays.where(F.col("till") > F.col("since")).select("*", F.explode(hours).alias("hour"))
    return cut.select(
        "userId", "hour",
        F.greatest("since", F.col("hour") * HOUR_MS).alias("since"),
        F.least("till", (F.col("hour") + 1) * HOUR_MS).alias("till"),
    )


def peak_listeners(log: DataFrame) -> DataFrame:
    """Per UTC day, the most users listening at one moment and the first such moment.

    A user whose plays overlap listens once: each play adds only the time that the user's
    earlier plays of that hour leave open. Every hour starts from nothing because plays are
    cut at its edges, so hours are counted apart and no step sorts the whole log.
    """
    plays = running_plays(log).groupBy("userId", "hour", "since").agg(F.max("till").alias("till"))
    earlier = Window.partitionBy("userId", "hour").orderBy("since").rowsBetween(Window.unboundedPreceding, -1)
    added = plays.withColumn("since", F.greatest("since", F.max("till").over(earlier))).where(F.col("till") > F.col("since"))
    changes = added.select(
        "hour",
        F.explode(F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("n")), F.struct(F.col("till").alias("at"), F.lit(-1).alias("n")))).alias("change"),
    )
    moments = changes.groupBy("hour", F.col("change.at").alias("at")).agg(F.sum("change.n").alias("n")).where(F.col("at") < (F.col("hour") + 1) * HOUR_MS)
    listeners = F.sum("n").over(Window.partitionBy("hour").orderBy("at")).alias("listeners")
    peak = F.max(F.struct("listeners", (-F.col("at")).alias("before")))
    return (
        moments.select("at", listeners)
        .groupBy(F.to_date(epoch_millis_to_ntz("at")).alias("day"))
        .agg(peak.alias("peak"))
        .select("day", F.col("peak.listeners").alias("peak_listeners"), epoch_millis_to_ntz(-F.col("peak.before")).alias("peak_time"))
    )


def peak_concurrent_listeners(spark: SparkSession, base: str) -> DataFrame:
    return peak_listeners(inputs.play_log(spark, base))


PEAK_CONCURRENT_LISTENERS_SQL = """
WITH p AS (SELECT DISTINCT userId AS u, ts AS s, ts + 1000 * CAST(floor(length + 0.5) AS BIGINT) AS e FROM play_log
           WHERE page = 'NextSong' AND userId <> '' AND length >= 0.5),
m AS (SELECT s AS moment FROM p
      UNION SELECT 86400000 * unnest(range(s // 86400000 + 1, (e - 1) // 86400000 + 1)) FROM p),
c AS (SELECT moment, count(DISTINCT u) AS n FROM m JOIN p ON p.s <= moment AND p.e > moment GROUP BY moment)
SELECT CAST(epoch_ms(moment) AS DATE) AS day, n AS peak_listeners, epoch_ms(moment) AS peak_time FROM c
QUALIFY row_number() OVER (PARTITION BY CAST(epoch_ms(moment) AS DATE) ORDER BY n DESC, moment) = 1
"""


def meetings(log: DataFrame) -> DataFrame:
    """Pairs of users in one region whose plays of the same track ran at the same time.

    ``meetings`` counts the pairs of plays and ``shared_ms`` adds up the time that both ran.
    """
    columns = ["userId", "ts", "artist", "song", "length", "location"]
    plays = signed_in(log).where(is_play()).select(*columns).dropna().distinct()
    length = F.col("length").cast("decimal(18,0)").cast("bigint") * 1000
    spans = plays.select(
        F.col("userId").cast("int").alias("user"), "artist", "song", region("location").alias("region"),
        F.col("ts").alias("since"), (F.col("ts") + length).alias("till"),
    )
    return (
        overlapping_pairs(spans, ["artist", "song", "region"], "user")
        .groupBy(F.col("a").alias("user_a"), F.col("b").alias("user_b"))
        .agg(F.count(F.lit(1)).alias("meetings"), F.sum(F.col("till") - F.col("since")).alias("shared_ms"))
    )


def listening_together(spark: SparkSession, base: str) -> DataFrame:
    """Whom to suggest as a friend: users who keep playing the same tracks at the same time nearby."""
    return meetings(inputs.play_log(spark, base))


LISTENING_TOGETHER_SQL = """
WITH d AS (SELECT DISTINCT userId, ts, artist, song, length, location FROM play_log
           WHERE page = 'NextSong' AND userId <> '' AND artist IS NOT NULL AND song IS NOT NULL
             AND length IS NOT NULL AND location IS NOT NULL),
p AS (SELECT CAST(userId AS INTEGER) AS u, artist, song, trim(regexp_extract(location, '[^,]*$')) AS region,
             ts AS s, ts + 1000 * CAST(floor(length + 0.5) AS BIGINT) AS e FROM d WHERE length >= 0.5)
SELECT x.u AS user_a, y.u AS user_b, CAST(count(*) AS BIGINT) AS meetings,
       CAST(sum(least(x.e, y.e) - greatest(x.s, y.s)) AS BIGINT) AS shared_ms
FROM p x JOIN p y ON x.artist = y.artist AND x.song = y.song AND x.region = y.region AND x.u < y.u AND x.s < y.e AND y.s < x.e
GROUP BY 1, 2
"""


def overlapping_sessions(log: DataFrame) -> DataFrame:
    """Users with sessions that run at the same time: how many pairs, the most at once, and for how long.

    A running count over the starts and ends of a user's sessions gives all three, so no pair is
    formed. Starts come before ends of the same moment, as sessions include both.
    """
    sessions = signed_in(log).groupBy("userId", "sessionId").agg(F.min("ts").alias("since"), F.max("ts").alias("till"))
    moments = [F.struct(F.col(at).alias("at"), F.lit(n).alias("n")) for at, n in (("since", 1), ("till", -1))]
    changes = sessions.select("userId", F.inline(F.array(*moments)))
    running = ordered_scan(changes, ["userId"], [F.col("at"), -F.col("n")], time_bucket("at"), previous=["at"], running=["n"])
    before = F.col("run_n") - F.col("n")
    return (
        running.groupBy(user_int())
        .agg(
            F.sum(F.when(F.col("n") == 1, before).otherwise(0)).cast("bigint").alias("overlapping_pairs"),
            F.max("run_n").cast("int").alias("peak_sessions"),
            F.sum(F.when(before > 1, F.col("at") - F.col("prev_at")).otherwise(0)).cast("bigint").alias("overlap_ms"),
        )
        .where("overlapping_pairs > 0")
    )


def shared_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts that several people seem to use at once."""
    return overlapping_sessions(inputs.play_log(spark, base))


SHARED_ACCOUNTS_SQL = """
WITH s AS (SELECT CAST(userId AS INTEGER) AS u, sessionId AS id, min(ts) AS a, max(ts) AS b FROM play_log WHERE userId <> '' GROUP BY 1, 2),
p AS (SELECT x.u, count(*) AS n FROM s x JOIN s y ON x.u = y.u AND x.id < y.id AND x.a <= y.b AND y.a <= x.b GROUP BY 1),
r AS (SELECT x.u, x.id, count(*) AS n FROM s x JOIN s y ON x.u = y.u AND y.a <= x.a AND y.b >= x.a GROUP BY 1, 2),
m AS (SELECT u, a AS t FROM s UNION SELECT u, b FROM s),
g AS (SELECT u, t, lead(t) OVER (PARTITION BY u ORDER BY t) AS next FROM m),
h AS (SELECT g.u, g.t, g.next FROM g JOIN s ON s.u = g.u AND s.a <= g.t AND s.b >= g.next GROUP BY 1, 2, 3 HAVING count(*) > 1)
SELECT p.u AS user_id, CAST(p.n AS BIGINT) AS overlapping_pairs,
       (SELECT CAST(max(r.n) AS INTEGER) FROM r WHERE r.u = p.u) AS peak_sessions,
       CAST(coalesce((SELECT sum(h.next - h.t) FROM h WHERE h.u = p.u), 0) AS BIGINT) AS overlap_ms
FROM p
"""
