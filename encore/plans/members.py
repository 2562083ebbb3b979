"""Reports over the second market's member log: how long members stay and what they play together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.time import utc_date
from encore.plans.activity import is_play
from encore.session import checkpoint_root
from encore.sources import inputs
from encore.sources.warehouse import Warehouse

WEEK_MS = 604_800_000


def survival(log: DataFrame) -> DataFrame:
    """Share of members still subscribed after each full week (the product-limit estimate).

    Members who haven't cancelled are at risk up to the end of the log and never count as
    cancelled, so recent ones neither raise nor lower the share unduly.
    """
    left = F.min(F.when(F.col("page") == "Cancellation Confirmation", F.col("ts")))
    members = log.groupBy("userId").agg(F.min("ts").alias("since"), left.alias("left")).crossJoin(log.agg(F.max("ts").alias("end")))
    weeks = F.floor((F.coalesce("left", "end") - F.col("since")) / WEEK_MS)
    ended = members.groupBy(weeks.cast("int").alias("week")).agg(F.count(F.lit(1)).alias("members"), F.count("left").alias("cancelled"))
    every = ended.agg(F.max("week").alias("longest")).where("longest IS NOT NULL").select(F.explode(F.sequence(F.lit(0), "longest")).alias("week"))
    counts = every.join(ended, "week", "left").fillna(0)
    # One row per week from here on.
    later = Window.orderBy(F.desc("week"))
    at_risk = counts.select("week", F.sum("members").over(later).alias("at_risk"), "cancelled")
    return at_risk.withColumn("survival", F.product(1 - F.col("cancelled") / F.col("at_risk")).over(Window.orderBy("week")))


def membership_survival(spark: SparkSession, base: str) -> DataFrame:
    return survival(inputs.member_log(spark, base))


MEMBERSHIP_SURVIVAL_SQL = """
WITH m AS (SELECT min(ts) AS a, min(CASE WHEN page = 'Cancellation Confirmation' THEN ts END) AS b FROM member_log GROUP BY userId),
l AS (SELECT (coalesce(b, (SELECT max(ts) FROM member_log)) - a) // 604800000 AS weeks, b IS NOT NULL AS gone FROM m),
w AS (SELECT unnest(range(0, (SELECT max(weeks) FROM l) + 1)) AS week),
r AS (SELECT week, (SELECT count(*) FROM l WHERE weeks >= week) AS at_risk, (SELECT count(*) FROM l WHERE weeks = week AND gone) AS cancelled FROM w)
SELECT CAST(x.week AS INTEGER) AS week, x.at_risk, x.cancelled, (SELECT product(1 - y.cancelled / y.at_risk) FROM r y WHERE y.week <= x.week) AS survival
FROM r x
"""

LISTENER_SKETCHES = "daily_listener_sketches"
# A sketch of 2^14 registers is wrong by about 1% at most, however many days are united.
SKETCH_SIZE = 14


def add_listeners(wh: Warehouse, log: DataFrame) -> None:
    """Append one small summary of each day's listeners in ``log``.

    Summaries of a day can be united any number of times: rows that come late or again are simply
    summarised once more.
    """
    days = log.where(is_play()).groupBy(utc_date("ts").alias("day"))
    wh.save_extra(days.agg(F.hll_sketch_agg("userId", F.lit(SKETCH_SIZE)).alias("listeners")), LISTENER_SKETCHES)


def listeners_until(wh: Warehouse, windows: tuple[int, ...] = (7, 30)) -> DataFrame:
    """For every date, about how many different users listened in the days up to it, from the stored summaries."""
    stored = wh.table(LISTENER_SKETCHES).where("day IS NOT NULL")
    last = stored.agg(F.max("day").alias("last"))
    ages = F.posexplode(F.sequence("day", F.least(F.date_add("day", max(windows) - 1), "last"))).alias("age", "until")
    # The two ends of the log alone decide which dates are listed.
    dates = stored.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("day"))
    united = [F.expr(f"hll_sketch_estimate(hll_union_agg(listeners) FILTER (WHERE age < {n}))").cast("double").alias(f"listeners_{n}d") for n in windows]
    found = stored.crossJoin(F.broadcast(last)).select("listeners", ages).groupBy(F.col("until").alias("day")).agg(*united)
    return dates.join(found, "day", "left").fillna(0.0)


def rolling_listeners(spark: SparkSession, base: str) -> DataFrame:
    """Listeners of the last 7 and 30 days, without reading the log again for each day."""
    wh = Warehouse.scratch(spark, "listeners")
    add_listeners(wh, inputs.member_log(spark, base))
    return listeners_until(wh)


EXACT_ROLLING_LISTENERS_SQL = """
WITH d AS (SELECT DISTINCT CAST(epoch_ms(ts) AS DATE) AS day, userId FROM member_log WHERE page = 'NextSong'),
c AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT c.day, count(DISTINCT CASE WHEN d.day > c.day - 7 THEN userId END) AS listeners_7d, count(DISTINCT userId) AS listeners_30d
FROM c LEFT JOIN d ON d.day <= c.day AND d.day > c.day - 30 GROUP BY c.day
"""

# One session in so many must hold a set of songs for it to be frequent.
SESSIONS_PER_SET = 1000


def track_sets(log: DataFrame, catalog: DataFrame, sessions_per_set: int = SESSIONS_PER_SET) -> DataFrame:
    """Sets of two or more songs that at least one session in ``sessions_per_set`` holds, by FP-growth.

    Sessions are compressed into prefix trees, dealt out by song, so no session is cut and no pairs of
    all songs are formed. ``support`` is the share of sessions with catalog songs that hold the set.
    """
    songs = catalog.groupBy(F.col("artist_name").alias("artist"), F.col("title").alias("song")).agg(F.min("song_id").alias("song_id"))
    baskets = log.where(is_play()).select("sessionId", "artist", "song").join(songs, ["artist", "song"])
    baskets = baskets.groupBy("sessionId").agg(F.collect_set("song_id").alias("items")).select("items").checkpoint(eager=True)
    sessions = baskets.count()
    if not sessions:
        return baskets.select(F.col("items").alias("song_ids"), F.lit(0).cast("bigint").alias("sessions"), F.lit(0.0).alias("support"))
    # Half a session below the least number, as a share can be rounded up.
    least = -(-sessions // sessions_per_set) - 0.5
    found = FPGrowth(itemsCol="items", minSupport=least / sessions).fit(baskets).freqItemsets.where(F.size("items") > 1)
    return found.select(F.array_sort("items").alias("song_ids"), F.col("freq").alias("sessions"), (F.col("freq") / sessions).alias("support"))


def frequent_track_sets(spark: SparkSession, base: str) -> DataFrame:
    """Songs that go together, to build playlists from."""
    checkpoint_root(spark)
    return track_sets(inputs.member_log(spark, base), inputs.song_catalog(spark, base))
