"""Overlaps, latest earlier rows, totals and member reports over small rows made up here."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from encore.operators.intervals import overlapping_pairs
from encore.operators.ordered import latest_before
from encore.plans import activity, members, reports
from encore.sources.warehouse import Warehouse
from tests.conftest import duck, sf_dir

DAY_MS = 86_400_000


def test_overlapping_pairs_equal_a_comparison_of_all(spark):
    """Lengths run from one millisecond to ten years, so no single bucket width would do."""
    pick = random.Random(5)
    spans = []
    for _ in range(300):
        since = pick.randrange(-1000, 5000)
        spans.append((pick.choice("xy"), pick.randrange(12), since, since + pick.choice([0, 1, 2, 7, 60, 900, 4096, 315_360_000_000])))
    found = overlapping_pairs(spark.createDataFrame([*spans, (None, 1, 0, 9), (None, 2, 0, 9)], "key string, who int, since long, till long"), ["key"], "who")
    want = Counter(
        (k, *sorted((a, b)), max(s, t), min(e, f))
        for (k, a, s, e), (j, b, t, f) in combinations(spans, 2)
        if k == j and a != b and s < f and t < e and s < e and t < f
    )
    assert Counter(tuple(r) for r in found.select("key", "a", "b", "since", "till").collect()) == want
    assert overlapping_pairs(spark.createDataFrame([], "key string, who int, since long, till long"), ["key"], "who").count() == 0


def test_latest_before_looks_across_buckets_and_never_at_its_own_moment(spark):
    rows = [("u", 1, None), ("u", 5, "a"), ("u", 5, "b"), ("u", 5, None), ("u", 95, None), ("u", 96, "c"), ("u", 205, None), ("v", 300, None)]
    table = spark.createDataFrame(rows, "who string, at int, plan string")
    order = [F.col("at"), F.col("plan").isNotNull(), F.col("plan")]
    found = latest_before(table, ["who"], order, F.floor(F.col("at") / 10), "plan").where("plan IS NULL")
    # The row at 5 without a plan comes before the plans of that moment.
    assert {(r["who"], r["at"]): r.latest_plan for r in found.collect()} == {("u", 1): None, ("u", 5): None, ("u", 95): "b", ("u", 205): "c", ("v", 300): None}


def test_thumbs_go_to_the_track_that_played(spark):
    schema = "userId string, sessionId long, ts long, itemInSession long, page string, artist string, song string"
    rows = [
        ("1", 1, 0, 0, "Thumbs Up", None, None),  # before any play
        ("1", 1, 10, 1, "NextSong", "A", "x"), ("1", 1, 10, 1, "Thumbs Down", None, None),  # same moment and place: not before
        ("1", 1, 10, 2, "Thumbs Up", None, None), ("1", 1, 10, 2, "Thumbs Up", None, None),  # a repeat counts once
        ("1", 1, 200_000, 3, "NextSong", "B", None), ("1", 1, 200_000, 3, "NextSong", "B", "y"), ("1", 1, 900_000, 4, "Thumbs Down", None, None),
        ("1", 2, 950_000, 0, "Thumbs Up", None, None),  # another session
    ]
    found = {(r.artist, r.song): (r.thumbs_up, r.thumbs_down) for r in activity.ratings(spark.createDataFrame(rows, schema)).collect()}
    assert found == {(None, None): (2, 1), ("A", "x"): (1, 0), ("B", "y"): (0, 1)}


def test_totals_are_told_from_missing_values(spark):
    day = datetime(2025, 9, 1, 8)
    fact = spark.createDataFrame(
        [(day, 1, "free", "Rome, IT"), (day, 1, "free", None), (day, 2, "free", None), (day, 2, None, "IT ")],
        "start_time timestamp_ntz, user_id int, level string, location string",
    )
    found = {(r.level, r.region, r.all_levels, r.all_regions): (r.plays, r.listeners) for r in reports.plays_with_totals(fact).where("all_days").collect()}
    assert found == {
        ("free", "IT", False, False): (1, 1), ("free", None, False, False): (2, 2), (None, "IT", False, False): (1, 1),
        ("free", None, False, True): (3, 2), (None, None, False, True): (1, 1),
        (None, "IT", True, False): (2, 2), (None, None, True, False): (2, 2), (None, None, True, True): (4, 2),
    }


def test_survival_of_a_worked_example(spark):
    """Six members: lengths 0, 1, 1, 2, 3, 3 weeks, of whom those of 1, 2 and one of 3 weeks cancelled."""
    week, end, rows = members.WEEK_MS, 10 * members.WEEK_MS, []
    for who, (weeks, gone) in enumerate([(0, False), (1, True), (1, False), (2, True), (3, True), (3, False)]):
        since = 0 if gone else end - weeks * week
        rows += [(who, since, "Home"), (who, since + weeks * week, "Cancellation Confirmation" if gone else "Home")] * 2
    found = [tuple(r) for r in members.survival(spark.createDataFrame(rows, "userId long, ts long, page string")).orderBy("week").collect()]
    assert [r[:3] for r in found] == [(0, 6, 0), (1, 5, 1), (2, 3, 1), (3, 2, 1)]
    assert [r[3] for r in found] == pytest.approx([1, 4 / 5, 4 / 5 * 2 / 3, 4 / 5 * 2 / 3 / 2])
    assert members.survival(spark.createDataFrame([], "userId long, ts long, page string")).count() == 0


def test_track_sets_equal_exhaustive_counting(spark):
    pick = random.Random(8)
    sessions = [{pick.choice("abcdefg") for _ in range(pick.randrange(1, 6))} for _ in range(60)] + [set("abcdefg")] * 3
    log = [(i, "NextSong", s.upper(), s) for i, songs in enumerate(sessions) for s in sorted(songs) * 2] + [(99, "NextSong", "Z", "unknown"), (98, "Home", "A", "a")]
    catalog = [(c.upper(), c, f"S{c}{k}") for c in "abcdefg" for k in (1, 0)]
    found = members.track_sets(
        spark.createDataFrame(log, "sessionId long, page string, artist string, song string"),
        spark.createDataFrame(catalog, "artist_name string, title string, song_id string"), sessions_per_set=9,
    )
    want = {}
    for size in range(2, 8):
        for songs in combinations("abcdefg", size):
            n = sum(set(songs) <= s for s in sessions)
            if 9 * n >= len(sessions):
                want[tuple(f"S{c}0" for c in songs)] = n
    assert {tuple(r.song_ids): r.sessions for r in found.collect()} == want
    assert all(r.support == r.sessions / len(sessions) for r in found.collect())


def test_united_summaries_stay_within_their_bound(spark):
    """Each day is summarised in three parts that share rows, as late deliveries would."""
    base = sf_dir("0.01")
    log = spark.read.parquet(f"{base}/member_log.parquet")
    wh = Warehouse.scratch(spark, "sketches")
    for part in (F.col("userId") % 2 == 0, F.col("userId") % 3 == 0, F.lit(True)):
        members.add_listeners(wh, log.where(part))
    found = {str(r.day): (r.listeners_7d, r.listeners_30d) for r in members.listeners_until(wh).collect()}
    exact = duck(base).execute(members.EXACT_ROLLING_LISTENERS_SQL).fetchall()
    assert len(found) == len(exact)
    for day, *numbers in exact:
        assert found[str(day)] == pytest.approx(numbers, rel=0.05)


def test_dates_without_listeners_are_listed(spark):
    wh = Warehouse.scratch(spark, "sparse")
    members.add_listeners(wh, spark.createDataFrame([(1, 0, "NextSong"), (1, 40 * DAY_MS, "NextSong"), (2, 40 * DAY_MS, "Home")], "userId long, ts long, page string"))
    found = [tuple(round(x) for x in r[1:]) for r in members.listeners_until(wh).orderBy("day").collect()]
    assert found == [(1, 1)] * 7 + [(0, 1)] * 23 + [(0, 0)] * 10 + [(1, 1)]
