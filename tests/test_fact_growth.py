"""The fact is right, and moves no more than plays and catalog, when one title has many recordings."""

from __future__ import annotations

import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from encore.operators import star
from encore.operators.quality import orphans
from encore.schemas import SONGPLAY_TUPLE, STAGING_EVENTS, STAGING_SONGS
from encore.sources.warehouse import Warehouse


def events(spark, rows):
    """Made-up plays: (millisecond, user, session, artist, song)."""
    def row(ms, user, session, artist, song):
        values = {"ts": ms and datetime(2025, 9, 1, 0, 0, 0, ms * 1000), "user_id": Decimal(user), "session_id": Decimal(session), "artist": artist, "song": song, "page": "NextSong"}
        return tuple(values.get(f.name) for f in STAGING_EVENTS.fields)

    return spark.createDataFrame([row(*r) for r in rows], STAGING_EVENTS)


def catalog(spark, rows):
    """Made-up tracks: (artist name, title, song id, artist id)."""
    names = ["artist_name", "title", "song_id", "artist_id"]
    return spark.createDataFrame([tuple(dict(zip(names, r, strict=True)).get(f.name) for f in STAGING_SONGS.fields) for r in rows], STAGING_SONGS)


PLAYS = [
    (5, 1, 1, "A", "x"), (5, 1, 1, "A", "x"), (5, 1, 1, "B", "x"), (5, 1, 2, "A", "x"), (3, 2, 1, "A", "x"),
    (None, 2, 1, "B", "x"), (None, 3, 1, "A", "x"), (7, 1, 1, "none", "x"), (7, 1, 1, None, None),
]
TRACKS = [("A", "x", "S2", "R1"), ("A", "x", "S2", "R1"), ("A", "x", "S1", "R1"), ("B", "x", "S1", "R1"), ("B", "x", "S3", "R2")]


@pytest.fixture(scope="module")
def small(spark):
    return events(spark, PLAYS), catalog(spark, TRACKS)


def test_ids_follow_the_order_of_the_distinct_tuples(small):
    log, songs = small
    pairs = {(ms, u, s, song, artist) for ms, u, s, a, t in PLAYS for name, title, song, artist in TRACKS if (a, t) == (name, title)}
    want = sorted((ms or -1, u, song, artist, s) for ms, u, s, song, artist in pairs)
    got = sorted(star.build_songplays(log, songs, start_id=10).collect())
    assert [r.songplay_id for r in got] == list(range(10, 10 + len(want)))
    assert [(r.start_time.microsecond // 1000 if r.start_time else -1, r.user_id, r.song_id, r.artist_id, r.session_id) for r in got] == want
    rows = star.songplay_rows(log, songs)
    assert rows.count() == rows.distinct().count() == len(want) and rows.columns == SONGPLAY_TUPLE


def test_a_longer_log_is_matched_in_more_parts(small):
    log, songs = small
    assert [star.parts_for(n) for n in (0, 1, 1_000_000)] == [0, 1, 4]
    for build in (star.songplay_rows, star.build_songplays):
        rows = build(log, songs, parts=20)
        assert sorted(map(repr, rows.collect())) == sorted(map(repr, build(log, songs).collect()))
        assert re.search(r"hashpartitioning\(artist#\d+, song#\d+, share#\d+, 20\)", rows._jdf.queryExecution().executedPlan().toString())


def test_plays_of_a_popular_song_are_dealt_to_several_parts(spark, monkeypatch):
    log = events(spark, [(ms % 900 + 1, ms % 3, 1, "A", "x") for ms in range(1000)] + [(5, 1, 1, "B", "x")])
    songs = catalog(spark, TRACKS)
    want = [sorted(map(repr, build(log, songs).collect())) for build in (star.songplay_rows, star.build_songplays)]
    monkeypatch.setattr(star, "PLAYS_IN_A_SHARE", 50)
    assert [sorted(map(repr, build(log, songs, parts=20).collect())) for build in (star.songplay_rows, star.build_songplays)] == want
    played, _ = star.in_shares(star.play_names(log), star.catalog_keys(songs).withColumn("place", F.lit(0)), 20)
    sizes = star.in_parts(played, 20).where("artist = 'A'").groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 5 and max(r["count"] for r in sizes) < 500


def shuffled_rows(plan) -> int:
    """Rows written by the shuffles of a plan that has run."""
    kind, written = plan.getClass().getSimpleName(), plan.metrics().get("shuffleRecordsWritten")
    inner = [plan.executedPlan()] if kind == "AdaptiveSparkPlanExec" else [plan.plan()] if kind.endswith("QueryStageExec") else []
    inner += [plan.children().apply(i) for i in range(plan.children().size())]
    return (written.get().value() if written.isDefined() else 0) + sum(map(shuffled_rows, inner))


def test_many_recordings_of_a_title_are_not_shuffled_per_play(spark):
    log = events(spark, [(ms, 1, 1, "A", "x") for ms in range(1, 301)])
    songs = catalog(spark, [("A", "x", f"S{i}", "R") for i in range(300)])
    for rows in (star.songplay_rows(log, songs), star.build_songplays(log, songs)):
        assert len(rows.collect()) == 90_000
        assert shuffled_rows(rows._jdf.queryExecution().executedPlan()) < 5_000


def test_stored_rows_are_left_out_whether_a_play_has_all_or_some_of_them(small):
    log, songs = small
    every = sorted(star.build_songplays(log, songs).collect())
    stored = log.sparkSession.createDataFrame
    schema = star.build_songplays(log, songs).schema
    for kept in ([], every, every[::2], every[1::2], every[:3] + every[:1], every[-4:]):
        want = [r[1:] for r in every if r not in kept]
        got = sorted(star.build_songplays(log, songs, 50, stored(kept, schema), parts=20).collect())
        assert [r.songplay_id for r in got] == list(range(50, 50 + len(want)))
        assert [r[1:] for r in got] == want


def test_stored_rows_are_not_shuffled_to_find_new_plays(spark):
    log = events(spark, [(ms, 1, 1, "A", "x") for ms in range(1, 301)])
    songs = catalog(spark, [("A", "x", f"S{i}", "R") for i in range(300)])
    wh = Warehouse.scratch(spark, "stored")
    wh.create_tables(["songplays"])
    wh.append(star.build_songplays(log.where("ts != '2025-09-01 00:00:00.007'"), songs), "songplays")
    played = star.play_names(log)
    new = star.plays_to_add(played, star.catalog_keys(songs), star.as_staged(wh.table("songplays"), played))
    assert [(r.ts.microsecond, r.partly) for r in new.collect()] == [(7000, False)]
    assert shuffled_rows(new._jdf.queryExecution().executedPlan()) < 5_000


def test_one_pass_finds_the_orphans_of_all_keys(spark):
    fact = spark.createDataFrame([(1, "a"), (1, "b"), (2, "b"), (None, None)], "user_id int, song_id string")
    users, songs = spark.createDataFrame([(2,), (None,)], "user_id int"), spark.createDataFrame([("a",)], "song_id string")
    found = orphans(fact, {"users": ("user_id", users), "songs": ("song_id", songs)})
    assert sorted(map(tuple, found.collect())) == [("songs", "b", 2), ("users", "1", 2)]
