"""Golden run: eight hand-made events and six songs through real JSON files and tables.

All names, ids and timestamps below are made up for the test.
"""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from encore.operators.keys import new_keys_only
from encore.plans import pipeline
from encore.plans.reports import plays_by_level_of, plays_by_user_of
from encore.sources.warehouse import Warehouse

EVENTS = [
    '{"page":"NextSong","ts":1541325600123,"userId":"1","firstName":"Kit","level":"free","sessionId":10,"itemInSession":0,"artist":"Ada","song":"Dawn","length":200.25,"registration":1540919166796.0}',
    '{"page":"NextSong","ts":1541325600123,"userId":"1","firstName":"Kit","level":"free","sessionId":10,"itemInSession":1,"artist":"Ada","song":"Dawn"}',
    '{"page":"NextSong","ts":1541462399999,"userId":"1","firstName":"Kit","level":"paid","sessionId":11,"artist":"Ada","song":"Dusk"}',
    '{"page":"NextSong","ts":1546214400000,"userId":"2","firstName":"Lee","level":"free","sessionId":20,"artist":"Bo","song":"Echo"}',
    '{"page":"NextSong","ts":1609502400000,"userId":"3","firstName":"Max","level":"paid","sessionId":30,"artist":"ada","song":"Dawn"}',
    '{"page":"Home","ts":1541836800000,"userId":"","level":"free","sessionId":90}',
    '{"page":"Home","ts":1541325600123,"userId":"4","firstName":"Noa","level":"free","sessionId":40,"artist":"Ada","song":"Dawn"}',
    '{"page":"NextSong","ts":1541496600000,"userId":5,"firstName":"Ori","level":"paid","sessionId":50,"artist":"Ada","song":"Dawn"}',
]

SONGS = [
    {"num_songs": 1, "song_id": "SO1", "title": "Dawn", "artist_id": "AR1", "artist_name": "Ada", "artist_location": "Memphis", "artist_latitude": 35.5, "artist_longitude": -90.25, "duration": 200.25, "year": 2001},
    {"num_songs": 1, "song_id": "SO1", "title": "Dawn", "artist_id": "AR1", "artist_name": "Ada", "artist_location": "Memphis", "artist_latitude": 35.5, "artist_longitude": -90.25, "duration": 200.25, "year": 2001},
    {"num_songs": 1, "song_id": "SO2", "title": "Dusk", "artist_id": "AR1", "artist_name": "Ada", "artist_location": "", "duration": 180.5, "year": 0},
    {"num_songs": 1, "song_id": "SO3", "title": "Echo", "artist_id": "AR2", "artist_name": "Bo", "artist_location": "Oslo", "duration": 240.0, "year": 1999},
    {"num_songs": 1, "song_id": "SO4", "title": "Echo", "artist_id": "AR2", "artist_name": "Bo", "artist_location": "Oslo", "duration": 300.0, "year": 2005},
    {"num_songs": 1, "song_id": "SO5", "title": "Fern", "artist_id": "AR3", "artist_name": "Cy", "duration": 95.0, "year": 2010},
]


def write_inputs(lines=EVENTS, songs=SONGS) -> tuple[str, str]:
    root = tempfile.mkdtemp(prefix="encore-golden-")
    log_dir = os.path.join(root, "log_data", "2018", "11")
    os.makedirs(log_dir)
    with open(os.path.join(log_dir, "2018-11-04-events.json"), "w") as f:
        f.write("\n".join(lines) + "\n")
    for i, song in enumerate(songs):
        d = os.path.join(root, "song_data", "A", chr(ord("A") + i % 3), "B")
        os.makedirs(d, exist_ok=True)
        with open(os.path.join(d, f"TR{i}.json"), "w") as f:
            json.dump(song, f, indent=2 if i % 2 else None)
    return os.path.join(root, "log_data"), os.path.join(root, "song_data")


@pytest.fixture()
def wh(spark):
    w = Warehouse.scratch(spark, "golden")
    pipeline.reset(w)
    return w


def counts(wh) -> dict:
    return {r["table_name"]: r["row_count"] for r in wh.counts().collect()}


def test_first_and_second_load(spark, wh):
    log, songs = write_inputs()
    pipeline.run_etl(wh, log, songs)
    assert counts(wh) == {"staging_events": 8, "staging_songs": 6, "songplays": 5, "users": 5, "songs": 5, "artists": 4, "time": 6}
    plays = sorted((r["songplay_id"], r["user_id"], r["song_id"]) for r in wh.table("songplays").collect())
    assert sorted((u, s) for _, u, s in plays) == sorted([(1, "SO1"), (1, "SO2"), (5, "SO1"), (2, "SO3"), (2, "SO4")])
    assert [i for i, _, _ in plays] == [0, 1, 2, 3, 4]
    q1 = {r["level"]: r["plays"] for r in plays_by_level_of(wh.table("songplays"), wh.table("users")).collect()}
    assert q1 == {"free": 4, "paid": 3}
    q2 = [(r["user_id"], r["plays"]) for r in plays_by_user_of(wh.table("songplays")).collect()]
    assert q2 == [(1, 2), (2, 2), (5, 1)]
    pipeline.run_etl(wh, log, songs)
    assert counts(wh) == {"staging_events": 16, "staging_songs": 12, "songplays": 10, "users": 5, "songs": 5, "artists": 4, "time": 12}
    ids = [r["songplay_id"] for r in wh.table("songplays").collect()]
    assert sorted(ids) == list(range(10))


def test_repeatable_load_adds_nothing(spark, wh):
    log, songs = write_inputs()
    pipeline.run_etl(wh, log, songs, idempotent=True)
    pipeline.run_etl(wh, log, songs, idempotent=True)
    c = counts(wh)
    assert (c["songplays"], c["time"], c["staging_events"]) == (5, 6, 16)


@pytest.mark.parametrize(
    "bad",
    [
        '{"page":"NextSong","ts":1,"userId":"abc"}',
        '{"page":"NextSong","ts":1,"userId":"1"',
        '{"a":1}{"a":2}',
        '{"page":"NextSong","ts":1,"userId":"1","gender":"FM"}',
    ],
)
def test_bad_line_fails_and_appends_nothing(spark, wh, bad):
    log, songs = write_inputs(EVENTS + [bad])
    with pytest.raises(Exception):
        pipeline.load_staging(wh, log, songs)
    assert wh.count("staging_events") == 0


def test_not_in_semantics(spark):
    source = spark.createDataFrame([(1,), (2,), (None,)], "k int")

    def keep(target_rows):
        target = spark.createDataFrame(target_rows, "k int")
        return sorted((r["k"] for r in new_keys_only(source, target, "k").collect()), key=lambda v: (v is not None, v))

    assert keep([]) == [None, 1, 2]
    assert keep([(1,)]) == [2]
    assert keep([(1,), (None,)]) == []
