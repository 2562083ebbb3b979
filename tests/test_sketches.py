"""Approximate and sampled reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from encore.plans import sketches
from tests.conftest import duck, sf_dir
from encore.plans.star import PLAY_TUPLES_SQL, USERS_AFTER_LOAD_SQL


def test_daily_listeners_within_five_percent(spark):
    base = sf_dir()
    exact = dict(duck(base).execute(
        "SELECT CAST(epoch_ms(ts) AS DATE), count(DISTINCT userId) FROM play_log WHERE userId <> '' GROUP BY 1"
    ).fetchall())
    got = {r["day"]: r["approx_listeners"] for r in sketches.approx_daily_listeners(spark, base).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_listeners_per_song_exact_when_small(spark):
    base = sf_dir()
    exact = dict(duck(base).execute(
        f"SELECT song_id, count(DISTINCT user_id) FROM ({PLAY_TUPLES_SQL}) GROUP BY song_id"
    ).fetchall())
    got = {r["song_id"]: r["approx_listeners"] for r in sketches.approx_listeners_per_song(spark, base).collect()}
    assert got.keys() == exact.keys()
    for song, n in exact.items():
        if n <= 100:
            assert got[song] == n
        else:
            assert abs(got[song] - n) <= 0.05 * n


def test_top_songs_bounds(spark):
    base = sf_dir()
    counts = dict(duck(base).execute(f"SELECT song_id, count(*) FROM ({PLAY_TUPLES_SQL}) GROUP BY song_id").fetchall())
    n = sum(counts.values())
    c20 = sorted(counts.values(), reverse=True)[19]
    rows = sketches.approx_top_songs(spark, base).collect()
    assert len(rows) == 20 and len({r["song_id"] for r in rows}) == 20
    listed = {r["song_id"] for r in rows}
    for r in rows:
        assert abs(r["est_plays"] - counts[r["song_id"]]) <= 0.001 * n
        assert counts[r["song_id"]] >= c20 - 0.002 * n
    assert all(s in listed for s, c in counts.items() if c > c20 + 0.002 * n)


def test_length_quantiles_rank_error(spark):
    base = sf_dir()
    con = duck(base)
    for r in sketches.approx_play_length_quantiles(spark, base).collect():
        values = [v for (v,) in con.execute(
            "SELECT length FROM play_log WHERE page = 'NextSong' AND length IS NOT NULL AND level = ?", [r["level"]]
        ).fetchall()]
        n = len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert sum(x < v for x in values) <= (q + 0.01) * n
            assert sum(x <= v for x in values) >= (q - 0.01) * n


def test_sampled_levels_within_bound_and_repeatable(spark):
    base = sf_dir()
    exact = dict(duck(base).execute(
        f"SELECT u.level, count(*) FROM ({PLAY_TUPLES_SQL}) f JOIN ({USERS_AFTER_LOAD_SQL}) u ON f.user_id = u.user_id GROUP BY 1"
    ).fetchall())
    first = {r["level"]: r["est_plays"] for r in sketches.sampled_plays_by_level(spark, base).collect()}
    again = {r["level"]: r["est_plays"] for r in sketches.sampled_plays_by_level(spark, base).collect()}
    assert first == again and first.keys() == exact.keys()
    for level, p in exact.items():
        assert abs(first[level] - p) <= 5 * math.sqrt(99 * p) + 100
