"""The star tables and reports at sf0.01 against SQL over the same input tables."""

from __future__ import annotations

import pytest

from encore.plans import reports, star
from tests.conftest import assert_same_rows, duck, sf_dir

CASES = [
    (star.build_songplays, star.SONGPLAYS_SQL),
    (star.build_users, star.NEW_USERS_SQL),
    (star.build_songs, star.SONGS_SQL),
    (star.build_artists, star.ARTISTS_SQL),
    (star.build_time, star.TIME_SQL),
    (reports.plays_by_level, reports.PLAYS_BY_LEVEL_SQL),
    (reports.plays_by_user, reports.PLAYS_BY_USER_SQL),
    (reports.plays_by_day_and_level, reports.PLAYS_BY_DAY_AND_LEVEL_SQL),
    (reports.plays_by_hour, reports.PLAYS_BY_HOUR_SQL),
    (reports.plays_by_weekday, reports.PLAYS_BY_WEEKDAY_SQL),
    (reports.plays_by_location, reports.PLAYS_BY_LOCATION_SQL),
    (reports.plays_by_user_agent, reports.PLAYS_BY_USER_AGENT_SQL),
    (reports.top_songs, reports.TOP_SONGS_SQL),
    (reports.top_artists, reports.TOP_ARTISTS_SQL),
    (reports.plays_by_release_decade, reports.PLAYS_BY_RELEASE_DECADE_SQL),
    (reports.artist_geo_plays, reports.ARTIST_GEO_PLAYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql):
    base = sf_dir("0.01")
    assert_same_rows(job(spark, base), duck(base), sql)


def test_plays_by_user_is_ordered(spark):
    rows = reports.plays_by_user(spark, sf_dir("0.01")).collect()
    plays = [r["plays"] for r in rows]
    assert plays == sorted(plays, reverse=True)
