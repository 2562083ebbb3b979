"""Log, catalog, dimension and audit reports at sf0.01 against SQL over the same tables."""

from __future__ import annotations

import pytest

from encore.plans import activity, audits, catalog, dims, listening, members, reports
from tests.conftest import assert_same_rows, duck, sf_dir

CASES = [
    (activity.daily_active_users, activity.DAILY_ACTIVE_USERS_SQL),
    (activity.level_changes, activity.LEVEL_CHANGES_SQL),
    (activity.session_summary, activity.SESSION_SUMMARY_SQL),
    (activity.user_activity_summary, activity.USER_ACTIVITY_SUMMARY_SQL),
    (activity.most_replayed_tracks, activity.MOST_REPLAYED_TRACKS_SQL),
    (activity.churned_users, activity.CHURNED_USERS_SQL),
    (activity.late_arrivals, activity.LATE_ARRIVALS_SQL),
    (activity.exact_duplicate_events, activity.EXACT_DUPLICATE_EVENTS_SQL),
    (activity.page_transitions, activity.PAGE_TRANSITIONS_SQL),
    (activity.sessions_by_inactivity, activity.SESSIONS_BY_INACTIVITY_SQL),
    (activity.weekly_retention, activity.WEEKLY_RETENTION_SQL),
    (catalog.unmatched_plays, catalog.UNMATCHED_PLAYS_SQL),
    (catalog.catalog_match_rate_by_day, catalog.CATALOG_MATCH_RATE_BY_DAY_SQL),
    (catalog.artist_location_conflicts, catalog.ARTIST_LOCATION_CONFLICTS_SQL),
    (catalog.duplicate_catalog_tracks, catalog.DUPLICATE_CATALOG_TRACKS_SQL),
    (catalog.calendar_parts_orders, catalog.CALENDAR_PARTS_ORDERS_SQL),
    (dims.dim_users_latest, dims.DIM_USERS_LATEST_SQL),
    (dims.dim_artists_one_per_key, dims.DIM_ARTISTS_ONE_PER_KEY_SQL),
    (dims.dim_songs_one_per_key, dims.DIM_SONGS_ONE_PER_KEY_SQL),
    (dims.upsert_users, dims.UPSERT_USERS_SQL),
    (dims.scd2_user_levels, dims.SCD2_USER_LEVELS_SQL),
    (audits.audit_primary_keys, audits.AUDIT_PRIMARY_KEYS_SQL),
    (audits.audit_foreign_keys, audits.AUDIT_FOREIGN_KEYS_SQL),
    (activity.track_ratings, activity.TRACK_RATINGS_SQL),
    (listening.listening_together, listening.LISTENING_TOGETHER_SQL),
    (listening.shared_accounts, listening.SHARED_ACCOUNTS_SQL),
    (reports.plays_report_with_totals, reports.PLAYS_REPORT_WITH_TOTALS_SQL),
    (reports.artist_royalties, reports.ARTIST_ROYALTIES_SQL),
    (members.membership_survival, members.MEMBERSHIP_SURVIVAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["0.01"])
def test_matches_sql(spark, job, sql, sf):
    base = sf_dir(sf)
    assert_same_rows(job(spark, base), duck(base), sql)
