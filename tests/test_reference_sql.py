"""Queries against their reference SQL, on the regular tables and on the odd copy (NULLs and repeats)."""

import pytest

from lakeforge.plans import documents, features, members, text, trip_jobs
from tests.reference import assert_same

CASES = [
    (trip_jobs.run_trip_monthly_profile, trip_jobs.TRIP_MONTHLY_PROFILE_SQL),
    (trip_jobs.run_bronze_trip_purge, trip_jobs.BRONZE_TRIP_PURGE_SQL),
    (trip_jobs.run_trip_null_profile, trip_jobs.TRIP_NULL_PROFILE_SQL),
    (trip_jobs.run_orphan_zone_ids, trip_jobs.ORPHAN_ZONE_IDS_SQL),
    (trip_jobs.run_zone_key_check, trip_jobs.ZONE_KEY_CHECK_SQL),
    (trip_jobs.run_trip_orphan_count, trip_jobs.TRIP_ORPHAN_COUNT_SQL),
    (trip_jobs.run_trip_reject_reasons, trip_jobs.TRIP_REJECT_REASONS_SQL),
    (trip_jobs.run_weather_periods, trip_jobs.WEATHER_PERIODS_SQL),
    (trip_jobs.run_reconcile_trips, trip_jobs.RECONCILE_TRIPS_SQL),
    (trip_jobs.run_reconcile_zones, trip_jobs.RECONCILE_ZONES_SQL),
    (trip_jobs.run_reconcile_weather, trip_jobs.RECONCILE_WEATHER_SQL),
    (trip_jobs.run_duplicate_trip_keys, trip_jobs.DUPLICATE_TRIP_KEYS_SQL),
    (trip_jobs.run_daily_trips_weather, trip_jobs.DAILY_TRIPS_WEATHER_SQL),
    (trip_jobs.run_dim_vendor, trip_jobs.DIM_VENDOR_SQL),
    (trip_jobs.run_dim_rate_code, trip_jobs.DIM_RATE_CODE_SQL),
    (trip_jobs.run_dim_payment_type, trip_jobs.DIM_PAYMENT_TYPE_SQL),
    (trip_jobs.run_fact_trip, trip_jobs.FACT_TRIP_SQL),
    (trip_jobs.run_trips_by_weekday_period, trip_jobs.TRIPS_BY_WEEKDAY_PERIOD_SQL),
    (trip_jobs.run_revenue_by_payment_month, trip_jobs.REVENUE_BY_PAYMENT_MONTH_SQL),
    (trip_jobs.run_zone_hourly_demand, trip_jobs.ZONE_HOURLY_DEMAND_SQL),
    (trip_jobs.run_gold_refresh, trip_jobs.GOLD_REFRESH_SQL),
    (members.run_member_change_log, members.MEMBER_CHANGE_LOG_SQL),
    (members.run_member_target_load, members.MEMBER_TARGET_LOAD_SQL),
    (members.run_snapshot_restore, members.SNAPSHOT_RESTORE_SQL),
    (features.run_calendar_features, features.CALENDAR_FEATURES_SQL),
    (text.run_feedback_prompts, text.FEEDBACK_PROMPTS_SQL),
    (documents.run_doc_file_listing, documents.DOC_FILE_LISTING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)
