import pytest

from quarry.plans import club
from tests.oracle_check import assert_same

CASES = [
    (club.facilities_with_member_fee, club.FACILITIES_WITH_MEMBER_FEE_SQL, False),
    (club.free_facilities, club.FREE_FACILITIES_SQL, False),
    (club.cheap_member_fee_facilities, club.CHEAP_MEMBER_FEE_FACILITIES_SQL, False),
    (club.facilities_by_ids, club.FACILITIES_BY_IDS_SQL, False),
    (club.facility_cost_label, club.FACILITY_COST_LABEL_SQL, False),
    (club.latest_members, club.LATEST_MEMBERS_SQL, False),
    (club.court_bookers, club.COURT_BOOKERS_SQL, True),
    (club.day_booking_costs, club.DAY_BOOKING_COSTS_SQL, False),
    (club.day_booking_costs_subquery, club.DAY_BOOKING_COSTS_SUBQUERY_SQL, False),
    (club.facility_revenue, club.FACILITY_REVENUE_SQL, True),
    (club.bookings_natural_join, club.BOOKINGS_NATURAL_JOIN_SQL, False),
    (club.recommender_counts, club.RECOMMENDER_COUNTS_SQL, False),
    (club.facility_monthly_usage, club.FACILITY_MONTHLY_USAGE_SQL, False),
    (club.member_referral_depth, club.MEMBER_REFERRAL_DEPTH_SQL, False),
    (club.booking_weekday_hour, club.BOOKING_WEEKDAY_HOUR_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, fn, sql, ordered, folder):
    tables = f"{data_dir}/{folder}"
    assert_same(fn(spark, tables), sql, tables, ordered=ordered)


def test_day_reports_agree(spark, sf001):
    a = club.day_booking_costs(spark, sf001).collect()
    b = club.day_booking_costs_subquery(spark, sf001).collect()
    assert a == b
    assert len(a) > 0


def test_day_filter_reaches_scan(spark, sf001):
    plan = club.day_booking_costs(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "starttime" in plan
