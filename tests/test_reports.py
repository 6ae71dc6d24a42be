"""Test reports on small tables with manually verified results."""

import re
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from quotabook.queries import accounts, devices, history, migration, requests, revenue
from quotabook.sources.schemas import (
    ACCESS,
    DEVICES,
    EVENT_LOG,
    OWNERSHIP,
    PLANS,
    SUBSCRIPTIONS,
    USERS,
)
from tests.building import (
    DAY,
    DEFAULT_PLANS,
    HOUR,
    NOW,
    plan,
    subscription,
    user,
    write_tables,
)
from tests.comparing import by, pairs, collect_rows


@pytest.fixture(scope="module")
def small_business(tmp_path_factory) -> str:
    """Write a dataset of nine subscribers with fifteen devices, and three users without a subscription."""
    plan_limits = [("test", 5)] + [("basic", 30)] * 3 + [("moderate", 80)] * 5
    owners = [1] * 5 + [2, 2, 3, 3, 4, 5, 6, 7, 8, 9]
    tables = {
        USERS: [user(n, administrator=n == 9) for n in range(1, 13)],
        SUBSCRIPTIONS: [
            subscription(n, n, plan_id=plan_id, device_limit=limit)
            for n, (plan_id, limit) in enumerate(plan_limits, 1)
        ],
        OWNERSHIP: [
            {"deviceid": n, "ownerid": owner} for n, owner in enumerate(owners)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("business"), tables)


def test_plan_without_subscribers_adds_revenue_only_to_compat_total(
    spark, small_business
):
    assert collect_rows(revenue.revenue_totals(spark, small_business)) == [
        {
            "total_active_subscriptions": 9,
            "total_monthly_revenue": Decimal("265.00"),
            "total_monthly_revenue_compat": Decimal("365.00"),
            "average_subscription_price": 41.25,
        }
    ]
    analytics = collect_rows(revenue.plan_analytics(spark, small_business))
    assert [
        (row["plan_id"], row["monthly_revenue"], row["users_at_limit"])
        for row in analytics
    ] == [
        ("moderate", 200, 0),
        ("basic", 60, 0),
        ("test", 5, 1),
        ("advance", 0, 0),
    ]


def test_account_at_limit_is_within_quota_but_cannot_add_devices(spark, small_business):
    assert pairs(
        accounts.accounts_at_limit(spark, small_business), "userid", "over_limit"
    ) == {1: False}
    assert accounts.accounts_at_limit(spark, small_business, only_over=True).isEmpty()
    assert (
        by("userid", accounts.quota_audit(spark, small_business))[1]["quota_status"]
        == "OK"
    )
    messages = pairs(
        accounts.can_add_device(spark, small_business), "userid", "message"
    )
    assert [messages[n] for n in (1, 2, 10)] == [
        "Device limit reached (5 devices)",
        "Can add 28 more device(s)",
        "No active subscription found",
    ]


def test_roster_lists_non_admin_accounts_or_all_subscribers(spark, small_business):
    assert list(by("userid", accounts.subscription_roster(spark, small_business))) == [
        *range(1, 9),
        10,
        11,
        12,
    ]
    subscribers_df = accounts.subscription_roster(
        spark, small_business, subscribers_only=True
    )
    assert list(by("userid", subscribers_df)) == list(range(1, 10))


def test_period_ended_earlier_today_is_both_due_and_expired(spark, tmp_path):
    tables = {
        USERS: [user(1)],
        SUBSCRIPTIONS: [subscription(1, 1, current_period_end=NOW - 6 * HOUR)],
    }
    folder = write_tables(tmp_path, tables)
    for report in (accounts.renewals_due, accounts.expired_subscriptions):
        assert pairs(report(spark, folder), "userid", "days_until_renewal") == {1: 0}
    assert accounts.expired_subscriptions(spark, folder, as_of=NOW - DAY).isEmpty()


def test_viewers_are_sorted_by_code_point_and_keep_duplicates(spark, tmp_path):
    tables = {
        USERS: [user(1, name="zoe"), user(2, name="Zoë"), user(3, name=None)],
        DEVICES: [{"id": 1}, {"id": 2}],
        OWNERSHIP: [{"deviceid": 1, "ownerid": 1}, {"deviceid": 2, "ownerid": 1}],
        ACCESS: [{"userid": userid, "deviceid": 1} for userid in (1, 2, 1, 3, 99)],
    }
    details = collect_rows(
        devices.device_details(spark, write_tables(tmp_path, tables))
    )
    assert [(row["users_with_access"], row["shared_with"]) for row in details] == [
        (5, "Zoë, zoe, zoe"),
        (0, None),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_device_details_splits_hot_key_and_lists_all_viewers(spark, tmp_path):
    names = {
        userid: f"viewer {userid * 37 % 90}" if userid % 10 else None
        for userid in range(200)
    }
    tables = {
        USERS: [user(userid, name=name) for userid, name in names.items()],
        DEVICES: [{"id": 0}],
        OWNERSHIP: [{"deviceid": 0, "ownerid": 1}],
        ACCESS: [
            {"userid": userid, "deviceid": device}
            for userid in names
            for device in (0, userid + 1, -userid - 1)
        ],
    }
    df = devices.device_details(spark, write_tables(tmp_path, tables))
    assert "piece" in df._jdf.queryExecution().optimizedPlan().toString()
    assert pairs(df, "users_with_access", "shared_with") == {
        200: ", ".join(sorted(filter(None, names.values())))
    }


def test_start_dates_are_truncated_to_seconds(spark, tmp_path):
    attributes = '{"subscriptionStartDate":"2025-11-11T03:51:01.998Z"}'
    folder = write_tables(tmp_path, {USERS: [user(1, attributes=attributes)]})
    start_dates = pairs(
        migration.extract_attributes(spark, folder), "userid", "start_date"
    )
    assert start_dates == {1: datetime(2025, 11, 11, 3, 51, 1, tzinfo=UTC)}


def test_churn_rate_is_null_without_active_subscriptions(spark, tmp_path):
    canceled = subscription(1, 1, status="canceled", cancel_at_period_end=True)
    (rate,) = collect_rows(
        revenue.churn_rate(spark, write_tables(tmp_path, {SUBSCRIPTIONS: [canceled]}))
    )
    assert list(rate.values()) == [1, 0, None]


def test_duplicate_keys_and_missing_values_violate_constraints(spark, tmp_path):
    tables = {
        PLANS: [*DEFAULT_PLANS, plan(5, "BASIC", "1", 1)],
        USERS: [user(1), user(1)],
        EVENT_LOG: [
            {"id": 1, "provider_event_id": "evt", "event_type": "ping"},
            {"id": 2, "provider_event_id": "evt"},
        ],
    }
    violations = collect_rows(
        migration.check_constraints(spark, write_tables(tmp_path, tables))
    )
    assert sorted(tuple(row.values()) for row in violations) == [
        ("event_log", 1, "provider_event_id", "unique"),
        ("event_log", 2, "event_type", "required"),
        ("event_log", 2, "provider_event_id", "unique"),
        ("subscription_plans", 2, "plan_id", "unique"),
        ("subscription_plans", 5, "plan_id", "unique"),
        ("users", 1, "id", "primary_key"),
    ]


@pytest.mark.parametrize(
    ("report", "column", "descending"),
    [
        (accounts.active_subscribers, "name", False),
        (accounts.accounts_at_limit, "owned_devices", True),
        (accounts.renewals_due, "current_period_end", False),
        (accounts.overdue_payments, "days_overdue", True),
        (devices.owner_ranking, "devices_owned", True),
        (devices.shared_devices, "users_with_access", True),
        (history.failed_events, "created_at", True),
        (revenue.monthly_trend, "month", True),
    ],
)
def test_report_sort_order(spark, unruly_folder, report, column, descending):
    values = [
        row[column]
        for row in collect_rows(report(spark, unruly_folder))
        if row[column] is not None
    ]
    assert values == sorted(values, reverse=descending)


@pytest.mark.parametrize(
    "report", [accounts.renewals_due, accounts.expired_subscriptions]
)
def test_billing_period_reports_scan_only_required_tables(
    spark, small_business, report
):
    input_files = {
        path.rpartition("/")[2] for path in report(spark, small_business).inputFiles()
    }
    assert input_files == {
        "users.parquet",
        "subscriptions.parquet",
        "subscription_plans.parquet",
    }


@pytest.mark.parametrize(
    ("report", "pushed_filter", "unread_column"),
    [
        (revenue.monthly_trend, "GreaterThanOrEqual(created_at", "description"),
        (history.plan_changes, "EqualTo(event_type,plan_changed)", "description"),
        (history.webhook_success_rate, "IsNotNull(created_at)", "payload"),
        (accounts.recent_signups, "GreaterThanOrEqual(created_at", "attributes"),
        (accounts.renewals_due, "GreaterThanOrEqual(current_period_end", "attributes"),
        (accounts.expired_subscriptions, "LessThan(current_period_end", "attributes"),
        (requests.plan_lookups, "StringStartsWith(url_path", "body"),
    ],
)
def test_predicate_pushdown_and_column_pruning(
    spark, small_business, capsys, report, pushed_filter, unread_column
):
    report(spark, small_business).explain("formatted")
    plan_text = capsys.readouterr().out
    assert pushed_filter in plan_text
    assert f"{unread_column}:string" not in plan_text


def test_check_constraints_finds_violations_in_one_scan_per_table(
    spark, small_business
):
    plan_text = (
        migration.check_constraints(spark, small_business)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert len(re.findall(r"Relation \[.*,metadata#", plan_text)) == 1
    assert plan_text.count("Join") == 1
