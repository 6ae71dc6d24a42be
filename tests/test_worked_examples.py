"""Tests for the history, payment and checkout queries on small inputs with hand-computed results."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from quotabook.queries import history, migration, requests, revenue, webhooks
from quotabook.sources.schemas import (
    ACCESS,
    DELIVERIES,
    DEVICES,
    HISTORY,
    PROVIDER_OBJECTS,
    REQUESTS,
    SUBSCRIPTIONS,
    USERS,
)
from quotabook.vocabulary import CHECKOUT_COMPLETED, SUBSCRIPTION_UPDATED
from tests.building import (
    DAY,
    HOUR,
    MINUTE,
    NOW,
    TICK,
    delivery,
    make_event_body,
    make_price_items,
    subscription,
    user,
    write_tables,
)
from tests.comparing import collect_rows


@pytest.fixture
def result(spark, tmp_path):
    def run_query(query, tables, *sort_columns) -> list[tuple]:
        return [
            tuple(row.values())
            for row in collect_rows(
                query(spark, write_tables(tmp_path, tables)).orderBy(*sort_columns)
            )
        ]

    return run_query


def on(month: int, day: int) -> datetime:
    return datetime(2024 if month == 1 else 2023, month, day, tzinfo=UTC)


def make_history_tables(*entries: tuple) -> dict:
    columns = ("subscription_id", "created_at", "plan_id", "status")
    rows = [
        dict(zip(columns, entry), id=n, userid=1, event_type="note")
        for n, entry in enumerate(entries)
    ]
    return {HISTORY: rows}


def payments(*entries: tuple) -> dict:
    return {
        HISTORY: [
            {
                "id": n,
                "userid": userid,
                "event_type": f"payment_{outcome}",
                "created_at": created_at,
                "plan_id": "Basic",
            }
            | {"metadata": json.dumps({"invoice_id": invoice_id, "amount": amount})}
            for n, (userid, outcome, created_at, invoice_id, amount) in enumerate(
                entries
            )
        ]
    }


def test_periods_ignore_repeated_states_and_immediately_reverted_changes(result):
    tables = make_history_tables(
        (1, on(10, 1), "basic", "active"),
        (1, on(10, 5), "BASIC", "Active"),
        (1, on(11, 1), "advance", "active"),
        (1, on(11, 1), "basic", "active"),
        (1, on(12, 1), "basic", "canceled"),
        (1, on(12, 9), None, "active"),
    )
    assert result(history.subscription_periods, tables, "valid_from") == [
        (1, on(10, 1), on(12, 1), "basic", "active"),
        (1, on(12, 1), None, "basic", "canceled"),
    ]


def test_revenue_movement_reports_new_expansion_contraction_and_churn(result):
    tables = make_history_tables(
        (1, on(10, 3), "basic", "active"),
        (2, on(10, 9), "advance", "trialing"),
        (1, on(12, 1), "moderate", "active"),
        (2, on(12, 31), "test", "active"),
        (1, on(1, 2), "moderate", "past_due"),
    )
    assert result(revenue.monthly_revenue_movement, tables, "month") == [
        ("2023-10", 120, 120, 0, 0, 0),
        ("2023-11", 120, 0, 0, 0, 0),
        ("2023-12", 45, 0, 20, 95, 0),
        ("2024-01", 5, 0, 0, 0, 40),
    ]


def test_cohort_retention_drops_in_months_when_subscriptions_end(result):
    end_dates = [on(11, 30), on(1, 1), None, NOW + DAY]
    tables = {
        SUBSCRIPTIONS: [
            subscription(n, n, start_date=on(11, 2), ended_at=end)
            for n, end in enumerate(end_dates)
        ]
    }
    assert result(revenue.cohort_retention, tables, "months_since") == [
        ("2023-11", 0, 4, 3, 0.75),
        ("2023-11", 1, 4, 3, 0.75),
        ("2023-11", 2, 4, 2, 0.5),
    ]


def test_invoice_recovery_requires_later_payment_by_same_user(result):
    tables = payments(
        (1, "failed", on(12, 1), "in_a", 2000),
        (1, "failed", on(12, 1), "in_a", 2000),
        (1, "failed", on(12, 3), "in_a", 2500),
        (1, "succeeded", on(12, 8), "in_a", 2500),
        (1, "succeeded", on(12, 1), "in_b", 500),
        (1, "failed", on(12, 2), "in_b", "500"),
        (2, "succeeded", on(12, 9), "in_b", 500),
    )
    assert result(history.payment_recovery, tables, "invoice_id") == [
        (1, "in_a", on(12, 1), 2, 2000, on(12, 8), 7),
        (1, "in_b", on(12, 2), 1, None, None, None),
    ]


def test_monthly_collections_deduplicates_invoice_payments(result):
    tables = payments(
        (1, "succeeded", on(11, 30), "in_a", 2000),
        (1, "succeeded", on(12, 1), "in_a", 2000),
        (2, "succeeded", on(12, 1), "in_a", 4001),
        (2, "succeeded", on(12, 2), "", -500),
        (2, "succeeded", on(12, 2), "", 1.5),
        (3, "failed", on(12, 2), "in_c", 9000),
    )
    assert result(revenue.monthly_collections, tables, "month") == [
        ("2023-11", "basic", 1, 1, 0, 20),
        ("2023-12", "basic", 3, 1, 1, Decimal("35.01")),
    ]


def test_conversion_requires_checkout_within_one_day_of_first_request(result):
    checkout_requests = [
        ("Ann@example.com", NOW),
        ("ann@example.com", NOW + 20 * HOUR),
        ("bo@example.com", NOW),
    ]
    completions = [
        ("ANN@example.com", NOW + DAY),
        ("ann@example.com", NOW + HOUR),
        ("bo@example.com", NOW + DAY + TICK),
    ]
    plan = {"planId": "basic"}
    tables = {
        REQUESTS: [
            {
                "seq": seq,
                "ts": requested_at,
                "client": "192.0.2.1",
                "http_method": "POST",
                "url_path": "/billing/checkout",
            }
            | {"body": json.dumps(plan | {"email": email})}
            for seq, (email, requested_at) in enumerate(checkout_requests)
        ],
        DELIVERIES: [
            delivery(
                seq,
                make_event_body(
                    f"evt_{seq}",
                    CHECKOUT_COMPLETED,
                    customer_email=email,
                    metadata=plan,
                ),
                received_at,
            )
            for seq, (email, received_at) in enumerate(completions)
        ],
    }
    assert result(requests.checkout_conversion, tables, "day") == [
        (date(2024, 1, 31), "basic", 2, 3, 1, 0.5)
    ]


def test_reconciliation_reports_first_mismatch(result):
    provider_overrides = {
        "in_sync": {
            "status": "ACTIVE",
            "current_period_end": 0,
            "cancel_at_period_end": False,
        },
        "status_differs": {
            "status": "past_due",
            "items": make_price_items("price_test"),
        },
        "plan_differs": {
            "items": make_price_items("price_test", "price_basic"),
            "current_period_end": 5,
        },
        "period_differs": {"current_period_end": 5, "cancel_at_period_end": True},
        "flag_differs": {"cancel_at_period_end": True},
    }
    provider_defaults = {
        "object_type": "subscription",
        "status": "active",
        "items": make_price_items("price_basic"),
    }
    tables = {
        SUBSCRIPTIONS: [
            subscription(n, n, provider_subscription_id=name)
            for n, name in enumerate([*provider_overrides, "missing_at_provider"])
        ],
        PROVIDER_OBJECTS: [
            provider_defaults | {"id": name} | overrides
            for name, overrides in (
                provider_overrides | {"missing_locally": {}}
            ).items()
        ],
    }
    findings = result(migration.provider_reconciliation, tables, "finding")
    assert len(findings) == 7 and all(name == finding for name, *_, finding in findings)


def test_out_of_order_lag_is_measured_from_latest_event_time_seen(result):
    event_times = [
        ("evt_a", 100),
        ("evt_b", 40),
        ("evt_b", 40),
        ("evt_c", 100),
        ("evt_d", 70),
    ]
    bodies = [
        json.loads(make_event_body(event_id, SUBSCRIPTION_UPDATED, id="sub_1"))
        | {"created": created}
        for event_id, created in event_times
    ]
    tables = {
        DELIVERIES: [delivery(seq, json.dumps(body)) for seq, body in enumerate(bodies)]
    }
    assert result(webhooks.out_of_order_events, tables, "event_id") == [
        ("evt_b", "sub_1", datetime.fromtimestamp(40, UTC), NOW + MINUTE, 60, False),
        ("evt_d", "sub_1", datetime.fromtimestamp(70, UTC), NOW + 4 * MINUTE, 30, True),
    ]


def test_first_migration_ignores_existing_billing_tables(result):
    def make_linked_user(userid: int, **attributes) -> dict:
        return user(
            userid,
            attributes=json.dumps({"stripeSubscriptionId": "sub_1"} | attributes),
        )

    tables = {
        USERS: [
            make_linked_user(1, subscriptionPlan="Test")
            | {"expirationtime": NOW - DAY},
            make_linked_user(2),
            user(3, devicelimit=1),
            user(4),
        ],
        SUBSCRIPTIONS: [subscription(1, 1), subscription(2, 4)],
        DEVICES: [{"id": 1}],
        ACCESS: [{"userid": 4, "deviceid": 1}, {"userid": 3, "deviceid": 1}],
    }
    next_year = NOW.replace(year=2025)
    assert result(migration.first_migration, tables, "userid") == [
        (
            1,
            "from_attributes",
            "test",
            "active",
            5,
            NOW - DAY,
            5,
            NOW - DAY,
            0,
            1,
            "expired",
        ),
        (2, "duplicate_id", None, None, None, None, -1, None, 0, 0, None),
        (
            3,
            "from_limits",
            "test",
            "active",
            1,
            next_year,
            1,
            next_year,
            1,
            1,
            "limit_reached",
        ),
        (4, "not_eligible", None, None, None, None, -1, None, 0, 0, None),
    ]
