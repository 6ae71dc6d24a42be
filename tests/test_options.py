"""Tests for non-default operator options."""

import pytest

from quotabook.operators import accounts, backfill, subscription_edits
from quotabook.sources.schemas import (
    COMMANDS,
    HISTORY,
    OWNERSHIP,
    PLANS,
    SUBSCRIPTIONS,
    USERS,
)
from tests.building import (
    DAY,
    DEFAULT_PLANS,
    NOW,
    make_dataframe,
    queue,
    subscription,
    user,
)
from tests.comparing import pairs

NEXT_YEAR = NOW.replace(year=NOW.year + 1)


def test_device_limits_map_to_smallest_sufficient_tier(spark):
    users_df = make_dataframe(
        spark,
        USERS,
        [
            user(n, devicelimit=limit)
            for n, limit in enumerate([-1, 0, 5, 6, 30, 31, 80, 81])
        ],
    )
    tiers = pairs(
        backfill.backfill_from_limits(
            users_df, make_dataframe(spark, SUBSCRIPTIONS), NOW
        ),
        "device_limit",
        "plan_id",
    )
    assert tiers == {
        5: "test",
        6: "basic",
        30: "basic",
        31: "moderate",
        80: "moderate",
        81: "advance",
    }


@pytest.mark.parametrize(
    ("options", "period_ends"),
    [
        ({}, {1: NOW - DAY, 2: NEXT_YEAR}),
        ({"keep_expiry": False}, {1: NEXT_YEAR, 2: NEXT_YEAR}),
        ({"term_months": None}, {1: NOW - DAY, 2: None}),
    ],
)
def test_backfill_options_control_period_end(spark, options, period_ends):
    users_df = make_dataframe(
        spark,
        USERS,
        [user(1, devicelimit=5, expirationtime=NOW - DAY), user(2, devicelimit=5)],
    )
    backfilled_df = backfill.backfill_from_limits(
        users_df, make_dataframe(spark, SUBSCRIPTIONS), NOW, **options
    )
    assert pairs(backfilled_df, "userid", "current_period_end") == period_ends


@pytest.mark.parametrize(
    ("cancel_trials", "flags"), [(True, {1: True, 2: True}), (False, {1: True})]
)
def test_cancellation_can_exclude_trials(spark, cancel_trials, flags):
    subscriptions_df = make_dataframe(
        spark,
        SUBSCRIPTIONS,
        [subscription(1, 1), subscription(2, 1, status="trialing")],
    )
    commands_df = make_dataframe(
        spark, COMMANDS, queue({"kind": "cancel", "userid": 1})
    )
    edits = subscription_edits.sequence_edits(
        commands_df, subscriptions_df, make_dataframe(spark, PLANS, DEFAULT_PLANS)
    )
    assert (
        pairs(
            subscription_edits.apply_edits(subscriptions_df, edits, NOW, cancel_trials),
            "id",
            "cancel_at_period_end",
        )
        == flags
    )


def test_overdue_payments_can_exclude_unpaid_status(spark):
    subscriptions_df = make_dataframe(
        spark,
        SUBSCRIPTIONS,
        [subscription(1, 1, status="past_due"), subscription(2, 1, status="unpaid")],
    )
    overdue_df = accounts.overdue_payments(
        make_dataframe(spark, USERS, [user(1)]),
        subscriptions_df,
        NOW,
        statuses=["past_due"],
    )
    assert pairs(overdue_df, "subscription_id", "status") == {1: "past_due"}


def test_migration_summary_can_include_administrators(spark):
    users_df = make_dataframe(
        spark,
        USERS,
        [user(1), user(2, administrator=True), user(3, administrator=None)],
    )
    tables = (
        users_df,
        *(
            make_dataframe(spark, table)
            for table in (SUBSCRIPTIONS, OWNERSHIP, HISTORY)
        ),
    )
    summaries = (
        backfill.migration_summary(*tables, include_administrators=flag)
        for flag in (False, True)
    )
    assert [
        pairs(summary_df, "metric", "total")["users"] for summary_df in summaries
    ] == [1, 3]
