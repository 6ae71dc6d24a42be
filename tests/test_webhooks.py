"""Tests for the data written by the batch lifecycle, including columns the queries do not expose."""

import json

import pytest

from quotabook import vocabulary as words
from quotabook.operators.deliveries import validate_deliveries
from quotabook.plans.lifecycle import LIFECYCLE_TABLES, process_archive
from quotabook.sources.outputs import (
    FAILED_DELIVERIES,
    OUTPUT_TABLES,
    REFUSED_DELIVERIES,
)
from quotabook.sources.schemas import (
    DELIVERIES,
    EVENT_LOG,
    HISTORY,
    PROVIDER_OBJECTS,
    SUBSCRIPTIONS,
    USERS,
)
from quotabook.sources.store import Store
from tests.building import (
    DAY,
    MINUTE,
    NOW,
    SECRET,
    delivery,
    make_event_body,
    make_dataframe,
    make_price_items,
    sign,
    subscription,
    user,
)
from tests.comparing import assert_same_rows, by, pairs, collect_rows
from tests.settings import applied
from tests.unruly import PASSWORD

EMAIL = "buyer@example.com"


def make_provider_subscription(status: str) -> dict:
    return {
        "id": "sub_1",
        "object_type": "subscription",
        "status": status,
        "items": make_price_items("price_basic"),
    }


def checkout(event_id: str) -> str:
    metadata = {"deviceLimit": "30", words.PASSWORD_KEY: PASSWORD}
    fields = {
        "customer": "cus_1",
        "customer_email": EMAIL,
        "subscription": "sub_1",
        "metadata": metadata,
    }
    return make_event_body(event_id, words.CHECKOUT_COMPLETED, **fields)


def make_subscription_event(
    event_id: str,
    event_type: str,
    price: str = "price_moderate",
    status: str = "active",
) -> str:
    fields = {
        "id": "sub_1",
        "status": status,
        "items": make_price_items(price),
        "metadata": {"userEmail": EMAIL},
    }
    return make_event_body(event_id, event_type, **fields)


def invoice(event_id: str, event_type: str) -> str:
    return make_event_body(
        event_id,
        event_type,
        id="in_1",
        customer_email=EMAIL,
        amount_due=4000,
        amount_paid=3999,
    )


def make_deliveries(*bodies: str) -> list[dict]:
    return [delivery(seq, body) for seq, body in enumerate(bodies, 1)]


def process_deliveries(store: Store) -> None:
    process_archive(*store.folders(DELIVERIES), store, SECRET)


def test_validate_deliveries_assigns_expected_verdicts(spark):
    body = make_event_body("evt_1", "ping")
    timestamp = int(NOW.timestamp())
    cases = [
        ("accepted", f"t=1,v1=ff,v1={sign(body, timestamp)},v0=x,t={timestamp}", body),
        ("accepted", f"t={timestamp - 300},v1={sign(body, timestamp - 300)}", body),
        ("accepted", f"t={timestamp + 999},v1={sign(body, timestamp + 999)}", body),
        ("stale", f"t={timestamp - 301},v1={sign(body, timestamp - 301)}", body),
        (
            "bad_signature",
            f"t={timestamp},v1={sign(body, timestamp, 'another made-up secret')}",
            body,
        ),
        ("bad_signature", f"t={timestamp},v1={sign(body, timestamp)}", body + " "),
        ("bad_header", f"t=now,v1={sign(body, 'now')}", body),
        ("bad_header", f"t={timestamp},v0={sign(body, timestamp)}", body),
        ("bad_header", None, body),
        ("bad_event", f"t={timestamp},v1={sign(body + '}', timestamp)}", body + "}"),
        ("no_body", None, ""),
    ]
    rows = [
        {"seq": n, "received_at": NOW, "signature": case[1], "body": case[2]}
        for n, case in enumerate(cases)
    ]
    validated_df = validate_deliveries(make_dataframe(spark, DELIVERIES, rows), SECRET)
    assert pairs(validated_df, "seq", "verdict") == {
        n: case[0] for n, case in enumerate(cases)
    }


def test_new_customer_lifecycle_from_checkout_to_subscription_deletion(store_of):
    deliveries = make_deliveries(
        make_subscription_event("too_early", words.SUBSCRIPTION_CREATED),
        checkout("bought"),
        make_subscription_event("upgraded", words.SUBSCRIPTION_UPDATED),
        invoice("declined", words.INVOICE_FAILED),
        invoice("declined", words.INVOICE_FAILED),
        make_subscription_event(
            "overdue", words.SUBSCRIPTION_UPDATED, status="past_due"
        ),
        make_subscription_event(
            "odd_price", words.SUBSCRIPTION_UPDATED, price="price_gone"
        ),
        make_subscription_event("deleted", words.SUBSCRIPTION_DELETED),
        invoice("paid", words.INVOICE_PAID),
    )
    store = store_of(
        {
            DELIVERIES: deliveries,
            PROVIDER_OBJECTS: [make_provider_subscription("trialing")],
        }
    )
    process_deliveries(store)

    assert store.version == 1
    (account,), (subscription_row,) = collect_rows(store.users), collect_rows(
        store.subscriptions
    )
    assert (account["name"], account["devicelimit"], account["disabled"]) == (
        "buyer",
        0,
        False,
    )
    assert json.loads(account["attributes"]) == {
        "stripeCustomerId": "cus_1",
        "stripeSubscriptionId": "sub_1",
        "subscriptionPlan": "moderate",
        "subscriptionStatus": "active",
        "subscriptionStartDate": "2024-01-31T12:02:00.000Z",
        "lastPaymentAttempt": "2024-01-31T12:04:00.000Z",
        "lastPaymentDate": "2024-01-31T12:09:00.000Z",
    }
    assert (
        subscription_row["userid"],
        subscription_row["plan_id"],
        subscription_row["status"],
    ) == (account["id"], "moderate", "canceled")
    assert (subscription_row["start_date"], subscription_row["ended_at"]) == (
        NOW + 2 * MINUTE,
        NOW + 8 * MINUTE,
    )

    entries = collect_rows(store.history.orderBy("id"))
    assert {(entry["userid"], entry["subscription_id"]) for entry in entries} == {
        (account["id"], subscription_row["id"])
    }
    assert [
        (entry["description"], json.loads(entry["metadata"] or "null"))
        for entry in entries
    ] == [
        (
            "Subscription created: basic",
            {"plan_id": "basic", "status": "trialing", "device_limit": 30},
        ),
        (
            "Status changed from trialing to active",
            {"old_status": "trialing", "new_status": "active"},
        ),
        (
            "Plan changed from basic to moderate",
            {"old_plan": "basic", "new_plan": "moderate"},
        ),
        ("Payment failed for invoice in_1", {"invoice_id": "in_1", "amount": 4000}),
        (
            "Status changed from active to past_due",
            {"old_status": "active", "new_status": "past_due"},
        ),
        (
            "Status changed from past_due to canceled",
            {"old_status": "past_due", "new_status": "canceled"},
        ),
        ("Subscription ended", None),
        ("Payment succeeded for invoice in_1", {"invoice_id": "in_1", "amount": 3999}),
    ]

    events_by_id = by("provider_event_id", store.event_log)
    assert len(events_by_id) == 8 and all(
        row["processed"] for row in events_by_id.values()
    )
    assert (events_by_id["too_early"]["userid"], events_by_id["bought"]["userid"]) == (
        None,
        account["id"],
    )
    assert json.loads(events_by_id["bought"]["payload"])["metadata"] == {
        "deviceLimit": "30"
    }


@pytest.mark.parametrize(
    ("deleted_before", "grant"), [(False, (80, NOW + DAY)), (True, (-1, None))]
)
def test_additional_subscription_preserves_entitlement_unless_deleted(
    store_of, deleted_before, grant
):
    bodies = [
        make_subscription_event("deleted", words.SUBSCRIPTION_DELETED)
    ] * deleted_before + [checkout("bought")]
    store = store_of(
        {
            USERS: [user(1, email=EMAIL, attributes='{"panel": {"zoom": 3}}')],
            SUBSCRIPTIONS: [
                subscription(1, 1),
                subscription(2, 1, device_limit=80, current_period_end=NOW + DAY),
            ],
            PROVIDER_OBJECTS: [make_provider_subscription("incomplete")],
            DELIVERIES: make_deliveries(*bodies),
        }
    )
    process_deliveries(store)

    (account,) = collect_rows(store.users)
    assert (account["devicelimit"], account["expirationtime"]) == grant
    assert json.loads(account["attributes"])["panel"] == {"zoom": 3}


def test_small_batch_matches_rows_in_large_tables(spark, store_of):
    filler_keys = [(n, sign("noise", n)) for n in range(2, 5000)]
    event_defaults = {"event_type": "ping", "processed": False}
    store = store_of(
        {
            USERS: [
                user(9000, email=EMAIL),
                user(1, email=EMAIL),
                *(user(n, email=key) for n, key in filler_keys),
            ],
            PROVIDER_OBJECTS: [
                make_provider_subscription("active"),
                *(
                    make_provider_subscription("active") | {"id": key}
                    for _, key in filler_keys
                ),
            ],
            EVENT_LOG: [
                event_defaults | {"id": 0, "provider_event_id": "bought"},
                event_defaults
                | {"id": 1, "provider_event_id": "deleted", "processed": True},
                *(
                    event_defaults | {"id": n, "provider_event_id": key}
                    for n, key in filler_keys
                ),
            ],
            DELIVERIES: make_deliveries(
                checkout("bought"),
                make_subscription_event("deleted", words.SUBSCRIPTION_DELETED),
            ),
        }
    )
    with applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "10000"}):
        process_deliveries(store)

    assert pairs(store.subscriptions, "userid", "status") == {1: "active"}
    assert pairs(store.event_log.filter("processed"), "id", "provider_event_id") == {
        0: "bought",
        1: "deleted",
    }


def test_processing_is_idempotent_and_writes_no_secrets(store_of, unruly):
    store = store_of(unruly)
    process_deliveries(store)
    first_run = {
        table: collect_rows(store.read(table))
        for table in (*LIFECYCLE_TABLES, *OUTPUT_TABLES)
        if store.folders(table)
    }

    assert first_run[REFUSED_DELIVERIES]
    assert PASSWORD not in repr(first_run) and SECRET not in repr(first_run)
    for table in LIFECYCLE_TABLES:
        assert (
            len({row["id"] for row in first_run[table]})
            == len(first_run[table])
            > len(unruly[table])
        )
    assert all(row in first_run[HISTORY] for row in unruly[HISTORY])
    payloads = {row["id"]: row["payload"] for row in first_run[EVENT_LOG]}
    assert all(payloads[row["id"]] == row["payload"] for row in unruly[EVENT_LOG])

    process_deliveries(store)
    for table, rows in first_run.items():
        assert_same_rows(collect_rows(store.read(table)), rows)
