"""Test that processing the whole command queue matches applying its commands sequentially."""

import json
import random

import pytest
from quotabook.plans.queue import work_off_queue
from quotabook.queries.maintenance import apply_command_queue
from quotabook.sources.schemas import (
    BILLING_TABLES,
    COMMANDS,
    DEVICES,
    OWNERSHIP,
    PLANS,
    SUBSCRIPTIONS,
    USERS,
)
from tests.building import DAY, NOW, queue, subscription, user
from tests.comparing import pairs, collect_rows

ENTITLED_STATUSES = ("active", "trialing")


def generate_skewed_tables(seed: int) -> dict:
    """Generate tables where user 1 has about a third of the commands. User IDs above 95 do not exist."""
    rng = random.Random(seed)
    statuses = ["active", "Active", "trialing", "past_due", "canceled"]
    plans = ["basic", "TEST", "advance"]
    weights = {
        "create_subscription": 4,
        "upsert_subscription": 9,
        "change_plan": 12,
        "cancel": 10,
        "undo_cancel": 5,
    }
    weights |= {
        "reactivate": 12,
        "end_subscription": 3,
        "sync_user": 1,
        "patch_account": 10,
        "add_history": 8,
    }
    weights |= {
        "assign_owner": 12,
        "remove_owner": 1,
        "delete_subscription": 8,
        "delete_device": 0.5,
        "lookup": 1,
    }

    def make_state() -> dict:
        return {
            "plan_id": rng.choice(plans),
            "status": rng.choice(statuses),
            "device_limit": rng.randrange(1000),
            "current_period_end": rng.choice([None, NOW + rng.randrange(99) * DAY]),
            "canceled_at": rng.choice([None, NOW - DAY]),
            "cancel_at_period_end": rng.choice([None, True, False]),
        }

    def make_command() -> dict:
        command = make_state() | {
            "kind": rng.choices(list(weights), weights.values())[0],
            "userid": rng.choice([1, rng.randint(2, 100), rng.randint(2, 100)]),
            "deviceid": rng.randrange(60),
            "subscription_id": rng.choice(
                [None, rng.randrange(140), rng.randrange(140)]
            ),
            "event_type": "support_note",
            "disabled": rng.choice([None, True, False]),
        }
        if rng.random() < 0.015:
            command |= {"kind": "delete_user", "userid": rng.randint(2, 100)}
        return command | (
            {rng.choice(sorted(command.keys() - {"kind"})): None}
            if rng.random() < 0.2
            else {}
        )

    userids = [1] * 8 + [rng.randint(2, 100) for _ in range(122)]
    return {
        USERS: [user(userid, devicelimit=7) for userid in range(1, 96)],
        SUBSCRIPTIONS: [
            subscription(*ids, provider_payment_method_id="pm", **make_state())
            for ids in enumerate(userids)
        ],
        DEVICES: [{"id": n} for n in range(55)],
        OWNERSHIP: [
            {"deviceid": n, "ownerid": rng.randint(1, 100), "created_at": NOW - DAY}
            for n in range(15, 60)
        ],
        COMMANDS: queue(*(make_command() for _ in range(1200))),
    }


def test_resubscribed_customer_is_active(store_of):
    kinds = "end_subscription", "create_subscription"
    commands = queue(
        *({"kind": kind, "userid": 1, "plan_id": "advance"} for kind in kinds)
    )
    store = store_of(
        {USERS: [user(1)], SUBSCRIPTIONS: [subscription(1, 1)], COMMANDS: commands}
    )
    initial_folders = {table: store.folders(table) for table in BILLING_TABLES}
    work_off_queue(store, NOW)

    assert [
        row["status"] for row in collect_rows(store.subscriptions.orderBy("id"))
    ] == ["canceled", "active"]
    assert pairs(store.users, "id", "devicelimit") == {1: 350}
    assert all(
        store.folders(table)[:1] == folders
        for table, folders in initial_folders.items()
    )
    assert work_off_queue(store, NOW) == {} and store.version == 1
