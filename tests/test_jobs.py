"""Tests for batch jobs' secondary outputs and idempotency."""

import json

import pytest

from quotabook.plans import checkout, commands, migration
from quotabook.plans.loading import import_inputs, load_store
from quotabook.plans.queue import work_off_queue
from quotabook.sources import outputs
from quotabook.sources.schemas import (
    BILLING_TABLES,
    COMMANDS,
    DEVICES,
    EVENT_LOG,
    HISTORY,
    OWNERSHIP,
    PLANS,
    PROVIDER_OBJECTS,
    REQUESTS,
    SUBSCRIPTIONS,
    USERS,
)
from quotabook.sources.store import Store
from quotabook.sources.tables import EXPORT_FORMAT
from tests.building import (
    DAY,
    DEFAULT_PLANS,
    NOW,
    TICK,
    make_dataframe,
    plan,
    queue,
    subscription,
    user,
    write_file,
)
from tests.comparing import assert_same_rows, by, pairs, collect_rows
from tests.unruly import PASSWORD


def snapshot(store: Store, *extra_tables) -> dict:
    return {
        table: collect_rows(store.read(table))
        for table in (*BILLING_TABLES, *extra_tables)
    }


def assert_unchanged(store: Store, before: dict) -> None:
    for table, rows in before.items():
        assert_same_rows(collect_rows(store.read(table)), rows)


def apply_edits_sequentially(tables) -> dict[int, list[tuple]]:
    """Apply edit commands one at a time and return the new audit entries by subscription ID."""
    plan_ids = {row["plan_id"].lower() for row in tables[PLANS]}
    subscriptions = sorted(tables[SUBSCRIPTIONS], key=lambda row: row["id"])
    subscriptions = [
        row | {"plan_id": row["plan_id"].lower(), "status": row["status"].lower()}
        for row in subscriptions
    ]
    event_type_by_kind = {
        "cancel": "subscription_canceled",
        "undo_cancel": "subscription_canceled",
    }
    event_type_by_kind["end_subscription"] = "subscription_ended"
    entries = {}

    def add_audit_entry(row: dict, event_type: str) -> None:
        entries.setdefault(row["id"], []).append(
            (event_type, row["plan_id"], row["status"])
        )

    for command in sorted(
        tables[COMMANDS], key=lambda row: (row["requested_at"], row["id"])
    ):
        kind = command["kind"]
        plan_id = (command["plan_id"] or "").lower()
        user_subscriptions = [
            row for row in subscriptions if row["userid"] == command["userid"]
        ]
        for row in user_subscriptions:
            if (
                kind == "change_plan"
                and row["status"] == "active"
                and plan_id in plan_ids - {row["plan_id"]}
            ):
                row["plan_id"] = plan_id
                add_audit_entry(row, "plan_changed")
            if kind == "end_subscription" and row["status"] != "canceled":
                row["status"] = "canceled"
                add_audit_entry(row, "status_changed")
        if user_subscriptions and kind in event_type_by_kind:
            add_audit_entry(user_subscriptions[0], event_type_by_kind[kind])
    return entries


@pytest.mark.usefixtures("as_if_large")
def test_batch_edit_history_matches_sequential_reference(store_of, unruly):
    output_tables = commands.edit_subscriptions(store_of(unruly), NOW)
    entries = {}
    for row in collect_rows(output_tables[HISTORY].orderBy("id")):
        entries.setdefault(row["subscription_id"], []).append(
            (row["event_type"], row["plan_id"], row["status"])
        )
    assert entries == apply_edits_sequentially(unruly)


def test_queue_processing_syncs_users_records_rejections_and_is_idempotent(store_of):
    upsert_command = {
        "kind": "upsert_subscription",
        "plan_id": "Moderate",
        "status": "active",
        "device_limit": 77,
    }
    store = store_of(
        {
            USERS: [user(n, devicelimit=9) for n in range(1, 6)],
            SUBSCRIPTIONS: [subscription(1, 3), subscription(2, 4)],
            DEVICES: [{"id": 1}],
            OWNERSHIP: [{"deviceid": 1, "ownerid": 1}],
            COMMANDS: queue(
                {"kind": "create_subscription", "userid": 1, "plan_id": "advance"},
                {"kind": "create_subscription", "userid": 1, "plan_id": "test"},
                upsert_command | {"userid": 2, "current_period_end": NOW + DAY},
                {"kind": "end_subscription", "userid": 3},
                {"kind": "assign_owner", "deviceid": 1, "userid": 2},
                {"kind": "assign_owner", "deviceid": 1, "userid": 3},
                upsert_command | {"userid": 99},
                upsert_command | {"userid": 5, "plan_id": "gold"},
                upsert_command | {"userid": 5, "status": None},
                {"kind": "assign_owner", "deviceid": 2, "userid": 1},
                {
                    "kind": "patch_account",
                    "userid": 5,
                    "device_limit": 1,
                    "details": "[1]",
                },
                {
                    "kind": "add_history",
                    "userid": 4,
                    "subscription_id": 50,
                    "event_type": "support_note",
                },
            ),
        }
    )
    work_off_queue(store, NOW)

    assert pairs(store.users, "id", "devicelimit") == {1: 350, 2: 77, 3: -1, 4: 9, 5: 9}
    assert by("id", store.users)[2]["expirationtime"] == NOW + DAY
    assert [
        (row["ownerid"], row["transferred_from"])
        for row in collect_rows(store.ownership)
    ] == [(3, 2)]
    assert [
        row["description"] for row in collect_rows(store.history.orderBy("id"))
    ] == [
        "Subscription created: advance",
        "Subscription created: test",
        "Subscription created: moderate",
        "Status changed from active to canceled",
        "Subscription ended",
    ]
    assert [
        row["reason"]
        for row in collect_rows(
            store.read(outputs.REJECTED_COMMANDS).orderBy("requested_at")
        )
    ] == [
        "unknown_user",
        "unknown_plan",
        "missing_status",
        "unknown_device",
        "malformed_details",
        "unknown_subscription",
    ]

    before = snapshot(store, outputs.REJECTED_COMMANDS)
    work_off_queue(store, NOW + DAY)
    assert_unchanged(store, before)


def test_erasure_cascades_deletes_and_nulls_remaining_references(store_of):
    store = store_of(
        {
            USERS: [user(1), user(2)],
            SUBSCRIPTIONS: [subscription(1, 1), subscription(2, 2)],
            HISTORY: [
                {
                    "id": n,
                    "userid": userid,
                    "subscription_id": subscription_id,
                    "event_type": "support_note",
                }
                for n, (userid, subscription_id) in enumerate([(1, 1), (2, 1), (2, 2)])
            ],
            EVENT_LOG: [
                {
                    "id": n,
                    "provider_event_id": f"e{n}",
                    "event_type": "ping",
                    "userid": n,
                }
                for n in (1, 2, 9)
            ],
            DEVICES: [{"id": n} for n in (1, 2, 3)],
            OWNERSHIP: [
                {"deviceid": 1, "ownerid": 1},
                {"deviceid": 2, "ownerid": 2, "transferred_from": 1},
                {"deviceid": 3, "ownerid": 2},
            ],
            COMMANDS: queue(
                {"kind": "delete_user", "userid": 1},
                {"kind": "delete_user", "userid": 9},
                {"kind": "delete_device", "deviceid": 3},
            ),
        }
    )
    commands.erase(store)

    assert store.version == 1
    assert [
        set(by("id", df)) for df in (store.users, store.subscriptions, store.devices)
    ] == [{2}, {2}, {1, 2}]
    assert pairs(store.history, "id", "subscription_id") == {1: None, 2: 2}
    assert pairs(store.event_log, "id", "userid") == {1: None, 2: 2, 9: 9}
    assert pairs(store.ownership, "deviceid", "transferred_from") == {2: None}


def test_erasure_applies_to_output_tables_and_skips_unaffected_tables(spark, store_of):
    delete_commands = queue({"kind": "delete_user", "userid": 1})
    store = store_of(
        {USERS: [user(1), user(2)], DEVICES: [{"id": 1}], COMMANDS: delete_commands}
    )
    migration.legacy_migration(store, NOW)
    failed_deliveries = [
        {"event_id": f"evt_{n}", "email": user(n)["email"]} for n in (1, 2)
    ]
    store.publish(
        upsert={
            outputs.FAILED_DELIVERIES: make_dataframe(
                spark, outputs.FAILED_DELIVERIES, failed_deliveries
            )
        }
    )
    unaffected_paths = {
        table: store.folders(table) for table in BILLING_TABLES if table is not USERS
    }
    commands.erase(store)

    for table in (
        USERS,
        outputs.SUBSCRIPTION_ROSTER,
        outputs.ACCOUNTS_WITHOUT_SUBSCRIPTION,
        outputs.FAILED_DELIVERIES,
    ):
        assert [row["email"] for row in collect_rows(store.read(table))] == [
            user(2)["email"]
        ]
    assert {
        table: store.folders(table) for table in unaffected_paths
    } == unaffected_paths


def test_command_referencing_max_bigint_id_does_not_fail_jobs(store_of):
    delete_commands = queue(
        {"kind": "delete_subscription", "subscription_id": 2**63 - 1}
    )
    store = store_of({USERS: [user(1, devicelimit=5)], COMMANDS: delete_commands})
    migration.backfill_from_limits(store, NOW)
    commands.erase(store)
    assert store.subscriptions.count() == 1


def test_reimport_upserts_objects_and_enqueues_only_new_commands(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    export_path = tmp_path / "export.parquet"
    commands_path = tmp_path / "queue.parquet"

    def run_import(sessions: dict, command_kinds: dict) -> None:
        objects = [
            {"id": session_id, "object_type": "checkout.session", "metadata": metadata}
            for session_id, metadata in sessions.items()
        ]
        write_file(export_path, PROVIDER_OBJECTS, objects)
        write_file(
            commands_path,
            COMMANDS,
            [
                {"id": command_id, "kind": kind}
                for command_id, kind in command_kinds.items()
            ],
        )
        import_inputs(store, str(export_path), str(commands_path))

    run_import(
        {
            "a": '{"old": 1}',
            "b": '{ "kept": 1e400 }',
            "c": '{"temporaryPassword": "cut',
        },
        {1: "cancel"},
    )
    run_import(
        {"a": json.dumps({"temporaryPassword": [PASSWORD], "new": 1})},
        {1: "reactivate", 2: "cancel"},
    )
    metadata_by_id = pairs(store.read(PROVIDER_OBJECTS), "id", "metadata")
    assert metadata_by_id == {"a": '{"new": 1}', "b": '{ "kept": 1e400 }', "c": None}
    assert pairs(store.read(COMMANDS), "id", "kind") == {1: "cancel", 2: "cancel"}


def test_first_migration_rerun_adds_only_new_plans(spark, store_of, tmp_path):
    legacy_store = store_of({USERS: [user(1, devicelimit=5)]})
    store = Store(spark, str(tmp_path / "store"))
    migration.first_migration(legacy_store, *legacy_store.folders(PLANS), store, NOW)
    migrated = snapshot(store)
    assert len(migrated[SUBSCRIPTIONS]) == len(migrated[HISTORY]) == 1

    write_file(
        tmp_path / "plans.parquet",
        PLANS,
        [*DEFAULT_PLANS, plan(5, "BASIC", "1", 1), plan(6, "fleet", "500", 999)],
    )
    migration.first_migration(
        legacy_store, str(tmp_path / "plans.parquet"), store, NOW + DAY
    )
    assert pairs(store.plans, "id", "plan_id").keys() - {
        row["id"] for row in migrated.pop(PLANS)
    } == {6}
    assert_unchanged(store, migrated)


@pytest.mark.parametrize(
    "migrate", [migration.legacy_migration, migration.quick_migration]
)
def test_migrations_preserve_existing_rows_and_are_idempotent(
    store_of, unruly, migrate
):
    store = store_of(unruly)
    migrate(store, NOW)
    migrated = snapshot(store)
    for table in (SUBSCRIPTIONS, HISTORY, OWNERSHIP):
        rows_by_key = by(table.first_column, store.read(table))
        assert all(
            rows_by_key[row[table.first_column]].items() >= row.items()
            for row in unruly[table]
        )
    assert {
        row["event_type"] for row in migrated[HISTORY] if row not in unruly[HISTORY]
    } == {"migrated"}
    summary = pairs(store.read(outputs.MIGRATION_SUMMARY), "metric", "total")
    assert (
        summary["subscriptions"]
        == len(migrated[SUBSCRIPTIONS])
        > len(unruly[SUBSCRIPTIONS])
    )

    migrate(store, NOW + DAY)
    assert_unchanged(store, migrated)


def test_legacy_migration_reports_migrated_and_rejected_users(store_of):
    def make_legacy_user(userid: int, **attributes) -> dict:
        return user(
            userid,
            attributes=json.dumps(
                {"stripeSubscriptionId": f"sub_{userid}"} | attributes
            ),
        )

    store = store_of(
        {
            USERS: [
                make_legacy_user(1) | {"devicelimit": 80},
                make_legacy_user(2, subscriptionPlan="gold"),
                make_legacy_user(3, subscriptionStartDate="soon"),
                make_legacy_user(4, stripeSubscriptionId="sub_1"),
                user(5, devicelimit=31),
            ]
        }
    )
    migration.legacy_migration(store, NOW)

    rejected = pairs(store.read(outputs.REJECTED_USERS), "userid", "reason")
    assert rejected == {2: "unknown_plan", 3: "bad_date", 4: "duplicate_id"}
    assert (
        by("userid", store.read(outputs.ACCOUNTS_WITHOUT_SUBSCRIPTION)).keys()
        == rejected.keys()
    )
    limits = pairs(
        store.read(outputs.SUBSCRIPTION_ROSTER), "userid", "subscription_limit"
    )
    assert limits == {1: 80, 5: 31} | dict.fromkeys(rejected)
    revenue = pairs(
        store.read(outputs.SUBSCRIBERS_BY_PLAN), "plan_id", "monthly_revenue"
    )
    assert revenue == {"test": 0, "basic": 20, "moderate": 40, "advance": 0}


def test_checkout_intake_writes_intent_metadata_and_all_rejection_reasons(
    spark, store_of, tmp_path
):
    metadata = {
        "deviceLimit": 9999,
        "seats": {"temporaryPassword": [PASSWORD]},
        "temporaryPassword": [PASSWORD],
    }
    bodies = [
        {"planId": "basic", "email": "Ann@Example.com", "metadata": metadata}
    ] * 10 + [{"planId": "BASIC"}]
    request_log = [
        {
            "seq": seq,
            "ts": NOW,
            "client": "192.0.2.1",
            "http_method": "POST",
            "url_path": "/billing/checkout",
        }
        | {"body": json.dumps(body)}
        for seq, body in enumerate(bodies)
    ]
    store = store_of({REQUESTS: request_log})
    output_store = Store(spark, str(tmp_path))
    checkout.checkout_intake(*store.folders(REQUESTS), output_store, store.plans)

    intent = by("seq", output_store.read(outputs.CHECKOUT_INTENTS))[9]
    base_metadata = {
        "planId": "basic",
        "deviceLimit": "30",
        "userEmail": "ann@example.com",
    }
    assert json.loads(intent["subscription_metadata"]) == base_metadata
    assert json.loads(intent["session_metadata"]) == base_metadata | {
        "deviceLimit": 9999,
        "seats": {},
    }
    assert pairs(output_store.read(outputs.REFUSED_CHECKOUTS), "seq", "reasons") == {
        10: ["rate_limited", "email", "planId"]
    }


def test_load_round_trips_exports_fills_defaults_and_quarantines_invalid_rows(
    spark, store_of, tmp_path
):
    source_store = store_of(
        {
            USERS: [user(1, name="Zoë\n", expirationtime=NOW + TICK)] * 2,
            HISTORY: [
                {"id": 1, "userid": 1, "subscription_id": 3, "event_type": "migrated"}
            ],
        }
    )
    export_dir = tmp_path / "exports"
    for table in BILLING_TABLES:
        source_store.read(table).write.options(**EXPORT_FORMAT).json(
            str(export_dir / f"{table.name}.jsonl")
        )
    # The last two records are intentionally malformed.
    lines = [
        '{"id": 1, "userid": 1, "plan_id": "BASIC", "device_limit": 30}',
        '{"id": 2, "userid": 1, "plan_id": "test", "device_limit": 5, "user_limit": null, "start_date": null}',
        '{"id": 3, "userid": 2, "plan_id": "gold", "device_limit": null}',
        '{"id": 4, "userid": 1, "plan_id": "test", "device_limit": "five"}',
        '{"id": 5, "use',
    ]
    (export_dir / "subscriptions.jsonl" / "more.json").write_text("\n".join(lines))
    store = Store(spark, str(tmp_path / "store"))
    load_store(str(export_dir), store, NOW)
    report = by("table_name", load_store(str(export_dir), store, NOW))

    assert list(report["subscriptions"].values())[1:] == [5, 2, 3, 0]
    assert list(report["subscription_history"].values())[1:] == [1, 1, 0, 1]
    assert list(report["devices"].values())[1:] == [0, 0, 0, 0]
    assert_same_rows(
        collect_rows(store.users) + collect_rows(store.plans),
        collect_rows(source_store.users) + collect_rows(source_store.plans),
    )
    loaded_values = {
        row["id"]: (row["status"], row["user_limit"], row["start_date"])
        for row in collect_rows(store.subscriptions)
    }
    assert loaded_values == {1: ("active", 0, NOW), 2: ("active", None, None)}
    assert pairs(store.history, "id", "subscription_id") == {1: None}
    reasons = sorted(
        row["reason"] for row in collect_rows(store.read(outputs.QUARANTINED_ROWS))
    )
    assert reasons == [
        "missing device_limit, unknown userid, unknown plan_id",
        "unreadable",
        "unreadable",
    ]
    view_row_counts = [
        spark.table(view).count()
        for view in ("account_status", "device_details", "plan_analytics")
    ]
    assert view_row_counts == [4, 0, 4]
