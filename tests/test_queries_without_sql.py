"""Test queries with no SQL equivalent against brute-force results, exact counts and held-out labels."""

import json
import math
import re
from collections import Counter, defaultdict
from itertools import product

import pytest

from quotabook.queries import (
    accounts,
    devices,
    maintenance,
    requests,
    revenue,
    webhooks,
)
from quotabook.queries.webhooks_sql import DEDUPE_EVENTS
from quotabook.sources.schemas import (
    ACCESS,
    COMMANDS,
    DELIVERIES,
    HISTORY,
    OWNERSHIP,
    REQUESTS,
    SUBSCRIPTIONS,
    USERS,
)
from tests.building import DAY, NOW, TICK, subscription, write_tables
from tests.comparing import assert_same_rows, by, collect_rows, run_sql


def entitled(tables) -> list[dict]:
    return [
        row
        for row in tables[SUBSCRIPTIONS]
        if row["status"].lower() in ("active", "trialing")
    ]


def parse_json_object(text: str | None) -> dict | None:
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def expected_connected_components(
    users: list[dict], edges: list[tuple[int, object]]
) -> dict[int, set[int]]:
    groups = {row["id"]: {row["id"]} for row in users}
    for (left_id, left_key), (right_id, right_key) in product(edges, edges):
        if left_key == right_key and left_id in groups and right_id in groups:
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return groups


@pytest.mark.usefixtures("as_if_large")
def test_device_sharing_groups(spark, unruly, unruly_folder):
    edges = [(row["ownerid"], row["deviceid"]) for row in unruly[OWNERSHIP]]
    edges += [(row["userid"], row["deviceid"]) for row in unruly[ACCESS]]
    expected = [
        {
            "userid": userid,
            "group_id": min(group),
            "group_users": len(group),
            "group_devices": sum(row["ownerid"] in group for row in unruly[OWNERSHIP]),
            "group_limit": sum(
                row["device_limit"]
                for row in entitled(unruly)
                if row["userid"] in group
            ),
        }
        for userid, group in expected_connected_components(unruly[USERS], edges).items()
    ]
    assert_same_rows(
        collect_rows(devices.device_sharing_groups(spark, unruly_folder)), expected
    )


def test_duplicate_account_groups(spark, unruly, unruly_folder):
    emails = {row["id"]: row["email"] for row in unruly[USERS]}
    edges = [
        (userid, (email or "").strip(" ").encode().lower())
        for userid, email in emails.items()
    ]
    edges += [
        (row["userid"], row["provider_customer_id"]) for row in unruly[SUBSCRIPTIONS]
    ]
    expected = [
        {
            "userid": userid,
            "email": emails[userid],
            "group_id": min(group),
            "group_users": len(group),
            "entitled_subscriptions": sum(
                row["userid"] in group for row in entitled(unruly)
            ),
        }
        for userid, group in expected_connected_components(
            unruly[USERS], [edge for edge in edges if edge[1]]
        ).items()
        if len(group) > 1
    ]
    assert_same_rows(
        collect_rows(accounts.duplicate_account_groups(spark, unruly_folder)), expected
    )


def test_patch_accounts(spark, unruly, unruly_folder):
    patched = {row["id"]: dict(row) for row in unruly[USERS]}
    for command in sorted(
        unruly[COMMANDS], key=lambda row: (row["requested_at"], row["id"])
    ):
        account, details = patched.get(command["userid"]), parse_json_object(
            command["details"]
        )
        if (
            command["kind"] != "patch_account"
            or not account
            or (command["details"] is not None and details is None)
        ):
            continue
        for column, argument in {
            "devicelimit": "device_limit",
            "disabled": "disabled",
        }.items():
            if command[argument] is not None:
                account[column] = command[argument]
        if details is not None:
            account["attributes"] = json.dumps(
                (parse_json_object(account["attributes"]) or {}) | details
            )

    def to_row(account: dict) -> dict:
        attributes = parse_json_object(account["attributes"]) or {}
        status = attributes.get("subscriptionStatus")
        return {
            name: account[name] for name in ("devicelimit", "disabled", "attributes")
        } | {
            "userid": account["id"],
            "attribute_keys": sorted(attributes),
            "status_attribute": status if isinstance(status, str) else None,
        }

    assert_same_rows(
        collect_rows(maintenance.patch_accounts(spark, unruly_folder)),
        map(to_row, patched.values()),
    )


def test_provision_accounts(spark, unruly, unruly_folder):
    bodies = {row["seq"]: row["body"] for row in unruly[DELIVERIES]}
    known_emails = {row["email"] for row in unruly[USERS]}
    expected = []
    for event in run_sql(
        f"{DEDUPE_EVENTS} ORDER BY received_at, seq", unruly_folder
    ).to_pylist():
        session = json.loads(bodies[event["seq"]])["data"]["object"]
        email = session.get("customer_email")
        metadata = session.get("metadata") or {}
        is_purchase = event[
            "event_type"
        ] == "checkout.session.completed" and session.get("subscription")
        if is_purchase and email and email not in known_emails:
            known_emails.add(email)
            limit_match = re.match(r" *[+-]?[0-9]+", metadata.get("deviceLimit") or "")
            limit = int(limit_match[0]) if limit_match else 0
            expected.append(
                {
                    "email": email,
                    "event_id": event["event_id"],
                    "name": metadata.get("userName") or email.partition("@")[0],
                    "devicelimit": limit if limit and -(2**31) <= limit < 2**31 else -1,
                    "administrator": False,
                    "disabled": False,
                }
            )

    provisioned = collect_rows(webhooks.provision_accounts(spark, unruly_folder))
    new_ids = {row.pop("userid") for row in provisioned}
    assert_same_rows(provisioned, expected)
    columns = ("userid", "ownerid", "transferred_from")
    referenced_ids = {
        row.get(column)
        for rows in unruly.values()
        for row in rows
        for column in columns
    }
    assert len(new_ids) == len(expected) > 0
    assert not new_ids & (referenced_ids | {row["id"] for row in unruly[USERS]})


def test_device_usage_percentiles(spark, unruly, unruly_folder):
    device_counts = Counter(row["ownerid"] for row in unruly[OWNERSHIP])
    counts_by_plan = defaultdict(list)
    for row in entitled(unruly):
        counts_by_plan[row["plan_id"].lower()].append(device_counts[row["userid"]])

    result = by("plan_id", devices.device_usage_percentiles(spark, unruly_folder))
    assert result.keys() == counts_by_plan.keys()
    for plan_id, counts in counts_by_plan.items():
        exact = {
            f"p{percent}": sorted(counts)[math.ceil(percent * len(counts) / 100) - 1]
            for percent in (50, 90, 99)
        }
        assert (
            result[plan_id]
            == {
                "plan_id": plan_id,
                "subscriptions": len(counts),
                "max_devices": max(counts),
            }
            | exact
        )


@pytest.mark.usefixtures("far_from_utc")
def test_daily_distinct_callers(spark, tmp_path):
    midnight = NOW.replace(hour=0)
    visits = [
        (midnight + day * DAY, f"caller {day * 900 + n}")
        for day in (0, 1, 6, 7, 20)
        for n in range(4000)
    ]
    visits += [
        (midnight - TICK, ""),
        (midnight - TICK, ""),
        (midnight - TICK, "Caller 0"),
    ]
    log = [
        {"seq": seq, "ts": ts, "client": client}
        for seq, (ts, client) in enumerate(visits)
    ]

    result = by(
        "day",
        requests.daily_distinct_callers(spark, write_tables(tmp_path, {REQUESTS: log})),
    )
    assert {day: row["requests"] for day, row in result.items()} == Counter(
        ts.date() for ts, _ in visits
    )
    for (day, row), (column, window_days) in product(
        result.items(), {"callers": 1, "callers_7d": 7}.items()
    ):
        exact = len(
            {
                client
                for ts, client in visits
                if 0 <= (day - ts.date()).days < window_days
            }
        )
        assert row[column] == pytest.approx(exact, rel=0.03)


def test_churn_risk_is_calibrated_and_ranks_held_out_accounts(spark, sample_folder):
    scores = collect_rows(revenue.churn_risk_scores(spark, sample_folder))
    churned = [row["risk"] for row in scores if row["churned"] is True]
    retained = [row["risk"] for row in scores if row["churned"] is False]
    backtest = churned + retained

    assert all(0 <= row["risk"] <= 1 for row in scores)
    assert sum(backtest) / len(backtest) == pytest.approx(
        len(churned) / len(backtest), abs=0.03
    )
    assert (
        sum(pos > neg for pos, neg in product(churned, retained))
        / (len(churned) * len(retained))
        > 0.75
    )


def test_churn_risk_has_no_label_or_temporal_leakage(
    spark, unruly, unruly_folder, tmp_path
):
    cutoff = NOW - 90 * DAY
    scores_df = revenue.churn_risk_scores(spark, unruly_folder)
    backtest = by("subscription_id", scores_df.filter("cohort = 'backtest'"))
    assert {row_id: row["churned"] for row_id, row in backtest.items()} == {
        row["id"]: bool(row["ended_at"] and row["ended_at"] <= NOW)
        for row in unruly[SUBSCRIPTIONS]
        if row["start_date"] and row["start_date"] < cutoff <= (row["ended_at"] or NOW)
    }
    current = by(
        "subscription_id",
        scores_df.filter("cohort = 'current' AND churned IS NULL AND risk IS NOT NULL"),
    )
    assert current.keys() == {row["id"] for row in entitled(unruly)}

    retained = next(
        row
        for row in unruly[SUBSCRIPTIONS]
        if backtest.get(row["id"], {}).get("churned") is False
    )
    later_failure = {
        "id": 1,
        "userid": retained["userid"],
        "event_type": "payment_failed",
        "created_at": cutoff,
    }
    modified_tables = {
        **unruly,
        SUBSCRIPTIONS: [
            row | {"ended_at": NOW} if row is retained else row
            for row in unruly[SUBSCRIPTIONS]
        ],
        HISTORY: [*unruly[HISTORY], later_failure],
    }
    rescored_df = revenue.churn_risk_scores(
        spark, write_tables(tmp_path, modified_tables)
    ).filter("cohort = 'backtest'")
    assert by("subscription_id", rescored_df)[retained["id"]]["risk"] == pytest.approx(
        backtest[retained["id"]]["risk"]
    )


@pytest.mark.parametrize("ended_at", [None, NOW])
def test_churn_risk_handles_constant_features(spark, tmp_path, ended_at):
    rows = [
        subscription(
            n, n, start_date=NOW - 200 * DAY, ended_at=ended_at if n < 10 else None
        )
        for n in range(30)
    ]
    scores = collect_rows(
        revenue.churn_risk_scores(spark, write_tables(tmp_path, {SUBSCRIPTIONS: rows}))
    )
    assert len(scores) == 60
    assert all(0 < row["risk"] < 0.6 for row in scores)
