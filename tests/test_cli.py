import json

import pytest

from quotabook.cli import main
from quotabook.sources.schemas import BILLING_TABLES, PLANS, SUBSCRIPTIONS, USERS
from quotabook.sources.store import Store
from quotabook.vocabulary import CHECKOUT_COMPLETED, SUBSCRIPTION_DELETED
from tests.building import (
    DAY,
    DEFAULT_PLANS,
    NOW,
    SECRET,
    delivery,
    make_event_body,
    make_price_items,
    queue,
    subscription,
    user,
)
from tests.comparing import pairs


@pytest.fixture
def location(store_of) -> str:
    subscription_row = subscription(1, 1, current_period_end=NOW + 10 * DAY)
    return store_of({USERS: [user(1)], SUBSCRIPTIONS: [subscription_row]}).location


def test_list_prints_query_names_and_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("renewals_due ") for line in lines)
    assert all(line.endswith(".") for line in lines)


def test_query_accepts_as_of_time_and_parameters(spark, location, tmp_path):
    output_path = str(tmp_path / "due")
    options = [
        "--as-of",
        "2024-01-30",
        "--parameters",
        '{"days": 14}',
        "--save",
        output_path,
    ]
    main(["query", "renewals_due", "--store", location, *options])
    assert pairs(spark.read.parquet(output_path), "userid", "days_until_renewal") == {
        1: 11
    }


def test_sql_can_query_tables_and_views(location, capsys):
    main(
        [
            "sql",
            "--store",
            location,
            "SELECT plan_name FROM account_status JOIN users ON id = userid",
        ]
    )
    assert "Basic Plan" in capsys.readouterr().out


def test_webhooks_require_secret_and_read_json_lines(spark, location, tmp_path):
    body = make_event_body(
        "evt_1", SUBSCRIPTION_DELETED, metadata={"userEmail": "user1@example.com"}
    )
    (tmp_path / "archive.json").write_text(json.dumps(delivery(1, body), default=str))
    (tmp_path / "secret").write_text(SECRET + "\n")
    args = [
        "webhooks",
        "--store",
        location,
        "--source",
        str(tmp_path / "archive.json"),
        "--format",
        "json",
    ]

    with pytest.raises(SystemExit, match="secret-file"):
        main(args)
    main([*args, "--secret-file", str(tmp_path / "secret")])
    assert pairs(Store(spark, location).subscriptions, "id", "status") == {
        1: "canceled"
    }


def test_end_to_end_from_exports_to_account_lookup(spark, tmp_path):
    def write_jsonl(filename: str, rows: list[dict]) -> str:
        (tmp_path / filename).write_text(
            "\n".join(json.dumps(row, default=str) for row in rows)
        )
        return str(tmp_path / filename)

    def run_cli(*args: str) -> None:
        main([*args, "--store", str(tmp_path / "store"), "--as-of", NOW.isoformat()])

    exported_tables = {
        PLANS: DEFAULT_PLANS,
        USERS: [user(1, devicelimit=5), user(2), user(3)],
    }
    for table in BILLING_TABLES:
        write_jsonl(f"{table.name}.jsonl", exported_tables.get(table, []))
    provider_subscription = {
        "id": "sub_2",
        "object_type": "subscription",
        "status": "active",
        "items": make_price_items("price_moderate"),
    }
    checkout_event = make_event_body(
        "evt_1",
        CHECKOUT_COMPLETED,
        customer_email=user(2)["email"],
        subscription="sub_2",
    )
    commands_path = write_jsonl(
        "commands.json",
        queue({"kind": "change_plan", "userid": 1, "plan_id": "advance"}),
    )
    (tmp_path / "secret").write_text(SECRET)

    run_cli("load", "--exports", str(tmp_path))
    run_cli("migrate")
    run_cli(
        "import",
        "--format",
        "json",
        "--provider-export",
        write_jsonl("provider.json", [provider_subscription]),
        "--commands",
        commands_path,
    )
    archive_path = write_jsonl("archive.json", [delivery(1, checkout_event)])
    run_cli(
        "webhooks",
        "--format",
        "json",
        "--source",
        archive_path,
        "--secret-file",
        str(tmp_path / "secret"),
    )
    run_cli("commands")
    run_cli(
        "query",
        "account_lookup",
        "--parameters",
        '{"ids": [1, 2]}',
        "--save",
        str(tmp_path / "answer"),
    )
    result_df = spark.read.parquet(str(tmp_path / "answer"))
    assert pairs(result_df, "userid", "plan_name") == {
        1: "Advance Plan",
        2: "Moderate Plan",
    }
