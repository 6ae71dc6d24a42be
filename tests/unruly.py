"""Generate random tables of dirty but schema-valid test data. All values are synthetic.

Values are sampled from small pools to produce duplicate keys, tied timestamps and timestamps exactly on cutoffs.
Most tables are skewed, with about a third of their rows on one hot key. Much of the JSON is deliberately malformed.
"""

import json
import random
from datetime import datetime, timedelta

from quotabook import vocabulary as words
from quotabook.sources import schemas
from tests.building import (
    DAY,
    DEFAULT_PLANS,
    HOUR,
    MINUTE,
    NOW,
    TICK,
    RowsByTable,
    delivery,
    plan,
    make_price_items,
    sign,
)

PASSWORD = "made-up-password"

_LARGE_INT = 2**40
_PLANS = [
    *DEFAULT_PLANS,
    plan(9, "Fleet", "40", 90, provider_price_id="price_basic", features=["b", "a"]),
    plan(5, "free", "0", 0, provider_price_id="", currency="EURO"),
    plan(6, "retired", "9.99", 500, provider_price_id=None, active=None),
]
_PLAN_IDS = [
    "test",
    "basic",
    "basic",
    "BASIC",
    "moderate",
    "advance",
    "fleet",
    "Fleet",
    "free",
    "gold",
    " basic",
]
_STATUSES = [
    "active",
    "active",
    "Active",
    "trialing",
    "past_due",
    "unpaid",
    "canceled",
    "CANCELED",
    "active ",
]
_PRICES = [
    "price_test",
    "price_basic",
    "price_basic",
    "price_moderate",
    "price_advance",
    "price_gone",
    "",
    None,
]
_INVALID_JSON_OBJECTS = [
    "",
    "{",
    "[]",
    "null",
    '"text"',
    '[{"a":1}]',
    '{"a":1} junk',
    "{'a':1}",
    '{"a":1}{}',
    '{"a":',
]
_DATES = [
    "2023-11-11T03:51:01.999Z",
    "2023-03-12 02:30:00",
    "2023-11-11T03:51:01Z",
    "2023-02-30T00:00:00Z",
    "2023-11-11T24:00:00Z",
    "2023-1-1 1:1:1",
    "2023-11-11",
    "2023-11-11T03:51:01+01:00",
    "bientôt",
    "",
    1699674661,
    None,
]
_COMMAND_KINDS = [
    *["upsert_subscription", "assign_owner", "patch_account", "add_device"] * 3,
    *["change_plan", "cancel", "undo_cancel", "reactivate"] * 3,
    *[
        "create_subscription",
        "remove_owner",
        "add_history",
        "sync_user",
        "lookup",
        "end_subscription",
    ],
]


def generate_dirty_tables(seed: int) -> RowsByTable:
    generator = _RowGenerator(seed)
    return {
        schemas.PLANS: _PLANS,
        schemas.USERS: generator.rows(generator.user, 90),
        schemas.SUBSCRIPTIONS: generator.rows(generator.subscription, 80),
        schemas.HISTORY: generator.rows(generator.history_entry, 500),
        schemas.EVENT_LOG: generator.rows(generator.logged_event, 80),
        schemas.DEVICES: generator.rows(generator.device, 150),
        schemas.OWNERSHIP: generator.rows(generator.ownership, 110),
        schemas.ACCESS: generator.rows(generator.grant, 120),
        schemas.DELIVERIES: generator.rows(generator.delivery, 700),
        schemas.PROVIDER_OBJECTS: generator.rows(generator.provider_object, 45),
        schemas.REQUESTS: generator.rows(generator.request, 4000),
        schemas.COMMANDS: generator.rows(generator.command, 600),
    }


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def rows(self, row_factory, count: int) -> list[dict]:
        """Generate rows from shuffled, non-contiguous IDs so that some foreign keys have no matching row."""
        return [
            row_factory(row_id)
            for row_id in self.random.sample(range(1, count * 11 // 10), count - 1)
            + [0]
        ]

    def pick(self, *values):
        return self.random.choice(values)

    def mostly(self, value):
        return value if self.random.random() < 0.9 else None

    def some(self, fields: dict) -> dict:
        return {
            key: value for key, value in fields.items() if self.random.random() < 0.9
        }

    def skewed(self, num_keys: int) -> int:
        return 0 if self.random.random() < 1 / 3 else self.random.randrange(num_keys)

    def flag(self) -> bool | None:
        return self.pick(True, False, False, False, None)

    def time(self) -> datetime | None:
        offset_days = self.pick(
            0, 0, -1, -7, 7, 8, -30, -90, -184, -730, self.random.randint(-400, 40)
        )
        return self.mostly(
            NOW
            + offset_days * DAY
            + self.pick(0 * TICK, 0 * TICK, TICK, -TICK, 12 * HOUR, -13 * HOUR)
        )

    def times(self, *columns: str) -> dict:
        return {column: self.time() for column in columns}

    def epochs(self) -> dict:
        field_names = (
            "current_period_start",
            "current_period_end",
            "trial_start",
            "trial_end",
            "canceled_at",
        )
        return {
            name: int(dt.timestamp()) if (dt := self.time()) else self.pick(0, None)
            for name in field_names
        }

    def email(self, user_index: int) -> str | None:
        address = f"user{user_index}@example.com"
        return self.pick(
            *[address] * 14,
            address.upper(),
            f" {address}",
            f"TesT{user_index}",
            f"tést{user_index}",
            "",
            None,
        )

    def provider_id(self, prefix: str) -> str | None:
        return self.pick(*[f"{prefix}_{self.skewed(50)}"] * 10, "", None)

    def damaged(self, json_text: str) -> str | None:
        return self.pick(
            *[json_text] * 12,
            self.random.choice(_INVALID_JSON_OBJECTS),
            json_text[:-1],
            None,
        )

    def user(self, row_id: int) -> dict:
        attributes = {
            "zoom": self.pick(
                3, 2.5, "3", [1, {"a": None}], {"subscriptionPlan": "nested"}, None
            ),
            'é"\\': True,
            "subscriptionPlan": self.mostly(self.random.choice(_PLAN_IDS)),
            "subscriptionStatus": self.pick(*_STATUSES, "", 7, None),
            "subscriptionStartDate": self.pick(_DATES[0], self.random.choice(_DATES)),
            "stripeCustomerId": self.provider_id("cus"),
            "stripeSubscriptionId": self.pick(
                self.provider_id("sub"), self.provider_id("old"), row_id
            ),
            "stripePaymentMethodId": self.provider_id("pm"),
            "cancelAtPeriodEnd": self.pick(
                True, False, "true", "TRUE", 1, "1", 0, None
            ),
        }
        return {
            "id": _LARGE_INT + row_id,
            "name": self.pick("Zoë", "zoe", "Ann", "Ann ", "", "𝒜da", "Ａda", None),
            "email": self.email(self.pick(*[row_id] * 6, 0)),
            "administrator": self.flag(),
            "disabled": self.flag(),
            "devicelimit": self.pick(-1, 0, 5, 6, 30, 31, 80, 81, None),
            "expirationtime": self.time(),
            "attributes": self.damaged(
                json.dumps(self.some(attributes), indent=self.pick(None, 1))
            ),
        }

    def terms(self) -> dict:
        return {
            "plan_id": self.random.choice(_PLAN_IDS),
            "status": self.random.choice(_STATUSES),
            "device_limit": self.pick(-1, 0, 1, 2, 5, 30, 45, 2**31 - 1),
            "provider_customer_id": self.provider_id("cus"),
            "provider_subscription_id": self.provider_id("sub"),
            "cancel_at_period_end": self.pick(True, False, None),
            **self.times(
                "current_period_start",
                "current_period_end",
                "trial_start",
                "trial_end",
                "canceled_at",
            ),
        }

    def subscription(self, row_id: int) -> dict:
        return {
            "id": _LARGE_INT + row_id,
            "userid": _LARGE_INT + self.skewed(50),
            "provider_payment_method_id": self.pick("pm_1", "é" * 100, "é" * 101, None),
            "ended_at": self.pick(None, self.time()),
            **self.terms(),
            **self.times("start_date", "created_at", "updated_at"),
        }

    def history_entry(self, row_id: int) -> dict:
        metadata = {
            "invoice_id": self.pick("in_1", "in_1", "in_2", "IN_1", "", 1, None),
            "amount": self.pick(450, 0, -5, 450.0, "450", None),
            "old_plan": self.pick("Basic", 3, None),
            "new_plan": self.pick("test", "", True),
        }
        payment_event_types = [
            words.ENTRY_PAYMENT_FAILED,
            words.ENTRY_PAYMENT_SUCCEEDED,
        ] * 3
        other_event_types = [
            words.ENTRY_CREATED,
            words.ENTRY_CANCELED,
            words.ENTRY_PLAN_CHANGED,
            words.ENTRY_MIGRATED,
        ]
        return {
            "id": _LARGE_INT + row_id,
            "userid": _LARGE_INT + self.skewed(110),
            "subscription_id": self.mostly(_LARGE_INT + self.skewed(100)),
            "plan_id": self.mostly(self.pick("basic", self.random.choice(_PLAN_IDS))),
            "status": self.mostly(self.pick("active", self.random.choice(_STATUSES))),
            "event_type": self.pick(
                *payment_event_types, *other_event_types, "Migrated", "x" * 51
            ),
            "description": self.pick("note", "line\nbreak", "", None),
            "metadata": self.damaged(json.dumps(self.some(metadata))),
            "created_at": self.time(),
        }

    def logged_event(self, row_id: int) -> dict:
        return {
            "id": _LARGE_INT + row_id,
            "provider_event_id": f"evt_{row_id + 1}",
            "event_type": self.random.choice(words.HANDLED_EVENTS),
            "provider_customer_id": self.provider_id("cus"),
            "provider_subscription_id": self.provider_id("sub"),
            "userid": self.pick(_LARGE_INT + self.skewed(110), None),
            "payload": self.mostly('{"id": "stored"}'),
            "processed": self.pick(True, True, False, None),
            "error_message": self.pick(None, None, "", "timeout"),
            **self.times("created_at", "processed_at"),
        }

    def device(self, row_id: int) -> dict:
        return {
            "id": _LARGE_INT + row_id,
            "name": self.pick("van", "Van", "卡车", None),
            "uniqueid": self.mostly(f"serial{self.skewed(100)}"),
            "status": self.pick("online", "OFFLINE", None),
            "disabled": self.flag(),
        }

    def ownership(self, row_id: int) -> dict:
        return {
            "deviceid": _LARGE_INT + row_id,
            "ownerid": _LARGE_INT + self.skewed(100),
            "transferred_from": self.pick(_LARGE_INT + self.skewed(110), None),
            **self.times("created_at", "transferred_at"),
        }

    def grant(self, _: int) -> dict:
        return {
            "userid": _LARGE_INT + self.skewed(120),
            "deviceid": _LARGE_INT + self.skewed(170),
        }

    def event(self) -> dict:
        event_type = self.pick(
            *words.HANDLED_EVENTS * 3,
            *words.PLAN_EVENTS,
            "customer.subscription.paused",
            "ping",
        )
        email = self.email(
            self.pick(self.skewed(70), self.skewed(70), self.random.randrange(100, 110))
        )
        metadata = {
            "planId": self.pick("basic", "test", "Basic"),
            "deviceLimit": self.pick(
                "30",
                " +12 units",
                "-3",
                "0",
                "",
                "x1",
                "2147483648",
                "007",
                "1.9",
                None,
            ),
            "userEmail": email,
            "userName": self.pick("Ann Example", "", None),
            words.PASSWORD_KEY: PASSWORD + self.pick("", '"},', "\\"),
        }
        fields = {
            "id": self.provider_id("sub"),
            "status": self.pick(*_STATUSES, "", None),
            "customer": self.provider_id("cus"),
            "customer_email": email,
            "subscription": self.provider_id("sub"),
            "items": self.items(),
            "cancel_at_period_end": self.pick(True, False, None),
            "amount_due": self.pick(0, 1899, None),
            "amount_paid": self.pick(0, 450, None),
            "metadata": self.mostly(self.some(metadata)),
            **self.epochs(),
        }
        envelope = {
            "id": f"evt_{self.pick(self.skewed(150), self.random.randrange(2000))}",
            "type": event_type,
            "created": self.mostly(self.pick(0, *range(1706000000, 1706000020))),
            "data": {"object": self.some(fields)},
        }
        return envelope | self.pick(
            *[{}] * 60,
            {"id": 7},
            {"type": ""},
            {"data": {"object": []}},
            {"data": None},
        )

    def items(self) -> dict | None:
        return self.pick(
            *[make_price_items(self.random.choice(_PRICES), "price_test")] * 12,
            make_price_items(),
            {"data": None},
            None,
        )

    def delivery(self, row_id: int) -> dict:
        event_json = json.dumps(
            self.event(), indent=self.pick(None, 2), ensure_ascii=self.pick(True, False)
        )
        body = self.pick(event_json, event_json, self.damaged(event_json))
        received_at = (
            NOW
            + self.random.randrange(100) * 20 * MINUTE
            + self.pick(0 * TICK, 0 * TICK, TICK, -TICK)
        )
        row = delivery(_LARGE_INT + row_id, body or "", received_at) | {"body": body}
        timestamp = int(received_at.timestamp()) + self.pick(-301, -300, 9000)
        signature = sign(body or "", timestamp)
        edge_case_headers = [
            f"t={timestamp},v1={signature}",
            f"v1=00,t=1,v0=x,v1={signature},t={timestamp}",
            f"t={timestamp},v1={signature.upper()}",
            f"t={timestamp}, v1={signature}",
            f"t={timestamp},v1={signature},t=",
            f"xt={timestamp},v1={signature}",
            f"t={timestamp},v1={signature}0",
            f"t={timestamp}\n,v1={signature}",
            "",
            None,
        ]
        return row | self.pick(
            *[{}] * 8, {"signature": self.random.choice(edge_case_headers)}
        )

    def provider_object(self, row_id: int) -> dict:
        metadata = self.some(
            {"planId": "basic", words.PASSWORD_KEY: PASSWORD, "Seats": 4}
        )
        return {
            "id": f"sub_{row_id}",
            "object_type": "checkout.session" if row_id % 5 == 4 else "subscription",
            "customer": self.provider_id("cus"),
            "status": self.pick(*_STATUSES, "", None) if row_id else "past_due",
            "customer_email": self.email(row_id),
            "subscription": self.provider_id("sub"),
            "items": self.items() if row_id else make_price_items("price_basic"),
            "cancel_at_period_end": self.pick(True, False, None),
            "metadata": self.damaged(json.dumps(metadata)),
            **self.epochs(),
        }

    def request(self, row_id: int) -> dict:
        metadata = {
            self.pick("deviceLimit", "DeviceLimit", "é"): 9,
            words.PASSWORD_KEY: PASSWORD,
        }
        edge_case_email = self.pick(
            "a@b",
            "a@b.c",
            "a@b..com",
            "a@b.c0m",
            "a b@c.com",
            "a@b.com\n",
            "a%+-@x-1.b.org",
            1,
        )
        body = {
            "planId": self.pick(*_PLAN_IDS, "basic", "test", "retired", 2, None),
            "email": self.pick(*[self.email(self.skewed(30))] * 4, edge_case_email),
            "customerId": self.pick("cus_1", " ", "", 1, None),
            "metadata": self.pick(*[metadata] * 6, {}, "{}", [], None),
        }
        method, path = self.pick(
            *[("POST", "/webhooks/provider")] * 12,
            *[("POST", "/billing/checkout")] * 4,
            ("POST", "/billing/portal"),
            (
                "GET",
                "/billing/plans/" + self.pick(*_PLAN_IDS, "retired", "", "basic/x"),
            ),
            (
                "GET",
                f"/billing/{self.pick('session', 'subscription')}/sub_{self.skewed(60)}",
            ),
            (
                self.pick("GET", "post", None),
                self.pick("/billing/checkout", "/webhooks/provider", "/webhooks", None),
            ),
        )
        burst_offset = timedelta(seconds=self.random.randrange(150))
        background_offset = self.random.randrange(-300, 300) * 5 * MINUTE
        return {
            "seq": _LARGE_INT + row_id,
            "ts": NOW
            + self.pick(burst_offset, burst_offset, background_offset)
            + self.pick(0 * TICK, 0 * TICK, -TICK),
            "client": f"192.0.2.{self.skewed(12)}",
            "http_method": method,
            "url_path": path,
            "status_code": self.pick(399, 400, 500, 500, 500, 500, None),
            "body": self.damaged(json.dumps(self.some(body))),
        }

    def command(self, row_id: int) -> dict:
        details = {
            self.pick("zoom", "Zoom", "vip", "subscriptionStatus"): self.pick(
                "paused", 1, {"a": [1]}, None
            )
        }
        delete_kind = self.pick("delete_user", "delete_device", "delete_subscription")
        return {
            "id": _LARGE_INT + row_id,
            "requested_at": NOW - self.random.randrange(30) * HOUR,
            "kind": self.pick(*_COMMAND_KINDS, delete_kind),
            "userid": self.mostly(_LARGE_INT + self.skewed(60)),
            "deviceid": self.mostly(
                _LARGE_INT + self.pick(self.skewed(10), self.skewed(170))
            ),
            "subscription_id": self.pick(_LARGE_INT + self.skewed(100), None),
            "disabled": self.flag(),
            "event_type": self.mostly("support_note"),
            "description": self.mostly("note"),
            "details": self.damaged(json.dumps(self.some(details))),
            **{column: self.mostly(value) for column, value in self.terms().items()},
        }
