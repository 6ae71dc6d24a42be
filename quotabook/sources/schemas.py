"""Schemas, defaults and integrity constraints for the billing tables and their input logs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame

from quotabook.functions.times import format_day


@dataclass(frozen=True)
class ForeignKey:
    """A column that references a row in another table. String keys match case-insensitively."""

    column: str
    parent: "Table"
    parent_column: str = "id"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema, constraints and storage layout.

    columns: Spark SQL types by column name. If empty, the table has no fixed schema.
    key: the primary key columns.
    required: non-nullable columns. A row depends on the parent that a required foreign key
        references, while an optional foreign key is set to null when its parent is missing.
    defaults, stamped: omitted columns are filled with a constant or the job timestamp, respectively.
    partition: builds the expression for each row's partition value, which an upsert must not change.
    cluster_by: the column that files are sorted by, so that filters on it skip most files.
    starts_empty: whether the table is treated as empty, rather than missing, until its first write.
    """

    name: str
    columns: Mapping[str, str] = field(default_factory=dict, repr=False)
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = field(default=(), repr=False)
    unique: tuple[str, ...] = field(default=(), repr=False)
    max_lengths: Mapping[str, int] = field(default_factory=dict, repr=False)
    foreign_keys: tuple[ForeignKey, ...] = field(default=(), repr=False)
    defaults: Mapping[str, object] = field(default_factory=dict, repr=False)
    stamped: tuple[str, ...] = field(default=(), repr=False)
    partition: Callable[[], Column] | None = field(default=None, repr=False)
    cluster_by: str | None = field(default=None, repr=False)
    starts_empty: bool = field(default=False, repr=False)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def first_column(self) -> str:
        return next(iter(self.columns))


Tables = Mapping[Table, DataFrame]


def partition_by_day(timestamp_column: str) -> Callable[[], Column]:
    return lambda: format_day(timestamp_column)


def partition_by_month(timestamp_column: str) -> Callable[[], Column]:
    return lambda: format_day(timestamp_column).substr(1, len("yyyy-MM"))


PLANS = Table(
    "subscription_plans",
    {
        "id": "bigint",
        "plan_id": "string",
        "name": "string",
        "description": "string",
        "price": "decimal(10,2)",
        "currency": "string",
        "device_limit": "int",
        "user_limit": "int",
        "features": "array<string>",
        "provider_price_id": "string",
        "active": "boolean",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    key=("id",),
    required=("id", "plan_id", "name", "price", "device_limit"),
    unique=("plan_id",),
    max_lengths={
        "plan_id": 50,
        "name": 100,
        "description": 500,
        "currency": 3,
        "provider_price_id": 100,
    },
    defaults={"currency": "USD", "user_limit": 0, "active": True},
    stamped=("created_at", "updated_at"),
)

USERS = Table(
    "users",
    {
        "id": "bigint",
        "name": "string",
        "email": "string",
        "administrator": "boolean",
        "disabled": "boolean",
        "devicelimit": "int",
        "expirationtime": "timestamp",
        "attributes": "string",
    },
    key=("id",),
    required=("id",),
    cluster_by="id",
)

DEVICES = Table(
    "devices",
    {
        "id": "bigint",
        "name": "string",
        "uniqueid": "string",
        "status": "string",
        "disabled": "boolean",
    },
    key=("id",),
    required=("id",),
    cluster_by="id",
)

SUBSCRIPTIONS = Table(
    "subscriptions",
    {
        "id": "bigint",
        "userid": "bigint",
        "plan_id": "string",
        "provider_customer_id": "string",
        "provider_subscription_id": "string",
        "provider_payment_method_id": "string",
        "status": "string",
        "device_limit": "int",
        "user_limit": "int",
        "start_date": "timestamp",
        "current_period_start": "timestamp",
        "current_period_end": "timestamp",
        "trial_start": "timestamp",
        "trial_end": "timestamp",
        "canceled_at": "timestamp",
        "ended_at": "timestamp",
        "cancel_at_period_end": "boolean",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    key=("id",),
    required=("id", "userid", "plan_id", "status", "device_limit"),
    unique=("provider_subscription_id",),
    max_lengths={
        "plan_id": 50,
        "provider_customer_id": 100,
        "provider_subscription_id": 100,
        "provider_payment_method_id": 100,
        "status": 50,
    },
    foreign_keys=(ForeignKey("userid", USERS), ForeignKey("plan_id", PLANS, "plan_id")),
    defaults={"status": "active", "user_limit": 0, "cancel_at_period_end": False},
    stamped=("start_date", "created_at", "updated_at"),
    cluster_by="userid",
)

HISTORY = Table(
    "subscription_history",
    {
        "id": "bigint",
        "userid": "bigint",
        "subscription_id": "bigint",
        "plan_id": "string",
        "status": "string",
        "event_type": "string",
        "description": "string",
        "metadata": "string",
        "created_at": "timestamp",
    },
    key=("id",),
    required=("id", "userid", "event_type"),
    max_lengths={"plan_id": 50, "status": 50, "event_type": 50},
    foreign_keys=(
        ForeignKey("userid", USERS),
        ForeignKey("subscription_id", SUBSCRIPTIONS),
    ),
    stamped=("created_at",),
    partition=partition_by_month("created_at"),
    cluster_by="created_at",
)

EVENT_LOG = Table(
    "event_log",
    {
        "id": "bigint",
        "provider_event_id": "string",
        "event_type": "string",
        "provider_customer_id": "string",
        "provider_subscription_id": "string",
        "userid": "bigint",
        "payload": "string",
        "processed": "boolean",
        "error_message": "string",
        "created_at": "timestamp",
        "processed_at": "timestamp",
    },
    key=("id",),
    required=("id", "provider_event_id", "event_type"),
    unique=("provider_event_id",),
    max_lengths={
        "provider_event_id": 100,
        "event_type": 100,
        "provider_customer_id": 100,
        "provider_subscription_id": 100,
    },
    foreign_keys=(ForeignKey("userid", USERS),),
    defaults={"processed": False},
    stamped=("created_at",),
    partition=partition_by_month("created_at"),
    cluster_by="created_at",
)

OWNERSHIP = Table(
    "device_ownership",
    {
        "deviceid": "bigint",
        "ownerid": "bigint",
        "created_at": "timestamp",
        "transferred_from": "bigint",
        "transferred_at": "timestamp",
    },
    key=("deviceid",),
    required=("deviceid", "ownerid"),
    foreign_keys=(
        ForeignKey("deviceid", DEVICES),
        ForeignKey("ownerid", USERS),
        ForeignKey("transferred_from", USERS),
    ),
    stamped=("created_at",),
    cluster_by="deviceid",
)

ACCESS = Table(
    "device_access",
    {"userid": "bigint", "deviceid": "bigint"},
    required=("userid", "deviceid"),
)

# Parent tables come before the tables that reference them.
BILLING_TABLES = (
    PLANS,
    USERS,
    DEVICES,
    SUBSCRIPTIONS,
    HISTORY,
    EVENT_LOG,
    OWNERSHIP,
    ACCESS,
)

DELIVERIES = Table(
    "deliveries",
    {
        "seq": "bigint",
        "received_at": "timestamp",
        "signature": "string",
        "body": "string",
    },
    key=("seq",),
    cluster_by="received_at",
)

PROVIDER_OBJECTS = Table(
    "provider_objects",
    {
        "id": "string",
        "object_type": "string",
        "customer": "string",
        "status": "string",
        "customer_email": "string",
        "subscription": "string",
        "items": "struct<data: array<struct<price: struct<id: string>>>>",
        "current_period_start": "bigint",
        "current_period_end": "bigint",
        "trial_start": "bigint",
        "trial_end": "bigint",
        "canceled_at": "bigint",
        "cancel_at_period_end": "boolean",
        "metadata": "string",
    },
    key=("id",),
)

REQUESTS = Table(
    "api_requests",
    {
        "seq": "bigint",
        "ts": "timestamp",
        "client": "string",
        "http_method": "string",
        "url_path": "string",
        "status_code": "int",
        "body": "string",
    },
    key=("seq",),
    cluster_by="ts",
)

COMMANDS = Table(
    "admin_commands",
    {
        "id": "bigint",
        "requested_at": "timestamp",
        "kind": "string",
        "userid": "bigint",
        "deviceid": "bigint",
        "subscription_id": "bigint",
        "plan_id": "string",
        "status": "string",
        "device_limit": "int",
        "provider_customer_id": "string",
        "provider_subscription_id": "string",
        "current_period_start": "timestamp",
        "current_period_end": "timestamp",
        "trial_start": "timestamp",
        "trial_end": "timestamp",
        "canceled_at": "timestamp",
        "cancel_at_period_end": "boolean",
        "disabled": "boolean",
        "event_type": "string",
        "description": "string",
        "details": "string",
    },
    key=("id",),
    starts_empty=True,
)

INPUT_TABLES = (DELIVERIES, PROVIDER_OBJECTS, REQUESTS, COMMANDS)
