"""Register a store's tables and report views with Spark SQL."""

from datetime import datetime

from quotabook.operators.accounts import account_status
from quotabook.operators.devices import device_details
from quotabook.operators.revenue import plan_analytics
from quotabook.sources.outputs import OUTPUT_TABLES
from quotabook.sources.schemas import BILLING_TABLES, INPUT_TABLES
from quotabook.sources.store import Store


def register_views(store: Store, as_of: datetime) -> None:
    """Register account_status, device_details and plan_analytics as session-scoped temporary views."""
    users = store.users
    subscriptions = store.subscriptions
    ownership = store.ownership
    access = store.access
    views = {
        "account_status": account_status(
            users, subscriptions, store.plans, ownership, access, as_of
        ),
        "device_details": device_details(store.devices, ownership, users, access),
        "plan_analytics": plan_analytics(store.plans, subscriptions, ownership, as_of),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)


def register_tables(store: Store) -> None:
    """Register each table in the store as a temporary view of the same name."""
    for table in (*BILLING_TABLES, *INPUT_TABLES, *OUTPUT_TABLES):
        if store.holds(table):
            store.read(table).createOrReplaceTempView(table.name)
