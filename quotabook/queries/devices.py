"""Queries for devices, ownership and access."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quotabook.operators import devices, groups, quotas
from quotabook.queries.common import get_lookup_requests
from quotabook.sources.store import Store


def _get_device_details(store: Store) -> DataFrame:
    return devices.device_details(
        store.devices, store.ownership, store.users, store.access
    )


def device_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return every owned device with its owner and viewers."""
    return _get_device_details(Store(spark, folder)).orderBy(
        "owner_name", "device_name", "deviceid"
    )


def device_viewers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the users with access to each owned device, one row per device and viewer."""
    store = Store(spark, folder)
    return devices.device_viewers(
        store.devices, store.ownership, store.users, store.access
    )


def devices_by_owner(
    spark: SparkSession, folder: str, ids: Sequence[int] | None = None
) -> DataFrame:
    """Return the devices owned by each account in `ids`, defaulting to the accounts in queued lookups."""
    store = Store(spark, folder)
    return devices.devices_by_owner(
        store.devices,
        store.ownership,
        store.users,
        store.access,
        get_lookup_requests(store, ids),
    )


def shared_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Return owned devices with more than one access grant."""
    return devices.shared_devices(_get_device_details(Store(spark, folder)))


def orphan_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Return devices with no ownership record."""
    store = Store(spark, folder)
    return devices.orphan_devices(store.devices, store.ownership)


def owner_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank owners by device count."""
    store = Store(spark, folder)
    return devices.owner_ranking(store.ownership, store.users)


def owned_vs_accessible(spark: SparkSession, folder: str) -> DataFrame:
    """Return owned and accessible device counts for each account."""
    store = Store(spark, folder)
    return devices.owned_vs_accessible(store.users, store.ownership, store.access)


def device_usage_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute percentiles of owned devices per subscriber by plan, to help set plan limits."""
    store = Store(spark, folder)
    return quotas.device_usage_percentiles(store.subscriptions, store.ownership)


def device_sharing_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return groups of accounts connected by shared devices, with their total device counts and limits."""
    store = Store(spark, folder)
    return groups.device_sharing_groups(
        store.users, store.ownership, store.access, store.subscriptions
    )
