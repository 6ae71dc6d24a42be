"""Device reports. Ownership determines who is billed for a device and is independent of access."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, struct

from quotabook.scaling.hot_keys import find_hot_keys
from quotabook.scaling.joins import salted_join
from quotabook.scaling.sizes import fits_broadcast_threshold
from quotabook.sources.scratch import materialize


def count_owned_devices(ownership: DataFrame, key: str = "userid") -> DataFrame:
    """Count `owned_devices` per owner. Aggregating before joins avoids shuffling all of a reseller's devices."""
    return ownership.groupBy(col("ownerid").alias(key)).agg(
        count("*").alias("owned_devices")
    )


def with_owned_devices(users: DataFrame, ownership: DataFrame) -> DataFrame:
    """Add each user's `owned_devices` count, defaulting to 0."""
    return users.join(count_owned_devices(ownership, "id"), "id", "left").fillna(
        0, "owned_devices"
    )


def with_accessible_devices(users: DataFrame, access: DataFrame) -> DataFrame:
    """Add `accessible_devices`, the number of access grants per user, including duplicates."""
    grant_counts = access.groupBy(col("userid").alias("id")).agg(
        count("*").alias("accessible_devices")
    )
    return users.join(grant_counts, "id", "left").fillna(0, "accessible_devices")


def with_holder_devices(subscriptions: DataFrame, ownership: DataFrame) -> DataFrame:
    """Add the subscriber's `owned_devices` count to each subscription, even if they have no user record."""
    joined = salted_join(
        subscriptions, count_owned_devices(ownership), "userid", "left", spread_by="id"
    )
    return joined.fillna(0, "owned_devices")


def device_details(
    devices: DataFrame, ownership: DataFrame, users: DataFrame, access: DataFrame
) -> DataFrame:
    """Build the device view: owner and access details for every device with a known owner.

    `users_with_access` counts all grants; `shared_with` lists the sorted names of known users with access.
    The list is never truncated, so it is the only value whose size grows with the number of grants.
    Use `device_viewers` to get one row per user instead.
    """
    owners = users.selectExpr(
        "id AS ownerid", "name AS owner_name", "email AS owner_email"
    )
    return (
        ownership.join(owners, "ownerid")
        .join(devices.withColumnRenamed("id", "deviceid"), "deviceid")
        .join(_aggregate_viewers(users, access), "deviceid", "left")
        .selectExpr(
            "deviceid",
            "name AS device_name",
            "uniqueid",
            "status AS device_status",
            "disabled",
            "ownerid",
            "owner_name",
            "owner_email",
            "coalesce(grants, 0) AS users_with_access",
            "shared_with",
            "created_at AS owned_since",
            "transferred_from",
        )
    )


def _aggregate_viewers(users: DataFrame, access: DataFrame) -> DataFrame:
    """Aggregate `grants` and `shared_with` per `deviceid`. Hot keys are split into range buckets for sorting."""

    def concat_names(order_by: str) -> Column:
        return expr(
            f"listagg(shared_with, ', ') WITHIN GROUP (ORDER BY {order_by}) AS shared_with"
        )

    viewers = access.join(
        users.selectExpr("id AS userid", "name AS shared_with"), "userid", "left"
    )
    hot_keys = None
    if not fits_broadcast_threshold(access) and find_hot_keys(
        access, ["deviceid"], col("userid")
    ):
        viewers = materialize(
            viewers.withColumn("position", struct("shared_with", "userid"))
        )
        hot_keys = find_hot_keys(viewers, ["deviceid"], col("position"))
    if hot_keys is None:
        return viewers.groupBy("deviceid").agg(
            count("*").alias("grants"), concat_names("shared_with")
        )
    buckets = hot_keys.with_piece(viewers, "position", "piece").groupBy(
        "deviceid", "piece"
    )
    partial_aggregates = buckets.agg(
        count("*").alias("grants"), concat_names("shared_with")
    )
    return partial_aggregates.groupBy("deviceid").agg(
        F.sum("grants").alias("grants"), concat_names("piece")
    )


def device_viewers(
    devices: DataFrame, ownership: DataFrame, users: DataFrame, access: DataFrame
) -> DataFrame:
    """Return one row per device and viewer with a `grants` count, excluding unknown owners and viewers."""
    owned_devices = materialize(
        ownership.join(users.selectExpr("id AS ownerid"), "ownerid", "left_semi")
        .join(devices.selectExpr("id AS deviceid", "name AS device_name"), "deviceid")
        .select("deviceid", "device_name", "ownerid")
    )
    return (
        access.groupBy("deviceid", "userid")
        .agg(count("*").alias("grants"))
        .join(owned_devices, "deviceid")
        .join(
            users.selectExpr(
                "id AS userid", "name AS viewer_name", "email AS viewer_email"
            ),
            "userid",
        )
        .withColumn("is_owner", col("userid") == col("ownerid"))
        .select(
            "deviceid",
            "userid",
            "device_name",
            "ownerid",
            "viewer_name",
            "viewer_email",
            "is_owner",
            "grants",
        )
    )


def devices_by_owner(
    devices: DataFrame,
    ownership: DataFrame,
    users: DataFrame,
    access: DataFrame,
    lookups: DataFrame,
) -> DataFrame:
    """Return the devices owned by the `userid`s in `lookups`, sorted by device name."""
    owners = lookups.selectExpr("userid AS ownerid").distinct()
    owned_devices = salted_join(
        ownership, owners, "ownerid", "left_semi", spread_by="deviceid"
    )
    return (
        device_details(
            devices,
            owned_devices,
            users,
            access.join(owned_devices, "deviceid", "left_semi"),
        )
        .select(
            "deviceid",
            "ownerid",
            "device_name",
            "uniqueid",
            "device_status",
            "users_with_access",
            "shared_with",
        )
        .orderBy("device_name", "deviceid")
    )


def shared_devices(details: DataFrame) -> DataFrame:
    """Filter the device view to devices with multiple grants, sorted by grant count descending."""
    return (
        details.filter("users_with_access > 1")
        .select(
            "deviceid", "device_name", "owner_name", "users_with_access", "shared_with"
        )
        .orderBy(desc("users_with_access"), "deviceid")
    )


def orphan_devices(devices: DataFrame, ownership: DataFrame) -> DataFrame:
    """Return devices that have no ownership record and are therefore not billed."""
    all_devices = devices.selectExpr("id AS deviceid", "name", "uniqueid", "status")
    return all_devices.join(ownership, "deviceid", "left_anti")


def owner_ranking(ownership: DataFrame, users: DataFrame) -> DataFrame:
    """Return all known owners, sorted by device count descending."""
    return (
        users.join(count_owned_devices(ownership, "id"), "id")
        .selectExpr("id AS ownerid", "email", "name", "owned_devices AS devices_owned")
        .orderBy(desc("devices_owned"), "ownerid")
    )


def owned_vs_accessible(
    users: DataFrame, ownership: DataFrame, access: DataFrame
) -> DataFrame:
    """Return the owned and accessible device counts for each user."""
    return with_accessible_devices(
        with_owned_devices(users, ownership), access
    ).selectExpr(
        "id AS userid",
        "email",
        "owned_devices AS owned",
        "accessible_devices AS accessible",
    )
