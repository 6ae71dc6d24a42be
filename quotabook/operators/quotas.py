"""Device quota checks, usage audits and plan upgrade recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    greatest,
    lit,
    lower,
    percentile_approx,
    sort_array,
    struct,
)

from quotabook.operators.devices import with_holder_devices, with_owned_devices
from quotabook.operators.subscriptions import (
    entitled,
    get_primary_subscriptions,
    join_users,
)
from quotabook.scaling import scans

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _with_quota(
    users: DataFrame, subscriptions: DataFrame, ownership: DataFrame
) -> DataFrame:
    """Return the effective `device_limit` and `free_slots` per `userid`; both are null without an entitlement."""
    limits = get_primary_subscriptions(entitled(subscriptions), "device_limit")
    return (
        with_owned_devices(users, ownership)
        .withColumnRenamed("id", "userid")
        .join(limits, "userid", "left")
        .selectExpr(
            "userid", "device_limit", "device_limit - owned_devices AS free_slots"
        )
    )


def can_add_device(
    users: DataFrame, subscriptions: DataFrame, ownership: DataFrame
) -> DataFrame:
    """Return whether each user can add a device, with a display message and the remaining slot count."""
    return _with_quota(users, subscriptions, ownership).selectExpr(
        "userid",
        "coalesce(free_slots > 0, false) AS can_add",
        """CASE WHEN device_limit IS NULL THEN 'No active subscription found'
                WHEN free_slots <= 0 THEN concat('Device limit reached (', device_limit, ' devices)')
                ELSE concat('Can add ', free_slots, ' more device(s)') END AS message""",
        "greatest(free_slots, 0) AS remaining",
    )


def admit_new_devices(
    requests: DataFrame,
    users: DataFrame,
    subscriptions: DataFrame,
    ownership: DataFrame,
) -> DataFrame:
    """Admit or reject queued requests to add a device, in FIFO order.

    Once a user's request is rejected, all their later ones are too, so a request is admitted if and
    only if the user has fewer preceding requests than free slots.
    """
    quotas = _with_quota(users, subscriptions, ownership).selectExpr(
        "userid", "0L AS ahead", "free_slots", "true AS known"
    )
    ranked_requests = scans.with_preceding(
        requests.select("id", "userid", "requested_at"),
        ["userid"],
        ["requested_at", "id"],
        {
            "ahead": scans.total(lit(1)),
            "free_slots": scans.initial_value("bigint"),
            "known": scans.initial_value("boolean"),
        },
        start=quotas,
    )
    return ranked_requests.selectExpr(
        "id AS command_id",
        "userid",
        """CASE WHEN known IS NULL THEN 'unknown_user'
                WHEN free_slots IS NULL THEN 'no_subscription'
                WHEN ahead >= free_slots THEN 'limit_reached'
                ELSE 'admitted' END AS outcome""",
        "greatest(free_slots - ahead - 1, 0) AS remaining",
    )


def quota_audit(
    users: DataFrame, subscriptions: DataFrame, ownership: DataFrame
) -> DataFrame:
    """Check each entitled subscription's limit independently against its user's owned device count."""
    return join_users(
        entitled(subscriptions), with_owned_devices(users, ownership)
    ).selectExpr(
        "subscription_id",
        "userid",
        "email",
        "owned_devices",
        "device_limit",
        "if(owned_devices > device_limit, 'OVER LIMIT', 'OK') AS quota_status",
    )


def upgrade_candidates(
    users: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
    ownership: DataFrame,
    min_usage_pct: int = 80,
) -> DataFrame:
    """Return entitled subscriptions near or over quota, with the cheapest larger active plan that has spare capacity."""
    candidates = join_users(
        entitled(subscriptions), with_owned_devices(users, ownership)
    ).filter(
        col("owned_devices") * 100 >= col("device_limit").cast("bigint") * min_usage_pct
    )
    plan_struct = struct(
        "price", "id", "device_limit", lower("plan_id").alias("plan_id")
    )
    # Safe to collect into one array: active plans are few and do not grow with data volume.
    price_list = (
        plans.filter("active").agg(sort_array(collect_list(plan_struct))).scalar()
    )
    limit_to_exceed = greatest("owned_devices", "device_limit")
    cheapest_plan = get(
        F.filter("price_list", lambda plan: plan["device_limit"] > limit_to_exceed), 0
    )
    return (
        candidates.withColumn("price_list", price_list)
        .withColumn("suggested", cheapest_plan)
        .selectExpr(
            "subscription_id",
            "userid",
            "email",
            "plan_id",
            "device_limit",
            "owned_devices",
            "suggested.plan_id AS suggested_plan_id",
            "suggested.price AS suggested_price",
        )
    )


def device_usage_percentiles(
    subscriptions: DataFrame, ownership: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Compute approximate percentiles of owned devices per plan, with relative rank error at most 1/`accuracy`."""
    plan_stats = (
        with_holder_devices(entitled(subscriptions), ownership)
        .groupBy(lower("plan_id").alias("plan_id"))
        .agg(
            count("*").alias("subscriptions"),
            percentile_approx(
                "owned_devices", list(_PERCENTILES.values()), accuracy
            ).alias("spread"),
            F.max("owned_devices").alias("max_devices"),
        )
    )
    percentiles = [
        col("spread")[index].alias(name) for index, name in enumerate(_PERCENTILES)
    ]
    return plan_stats.select("plan_id", "subscriptions", *percentiles, "max_devices")
