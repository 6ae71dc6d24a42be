"""Group transitively linked accounts using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trim

from quotabook.functions.columns import ascii_lower
from quotabook.operators.devices import with_owned_devices
from quotabook.operators.subscriptions import entitled
from quotabook.scaling.components import connected_components, build_edges_by_shared_key
from quotabook.scaling.joins import salted_join
from quotabook.sources.scratch import materialize


def device_sharing_groups(
    users: DataFrame, ownership: DataFrame, access: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Return each user's organisation, inferred from shared devices, and its pooled quota usage."""
    links = ownership.selectExpr("ownerid AS node", "deviceid").union(
        access.select("userid", "deviceid")
    )
    components = _find_user_components(links, "deviceid", users)
    limits = (
        entitled(subscriptions)
        .groupBy(col("userid").alias("id"))
        .agg(F.sum("device_limit").alias("limit"))
    )
    members = (
        with_owned_devices(users.select("id"), ownership)
        .join(limits, "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .selectExpr(
            "id",
            "coalesce(component, id) AS component",
            "owned_devices",
            "coalesce(limit, 0) AS limit",
        )
    )
    return _with_group_totals(
        members, group_devices="owned_devices", group_limit="limit"
    ).select("userid", "group_id", "group_users", "group_devices", "group_limit")


def duplicate_account_groups(users: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Group users who share a payer, matched by trimmed, case-insensitive email or by customer id."""
    emails = users.select(
        col("id").alias("node"), ascii_lower(trim("email")).alias("value")
    )
    customers = subscriptions.selectExpr(
        "userid AS node", "provider_customer_id AS value"
    )
    links = (
        emails.withColumn("kind", lit("email"))
        .unionByName(customers.withColumn("kind", lit("customer")))
        .filter("value <> ''")
        .selectExpr("node", "concat(kind, ':', value) AS payer")
    )
    components = _find_user_components(links, "payer", users)
    subscription_counts = (
        entitled(subscriptions).groupBy(col("userid").alias("id")).count()
    )
    members = (
        users.join(components.withColumnRenamed("node", "id"), "id")
        .join(subscription_counts, "id", "left")
        .selectExpr("id", "email", "component", "coalesce(count, 0) AS held")
    )
    return _with_group_totals(members, entitled_subscriptions="held").select(
        "userid", "email", "group_id", "group_users", "entitled_subscriptions"
    )


def _find_user_components(
    links: DataFrame, shared_key: str, users: DataFrame
) -> DataFrame:
    """Find connected components of users (`node`) linked by `shared_key`, ignoring unknown user ids."""
    valid_links = links.distinct().join(
        users.selectExpr("id AS node"), "node", "left_semi"
    )
    return connected_components(
        build_edges_by_shared_key(materialize(valid_links), shared_key)
    )


def _with_group_totals(members: DataFrame, **sum_cols: str) -> DataFrame:
    """Add the minimum user id, member count and requested column sums for each member's `component`."""
    members = materialize(members.withColumnRenamed("id", "userid"))
    totals = members.groupBy("component").agg(
        F.min("userid").alias("group_id"),
        count("*").alias("group_users"),
        *(F.sum(column).alias(name) for name, column in sum_cols.items()),
    )
    return salted_join(members, totals, "component", spread_by="userid")
