"""Query helpers for the subscriptions table, where casing is inconsistent and a user may have multiple rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lower, min_by, struct

from quotabook.scaling.joins import salted_join
from quotabook.vocabulary import ENTITLED_STATUSES


def normalize_plan_and_status(df: DataFrame) -> DataFrame:
    return df.withColumns({"plan_id": lower("plan_id"), "status": lower("status")})


def has_status(*statuses: str) -> Column:
    return lower("status").isin(*statuses)


def entitled(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.filter(has_status(*ENTITLED_STATUSES))


def get_primary_subscriptions(subscriptions: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` per `userid` from the primary (lowest-id) subscription, which represents the account."""
    primary = min_by(struct(*columns), "id").alias("first")
    return subscriptions.groupBy("userid").agg(primary).select("userid", "first.*")


def join_users(
    subscriptions: DataFrame, users: DataFrame, keep_all_users: bool = False
) -> DataFrame:
    """Join subscriptions to users, lowercasing plan and status and renaming `id` to `subscription_id`.

    Subscriptions with no matching user are dropped. With `keep_all_users`, a user with no
    subscriptions appears once, with null subscription columns.
    """
    return salted_join(
        normalize_plan_and_status(subscriptions).withColumnRenamed(
            "id", "subscription_id"
        ),
        users.withColumnRenamed("id", "userid"),
        "userid",
        "right" if keep_all_users else "inner",
        spread_by="subscription_id",
    )


def find_users_without_subscription(
    users: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Return users who have no subscription in any status."""
    return users.join(
        subscriptions.selectExpr("userid AS id").distinct(), "id", "left_anti"
    )
