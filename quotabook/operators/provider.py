"""Parse, sanitize and reconcile the payment provider's export of subscriptions and checkout sessions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, isnull, json_object_keys, when

from quotabook.functions import json_text
from quotabook.functions.frames import with_column_evaluated_once
from quotabook.functions.times import parse_provider_timestamp
from quotabook.operators.catalogue import attach_plan
from quotabook.operators.deliveries import PROVIDER_TIMESTAMP_FIELDS, first_price_id
from quotabook.scaling.joins import salted_join
from quotabook.vocabulary import PASSWORD_KEY


def provider_subscriptions(provider_objects: DataFrame) -> DataFrame:
    """Return the exported subscriptions with parsed timestamps and the `price_id` of their first item."""
    return provider_objects.filter("object_type = 'subscription'").select(
        col("id").alias("provider_subscription_id"),
        "status",
        first_price_id(col("items")).alias("price_id"),
        *(
            parse_provider_timestamp(name).alias(name)
            for name in PROVIDER_TIMESTAMP_FIELDS
        ),
        "cancel_at_period_end",
        "metadata",
    )


def strip_passwords(provider_objects: DataFrame) -> DataFrame:
    """Remove buyer passwords from checkout session metadata before storage, and add a `had_password` flag.

    Session metadata that is not a JSON object cannot be selectively redacted, so it is set to null.
    """
    is_session = col("object_type") == "checkout.session"
    metadata_keys = when(
        is_session & json_text.is_object("metadata"), json_object_keys("metadata")
    )
    had_password = array_contains("keys", PASSWORD_KEY).eqNullSafe(True)
    redacted_metadata = (
        when(had_password, json_text.drop_keys("metadata", [PASSWORD_KEY]))
        .when(is_session & isnull("keys"), None)
        .otherwise(col("metadata"))
    )
    objects_with_keys = with_column_evaluated_once(
        provider_objects, "keys", metadata_keys
    )
    return objects_with_keys.withColumns(
        {"metadata": redacted_metadata, "had_password": had_password}
    ).drop("keys")


def session_summaries(provider_objects: DataFrame, session_ids: DataFrame) -> DataFrame:
    """Summarize the checkout sessions whose `id` is in `session_ids`, omitting the buyer's password."""
    return (
        provider_objects.filter("object_type = 'checkout.session'")
        .join(session_ids.select("id").distinct(), "id", "left_semi")
        .withColumn("metadata", json_text.drop_keys("metadata", [PASSWORD_KEY]))
        .selectExpr(
            "id AS session_id",
            "status",
            "customer_email",
            "customer AS customer_id",
            "subscription AS provider_subscription_id",
            "metadata",
        )
        .withColumn("metadata_keys", json_text.sorted_keys("metadata"))
    )


def provider_subscription_summaries(
    provider_objects: DataFrame, subscription_ids: DataFrame
) -> DataFrame:
    """Summarize the provider subscriptions whose `id` is in `subscription_ids`."""
    matched_objects = provider_objects.join(
        subscription_ids.select("id").distinct(), "id", "left_semi"
    )
    return provider_subscriptions(matched_objects).select(
        "provider_subscription_id",
        "status",
        "current_period_end",
        "cancel_at_period_end",
        "metadata",
    )


def reconcile_with_provider(
    subscriptions: DataFrame, provider_objects: DataFrame, plans: DataFrame
) -> DataFrame:
    """Full outer join stored and provider subscriptions, and report each row's first mismatch as `finding`."""
    exported = provider_subscriptions(provider_objects).selectExpr(
        "provider_subscription_id",
        "struct(lower(status) AS status, price_id, current_period_end, cancel_at_period_end) AS theirs",
    )
    linked = subscriptions.filter("provider_subscription_id <> ''")
    joined = salted_join(
        linked, exported, "provider_subscription_id", "full", spread_by="id"
    )
    return attach_plan(joined, plans, "provider_price_id").selectExpr(
        "provider_subscription_id",
        "id AS subscription_id",
        "lower(status) AS stored_status",
        "theirs.status AS provider_status",
        """CASE WHEN theirs IS NULL THEN 'missing_at_provider'
                WHEN id IS NULL THEN 'missing_locally'
                WHEN lower(status) IS DISTINCT FROM theirs.status THEN 'status_differs'
                WHEN provider_price_id IS DISTINCT FROM theirs.price_id THEN 'plan_differs'
                WHEN current_period_end IS DISTINCT FROM theirs.current_period_end THEN 'period_differs'
                WHEN (cancel_at_period_end IS TRUE) <> (theirs.cancel_at_period_end IS TRUE) THEN 'flag_differs'
                ELSE 'in_sync' END AS finding""",
    )
