"""Patch an account's free-form JSON attributes, and extract or remove their legacy billing keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    explode,
    expr,
    isnotnull,
    lit,
    max_by,
    struct,
    substring_index,
    translate,
    when,
)

from quotabook.functions import json_text
from quotabook.functions.columns import last_non_null
from quotabook.functions.frames import with_column_evaluated_once
from quotabook.operators.commands import QUEUE_ORDER, with_parent_exists_flag
from quotabook.vocabulary import BILLING_KEYS

_BILLING_SCHEMA = ", ".join(f"{key} string" for key in BILLING_KEYS.values())
_DATETIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def with_billing_keys(users: DataFrame) -> DataFrame:
    """Add the legacy billing keys as string columns, parsing the attributes once.

    Also adds `is_object`, the normalized start date string `cleaned_date`, and the UTC timestamp
    `start_date` (null if parsing fails). Fractional seconds are truncated.
    """
    parsed = with_column_evaluated_once(
        users, "billing", json_text.fields("attributes", _BILLING_SCHEMA)
    )
    raw_date = col("billing")[BILLING_KEYS["raw_date"]]
    cleaned_date = substring_index(translate(raw_date, "TZ", " "), ".", 1)
    start_date = when(
        cleaned_date.rlike(_DATETIME_PATTERN),
        concat(cleaned_date, lit("Z")).try_cast("timestamp"),
    )
    return parsed.withColumns(
        {
            "is_object": isnotnull("billing"),
            **{name: col(f"billing.{key}") for name, key in BILLING_KEYS.items()},
            "cleaned_date": cleaned_date,
            "start_date": start_date,
        }
    ).drop("billing")


def extract_attributes(users: DataFrame) -> DataFrame:
    """Extract the legacy billing keys and start date parsing results for users with non-null attributes."""
    return with_billing_keys(users.filter("attributes IS NOT NULL")).selectExpr(
        "id AS userid",
        "is_object",
        "provider_customer_id",
        "provider_subscription_id",
        "provider_payment_method_id",
        "plan_id",
        "status",
        "cancel_flag",
        "raw_date",
        "octet_length(raw_date) AS date_length",
        "cleaned_date",
        "start_date",
    )


def strip_attributes(users: DataFrame) -> DataFrame:
    """Return users whose attributes have a provider customer or subscription id, with legacy billing keys removed."""
    stripped_attributes = json_text.drop_keys("attributes", BILLING_KEYS.values())
    return (
        with_billing_keys(users)
        .filter(
            "provider_customer_id IS NOT NULL OR provider_subscription_id IS NOT NULL"
        )
        .select(users.columns)
        .withColumn("attributes", stripped_attributes)
    )


def validate_patches(commands: DataFrame, users: DataFrame) -> DataFrame:
    """Add a rejection `reason`, which is null for valid patches. An invalid patch is rejected as a whole."""
    is_malformed = isnotnull("details") & ~json_text.is_object("details")
    reason = when(~col("userid_known"), "unknown_user").when(
        is_malformed, "malformed_details"
    )
    return with_parent_exists_flag(commands, "userid", users).withColumn(
        "reason", reason
    )


def patch_accounts(users: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply valid patches in queue order and return the affected user rows.

    A patch sets the device limit and disabled flag if provided, and overwrites the top-level attributes
    in its `details`. Updates are last-write-wins per key, so only the final values are ever collected.
    """
    queued_patches = patches.withColumn("position", struct(*QUEUE_ORDER))
    latest_settings = queued_patches.groupBy("userid").agg(
        last_non_null("device_limit", "position").alias("new_limit"),
        last_non_null("disabled", "position").alias("now_disabled"),
        expr("bool_or(details IS NOT NULL) AS merges"),
    )
    attribute_updates = (
        queued_patches.select(
            "userid", "position", explode(json_text.members("details"))
        )
        .groupBy("userid", "key")
        .agg(max_by("value", "position").alias("value"))
        .groupBy("userid")
        .agg(expr("map_from_entries(collect_list(struct(key, value))) AS patch"))
    )
    merged_attributes = json_text.merged("attributes", coalesce("patch", create_map()))
    return (
        latest_settings.join(attribute_updates, "userid", "left")
        .withColumnRenamed("userid", "id")
        .join(users, "id")
        .withColumns(
            {
                "devicelimit": coalesce("new_limit", "devicelimit"),
                "disabled": coalesce("now_disabled", "disabled"),
                "attributes": when(col("merges"), merged_attributes).otherwise(
                    col("attributes")
                ),
            }
        )
        .select(users.columns)
    )
