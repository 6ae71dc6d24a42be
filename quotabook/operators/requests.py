"""Billing API request log processing: body validation, checkout pricing and conversion metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    map_keys,
    size,
    substr,
    to_json,
    unix_micros,
    when,
)

from quotabook.functions import json_text
from quotabook.functions.columns import (
    is_true,
    matching_labels,
    map_from_dict,
    null_if_empty,
)
from quotabook.functions.frames import with_column_evaluated_once
from quotabook.functions.times import to_micros, utc_date
from quotabook.operators.catalogue import attach_plan
from quotabook.scaling.sizes import broadcast_if_tiny
from quotabook.sources.scratch import materialize
from quotabook.vocabulary import CHECKOUT_COMPLETED, PASSWORD_KEY

# Billing API routes.
CHECKOUT_PATH = "/billing/checkout"
PORTAL_PATH = "/billing/portal"
PLAN_PATH = "/billing/plans/"
SESSION_PATH = "/billing/session/"
SUBSCRIPTION_PATH = "/billing/subscription/"
WEBHOOK_PATH = "/webhooks/"

_EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]++\.)++[A-Za-z]{2,}\z"
_BODY_SCHEMA = "planId variant, email variant, customerId variant"


def _filter_post_requests(requests: DataFrame, *paths: str) -> DataFrame:
    return requests.filter(
        (col("http_method") == "POST") & col("url_path").isin(*paths)
    )


def extract_requested_ids(requests: DataFrame, path: str) -> DataFrame:
    """Return `seq` and the URL suffix as `id` for each GET request whose URL starts with `path`."""
    get_requests = requests.filter(
        (col("http_method") == "GET") & col("url_path").startswith(path)
    )
    return get_requests.select(
        "seq", substr("url_path", lit(len(path) + 1)).alias("id")
    )


def plan_lookups(requests: DataFrame, plans: DataFrame) -> DataFrame:
    """Join each single-plan request to its catalogue entry, matching the plan id case-insensitively."""
    plan_requests = extract_requested_ids(requests, PLAN_PATH).filter(
        "id <> '' AND NOT contains(id, '/')"
    )
    plan_columns = ("plan_name", "price", "plan_limit", "features", "provider_price_id")
    return attach_plan(
        plan_requests.withColumn("plan_id", col("id")), plans, *plan_columns
    ).selectExpr(
        "seq",
        "id AS requested",
        "plan_name IS NOT NULL AS valid",
        "if(plan_name IS NULL, NULL, plan_id) AS plan_id",
        "plan_name",
        "price",
        "plan_limit AS device_limit",
        "features",
        "provider_price_id",
    )


def validate_requests(requests: DataFrame, plans: DataFrame) -> DataFrame:
    """Validate checkout and portal request bodies, adding `kind` and `errors` (the failed rules).

    Checkouts also get `email`, the caller's `metadata` as JSON text, and the plan's `plan_id`,
    `price`, `provider_price_id` and `device_limit`. The plan id match is case-sensitive here.
    """
    parsed = with_column_evaluated_once(
        _filter_post_requests(requests, CHECKOUT_PATH, PORTAL_PATH),
        "fields",
        json_text.fields("body", _BODY_SCHEMA),
    )
    extracted = with_column_evaluated_once(
        parsed, "metadata", json_text.get_member_json("body", "metadata")
    ).select(
        "seq",
        "ts",
        "client",
        when(col("url_path") == CHECKOUT_PATH, "checkout")
        .otherwise("portal")
        .alias("kind"),
        isnotnull("fields").alias("is_object"),
        json_text.string_value(col("fields.planId")).alias("plan_id"),
        json_text.string_value(col("fields.email")).alias("email"),
        json_text.string_value(col("fields.customerId")).alias("customer_id"),
        "metadata",
    )
    checkout_errors = {
        "email": ~is_true(col("email").rlike(_EMAIL_PATTERN)),
        "metadata": ~col("metadata").startswith("{"),
        "planId": isnull("device_limit"),
    }
    errors = (
        when(~col("is_object"), array(lit("body")))
        .when(col("kind") == "checkout", matching_labels(checkout_errors))
        .otherwise(
            matching_labels({"customerId": null_if_empty("customer_id").isNull()})
        )
    )
    plan_lookup = broadcast_if_tiny(
        plans.select("plan_id", "price", "provider_price_id", "device_limit")
    )
    return (
        extracted.join(plan_lookup, "plan_id", "left")
        .withColumn("errors", errors)
        .drop("is_object")
    )


def evaluate_checkouts(validated: DataFrame, blocked: DataFrame) -> DataFrame:
    """Add all rejection `reasons` and the `outcome` to each validated checkout.

    `blocked` contains the `seq` of each rate-limited request.
    """
    is_rate_limited = isnotnull("blocked")
    is_invalid = size("errors") > 0
    lacks_price = (
        isnotnull("device_limit") & null_if_empty("provider_price_id").isNull()
    )
    reasons = concat(
        matching_labels({"rate_limited": is_rate_limited}),
        "errors",
        matching_labels({"no_price": lacks_price}),
    )
    outcome = (
        when(is_rate_limited, "rate_limited")
        .when(is_invalid, "invalid")
        .when(lacks_price, "no_price")
    )
    redacted_metadata = when(
        ~is_invalid, json_text.drop_key_recursively("metadata", PASSWORD_KEY)
    )
    return (
        validated.filter("kind = 'checkout'")
        .join(blocked.selectExpr("seq", "true AS blocked"), "seq", "left")
        .withColumns(
            {
                "reasons": reasons,
                "outcome": outcome.otherwise("accepted"),
                "metadata": redacted_metadata,
            }
        )
    )


def checkout_intents(checkouts: DataFrame) -> DataFrame:
    """Build the provider request for each accepted checkout: price, session metadata and subscription metadata.

    Caller keys override plan keys in the session metadata only. The session's device limit is used
    to initialize new accounts, so `overrides_plan` flags requests that set any plan key.
    """
    plan_metadata = {
        "planId": col("plan_id"),
        "deviceLimit": col("device_limit").cast("string"),
        "userEmail": lower("email"),
    }
    plan_metadata_json = to_json(map_from_dict(plan_metadata))
    caller_metadata = json_text.members(coalesce("metadata", lit("{}")))
    return with_column_evaluated_once(
        checkouts.filter("outcome = 'accepted'"), "from_caller", caller_metadata
    ).select(
        "seq",
        "ts",
        lower("email").alias("email"),
        "plan_id",
        "price",
        "provider_price_id",
        "device_limit",
        plan_metadata_json.alias("subscription_metadata"),
        json_text.merged(plan_metadata_json, col("from_caller")).alias(
            "session_metadata"
        ),
        arrays_overlap(map_keys("from_caller"), lit(list(plan_metadata))).alias(
            "overrides_plan"
        ),
    )


def checkout_conversion(
    validated: DataFrame,
    events: DataFrame,
    conversion_window: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Compute checkout conversion per day and plan.

    A prospect is a distinct (lowercased email, plan) pair. It converts if it completes a checkout
    within `conversion_window` of its first valid request.
    """
    join_keys = ["email", "plan_id"]
    prospects = materialize(
        validated.filter("kind = 'checkout' AND size(errors) = 0")
        .groupBy(lower("email").alias("email"), "plan_id")
        .agg(F.min("ts").alias("first_asked"), count("*").alias("requests"))
    )
    completed = materialize(
        events.filter(col("event_type") == CHECKOUT_COMPLETED).selectExpr(
            "lower(email) AS email", "requested_plan AS plan_id", "received_at"
        )
    )
    in_window = (unix_micros("received_at") - unix_micros("first_asked")).between(
        0, to_micros(conversion_window)
    )
    converted = (
        completed.join(prospects, join_keys)
        .filter(in_window)
        .selectExpr(*join_keys, "true AS converted")
    )
    return (
        prospects.join(converted.distinct(), join_keys, "left")
        .groupBy(utc_date("first_asked").alias("day"), "plan_id")
        .agg(
            count("*").alias("prospects"),
            F.sum("requests").alias("requests"),
            count("converted").alias("converted"),
        )
        .withColumn("conversion_rate", expr("converted / prospects"))
    )
