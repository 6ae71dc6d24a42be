"""Verify, flatten and deduplicate raw webhook deliveries into typed billing events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    get,
    get_json_object,
    isnull,
    lit,
    min_by,
    octet_length,
    struct,
    substring_index,
    unix_seconds,
    when,
)

from quotabook.functions import json_text
from quotabook.functions.columns import null_if_empty
from quotabook.functions.frames import with_column_evaluated_once
from quotabook.functions.signatures import hmac_sha256
from quotabook.functions.times import epoch_to_timestamp, parse_provider_timestamp
from quotabook.scaling import scans
from quotabook.scaling.joins import prefilter_by_keys
from quotabook.scaling.sizes import repartition_small_scan
from quotabook.sources.scratch import materialize
from quotabook.vocabulary import PASSWORD_KEY, SUBSCRIPTION_EVENT_FAMILY

ARRIVAL_ORDER = ("received_at", "seq")
PROVIDER_TIMESTAMP_FIELDS = (
    "current_period_start",
    "current_period_end",
    "trial_start",
    "trial_end",
    "canceled_at",
)

# One schema covers checkout sessions, subscriptions and invoices.
_BODY_SCHEMA = """
    id variant, type variant, created bigint,
    data struct<object: struct<
        id: string, status: string, customer: string, customer_email: string, subscription: string,
        items: struct<data: array<struct<price: struct<id: string>>>>,
        current_period_start: bigint, current_period_end: bigint,
        trial_start: bigint, trial_end: bigint, canceled_at: bigint, cancel_at_period_end: boolean,
        amount_due: bigint, amount_paid: bigint,
        metadata: struct<planId: string, deviceLimit: string, userEmail: string, userName: string>
    >>
"""


def validate_deliveries(
    deliveries: DataFrame, secret: str, tolerance_seconds: int = 300
) -> DataFrame:
    """Add a validation `verdict` to each delivery and flatten the event fields of accepted ones.

    The verdict is the first match among no_body, bad_header, bad_signature, stale (signed more than
    `tolerance_seconds` before it arrived), bad_event and accepted. Only bodies that pass signature
    verification are parsed. The raw body is dropped, and the buyer's password is removed from `payload`.
    """
    rejection_reason = _signature_rejection_reason(
        deliveries, secret, tolerance_seconds
    )
    checked = with_column_evaluated_once(
        repartition_small_scan(deliveries, "seq"), "refusal", rejection_reason
    )
    parsed = with_column_evaluated_once(
        checked,
        "event",
        when(isnull("refusal"), json_text.fields("body", _BODY_SCHEMA)),
    )
    event_id, event_type = (
        null_if_empty(json_text.string_value(col("event")[key]))
        for key in ("id", "type")
    )
    is_well_formed = (
        event_id.isNotNull()
        & event_type.isNotNull()
        & col("event.data.object").isNotNull()
    )
    validated = parsed.withColumns(
        {
            "verdict": coalesce(
                "refusal", when(is_well_formed, "accepted").otherwise("bad_event")
            ),
            "event": when(is_well_formed, col("event")),
        }
    )
    return validated.select(
        "seq",
        "received_at",
        "verdict",
        when(isnull("event"), col("signature")).alias("signature"),
        octet_length("body").alias("body_bytes"),
        *(value.alias(name) for name, value in _extract_event_fields().items()),
    )


def _signature_rejection_reason(
    deliveries: DataFrame, secret: str, tolerance_seconds: int
) -> Column:
    """Return the reason a delivery fails signature verification, or null if it passes."""
    # Pad the header with commas so that every item is delimited on both sides.
    header = concat(lit(","), coalesce("signature", lit("")), lit(","))
    timestamp = substring_index(substring_index(header, ",t=", -1), ",", 1)
    expected_signature = hmac_sha256(
        deliveries.sparkSession, secret, concat(timestamp, lit("."), "body")
    )
    return (
        when(null_if_empty("body").isNull(), "no_body")
        .when(
            ~header.contains(",v1=") | ~timestamp.rlike(r"^[0-9]{1,12}\z"), "bad_header"
        )
        .when(
            ~header.contains(concat(lit(",v1="), expected_signature, lit(","))),
            "bad_signature",
        )
        .when(
            unix_seconds("received_at") - timestamp.try_cast("bigint")
            > tolerance_seconds,
            "stale",
        )
    )


def _extract_event_fields() -> dict[str, Column]:
    event_object = col("event.data.object")
    event_type = col("event.type").cast("string")
    is_subscription = event_type.startswith(SUBSCRIPTION_EVENT_FAMILY)
    string_fields = {
        "object_id": event_object["id"],
        "customer_id": event_object["customer"],
        "provider_subscription_id": when(is_subscription, event_object["id"]).otherwise(
            event_object["subscription"]
        ),
        "email": when(is_subscription, event_object["metadata"]["userEmail"]).otherwise(
            event_object["customer_email"]
        ),
        "price_id": first_price_id(event_object["items"]),
        "status": event_object["status"],
    }
    payload = json_text.drop_key_recursively(
        get_json_object("body", "$.data.object"), PASSWORD_KEY
    )
    return {
        "event_id": col("event.id").cast("string"),
        "event_type": event_type,
        **{name: null_if_empty(value) for name, value in string_fields.items()},
        **{
            name: parse_provider_timestamp(event_object[name])
            for name in PROVIDER_TIMESTAMP_FIELDS
        },
        "cancel_at_period_end": event_object["cancel_at_period_end"].eqNullSafe(True),
        "amount_due": event_object["amount_due"],
        "amount_paid": event_object["amount_paid"],
        "event_time": epoch_to_timestamp("event.created"),
        "buyer_name": null_if_empty(event_object["metadata"]["userName"]),
        "requested_plan": event_object["metadata"]["planId"],
        "requested_limit": event_object["metadata"]["deviceLimit"],
        "payload": when(event_object.isNotNull(), payload),
    }


def first_price_id(items: Column) -> Column:
    """Return the price id of a provider subscription's first item."""
    return get(items["data"], 0)["price"]["id"]


def accepted(validated: DataFrame) -> DataFrame:
    return validated.filter("verdict = 'accepted'").drop(
        "verdict", "signature", "body_bytes"
    )


def refused(validated: DataFrame) -> DataFrame:
    """Return rejected deliveries keyed by `seq`, omitting the body because passwords cannot be redacted from it."""
    return validated.filter("verdict <> 'accepted'").select(
        "seq", "received_at", "verdict", "signature", "body_bytes"
    )


def dedupe_deliveries(events: DataFrame) -> DataFrame:
    """Keep the earliest delivery per `event_id`, adding a `deliveries` count and `last_received_at`.

    Uses an aggregate rather than a window so that partial aggregation reduces duplicates before the shuffle.
    """
    row_struct = struct(*(name for name in events.columns if name != "event_id"))
    return (
        events.groupBy("event_id")
        .agg(
            min_by(row_struct, struct(*ARRIVAL_ORDER)).alias("first"),
            count("*").alias("deliveries"),
            F.max("received_at").alias("last_received_at"),
        )
        .select("event_id", "first.*", "deliveries", "last_received_at")
    )


def filter_unseen_events(events: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """Apply `dedupe_deliveries` and keep the events whose `event_id` is not in `seen_ids`."""
    return dedupe_deliveries(events).join(
        prefilter_by_keys(seen_ids, events, "event_id"), "event_id", "left_anti"
    )


def dedupe_events(events: DataFrame, event_log: DataFrame) -> DataFrame:
    """Return the first delivery of each event that is not marked as processed in the log."""
    return filter_unseen_events(
        events,
        event_log.filter("processed").selectExpr("provider_event_id AS event_id"),
    )


def out_of_order_events(events: DataFrame) -> DataFrame:
    """Return subscription events that arrived after a newer event for the same subscription.

    If `is_last` is true, the event was the last to arrive, so the stored state is stale.
    """
    subscription_key = "provider_subscription_id"
    deduped = dedupe_deliveries(
        events.select(
            "event_id", "event_type", subscription_key, "event_time", *ARRIVAL_ORDER
        )
    )
    subscription_events = materialize(
        deduped.filter(col("event_type").startswith(SUBSCRIPTION_EVENT_FAMILY))
        .select("event_id", subscription_key, "event_time", *ARRIVAL_ORDER)
        .dropna()
    )
    last_arrivals = subscription_events.groupBy(subscription_key).agg(
        F.max(struct(*ARRIVAL_ORDER))["seq"].alias("seq")
    )
    return (
        scans.with_preceding(
            subscription_events,
            [subscription_key],
            ARRIVAL_ORDER,
            {"newest": scans.greatest("event_time")},
        )
        .filter("event_time < newest")
        .join(last_arrivals.selectExpr("seq", "true AS is_last"), "seq", "left")
        .selectExpr(
            "event_id",
            subscription_key,
            "event_time",
            "received_at",
            "unix_seconds(newest) - unix_seconds(event_time) AS seconds_behind",
            "is_last IS NOT NULL AS is_last",
        )
    )
