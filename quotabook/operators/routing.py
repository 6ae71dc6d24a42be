"""Resolve the account and plan of each billing event and decide which events to apply.

Input events are deduplicated and have `turn`, a positive sequence number that increases in arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    when,
)

from quotabook.functions.columns import null_if_empty
from quotabook.operators.catalogue import attach_plan_by_price
from quotabook.operators.provider import provider_subscriptions
from quotabook.scaling.joins import prefilter_by_keys
from quotabook.vocabulary import (
    CHECKOUT_COMPLETED,
    HANDLED_EVENTS,
    NO_LIMIT_SET,
    PLAN_EVENTS,
)

# Columns missing from checkout events, populated from the provider's subscription.
_PROVIDER_STRING_COLUMNS = ("price_id", "status")
_PROVIDER_TIMESTAMP_COLUMNS = (
    "current_period_start",
    "current_period_end",
    "trial_start",
    "trial_end",
)


def _is_checkout() -> Column:
    return col("event_type") == CHECKOUT_COMPLETED


def resolve_accounts(events: DataFrame, users: DataFrame, max_userid: int) -> DataFrame:
    """Map each `email` in the events to an existing or new `userid`, dropping unresolved emails.

    An email resolves to the lowest-id user with an exact match. If there is none, its first
    subscription checkout creates a new account and is returned in `opening`.
    """
    creates_account = _is_checkout() & col("provider_subscription_id").isNotNull()
    signup = when(
        creates_account, struct("turn", "event_id", "buyer_name", "requested_limit")
    )
    event_emails = (
        events.filter("email IS NOT NULL")
        .groupBy("email")
        .agg(F.min(signup).alias("opening"))
    )
    existing_users = (
        prefilter_by_keys(users, events, "email")
        .groupBy("email")
        .agg(F.min("id").alias("stored_id"))
    )
    return (
        event_emails.join(existing_users, "email", "left")
        .filter("stored_id IS NOT NULL OR opening IS NOT NULL")
        .selectExpr(
            "email",
            f"coalesce(stored_id, opening.turn + {max_userid}L) AS userid",
            "if(stored_id IS NULL, opening, NULL) AS opening",
        )
    )


def provision_accounts(accounts: DataFrame) -> DataFrame:
    """Build users table rows for new accounts, with the checkout's `event_id` and no password."""
    parsed_limit = regexp_extract(
        "opening.requested_limit", r"^ *([+-]?[0-9]+)", 1
    ).try_cast("int")
    return (
        accounts.filter("opening IS NOT NULL")
        .withColumn(
            "devicelimit", coalesce(nullif(parsed_limit, lit(0)), lit(NO_LIMIT_SET))
        )
        .selectExpr(
            "userid AS id",
            "coalesce(opening.buyer_name, substring_index(email, '@', 1)) AS name",
            "email",
            "false AS administrator",
            "false AS disabled",
            "devicelimit",
            "CAST(NULL AS timestamp) AS expirationtime",
            "'{}' AS attributes",
            "opening.event_id",
        )
    )


def enrich_checkouts(events: DataFrame, provider_objects: DataFrame) -> DataFrame:
    """Enrich each checkout with its subscription's price, status, period and trial from the provider export."""
    provider_lookup = provider_subscriptions(provider_objects).select(
        "provider_subscription_id",
        *(null_if_empty(name).alias(name) for name in _PROVIDER_STRING_COLUMNS),
        *_PROVIDER_TIMESTAMP_COLUMNS,
    )
    checkouts = (
        events.filter(_is_checkout())
        .drop(*_PROVIDER_STRING_COLUMNS, *_PROVIDER_TIMESTAMP_COLUMNS)
        .join(
            prefilter_by_keys(provider_lookup, events, "provider_subscription_id"),
            "provider_subscription_id",
            "left",
        )
    )
    return events.filter(~_is_checkout()).unionByName(checkouts)


def route_events(
    events: DataFrame,
    accounts: DataFrame,
    plans: DataFrame,
    provider_objects: DataFrame,
) -> DataFrame:
    """Add each event's `userid`, `plan_id`, `plan_limit` and `outcome`, and an `error_message` if it failed.

    Accounts created by a checkout are flagged `provisioned`; events before that checkout get a null `userid`.
    The outcome is "applied", "failed", or the reason the event was skipped.
    """
    sets_plan = col("event_type").isin(*PLAN_EVENTS)
    enriched = enrich_checkouts(events, provider_objects).withColumns(
        {"price_id": when(sets_plan, col("price_id")), "status": lower("status")}
    )
    userid = expr("if(turn < opening.turn, NULL, userid)")
    lacks_subscription = _is_checkout() & isnull("provider_subscription_id")
    error = (
        when(~sets_plan | lacks_subscription, None)
        .when(_is_checkout() & isnull("email"), "The checkout names no email address")
        .when(isnull("price_id"), "No price was found for the subscription")
        .when(isnull("status"), "No status was found for the subscription")
    )
    outcome = (
        when(~col("event_type").isin(*HANDLED_EVENTS), "unhandled_type")
        .when(lacks_subscription, "no_subscription")
        .when(error.isNotNull(), "failed")
        .when(sets_plan & isnull("plan_id"), "unknown_price")
        .when(isnull("email"), "missing_email")
        .when(userid.isNull(), "unknown_user")
        .otherwise("applied")
    )
    columns = {
        "userid": userid,
        "provisioned": isnotnull("opening"),
        "outcome": outcome,
        "error_message": error,
    }
    return (
        attach_plan_by_price(enriched, plans)
        .join(accounts, "email", "left")
        .withColumns(columns)
        .drop("opening")
    )
