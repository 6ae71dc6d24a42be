"""Detect consecutive payment failures and unpaid checkouts in deduplicated billing events."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct, unix_micros, when

from quotabook.functions.times import to_micros
from quotabook.operators.deliveries import ARRIVAL_ORDER
from quotabook.scaling import scans
from quotabook.sources.scratch import materialize
from quotabook.vocabulary import CHECKOUT_COMPLETED, INVOICE_EVENTS, INVOICE_PAID


def _invoice_events(events: DataFrame) -> DataFrame:
    customer_invoices = events.filter(
        col("event_type").isin(*INVOICE_EVENTS) & isnotnull("customer_id")
    )
    is_paid = col("event_type") == INVOICE_PAID
    return customer_invoices.select(
        "event_id", "customer_id", *ARRIVAL_ORDER, "amount_due", is_paid.alias("paid")
    )


def failure_alerts(events: DataFrame, streaks: DataFrame) -> DataFrame:
    """Return each failed payment with the customer's `streak` of failures since their last successful payment.

    `streaks` holds the state before these events, as returned by `current_failure_streaks`.
    """
    payment_aggs = {"payments": scans.total("paid")}
    failures = materialize(
        scans.with_preceding(
            _invoice_events(events), ["customer_id"], ARRIVAL_ORDER, payment_aggs
        )
        .filter("NOT paid")
        .fillna(0, "payments")
    )
    # Gaps and islands: failures with the same number of preceding payments form one streak.
    streak_aggs = {
        "streak": scans.total(lit(1)),
        "streak_started_at": scans.least("received_at"),
    }
    initial_state = streaks.filter("streak > 0").withColumn(
        "payments", lit(0).cast("bigint")
    )
    return scans.with_preceding(
        failures, ["customer_id", "payments"], ARRIVAL_ORDER, streak_aggs, initial_state
    ).selectExpr(
        "event_id",
        "customer_id",
        *ARRIVAL_ORDER,
        "amount_due",
        "coalesce(streak, 0) + 1 AS streak",
        "coalesce(streak_started_at, received_at) AS streak_started_at",
    )


def current_failure_streaks(events: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the latest failure streak for each customer in `events`, or 0 if their last payment succeeded."""
    columns = ("customer_id", *ARRIVAL_ORDER)
    resets = (
        _invoice_events(events)
        .filter("paid")
        .selectExpr(*columns, "0L AS streak", "NULL AS streak_started_at")
    )
    return (
        alerts.select(*columns, "streak", "streak_started_at")
        .unionByName(resets)
        .groupBy("customer_id")
        .agg(
            max_by(struct("streak", "streak_started_at"), struct(*ARRIVAL_ORDER)).alias(
                "last"
            )
        )
        .select("customer_id", "last.*")
    )


def match_payments(events: DataFrame, tolerance: timedelta) -> DataFrame:
    """Match each subscription checkout to its earliest payment within `tolerance` before or after it.

    This is a forward as-of join: checkouts are shifted back by the tolerance and ordered together with
    the payments. The next payment is then the earliest candidate, which avoids a many-to-many join.
    """
    join_key = "provider_subscription_id"
    tolerance_micros = to_micros(tolerance)
    is_payment = col("event_type") == INVOICE_PAID
    arrival_micros = unix_micros("received_at")
    timeline = events.filter(
        col("event_type").isin(CHECKOUT_COMPLETED, INVOICE_PAID) & isnotnull(join_key)
    ).withColumns(
        {
            "is_payment": is_payment,
            "time": when(is_payment, arrival_micros).otherwise(
                arrival_micros - tolerance_micros
            ),
        }
    )
    next_payment = scans.nearest(
        when(is_payment, struct("event_id", "received_at", "amount_paid"))
    )
    within_tolerance = (
        unix_micros("payment.received_at") <= arrival_micros + tolerance_micros
    )
    return (
        scans.with_following(
            timeline,
            [join_key],
            ["time", "is_payment", "seq"],
            {"payment": next_payment},
        )
        .filter("NOT is_payment")
        .withColumn("payment", when(within_tolerance, col("payment")))
        .selectExpr(
            "event_id",
            join_key,
            "received_at AS checkout_at",
            "payment.event_id AS payment_event_id",
            "payment.received_at AS paid_at",
            "payment.amount_paid",
        )
    )
