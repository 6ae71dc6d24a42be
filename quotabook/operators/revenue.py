"""Revenue, churn and health metrics.

Columns ending in `_compat` reproduce the legacy SQL reports' calculations for reconciliation with
historical figures. Use the corresponding unsuffixed columns for anything else.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    isnull,
    lag,
    lit,
    lower,
    max_by,
    min_by,
    months_between,
    sequence,
    struct,
    try_divide,
    when,
)

from quotabook.functions.frames import count_by_condition, union_all
from quotabook.functions.times import (
    days_between,
    to_utc,
    timestamp_literal,
    format_month,
    shift_months,
    utc_month,
)
from quotabook.operators.catalogue import attach_plan, normalize_plans
from quotabook.operators.devices import with_holder_devices
from quotabook.operators.history import payment_entries, recorded_states
from quotabook.operators.subscriptions import entitled, has_status
from quotabook.vocabulary import (
    ACTIVE,
    ENTITLED_STATUSES,
    ENTRY_CANCELED,
    ENTRY_CREATED,
    ENTRY_PAYMENT_SUCCEEDED,
    PAST_DUE,
)

_MONEY_TYPE = "decimal(20,2)"


def _build_revenue_exprs(count_column: str) -> list[str]:
    """Build the monthly revenue SQL expressions. Legacy reports count a plan with no subscribers as having one."""
    return [
        f"CAST(price * {count_column} AS {_MONEY_TYPE}) AS monthly_revenue",
        f"CAST(price * greatest({count_column}, 1) AS {_MONEY_TYPE}) AS monthly_revenue_compat",
    ]


def plan_analytics(
    plans: DataFrame, subscriptions: DataFrame, ownership: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the revenue view: subscribers, revenue and device usage per plan, highest revenue first."""
    plan_metrics = (
        attach_plan(
            with_holder_devices(entitled(subscriptions), ownership), plans, "plan_limit"
        )
        .groupBy("plan_id")
        .agg(
            count("*").alias("active_subscriptions"),
            avg(days_between("start_date", timestamp_literal(as_of))).alias(
                "avg_subscription_age_days"
            ),
            count_if("cancel_at_period_end").alias("pending_cancellations"),
            avg("owned_devices").alias("avg_devices_per_user"),
            expr("count_if(owned_devices >= plan_limit) AS users_at_limit"),
        )
    )
    zero_fill_columns = [
        "pending_cancellations",
        "avg_devices_per_user",
        "users_at_limit",
    ]
    return (
        normalize_plans(plans)
        .join(plan_metrics, "plan_id", "left")
        .fillna(0, ["active_subscriptions", *zero_fill_columns])
        .selectExpr(
            "plan_id",
            "plan_name",
            "price",
            "active_subscriptions",
            *_build_revenue_exprs("active_subscriptions"),
            "avg_subscription_age_days",
            *zero_fill_columns,
        )
        .orderBy(desc("monthly_revenue"), "plan_id")
    )


def subscribers_by_plan(plans: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return the entitled subscription count and monthly revenue per plan, cheapest plan first."""
    counts = entitled(subscriptions).groupBy(lower("plan_id").alias("plan_id")).count()
    return (
        normalize_plans(plans)
        .join(counts, "plan_id", "left")
        .withColumn("subscribers", coalesce("count", lit(0)))
        .selectExpr(
            "plan_id",
            "plan_name",
            "price",
            "subscribers",
            *_build_revenue_exprs("subscribers"),
        )
        .orderBy("price", "plan_id")
    )


def revenue_totals(plans: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Aggregate all plans into one row. The average price is the mean list price, not weighted by subscribers."""
    return subscribers_by_plan(plans, subscriptions).selectExpr(
        "coalesce(sum(subscribers), 0) AS total_active_subscriptions",
        f"CAST(coalesce(sum(monthly_revenue), 0) AS {_MONEY_TYPE}) AS total_monthly_revenue",
        f"CAST(coalesce(sum(monthly_revenue_compat), 0) AS {_MONEY_TYPE}) AS total_monthly_revenue_compat",
        "CAST(sum(price) AS double) / count(*) AS average_subscription_price",
    )


def monthly_collections(history: DataFrame) -> DataFrame:
    """Sum payments received per month and plan, deduplicating invoices by keeping the earliest entry."""
    fallback_key = when(isnull("invoice_id"), col("id"))
    first_entry = min_by(
        struct("created_at", "plan_id", "amount"), struct("created_at", "id")
    )
    payments = payment_entries(history, ENTRY_PAYMENT_SUCCEEDED).groupBy(
        "userid", "invoice_id", fallback_key
    )
    total_cents = coalesce(F.sum(col("first.amount").cast("decimal(20,0)")), lit(0))
    return (
        payments.agg(first_entry.alias("first"))
        .groupBy(
            utc_month("first.created_at").alias("month"),
            lower("first.plan_id").alias("plan_id"),
        )
        .agg(
            count("*").alias("payments"),
            count_distinct("userid").alias("paying_accounts"),
            count_if(isnull("first.amount")).alias("without_amount"),
            (total_cents / 100).cast(_MONEY_TYPE).alias("collected"),
        )
        .withColumn("month", format_month("month"))
        .orderBy("month", "plan_id")
    )


def monthly_trend(history: DataFrame, as_of: datetime, months: int = 6) -> DataFrame:
    """Count new subscriptions and cancellations per month, newest first. The oldest month is partial.

    Legacy reports count audit entries of every type as new subscriptions.
    """
    return (
        history.filter(
            col("created_at") >= timestamp_literal(shift_months(as_of, -months))
        )
        .groupBy(utc_month("created_at").alias("month"))
        .agg(
            count_if(col("event_type") == ENTRY_CREATED).alias("new_subscriptions"),
            count_if(col("event_type") == ENTRY_CANCELED).alias("cancellations"),
            count("*").alias("entries"),
        )
        .withColumn("month", format_month("month"))
        .selectExpr(
            "month",
            "new_subscriptions",
            "cancellations",
            "new_subscriptions - cancellations AS net_change",
            "entries AS new_subscriptions_compat",
            "entries - cancellations AS net_change_compat",
        )
        .orderBy(desc("month"))
    )


def churn_rate(subscriptions: DataFrame) -> DataFrame:
    """Compute pending cancellations, in any status, as a percentage of active subscriptions."""
    counts = subscriptions.agg(
        count_if("cancel_at_period_end").alias("pending_cancellations"),
        count_if(has_status(ACTIVE)).alias("active_subscriptions"),
    )
    percent = try_divide(
        col("pending_cancellations").cast("decimal(19,0)") * 100, "active_subscriptions"
    )
    return counts.withColumn(
        "churn_rate_percent", F.round(percent, 2).cast(_MONEY_TYPE)
    )


def system_health(
    users: DataFrame, subscriptions: DataFrame, devices: DataFrame, ownership: DataFrame
) -> DataFrame:
    """Compute summary counts for monitoring, scanning each table once."""
    subscription_conditions = {
        "Active Subscriptions": has_status(ACTIVE),
        "Pending Cancellations": col("cancel_at_period_end"),
        "Past Due Subscriptions": has_status(PAST_DUE),
    }
    return union_all(
        [
            count_by_condition(users, {"Total Users": None}),
            count_by_condition(devices, {"Total Devices": None}),
            count_by_condition(ownership, {"Devices with Ownership": None}),
            count_by_condition(subscriptions, subscription_conditions),
        ]
    )


def subscription_health(subscriptions: DataFrame, as_of: datetime) -> DataFrame:
    """Compute weekly health counts: active, expired in the last seven days, and pending cancellation."""
    week_ago = timestamp_literal(to_utc(as_of) - timedelta(days=7))
    return count_by_condition(
        subscriptions,
        {
            "Active Subscriptions": has_status(ACTIVE),
            "Expired This Week": col("current_period_end").between(
                week_ago, timestamp_literal(as_of)
            ),
            "Pending Cancellations": has_status(ACTIVE) & col("cancel_at_period_end"),
        },
    )


def monthly_revenue_movement(
    history: DataFrame, plans: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute month-end recurring revenue (MRR) and its movements at current prices, through the month of `as_of`."""
    last_month = utc_month(timestamp_literal(as_of))
    month_end_states = (
        recorded_states(history)
        .withColumn("month", utc_month("created_at"))
        .filter(col("month") <= last_month)
        .groupBy("subscription_id", "month")
        .agg(
            max_by(
                when(has_status(*ENTITLED_STATUSES), col("plan_id")),
                struct("created_at", "id"),
            ).alias("plan_id")
        )
    )
    # Window partitions stay small: each subscription has at most one row per month, regardless of history size.
    subscription_window = Window.partitionBy("subscription_id").orderBy("month")
    movement_exprs = {
        "new_revenue": "if(before = 0, value, 0)",
        "expansion": "if(before <> 0 AND value <> 0 AND value > before, value - before, 0)",
        "contraction": "if(before <> 0 AND value <> 0 AND value < before, before - value, 0)",
        "lost_revenue": "if(value = 0, before, 0)",
    }
    movements = (
        attach_plan(month_end_states, plans, "price")
        .withColumn("value", coalesce("price", lit(0)))
        .withColumn("before", lag("value", default=0).over(subscription_window))
        .groupBy(col("month").alias("moved_in"))
        .agg(
            expr("sum(value - before) AS net"),
            *(
                expr(f"sum({amount}) AS {name}")
                for name, amount in movement_exprs.items()
            ),
        )
    )
    # Carry each month's net movement forward to get a running total. This also fills months with no movement.
    return (
        movements.withColumn(
            "month", explode(sequence("moved_in", last_month, expr("INTERVAL 1 MONTH")))
        )
        .groupBy("month")
        .agg(
            F.sum("net").cast(_MONEY_TYPE).alias("revenue"),
            *(
                expr(f"sum(if(month = moved_in, {name}, 0))")
                .cast(_MONEY_TYPE)
                .alias(name)
                for name in movement_exprs
            ),
        )
        .withColumn("month", format_month("month"))
        .orderBy("month")
    )


def cohort_retention(subscriptions: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the share of subscriptions in each start-month cohort that had not ended by each month end."""
    cohort = utc_month("start_date")
    cohort_counts = (
        subscriptions.filter(col("start_date") <= timestamp_literal(as_of))
        .groupBy(cohort.alias("cohort"), utc_month("ended_at").alias("ended_in"))
        .count()
    )
    age_months = F.round(
        months_between(utc_month(timestamp_literal(as_of)), "cohort")
    ).cast("int")
    return (
        cohort_counts.withColumn("months_since", explode(sequence(lit(0), age_months)))
        .groupBy(format_month("cohort").alias("cohort_month"), "months_since")
        .agg(
            F.sum("count").alias("cohort_size"),
            expr(
                "sum(if(ended_in <= add_months(cohort, months_since), 0, count)) AS retained"
            ),
        )
        .withColumn("retention", expr("retained / cohort_size"))
        .orderBy("cohort_month", "months_since")
    )
