"""The revenue queries in DuckDB SQL."""

from quotabook.queries.common_sql import (
    ENTITLED_STATUSES,
    NOW,
    TODAY,
    day,
    metric_rows,
    month,
    count_owned_devices,
    count_where,
)
from quotabook.queries.history_sql import PAYMENT_ENTRIES, RECORDED_STATES

PLAN_ANALYTICS = f"""
WITH running AS (SELECT *, {count_owned_devices("userid")} AS devices FROM subscriptions WHERE lower(status) IN {ENTITLED_STATUSES})
SELECT lower(p.plan_id) AS plan_id, p.name AS plan_name, p.price, count(s.id) AS active_subscriptions,
       CAST(p.price * count(s.id) AS DECIMAL(20, 2)) AS monthly_revenue,
       CAST(sum(p.price) AS DECIMAL(20, 2)) AS monthly_revenue_compat,
       avg({TODAY} - {day("s.start_date")}) AS avg_subscription_age_days,
       {count_where("s.cancel_at_period_end")} AS pending_cancellations,
       coalesce(avg(s.devices), 0) AS avg_devices_per_user,
       {count_where("s.devices >= p.device_limit")} AS users_at_limit
FROM subscription_plans p LEFT JOIN running s ON lower(s.plan_id) = lower(p.plan_id)
GROUP BY 1, 2, 3
"""

SUBSCRIBERS_BY_PLAN = f"""
SELECT plan_id, plan_name, price, active_subscriptions AS subscribers, monthly_revenue, monthly_revenue_compat
FROM ({PLAN_ANALYTICS})
"""

REVENUE_TOTALS = f"""
SELECT CAST(sum(active_subscriptions) AS BIGINT) AS total_active_subscriptions,
       CAST(sum(monthly_revenue) AS DECIMAL(20, 2)) AS total_monthly_revenue,
       CAST(sum(monthly_revenue_compat) AS DECIMAL(20, 2)) AS total_monthly_revenue_compat,
       avg(price) AS average_subscription_price
FROM ({PLAN_ANALYTICS})
"""

MONTHLY_TREND = f"""
SELECT strftime({day("created_at")}, '%Y-%m') AS month,
       {count_where("event_type = 'subscription_created'")} AS new_subscriptions,
       {count_where("event_type = 'subscription_canceled'")} AS cancellations,
       new_subscriptions - cancellations AS net_change,
       count(*) AS new_subscriptions_compat, count(*) - cancellations AS net_change_compat
FROM subscription_history
WHERE created_at >= {NOW} - INTERVAL 6 MONTHS
GROUP BY 1
"""

CHURN_RATE = f"""
SELECT {count_where("cancel_at_period_end")} AS pending_cancellations,
       {count_where("lower(status) = 'active'")} AS active_subscriptions,
       CAST((20000 * pending_cancellations + active_subscriptions) // nullif(2 * active_subscriptions, 0) * 0.01
            AS DECIMAL(20, 2)) AS churn_rate_percent
FROM subscriptions
"""

_ACTIVE_SUBSCRIPTIONS = "subscriptions WHERE lower(status) = 'active'"

SYSTEM_HEALTH = metric_rows(
    {
        "Total Users": "users",
        "Active Subscriptions": _ACTIVE_SUBSCRIPTIONS,
        "Total Devices": "devices",
        "Devices with Ownership": "device_ownership",
        "Pending Cancellations": "subscriptions WHERE cancel_at_period_end",
        "Past Due Subscriptions": "subscriptions WHERE lower(status) = 'past_due'",
    }
)

SUBSCRIPTION_HEALTH = metric_rows(
    {
        "Active Subscriptions": _ACTIVE_SUBSCRIPTIONS,
        "Expired This Week": f"subscriptions WHERE current_period_end BETWEEN {NOW} - INTERVAL 7 DAYS AND {NOW}",
        "Pending Cancellations": f"{_ACTIVE_SUBSCRIPTIONS} AND cancel_at_period_end",
    }
)


def _sum_money(amount: str, condition: str) -> str:
    return (
        f"CAST(coalesce(sum({amount}) FILTER (WHERE {condition}), 0) AS DECIMAL(20, 2))"
    )


MONTHLY_REVENUE_MOVEMENT = f"""
WITH states AS (
    SELECT h.*, {month("h.created_at")} AS written_in,
           coalesce(if(h.status IN {ENTITLED_STATUSES}, p.price, 0), 0) AS worth
    FROM ({RECORDED_STATES}) h LEFT JOIN subscription_plans p ON lower(p.plan_id) = h.plan_id
), months AS (
    SELECT unnest(generate_series(min(written_in), {month(NOW)}, INTERVAL 1 MONTH)) AS first_day FROM states
), month_ends AS (
    SELECT first_day, subscription_id, arg_max(worth, (created_at, id)) AS worth
    FROM months JOIN states ON written_in <= first_day
    GROUP BY ALL
), moves AS (
    SELECT *, lag(worth, 1, 0) OVER (PARTITION BY subscription_id ORDER BY first_day) AS earlier FROM month_ends
)
SELECT strftime(first_day, '%Y-%m') AS month,
       {_sum_money("worth", "true")} AS revenue,
       {_sum_money("worth", "earlier = 0")} AS new_revenue,
       {_sum_money("worth - earlier", "earlier <> 0 AND worth > earlier")} AS expansion,
       {_sum_money("earlier - worth", "worth <> 0 AND worth < earlier")} AS contraction,
       {_sum_money("earlier", "worth = 0")} AS lost_revenue
FROM moves
GROUP BY 1
"""

COHORT_RETENTION = f"""
WITH members AS (
    SELECT {month("start_date")} AS cohort, date_diff('month', cohort, {month("ended_at")}) AS lasted,
           unnest(generate_series(0, date_diff('month', cohort, {TODAY}))) AS age
    FROM subscriptions
    WHERE start_date <= {NOW}
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(age AS INTEGER) AS months_since, count(*) AS cohort_size,
       {count_where("lasted IS NULL OR lasted > age")} AS retained, retained / cohort_size AS retention
FROM members
GROUP BY 1, 2
"""

MONTHLY_COLLECTIONS = f"""
WITH paid AS (
    SELECT * FROM ({PAYMENT_ENTRIES}) WHERE event_type = 'payment_succeeded'
    QUALIFY invoice_id IS NULL OR row_number() OVER (PARTITION BY userid, invoice_id ORDER BY created_at, id) = 1
)
SELECT strftime({month("created_at")}, '%Y-%m') AS month, lower(plan_id) AS plan_id, count(*) AS payments,
       count(DISTINCT userid) AS paying_accounts, {count_where("amount IS NULL")} AS without_amount,
       CAST(CAST(coalesce(sum(amount), 0) AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(20, 2)) AS collected
FROM paid
GROUP BY 1, 2
"""
