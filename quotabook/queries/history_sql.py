"""The audit history and event log queries in DuckDB SQL."""

from quotabook.queries.common_sql import (
    LOOKUP_USER_IDS,
    NOW,
    day,
    json_object,
    json_string,
    json_text,
    count_where,
)

_ENTRY_COLUMNS = (
    "event_type, lower(plan_id) AS plan_id, lower(status) AS status, description"
)
_POSITION = (
    "CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS INTEGER)"
)
_METADATA = json_object("metadata")

USER_HISTORY = f"SELECT id, userid, created_at, {_ENTRY_COLUMNS} FROM subscription_history WHERE userid IN {LOOKUP_USER_IDS}"

RECENT_CHANGES = f"""
SELECT h.id, email, {_ENTRY_COLUMNS}, created_at
FROM subscription_history h JOIN users u ON u.id = userid
WHERE created_at >= {NOW} - INTERVAL 24 HOURS
"""

PLAN_CHANGES = f"""
SELECT h.id, email, {json_text(_METADATA, "old_plan")} AS from_plan,
       {json_text(_METADATA, "new_plan")} AS to_plan, created_at
FROM subscription_history h JOIN users u ON u.id = userid
WHERE event_type = 'plan_changed'
"""

LATEST_HISTORY = f"""
SELECT id, {_POSITION} AS position, userid, subscription_id, {_ENTRY_COLUMNS}, created_at
FROM subscription_history
QUALIFY position <= 10
"""

RECORDED_STATES = """
SELECT id, subscription_id, created_at, lower(plan_id) AS plan_id, lower(status) AS status
FROM subscription_history
WHERE subscription_id IS NOT NULL AND plan_id IS NOT NULL AND status IS NOT NULL AND created_at IS NOT NULL
"""

SUBSCRIPTION_PERIODS = f"""
WITH states AS (
    FROM ({RECORDED_STATES}) QUALIFY id = max(id) OVER (PARTITION BY subscription_id, created_at)
), openings AS (
    FROM states
    QUALIFY [plan_id, status]
        IS DISTINCT FROM lag([plan_id, status]) OVER (PARTITION BY subscription_id ORDER BY created_at)
)
SELECT subscription_id, created_at AS valid_from,
       lead(created_at) OVER (PARTITION BY subscription_id ORDER BY created_at) AS valid_to, plan_id, status
FROM openings
"""

PAYMENT_ENTRIES = f"""
SELECT id, userid, plan_id, event_type, created_at, {_METADATA} AS details,
       nullif({json_string("details", "invoice_id")}, '') AS invoice_id,
       CASE WHEN json_type(details, '$.amount') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST({json_text("details", "amount")} AS BIGINT) END AS amount
FROM subscription_history
WHERE created_at IS NOT NULL
"""

PAYMENT_RECOVERY = f"""
WITH payments AS ({PAYMENT_ENTRIES}), failed AS (
    SELECT userid, invoice_id, min(created_at) AS first_failed_at, count(DISTINCT created_at) AS failures,
           first(amount ORDER BY created_at, id) AS amount
    FROM payments
    WHERE event_type = 'payment_failed' AND invoice_id <> ''
    GROUP BY ALL
), followed AS (
    SELECT *, (SELECT min(created_at) FROM payments p
               WHERE p.event_type = 'payment_succeeded' AND p.userid = f.userid
                 AND p.invoice_id = f.invoice_id AND p.created_at >= f.first_failed_at) AS recovered_at
    FROM failed f
)
SELECT *, CAST({day("recovered_at")} - {day("first_failed_at")} AS INTEGER) AS days_to_recover FROM followed
"""

LATEST_EVENTS = f"""
SELECT provider_event_id, {_POSITION} AS position, event_type, userid, processed, created_at, processed_at
FROM event_log
QUALIFY position <= 50
"""

FAILED_EVENTS = """
SELECT id, provider_event_id, event_type, error_message, created_at, payload
FROM event_log
WHERE NOT processed OR error_message IS NOT NULL
"""

CUSTOMER_EVENTS = """
SELECT provider_event_id, provider_customer_id, event_type, processed, error_message, created_at
FROM event_log
WHERE provider_customer_id IN (SELECT provider_customer_id FROM admin_commands WHERE kind = 'lookup')
"""

WEBHOOK_SUCCESS_RATE = f"""
SELECT {day("created_at")} AS day, event_type, count(*) AS events,
       {count_where("processed AND error_message IS NULL")} AS succeeded,
       {count_where("error_message IS NOT NULL")} AS errored,
       {count_where("processed IS NOT TRUE AND error_message IS NULL")} AS pending,
       succeeded / count(*) AS success_rate,
       avg(epoch_us(processed_at) - epoch_us(created_at)) / 1e6 AS avg_delay_seconds
FROM event_log
WHERE created_at IS NOT NULL
GROUP BY 1, 2
"""
