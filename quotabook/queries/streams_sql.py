"""The final results of the streaming queries in DuckDB SQL."""

from quotabook.queries.requests_sql import REQUEST_QUOTA_BREACHES
from quotabook.queries.webhooks_sql import (
    WEBHOOK_LIFECYCLE_BATCH,
    WITH_EVENTS,
    WITH_STATES,
)

WEBHOOK_LIFECYCLE_STREAM = WEBHOOK_LIFECYCLE_BATCH

REQUEST_QUOTA_STREAM = REQUEST_QUOTA_BREACHES

SUBSCRIPTION_CHANGE_STREAM = f"""{WITH_STATES}
SELECT event_id, account_key, received_at, old_plan_id, old_status, plan_id, status, device_limit,
       current_period_end
FROM states
WHERE place = 1 AND NOT event_type ^@ 'invoice.'
"""

EVENT_INTAKE_STREAM = f"""{WITH_EVENTS}
SELECT seq, event_id, received_at, event_type, customer_id, provider_subscription_id FROM firsts
"""

PAYMENT_FAILURE_ALERT_STREAM = f"""{WITH_EVENTS}, runs AS (
    SELECT *, max(if(event_type = 'invoice.payment_succeeded', turn, 0))
                  OVER (PARTITION BY customer_id ORDER BY turn) AS last_paid
    FROM firsts
    WHERE customer_id IS NOT NULL
)
SELECT event_id, customer_id, received_at, amount_due,
       row_number() OVER same_run AS streak, first(received_at) OVER same_run AS streak_started_at
FROM runs
WHERE event_type = 'invoice.payment_failed'
WINDOW same_run AS (PARTITION BY customer_id, last_paid ORDER BY turn)
"""

CHECKOUT_PAYMENT_STREAM = f"""{WITH_EVENTS}
SELECT DISTINCT ON (c.event_id) c.event_id, c.provider_subscription_id, c.received_at AS checkout_at,
       p.event_id AS payment_event_id, p.received_at AS paid_at, p.amount_paid
FROM firsts c
LEFT JOIN (FROM firsts WHERE event_type = 'invoice.payment_succeeded') p
       ON p.provider_subscription_id = c.provider_subscription_id
      AND p.received_at BETWEEN c.received_at - INTERVAL 1 HOUR AND c.received_at + INTERVAL 1 HOUR
WHERE c.event_type = 'checkout.session.completed' AND c.provider_subscription_id IS NOT NULL
ORDER BY c.event_id, p.turn
"""
