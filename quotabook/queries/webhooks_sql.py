"""The webhook queries in DuckDB SQL."""

from quotabook.functions.signatures import derive_padded_keys
from quotabook.queries.common import SAMPLE_SECRET
from quotabook.queries.common_sql import (
    ENTITLED_STATUSES,
    json_object,
    json_string,
    json_text,
)

_INNER_KEY, _OUTER_KEY = (
    f"unhex('{padded_key.hex()}')" for padded_key in derive_padded_keys(SAMPLE_SECRET)
)
_CHECKOUT = "'checkout.session.completed'"
_CREATED, _UPDATED, _DELETED = (
    f"'customer.subscription.{action}'" for action in ("created", "updated", "deleted")
)
_FAILED = "'invoice.payment_failed'"
_PAID = "'invoice.payment_succeeded'"
_UPSERT_EVENT_TYPES = f"{_CHECKOUT}, {_CREATED}, {_UPDATED}"
_PERIOD_COLUMNS = (
    "current_period_start",
    "current_period_end",
    "trial_start",
    "trial_end",
)


def _extract_text(path: str) -> str:
    return f"nullif({json_text('document', f'data.object.{path}')}, '')"


def _extract_timestamp(name: str) -> str:
    return f"to_timestamp(nullif(CAST({_extract_text(name)} AS BIGINT), 0)) AS {name}"


def _format_columns(template: str, columns: tuple[str, ...]) -> str:
    return ", ".join(template.format(name) for name in columns)


# Defines the CTEs `judged` (all deliveries with their validation result), `accepted` (flattened, with
# `turn` as the arrival order) and `firsts` (deduplicated to the first delivery of each event).
WITH_EVENTS = f"""
WITH headers AS (
    SELECT *, {json_object("body")} AS document,
           [item[3:] FOR item IN string_split(signature, ',') IF starts_with(item, 't=')][-1] AS stamp,
           [item[4:] FOR item IN string_split(signature, ',') IF starts_with(item, 'v1=')] AS codes
    FROM deliveries
), judged AS (
    SELECT seq, received_at, document,
           {json_string("document", "id")} AS event_id, {json_string("document", "type")} AS event_type,
           CASE WHEN coalesce(body, '') = '' THEN 'no_body'
                WHEN (len(codes) > 0 AND regexp_full_match(stamp, '[0-9]{{1,12}}')) IS NOT TRUE THEN 'bad_header'
                WHEN NOT list_contains(
                    codes, sha256({_OUTER_KEY} || unhex(sha256({_INNER_KEY} || encode(stamp || '.' || body))))
                ) THEN 'bad_signature'
                WHEN floor(epoch(received_at)) - TRY_CAST(stamp AS BIGINT) > 300 THEN 'stale'
                WHEN event_id <> '' AND event_type <> '' AND json_type(document, '$.data.object') = 'OBJECT'
                THEN 'accepted'
                ELSE 'bad_event' END AS verdict
    FROM headers
), accepted AS MATERIALIZED (
    SELECT seq, received_at, event_id, event_type, {_extract_text("id")} AS object_id, {_extract_text("customer")} AS customer_id,
           if(event_type ^@ 'customer.subscription.', object_id, {_extract_text("subscription")}) AS provider_subscription_id,
           if(event_type ^@ 'customer.subscription.', {_extract_text("metadata.userEmail")}, {_extract_text("customer_email")})
               AS email,
           {_extract_text("items.data[0].price.id")} AS price_id, {_extract_text("status")} AS status,
           {", ".join(map(_extract_timestamp, _PERIOD_COLUMNS))}, {_extract_timestamp("canceled_at")},
           coalesce({_extract_text("cancel_at_period_end")} = 'true', false) AS cancel_at_period_end,
           CAST({_extract_text("amount_due")} AS BIGINT) AS amount_due,
           CAST({_extract_text("amount_paid")} AS BIGINT) AS amount_paid,
           document, row_number() OVER (ORDER BY received_at, seq) AS turn
    FROM judged
    WHERE verdict = 'accepted'
), firsts AS (
    SELECT *, count(*) OVER same_event AS deliveries, max(received_at) OVER same_event AS last_received_at
    FROM accepted
    WINDOW same_event AS (PARTITION BY event_id)
    QUALIFY turn = min(turn) OVER same_event
)"""

_WITH_ROUTED = f"""{WITH_EVENTS}, kept AS (
    FROM firsts WHERE event_id NOT IN (SELECT provider_event_id FROM event_log WHERE processed)
), opened AS (
    SELECT DISTINCT ON (email) email, turn,
           coalesce(nullif(TRY_CAST(regexp_extract({_extract_text("metadata.deviceLimit")}, '^ *([+-]?[0-9]+)', 1)
                                    AS INTEGER), 0), -1) AS devicelimit
    FROM kept
    WHERE event_type = {_CHECKOUT} AND provider_subscription_id IS NOT NULL AND email IS NOT NULL
      AND NOT EXISTS (FROM users WHERE users.email = kept.email)
    ORDER BY email, turn
), enriched AS (
    SELECT k.* REPLACE (
        if(event_type = {_CHECKOUT}, nullif(o.items.data[1].price.id, ''), k.price_id) AS price_id,
        lower(if(event_type = {_CHECKOUT}, nullif(o.status, ''), k.status)) AS status,
        {_format_columns(f"if(event_type = {_CHECKOUT}, to_timestamp(nullif(o.{{0}}, 0)), k.{{0}}) AS {{0}}", _PERIOD_COLUMNS)}
    ), event_type IN ({_UPSERT_EVENT_TYPES}) AS writes
    FROM kept k
    LEFT JOIN provider_objects o ON o.id = k.provider_subscription_id AND o.object_type = 'subscription'
), routed AS MATERIALIZED (
    SELECT e.*, u.userid, lower(p.plan_id) AS plan_id, p.device_limit,
           coalesce(CAST(u.userid AS VARCHAR), 'new:' || n.email) AS account_key,
           CASE WHEN event_type NOT IN ({_UPSERT_EVENT_TYPES}, {_DELETED}, {_FAILED}, {_PAID}) THEN 'unhandled_type'
                WHEN event_type = {_CHECKOUT} AND provider_subscription_id IS NULL THEN 'no_subscription'
                WHEN event_type = {_CHECKOUT} AND e.email IS NULL THEN 'failed'
                WHEN writes AND (price_id IS NULL OR status IS NULL) THEN 'failed'
                WHEN writes AND p.id IS NULL THEN 'unknown_price'
                WHEN e.email IS NULL THEN 'missing_email'
                WHEN account_key IS NULL THEN 'unknown_user'
                ELSE 'applied' END AS outcome
    FROM enriched e
    LEFT JOIN (SELECT email, min(id) AS userid FROM users GROUP BY email) u ON u.email = e.email
    LEFT JOIN opened n ON n.email = e.email AND n.turn <= e.turn
    LEFT JOIN (SELECT DISTINCT ON (provider_price_id) * FROM subscription_plans ORDER BY id) p
           ON p.provider_price_id = if(writes, price_id, NULL)
)"""

_UPSERT_COLUMNS = (
    "plan_id",
    "device_limit",
    "provider_customer_id",
    "provider_subscription_id",
    *_PERIOD_COLUMNS,
)
_UPSERT_COLUMNS += ("canceled_at", "cancel_at_period_end")

# `states` snapshots all of an account's subscriptions after each of its events; `turn` 0 is the stored state.
WITH_STATES = f"""{_WITH_ROUTED}, applied AS (
    FROM routed WHERE outcome = 'applied'
), holdings AS (
    SELECT CAST(userid AS VARCHAR) AS account_key, CAST(id AS VARCHAR) AS subscription_key, 0 AS since,
           row_number() OVER (PARTITION BY userid ORDER BY id) AS place, start_date
    FROM subscriptions
    UNION ALL
    SELECT account_key, 'new:' || min(email), min(turn), 1, min(received_at)
    FROM applied
    WHERE writes AND account_key NOT IN (SELECT CAST(userid AS VARCHAR) FROM subscriptions)
    GROUP BY account_key
), moves AS (
    SELECT h.*, 0 AS turn, true AS overwrites, s.* EXCLUDE (id, userid, start_date)
               REPLACE (lower(plan_id) AS plan_id, lower(status) AS status)
    FROM holdings h JOIN subscriptions s ON CAST(s.id AS VARCHAR) = h.subscription_key
    UNION ALL BY NAME
    SELECT h.*, turn, writes AND place = 1 AS overwrites, event_id, event_type, received_at, amount_due,
           amount_paid, plan_id, device_limit, customer_id AS provider_customer_id, provider_subscription_id,
           {", ".join(_PERIOD_COLUMNS)},
           CASE WHEN event_type = {_DELETED} THEN 'canceled' WHEN overwrites THEN status END AS status,
           if(event_type = {_UPDATED} AND turn > since, canceled_at, NULL) AS canceled_at,
           event_type = {_UPDATED} AND cancel_at_period_end AS cancel_at_period_end
    FROM holdings h JOIN applied a ON a.account_key = h.account_key AND turn >= since
), carried AS (
    SELECT * REPLACE (last_value(status IGNORE NULLS) OVER so_far AS status),
           last_value(if(overwrites, struct_pack({", ".join(_UPSERT_COLUMNS)}), NULL) IGNORE NULLS) OVER so_far AS written
    FROM moves
    WINDOW so_far AS (PARTITION BY subscription_key ORDER BY turn)
), states AS MATERIALIZED (
    SELECT * REPLACE ({_format_columns("written.{0} AS {0}", _UPSERT_COLUMNS)}),
           lag(status) OVER so_far AS old_status, lag(written.plan_id) OVER so_far AS old_plan_id,
           lead(turn) OVER so_far IS NULL AS is_final
    FROM carried
    WINDOW so_far AS (PARTITION BY subscription_key ORDER BY turn)
), entries AS (
    SELECT *, unnest([
        if(old_status IS NULL, 'subscription_created', NULL),
        if(old_status <> status, 'status_changed', NULL),
        if(old_plan_id <> plan_id, 'plan_changed', NULL),
        if(place = 1 AND event_type = {_DELETED}, 'subscription_ended', NULL),
        if(place = 1 AND event_type ^@ 'invoice.', replace(event_type, 'invoice.', ''), NULL)
    ]) AS entry_type
    FROM states
    WHERE turn > 0
), account_writes AS (
    SELECT a.account_key, a.turn,
           CASE WHEN a.event_type = {_CHECKOUT} THEN coalesce(s.device_limit, -1)
                WHEN a.event_type = {_DELETED} THEN 0 ELSE a.device_limit END AS devicelimit,
           if(a.event_type IN ({_UPSERT_EVENT_TYPES}, {_DELETED}), [s.current_period_end], NULL) AS expiry,
           CASE WHEN a.event_type = {_DELETED} THEN true
                WHEN a.event_type IN ({_CREATED}, {_PAID}) THEN false
                WHEN a.event_type = {_UPDATED} AND a.status = 'active' THEN false END AS disabled,
           a.plan_id AS plan_attribute,
           CASE a.event_type WHEN {_CHECKOUT} THEN 'active' WHEN {_PAID} THEN 'active'
                WHEN {_UPDATED} THEN a.status WHEN {_DELETED} THEN 'canceled'
                WHEN {_FAILED} THEN 'payment_failed' END AS status_attribute
    FROM applied a
    LEFT JOIN (SELECT DISTINCT ON (turn) * FROM states WHERE status IN {ENTITLED_STATUSES} ORDER BY turn, place) s
           ON s.turn = a.turn
    UNION ALL
    SELECT CAST(id AS VARCHAR), 0, devicelimit, [expirationtime], disabled,
           {json_text(json_object("attributes"), "subscriptionPlan")},
           {json_text(json_object("attributes"), "subscriptionStatus")}
    FROM users
    UNION ALL
    SELECT 'new:' || email, 0, devicelimit, NULL, false, NULL, NULL FROM opened
), accounts AS (
    SELECT account_key, arg_max(devicelimit, turn) AS devicelimit, arg_max(expiry, turn)[1] AS expirationtime,
           arg_max(disabled, turn) AS disabled, arg_max(plan_attribute, turn) AS plan_attribute,
           arg_max(status_attribute, turn) AS status_attribute
    FROM account_writes
    GROUP BY account_key
)"""

VERIFY_DELIVERIES = f"""{WITH_EVENTS}
SELECT seq, verdict, verdict IN ('bad_event', 'accepted') AS authentic,
       if(verdict = 'accepted', event_id, NULL) AS event_id
FROM judged
"""

NORMALIZE_EVENTS = f"{WITH_EVENTS} SELECT * EXCLUDE (document, turn) FROM accepted"

DEDUPE_EVENTS = f"{_WITH_ROUTED} SELECT event_id, seq, received_at, event_type, deliveries, last_received_at FROM kept"

OUT_OF_ORDER_EVENTS = f"""{WITH_EVENTS}, dated AS (
    SELECT *, TRY_CAST({json_text("document", "created")} AS BIGINT) AS created
    FROM firsts
    WHERE event_type ^@ 'customer.subscription.' AND object_id IS NOT NULL AND created IS NOT NULL
)
SELECT event_id, provider_subscription_id, to_timestamp(created) AS event_time, received_at,
       max(created) OVER so_far - created AS seconds_behind, lead(turn) OVER so_far IS NULL AS is_last
FROM dated
WINDOW so_far AS (PARTITION BY object_id ORDER BY turn)
QUALIFY seconds_behind > 0
"""

ROUTE_EVENTS = f"{_WITH_ROUTED} SELECT event_id, seq, event_type, email, userid, plan_id, outcome FROM routed"

EVENT_EFFECTS = f"""{WITH_STATES}
SELECT a.event_id, a.event_type, a.account_key, a.received_at, s.old_plan_id, s.old_status, s.plan_id, s.status,
       s.device_limit, s.current_period_end
FROM applied a LEFT JOIN (FROM states WHERE place = 1) s ON s.turn = a.turn
"""

REPLAY_SUBSCRIPTIONS = f"""{WITH_STATES}
SELECT subscription_key, plan_id, status, device_limit, provider_customer_id, provider_subscription_id,
       start_date, {", ".join(_PERIOD_COLUMNS)}, canceled_at,
       arg_max(if(event_type = {_DELETED} AND old_status <> 'canceled', received_at, ended_at), turn)
           OVER (PARTITION BY subscription_key) AS ended_at,
       cancel_at_period_end
FROM states
QUALIFY is_final
"""

REPLAY_ACCOUNTS = f"{WITH_STATES} FROM accounts"

REPLAY_HISTORY = f"""{WITH_STATES}
SELECT event_id, subscription_key, entry_type AS event_type, plan_id, status,
       CASE entry_type WHEN 'status_changed' THEN old_status WHEN 'plan_changed' THEN old_plan_id END AS old_value,
       CASE entry_type WHEN 'payment_failed' THEN amount_due WHEN 'payment_succeeded' THEN amount_paid END AS amount,
       received_at AS created_at
FROM entries
WHERE entry_type IS NOT NULL
"""

UPSERT_EVENT_LOG = f"""{_WITH_ROUTED}
SELECT coalesce(l.provider_event_id, r.event_id) AS provider_event_id,
       coalesce(l.event_type, r.event_type) AS event_type,
       if(l.id IS NULL, r.customer_id, l.provider_customer_id) AS provider_customer_id,
       if(l.id IS NULL, r.provider_subscription_id, l.provider_subscription_id) AS provider_subscription_id,
       outcome, coalesce(outcome <> 'failed', l.processed) AS processed,
       coalesce(outcome = 'failed', l.error_message IS NOT NULL) AS has_error,
       if(l.id IS NULL, r.received_at, l.created_at) AS created_at,
       CASE WHEN outcome IS NULL THEN l.processed_at WHEN outcome = 'failed' THEN r.last_received_at
            ELSE r.received_at END AS processed_at
FROM event_log l FULL JOIN routed r ON r.event_id = l.provider_event_id
"""

WEBHOOK_LIFECYCLE_BATCH = f"""{WITH_STATES}
SELECT a.account_key, a.devicelimit, a.expirationtime, a.disabled, s.plan_id, s.status,
       (SELECT count(*) FROM subscription_history WHERE CAST(userid AS VARCHAR) = a.account_key)
       + (SELECT count(entry_type) FROM entries e WHERE e.account_key = a.account_key) AS history_entries
FROM accounts a LEFT JOIN (FROM states WHERE is_final AND place = 1) s ON s.account_key = a.account_key
"""
