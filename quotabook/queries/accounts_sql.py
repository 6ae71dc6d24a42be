"""The account queries in DuckDB SQL."""

from quotabook.queries.common_sql import (
    ENTITLED_STATUSES,
    ENTITLEMENTS,
    LOOKUP_USER_IDS,
    NOW,
    TODAY,
    day,
    count_owned_devices,
)

_OWNED_DEVICE_COUNT = count_owned_devices("u.id")
_SUBSCRIPTIONS_WITH_USERS = "subscriptions s JOIN users u ON u.id = s.userid"
_PLAN_JOIN = "LEFT JOIN subscription_plans p ON lower(p.plan_id) = lower(s.plan_id)"
_SUBSCRIBER_COLUMNS = (
    "s.id AS subscription_id, s.userid, u.name, u.email, p.name AS plan_name"
)
_DAYS_LEFT = f"CAST({day('s.current_period_end')} - {TODAY} AS INTEGER)"
_ASCII_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

ACCOUNT_STATUS = f"""
SELECT u.id AS userid, s.id AS subscription_id, u.name, u.email, u.devicelimit AS account_device_limit,
       lower(s.plan_id) AS plan_id, p.name AS plan_name, lower(s.status) AS subscription_status,
       s.device_limit AS subscription_device_limit, s.current_period_end, s.cancel_at_period_end,
       {_OWNED_DEVICE_COUNT} AS owned_devices,
       (SELECT count(*) FROM device_access a WHERE a.userid = u.id) AS accessible_devices,
       s.device_limit - {_OWNED_DEVICE_COUNT} AS remaining_devices,
       CASE WHEN subscription_status = 'active' AND s.current_period_end < {NOW} THEN 'expired'
            WHEN subscription_status = 'past_due' THEN 'payment_required'
            WHEN subscription_status = 'trialing' AND s.trial_end < {NOW} THEN 'trial_expired'
            WHEN {_OWNED_DEVICE_COUNT} >= s.device_limit THEN 'limit_reached'
            ELSE subscription_status END AS effective_status,
       {_DAYS_LEFT} AS days_until_renewal, s.provider_customer_id, s.provider_subscription_id
FROM users u
LEFT JOIN (FROM subscriptions WHERE lower(status) IN ('active', 'trialing', 'past_due')) s ON s.userid = u.id
{_PLAN_JOIN}
"""

_ACCOUNT_SUMMARY = f"""
SELECT userid, subscription_id, name, email, plan_name, subscription_status, effective_status,
       owned_devices, remaining_devices, days_until_renewal
FROM ({ACCOUNT_STATUS})
"""

ACCOUNT_LOOKUP = f"{_ACCOUNT_SUMMARY} WHERE userid IN {LOOKUP_USER_IDS}"

ACCOUNT_SEARCH = (
    f"{_ACCOUNT_SUMMARY} WHERE contains({_ASCII_LOWER.format('email')}, 'test')"
)

ACTIVE_SUBSCRIBERS = f"""
SELECT {_SUBSCRIBER_COLUMNS}, {_OWNED_DEVICE_COUNT} AS owned_devices, s.device_limit,
       s.device_limit - {_OWNED_DEVICE_COUNT} AS remaining_devices
FROM {_SUBSCRIPTIONS_WITH_USERS} {_PLAN_JOIN}
WHERE lower(s.status) = 'active'
"""

ACCOUNTS_AT_LIMIT = f"""
SELECT {_SUBSCRIBER_COLUMNS}, {_OWNED_DEVICE_COUNT} AS owned_devices, s.device_limit, {_OWNED_DEVICE_COUNT} > s.device_limit AS over_limit
FROM {_SUBSCRIPTIONS_WITH_USERS} {_PLAN_JOIN}
WHERE lower(s.status) IN ('active', 'trialing', 'past_due') AND {_OWNED_DEVICE_COUNT} >= s.device_limit
"""

ACCOUNTS_NEEDING_ATTENTION = f"""
SELECT subscription_id, userid, email, effective_status, owned_devices,
       subscription_device_limit AS device_limit, current_period_end
FROM ({ACCOUNT_STATUS})
WHERE effective_status IN ('expired', 'payment_required', 'limit_reached')
"""

_ACTIVE_PERIODS = f"""
SELECT {_SUBSCRIBER_COLUMNS}, s.current_period_end, {_DAYS_LEFT} AS days_until_renewal
FROM {_SUBSCRIPTIONS_WITH_USERS} {_PLAN_JOIN}
WHERE lower(s.status) = 'active'
"""

RENEWALS_DUE = f"{_ACTIVE_PERIODS} AND days_until_renewal BETWEEN 0 AND 7"

EXPIRED_SUBSCRIPTIONS = f"{_ACTIVE_PERIODS} AND s.current_period_end < {NOW}"

OVERDUE_PAYMENTS = f"""
SELECT s.id AS subscription_id, s.userid, u.email, u.name, lower(s.plan_id) AS plan_id,
       lower(s.status) AS status, s.current_period_end, -{_DAYS_LEFT} AS days_overdue
FROM {_SUBSCRIPTIONS_WITH_USERS}
WHERE lower(s.status) IN ('past_due', 'unpaid')
"""

TRIAL_SUBSCRIPTIONS = f"""
SELECT s.id AS subscription_id, s.userid, u.email, lower(s.plan_id) AS plan_id, s.trial_end,
       CAST({day("s.trial_end")} - {TODAY} AS INTEGER) AS days_remaining
FROM {_SUBSCRIPTIONS_WITH_USERS}
WHERE lower(s.status) = 'trialing'
"""

RECENT_SIGNUPS = f"""
SELECT s.id AS subscription_id, s.userid, u.email, u.name, lower(s.plan_id) AS plan_id,
       lower(s.status) AS status, s.created_at
FROM {_SUBSCRIPTIONS_WITH_USERS}
WHERE s.created_at >= {NOW} - INTERVAL 30 DAYS
"""

ACCOUNTS_WITHOUT_SUBSCRIPTION = f"""
SELECT u.id AS userid, u.email, u.name, u.devicelimit, {_OWNED_DEVICE_COUNT} AS owned_devices
FROM users u
WHERE NOT u.administrator AND u.id NOT IN (SELECT userid FROM subscriptions)
"""

SUBSCRIPTION_ROSTER = f"""
SELECT u.id AS userid, s.id AS subscription_id, u.email, u.name, u.devicelimit AS account_limit,
       lower(s.plan_id) AS plan_id, lower(s.status) AS status, s.device_limit AS subscription_limit,
       s.current_period_end, {_OWNED_DEVICE_COUNT} AS owned_devices,
       if(s.provider_subscription_id IS NULL, 'No', 'Yes') AS has_provider,
       CASE WHEN s.id IS NULL THEN 'No subscription'
            WHEN {_OWNED_DEVICE_COUNT} >= s.device_limit THEN 'At limit' ELSE 'OK' END AS capacity
FROM users u LEFT JOIN subscriptions s ON s.userid = u.id
WHERE NOT u.administrator
"""

_QUOTAS = f"""(
SELECT u.id, s.device_limit, {_OWNED_DEVICE_COUNT} AS owned FROM users u LEFT JOIN {ENTITLEMENTS} s ON s.userid = u.id
)"""

CAN_ADD_DEVICE = f"""
SELECT id AS userid, coalesce(owned < device_limit, false) AS can_add,
       CASE WHEN can_add THEN printf('Can add %d more device(s)', device_limit - owned)
            WHEN device_limit IS NULL THEN 'No active subscription found'
            ELSE printf('Device limit reached (%d devices)', device_limit) END AS message,
       if(can_add, device_limit - owned, 0) AS remaining
FROM {_QUOTAS}
"""

ADMIT_NEW_DEVICES = f"""
SELECT c.id AS command_id, c.userid,
       CASE WHEN q.id IS NULL THEN 'unknown_user'
            WHEN q.device_limit IS NULL THEN 'no_subscription'
            WHEN q.owned + c.place > q.device_limit THEN 'limit_reached' ELSE 'admitted' END AS outcome,
       if(outcome = 'admitted', q.device_limit - q.owned - c.place, 0) AS remaining
FROM (SELECT *, row_number() OVER (PARTITION BY userid ORDER BY requested_at, id) AS place
      FROM admin_commands WHERE kind = 'add_device') c
LEFT JOIN {_QUOTAS} q ON q.id = c.userid
"""

QUOTA_AUDIT = f"""
SELECT s.id AS subscription_id, s.userid, u.email, {_OWNED_DEVICE_COUNT} AS owned_devices, s.device_limit,
       if({_OWNED_DEVICE_COUNT} > s.device_limit, 'OVER LIMIT', 'OK') AS quota_status
FROM {_SUBSCRIPTIONS_WITH_USERS}
WHERE lower(s.status) IN {ENTITLED_STATUSES}
"""

UPGRADE_CANDIDATES = f"""
WITH held AS (
    SELECT s.id AS subscription_id, s.userid, u.email, lower(s.plan_id) AS plan_id, s.device_limit,
           {_OWNED_DEVICE_COUNT} AS owned_devices
    FROM {_SUBSCRIPTIONS_WITH_USERS}
    WHERE lower(s.status) IN {ENTITLED_STATUSES}
)
SELECT DISTINCT ON (subscription_id) h.*, lower(p.plan_id) AS suggested_plan_id, p.price AS suggested_price
FROM held h
LEFT JOIN subscription_plans p ON p.active AND p.device_limit > greatest(h.owned_devices, h.device_limit)
WHERE h.owned_devices >= 0.8 * h.device_limit
ORDER BY subscription_id, p.price, p.id
"""
