"""Migration and audit queries in DuckDB SQL."""

import json

from quotabook.queries.common import SAMPLE_TIME
from quotabook.queries.common_sql import (
    ENTITLED_STATUSES,
    NOW,
    json_object,
    json_sorted_keys,
    json_text,
    first_row_per_user,
    metric_rows,
    count_owned_devices,
)
from quotabook.vocabulary import BILLING_KEYS

_ATTRIBUTES = json_object("attributes")
_BILLING_ATTRIBUTES = {
    column: json_text(_ATTRIBUTES, key) for column, key in BILLING_KEYS.items()
}
_PROVIDER_SUBSCRIPTION_ID = _BILLING_ATTRIBUTES["provider_subscription_id"]
_HAS_NO_SUBSCRIPTION = "id NOT IN (SELECT userid FROM subscriptions)"
_NEEDS_LIMIT_BACKFILL = (
    f"NOT administrator AND devicelimit > 0 AND {_HAS_NO_SUBSCRIPTION}"
)
_TIER = """CASE WHEN devicelimit > 80 THEN 'advance' WHEN devicelimit > 30 THEN 'moderate'
                WHEN devicelimit > 5 THEN 'basic' ELSE 'test' END"""
_NEXT_YEAR = f"{NOW} + INTERVAL 1 YEAR"

EXTRACT_ATTRIBUTES = f"""
SELECT id AS userid, {_ATTRIBUTES} IS NOT NULL AS is_object,
       {_BILLING_ATTRIBUTES["provider_customer_id"]} AS provider_customer_id, {_PROVIDER_SUBSCRIPTION_ID} AS provider_subscription_id,
       {_BILLING_ATTRIBUTES["provider_payment_method_id"]} AS provider_payment_method_id, {_BILLING_ATTRIBUTES["plan_id"]} AS plan_id,
       {_BILLING_ATTRIBUTES["status"]} AS status, {_BILLING_ATTRIBUTES["cancel_flag"]} AS cancel_flag, {_BILLING_ATTRIBUTES["raw_date"]} AS raw_date,
       CAST(strlen(raw_date) AS INTEGER) AS date_length,
       string_split(replace(replace(raw_date, 'T', ' '), 'Z', ''), '.')[1] AS cleaned_date,
       CASE WHEN strftime(try_strptime(cleaned_date, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = cleaned_date
            THEN TRY_CAST(cleaned_date || '+00' AS TIMESTAMPTZ) END AS start_date
FROM users
WHERE attributes IS NOT NULL
"""

BACKFILL_FROM_ATTRIBUTES = f"""
WITH judged AS (
    SELECT userid,
           CASE WHEN p.id IS NULL THEN 'unknown_plan'
                WHEN raw_date IS NOT NULL AND start_date IS NULL THEN 'bad_date'
                WHEN provider_subscription_id IN (SELECT provider_subscription_id FROM subscriptions)
                  OR userid > min(userid) OVER (PARTITION BY provider_subscription_id) THEN 'duplicate_id'
                ELSE 'inserted' END AS outcome,
           lower(p.plan_id) AS plan_id, lower(coalesce(status, 'active')) AS status,
           CASE WHEN a.plan_id IS NOT NULL THEN p.device_limit WHEN devicelimit > 0 THEN devicelimit
                ELSE 30 END AS device_limit,
           provider_customer_id, provider_subscription_id, provider_payment_method_id,
           coalesce(start_date, {NOW}) AS start_date, expirationtime AS current_period_end,
           coalesce(cancel_flag IN ('true', '1'), false) AS cancel_at_period_end
    FROM ({EXTRACT_ATTRIBUTES}) a
    JOIN users u ON u.id = userid
    LEFT JOIN subscription_plans p ON lower(p.plan_id) = lower(coalesce(a.plan_id, 'basic'))
    WHERE provider_subscription_id <> '' AND u.{_HAS_NO_SUBSCRIPTION}
)
FROM judged WHERE outcome = 'inserted'
UNION ALL BY NAME
SELECT userid, outcome FROM judged WHERE outcome <> 'inserted'
"""

BACKFILL_FROM_LIMITS = f"""
SELECT id AS userid, {_TIER} AS plan_id, 'active' AS status, devicelimit AS device_limit, {NOW} AS start_date,
       coalesce(expirationtime, {_NEXT_YEAR}) AS current_period_end
FROM users
WHERE {_NEEDS_LIMIT_BACKFILL} AND coalesce({_PROVIDER_SUBSCRIPTION_ID}, '') = ''
"""

INFER_OWNERS = f"""
SELECT deviceid, min(userid) AS ownerid, {NOW} AS created_at
FROM device_access ANTI JOIN device_ownership USING (deviceid)
WHERE userid IN (SELECT id FROM users) AND deviceid IN (SELECT id FROM devices)
GROUP BY deviceid
"""

BACKFILL_HISTORY = f"""
SELECT id AS subscription_id, userid, lower(plan_id) AS plan_id, lower(status) AS status,
       'migrated' AS event_type,
       if(provider_subscription_id IS NULL, 'Subscription created from devicelimit (no Stripe data)',
          'Subscription migrated from user attributes (Stripe data)') AS description,
       CAST(to_json(struct_pack(
           plan_id := lower(plan_id), status := lower(status), device_limit := device_limit,
           has_stripe_data := provider_subscription_id IS NOT NULL,
           migration_date := '{SAMPLE_TIME:%Y-%m-%d %H:%M:%S}'
       )) AS VARCHAR) AS metadata,
       {NOW} AS created_at
FROM subscriptions s
ANTI JOIN (FROM subscription_history WHERE event_type = 'migrated') h ON h.subscription_id = s.id
"""

STRIP_ATTRIBUTES = f"""
SELECT *, {json_sorted_keys("attributes")} AS attribute_keys
FROM (SELECT id AS userid, coalesce({_BILLING_ATTRIBUTES["provider_customer_id"]}, {_PROVIDER_SUBSCRIPTION_ID}) IS NOT NULL AS stripped,
             if(stripped,
                CAST(json_merge_patch({_ATTRIBUTES}, '{json.dumps(dict.fromkeys(BILLING_KEYS.values()))}')
                     AS VARCHAR),
                attributes) AS attributes
      FROM users)
"""

MIGRATION_DRY_RUN = metric_rows(
    {
        "users": "users WHERE NOT administrator",
        "users_with_limit": "users WHERE NOT administrator AND devicelimit > 0",
        "users_with_provider_key": f"users WHERE NOT administrator AND {_PROVIDER_SUBSCRIPTION_ID} IS NOT NULL",
        "devices": "devices",
        "owned_devices": "device_ownership",
        "subscriptions": "subscriptions",
        "attribute_candidates": f"({BACKFILL_FROM_ATTRIBUTES})",
        "limit_candidates": f"({BACKFILL_FROM_LIMITS})",
    }
)


def _build_count_sources(
    subscriptions: str, ownership: str, history: str
) -> dict[str, str]:
    return {
        "users": "users WHERE NOT administrator",
        "subscriptions": subscriptions,
        "entitled": f"{subscriptions} WHERE lower(status) IN {ENTITLED_STATUSES}",
        "with_provider_id": f"{subscriptions} WHERE provider_subscription_id IS NOT NULL",
        "without_provider_id": f"{subscriptions} WHERE provider_subscription_id IS NULL",
        "owned_devices": ownership,
        "history_entries": history,
    }


MIGRATION_SUMMARY = metric_rows(
    _build_count_sources("subscriptions", "device_ownership", "subscription_history")
)

_MIGRATED_ENTITLEMENTS = first_row_per_user(
    f"lower(status) IN {ENTITLED_STATUSES}", "migrated"
)

_WITH_MIGRATED = f"""
migrated AS (FROM subscriptions UNION ALL BY NAME FROM opened),
noted AS (SELECT userid FROM ({BACKFILL_HISTORY}) UNION ALL SELECT userid FROM opened)
"""

_STEP_COUNTS = {
    "from_attributes": "from_attributes WHERE outcome = 'inserted'",
    "rejected": "from_attributes WHERE outcome <> 'inserted'",
    "from_limits": "from_limits",
    "owners_inferred": "inferred",
    "history_added": "noted",
    "users_changed": f"""users u JOIN {_MIGRATED_ENTITLEMENTS} s ON s.userid = u.id
        WHERE devicelimit IS DISTINCT FROM device_limit OR expirationtime IS DISTINCT FROM current_period_end""",
    **_build_count_sources(
        "migrated",
        "(FROM device_ownership UNION ALL BY NAME FROM inferred)",
        "(FROM subscription_history UNION ALL BY NAME FROM noted)",
    ),
}

LEGACY_MIGRATION = f"""
WITH from_attributes AS ({BACKFILL_FROM_ATTRIBUTES}),
from_limits AS ({BACKFILL_FROM_LIMITS}),
inferred AS ({INFER_OWNERS}),
opened AS (FROM from_attributes WHERE outcome = 'inserted' UNION ALL BY NAME FROM from_limits),
{_WITH_MIGRATED}
{metric_rows(_STEP_COUNTS)}
"""

QUICK_MIGRATION = f"""
WITH opened AS (
    SELECT id AS userid, {_TIER} AS plan_id, 'active' AS status, {_NEXT_YEAR} AS current_period_end
    FROM users WHERE {_NEEDS_LIMIT_BACKFILL}
), {_WITH_MIGRATED}
SELECT u.id AS userid, o.plan_id AS new_plan_id, devicelimit,
       if(s.userid IS NULL, expirationtime, s.current_period_end) AS expirationtime,
       (SELECT count(*) FROM noted n WHERE n.userid = u.id) AS entries_added
FROM users u
LEFT JOIN opened o ON o.userid = u.id
LEFT JOIN {_MIGRATED_ENTITLEMENTS} s ON s.userid = u.id
"""

UNMIGRATED_ACCOUNTS = f"""
SELECT id AS userid, email, name, {_PROVIDER_SUBSCRIPTION_ID} AS provider_subscription_id
FROM users
WHERE provider_subscription_id IS NOT NULL AND {_HAS_NO_SUBSCRIPTION}
"""

_ISSUE_COLUMNS = f"u.id AS userid, s.id AS subscription_id, email, device_limit, {count_owned_devices('u.id')} AS owned_devices"

MIGRATION_ISSUES = f"""
SELECT {_ISSUE_COLUMNS}, 'Over limit' AS issue, 'Over limit' AS issue_compat
FROM users u JOIN subscriptions s ON s.userid = u.id
WHERE lower(status) IN {ENTITLED_STATUSES} AND {count_owned_devices("u.id")} > device_limit
UNION ALL
SELECT {_ISSUE_COLUMNS}, if(s.id IS NULL, 'No subscription found', 'Inactive: ' || lower(status)), 'No subscription found'
FROM users u LEFT JOIN {first_row_per_user()} s ON s.userid = u.id
WHERE u.id NOT IN (SELECT userid FROM subscriptions WHERE lower(status) IN {ENTITLED_STATUSES})
"""

SYNC_DRIFT = f"""
SELECT s.id AS subscription_id, userid, email, devicelimit AS account_limit, device_limit AS subscription_limit,
       expirationtime AS account_expiry, current_period_end AS subscription_expiry,
       CASE WHEN account_limit IS DISTINCT FROM subscription_limit THEN 'MISMATCH: device limit'
            WHEN account_expiry IS DISTINCT FROM subscription_expiry THEN 'MISMATCH: expiry date'
            ELSE 'SYNCED' END AS sync_status,
       CASE WHEN account_limit <> subscription_limit THEN 'MISMATCH: device limit'
            WHEN account_expiry <> subscription_expiry THEN 'MISMATCH: expiry date'
            ELSE 'SYNCED' END AS sync_status_compat
FROM subscriptions s JOIN users u ON u.id = userid
WHERE lower(status) IN {ENTITLED_STATUSES}
"""

_FOREIGN_KEYS = {
    "subscriptions.userid": "users",
    "subscription_history.userid": "users",
    "subscription_history.subscription_id": "subscriptions",
    "event_log.userid": "users",
    "device_ownership.ownerid": "users",
    "device_ownership.transferred_from": "users",
    "device_ownership.deviceid": "devices",
}
_MAX_LENGTHS = {
    "subscription_plans.plan_id": 50,
    "subscription_plans.name": 100,
    "subscription_plans.description": 500,
    "subscription_plans.currency": 3,
    "subscription_plans.provider_price_id": 100,
    "subscriptions.plan_id": 50,
    "subscriptions.status": 50,
    "subscriptions.provider_customer_id": 100,
    "subscriptions.provider_subscription_id": 100,
    "subscriptions.provider_payment_method_id": 100,
    "subscription_history.plan_id": 50,
    "subscription_history.status": 50,
    "subscription_history.event_type": 50,
    "event_log.provider_event_id": 100,
    "event_log.event_type": 100,
    "event_log.provider_customer_id": 100,
    "event_log.provider_subscription_id": 100,
}


def _build_violations_query(qualified_column: str, rule: str, condition: str) -> str:
    table, column = qualified_column.split(".")
    id_column = "deviceid" if table == "device_ownership" else "id"
    return f"""SELECT '{table}' AS table_name, {id_column} AS row_id, '{column}' AS column_name, '{rule}' AS rule
               FROM {table} WHERE {column} IS NOT NULL AND {condition}"""


CHECK_CONSTRAINTS = "\nUNION ALL ".join(
    [
        *(
            _build_violations_query(
                key, "foreign_key", f"{key} NOT IN (SELECT id FROM {parent_table})"
            )
            for key, parent_table in _FOREIGN_KEYS.items()
        ),
        *(
            _build_violations_query(
                column, "length", f"length({column}) > {max_length}"
            )
            for column, max_length in _MAX_LENGTHS.items()
        ),
        _build_violations_query(
            "subscriptions.plan_id",
            "foreign_key",
            "lower(plan_id) NOT IN (SELECT lower(plan_id) FROM subscription_plans)",
        ),
        _build_violations_query(
            "subscriptions.provider_subscription_id",
            "unique",
            """provider_subscription_id IN (
                   SELECT provider_subscription_id FROM subscriptions GROUP BY 1 HAVING count(*) > 1)""",
        ),
    ]
)

PROVIDER_RECONCILIATION = """
SELECT coalesce(s.provider_subscription_id, o.id) AS provider_subscription_id, s.id AS subscription_id,
       lower(s.status) AS stored_status, lower(o.status) AS provider_status,
       CASE WHEN o.id IS NULL THEN 'missing_at_provider'
            WHEN s.id IS NULL THEN 'missing_locally'
            WHEN stored_status IS DISTINCT FROM provider_status THEN 'status_differs'
            WHEN p.provider_price_id IS DISTINCT FROM o.items.data[1].price.id THEN 'plan_differs'
            WHEN s.current_period_end IS DISTINCT FROM to_timestamp(nullif(o.current_period_end, 0))
            THEN 'period_differs'
            WHEN coalesce(s.cancel_at_period_end, false) <> coalesce(o.cancel_at_period_end, false)
            THEN 'flag_differs'
            ELSE 'in_sync' END AS finding
FROM (FROM subscriptions WHERE provider_subscription_id <> '') s
FULL JOIN (FROM provider_objects WHERE object_type = 'subscription') o ON o.id = s.provider_subscription_id
LEFT JOIN subscription_plans p ON lower(p.plan_id) = lower(s.plan_id)
"""
