"""Admin command and maintenance queries in DuckDB SQL."""

from quotabook.queries.common_sql import (
    ENTITLED_STATUSES,
    ENTITLEMENTS,
    NOW,
    json_sorted_keys,
    first_row_per_user,
)

_KNOWN_USER = "userid IN (SELECT id FROM users)"

UPSERT_SUBSCRIPTIONS = f"""
WITH last_commands AS (
    SELECT *, count(*) OVER (PARTITION BY userid) AS commands
    FROM admin_commands
    WHERE kind = 'upsert_subscription' AND {_KNOWN_USER} AND status IS NOT NULL AND device_limit IS NOT NULL
      AND lower(plan_id) IN (SELECT lower(plan_id) FROM subscription_plans)
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY requested_at DESC, id DESC) = 1
), written AS (
    SELECT s.id, c.userid, c.plan_id, c.status, c.device_limit, c.provider_customer_id,
           c.provider_subscription_id, if(s.id IS NULL, {NOW}, s.start_date) AS start_date,
           c.current_period_start, c.current_period_end, c.trial_start, c.trial_end,
           if(s.id IS NULL AND commands = 1, NULL, c.canceled_at) AS canceled_at, s.ended_at,
           coalesce(c.cancel_at_period_end, false) AS cancel_at_period_end, {NOW} AS updated_at
    FROM last_commands c LEFT JOIN {first_row_per_user()} s ON s.userid = c.userid
)
SELECT coalesce(CAST(id AS VARCHAR), 'new:' || userid) AS subscription_key, userid, lower(plan_id) AS plan_id,
       lower(status) AS status, device_limit, provider_customer_id, provider_subscription_id,
       provider_payment_method_id, start_date, current_period_start, current_period_end, trial_start,
       trial_end, canceled_at, ended_at, cancel_at_period_end, updated_at
FROM (FROM subscriptions ANTI JOIN written USING (id) UNION ALL BY NAME FROM written)
"""

DERIVE_HISTORY = f"""
WITH compared AS (
    SELECT a.*, lower(b.status) AS old_status, lower(b.plan_id) AS old_plan
    FROM ({UPSERT_SUBSCRIPTIONS}) a LEFT JOIN subscriptions b ON CAST(b.id AS VARCHAR) = a.subscription_key
), entries AS (
    SELECT *, 'subscription_created' AS event_type, NULL AS old_value,
           'Subscription created: ' || plan_id AS description
    FROM compared WHERE old_status IS NULL
    UNION ALL
    SELECT *, 'status_changed', old_status, printf('Status changed from %s to %s', old_status, status)
    FROM compared WHERE old_status <> status
    UNION ALL
    SELECT *, 'plan_changed', old_plan, printf('Plan changed from %s to %s', old_plan, plan_id)
    FROM compared WHERE old_plan <> plan_id
)
SELECT subscription_key, event_type, userid, plan_id, status, old_value, description, {NOW} AS created_at
FROM entries
"""

CREATE_SUBSCRIPTIONS = f"""
WITH judged AS (
    SELECT c.id AS command_id, userid, lower(c.plan_id) AS plan_id,
           CASE WHEN ({_KNOWN_USER}) IS NOT TRUE THEN 'unknown_user'
                WHEN p.id IS NULL THEN 'unknown_plan' ELSE 'created' END AS outcome,
           p.device_limit
    FROM admin_commands c LEFT JOIN subscription_plans p ON lower(p.plan_id) = lower(c.plan_id)
    WHERE kind = 'create_subscription'
)
SELECT *, 'active' AS status, {NOW} AS start_date,
       count(*) OVER (PARTITION BY userid) + (SELECT count(*) FROM subscriptions s WHERE s.userid = j.userid)
           AS user_subscriptions
FROM judged j WHERE outcome = 'created'
UNION ALL BY NAME
SELECT * EXCLUDE (device_limit) FROM judged WHERE outcome <> 'created'
"""

APPLY_SUBSCRIPTION_COMMANDS = f"""
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT c.userid, kind, lower(p.plan_id) AS new_plan, p.device_limit AS new_limit,
           row_number() OVER (PARTITION BY c.userid ORDER BY requested_at, c.id) AS place
    FROM admin_commands c LEFT JOIN subscription_plans p ON lower(p.plan_id) = lower(c.plan_id)
    WHERE kind IN ('change_plan', 'cancel', 'undo_cancel', 'reactivate', 'end_subscription')
), states AS (
    SELECT id, userid, lower(plan_id) AS plan_id, lower(status) AS status, device_limit, cancel_at_period_end,
           canceled_at, ended_at, updated_at, 0 AS done
    FROM subscriptions
    UNION ALL
    SELECT id, userid, if(effect = 'change_plan', new_plan, plan_id),
           if(effect = 'end_subscription', 'canceled', status), if(effect = 'change_plan', new_limit, device_limit),
           if(effect IN ('cancel', 'undo_cancel', 'reactivate'), effect = 'cancel', cancel_at_period_end),
           CASE effect WHEN 'cancel' THEN {NOW} WHEN 'reactivate' THEN NULL ELSE canceled_at END,
           if(effect = 'end_subscription', {NOW}, ended_at), if(effect IS NULL, updated_at, {NOW}), done + 1
    FROM (SELECT s.*, new_plan, new_limit,
                 if(CASE kind WHEN 'change_plan' THEN status = 'active' AND new_plan IS NOT NULL
                              WHEN 'reactivate' THEN status = 'active' AND cancel_at_period_end
                              WHEN 'end_subscription' THEN status <> 'canceled'
                              ELSE status IN {ENTITLED_STATUSES} END, kind, NULL) AS effect
          FROM states s JOIN queue q ON q.userid = s.userid AND place = done + 1)
)
SELECT * EXCLUDE (done) FROM states QUALIFY done = max(done) OVER (PARTITION BY id)
"""


def _build_sync_query(sync_condition: str) -> str:
    return f"""
    SELECT id AS userid, new_limit AS devicelimit, new_expiry AS expirationtime,
           new_limit IS DISTINCT FROM devicelimit OR new_expiry IS DISTINCT FROM expirationtime AS changed
    FROM (SELECT u.*, if({sync_condition}, coalesce(s.device_limit, -1), devicelimit) AS new_limit,
                 if({sync_condition}, s.current_period_end, expirationtime) AS new_expiry
          FROM users u LEFT JOIN {ENTITLEMENTS} s ON s.userid = u.id)
    """


SYNC_ENTITLEMENTS = _build_sync_query(
    "u.id IN (SELECT userid FROM admin_commands WHERE kind = 'sync_user')"
)

BULK_SYNC = _build_sync_query("s.id IS NOT NULL")

APPEND_HISTORY = f"""
WITH judged AS (
    SELECT c.id AS command_id, c.userid, c.event_type,
           CASE WHEN c.event_type IS NULL OR (c.{_KNOWN_USER}) IS NOT TRUE THEN 'rejected'
                WHEN s.id IS NOT NULL THEN 'appended'
                WHEN c.subscription_id IS NULL THEN 'skipped' ELSE 'rejected' END AS outcome,
           s.id AS subscription_id, lower(s.plan_id) AS plan_id, lower(s.status) AS status, c.description,
           c.details AS metadata, {NOW} AS created_at
    FROM admin_commands c
    LEFT JOIN {first_row_per_user()} lowest ON lowest.userid = c.userid
    LEFT JOIN subscriptions s ON s.id = coalesce(c.subscription_id, lowest.id)
    WHERE kind = 'add_history'
)
FROM judged WHERE outcome = 'appended'
UNION ALL BY NAME
SELECT command_id, userid, event_type, outcome FROM judged WHERE outcome <> 'appended'
"""

APPLY_OWNERSHIP_CHANGES = f"""
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT deviceid, if(kind = 'assign_owner', userid, NULL) AS new_owner,
           row_number() OVER (PARTITION BY deviceid ORDER BY requested_at, id) AS place
    FROM admin_commands
    WHERE kind = 'remove_owner' OR kind = 'assign_owner' AND {_KNOWN_USER} AND deviceid IN (SELECT id FROM devices)
), states AS (
    SELECT *, 0 AS done FROM device_ownership FULL JOIN (SELECT DISTINCT deviceid FROM queue) USING (deviceid)
    UNION ALL
    SELECT s.deviceid, new_owner, if(ownerid IS NULL, {NOW}, created_at), ownerid,
           if(ownerid IS NULL, NULL, {NOW}), done + 1
    FROM states s JOIN queue q ON q.deviceid = s.deviceid AND place = done + 1
)
SELECT * EXCLUDE (done) FROM states QUALIFY done = max(done) OVER (PARTITION BY deviceid) AND ownerid IS NOT NULL
"""


def _build_affected_rows_query(
    table: str, id_column: str, delete_condition: str, set_null_condition: str = "false"
) -> str:
    return f"""
    SELECT '{table}' AS table_name, {id_column} AS row_id, if({delete_condition}, 'deleted', 'cleared') AS effect
    FROM {table} WHERE {delete_condition} OR {set_null_condition}
    """


CASCADE_DELETE = f"""
WITH gone_users AS (
    SELECT id FROM users WHERE id IN (SELECT userid FROM admin_commands WHERE kind = 'delete_user')
), gone_devices AS (
    SELECT id FROM devices WHERE id IN (SELECT deviceid FROM admin_commands WHERE kind = 'delete_device')
), gone_subscriptions AS (
    SELECT id FROM subscriptions
    WHERE id IN (SELECT subscription_id FROM admin_commands WHERE kind = 'delete_subscription')
       OR userid IN (FROM gone_users)
)
{_build_affected_rows_query("users", "id", "id IN (FROM gone_users)")}
UNION ALL {_build_affected_rows_query("devices", "id", "id IN (FROM gone_devices)")}
UNION ALL {_build_affected_rows_query("subscriptions", "id", "id IN (FROM gone_subscriptions)")}
UNION ALL {_build_affected_rows_query("event_log", "id", "false", "userid IN (FROM gone_users)")}
UNION ALL {_build_affected_rows_query("subscription_history", "id", "userid IN (FROM gone_users)",
                     "subscription_id IN (FROM gone_subscriptions)")}
UNION ALL {_build_affected_rows_query("device_ownership", "deviceid",
                     "ownerid IN (FROM gone_users) OR deviceid IN (FROM gone_devices)",
                     "transferred_from IN (FROM gone_users)")}
"""

EXPIRE_PAST_DUE = f"""
SELECT id, userid, if(expired, 'canceled', lower(status)) AS status, if(expired, {NOW}, ended_at) AS ended_at,
       if(expired, {NOW}, updated_at) AS updated_at, expired
FROM (SELECT *, (lower(status) = 'past_due' AND current_period_end < {NOW} - INTERVAL 30 DAYS) IS TRUE AS expired
      FROM subscriptions)
"""

MONTHLY_CLEANUP = f"""
SELECT 'event_log' AS table_name, id, created_at
FROM event_log WHERE created_at < {NOW} - INTERVAL 90 DAYS AND processed AND error_message IS NULL
UNION ALL
SELECT 'subscription_history', id, created_at
FROM subscription_history WHERE created_at < {NOW} - INTERVAL 2 YEARS
"""

COMMAND_HISTORY = f"""
WITH edits AS (
    SELECT id, userid, kind, requested_at, if(kind = 'change_plan', lower(plan_id), NULL) AS new_plan,
           coalesce(bool_or(kind = 'end_subscription') OVER earlier, false) AS ended
    FROM admin_commands
    WHERE kind IN ('cancel', 'undo_cancel', 'end_subscription')
       OR kind = 'change_plan' AND lower(plan_id) IN (SELECT lower(plan_id) FROM subscription_plans)
    WINDOW earlier AS (PARTITION BY userid ORDER BY requested_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), chosen AS (
    SELECT *, last_value(if(ended, NULL, new_plan) IGNORE NULLS) OVER (
                  PARTITION BY userid ORDER BY requested_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
              ) AS previous_plan
    FROM edits
), moves AS (
    SELECT c.id AS command_id, s.id AS subscription_id, userid, kind,
           s.id = min(s.id) OVER (PARTITION BY userid) AS is_primary,
           if(ended, 'canceled', lower(s.status)) AS old_status,
           coalesce(if(lower(s.status) = 'active', previous_plan, NULL), lower(s.plan_id)) AS old_plan,
           if(kind = 'end_subscription', 'canceled', old_status) AS next_status,
           coalesce(if(old_status = 'active', new_plan, NULL), old_plan) AS next_plan
    FROM chosen c JOIN subscriptions s USING (userid)
), entries AS (
    SELECT *, 'plan_changed' AS event_type, old_plan AS old_value,
           'Plan changed from ' || old_plan || ' to ' || next_plan AS description
    FROM moves WHERE old_plan <> next_plan
    UNION ALL
    SELECT *, 'status_changed', old_status, 'Status changed from ' || old_status || ' to canceled'
    FROM moves WHERE old_status <> next_status
    UNION ALL
    SELECT *, if(kind = 'end_subscription', 'subscription_ended', 'subscription_canceled'), NULL,
           CASE kind WHEN 'cancel' THEN 'Subscription will cancel at period end'
                     WHEN 'undo_cancel' THEN 'Subscription cancellation undone' ELSE 'Subscription ended' END
    FROM moves WHERE is_primary AND kind <> 'change_plan'
)
SELECT command_id, subscription_id, event_type, userid, next_plan AS plan_id, next_status AS status, old_value,
       description, {NOW} AS created_at
FROM entries
"""

IMPORT_PROVIDER_AND_COMMANDS = f"""
SELECT 'provider_objects' AS table_name, object_type AS kind, count(*) AS rows_read, count(*) AS rows_stored,
       count(*) FILTER (
           WHERE object_type = 'checkout.session' AND list_contains({json_sorted_keys("metadata")}, 'temporaryPassword')
       ) AS passwords_removed
FROM provider_objects GROUP BY object_type
UNION ALL
SELECT 'admin_commands', kind, count(*), count(*), 0 FROM admin_commands GROUP BY kind
"""
