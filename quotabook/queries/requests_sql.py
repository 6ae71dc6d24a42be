"""API request log queries in DuckDB SQL."""

from quotabook.queries.common_sql import (
    day,
    json_object,
    json_sorted_keys,
    json_string,
    json_text,
    count_where,
)
from quotabook.queries.webhooks_sql import WITH_EVENTS

_VALIDATED_REQUESTS = f"""(
SELECT seq, ts, replace(url_path, '/billing/', '') AS kind, {json_object("body")} AS fields,
       {json_string("fields", "planId")} AS plan_name, {json_string("fields", "email")} AS email,
       CASE WHEN fields IS NULL THEN ['body']
            WHEN kind = 'portal' THEN if({json_string("fields", "customerId")} <> '', [], ['customerId'])
            ELSE if(regexp_full_match(email, '[A-Za-z0-9._%+-]+@([A-Za-z0-9-]+[.])+[A-Za-z]{{2,}}'), [], ['email'])
              || if(json_type(fields, '$.metadata') <> 'OBJECT', ['metadata'], [])
              || if(plan_name IN (SELECT plan_id FROM subscription_plans), [], ['planId']) END AS errors
FROM api_requests
WHERE http_method = 'POST' AND url_path IN ('/billing/checkout', '/billing/portal')
)"""

_RULE_MATCHES = """(
SELECT seq, client, epoch_us(ts) AS micros, 'general' AS rule, 100 AS quota, 900000000 AS span, true AS counted
FROM api_requests WHERE NOT url_path ^@ '/webhooks/'
UNION ALL
SELECT seq, client, epoch_us(ts), 'checkout', 10, 3600000000, true
FROM api_requests WHERE http_method = 'POST' AND url_path = '/billing/checkout'
UNION ALL
SELECT seq, client, epoch_us(ts), 'webhook', 100, 60000000, status_code >= 400
FROM api_requests WHERE http_method = 'POST' AND url_path ^@ '/webhooks/'
)"""

_REQUESTED_PATHS = "(SELECT url_path FROM api_requests WHERE http_method = 'GET')"

VALIDATE_REQUESTS = f"SELECT seq, kind, errors FROM {_VALIDATED_REQUESTS}"

RATE_LIMIT_REPLAY = f"""
WITH hits AS {_RULE_MATCHES}, windows AS (
    SELECT rule, client, unnest(list_reduce(
               list([micros] ORDER BY micros),
               lambda starts, hit: if(hit[1] >= starts[-1] + span, starts || hit, starts)
           )) AS opened
    FROM hits
    GROUP BY rule, client, span
)
SELECT h.rule, seq, h.client, make_timestamptz(opened) AS window_start
FROM hits h ASOF JOIN windows w ON w.rule = h.rule AND w.client = h.client AND micros >= opened
QUALIFY {count_where("counted")} OVER (
    PARTITION BY h.rule, h.client, opened ORDER BY micros, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
) >= quota
"""

REQUEST_QUOTA_BREACHES = f"""
SELECT rule, client, make_timestamptz(micros // span * span) AS window_start, count(*) AS requests,
       requests - quota AS excess
FROM {_RULE_MATCHES}
WHERE counted
GROUP BY 1, 2, 3, quota
HAVING requests > quota
"""

CHECKOUT_INTAKE = f"""
WITH judged AS (
    SELECT seq, lower(email) AS email, p.*, coalesce(json_keys(fields, '$.metadata'), []) AS caller_keys,
           ['planId', 'deviceLimit', 'userEmail'] AS plan_keys,
           CASE WHEN seq IN (SELECT seq FROM ({RATE_LIMIT_REPLAY}) WHERE rule = 'checkout') THEN 'rate_limited'
                WHEN len(errors) > 0 THEN 'invalid'
                WHEN coalesce(provider_price_id, '') = '' THEN 'no_price' ELSE 'accepted' END AS outcome
    FROM {_VALIDATED_REQUESTS} LEFT JOIN subscription_plans p ON plan_id = plan_name
    WHERE kind = 'checkout'
)
SELECT seq, outcome, email, plan_id, price, provider_price_id, device_limit,
       list_sort([key FOR key IN list_distinct(plan_keys || caller_keys) IF key <> 'temporaryPassword'])
           AS session_keys,
       list_has_any(caller_keys, plan_keys) AS overrides_plan
FROM judged WHERE outcome = 'accepted'
UNION ALL BY NAME
SELECT seq, outcome FROM judged WHERE outcome <> 'accepted'
"""

CHECKOUT_CONVERSION = f"""{WITH_EVENTS}, prospects AS (
    SELECT lower(email) AS email, plan_name AS plan_id, min(ts) AS asked_at, count(*) AS asks
    FROM {_VALIDATED_REQUESTS}
    WHERE kind = 'checkout' AND len(errors) = 0
    GROUP BY 1, 2
), followed AS (
    SELECT *, EXISTS (
        FROM accepted a
        WHERE event_type = 'checkout.session.completed' AND lower(a.email) = p.email
          AND {json_text("document", "data.object.metadata.planId")} = p.plan_id
          AND received_at BETWEEN asked_at AND asked_at + INTERVAL 24 HOURS
    ) AS bought
    FROM prospects p
)
SELECT {day("asked_at")} AS day, plan_id, count(*) AS prospects, CAST(sum(asks) AS BIGINT) AS requests,
       {count_where("bought")} AS converted, converted / count(*) AS conversion_rate
FROM followed
GROUP BY 1, 2
"""

PLAN_LOOKUPS = """
SELECT seq, requested, p.id IS NOT NULL AS valid, lower(plan_id) AS plan_id, name AS plan_name, price,
       device_limit, features, provider_price_id
FROM (SELECT seq, string_split(url_path, '/')[-1] AS requested
      FROM api_requests
      WHERE http_method = 'GET' AND regexp_full_match(url_path, '/billing/plans/[^/]+'))
LEFT JOIN subscription_plans p ON lower(plan_id) = lower(requested)
"""

SESSION_SUMMARIES = f"""
SELECT *, {json_sorted_keys("metadata")} AS metadata_keys
FROM (SELECT id AS session_id, status, customer_email, customer AS customer_id,
             subscription AS provider_subscription_id,
             CASE WHEN {json_object("metadata")} IS NOT NULL
                  THEN CAST(json_merge_patch({json_object("metadata")}, '{{"temporaryPassword":null}}') AS VARCHAR)
             END AS metadata
      FROM provider_objects
      WHERE object_type = 'checkout.session' AND '/billing/session/' || id IN {_REQUESTED_PATHS})
"""

PROVIDER_SUBSCRIPTION_SUMMARIES = f"""
SELECT id AS provider_subscription_id, status, to_timestamp(nullif(current_period_end, 0)) AS current_period_end,
       cancel_at_period_end, metadata
FROM provider_objects
WHERE object_type = 'subscription' AND '/billing/subscription/' || id IN {_REQUESTED_PATHS}
"""
