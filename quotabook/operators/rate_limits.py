"""Evaluate the API's rate limits retrospectively against the request log."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, timestamp_micros

from quotabook.functions.columns import map_from_dict
from quotabook.functions.times import to_micros
from quotabook.operators.requests import CHECKOUT_PATH, WEBHOOK_PATH
from quotabook.scaling import scans
from quotabook.scaling.first_hit_windows import time_bucket, with_window_start
from quotabook.sources.scratch import materialize


@dataclass(frozen=True)
class RateLimitRule:
    """A rule allowing at most `limit` counted requests per client and window.

    `applies_to` and `counts` are SQL predicates on the request log. `applies_to` selects the requests
    the rule can block, and `counts` selects which of those count toward the limit.
    """

    name: str
    limit: int
    window: timedelta
    applies_to: str
    counts: str = "true"


_IS_WEBHOOK_PATH = f"startswith(url_path, '{WEBHOOK_PATH}')"

GENERAL = RateLimitRule(
    "general", 100, timedelta(minutes=15), f"NOT {_IS_WEBHOOK_PATH}"
)
CHECKOUT = RateLimitRule(
    "checkout",
    10,
    timedelta(hours=1),
    f"http_method = 'POST' AND url_path = '{CHECKOUT_PATH}'",
)
WEBHOOK = RateLimitRule(
    "webhook",
    100,
    timedelta(minutes=1),
    f"http_method = 'POST' AND {_IS_WEBHOOK_PATH}",
    counts="status_code >= 400",
)
RULES = (GENERAL, CHECKOUT, WEBHOOK)

_RATE_LIMIT_KEYS = ["rule", "client"]


def _match_rules(requests: DataFrame, rules: Sequence[RateLimitRule]) -> DataFrame:
    """Explode requests to one row per matching rule, so that all rules share one scan."""
    match_exprs = ", ".join(f"""if({rule.applies_to},
               struct('{rule.name}' AS rule, {rule.limit}L AS limit, {to_micros(rule.window)}L AS length,
                      ({rule.counts}) IS TRUE AS counted),
               NULL)""" for rule in rules)
    filtered = requests.filter(" OR ".join(f"({rule.applies_to})" for rule in rules))
    matches = filtered.selectExpr(
        "seq",
        "client",
        "ts",
        "unix_micros(ts) AS time",
        f"inline(array({match_exprs}))",
    )
    return matches.filter("rule IS NOT NULL")


def find_blocked_requests(
    requests: DataFrame, rules: Sequence[RateLimitRule] = RULES
) -> DataFrame:
    """Return the requests blocked by each rule, using windows that start at a client's first request.

    Such a window overlaps at most two clock-aligned tumbling windows, so a client can only be blocked if
    it reaches half the limit in one of them. A single aggregation therefore filters out most clients.
    """
    matches = _match_rules(requests, rules).drop("ts")
    candidate_clients = materialize(
        matches.groupBy(*_RATE_LIMIT_KEYS, "limit", time_bucket("time"))
        .agg(count_if("counted").alias("used"))
        .filter("2 * used >= limit")
        .select(_RATE_LIMIT_KEYS)
        .distinct()
    )
    candidate_requests = materialize(
        matches.join(candidate_clients, _RATE_LIMIT_KEYS, "left_semi")
    )
    windowed_requests = materialize(
        with_window_start(candidate_requests, _RATE_LIMIT_KEYS)
    )
    running_aggs = {"used": scans.total("counted")}
    return (
        scans.with_preceding(
            windowed_requests,
            [*_RATE_LIMIT_KEYS, "window_start"],
            ["time", "seq"],
            running_aggs,
        )
        .filter("coalesce(used, 0) >= limit")
        .selectExpr(
            "rule", "seq", "client", "timestamp_micros(window_start) AS window_start"
        )
    )


def count_requests_per_window(
    requests: DataFrame, rules: Sequence[RateLimitRule] = RULES
) -> DataFrame:
    """Return the number of counted `requests` per rule, client and clock-aligned tumbling window."""
    window_start = timestamp_micros(time_bucket("time") * col("length")).alias(
        "window_start"
    )
    return (
        _match_rules(requests, rules)
        .filter("counted")
        .groupBy(*_RATE_LIMIT_KEYS, window_start)
        .agg(count("*").alias("requests"))
    )


def find_quota_breaches(
    counts: DataFrame, rules: Sequence[RateLimitRule] = RULES
) -> DataFrame:
    """Filter `count_requests_per_window` output to windows over their rule's limit, and add the `excess`."""
    limit = map_from_dict({rule.name: lit(rule.limit) for rule in rules})[col("rule")]
    return counts.withColumn("excess", col("requests") - limit).filter("excess > 0")


def quota_breaches(
    requests: DataFrame, rules: Sequence[RateLimitRule] = RULES
) -> DataFrame:
    """Return the clock-aligned tumbling windows in which a client exceeded a rule's limit."""
    return find_quota_breaches(count_requests_per_window(requests, rules), rules)
