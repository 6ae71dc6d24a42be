"""API request log queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quotabook.functions import json_text
from quotabook.operators import provider, rate_limits, requests, traffic
from quotabook.plans import checkout
from quotabook.queries.common import (
    SAMPLE_SECRET,
    accepted_deliveries,
    create_output_store,
)
from quotabook.sources.outputs import CHECKOUT_INTENTS, REFUSED_CHECKOUTS
from quotabook.sources.schemas import PROVIDER_OBJECTS, REQUESTS
from quotabook.sources.store import Store


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation errors for each checkout and portal request."""
    store = Store(spark, folder)
    return requests.validate_requests(store.read(REQUESTS), store.plans).select(
        "seq", "kind", "errors"
    )


def checkout_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each checkout request, with plan and pricing details for accepted requests."""
    store = Store(spark, folder)
    output_store = create_output_store(spark)
    (request_log_path,) = store.folders(REQUESTS)
    checkout.checkout_intake(request_log_path, output_store, store.plans)
    intents_df = output_store.read(CHECKOUT_INTENTS).select(
        "seq",
        lit("accepted").alias("outcome"),
        "email",
        "plan_id",
        "price",
        "provider_price_id",
        "device_limit",
        json_text.sorted_keys("session_metadata").alias("session_keys"),
        "overrides_plan",
    )
    return intents_df.unionByName(
        output_store.read(REFUSED_CHECKOUTS).select("seq", "outcome"),
        allowMissingColumns=True,
    )


def checkout_conversion(
    spark: SparkSession, folder: str, secret: str = SAMPLE_SECRET
) -> DataFrame:
    """Compute the conversion rate from checkout request to completion within 24 hours."""
    store = Store(spark, folder)
    validated_df = requests.validate_requests(store.read(REQUESTS), store.plans)
    return requests.checkout_conversion(
        validated_df, accepted_deliveries(store, secret)
    )


def plan_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the response to each single-plan lookup request."""
    store = Store(spark, folder)
    return requests.plan_lookups(store.read(REQUESTS), store.plans)


def session_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the checkout sessions looked up through the API."""
    store = Store(spark, folder)
    requested_ids_df = requests.extract_requested_ids(
        store.read(REQUESTS), requests.SESSION_PATH
    )
    return provider.session_summaries(store.read(PROVIDER_OBJECTS), requested_ids_df)


def provider_subscription_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the provider subscriptions looked up through the API."""
    store = Store(spark, folder)
    requested_ids_df = requests.extract_requested_ids(
        store.read(REQUESTS), requests.SUBSCRIPTION_PATH
    )
    return provider.provider_subscription_summaries(
        store.read(PROVIDER_OBJECTS), requested_ids_df
    )


def rate_limit_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the request log against the rate limits and return the blocked requests."""
    return rate_limits.find_blocked_requests(Store(spark, folder).read(REQUESTS))


def request_quota_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Find the clock-aligned tumbling windows in which a caller exceeded a quota, in one pass over the log."""
    return rate_limits.quota_breaches(Store(spark, folder).read(REQUESTS))


def daily_distinct_callers(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct caller counts per day and trailing week."""
    return traffic.daily_distinct_callers(Store(spark, folder).read(REQUESTS))
