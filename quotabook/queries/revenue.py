"""Revenue, retention and health check queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotabook.operators import churn, revenue
from quotabook.queries.common import SAMPLE_TIME
from quotabook.sources.store import Store


def plan_analytics(
    spark: SparkSession, folder: str, as_of: datetime = SAMPLE_TIME
) -> DataFrame:
    """Return subscriber counts, revenue and device usage per plan."""
    store = Store(spark, folder)
    return revenue.plan_analytics(
        store.plans, store.subscriptions, store.ownership, as_of
    )


def subscribers_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return subscriber counts and revenue per plan without scanning device data."""
    store = Store(spark, folder)
    return revenue.subscribers_by_plan(store.plans, store.subscriptions)


def revenue_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return total monthly revenue and subscribers across all plans."""
    store = Store(spark, folder)
    return revenue.revenue_totals(store.plans, store.subscriptions)


def monthly_trend(
    spark: SparkSession, folder: str, as_of: datetime = SAMPLE_TIME, months: int = 6
) -> DataFrame:
    """Count new subscriptions and cancellations per month over the lookback period."""
    return revenue.monthly_trend(Store(spark, folder).history, as_of, months)


def churn_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return pending cancellations as a percentage of active subscriptions."""
    return revenue.churn_rate(Store(spark, folder).subscriptions)


def system_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return summary counts for a monitoring dashboard."""
    store = Store(spark, folder)
    return revenue.system_health(
        store.users, store.subscriptions, store.devices, store.ownership
    )


def subscription_health(
    spark: SparkSession, folder: str, as_of: datetime = SAMPLE_TIME
) -> DataFrame:
    """Return the three counts used in the weekly subscription health check."""
    return revenue.subscription_health(Store(spark, folder).subscriptions, as_of)


def monthly_revenue_movement(
    spark: SparkSession, folder: str, as_of: datetime = SAMPLE_TIME
) -> DataFrame:
    """Return month-end recurring revenue (MRR) with its new, expansion, contraction and churn movements."""
    store = Store(spark, folder)
    return revenue.monthly_revenue_movement(store.history, store.plans, as_of)


def monthly_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments collected per month and plan, for comparison with revenue at list prices."""
    return revenue.monthly_collections(Store(spark, folder).history)


def cohort_retention(
    spark: SparkSession, folder: str, as_of: datetime = SAMPLE_TIME
) -> DataFrame:
    """Compute subscription retention for each start-month cohort."""
    return revenue.cohort_retention(Store(spark, folder).subscriptions, as_of)


def churn_risk_scores(
    spark: SparkSession, folder: str, as_of: datetime = SAMPLE_TIME
) -> DataFrame:
    """Predict the 90-day churn probability of each ongoing subscription and backtest the model."""
    store = Store(spark, folder)
    return churn.churn_risk_scores(
        store.subscriptions, store.history, store.ownership, as_of
    )
