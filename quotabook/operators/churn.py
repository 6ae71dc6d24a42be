"""Predict subscription churn from historical data."""

from datetime import datetime, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    get,
    lit,
    pmod,
    struct,
)

from quotabook import vocabulary as words
from quotabook.functions.columns import is_true, last_non_null
from quotabook.functions.times import days_between, to_utc, timestamp_literal
from quotabook.operators.devices import count_owned_devices
from quotabook.operators.subscriptions import entitled, has_status
from quotabook.scaling.joins import salted_join
from quotabook.scaling.side_by_side import run_concurrently
from quotabook.sources.scratch import materialize

# Model features, as SQL expressions over the aggregates from `_aggregate_user_activity`.
FEATURES = {
    "age": "log1p(greatest(age_days, 0))",
    "quiet_time": "log1p(quiet_days)",
    "payments": "log1p(paid)",
    "failure_share": "(failed + 0.5D) / (failed + paid + 3)",
    "status_changes": "log1p(status_changes)",
    "asked_to_stop": "least(recent_stops, 1)",
    "in_arrears": "in_arrears",
    "devices": "log1p(owned_devices)",
}

# A cancellation request takes effect within about one billing period.
_RECENT_WINDOW = timedelta(days=35)
_RIDGE_PENALTY = 0.01


def churn_risk_scores(
    subscriptions: DataFrame,
    history: DataFrame,
    ownership: DataFrame,
    as_of: datetime,
    horizon_days: int = 90,
    num_folds: int = 3,
) -> DataFrame:
    """Score each subscription's `risk` of churning within `horizon_days` using logistic regression.

    The backtest cohort contains subscriptions active `horizon_days` before `as_of`, with point-in-time
    features and `churned` as the label. The current cohort contains currently entitled subscriptions.
    Users are hashed into folds, and each fold is scored by a model trained on the others, so the
    backtest measures accuracy on held-out accounts.
    """
    as_of = to_utc(as_of)
    cutoff = as_of - timedelta(days=horizon_days)
    backtest_cohort = subscriptions.filter(
        (col("start_date") < timestamp_literal(cutoff))
        & ~is_true(col("ended_at") < timestamp_literal(cutoff))
    ).withColumns(
        {
            "cohort": lit("backtest"),
            "churned": is_true(col("ended_at") <= timestamp_literal(as_of)),
        }
    )
    current_cohort = entitled(subscriptions).withColumns(
        {"cohort": lit("current"), "churned": lit(None).cast("boolean")}
    )
    examples = materialize(
        _build_features(backtest_cohort, history, ownership, cutoff)
        .unionByName(_build_features(current_cohort, history, ownership, as_of))
        .withColumn("fold", pmod(F.hash("userid"), num_folds))
    )
    labelled = examples.filter("cohort = 'backtest'")
    risk_exprs = run_concurrently(
        examples.sparkSession,
        _fit_risk_model,
        [labelled.filter(col("fold") != fold) for fold in range(num_folds)],
    )
    return examples.select(
        "cohort",
        "subscription_id",
        "churned",
        get(array(*risk_exprs), "fold").alias("risk"),
    )


def _aggregate_user_activity(history: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate each user's history entries created before `as_of`."""

    def has_event_type(event_type: str) -> Column:
        return col("event_type") == event_type

    is_recent = col("created_at") >= timestamp_literal(as_of - _RECENT_WINDOW)
    in_arrears = has_status(words.PAST_DUE, words.UNPAID).cast("int")
    return (
        history.filter(col("created_at") < timestamp_literal(as_of))
        .groupBy("userid")
        .agg(
            count_if(has_event_type(words.ENTRY_PAYMENT_SUCCEEDED)).alias("paid"),
            count_if(has_event_type(words.ENTRY_PAYMENT_FAILED)).alias("failed"),
            count_if(has_event_type(words.ENTRY_STATUS_CHANGED)).alias(
                "status_changes"
            ),
            count_if(has_event_type(words.ENTRY_CANCELED) & is_recent).alias(
                "recent_stops"
            ),
            last_non_null(in_arrears, struct("created_at", "id")).alias("in_arrears"),
            days_between(F.max("created_at"), timestamp_literal(as_of)).alias(
                "quiet_days"
            ),
        )
    )


def _build_features(
    cohort: DataFrame, history: DataFrame, ownership: DataFrame, as_of: datetime
) -> DataFrame:
    device_counts = count_owned_devices(
        ownership.filter(col("created_at") < timestamp_literal(as_of))
    )
    user_stats = _aggregate_user_activity(history, as_of).join(
        device_counts, "userid", "full"
    )
    return (
        salted_join(cohort, user_stats, "userid", "left", spread_by="id")
        .fillna(0, user_stats.columns)
        .withColumn("age_days", days_between("start_date", timestamp_literal(as_of)))
        .selectExpr(
            "cohort",
            "id AS subscription_id",
            "userid",
            "churned",
            *(
                f"CAST({feature} AS double) AS {name}"
                for name, feature in FEATURES.items()
            ),
        )
    )


def _fit_risk_model(training: DataFrame) -> Column:
    """Fit the model and return its scoring expression, or the smoothed churn rate if all labels are equal."""
    num_rows, num_churned = training.agg(count("*"), count_if("churned")).first()
    if num_churned in (0, num_rows):
        return lit((num_churned + 0.5) / (num_rows + 1))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        training
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=_RIDGE_PENALTY, tol=1e-2
    )
    model = estimator.fit(
        vectors.select("features", col("churned").cast("double").alias("label"))
    )
    terms = (
        col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
