"""Retention policies for purging and archiving old rows. Rows with a null timestamp never expire."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull

from quotabook.functions.columns import is_true
from quotabook.functions.times import timestamp_literal


def _split_expired(df: DataFrame, is_expired: Column) -> tuple[DataFrame, DataFrame]:
    return df.filter(~is_true(is_expired)), df.filter(is_expired)


def purge_events(
    event_log: DataFrame, cutoff: datetime, keep_errors: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Split events into (retained, purged), purging processed events created before `cutoff`.

    With `keep_errors`, events with an error message are retained regardless of age.
    """
    is_expired = (col("created_at") < timestamp_literal(cutoff)) & col("processed")
    return _split_expired(
        event_log, is_expired & isnull("error_message") if keep_errors else is_expired
    )


def archive_history(
    history: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split history into (retained, archived), archiving entries created before `cutoff`."""
    return _split_expired(history, col("created_at") < timestamp_literal(cutoff))


def get_unresolved_failures(
    failed_deliveries: DataFrame, event_log: DataFrame
) -> DataFrame:
    """Return the failed deliveries awaiting retry whose event is still unprocessed."""
    unprocessed_events = event_log.filter("processed IS NOT TRUE").selectExpr(
        "provider_event_id AS event_id"
    )
    return failed_deliveries.join(unprocessed_events, "event_id", "left_semi")
