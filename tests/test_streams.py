"""Test streaming jobs on edge-case data, with crashes injected just before and after publishing."""

import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from quotabook.queries import streams_sql
from quotabook.queries.common import get_account_outcomes
from quotabook.queries.webhooks_sql import VERIFY_DELIVERIES
from quotabook.sources import outputs
from quotabook.sources.schemas import DELIVERIES, REQUESTS, SUBSCRIPTIONS, USERS
from quotabook.sources.store import Store
from quotabook.streaming.intake import start_event_intake
from quotabook.streaming.lifecycle import start_change_feed, start_lifecycle
from quotabook.streaming.payments import start_checkout_payments, start_failure_alerts
from quotabook.streaming.quotas import start_quota_watch
from quotabook.streaming.runner import FileStreamSource
from quotabook.vocabulary import (
    CHECKOUT_COMPLETED,
    INVOICE_FAILED,
    SUBSCRIPTION_DELETED,
)
from tests.building import (
    DAY,
    NOW,
    SECRET,
    TICK,
    delivery,
    make_event_body,
    subscription,
    user,
    write_file,
)
from tests.comparing import assert_matches_sql, by


class CrashingStore(Store):
    """A store that simulates a job crash just before or just after publishing."""

    def __init__(self, store: Store, after_publishing: bool):
        super().__init__(store.spark, store.location)
        self._after_publishing = after_publishing

    def publish(self, **changes):
        if self._after_publishing:
            super().publish(**changes)
        raise RuntimeError("stopped by the test")


def replay_with_crashes(
    start_stream, table, rows: list[dict], output: Store, tmp_path, *args
) -> None:
    """Stream two batches, crashing and restarting after the first is published and just before the second is."""
    source = FileStreamSource(str(tmp_path / "inbox"))
    checkpoint = str(tmp_path / "checkpoint")
    midpoint = len(rows) // 2
    write_file(tmp_path / "inbox" / "first.parquet", table, rows[:midpoint])
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        start_stream(
            source, CrashingStore(output, after_publishing=True), checkpoint, *args
        ).awaitTermination()
    write_file(tmp_path / "inbox" / "second.parquet", table, reversed(rows[midpoint:]))
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        start_stream(
            source, CrashingStore(output, after_publishing=False), checkpoint, *args
        ).awaitTermination()
    start_stream(source, output, checkpoint, *args).awaitTermination()


@pytest.fixture
def play(spark, unruly, unruly_folder, tmp_path):
    def run_stream(start_stream) -> Store:
        output = Store(spark, unruly_folder).fork(str(tmp_path / "output"))
        deliveries = sorted(
            unruly[DELIVERIES], key=lambda row: (row["received_at"], row["seq"])
        )
        replay_with_crashes(
            start_stream, DELIVERIES, deliveries, output, tmp_path, SECRET
        )
        rejects_sql = f"SELECT seq, verdict FROM ({VERIFY_DELIVERIES}) WHERE verdict <> 'accepted'"
        assert_matches_sql(
            output.read(outputs.REFUSED_DELIVERIES).select("seq", "verdict"),
            rejects_sql,
            unruly_folder,
        )
        return output

    return run_stream


def test_lifecycle(spark, play, unruly_folder):
    accounts_df = get_account_outcomes(
        play(start_lifecycle), Store(spark, unruly_folder)
    )
    assert_matches_sql(accounts_df, streams_sql.WEBHOOK_LIFECYCLE_STREAM, unruly_folder)


def test_change_feed(play, unruly_folder):
    changes_df = (
        play(start_change_feed)
        .read(outputs.SUBSCRIPTION_CHANGES)
        .drop("seq", "userid", "email")
    )
    expected_sql = f"SELECT * EXCLUDE (account_key) FROM ({streams_sql.SUBSCRIPTION_CHANGE_STREAM})"
    assert_matches_sql(changes_df, expected_sql, unruly_folder)


@pytest.mark.usefixtures("as_if_large")
def test_failure_alerts(play, unruly_folder):
    alerts_df = play(start_failure_alerts).read(outputs.PAYMENT_ALERTS)
    assert_matches_sql(
        alerts_df, streams_sql.PAYMENT_FAILURE_ALERT_STREAM, unruly_folder
    )


@pytest.mark.usefixtures("as_if_large")
def test_checkout_payments(play, unruly_folder):
    payments_df = play(start_checkout_payments).read(outputs.CHECKOUT_PAYMENTS)
    assert_matches_sql(payments_df, streams_sql.CHECKOUT_PAYMENT_STREAM, unruly_folder)


def test_quota_watch_counts_out_of_order_requests(
    spark, unruly, unruly_folder, tmp_path
):
    output = Store(spark, str(tmp_path / "output"))
    replay_with_crashes(start_quota_watch, REQUESTS, unruly[REQUESTS], output, tmp_path)
    assert_matches_sql(
        output.read(outputs.QUOTA_BREACHES),
        streams_sql.REQUEST_QUOTA_STREAM,
        unruly_folder,
    )


def test_intake_deduplicates_events_within_ninety_days(spark, tmp_path):
    output = Store(spark, str(tmp_path / "output"))
    body = make_event_body("evt_1", "ping")
    source = FileStreamSource(str(tmp_path / "inbox"))
    forged = delivery(0, body, NOW - DAY) | {"signature": "t=1,v1=00"}
    batches = [
        [forged, delivery(2, body, NOW), delivery(1, body, NOW)],
        [delivery(3, body, NOW + 90 * DAY)],
        [delivery(4, body, NOW + 90 * DAY + TICK)],
    ]
    for batch_id, batch in enumerate(batches):
        write_file(tmp_path / "inbox" / f"{batch_id}.parquet", DELIVERIES, batch)
        start_event_intake(
            source, output, str(tmp_path / "checkpoint"), SECRET
        ).awaitTermination()

    assert by("seq", output.read(outputs.BILLING_EVENTS)).keys() == {1, 4}
    assert by("seq", output.read(outputs.REFUSED_DELIVERIES)).keys() == {0}


@pytest.mark.parametrize(
    ("start", "event_type", "table"),
    [
        (start_failure_alerts, INVOICE_FAILED, outputs.PAYMENT_ALERTS),
        (start_checkout_payments, CHECKOUT_COMPLETED, outputs.CHECKOUT_PAYMENTS),
        (start_change_feed, SUBSCRIPTION_DELETED, outputs.SUBSCRIPTION_CHANGES),
    ],
)
def test_redelivery_after_one_year_is_idempotent(
    store_of, tmp_path, start, event_type, table
):
    output = store_of({USERS: [user(1)], SUBSCRIPTIONS: [subscription(1, 1)]})
    metadata = {"userEmail": user(1)["email"]}
    body = make_event_body(
        "evt_1", event_type, customer="cus_1", subscription="sub_1", metadata=metadata
    )

    def deliver(seq: int, days: int) -> list:
        write_file(
            tmp_path / "inbox" / f"{seq}.parquet",
            DELIVERIES,
            [delivery(seq, body, NOW + days * DAY)],
        )
        start(
            FileStreamSource(str(tmp_path / "inbox")),
            output,
            str(tmp_path / "checkpoint"),
            SECRET,
        ).awaitTermination()
        return output.read(table).collect()

    initial_rows = deliver(1, days=0)
    assert len(initial_rows) == 1 and deliver(2, days=365) == initial_rows


def test_quota_watch_counts_backfilled_files_without_streaming_state(spark, tmp_path):
    output = Store(spark, str(tmp_path / "output"))
    source = FileStreamSource(str(tmp_path / "inbox"))
    for age_days, times in [(0, [NOW] * 60 + [NOW + 30 * DAY]), (30, [NOW] * 41)]:
        path = tmp_path / "inbox" / f"{age_days}.parquet"
        mtime = time.time() - age_days * DAY.total_seconds()
        write_file(
            path,
            REQUESTS,
            [
                {"seq": 0, "ts": ts, "client": "192.0.2.1", "url_path": "/health"}
                for ts in times
            ],
        )
        os.utime(path, (mtime, mtime))
        query = start_quota_watch(source, output, str(tmp_path / "checkpoint"))
        query.awaitTermination()

    assert by("window_start", output.read(outputs.QUOTA_BREACHES))[NOW]["excess"] == 1
    assert not query.lastProgress.stateOperators
