"""Build checkout intents for the payment provider from logged checkout requests."""

from pyspark.sql import DataFrame

from quotabook.operators import rate_limits, requests
from quotabook.sources.outputs import CHECKOUT_INTENTS, REFUSED_CHECKOUTS
from quotabook.sources.schemas import REQUESTS
from quotabook.sources.scratch import materialize, scratch_scope
from quotabook.sources.store import Store
from quotabook.sources.tables import read_table


def checkout_intake(
    request_log_path: str,
    output_store: Store,
    plans: DataFrame,
    file_format: str = "parquet",
) -> None:
    """Rate-limit, validate and price the checkouts in a log; write checkout_intents and refused_checkouts."""
    request_log = read_table(
        output_store.spark, REQUESTS, request_log_path, file_format=file_format
    )
    with scratch_scope(output_store.spark):
        blocked = rate_limits.find_blocked_requests(request_log, [rate_limits.CHECKOUT])
        evaluated = materialize(
            requests.evaluate_checkouts(
                requests.validate_requests(request_log, plans), blocked
            )
        )
        output_store.publish(
            replace={
                CHECKOUT_INTENTS: requests.checkout_intents(evaluated),
                REFUSED_CHECKOUTS: evaluated.filter("outcome <> 'accepted'"),
            }
        )
