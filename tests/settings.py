"""Spark session configuration overrides for tests."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from quotabook.scaling.hot_keys import MIN_SPLIT_ROWS_SETTING

# Exercise large-data code paths on small tables: disable automatic broadcast joins and split hot keys.
LARGE_DATA_SETTINGS = {
    MIN_SPLIT_ROWS_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
NON_UTC_SETTINGS = {"spark.sql.session.timeZone": "America/New_York"}


@contextmanager
def applied(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
