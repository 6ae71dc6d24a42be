"""Distinct caller metrics for API traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    sequence,
    when,
    xxhash64,
)

from quotabook.functions.times import utc_date

# 2^14 buckets give a standard error of 0.8 percent, in a sketch of at most 16 KB.
_SKETCH_BITS = 14
_WEEK_DAYS = 7


def daily_distinct_callers(requests: DataFrame) -> DataFrame:
    """Return the request count and approximate daily and rolling 7-day distinct callers per UTC day.

    The log is scanned once to build one HyperLogLog sketch per day; the 7-day estimate unions the daily sketches.
    """
    daily_sketches = requests.groupBy(utc_date("ts").alias("seen_on")).agg(
        count("*").alias("requests"),
        hll_sketch_agg(xxhash64("client"), _SKETCH_BITS).alias("sketch"),
    )
    is_same_day = col("day") == col("seen_on")
    return (
        daily_sketches.withColumn(
            "day", explode(sequence("seen_on", date_add("seen_on", _WEEK_DAYS - 1)))
        )
        .groupBy("day")
        .agg(
            F.max(when(is_same_day, col("requests"))).alias("requests"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias("callers"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("callers_7d"),
        )
        .filter("requests IS NOT NULL")
        .withColumn("callers_7d", greatest("callers", "callers_7d"))
    )
