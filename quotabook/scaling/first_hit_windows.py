"""Fixed-length windows that start at a key's first hit, then at the first hit after each window ends.

Each window start depends on all earlier ones. To avoid scanning a hot key sequentially in a single
task, the timeline is partitioned into blocks of several window lengths:

1. Per block, compute the end of the last window for each hit that could start the first window.
2. Per key, chain these summaries to find the end of the last window started before each block.
3. Scan each block's hits independently from that time on.

This requires a block's distinct timestamps to fit in one task. Keys too large for that fall back to
pointer doubling with joins, which collects no arrays but needs one pass per doubling of the window count.

Input rows must have `time` and the window `length`, both in microseconds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sort_array,
)

from quotabook.scaling import scans
from quotabook.sources.scratch import materialize

_WINDOWS_PER_BLOCK = 24
_MIN_TIME_SENTINEL = f"{-(2**62)}L"


def time_bucket(time_col: str, num_windows: int = 1) -> Column:
    """Return the index of the epoch-aligned bucket, `num_windows` window lengths wide, containing `time_col`."""
    return expr(
        f"({time_col} - pmod({time_col}, length * {num_windows})) div (length * {num_windows})"
    )


def with_window_start(
    hits: DataFrame, keys: Sequence[str], max_rows_per_task: int = 1_000_000
) -> DataFrame:
    """Add a `window_start` column. `hits` is read more than once, so it should be a materialized table."""
    starts = _find_window_starts(hits, keys, max_rows_per_task)
    bucket = time_bucket("window_start")
    window_buckets = starts.select(
        *keys, "window_start", explode(array(bucket, bucket + 1)).alias("cell")
    )
    return (
        hits.withColumn("cell", time_bucket("time"))
        .join(window_buckets, [*keys, "cell"])
        .filter("time >= window_start AND time < window_start + length")
        .drop("cell")
    )


def _find_window_starts(
    hits: DataFrame, keys: Sequence[str], max_rows_per_task: int
) -> DataFrame:
    if hits.count() <= max_rows_per_task:
        return _find_starts_by_blocks(hits, keys)
    is_candidate_start = pmod(time_bucket("time"), _WINDOWS_PER_BLOCK) == 0
    hot_keys = materialize(
        hits.groupBy(*keys, time_bucket("time", _WINDOWS_PER_BLOCK))
        .agg(
            count("*").alias("hits"),
            (count_if(is_candidate_start) + 1).alias("openers"),
        )
        .groupBy(*keys)
        .agg(greatest(F.max("hits"), F.sum("openers")).alias("gathered"))
        .filter(col("gathered") > max_rows_per_task)
    )
    starts = _find_starts_by_blocks(hits.join(hot_keys, keys, "left_anti"), keys)
    if hot_keys.isEmpty():
        return starts
    return starts.unionByName(
        _find_starts_by_doubling(hits.join(hot_keys, keys, "left_semi"), keys)
    )


def _find_starts_by_doubling(hits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find window starts by pointer doubling: jumps of n windows extend a key's first n starts to 2n."""
    times = materialize(hits.select(*keys, "length", "time").distinct())
    # Put hits and their window ends on one timeline to find the next hit for each window end.
    timeline = times.withColumn("is_hit", explode(lit([False, True]))).withColumn(
        "at", expr("if(is_hit, time, time + length)")
    )
    next_hit = {"target": scans.least(expr("if(is_hit, time, NULL)"))}
    jumps = materialize(
        scans.with_following(timeline, keys, ["at", "is_hit"], next_hit)
        .filter("NOT is_hit AND target IS NOT NULL")
        .select(*keys, "time", "target")
    )
    starts = times.groupBy(*keys, "length").agg(F.min("time").alias("time"))
    while not jumps.isEmpty():
        new_starts = starts.join(jumps, [*keys, "time"]).selectExpr(
            *keys, "length", "target AS time"
        )
        starts = materialize(starts.unionByName(new_starts))
        # Every remaining start is a jump target, and the set of targets shrinks with each iteration.
        candidate_starts = (
            starts.select(*keys, "time").union(jumps.select(*keys, "target")).distinct()
        )
        jumps = materialize(
            jumps.join(candidate_starts, [*keys, "time"], "left_semi")
            .join(jumps.toDF(*keys, "target", "beyond"), [*keys, "target"])
            .selectExpr(*keys, "time", "beyond AS target")
        )
    return starts.withColumnRenamed("time", "window_start")


def _find_starts_by_blocks(hits: DataFrame, keys: Sequence[str]) -> DataFrame:
    blocks = hits.groupBy(
        *keys, "length", time_bucket("time", _WINDOWS_PER_BLOCK).alias("block")
    ).agg(sort_array(collect_set("time")).alias("times"))
    starts_expr = """aggregate(
        filter(times, time -> time >= closed_until),
        CAST(array() AS array<bigint>),
        (starts, time) -> if(time < try_element_at(starts, -1) + length, starts, array_append(starts, time))
    )"""
    return blocks.join(
        _find_previous_window_ends(blocks, keys), [*keys, "block"]
    ).selectExpr(*keys, "length", f"explode({starts_expr}) AS window_start")


def _find_previous_window_ends(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each block containing a window start, return the end of the last window started before the block."""
    # An earlier window ends within the block's first window length, so the only candidate starts are the hits
    # up to the first one past that point. Of adjacent candidates with the same final end, the last suffices.
    candidates_expr = f"slice(times, 1, {_build_rank_expr(f'(block * {_WINDOWS_PER_BLOCK} + 1) * length')} + 1)"
    last_end_expr = f"""aggregate(
        sequence(1, least(size(times), {_WINDOWS_PER_BLOCK})),
        opener + length,
        (end, _) -> if(end > element_at(times, -1), end, times[{_build_rank_expr("end")}] + length)
    )"""
    transitions = blocks.selectExpr(
        *keys,
        f"transform({candidates_expr}, opener -> struct(opener, {last_end_expr} AS last_end, block)) AS ways",
    ).selectExpr(
        *keys,
        "explode(filter(ways, (way, i) -> NOT way.last_end <=> get(ways, i + 1).last_end)) AS way",
    )
    chain_expr = f"""aggregate(
        sort_array(collect_list(way)),
        array(struct(CAST(NULL AS bigint) AS block, {_MIN_TIME_SENTINEL} AS closed_until, {_MIN_TIME_SENTINEL} AS last_end)),
        (taken, way) -> if(
            way.opener < element_at(taken, -1).last_end,
            taken,
            array_append(taken, struct(way.block, element_at(taken, -1).last_end AS closed_until, way.last_end))
        )
    )"""
    return (
        transitions.groupBy(*keys)
        .agg(expr(chain_expr).alias("taken"))
        .selectExpr(*keys, "inline(taken)")
    )


def _build_rank_expr(bound: str) -> str:
    """Build a SQL expression that counts a block's sorted `times` below `bound` using binary search."""
    return f"""aggregate(
        sequence(CAST(log2(size(times)) AS int) + 1, 0, -1),
        0,
        (found, bit) -> found + if(get(times, found + shiftleft(1, bit) - 1) < {bound}, shiftleft(1, bit), 0)
    )"""
