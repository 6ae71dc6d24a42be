"""Interleave sources to match target weights using proportionate-fair scheduling (Baruah et al., 1996).

Each source's documents are shuffled and split into blocks. For a source with weight w, block j has release
time floor(j / w) and exclusive deadline ceil((j + 1) / w). Each slot is assigned the released block with
the earliest deadline (EDF). In any prefix of the mix, every source is therefore less than one block away
from its target share.

Weights are converted to integer slot quotas per cycle, with the cycle long enough to represent them exactly.
Slot ranges are scheduled in parallel, each starting from the exact backlog a sequential pass would have left.
The implementation uses only built-in Spark expressions.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    map_from_entries,
    posexplode,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from quotabook.llm.tables import temp_column_name
from quotabook.scaling.sizes import broadcast_if_tiny, shuffle_partitions
from quotabook.sources.scratch import materialize

SCHEDULE_COLUMNS = (
    "weight",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "in_mix",
)

_LANES_PER_PARTITION = 4
# Floating-point precision limits the resolution of weights to one slot in this many.
_FLOAT_STEPS = 2**53

# Sources with equal quotas share release times and deadlines, so they queue as one batch and run in member order.
_BATCH_QUEUE_TYPE = "array<struct<deadline: bigint, quota: bigint, turn: bigint, member: bigint, members: bigint>>"

# The accumulator holds the pending batches sorted by deadline, and the batch assigned to each slot.
_EARLIEST_DEADLINE_FIRST_SQL = f"""
    aggregate(
        sequence(first_slot, last_slot),
        named_struct('queue', cast(array() AS {_BATCH_QUEUE_TYPE}), 'turns', cast(array() AS {_BATCH_QUEUE_TYPE})),
        (state, now) -> transform(
            array(coalesce(sort_array(concat(state.queue, try_element_at(arrivals, now))), state.queue)),
            queue -> named_struct(
                'queue', concat(
                    transform(
                        filter(array(queue[0]), head -> head.member + 1 < head.members),
                        head -> struct(head.deadline, head.quota, head.turn, head.member + 1 AS member, head.members)
                    ),
                    slice(queue, 2, size(queue))
                ),
                'turns', array_append(state.turns, queue[0])
            )
        )[0],
        state -> state.turns
    )
"""

# Visit batches by descending deadline. Each batch's pending count is capped by the remaining capacity (`room`)
# of every batch released at the same time or later.
_BACKLOG_SQL = """
    aggregate(
        sequence(0, size(latest) - 1),
        named_struct('rooms', latest.room, 'waiting', cast(array() AS array<bigint>)),
        (state, i) -> transform(
            array(least(
                latest[i].members,
                array_min(filter(state.rooms, (room, k) -> latest[k].release >= latest[i].release))
            )),
            stay -> named_struct(
                'rooms',
                transform(state.rooms, (room, k) -> if(latest[k].release >= latest[i].release, room - stay, room)),
                'waiting', array_append(state.waiting, stay)
            )
        )[0],
        state -> zip_with(latest, state.waiting, (batch, stay) -> named_struct('batch', batch, 'waiting', stay))
    )
"""


def schedule_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    size: str | None = None,
    ceiling: float = 2.0,
    block_size: int = 8,
    range_slots: int = 1024,
    shuffle_by: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add the mixing schedule (`SCHEDULE_COLUMNS`) to every row, overwriting existing columns of the same names.

    `weights` gives each `source` a relative share of documents; the output `weight` is its share of slots. By default
    a source is weighted by its block count, capped at `ceiling` times that of the average source, so sources below
    the cap are included in full. `range_slots` sets how many slots a task schedules at a time and does not affect
    the result.

    If `size` names a column, such as a token count, then shares, `block_size` and `position` are measured in that
    unit instead of in documents. Each document is assigned entirely to the block where it starts, so a source can
    also exceed its share by the remainder of one document. Sizes that are null or less than 1 are treated as 1.

    `position` is the sort key. Documents are never repeated, so the mix ends when the first source is exhausted.
    Later rows have `in_mix` set to false and follow the proportions of the remaining sources. Rows from a source
    with no weight have a null schedule. A null source is treated as a regular source. Within a source, rows are
    ordered by a hash of `shuffle_by`; rows with equal keys (including nulls) are consecutive. The text is not
    otherwise used. Empty input produces empty output.
    """
    bucket_bits = (
        _LANES_PER_PARTITION * shuffle_partitions(docs.sparkSession)
    ).bit_length()
    shuffle_hash = xxhash64(lit(seed), *shuffle_by)
    rows = docs.select(
        struct("*").alias("row"),
        _source_key(col("source")).alias("origin"),
        shiftright(shuffle_hash, 64 - bucket_bits).alias("lane"),
        shuffle_hash.alias("draw"),
        (greatest(size, lit(1)) if size else lit(1)).cast("bigint").alias("units"),
    )
    buckets = materialize(
        rows.groupBy("origin", "lane").agg(F.sum("units").alias("size"))
    )
    sizes = buckets.groupBy("origin").agg(F.sum("size").alias("size"))
    sizes = sizes.withColumn("blocks", expr(f"(size - 1) div {block_size} + 1"))
    quotas = (
        _with_capped_quotas(sizes, ceiling, block_size)
        if weights is None
        else _with_weighted_quotas(sizes, weights)
    )
    member_index = (
        row_number().over(Window.partitionBy("quota").orderBy("origin")).cast("bigint")
        - 1
    )
    sources = materialize(
        quotas.filter("quota IS NOT NULL").withColumn("member", member_index)
    )
    cycle_length = sources.agg(F.sum("quota")).first()[0] or 1
    cycle_slots = broadcast_if_tiny(
        materialize(_schedule_cycle_slots(sources, cycle_length, range_slots))
    )

    def with_slots(blocks: DataFrame) -> DataFrame:
        # Blocks without a quota use their block number as `turn`, to avoid skewing the join onto one task.
        keyed = blocks.withColumn("turn", expr("coalesce(block % quota, block)"))
        slot = expr(f"(block div quota) * {cycle_length} + offset")
        return keyed.join(cycle_slots, ["quota", "member", "turn"], "left").withColumn(
            "slot", slot
        )

    # The mix ends at the first slot whose source is exhausted.
    cutoff_slot = (
        with_slots(sources.withColumnRenamed("blocks", "block"))
        .agg(F.min("slot"))
        .first()[0]
        or 0
    )

    # Each `lane` is a hash-range bucket, so even a very large source is ranked in parallel across tasks.
    bucket_offset = F.sum("size").over(
        Window.partitionBy("origin").orderBy("lane")
    ) - col("size")
    bucket_offsets = buckets.select("origin", "lane", bucket_offset.alias("before"))
    bucket_offsets = bucket_offsets.join(
        sources.select("origin", "quota", "member"), "origin", "left"
    )
    bucket_window = Window.partitionBy("origin", "lane").orderBy(
        "draw", *(col("row")[name] for name in shuffle_by)
    )
    running_total = F.sum("units").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = (
        rows.withColumn("place", running_total - col("units"))
        .join(broadcast_if_tiny(materialize(bucket_offsets)), ["origin", "lane"])
        .selectExpr(
            "row",
            "quota",
            "member",
            "before + place AS rank",
            f"(before + place) div {block_size} AS block",
        )
    )
    scheduled = with_slots(ranked).selectExpr(
        "row",
        f"coalesce(quota / {cycle_length}, 0D) AS weight",
        "block",
        f"{_mul_div_floor_sql('block', cycle_length, 'quota')} AS release",
        f"{_mul_div_ceil_sql('block + 1', cycle_length, 'quota')} AS deadline",
        "slot",
        f"slot * {block_size} + rank % {block_size} AS position",
        f"coalesce(slot < {cutoff_slot}, false) AS in_mix",
    )
    temp_col = temp_column_name()
    unpacked = scheduled.select("row.*", struct(*SCHEDULE_COLUMNS).alias(temp_col))
    return unpacked.withColumns(
        {name: col(temp_col)[name] for name in SCHEDULE_COLUMNS}
    ).drop(temp_col)


def mix_sources(
    docs: DataFrame, weights: Mapping[str | None, float] | None = None, **options
) -> DataFrame:
    """Return the rows that `schedule_sources` includes in the mix, ordered by `position`."""
    return (
        schedule_sources(docs, weights, **options)
        .filter("in_mix")
        .drop("in_mix")
        .orderBy("position")
    )


def _source_key(source: Column) -> Column:
    """Build a non-null join key for the source."""
    return coalesce(concat(lit("="), source.cast("string")), lit("none"))


def _mul_div_floor_sql(value: str, multiplier: str | int, divisor: str | int) -> str:
    """Build SQL for floor(value * multiplier / divisor), using decimals because the product may overflow 64 bits."""
    return f"(cast({value} AS decimal(19)) * {multiplier} div {divisor})"


def _mul_div_ceil_sql(value: str, multiplier: str | int, divisor: str | int) -> str:
    """Like `_mul_div_floor_sql`, but round up."""
    return (
        f"((cast({value} AS decimal(19)) * {multiplier} + {divisor} - 1) div {divisor})"
    )


def _with_weighted_quotas(
    sizes: DataFrame, weights: Mapping[str | None, float]
) -> DataFrame:
    """Add each source's `quota` of slots per cycle, or null if the source has no weight."""
    if not any(weights.values()) or min(weights.values()) < 0:
        raise ValueError("weights must not be negative, nor all be zero")
    min_weight = min(filter(None, weights.values()))
    ratios = {
        source: Fraction(w / min_weight).limit_denominator(10**9)
        for source, w in weights.items()
        if w
    }
    max_scale = math.ceil(_FLOAT_STEPS / sum(ratios.values()))
    scale = min(math.lcm(*(ratio.denominator for ratio in ratios.values())), max_scale)
    quotas = map_from_arrays(
        array(*(_source_key(lit(source)) for source in ratios)),
        lit([round(ratio * scale) for ratio in ratios.values()]),
    )
    return sizes.withColumn("quota", try_element_at(quotas, "origin").cast("bigint"))


def _with_capped_quotas(sizes: DataFrame, ceiling: float, block_size: int) -> DataFrame:
    """Add each source's `quota`: its block count, capped at `ceiling` times the average source size in blocks."""
    max_quota = math.ceil(
        ceiling * (sizes.agg(avg("size")).first()[0] or 0) / block_size
    )
    return sizes.withColumn("quota", least("blocks", lit(max_quota)))


def _schedule_cycle_slots(
    sources: DataFrame, cycle_length: int, range_slots: int
) -> DataFrame:
    """Return `offset`, `quota`, `member` and `turn` for each slot in the cycle, up to the last one any block needs."""
    last_deadline = F.max(
        expr(_mul_div_ceil_sql("least(blocks + 1, quota)", cycle_length, "quota"))
    )
    num_slots = sources.agg(last_deadline).first()[0] or 1
    range_size = min(range_slots, num_slots)
    ranges = sources.sparkSession.range(-(-num_slots // range_size)).selectExpr(
        f"id * {range_size} AS first_slot"
    )
    # Quotas have low cardinality: k distinct quotas require a cycle of at least k * k / 2 slots.
    quotas = sources.groupBy("quota").agg(count("*").alias("members"))
    # Each range gets the batches released within it, plus the most recent batch of any quota with no release there.
    batches = materialize(
        ranges.crossJoin(broadcast(quotas))
        .withColumn(
            "first_turn", expr(_mul_div_ceil_sql("first_slot", "quota", cycle_length))
        )
        .withColumn(
            "last_turn",
            expr(_mul_div_ceil_sql(f"first_slot + {range_size}", "quota", cycle_length))
            - 1,
        )
        .withColumn(
            "turn", explode(sequence(least("first_turn", "last_turn"), "last_turn"))
        )
        .withColumn("release", expr(_mul_div_floor_sql("turn", cycle_length, "quota")))
        .withColumn(
            "deadline", expr(_mul_div_ceil_sql("turn + 1", cycle_length, "quota"))
        )
    )
    released = batches.filter("release >= first_slot").withColumn(
        "member", lit(0).cast("bigint")
    )
    return (
        released.unionByName(
            _compute_backlog(batches, range_size), allowMissingColumns=True
        )
        .filter(col("first_slot") < num_slots)
        .repartition(shuffle_partitions(sources.sparkSession), "first_slot")
        .groupBy("first_slot", greatest("release", "first_slot").alias("arrival"))
        .agg(
            collect_list(
                struct("deadline", "quota", "turn", "member", "members")
            ).alias("batches")
        )
        .groupBy("first_slot")
        .agg(
            map_from_entries(collect_list(struct("arrival", "batches"))).alias(
                "arrivals"
            )
        )
        .withColumn("last_slot", col("first_slot") + range_size - 1)
        .select(
            "first_slot",
            posexplode(expr(_EARLIEST_DEADLINE_FIRST_SQL)).alias("step", "taken"),
        )
        .selectExpr(
            "first_slot + step AS offset", "taken.quota", "taken.member", "taken.turn"
        )
    )


def _compute_backlog(batches: DataFrame, range_size: int) -> DataFrame:
    """Return the batches still pending at each range's `first_slot`, with the next `member` to schedule.

    The backlog before a slot is the number of released blocks minus the elapsed slots, regardless of execution
    order. Among the blocks released up to a given batch, the number still pending cannot exceed the minimum backlog
    since then, which is the batch's capacity (`room`). Within those bounds, the pending blocks are the ones with
    the latest deadlines.
    """
    range_end = col("first_slot") + range_size
    is_latest = col("turn") == col("last_turn")
    range_window = Window.partitionBy("first_slot")
    release_desc_window = range_window.orderBy(desc("release"))
    released_by_end = F.sum(when(is_latest, (col("turn") + 1) * col("members"))).over(
        range_window
    )
    backlog = (
        col("released") - F.sum("members").over(release_desc_window) - col("release")
    )
    min_later_backlog = F.min("backlog").over(
        release_desc_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    batch = struct("deadline", "quota", "turn", "members", "release", "room")
    return (
        batches.withColumn("released", released_by_end)
        .withColumn("backlog", when(col("release") >= col("first_slot"), backlog))
        .withColumn("room", least(min_later_backlog, col("released") - range_end))
        .filter(is_latest)
        .withColumn(
            "room",
            F.min("room").over(
                Window.partitionBy("quota", "turn").orderBy("first_slot")
            ),
        )
        .repartition(shuffle_partitions(batches.sparkSession), "first_slot")
        .groupBy("first_slot")
        .agg(sort_array(collect_list(batch), asc=False).alias("latest"))
        .select(range_end.alias("first_slot"), inline(expr(_BACKLOG_SQL)))
        .filter("waiting > 0")
        .selectExpr("first_slot", "batch.*", "batch.members - waiting AS member")
    )
