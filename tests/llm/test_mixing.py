import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from quotabook.llm import queries
from quotabook.llm.mixing import SCHEDULE_COLUMNS, mix_sources, schedule_sources
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.settings import applied


def sources(spark, sizes: dict):
    names = [name for name, size in sizes.items() for _ in range(size)]
    return spark.createDataFrame(enumerate(names), "doc_id bigint, source string")


def assert_fair_schedule(rows: list[dict], weights: dict) -> None:
    blocks = sorted(
        {
            (row["slot"], row["source"], row["block"], row["release"], row["deadline"])
            for row in rows
        }
    )
    assert [slot for slot, *_ in blocks] == list(range(len(blocks)))
    block_counts = Counter()
    for slot, source, block, release, deadline in blocks:
        assert block == block_counts[source]
        assert (release, deadline) == (
            math.floor(block / weights[source]),
            math.ceil((block + 1) / weights[source]),
        )
        assert release <= slot < deadline
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - weight * (slot + 1)) < 1
            for name, weight in weights.items()
        )


def test_each_source_stays_within_one_block_of_target_share(spark, as_if_large):
    """Sorting by deadline alone would schedule the high-weight source far ahead of the twelve low-weight ones."""
    weights = {"heavy": 15, "middle": 4} | {f"light{i}": 1 for i in range(12)}
    docs = sources(spark, dict.fromkeys(weights, 30) | {"heavy": 900, "middle": 200})
    rows = collect_rows(mix_sources(docs, weights, block_size=3))
    assert [row["position"] for row in rows] == list(range(len(rows)))
    assert_fair_schedule(
        rows, {name: Fraction(weight, 31) for name, weight in weights.items()}
    )
    assert Counter(row["source"] for row in rows)["light0"] == 30


def test_token_shares_match_weights_for_variable_length_documents(spark):
    rows = [(n, "books", 50 + n % 40) for n in range(100)] + [
        (n, "chat", n % 7 or None) for n in range(100, 3000)
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, n_tokens int")
    weights = {"books": 0.25, "chat": 0.75}
    block_size = 100
    max_doc_tokens = 89
    mixed_rows = collect_rows(
        mix_sources(docs, weights, size="n_tokens", block_size=block_size)
    )
    assert len({row["position"] for row in mixed_rows}) == len(mixed_rows)
    assert sum(row["source"] == "chat" for row in mixed_rows) == 2900
    token_counts = Counter()
    for row in mixed_rows:
        assert (
            row["block"] == token_counts[row["source"]] // block_size
            and row["release"] <= row["slot"] < row["deadline"]
        )
        token_counts[row["source"]] += row["n_tokens"] or 1
        assert (
            abs(token_counts["books"] - weights["books"] * token_counts.total())
            < block_size + max_doc_tokens
        )


def test_sample_schedule_is_complete_and_fair_without_python_udfs(spark, sample_folder):
    schedule = queries.source_schedule(spark, sample_folder)
    rows = collect_rows(schedule)
    assert (
        len({row["position"] for row in rows})
        == queries.read_table(spark, sample_folder).count()
    )
    weights = {
        row["source"]: Fraction(row["weight"]).limit_denominator(4096) for row in rows
    }
    assert_fair_schedule([row for row in rows if row["in_mix"]], weights)
    assert not any(
        keyword in schedule._jdf.queryExecution().toString()
        for keyword in ("Python", "Arrow", "RDD")
    )


def test_caps_dominant_source_and_weights_small_sources_individually(spark):
    docs = sources(
        spark, {"huge": 600, "a": 100, None: 100} | {f"tiny{i}": 1 for i in range(5)}
    )
    rows = collect_rows(schedule_sources(docs, block_size=1, range_slots=100))
    assert {
        row["source"]: row["weight"]
        for row in rows
        if row["source"] in ("huge", None, "tiny0")
    } == {"huge": 202 / 407, None: 100 / 407, "tiny0": 1 / 407}
    mixed_counts = Counter(row["source"] for row in rows if row["in_mix"])
    assert (
        mixed_counts["a"] == mixed_counts[None] == 100
        and 200 <= mixed_counts["huge"] <= 207
    )
    assert len({row["position"] for row in rows}) == len(rows)


@pytest.mark.parametrize(
    "sizes",
    [[12_000] * 20 + [110, 50, 1], [20 + i % 37 for i in range(5000)]],
    ids=["rare sources", "thousands of sources"],
)
def test_sources_below_ceiling_retain_all_documents(spark, sizes):
    docs = spark.createDataFrame(enumerate(sizes), "source int, size int")
    docs = docs.selectExpr("source", "explode(sequence(1, size)) AS doc_id")
    assert mix_sources(docs).select("position").distinct().count() == sum(sizes)


@pytest.mark.parametrize("range_slots", [1, 7, 64])
def test_range_partitioned_schedule_matches_single_pass(spark, range_slots):
    sizes = {
        f"s{i:02}": size
        for i, size in enumerate([211, 97, 40, 40, 13, 7, 7, 7, 5, 3, 2, 1, 1, 1])
    }
    total = sum(sizes.values())
    block_counts = Counter()
    expected = []
    for slot in range(total):
        released = (
            name for name in sizes if block_counts[name] * total // sizes[name] <= slot
        )
        expected.append(
            min(
                released,
                key=lambda name: (
                    math.ceil((block_counts[name] + 1) * total / sizes[name]),
                    sizes[name],
                ),
            )
        )
        block_counts[expected[-1]] += 1
    rows = collect_rows(
        mix_sources(
            sources(spark, sizes), ceiling=100, block_size=1, range_slots=range_slots
        )
    )
    assert [row["source"] for row in rows] == expected
    assert_fair_schedule(
        rows, {name: Fraction(size, total) for name, size in sizes.items()}
    )


def test_explicit_weights_are_not_rounded(spark):
    weights = {"a": math.pi, "b": math.e, "c": math.sqrt(2), "rare": 0.001}
    rows = collect_rows(
        schedule_sources(
            sources(spark, dict.fromkeys(weights, 50) | {"rare": 1}), weights
        )
    )
    for row in rows:
        assert row["weight"] == pytest.approx(
            weights[row["source"]] / sum(weights.values()), rel=1e-9
        )
        assert row["release"] <= row["slot"] < row["deadline"]


def test_order_depends_on_seed_not_partitioning(spark):
    docs = sources(spark, {"a": 200, "b": 50, "unweighted": 3})
    weights = {"a": 0.7, "b": 0.3}
    rows = collect_rows(schedule_sources(docs, weights))
    excluded = {
        (row["weight"], row["slot"], row["in_mix"])
        for row in rows
        if row["source"] == "unweighted"
    }
    assert excluded == {(0, None, False)}
    with applied(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            collect_rows(schedule_sources(docs.repartition(5), weights)), rows
        )
    reseeded = collect_rows(schedule_sources(docs, weights, seed=1))
    assert {(row["doc_id"], row["position"]) for row in reseeded} != {
        (row["doc_id"], row["position"]) for row in rows
    }


@pytest.mark.parametrize("weights", [{}, {"a": 0}, {"a": 1, "b": -1}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        schedule_sources(sources(spark, {"a": 1}), weights)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    schedule = schedule_sources(odd_docs.withColumn("weight", lit("old")), block_size=2)
    assert schedule.columns == [*odd_docs.columns, *SCHEDULE_COLUMNS]
    rows = collect_rows(schedule)
    assert len({row["position"] for row in rows}) == len(EDGE_CASE_ROWS)
    assert_same_rows(
        [{name: row[name] for name in odd_docs.columns} for row in rows],
        collect_rows(odd_docs),
    )
    assert mix_sources(no_docs).isEmpty() and mix_sources(no_docs, {"web": 1}).isEmpty()
