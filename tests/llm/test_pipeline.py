import pytest

import corpus_pipeline
from quotabook.sources.scratch import materialize
from tests.comparing import pairs, collect_rows
from tests.llm.corpus import documents, replace_words, generate_text

BENCHMARK_TEXT = generate_text(500, 30)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    spark.createDataFrame(
        [(1, BENCHMARK_TEXT)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_expected_documents(spark, folder):
    clean_texts = {
        doc_id: generate_text(doc_id, 150, "aa" if doc_id % 2 else "bb")
        for doc_id in range(32)
    }
    rows = [
        (n, f"{text}\nPage {n} of 32", "aa" if n % 2 else "bb", f"site{n // 16}")
        for n, text in clean_texts.items()
    ]
    rows += [
        (40, "1234 !!"),
        (41, f"{generate_text(3, 150)} ka"),
        (42, f"{generate_text(42)} {BENCHMARK_TEXT}"),
        (43, replace_words(clean_texts[5], 1, 1)),
    ]
    duplicate_ids = set(range(50, 55))
    rows += [(doc_id, clean_texts[1]) for doc_id in duplicate_ids]
    docs = documents(spark, rows)
    dropped_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, folder))
        assert output_df.dtypes == docs.dtypes
        dropped_ids_by_stage[name] = (
            pairs(docs, "doc_id", "lang").keys()
            - pairs(output_df, "doc_id", "lang").keys()
        )
        docs = output_df
    assert dropped_ids_by_stage == {
        "language_id": {40},
        "line_dedup": duplicate_ids,
        "near_dedup": {41, 43},
        "decontamination": {42},
    }

    mixed_rows = collect_rows(corpus_pipeline.STAGES[-1][1](spark, docs, folder))
    assert [row["source"] for row in mixed_rows] == (["site0"] * 8 + ["site1"] * 8) * 2
    assert {row["doc_id"]: row["text"] for row in mixed_rows} == clean_texts | {
        0: f"{clean_texts[0]}\nPage 0 of 32"
    }
    assert all(row["n_chars"] == len(row["text"]) for row in mixed_rows)


def test_decontamination_fits_latent_space_on_both_ends_of_long_text(
    spark, folder, share_in_space
):
    prefix = generate_text(1, 24, "bb")
    suffix = generate_text(2, 24, "cc")
    docs = documents(
        spark, [(1, f"{prefix} {'ka ' * 2400}{suffix}"), (2, BENCHMARK_TEXT)]
    )
    assert [
        row["doc_id"]
        for row in collect_rows(
            corpus_pipeline.remove_benchmark_leaks(spark, docs, folder)
        )
    ] == [1]
    assert min(share_in_space(prefix), share_in_space(suffix)) > 0.99


def test_language_model_trains_on_both_ends_of_long_text(spark, folder):
    prefix = generate_text(1, 40, "cc")
    suffix = "αυτό δεν είναι γνωστή γλώσσα"
    labelled_rows = [
        (1, f"{prefix} {generate_text(2, 2000)} {suffix}", "aa"),
        (2, generate_text(3, 2000, "bb"), "bb"),
    ]
    docs = documents(
        spark,
        [
            *labelled_rows,
            (3, prefix, None),
            (4, suffix, None),
            (5, "שפה לא מוכרת", None),
        ],
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert sorted(row["doc_id"] for row in collect_rows(filtered_df)) == [1, 2, 3, 4]


def test_handles_edge_case_rows(spark, folder, odd_docs):
    odd_docs.write.parquet(f"{folder}/documents.parquet")
    mixed_df = corpus_pipeline.run(spark, folder)
    assert mixed_df.columns[: len(odd_docs.columns)] == odd_docs.columns
    assert {row["doc_id"] for row in collect_rows(mixed_df)} >= {None, 1, 6}


def test_handles_empty_input(spark, folder, no_docs):
    no_docs.write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
