import math
import random
from collections import Counter

import numpy as np
import pytest

from quotabook.llm import queries
from quotabook.llm.language import (
    SEGMENT_BYTES,
    CrossParser,
    filter_by_language,
    train_language_model,
)
from quotabook.llm.phrase_counts import MIN_RELATIVE_FREQUENCY
from tests.comparing import collect_rows
from tests.llm.corpus import SYLLABLES, documents, generate_text


@pytest.fixture(scope="module")
def labelled(spark):
    return documents(
        spark,
        [
            (seed, generate_text(seed, 60, lang), lang)
            for lang in SYLLABLES
            for seed in range(40)
        ],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled)


def predict_languages(spark, model, texts) -> list[dict]:
    predictions_df = (
        documents(spark, enumerate(texts))
        .orderBy("doc_id")
        .select(model.identify().alias("verdict"))
    )
    return collect_rows(predictions_df.select("verdict.*"))


@pytest.mark.parametrize("seed", range(10))
def test_phrase_counts_match_naive_substring_search(seed):
    rng = random.Random(seed)
    sample = bytes(rng.choices(b"abc", k=rng.randint(1, 400)))
    segments = [
        bytes(rng.choices(b"abcd", [9, 9, 9, 1], k=SEGMENT_BYTES)) for _ in range(5)
    ]

    def naive_phrase_count(text):
        count, start = 0, 0
        while start < len(text):
            end = start + 1
            while end < len(text) and text[start : end + 1] in sample:
                end += 1
            count, start = count + 1, end
        return count

    transposed_bytes = np.array(
        [list(segment) for segment in segments], np.uint8
    ).T.tobytes()
    assert CrossParser.of(sample).count_phrases(transposed_bytes).tolist() == [
        naive_phrase_count(segment) for segment in segments
    ]


def test_held_out_accuracy_on_sample(spark, sample_folder):
    labels = queries.read_table(spark, sample_folder).select("doc_id", "lang")
    rows = collect_rows(
        queries.predicted_languages(spark, sample_folder).join(labels, "doc_id")
    )
    held_out_correct = [
        row["lang_pred"] == row["lang"] for row in rows if row["held_out"]
    ]
    assert 0.2 < len(held_out_correct) / len(rows) < 0.3
    assert np.mean(held_out_correct) > 0.98
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_prediction_uses_full_text_and_ignores_case(spark, model):
    mostly_cc = generate_text(100, 300, "aa") + " " + generate_text(101, 900, "cc")
    texts = [
        mostly_cc,
        generate_text(102, 5, "cc").upper() + "!!! 123",
        generate_text(103, 4, "bb"),
    ]
    assert [
        prediction["language"] for prediction in predict_languages(spark, model, texts)
    ] == ["cc", "cc", "bb"]


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = predict_languages(
        spark, model, [None, "", "12 + 3 = 15", "😀 \u0301"]
    )
    assert {
        (prediction["language"], prediction["score"]) for prediction in predictions
    } == {("und", 0)}


def test_training_sample_ignores_duplicates_and_row_order(labelled, model):
    retrained_model = train_language_model(
        labelled.union(labelled.filter("doc_id < 5")).repartition(5)
    )
    assert all(
        np.array_equal(retrained_model.parsers[lang].moves, parser.moves)
        for lang, parser in model.parsers.items()
    )


def test_rejects_too_many_languages(labelled):
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_model(labelled, most_languages=2)


def test_filter_drops_unknown_scripts_and_unselected_languages(spark, model):
    docs = documents(
        spark,
        [
            (1, generate_text(200)),
            (2, generate_text(201, lang="bb")),
            (3, "αυτό δεν είναι γνωστή γλώσσα"),
        ],
    )
    assert [row.doc_id for row in filter_by_language(docs, model).collect()] == [1, 2]
    assert [
        row.doc_id for row in filter_by_language(docs, model, ["bb"]).collect()
    ] == [2]


def test_handles_edge_case_rows_with_single_language(odd_docs):
    filtered_df = filter_by_language(odd_docs, train_language_model(odd_docs))
    assert filtered_df.columns == odd_docs.columns
    assert sorted(row["doc_id"] or 0 for row in collect_rows(filtered_df)) == [
        0,
        1,
        1,
        5,
        6,
        6,
    ]


def test_model_without_training_data_identifies_no_language(spark, odd_docs, no_docs):
    empty_model = train_language_model(no_docs)
    assert predict_languages(spark, empty_model, [generate_text(1)]) == [
        {"language": "und", "score": 0, "phrase_bytes": 1}
    ]
    assert filter_by_language(odd_docs, empty_model).isEmpty()
    assert filter_by_language(no_docs, empty_model).isEmpty()


def test_full_text_training_matches_naive_phrase_counting(spark):
    rows = [
        (seed, generate_text(seed, 100, lang), lang)
        for lang in SYLLABLES
        for seed in range(200)
    ]
    rows += [(200, "xy", lang) for lang in SYLLABLES]
    texts = [
        f"{generate_text(300, 12, lang)} xy {generate_text(301, 3)}"
        for lang in SYLLABLES
    ]

    def compute_code_length(lang, text):
        words = [
            f"{word} "
            for _, training_text, label in rows
            if label == lang
            for word in training_text.split()
        ]
        window_counts = Counter(
            word[start : start + 8]
            for word in map(str.encode, words)
            for start in range(len(word))
        )
        prefix_counts = Counter()
        longest_match_counts = Counter()
        for suffix, count in window_counts.items():
            prefix_counts.update(
                {suffix[: end + 1]: count for end in range(len(suffix))}
            )
        vocabulary = {
            prefix
            for prefix, count in prefix_counts.items()
            if len(prefix) == 1
            or count >= MIN_RELATIVE_FREQUENCY * window_counts.total()
        }
        assert len(vocabulary) < len(prefix_counts)

        def match_longest_prefix(data):
            return next(
                (data[:size] for size in range(8, 1, -1) if data[:size] in vocabulary),
                data[:1],
            )

        for suffix, count in window_counts.items():
            longest_match_counts[match_longest_prefix(suffix)] += count
        suffix, total_bits = f"{text} ".encode(), 0
        while phrase := match_longest_prefix(suffix):
            total_bits += math.log2(
                (window_counts.total() + len(vocabulary) + 1)
                / (longest_match_counts[phrase] + 1)
            )
            suffix = suffix.removeprefix(phrase)
        return total_bits

    docs_with_duplicates = documents(spark, rows + rows[:5] * 20).repartition(5)
    for text, prediction in zip(
        texts,
        predict_languages(
            spark, train_language_model(docs_with_duplicates, excerpts=None), texts
        ),
        strict=True,
    ):
        (best_bits, language), (second_best_bits, _), _ = sorted(
            (compute_code_length(lang, text), lang) for lang in SYLLABLES
        )
        assert (prediction["language"], prediction["score"]) == (
            language,
            pytest.approx(1 - best_bits / second_best_bits, rel=1e-12),
        )


def test_full_text_training_handles_edge_cases_and_enforces_language_limit(
    labelled, odd_docs, no_docs
):
    filtered_df = filter_by_language(
        odd_docs, train_language_model(odd_docs, excerpts=None)
    )
    assert sorted(row["doc_id"] or 0 for row in collect_rows(filtered_df)) == [
        0,
        1,
        1,
        5,
        6,
        6,
    ]
    assert train_language_model(no_docs, excerpts=None).parsers == {}
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_model(labelled, excerpts=None, most_languages=2)
