import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quotabook.llm import queries
from quotabook.llm.masked_model import (
    NUM_CLASSES,
    PADDING_INDEX,
    OWN_INPUTS,
    CONTEXT_OFFSETS,
    Network,
    score_documents,
    tokenize,
    train_masked_model,
)
from tests.comparing import pairs, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

PHRASES = [f"open{i} middle{i} close{i}" for i in range(10)]


def generate_patterned_text(seed: int) -> str:
    return " ".join(random.Random(seed).choices(PHRASES, k=100))


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark, [(seed, generate_patterned_text(seed)) for seed in range(400)]
    )


@pytest.fixture(scope="module")
def model(corpus):
    return train_masked_model(corpus, shard_tokens=30_000)


def test_gradient_matches_finite_differences(model):
    rng = np.random.default_rng(1)
    weights = rng.normal(0, 0.3, len(model.weights))
    windows = rng.integers(PADDING_INDEX + 1, size=(50, len(CONTEXT_OFFSETS)))
    classes = rng.integers(NUM_CLASSES, size=50)
    gradient = Network(weights).gradient(windows, classes)
    for direction in rng.normal(0, 1e-7, (5, len(weights))):
        log_prob_plus, log_prob_minus = (
            Network(weights + sign * direction)
            .log_probabilities(windows, classes)
            .mean()
            for sign in (1, -1)
        )
        assert (log_prob_minus - log_prob_plus) / 2 == pytest.approx(
            gradient @ direction, rel=1e-3
        )


def test_masked_token_distribution_uses_left_and_right_context(model):
    vocabulary = " ".join(PHRASES).split()

    def predict_token_probs(left, right):
        words = tokenize(pa.array([f"{left} {token} {right}" for token in vocabulary]))
        return dict(zip(vocabulary, np.exp(model.log_probabilities(words)[0][2::5])))

    baseline_probs = predict_token_probs("close0 open3", "close3 open1")
    assert sum(baseline_probs.values()) == pytest.approx(1, abs=0.02)
    assert baseline_probs["middle3"] > 0.8
    assert (
        predict_token_probs("close0 open3", "close5 open1")["middle5"]
        > 5 * baseline_probs["middle5"]
    )
    assert (
        predict_token_probs("close0 open5", "close3 open1")["middle5"]
        > 5 * baseline_probs["middle5"]
    )


def test_shuffling_unseen_text_increases_pseudo_perplexity(spark, model):
    text = generate_patterned_text(1000)
    shuffled = " ".join(random.Random(1).sample(text.split(), 300))
    scores = pairs(
        score_documents(documents(spark, [(1, text), (2, shuffled)]), model),
        "doc_id",
        "pseudo_perplexity",
    )
    assert scores[1] < 2 and scores[2] > 30


def test_model_is_independent_of_partitioning(corpus, model):
    assert np.array_equal(
        train_masked_model(corpus.repartition(7), shard_tokens=30_000).weights,
        model.weights,
    )


def test_tokens_outside_in_memory_vocabulary_are_scored_by_their_counts(
    spark, as_if_large
):
    training_docs = documents(
        spark, [(seed, generate_text(seed, 300)) for seed in range(100)]
    )
    docs = training_docs.union(
        documents(
            spark, [(100, generate_text(100, 300)), (101, generate_text(101, 50, "bb"))]
        )
    )
    small_vocab_model, full_vocab_model = (
        train_masked_model(training_docs, vocabulary_size=size)
        for size in (OWN_INPUTS, 10**6)
    )
    assert len(full_vocab_model.vocabulary.hashes) > 10 * len(
        small_vocab_model.vocabulary.hashes
    )
    scored_dfs = (
        score_documents(docs, trained_model)
        for trained_model in (small_vocab_model, full_vocab_model)
    )
    small_vocab_scores, full_vocab_scores = (
        pairs(df, "doc_id", "pseudo_log_likelihood") for df in scored_dfs
    )
    assert small_vocab_scores == pytest.approx(full_vocab_scores, abs=1e-3)


def test_model_outperforms_unigram_baseline_on_sample(spark, sample_folder):
    texts = pairs(queries.read_table(spark, sample_folder), "doc_id", "text")
    counts = Counter(word for text in texts.values() for word in text.lower().split())
    total = counts.total()
    rows = collect_rows(queries.pseudo_likelihoods(spark, sample_folder))
    assert len(rows) == len(texts) and all(
        row["n_tokens"] == len(texts[row["doc_id"]].split()) for row in rows
    )
    unigram_log_likelihood = sum(
        count * math.log(count / total) for count in counts.values()
    )
    assert (
        sum(row["pseudo_log_likelihood"] for row in rows)
        > unigram_log_likelihood + 0.3 * total
    )


@pytest.mark.parametrize("training", ["odd_docs", "no_docs"])
def test_handles_edge_case_rows_and_empty_input(request, training, odd_docs, no_docs):
    trained_model = train_masked_model(
        request.getfixturevalue(training), vocabulary_size=100
    )
    rows = collect_rows(score_documents(odd_docs, trained_model))
    assert Counter((row["doc_id"], row["n_tokens"]) for row in rows) == Counter(
        (doc_id, len((text or "").split())) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    for row in rows:
        assert (
            -math.inf < row["pseudo_log_likelihood"] < 0
            if row["n_tokens"]
            else row["pseudo_log_likelihood"] == 0
        )
        assert (row["pseudo_perplexity"] is None) == (row["n_tokens"] == 0)
    assert (
        len({row["pseudo_log_likelihood"] for row in rows if row["doc_id"] == 1}) == 1
    )
    assert score_documents(no_docs, trained_model).collect() == []
