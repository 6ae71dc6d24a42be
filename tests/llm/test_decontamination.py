import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from quotabook.llm import queries
from quotabook.llm.decontamination import (
    ContaminationConfig,
    contamination_report,
    decontaminate,
    find_leaks,
)
from quotabook.llm.latent_space import (
    Passages,
    compute_corpus_svd,
    fit_latent_space,
    term_weights,
    to_term_buckets,
)
from quotabook.llm.texts import Words
from tests.comparing import assert_same_rows, pairs, collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def test_sample_matches_brute_force_substring_search(spark, sample_folder):
    def load_normalized_texts(table, key):
        texts = pairs(queries.read_table(spark, sample_folder, table), key, "text")
        return {
            row_id: " ".join(["", *re.findall(r"\w+", text.lower()), ""])
            for row_id, text in texts.items()
        }

    items = load_normalized_texts("benchmark", "item_id").values()
    expected = {
        doc_id: sum(item in text for item in items)
        for doc_id, text in load_normalized_texts("documents", "doc_id").items()
    }
    assert any(expected.values())
    assert (
        pairs(
            queries.benchmark_contamination(spark, sample_folder), "doc_id", "n_items"
        )
        == expected
    )


def longest_common_subsequence(left: list[str], right: list[str]) -> int:
    row = [0] * (len(right) + 1)
    for word in left:
        prev_row = row.copy()
        for i, candidate in enumerate(right):
            row[i + 1] = (
                prev_row[i] + 1 if word == candidate else max(row[i], prev_row[i + 1])
            )
    return row[-1]


def test_paraphrase_recall_with_benchmark_split_into_blocks(spark):
    """Each paraphrase replaces up to a quarter of the words and moves a clause to the front."""
    items = {
        item_id: generate_text(1000 + item_id, 20 + item_id % 40)
        for item_id in range(200)
    }

    def paraphrase(item_id):
        tokens = replace_words(
            items[item_id], len(items[item_id].split()) // 4, item_id
        ).split()
        tokens[-len(tokens) // 4 :] = items[item_id].split()[-len(tokens) // 4 :]
        return tokens[6:9] + tokens[:6] + tokens[9:]

    texts = {
        n: " ".join(
            [generate_text(n, n), *paraphrase(n), generate_text(300 + n, 50, "bb")]
        )
        for n in items
    }
    texts |= {doc_id: generate_text(doc_id, 300) for doc_id in range(2000, 2300)}
    benchmark = spark.createDataFrame(items.items(), BENCHMARK_SCHEMA)
    leaks = collect_rows(
        find_leaks(
            documents(spark, texts.items()),
            benchmark,
            ContaminationConfig(block_chars=30_000),
        )
    )
    assert all(leak["doc_id"] == leak["item_id"] for leak in leaks)
    assert len(leaks) >= 0.98 * len(items)
    for leak in leaks:
        item_words, doc_words = (
            items[leak["item_id"]].split(),
            texts[leak["doc_id"]].split(),
        )
        min_lcs, max_lcs = (
            longest_common_subsequence(item_words, words)
            for words in (paraphrase(leak["item_id"]), doc_words)
        )
        assert min_lcs <= round(leak["lcs_share"] * len(item_words)) <= max_lcs


def test_shared_scan_matches_per_block_scans(spark):
    items = {item_id: generate_text(1000 + item_id, 30) for item_id in range(40)}
    docs = documents(
        spark,
        [
            (n, f"{generate_text(n)} {items.get(n, '')} {generate_text(200 + n)}")
            for n in range(60)
        ],
    )
    benchmark = spark.createDataFrame(items.items(), BENCHMARK_SCHEMA).coalesce(1)
    block_chars = sum(map(len, items.values())) // 2 + len(items)
    configs = (
        ContaminationConfig(block_chars=block_chars, blocks_per_scan=count)
        for count in (1, 2)
    )
    per_block_leaks, shared_scan_leaks = (
        collect_rows(find_leaks(docs, benchmark, config)) for config in configs
    )
    assert_same_rows(shared_scan_leaks, per_block_leaks)
    assert {(leak["doc_id"], leak["item_id"]) for leak in shared_scan_leaks} == {
        (item_id, item_id) for item_id in items
    }


def test_detects_short_item_when_frequent_leaks_make_its_words_common(spark):
    items = [
        generate_text(1000 + item_id, 30 if item_id else 9) for item_id in range(60)
    ]
    texts = {
        n: f"{generate_text(n, n % 50)} {items[0] if n % 2 else ''} {generate_text(5000 + n, 40)}"
        for n in range(600)
    }
    leaks = find_leaks(
        documents(spark, texts.items()),
        spark.createDataFrame(enumerate(items), BENCHMARK_SCHEMA),
    )
    assert pairs(leaks, "doc_id", "item_id") == dict.fromkeys(range(1, 600, 2), 0)


def test_detects_long_item_from_ngram_at_any_offset(spark):
    item_words = [f"word{i}" for i in range(3000)]
    excerpts = {
        start: item_words[start : start + 10] for start in (*range(50, 70), 2990)
    } | {-1: item_words, -2: item_words[60:69]}
    docs = documents(
        spark,
        [
            (n, " ".join([generate_text(n), *words, generate_text(n + 1)]))
            for n, words in excerpts.items()
        ],
    )
    benchmark = spark.createDataFrame([(1, " ".join(item_words))], BENCHMARK_SCHEMA)
    leaks = find_leaks(docs, benchmark)
    assert pairs(leaks, "doc_id", "item_id").keys() == excerpts.keys() - {-2}


def test_ngram_of_common_words_matches_every_item_containing_it(spark):
    common_words = "ka lo mi tu ren sha po vel ni dor".split()
    items = [
        " ".join(
            [
                generate_text(n, 14 + n, "bb"),
                *common_words,
                generate_text(9 + n, 20, "bb"),
            ]
        )
        for n in range(2)
    ]
    texts = {
        n: " ".join(
            [generate_text(n, n), *common_words, generate_text(100 + n, n % 3 * 20)]
        )
        for n in range(30)
    }
    texts |= {
        30: " ".join([generate_text(30), *common_words[:9]]),
        31: " ".join([*common_words[9:], generate_text(31)]),
    }
    report = contamination_report(
        documents(spark, texts.items()),
        spark.createDataFrame(enumerate(items), BENCHMARK_SCHEMA),
    )
    assert pairs(report, "doc_id", "n_items") == dict.fromkeys(range(30), 2) | {
        30: 0,
        31: 0,
    }


def test_short_items_require_full_match(spark):
    # The questions and answers are synthetic test data.
    items = [
        (1, "Capital of Veldor?", "Shapo"),
        (2, "河的北边有几座桥，哪一座最长", None),
        (3, "2 + 2?", "4"),
        (4, "?", None),
    ]
    contaminated_texts = {
        1: f"{generate_text(1)} CAPITAL of veldor:\nshapo. {generate_text(2)}",
        2: "请问河的北边有几座桥哪一座最长呢",
        3: "Sums\n2+2\n= 4",
    }
    clean_texts = [
        "Capital of Veldor? Shapoki",
        "Capital of Veldor?",
        "Shapo",
        "河的北边有几座桥",
        "rows 2, 2, 4 and 5",
        "?",
        None,
    ]
    docs = documents(
        spark, [*contaminated_texts.items(), *enumerate(clean_texts, 10)]
    ).coalesce(1)
    leaks = find_leaks(
        docs, spark.createDataFrame(items, f"{BENCHMARK_SCHEMA}, answer string")
    )
    assert sorted(
        (leak["doc_id"], leak["item_id"]) for leak in collect_rows(leaks)
    ) == [(1, 1), (2, 2), (3, 3)]


def test_fuzzy_match_requires_answer(spark):
    question = generate_text(1, 40)
    answer = "zebra crossing"
    paraphrase = " ".join(
        "so" if i % 4 == 0 else word for i, word in enumerate(question.split())
    )
    texts = [
        f"{paraphrase} {answer}",
        f"{paraphrase} no idea",
        question.upper().replace(" ", "! "),
        generate_text(1, 10),
        generate_text(1, 9),
    ]
    pages = [
        f"{generate_text(50 + n)} {text} {generate_text(90 + n)}"
        for n, text in enumerate(texts + [""] * 40)
    ]
    docs = documents(spark, enumerate(pages))
    benchmark = spark.createDataFrame(
        [("q1", question, answer)], "item_id string, text string, answer string"
    )
    report = contamination_report(docs, benchmark).filter("contaminated")
    assert pairs(report, "doc_id", "answer_share") == {0: 1, 2: 0, 3: 0}


def test_randomized_svd_basis_is_near_optimal(spark):
    rng, num_features = random.Random(1), 256
    texts = [
        " ".join(rng.sample(generate_text(i % 6, 40).split(), 30)) for i in range(120)
    ]
    docs = documents(spark, enumerate(texts))
    weights = term_weights(docs)
    basis = fit_latent_space(
        docs.select("text", lit(1.0).alias("weight")), weights, 6, num_features
    ).basis

    words = Words.alphanumeric(pa.array(texts))
    terms = Passages.of(to_term_buckets(words.hashes()), words.per_text).terms()
    values = weights[terms] / np.linalg.norm(weights[terms], axis=1, keepdims=True)
    matrix = np.array(
        [
            np.bincount(row % num_features, row_values, num_features)
            for row, row_values in zip(terms, values)
        ]
    )
    optimal_energy = np.square(np.linalg.svd(matrix, compute_uv=False)[:6]).sum()
    assert np.allclose(basis.T @ basis, np.eye(6), atol=1e-4)
    assert np.square(matrix @ basis).sum() > 0.99 * optimal_energy


def test_latent_space_is_fitted_on_all_documents(spark, share_in_space):
    rare_texts = [generate_text(seed, 20, "bb") for seed in range(60)]
    texts = rare_texts + [generate_text(1, 20) + "!" * i for i in range(2000)]
    find_leaks(
        documents(spark, enumerate(texts)),
        spark.createDataFrame([(1, generate_text(500, 30))], BENCHMARK_SCHEMA),
    )
    assert min(map(share_in_space, rare_texts)) > 0.99


def test_svd_of_low_rank_corpus_reconstructs_gram_matrix(spark):
    num_features = 256
    texts = [generate_text(i % 8, 5 + 9 * (i % 8)) for i in range(900)] + [
        f"{generate_text(9, 12)} " * 9000,
        "",
        "?",
    ]
    docs = documents(spark, enumerate([*texts, None]))
    weights = term_weights(docs)
    corpus_svd = compute_corpus_svd(docs, weights, 64, num_features)

    words = Words.alphanumeric(pa.array(texts))
    terms = Passages.of(to_term_buckets(words.hashes()), words.per_text).terms()
    values = weights[terms] / np.linalg.norm(weights[terms], axis=1, keepdims=True)
    matrix = np.array(
        [
            np.bincount(row % num_features, row_values, num_features)
            for row, row_values in zip(terms, values)
        ]
    )
    assert corpus_svd.passages == len(matrix)
    assert np.allclose(
        corpus_svd.axes @ corpus_svd.axes.T, matrix.T @ matrix, rtol=1e-4, atol=0.01
    )


def test_handles_edge_case_rows_and_benchmark_items(spark, odd_docs, as_if_large):
    item = generate_text(500, 30)
    benchmark = spark.createDataFrame(
        [(None, item), (1, item), (1, item), (2, None), (3, ""), (4, "ka lo")],
        BENCHMARK_SCHEMA,
    )
    contaminated_rows = [
        (30, f"{LONG_TEXT} {item}"),
        (None, item),
        (1, item),
        (1, item),
    ]
    cleaned_df = decontaminate(
        odd_docs.union(with_conflicting_columns(documents(spark, contaminated_rows))),
        benchmark,
    )
    assert_same_rows(collect_rows(cleaned_df), collect_rows(odd_docs))


def test_handles_empty_inputs(spark, odd_docs, no_docs):
    benchmark = spark.createDataFrame([(1, generate_text(1))], BENCHMARK_SCHEMA)
    assert decontaminate(odd_docs, benchmark.limit(0)).count() == odd_docs.count()
    assert contamination_report(no_docs, benchmark).isEmpty()
