import re
import string
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from quotabook.llm import queries
from quotabook.llm.near_duplicates import (
    MinHashJoin,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.comparing import assert_same_rows, pairs, collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, size: int) -> set:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, 1))
    } - {()}


def expected_duplicate_groups(texts: dict[int, str], join: MinHashJoin) -> list[dict]:
    shingle_sets = {
        doc_id: shingles(text, join.shingle_words) for doc_id, text in texts.items()
    }
    doc_ids_by_shingle = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            doc_ids_by_shingle[shingle].append(doc_id)
    components = {doc_id: {doc_id} for doc_id in texts}
    for (a, b), intersection_size in Counter(
        pair for ids in doc_ids_by_shingle.values() for pair in combinations(ids, 2)
    ).items():
        if 100 * intersection_size >= join.percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": min(ids),
            "kept": doc_id == min(ids),
        }
        for doc_id, ids in components.items()
    ]


def test_sample_matches_exact_all_pairs_jaccard(spark, sample_folder):
    texts = pairs(queries.read_table(spark, sample_folder), "doc_id", "text")
    expected = expected_duplicate_groups(
        texts, MinHashJoin(shingle_words=3, percent=85)
    )
    assert_same_rows(
        collect_rows(queries.near_duplicates(spark, sample_folder)), expected
    )


def test_splitting_group_into_blocks_preserves_connected_components(spark, as_if_large):
    """Variants span a range of similarities to the original, and chains of successive edits diverge far from it."""
    original = generate_text(1, 200)
    texts = [replace_words(original, seed % 9, seed) for seed in range(90)]
    for chain in range(4):
        text = replace_words(original, 3 * chain, 100 + chain)
        for step in range(8):
            texts.append(text := replace_words(text, 3, 200 + 10 * chain + step))
    texts = {(i * 37) % 127: text for i, text in enumerate(texts)}
    join = MinHashJoin(shingle_words=3, percent=85, block_documents=8)
    expected = expected_duplicate_groups(texts, join)
    assert 10 < sum(row["kept"] for row in expected) < 60
    assert_same_rows(
        collect_rows(near_duplicate_groups(documents(spark, texts.items()), join)),
        expected,
    )


def test_pages_sharing_only_a_template_are_linked_only_through_shorter_pages(spark):
    template = generate_text(1, 150)
    texts = {
        seed: f"{template} {generate_text(seed, 14 + seed % 20, 'bb')}"
        for seed in range(10, 90)
    }
    texts |= {
        5: f"{template} ka",
        95: replace_words(texts[39], 1, 1),
        96: generate_text(1, 135),
    }
    join = MinHashJoin(shingle_words=3, percent=85, block_documents=8)
    expected = expected_duplicate_groups(texts, join)
    assert 10 < sum(row["kept"] for row in expected) < 60
    assert_same_rows(
        collect_rows(near_duplicate_groups(documents(spark, texts.items()), join)),
        expected,
    )


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    words = [f"w{i}" for i in range(60)]
    texts = {
        1: " ".join(words[:22]),
        2: " ".join(words[:19]),
        3: " ".join(words[30:52]),
        4: " ".join(words[30:48]),
        5: "Two Words",
        6: " two\twords\n",
        7: "É",
        8: "é",
        9: "words two",
    }
    groups = near_duplicate_groups(
        documents(spark, texts.items()), MinHashJoin(shingle_words=3, percent=85)
    )
    assert pairs(groups, "doc_id", "component_id") == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
        5: 5,
        6: 5,
        7: 7,
        8: 8,
        9: 9,
    }


@pytest.mark.parametrize("percent, collisions", [(85, 39), (80, 34), (100, 64)])
def test_match_threshold(percent, collisions):
    assert MinHashJoin(percent=percent).least_collisions == collisions


def test_keeps_one_document_per_group_with_edge_case_rows(spark, odd_docs):
    duplicates_df = documents(
        spark,
        [
            (20, replace_words(LONG_TEXT, 500, 1)),
            (21, generate_text(6)),
            (22, ""),
            (None, generate_text(1)),
        ],
    )
    deduplicated_df = drop_near_duplicates(
        odd_docs.union(with_conflicting_columns(duplicates_df))
    )
    assert deduplicated_df.columns == odd_docs.columns
    assert Counter(row["doc_id"] for row in collect_rows(deduplicated_df)) == Counter(
        [1, 2, 3, 4, 5, 6, 6, 22, -(2**63), *[None] * 3]
    )


def test_handles_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).isEmpty()
