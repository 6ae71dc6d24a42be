import base64
import os
from functools import cache
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st

from quotabook.llm import queries
from quotabook.llm.token_counts import PieceCounter, count_tokens, read_vocabulary
from tests.comparing import assert_same_rows, pairs, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES


def count_greedy_subwords(word: bytes, vocabulary: set[bytes]) -> int:
    remaining, count = b" " + word, 0
    while remaining:
        match_length = next(
            (
                size
                for size in range(len(remaining), 0, -1)
                if remaining[:size] in vocabulary
            ),
            0,
        )
        if not match_length:
            return 0
        remaining, count = remaining[match_length:], count + 1
    return count


def expected_counts(rows, vocabulary: set[bytes]) -> list[dict]:
    count_subwords = cache(lambda word: count_greedy_subwords(word, vocabulary))
    doc_counts = [
        (doc_id, [count_subwords(word) for word in (text or "").encode().split()])
        for doc_id, text, *_ in rows
    ]
    return [
        {
            "doc_id": doc_id,
            "n_words": len(counts),
            "n_tokens": sum(counts) + counts.count(0),
            "n_unknown": counts.count(0),
        }
        for doc_id, counts in doc_counts
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.sets(st.from_regex(r" ?[ab]{0,4}", fullmatch=True), max_size=25),
    st.text("ab", min_size=1, max_size=12),
)
def test_automaton_agrees_with_greedy_longest_match(subwords, word):
    vocabulary = {subword.encode() for subword in subwords}
    assert PieceCounter.of(vocabulary).pieces_in(
        word.encode()
    ) == count_greedy_subwords(word.encode(), vocabulary)


def test_sample_token_counts_with_real_vocabulary(spark, sample_folder):
    vocabulary = set(
        read_vocabulary(
            Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
        )
    )
    texts = pairs(queries.read_table(spark, sample_folder), "doc_id", "text")
    assert_same_rows(
        collect_rows(queries.token_counts(spark, sample_folder)),
        expected_counts(texts.items(), vocabulary),
    )


def test_reads_wordpiece_and_tiktoken_vocabularies(tmp_path):
    (tmp_path / "pieces.txt").write_text("un\n##believ\n##able\n\n")
    (tmp_path / "ranks.tiktoken").write_bytes(
        base64.b64encode(b" un") + b" 0\n" + base64.b64encode(b"able") + b" 1\n"
    )
    assert read_vocabulary(tmp_path / "pieces.txt") == [b" un", b"believ", b"able"]
    assert read_vocabulary(tmp_path / "ranks.tiktoken") == [b" un", b"able"]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    vocabulary = {
        prefix + syllable.encode()
        for syllable in SYLLABLES["aa"][1:]
        for prefix in (b"", b" ")
    } | {b" "}
    assert_same_rows(
        collect_rows(count_tokens(odd_docs, vocabulary)),
        expected_counts(EDGE_CASE_ROWS, vocabulary),
    )
    assert count_tokens(no_docs, vocabulary).collect() == []
