import re
import unicodedata
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from quotabook.llm.texts import SLICE_BYTES, Words, iter_text_slices

TEXTS = st.lists(
    st.text("ab \n\t\x00é😀.中\u0301\xa07", max_size=60) | st.text(max_size=40),
    max_size=6,
)


def to_word_lists(words: Words) -> list[list[str]]:
    all_words = [
        words.joined.raw[start:end].decode()
        for start, end in zip(words.starts, words.ends)
    ]
    return [
        all_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_whitespace_tokenization_gives_one_hash_per_distinct_word(texts):
    words = Words.between_blanks(pa.array(texts, pa.string()))
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    assert to_word_lists(words) == expected
    all_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


@settings(deadline=None, database=None)
@given(TEXTS)
def test_alphanumeric_tokenization_supports_any_unicode_script(texts):
    def tokenize(text):
        groups = groupby(text, lambda char: unicodedata.category(char)[0] in "LMN")
        return ["".join(chars) for is_word, chars in groups if is_word]

    array = pa.array(texts, pa.string())
    assert to_word_lists(Words.alphanumeric(array)) == [
        tokenize(text) for text in pc.utf8_lower(array).to_pylist()
    ]


def test_word_hash_depends_on_every_byte():
    variants = [
        "a" * index + "b" + "a" * (size - index - 1)
        for size in range(1, 50)
        for index in range(size)
    ]
    assert len(set(Words.between_blanks(pa.array(variants)).hashes())) == len(variants)


def test_slices_cover_all_texts_with_bounded_size():
    texts = pa.array(["x" * (SLICE_BYTES // 3)] * 10 + ["y" * 3 * SLICE_BYTES, ""])
    batches = [texts[text_slice].to_pylist() for text_slice in iter_text_slices(texts)]
    assert sum(batches, []) == texts.to_pylist()
    assert all(sum(map(len, batch[1:])) <= SLICE_BYTES for batch in batches)
