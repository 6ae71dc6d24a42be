"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's training sample, using a suffix
automaton that takes one transition per byte. Encoding a phrase costs log2(sample length) bits, so the phrase
count times that cost, divided by the text length, estimates the cross-entropy. The language with the lowest
cross-entropy is predicted.

The model can also be trained on all of a language's text instead of a sample. The automaton is then built from
exact phrase counts, and more frequent phrases cost fewer bits to encode.
"""

from collections.abc import Collection
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    explode,
    greatest,
    length,
    lit,
    min_by,
    pmod,
    regexp_extract_all,
    shiftright,
    sort_array,
    substring,
    xxhash64,
)

from quotabook.functions.columns import ColumnOrName
from quotabook.llm.phrase_counts import PhraseCounts, count_common_phrases
from quotabook.llm.texts import (
    Joined,
    map_text_column,
    sizes_to_offsets,
    sanitize_text,
    to_struct_array,
    segment_sums,
)
from quotabook.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
# Texts are split into segments of this many bytes for vectorized parsing. Phrases never cross a segment boundary.
SEGMENT_BYTES = 256

_PREDICTION_SCHEMA = "language string, score double, phrase_bytes double"


@dataclass(frozen=True)
class CrossParser:
    """A language's phrase automaton, stored as a transition table in which a failed transition starts a new phrase.

    Column 0 represents bytes outside the language's alphabet. The first rows, one per column, are the states
    reached after the first byte of a phrase, so the number of visits to them is the phrase count. A phrase costs
    `bits_per_phrase` minus the `saved_bits` of each state it visits.
    """

    column_of_byte: bytes
    moves: np.ndarray
    bits_per_phrase: float
    saved_bits: np.ndarray | None = None

    @classmethod
    def of(cls, sample: bytes) -> "CrossParser":
        alphabet = bytes(sorted(set(sample)))
        column_of_byte = bytes(alphabet.find(byte) + 1 for byte in range(256))
        states = _build_suffix_automaton(sample.translate(column_of_byte))
        num_symbols = len(alphabet) + 1
        phrase_start_states = [
            {},
            *(states[states[0][column]] for column in range(1, num_symbols)),
        ]
        num_states = num_symbols + len(states)
        transitions = np.tile(
            np.arange(num_symbols, dtype=np.min_scalar_type(num_states)),
            (num_states, 1),
        )
        for row, state in enumerate(phrase_start_states + states):
            for column, target in state.items():
                transitions[row, column] = num_symbols + target
        return cls(column_of_byte, transitions, float(np.log2(len(sample) + 2)))

    @classmethod
    def of_counts(cls, phrase_counts: PhraseCounts) -> "CrossParser":
        """Build a parser with one state per phrase. A phrase's cost depends on how often it is the longest match."""
        alphabet = phrase_counts.alphabet
        phrases = np.insert(phrase_counts.phrases, 0, 0)
        column_of_byte = bytes(alphabet.find(byte) + 1 for byte in range(256))
        num_symbols = len(alphabet) + 1
        num_states = len(phrases)
        parents = np.searchsorted(phrases, phrases >> 8)
        columns = np.searchsorted(phrases, phrases & 0xFF)
        transitions = np.tile(
            np.arange(num_symbols, dtype=np.min_scalar_type(num_states)),
            (num_states, 1),
        )
        transitions[parents[num_symbols:], columns[num_symbols:]] = np.arange(
            num_symbols, num_states
        )
        extension_counts = np.bincount(parents[1:], phrase_counts.counts, num_states)
        saved_bits = np.log2(
            np.append(phrase_counts.text_bytes, phrase_counts.counts)
            - extension_counts
            + 1
        )
        return cls(
            column_of_byte,
            transitions,
            float(np.log2(phrase_counts.text_bytes + num_states)),
            saved_bits - saved_bits[parents],
        )

    def count_phrases(self, interleaved: bytes) -> np.ndarray:
        """Count the phrases per segment. `interleaved` holds every segment's first byte, then the second, and so on."""
        return self.parse(interleaved)[0]

    def parse(self, interleaved: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase count and total saved bits for each segment."""
        columns = np.frombuffer(
            interleaved.translate(self.column_of_byte), np.uint8
        ).reshape(SEGMENT_BYTES, -1)
        num_symbols = self.moves.shape[1]
        transitions = self.moves.ravel()
        states = np.zeros((SEGMENT_BYTES + 1, columns.shape[1]), transitions.dtype)
        for step, column in enumerate(columns):
            states[step + 1] = transitions.take(
                states[step] * np.intp(num_symbols) + column
            )
        saved_bits = (
            np.zeros(states.shape[1])
            if self.saved_bits is None
            else sum(map(self.saved_bits.take, states))
        )
        return (states[1:] < num_symbols).sum(axis=0), saved_bits


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model with one parser per language, each about 4 MB at the default sample size."""

    parsers: dict[str, CrossParser]

    def identify(self, text: ColumnOrName = "text") -> Column:
        """Return a struct of the full text's predicted `language`, `score` and mean `phrase_bytes` in that language.

        The score, from 0 to 1, is the relative reduction in cross-entropy compared with the second-best language.
        Case, digits and punctuation are ignored, and ties are broken alphabetically. The result is `und` with
        score 0 if the text is null or has no letters, or if the model has no languages.
        """
        return map_text_column(text, self._verdicts, _PREDICTION_SCHEMA)

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        normalized = normalize_to_letters(texts)
        lengths = np.array([len(text) for text in normalized], np.int64)
        padding = -lengths % SEGMENT_BYTES
        padded = b"".join(
            text + bytes(count) for text, count in zip(normalized, padding.tolist())
        )
        interleaved = (
            np.frombuffer(padded, np.uint8).reshape(-1, SEGMENT_BYTES).T.tobytes()
        )
        segment_offsets = sizes_to_offsets((lengths + padding) // SEGMENT_BYTES)

        # Each padding byte parses as one phrase, so subtract the padding. The last row is an untrained
        # baseline that serves as the second-best result when the model has only one language.
        parsers = self.parsers.values()
        parsed = [parser.parse(interleaved) for parser in parsers]
        phrase_counts = np.array(
            [
                *(
                    segment_sums(counts, segment_offsets) - padding
                    for counts, _ in parsed
                ),
                lengths,
            ]
        )
        saved_bits = np.array(
            [
                *(segment_sums(bits, segment_offsets) for _, bits in parsed),
                np.zeros(len(texts)),
            ]
        )
        phrase_costs = [parser.bits_per_phrase for parser in parsers]
        bits = (
            phrase_counts
            * np.array([*phrase_costs, max(phrase_costs, default=1.0)])[:, None]
            - saved_bits
        )
        lowest_costs = np.sort(bits, axis=0)[:2]

        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predicted_idx = np.where(has_letter, bits.argmin(axis=0), len(parsers))
        return to_struct_array(
            language=pa.array([*self.parsers, UNDETERMINED]).take(predicted_idx),
            score=has_letter
            * (lowest_costs[-1] - lowest_costs[0])
            / np.maximum(lowest_costs[-1], 1),
            phrase_bytes=lengths
            / np.maximum(phrase_counts[predicted_idx, np.arange(len(texts))], 1),
        )


def train_language_model(
    labelled_docs: DataFrame,
    excerpts: int | None = 128,
    excerpt_chars: int = 256,
    most_languages: int = 128,
) -> LanguageModel:
    """Train on `text` and `lang`, sampling up to `excerpts` excerpts of `excerpt_chars` characters per language.

    Sampling is based on text hashes, so it is unaffected by row order or duplicates. Rows with no label or no
    letters are ignored. To bound the model size, more than `most_languages` distinct labels raise a `ValueError`.

    Pass `excerpts=None` to disable sampling and train on every word, with texts deduplicated per language.
    """
    if excerpts is None:
        return _train_on_full_texts(labelled_docs, most_languages)
    text_hash = xxhash64("text")
    start = pmod(
        shiftright(text_hash, 20), greatest(length("text") - excerpt_chars + 1, lit(1))
    )
    samples = (
        labelled_docs.filter(col("lang").isNotNull())
        .select(
            "lang",
            text_hash.alias("draw"),
            sanitize_text(substring("text", start + 1, excerpt_chars)).alias("excerpt"),
        )
        .filter(col("excerpt").rlike(r"\p{L}"))
        .groupBy("lang", pmod("draw", excerpts))
        .agg(min_by("excerpt", "draw").alias("excerpt"))
        .groupBy("lang")
        .agg(array_join(sort_array(collect_list("excerpt")), " "))
        .take(most_languages + 1)
    )
    if len(samples) > most_languages:
        raise ValueError(f"the labels name more than {most_languages} languages")
    return LanguageModel(
        {
            lang: CrossParser.of(*normalize_to_letters(pa.array([text])))
            for lang, text in sorted(samples)
        }
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.01,
    min_phrase_bytes: float = 2.0,
) -> DataFrame:
    """Keep documents whose predicted language is in `languages`, which defaults to all of the model's languages.

    Texts are dropped if they are null, have no letters, are ambiguous between two languages (below `min_score`),
    or match only very short phrases even in the best language (below `min_phrase_bytes`). The filter depends only
    on `text`, so duplicate rows get the same result and all other columns pass through, including nulls.
    """
    prediction = model.identify("text")
    is_target_language = prediction["language"].isin(
        list(model.parsers if languages is None else languages)
    )
    return docs.filter(
        is_target_language
        & (prediction["score"] >= min_score)
        & (prediction["phrase_bytes"] >= min_phrase_bytes)
    )


def normalize_to_letters(texts: pa.Array) -> list[bytes]:
    """Lowercase each text and keep only its letter sequences, each followed by a single space."""
    joined = Joined.of(pc.utf8_lower(texts))
    is_letter = joined.in_categories("LM")
    keep_mask = is_letter | np.roll(is_letter, 1)
    normalized = np.maximum(joined.data * is_letter, ord(" "))
    return [
        normalized[start:stop][keep_mask[start:stop]].tobytes()
        for start, stop in pairwise(joined.offsets.tolist())
    ]


def _train_on_full_texts(
    labelled_docs: DataFrame, most_languages: int
) -> LanguageModel:
    texts = labelled_docs.select(
        col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    texts = texts.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).distinct()
    words = texts.select(
        "lang",
        explode(regexp_extract_all("text", lit(r"[\p{L}\p{M}]+"), 0)).alias("word"),
    )
    normalized = map_text_column(
        "word",
        lambda batch: pa.array(normalize_to_letters(batch), pa.string()),
        "string",
    )
    with scratch_scope(labelled_docs.sparkSession):
        vocabulary = materialize(
            words.groupBy("lang", "word")
            .count()
            .select("lang", normalized.alias("text"), "count")
        )
        if vocabulary.select("lang").distinct().count() > most_languages:
            raise ValueError(f"the labels name more than {most_languages} languages")
        counts_by_lang = count_common_phrases(vocabulary.filter(col("text") != ""))
    return LanguageModel(
        {
            lang: CrossParser.of_counts(phrase_counts)
            for lang, phrase_counts in counts_by_lang.items()
        }
    )


def _build_suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Build a suffix automaton and return each state's transitions, root first (Blumer et al., 1985)."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for symbol in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions
