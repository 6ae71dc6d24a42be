"""Compute exact phrase counts per language over the full corpus.

A phrase is an n-gram of up to eight bytes from a word and its trailing space, packed into a big-endian integer.
Spark counts phrases in multiple passes over the vocabulary. A phrase cannot be more frequent than its substrings,
so each pass prunes most candidates for the next, as in Apriori (Agrawal and Srikant, 1994).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit

from quotabook.llm.texts import Batches, Joined, map_text_partitions

# Minimum support: the fraction of a language's byte positions at which a phrase must start to be counted separately
# from its prefix. Rarer phrases count toward their longest frequent prefix, falling back to their first byte.
MIN_RELATIVE_FREQUENCY = 2**-15

_COUNTS_SCHEMA = "lang string, phrase bigint, count bigint"
_SIZES_BY_PASS = (range(1, 2), range(2, 5), range(5, 9))


@dataclass(frozen=True)
class PhraseCounts:
    """A language's single bytes and frequent `phrases`, sorted in ascending order, with their occurrence counts."""

    phrases: np.ndarray
    counts: np.ndarray

    @property
    def alphabet(self) -> bytes:
        return bytes(self.phrases[self.phrases < 256].tolist())

    @property
    def text_bytes(self) -> int:
        return int(self.counts[: len(self.alphabet)].sum())


def count_common_phrases(vocabulary: DataFrame) -> dict[str, PhraseCounts]:
    """Count frequent phrases per `lang` from a materialized table of words (`text`) and their `count`."""
    known: dict[str, PhraseCounts] = {}
    results = []
    for sizes in _SIZES_BY_PASS:
        counts = map_text_partitions(
            vocabulary, partial(_compute_partial_counts, known, sizes), _COUNTS_SCHEMA
        )
        counts = counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
        if known:
            text_bytes = create_map(
                *(
                    lit(x)
                    for lang, stats in known.items()
                    for x in (lang, stats.text_bytes)
                )
            )
            counts = counts.filter(
                col("count") >= text_bytes[col("lang")] * MIN_RELATIVE_FREQUENCY
            )
        results.append(counts.toArrow())
        known = {
            lang: _to_sorted_phrase_counts(rows)
            for lang, rows in _split_by_language(pa.concat_tables(results)).items()
        }
    return known


def _compute_partial_counts(
    known: dict[str, PhraseCounts], sizes: range, slices: Batches
) -> Batches:
    """Yield per-batch counts for phrases of the given sizes, pruning any with a known infrequent substring."""
    for lang, words in (
        group for batch in slices for group in _split_by_language(batch).items()
    ):
        joined = Joined.of(words["text"])
        weights = np.repeat(words["count"].to_numpy(), np.diff(joined.offsets))
        byte_windows = np.ndarray(len(weights), ">u8", joined.raw, strides=(1,)).astype(
            np.uint64
        )
        is_candidate = joined.data[: len(weights)] != ord("\n")
        if known:
            is_candidate &= np.isin(
                byte_windows >> 64 - 8 * (sizes.start - 1), known[lang].phrases
            )
        for size in sizes:
            if size > 1:
                is_candidate &= np.roll(is_candidate, -1)
            phrases, phrase_indices = np.unique(
                byte_windows[is_candidate] >> 64 - 8 * size, return_inverse=True
            )
            counts = np.bincount(phrase_indices, weights[is_candidate]).astype(np.int64)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(phrases)),
                    "phrase": phrases.view(np.int64),
                    "count": counts,
                }
            )


def _split_by_language[Rows: (pa.Table, pa.RecordBatch)](rows: Rows) -> dict[str, Rows]:
    return {
        lang: rows.filter(pc.equal(rows["lang"], lang))
        for lang in sorted(rows["lang"].unique().to_pylist())
    }


def _to_sorted_phrase_counts(rows: pa.Table) -> PhraseCounts:
    phrases = rows["phrase"].to_numpy().view(np.uint64)
    order = phrases.argsort()
    return PhraseCounts(phrases[order], rows["count"].to_numpy()[order])
