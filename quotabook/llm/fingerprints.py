"""MinHash text fingerprints over Lempel-Ziv phrases (Raff and Nicholas, KDD 2017).

Texts that compress well together have many LZ78 dictionary phrases in common. The Jaccard similarity
of their dictionaries is a proxy for compression distance and is estimated with MinHash.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, sequence, size, substring, transform

from quotabook.functions.columns import ColumnOrName
from quotabook.llm.texts import map_text_column, mix64

NUM_PERMUTATIONS = 128

_HASH_VALUE_BYTES = 2
_PHRASE_BATCH_SIZE = 2048
_PERMUTATIONS = (
    mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)).astype(np.uint32)[
        :, None
    ]
    | 1
)


def extract_lz78_phrases(text: str) -> set[str]:
    """Build the text's LZ78 dictionary, where each phrase is the shortest unseen prefix of the remaining text."""
    phrases, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def fingerprint(text: ColumnOrName = "text") -> Column:
    """Compute a deterministic 256-byte fingerprint of the full text. Null is treated as an empty string."""
    return map_text_column(text, _compute_fingerprints, "binary")


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate Jaccard similarity as the fraction of matching MinHash values, with standard error at most 0.045."""

    def count_matches(pair: Column) -> Column:
        def matches_at(start: Column) -> Column:
            left_hash, right_hash = (
                substring(pair[side], start, _HASH_VALUE_BYTES) for side in (0, 1)
            )
            return left_hash == right_hash

        starts = sequence(
            lit(1), lit(NUM_PERMUTATIONS * _HASH_VALUE_BYTES), lit(_HASH_VALUE_BYTES)
        )
        return size(F.filter(starts, matches_at))

    # Bind the columns outside the lambda, where Spark won't resolve them to same-named aliases in the same select.
    return transform(array(array(left, right)), count_matches)[0] / NUM_PERMUTATIONS


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add or replace the `fingerprint` column without a shuffle.

    Null and empty texts share a fingerprint that is distinct from all others. All rows are preserved, including
    duplicates and rows with nulls in other columns. Empty input gives an empty result.
    """
    return docs.withColumn("fingerprint", fingerprint("text"))


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array(
        [_minhash_signature(extract_lz78_phrases(text)) for text in texts.to_pylist()],
        pa.binary(),
    )


def _minhash_signature(phrases: set[str]) -> bytes:
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, phrases), np.uint32, len(phrases))
    min_hashes = np.full(NUM_PERMUTATIONS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(hashes), _PHRASE_BATCH_SIZE):
        min_hashes = np.minimum(
            min_hashes,
            (_PERMUTATIONS * hashes[start : start + _PHRASE_BATCH_SIZE]).min(axis=1),
        )
    # Keep only the low bits, since the high bits of a minimum are mostly zero.
    return min_hashes.astype(f">u{_HASH_VALUE_BYTES}").tobytes()
