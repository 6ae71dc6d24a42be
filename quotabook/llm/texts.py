"""NumPy text processing inside Spark tasks: size-bounded slicing, tokenization and 64-bit word hashing."""

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from quotabook.functions.columns import ColumnOrName

SLICE_BYTES = 2**20

Batches = Iterator[pa.RecordBatch]

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_NON_WHITESPACE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def sanitize_text(text: ColumnOrName) -> Column:
    """Coerce the text to valid UTF-8 and replace null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts, each at most `SLICE_BYTES` plus the size of its first text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_indices.tolist(), len(texts)])
    )


def map_text_column(
    text: ColumnOrName, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to the sanitized text in an Arrow UDF, one slice at a time to bound memory use."""

    @arrow_udf(return_type)
    def map_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    _limit_arrow_batch_size(SparkSession.active())
    return map_slices(sanitize_text(text))


def map_text_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` to each partition of `df`, passing it record batches sliced by the size of `text`."""

    def map_slices(batches: Batches) -> Batches:
        return func(
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        )

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(map_slices, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured.

    Spark's default suits short rows; with documents it holds several copies of tens of megabytes per task.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 4 * SLICE_BYTES)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    is_nonempty = np.diff(offsets) > 0
    nonempty_sums = np.add.reduceat(values[: offsets[-1]], offsets[:-1][is_nonempty])
    sums = np.zeros(len(is_nonempty), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Joined:
    """A UTF-8 buffer of concatenated, newline-terminated texts. Text i starts at `offsets[i]`."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Joined":
        encoded = texts.cast(pa.large_binary()).to_pylist()
        # Pad the buffer so that an 8-byte read from any position in a text stays in bounds.
        return cls(
            b"\n".join([*encoded, b" " * 8]),
            sizes_to_offsets([len(text) + 1 for text in encoded]),
        )

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8)

    def in_categories(self, categories: str) -> np.ndarray:
        """Return a per-byte mask of the characters in the given major Unicode categories, such as "LN"."""

        def matches_category(code_point: int) -> bool:
            return unicodedata.category(chr(code_point))[0] in categories

        mask = np.frombuffer(
            self.raw.translate(bytes(map(matches_category, range(256)))), bool
        ).copy()
        non_ascii_indices = np.flatnonzero(self.data >= 0x80)
        non_ascii_bytes = self.data[non_ascii_indices]
        code_points = np.frombuffer(
            non_ascii_bytes.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        unique_code_points, inverse = np.unique(code_points, return_inverse=True)
        is_match = np.fromiter(map(matches_category, unique_code_points.tolist()), bool)
        mask[non_ascii_indices] = is_match[inverse][
            np.cumsum(non_ascii_bytes >= 0xC0) - 1
        ]
        return mask


@dataclass(frozen=True)
class Words:
    """Byte ranges of the words in a batch of texts. Text i has words `offsets[i]:offsets[i + 1]`."""

    joined: Joined
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_blanks(cls, texts: pa.Array) -> "Words":
        """Split the texts on ASCII whitespace."""
        joined = Joined.of(texts)
        return cls._runs(
            joined, np.frombuffer(joined.raw.translate(_NON_WHITESPACE_TABLE), bool)
        )

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> "Words":
        """Lowercase the texts and extract runs of Unicode letters, marks and digits."""
        joined = Joined.of(pc.utf8_lower(texts))
        return cls._runs(joined, joined.in_categories("LMN"))

    @classmethod
    def _runs(cls, joined: Joined, word_mask: np.ndarray) -> "Words":
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(joined, starts, ends, np.searchsorted(starts, joined.offsets))

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        raw = self.joined.raw
        lengths = self.ends - self.starts
        uint64_windows = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))
        hashes = mix64(
            uint64_windows[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        )
        hashes += lengths.view(np.uint64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunks = uint64_windows[
                self.starts[pending] + offset
            ] & _LOW_BYTE_MASKS.take(remaining_bytes, mode="clip")
            hashes[pending] = mix64(mix64(hashes[pending]) ^ chunks)
            pending = pending[remaining_bytes > 8]
        for word_index in pending.tolist():
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                raw[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes
