"""Latent semantic analysis of passages: TF-IDF vectors reduced by a randomised SVD (Halko et al., 2011).

Signed feature hashing maps words to a fixed number of columns, so model size is independent of the vocabulary.
A passage is a sliding window of two adjacent word blocks, so consecutive passages overlap by half.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from quotabook.llm.texts import (
    Batches,
    Words,
    sizes_to_offsets,
    segment_positions,
    sanitize_text,
    map_text_partitions,
)

BLOCK_WORDS = 12
PASSAGE_WORDS = 2 * BLOCK_WORDS
TERM_BUCKETS = 2**20

_CELL_SCHEMA = "cell bigint, value bigint"
_CELL_BATCH_SIZE = 2**17
_CHUNK_SCHEMA = "start bigint, cells binary"
_CELLS_PER_CHUNK = 2**13
_OVERSAMPLING = 8
# Eigenvalues below this fraction of the largest are lost to float32 rounding error.
_MIN_EIGENVALUE = 1e-6
_PASSAGE_BATCH_SIZE = 512
_PASSAGES_PER_PRODUCT = 2**14
_BLOCKS_IN_CACHE = 96
# Longer sums accumulate too much float32 rounding error.
_TERMS_PER_SUM = 128
# Partial products are summed as fixed-point integers so the result is independent of task completion order.
_FIXED_POINT_SCALE = 2**24


@dataclass(frozen=True)
class Passages:
    """Overlapping passages of a batch of texts, backed by fixed-size `blocks` of terms.

    For each passage, `text` is the index of its text, `first_word` its word offset in that text, and
    `first_block` its start index in `blocks`. The last block of each text is padded with term 0.
    """

    text: np.ndarray
    first_word: np.ndarray
    first_block: np.ndarray
    blocks: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, terms_per_text: np.ndarray) -> "Passages":
        block_counts = np.where(
            terms_per_text > 0, np.maximum(-(-terms_per_text // BLOCK_WORDS), 2), 0
        )
        block_offsets = sizes_to_offsets(block_counts)
        padded = np.zeros((block_offsets[-1], BLOCK_WORDS), np.int32)
        padded.ravel()[
            np.repeat(block_offsets[:-1] * BLOCK_WORDS, terms_per_text)
            + segment_positions(terms_per_text)
        ] = terms
        passage_counts = np.maximum(block_counts - 1, 0)
        text_idx = np.repeat(np.arange(len(passage_counts)), passage_counts)
        passage_idx = segment_positions(passage_counts)
        return cls(
            text_idx,
            passage_idx * BLOCK_WORDS,
            block_offsets[text_idx] + passage_idx,
            padded,
        )

    def terms(self) -> np.ndarray:
        return np.hstack(
            [self.blocks[self.first_block], self.blocks[self.first_block + 1]]
        )


@dataclass(frozen=True)
class LatentSpace:
    """The signed inverse document frequency of each term, and a basis with one row per hashed column."""

    term_weights: np.ndarray
    basis: np.ndarray

    def vectors(
        self, passages: Passages, batch_size: int = _PASSAGE_BATCH_SIZE
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Project passages onto the basis in batches, yielding (index of the first passage, vectors)."""
        for offset in range(0, len(passages.text), batch_size):
            starts = passages.first_block[offset : offset + batch_size]
            blocks = passages.blocks[starts[0] : starts[-1] + 2]
            chunk_starts = range(0, len(blocks), _BLOCKS_IN_CACHE)
            block_vectors = np.concatenate(
                [
                    self._projected(blocks[i : i + _BLOCKS_IN_CACHE])
                    for i in chunk_starts
                ]
            )
            yield offset, (block_vectors[:-1] + block_vectors[1:])[starts - starts[0]]

    def _projected(self, blocks: np.ndarray) -> np.ndarray:
        return (
            self.term_weights[blocks][:, None, :]
            @ self.basis.take(blocks % len(self.basis), axis=0)
        )[:, 0]

    def gram_products(self, slices: Batches) -> Batches:
        """Compute one partition's contribution to `A.T @ A @ basis`.

        Each row of A is a passage normalised to unit length and weighted by its text's `weight`.
        An extra trailing cell holds the passage count.
        """
        cells = np.zeros(self.basis.size + 1)
        product = cells[:-1].reshape(self.basis.shape)
        for batch in slices:
            words = Words.alphanumeric(batch["text"])
            passages = Passages.of(to_term_buckets(words.hashes()), words.per_text)
            weights = batch["weight"].to_numpy().astype(np.float32)[passages.text]
            cells[-1] += len(weights)
            for offset, vectors in self.vectors(passages, _PASSAGES_PER_PRODUCT):
                chunk = slice(offset, offset + len(vectors))
                starts = passages.first_block[chunk]
                blocks = passages.blocks[starts[0] : starts[-1] + 2]
                starts = starts - starts[0]
                squared_norms = np.square(self.term_weights[blocks]).sum(axis=1)
                vectors *= (
                    weights[chunk] / (squared_norms[starts] + squared_norms[starts + 1])
                )[:, None]
                # Each block belongs to both the passage starting at that block and the previous passage.
                padded_vectors = np.zeros(
                    (len(blocks) + 1, vectors.shape[1]), np.float32
                )
                padded_vectors[starts + 1] = vectors
                self._add_by_column(
                    product, blocks.ravel(), padded_vectors[1:] + padded_vectors[:-1]
                )
        yield from _vector_to_chunks(cells)

    def _add_by_column(
        self, product: np.ndarray, terms: np.ndarray, block_vectors: np.ndarray
    ) -> None:
        """Scatter-add each term's weighted block vector into the `product` row for its hashed column."""
        positions = np.flatnonzero(terms > 0)
        columns = (terms[positions] % len(product)).astype(
            np.min_scalar_type(len(product))
        )
        positions = positions[np.argsort(columns, kind="stable")]
        counts = np.bincount(columns)
        values = self.term_weights.take(terms[positions])
        block_idx = positions // BLOCK_WORDS
        offsets = sizes_to_offsets(counts)

        def iter_segment_sums(
            starts: np.ndarray, count: int
        ) -> Iterator[tuple[slice, np.ndarray]]:
            indices = starts[:, None] + np.arange(count)
            step = _BLOCKS_IN_CACHE * BLOCK_WORDS // count
            segment_values = values[indices][:, None, :]
            segment_blocks = block_idx[indices]
            for chunk in (
                slice(start, start + step) for start in range(0, len(starts), step)
            ):
                vectors = block_vectors.take(segment_blocks[chunk], axis=0)
                yield chunk, (
                    segment_values[chunk] @ vectors
                    if count > 1
                    else segment_values[chunk] * vectors
                )[:, 0]

        # Group sums with the same number of terms so they can use batched matrix multiplication.
        remainders = counts % _TERMS_PER_SUM
        remainder_sums = np.zeros(product.shape, np.float32)
        for count in np.unique(remainders[remainders > 0]).tolist():
            matching_columns = np.flatnonzero(remainders == count)
            for chunk, partial_sums in iter_segment_sums(
                offsets[matching_columns], count
            ):
                remainder_sums[matching_columns[chunk]] = partial_sums
        product += remainder_sums
        for column in np.flatnonzero(counts > remainders).tolist():
            starts = np.arange(
                offsets[column] + remainders[column],
                offsets[column + 1],
                _TERMS_PER_SUM,
            )
            for _, partial_sums in iter_segment_sums(starts, _TERMS_PER_SUM):
                product[column] += partial_sums.sum(axis=0)


@dataclass(frozen=True)
class CorpusSVD:
    """The right singular vectors of a corpus's passage matrix, scaled by singular value, and its passage count."""

    axes: np.ndarray
    passages: int

    def weighing(self, weight: float, max_passages: int) -> np.ndarray:
        """Return the axes scaled so the corpus counts as at most `max_passages` passages of the given `weight`."""
        return (
            self.axes * (weight * min(max_passages / max(self.passages, 1), 1)) ** 0.5
        )


def to_term_buckets(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to term buckets, numbered from 1."""
    return np.maximum(hashes % TERM_BUCKETS, 1).astype(np.int32)


def term_weights(docs: DataFrame) -> np.ndarray:
    """Compute each term's inverse document frequency over `docs`, randomly signed so hash collisions cancel out."""
    partial_df = map_text_partitions(
        docs.select(sanitize_text("text").alias("text")),
        _count_document_frequencies,
        _CELL_SCHEMA,
    )
    doc_freqs = _collect_vector_sum(partial_df, TERM_BUCKETS)
    weights = np.log1p((doc_freqs[0] + 1) / (doc_freqs + 1))
    weights[0] = 0
    return (weights * np.random.default_rng(0).choice([-1, 1], TERM_BUCKETS)).astype(
        np.float32
    )


def compute_corpus_svd(
    docs: DataFrame, weights: np.ndarray, num_components: int, num_features: int
) -> CorpusSVD:
    """Compute a single-pass randomised SVD of all passages in `docs` by the Nystrom method (Tropp et al., 2017)."""
    space = _build_random_projection(weights, num_components, num_features)
    product, num_passages = _compute_gram_product(
        docs.select(sanitize_text("text").alias("text"), lit(1.0).alias("weight")),
        space,
    )
    eigvals, eigvecs = np.linalg.eigh(space.basis.T @ product)
    is_significant = eigvals > _MIN_EIGENVALUE * eigvals[-1]
    return CorpusSVD(
        (
            product @ (eigvecs[:, is_significant] / np.sqrt(eigvals[is_significant]))
        ).astype(np.float32),
        num_passages,
    )


def fit_latent_space(
    texts_df: DataFrame,
    weights: np.ndarray,
    num_components: int,
    num_features: int,
    power_iterations: int = 1,
    background: np.ndarray | None = None,
) -> LatentSpace:
    """Fit the top right singular vectors of the passages in `texts_df`, which has `text` and `weight` columns.

    Passages stay on the executors and are scanned `power_iterations` + 2 times. The driver only factorises matrices
    of `num_features` by roughly `num_components`. `background` holds the axes of additional passages to include
    in the fit.
    """
    space = _build_random_projection(weights, num_components, num_features)

    def multiply_by_gram() -> np.ndarray:
        product = _compute_gram_product(texts_df, space)[0].astype(np.float32)
        return (
            product
            if background is None
            else product + background @ (background.T @ space.basis)
        )

    for _ in range(power_iterations + 1):
        space = replace(
            space, basis=np.ascontiguousarray(np.linalg.qr(multiply_by_gram()).Q)
        )
    rotation = np.linalg.eigh(space.basis.T @ multiply_by_gram()).eigenvectors
    return replace(space, basis=space.basis @ rotation[:, ::-1][:, :num_components])


def _build_random_projection(
    weights: np.ndarray, num_components: int, num_features: int
) -> LatentSpace:
    shape = num_features, num_components + _OVERSAMPLING
    return LatentSpace(
        weights, np.random.default_rng(0).standard_normal(shape, np.float32)
    )


def _compute_gram_product(
    texts_df: DataFrame, space: LatentSpace
) -> tuple[np.ndarray, int]:
    """Sum the per-partition `gram_products` on the cluster and return the product and the passage count."""
    chunks_df = (
        map_text_partitions(texts_df, space.gram_products, _CHUNK_SCHEMA)
        .repartition("start")
        .mapInArrow(_sum_chunks, _CHUNK_SCHEMA)
    )
    cells = np.zeros(space.basis.size + 1)
    for chunk in chunks_df.toArrow().to_pylist():
        cells[chunk["start"] : chunk["start"] + _CELLS_PER_CHUNK] = (
            np.frombuffer(chunk["cells"], "<i8") / _FIXED_POINT_SCALE
        )
    return cells[:-1].reshape(space.basis.shape), int(cells[-1])


def _vector_to_chunks(vector: np.ndarray) -> Batches:
    """Serialise a dense vector in chunks, since one row per cell would cost more to shuffle than to compute."""
    for start in range(0, len(vector), _CELLS_PER_CHUNK):
        if (cells := vector[start : start + _CELLS_PER_CHUNK]).any():
            yield pa.record_batch(
                {"start": [start], "cells": [cells.astype("<f4").tobytes()]}
            )


def _sum_chunks(batches: Batches) -> Batches:
    sums: dict[int, np.ndarray] = {}
    for chunk in (chunk for batch in batches for chunk in batch.to_pylist()):
        cells = np.rint(
            np.frombuffer(chunk["cells"], "<f4") * _FIXED_POINT_SCALE
        ).astype("<i8")
        sums[chunk["start"]] = sums.get(chunk["start"], 0) + cells
    for start, cells in sums.items():
        yield pa.record_batch({"start": [start], "cells": [cells.tobytes()]})


def _count_document_frequencies(slices: Batches) -> Batches:
    """Count each term's document frequency within a partition. Term 0 holds the total document count."""
    counts = np.zeros(TERM_BUCKETS, np.int64)
    for batch in slices:
        counts[0] += len(batch)
        words = Words.alphanumeric(batch["text"])
        for terms in np.split(to_term_buckets(words.hashes()), words.offsets[1:-1]):
            # Fancy indexing increments duplicate indices only once, so a term counts once per document.
            counts[terms] += 1
    yield from _vector_to_sparse_batches(counts)


def _vector_to_sparse_batches(vector: np.ndarray, scale: int = 1) -> Batches:
    for start in range(0, len(vector), _CELL_BATCH_SIZE):
        indices = start + np.flatnonzero(vector[start : start + _CELL_BATCH_SIZE])
        yield pa.record_batch(
            {
                "cell": indices,
                "value": np.rint(vector[indices] * scale).astype(np.int64),
            }
        )


def _collect_vector_sum(partial_df: DataFrame, size: int) -> np.ndarray:
    """Sum `value` by `cell` on the cluster and collect the result as a dense vector."""
    sums = partial_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    vector = np.zeros(size, np.int64)
    vector[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return vector
