"""Detect verbatim and paraphrased benchmark items in a corpus using latent semantic analysis (LSA).

1. Compute term weights over the whole corpus.
2. Fit a randomised SVD to the benchmark passages plus all corpus passages, which supply word co-occurrence
   statistics. The benchmark gets the most weight because its passages must remain distinguishable.
3. Project every document passage into the latent space and compare it with the benchmark by cosine similarity.
   Common words are underweighted there, so passages that share a hashed word n-gram are also candidates.
4. Verify each candidate using the word-level longest common subsequence (LCS) and answer overlap.

The benchmark is the query set and is split into blocks of bounded size, each with its own latent space. Each scan
of the documents searches several blocks, and the documents are never shuffled.
"""

import math
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    regexp_count,
    struct,
    xxhash64,
)

from quotabook.functions.frames import union_all
from quotabook.llm.latent_space import (
    PASSAGE_WORDS,
    CorpusSVD,
    LatentSpace,
    Passages,
    compute_corpus_svd,
    fit_latent_space,
    term_weights,
    to_term_buckets,
)
from quotabook.llm.tables import (
    settled,
    text_key,
    temp_column_name,
    join_document_results,
)
from quotabook.llm.texts import (
    Batches,
    Words,
    sizes_to_offsets,
    segment_positions,
    sanitize_text,
    map_text_partitions,
    segment_sums,
)
from quotabook.sources.scratch import materialize

_SCORES = ("cosine", "lcs_share", "answer_share")
_PRESENCE_COLUMNS = 2048
_WORD_PAIRS_AT_ONCE = 2**24
_RUN_BUCKET_BITS = 20
_OPENING_BYTES = 16
_RUN_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ContaminationConfig:
    """Leak detection thresholds and search sizing parameters.

    A passage is a candidate if its latent cosine similarity to an item's passage is at least `least_cosine` and its
    projection onto that passage's vector is at least `least_extent` of the vector's length. Rare words next to a
    short item can dilute the cosine, so a projection of at least `containing_extent` is sufficient on its own.
    Any passage in which an exact quote starts is also a candidate.

    An item has leaked if a window of twice its length contains `copied_share` of its words in order, or
    `quoted_words` of them consecutively. A paraphrase needs only `paraphrased_share` in order, but must also cover
    `content_share` of the term weight of both the item and its answer. An item shorter than `least_words` needs an
    exact match of its letters and digits. Matches under 16 bytes can occur by chance in any text, so they must
    also span whole lines.

    The latent space is fitted to the whole corpus, weighted at most `corpus_weight` relative to a benchmark block
    of about `block_chars` characters. Each scan searches `blocks_per_scan` blocks, which take about 15 MB each
    by default.
    """

    least_cosine: float = 0.4
    least_extent: float = 0.3
    containing_extent: float = 0.6
    copied_share: float = 0.8
    paraphrased_share: float = 0.5
    content_share: float = 0.6
    quoted_words: int = 10
    least_words: int = 8
    dimensions: int = 128
    columns: int = 2**14
    corpus_weight: float = 0.25
    block_chars: int = 100_000
    blocks_per_scan: int = 8

    @property
    def run_words(self) -> int:
        """The n-gram size: every quote or copy of an item contains at least this many of its words consecutively."""
        return max(min(self.quoted_words, self.least_words), 1)


class _BenchmarkItem:
    """A tokenized benchmark item, preprocessed for matching against document words."""

    def __init__(self, words: np.ndarray, num_answer_words: int, weights: np.ndarray):
        self.words = words.tolist()
        self.answer = self.words[-num_answer_words:]
        self.weights = dict(
            zip(self.words, np.abs(weights[to_term_buckets(words)]).tolist())
        )
        self.places: dict[int, int] = {}
        for position, word in enumerate(self.words):
            self.places[word] = self.places.get(word, 0) | 1 << position

    def common_subsequence(self, words: Sequence[int]) -> int:
        """Return the LCS length using a bit-vector algorithm with one bit per item word (Crochemore et al., 2001)."""
        unmatched = full_mask = (1 << len(self.words)) - 1
        for position_mask in filter(None, map(self.places.get, words)):
            matched = unmatched & position_mask
            unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
        return len(self.words) - unmatched.bit_count()

    def share_found(self, item_words: Sequence[int], words: Sequence[int]) -> float:
        """Return the fraction of the term weight of `item_words` that is present in `words`."""
        matched, total = (
            math.fsum(map(self.weights.get, terms))
            for terms in (set(item_words) & set(words), set(item_words))
        )
        return matched / total

    def is_quoted(self, words: Sequence[int], run: int) -> bool:
        def iter_ngrams(sequence: Sequence[int]) -> Iterator[tuple[int, ...]]:
            return zip(*(sequence[offset:] for offset in range(run)))

        return not set(iter_ngrams(self.words)).isdisjoint(iter_ngrams(words))

    def leaks_into(
        self, words: Sequence[int], search: ContaminationConfig
    ) -> Iterator[tuple[float, float]]:
        """Yield `(lcs_share, answer_share)` for each sliding window of `words` that qualifies as a leak."""
        size = len(self.words)
        if self.common_subsequence(words) < min(
            search.paraphrased_share * size, search.quoted_words
        ):
            return
        for start in range(0, max(len(words) - size, 1), size // 2 + 1):
            window = words[start : start + 2 * size]
            lcs_length = self.common_subsequence(window)
            if lcs_length < min(search.paraphrased_share * size, search.quoted_words):
                continue
            lcs_share = lcs_length / size
            answer_share = self.share_found(self.answer, window)
            content_matches = (
                min(answer_share, self.share_found(self.words, window))
                >= search.content_share
            )
            threshold = (
                search.paraphrased_share if content_matches else search.copied_share
            )
            if lcs_share >= threshold or self.is_quoted(window, search.quoted_words):
                yield lcs_share, answer_share


class _WordOverlapFilter:
    """Vectorized prefilter that rejects spans with too few of an item's words to match in any order.

    Each item's word positions are stored as bitmasks indexed by word hash, 64 positions per row. Hash collisions
    can only cause false positives.
    """

    def __init__(self, words: Words, hashes: np.ndarray):
        self.sizes = words.per_text
        self.first_rows = sizes_to_offsets(-(-words.per_text // 64))
        positions = segment_positions(self.sizes)
        rows = np.repeat(self.first_rows[:-1], self.sizes) + positions // 64
        self.bits = np.zeros((self.first_rows[-1], _PRESENCE_COLUMNS), np.uint64)
        np.bitwise_or.at(
            self.bits,
            (rows, hashes % _PRESENCE_COLUMNS),
            np.uint64(1) << (positions % 64).view(np.uint64),
        )

    def suffices(
        self,
        search: ContaminationConfig,
        items: np.ndarray,
        columns: np.ndarray,
        spans: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the items whose span (start and end offsets into `columns`) could contain a leak."""
        row_counts = np.diff(self.first_rows)[items]
        rows = np.repeat(self.first_rows[items], row_counts) + segment_positions(
            row_counts
        )
        starts, ends = np.repeat(spans, row_counts, axis=1)
        lengths = ends - starts
        offsets = sizes_to_offsets(lengths)
        words = columns[
            np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
        ]
        bits = self.bits.take(np.repeat(rows * _PRESENCE_COLUMNS, lengths) + words)
        present = consecutive = np.bitwise_or.reduceat(bits, offsets[:-1])
        # An n-gram can continue into the item's next bitmask row.
        next_row_bits = np.append(present[1:], np.uint64(0)) * (
            np.append(segment_positions(row_counts)[1:], 0) > 0
        )
        for shift in range(1, min(search.quoted_words, 64)):
            consecutive = consecutive & (present >> shift | next_row_bits << 64 - shift)
        row_offsets = sizes_to_offsets(row_counts)
        has_min_overlap = (
            segment_sums(np.bitwise_count(present), row_offsets)
            >= search.paraphrased_share * self.sizes[items]
        )
        return has_min_overlap | (segment_sums(consecutive > 0, row_offsets) > 0)


class _NgramHashes:
    """Hashes of all n-grams of `length` words. Use `place` to exclude those that cross a text boundary."""

    def __init__(
        self, words: Words, hashes: np.ndarray, passages: Passages, length: int
    ):
        self.offsets, self.length = words.offsets, length
        self.passage_starts = words.offsets[passages.text] + passages.first_word
        self.hashes = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
        for offset in range(length):
            self.hashes += hashes[offset : offset + len(self.hashes)]
            self.hashes *= _RUN_MULTIPLIER

    def place(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and starting passage of each n-gram at `starts` that lies within a single text."""
        starts = starts[
            starts + self.length
            <= self.offsets[np.searchsorted(self.offsets, starts, "right")]
        ]
        return (
            self.hashes[starts],
            np.searchsorted(self.passage_starts, starts, "right") - 1,
        )


class _NgramIndex:
    """Index of benchmark n-grams, sorted by hash and deduplicated per item."""

    def __init__(self, ngrams: _NgramHashes, passages: Passages):
        hashes, passage_indices = ngrams.place(np.arange(len(ngrams.hashes)))
        keys = np.column_stack(
            [hashes, passages.text[passage_indices].astype(np.uint64)]
        )
        unique_indices = np.unique(keys, axis=0, return_index=True)[1]
        self.hashes = hashes[unique_indices]
        self.passages = passage_indices[unique_indices]
        self.buckets = np.zeros(2**_RUN_BUCKET_BITS, bool)
        self.buckets[self.hashes >> 64 - _RUN_BUCKET_BITS] = True

    def suspects(self, ngrams: _NgramHashes) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and passage indices of n-grams that may match an item, in passage order."""
        return ngrams.place(
            np.flatnonzero(
                self.buckets[(ngrams.hashes >> 64 - _RUN_BUCKET_BITS).view(np.int64)]
            )
        )

    def pairs(
        self, hashes: np.ndarray, passages: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Join candidate passages to benchmark passages on n-gram hash and return the paired indices."""
        starts = np.searchsorted(self.hashes, hashes)
        counts = np.searchsorted(self.hashes, hashes, "right") - starts
        return (
            np.repeat(passages, counts),
            self.passages[np.repeat(starts, counts) + segment_positions(counts)],
        )


class _TokenizedBatch:
    """A batch of documents, split once into words, passages and n-grams and reused by every block in a scan."""

    def __init__(self, docs: pa.RecordBatch, search: ContaminationConfig):
        self.docs = docs
        self.words = Words.alphanumeric(docs["text"])
        self.hashes = self.words.hashes()
        self.passages = Passages.of(to_term_buckets(self.hashes), self.words.per_text)
        self.columns = (self.hashes % _PRESENCE_COLUMNS).view(np.int64)
        self.runs = _NgramHashes(
            self.words, self.hashes, self.passages, search.run_words
        )

    def rows(
        self,
        matches: Sequence[tuple[int, int, float, float, float]],
        item_ids: pa.Array,
    ) -> Batches:
        """Yield a record batch of leaks from `(text index, item index, *scores)` tuples, if there are any."""
        if matches:
            rows, items, *scores = map(list, zip(*matches))
            keys = {name: self.docs[name].take(rows) for name in ("doc_id", "text_key")}
            yield pa.record_batch(
                keys | {"item_id": item_ids.take(items)} | dict(zip(_SCORES, scores))
            )


class _ConcatenatedWords:
    """Words concatenated without separators. Word i starts at byte `edges[i]`, and text i at `offsets[i]`."""

    def __init__(self, words: Words):
        lengths = words.ends - words.starts
        self.words = words
        self.edges = sizes_to_offsets(lengths)
        self.raw = words.joined.data[
            np.repeat(words.starts, lengths) + segment_positions(lengths)
        ].tobytes()
        self.offsets = self.edges[words.offsets]

    def openings(self) -> np.ndarray:
        """Hash the window of `_OPENING_BYTES` bytes starting at each byte offset."""
        uint64_windows = np.ndarray(
            len(self.raw) + 8, "<u8", self.raw + bytes(_OPENING_BYTES), strides=(1,)
        )
        return (
            uint64_windows[:-8] * _RUN_MULTIPLIER + uint64_windows[8:]
        ) * _RUN_MULTIPLIER

    def line_edges(self) -> list[int]:
        line_breaks = np.append(0, np.flatnonzero(self.words.joined.data == ord("\n")))
        return np.unique(
            self.edges[np.searchsorted(self.words.starts, line_breaks)]
        ).tolist()

    def may_part_at(self, offset: int) -> bool:
        """Return whether `offset` could be a word boundary. Caseless scripts qualify because they often omit spaces."""
        if self.edges[np.searchsorted(self.edges, offset)] == offset:
            return True
        context = self.raw[max(offset - 4, 0) : offset + 4].decode(errors="ignore")
        return "Lo" in map(unicodedata.category, context)


class _ShortItemIndex:
    """Exact-match index for a block of items that are too short for sequence alignment."""

    def __init__(self, block: pa.Table):
        self.item_ids = block["item_id"].combine_chunks()
        concatenated = _ConcatenatedWords(Words.alphanumeric(block["text"]))
        self.items: dict[bytes, list[int]] = {}
        self.sizes: dict[bytes, set[int]] = {}
        for item_idx, (start, end) in enumerate(
            pairwise(concatenated.offsets.tolist())
        ):
            self.items.setdefault(concatenated.raw[start:end], []).append(item_idx)
            self.sizes.setdefault(
                concatenated.raw[start:end][:_OPENING_BYTES], set()
            ).add(end - start)
        self.openings = concatenated.openings()[
            concatenated.offsets[:-1][np.diff(concatenated.offsets) >= _OPENING_BYTES]
        ]
        self.buckets = np.zeros(2**_RUN_BUCKET_BITS, bool)
        self.buckets[self.openings >> 64 - _RUN_BUCKET_BITS] = True

    def leaks(self, batch: _TokenizedBatch) -> Batches:
        concatenated = _ConcatenatedWords(batch.words)
        matches = set()
        for start, end in self._candidates(concatenated):
            if items := self.items.get(concatenated.raw[start:end]):
                text_idx = (
                    int(np.searchsorted(concatenated.offsets, start, "right")) - 1
                )
                if (
                    end <= concatenated.offsets[text_idx + 1]
                    and concatenated.may_part_at(start)
                    and concatenated.may_part_at(end)
                ):
                    matches.update(
                        (text_idx, item_idx, 1.0, 1.0, 1.0) for item_idx in items
                    )
        return batch.rows(sorted(matches), self.item_ids)

    def _candidates(
        self, concatenated: _ConcatenatedWords
    ) -> Iterator[tuple[int, int]]:
        """Yield spans that start with an item's prefix, plus whole-line spans shorter than the prefix length."""
        prefix_hashes = concatenated.openings()
        starts = np.flatnonzero(self.buckets[prefix_hashes >> 64 - _RUN_BUCKET_BITS])
        for start in starts[np.isin(prefix_hashes[starts], self.openings)].tolist():
            sizes = self.sizes.get(concatenated.raw[start : start + _OPENING_BYTES], ())
            yield from ((start, start + size) for size in sizes)
        line_offsets = concatenated.line_edges()
        for line, start in enumerate(line_offsets, 1):
            yield from (
                (start, end)
                for end in line_offsets[line : line + _OPENING_BYTES]
                if end - start < _OPENING_BYTES
            )


class _BenchmarkIndex:
    """Similarity index for a benchmark block, with its passages stored as vectors in a latent space."""

    def __init__(
        self, block: pa.Table, space: LatentSpace, search: ContaminationConfig
    ):
        self.space = space
        self.search = search
        self.item_ids = block["item_id"].combine_chunks()
        words = Words.alphanumeric(block["text"])
        answers = Words.alphanumeric(block["answer"])
        hashes = words.hashes()
        # If an item has no answer, fall back to the last quarter of its words.
        answer_lengths = np.where(
            answers.per_text > 0, answers.per_text, -(-words.per_text // 4)
        )
        self.items = [
            _BenchmarkItem(item_hashes, answer_length, space.term_weights)
            for item_hashes, answer_length in zip(
                np.split(hashes, words.offsets[1:-1]), answer_lengths
            )
        ]
        self.presence = _WordOverlapFilter(words, hashes)
        self.at_once = max(
            _WORD_PAIRS_AT_ONCE // int(words.per_text.max(initial=64)) ** 2, 1
        )
        self.passages = Passages.of(to_term_buckets(hashes), words.per_text)
        self.quotations = _NgramIndex(
            _NgramHashes(words, hashes, self.passages, search.run_words), self.passages
        )
        vectors = np.vstack([chunk for _, chunk in space.vectors(self.passages)])
        self.lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
        self.probes = np.ascontiguousarray(vectors.T / np.square(self.lengths))

    def leaks(self, batch: _TokenizedBatch) -> Batches:
        return batch.rows(list(self._confirmed(batch)), self.item_ids)

    def _candidates(
        self, batch: _TokenizedBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield document passages, benchmark passages and cosines for pairs that are similar or share an n-gram."""
        search, (hashes, passage_indices) = self.search, self.quotations.suspects(
            batch.runs
        )
        for offset, vectors in self.space.vectors(batch.passages):
            projections = vectors @ self.probes
            ngram_slice = slice(
                *np.searchsorted(passage_indices, [offset, offset + len(vectors)])
            )
            shares_ngram = np.zeros(projections.shape, bool)
            shares_ngram[
                self.quotations.pairs(
                    hashes[ngram_slice], passage_indices[ngram_slice] - offset
                )
            ] = True
            doc_passages, item_passages = np.divmod(
                np.flatnonzero((projections >= search.least_extent) | shares_ngram),
                projections.shape[1],
            )
            projections = projections[doc_passages, item_passages]
            shares_ngram = shares_ngram[doc_passages, item_passages]
            cosines = (
                projections
                * self.lengths[item_passages]
                / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[doc_passages]
            )
            candidates = np.flatnonzero(
                (cosines >= search.least_cosine)
                | (projections >= search.containing_extent)
                | shares_ngram
            )
            for start in range(0, len(candidates), self.at_once):
                chunk = candidates[start : start + self.at_once]
                yield offset + doc_passages[chunk], item_passages[chunk], np.minimum(
                    cosines[chunk], 1
                )

    def _confirmed(
        self, batch: _TokenizedBatch
    ) -> Iterator[tuple[int, int, float, float, float]]:
        words = batch.words
        hashes = batch.hashes
        passages = batch.passages
        columns = batch.columns
        # Overlapping passages can produce the same span, so deduplicate spans to align each only once.
        max_cosine_by_span: dict[tuple[int, ...], float] = {}
        for doc_passages, item_passages, cosines in self._candidates(batch):
            text_indices = passages.text[doc_passages]
            item_indices = self.passages.text[item_passages]
            text_starts = words.offsets[text_indices]
            sizes = self.presence.sizes[item_indices]
            aligned_starts = (
                text_starts
                + passages.first_word[doc_passages]
                - self.passages.first_word[item_passages]
            )
            margin = PASSAGE_WORDS + sizes // 2
            spans = np.clip(
                [aligned_starts - margin, aligned_starts + sizes + margin],
                text_starts,
                words.offsets[text_indices + 1],
            )
            for hit in np.flatnonzero(
                self.presence.suffices(self.search, item_indices, columns, spans)
            ):
                span_key = (
                    int(text_indices[hit]),
                    int(item_indices[hit]),
                    *spans[:, hit].tolist(),
                )
                max_cosine_by_span[span_key] = max(
                    max_cosine_by_span.get(span_key, 0.0), float(cosines[hit])
                )
        for (text_idx, item_idx, start, end), cosine in max_cosine_by_span.items():
            if scores := max(
                self.items[item_idx].leaks_into(
                    hashes[start:end].tolist(), self.search
                ),
                default=None,
            ):
                yield text_idx, item_idx, round(cosine, 3), *scores


@settled
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per document and leaked benchmark item.

    The output columns are `doc_id`, `text_key`, `item_id`, `cosine`, `lcs_share` and `answer_share`.

    `benchmark` has `item_id`, `text` and an optional `answer`, which is appended to the text. Matching ignores case
    and punctuation. Items with no letters or digits never match, and an empty benchmark gives an empty result.
    """
    answer = sanitize_text("answer") if "answer" in benchmark.columns else lit("")
    item_text = concat_ws(" ", sanitize_text("text"), answer)
    items = benchmark.select("item_id", item_text.alias("text"), answer.alias("answer"))
    word_count = regexp_count("text", lit(r"[\p{L}\p{M}\p{N}]+"))
    items = materialize(
        items.filter(word_count > 0)
        .distinct()
        .withColumn("short", word_count < search.least_words)
    )
    char_counts = dict(items.groupBy("short").agg(F.sum(F.length("text"))).collect())

    def iter_blocks(short: bool) -> Iterator[DataFrame]:
        num_blocks = math.ceil(char_counts.get(short, 0) / search.block_chars)
        subset = items.filter(col("short") == short)
        blocks = (
            subset.filter(pmod(xxhash64("item_id", "text"), num_blocks) == block_idx)
            for block_idx in range(num_blocks)
        )
        return (block for block in blocks if not block.isEmpty())

    texts = docs.select(
        col("doc_id").cast("bigint"), text_key(), sanitize_text("text").alias("text")
    )
    null_item_id = lit(None).cast(items.schema["item_id"].dataType).alias("item_id")
    empty_result = texts.select(
        "doc_id",
        "text_key",
        null_item_id,
        *(lit(0.0).alias(score) for score in _SCORES),
    ).limit(0)
    results = [empty_result]
    indexes = (_ShortItemIndex(block.toArrow()) for block in iter_blocks(short=True))
    if char_counts.get(False):
        weights = term_weights(docs)
        corpus_svd = compute_corpus_svd(
            docs, weights, search.dimensions, search.columns
        )
        indexes = chain(
            indexes,
            (
                _build_benchmark_index(block, corpus_svd, weights, search)
                for block in iter_blocks(short=False)
            ),
        )
    for scan_indexes in batched(indexes, search.blocks_per_scan):
        scan = partial(_find_leaks_in_batches, scan_indexes, search)
        results.append(
            materialize(
                map_text_partitions(texts, scan, empty_result.schema.simpleString())
            )
        )
    max_scores = (F.max(score).alias(score) for score in _SCORES)
    return union_all(results).groupBy("doc_id", "text_key", "item_id").agg(*max_scores)


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items`, and the top leak's `item_id` and scores for each input row.

    The top leak has the highest `lcs_share`, with ties broken by lowest `item_id`. Texts are never truncated, and
    null or empty texts are reported as clean. Rows with a null or duplicate ID are evaluated on their own text.
    Other columns are ignored, and empty input gives an empty result.
    """
    joined = join_document_results(
        docs.select("doc_id", "text"),
        _find_leaks_per_document(docs, benchmark, search),
        "found",
    )
    return joined.select(
        "doc_id",
        isnotnull("found").alias("contaminated"),
        coalesce("found.n_items", lit(0)).alias("n_items"),
        "found.leak.item_id",
        *(coalesce(f"found.leak.{score}", lit(0.0)).alias(score) for score in _SCORES),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that `contamination_report` flags as contaminated, preserving all columns."""
    leaks_col = temp_column_name()
    return (
        join_document_results(
            docs, _find_leaks_per_document(docs, benchmark, search), leaks_col
        )
        .filter(isnull(leaks_col))
        .drop(leaks_col)
    )


def _find_leaks_per_document(
    docs: DataFrame, benchmark: DataFrame, search: ContaminationConfig
) -> DataFrame:
    sort_key = struct(-col("lcs_share"), "item_id")
    top_leak = min_by(struct("item_id", *_SCORES), sort_key)
    leaks = find_leaks(docs, benchmark, search)
    return materialize(
        leaks.groupBy("doc_id", "text_key").agg(
            count("*").alias("n_items"), top_leak.alias("leak")
        )
    )


def _find_leaks_in_batches(
    indexes: Sequence[_BenchmarkIndex], search: ContaminationConfig, slices: Batches
) -> Batches:
    for batch in (_TokenizedBatch(docs, search) for docs in slices):
        for index in indexes:
            yield from index.leaks(batch)


def _build_benchmark_index(
    block: DataFrame,
    corpus_svd: CorpusSVD,
    weights: np.ndarray,
    search: ContaminationConfig,
) -> _BenchmarkIndex:
    items = block.orderBy("text", "item_id").toArrow()
    words = Words.alphanumeric(items["text"])
    background = corpus_svd.weighing(
        search.corpus_weight,
        len(Passages.of(to_term_buckets(words.hashes()), words.per_text).text),
    )
    training_texts = block.select("text", lit(1.0).alias("weight"))
    space = fit_latent_space(
        training_texts,
        weights,
        search.dimensions,
        search.columns,
        background=background,
    )
    return _BenchmarkIndex(items, space, search)
