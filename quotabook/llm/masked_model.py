"""Score documents by masked pseudo-likelihood (Besag, 1975; Salazar et al., 2020).

A small network predicts each token from its left and right context, and a document's score is the sum of those
conditional log-probabilities. The network predicts the token's class: the token itself if it is very frequent,
otherwise its suffix bucket. Corpus counts give the token's probability within that class (Goodman, 2001).

Both components are fitted on every document. The network is trained by iterative parameter mixing (McDonald
et al., 2010): in each step, tasks run Adam on their own shards of the corpus, and Spark averages the weights.
Token counts are stored in a table that grows with the corpus. Counts for the most frequent tokens are shipped to
every task. The remaining tokens are joined with the table, and none is frequent enough to be a hot key.
"""

import math
from dataclasses import dataclass, replace
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exp,
    explode,
    floor,
    log,
    monotonically_increasing_id,
    pmod,
    rint,
    try_divide,
    xxhash64,
)

from quotabook.llm.tables import settled
from quotabook.llm.texts import (
    Batches,
    Words,
    map_text_column,
    sizes_to_offsets,
    sanitize_text,
    map_text_partitions,
    mix64,
    iter_text_slices,
    to_struct_array,
    segment_sums,
)
from quotabook.sources.scratch import materialize, new_scratch_path

CONTEXT_OFFSETS = (-2, -1, 1, 2)
OWN_CLASSES, ENDING_CLASSES = 48, 48
NUM_CLASSES = OWN_CLASSES + ENDING_CLASSES
# A context token is encoded as a frequent-token id, a suffix bucket, or padding at the text boundary.
OWN_INPUTS = 512
ENDING_INPUTS = 10 * ENDING_CLASSES
PADDING_INDEX = OWN_INPUTS + ENDING_INPUTS

_EMBEDDING, _HIDDEN = 12, 32
_NUM_GROUPS = 8
_CLASSES_PER_GROUP = NUM_CLASSES // _NUM_GROUPS
_LAYER_SHAPES = (
    (PADDING_INDEX + 1, _EMBEDDING),
    (_HIDDEN, len(CONTEXT_OFFSETS) * _EMBEDDING),
    (_HIDDEN, 1),
    (_NUM_GROUPS, _HIDDEN + 1),
    (_NUM_GROUPS, _CLASSES_PER_GROUP, _HIDDEN + 1),
)
_EMBEDDING_CELLS = np.arange((PADDING_INDEX + 1) * _EMBEDDING).reshape(
    PADDING_INDEX + 1, _EMBEDDING
)
_BATCH_TOKENS = 1024
_SLICES_PER_COUNT = 16
_COUNTS_SCHEMA = "token bigint, ending bigint, count bigint"
_SCORES_SCHEMA = "n_tokens bigint, likelihood double, rare_tokens array<bigint>"
# Weights and logarithms are summed as fixed-point integers so the result is independent of task completion order.
_FIXED_POINT_SCALE = 2**20


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent tokens, sorted by hash, and the location of the full token counts table."""

    hashes: np.ndarray
    ranks: np.ndarray
    log_counts: np.ndarray
    class_counts: np.ndarray
    counts_location: str

    def examples(
        self, words: Words
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's context window, class, within-class log-probability, and hash if rare (otherwise 0).

        A rare token is one outside the in-memory vocabulary. Only the counts table has its count, so 1 is assumed here.
        """
        encoded = pa.array(words.hashes()).dictionary_encode()
        hashes = encoded.dictionary.to_numpy()
        inverse = encoded.indices.to_numpy().astype(np.intp)
        suffixes = np.empty(len(hashes), np.int64)
        suffixes[inverse] = _suffix_buckets(words)
        # Look up hashes in ascending order for better cache locality.
        order = hashes.argsort()
        vocab_idx = np.empty(len(hashes), np.intp)
        vocab_idx[order] = np.searchsorted(self.hashes[:-1], hashes[order])
        in_vocab = self.hashes[vocab_idx] == hashes
        ranks = np.where(in_vocab, self.ranks[vocab_idx], OWN_INPUTS)
        classes = _assign_classes(ranks, suffixes).astype(np.uint8)
        in_class_log_probs = (
            self.log_counts[vocab_idx] * in_vocab - np.log(self.class_counts)[classes]
        )

        pad_width = max(map(abs, CONTEXT_OFFSETS))
        positions = np.arange(len(inverse)) + pad_width * np.repeat(
            np.arange(1, len(words.offsets)), words.per_text
        )
        padded = np.full(
            len(inverse) + pad_width * len(words.offsets), PADDING_INDEX, np.int16
        )
        padded[positions] = np.where(ranks < OWN_INPUTS, ranks, OWN_INPUTS + suffixes)[
            inverse
        ]
        windows = np.stack(
            [padded[positions + shift] for shift in CONTEXT_OFFSETS], axis=1
        )
        return (
            windows,
            classes[inverse],
            in_class_log_probs[inverse],
            (hashes * ~in_vocab)[inverse],
        )


class Network:
    """Embeddings, one ReLU layer and a two-level hierarchical softmax, stored as views of a flat weight vector.

    The first level predicts a group of classes and the second a class within it (Morin and Bengio, 2005), so
    a token only needs the class logits of its own group. Tokens are sorted by group to allow one matrix
    multiplication per group. The last hidden unit is fixed at 1, and its weights are the biases of both levels.
    """

    def __init__(self, weights: np.ndarray):
        parts = np.split(
            weights,
            sizes_to_offsets([math.prod(shape) for shape in _LAYER_SHAPES])[1:-1],
        )
        self.embeddings, self.inner, self.inner_bias, self.to_group, self.to_class = (
            map(np.reshape, parts, _LAYER_SHAPES)
        )

    def log_probabilities(self, windows: np.ndarray, classes: np.ndarray) -> np.ndarray:
        order, targets, group_slices = _sort_by_group(classes)
        token_idx = np.arange(len(order))
        log_probs = np.empty(len(order))
        log_probs[order] = sum(
            logits[target, token_idx] - np.log(np.exp(logits).sum(axis=0))
            for logits, target in zip(
                self._forward(windows.take(order, axis=0), group_slices)[2:], targets
            )
        )
        return log_probs

    def gradient(self, windows: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood with respect to the weights."""
        order, targets, group_slices = _sort_by_group(classes)
        windows = windows.take(order, axis=0)
        inputs, hidden, *logits = self._forward(windows, group_slices)
        group_error, class_error = map(_softmax_error, logits, targets)
        hidden_error = _grouped_matmul(
            self.to_class.mT[:, :-1], class_error, group_slices
        )
        hidden_error += self.to_group.T[:-1] @ group_error
        hidden_error *= hidden[:-1] > 0
        embedding_idx = _EMBEDDING_CELLS.take(windows, axis=0)
        input_error = hidden_error.T @ self.inner
        parts = (
            np.bincount(
                embedding_idx.ravel(), input_error.ravel(), self.embeddings.size
            ),
            hidden_error @ inputs,
            hidden_error.sum(axis=1),
            group_error @ hidden.T,
            *(
                class_error[:, group_slice] @ hidden[:, group_slice].T
                for group_slice in group_slices
            ),
        )
        return np.concatenate(parts, axis=None, dtype=self.inner.dtype) * (
            1 / len(classes)
        )

    def _forward(
        self, windows: np.ndarray, group_slices: list[slice]
    ) -> tuple[np.ndarray, ...]:
        """Return the embedded inputs, hidden activations, group logits, and class logits for each token's group."""
        inputs = self.embeddings.take(windows, axis=0).reshape(len(windows), -1)
        hidden = np.ones((_HIDDEN + 1, len(inputs)), inputs.dtype)
        activations = np.matmul(self.inner, inputs.T, out=hidden[:-1])
        activations += self.inner_bias
        np.maximum(activations, 0, out=activations)
        group_logits = self.to_group @ hidden
        class_logits = _grouped_matmul(self.to_class, hidden, group_slices)
        for logits in group_logits, class_logits:
            logits -= logits.max(axis=0)
        return inputs, hidden, group_logits, class_logits


@dataclass(frozen=True)
class MaskedModel:
    """A trained model: 70 KB of weights, 24 bytes per frequent token, and a counts table in shared storage."""

    vocabulary: Vocabulary
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return each text's `n_tokens`, `rare_tokens` and log `likelihood`, assuming a count of 1 for rare tokens."""
        words = tokenize(texts)
        log_probs, rare_hashes = self.log_probabilities(words)
        rare_idx = np.flatnonzero(rare_hashes)
        return to_struct_array(
            n_tokens=words.per_text,
            likelihood=segment_sums(log_probs, words.offsets),
            rare_tokens=pa.ListArray.from_arrays(
                np.searchsorted(rare_idx, words.offsets),
                rare_hashes[rare_idx].view(np.int64),
            ),
        )

    def log_probabilities(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's log-probability given its context, and the rare hashes from `Vocabulary.examples`."""
        windows, classes, log_probs, rare_hashes = self.vocabulary.examples(words)
        network = Network(self.weights)
        # Batches never span texts, so even a score's floating-point rounding is independent of other texts.
        for text_start, text_end in zip(
            words.offsets.tolist(), words.offsets[1:].tolist()
        ):
            for start in range(text_start, text_end, _BATCH_TOKENS):
                batch = slice(start, min(start + _BATCH_TOKENS, text_end))
                log_probs[batch] += network.log_probabilities(
                    windows[batch], classes[batch]
                )
        return log_probs, rare_hashes

    def trained_on(self, texts: pa.Array, learning_rate: float) -> np.ndarray:
        """Return a copy of the weights updated by one pass of Adam over `texts`."""
        weights = self.weights.copy()
        network = Network(weights)
        rng = np.random.default_rng(0)
        momentum = np.zeros_like(weights)
        variance = np.zeros_like(weights)
        step = 0
        for text_slice in iter_text_slices(texts):
            windows, classes, *_ = self.vocabulary.examples(tokenize(texts[text_slice]))
            order = rng.permutation(len(classes))
            for start in range(0, len(order), _BATCH_TOKENS):
                batch = order[start : start + _BATCH_TOKENS]
                step = step + 1
                gradient = network.gradient(windows.take(batch, axis=0), classes[batch])
                momentum += 0.1 * (gradient - momentum)
                variance += 0.01 * (gradient * gradient - variance)
                bias_corrected_rate = (
                    learning_rate * math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                )
                weights -= bias_corrected_rate * momentum / (np.sqrt(variance) + 1e-7)
        return weights


def train_masked_model(
    docs: DataFrame,
    vocabulary_size: int = 2**17,
    epochs: int = 1,
    mixing_steps: int = 3,
    shard_tokens: int = 1_000_000,
    learning_rate: float = 0.02,
) -> MaskedModel:
    """Train a model on all of `docs`. Within an epoch, each of the `mixing_steps` uses a disjoint subset.

    Shards are assigned by hashing `doc_id` and `text`, so the model is independent of input partitioning and order.
    Counts for the top `vocabulary_size` tokens are shipped to every task. At `OWN_INPUTS` or above, this setting
    affects the execution plan but not the scores.
    """
    texts_df = docs.select(
        xxhash64("doc_id", "text").alias("draw"), sanitize_text("text").alias("text")
    ).filter("text <> ''")
    vocabulary = build_vocabulary(texts_df, vocabulary_size)
    weights = (
        np.random.default_rng(0)
        .normal(0, 0.1, sum(map(math.prod, _LAYER_SHAPES)))
        .astype(np.float32)
    )
    network = Network(weights)
    class_priors = (vocabulary.class_counts / vocabulary.class_counts.sum()).reshape(
        _NUM_GROUPS, -1
    )
    network.to_group[:, -1], network.to_class[:, :, -1] = np.log(
        class_priors.sum(axis=1)
    ), np.log(class_priors)
    model = MaskedModel(vocabulary, weights)

    num_shards = math.ceil(
        vocabulary.class_counts.sum() / (mixing_steps * shard_tokens)
    )
    for step in range(epochs * mixing_steps):
        subset_df = texts_df.filter(pmod("draw", mixing_steps) == step % mixing_steps)
        model = _train_and_average_shards(
            model,
            subset_df,
            num_shards,
            learning_rate * (1 - step / (epochs * mixing_steps)) ** 2,
        )
    return model


@settled
def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `pseudo_log_likelihood` (natural log) and `pseudo_perplexity` for each row.

    Every token is scored, and tokens unseen in training are given a count of 1. Null or blank text has no tokens,
    a log-likelihood of 0 and a null perplexity. Rows with null or duplicate ids are scored normally, other
    columns are ignored, and empty input gives an empty result.
    """
    scores_df = docs.select(
        "doc_id", map_text_column("text", model.scores, _SCORES_SCHEMA).alias("score")
    )
    # Materialize so the generated row ids stay stable across task retries.
    scores_df = materialize(
        scores_df.select(
            "doc_id", "score.*", monotonically_increasing_id().alias("row")
        )
    )
    repeated_tokens_df = (
        docs.sparkSession.read.schema(_COUNTS_SCHEMA)
        .parquet(model.vocabulary.counts_location)
        .filter("count > 1")
    )
    corrections_df = (
        scores_df.select("row", explode("rare_tokens").alias("token"))
        .join(repeated_tokens_df, "token")
        .groupBy("row")
        .agg(
            (
                F.sum(rint(log("count") * _FIXED_POINT_SCALE).cast("bigint"))
                / _FIXED_POINT_SCALE
            ).alias("gain")
        )
    )
    return (
        scores_df.join(corrections_df, "row", "left")
        .selectExpr(
            "doc_id",
            "n_tokens",
            "likelihood + coalesce(gain, 0D) AS pseudo_log_likelihood",
        )
        .withColumn(
            "pseudo_perplexity", exp(-try_divide("pseudo_log_likelihood", "n_tokens"))
        )
    )


def tokenize(texts: pa.Array) -> Words:
    """Lowercase the texts and split on ASCII whitespace, keeping punctuation attached to tokens."""
    return Words.between_blanks(pc.utf8_lower(texts))


def build_vocabulary(texts_df: DataFrame, size: int) -> Vocabulary:
    """Count all corpus tokens, collecting only the `size` most frequent and the per-suffix totals to the driver."""
    counts_path = new_scratch_path(texts_df.sparkSession, "token-counts")
    partial_df = map_text_partitions(
        texts_df.select("text"), _compute_partial_token_counts, _COUNTS_SCHEMA
    )
    partial_df.groupBy("token", "ending").agg(
        F.sum("count").alias("count")
    ).write.parquet(counts_path)
    counts_df = texts_df.sparkSession.read.schema(_COUNTS_SCHEMA).parquet(counts_path)
    hashes, suffixes, counts = (
        column.to_numpy()
        for column in _top_k_by_count(counts_df, size).toArrow().columns
    )

    # Give each class a pseudocount of 1 for unseen tokens.
    rare_counts = np.ones(NUM_CLASSES)
    for suffix, count in (
        counts_df.groupBy(col("ending") % ENDING_CLASSES).sum("count").collect()
    ):
        rare_counts[OWN_CLASSES + suffix] += count
    rare_counts -= np.bincount(
        OWN_CLASSES + suffixes % ENDING_CLASSES, counts, NUM_CLASSES
    )
    classes = _assign_classes(np.arange(len(hashes)), suffixes)
    class_counts = np.bincount(classes, counts, NUM_CLASSES) + rare_counts

    # Append a sentinel that matches no token, so lookups past the largest hash stay in bounds.
    ranks = np.argsort(hashes.view(np.uint64))
    return Vocabulary(
        hashes=np.append(hashes[ranks], 0).view(np.uint64),
        ranks=np.append(ranks, 0),
        log_counts=np.append(np.log(counts)[ranks], 0),
        class_counts=class_counts,
        counts_location=counts_path,
    )


def _top_k_by_count(counts_df: DataFrame, k: int) -> DataFrame:
    """Return the top `k` rows by count.

    Rows are prefiltered by a histogram-based threshold. Otherwise every partition would send `k` rows to one task.
    """
    bucket = floor(log(1.25, "count"))
    running_total, min_bucket = 0, 0
    for min_bucket, num_tokens in sorted(
        counts_df.groupBy(bucket).count().collect(), reverse=True
    ):
        running_total += num_tokens
        if running_total >= k:
            break
    return (
        counts_df.filter(bucket >= min_bucket).orderBy(desc("count"), "token").limit(k)
    )


def _train_and_average_shards(
    model: MaskedModel, texts_df: DataFrame, num_shards: int, learning_rate: float
) -> MaskedModel:
    def train_shard(shard: pa.Table) -> pa.Table:
        weights = model.trained_on(
            shard.sort_by("draw")["text"].combine_chunks(), learning_rate
        )
        return pa.table(
            {
                "position": np.arange(len(weights)),
                "weight": (weights * _FIXED_POINT_SCALE).astype(np.int64),
            }
        )

    sharded_df = texts_df.withColumn(
        "shard", pmod(xxhash64("draw"), num_shards).cast("int")
    ).repartitionById(num_shards, "shard")
    weights_df = sharded_df.groupBy("shard").applyInArrow(
        train_shard, "position bigint, weight bigint"
    )
    means = (
        weights_df.groupBy("position")
        .agg((F.sum("weight") / F.count("*") / _FIXED_POINT_SCALE).alias("mean"))
        .toArrow()
    )
    if not means.num_rows:
        return model
    return replace(
        model, weights=means.sort_by("position")["mean"].to_numpy().astype(np.float32)
    )


def _compute_partial_token_counts(parts: Batches) -> Batches:
    def count_tokens(texts: pa.Array) -> pa.Table:
        words = tokenize(texts)
        tokens = pa.table(
            {"token": words.hashes().view(np.int64), "ending": _suffix_buckets(words)}
        )
        return tokens.group_by(["token", "ending"], use_threads=False).aggregate(
            [([], "count_all")]
        )

    for count_tables in batched(
        (count_tokens(batch["text"]) for batch in parts), _SLICES_PER_COUNT
    ):
        grouped = pa.concat_tables(count_tables).group_by(
            ["token", "ending"], use_threads=False
        )
        yield from grouped.aggregate([("count_all", "sum")]).rename_columns(
            {"count_all_sum": "count"}
        ).to_batches()


def _sort_by_group(
    classes: np.ndarray,
) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray], list[slice]]:
    """Sort tokens by group and return the sort order, sorted (group, within-group class) targets, and group slices."""
    order = classes.argsort(kind="stable")
    sorted_classes = classes.take(order)
    groups = sorted_classes // _CLASSES_PER_GROUP
    starts = groups.searchsorted(
        np.arange(_NUM_GROUPS + 1, dtype=groups.dtype)
    ).tolist()
    return (
        order,
        (groups, sorted_classes - groups * _CLASSES_PER_GROUP),
        [slice(*bounds) for bounds in pairwise(starts)],
    )


def _grouped_matmul(
    matrices: np.ndarray, columns: np.ndarray, group_slices: list[slice]
) -> np.ndarray:
    """Multiply each group's matrix by that group's slice of `columns`."""
    products = np.empty((matrices.shape[1], columns.shape[1]), columns.dtype)
    for matrix, group_slice in zip(matrices, group_slices):
        np.matmul(matrix, columns[:, group_slice], out=products[:, group_slice])
    return products


def _softmax_error(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    error = np.exp(logits, out=logits)
    error *= 1 / error.sum(axis=0)
    error[targets, np.arange(len(targets))] -= 1
    return error


def _suffix_buckets(words: Words) -> np.ndarray:
    """Hash the last two bytes of each token to a suffix bucket."""
    data = words.joined.data
    suffix_codes = (
        data[np.maximum(words.ends - 2, words.starts)].astype(np.intp) << 8
        | data[words.ends - 1]
    )
    return (mix64(np.arange(2**16, dtype=np.uint64)) % ENDING_INPUTS).view(np.int64)[
        suffix_codes
    ]


def _assign_classes(ranks: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    return np.where(ranks < OWN_CLASSES, ranks, OWN_CLASSES + suffixes % ENDING_CLASSES)
