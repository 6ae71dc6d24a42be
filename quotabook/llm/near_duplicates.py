"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets, keeping the lowest id as the representative.
2. Index each representative by every (coordinate, value) of its signature. Candidate pairs must collide in
   enough posting lists, so they must share one of each document's shortest lists (prefix filtering).
3. Group posting lists with the same first document into a bucket, so each text is shuffled to one or two
   buckets instead of dozens of lists. A task merges the bucket's prefix lists, counts collisions from the
   signatures to avoid scanning the long lists, and skips candidates that are already connected.
4. Verify candidates against their full shingle sets in the same task, and emit only a spanning forest.

A bucket too large for one task is split into blocks, and its most typical document (the anchor) is replicated
to each. Documents connected to the anchor need no pairwise comparison, so a huge near-duplicate cluster takes
linear work. The remaining unmatched documents are compared with every text of a compatible set size. Shingles
unique to a document narrow that size range, so pages that share only a template need no further comparison.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    floor,
    inline,
    lit,
    log,
    max_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quotabook.llm.tables import broadcast_if_small, settled, text_key
from quotabook.llm.texts import (
    Batches,
    Words,
    map_text_column,
    sizes_to_offsets,
    sanitize_text,
    map_text_partitions,
    mix64,
    to_struct_array,
)
from quotabook.scaling.components import connected_components
from quotabook.scaling.sizes import shuffle_partitions
from quotabook.sources.scratch import materialize

_SKETCH_SCHEMA = (
    "n_shingles bigint, digest binary, signature array<bigint>, n_bytes bigint"
)
_EDGE_SCHEMA = "bucket bigint, a bigint, b bigint"
_SHINGLE_BATCH_SIZE = 2048
# When sizing blocks, a long text counts as one document per this many bytes.
_DOCUMENT_BYTES = 8192
# Shingle set sizes within a size class differ by less than this factor.
_SIZE_CLASS_RATIO = 1.02


@dataclass(frozen=True)
class MinHashJoin:
    """Similarity criteria and tuning parameters for the near-duplicate join.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. Its shingle set holds the distinct n-grams of
    `shingle_words` words, or a single shingle of all its words if it is shorter. Two texts match if their sets have
    a Jaccard similarity of at least `percent`. `miss_chance` is the false negative rate at exactly that threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 64
    miss_chance: float = 1e-6
    block_documents: int = 512

    @property
    def least_collisions(self) -> int:
        """Minimum collision count for a candidate pair, derived from the binomial distribution for a matching pair."""
        n, p = self.coordinates, self.percent / 100
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(
            1,
            sum(
                cumulative_prob <= self.miss_chance
                for cumulative_prob in accumulate(pmf)
            ),
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set as sorted 64-bit hashes."""
        words = Words.between_blanks(pc.ascii_lower(texts))
        shingles = hashes = words.hashes()
        for offset in range(1, self.shingle_words):
            shingles = mix64(shingles[:-1]) + hashes[offset:]

        def build_shingle_set(start: int, stop: int) -> np.ndarray:
            if stop - start >= self.shingle_words:
                sorted_shingles = np.sort(
                    shingles[start : stop - self.shingle_words + 1]
                )
                return sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]
            return np.array(
                [xxhash.xxh3_64_intdigest(hashes[start:stop])] if stop > start else [],
                np.uint64,
            )

        return [
            build_shingle_set(start, stop)
            for start, stop in pairwise(words.offsets.tolist())
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        permutations = (
            mix64(np.arange(1, self.coordinates + 1, dtype=np.uint64))[:, None] | 1
        )
        signatures = np.full(
            (len(sets), self.coordinates), np.iinfo(np.uint64).max, np.uint64
        )
        for sig, shingles in zip(signatures, sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    sig,
                    (permutations * shingles[start : start + _SHINGLE_BATCH_SIZE]).min(
                        axis=1
                    ),
                    out=sig,
                )
        return signatures.view(np.int64)

    def sketches(self, texts: pa.Array) -> pa.Array:
        sets = self.shingle_sets(texts)
        return to_struct_array(
            n_shingles=pa.array(map(len, sets), pa.int64()),
            digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            signature=pa.array(list(self.signatures(sets)), pa.list_(pa.int64())),
            n_bytes=pc.binary_length(texts).cast(pa.int64()),
        )

    def set_sizes(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(len, self.shingle_sets(texts)), pa.int64())

    def shingle_holders(self, batches: Batches) -> Batches:
        """For each batch, yield every `shingle` with its document frequency (`holders`) and one matching `text_key`."""
        for batch in batches:
            sets = self.shingle_sets(batch["text"])
            keys = np.repeat(
                batch["text_key"].to_numpy(), [len(shingles) for shingles in sets]
            )
            shingles, first_idx, counts = np.unique(
                np.concatenate(sets), return_index=True, return_counts=True
            )
            yield pa.record_batch(
                {
                    "shingle": shingles.view(np.int64),
                    "holders": counts,
                    "text_key": keys[first_idx],
                }
            )

    def links_in_block(self, block: pa.Table) -> pa.Table:
        """Match the block's `probing` rows against its `posted` rows and return edges from old to merged labels."""
        sets = self.shingle_sets(block["text"])
        signatures = self.signatures(sets)
        overlaps = _SetOverlaps(sets)
        min_collisions = self.least_collisions
        ids = block["doc_id"].to_numpy()
        old_labels = block["label"].to_numpy()
        anchor = block["anchor"][0].as_py()
        prefixes = [
            [(coordinate, signature[coordinate]) for coordinate in prefix]
            for signature, prefix in zip(
                signatures.tolist(), block["prefix"].to_pylist()
            )
        ]
        postings = defaultdict(list)
        for row in np.flatnonzero(block["posted"]).tolist():
            for key in prefixes[row]:
                postings[key].append(row)
        inverted_index = {key: np.array(rows) for key, rows in postings.items()}

        labels = old_labels.copy()
        for row in sorted(
            np.flatnonzero(block["probing"]), key=ids.__getitem__, reverse=True
        ):
            hits = np.zeros(len(ids), bool)
            for key in inverted_index.keys() & prefixes[row]:
                hits[inverted_index[key]] = True
            # Compare each pair from its higher id. The anchor's component is exempt, as its rows might not be probing.
            candidates = np.flatnonzero(
                hits
                & (labels != labels[row])
                & ((ids < ids[row]) | (old_labels == anchor))
            )
            candidates = candidates[
                (signatures[candidates] == signatures[row]).sum(axis=1)
                >= min_collisions
            ]
            if candidates.size:
                intersection, union = overlaps.between(row, candidates)
                merged_labels = np.append(
                    labels[candidates[100 * intersection >= self.percent * union]],
                    labels[row],
                )
                labels[np.isin(labels, merged_labels)] = (
                    anchor if anchor in merged_labels else merged_labels.min()
                )
        src, dst = np.unique(
            np.stack([old_labels, labels])[:, old_labels != labels], axis=1
        )
        return pa.table({"bucket": block["bucket"][: len(src)], "a": src, "b": dst})


class _SetOverlaps:
    """Computes exact intersection and union sizes between the shingle sets in a block."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(shingles) for shingles in sets])
        unique_shingles, shingle_ids = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        self.sets = np.split(shingle_ids, sizes_to_offsets(self.sizes)[1:-1])
        self.marked = np.zeros(len(unique_shingles), bool)

    def between(
        self, row: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        self.marked[self.sets[row]] = True
        is_shared = self.marked[
            np.concatenate([self.sets[candidate] for candidate in candidates.tolist()])
        ]
        self.marked[self.sets[row]] = False
        intersection = np.add.reduceat(
            is_shared, sizes_to_offsets(self.sizes[candidates])[:-1]
        )
        return intersection, self.sizes[row] + self.sizes[candidates] - intersection


@settled
def near_duplicate_groups(
    docs: DataFrame, join: MinHashJoin = MinHashJoin()
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the component's lowest id) and `kept` (whether the row has that id).

    Texts are compared in full, regardless of length. Null or blank texts have no shingles and never match.
    Rows with a null id never match either; they are kept and have a null component. Rows that share an id are
    treated as one document, which can match on any of its texts. Other columns are ignored. Empty input
    produces empty output.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    sketch = map_text_column("text", join.sketches, _SKETCH_SCHEMA).alias("sketch")
    sketches = materialize(texts.select("doc_id", sketch).select("doc_id", "sketch.*"))
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    representatives = materialize(
        valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            first("signature").alias("signature"),
            ceil(F.max("n_bytes") / _DOCUMENT_BYTES).alias("load"),
            count("*").alias("copies"),
        )
    )
    duplicate_digests = representatives.filter("copies > 1").selectExpr(
        "digest", "doc_id AS b"
    )
    exact_edges = valid_sketches.join(duplicate_digests, "digest").selectExpr(
        "doc_id AS a", "b"
    )
    fuzzy_edges = _find_verified_edges(
        _assign_buckets(texts, representatives, join), join
    )

    components = materialize(connected_components(exact_edges.unionByName(fuzzy_edges)))
    min_ids = materialize(
        components.groupBy("component").agg(F.min("node").alias("lowest"))
    )
    groups = components.join(min_ids, "component").selectExpr(
        "node AS doc_id", "lowest"
    )
    return sketches.join(groups, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(lowest, doc_id) AS component_id",
        "coalesce(lowest = doc_id, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, join: MinHashJoin = MinHashJoin()
) -> DataFrame:
    """Keep one document per group from `near_duplicate_groups`, preserving all columns.

    Rows that share a retained id are deduplicated by text. All rows with a null id are kept.
    """
    id_counts = (
        near_duplicate_groups(docs, join)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    flagged_ids = materialize(id_counts.filter("NOT kept OR count > 1"))
    unique_docs = docs.join(
        broadcast_if_small(flagged_ids), "doc_id", "left_anti"
    ).select(docs["*"])
    repeated_ids = flagged_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = docs.join(
        broadcast_if_small(repeated_ids), "doc_id", "left_semi"
    ).select(docs["*"])
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _assign_buckets(
    texts: DataFrame, representatives: DataFrame, join: MinHashJoin
) -> DataFrame:
    """Assign each text to the buckets of its prefix posting lists, storing those lists' coordinates in `prefix`."""
    postings = representatives.select(
        "doc_id", "load", posexplode("signature").alias("coordinate", "value")
    )
    lists = postings.groupBy("value", "coordinate").agg(
        count("*").alias("length"), F.min("doc_id").alias("bucket")
    )
    collisions = aggregate(
        "lists.length", lit(0).cast("bigint"), lambda acc, length: acc + length - 1
    )
    # A document with too few shared posting lists cannot reach the collision threshold, so its prefix is empty.
    prefix_length = F.size("lists") - join.least_collisions + 1
    prefixes = materialize(
        postings.join(materialize(lists.filter("length > 1")), ["value", "coordinate"])
        .groupBy("doc_id", "load")
        .agg(
            sort_array(collect_list(struct("length", "coordinate", "bucket"))).alias(
                "lists"
            )
        )
        .filter(prefix_length > 0)
        .select(
            "doc_id",
            "load",
            collisions.alias("collisions"),
            inline(F.slice("lists", 1, prefix_length)),
        )
        .groupBy("doc_id", "load", "bucket")
        .agg(
            F.max("collisions").alias("collisions"),
            collect_list("coordinate").alias("prefix"),
        )
    )
    buckets = prefixes.groupBy("bucket").agg(
        count("*").alias("documents"),
        _num_blocks(join).alias("blocks"),
        max_by("doc_id", struct("collisions", "doc_id")).alias("anchor"),
    )
    members = prefixes.join(
        materialize(buckets.filter("documents > 1")), "bucket"
    ).join(texts, "doc_id")
    return materialize(
        members.drop("collisions", "documents").withColumn(
            "text", sanitize_text("text")
        )
    )


def _find_verified_edges(members: DataFrame, join: MinHashJoin) -> DataFrame:
    """Return edges (`a`, `b`) that yield the same connected components as all matching pairs within the buckets."""
    block_ids = when(
        col("doc_id") == col("anchor"), _all_block_ids("blocks")
    ).otherwise(array(_hash_block_id("blocks")))
    base_cols = {"label": col("doc_id"), "probing": lit(True), "posted": lit(True)}
    edges = materialize(
        _join_blocks(
            members.withColumns(base_cols | {"block": explode(block_ids)}),
            join,
            "block",
        )
    )
    split_members = members.filter("blocks > 1")
    if split_members.isEmpty():
        return edges.select("a", "b")

    labelled = split_members.join(
        edges.toDF("bucket", "doc_id", "label"), ["bucket", "doc_id"], "left"
    )
    labelled = _apply_size_filter(
        labelled.withColumn("label", coalesce("label", "doc_id")).drop("blocks"), join
    )
    return edges.unionByName(_find_edges_for_unmatched(labelled, join)).select("a", "b")


def _apply_size_filter(members: DataFrame, join: MinHashJoin) -> DataFrame:
    """Add the shingle set `size` and the size bounds for a match (`least`, `most`); drop members that cannot match."""
    size = map_text_column("text", join.set_sizes, "bigint").alias("size")
    members = materialize(members.select("*", text_key(), size))
    texts = members.select("text_key", "text").distinct()
    unshared_counts = (
        map_text_partitions(
            texts,
            join.shingle_holders,
            "shingle bigint, holders bigint, text_key bigint",
        )
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"), F.min("text_key").alias("text_key"))
        .filter("holders = 1")
        .groupBy("text_key")
        .agg(count("*").alias("private"))
    )
    # A match requires an intersection of at least percent / (100 + percent) of the combined set sizes.
    bounds = {
        "least": expr(f"(size * {join.percent} + 99) div 100"),
        "most": expr(
            f"(size - coalesce(private, 0)) * {100 + join.percent} div {join.percent} - size"
        ),
    }
    return materialize(
        members.join(unshared_counts, "text_key", "left")
        .withColumns(bounds)
        .filter("least <= most")
    )


def _find_edges_for_unmatched(members: DataFrame, join: MinHashJoin) -> DataFrame:
    """Find edges for documents not connected to their anchor, using a block nested-loop join.

    Within each bucket and size class, every chunk (`turn`) of unmatched documents probes every `block` of members.
    """
    min_class, size_class, max_class = (
        floor(log(_SIZE_CLASS_RATIO, name)) for name in ("least", "size", "most")
    )
    unmatched = members.filter("label <> anchor").withColumn(
        "size_class", explode(sequence(min_class, max_class))
    )
    members = members.withColumn("size_class", size_class)
    join_keys = ["bucket", "size_class"]
    probe_chunks = unmatched.groupBy(join_keys).agg(_num_blocks(join).alias("turns"))
    grid = materialize(
        probe_chunks.join(
            members.groupBy(join_keys).agg(_num_blocks(join).alias("blocks")), join_keys
        )
    )
    probe_cols = {
        "probing": lit(True),
        "turn": _hash_block_id("turns"),
        "block": explode(_all_block_ids("blocks")),
    }
    build_cols = {
        "probing": lit(False),
        "turn": explode(_all_block_ids("turns")),
        "block": _hash_block_id("blocks"),
    }
    probe_rows = unmatched.join(grid, join_keys).withColumns(probe_cols)
    rows = probe_rows.unionByName(members.join(grid, join_keys).withColumns(build_cols))
    return _join_blocks(
        rows.withColumn("posted", ~col("probing")), join, "size_class", "block", "turn"
    )


def _join_blocks(rows: DataFrame, join: MinHashJoin, *keys: str) -> DataFrame:
    # This stage is CPU-heavy per byte, so fix the partition count to stop AQE from coalescing by size.
    repartitioned = rows.repartition(
        shuffle_partitions(rows.sparkSession), "bucket", *keys
    )
    return repartitioned.groupBy("bucket", *keys).applyInArrow(
        lambda table: join.links_in_block(table), _EDGE_SCHEMA
    )


def _num_blocks(join: MinHashJoin) -> Column:
    return ceil(F.sum("load") / join.block_documents)


def _hash_block_id(num_blocks_col: str) -> Column:
    return pmod(xxhash64("doc_id"), num_blocks_col)


def _all_block_ids(num_blocks_col: str) -> Column:
    return sequence(lit(0), col(num_blocks_col) - 1)
