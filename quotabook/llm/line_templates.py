"""Remove lines that recur across documents, including lines with variable fields, using log template mining.

As in Drain (He et al., ICWS 2017), obvious value tokens are masked, and a fixed-depth tree routes each line
to a leaf by its token count and leading tokens. Within a leaf, a token that is infrequent at its position
is also treated as a variable field, so "Posted by Ann in Cooking" becomes "Posted by <*> in <*>".

Drain processes lines sequentially. Here leaves are summarized by counts, which are order-independent and allow
a leaf of any size to be distributed across the cluster. Lines are counted by hash, and only those in
high-frequency leaves are re-read for token-level comparison. Lines matching a learned template are removed from
their leaf and the rest are searched again. A leaf too diverse to yield a template is split on an additional token.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_size,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from quotabook.functions.frames import union_all
from quotabook.llm.tables import (
    settled,
    text_key,
    temp_column_name,
    join_document_results,
)
from quotabook.llm.texts import (
    Batches,
    Words,
    map_text_column,
    sizes_to_offsets,
    segment_positions,
    sanitize_text,
    map_text_partitions,
    mix64,
    segment_sums,
)
from quotabook.sources.scratch import materialize

_VARIABLE = 0
_VALUE_MARKER_TABLE = bytes(byte in b"0123456789@/" for byte in range(256))
_LINE_SCHEMA = "doc_id bigint, text_key bigint, line int, leaf bigint, shape bigint, first_in_document boolean, needed int"
_SHAPE_COLUMNS = ("shape", "leaf", "branch", "documents", "least_fixed")
_FIXED_TOKENS_SCHEMA = pa.schema(
    {"shape": pa.int64(), "leaf": pa.int64(), "fixed": pa.list_(pa.int64())}
)


@dataclass(frozen=True)
class TemplateTree:
    """Rules for generalising lines into templates, and thresholds for when a template counts as recurring.

    Lines are tokenized on ASCII whitespace, and a token containing a digit, `@` or `/` is a value. A *shape* is a
    line with its values masked. At least `least_fixed_share` of a template's tokens must stay fixed, so a line of
    numbers only matches exact duplicates. A token or learned template is common if its support reaches both
    `least_documents` and `least_leaf_share` of the remainder of its leaf or branch. A learned template must also
    have a fixed token beyond the leading tokens.

    A template is recurring if it appears in at least `least_documents` documents. Lines of `long_tokens` or more
    tokens are unlikely to repeat by chance, so their shapes only need `least_documents_if_long`.

    Branches of up to `task_tokens` tokens are searched in a single task. Larger ones use a distributed search,
    which gives the same result.
    """

    leading_tokens: int = 2
    least_documents: int = 5
    least_fixed_share: float = 0.5
    least_leaf_share: float = 0.2
    long_tokens: int = 50
    least_documents_if_long: int = 2
    task_tokens: int = 2**19

    def lines(self, batches: Batches) -> Batches:
        """Compute each non-blank line's `leaf`, `shape` and the document count `needed` to be recurring."""
        return map(self._lines_of, batches)

    def tokens(self, lines: pa.Array) -> pa.Array:
        words = Words.between_blanks(lines)
        return pa.ListArray.from_arrays(
            words.offsets, self._masked(words, words.offsets).view(np.int64)
        )

    def templates(self, branches: Batches) -> Batches:
        """Yield the `fixed` tokens of each shape that has a template. Each input row holds all `shapes` of a branch."""
        for batch in branches:
            shapes, records = batch["shapes"].flatten(), []
            shape_ids, doc_counts = (
                shapes.field(name).to_numpy() for name in ("shape", "documents")
            )
            tokens = shapes.field("tokens")
            offsets = sizes_to_offsets(batch["shapes"].value_lengths().to_numpy())
            for row, branch in enumerate(
                batch.select(["leaf", "least_fixed"]).to_pylist()
            ):
                start, end = offsets[row : row + 2].tolist()
                token_matrix = (
                    tokens[start:end].flatten().to_numpy().reshape(end - start, -1)
                )
                for members, fixed_tokens in self._search(
                    token_matrix, doc_counts[start:end], branch["least_fixed"]
                ):
                    records += (
                        branch | {"shape": shape_id, "fixed": fixed_tokens}
                        for shape_id in shape_ids[start + members]
                    )
            yield pa.RecordBatch.from_pylist(records, _FIXED_TOKENS_SCHEMA)

    def _search(
        self, tokens: np.ndarray, doc_counts: np.ndarray, min_fixed: float
    ) -> Iterator[tuple]:
        """Yield (row indices, tokens) per template, mirroring `_propose_templates` and `_evaluate_templates`."""
        positional_hashes = tokens + np.arange(tokens.shape[1])
        branches = [np.arange(len(tokens))]
        while branches:
            rows = branches.pop()
            total = doc_counts[rows].sum()
            if total < self.least_documents:
                continue
            min_support = max(self.least_documents, self.least_leaf_share * total)
            token_ids = np.unique(positional_hashes[rows].ravel(), return_inverse=True)[
                1
            ]
            support = np.bincount(
                token_ids, np.repeat(doc_counts[rows], tokens.shape[1])
            )[token_ids].reshape(len(rows), -1)
            support[tokens[rows] == _VARIABLE] = 0
            is_viable = (support >= self.least_documents).sum(axis=1) >= min_fixed
            rows, support = rows[is_viable], support[is_viable]
            if not len(rows):
                continue
            common_tokens, candidates = tokens[rows] * (
                support >= min_support
            ), defaultdict(list)
            for member in np.flatnonzero(
                np.count_nonzero(common_tokens, axis=1) >= min_fixed
            ):
                candidates[common_tokens[member].tobytes()].append(member)
            if accepted := [
                members
                for members in candidates.values()
                if doc_counts[rows[members]].sum() >= min_support
            ]:
                yield from (
                    (rows[members], common_tokens[members[0]]) for members in accepted
                )
                branches.append(np.delete(rows, np.concatenate(accepted)))
            elif (support[0] == total).sum() >= min_fixed:
                yield rows, tokens[rows[0]] * (support[0] == total)
            else:
                split_keys = positional_hashes[
                    rows, (support * (support < total)).argmax(axis=1)
                ]
                order = np.argsort(split_keys)
                branches += np.split(
                    rows[order], np.flatnonzero(np.diff(split_keys[order])) + 1
                )

    def _lines_of(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.between_blanks(docs["text"])
        line_starts = np.append(0, np.flatnonzero(words.joined.data == ord("\n")) + 1)
        line_word_offsets = np.searchsorted(words.starts, line_starts)
        nonblank_lines = np.flatnonzero(np.diff(line_word_offsets))
        offsets = np.append(line_word_offsets[nonblank_lines], len(words.starts))
        doc_line_offsets = np.searchsorted(line_starts, words.joined.offsets)
        doc_idx = np.searchsorted(doc_line_offsets, nonblank_lines, "right") - 1

        token_counts = np.diff(offsets)
        positions = segment_positions(token_counts)
        positional_hashes = mix64(
            self._masked(words, offsets) + positions.view(np.uint64) + 1
        )
        shapes = segment_sums(positional_hashes, offsets)
        leaves = segment_sums(
            positional_hashes * (positions < self.leading_tokens), offsets
        ) + token_counts.view(np.uint64)
        first_in_document = np.zeros(len(nonblank_lines), bool)
        first_in_document[
            np.unique(shapes + doc_idx.view(np.uint64), return_index=True)[1]
        ] = True
        min_docs_if_long = min(self.least_documents_if_long, self.least_documents)
        return pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_idx),
                "text_key": docs["text_key"].take(doc_idx),
                "line": (nonblank_lines - doc_line_offsets[doc_idx]).astype(np.int32),
                "leaf": leaves.view(np.int64),
                "shape": shapes.view(np.int64),
                "first_in_document": first_in_document,
                "needed": np.where(
                    token_counts >= self.long_tokens,
                    min_docs_if_long,
                    self.least_documents,
                ).astype(np.int32),
            }
        )

    def _masked(self, words: Words, offsets: np.ndarray) -> np.ndarray:
        """Return the token hashes of the lines starting at `offsets`, with values replaced by `_VARIABLE`."""
        marker_positions = np.flatnonzero(
            np.frombuffer(words.joined.raw.translate(_VALUE_MARKER_TABLE), bool)
        )
        is_value = np.zeros(len(words.starts), bool)
        is_value[np.searchsorted(words.starts, marker_positions, "right") - 1] = True
        token_counts = np.diff(offsets)
        is_maskable = (
            token_counts - segment_sums(is_value, offsets)
            >= self.least_fixed_share * token_counts
        )
        hashes = words.hashes()
        hashes[is_value & np.repeat(is_maskable, token_counts)] = _VARIABLE
        return hashes


@settled
def recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = True
) -> DataFrame:
    """Return `doc_id`, `text_key` and the zero-based numbers of the `lines` that match a recurring template.

    With `keep_first`, each template's lowest-id document is excluded, so the corpus retains one copy.
    """
    texts_df = docs.select(col("doc_id").cast("bigint"), "text")
    keyed_df = texts_df.select(
        "doc_id", text_key(), sanitize_text("text").alias("text")
    )
    lines_df = materialize(map_text_partitions(keyed_df, tree.lines, _LINE_SCHEMA))
    # Most lines fall in leaves too small to contain a recurring template and can be pruned early.
    leaves_df = lines_df.groupBy("leaf", "needed").agg(
        count_if("first_in_document").alias("in_leaf"),
        (F.min("shape") < F.max("shape")).alias("varied"),
    )
    lines_df = materialize(
        lines_df.join(
            materialize(leaves_df.filter("in_leaf >= needed").drop("needed")), "leaf"
        )
    )

    candidates_df = lines_df.filter(
        col("varied") & (col("in_leaf") >= tree.least_documents)
    )
    templates_df = materialize(_learn_templates(texts_df, candidates_df, tree))
    doc_key = struct("doc_id", "text_key")
    # A line counts towards both its own shape and the template learned from it.
    generalised_df = candidates_df.join(templates_df, "shape").withColumn(
        "needed", lit(tree.least_documents)
    )
    lines_df = lines_df.withColumn("template", col("shape")).unionByName(generalised_df)
    recurring_df = (
        lines_df.select("template", "needed", "doc_id", "text_key")
        .distinct()
        .groupBy("template", "needed")
        .agg(count("*").alias("documents"), F.min(doc_key).alias("first"))
        .filter("documents >= needed")
        .select("template", "first")
    )
    dropped_df = lines_df.join(materialize(recurring_df), "template")
    if keep_first:
        dropped_df = dropped_df.filter(doc_key != col("first"))
    return dropped_df.groupBy("doc_id", "text_key").agg(
        collect_set("line").alias("lines")
    )


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = True,
    count_as: str = "lines_dropped",
) -> DataFrame:
    """Remove `recurring_lines` from each row's `text` and store the number removed in the `count_as` column.

    Lines are delimited by line feeds and may be any length. Blank lines and lines repeated only within one
    document are kept. Null text stays null, and text with all its lines removed becomes empty. Rows with the same
    id and text count as one document and get the same result; null ids sort first. Other columns pass through,
    but an existing `count_as` column is overwritten. Empty input gives an empty result.
    """
    result_col = temp_column_name()
    dropped_indices = col(result_col)["lines"]

    def join_remaining_lines(lines):
        indices = array_except(sequence(lit(0), size(lines) - 1), dropped_indices)
        return array_join(transform(indices, lambda i: lines[i]), "\n")

    # Wrap in a single-element array so Spark splits the text once instead of once per line.
    cleaned_text = transform(array(split("text", "\n")), join_remaining_lines)[0]
    updates = {
        "text": when(dropped_indices.isNull(), col("text")).otherwise(cleaned_text),
        count_as: coalesce(array_size(dropped_indices), lit(0)),
    }
    return (
        join_document_results(docs, recurring_lines(docs, tree, keep_first), result_col)
        .withColumns(updates)
        .drop(result_col)
    )


def _learn_templates(
    texts_df: DataFrame, lines_df: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Map each `shape` to a `template` with sufficient support in its leaf, omitting shapes that have none."""
    shapes_df = lines_df.groupBy("shape", "leaf").agg(
        count_if("first_in_document").alias("documents"),
        F.min(struct("doc_id", "text_key", "line")).alias("example"),
    )
    example_refs_df = shapes_df.groupBy("example.doc_id", "example.text_key").agg(
        collect_list(struct("example.line", "shape", "leaf", "documents")).alias(
            "shapes"
        )
    )

    def attach_line_text(all_lines):
        return transform(
            "wanted.shapes",
            lambda shape: shape.withField("text", all_lines[shape["line"]]),
        )

    examples_df = (
        join_document_results(texts_df, materialize(example_refs_df), "wanted")
        .filter("wanted IS NOT NULL")
        .select(inline(transform(array(split("text", "\n")), attach_line_text)[0]))
        .dropDuplicates(["shape"])
    )
    tokens = map_text_column("text", tree.tokens, "array<bigint>")
    min_fixed = greatest(
        lit(tree.leading_tokens + 1), tree.least_fixed_share * size("tokens")
    )
    # A branch is an independently searched subset of a leaf. Each leaf starts as a single branch.
    shapes_df = materialize(
        examples_df.withColumn("tokens", tokens)
        .withColumns({"branch": col("leaf"), "least_fixed": min_fixed})
        .select(*_SHAPE_COLUMNS, "tokens")
    )

    # Each iteration either removes shapes from a branch or splits it, so the loop terminates.
    template_dfs = []
    while True:
        branch_sizes_df = shapes_df.groupBy("branch").agg(
            F.sum(size("tokens")).alias("size")
        )
        large_branches_df = materialize(
            branch_sizes_df.filter(col("size") > tree.task_tokens)
        )
        template_dfs.append(
            _learn_templates_locally(
                shapes_df.join(large_branches_df, "branch", "anti"), tree
            )
        )
        if large_branches_df.isEmpty():
            return union_all(template_dfs)
        proposed_df = materialize(
            _propose_templates(
                shapes_df.join(large_branches_df, "branch", "semi"), tree
            )
        )
        evaluated_df = materialize(_evaluate_templates(proposed_df, tree))
        template_dfs.append(
            evaluated_df.filter("template IS NOT NULL").select("shape", "template")
        )
        shapes_df = evaluated_df.filter("template IS NULL")


def _learn_templates_locally(shapes_df: DataFrame, tree: TemplateTree) -> DataFrame:
    """Map each `shape` to its `template`, if any, for branches small enough to search fully in a single task."""
    members = collect_list(struct("shape", "documents", "tokens")).alias("shapes")
    branches_df = shapes_df.groupBy("branch", "leaf", "least_fixed").agg(members)
    templates_df = branches_df.mapInArrow(
        tree.templates, "shape bigint, leaf bigint, fixed array<bigint>"
    )
    zero = lit(0).cast("bigint")
    positional_hashes = transform(
        "fixed",
        lambda token, position: when(token != _VARIABLE, xxhash64(position, token)),
    )
    combined_hash = aggregate(
        array_compact(positional_hashes), zero, lambda acc, x: acc.bitwiseXOR(x)
    )
    return templates_df.select(
        "shape", xxhash64("leaf", combined_hash).alias("template")
    )


def _min_support(tree: TemplateTree) -> Column:
    return greatest(lit(tree.least_documents), tree.least_leaf_share * col("in_branch"))


def _propose_templates(shapes_df: DataFrame, tree: TemplateTree) -> DataFrame:
    """Generate candidate templates for shapes with enough tokens that reach `least_documents` in their branch.

    `common` is the template built from a shape's common tokens, and `shared` the one built from tokens present
    in the entire branch. Each is null if it has too few fixed tokens. `further` is the split key: the shape's
    most frequent token that appears in only part of the branch.
    """
    tokens_df = (
        shapes_df.select(
            *_SHAPE_COLUMNS, posexplode("tokens").alias("position", "token")
        )
        .filter(col("token") != _VARIABLE)
        .withColumn("placed", xxhash64("position", "token"))
    )
    frequent_tokens_df = materialize(
        tokens_df.groupBy("branch", "placed")
        .agg(F.sum("documents").alias("support"))
        .filter(col("support") >= tree.least_documents)
        .join(
            shapes_df.groupBy("branch").agg(F.sum("documents").alias("in_branch")),
            "branch",
        )
    )
    support = col("support")
    positional_hash = col("placed")

    def hash_template(is_fixed: Column) -> Column:
        return when(
            count_if(is_fixed) >= col("least_fixed"),
            xxhash64("leaf", bit_xor(when(is_fixed, positional_hash))),
        )

    split_token = F.max(
        when(
            support < col("in_branch"),
            struct(support, -col("position"), positional_hash),
        )
    )
    return (
        tokens_df.join(frequent_tokens_df, ["branch", "placed"])
        .groupBy(*_SHAPE_COLUMNS, "in_branch")
        .agg(
            count("*").alias("frequent"),
            hash_template(support >= _min_support(tree)).alias("common"),
            hash_template(support == col("in_branch")).alias("shared"),
            split_token["placed"].alias("further"),
        )
        .filter("frequent >= least_fixed")
        .join(shapes_df.select("shape", "tokens").hint("merge"), "shape")
    )


def _evaluate_templates(proposed_df: DataFrame, tree: TemplateTree) -> DataFrame:
    """Assign each shape its accepted `template`, or a null template and the `branch` to search next."""
    # Each iteration accepts at most 1 / least_leaf_share templates per branch, so the collected list stays small.
    accepted_df = materialize(
        proposed_df.filter("common IS NOT NULL")
        .groupBy("branch", "in_branch", "common")
        .agg(F.sum("documents").alias("documents"))
        .filter(col("documents") >= _min_support(tree))
        .groupBy("branch")
        .agg(collect_list("common").alias("accepted"))
    )
    none_accepted = isnull("accepted")
    common_template = col("common")
    updates = {
        "template": when(none_accepted, col("shared")).when(
            array_contains("accepted", common_template), common_template
        ),
        "branch": when(none_accepted, xxhash64("branch", "further")).otherwise(
            col("branch")
        ),
    }
    return (
        proposed_df.join(accepted_df, "branch", "left")
        .withColumns(updates)
        .select(*_SHAPE_COLUMNS, "tokens", "template")
    )
