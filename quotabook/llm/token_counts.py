"""Greedy WordPiece token counting in linear time (Song et al., "Fast WordPiece Tokenization", 2021).

Each node of the vocabulary trie stores a failure link to follow when the next byte does not match, and the
number of tokens emitted by following it. Each word is scanned once, without backtracking or building tokens.
"""

import base64
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from quotabook.functions.columns import ColumnOrName
from quotabook.llm.texts import map_text_column, to_struct_array, segment_sums

WORD_START = b" "

_ROOT, _STUCK = 0, -1
_COUNTS_SCHEMA = "n_words bigint, n_tokens bigint, n_unknown bigint"


def read_vocabulary(path: str | Path) -> list[bytes]:
    """Read the tokens in a vocabulary file, prefixing word-initial tokens with `WORD_START`.

    A `.tiktoken` file already uses this prefix. Any other file is parsed as a WordPiece vocabulary: one token
    per line, with a `##` prefix on continuation tokens.
    """
    lines = [line for line in Path(path).read_bytes().splitlines() if line]
    if Path(path).suffix == ".tiktoken":
        return [base64.b64decode(line.split()[0]) for line in lines]
    return [line[2:] if line.startswith(b"##") else WORD_START + line for line in lines]


@dataclass(frozen=True)
class PieceCounter:
    """A trie with children keyed by `node << 8 | byte`, plus each node's failure link and failure pop count."""

    children: dict[int, int]
    failure: list[int]
    popped: list[int]

    @classmethod
    def of(cls, vocabulary: Iterable[bytes]) -> "PieceCounter":
        trie: list[dict[int, int]] = [{}]
        terminal_nodes = set()
        for token in vocabulary:
            node = _ROOT
            for byte in token:
                node = trie[node].setdefault(byte, len(trie))
                if node == len(trie):
                    trie.append({})
            terminal_nodes.add(node)

        failure_links = [_STUCK] * len(trie)
        pop_counts = [0] * len(trie)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in trie[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    failure_links[node], pop_counts[node] = _ROOT, 1
                    continue
                fallback = failure_links[parent]
                n_tokens = pop_counts[parent]
                while fallback != _STUCK and byte not in trie[fallback]:
                    fallback, n_tokens = (
                        failure_links[fallback],
                        n_tokens + pop_counts[fallback],
                    )
                if fallback != _STUCK:
                    failure_links[node], pop_counts[node] = (
                        trie[fallback][byte],
                        n_tokens,
                    )
        children = {
            node << 8 | byte: child
            for node, edges in enumerate(trie)
            for byte, child in edges.items()
        }
        return cls(children, failure_links, pop_counts)

    def pieces_in(self, word: bytes) -> int:
        """Return the word's longest-match-first token count, or 0 if it cannot be tokenized."""
        get_child = self.children.get
        failure_links = self.failure
        pop_counts = self.popped
        node, n_tokens = _ROOT, 0
        for byte in WORD_START + word:
            while (child := get_child(node << 8 | byte)) is None:
                node, n_tokens = failure_links[node], n_tokens + pop_counts[node]
                if node == _STUCK:
                    return 0
            node = child
        while node > _ROOT:
            node, n_tokens = failure_links[node], n_tokens + pop_counts[node]
        return n_tokens if node == _ROOT else 0

    def counts(self, text: ColumnOrName = "text") -> Column:
        """Return a struct column with the text's `n_words`, `n_tokens` and `n_unknown`."""
        return map_text_column(text, self._counts, _COUNTS_SCHEMA)

    def _counts(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        unique_words = words.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        # Leading or trailing whitespace produces an empty string, which is not counted as a word.
        is_word = pc.binary_length(words.dictionary).to_numpy() > 0
        token_counts = (
            np.fromiter(map(self.pieces_in, unique_words), np.int64) * is_word
        )
        is_unknown = is_word & (token_counts == 0)

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return segment_sums(
                values[words.indices.to_numpy()], word_lists.offsets.to_numpy()
            )

        return to_struct_array(
            n_words=sum_per_text(is_word),
            n_tokens=sum_per_text(token_counts + is_unknown),
            n_unknown=sum_per_text(is_unknown),
        )


def count_tokens(docs: DataFrame, vocabulary: Iterable[bytes]) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and `n_unknown` for each row, without a shuffle.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized counts as
    one unknown token. Null or blank text gives zero counts. Rows with a null or duplicate id are counted
    normally, extra columns are ignored, and empty input gives an empty result.
    """
    return docs.select(
        "doc_id", PieceCounter.of(vocabulary).counts().alias("counts")
    ).select("doc_id", "counts.*")
