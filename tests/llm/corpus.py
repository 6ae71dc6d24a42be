"""Small test corpora. All words, names, addresses and numbers in these tests are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tu", "ren", "sha", "po", "vel", "ni", "dor", "ba", "qui"),
    "bb": ("zür", "ech", "öst", "ung", "frä", "wald", "ig", "heim", "ß", "krum"),
    "cc": ("да", "ми", "ров", "ска", "лю", "нет", "го", "жи"),
}
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "count",
    "text_key",
    "bucket",
    "row",
    "draw",
    "lane",
    "kind",
    "value",
    "line",
    "found",
    "digest",
    "kept",
    "a.b",
    "stream",
    "token",
    "score",
    "item",
    "pattern",
    "host",
)


def words(seed: int, num_words: int, lang: str = "aa") -> list[str]:
    """Generate words of one to four syllables, so that some are frequent and most are rare."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int = 80, lang: str = "aa") -> str:
    return " ".join(words(seed, num_words, lang))


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Replace `num_edits` randomly chosen words with unique tokens."""
    tokens = text.split(" ")
    for index in random.Random(seed).sample(range(len(tokens)), num_edits):
        tokens[index] = f"x{seed}y{index}"
    return " ".join(tokens)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) tuples with optional language and source."""
    full_rows = [
        (*row, *("aa", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


LONG_TEXT = generate_text(99, 200_000)
# Covers nulls in every column, blank and very long texts, a duplicate row, and an id with two different texts.
EDGE_CASE_ROWS = (
    (1, generate_text(1), "aa", "web"),
    (1, generate_text(1), "aa", "web"),
    (2, None, None, None),
    (3, "", "aa", "web"),
    (4, " \n\t ", "aa", None),
    (5, LONG_TEXT, "aa", "books"),
    (6, generate_text(6), None, "web"),
    (6, generate_text(7), "aa", "web"),
    (None, generate_text(8), "aa", "web"),
    (None, None, None, None),
    (-(2**63), "😀 " + "z" * 5000, None, "web"),
)
