import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from quotabook.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
    extract_lz78_phrases,
)
from tests.comparing import collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, replace_words, generate_text


def test_extracts_expected_lz78_phrases():
    assert extract_lz78_phrases("abababaa") == {"a", "b", "ab", "aba"}
    assert extract_lz78_phrases("") == set()


def test_similarity_approximates_jaccard_of_phrase_sets(spark):
    text = generate_text(1, 3000)
    other_texts = [
        text,
        text[:-3000],
        replace_words(text, 5, 1),
        generate_text(2, 3000),
        generate_text(3, 3000, "cc"),
        "",
        None,
    ]
    df = spark.createDataFrame(
        [(text, other) for other in other_texts], "one string, other string"
    )
    actual = [
        row[0]
        for row in df.select(
            fingerprint_similarity(fingerprint("one"), fingerprint("other"))
        ).collect()
    ]
    phrases = extract_lz78_phrases(text)
    expected = [
        len(phrases & other_phrases) / len(phrases | other_phrases)
        for other_phrases in (
            extract_lz78_phrases(other or "") for other in other_texts
        )
    ]
    assert actual == pytest.approx(expected, abs=0.12)
    assert actual[0] == 1 and actual[-2:] == [0, 0]


def test_similarity_resolves_input_columns_over_lateral_aliases(spark):
    fingerprints_df = spark.range(1).select(
        fingerprint(lit("abc")).alias("one"), fingerprint(lit("abc")).alias("other")
    )
    assert (
        fingerprints_df.select(
            F.hex("one").alias("one"), fingerprint_similarity("one", "other")
        ).first()[1]
        == 1
    )


def test_fingerprints_match_iff_texts_are_equal(odd_docs, no_docs):
    result = fingerprint_documents(odd_docs.withColumn("fingerprint", lit(0)))
    assert result.columns == [*odd_docs.columns, "fingerprint"]
    rows = [(row["text"] or "", row["fingerprint"]) for row in collect_rows(result)]
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert (
        len(set(rows))
        == len({text for text, _ in rows})
        == len({value for _, value in rows})
    )
    assert fingerprint_documents(no_docs).collect() == []
