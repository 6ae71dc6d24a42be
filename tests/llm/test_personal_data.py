import hashlib
import random
import re

from quotabook.llm import queries
from quotabook.llm.personal_data import (
    BootstrappingConfig,
    redact_spans,
    with_personal_data,
)
from tests.comparing import by, pairs, collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
)

# All addresses, numbers and handles in this file are synthetic test data.


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(float(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def assert_fixed_formats_found(spark, folder: str) -> None:
    actual = by("doc_id", queries.personal_data_spans(spark, folder))
    texts = pairs(queries.read_table(spark, folder), "doc_id", "text")
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        expected_spans = []
        for kind, (regex, is_valid) in FORMATS.items():
            matches = (
                match for match in re.finditer(regex, text or "") if is_valid(match[0])
            )
            kind_spans = [f"{kind}:{match.start()}:{match.end()}" for match in matches]
            assert actual[doc_id][f"n_{kind}"] == len(kind_spans), text
            expected_spans += kind_spans
        assert (
            actual[doc_id]["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        ), text
        assert re.sub(",?identifier:.*", "", actual[doc_id]["spans"]) == ",".join(
            expected_spans
        )
    assert all(sum(row[f"n_{kind}"] for row in actual.values()) > 5 for kind in FORMATS)


def test_sample_matches_reference_regexes(spark, sample_folder):
    assert_fixed_formats_found(spark, sample_folder)


def test_fuzzed_texts_match_reference_regexes(spark, tmp_path):
    fragments = ["a@b.co", "x", "@", ".", "_", "%", "-", " ", "\n", "😀", "é", "+"]
    fragments += ["+1 (555) 010-9999", "10.0.0.1", "256", "007"]
    fragments += ["4111 1111 1111 1111", "4111111111111112", "0", "(", "1.2"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(1500)]
    documents(spark, enumerate([None, *texts])).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_fixed_formats_found(spark, str(tmp_path))


def detect_pii_values(docs, **config_kwargs) -> set[str]:
    rows = collect_rows(with_personal_data(docs, BootstrappingConfig(**config_kwargs)))
    spans = [
        (row["text"], span)
        for row in rows
        for span in row["spans"]
        if span["kind"] == "identifier"
    ]
    return {text[span["start"] : span["end"]] for text, span in spans}


def test_bootstrapping_generalizes_from_seeds_to_unseen_identifiers(spark, as_if_large):
    handles = [f"pal_{i}x" for i in range(12)]
    texts = [f"Please write to user{i}@example.org today." for i in range(100)]
    texts += [
        f"Or write to {handle}, who is known as {handle} there." for handle in handles
    ]
    texts += ["She is known as moon_cat77 there.", "I met pal_3x once."]
    texts += [f"Fits the model XK-{i}000 well." for i in range(10)]
    # Duplicate sentences count only once as evidence for a pattern.
    texts += ["Oddly, model 10.1.2.3 exists."] * 50
    docs = documents(spark, enumerate(texts))
    assert detect_pii_values(docs, passes=1) == set(handles)
    assert detect_pii_values(docs) == {*handles, "moon_cat77"}


def test_known_values_seed_patterns_and_spans_are_redacted(spark):
    expected = {
        f'é key = "k{number}e7a9f".': 'é key = "[identifier]".' for number in range(8)
    }
    expected |= {
        "a@10.0.0.1, +1 555 010 9999": "[email], [phone]",
        "Build 2024-05-06": "Build 2024-05-06",
        None: None,
    }
    known_values_df = spark.createDataFrame(
        [(f"k{number}e7a9f",) for number in range(7)], "value string"
    )
    annotated_df = with_personal_data(
        documents(spark, enumerate(expected)), known=known_values_df
    )
    assert (
        pairs(annotated_df.withColumn("clean", redact_spans()), "text", "clean")
        == expected
    )


def test_handles_edge_case_rows_and_long_repetitive_texts(spark, odd_docs, no_docs):
    texts = [
        LONG_TEXT,
        "7" * 200_000,
        "7 " * 100_000,
        "a" * 500_000,
        "a." * 200_000,
        "a_" * 200_000,
        "12, " * 20_000,
    ]
    extra_rows = [
        (doc_id, f"{text} ; a@b.co")
        for doc_id, text in zip([None, None, 1, 30, 31, 32, 33], texts)
    ]
    docs = odd_docs.union(
        with_conflicting_columns(documents(spark, [*extra_rows, extra_rows[2]]))
    )
    annotated_df = with_personal_data(docs)
    assert annotated_df.columns == [*odd_docs.columns, "spans"]
    rows = collect_rows(annotated_df)
    assert len(rows) == len(EDGE_CASE_ROWS) + len(texts) + 1
    for row in rows:
        text_length = len(row["text"] or "")
        email_spans = [
            {
                "kind": "email",
                "start": text_length - 6,
                "end": text_length,
                "confidence": 1,
            }
        ]
        assert row["spans"] == (
            email_spans if (row["text"] or "").endswith(".co") else []
        )
    assert with_personal_data(no_docs).isEmpty()
