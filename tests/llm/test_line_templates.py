import re
from collections import Counter, defaultdict

import pytest

from quotabook.llm import queries
from quotabook.llm.line_templates import TemplateTree, drop_recurring_lines
from tests.comparing import assert_same_rows, pairs, collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    generate_text,
    with_conflicting_columns,
)


def expected_cleaned_texts(
    texts: dict[int, str], tree: TemplateTree = TemplateTree()
) -> dict[int, str]:
    def to_pattern(line):
        tokens = re.findall(r"[^\x20\x09-\x0D]+", line)
        masked = [None if re.search("[0-9@/]", token) else token for token in tokens]
        return tuple(
            masked
            if sum(map(bool, masked)) >= tree.least_fixed_share * len(tokens)
            else tokens
        )

    doc_ids_by_pattern = defaultdict(set)
    leaves = defaultdict(set)
    for doc_id, text in texts.items():
        for pattern in filter(None, map(to_pattern, text.split("\n"))):
            doc_ids_by_pattern[pattern].add(doc_id)
            leaves[len(pattern), pattern[: tree.leading_tokens]].add(pattern)

    def mine_templates(patterns, min_fixed_tokens):
        total = sum(len(doc_ids_by_pattern[pattern]) for pattern in patterns)
        min_support = max(tree.least_documents, tree.least_leaf_share * total)
        support = Counter(
            indexed_token
            for pattern in patterns
            for _ in doc_ids_by_pattern[pattern]
            for indexed_token in enumerate(pattern)
        )

        def get_fixed_tokens(pattern, threshold):
            return tuple(
                p for p in enumerate(pattern) if p[1] and support[p] >= threshold
            )

        patterns = [
            pattern
            for pattern in patterns
            if len(get_fixed_tokens(pattern, tree.least_documents)) >= min_fixed_tokens
        ]
        candidates = {
            pattern: get_fixed_tokens(pattern, min_support) for pattern in patterns
        }
        counts = Counter(
            candidates[pattern]
            for pattern in patterns
            for _ in doc_ids_by_pattern[pattern]
        )
        if accepted := {
            pattern: t
            for pattern, t in candidates.items()
            if len(t) >= min_fixed_tokens and counts[t] >= min_support
        }:
            return accepted | mine_templates(
                candidates.keys() - accepted.keys(), min_fixed_tokens
            )
        if all(
            len(get_fixed_tokens(pattern, total)) >= min_fixed_tokens
            for pattern in patterns
        ):
            return {pattern: get_fixed_tokens(pattern, total) for pattern in patterns}
        branches = defaultdict(list)
        for pattern in patterns:
            branches[
                max(
                    (p for p in get_fixed_tokens(pattern, 1) if support[p] < total),
                    key=support.get,
                )
            ].append(pattern)
        return {
            pattern: t
            for branch in branches.values()
            for pattern, t in mine_templates(branch, min_fixed_tokens).items()
        }

    doc_ids_by_long_pattern = {
        pattern: ids
        for pattern, ids in doc_ids_by_pattern.items()
        if len(pattern) >= tree.long_tokens
    }
    for (num_tokens, _), patterns in leaves.items():
        templates = defaultdict(list)
        for pattern, template in mine_templates(
            patterns, max(tree.leading_tokens + 1, tree.least_fixed_share * num_tokens)
        ).items():
            templates[template].append(pattern)
        for members in templates.values():
            doc_ids_by_pattern.update(
                dict.fromkeys(
                    members,
                    set().union(*(doc_ids_by_pattern[pattern] for pattern in members)),
                )
            )

    def should_keep_line(doc_id, line):
        ids = doc_ids_by_pattern[to_pattern(line)]
        long_line_ids = doc_ids_by_long_pattern.get(to_pattern(line), ())
        if len(long_line_ids) >= tree.least_documents_if_long and doc_id != min(
            long_line_ids
        ):
            return False
        return len(ids) < tree.least_documents or doc_id == min(ids)

    return {
        doc_id: "\n".join(
            line for line in text.split("\n") if should_keep_line(doc_id, line)
        )
        for doc_id, text in texts.items()
    }


def test_sample_matches_reference_implementation(spark, sample_folder):
    texts = pairs(queries.read_table(spark, sample_folder), "doc_id", "text")
    expected = expected_cleaned_texts(texts)
    assert expected != texts
    assert (
        pairs(queries.deduplicated_lines(spark, sample_folder), "doc_id", "text")
        == expected
    )


def test_drops_boilerplate_with_variable_fields_and_preserves_content(
    spark, as_if_large
):
    def build_page(doc_id, boilerplate):
        name = "abcdefghij"[doc_id]
        lines = [
            generate_text(doc_id),
            "",
            f"{doc_id} {doc_id + 0.5} {doc_id * 7}",
            f"It is {generate_text(50 + doc_id, 6)}",
        ]
        lines += [f"{name} again"] * 6 + ["Only four have this line."] * (doc_id < 4)
        recurring = [
            f"Posted by {name}nn in {name}ooking",
            f"Page {doc_id} of  12\r",
            "All rights reserved.",
        ]
        return "\n".join(
            recurring[:2] + lines + recurring[2:] if boilerplate else lines
        )

    docs = documents(
        spark, [(doc_id, build_page(doc_id, True)) for doc_id in range(10)]
    )
    assert pairs(drop_recurring_lines(docs), "doc_id", "text") == {
        n: build_page(n, boilerplate=n == 0) for n in range(10)
    }
    assert set(
        pairs(
            drop_recurring_lines(docs, keep_first=False), "doc_id", "lines_dropped"
        ).values()
    ) == {3}


def test_deduplicates_long_lines_shared_by_two_documents(spark):
    long_line = generate_text(1, 50)
    short_line = generate_text(2, 49)
    single_doc_line = generate_text(3, 74)
    texts = {
        1: f"{long_line}\n{short_line}",
        2: f"{short_line}\n{long_line}",
        3: f"{single_doc_line}\n{single_doc_line}",
    }
    # These variants form a template that appears in too few documents to be dropped, but one is also an exact duplicate.
    variants = [f"{generate_text(4, 60)} {suffix}" for suffix in "abcdef"]
    texts |= {4: "\n".join(variants[:5]), 5: "\n".join(variants[4:])}
    cleaned_df = drop_recurring_lines(documents(spark, texts.items()))
    assert pairs(cleaned_df, "doc_id", "text") == texts | {
        2: short_line,
        5: variants[5],
    }


@pytest.mark.parametrize(
    "tree",
    [TemplateTree(), TemplateTree(task_tokens=0)],
    ids=["in a task", "by the cluster"],
)
def test_mines_templates_in_skewed_and_high_cardinality_leaves(spark, tree):
    def to_letters(number):
        return "".join("abcdefghij"[int(digit)] for digit in str(number))

    texts = dict.fromkeys(range(100), "Posted by admin in News")
    texts |= {
        n: f"Posted by {to_letters(n)} on {to_letters(n)}ing" for n in range(100, 105)
    }
    texts |= {
        n: f"Filed under {to_letters(n)} {to_letters(n // 5)} {to_letters(n)}ing"
        for n in range(200, 260)
    }
    content = {
        n: f"Filed under {to_letters(n)} {to_letters(n)} {to_letters(n)}"
        for n in range(300, 320)
    }
    cleaned_df = drop_recurring_lines(documents(spark, (texts | content).items()), tree)
    assert pairs(cleaned_df.filter("text != ''"), "doc_id", "text").keys() == {
        0,
        100,
        *range(200, 260, 5),
        *content,
    }


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    many_lines = LONG_TEXT[:300_000].replace(" ", "\n")
    suffixes = {10: "", 11: "\nkept", 12: "\n" + many_lines, 13: "\n", 14: ""}
    rows = [(doc_id, "Menu" + text) for doc_id, text in suffixes.items()] + [
        (11, "Menu\nkept"),
        (11, "Other\nkept"),
    ]
    docs = odd_docs.union(
        with_conflicting_columns(documents(spark, [*rows, (None, "Menu\nfirst")]))
    )

    def to_expected_row(row):
        drops_line = row["doc_id"] is not None and (row["text"] or "").startswith(
            "Menu"
        )
        return row | {
            "text": row["text"][5:] if drops_line else row["text"],
            "lines_dropped": int(drops_line),
        }

    assert_same_rows(
        collect_rows(drop_recurring_lines(docs)),
        map(to_expected_row, collect_rows(docs)),
    )
    assert drop_recurring_lines(no_docs).isEmpty()
