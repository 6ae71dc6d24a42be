import random
import re

from pyspark.sql.functions import col

from quotabook.llm import queries, queries_sql
from quotabook.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    classify_urls,
    build_rule_index,
    create_rules_df,
)
from tests.comparing import assert_matches_sql, assert_same_rows, pairs, collect_rows
from tests.llm.corpus import with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string"
# Synthetic URLs mapped to their expected site rule and verdict.
CASES = {
    "http://WWW.Example.NET/en/1?x=/de/": ("example.net/en/", ALLOW),
    "http://example.net/EN/1": ("net/", BLOCK),
    "http://badexample.net/en/": ("net/", BLOCK),
    "http://example.net": (None, ALLOW),
    "http://example.net:8080/": (None, ALLOW),
    "http://internet/": (None, ALLOW),
    "http://a.org/x.net/": (None, ALLOW),
    "x://net/\n": ("net/", BLOCK),
    "http://example.com#/de/": (None, ALLOW),
    "https://m.example.com/de/a://b": ("example.com/de/", BLOCK),
    "http://casino-win.example.org/fr/1": ("org/fr/", ALLOW),
    "http://casino-win.example.org/en/1": (None, BLOCK),
    "http://example.org/Poker": (None, BLOCK),
    "http://example.org/downloads/roads": (None, ALLOW),
    "http://example.org/" + "a." * 50_000: (None, ALLOW),
    "example.net/casino": (None, ALLOW),
    "": (None, ALLOW),
    None: (None, ALLOW),
}


def test_sample_matches_sql(spark, sample_folder):
    assert_matches_sql(
        queries.url_verdicts(spark, sample_folder),
        queries_sql.URL_VERDICTS,
        sample_folder,
    )


def test_edge_case_urls_get_expected_verdicts(spark, tmp_path):
    spark.createDataFrame(enumerate(CASES), PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    verdicts_df = queries.url_verdicts(spark, str(tmp_path))
    assert [
        (row.rule, row.verdict) for row in verdicts_df.orderBy("page_id").collect()
    ] == list(CASES.values())
    assert_matches_sql(verdicts_df, queries_sql.URL_VERDICTS, tmp_path)


def test_indexed_matching_agrees_with_brute_force(spark, as_if_large):
    rng = random.Random(1)
    parts = ["a", "b", "ab", "B", ".", "/", "-"]
    rules = {
        Rule(
            "".join(rng.choices([*parts, "*", "^"], k=rng.randint(3, 6))),
            *map(rng.choice, choices),
        )
        for choices in [((ALLOW, BLOCK), (0, 1), (True, False))] * 150
    }
    urls = [
        "h://" + "".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(500)
    ]
    metachar_regexes = {"*": ".*", "^": r"(?!(?<=[A-Za-z])[A-Za-z])"}

    def classify_brute_force(url):
        host, slash, path = url[4:].partition("/")
        normalized_url = host.lower() + slash + path
        starts = [0, *(dot.end() for dot in re.finditer(r"\.", host))]

        def matches(rule):
            regex = "".join(
                metachar_regexes.get(char, re.escape(char)) for char in rule.pattern
            )
            return any(
                re.match(regex, normalized_url[start:], re.I if rule.any_case else 0)
                for start in starts
            )

        ranks = [
            (rule.priority, len(rule.pattern), rule.verdict, rule.pattern)
            for rule in rules
            if matches(rule)
        ]
        return max(ranks)[2:] if ranks else ("unsure", None)

    verdicts_df = classify_urls(
        spark.createDataFrame(enumerate(urls), PAGES_SCHEMA),
        create_rules_df(spark, rules),
        otherwise="unsure",
    )
    assert [
        (row.verdict, row.pattern) for row in verdicts_df.orderBy("page_id").collect()
    ] == list(map(classify_brute_force, urls))


def test_rules_are_indexed_by_rarest_complete_token(spark):
    tokens_df = spark.createDataFrame(
        [(token,) for token in "com com com shop shop example".split()], "token string"
    )
    rules_df = create_rules_df(
        spark,
        [
            Rule(pattern, BLOCK)
            for pattern in ("example.com/shop/", "com/shop/ca", "*ads*")
        ],
    )
    token_by_pattern = pairs(build_rule_index(rules_df, tokens_df), "pattern", "token")
    assert token_by_pattern == {
        "example.com/shop/": "example",
        "com/shop/ca": "shop",
        "*ads*": "",
    }


def test_handles_duplicate_rows_null_ids_and_empty_tables(spark):
    rows = [(1, "h://a.net/"), (1, "h://a.net/"), (None, "h://a.net/"), (1, None)]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    incomplete_rules = [
        Rule(None, ALLOW),
        Rule("a.net/", None),
        Rule("b/", BLOCK, None, None),
    ]
    rules_df = create_rules_df(spark, [Rule("net/", BLOCK), *incomplete_rules])
    expected = [{"page_id": page_id, "verdict": BLOCK} for page_id in (1, 1, None)] + [
        {"page_id": 1, "verdict": ALLOW}
    ]
    assert_same_rows(
        collect_rows(classify_urls(pages_df, rules_df).select("page_id", "verdict")),
        expected,
    )
    assert (
        classify_urls(pages_df, create_rules_df(spark, []))
        .filter(col("verdict") == ALLOW)
        .count()
        == 4
    )
    assert classify_urls(pages_df.limit(0), rules_df).isEmpty()
