"""Rule-based URL filtering that uses an inverted index to avoid testing every rule against every URL.

Each rule is indexed by one of the literal tokens that a matching URL must contain: the one that is least
frequent in the input URLs. Joining on a URL's tokens yields a few candidate rules, and only their regular
expressions are evaluated. Rules are stored in a DataFrame, so they can scale to millions.
"""

from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    when,
)

from quotabook.functions.columns import ascii_lower
from quotabook.scaling.sizes import broadcast_if_tiny
from quotabook.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_RULE_SCHEMA = pa.schema(
    {
        "pattern": pa.string(),
        "verdict": pa.string(),
        "priority": pa.int32(),
        "any_case": pa.bool_(),
    }
)
# Added to every URL's tokens, and used as the index key for rules with no literal token.
_CATCH_ALL_TOKEN = ""
_ALPHANUMERIC = "[A-Za-z0-9]"
_WILDCARDS = {"*": ".*", "^": f"(?:(?<!{_ALPHANUMERIC})|(?!{_ALPHANUMERIC}))"}


class Rule(NamedTuple):
    """A pattern for a URL's host and path, such as `example.com/shop/` or `*^casino^`.

    It must fit from the start of the host or of one of its labels, so it covers subdomains, and need not
    reach the end. `*` stands for any characters, and `^` for the edge of a token (a run of ASCII letters
    and digits). Hosts are in lower case; the case of paths counts unless `any_case` is set.
    """

    pattern: str
    verdict: str
    priority: int = 0
    any_case: bool = False


def create_rules_df(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist([rule._asdict() for rule in rules], _RULE_SCHEMA)
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, otherwise: str = ALLOW
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, best-matching rule (`pattern`, `priority`) and `verdict`.

    `rules` has the columns of `Rule`; rows with a null pattern or verdict are ignored. Matches are ranked by
    highest priority, then longest pattern, then block over allow. If no rule matches, the verdict is
    `otherwise`. A URL that is null or lacks `://` has an empty host and path. Rows with a null or duplicate id
    are classified normally, extra columns are ignored, and empty input gives an empty result.
    """
    host_path_regex = r"://([^/?#]*)([^?#]*)"
    url = coalesce("url", lit(""))
    parsed_urls = pages.select(
        "page_id",
        ascii_lower(regexp_extract(url, host_path_regex, 1)).alias("host"),
        regexp_extract(url, host_path_regex, 2).alias("path"),
    ).withColumn("address", concat("host", "path"))
    url_tokens = parsed_urls.select(
        "address", explode(_extract_tokens("address", "[a-z0-9]+")).alias("token")
    )

    precedence = struct(
        "priority", length("pattern"), col("verdict") == BLOCK, "pattern", "verdict"
    )
    best_matches = (
        url_tokens.join(build_rule_index(rules, url_tokens), "token")
        .filter(regexp_like("address", col("regex")))
        .groupBy("address")
        .agg(F.max(precedence).alias("rule"))
    )
    verdict = coalesce("rule.verdict", lit(otherwise)).alias("verdict")
    classified = parsed_urls.join(materialize(best_matches), "address", "left")
    return classified.select(
        "page_id", "host", "path", "rule.pattern", "rule.priority", verdict
    )


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by its literal `token` that is least frequent in `url_tokens`, and add its `regex`."""
    # Skip alphanumeric runs next to `*` or at the end of the pattern, as they may match only part of a URL token.
    whole_token_regex = r"(?<![a-z0-9*])[a-z0-9]++(?=[^*])"
    rule_tokens = materialize(
        rules.dropna(subset=["pattern", "verdict"]).select(
            *Rule._fields,
            explode(_extract_tokens("pattern", whole_token_regex)).alias("token"),
        )
    )
    matched_tokens = url_tokens.join(
        broadcast_if_tiny(rule_tokens).select("token"), "token", "left_semi"
    )
    token_sort_key = struct(
        col("token") == _CATCH_ALL_TOKEN, coalesce("count", lit(0)), "token"
    )
    index = (
        rule_tokens.join(
            materialize(matched_tokens.groupBy("token").count()), "token", "left"
        )
        .groupBy(*Rule._fields)
        .agg(min_by("token", token_sort_key).alias("token"))
    )
    return broadcast_if_tiny(
        materialize(index.withColumn("regex", _pattern_to_regex()))
    )


def _extract_tokens(text_col: str, token_regex: str) -> Column:
    return array_union(
        regexp_extract_all(ascii_lower(text_col), lit(token_regex), 0),
        lit([_CATCH_ALL_TOKEN]),
    )


def _pattern_to_regex() -> Column:
    regex_body = regexp_replace("pattern", r"[\p{Punct}&&[^*^]]", r"\\$0")
    for wildcard, replacement in _WILDCARDS.items():
        regex_body = replace(regex_body, lit(wildcard), lit(replacement))
    return concat(
        when(col("any_case"), "(?i)").otherwise(""),
        lit(r"(?s)\A(?:[^/]*\.)??"),
        regex_body,
    )
