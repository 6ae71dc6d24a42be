"""Corpus operators with production settings, as functions of a Spark session and a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
    when,
)

from quotabook.llm import personal_data
from quotabook.llm.decontamination import contamination_report
from quotabook.llm.language import train_language_model
from quotabook.llm.line_templates import drop_recurring_lines
from quotabook.llm.masked_model import score_documents, train_masked_model
from quotabook.llm.mixing import schedule_sources
from quotabook.llm.near_duplicates import MinHashJoin, near_duplicate_groups
from quotabook.llm.token_counts import count_tokens, read_vocabulary
from quotabook.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, create_rules_df

# Domain and path-prefix rules, which take priority over the keyword rules.
SITE_PRIORITY = 1
SITE_RULES = (
    Rule("net/", BLOCK, SITE_PRIORITY),
    Rule("example.net/en/", ALLOW, SITE_PRIORITY),
    Rule("example.com/de/", BLOCK, SITE_PRIORITY),
    Rule("org/fr/", ALLOW, SITE_PRIORITY),
)
# Keywords that flag gambling, adult, pharma, advertising and spam pages. Matched only as whole URL tokens.
BLOCKED_KEYWORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "adult",
    "porn",
    "xxx",
    "pills",
    "viagra",
    "ads",
    "spam",
)
KEYWORD_RULES = tuple(
    Rule(f"*^{keyword}^", BLOCK, any_case=True) for keyword in BLOCKED_KEYWORDS
)


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents at 85% similarity over three-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir), MinHashJoin(shingle_words=3, percent=85)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which one."""
    return contamination_report(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in a data mix that caps source weights at twice the average."""
    return schedule_sources(read_table(spark, data_dir).select("doc_id", "source"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the labels to measure accuracy."""
    docs = read_table(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    prediction = train_language_model(docs.filter(~is_held_out)).identify("text")
    predictions = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("verdict")
    )
    return predictions.select("doc_id", "held_out", "verdict.*").withColumnRenamed(
        "language", "lang_pred"
    )


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Count WordPiece tokens per document. Defaults to the byte-level vocabulary in `TOKENIZER_DIR`."""
    path = vocabulary_file or Path(
        os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"
    )
    return count_tokens(read_table(spark, data_dir), read_vocabulary(path))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents from each document's text."""
    return drop_recurring_lines(read_table(spark, data_dir).select("doc_id", "text"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its matching site `rule`, falling back to the keywords in its URL."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages"),
        create_rules_df(spark, SITE_RULES + KEYWORD_RULES),
    )
    site_rule = when(col("priority") == SITE_PRIORITY, col("pattern"))
    return classified.select(
        "page_id", "host", "path", site_rule.alias("rule"), "verdict", "pattern"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts by kind and a digest of the fixed-format spans."""
    fixed_format_kinds = [
        kind
        for kind in personal_data.PII_KINDS
        if kind != personal_data.DISCOVERED_KIND
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return personal_data.with_personal_data(
        read_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in fixed_format_kinds
        ),
        sha2(serialize_spans(filter_spans(*fixed_format_kinds)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
        size(filter_spans(personal_data.DISCOVERED_KIND))
        .cast("bigint")
        .alias("n_discovered"),
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked model trained on the whole corpus."""
    docs = read_table(spark, data_dir)
    return score_documents(docs, train_masked_model(docs))
