"""Build a training mix: language filtering, line deduplication, near-deduplication, decontamination, source mixing.

Each stage takes the session, the output of the previous stage, and the table directory. All stages except
the last preserve their input columns. Every stage accepts nulls in any column, texts of any length,
duplicate rows and extra columns of any name, and returns an empty DataFrame for empty input.

Usage: `spark-submit corpus_pipeline.py TABLES OUTPUT`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from quotabook.llm.decontamination import decontaminate
from quotabook.llm.language import filter_by_language, train_language_model
from quotabook.llm.line_templates import drop_recurring_lines
from quotabook.llm.mixing import mix_sources
from quotabook.llm.near_duplicates import drop_near_duplicates
from quotabook.llm.queries import read_table
from quotabook.llm.tables import temp_column_name
from quotabook.session import create_session
from quotabook.sources.files import ScratchFolder
from quotabook.sources.scratch import new_scratch_path, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose detected language is one of the corpus's language labels.

    Null and empty texts are dropped, as are ties between two languages. A null label does not exclude a document,
    but a corpus without any labels has no known language. The model is trained on all labelled text.
    """
    return filter_by_language(docs, train_language_model(docs, excerpts=None))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines, recompute `n_chars`, and drop documents that contained only boilerplate.

    Texts that were already null or empty are kept, and duplicate rows are cleaned identically.
    """
    dropped_count_col = temp_column_name()
    cleaned_df = drop_recurring_lines(docs, count_as=dropped_count_col)
    filtered_df = cleaned_df.filter(
        (col(dropped_count_col) == 0) | col("text").rlike(r"\S")
    ).drop(dropped_count_col)
    return filtered_df.withColumn("n_chars", length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of documents that share 80 percent of their five-word shingles.

    Null and empty texts, and rows without an id, are never near-duplicates. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote or paraphrase an item in the `benchmark` table.

    Null and empty texts are kept, and each row is evaluated on its own text.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave the sources, capping each source's weight at twice the average, and add each row's position.

    Mixing stops when any source is exhausted. Null is treated as its own source; duplicate rows count individually.
    """
    return mix_sources(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized in the shared checkpoint directory and deleted once the next stage completes.
    """
    docs = read_table(spark, sf_dir)
    scratch_root = new_scratch_path(spark, "pipeline")
    previous_output = None
    for _, stage in STAGES:
        stage_output = ScratchFolder(spark, scratch_root)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_output.location)
        if previous_output:
            previous_output.discard()
        docs = spark.read.parquet(stage_output.location)
        previous_output = stage_output
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    options = parser.parse_args()
    spark = create_session("corpus pipeline")
    with scratch_scope(spark):
        run(spark, options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
