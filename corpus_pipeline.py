"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes a session, the previous stage's output and the data directory. All stages except the last
preserve the input schema. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantbook.llm import decontamination, languages, mixing, simhash, substrings
from grantbook.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from grantbook.workspace import materialize_job_result


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or are mostly in languages not listed in the ``lang`` column."""
    return languages.filter_identified_languages(
        docs, languages.train_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near-duplicate documents, keeping the smallest ``doc_id`` in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents that lose all their words."""
    return substrings.deduplicate_substrings(
        docs, min_words=13, length_column="n_chars"
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, returning one row per copy, numbered by ``copy_no``."""
    return mixing.mix_sources(docs, mixing.round_robin_weights(SOURCE_WEIGHTS))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next.

    Once a stage is materialized, its intermediate tables and the previous stage's output are deleted.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_corpus_table(spark, sf_dir, "documents")
        *upstream_stages, (name, stage) = stages
        return materialize_job_result(
            spark, lambda: stage(spark, run_stages(upstream_stages), sf_dir), name
        )

    return run_stages(STAGES)
