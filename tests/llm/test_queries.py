"""Tests for the corpus queries on sample tables and for the pipeline on synthetic edge cases."""

from __future__ import annotations

import html
import re
from collections import Counter
from random import Random
from statistics import fmean

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from grantbook.llm import queries
from grantbook.plain_sql import statement
from grantbook.sources import filesystem
from grantbook.workspace import get_shared_folder
from tests.llm.support import SCHEMAS, to_arrow_table, generate_text
from tests.support import assert_same_rows

QUERIES_UNDER_TEST = [
    queries.substring_dedup,
    queries.url_verdicts,
    queries.top_inner_products,
    queries.benchmark_contamination,
]


def read_sample_rows(sample_dir, table_name):
    return pq.read_table(f"{sample_dir}/{table_name}.parquet").to_pylist()


@pytest.mark.parametrize("query", QUERIES_UNDER_TEST)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{sample_dir}/{name}.parquet'"
            )
        result = connection.sql(statement(query.__name__))
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert expected
    assert_same_rows(query(spark, sample_dir), expected)


def test_source_mix_approximately_preserves_total_word_count(spark, sample_dir):
    word_counts = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_sample_rows(sample_dir, "documents")
    }
    result = queries.source_mix(spark, sample_dir).collect()
    assert {row.doc_id: row.size for row in result} == word_counts
    assert sum({row.source: row.target for row in result}.values()) == pytest.approx(
        sum(word_counts.values())
    )
    assert sum(row.taken for row in result) == pytest.approx(
        sum(word_counts.values()), rel=0.1
    )
    assert all(row.taken <= 3 * row.size for row in result)


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir, "documents")
    }
    predictions = queries.language_id(spark, sample_dir).collect()
    assert len(predictions) == len(labels)
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        fmean(
            row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
        )
        >= 0.95
    )


def test_html_main_text_extracts_article_from_sample_pages(spark, sample_dir):
    def extract_article_text(page_html):
        article_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in read_sample_rows(sample_dir, "pages")
    }
    assert {
        row.page_id: row.text
        for row in queries.html_main_text(spark, sample_dir).collect()
    } == expected


def run_pipeline(spark, data_dir, document_rows, benchmark_rows):
    docs = to_arrow_table("documents", document_rows)
    for conflicting_column in ("score", "fingerprint", "spans", "contaminated"):
        docs = docs.append_column(conflicting_column, docs["doc_id"])
    pq.write_table(docs, data_dir / "documents.parquet")
    pq.write_table(
        to_arrow_table("benchmark", benchmark_rows), data_dir / "benchmark.parquet"
    )
    return corpus_pipeline.run(spark, str(data_dir)).collect()


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = Random(13)
    clean_docs = {
        doc_id: generate_text(rng, 3000 if doc_id == 1 else 100) for doc_id in range(8)
    }
    benchmark_text = generate_text(rng, 30)
    unique_text = generate_text(rng, 200)
    dirty_docs = {
        10: None,
        11: "12 34",
        12: clean_docs[0].upper(),
        13: f"{clean_docs[1]} more",
        14: f"{clean_docs[2]} {unique_text}",
        15: f"{generate_text(rng, 50)} {benchmark_text}",
    }
    rows = [
        (doc_id, text, "aa", None, len(text or ""))
        for doc_id, text in (clean_docs | dirty_docs).items()
    ]
    existing_entries = set(filesystem.list_children(spark, get_shared_folder(spark)))
    result = run_pipeline(
        spark, tmp_path, [*rows, rows[3]], [(1, benchmark_text), (2, None)]
    )
    assert Counter((row.doc_id, row.text) for row in result) == Counter(
        (clean_docs | {14: unique_text}).items()
    )
    assert all(row.n_chars == len(row.text) for row in result)
    assert all(
        row.score == row.fingerprint == row.spans == row.contaminated == row.doc_id
        for row in result
    )
    new_entries = (
        set(filesystem.list_children(spark, get_shared_folder(spark)))
        - existing_entries
    )
    # Ignore RDD checkpoints, which Spark's ContextCleaner removes.
    assert {name.partition("-")[0] for name in new_entries} - {"rdd"} == {
        "source_mixing"
    }


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], []) == []
