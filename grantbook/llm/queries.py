"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    struct,
    trim,
)

from grantbook.llm import (
    chats,
    decontamination,
    languages,
    mixing,
    simhash,
    substrings,
    vector_search,
    warc,
)
from grantbook.llm.capture_index import index_captures
from grantbook.llm.columns import SPACE_PATTERN, text_or_empty, word_count
from grantbook.llm.site_templates import extract_main_text
from grantbook.llm.url_filter import apply_url_rules
from grantbook.workspace import new_folder_path, write_scratch_table

SOURCE_WEIGHTS = (5, 2, 1)
# Each rule is a (verdict, host, path) tuple.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
FOLDS, HELD_OUT_FOLD = 4, 2
QUERY_SAMPLE_INTERVAL = 100


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a Parquet table in the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_size = word_count(text_or_empty("text")).alias("size")
    sizes = write_scratch_table(
        docs.select("doc_id", col("source").cast("string"), doc_size), "document-sizes"
    )
    rates = mixing.compute_sampling_rates(
        sizes, col("size"), mixing.round_robin_weights(SOURCE_WEIGHTS)
    )
    sampled_size = (col("size") * col("copies")).alias("taken")
    return mixing.sample_copy_counts(sizes, rates).select(
        "doc_id", "size", "source_size", "target", sampled_size, "source", "copies"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words duplicated from earlier documents and a digest of the remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    normalised_text = trim(
        regexp_replace(
            text_or_empty("text"), rf"{SPACE_PATTERN}{{2,}}|[\x09-\x0D]", " "
        )
    )
    digest = sha2(normalised_text, 256).alias("kept_sha256")
    return substrings.remove_repeated_spans(docs).select(
        "doc_id", "n_words", "n_removed", digest
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ``doc_id`` in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest matching URL rule and the verdict for each page. Unmatched URLs are allowed."""
    rule_rows = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rule_rows).toDF("verdict", "host", "path")
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with assistant spans, dropping any that are a prefix of a longer one."""
    return chats.format_chats(read_corpus_table(spark, data_dir, "conversations"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's dominant language and its share, using a model trained without the held-out fold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    predictions = languages.identify_languages(
        docs, languages.train_language_model(docs.filter(~is_held_out))
    )
    n_languages = size("languages").alias("n_languages")
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", n_languages
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours of every 100th embedding by quantised inner product, excluding self-matches."""
    vectors = vector_search.quantise(read_corpus_table(spark, data_dir, "embeddings"))
    return vector_search.search(
        vector_search.build_index(vectors),
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return the captures indexed by URL key and timestamp."""
    archive_dir = new_folder_path(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return index_captures(spark, archive_dir).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "timestamp",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words matching benchmark passages, with a count and digest of matched items."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    annotated = decontamination.mark_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return annotated.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page with the site template removed."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
