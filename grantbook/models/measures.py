"""Multinomial naive Bayes classifier that predicts a project's green-fund measure from its title.

Word counts per measure stay in a table and titles are scored with a join, so the vocabulary size is not limited.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_max,
    array_position,
    col,
    collect_list,
    count,
    exp,
    explode,
    lit,
    log,
    map_from_entries,
    regexp_extract_all,
    sha2,
    struct,
    try_element_at,
    unhex,
    upper,
    when,
    zeroifnull,
    zip_with,
)

from grantbook.functions.text import folded
from grantbook.operators.joins import join_lookup
from grantbook.operators.ordering import collect_sorted_list
from grantbook.operators.projections import with_columns_no_pushdown
from grantbook.workspace import write_scratch_table

# Shorter words are articles, and words that occur in fewer titles are mostly place names.
MIN_WORD_LENGTH = 3
MIN_DOC_FREQUENCY = 2
SMOOTHING = 0.3
# Every title is scored against every measure. Exceeding this limit means that the column does not hold measures.
MAX_MEASURES = 10_000

# Sentinel token appended to every title, so its counts give the class priors.
_PRIOR_TOKEN = ""


def _tokenize_title() -> Column:
    """Return the title's distinct words, plus ``_PRIOR_TOKEN``."""
    # Convert to upper case first so that 'ß' and 'SS' normalise to the same form.
    words = regexp_extract_all(
        folded(upper("project_title")), lit(rf"\p{{L}}{{{MIN_WORD_LENGTH},}}"), 0
    )
    return array_append(array_distinct(words), _PRIOR_TOKEN)


def classify_titles(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Train naive Bayes on the titles and measures of ``labelled``, and classify each title of ``unlabelled``.

    Both inputs come from ``tidy_applications``. ``confidence`` is the posterior probability of the predicted
    measure, and ties go to the first measure by name. Raises ValueError if there are titles to classify but
    no training data, or if there are more than ``MAX_MEASURES`` measures.
    """
    has_title = col("project_title") != ""
    titles = (
        unlabelled.filter(has_title)
        .groupBy("project_title")
        .agg(count("*").alias("projects"))
    )
    vocabulary = write_scratch_table(
        _count_words_by_measure(
            labelled.filter(has_title & (col("measure_name") != ""))
        ),
        "word-uses",
    )
    measures = (
        vocabulary.select("word", explode("uses").alias("name", "count"))
        .groupBy("name")
        .agg(
            F.sum("count").alias("words"),
            F.sum(when(col("word") == _PRIOR_TOKEN, col("count"))).alias("rows"),
        )
        .orderBy("name")
        .take(MAX_MEASURES + 1)
    )
    if len(measures) > MAX_MEASURES:
        raise ValueError(
            f"The labelled applications name more than {MAX_MEASURES} measures"
        )
    if not measures:
        if titles.isEmpty():
            return titles.withColumns(
                {"predicted_measure": lit(""), "confidence": lit(0.0)}
            )
        raise ValueError("No application has both a title and a measure to learn from")

    labels = lit([measure.name for measure in measures])
    vocab_size = vocabulary.count()
    log_priors = lit([math.log(measure.rows + SMOOTHING) for measure in measures])
    smoothed_totals = lit(
        [measure.words + SMOOTHING * vocab_size for measure in measures]
    )

    def log_likelihood(label: Column, total: Column) -> Column:
        return log((zeroifnull(try_element_at("uses", label)) + SMOOTHING) / total)

    weights = vocabulary.select(
        "word", zip_with(labels, smoothed_totals, log_likelihood).alias("weights")
    )
    keyed_titles = write_scratch_table(
        titles.withColumn("title_key", unhex(sha2("project_title", 256))), "titles"
    )
    matched_words = join_lookup(
        keyed_titles.select("title_key", explode(_tokenize_title()).alias("word")),
        weights,
        ["word"],
        "inner",
    )
    # Sort by word so that the floating-point sums are deterministic.
    title_weights = matched_words.groupBy("title_key").agg(
        collect_sorted_list(["word"], ["weights"])["weights"].alias("weights")
    )
    scores = aggregate(
        "weights",
        log_priors,
        lambda acc, word_weights: zip_with(acc, word_weights, lambda x, y: x + y),
    )
    scored = with_columns_no_pushdown(
        keyed_titles.join(title_weights, "title_key"), scores=scores
    )
    max_score = array_max("scores")
    return scored.select(
        *titles.columns,
        labels[array_position("scores", max_score) - 1].alias("predicted_measure"),
        (
            1
            / aggregate(
                "scores", lit(0.0), lambda acc, score: acc + exp(score - max_score)
            )
        ).alias("confidence"),
    )


def _count_words_by_measure(labelled: DataFrame) -> DataFrame:
    """Return each ``word`` that meets the minimum document frequency, with a map from measure to row count."""
    examples = labelled.groupBy("project_title", "measure_name").count()
    tokens = examples.select(
        "measure_name", "count", explode(_tokenize_title()).alias("word")
    )
    word_counts = tokens.groupBy("word", "measure_name").agg(
        F.sum("count").alias("rows"), count("*").alias("titles")
    )
    counts_by_measure = map_from_entries(collect_list(struct("measure_name", "rows")))
    words = word_counts.groupBy("word").agg(
        counts_by_measure.alias("uses"), F.sum("titles").alias("titles")
    )
    return words.filter(
        (col("titles") >= MIN_DOC_FREQUENCY) | (col("word") == _PRIOR_TOKEN)
    ).drop("titles")
