"""Load audits: rows read, dropped and recoded, and context table coverage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, max_by, when

from grantbook.feeds.context import Context
from grantbook.feeds.ledger import first_matching_recode
from grantbook.functions.numbers import or_zero, total
from grantbook.operators.projections import with_columns_no_pushdown
from grantbook.rules import DEFAULT_RULES, Rules
from grantbook.schemas import MONEY_TOTAL_TYPE


def summarize_load_outcomes(
    assessed: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate row counts and amounts by input file, drop reason and recode, as shared input for the audits below."""
    recode = first_matching_recode(rules.recodes).withField(
        "old_code", col("commune_code")
    )
    recoded = with_columns_no_pushdown(assessed, recode=recode)
    grouped = recoded.groupBy("input_file", "source_feed", "drop_reason", "recode")
    return grouped.agg(count("*").alias("rows"), total("amount").alias("amount"))


def load_audit(outcomes: DataFrame) -> DataFrame:
    """Count the rows read, loaded and dropped per input file, and sum the amount loaded."""
    is_loaded = col("drop_reason").isNull()
    return outcomes.groupBy("input_file", "source_feed").agg(
        F.sum("rows").alias("rows_read"),
        or_zero(F.sum(when(is_loaded, col("rows")))).alias("rows_loaded"),
        or_zero(F.sum(when(~is_loaded, col("rows")))).alias("rows_dropped"),
        total("amount", where=is_loaded).alias("amount_loaded"),
    )


def drop_audit(outcomes: DataFrame) -> DataFrame:
    """Count dropped rows and sum their parseable amounts per input file and drop reason."""
    dropped = outcomes.filter(col("drop_reason").isNotNull())
    return dropped.groupBy("input_file", "source_feed", "drop_reason").agg(
        F.sum("rows").alias("rows_dropped"), total("amount").alias("amount")
    )


def recode_audit(outcomes: DataFrame) -> DataFrame:
    """Summarize the ledger rows and amounts reassigned to another commune, per recode rule, source and old code."""
    recoded = outcomes.filter(col("drop_reason").isNull() & col("recode").isNotNull())
    return recoded.groupBy(
        "recode.rule_name", "source_feed", "recode.old_code", "recode.new_code"
    ).agg(F.sum("rows").alias("rows_hit"), total("amount").alias("amount"))


def find_republished_grants(assessed_green_fund: DataFrame) -> DataFrame:
    """Return applications loaded from multiple yearly files, with the amount superseded by the latest file.

    The ledger keeps every published row, so it counts ``superseded_amount`` in addition to the revised amount.
    """
    loaded = assessed_green_fund.filter(
        col("drop_reason").isNull() & (col("application_no") != "")
    )
    yearly_totals = loaded.groupBy("application_no", "fiscal_year").agg(
        total("amount").alias("amount")
    )
    latest_amount = max_by("amount", "fiscal_year")
    applications = yearly_totals.groupBy("application_no").agg(
        F.min("fiscal_year").alias("first_year"),
        F.max("fiscal_year").alias("last_year"),
        latest_amount.alias("latest_amount"),
        (total("amount") - latest_amount)
        .cast(MONEY_TOTAL_TYPE)
        .alias("superseded_amount"),
    )
    return applications.filter(col("first_year") < col("last_year"))


def context_coverage(context: Context) -> DataFrame:
    """Return each context table's row count and coverage.

    Coverage counts all zoning rows, distinct communes with a positive population, and non-null median incomes.
    """
    coverage_aggs = {
        "zoning": count("*"),
        "finance": count_distinct(when(col("population") > 0, col("commune_code"))),
        "income": count("median_income"),
    }
    summaries = (
        table.agg(
            lit(feed).alias("feed"),
            count("*").alias("rows_loaded"),
            coverage_aggs[feed].alias("covered"),
        )
        for feed, table in context._asdict().items()
    )
    return reduce(DataFrame.unionByName, summaries)
