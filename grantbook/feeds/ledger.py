"""Build the ledger from the valid rows of the three funding feeds, correcting known bad commune codes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from grantbook.feeds.agency import assess_agency
from grantbook.feeds.green_fund import (
    align_yearly_schema,
    assess_eligible,
    assess_green_fund,
)
from grantbook.feeds.investment import assess_investment
from grantbook.feeds.overrides import to_override_layers, select_winning_overrides
from grantbook.operators.ordering import with_row_number
from grantbook.operators.projections import require_non_null
from grantbook.rules import DEFAULT_RULES, Recode, Rules
from grantbook.schemas import LEDGER_SCHEMA, LEDGER_REQUIRED_COLUMNS, conform_to_schema
from grantbook.sources.tables import read_table

TableReader = Callable[[SparkSession, str, str], DataFrame]

GREEN_FUND_YEARS = (2023, 2024)
INVESTMENT_ONLY_COLUMNS = ("programme", "project_cost", "rate")
_ASSESSED_SCHEMA = {**LEDGER_SCHEMA, "input_file": "string", "drop_reason": "string"}


def read_green_fund(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = GREEN_FUND_YEARS,
    read: TableReader = read_table,
) -> DataFrame:
    """Read the yearly green fund tables, align their schemas and union them."""
    yearly_dfs = []
    for year in years:
        table_name = f"green_fund_{year}"
        yearly_dfs.append(
            align_yearly_schema(read(spark, data_dir, table_name), year).withColumn(
                "input_file", lit(table_name)
            )
        )
    return reduce(DataFrame.unionByName, yearly_dfs)


def read_override_layers(
    spark: SparkSession, data_dir: str, read: TableReader = read_table
) -> DataFrame:
    """Read all location override layers from ``data_dir``."""
    return to_override_layers(read(spark, data_dir, "location_overrides"))


def read_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the highest-precedence location override for each application."""
    return select_winning_overrides(read_override_layers(spark, data_dir))


@dataclass(frozen=True)
class FundingFeeds:
    """The raw funding feeds, tagged with ``input_file``, and the overrides deduplicated by application."""

    investment: DataFrame
    green_fund: DataFrame
    agency: DataFrame
    overrides: DataFrame

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, read: TableReader = read_table
    ) -> FundingFeeds:
        """Read the feeds from ``data_dir``. ``read`` may be a streaming reader; the overrides are always static."""
        investment_file = concat(lit("investment_"), col("file_year").cast("string"))
        return cls(
            investment=read(spark, data_dir, "investment_grants").withColumn(
                "input_file", investment_file
            ),
            green_fund=read_green_fund(spark, data_dir, read=read),
            agency=read(spark, data_dir, "agency_aids").withColumn(
                "input_file", lit("agency")
            ),
            overrides=read_overrides(spark, data_dir),
        )

    def assess(self, rules: Rules = DEFAULT_RULES) -> DataFrame:
        """Return every raw row in the ledger schema, plus ``input_file`` and ``drop_reason``, before recoding."""
        return self._with_other_feeds(
            assess_green_fund(self.green_fund, self.overrides, rules), rules
        )

    def ledger(self, rules: Rules = DEFAULT_RULES) -> DataFrame:
        """Return only the final ledger rows, for jobs that do not audit dropped rows."""
        green_fund_df = assess_eligible(self.green_fund, self.overrides, rules)
        return build_ledger_rows(self._with_other_feeds(green_fund_df, rules), rules)

    def _with_other_feeds(self, green_fund_df: DataFrame, rules: Rules) -> DataFrame:
        feed_dfs = (
            assess_investment(self.investment, rules),
            green_fund_df,
            assess_agency(self.agency, rules),
        )
        return reduce(
            DataFrame.unionByName,
            (conform_to_schema(df, _ASSESSED_SCHEMA) for df in feed_dfs),
        )


def filter_valid_rows(assessed_df: DataFrame) -> DataFrame:
    """Keep the assessed rows that have no ``drop_reason``. A null in a required column fails the job."""
    return require_non_null(
        conform_to_schema(
            assessed_df.filter(col("drop_reason").isNull()), LEDGER_SCHEMA
        ),
        LEDGER_REQUIRED_COLUMNS,
    )


def first_matching_recode(recodes: Sequence[Recode]) -> Column:
    """Return the ``rule_name`` and ``new_code`` of the first recode rule that matches a ledger row, or null."""
    matches = []
    for recode in recodes:
        condition = col("commune_code").between(recode.first, recode.last)
        if recode.source_feed is not None:
            condition &= col("source_feed") == recode.source_feed
        if recode.name_contains is not None:
            condition &= lower("beneficiary_name").contains(recode.name_contains)
        result = struct(
            lit(recode.name).alias("rule_name"), lit(recode.new_code).alias("new_code")
        )
        matches.append(when(condition, result))
    return coalesce(
        *matches, lit(None).cast("struct<rule_name: string, new_code: string>")
    )


def build_ledger_rows(
    assessed_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the final ledger rows. Duplicates are kept, and recoding only changes ``commune_code``."""
    corrected_code = coalesce(
        first_matching_recode(rules.recodes)["new_code"], "commune_code"
    )
    return filter_valid_rows(assessed_df).withColumn("commune_code", corrected_code)


def grant_digest() -> Column:
    """Return a SHA-256 hash of all ledger columns, so entries can be compared without shuffling their titles."""
    # Adding zero normalises a rate of -0.0 to 0.0, so that equal values get the same hash.
    row_struct = struct(*LEDGER_SCHEMA).withField("rate", col("rate") + 0.0)
    return unhex(sha2(to_json(row_struct), 256))


def assign_entry_ids(ledger_df: DataFrame) -> DataFrame:
    """Add ``entry_id``, the surrogate key used by audits and analyses, to a newly built ledger."""
    return with_row_number(ledger_df, list(LEDGER_SCHEMA), "entry_id")
