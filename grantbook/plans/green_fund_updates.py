"""Green-fund tables that merge a new override list or yearly file incrementally, without a full rebuild."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, struct, when

from grantbook.feeds.green_fund import (
    assess_eligible,
    drop_reason,
    resolve_commune_code,
    tidy_applications,
)
from grantbook.feeds.ledger import INVESTMENT_ONLY_COLUMNS
from grantbook.feeds.overrides import select_winning_overrides
from grantbook.operators.joins import join_lookup
from grantbook.rules import DEFAULT_RULES, Rules
from grantbook.schemas import LEDGER_SCHEMA, MONEY_TYPE
from grantbook.sources.keyed_table import KeyedTable
from grantbook.workspace import checkpoint

_GRANTS_SCHEMA = {
    "application_no": "string",
    **{
        name: data_type
        for name, data_type in LEDGER_SCHEMA.items()
        if name not in INVESTMENT_ONLY_COLUMNS
    },
}
_APPLICATIONS_SCHEMA = {
    "application_no": "string",
    "first_year": "smallint",
    "last_year": "smallint",
    "published_code": "string",
    "beneficiary_name": "string",
    "amount": MONEY_TYPE,
    "previous_amount": MONEY_TYPE,
}
_PRECEDENCE_COLUMNS = ("fiscal_year", "amount", "published_code", "beneficiary_name")


class LocatedGrantStore:
    """Stores the green fund's ledger rows, before recoding, keyed by application number."""

    def __init__(
        self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.table = KeyedTable(spark, path, _GRANTS_SCHEMA, ["application_no"])
        self.rules = rules

    def load(self, feed_df: DataFrame, override_layers: DataFrame) -> None:
        """Overwrite the table with the full feed, resolving commune codes with the given override layers."""
        self.table.replace(
            self._grants(feed_df, select_winning_overrides(override_layers))
        )

    def merge_overrides(
        self, feed_df: DataFrame, existing_layers: DataFrame, new_layers: DataFrame
    ) -> DataFrame:
        """Apply ``new_layers`` to rows loaded with ``existing_layers`` and return the change set.

        Applications whose winning override changes are recomputed from the raw feed, since an override
        can restore rows that were previously dropped and never stored. The merge is idempotent.
        """
        old_overrides = select_winning_overrides(existing_layers).withColumnRenamed(
            "commune_code", "old_override"
        )
        new_overrides = select_winning_overrides(
            existing_layers.unionByName(new_layers)
        )
        joined_df = new_overrides.join(old_overrides, "application_no", "left")
        changed_overrides = checkpoint(
            joined_df.filter(~col("commune_code").eqNullSafe(col("old_override")))
        )
        affected_df = checkpoint(
            join_lookup(
                tidy_applications(feed_df),
                changed_overrides,
                ["application_no"],
                "inner",
            )
        )
        self.table.upsert(
            self._grants(affected_df.select(*feed_df.columns), changed_overrides),
            cleared=changed_overrides,
        )
        return self._changes(affected_df, col("old_override"), col("commune_code"))

    def _grants(self, feed_df: DataFrame, overrides: DataFrame) -> DataFrame:
        assessed_df = assess_eligible(feed_df, overrides, self.rules)
        return assessed_df.filter(col("drop_reason").isNull()).select(*_GRANTS_SCHEMA)

    def _changes(
        self, applications: DataFrame, old_override: Column, new_override: Column
    ) -> DataFrame:
        old_code, new_code = (
            when(
                drop_reason(override, self.rules).isNull(),
                resolve_commune_code(override),
            )
            for override in (old_override, new_override)
        )
        change_type = (
            when(old_code.isNull(), "insert")
            .when(new_code.isNull(), "delete")
            .otherwise("update")
        )
        return applications.filter(~old_code.eqNullSafe(new_code)).select(
            "application_no",
            "fiscal_year",
            change_type.alias("change_kind"),
            old_code.alias("old_code"),
            new_code.alias("new_code"),
            "amount",
        )


class ApplicationRegister:
    """Stores the latest record for each green-fund application, as published and across all regions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        # A yearly file touches keys across the whole table, so key-range pruning would not skip any files.
        self.table = KeyedTable(
            spark, path, _APPLICATIONS_SCHEMA, ["application_no"], key_ranges=False
        )

    def merge_edition(self, feed_df: DataFrame) -> None:
        """Upsert one yearly file. Files must be merged oldest first; merging the same file again is a no-op.

        Duplicate applications within a file are deduplicated by keeping the row with the largest amount.
        """
        updates_df = tidy_applications(feed_df).filter(col("application_no") != "")
        self.table.merge(
            updates_df.select("application_no", *_PRECEDENCE_COLUMNS),
            _upsert_applications,
            keeps_keys=True,
        )


def _upsert_applications(stored: DataFrame, listed: DataFrame) -> DataFrame:
    # Deduplicate in the same plan as the join so that both share one shuffle.
    deduplicated_df = listed.groupBy("application_no").agg(
        F.max(struct(*_PRECEDENCE_COLUMNS)).alias("new")
    )
    year = col("new.fiscal_year")
    is_current = year >= coalesce("last_year", year)
    return stored.join(deduplicated_df, "application_no", "full").select(
        "application_no",
        least("first_year", year).alias("first_year"),
        greatest("last_year", year).alias("last_year"),
        *(
            when(is_current, col(f"new.{name}")).otherwise(col(name)).alias(name)
            for name in ("published_code", "beneficiary_name", "amount")
        ),
        when(year > col("last_year"), col("amount"))
        .otherwise(col("previous_amount"))
        .alias("previous_amount"),
    )
