"""Parse location override files: multi-line JSON objects that map application numbers to notes.

Spark's JSON reader parses a multi-line document in a single task. This module instead splits documents at
every bracket and comma. JSON strings cannot span lines, so these delimiters (the ``mark`` column) can be found
on each line independently, and running sums over them give the nesting depth. Spark's parser then reads each
*item*, the text between two consecutive delimiters, separately. No task has to hold more than a key and a
scalar value at once, regardless of the size of an object member.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    expr,
    floor,
    from_json,
    get,
    left,
    lit,
    map_keys,
    map_values,
    max_by,
    nullif,
    posexplode,
    regexp_extract_all,
    rtrim,
    sequence,
    substr,
    when,
    zeroifnull,
)

from grantbook.operators.joins import join_lookup
from grantbook.operators.ordering import (
    collect_sorted_list,
    with_running_sums,
    top_n_per_group,
)
from grantbook.operators.projections import with_columns_no_pushdown
from grantbook.sources.landing import LINES_PER_BLOCK
from grantbook.workspace import write_scratch_table

# Matches a line start or delimiter, plus the text up to the next delimiter. An unclosed quote counts as a delimiter.
_TOKEN_PATTERN = r'(?s).(?:[^"{}\[\],]++|"(?:[^"\\]++|\\.)*+")*+'
# A valid item has at most five tokens: two delimiters, a key, a colon and a value. A sixth is enough to reject it.
_MAX_SIGNIFICANT_TOKENS = 6
_OPENING, _CLOSING = ["{", "["], ["}", "]"]
_JSON_WHITESPACE = " \t\r\n"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


class OverrideFiles(NamedTuple):
    """Parse result: ``overrides`` from valid documents, and one ``errors`` row per invalid document."""

    overrides: DataFrame
    errors: DataFrame


def read_override_documents(
    lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> OverrideFiles:
    """Extract one override per file and member with a string ``code_commune``. For duplicate keys, keep the last."""
    documents = lines.filter(col("feed") == "overrides")
    items = write_scratch_table(
        _parse_items(tokenize_documents(documents, lines_per_block), lines_per_block),
        "json-items",
    )
    valid_files = (
        items.groupBy("file_id")
        .agg(bool_and("is_sound").alias("is_valid"))
        .filter("is_valid")
        .select("file_id")
    )
    members = (
        items.filter((col("level") == 1) & col("name").isNotNull())
        .groupBy("file_id", "file_year", col("name").alias("application_no"))
        .agg(max_by("inner_no", "item_no").alias("container_no"))
    )
    commune_codes = (
        items.filter((col("level") == 2) & (col("name") == "code_commune"))
        .groupBy("file_id", "container_no")
        .agg(max_by("text_value", "item_no").alias("commune_code"))
    )
    overrides_df = members.join(
        commune_codes.filter(col("commune_code").isNotNull()),
        ["file_id", "container_no"],
    )
    invalid_files = documents.filter(col("line_no") == 1).join(
        valid_files, "file_id", "left_anti"
    )
    return OverrideFiles(
        overrides=join_lookup(
            overrides_df.drop("container_no"), valid_files, ["file_id"], "left_semi"
        ),
        errors=invalid_files.select(
            "file_id", "file_name", lit("not a valid JSON object").alias("error")
        ),
    )


def tokenize_documents(
    documents: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Return one row per delimiter (``mark``) with its nesting ``level``, the following ``body`` and the ``next_mark``.

    Item 0 holds the text before a document's first delimiter.
    """
    token, delimiter = col("piece"), col("mark")
    line_tokens = regexp_extract_all(
        concat(lit("\n"), "line_text"), lit(_TOKEN_PATTERN), 0
    )
    tokens_df = documents.select(
        "file_id",
        "file_year",
        "line_no",
        floor(col("line_no") / lines_per_block).alias("block"),
        posexplode(line_tokens).alias("place", "piece"),
    )
    non_blank_df = tokens_df.filter(~_is_blank(token)).withColumn(
        "mark", nullif(left(token, lit(1)), lit("\n"))
    )
    indicators = {
        "marks": delimiter.isNotNull(),
        "opened": delimiter.isin(_OPENING),
        "closed": delimiter.isin(_CLOSING),
    }
    order_cols = ["line_no", "place"]
    running_sums_df = with_running_sums(
        non_blank_df.withColumns(_to_indicator_columns(indicators)),
        ["file_id"],
        order_cols,
        list(indicators),
    )

    # Each delimiter starts one item and ends the previous one.
    starts_item = col("item_no") == col("marks_before") + col("marks")
    item_no = explode(sequence("marks_before", col("marks_before") + col("marks")))
    item_tokens_df = running_sums_df.withColumn("item_no", item_no).select(
        "file_id",
        "file_year",
        "item_no",
        *order_cols,
        when(starts_item, delimiter).alias("mark"),
        when(
            starts_item & delimiter.isNotNull(),
            expr("opened_before + opened - closed_before"),
        ).alias("level"),
        when(starts_item, substr(token, col("marks") + 1)).alias("body"),
        when(~starts_item, delimiter).alias("next_mark"),
    )
    group_keys = ["file_id", "file_year", "item_no"]
    body = array_join(collect_sorted_list(order_cols, ["body"])["body"], "").alias(
        "body"
    )
    grouped_items = top_n_per_group(
        item_tokens_df, group_keys, order_cols, _MAX_SIGNIFICANT_TOKENS
    ).groupBy(*group_keys)
    return grouped_items.agg(
        body, *(F.max(name).alias(name) for name in ("mark", "level", "next_mark"))
    )


def _parse_items(items: DataFrame, items_per_block: int) -> DataFrame:
    """Parse each item's ``name`` and ``text_value``, and set ``is_sound`` if it is valid JSON at its position.

    Containers (objects and arrays) are numbered per nesting level. ``container_no`` identifies an item's parent
    container. If the item's value is also a container, ``inner_no`` is that container's number at the next level.
    """
    delimiter = col("mark")
    next_delimiter = col("next_mark")
    body = col("body")
    indicators = {
        "opened": delimiter.isin(_OPENING),
        "inner": next_delimiter.isin(_OPENING),
        "objects_opened": delimiter == "{",
        "objects_closed": delimiter == "}",
    }
    partition_cols = {
        "level": zeroifnull("level"),
        "block": floor(col("item_no") / items_per_block),
    }
    materialized_df = write_scratch_table(
        items.withColumns(partition_cols | _to_indicator_columns(indicators)),
        "json-pieces",
    )
    running_sums_df = with_running_sums(
        materialized_df, ["file_id", "level"], ["item_no"], list(indicators)
    )

    in_object = expr("objects_opened_before + objects_opened > objects_closed_before")
    # Wrap each item as a JSON object: array elements get an empty key, and 0 is a placeholder for a nested container.
    prefix = when(in_object, "{").otherwise('{"":')
    suffix = when(col("inner") == 1, " 0}").otherwise("}")
    item_json = concat(prefix, body, suffix)
    parsed_df = with_columns_no_pushdown(
        running_sums_df,
        entry=from_json(item_json, "map<string, string>", _STRICT_JSON_OPTIONS),
    )
    name = get(map_keys("entry"), 0)
    is_empty_container = (
        delimiter.isin(_OPENING) & _is_blank(body) & next_delimiter.isin(_CLOSING)
    )
    is_valid_after_close = when(col("level") == 1, next_delimiter.isNull()).otherwise(
        next_delimiter.isin(",", *_CLOSING)
    )
    is_valid = (
        when(delimiter.isNull(), _is_blank(body) & (next_delimiter == "{"))
        .when(
            delimiter.isin(_CLOSING),
            ((delimiter == "}") == in_object) & _is_blank(body) & is_valid_after_close,
        )
        .when(
            delimiter.isin(",", *_OPENING),
            (name.isNotNull() & next_delimiter.isNotNull()) | is_empty_container,
        )
    )
    return parsed_df.select(
        "file_id",
        "file_year",
        "item_no",
        "level",
        coalesce(is_valid, lit(False)).alias("is_sound"),
        name.alias("name"),
        when(
            rtrim(body, lit(_JSON_WHITESPACE)).endswith('"'),
            get(map_values("entry"), 0),
        ).alias("text_value"),
        (col("opened_before") + col("opened")).alias("container_no"),
        when(col("inner") == 1, col("inner_before") + 1).alias("inner_no"),
    )


def _to_indicator_columns(conditions: dict[str, Column]) -> dict[str, Column]:
    return {
        name: when(condition, 1).otherwise(0) for name, condition in conditions.items()
    }


def _is_blank(text: Column) -> Column:
    return btrim(text, lit(_JSON_WHITESPACE)) == ""
