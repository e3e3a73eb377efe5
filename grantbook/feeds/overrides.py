"""Manual overrides of green fund project locations, maintained as one layer per year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    get,
    max_by,
    size,
    sort_array,
    struct,
)


def to_override_layers(raw_df: DataFrame) -> DataFrame:
    """Project the raw overrides to ``application_no``, ``layer`` and ``commune_code``."""
    return raw_df.select(
        col("numero_dossier").alias("application_no"),
        "layer",
        col("code_commune").alias("commune_code"),
    )


def select_winning_overrides(
    layers_df: DataFrame, precedence: Sequence[str] = ("layer",)
) -> DataFrame:
    """Deduplicate to one ``commune_code`` per application, keeping the row with the highest ``precedence`` values."""
    selected_code = max_by("commune_code", struct(*precedence))
    return layers_df.groupBy("application_no").agg(selected_code.alias("commune_code"))


def merge_layers(layers_df: DataFrame) -> DataFrame:
    """Return each application's latest override, with its layer count and the code it superseded.

    An application appears at most once per layer, so group size is bounded by the number of layers.
    """
    newest_first = sort_array(collect_set(struct("layer", "commune_code")), asc=False)
    history_df = layers_df.groupBy("application_no").agg(newest_first.alias("history"))
    return history_df.select(
        "application_no",
        get("history", 0)["commune_code"].alias("commune_code"),
        get("history", 0)["layer"].alias("layer"),
        size("history").alias("layer_count"),
        get("history", 1)["commune_code"].alias("superseded_code"),
    )
