"""Helpers for building small corpus tables. All text is synthetic test data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "conversations": pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    ),
}

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "the an ing or st ou wh ed ly er".split(),
    "bb": "eau qué oi ment è le ça ier ré on".split(),
    "cc": "sch ung ein keit ü zu ber ß ge er".split(),
}


def to_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named schema from positional rows. Omitted trailing columns are null."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def table(
    spark: SparkSession, name: str, rows: Iterable[Sequence], extra: Sequence[str] = ()
) -> DataFrame:
    """Create a DataFrame with at most three partitions, adding each ``extra`` column with the literal 'mine'."""
    df = spark.createDataFrame(to_arrow_table(name, rows)).coalesce(3)
    return df.select("*", *(lit("mine").alias(column) for column in extra))


def generate_text(rng: Random, word_count: int, language: str = "aa") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(word_count)
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
