"""Exact top-k search by integer inner product over a bit-sliced index.

The index is a table of blocks. Query blocks and index blocks are cogrouped in a grid of tiles, so neither side
is broadcast or collected, and each tile emits only its local top matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from grantbook.llm.bit_slices import BitSlicedBlock
from grantbook.operators.ordering import top_n_per_group
from grantbook.workspace import write_scratch_table

BLOCK_ROWS = 10_000
QUERIES_PER_TILE = 10_000

# Score queries in batches whose bitmaps total about this many machine words, so the working set fits in CPU cache.
_WORDS_PER_STEP = 32_768
_SCORE_DIGITS = 38
_MATCH_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "query_key": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.decimal128(_SCORE_DIGITS),
    }
)


def quantise(embeddings_df: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, which holds floor(scale * x) for each component x of ``embedding``.

    Rows with a null id or embedding, or with a null or non-finite component, are dropped. Components outside
    the range of a long are clamped to it.
    """
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda value: F.abs(value) < math.inf)
    vector = transform(components, lambda value: floor(value * scale))
    valid_df = embeddings_df.filter(col("vec_id").isNotNull() & is_finite)
    return valid_df.select(
        col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )


def build_index(vectors_df: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Bit-slice the output of :func:`quantise` without a shuffle and write the blocks to a shared scratch table."""

    def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                rows = batch.slice(start, block_rows)
                block = BitSlicedBlock.of(
                    rows["vec_id"].to_numpy(), _to_padded_matrix(rows["vector"])
                )
                yield pa.record_batch(
                    {
                        "ids": [block.ids],
                        "lows": [block.lows],
                        "slices": [block.slices.tobytes()],
                    }
                )

    blocks_df = vectors_df.mapInArrow(
        build_blocks, "ids array<long>, lows array<long>, slices binary"
    )
    return write_scratch_table(blocks_df, "bit-sliced-index")


def search(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    queries_per_tile: int = QUERIES_PER_TILE,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for the top ``k`` matches of each query.

    ``queries_df`` is the output of :func:`quantise` and is deduplicated. Ties are broken by the smaller id. Indexed
    rows with the query's own id are excluded; other duplicate rows count separately. Shorter vectors are
    zero-padded. A score that overflows a long keeps its rank but is returned as null.
    """
    distinct_queries_df = write_scratch_table(
        queries_df.select(col("vec_id").alias("query_id"), "vector").distinct(),
        "query-vectors",
    )
    num_bands = max(1, math.ceil(distinct_queries_df.count() / queries_per_tile))
    num_strips = max(1, index_df.count())

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(count - 1)))

    keyed_queries_df = distinct_queries_df.withColumn(
        "query_key", xxhash64("query_id", "vector")
    )
    query_tiles_df = keyed_queries_df.withColumn(
        "band", pmod("query_key", lit(num_bands))
    ).withColumn("strip", explode_range(num_strips))
    strip = pmod(xxhash64("ids", "slices"), lit(num_strips))
    index_tiles_df = index_df.withColumn("strip", strip).withColumn(
        "band", explode_range(num_bands)
    )

    def search_tile(blocks: pa.Table, tile_queries: pa.Table) -> pa.Table:
        match_batches = [
            batch
            for block in _deserialise_blocks(blocks)
            for batch in _search_block(block, tile_queries, k)
        ]
        return pa.Table.from_batches(match_batches, _MATCH_SCHEMA).combine_chunks()

    tiles = index_tiles_df.groupBy("band", "strip").cogroup(
        query_tiles_df.groupBy("band", "strip")
    )
    schema = (
        f"query_id long, query_key long, vec_id long, score decimal({_SCORE_DIGITS},0)"
    )
    matches_df = tiles.applyInArrow(search_tile, schema)
    top_k_df = top_n_per_group(
        matches_df, ["query_id", "query_key"], [desc("score"), "vec_id"], k
    )
    score = col("score").try_cast("long")
    return top_k_df.select(
        "query_id", col("list_pos").alias("rank"), "vec_id", score.alias("score")
    )


def _deserialise_blocks(table: pa.Table) -> Iterator[BitSlicedBlock]:
    for ids, lows, slices in zip(table["ids"], table["lows"], table["slices"]):
        bitmaps = np.frombuffer(slices.as_py(), "<u8").reshape(
            -1, len(lows), math.ceil(len(ids) / 64)
        )
        yield BitSlicedBlock(ids.values.to_numpy(), lows.values.to_numpy(), bitmaps)


def _search_block(
    block: BitSlicedBlock, queries: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    query_ids = queries["query_id"].to_numpy()
    query_keys = queries["query_key"].to_numpy()
    weights = _to_padded_matrix(queries["vector"], len(block.lows))[
        :, : len(block.lows)
    ]
    batch_size = max(1, _WORDS_PER_STEP // block.slices[0].size)
    max_score = 10**_SCORE_DIGITS - 1
    for start in range(0, len(query_ids), batch_size):
        query_indices, vec_ids, scores = block.top_rows(
            query_ids[start : start + batch_size],
            weights[start : start + batch_size],
            k,
        )
        decimal_scores = [
            Decimal(score) for score in np.clip(scores, -max_score, max_score)
        ]
        yield pa.record_batch(
            [
                query_ids[start + query_indices],
                query_keys[start + query_indices],
                vec_ids,
                decimal_scores,
            ],
            schema=_MATCH_SCHEMA,
        )


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int = 1
) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to a common width."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
