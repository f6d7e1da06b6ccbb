"""Exact top-k inner product search, using an impact-ordered index for each block of rows.

Rows and queries are both hash-partitioned into blocks of bounded size, and each pair of row block
and query block is searched independently. Nothing is broadcast, so both sides can be large.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from cartilha.llm.arrays import Ragged
from cartilha.llm.corpus import checkpoint_with_row_id
from cartilha.llm.impact_index import ImpactIndex

# Below this squared norm, the inner product of any two vectors fits in 64 bits.
_MAX_SQUARED_NORM = 2.0**62
_HIT_SCHEMA = "query long, query_id long, vec_id long, score long"


def top_k_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: int = 1024,
    rows_per_block: int = 8192,
    queries_per_block: int = 4096,
) -> DataFrame:
    """Return the `k` highest-scoring rows of `vectors` for each query, or all if there are fewer.

    Both inputs have `vec_id` and `embedding`. Each component x is quantised to floor(`scale` * x),
    and the score is the integer inner product. The output has `query_id`, a 1-based `rank`,
    `vec_id` and `score`. Ties go to the smaller id, and rows with the query's own id are excluded.

    A row is dropped if its id or vector is null, a component is null or not finite, or its scaled
    norm is at least 2**31. Shorter vectors are zero-padded. Duplicate rows remain separate
    candidates, but queries are deduplicated; different queries with the same id are ranked
    independently. Other columns are ignored, and an empty input gives an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    row_df = checkpoint_with_row_id(_quantise_vectors(vectors, scale), "number")
    query_df = checkpoint_with_row_id(
        _quantise_vectors(queries, scale).distinct(), "number"
    )
    n_row_blocks = max(1, math.ceil(row_df.count() / rows_per_block))
    n_query_blocks = max(1, math.ceil(query_df.count() / queries_per_block))

    def assign_block(n_blocks: int) -> Column:
        return pmod(xxhash64("number"), lit(n_blocks))

    def explode_blocks(n_blocks: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(n_blocks - 1)))

    def search(row_block: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_block(row_block, query_block, k)

    row_df = row_df.withColumns(
        {
            "row_block": assign_block(n_row_blocks),
            "query_block": explode_blocks(n_query_blocks),
        }
    )
    query_df = query_df.withColumns(
        {
            "row_block": explode_blocks(n_row_blocks),
            "query_block": assign_block(n_query_blocks),
        }
    )
    keys = ["row_block", "query_block"]
    hits = (
        row_df.groupBy(*keys)
        .cogroup(query_df.groupBy(*keys))
        .applyInArrow(search, _HIT_SCHEMA)
    )
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _quantise_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Drop invalid rows and quantise the rest. Nulls and NaNs propagate to the squared norm."""
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid_df = vectors.filter(
        col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    quantised = transform(scaled, lambda x: floor(x))
    return valid_df.select(col("vec_id").cast("long"), quantised.alias("vector"))


def _search_block(row_block: pa.Table, query_block: pa.Table, k: int) -> pa.Table:
    """Return the top `k` rows of `row_block` for each query in `query_block`."""
    vectors = Ragged.of_lists(
        pa.concat_tables([row_block, query_block])["vector"].combine_chunks()
    )
    matrix = np.zeros((len(vectors), vectors.lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < vectors.lengths[:, None]] = vectors.values
    index = ImpactIndex(row_block["vec_id"].to_numpy(), matrix[: len(row_block)])

    hits = [np.empty((4, 0), np.int64)]
    query_keys = query_block["number"].to_numpy()
    query_ids = query_block["vec_id"].to_numpy()
    for query_key, query_id, query in zip(
        query_keys, query_ids, matrix[len(row_block) :], strict=True
    ):
        ids, scores = index.top(query, k, barred=index.ids == query_id)
        hits.append(np.stack(np.broadcast_arrays(query_key, query_id, ids, scores)))
    return pa.table(list(np.hstack(hits)), ["query", "query_id", "vec_id", "score"])
