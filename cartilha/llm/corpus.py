"""Spark helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cartilha.llm.arrays import CHUNK_BYTES, iter_chunks
from cartilha.operators.broadcasts import fits_broadcast
from cartilha.operators.frames import Schema, to_ddl
from cartilha.scratch import materialize, unique_name
from cartilha.session import default_settings

# The composite key that identifies and orders documents; see `document_identity`.
IDENTITY_COLUMNS = ("place", "version")

_NULL_ID_SORT_KEY = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def document_identity() -> tuple[Column, Column]:
    """Return a document's key columns, `place` and `version`, which are never null.

    Documents are ordered by ID, nulls last, and then by a hash of their text. Rows with the same
    ID and text are the same document.
    """
    sort_key = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SORT_KEY))
    return sort_key.alias("place"), xxhash64(sort_key, "text").alias("version")


def sanitize_utf8_text() -> Column:
    """Return the `text` column with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def total(df: DataFrame, column: Column) -> int:
    """Return the sum of `column`, or 0 if it has no values. Used to size later stages."""
    return df.agg(F.sum(column)).first()[0] or 0


def checkpoint_stage(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory and let Spark clean up upstream shuffle files."""
    # A DataFrame captures this setting on creation, so other queries in the session are unaffected.
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        stage = df.select("*")
    return materialize(stage)


def checkpoint_with_row_id(df: DataFrame, id_column: str) -> DataFrame:
    """Add a unique row ID and checkpoint the result so that retries can't change the IDs."""
    return checkpoint_stage(df.withColumn(id_column, monotonically_increasing_id()))


def skew_join_aggregate(
    df: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate on `keys`, using a plan that lets Spark split skewed partitions.

    Spark would otherwise reuse the aggregate's partitioning, which prevents skew join optimization.
    Adding the keys' hash as a join key forces a separate shuffle of the aggregate.
    """
    left, right = (
        side.withColumn("key_hash", F.hash(*keys)) for side in (df, aggregated)
    )
    return left.join(right, [*keys, "key_hash"], how).drop("key_hash")


def checkpoint_for_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint a table of numeric and boolean columns, with a broadcast hint if it is small."""
    checkpointed = checkpoint_stage(df)
    return broadcast(checkpointed) if fits_broadcast(checkpointed) else checkpointed


def join_by_identity(documents: DataFrame, results: DataFrame) -> tuple[DataFrame, str]:
    """Left-join `results`, one row per identity, to the documents without column name collisions.

    Returns the joined DataFrame and the name of a new struct column, null for unmatched documents.
    """
    struct_name = unique_name("found")
    nested = results.select(F.struct("*").alias(struct_name))
    conditions = [
        key == col(struct_name)[field]
        for key, field in zip(document_identity(), IDENTITY_COLUMNS, strict=True)
    ]
    return documents.join(nested, conditions, "left"), struct_name


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Sequence],
    schema: Schema,
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Add or replace the columns in `schema` using an Arrow UDF, without a shuffle.

    `compute` receives the inputs as Arrow arrays, in chunks of about `chunk_size` bytes or elements
    of the first input, and returns one array per output column.
    """
    struct = StructType.fromDDL(to_ddl(schema))
    arrow_type = to_arrow_type(struct)
    names = list(schema)

    def compute_in_chunks(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(list(columns), [""] * len(columns))
        results = [
            pa.StructArray.from_arrays(compute(*chunk.columns), names).cast(arrow_type)
            for chunk in iter_chunks([batch], 0, chunk_size)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    computed = arrow_udf(compute_in_chunks, struct)(*inputs)
    return df.withColumns({name: computed[name] for name in names})
