"""Hash expressions for record keys and content fingerprints."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, expr, lit, md5

from cartilha.functions.columns import quoted

RECORD_HASH = "_record_hash"


def record_hash(key_cols: Iterable[str]) -> Column:
    """Return the MD5 hash of the key columns, cast to strings and concatenated with '|'.

    Nulls are skipped along with their separators, so keys that differ only in the position of a
    null collide. `operators.keys.find_hash_collisions` detects these cases.
    """
    return md5(concat_ws("|", *[col(name).cast("string") for name in key_cols]))


def content_fingerprint(columns: Iterable[str]) -> Column:
    """Aggregate a group's rows, including duplicates, into an order-independent checksum.

    Row hashes are summed, so partial aggregates merge without sorting and duplicate rows don't
    cancel out. Each value is hashed with a null flag because `xxhash64` skips nulls.
    """
    sorted_cols = sorted(columns)
    hash_args = ", ".join(
        f"isnull({quoted(name)}), {quoted(name)}" for name in sorted_cols
    )
    hash_sum = expr(
        f"CAST(sum(CAST(xxhash64({hash_args}) AS decimal(28, 0))) AS string)"
    )
    return md5(concat_ws("|", lit(",".join(sorted_cols)), hash_sum))
