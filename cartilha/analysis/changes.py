"""Change detection for batches of revised municipal results. Input rows are not validated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from cartilha.domain import RATE, RECEIVED_AT, REVISION_ID, YEAR
from cartilha.entities import MUNICIPAL_RESULTS
from cartilha.functions.columns import filled
from cartilha.functions.hashing import RECORD_HASH, record_hash
from cartilha.operators.broadcasts import broadcast_if_small
from cartilha.operators.snapshot import compare_snapshots, snapshot
from cartilha.operators.versions import (
    latest_batch_per_period,
    latest_per_key,
    diff_values,
)


def get_latest_versions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision per record hash, with the hash's row count in `n_versions`."""
    hashed = revisions.select(
        record_hash(MUNICIPAL_RESULTS.key).alias(RECORD_HASH), "*"
    )
    order_cols = [RECEIVED_AT, REVISION_ID]
    latest = latest_per_key(hashed, [RECORD_HASH], order_cols, n_versions=count("*"))
    return latest.select(*hashed.columns, "n_versions")


def detect_rate_changes(history: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return keys ADDED, REMOVED or CHANGED in each year's latest batch, comparing max rates."""
    revisions = revisions.filter(filled(YEAR))
    old = history.join(
        broadcast_if_small(revisions.select(YEAR).distinct()), YEAR, "semi"
    )
    new = latest_batch_per_period(revisions, YEAR, RECEIVED_AT)
    changes = diff_values(old, new, MUNICIPAL_RESULTS.key, RATE)
    return changes.withColumnsRenamed(
        {"old_value": "old_rate", "new_value": "new_rate"}
    )


def compare_years(
    history: DataFrame, revisions: DataFrame, strict: bool = False
) -> DataFrame:
    """Check whether each year's latest batch has the same rows as the history, counting duplicates.

    With `strict`, any difference raises SnapshotMismatch.
    """
    sources = (history, latest_batch_per_period(revisions, YEAR, RECEIVED_AT))
    old, new = (
        snapshot(df.select(*MUNICIPAL_RESULTS.schema), [YEAR]) for df in sources
    )
    return compare_snapshots(old, new, strict)
