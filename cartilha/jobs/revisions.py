"""Apply batches of revised municipal results by year partition overwrite or by upsert."""

import logging
from collections.abc import Callable, Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, concat, isnull, lit, when

from cartilha.domain import NETWORK_LABEL, RATE, RECEIVED_AT, REVISION_ID, SCORE
from cartilha.entities import MUNICIPAL_RESULTS, REVISIONS
from cartilha.jobs import silver
from cartilha.jobs.bronze import with_lineage
from cartilha.jobs.incremental import Bookmark, write_to_inbox
from cartilha.operators.versions import latest_per_key
from cartilha.run import Run
from cartilha.scratch import cached, new_scratch_path
from cartilha.session import run_concurrently
from cartilha.sources.deliveries import arrival_label
from cartilha.sources.merge import merge_into
from cartilha.sources.parquet import read_parquet
from cartilha.sources.table import Table

log = logging.getLogger(__name__)

IN_HISTORY = "_in_history"

# Precedence for duplicate keys: revisions over history, and later revisions over earlier ones.
_DEDUP_ORDER = (RECEIVED_AT, REVISION_ID, RATE, SCORE)


def batches(revisions: DataFrame) -> Iterator[tuple[datetime, DataFrame]]:
    """Yield each batch's arrival time and rows, oldest first, partitioning the input in one scan."""
    spark = revisions.sparkSession
    schema = dict(revisions.dtypes)
    for batch in write_to_inbox(
        revisions, RECEIVED_AT, new_scratch_path(spark, "batches")
    ):
        yield batch.time, read_parquet(spark, batch.folder, schema)


def as_revision(history: DataFrame) -> DataFrame:
    """Align historical rows with the revisions schema, using a null revision id and arrival time."""
    return history.withColumns(
        {
            name: lit(None).cast(REVISIONS.schema[name])
            for name in (REVISION_ID, RECEIVED_AT)
        }
    )


def overwrite_revised_years(
    history: DataFrame, revisions: DataFrame, path: str
) -> Table:
    """Write the history by year, then overwrite each batch's year partitions in arrival order."""
    table = Table(path, {**MUNICIPAL_RESULTS.schema, RECEIVED_AT: "timestamp"})
    table.replace_partitions(as_revision(history))
    for received_at, batch_df in batches(revisions):
        n_rows = table.replace_partitions(batch_df)
        log.info("batch %s replaced its years: rows=%d", received_at, n_rows)
    return table


def current_table(silver_folder: str) -> Table:
    """Return the merged municipal results table, one row per key: `current/<entity>/ano=YYYY`.

    The revision id and arrival time record each row's lineage; both are null for historical rows.
    """
    schema = {**REVISIONS.schema, NETWORK_LABEL: "string", IN_HISTORY: "boolean"}
    return Table(f"{silver_folder}/current/{MUNICIPAL_RESULTS.name}", schema)


def merge_revisions(
    history: DataFrame, revisions: DataFrame, silver_folder: str, run: Run
) -> Table:
    """Upsert unprocessed history and revisions into the current table and quarantine invalid rows.

    `history` contains bronze rows. As in bronze, a new delivery replaces earlier deliveries for its
    years, but revised rows are preserved. Revision batches never delete rows, so a partial batch
    leaves the rest of its year unchanged. The merge is idempotent and independent of batch order,
    so all new batches are read once and merged together.
    """
    bookmark = Bookmark(history.sparkSession, silver_folder, REVISIONS.name)
    is_new = ~col(silver.BATCH).isin(bookmark.finished())
    delivery_label = concat(lit("history_"), "_ingestion_timestamp")
    new_history = (
        as_revision(history).withColumn(silver.BATCH, delivery_label).filter(is_new)
    )
    new_revisions = revisions.withColumn(
        silver.BATCH, arrival_label(RECEIVED_AT)
    ).filter(is_new)
    target = current_table(silver_folder)

    def upsert_batches(
        rows: DataFrame, **options: Callable[[DataFrame], DataFrame]
    ) -> None:
        batch_names = sorted(
            name for (name,) in rows.select(silver.BATCH).distinct().collect()
        )
        if not batch_names:
            return
        bronze_df = with_lineage(rows, REVISIONS, run, col(silver.BATCH))
        valid_df, invalid_df = silver.split(bronze_df, REVISIONS, run)
        updates_df = valid_df.withColumn(IN_HISTORY, isnull(REVISION_ID))
        quarantine = silver.batch_quarantine(silver_folder, REVISIONS)
        _, n_quarantined = run_concurrently(
            rows.sparkSession,
            [
                lambda: merge_into(target, updates_df, _deduplicate_by_key, **options),
                lambda: quarantine.replace_partitions(quarantine.gather(invalid_df)),
            ],
        )
        for name in batch_names:
            bookmark.record(name, run)
        log.info("merged %s: quarantine=%d", ", ".join(batch_names), n_quarantined)

    upsert_batches(new_history, still_valid=_filter_revised_rows)
    with cached(new_revisions):
        upsert_batches(new_revisions)
    return target


def with_action(current_df: DataFrame) -> DataFrame:
    """Add an `action` column marking each key as KEPT (never revised), UPDATED or INSERTED."""
    action = when(isnull(REVISION_ID), "KEPT").when(col(IN_HISTORY), "UPDATED")
    return current_df.withColumn("action", action.otherwise("INSERTED"))


def _deduplicate_by_key(rows: DataFrame) -> DataFrame:
    return latest_per_key(
        rows, REVISIONS.key, _DEDUP_ORDER, **{IN_HISTORY: bool_or(IN_HISTORY)}
    )


def _filter_revised_rows(stored: DataFrame) -> DataFrame:
    return stored.filter(col(REVISION_ID).isNotNull()).withColumn(
        IN_HISTORY, lit(False)
    )
