"""Small-file compaction for streaming output."""

import json
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from cartilha.functions.hashing import content_fingerprint
from cartilha.operators.broadcasts import broadcast_if_small
from cartilha.operators.joins import join_null_safe
from cartilha.operators.snapshot import SnapshotMismatch
from cartilha.scratch import materialize
from cartilha.sources import files
from cartilha.sources.table import Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024


def get_partition_stats(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Return each partition's row count, id range, file count, size and content fingerprint."""
    is_first_in_file = col("_metadata.row_index") == 0
    return (
        df.select("*", "_metadata")
        .groupBy(*partition_by)
        .agg(
            count("*").alias("n_rows"),
            F.min("msg_id").alias("min_msg_id"),
            F.max("msg_id").alias("max_msg_id"),
            count_if(is_first_in_file).alias("n_files"),
            F.sum(when(is_first_in_file, col("_metadata.file_size"))).alias("n_bytes"),
            content_fingerprint(df.columns).alias("fingerprint"),
        )
    )


def compact(
    spark: SparkSession,
    landed: Table,
    target_folder: str,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Incrementally update a compacted copy of a landed table, with files of about `file_bytes`.

    Landing is append-only, so a partition is stale exactly when its row count differs from the
    copy's. Counts come from the Parquet footers; only stale partitions are read and rewritten. The
    landed files are tracked by the file sink's log and never modified, so an interrupted run loses
    no data and the next run repairs the copy.

    Returns the stats of the rewritten partitions with an `unchanged` flag. Raises SnapshotMismatch
    if any of them doesn't contain exactly the landed rows.
    """
    files.require_folder(spark, landed.path)
    if files.qualify_path(spark, target_folder) == files.qualify_path(
        spark, landed.path
    ):
        raise ValueError("compact into another folder than the landed one")
    files.make_folder(spark, target_folder)
    target = replace(landed, path=target_folder)
    partition_by = landed.partition_by

    # List the files once, so batches that land during compaction are left for the next run.
    landed_df = landed.read(spark)
    counts = [
        df.groupBy(*partition_by).count() for df in (landed_df, target.read(spark))
    ]
    is_stale = landed.in_partitions_of(
        join_null_safe(*counts, [*partition_by, "count"], "anti")
    )

    files.write_marker(spark, _manifest_path(target), "")
    source_stats = materialize(
        get_partition_stats(landed_df.filter(is_stale), partition_by)
    )
    _rewrite_partitions(landed_df.filter(is_stale), source_stats, target, file_bytes)
    target_stats = materialize(
        get_partition_stats(target.read(spark).filter(is_stale), partition_by)
    )

    join_keys = [*partition_by, "n_rows", "fingerprint"]
    report = join_null_safe(
        source_stats.select(*join_keys), target_stats, join_keys, "left"
    ).select(*target_stats.columns, col("n_files").isNotNull().alias("unchanged"))
    if not report.filter(~col("unchanged")).isEmpty():
        raise SnapshotMismatch(
            f"{target_folder} doesn't hold the rows of {landed.path}"
        )
    files.write_marker(
        spark, _manifest_path(target), json.dumps(landed_df.inputFiles())
    )
    return report


def read_compacted(spark: SparkSession, landed: Table, target_folder: str) -> DataFrame:
    """Read all landed rows as the union of the compacted copy and the files landed since.

    Falls back to the landed files if no compaction has finished or the last one was interrupted.
    """
    files.require_folder(spark, landed.path)
    target = replace(landed, path=target_folder)
    try:
        compacted_files = json.loads(
            files.read_marker(spark, _manifest_path(target)) or ""
        )
    except json.JSONDecodeError:
        return landed.read(spark)
    landed_files = set(landed.read(spark).inputFiles())
    if not landed_files.issuperset(compacted_files):
        raise ValueError(
            f"{target_folder} was made from other files than those of {landed.path}"
        )
    return target.read(spark).union(
        landed.read_paths(spark, landed_files.difference(compacted_files))
    )


def _manifest_path(target: Table) -> str:
    """Return the path of the manifest that lists the landed files already compacted."""
    return f"{target.path}/_compacted_files"


def _rewrite_partitions(
    df: DataFrame, stats: DataFrame, target: Table, file_bytes: int
) -> None:
    """Rewrite each partition into files of about `file_bytes`, never increasing its file count."""
    partition_by = target.partition_by
    files_per_partition = least("n_files", ceil(col("n_bytes") / file_bytes))
    (n_files,) = stats.agg(F.sum(files_per_partition)).first()
    if not n_files:
        return
    file_counts = broadcast_if_small(
        stats.select(*partition_by, files_per_partition.alias("_files"))
    )
    # Assign a partition's files to consecutive tasks; hashing each file could cause collisions.
    file_index = pmod(xxhash64("msg_id"), col("_files"))
    task_id = pmod(F.hash(*partition_by) + file_index, lit(n_files)).cast("int")
    repartitioned = join_null_safe(df, file_counts, partition_by).repartitionById(
        n_files, task_id
    )
    log.info(
        "compacted %d rows into at most %d files",
        target.replace_partitions(repartitioned),
        n_files,
    )
