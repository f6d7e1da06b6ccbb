"""Snapshots of partitioned data, used to verify that a rerun or rewrite left it unchanged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    equal_null,
    format_string,
    isnull,
    lit,
    when,
)

from cartilha.functions.hashing import content_fingerprint

# Audit columns (write time and job name), which differ between otherwise identical runs.
VOLATILE_COLUMNS = (
    "_ingestion_timestamp",
    "_ingestion_date",
    "_job_name",
    "_silver_processed_at",
    "_quarentena_ts",
    "_gold_processed_at",
)

_MAX_PARTITIONS_IN_ERROR = 10


class SnapshotMismatch(Exception):
    """Raised when two snapshots that should be equal differ."""


def fingerprints(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Return each partition's row count (`n_linhas`) and business content hash (`hash_negocio`)."""
    business_cols = [name for name in df.columns if name not in VOLATILE_COLUMNS]
    return df.groupBy(*partition_by).agg(
        count("*").alias("n_linhas"),
        content_fingerprint(business_cols).alias("hash_negocio"),
    )


def snapshot(
    df: DataFrame, partition_by: Sequence[str], table: str | None = None
) -> DataFrame:
    """Return fingerprints by partition path (`particao`), e.g. 'meta_uf/ano=2024' or 'ano=null'."""
    path_parts = [
        format_string(f"{name}=%s", col(name).cast("string")) for name in partition_by
    ]
    return fingerprints(df, partition_by).select(
        concat_ws("/", lit(table), *path_parts).alias("particao"),
        "n_linhas",
        "hash_negocio",
    )


def compare_snapshots(
    first_df: DataFrame, second_df: DataFrame, strict: bool = False
) -> DataFrame:
    """Return one row per partition in either snapshot, with `idempotente` true if both match.

    With `strict`, raise SnapshotMismatch if any partition was changed, added or removed.
    """
    renamed_dfs = [
        df.withColumnsRenamed(
            {name: f"{name}_exec{run_no}" for name in ("n_linhas", "hash_negocio")}
        )
        for run_no, df in enumerate((first_df, second_df), start=1)
    ]
    presence = (
        when(isnull("n_linhas_exec2"), "left_only")
        .when(isnull("n_linhas_exec1"), "right_only")
        .otherwise("both")
    )
    same_count = equal_null("n_linhas_exec1", "n_linhas_exec2")
    same_content = equal_null("hash_negocio_exec1", "hash_negocio_exec2")
    joined_df = renamed_dfs[0].join(renamed_dfs[1], "particao", "full")
    comparison_df = joined_df.select(
        "particao",
        "n_linhas_exec1",
        "n_linhas_exec2",
        "hash_negocio_exec1",
        "hash_negocio_exec2",
        presence.alias("presence"),
        (same_count & same_content).alias("idempotente"),
    )
    if strict:
        mismatches = comparison_df.filter(~col("idempotente")).take(
            _MAX_PARTITIONS_IN_ERROR
        )
        if mismatches:
            partition_names = ", ".join(sorted(row.particao for row in mismatches))
            raise SnapshotMismatch(f"partitions differ, among them: {partition_names}")
    return comparison_df
