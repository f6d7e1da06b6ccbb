"""Bronze to silver: standardise and validate rows, then route them to pass or quarantine tables."""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartilha.domain import NETWORK_LABEL
from cartilha.entities import ENTITIES, Entity
from cartilha.functions.hashing import RECORD_HASH
from cartilha.functions.indicator import network_label
from cartilha.functions.numbers import round_two_decimals
from cartilha.jobs.bronze import LINEAGE_COLUMNS, bronze_table
from cartilha.operators import rules
from cartilha.operators.frames import Schema
from cartilha.operators.versions import latest_per_key
from cartilha.run import Run
from cartilha.session import map_concurrently, run_concurrently
from cartilha.sources import files
from cartilha.sources.table import Table

log = logging.getLogger(__name__)

PROCESSED_AT = "_silver_processed_at"
QUARANTINE_REASON = "_quarentena_motivo"
QUARANTINED_AT = "_quarentena_ts"
RUN_DAY = "anomesdia"
BATCH = "batch"


@dataclass(frozen=True)
class RoutingCounts:
    """Number of rows a run wrote to an entity's pass and quarantine tables."""

    entity: str
    rows_pass: int
    rows_quarantine: int

    @property
    def rows_in(self) -> int:
        """Total input rows; each one is routed to exactly one of the two tables."""
        return self.rows_pass + self.rows_quarantine


def sum_routing_counts(routing_counts: Sequence[RoutingCounts]) -> list[RoutingCounts]:
    """Sum routing counts by entity."""
    totals: dict[str, RoutingCounts] = {}
    for counts in routing_counts:
        acc = totals.get(counts.entity, RoutingCounts(counts.entity, 0, 0))
        sums = (
            acc.rows_pass + counts.rows_pass,
            acc.rows_quarantine + counts.rows_quarantine,
        )
        totals[counts.entity] = RoutingCounts(counts.entity, *sums)
    return list(totals.values())


def _silver_schema(entity: Entity) -> Schema:
    label_cols = [NETWORK_LABEL] if entity.coded_network else []
    flag_cols = [rule.flag for rule in entity.rules]
    return {
        **entity.schema,
        **dict.fromkeys([*label_cols, *LINEAGE_COLUMNS, PROCESSED_AT], "string"),
        **dict.fromkeys([*flag_cols, rules.PASSED_COLUMN], "boolean"),
    }


def pass_table(silver_folder: str, entity: Entity) -> Table:
    """Return the table of an entity's valid rows: `pass/<entity>/ano=YYYY`."""
    return Table(f"{silver_folder}/pass/{entity.name}", _silver_schema(entity))


def quarantine_table(silver_folder: str, entity: Entity) -> Table:
    """Return the table of an entity's invalid rows: `quarentena/<entity>/anomesdia=<run date>`.

    It isn't partitioned by year, because the year itself may be invalid.
    """
    return _build_quarantine_table(
        f"{silver_folder}/quarentena/{entity.name}", entity, RUN_DAY
    )


def batch_quarantine(silver_folder: str, entity: Entity) -> Table:
    """Return the quarantine table for incremental jobs: `quarentena/<entity>_batches/batch=<name>`.

    Batches from the same day are all retained, and a retried batch overwrites its own partition.
    """
    return _build_quarantine_table(
        f"{silver_folder}/quarentena/{entity.name}_batches", entity, BATCH
    )


def _build_quarantine_table(path: str, entity: Entity, partition_col: str) -> Table:
    extra_fields = dict.fromkeys(
        [QUARANTINE_REASON, QUARANTINED_AT, partition_col], "string"
    )
    return Table(path, {**_silver_schema(entity), **extra_fields}, (partition_col,))


def standardise(df: DataFrame, entity: Entity) -> DataFrame:
    """Round the entity's metrics to 2 decimals and add a label for its network code, if any."""
    column_exprs = {name: round_two_decimals(name) for name in entity.rounded}
    if entity.coded_network:
        column_exprs[NETWORK_LABEL] = network_label()
    return df.withColumns(column_exprs)


def get_valid_rows(df: DataFrame, entity: Entity) -> DataFrame:
    """Return the standardised rows that pass all critical rules, without adding audit columns."""
    return standardise(df, entity).filter(rules.passes_critical_rules(entity.rules))


def split(df: DataFrame, entity: Entity, run: Run) -> tuple[DataFrame, DataFrame]:
    """Standardise and flag bronze rows; return valid rows, and invalid rows with failure reasons."""
    flagged_df = rules.with_rule_flags(standardise(df, entity), entity.rules)
    flagged_df = flagged_df.withColumn(PROCESSED_AT, lit(run.stamp))
    audit_cols = {
        QUARANTINE_REASON: rules.reasons(entity.rules),
        QUARANTINED_AT: lit(run.stamp),
    }
    valid_df = flagged_df.filter(rules.passes_critical_rules(entity.rules))
    return valid_df, flagged_df.filter(~col(rules.PASSED_COLUMN)).withColumns(
        audit_cols
    )


def route(
    df: DataFrame,
    entity: Entity,
    silver_folder: str,
    run: Run,
    batch: str | None = None,
    years: Collection[int] = (),
) -> RoutingCounts:
    """Write bronze rows to the pass and quarantine tables and return the row counts.

    Valid rows overwrite their year partitions, and any of `years` with no valid rows is cleared.
    Invalid rows overwrite the quarantine partition for `batch` if given, else for the run date.
    Each write scans the columnar input separately, which is cheaper at scale than caching it all.
    """
    valid_df, invalid_df = split(df, entity, run)
    quarantine = (batch_quarantine if batch else quarantine_table)(
        silver_folder, entity
    )
    counts = run_concurrently(
        df.sparkSession,
        [
            lambda: pass_table(silver_folder, entity).rebuild_partitions(
                valid_df, years
            ),
            lambda: quarantine.replace_partition(invalid_df, batch or run.day),
        ],
    )
    result = RoutingCounts(entity.name, *counts)
    log.info(
        "silver %s: %s in=%d pass=%d quarantine=%d",
        run.stamp,
        entity.name,
        result.rows_in,
        *counts,
    )
    return result


def run_silver(
    spark: SparkSession,
    bronze_folder: str,
    silver_folder: str,
    run: Run,
    entities: Sequence[Entity] = ENTITIES,
    deduplicate: bool = False,
) -> list[RoutingCounts]:
    """Route the full bronze history of every entity. Reruns on the same day are idempotent.

    Duplicates are retained by default. With `deduplicate`, only the latest ingested row per record
    hash is kept, and ties within a delivery go to the row with the highest values.
    """
    files.require_folder(spark, bronze_folder)

    def route_history(entity: Entity) -> RoutingCounts:
        history = bronze_table(bronze_folder, entity).read(spark)
        if deduplicate:
            history = latest_per_key(history, [RECORD_HASH], ["_ingestion_timestamp"])
        return route(history, entity, silver_folder, run)

    return map_concurrently(spark, route_history, entities)


def rebuild_years(
    spark: SparkSession,
    bronze_folder: str,
    silver_folder: str,
    run: Run,
    years: Mapping[str, Collection[int]],
    batch: str,
) -> list[RoutingCounts]:
    """Route only the bronze partitions in `years`, keyed by entity name, as one named `batch`."""

    def route_years(entity: Entity) -> RoutingCounts:
        df = bronze_table(bronze_folder, entity).read_partitions(
            spark, years[entity.name]
        )
        return route(df, entity, silver_folder, run, batch, years[entity.name])

    return map_concurrently(
        spark, route_years, [e for e in ENTITIES if years.get(e.name)]
    )
