"""Raw to bronze: validate a delivery's CSV files and write them by year with lineage columns."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from cartilha.entities import ENTITIES, Entity
from cartilha.functions.hashing import RECORD_HASH, record_hash
from cartilha.operators import checks
from cartilha.run import Run
from cartilha.session import map_concurrently
from cartilha.sources import files
from cartilha.sources.deliveries import Arrival, list_deliveries, read_delivered
from cartilha.sources.table import Table

log = logging.getLogger(__name__)

WRITTEN = "WRITTEN"
REJECTED = "REJECTED"
SKIPPED = "SKIPPED"

LINEAGE_COLUMNS = (
    RECORD_HASH,
    "_ingestion_timestamp",
    "_ingestion_date",
    "_source_entity",
    "_source_file",
    "_job_name",
)

_LOG_LEVELS = {
    checks.PASS: logging.INFO,
    checks.WARN: logging.WARNING,
    checks.FAIL: logging.ERROR,
}


@dataclass(frozen=True)
class IngestionResult:
    """Result of ingesting one entity of a delivery, including the bronze `years` overwritten.

    `rows_read` and `critical_failed` are None for a skipped entity.
    """

    delivered_at: datetime
    entity: str
    rows_read: int | None
    critical_failed: int | None
    status: str
    rows_delivered: int
    years: frozenset[int] = frozenset()


@dataclass(frozen=True)
class _CheckedDelivery:
    """An entity's delivered rows and their data quality check results."""

    entity: Entity
    rows: DataFrame
    report: list[Row]

    @property
    def n_rows(self) -> int:
        return self.report[0].n_rows


def bronze_table(bronze_folder: str, entity: Entity) -> Table:
    """Return an entity's bronze table, partitioned as `<entity>/ano=YYYY`."""
    schema = {**entity.schema, **dict.fromkeys(LINEAGE_COLUMNS, "string")}
    return Table(f"{bronze_folder}/{entity.name}", schema)


def with_lineage(
    df: DataFrame, entity: Entity, run: Run, source_file: Column
) -> DataFrame:
    """Add lineage columns: the record hash, run metadata, and source entity and file."""
    values = (
        record_hash(entity.key),
        run.stamp,
        run.date,
        entity.name,
        source_file,
        run.job_name,
    )
    return df.withColumns(dict(zip(LINEAGE_COLUMNS, map(lit, values), strict=True)))


def run_bronze(
    spark: SparkSession,
    raw_folder: str,
    bronze_folder: str,
    run: Run,
    entities: Sequence[Entity] = ENTITIES,
    file_patterns: Mapping[str, str] | None = None,
) -> list[IngestionResult]:
    """Ingest a raw folder and return one result per delivery and entity.

    Dated deliveries are processed oldest first, each using its timestamp as the run time. A
    rejection stops only that delivery. A folder with no dated deliveries is treated as one delivery.
    `file_patterns` maps entity names to globs for files that aren't named after their entity.
    """
    files.require_folder(spark, raw_folder)
    results = []
    for delivery in list_deliveries(spark, raw_folder) or [
        Arrival(raw_folder, run.time)
    ]:
        delivery_run = replace(run, time=delivery.time)
        results += ingest(
            spark, delivery.folder, bronze_folder, delivery_run, entities, file_patterns
        )
    if not results:
        log.warning("%s holds no files of any entity", raw_folder)
    return results


def ingest(
    spark: SparkSession,
    delivery_folder: str,
    bronze_folder: str,
    run: Run,
    entities: Sequence[Entity] = ENTITIES,
    file_patterns: Mapping[str, str] | None = None,
) -> list[IngestionResult]:
    """Ingest one delivery and return a result for each entity it contains.

    All checks run before any write. An entity that fails a critical check is rejected in full and
    stops the delivery: earlier entities are written and later ones are skipped. Writes overwrite
    only the year partitions present in the data, so reruns are idempotent.
    """

    def read_and_check(entity: Entity) -> _CheckedDelivery | None:
        pattern = (file_patterns or {}).get(entity.name)
        df = read_delivered(spark, delivery_folder, entity, pattern)
        if df is None:
            return None
        return _CheckedDelivery(
            entity, df, checks.build_check_report(df, entity.checks).collect()
        )

    def write_if_accepted(
        item: tuple[_CheckedDelivery, IngestionResult],
    ) -> IngestionResult:
        checked, result = item
        if result.status != WRITTEN:
            return result
        table = bronze_table(bronze_folder, checked.entity)
        bronze_df = with_lineage(checked.rows, checked.entity, run, col("file_name"))
        bronze_df, observed_years = table.noting_partitions(bronze_df)
        table.replace_partitions(bronze_df)
        return replace(result, years=frozenset(observed_years.get["values"]))

    checked_entities = list(
        filter(None, map_concurrently(spark, read_and_check, entities))
    )
    results: list[IngestionResult] = []
    for checked in checked_entities:
        if results and results[-1].status != WRITTEN:
            name = checked.entity.name
            results.append(
                IngestionResult(run.time, name, None, None, SKIPPED, checked.n_rows)
            )
        else:
            results.append(_evaluate_checks(checked, run))

    files.make_folder(spark, bronze_folder)
    results = map_concurrently(spark, write_if_accepted, zip(checked_entities, results))
    for result in results:
        log.info(
            "bronze %s: %s %s, rows=%s",
            run.stamp,
            result.entity,
            result.status,
            result.rows_read,
        )
    return results


def _evaluate_checks(checked: _CheckedDelivery, run: Run) -> IngestionResult:
    """Log an entity's check results and quality score, and reject it on any critical failure."""
    name = checked.entity.name
    outcomes = [outcome for outcome in checked.report if outcome.status]
    for outcome in outcomes:
        log.log(
            _LOG_LEVELS[outcome.status],
            "%s: %s",
            name,
            checks.format_outcomes([outcome]),
        )
    statuses = [outcome.status for outcome in outcomes]
    score = 100 * statuses.count(checks.PASS) / len(statuses) if statuses else 100
    log.info("%s: quality score %.1f", name, score)
    n_failed = statuses.count(checks.FAIL)
    status = REJECTED if n_failed else WRITTEN
    return IngestionResult(
        run.time, name, checked.n_rows, n_failed, status, checked.n_rows
    )
