"""Data lake orchestration: folder layout, full and incremental runs, and idempotency checks."""

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from cartilha.entities import ENTITIES, Entity
from cartilha.jobs import bronze, gold, silver
from cartilha.jobs.incremental import Bookmark
from cartilha.operators.frames import create_local_df, union_all
from cartilha.operators.snapshot import compare_snapshots, snapshot
from cartilha.run import Run
from cartilha.scratch import materialize
from cartilha.sources import files
from cartilha.sources.deliveries import list_deliveries
from cartilha.sources.table import Table

LAYERS = ("bronze", "silver", "gold")

_SUMMARY_SCHEMA = {
    "layer": "string",
    "table_name": "string",
    "rows_written": "bigint",
    "rows_held_back": "bigint",
}


@dataclass(frozen=True)
class Lake:
    """The bronze, silver and gold layers under one root folder."""

    root: str

    @property
    def bronze(self) -> str:
        """Folder for the validated but otherwise unmodified history."""
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        """Folder for the source of truth: valid and quarantined rows."""
        return f"{self.root}/sot"

    @property
    def gold(self) -> str:
        """Folder for the analytical views."""
        return f"{self.root}/gold"

    def tables(self, layer: str) -> list[Table]:
        """Return the tables in `layer`, which must be one of LAYERS."""
        factories = (silver.pass_table, silver.quarantine_table)
        return {
            "bronze": [bronze.bronze_table(self.bronze, entity) for entity in ENTITIES],
            "silver": [
                factory(self.silver, entity)
                for factory in factories
                for entity in ENTITIES
            ],
            "gold": [gold.gold_table(self.gold, view) for view in gold.VIEWS],
        }[layer]

    def name_of(self, table: Table) -> str:
        """Return a table's path relative to the lake root."""
        return table.path.removeprefix(f"{self.root}/")

    def snapshot(self, spark: SparkSession, layer: str) -> DataFrame:
        """Return the row count and fingerprint of each partition in a layer, by relative path."""
        return union_all(
            snapshot(table.read(spark), table.partition_by, self.name_of(table))
            for table in self.tables(layer)
        )


@dataclass(frozen=True)
class LakeRun:
    """Per-layer results of a run, and the registered gold tables by view name."""

    ingested: list[bronze.IngestionResult]
    routed: list[silver.RoutingCounts]
    view_rows: dict[str, int]
    tables: dict[str, DataFrame]

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return the number of rows written and held back per layer and table.

        `rows_held_back` counts rows of rejected or skipped entities in bronze, and quarantined rows
        in silver. In both layers the two counts add up to the input row count.
        """

        def count_delivered(entity: Entity, *statuses: str) -> int:
            results = [
                result for result in self.ingested if result.entity == entity.name
            ]
            return sum(
                result.rows_delivered for result in results if result.status in statuses
            )

        unwritten_statuses = (bronze.REJECTED, bronze.SKIPPED)
        rows = [
            (
                "bronze",
                e.name,
                count_delivered(e, bronze.WRITTEN),
                count_delivered(e, *unwritten_statuses),
            )
            for e in ENTITIES
        ]
        rows += [
            ("silver", r.entity, r.rows_pass, r.rows_quarantine) for r in self.routed
        ]
        rows += [("gold", view, n_rows, 0) for view, n_rows in self.view_rows.items()]
        return create_local_df(spark, rows, _SUMMARY_SCHEMA)


def run_lake(
    spark: SparkSession,
    raw_folder: str,
    lake_folder: str,
    run: Run,
    database: str,
    state_codes: DataFrame | None = None,
    file_patterns: Mapping[str, str] | None = None,
) -> LakeRun:
    """Load a raw folder through bronze, silver and gold, and register the views in `database`.

    Each layer reads the previous layer's stored output and every write overwrites whole partitions,
    so rerunning after an interruption at any point produces the same lake.
    """
    lake = Lake(lake_folder)
    ingested = bronze.run_bronze(
        spark, raw_folder, lake.bronze, run, file_patterns=file_patterns
    )
    routed = silver.run_silver(spark, lake.bronze, lake.silver, run)
    view_rows = gold.run_gold(spark, lake.silver, lake.gold, run, state_codes)
    return LakeRun(
        ingested, routed, view_rows, gold.register_views(spark, lake.gold, database)
    )


def update_lake(
    spark: SparkSession,
    raw_folder: str,
    lake_folder: str,
    run: Run,
    database: str,
    state_codes: DataFrame | None = None,
    file_patterns: Mapping[str, str] | None = None,
) -> LakeRun:
    """Like `run_lake`, but load only unprocessed dated deliveries up to the run time.

    Only the delivered years are overwritten, in the delivered entities and their downstream views.
    A year partition with no remaining rows is cleared, so the silver pass tables and gold match a
    full rebuild. Rows that fail silver validation go to their delivery's quarantine partition.

    Deliveries, including rejected ones, are bookmarked only after the last write. Every write
    overwrites whole partitions, so the next run safely retries an interrupted one.
    """
    files.require_folder(spark, raw_folder)
    lake = Lake(lake_folder)
    bookmark = Bookmark(spark, lake_folder, "deliveries")
    processed = bookmark.finished()
    deliveries = [d for d in list_deliveries(spark, raw_folder) if d.time <= run.time]
    pending = [delivery for delivery in deliveries if delivery.label not in processed]

    ingested = []
    routed = []
    revised_years = defaultdict(set)
    for delivery in pending:
        delivery_run = replace(run, time=delivery.time)
        results = bronze.ingest(
            spark, delivery.folder, lake.bronze, delivery_run, ENTITIES, file_patterns
        )
        years = {result.entity: result.years for result in results}
        routed += silver.rebuild_years(
            spark, lake.bronze, lake.silver, run, years, delivery.label
        )
        ingested += results
        for entity, entity_years in years.items():
            revised_years[entity] |= entity_years
    view_rows = gold.rebuild_years(
        spark, lake.silver, lake.gold, run, revised_years, state_codes
    )
    tables = gold.register_views(spark, lake.gold, database)
    for delivery in pending:
        bookmark.record(delivery.label, run)
    return LakeRun(ingested, silver.sum_routing_counts(routed), view_rows, tables)


def prove_idempotent(
    spark: SparkSession, lake: Lake, layer: str, job: Callable[[Run], object], run: Run
) -> DataFrame:
    """Run a layer's `job` twice, with run times a minute apart, and compare the output snapshots.

    Raises SnapshotMismatch if a partition is changed, added or removed. The snapshots are
    materialized because the second run overwrites the files that the first snapshot reads.
    """
    snapshots = []
    for attempt in (run, run.later()):
        job(attempt)
        snapshots.append(materialize(lake.snapshot(spark, layer)))
    return compare_snapshots(*snapshots, strict=True).drop("presence")
