"""A merge-on-read table with one row per key, optimized for frequent small upserts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartilha.operators.frames import Schema, union_all
from cartilha.operators.joins import semi_join_null_safe
from cartilha.operators.versions import latest_per_key
from cartilha.sources.merge import merge_into, get_unpublished_partitions
from cartilha.sources.table import Table


@dataclass(frozen=True)
class UpsertTable:
    """A `base` table partitioned by year, plus a `changes` table holding recent batches.

    Reads deduplicate by `key` and keep the highest `version`, so duplicate or superseded rows are
    harmless. Batches are written round-robin to `n_slots` partitions, all of which are merged into
    the base table before the first slot is reused.
    """

    path: str
    schema: Schema
    key: tuple[str, ...]
    version: str
    n_slots: int = 64

    def read(self, spark: SparkSession, keys: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally restricted to `keys`."""
        tables = [
            self._base,
            self._changes,
            *get_unpublished_partitions(spark, self._base),
        ]
        df = union_all(self._base.project(table.read(spark)) for table in tables)
        return self._newest(df if keys is None else semi_join_null_safe(df, keys))

    def write(self, df: DataFrame, batch_id: int) -> int:
        """Upsert a batch. Batch ids must be consecutive from 0; the last batch may be retried."""
        slot = batch_id % self.n_slots
        if slot == 0 and self._changes.exists(df.sparkSession):
            merge_into(self._base, self._changes.read(df.sparkSession), self._newest)
        return self._changes.replace_partition(df, slot)

    @property
    def _base(self) -> Table:
        return Table(f"{self.path}/base", self.schema)

    @property
    def _changes(self) -> Table:
        return Table(f"{self.path}/changes", {**self.schema, "slot": "int"}, ("slot",))

    def _newest(self, df: DataFrame) -> DataFrame:
        return self._base.project(latest_per_key(df, self.key, [self.version]))
