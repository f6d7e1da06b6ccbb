"""Read datasets with one Parquet file or directory per table, named `<table>.parquet` or `<table>`.

A lake's bronze layer uses the same layout.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartilha.entities import CONTEXT_SCHEMA, ENTITIES, Entity
from cartilha.operators.frames import Schema
from cartilha.sources import files
from cartilha.sources.deliveries import CSV_LINE_SCHEMA
from cartilha.sources.messages import MESSAGE_SCHEMA, stream_messages
from cartilha.sources.parquet import read_parquet, repartition_if_small
from cartilha.sources.state_codes import official_state_codes, read_state_codes


@dataclass(frozen=True)
class Dataset:
    """Reads the tables in a dataset directory using their declared schemas.

    Pass `spread=True` before expensive per-row work; see `parquet.repartition_if_small`.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path to a table's file or directory."""
        base_path = f"{self.folder}/{table}"
        return (
            base_path if files.exists(self.spark, base_path) else f"{base_path}.parquet"
        )

    def rows(self, entity: Entity, spread: bool = False) -> DataFrame:
        """Read an entity's typed rows without validating them."""
        return self._read(entity.name, entity.schema, spread)

    def entities(self) -> dict[str, DataFrame]:
        """Return a DataFrame for each of the five published entities, keyed by name."""
        return {entity.name: self.rows(entity) for entity in ENTITIES}

    def state_codes(self) -> DataFrame:
        """Read the dataset's state code table, falling back to the official codes if absent."""
        path = self.path("state_codes")
        if not files.exists(self.spark, path):
            return official_state_codes(self.spark)
        return read_state_codes(self.spark, path)

    def context(self) -> DataFrame:
        """Read socioeconomic indicators, one row per municipality."""
        return self._read("municipality_context", CONTEXT_SCHEMA)

    def csv_lines(self, spread: bool = False) -> DataFrame:
        """Read the archive of delivered CSV files, one row per line."""
        return self._read("csv_lines", CSV_LINE_SCHEMA, spread)

    def messages(self, spread: bool = False) -> DataFrame:
        """Read the message log as a batch DataFrame."""
        return self._read("indicator_messages", MESSAGE_SCHEMA, spread, "msg_id")

    def message_stream(self) -> DataFrame:
        """Stream the message log in a single micro-batch, since its file order is unknown."""
        return stream_messages(self.spark, self.path("indicator_messages"))

    def _read(
        self, table: str, schema: Schema, spread: bool = False, *unique_key: str
    ) -> DataFrame:
        path = self.path(table)
        df = read_parquet(self.spark, path, schema)
        return repartition_if_small(df, path, *unique_key) if spread else df
