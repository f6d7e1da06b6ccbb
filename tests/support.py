"""Helpers for building small inputs and comparing results."""

import json
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from cartilha.entities import MUNICIPAL_RESULTS, Entity
from cartilha.operators.frames import Schema, create_local_df
from cartilha.sources.deliveries import CSV_LINE_SCHEMA
from cartilha.sources.messages import MESSAGE_SCHEMA

NOON = datetime(2027, 1, 4, 12, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class SimulatedJobFailure(Exception):
    """Simulates a job being killed mid-run."""


def stop(*_arguments) -> None:
    """Raise `SimulatedJobFailure`; substitute this for a step to fail the job at that point."""
    raise SimulatedJobFailure


def sample_folder(scale: str) -> str:
    """Return the sample dataset path for a scale factor such as 'sf0.01'."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_df(
    spark: SparkSession, schema: Schema, records: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from dictionaries, filling missing columns with null."""
    return create_local_df(
        spark, [[record.get(name) for name in schema] for record in records], schema
    )


def make_single_column_df(
    spark: SparkSession, sql_type: str, values: Iterable
) -> DataFrame:
    """Build a DataFrame with the values in a single column `x`, preserving order."""
    return create_local_df(spark, [[value] for value in values], {"x": sql_type})


def write_parquet(path: Path, schema: Schema, records: Iterable[Mapping]) -> str:
    """Write records to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in schema.items()}
    )
    pq.write_table(pa.Table.from_pylist(list(records), arrow_schema), path)
    return str(path)


def to_csv_line(entity: Entity, record: Mapping) -> str:
    """Format a record as a CSV line in the entity's column order."""
    return ",".join(
        "" if record.get(name) is None else str(record[name]) for name in entity.schema
    )


def write_entity_csv(
    folder: Path, entity: Entity, *records: Mapping, name: str | None = None
) -> str:
    """Write an entity's CSV file to a delivery folder and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    lines = [
        ",".join(entity.schema),
        *(to_csv_line(entity, record) for record in records),
    ]
    (folder / (name or f"{entity.name}.csv")).write_text(
        "\n".join(lines), encoding="utf-8"
    )
    return str(folder)


def make_archive_df(
    spark: SparkSession, entity: Entity, *deliveries: Iterable[str]
) -> DataFrame:
    """Build an archive of hourly deliveries, each a single file with a header and the given lines."""
    lines = [
        (NOON + timedelta(hours=hour), entity.name, "a.csv", line_no, text)
        for hour, data_lines in enumerate(deliveries)
        for line_no, text in enumerate([",".join(entity.schema), *data_lines], start=1)
    ]
    return create_local_df(
        spark, [(line_id, *line) for line_id, line in enumerate(lines)], CSV_LINE_SCHEMA
    )


def result(**overrides) -> dict:
    """Build a valid municipal result record with optional column overrides."""
    defaults = {"ano": 2024, "id_municipio": "3500001", "serie": 2, "rede": "3"}
    return {**defaults, "taxa_alfabetizacao": 70.0, **overrides}


def make_municipal_result(
    rate: float | None,
    year: int | None = 2024,
    place: str | None = "3500001",
    **overrides,
) -> dict:
    """Build a municipal result record with the given rate, year and municipality."""
    return result(taxa_alfabetizacao=rate, ano=year, id_municipio=place, **overrides)


def results(spark: SparkSession, *records: Mapping) -> DataFrame:
    """Build a municipal results DataFrame from dictionaries."""
    return make_df(spark, MUNICIPAL_RESULTS.schema, records)


def message(
    msg_id: int, minutes: float = 0, delay_minutes: float = 0, **overrides
) -> dict:
    """Build a valid message with an event time `minutes` after noon, arriving `delay_minutes` later."""
    event_time = NOON + timedelta(minutes=minutes)
    payload = result(**{"event_timestamp": event_time.isoformat(), **overrides})
    return {
        "msg_id": msg_id,
        "msg_timestamp": event_time + timedelta(minutes=delay_minutes),
        "msg_key": "3500001",
        "msg_value": json.dumps(payload),
    }


def append_to_log(log_folder: Path, *messages: Mapping) -> None:
    """Append a file of messages to a log, with a later modification time than the existing files."""
    file_index = len(list_parquet_files(log_folder))
    path = write_parquet(log_folder / f"{file_index}.parquet", MESSAGE_SCHEMA, messages)
    os.utime(path, (NOON.timestamp() + file_index,) * 2)


def _sort_key(row: tuple) -> tuple:
    rounded = [round(v, 6) + 0.0 if isinstance(v, float) else v for v in row]
    return tuple((v is None, v != v, 0 if v is None or v != v else v) for v in rounded)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted rows, with nulls last and timestamps in UTC."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def collect_sorted_values(df: DataFrame, column: str) -> list:
    """Collect one column as a sorted list."""
    return [value for (value,) in collect_sorted_rows(df, column)]


def collect_first_column(df: DataFrame) -> list:
    """Collect the first column as a list, preserving row order."""
    return df.toArrow().column(0).to_pylist()


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on a dataset folder and return the column names and sorted rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            source = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        cursor = connection.execute(sql)
        column_names = [column[0] for column in cursor.description]
        return column_names, sorted(cursor.fetchall(), key=_sort_key)


def run_sql_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    """Return the result of `run_sql` as a pandas DataFrame."""
    column_names, rows = run_sql(data_dir, sql)
    return pd.DataFrame(rows, columns=column_names)


def assert_matches_sql(actual: pa.Table, data_dir: str, sql: str) -> None:
    """Assert that `actual` has the query's columns (in order) and rows (any order, counting duplicates)."""
    column_names, expected = run_sql(data_dir, sql)
    assert actual.column_names == column_names
    assert actual.num_rows == len(expected)
    for row, expected_row in zip(_sorted_rows(actual), expected):
        assert all(map(_values_match, row, expected_row)), f"{row} != {expected_row}"


def physical_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that counts rows read across all scans."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within the block."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def list_parquet_files(folder: Path | str) -> set[Path]:
    """List all Parquet files under a folder recursively."""
    return set(Path(folder).rglob("*.parquet"))


def corrupt_files(folder: Path | str) -> None:
    """Overwrite a folder's Parquet files with invalid bytes so any job that reads them fails."""
    paths = list_parquet_files(folder)
    assert paths
    for path in paths:
        path.write_bytes(b"no Parquet here" * 10)
