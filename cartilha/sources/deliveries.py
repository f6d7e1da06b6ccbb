"""Read the publisher's CSV files from the raw directory, or restore them from an archive.

A delivery is a directory containing, for each entity, files named `<entity>*.csv` or, if restored,
an `entity=<entity>` subdirectory. A raw directory is either a single delivery or has one
subdirectory per delivery, such as `delivery=20270104_093000_000000` (UTC, microsecond precision).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    concat,
    floor,
    lit,
    pmod,
    trim,
    url_encode,
)

from cartilha.entities import ENTITIES, Entity
from cartilha.functions.columns import decode
from cartilha.functions.times import format_utc_timestamp
from cartilha.operators.frames import union_all
from cartilha.sources import files
from cartilha.sources.typed_csv import escape_control_only_line, read_csv

# The delivery archive has one row per line of each file; line 1 is the header.
CSV_LINE_SCHEMA = {
    "line_id": "bigint",
    "delivered_at": "timestamp",
    "entity": "string",
    "file_name": "string",
    "line_no": "int",
    "line_text": "string",
}

BLOCK_LINES = 10_000

# Equivalent timestamp formats for Spark and Python.
_LABEL_PATTERN = "yyyyMMdd_HHmmss_SSSSSS"
_LABEL_FORMAT = "%Y%m%d_%H%M%S_%f"


@dataclass(frozen=True)
class Arrival:
    """The directory and arrival time of one batch of data."""

    folder: str
    time: datetime

    @property
    def label(self) -> str:
        """The arrival time formatted for directory names."""
        return format_time_label(self.time)


def format_time_label(timestamp: datetime) -> str:
    """Format a UTC timestamp for use in directory names."""
    return timestamp.strftime(_LABEL_FORMAT)


def arrival_label(timestamp_col: str) -> Column:
    """Format an arrival timestamp column for use in directory names."""
    return format_utc_timestamp(timestamp_col, _LABEL_PATTERN)


def list_arrivals(
    spark: SparkSession, base_dir: str, partition_col: str
) -> list[Arrival]:
    """List the subdirectories named `<partition_col>=<arrival time>`, oldest first."""
    return [
        Arrival(
            f"{base_dir}/{name}",
            datetime.strptime(name, f"{partition_col}={_LABEL_FORMAT}").replace(
                tzinfo=timezone.utc
            ),
        )
        for name in files.glob_names(spark, f"{base_dir}/{partition_col}=*")
    ]


def list_deliveries(spark: SparkSession, raw_dir: str) -> list[Arrival]:
    """List the timestamped deliveries in a raw directory, oldest first."""
    return list_arrivals(spark, raw_dir, "delivery")


def read_delivered(
    spark: SparkSession, delivery_dir: str, entity: Entity, pattern: str | None = None
) -> DataFrame | None:
    """Read an entity's typed rows and `file_name` from a delivery; return None if it has no files.

    `pattern` is a glob relative to `delivery_dir` for files that aren't named after the entity.
    """
    restored_dir = f"{delivery_dir}/entity={entity.name}"
    if files.exists(spark, restored_dir):
        file_name_expr = "url_decode(substring(file, 2)) AS file_name"
        return read_csv(
            spark, restored_dir, entity.schema, file_name_expr, line_end="\n"
        )
    published_glob = f"{delivery_dir}/{pattern or entity.name + '*.csv*'}"
    if files.glob_names(spark, published_glob):
        file_name_expr = (
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"
        )
        return read_csv(spark, published_glob, entity.schema, file_name_expr)
    return None


def is_data_line() -> Column:
    """Return a predicate matching archived lines that are neither headers nor blank."""
    return (col("line_no") != 1) & (trim("line_text") != "")


def restore_deliveries(
    lines_df: DataFrame,
    raw_dir: str,
    entities: Sequence[Entity] = ENTITIES,
    block_lines: int = BLOCK_LINES,
) -> None:
    """Restore deliveries into a new raw directory from an archive with one row per CSV line.

    Each file becomes a `file=_<URL-encoded name>` directory of part files, each with a header.
    Lines are distributed across tasks in blocks so that large files are written in parallel.
    """
    headers = {entity.name: ",".join(entity.schema) for entity in entities}
    n_partitions = int(lines_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    file_key = ["delivered_at", "entity", "file_name"]
    partition_id = pmod(
        F.hash(*file_key) + floor(col("line_no") / block_lines), lit(n_partitions)
    )
    assigned_df = lines_df.filter(col("entity").isin(*headers)).withColumn(
        "task", partition_id.cast("int")
    )
    header_df = assigned_df.select(*file_key, "task").distinct()
    header_df = header_df.withColumn("line_text", decode("entity", headers))
    partition_cols = {
        "delivery": arrival_label("delivered_at"),
        "entity": col("entity"),
        "file": concat(lit("_"), url_encode("file_name")),
    }
    (
        union_all([header_df, assigned_df.filter(col("line_no") != 1)])
        .repartitionById(n_partitions, col("task"))
        .withColumns(partition_cols)
        .sortWithinPartitions(*partition_cols, asc_nulls_first("line_no"))
        .select(*partition_cols, escape_control_only_line("line_text"))
        .write.option("maxRecordsPerFile", 0)
        .partitionBy(*partition_cols)
        .text(raw_dir)
    )
