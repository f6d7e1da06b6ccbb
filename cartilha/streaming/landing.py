"""Land messages in the data lake with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, when

from cartilha.analysis.yearly import get_current_goals
from cartilha.domain import MUNICIPALITY, RATE, RISK, YEAR
from cartilha.functions.indicator import goal_status, in_network
from cartilha.functions.numbers import difference
from cartilha.functions.times import HOUR_PARTS, hour_parts, to_utc_date
from cartilha.operators import rules
from cartilha.operators.joins import lookup_join
from cartilha.scratch import materialize
from cartilha.sources import catalog, files
from cartilha.sources.table import Table
from cartilha.streaming import payload
from cartilha.streaming.payload import EVENT_TIME
from cartilha.streaming.runner import StreamJob

# Catalog table name for the landed messages.
TABLE_NAME = "alfabetizacao"

GOOD, QUARANTINE = "good", "quarantine"

LANDED_SCHEMA = {
    "msg_id": "bigint",
    "kafka_timestamp": "timestamp",
    **payload.PAYLOAD_SCHEMA,
    EVENT_TIME: "timestamp",
    **dict.fromkeys(HOUR_PARTS, "int"),
    RISK: "string",
}


def landed_table(path: str) -> Table:
    """Return the landing table, partitioned by UTC event hour; null times share a partition."""
    return Table(path, LANDED_SCHEMA, HOUR_PARTS)


def register_landed(spark: SparkSession, path: str, database: str) -> DataFrame:
    """Register or refresh the landing table in a catalog database, and return it."""
    files.require_folder(spark, path)
    return spark.table(
        catalog.register_table(spark, database, TABLE_NAME, landed_table(path))
    )


def _prepare_for_landing(messages: DataFrame) -> DataFrame:
    enriched = payload.enrich(payload.decode(messages))
    return enriched.withColumn("kafka_timestamp", col("msg_timestamp"))


def land_messages(messages: DataFrame, job: StreamJob) -> Table:
    """Decode, enrich and land every message, including malformed and republished ones."""
    return job.append(_prepare_for_landing(messages), landed_table(job.output_folder))


def land_checked(messages: DataFrame, job: StreamJob) -> Table:
    """Land valid messages, and quarantine invalid ones with their raw text and `reasons`.

    Valid messages go to `route=good` by event hour, invalid ones to `route=quarantine` by arrival
    date. Both routes are partitions of one table, so each message is decoded once and each batch
    commits to both atomically. Read the table from its root and filter on `route`.
    """
    failure_reasons = nullif(rules.reasons(payload.MESSAGE_RULES, ","), lit(""))
    is_invalid = col("reasons").isNotNull()
    arrival_parts = {**hour_parts("msg_timestamp"), "hour": lit(None)}
    routed = (
        _prepare_for_landing(messages)
        .withColumn(
            "reasons", when(col(payload.IS_OBJECT), failure_reasons).otherwise("json")
        )
        .withColumns(
            {
                "route": when(is_invalid, QUARANTINE).otherwise(GOOD),
                **{raw: when(is_invalid, col(raw)) for raw in ("msg_key", "msg_value")},
                **{
                    part: when(is_invalid, arrival_parts[part]).otherwise(col(part))
                    for part in arrival_parts
                },
            }
        )
    )
    extra_fields = dict.fromkeys(["msg_key", "msg_value", "reasons", "route"], "string")
    return job.append(
        routed,
        Table(
            job.output_folder, LANDED_SCHEMA | extra_fields, ("route", *arrival_parts)
        ),
    )


def land_goal_gaps(messages: DataFrame, goals: DataFrame, job: StreamJob) -> Table:
    """Append each valid measurement of a municipal network with its gap to the current 2025 goal.

    `goals` holds the validated municipal agreements and is read once when the job starts.
    """
    current_goals = get_current_goals(goals, MUNICIPALITY, [2025]).withColumnRenamed(
        "goal_2025", "meta_2025"
    )
    measurements = payload.filter_valid_measurements(messages).filter(in_network())
    gaps = lookup_join(measurements, materialize(current_goals), [MUNICIPALITY]).select(
        "msg_id",
        MUNICIPALITY,
        YEAR,
        RATE,
        "meta_2025",
        difference(RATE, "meta_2025").alias("gap_meta_2025"),
        goal_status(RATE, "meta_2025").alias("status_meta_2025"),
        to_utc_date(EVENT_TIME).alias("event_date"),
    )
    return job.append(
        gaps, Table(job.output_folder, dict(gaps.dtypes), ("event_date",))
    )
