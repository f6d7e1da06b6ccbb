"""Message logs: a Kafka topic (`kafka://host:port/topic`) or Parquet files with the same content.

Kafka needs Spark's connector package, spark-sql-kafka-0-10, on the class path.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, shiftleft

from cartilha.operators.frames import to_ddl
from cartilha.sources import files
from cartilha.sources.parquet import read_parquet, repartition_if_small

MESSAGE_SCHEMA = {
    "msg_id": "bigint",
    "msg_timestamp": "timestamp",
    "msg_key": "string",
    "msg_value": "string",
}

_KAFKA_SCHEME = "kafka://"
_OFFSET_BITS = 48


def parse_kafka_address(location: str) -> tuple[str, str] | None:
    """Parse a Kafka URI into its bootstrap servers and topic; return None for other locations."""
    if not location.startswith(_KAFKA_SCHEME):
        return None
    servers, _, topic = location.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not topic:
        raise ValueError(f"expected kafka://host:port/topic, got {location!r}")
    return servers, topic


def kafka_read_options(
    servers: str, topic: str, tasks: int, batch_limit: int | None = None
) -> dict[str, str]:
    """Build Kafka source options that start at the earliest offset and tolerate expired messages.

    Each micro-batch is read by at least `tasks` tasks, which splits skewed Kafka partitions.
    """
    rate_limit = {"maxOffsetsPerTrigger": str(batch_limit)} if batch_limit else {}
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "minPartitions": str(tasks),
        **rate_limit,
    }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. `msg_id` is unique and increases per partition and key."""
    partition_bits = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS)
    return records.select(
        (partition_bits + col("offset")).alias("msg_id"),
        col("timestamp").alias("msg_timestamp"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, keyed so that each municipality maps to one partition."""
    return messages.selectExpr("binary(msg_key) AS key", "binary(msg_value) AS value")


def stream_messages(
    spark: SparkSession, source: str, batch_limit: int | None = None
) -> DataFrame:
    """Stream a message log from the beginning, skipping messages that expire before being read.

    `batch_limit` caps the number of messages (Kafka) or files (Parquet) per micro-batch; the rest
    are deferred to later batches. Files are processed oldest first.
    """
    if address := parse_kafka_address(source):
        options = kafka_read_options(
            *address, spark.sparkContext.defaultParallelism, batch_limit
        )
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )
    reader = spark.readStream.schema(to_ddl(MESSAGE_SCHEMA)).option(
        "ignoreMissingFiles", True
    )
    if batch_limit:
        reader.option("maxFilesPerTrigger", batch_limit)
    if not files.is_file(spark, source):
        return reader.parquet(source)
    # The file stream source requires a directory or glob, so build a glob matching only this file.
    parent_dir, _, file_name = files.qualify_path(spark, source).rpartition("/")
    return repartition_if_small(
        reader.parquet(f"{parent_dir}/{{{file_name}}}"), source, "msg_id"
    )


def read_message_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read the current contents of a Parquet message log as a batch DataFrame."""
    return read_parquet(spark, log_dir, MESSAGE_SCHEMA)


def write_messages(messages: DataFrame, destination: str) -> int:
    """Append messages to a log and return the count. Kafka assigns its own IDs and timestamps."""
    observation = Observation()
    observed_df = messages.select(*MESSAGE_SCHEMA).observe(
        observation, count("*").alias("messages")
    )
    if address := parse_kafka_address(destination):
        servers, topic = address
        writer = to_kafka_records(observed_df).write.option(
            "kafka.bootstrap.servers", servers
        )
        writer.save(format="kafka", topic=topic)
    else:
        observed_df.write.parquet(destination, "append")
    return observation.get["messages"]
