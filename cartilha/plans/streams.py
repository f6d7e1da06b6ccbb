"""Plans that replay a dataset's message log through streaming jobs or aggregate it in batch."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, percentile_approx

from cartilha.analysis import current, reports, traffic
from cartilha.entities import MUNICIPAL_GOALS, MUNICIPAL_RESULTS, REVISIONS
from cartilha.functions.times import HOUR_PARTS
from cartilha.operators.joins import join_null_safe
from cartilha.plans.staging import create_scratch_database, create_scratch_lake, trusted
from cartilha.scratch import materialize, new_scratch_path
from cartilha.sources.dataset import Dataset
from cartilha.sources.messages import read_message_log, stream_messages, write_messages
from cartilha.sources.table import Table, overwrite_year_partitions
from cartilha.streaming import aggregates, alerts, compaction, dedup, landing
from cartilha.streaming.payload import filter_valid_measurements
from cartilha.streaming.publish import publish_revisions
from cartilha.streaming.runner import StreamJob


def _create_stream_job(spark: SparkSession) -> StreamJob:
    job_dir = new_scratch_path(spark, "stream")
    return StreamJob(f"{job_dir}/output", f"{job_dir}/progress")


def _split_message_log(data: Dataset, count: int) -> Iterator[DataFrame]:
    """Split the log into `count` consecutive `msg_id` ranges of roughly equal size."""
    percentiles = [i / count for i in range(1, count)]
    boundaries = (
        data.messages().agg(percentile_approx("msg_id", percentiles, 100)).first()[0]
        or []
    )
    messages = data.messages(spread=True)
    for boundary in boundaries:
        yield messages.filter(col("msg_id") <= boundary)
        messages = messages.filter(col("msg_id") > boundary)
    yield messages


def _land_incrementally(
    data: Dataset, log_dir: str, job: StreamJob, sittings: int
) -> Table:
    """Append the log in `sittings` segments, running the landing job to completion after each."""
    for segment in _split_message_log(data, sittings):
        write_messages(segment, log_dir)
        landing.land_messages(stream_messages(data.spark, log_dir), job)
    return landing.landed_table(job.output_folder)


def _build_current_indicator(data: Dataset) -> DataFrame:
    measurements = filter_valid_measurements(data.messages(spread=True))
    return current.build_current_indicator(
        trusted(data, MUNICIPAL_RESULTS), measurements
    )


def landed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode, enrich and land all messages, partitioned by event hour."""
    stream = Dataset(spark, data_dir).message_stream()
    return landing.land_messages(stream, _create_stream_job(spark)).read(spark)


def resumed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts after two incremental landing runs and a rerun that must add no rows."""
    log_dir = new_scratch_path(spark, "log")
    job = _create_stream_job(spark)
    landed = _land_incrementally(Dataset(spark, data_dir), log_dir, job, sittings=2)
    before_df = materialize(landed.read(spark).groupBy(*HOUR_PARTS).count())
    landing.land_messages(stream_messages(spark, log_dir), job)
    by_hour = landed.read(spark).groupBy(*HOUR_PARTS)
    after_df = by_hour.agg(
        F.count("*").alias("n_rows"), count_distinct("msg_id").alias("n_messages")
    )
    n_added = col("n_rows") - coalesce("count", lit(0))
    joined_df = join_null_safe(after_df, before_df, HOUR_PARTS, "left")
    return joined_df.withColumn("added_by_last_run", n_added).drop("count")


def compacted_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the log in three incremental runs, compact it and summarise each hourly partition."""
    data = Dataset(spark, data_dir)
    log_dir = new_scratch_path(spark, "log")
    landed = _land_incrementally(data, log_dir, _create_stream_job(spark), sittings=3)
    summary_df = compaction.compact(spark, landed, new_scratch_path(spark, "compacted"))
    return summary_df.drop("n_bytes", "fingerprint")


def stream_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a scheduled cycle: land the stream, stop, refresh the catalog, report by risk class."""
    landed = landing.land_messages(
        Dataset(spark, data_dir).message_stream(), _create_stream_job(spark)
    )
    database = create_scratch_database(spark, create_scratch_lake(spark))
    return reports.stream_risk_report(
        landing.register_landed(spark, landed.path, database)
    )


def published_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each revision as a keyed JSON message and read the messages back from the log."""
    log_dir = new_scratch_path(spark, "log")
    publish_revisions(Dataset(spark, data_dir).rows(REVISIONS, spread=True), log_dir)
    messages = read_message_log(spark, log_dir)
    return messages.selectExpr("msg_id AS revision_id", "msg_key", "msg_value")


def quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that fail validation, with their raw payloads and failure reasons."""
    routed = landing.land_checked(
        Dataset(spark, data_dir).message_stream(), _create_stream_job(spark)
    )
    quarantined_df = routed.read(spark).filter(col("route") == landing.QUARANTINE)
    return quarantined_df.select("msg_id", "msg_key", "msg_value", "reasons")


def distinct_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid measurements, deduplicating any that were republished."""
    table = dedup.land_distinct(
        Dataset(spark, data_dir).message_stream(), _create_stream_job(spark)
    )
    return table.read(spark).drop(*table.partition_by)


def hourly_risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count measurements per event hour, state and risk class."""
    data = Dataset(spark, data_dir)
    job = _create_stream_job(spark)
    table = aggregates.keep_hourly_risk(data.message_stream(), data.state_codes(), job)
    return table.read(spark).drop(*table.partition_by)


def sliding_state_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's mean streamed rate over one-hour windows that slide every 15 minutes."""
    data = Dataset(spark, data_dir)
    job = _create_stream_job(spark)
    table = aggregates.keep_sliding_state_rate(
        data.message_stream(), data.state_codes(), job
    )
    return table.read(spark).drop(*table.partition_by)


def volume_and_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stream volume, unusable message counts and lag per five-minute arrival window."""
    stream = Dataset(spark, data_dir).message_stream()
    table = aggregates.keep_volume_and_lag(stream, _create_stream_job(spark))
    return table.read(spark).drop(*table.partition_by)


def latest_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest measurement per municipality, year, grade and network."""
    stream = Dataset(spark, data_dir).message_stream()
    return aggregates.keep_latest(stream, _create_stream_job(spark)).read(spark)


def streamed_goal_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each streamed measurement of a municipal network with its 2025 goal."""
    data = Dataset(spark, data_dir)
    job = _create_stream_job(spark)
    table = landing.land_goal_gaps(
        data.message_stream(), trusted(data, MUNICIPAL_GOALS), job
    )
    return table.read(spark).drop(*table.partition_by)


def risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each message that moves a series into the critical risk class."""
    table = alerts.raise_alerts(
        Dataset(spark, data_dir).message_stream(), _create_stream_job(spark)
    )
    return table.read(spark).drop(*table.partition_by)


def current_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each indicator's latest measurement, falling back to its batch value."""
    current_df = _build_current_indicator(Dataset(spark, data_dir))
    return overwrite_year_partitions(
        current_df, new_scratch_path(spark, "current")
    ).read(spark)


def stream_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare streamed rates with the official rates they override, per state and year."""
    data = Dataset(spark, data_dir)
    return current.compute_stream_deviation(
        _build_current_indicator(data), data.state_codes()
    )


def active_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct municipalities sent messages per hour, per day and overall."""
    return traffic.count_active_senders(Dataset(spark, data_dir).messages())


def heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the municipalities that send 1% or more of all messages."""
    return traffic.find_heavy_hitters(Dataset(spark, data_dir).messages())


def streamed_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the streamed rates per state and nationwide."""
    data = Dataset(spark, data_dir)
    return traffic.estimate_rate_quantiles(
        data.messages(spread=True), data.state_codes()
    )
