"""Subcommand handlers, which delegate processing to the jobs."""

from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartilha.analysis import reports
from cartilha.domain import YEAR
from cartilha.entities import MUNICIPAL_GOALS, MUNICIPAL_RESULTS, REVISIONS
from cartilha.jobs import (
    balance,
    bronze,
    gold,
    incremental,
    reprocess,
    revisions,
    silver,
)
from cartilha.jobs.lake import Lake, run_lake, update_lake
from cartilha.jobs.studies import STUDIES, StudyInputs
from cartilha.operators.snapshot import compare_snapshots
from cartilha.run import Run
from cartilha.scratch import materialize
from cartilha.sources import files
from cartilha.sources.messages import stream_messages
from cartilha.sources.parquet import read_parquet
from cartilha.sources.state_codes import official_state_codes
from cartilha.streaming import aggregates, alerts, compaction, dedup, landing
from cartilha.streaming.publish import publish_revisions
from cartilha.streaming.runner import StreamJob

# A command returns False if it ran but a data quality check failed.
Command = Callable[[SparkSession, Namespace], bool | None]

COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}

REPORTS = {
    "top-municipalities": (gold.RANKING, reports.top_municipalities),
    "trend": (gold.STATE_TREND, reports.trend_report),
    "goal-status": (gold.GOAL_GAPS, reports.goal_status_report),
    "goal-comparison": (gold.GOAL_COMPARISON, reports.comparison_report),
}
STREAMS = {
    "land": landing.land_messages,
    "land-checked": landing.land_checked,
    "land-distinct": dedup.land_distinct,
    "latest": aggregates.keep_latest,
    "volume-and-lag": aggregates.keep_volume_and_lag,
    "alerts": alerts.raise_alerts,
}
STREAMS_BY_STATE = {
    "hourly-risk": aggregates.keep_hourly_risk,
    "sliding-state-rate": aggregates.keep_sliding_state_rate,
}

_RUN_ARGS = ("--job-name", "--run-time")
_STREAM_ARGS = (
    "--source",
    "--output",
    "--progress",
    "--interval",
    "--stop-after",
    "--batch-limit",
)
_RESULT_ARGS = ("--save", "--rows")


def _command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        COMMANDS[name] = (command, arguments)
        return command

    return register


def _run(args: Namespace) -> Run:
    return Run(args.job_name, args.run_time) if args.run_time else Run(args.job_name)


def _open_stream(spark: SparkSession, args: Namespace) -> tuple[DataFrame, StreamJob]:
    messages_df = stream_messages(spark, args.source, args.batch_limit)
    return messages_df, StreamJob(
        args.output, args.progress, args.interval, args.stop_after
    )


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.rows, truncate=False)


def _all_written(results: Sequence[bronze.IngestionResult]) -> bool:
    return bool(results) and all(result.status == bronze.WRITTEN for result in results)


@_command(
    "run",
    "--raw",
    "--lake",
    "--files",
    "--bookmark",
    "--database",
    *_RUN_ARGS,
    *_RESULT_ARGS
)
def _all_layers(spark: SparkSession, args: Namespace) -> bool:
    """Process a raw folder through all layers, register the gold views and summarise the run."""
    job = update_lake if args.bookmark else run_lake
    patterns = dict(args.files)
    result = job(
        spark, args.raw, args.lake, _run(args), args.database, file_patterns=patterns
    )
    _save_or_show(result.summary(spark), args)
    no_new_data = args.bookmark and not result.ingested
    return no_new_data or _all_written(result.ingested)


@_command("bronze", "--raw", "--bronze", "--files", *_RUN_ARGS)
def _bronze(spark: SparkSession, args: Namespace) -> bool:
    """Validate the raw CSV files and write them to bronze, partitioned by year."""
    run, patterns = _run(args), dict(args.files)
    results = bronze.run_bronze(
        spark, args.raw, args.bronze, run, file_patterns=patterns
    )
    return _all_written(results)


@_command("silver", "--bronze", "--silver", "--deduplicate", *_RUN_ARGS)
def _silver(spark: SparkSession, args: Namespace) -> None:
    """Split the bronze history into valid and quarantined rows."""
    silver.run_silver(
        spark, args.bronze, args.silver, _run(args), deduplicate=args.deduplicate
    )


@_command("gold", "--silver", "--gold", "--years", *_RUN_ARGS)
def _gold(spark: SparkSession, args: Namespace) -> None:
    """Build the four gold views from the valid silver rows."""
    gold.run_gold(spark, args.silver, args.gold, _run(args), years=args.years)


@_command("increment", "--inbox", "--silver", *_RUN_ARGS)
def _increment(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load unprocessed batches of municipal results into silver."""
    incremental.run_incremental(spark, args.inbox, args.silver, _run(args))


@_command("merge", "--revisions", "--bronze", "--silver", *_RUN_ARGS)
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert new revision batches into the current municipal results by key."""
    files.require_folder(spark, args.bronze)
    history_df = bronze.bronze_table(args.bronze, MUNICIPAL_RESULTS).read(spark)
    revisions_df = read_parquet(spark, args.revisions, REVISIONS.schema)
    revisions.merge_revisions(history_df, revisions_df, args.silver, _run(args))


@_command("reprocess", "--silver", "--day", *_RUN_ARGS)
def _reprocess(spark: SparkSession, args: Namespace) -> None:
    """Reprocess quarantined municipal results whose IDs can be repaired."""
    reprocess.reprocess_quarantine(spark, args.silver, args.day, _run(args))


@_command("balance", "--lake", "--day", *_RESULT_ARGS)
def _balance(spark: SparkSession, args: Namespace) -> bool:
    """Reconcile bronze row counts with valid and quarantined silver row counts per year."""
    counts_df = materialize(
        balance.reconcile_row_counts(spark, Lake(args.lake), args.day)
    )
    _save_or_show(counts_df.orderBy("entity", YEAR), args)
    return counts_df.filter("NOT balanced").isEmpty()


@_command("validate", "--gold", "--list", "--database", *_RESULT_ARGS)
def _validate(spark: SparkSession, args: Namespace) -> bool:
    """Run all post-load checks on the gold layer."""
    report_df = materialize(
        gold.validate_views(gold.register_views(spark, args.gold, args.database))
    )
    _save_or_show(gold.audit_views(spark, args.gold) if args.list else report_df, args)
    return report_df.filter("NOT passed").isEmpty()


@_command("report", "report", "--gold", "--year", *_RESULT_ARGS)
def _report(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined gold report. The top-municipalities report defaults to the latest year."""
    files.require_folder(spark, args.gold)
    view, build_report = REPORTS[args.report]
    df = gold.gold_table(args.gold, view).read(spark)
    _save_or_show(
        build_report(df.filter(col(YEAR) == args.year) if args.year else df), args
    )


@_command("sql", "query", "--gold", "--database", *_RESULT_ARGS)
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Register the gold views and run a query on them."""
    gold.register_views(spark, args.gold, args.database)
    spark.catalog.setCurrentDatabase(args.database)
    _save_or_show(spark.sql(args.query), args)


@_command(
    "study", "study", "--silver", "--context", "--messages", "--year", *_RESULT_ARGS
)
def _study(spark: SparkSession, args: Namespace) -> None:
    """Run a study or a model on the valid silver rows."""
    files.require_folder(spark, args.silver)
    inputs = StudyInputs(spark, args.silver, args.context, args.messages, args.year)
    _save_or_show(STUDIES[args.study](inputs), args)


@_command("snapshot", "layer", "--lake", *_RESULT_ARGS)
def _snapshot(spark: SparkSession, args: Namespace) -> None:
    """List a layer's partitions with their row counts and fingerprints."""
    files.require_folder(spark, args.lake)
    _save_or_show(
        materialize(Lake(args.lake).snapshot(spark, args.layer)).orderBy("particao"),
        args,
    )


@_command("compare", "layer", "--lake", "--snapshot", *_RESULT_ARGS)
def _compare(spark: SparkSession, args: Namespace) -> bool:
    """Compare a layer with a saved snapshot to verify that a rerun was idempotent."""
    files.require_folder(spark, args.lake)
    current_df = Lake(args.lake).snapshot(spark, args.layer)
    comparison_df = materialize(
        compare_snapshots(spark.read.parquet(args.snapshot), current_df)
    )
    _save_or_show(comparison_df.orderBy("particao"), args)
    return comparison_df.filter("NOT idempotente").isEmpty()


@_command("stream", "job", *_STREAM_ARGS)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the message log."""
    messages_df, job = _open_stream(spark, args)
    if args.job in STREAMS_BY_STATE:
        STREAMS_BY_STATE[args.job](messages_df, official_state_codes(spark), job)
    else:
        STREAMS[args.job](messages_df, job)


@_command("stream-goal-gaps", "--silver", *_STREAM_ARGS)
def _stream_goal_gaps(spark: SparkSession, args: Namespace) -> None:
    """Compare streaming measurements with the goals in the silver layer."""
    files.require_folder(spark, args.silver)
    goals_df = silver.pass_table(args.silver, MUNICIPAL_GOALS).read(spark)
    messages_df, job = _open_stream(spark, args)
    landing.land_goal_gaps(messages_df, goals_df, job)


@_command("stream-report", "--landed", "--compacted", "--database", *_RESULT_ARGS)
def _stream_report(spark: SparkSession, args: Namespace) -> None:
    """Register or refresh the landing table and summarise its messages by risk class."""
    landed_df = landing.register_landed(spark, args.landed, args.database)
    if args.compacted:
        landed_df = compaction.read_compacted(
            spark, landing.landed_table(args.landed), args.compacted
        )
    _save_or_show(reports.stream_risk_report(landed_df), args)


@_command("compact", "--landed", "--output", "--file-mb")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Update the compacted copy of the landing table."""
    compaction.compact(
        spark, landing.landed_table(args.landed), args.output, args.file_mb * 2**20
    )


@_command("publish", "--revisions", "--destination")
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish revised results as JSON messages."""
    publish_revisions(
        read_parquet(spark, args.revisions, REVISIONS.schema), args.destination
    )


@_command("plan", "plan", "--data", *_RESULT_ARGS)
def _plan(spark: SparkSession, args: Namespace) -> None:
    """Run a function from cartilha.plans on a dataset folder."""
    _save_or_show(args.plan(spark, args.data), args)
