"""Data quality checks and audits for a dataset's raw entities."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.analysis import audits
from cartilha.analysis.delivery_faults import find_line_violations
from cartilha.domain import GOALS, LEVEL_SHARES, PARTICIPATION, RATE
from cartilha.entities import (
    ENTITIES,
    MUNICIPAL_GOALS,
    MUNICIPAL_RESULTS,
    STATE_RESULTS,
)
from cartilha.jobs.silver import standardise
from cartilha.operators import checks, keys, rules
from cartilha.operators.frames import union_labelled
from cartilha.plans.staging import trusted
from cartilha.sources.dataset import Dataset


def check_outcomes(spark: SparkSession, data_dir: str, gate: bool = False) -> DataFrame:
    """Return each check's violation count and status. If `gate` is set, raise on any FAIL."""
    dataset = Dataset(spark, data_dir)
    entity_reports = {
        e.name: checks.build_check_report(dataset.rows(e), e.checks) for e in ENTITIES
    }
    report_df = union_labelled(entity_reports, "entity").drop("n_rows")
    if gate:
        checks.enforce_quality_gate(report_df)
    return report_df


def delivery_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the check pass rate and critical failure count per delivery and entity."""
    return audits.compute_delivery_scores(
        Dataset(spark, data_dir).csv_lines(spread=True), ENTITIES
    )


def delivery_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CSV lines and cells that cause entity rejection or data loss during ingestion."""
    return find_line_violations(
        Dataset(spark, data_dir).csv_lines(spread=True), ENTITIES
    )


def rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each rule quarantines per entity, and those that fail only that rule."""
    dataset = Dataset(spark, data_dir)
    entity_audits = {
        e.name: rules.audit_rules(standardise(dataset.rows(e), e), e.rules)
        for e in ENTITIES
    }
    return union_labelled(entity_audits, "entity")


def repeated_result_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate municipal result keys, distinguishing exact duplicates from conflicts."""
    results_df = Dataset(spark, data_dir).rows(MUNICIPAL_RESULTS)
    conflicts_df = keys.find_key_conflicts(results_df, MUNICIPAL_RESULTS.key, RATE)
    return conflicts_df.withColumnsRenamed(
        {"min_value": "min_rate", "max_value": "max_rate"}
    )


def shared_record_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find record hash collisions between distinct keys in the municipal results."""
    results_df = Dataset(spark, data_dir).rows(MUNICIPAL_RESULTS)
    return keys.find_hash_collisions(results_df, MUNICIPAL_RESULTS.key)


def bad_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of malformed municipality IDs, unknown states and unknown network codes."""
    dataset = Dataset(spark, data_dir)
    state_codes_df = dataset.state_codes()
    territory_entities = [entity for entity in ENTITIES if entity.territory]
    violations = {
        e.name: audits.find_invalid_key_values(dataset.rows(e), e, state_codes_df)
        for e in territory_entities
    }
    return union_labelled(violations, "entity")


def impossible_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find percentages outside [0, 100] in the municipal results and goals."""
    dataset = Dataset(spark, data_dir)
    percentage_columns = (
        (MUNICIPAL_RESULTS, [RATE, *LEVEL_SHARES]),
        (MUNICIPAL_GOALS, [RATE, *GOALS.values(), PARTICIPATION]),
    )
    violations = {
        e.name: audits.find_out_of_range_percentages(dataset.rows(e), columns)
        for e, columns in percentage_columns
    }
    return union_labelled(violations, "entity")


def unpaired_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find municipality-years that have results but no goal row, or goals but no results."""
    dataset = Dataset(spark, data_dir)
    return audits.find_unmatched_years(
        dataset.rows(MUNICIPAL_RESULTS), dataset.rows(MUNICIPAL_GOALS)
    )


def level_share_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per year by whether the nine level shares are complete and sum to about 100."""
    return audits.count_level_share_statuses(
        Dataset(spark, data_dir).rows(MUNICIPAL_RESULTS)
    )


def reconciled_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each state's published rate with the mean rate of its municipalities."""
    dataset = Dataset(spark, data_dir)
    municipal_df = trusted(dataset, MUNICIPAL_RESULTS)
    state_df = trusted(dataset, STATE_RESULTS)
    return audits.reconcile_states(municipal_df, state_df, dataset.state_codes())
