"""Reprocess quarantined municipal results that failed only because of a repairable id."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from cartilha.domain import MUNICIPALITY
from cartilha.entities import MUNICIPAL_RESULTS, Entity
from cartilha.functions.hashing import RECORD_HASH, record_hash
from cartilha.functions.indicator import repaired_id
from cartilha.jobs import silver
from cartilha.operators import rules
from cartilha.operators.joins import except_all_skew_safe
from cartilha.run import Run
from cartilha.scratch import materialize
from cartilha.sources import files
from cartilha.sources.table import Table

log = logging.getLogger(__name__)

ORIGINAL_ID = "_original_id"
RELEASED, QUARANTINED = "RELEASED", "QUARANTINED"


def pass_table_with_origin(silver_folder: str, entity: Entity) -> Table:
    """Return an entity's pass table with `_original_id`, which is set only for released rows."""
    table = silver.pass_table(silver_folder, entity)
    return replace(table, schema={**table.schema, ORIGINAL_ID: "string"})


def repair_and_revalidate(quarantined_df: DataFrame) -> DataFrame:
    """Repair ids, reapply the rules and add `outcome`, keeping the old id in `_original_id`."""
    repaired_df = (
        quarantined_df.withColumn(ORIGINAL_ID, col(MUNICIPALITY))
        .withColumn(MUNICIPALITY, repaired_id(ORIGINAL_ID))
        .withColumn(RECORD_HASH, record_hash(MUNICIPAL_RESULTS.key))
    )
    outcome = when(col(rules.PASSED_COLUMN), RELEASED).otherwise(QUARANTINED)
    return rules.with_rule_flags(repaired_df, MUNICIPAL_RESULTS.rules).withColumn(
        "outcome", outcome
    )


def reprocess_quarantine(
    spark: SparkSession, silver_folder: str, day: str, run: Run
) -> DataFrame:
    """Append one day's repairable quarantined rows to the pass table and return all outcomes.

    The quarantine is left unchanged as an audit trail. Released rows carry their `_original_id`,
    and only those missing from the pass table are appended (EXCEPT ALL semantics). Reruns are
    therefore idempotent, and a run after silver rebuilds a year releases that year's rows again.
    """
    quarantine = silver.quarantine_table(silver_folder, MUNICIPAL_RESULTS)
    files.require_folder(spark, quarantine.partition_path(day))
    outcomes_df = repair_and_revalidate(
        quarantine.read(spark).filter(col(silver.RUN_DAY) == day)
    )

    target = pass_table_with_origin(silver_folder, MUNICIPAL_RESULTS)
    compare_cols = [name for name in target.schema if name != silver.PROCESSED_AT]
    released_df = outcomes_df.filter(col("outcome") == RELEASED).select(*compare_cols)
    already_released_df = target.read(spark).filter(col(ORIGINAL_ID).isNotNull())
    new_df = except_all_skew_safe(
        released_df, materialize(already_released_df), [RECORD_HASH]
    )
    n_released = target.append(new_df.withColumn(silver.PROCESSED_AT, lit(run.stamp)))
    log.info("quarantine of %s: released=%d", day, n_released)
    return outcomes_df
