"""Silver to gold: build the analytical views, write them by year and register them for SQL."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartilha import entities
from cartilha.analysis import views
from cartilha.analysis.validation import find_row_violations, build_validation_report
from cartilha.domain import (
    GRADE,
    MUNICIPALITY,
    NETWORK,
    RATE,
    RECEIVED_AT,
    SCORE,
    STATE,
    YEAR,
)
from cartilha.entities import Entity
from cartilha.functions.indicator import in_network
from cartilha.jobs.silver import pass_table
from cartilha.operators.checks import QualityError
from cartilha.operators.frames import Schema
from cartilha.operators.versions import latest_batch_per_period
from cartilha.run import Run
from cartilha.scratch import materialize
from cartilha.session import map_concurrently
from cartilha.sources import catalog, files
from cartilha.sources.state_codes import official_state_codes
from cartilha.sources.table import Table

log = logging.getLogger(__name__)

PROCESSED_AT = "_gold_processed_at"
PROCESSED_ON = "_ingestion_date"

_FINDINGS_LOGGED = 100


@dataclass(frozen=True)
class View:
    """A gold view. `build` takes the valid rows of `inputs`, followed by state codes if needed."""

    name: str
    schema: Schema
    build: Callable[..., DataFrame]
    inputs: tuple[Entity, ...]
    needs_state_codes: bool = False

    def rows(
        self, read_valid: Callable[[Entity], DataFrame], state_codes: DataFrame
    ) -> DataFrame:
        """Build the view, loading each input entity with `read_valid`."""
        inputs = [read_valid(entity) for entity in self.inputs]
        return (
            self.build(*inputs, state_codes)
            if self.needs_state_codes
            else self.build(*inputs)
        )


GOAL_GAPS = View(
    name="alfabetizacao_por_municipio",
    schema={
        MUNICIPALITY: "string",
        YEAR: "int",
        GRADE: "int",
        NETWORK: "string",
        RATE: "double",
        SCORE: "double",
        "meta_2025": "double",
        "meta_2030": "double",
        "nivel_alfabetizacao": "string",
        "gap_meta_2025": "double",
        "status_meta_2025": "string",
    },
    build=views.goal_gaps,
    inputs=(entities.MUNICIPAL_RESULTS, entities.MUNICIPAL_GOALS),
)
STATE_TREND = View(
    name="evolucao_temporal",
    schema={
        STATE: "string",
        YEAR: "int",
        GRADE: "int",
        "taxa_media": "double",
        "taxa_min": "double",
        "taxa_max": "double",
        "taxa_desvio": "double",
        "media_portugues_media": "double",
    },
    build=views.state_trend,
    inputs=(entities.STATE_RESULTS,),
)
RANKING = View(
    name="ranking_municipios",
    schema={
        MUNICIPALITY: "string",
        STATE: "string",
        YEAR: "int",
        GRADE: "int",
        NETWORK: "string",
        RATE: "double",
        SCORE: "double",
        "ranking_uf": "int",
    },
    build=views.municipal_ranking,
    inputs=(entities.MUNICIPAL_RESULTS,),
    needs_state_codes=True,
)
GOAL_COMPARISON = View(
    name="comparacao_metas_nacionais",
    schema={
        STATE: "string",
        YEAR: "int",
        "taxa_uf": "double",
        "meta_nacional_2025": "double",
        "meta_nacional_2030": "double",
        "meta_uf_2025": "double",
        "gap_meta_nacional": "double",
        "gap_meta_uf": "double",
        "status_meta": "string",
    },
    build=views.goal_comparison,
    inputs=(entities.STATE_RESULTS, entities.NATIONAL_GOALS, entities.STATE_GOALS),
)
VIEWS = (GOAL_GAPS, STATE_TREND, RANKING, GOAL_COMPARISON)


def gold_table(gold_folder: str, view: View) -> Table:
    """Return a view's gold table, partitioned as `<view>/ano=YYYY`."""
    schema = {**view.schema, PROCESSED_AT: "string", PROCESSED_ON: "string"}
    return Table(f"{gold_folder}/{view.name}", schema)


def store_view(
    view: View, rows: DataFrame, gold_folder: str, run: Run, years: Collection[int] = ()
) -> int:
    """Add run metadata, overwrite the partitions in `rows` and `years`, and return the row count."""
    gold_df = rows.withColumns(
        {PROCESSED_AT: lit(run.stamp), PROCESSED_ON: lit(run.date)}
    )
    n_rows = gold_table(gold_folder, view).rebuild_partitions(gold_df, years)
    log.info("gold %s: %s rows=%d", run.stamp, view.name, n_rows)
    return n_rows


def build_views(
    read_valid: Callable[[Entity], DataFrame],
    state_codes: DataFrame,
    gold_folder: str,
    run: Run,
    target_views: Sequence[View] = VIEWS,
) -> dict[str, int]:
    """Build and write views from each entity's valid rows; return row counts by view name."""

    def build_and_store(view: View) -> int:
        return store_view(view, view.rows(read_valid, state_codes), gold_folder, run)

    counts = map_concurrently(state_codes.sparkSession, build_and_store, target_views)
    return {view.name: count for view, count in zip(target_views, counts)}


def run_gold(
    spark: SparkSession,
    silver_folder: str,
    gold_folder: str,
    run: Run,
    state_codes: DataFrame | None = None,
    years: Collection[int] | None = None,
) -> dict[str, int]:
    """Build all views from the silver pass tables and return row counts by view name.

    No view has cross-year dependencies, so a run limited to the revised `years` reads and
    overwrites only those partitions and still matches a full rebuild.
    """
    files.require_folder(spark, silver_folder)
    state_codes = official_state_codes(spark) if state_codes is None else state_codes
    year_filter = lit(True) if years is None else col(YEAR).isin(list(years))

    def read_valid(entity: Entity) -> DataFrame:
        return pass_table(silver_folder, entity).read(spark).filter(year_filter)

    return build_views(read_valid, state_codes, gold_folder, run)


def rebuild_years(
    spark: SparkSession,
    silver_folder: str,
    gold_folder: str,
    run: Run,
    revised: Mapping[str, Collection[int]],
    state_codes: DataFrame | None = None,
) -> dict[str, int]:
    """Rebuild the view partitions whose inputs changed. `revised` maps entity names to years."""
    files.make_folder(spark, gold_folder)
    state_codes = official_state_codes(spark) if state_codes is None else state_codes

    def rebuild_view(view: View) -> int:
        years = {
            year for entity in view.inputs for year in revised.get(entity.name, ())
        }
        if not years:
            return 0

        def read_valid(entity: Entity) -> DataFrame:
            return pass_table(silver_folder, entity).read_partitions(spark, years)

        return store_view(
            view, view.rows(read_valid, state_codes), gold_folder, run, years
        )

    return {
        view.name: n
        for view, n in zip(VIEWS, map_concurrently(spark, rebuild_view, VIEWS))
    }


def refresh_ranking(
    revised: DataFrame, state_codes: DataFrame, gold_folder: str, run: Run
) -> int:
    """Re-rank each year in the valid revisions, using its latest batch with eligible rows.

    Ranks are computed within a year, so other year partitions are left unchanged.
    """
    latest_batches = latest_batch_per_period(
        revised.filter(in_network()), YEAR, RECEIVED_AT
    )
    return store_view(
        RANKING, RANKING.build(latest_batches, state_codes), gold_folder, run
    )


def register_views(
    spark: SparkSession, gold_folder: str, database: str
) -> dict[str, DataFrame]:
    """Register the stored views in a catalog database and return those tables by view name."""
    files.require_folder(spark, gold_folder)
    return {
        view.name: spark.table(
            catalog.register_table(
                spark, database, view.name, gold_table(gold_folder, view)
            )
        )
        for view in VIEWS
    }


def validate_views(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run the post-load checks on the four views in `tables`, keyed by view name."""
    gaps, ranking, trend = (
        tables[view.name] for view in (GOAL_GAPS, RANKING, STATE_TREND)
    )
    return build_validation_report(dict(tables), gaps, ranking, trend)


def _log_findings(findings: DataFrame) -> None:
    for finding in findings.take(_FINDINGS_LOGGED):
        log.error("%s", finding.asDict())


def audit_views(
    spark: SparkSession,
    gold_folder: str,
    strict: bool = False,
    list_findings: Callable[[DataFrame], None] = _log_findings,
) -> DataFrame:
    """Return every gold row that violates a check, without rebuilding or modifying the layer.

    With `strict`, pass all findings to `list_findings` (which logs the first 100 by default),
    then raise QualityError if there are any.
    """
    files.require_folder(spark, gold_folder)
    view_dfs = (
        gold_table(gold_folder, v).read(spark)
        for v in (GOAL_GAPS, RANKING, STATE_TREND)
    )
    findings = find_row_violations(*view_dfs)
    if strict:
        findings = materialize(findings)
        list_findings(findings)
        if counts := sorted(findings.groupBy("check_name").count().collect()):
            raise QualityError(
                ", ".join(f"{n_rows} rows break {name}" for name, n_rows in counts)
            )
    return findings
