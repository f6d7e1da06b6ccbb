"""Registry of the studies and models that run on a lake's silver layer."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cartilha.analysis import goals, inequality
from cartilha.analysis.yearly import latest_year, get_yearly_rates
from cartilha.domain import FIRST_YEAR
from cartilha.entities import (
    CONTEXT_SCHEMA,
    MUNICIPAL_GOALS,
    MUNICIPAL_RESULTS,
    STATE_GOALS,
    STATE_RESULTS,
    Entity,
)
from cartilha.jobs.silver import pass_table
from cartilha.models import clusters, features, forecast, goal_risk, program_effect
from cartilha.scratch import materialize
from cartilha.sources.messages import read_message_log
from cartilha.sources.parquet import read_parquet
from cartilha.sources.state_codes import official_state_codes
from cartilha.streaming.payload import filter_valid_measurements


@dataclass
class StudyInputs:
    """Lazily loaded study inputs. A missing input only matters when a study accesses it."""

    spark: SparkSession
    silver_folder: str
    context_path: str | None = None
    message_log: str | None = None
    year: int | None = None

    def passed(self, entity: Entity) -> DataFrame:
        """Read an entity's valid rows from its pass table."""
        return pass_table(self.silver_folder, entity).read(self.spark)

    @property
    def results(self) -> DataFrame:
        """The valid municipal results."""
        return self.passed(MUNICIPAL_RESULTS)

    @property
    def agreements(self) -> DataFrame:
        """The valid municipal goals."""
        return self.passed(MUNICIPAL_GOALS)

    @property
    def state_codes(self) -> DataFrame:
        """The official state codes."""
        return official_state_codes(self.spark)

    @cached_property
    def yearly(self) -> DataFrame:
        """Each municipality's yearly rates, materialized on first access."""
        return materialize(get_yearly_rates(self.results))

    @property
    def year_to_predict(self) -> int:
        """The configured year, defaulting to the year after the latest results."""
        return self.year or (latest_year(self.yearly) or FIRST_YEAR) + 1

    @property
    def context(self) -> DataFrame:
        """The socioeconomic indicators dataset."""
        if self.context_path is None:
            raise ValueError(
                "this study needs the register of social and economic figures"
            )
        return read_parquet(self.spark, self.context_path, CONTEXT_SCHEMA)

    @property
    def measurements(self) -> DataFrame:
        """The valid measurements from the message log."""
        if self.message_log is None:
            raise ValueError("this study needs the message log")
        return filter_valid_measurements(read_message_log(self.spark, self.message_log))


STUDIES: dict[str, Callable[[StudyInputs], DataFrame]] = {
    "goal-trajectory": lambda inputs: goals.goal_trajectory(
        inputs.results, inputs.agreements
    ),
    "goal-revisions": lambda inputs: goals.goal_revisions(inputs.agreements),
    "state-progress": lambda inputs: goals.state_progress(
        inputs.passed(STATE_RESULTS), inputs.passed(STATE_GOALS)
    ),
    "projection": lambda inputs: goals.project_rates_to_2030(
        inputs.results, inputs.agreements
    ),
    "dispersion": lambda inputs: inequality.dispersion(
        inputs.results, inputs.state_codes
    ),
    "weakest": lambda inputs: inequality.find_lowest_ranked_municipalities(
        inputs.results, inputs.state_codes
    ),
    "yearly-change": lambda inputs: inequality.yearly_change(
        inputs.results, inputs.state_codes
    ),
    "risk-transitions": lambda inputs: inequality.risk_transitions(inputs.results),
    "network-gaps": lambda inputs: inequality.network_gaps(
        inputs.results, inputs.state_codes
    ),
    "features": lambda inputs: features.build_feature_table(
        inputs.yearly, inputs.context, inputs.state_codes
    ),
    "forecast": lambda inputs: forecast.forecast_rates(
        inputs.yearly, inputs.context, inputs.year_to_predict
    ),
    "goal-risk": lambda inputs: goal_risk.predict_miss_probabilities(
        goal_risk.mark_official(inputs.yearly),
        inputs.agreements,
        inputs.context,
        inputs.year_to_predict,
    ),
    "final-goal-risk": lambda inputs: goal_risk.final_goal_risk(
        inputs.yearly, inputs.measurements, inputs.agreements, inputs.context
    ),
    "clusters": lambda inputs: clusters.cluster_points(
        clusters.build_vulnerability_points(inputs.results, inputs.agreements)
    ),
    "program-effect": lambda inputs: program_effect.estimate_program_effects(
        inputs.yearly, inputs.context
    ),
}
