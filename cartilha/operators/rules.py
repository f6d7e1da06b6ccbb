"""Row-level data quality rules that flag rows and determine which ones to quarantine."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from cartilha.functions.columns import all_of

PASSED_COLUMN = "_dq_passou"


@dataclass(frozen=True)
class Rule:
    """A SQL `condition` that a row should satisfy, with its result in the boolean column `flag`.

    A null result counts as a failure. A rule with a `reason` is critical: rows that fail it are
    quarantined with that reason. A rule without one only sets its flag.
    """

    name: str
    flag: str
    condition: str
    reason: str | None = None

    def holds(self) -> Column:
        """Return a non-null boolean column indicating whether each row passes the rule."""
        return expr(f"coalesce({self.condition}, false)")


def critical(rules: Sequence[Rule]) -> list[Rule]:
    """Return the rules that quarantine a row on failure."""
    return [rule for rule in rules if rule.reason is not None]


def passes_critical_rules(rules: Sequence[Rule]) -> Column:
    """Return a predicate for rows that pass every critical rule, suitable for Parquet pushdown."""
    return all_of(expr(rule.condition) for rule in critical(rules))


def with_rule_flags(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add one flag per rule and the overall flag `_dq_passou`."""
    flags = {rule.flag: rule.holds() for rule in rules}
    return df.withColumns(
        {**flags, PASSED_COLUMN: coalesce(passes_critical_rules(rules), lit(False))}
    )


def reasons(rules: Sequence[Rule], separator: str = ", ") -> Column:
    """Concatenate the reasons of a row's failed critical rules, in order; empty if none fail."""
    failure_reasons = [when(~rule.holds(), rule.reason) for rule in critical(rules)]
    return concat_ws(separator, *failure_reasons)


def audit_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """For each critical rule, count rows that fail it, fail only it, and fail any critical rule."""
    violations = {rule.name: ~rule.holds() for rule in critical(rules)}
    n_violations = sum(condition.cast("int") for condition in violations.values())
    summaries = [
        struct(
            lit(name).alias("rule_name"),
            count_if(condition).alias("n_broken"),
            count_if(condition & (n_violations == 1)).alias("n_only"),
            count_if(n_violations > 0).alias("n_quarantined"),
        )
        for name, condition in violations.items()
    ]
    return df.agg(array(*summaries).alias("lines")).select(inline("lines"))
