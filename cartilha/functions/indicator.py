"""Expressions that classify and clean values of the literacy indicator."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    regexp_extract,
    substring,
    when,
)

from cartilha import domain
from cartilha.functions.columns import ColumnOrName, column, decode


def in_network(code: str = domain.MUNICIPAL_NETWORK) -> Column:
    """Check whether a row belongs to the given school network (municipal by default)."""
    return col(domain.NETWORK) == code


def network_label() -> Column:
    """Map the network code to its label, leaving unknown values unchanged."""
    return decode(domain.NETWORK, domain.NETWORK_LABELS)


def risk_class(rate: ColumnOrName, missing: str = domain.NO_DATA) -> Column:
    """Classify a rate as CRITICO below 60, ATENCAO below 75, else NORMAL; `missing` if null."""
    rate = column(rate)
    return (
        when(rate.isNull(), missing)
        .when(rate < domain.CRITICAL_BELOW, domain.CRITICAL)
        .when(rate < domain.ATTENTION_BELOW, domain.ATTENTION)
        .otherwise(domain.NORMAL)
    )


def goal_status(rate: ColumnOrName, goal: ColumnOrName) -> Column:
    """Return ATINGIU if the rate meets the goal, or NAO_ATINGIU if it's lower or either is null."""
    return when(column(rate) >= column(goal), domain.REACHED).otherwise(domain.MISSED)


def state_code(municipality: ColumnOrName) -> Column:
    """Extract the state code from the first two characters of a municipality ID."""
    return substring(municipality, 1, 2)


def is_seven_digits(municipality: ColumnOrName) -> Column:
    """Check whether a municipality ID is exactly seven ASCII digits; null if the ID is null."""
    return column(municipality).rlike(r"\A[0-9]{7}\z")


def repaired_id(municipality: ColumnOrName) -> Column:
    """Strip spreadsheet artifacts from an ID: space padding, a trailing '.0' and leading zeros.

    IDs that don't reduce to seven digits are left unchanged.
    """
    digits = regexp_extract(municipality, r"\A *0*([1-9][0-9]{6})(?:\.0)? *\z", 1)
    return coalesce(nullif(digits, lit("")), municipality)
