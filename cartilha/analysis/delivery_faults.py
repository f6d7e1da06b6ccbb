"""Report line- and cell-level violations in delivered CSV files for the publisher."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from cartilha.entities import Entity
from cartilha.operators.checks import FAIL
from cartilha.sources.deliveries import is_data_line
from cartilha.sources.typed_csv import count_cells, split_line, cast_cells

UNREADABLE = "UNREADABLE"
CELL_COUNT = "CELL_COUNT"

# Violation code reported when a cell fails a critical check, by check kind.
_VIOLATION_BY_CHECK = {
    "not_null": "MISSING",
    "range": "OUT_OF_RANGE",
    "in_set": "NOT_ALLOWED",
}
_LINE_COLUMNS = ("line_id", "delivered_at", "entity", "file_name", "line_no")


def find_line_violations(lines: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Return one row per archived line, column and violation, in a single scan with no shuffle.

    A cell is UNREADABLE if its text can't be cast to its numeric type. Otherwise it is MISSING,
    OUT_OF_RANGE or NOT_ALLOWED if it fails a critical check. A violation is `critical` if it causes
    the entity to be rejected. A line with the wrong cell count gets CELL_COUNT and a null column.
    """
    max_columns = max(len(entity.schema) for entity in entities)
    violations = [
        when(col("entity") == e.name, array(*_build_violation_checks(e)))
        for e in entities
    ]
    return (
        lines.filter(
            col("entity").isin([entity.name for entity in entities]) & is_data_line()
        )
        .withColumns(
            {
                "cells": split_line("line_text", max_columns),
                "n": count_cells("line_text"),
            }
        )
        .select(*_LINE_COLUMNS, inline(coalesce(*violations)))
        .filter(col("fault").isNotNull())
    )


def _build_violation_checks(entity: Entity) -> Iterator[Column]:
    """Yield a violation struct for the line and for each cell; `fault` is null when valid."""
    null_string = lit(None).cast("string")
    cell_count_violation = when(col("n") != len(entity.schema), CELL_COUNT)
    yield _build_violation_struct(
        null_string, cell_count_violation, null_string, lit(False)
    )

    typed_values = cast_cells("cells", entity.schema)
    raw_values = cast_cells("cells", dict.fromkeys(entity.schema, "string"))
    for name, text in raw_values.items():
        check_codes = [
            when(violation, _VIOLATION_BY_CHECK[check.kind])
            for check in entity.checks
            if (check.column, check.severity) == (name, FAIL)
            and (violation := check.violation(typed_values)) is not None
        ]
        rejection_code = coalesce(*check_codes, null_string)
        violation_code = when(
            text.isNotNull() & typed_values[name].isNull(), UNREADABLE
        ).otherwise(rejection_code)
        yield _build_violation_struct(
            lit(name), violation_code, text, rejection_code.isNotNull()
        )


def _build_violation_struct(
    column: Column, violation_code: Column, text: Column, is_critical: Column
) -> Column:
    fields = {
        "column_name": column,
        "fault": violation_code,
        "cell_text": text,
        "critical": is_critical,
    }
    return struct(*[value.alias(name) for name, value in fields.items()])
