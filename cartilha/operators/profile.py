"""Table profiling. Each profile takes one scan, regardless of the number of columns.

The optional `weight` argument names a column of frequency weights.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    posexplode,
    sort_array,
)

from cartilha.functions.columns import any_of, quoted, row_weight, sql_string_literal
from cartilha.functions.numbers import percentage


def shape(rows: DataFrame) -> DataFrame:
    """Return each column's position and type, along with the table's column and row counts."""
    column_structs = ", ".join(
        f"({sql_string_literal(name)}, {position}, {sql_string_literal(sql_type)})"
        for position, (name, sql_type) in enumerate(rows.dtypes, start=1)
    )
    return rows.agg(count("*").alias("n_rows")).selectExpr(
        f"inline(array({column_structs})) AS (column_name, column_no, data_type)",
        f"{len(rows.columns)} AS n_columns",
        "n_rows",
    )


def _null_count_sql(name: str) -> str:
    return f"count(*) - count({quoted(name)})"


def null_profile(rows: DataFrame, weight: str | None = None) -> DataFrame:
    """Return the null count and percentage of each column with nulls, ranked by most nulls."""
    weight_sql = quoted(weight) if weight else "1"
    column_structs = ", ".join(
        f"struct(sum(nvl2({quoted(name)}, {weight_sql}, 0)) AS filled, {sql_string_literal(name)} AS name)"
        for name in rows.columns
    )
    null_count = col("n_rows") - col("column.filled")
    return (
        rows.selectExpr(
            f"sum({weight_sql}) AS n_rows",
            f"sort_array(array({column_structs})) AS columns",
        )
        .select("n_rows", posexplode("columns").alias("position", "column"))
        .filter(null_count > 0)
        .select(
            col("column.name").alias("column_name"),
            null_count.alias("nulos"),
            percentage(null_count, "n_rows").alias("pct"),
            (col("position") + 1).alias("row_no"),
        )
    )


def count_nulls(rows: DataFrame, **column_groups: Sequence[str]) -> DataFrame:
    """Return one row with `n_rows`, `null_cells` and each group's count of rows with a null."""
    return rows.agg(
        count("*").alias("n_rows"),
        expr(" + ".join(map(_null_count_sql, rows.columns))).alias("null_cells"),
        *[
            count_if(any_of(isnull(name) for name in columns)).alias(label)
            for label, columns in column_groups.items()
        ],
    )


def coverage(rows: DataFrame, period_col: str, name: str) -> DataFrame:
    """Return one row with a sorted array of the distinct non-null periods, such as years."""
    periods_df = rows.select(period_col).distinct()
    return periods_df.agg(sort_array(collect_list(period_col)).alias(name))


def value_counts(
    rows: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Count rows per non-null value in each categorical column, casting values to strings."""
    counts_df = rows.groupBy(*columns).agg(F.sum(row_weight(weight)).alias("n_rows"))
    return (
        counts_df.withColumns({name: col(name).cast("string") for name in columns})
        .unpivot("n_rows", list(columns), "column_name", "category")
        .filter(col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def distinct_count(rows: DataFrame, name: str) -> DataFrame:
    """Return one row with the exact count of distinct non-null values in a column."""
    return rows.agg(
        lit(name).alias("column_name"), count_distinct(name).alias("n_distinct")
    )
