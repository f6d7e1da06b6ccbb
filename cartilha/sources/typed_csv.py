"""Read CSV with an explicit schema: cells map by position, and invalid numbers become null."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, from_csv, lit, regexp_count, when

from cartilha.functions.columns import quoted, sql_string_literal
from cartilha.operators.frames import Schema, to_ddl

# Quotes inside a quoted cell are escaped by doubling them.
_DIALECT = {"escape": '"'}

# Accepted numeric formats. Spark's own cast would also accept '1e3', '7f' and 'NaN'.
_NUMBER_PATTERNS = {
    "int": r"\A[+-]?[0-9]+\z",
    "bigint": r"\A[+-]?[0-9]+\z",
    "double": r"\A *[+-]?[0-9.]+ *\z",
}


def _cast_cell_sql(cell: str, sql_type: str) -> str:
    cast_sql = f"try_cast({cell} AS {sql_type})"
    if sql_type in _NUMBER_PATTERNS:
        return f"CASE WHEN {cell} RLIKE {sql_string_literal(_NUMBER_PATTERNS[sql_type])} THEN {cast_sql} END"
    return cast_sql


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    *extra_exprs: str,
    line_end: str | None = None,
) -> DataFrame:
    """Read UTF-8 CSV files with a header. `path` may be a file, a directory or a glob.

    No row is dropped: empty and missing cells are null, and extra cells are ignored. Strings are
    preserved as written, and blank lines are skipped. `extra_exprs` are SQL expressions that derive
    additional columns from partition columns and Spark's `_metadata`. If `line_end` is not set, LF,
    CRLF and CR are all treated as line separators.
    """
    string_schema = to_ddl(dict.fromkeys(schema, "string"))
    raw_df = spark.read.csv(
        path, string_schema, header=True, lineSep=line_end, **_DIALECT
    )
    cast_exprs = [
        f"{_cast_cell_sql(quoted(name), sql_type)} AS {quoted(name)}"
        for name, sql_type in schema.items()
    ]
    return raw_df.selectExpr(*cast_exprs, *extra_exprs)


def escape_control_only_line(line_col: str) -> Column:
    """Quote lines containing only control characters, which Spark would otherwise skip."""
    is_control_only = col(line_col).rlike(r"\A *+[\x00-\x20]++\z")
    return when(is_control_only, concat(lit('"'), line_col, lit('"'))).otherwise(
        col(line_col)
    )


def count_cells(line_col: str) -> Column:
    """Count the cells in each CSV line, including empty ones."""
    return regexp_count(
        concat(line_col, lit(",")), lit('(?:"(?:[^"]++|"")*+"|[^,]*+),')
    )


def split_line(line_col: str, n_cells: int) -> Column:
    """Parse the first `n_cells` of each CSV line into a struct for `cast_cells`."""
    return from_csv(
        line_col, to_ddl({f"cell_{i}": "string" for i in range(n_cells)}), _DIALECT
    )


def cast_cells(cells_col: str, schema: Schema) -> dict[str, Column]:
    """Cast a `split_line` struct to typed columns keyed by name, with the rules of `read_csv`."""
    return {
        name: expr(_cast_cell_sql(f"{quoted(cells_col)}.cell_{i}", sql_type))
        for i, (name, sql_type) in enumerate(schema.items())
    }
