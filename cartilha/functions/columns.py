"""General helpers for building column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, map_from_arrays, try_element_at

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(or_, conditions, lit(False))


def filled(*names: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, allows Parquet predicate pushdown."""
    return all_of(col(name).isNotNull() for name in names)


def row_weight(weight_col: str | None) -> Column:
    """Return each row's frequency weight from `weight_col`, or 1 if no column is given."""
    return col(weight_col) if weight_col else lit(1)


def decode(code: ColumnOrName, labels: Mapping[str, str]) -> Column:
    """Map a code to its label, leaving unknown and null codes unchanged."""
    label_map = map_from_arrays(lit(list(labels)), lit(list(labels.values())))
    return coalesce(try_element_at(label_map, code), code)


def quoted(name: str) -> str:
    """Escape and quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
