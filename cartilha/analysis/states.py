"""Map municipalities to their states."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit

from cartilha.domain import MUNICIPALITY, NATIONWIDE, STATE
from cartilha.functions.columns import filled
from cartilha.functions.indicator import state_code


def with_state(df: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Add `sigla_uf` by looking up the municipality id prefix; null if there is no match."""
    join_condition = state_code(MUNICIPALITY) == col("cod_uf")
    return df.join(state_codes, join_condition, "left").drop("cod_uf")


def explode_by_area(df: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Explode each row by `area` into a nationwide row and, if the state is known, a state row."""
    areas = explode(array(lit(NATIONWIDE), STATE))
    exploded = with_state(df, state_codes).withColumn("area", areas)
    return exploded.filter(filled("area")).drop(STATE)
