"""Building blocks for Spark SQL expressions."""

from collections.abc import Iterable
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType


def named_exprs(**expressions: str) -> list[Column]:
    """Build aliased columns from ``name="SQL expression"`` pairs, for ``select`` and ``agg``."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def literal(value: str | float | date) -> str:
    """Format a value as a SQL literal. Timestamps use TIMESTAMP_NTZ to match the ERP."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def is_in(expression: str, values: Iterable[str | int]) -> str:
    """Return a SQL ``IN`` predicate, or ``false`` if ``values`` is empty."""
    literals = ", ".join(map(literal, values))
    return f"({expression} IN ({literals}))" if literals else "false"


def nulls_last(column: str) -> tuple[str, str]:
    """Return two ascending sort keys that order by the column with nulls last."""
    return f"{column} IS NULL", column
