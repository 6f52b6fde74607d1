"""Column -> Column helpers; every one is a built-in Spark expression (no Python UDF)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column `name` = `expr`, evaluated exactly once per row.

    Filters that refer to a projected column are pushed below the projection with the
    expression copied into the filter, once per reference. For an expensive expression
    (a JSON parse) the value is produced by a one-element generator instead, which
    filters cannot be pushed through.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
