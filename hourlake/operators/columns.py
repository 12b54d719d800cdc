"""Helpers for adding columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, evaluating ``value`` once per row at this point in the plan.

    Catalyst inlines a projected expression into every filter that references it, which could parse
    the same document several times. Generator output is not inlined.
    """
    return rows.withColumn(name, explode(array(value)))
