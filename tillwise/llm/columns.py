"""Helpers that prevent name collisions between input columns and an operator's intermediate columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nest_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``temp_columns`` at the top level."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_columns.items())
    )


def unnest_columns(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_columns``, replacing input columns of the same name."""
    retained_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    input_columns = (F.col("row").getField(name).alias(name) for name in retained_names)
    return rows.select(
        *input_columns, *(column.alias(name) for name, column in result_columns.items())
    )
