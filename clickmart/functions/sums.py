"""Aggregate functions for pre-aggregated rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def sum_if(condition: Column, col_name: str) -> Column:
    """Sum a column, treating rows that do not match the condition as 0 (weighted ``count_if``)."""
    return F.sum(when(condition, col(col_name)).otherwise(0))
