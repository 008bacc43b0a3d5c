"""Carrying whole rows through joins, whatever their columns are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(table: DataFrame, **others: Column) -> DataFrame:
    """Each row of ``table`` as one struct ``row`` beside the ``others``; ``select("row.*")`` unpacks it.

    Names of the table's own columns can then not clash with those that a job needs while it works.
    """
    return table.select(F.struct("*").alias("row"), *[column.alias(name) for name, column in others.items()])
