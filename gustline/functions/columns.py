"""Small helpers for working with columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def prevent_pushdown(expr: Column) -> Column:
    """Wrap an expensive `withColumn` expression so downstream filters do not recompute it.

    Predicate pushdown through a projection inlines the projected expression into the filter once per
    reference. Spark cannot push such a filter through a generator.
    """
    return F.explode_outer(F.array(expr))
