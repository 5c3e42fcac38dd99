"""Sum aggregates. Monetary amounts are always decimals, so sums do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField

from footfall.schemas import TOTAL


def coalesce_zero(value: Column | str) -> Column:
    """Return ``value``, or 0 if it is null."""
    return F.coalesce(value, F.lit(0))


def total(amount: Column | str, data_type: DataType = TOTAL) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce_zero(F.sum(amount)).cast(data_type)


def sum_or_zero(field: StructField) -> Column:
    """Aggregate a column with :func:`total`, preserving its name and data type."""
    return total(field.name, field.dataType).alias(field.name)


def sum_columns(*column_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in column_names]
