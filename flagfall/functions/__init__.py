"""Column expressions for timestamps, hour keys, file names and amounts. All run in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return a ``Column`` for a column or column name, as accepted by Spark's own functions."""
    return F.col(value) if isinstance(value, str) else value
