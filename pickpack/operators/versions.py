"""Version handling of replicated tables.

A versioned row is live when ``is_current`` is true and ``is_deleted`` is
false; a NULL flag is not live. Both tests reach the Parquet scan as pushed
filters.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FLAGS = ("is_current", "is_deleted")


def is_live(prefix: str = "") -> Column:
    return (F.col(prefix + "is_current") == F.lit(True)) & (F.col(prefix + "is_deleted") == F.lit(False))


def live(df: DataFrame) -> DataFrame:
    """Live rows with the flags dropped. Replicated repeats are kept, because
    the reports count every joined row."""
    return df.where(is_live()).drop(*FLAGS)


def snapshot(df: DataFrame) -> DataFrame:
    """Distinct live rows: the current state of a versioned table."""
    return live(df).distinct()
