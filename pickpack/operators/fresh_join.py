"""Inner joins that Spark can split at run time when one key is hot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fresh_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Inner join on ``left_key == right_key`` that shuffles both sides for this join.

    Adaptive execution splits a hot key only where both sides come straight
    from a shuffle. A side that was grouped or joined on the key before would
    keep its partitioning; the hash of the key as a second condition, true
    whenever the first is, rules that out.
    """
    return left.join(right, (left[left_key] == right[right_key])
                     & (F.hash(left[left_key]) == F.hash(right[right_key])), "inner")
