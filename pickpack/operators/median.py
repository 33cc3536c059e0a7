"""Exact medians of groups of any size."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, keys: list[str], value: str, name: str, width: int) -> DataFrame:
    """The median of ``value`` (a long) per group, as a double; NULLs are left out.

    The median of an even number of values is the mean of the middle two. Equal
    values are counted before the shuffle. Counts per range of ``width`` then
    tell which range holds the middle, and only its values are sorted, so no
    task holds a whole group. NULL keys form a group; groups without values
    have no row.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_n")) \
        .withColumn("_range", F.floor(F.col(value) / width))
    ranges = (counts.groupBy(*[F.col(k).alias("_r_" + k) for k in keys], F.col("_range").alias("_r"))
              .agg(F.sum("_n").alias("_r_n")))
    r_group = Window.partitionBy(*["_r_" + k for k in keys])
    ranges = (ranges.withColumn("_total", F.sum("_r_n").over(r_group))
              .withColumn("_before", F.sum("_r_n").over(r_group.orderBy("_r")) - F.col("_r_n"))
              .withColumn("_low", F.floor((F.col("_total") + 1) / 2))
              .withColumn("_high", F.floor(F.col("_total") / 2) + 1)
              .where((F.col("_before") < F.col("_high")) & (F.col("_before") + F.col("_r_n") >= F.col("_low"))))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col("_r_" + k)) for k in keys])
    middle = counts.join(ranges, same & (F.col("_range") == F.col("_r")))
    seen = F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_range").orderBy(value))
    middle = (middle.withColumn("_seen", seen)
              .where((F.col("_seen") >= F.col("_low")) & (F.col("_seen") - F.col("_n") < F.col("_high"))))
    return middle.groupBy(*keys).agg(((F.min(value) + F.max(value)) / 2).alias(name))
