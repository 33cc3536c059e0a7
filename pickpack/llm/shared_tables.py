"""Tables written between two steps of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pickpack.sources.sinks import new_folder


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder below the cluster's shared folder and read it back.

    Later steps read the written rows instead of running the plan again, and
    the rows survive the loss of any executor.
    """
    folder = new_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
