"""Streaming reads of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pickpack.sources.schemas import SCHEMAS


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` as a stream of row versions, with
    its declared schema.

    ``<root>/<name>.parquet`` may be a single file or a folder that fills
    with files, in any store that Spark can read.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Spark streams a plain path only if it is a folder, but a pattern also if it matches a file.
    return reader.parquet(f"{root.rstrip('/')}/{name}.parque[t]")
