"""Publishing and writing results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def publish_view(df: DataFrame, name: str, columns: list[str] | None = None) -> DataFrame:
    """Register ``df`` as temporary view ``name``, optionally renaming columns
    positionally, and return the published frame."""
    out = df.toDF(*columns) if columns else df
    out.createOrReplaceTempView(name)
    return out


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables: ``spark.checkpoint.dir``,
    else the session's warehouse folder.

    Jobs that cut lineage or stage tables write below it, so the files survive
    the loss of any executor.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        # Without a checkpoint folder, written tables go where the session
        # keeps its managed tables.
        folder = spark.conf.get("spark.sql.warehouse.dir")
    return folder.rstrip("/")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in a new folder below the shared
    folder and return the table read back.

    Later passes over the result read the written rows instead of
    recomputing the plan behind them, and the rows survive the loss of any
    executor.
    """
    spark = df.sparkSession
    folder = new_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def publish_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and publish the written table as ``name``."""
    return publish_view(materialize(df, name.replace("_", "-")), name)


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder for ``purpose`` below the shared folder."""
    import uuid

    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
