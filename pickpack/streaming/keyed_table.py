"""A table with one entry per key that micro-batches change in place.

Rows lie in buckets by the hash of their key. A batch writes the buckets it
touches anew, beside the old ones, and then one small commit that names them,
so readers see either all of a batch or nothing of it. A repeated batch
replaces what its first run left behind.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

COMMITS = "bucket int, batch_id int"


class KeyedTable:
    """The table below ``folder``, whose rows have ``schema`` and belong to the value of ``key``."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, key: str, buckets: int = 64):
        self.spark, self.folder, self.schema, self.key, self.buckets = spark, folder.rstrip("/"), schema, key, buckets

    def _bucket(self):
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _versions(self, before: int | None = None) -> dict[int, int]:
        """The newest committed batch of each bucket, at most one entry per bucket."""
        try:
            commits = self.spark.read.schema(COMMITS).parquet(f"{self.folder}/commits")
        except AnalysisException:
            # Nothing has been committed yet.
            return {}
        if before is not None:
            commits = commits.where(F.col("batch_id") < before)
        return {r[0]: r[1] for r in commits.groupBy("bucket").agg(F.max("batch_id")).collect()}

    def _rows(self, versions: dict[int, int]) -> DataFrame:
        paths = [f"{self.folder}/rows/batch-{batch}" for batch in sorted(set(versions.values()))]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        stored = StructType([*self.schema.fields, StructField("_batch", IntegerType()), StructField("_bucket", IntegerType())])
        current = F.create_map(*[F.lit(x) for pair in versions.items() for x in pair])
        return (self.spark.read.schema(stored).parquet(*paths)
                .where(F.col("_batch") == F.element_at(current, F.col("_bucket"))).select(*self.schema.names))

    def read(self, before: int | None = None) -> DataFrame:
        """All rows as of the last committed batch, or of the last one before batch ``before``."""
        return self._rows(self._versions(before))

    def replace(self, batch_id: int, keys: DataFrame, rows: DataFrame) -> None:
        """Let ``rows`` take the place of all rows of ``keys``; keys without new rows leave the table."""
        versions = self._versions(before=batch_id)
        touched = [r[0] for r in keys.select(self._bucket()).distinct().collect()]
        old = self._rows({b: v for b, v in versions.items() if b in touched})
        replaced = keys.select(F.col(self.key).alias("_key")).distinct()
        new = old.join(replaced, F.col(self.key).eqNullSafe(F.col("_key")), "left_anti") \
            .unionByName(rows.select(*self.schema.names))
        (new.withColumns({"_batch": F.lit(batch_id).cast("int"), "_bucket": self._bucket()})
         .write.mode("overwrite").parquet(f"{self.folder}/rows/batch-{batch_id}"))
        self.spark.createDataFrame([(b,) for b in touched], "bucket int").coalesce(1) \
            .write.mode("overwrite").parquet(f"{self.folder}/commits/batch_id={batch_id}")
