"""Loading the input tables into one bundle.

Tables are read lazily with their declared schema; nothing is scanned until a
report runs, and Catalyst prunes each scan to the columns and rows the report
needs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from pickpack.sources.schemas import DIMENSION_ROW_BOUNDS, SCHEMAS


class SchemaMismatch(ValueError):
    """An input file's schema differs from the declared one."""


def _type_names(schema):
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(spark: SparkSession, path: str, name: str) -> None:
    """Fail unless the file's own schema (from the Parquet footer, no scan)
    lists the declared columns with the declared types, in order."""
    declared = SCHEMAS[name]
    found = spark.read.parquet(path).schema
    if _type_names(found) != _type_names(declared):
        raise SchemaMismatch(
            f"{name} at {path}: expected {_type_names(declared)}, found {_type_names(found)}"
        )


class Tables:
    """The input DataFrames of one snapshot, plus size-checked broadcast.

    Build from a folder with :func:`load_tables`, or directly from DataFrames
    (for example in tests) with ``Tables(spark, {"sales_orders": df, ...})``.
    """

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame] | None = None,
                 loader=None):
        self.spark = spark
        self._frames = dict(frames or {})
        self._loader = loader
        self._bounded: dict[str, bool] = {}
        self.memo: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._loader is None:
                raise KeyError(f"table {name} was not supplied")
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy of this bundle with some tables replaced."""
        out = Tables(self.spark, {**self._frames, **frames}, self._loader)
        return out

    def proven(self, key: str) -> bool:
        """Whether the row bound of ``key`` has been checked in this bundle."""
        return key in self._bounded

    def prove(self, entries: list[tuple[str, DataFrame, int]]) -> None:
        """Check the row bounds of several frames in one Spark job.

        Each frame contributes at most ``bound + 1`` rows, so the job reads
        little more than the bounds allow and returns one count per key.
        """
        todo = [(k, df, b) for k, df, b in entries if k not in self._bounded]
        if not todo:
            return
        parts = [df.limit(b + 1).select(F.lit(k).alias("key")) for k, df, b in todo]
        counts = {r["key"]: r["count"]
                  for r in reduce(DataFrame.unionByName, parts).groupBy("key").count().collect()}
        for k, _, b in todo:
            self._bounded[k] = counts.get(k, 0) <= b

    def is_small(self, key: str, df: DataFrame, max_rows: int) -> bool:
        """Whether ``df`` provably holds at most ``max_rows`` rows (checked
        once per bundle and key, reading at most ``max_rows + 1`` rows)."""
        self.prove([(key, df, max_rows)])
        return self._bounded[key]

    def small(self, key: str, df: DataFrame, max_rows: int | None = None) -> DataFrame:
        """Mark ``df`` for broadcast when it provably holds at most ``max_rows`` rows.

        The bound is checked once per bundle and key with a ``limit`` probe that
        stops reading after ``max_rows + 1`` rows. Beyond the bound the frame is
        returned unmarked, and Spark plans a shuffle join instead.
        """
        bound = max_rows if max_rows is not None else DIMENSION_ROW_BOUNDS.get(key, 100_000)
        if key not in self._bounded:
            self._bounded[key] = df.limit(bound + 1).count() <= bound
        return F.broadcast(df) if self._bounded[key] else df


def load_tables(spark: SparkSession, root: str, check: bool = True,
                layout: str = "{root}/{name}.parquet") -> Tables:
    """Bundle the input tables stored under ``root``.

    ``layout`` gives each table's location; by default one Parquet file or
    folder per table named ``<table>.parquet``. With ``check``, the first
    table read checks the schemas of all tables at once, in parallel; a
    table that cannot be read fails only when a report uses it.
    """
    root = root.rstrip("/")
    checked: dict[str, Exception | None] = {}

    def path_of(name):
        return layout.format(root=root, name=name)

    def check_one(name):
        try:
            check_schema(spark, path_of(name), name)
            return None
        except (SchemaMismatch, AnalysisException) as err:
            return err

    def loader(name):
        if check and not checked:
            names = list(SCHEMAS)
            with ThreadPoolExecutor(max_workers=len(names)) as pool:
                checked.update(zip(names, pool.map(check_one, names)))
        if check and checked.get(name) is not None:
            raise checked[name]
        return spark.read.schema(SCHEMAS[name]).parquet(path_of(name))

    return Tables(spark, loader=loader)
