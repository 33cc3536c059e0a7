"""Pairs each job with its reference SQL by name: ``<name>_job`` in
:mod:`pickpack.jobs` and ``<NAME>_SQL`` in a ``*_sql`` module."""

from pickpack import jobs
from pickpack.plans import consignments_sql, parcels_sql, quality_sql

PAIRS = sorted((name[:-4].lower(), getattr(jobs, name[:-4].lower() + "_job"), sql)
               for module in (consignments_sql, parcels_sql, quality_sql)
               for name, sql in vars(module).items() if name.endswith("_SQL"))
