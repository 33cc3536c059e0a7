"""Store-fulfilment analytics on Spark.

Reports over versioned order-management extracts (orders, order lines,
consignments and their lines) and reporting dimensions (stores, enumerations,
fiscal calendar, locations): click-and-collect and home-delivery service
levels, dispatch deadlines, pick success and net sales, open-order ageing,
delivery-mode mix and split rates, by store and fiscal week.

Every report is a function from DataFrames to a lazy DataFrame built only from
built-in Spark expressions, so Catalyst can push filters into the Parquet scan,
prune columns, and plan joins and aggregations for the data's real size.
"""

from pickpack.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
