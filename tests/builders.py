"""Small hand-built input tables for unit tests.

All names, codes and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from pickpack.sources.schemas import SCHEMAS
from pickpack.sources.tables import Tables

# Enumeration keys used by the builders.
STATUS = {"SENT_TO_WAREHOUSE": 1, "WAVED": 2, "PICKED": 3, "CANCELLED": 4, "PACKED": 5,
          "SHIPPED": 6, "READY_FOR_PICKUP": 7, "PICKUP_COMPLETE": 8}
TYPE = {"INSTORE_PICKUP": 20, "HOME_DELIVERY": 21}
REJECT = {"CANCELLED_BY_CUSTOMER": 30, "OUT_OF_STOCK": 31}


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


def _enum_rows():
    rows = [(pk, "ConsignmentStatus", code, True, False) for code, pk in STATUS.items()]
    rows += [(pk, "OfcOrderDeliveryType", code, True, False) for code, pk in TYPE.items()]
    rows += [(pk, "RejectReason", code, True, False) for code, pk in REJECT.items()]
    return rows


def calendar_rows(start="2023-12-25", days=60):
    """A 4-4-5 style calendar: weeks from ``start`` (a Monday), fiscal year
    2024, period = week // 4 + 7, week in period = week % 4 + 1."""
    first = dt.date.fromisoformat(start)
    out = []
    for i in range(days):
        d = first + dt.timedelta(days=i)
        week = i // 7
        out.append((d, 2024, 7 + week // 4, week % 4 + 1, 2024, 27 + week, []))
    return out


def order(pk, code=None, created="2024-01-02 10:00:00", fraud=0, original=None, mode=1,
          subtotal=None, discounts=None, member=0, current=True, deleted=False):
    from decimal import Decimal
    sub = None if subtotal is None else Decimal(str(subtotal))
    disc = None if discounts is None else Decimal(str(discounts))
    return (pk, code or f"O{pk}", ts(created), fraud, original, mode, sub, disc, member, current,
            deleted)


def consignment(pk, order_pk, code=None, warehouse=100, status="PACKED", ctype="HOME_DELIVERY",
                reject=None, address=500, carrier=None, cost=None, sent="2024-01-02 10:00:00",
                picked=None, packed=None, ready=None, promise=None, cancelled=None,
                current=True, deleted=False):
    from decimal import Decimal
    return (pk, code or f"C{pk}", order_pk, warehouse, STATUS.get(status) if status else None,
            TYPE.get(ctype) if ctype else None, REJECT.get(reject) if reject else None, address,
            carrier, None if cost is None else Decimal(str(cost)), ts(sent), ts(picked), ts(packed),
            ts(ready), ts(promise), ts(cancelled), current, deleted)


def line(pk, order_pk, product=1, qty=1, total=10, current=True, deleted=False):
    from decimal import Decimal
    return (pk, order_pk, 1, product, qty, None if total is None else Decimal(str(total)),
            current, deleted)


def con_line(pk, consignment_pk, order_line_pk, qty=1, shipped=1, current=True, deleted=False):
    return (pk, consignment_pk, order_line_pk, qty, shipped, current, deleted)


def build(spark: SparkSession, sales_orders=(), order_lines=(), consignments=(),
          consignment_lines=(), addresses=None, stores=None, store_warehouses=None,
          locations=None, calendar=None, products=None, delivery_modes=None,
          enum_values=None, parcel_events=()) -> Tables:
    """A table bundle; dimensions default to one store (warehouse 100, store
    number '1001' in Melbourne) and a short calendar."""
    defaults = {
        "addresses": [(500, "1 Test St", "Testville", "VIC", "3000", True, False),
                      (900, "2 Store Rd", "Storetown", "VIC", "3001", True, False)],
        "stores": [(10, "1001", "Test Store", 900, True, False)],
        "store_warehouses": [(10, 100, True, False)],
        "locations": [("1001", "TEST STORE", "Victoria", "VIC", "Australia/Melbourne")],
        "fiscal_calendar": calendar_rows(),
        "products": [(1, " SKU1 ", 1, "Test product")],
        "delivery_modes": [(1, "standard"), (2, "express")],
        "enum_values": _enum_rows(),
    }
    given = {
        "sales_orders": list(sales_orders), "order_lines": list(order_lines),
        "consignments": list(consignments), "consignment_lines": list(consignment_lines),
        "addresses": addresses, "stores": stores, "store_warehouses": store_warehouses,
        "locations": locations, "fiscal_calendar": calendar, "products": products,
        "delivery_modes": delivery_modes, "enum_values": enum_values,
        "parcel_events": [(pk, con, code, ts(at)) for pk, (con, code, at) in enumerate(parcel_events)],
    }
    frames = {}
    for name, rows in given.items():
        rows = defaults[name] if rows is None else rows
        frames[name] = spark.createDataFrame(rows, SCHEMAS[name])
    return Tables(spark, frames)
