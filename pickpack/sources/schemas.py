"""Declared schemas of the input tables.

Inputs are read with these schemas and never inferred. Versioned tables carry
``is_current`` and ``is_deleted``; their ``pk`` repeats across versions.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
TS = TimestampNTZType()

VERSION_FLAGS = [
    StructField("is_current", BooleanType()),
    StructField("is_deleted", BooleanType()),
]


def _struct(cols, versioned=False):
    fields = [StructField(name, dtype) for name, dtype in cols]
    return StructType(fields + (VERSION_FLAGS if versioned else []))


SALES_ORDERS = _struct(
    [
        ("pk", LongType()),
        ("code", StringType()),
        ("created_ts", TS),
        ("fraudulent", IntegerType()),
        ("original_version_pk", LongType()),
        ("delivery_mode_pk", LongType()),
        ("subtotal", MONEY),
        ("total_discounts", MONEY),
        ("is_member", IntegerType()),
    ],
    versioned=True,
)

ORDER_LINES = _struct(
    [
        ("pk", LongType()),
        ("order_pk", LongType()),
        ("entry_number", IntegerType()),
        ("product_pk", LongType()),
        ("quantity", LongType()),
        ("total_price", MONEY),
    ],
    versioned=True,
)

CONSIGNMENTS = _struct(
    [
        ("pk", LongType()),
        ("code", StringType()),
        ("order_pk", LongType()),
        ("warehouse_pk", LongType()),
        ("status_pk", LongType()),
        ("type_pk", LongType()),
        ("reject_reason_pk", LongType()),
        ("shipping_address_pk", LongType()),
        ("carrier", StringType()),
        ("delivery_cost", MONEY),
        ("sent_ts", TS),
        ("picked_ts", TS),
        ("packed_ts", TS),
        ("ready_ts", TS),
        ("promise_ts", TS),
        ("cancelled_ts", TS),
    ],
    versioned=True,
)

CONSIGNMENT_LINES = _struct(
    [
        ("pk", LongType()),
        ("consignment_pk", LongType()),
        ("order_line_pk", LongType()),
        ("quantity", LongType()),
        ("shipped_quantity", LongType()),
    ],
    versioned=True,
)

ADDRESSES = _struct(
    [
        ("pk", LongType()),
        ("line1", StringType()),
        ("town", StringType()),
        ("district", StringType()),
        ("postcode", StringType()),
    ],
    versioned=True,
)

PRODUCTS = _struct(
    [
        ("pk", LongType()),
        ("code", StringType()),
        ("catalog_version", LongType()),
        ("name", StringType()),
    ]
)

STORES = _struct(
    [
        ("pk", LongType()),
        ("store_no", StringType()),
        ("name", StringType()),
        ("address_pk", LongType()),
    ],
    versioned=True,
)

STORE_WAREHOUSES = _struct(
    [("store_pk", LongType()), ("warehouse_pk", LongType())], versioned=True
)

ENUM_VALUES = _struct(
    [("pk", LongType()), ("enum_type", StringType()), ("code", StringType())],
    versioned=True,
)

DELIVERY_MODES = _struct([("pk", LongType()), ("code", StringType())])

FISCAL_CALENDAR = _struct(
    [
        ("date", DateType()),
        ("accounting_year", IntegerType()),
        ("accounting_month_number", IntegerType()),
        ("financial_week_in_period", IntegerType()),
        ("financial_year", IntegerType()),
        ("financial_week_in_year", IntegerType()),
        ("public_holiday_states", ArrayType(StringType())),
    ]
)

LOCATIONS = _struct(
    [
        ("location_code", StringType()),
        ("location_name", StringType()),
        ("state_name", StringType()),
        ("state_code", StringType()),
        ("timezone", StringType()),
    ]
)

PARCEL_EVENTS = _struct(
    [
        ("pk", LongType()),
        ("consignment_pk", LongType()),
        ("event_code", StringType()),
        ("event_ts", TS),
    ]
)

SCHEMAS = {
    "sales_orders": SALES_ORDERS,
    "order_lines": ORDER_LINES,
    "consignments": CONSIGNMENTS,
    "consignment_lines": CONSIGNMENT_LINES,
    "addresses": ADDRESSES,
    "products": PRODUCTS,
    "stores": STORES,
    "store_warehouses": STORE_WAREHOUSES,
    "enum_values": ENUM_VALUES,
    "delivery_modes": DELIVERY_MODES,
    "fiscal_calendar": FISCAL_CALENDAR,
    "locations": LOCATIONS,
    "parcel_events": PARCEL_EVENTS,
}

# The order-management extract; carriers and stores scan parcels on their own.
EXTRACT_TABLES = tuple(name for name in SCHEMAS if name != "parcel_events")

VERSIONED = (
    "sales_orders",
    "order_lines",
    "consignments",
    "consignment_lines",
    "addresses",
    "stores",
    "store_warehouses",
    "enum_values",
)

# Dimensions whose size is set by the business (stores, calendar days,
# enumeration codes), not by order volume; with their row bounds.
DIMENSION_ROW_BOUNDS = {
    "stores": 100_000,
    "store_warehouses": 100_000,
    "enum_values": 10_000,
    "delivery_modes": 10_000,
    "fiscal_calendar": 100_000,
    "locations": 100_000,
    "products": 2_000_000,
}
