"""Business constants shared by the reports.

The values below must match the source system's enumeration codes and the
service levels the reports were defined with.
"""

# Zone whose wall clock the order-management system stores its timestamps in.
SOURCE_TZ = "Australia/Melbourne"

# Fulfilment type code of click-and-collect; every other non-NULL type is delivery.
PICKUP_TYPE = "INSTORE_PICKUP"

# Consignment status codes.
CANCELLED = "CANCELLED"
PICKED = "PICKED"
# Statuses of consignments the store has not started working on.
NOT_STARTED_STATUSES = ("SENT_TO_WAREHOUSE", "WAVED")
# Statuses of consignments that are finished from the store's point of view.
CLOSED_STATUSES = (
    "PACKED",
    "SHIPPED",
    "READY_FOR_PICKUP",
    "PICKUP_COMPLETE",
    "RETURNED_TO_FLOOR",
    "PARTIALLY_PICKED_UP",
)

# Reject reason that zeroes a consignment's counts and units.
CUSTOMER_CANCEL_REASON = "CANCELLED_BY_CUSTOMER"

# Parcel scans: handed to the carrier, a failed try, at the customer, back at
# the sender, and fetched from the store.
DISPATCHED = "DISPATCHED"
ATTEMPTED = "ATTEMPTED"
DELIVERED = "DELIVERED"
RETURNED = "RETURNED"
COLLECTED = "COLLECTED"

# Default reporting floors.
DEFAULT_SINCE = "2023-01-01 00:00:00"
DISPATCH_SINCE = "2023-06-01"
OPEN_ORDER_MIN_YEAR = 2023

# Service levels.
PICKUP_MIN_WINDOW_MINUTES = 100
PACK_SLA_DAYS = (1, 2)
DISPATCH_CUTOFF_HOUR = 12
DISPATCH_DUE_HOUR = 15
PICKING_LOOKBACK_DAYS = 10

# Prices include 10% GST, so the tax share of a gross amount is 1/11 of it.
TAX_DIVISOR = 11

# Default reporting instant of the job entry points: the moment the
# order-management extract was taken. Reports that read the clock take an
# explicit as_of; pass one for live runs.
EXTRACT_AS_OF = "2024-06-17 00:00:00"

# First day of the extract's last two weeks, which forecasts are compared with.
FORECAST_AS_OF = "2024-06-03"
