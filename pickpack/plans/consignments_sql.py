"""Reference SQL for the consignment-level building blocks."""

from pickpack import config

AS_OF = f"TIMESTAMP '{config.EXTRACT_AS_OF}'"
NOT_STARTED = "('SENT_TO_WAREHOUSE', 'WAVED')"
CLOSED = ("('PACKED', 'SHIPPED', 'READY_FOR_PICKUP', 'PICKUP_COMPLETE', 'RETURNED_TO_FLOOR', "
          "'PARTIALLY_PICKED_UP')")
CALENDAR_CTE = """cal AS (
    SELECT date, printf('FY%dP%02dW%d', accounting_year, accounting_month_number, financial_week_in_period) AS fy_pw,
           financial_year, financial_week_in_year
    FROM fiscal_calendar
)"""


def live(alias: str) -> str:
    """Condition that a row of a versioned table counts."""
    return f"({alias}.is_current AND NOT {alias}.is_deleted)"


_LIVE_ENUMS = f"e AS (SELECT pk, code FROM enum_values ev WHERE {live('ev')})"

CURRENT_ORDERS_SQL = f"""
SELECT DISTINCT pk, code, created_ts, fraudulent, original_version_pk, delivery_mode_pk,
       subtotal, total_discounts, is_member
FROM sales_orders so WHERE {live('so')}
"""

CURRENT_CONSIGNMENTS_SQL = f"""
SELECT DISTINCT pk, code, order_pk, warehouse_pk, status_pk, type_pk, reject_reason_pk,
       shipping_address_pk, carrier, delivery_cost, sent_ts, picked_ts, packed_ts, ready_ts,
       promise_ts, cancelled_ts
FROM consignments c WHERE {live('c')}
"""

ELIGIBLE_ORDERS_SQL = f"""
SELECT DISTINCT pk, code, created_ts, delivery_mode_pk, is_member
FROM sales_orders so
WHERE {live('so')} AND so.fraudulent <> 1 AND so.original_version_pk IS NULL
"""

CONSIGNMENT_STORE_SQL = f"""
SELECT DISTINCT c.pk AS consignment_pk, c.code AS con_no, s.pk AS store_pk, s.store_no,
       s.name AS store_name
FROM consignments c
LEFT JOIN store_warehouses sw ON sw.warehouse_pk = c.warehouse_pk
LEFT JOIN stores s ON s.pk = sw.store_pk
WHERE {live('c')} AND {live('sw')} AND {live('s')}
"""

CONSIGNMENT_CODES_SQL = f"""
WITH {_LIVE_ENUMS},
c AS (SELECT DISTINCT pk, code, status_pk, type_pk, reject_reason_pk
      FROM consignments c WHERE {live('c')})
SELECT c.pk AS consignment_pk, c.code AS con_no, st.code AS status, ty.code AS ofc_type,
       rr.code AS reject_reason
FROM c
LEFT JOIN e st ON st.pk = c.status_pk
LEFT JOIN e ty ON ty.pk = c.type_pk
LEFT JOIN e rr ON rr.pk = c.reject_reason_pk
"""

FISCAL_WEEK_LABELS_SQL = f"""
WITH {CALENDAR_CTE}
SELECT date, fy_pw, financial_year, financial_week_in_year FROM cal
"""

CONSIGNMENT_COMPLETION_SQL = f"""
WITH c AS (SELECT DISTINCT pk, code, sent_ts, picked_ts, packed_ts, ready_ts, promise_ts,
                  cancelled_ts
           FROM consignments c WHERE {live('c')})
SELECT pk AS consignment_pk, code AS con_no,
       coalesce(cancelled_ts, packed_ts, picked_ts) AS completed_ts,
       coalesce(cancelled_ts, packed_ts) AS closed_ts,
       coalesce(packed_ts, picked_ts) AS handled_ts
FROM c
"""

CONSIGNMENT_STATUS_CLASS_SQL = f"""
WITH {_LIVE_ENUMS},
c AS (SELECT DISTINCT c.pk, c.code, st.code AS status, ty.code AS ofc_type, c.cancelled_ts
      FROM consignments c
      LEFT JOIN e st ON st.pk = c.status_pk
      LEFT JOIN e ty ON ty.pk = c.type_pk
      WHERE {live('c')})
SELECT pk AS consignment_pk, code AS con_no, status,
       coalesce(status NOT IN {NOT_STARTED}, false) AS is_started,
       coalesce(cancelled_ts IS NULL AND status NOT IN {CLOSED}, false) AS is_open,
       coalesce(ofc_type = 'INSTORE_PICKUP', false) AS is_pickup,
       coalesce(ofc_type <> 'INSTORE_PICKUP', false) AS is_delivery
FROM c
"""

WEEK_RECENCY_RANK_SQL = f"""
WITH {CALENDAR_CTE},
l AS (SELECT DISTINCT cal.fy_pw
      FROM consignments c LEFT JOIN cal ON cal.date = CAST(c.packed_ts AS DATE)
      WHERE {live('c')})
SELECT fy_pw, CAST(dense_rank() OVER (ORDER BY fy_pw DESC NULLS FIRST) AS INTEGER) AS fyp_rank
FROM l
"""

PICKUP_PROMISE_OUTCOMES_SQL = f"""
WITH {_LIVE_ENUMS},
p AS (SELECT DISTINCT c.pk, c.code, c.sent_ts, c.ready_ts, c.promise_ts
      FROM consignments c LEFT JOIN e ty ON ty.pk = c.type_pk
      WHERE {live('c')} AND ty.code = 'INSTORE_PICKUP')
SELECT pk AS consignment_pk, code AS con_no,
       date_diff('minute', sent_ts, promise_ts) AS window_minutes,
       CASE WHEN ready_ts IS NOT NULL THEN 1 WHEN {AS_OF} > promise_ts THEN 1 ELSE 0 END AS decided,
       CASE WHEN ready_ts <= promise_ts THEN 1 ELSE 0 END AS met
FROM p
"""
