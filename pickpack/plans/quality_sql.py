"""Reference SQL for the data-quality checks."""

from pickpack.plans.consignments_sql import live

CONSIGNMENTS_WITHOUT_STORE_SQL = f"""
WITH c AS (SELECT DISTINCT pk, code, warehouse_pk FROM consignments c WHERE {live('c')}),
path AS (SELECT sw.warehouse_pk, s.store_no
         FROM store_warehouses sw JOIN stores s ON s.pk = sw.store_pk
         WHERE {live('sw')} AND {live('s')})
SELECT c.pk AS consignment_pk, c.code AS con_no, c.warehouse_pk, NULL::VARCHAR AS store_no,
       'no_store' AS reason
FROM c WHERE NOT EXISTS (SELECT 1 FROM path WHERE path.warehouse_pk = c.warehouse_pk)
UNION
SELECT c.pk, c.code, c.warehouse_pk, path.store_no, 'no_location'
FROM c JOIN path ON path.warehouse_pk = c.warehouse_pk
WHERE NOT EXISTS (SELECT 1 FROM locations loc WHERE loc.location_code = path.store_no)
"""

ORPHAN_CONSIGNMENT_LINES_SQL = f"""
WITH cl AS (SELECT DISTINCT pk, consignment_pk, order_line_pk FROM consignment_lines cl
            WHERE {live('cl')}),
c AS (SELECT pk, order_pk FROM consignments c WHERE {live('c')}),
ol AS (SELECT pk, order_pk FROM order_lines ol WHERE {live('ol')})
SELECT pk, consignment_pk, order_line_pk, 'no_consignment' AS problem FROM cl
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.pk = cl.consignment_pk)
UNION ALL
SELECT pk, consignment_pk, order_line_pk, 'no_order_line' FROM cl
WHERE NOT EXISTS (SELECT 1 FROM ol WHERE ol.pk = cl.order_line_pk)
UNION ALL
SELECT pk, consignment_pk, order_line_pk, 'other_order' FROM cl
WHERE EXISTS (SELECT 1 FROM c WHERE c.pk = cl.consignment_pk)
  AND EXISTS (SELECT 1 FROM ol WHERE ol.pk = cl.order_line_pk)
  AND NOT EXISTS (SELECT 1 FROM c JOIN ol ON c.order_pk = ol.order_pk
                  WHERE c.pk = cl.consignment_pk AND ol.pk = cl.order_line_pk)
"""


def _duplicates(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, pk, count(*) AS live_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {table} d
                              WHERE {live('d')} AND d.pk = t.pk)) AS distinct_rows
FROM {table} t WHERE {live('t')}
GROUP BY pk HAVING count(*) >= 2"""


DUPLICATE_CURRENT_VERSIONS_SQL = "\nUNION ALL\n".join(
    _duplicates(t) for t in ("sales_orders", "order_lines", "consignments", "consignment_lines",
                             "addresses", "stores", "enum_values"))

MILESTONE_ORDER_VIOLATIONS_SQL = f"""
WITH c AS (SELECT * FROM consignments c WHERE {live('c')})
SELECT DISTINCT pk AS consignment_pk, code AS con_no, 'picked_before_sent' AS rule FROM c WHERE picked_ts < sent_ts
UNION SELECT DISTINCT pk, code, 'packed_before_picked' FROM c WHERE packed_ts < picked_ts
UNION SELECT DISTINCT pk, code, 'packed_before_sent' FROM c WHERE packed_ts < sent_ts
UNION SELECT DISTINCT pk, code, 'ready_before_packed' FROM c WHERE ready_ts < packed_ts
UNION SELECT DISTINCT pk, code, 'cancelled_before_sent' FROM c WHERE cancelled_ts < sent_ts
"""

_ALL_TABLES = [("sales_orders", "pk", True), ("order_lines", "pk", True),
               ("consignments", "pk", True), ("consignment_lines", "pk", True),
               ("addresses", "pk", True), ("products", "pk", False), ("stores", "pk", True),
               ("store_warehouses", "store_pk", True), ("enum_values", "pk", True),
               ("delivery_modes", "pk", False), ("fiscal_calendar", "date", False),
               ("locations", "location_code", False)]


def _validate_parts():
    for table, key, versioned in _ALL_TABLES:
        yield f"SELECT '{table}' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE {key} IS NULL) AS bad_rows FROM {table}"
        yield (f"SELECT '{table}', 'repeated_row', (SELECT count(*) FROM {table}) - "
               f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))")
        if versioned:
            yield (f"SELECT '{table}', 'null_flag', count(*) FILTER (WHERE is_current IS NULL "
                   f"OR is_deleted IS NULL) FROM {table}")
    yield f"""SELECT 'consignments', 'dangling_order', count(*) FROM consignments c
WHERE {live('c')} AND NOT EXISTS (SELECT 1 FROM sales_orders o WHERE {live('o')} AND o.pk = c.order_pk)"""
    yield f"""SELECT 'consignments', 'unknown_status', count(*) FROM consignments c
WHERE {live('c')} AND c.status_pk IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM enum_values e WHERE {live('e')} AND e.pk = c.status_pk)"""
    yield f"""SELECT 'consignments', 'milestone_before_send', count(*) FROM consignments c
WHERE {live('c')} AND (c.picked_ts < c.sent_ts OR c.packed_ts < c.sent_ts)"""


VALIDATE_INPUTS_SQL = ("SELECT table_name, rule, CAST(bad_rows AS BIGINT) AS bad_rows FROM (\n"
                       + "\nUNION ALL\n".join(_validate_parts()) + "\n)")
