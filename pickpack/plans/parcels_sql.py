"""What the parcel, stock and backlog reports return, as DuckDB statements."""

from pickpack.plans.consignments_sql import AS_OF, CALENDAR_CTE, live

_PATH = f"""path AS (SELECT DISTINCT sw.warehouse_pk, s.store_no FROM store_warehouses sw JOIN stores s ON s.pk = sw.store_pk
         WHERE {live('sw')} AND {live('s')})"""
_PICKUP_TYPES = f"(SELECT pk FROM enum_values ev WHERE {live('ev')} AND code = 'INSTORE_PICKUP')"
_DELIVERED = """delivered AS (SELECT consignment_pk, min(event_ts) AS came FROM parcel_events
              WHERE event_code = 'DELIVERED' GROUP BY ALL HAVING min(event_ts) IS NOT NULL)"""


def _seconds(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) / 1e6"


CARRIER_TRANSIT_SLA_SQL = f"""
WITH off AS (SELECT consignment_pk, min(event_ts) AS sent FROM parcel_events WHERE event_code = 'DISPATCHED'
             GROUP BY ALL HAVING min(event_ts) IS NOT NULL),
there AS (SELECT off.consignment_pk, off.sent, min(d.event_ts) AS arrived FROM off
          LEFT JOIN parcel_events d ON d.consignment_pk = off.consignment_pk AND d.event_code = 'DELIVERED' AND d.event_ts >= off.sent
          GROUP BY ALL),
x AS (SELECT DISTINCT c.pk, upper(trim(c.carrier)) AS carrier_key, l.state_code AS dest_state, c.promise_ts, there.sent, there.arrived
      FROM consignments c JOIN there ON there.consignment_pk = c.pk
      LEFT JOIN (SELECT * FROM addresses ad WHERE {live('ad')}) a ON a.pk = c.shipping_address_pk
      LEFT JOIN locations l ON upper(trim(a.district)) IN (upper(trim(l.state_code)), upper(trim(l.state_name)))
      WHERE {live('c')})
SELECT carrier_key, dest_state, count(*) AS dispatched, count(arrived) AS delivered,
       avg({_seconds('sent', 'arrived')} / 86400) AS avg_days,
       count(*) FILTER (promise_ts IS NOT NULL AND (arrived IS NOT NULL OR promise_ts < {AS_OF})) AS due,
       count(*) FILTER (arrived <= promise_ts) AS on_time
FROM x GROUP BY ALL
"""

PICKUP_COLLECTION_LAG_SQL = f"""
WITH {_PATH}, {CALENDAR_CTE},
p AS (SELECT DISTINCT c.pk, c.ready_ts, path.store_no FROM consignments c JOIN path USING (warehouse_pk)
      WHERE {live('c')} AND c.ready_ts IS NOT NULL AND c.type_pk IN {_PICKUP_TYPES}),
x AS (SELECT p.*, (SELECT min(event_ts) FROM parcel_events e
                   WHERE e.consignment_pk = p.pk AND e.event_code = 'COLLECTED' AND e.event_ts >= p.ready_ts) AS got FROM p)
SELECT cal.fy_pw, store_no, count(*) AS pickups, count(got) AS collected, avg(h) AS avg_hours, median(h) AS median_hours, max(h) AS max_hours
FROM (SELECT *, {_seconds('ready_ts', 'got')} / 3600 AS h FROM x) x LEFT JOIN cal ON cal.date = CAST(ready_ts AS DATE)
GROUP BY ALL
"""

PERFECT_ORDER_RATE_SQL = f"""
WITH {CALENDAR_CTE}, {_DELIVERED},
c AS (SELECT c.pk, c.order_pk, c.promise_ts, c.cancelled_ts,
             CASE WHEN c.type_pk IN {_PICKUP_TYPES} THEN c.ready_ts ELSE d.came END AS handover
      FROM consignments c LEFT JOIN delivered d ON d.consignment_pk = c.pk WHERE {live('c')}),
o AS (SELECT DISTINCT pk, created_ts, delivery_mode_pk FROM sales_orders so
      WHERE {live('so')} AND fraudulent <> 1 AND original_version_pk IS NULL),
cl AS (SELECT DISTINCT * FROM consignment_lines k WHERE {live('k')}),
ol AS (SELECT DISTINCT * FROM order_lines k WHERE {live('k')}),
short AS (SELECT DISTINCT ol.order_pk FROM ol WHERE coalesce(quantity, 0) > coalesce((
            SELECT sum(coalesce(shipped_quantity, 0)) FROM cl WHERE cl.order_line_pk = ol.pk
            AND EXISTS (FROM c WHERE c.pk = cl.consignment_pk AND c.order_pk = ol.order_pk)), 0)),
late AS (SELECT DISTINCT order_pk FROM c WHERE cancelled_ts IS NOT NULL OR handover IS NULL OR handover > promise_ts),
judged AS (SELECT order_pk FROM c GROUP BY ALL HAVING count(*) = count(*) FILTER (promise_ts < {AS_OF})),
x AS (SELECT o.*, o.pk NOT IN (FROM late) AS ot, o.pk NOT IN (FROM short) AS fl FROM o WHERE o.pk IN (FROM judged))
SELECT cal.fy_pw, m.code AS delivery_mode, count(DISTINCT x.pk) AS orders, count(DISTINCT x.pk) FILTER (ot) AS on_time,
       count(DISTINCT x.pk) FILTER (fl) AS in_full, count(DISTINCT x.pk) FILTER (ot AND fl) AS perfect,
       count(DISTINCT x.pk) FILTER (ot AND fl) / count(DISTINCT x.pk) AS perfect_rate
FROM x LEFT JOIN cal ON cal.date = CAST(x.created_ts AS DATE) LEFT JOIN delivery_modes m ON m.pk = x.delivery_mode_pk
GROUP BY ALL
"""

REORDER_AFTER_LATE_DELIVERY_SQL = f"""
WITH {_DELIVERED},
c AS (SELECT DISTINCT c.pk, c.shipping_address_pk AS home, c.promise_ts, so.code, so.created_ts, d.came
      FROM consignments c JOIN sales_orders so ON so.pk = c.order_pk LEFT JOIN delivered d ON d.consignment_pk = c.pk
      WHERE {live('c')} AND {live('so')} AND c.shipping_address_pk IS NOT NULL),
f AS (SELECT c.* FROM c JOIN (SELECT home, min(came) AS came FROM c GROUP BY ALL) m ON m.home = c.home AND m.came = c.came),
h AS (SELECT home, came, max(CAST(came > promise_ts AS INT)) AS late, list(code) AS codes FROM f GROUP BY ALL
      HAVING count(promise_ts) > 0 AND came <= {AS_OF} - INTERVAL 90 DAY)
SELECT CAST(date_trunc('month', came) AS DATE) AS month, late, count(*) AS households, count(*) FILTER (again) AS reordered,
       count(*) FILTER (again) / count(*) AS reorder_rate
FROM (SELECT h.*, EXISTS (FROM c WHERE c.home = h.home AND c.created_ts > h.came AND c.created_ts <= h.came + INTERVAL 90 DAY
                          AND NOT list_contains(h.codes, c.code)) AS again FROM h)
GROUP BY ALL
"""

PRODUCT_SHORT_PICKS_SQL = f"""
WITH {_PATH},
c AS (SELECT pk, warehouse_pk FROM consignments c WHERE {live('c')} AND (reject_reason_pk IS NULL OR reject_reason_pk NOT IN
      (SELECT pk FROM enum_values ev WHERE {live('ev')} AND code = 'CANCELLED_BY_CUSTOMER'))),
ol AS (SELECT ol.pk, min(trim(p.code)) AS sku_no FROM order_lines ol LEFT JOIN products p ON p.pk = ol.product_pk WHERE {live('ol')} GROUP BY ALL),
x AS (SELECT cl.*, ol.sku_no, greatest(quantity - shipped_quantity, 0) AS short
      FROM (SELECT DISTINCT * FROM consignment_lines k WHERE {live('k')}) cl JOIN ol ON ol.pk = cl.order_line_pk
      WHERE quantity IS NOT NULL AND shipped_quantity IS NOT NULL AND consignment_pk IN (SELECT pk FROM c)),
s AS (SELECT x.sku_no, count(DISTINCT store_no) AS n FROM x JOIN c ON c.pk = x.consignment_pk JOIN path USING (warehouse_pk)
      WHERE short > 0 GROUP BY ALL)
SELECT x.sku_no, count(*) AS picks, CAST(sum(quantity) AS BIGINT) AS units_assigned, CAST(sum(shipped_quantity) AS BIGINT) AS units_shipped,
       CAST(sum(short) AS BIGINT) AS units_short, count(*) FILTER (short > 0) AS short_picks, coalesce(max(s.n), 0) AS short_stores,
       sum(short) / nullif(sum(quantity), 0) AS short_rate
FROM x LEFT JOIN s ON s.sku_no IS NOT DISTINCT FROM x.sku_no GROUP BY ALL
"""

SPLIT_PRODUCT_PAIRS_SQL = f"""
WITH i AS (SELECT DISTINCT c.order_pk, c.pk AS con, trim(p.code) AS sku
           FROM consignments c JOIN consignment_lines cl ON cl.consignment_pk = c.pk
           JOIN order_lines ol ON ol.pk = cl.order_line_pk AND ol.order_pk = c.order_pk JOIN products p ON p.pk = ol.product_pk
           JOIN sales_orders so ON so.pk = c.order_pk
           WHERE {live('c')} AND {live('cl')} AND {live('ol')} AND {live('so')} AND c.cancelled_ts IS NULL
             AND so.fraudulent <> 1 AND so.original_version_pk IS NULL),
x AS (SELECT a.order_pk, a.sku AS sku_a, b.sku AS sku_b, max(CAST(a.con = b.con AS INT)) AS together
      FROM i a JOIN i b ON a.order_pk = b.order_pk AND a.sku < b.sku GROUP BY ALL)
SELECT sku_a, sku_b, count(*) AS orders_together, count(*) FILTER (together = 0) AS orders_split,
       count(*) FILTER (together = 0) / count(*) AS split_share
FROM x GROUP BY ALL HAVING count(*) >= 5
"""

STORE_BACKLOG_DAILY_SQL = f"""
WITH {_PATH},
w AS (SELECT DISTINCT c.pk, store_no, c.sent_ts, coalesce(cancelled_ts, packed_ts, picked_ts) AS done
      FROM consignments c JOIN path USING (warehouse_pk) WHERE {live('c')}),
d AS (SELECT store_no, CAST(sent_ts AS DATE) AS a, greatest(CAST(done AS DATE), CASE WHEN done IS NOT NULL THEN CAST(sent_ts AS DATE) END) AS z FROM w),
n AS (SELECT store_no, a, z, count(*) AS n FROM d GROUP BY ALL),
days AS (SELECT store_no, CAST(unnest(generate_series(CAST(min(a) AS TIMESTAMP), {AS_OF} - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day
         FROM d GROUP BY store_no)
SELECT days.store_no, days.day, CAST(coalesce(sum(n) FILTER (a = day), 0) AS BIGINT) AS arrived,
       CAST(coalesce(sum(n) FILTER (z = day), 0) AS BIGINT) AS cleared,
       CAST(coalesce(sum(n) FILTER (z IS NULL OR z > day), 0) AS BIGINT) AS backlog
FROM days LEFT JOIN n ON n.store_no = days.store_no AND n.a <= days.day GROUP BY ALL
"""

OVERDUE_PARCELS_LIVE_SQL = f"""
WITH e AS (SELECT consignment_pk, max(event_ts) AS last_ts, count(DISTINCT event_ts) FILTER (event_code = 'ATTEMPTED') AS attempts
           FROM parcel_events GROUP BY ALL
           HAVING bool_or(event_code = 'DISPATCHED') AND NOT bool_or(event_code IN ('DELIVERED', 'RETURNED')))
SELECT DISTINCT c.pk AS consignment_pk, c.code AS con_no, c.carrier, c.promise_ts,
       CAST(date_diff('day', CAST(c.promise_ts AS DATE), CAST({AS_OF} AS DATE)) AS INTEGER) AS days_overdue,
       (SELECT min(event_code) FROM parcel_events p WHERE p.consignment_pk = c.pk AND p.event_ts = e.last_ts) AS last_event,
       e.last_ts AS last_event_ts, e.attempts
FROM consignments c JOIN e ON e.consignment_pk = c.pk WHERE {live('c')} AND c.promise_ts < {AS_OF}
"""
