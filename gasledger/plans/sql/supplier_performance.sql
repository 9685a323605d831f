-- What each supplier should have delivered by the end of the period, and did.
WITH due AS (
    SELECT vendor_id, s.ship_qty AS ship_qty, greatest(coalesce(s.received_qty, 0), 0) AS came, s.ship_date AS ship_date
    FROM (SELECT vendor_id, unnest(shipments) AS s FROM purchase_orders WHERE po_status IN ('APPROVED', 'CLOSED'))
    WHERE s.ship_qty > 0 AND s.ship_date <= DATE '2025-06-30'
)
SELECT vendor_id, sum(ship_qty) AS due_qty, sum(least(came, ship_qty)) AS delivered_qty,
       sum(greatest(ship_qty - came, 0)) AS missing_qty, sum(greatest(came - ship_qty, 0)) AS excess_qty,
       count(*) FILTER (came < ship_qty) AS overdue_shipments,
       CAST(min(ship_date) FILTER (came < ship_qty) AS DATE) AS oldest_overdue
FROM due GROUP BY vendor_id
