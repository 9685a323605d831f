-- Cylinders that came back repaired less what open requests for repaired ones ask for.
WITH terms AS (
    SELECT company_id, branch_id, to_location_id AS location_id, item_id, coalesce(qty, 0) AS repaired, 0 AS requested
    FROM stock_transfers WHERE transfer_status = 'APPROVED' AND transfer_type = 'REPAIR-DONE'
    UNION ALL
    SELECT company_id, branch_id, location_id, item_id, 0, coalesce(requested_qty, 0) - coalesce(issued_qty, 0)
    FROM customer_requests
    WHERE sub_request_type = 'REPAIRED' AND request_status NOT IN ('CLOSED', 'CANCELED')
)
SELECT company_id, branch_id, location_id, item_id, sum(repaired) AS repaired, sum(requested) AS requested,
       sum(repaired - requested) AS available
FROM terms WHERE location_id IS NOT NULL GROUP BY ALL
