-- Converted cylinders less open, replaced and leaked ones, per store and item.
WITH terms AS (
    SELECT company_id, branch_id, to_location_id AS location_id, transfer_item_id AS item_id,
           coalesce(qty, 0) AS f, 0 AS e, 0 AS o, 0 AS r, 0 AS l
    FROM stock_transfers WHERE transfer_status = 'APPROVED' AND transfer_type = 'PACKAGE-REFILL'
    UNION ALL
    SELECT company_id, branch_id, to_location_id, item_id, 0, coalesce(qty, 0), 0, 0, 0
    FROM stock_transfers WHERE transfer_status = 'APPROVED' AND transfer_type = 'REFILL-PACKAGE'
    UNION ALL
    SELECT company_id, branch_id, location_id, item_id, 0, 0,
           CASE WHEN request_type = 'BUFFER' THEN coalesce(requested_qty, 0) - coalesce(received_qty, 0) ELSE 0 END,
           CASE WHEN request_type = 'REPLACEMENT' THEN coalesce(requested_qty, 0) ELSE 0 END,
           CASE WHEN request_type = 'LEAKAGE' THEN coalesce(requested_qty, 0) ELSE 0 END
    FROM customer_requests
    WHERE (request_type = 'BUFFER' AND request_status <> 'CLOSED')
       OR (request_type IN ('REPLACEMENT', 'LEAKAGE') AND sub_request_type = 'BUFFER' AND request_status <> 'CANCELED'))
SELECT company_id, branch_id, location_id, item_id, sum(f) AS filled, sum(e) AS emptied, sum(o) AS open_buffer,
       sum(r) AS replaced, sum(l) AS leaked, sum(f - e - o - r) AS replacement_pool, sum(f - e - o - l) AS leakage_pool
FROM terms WHERE location_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL
