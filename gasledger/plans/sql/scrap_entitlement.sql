-- Scrapped cylinders plus their excess over customer damage, less buffer replacements.
WITH scrap AS (
    SELECT company_id, branch_id, customer_id, item_id, sum(coalesce(qty, 0)) AS s FROM stock_transfers
    WHERE transfer_type IN ('SCRAP', 'REPAIR-FAILED') AND transfer_status <> 'CANCELED' GROUP BY ALL),
fault AS (
    SELECT company_id, branch_id, customer_id, item_id, sum(coalesce(qty, 0)) AS f FROM stock_transfers
    WHERE transfer_type = 'DAMAGE' AND faulty_type = 'C' AND transfer_status = 'APPROVED' GROUP BY ALL),
replaced AS (
    SELECT company_id, branch_id, customer_id, item_id, sum(coalesce(requested_qty, 0)) AS r
    FROM customer_requests
    WHERE request_type = 'REPLACEMENT' AND sub_request_type = 'BUFFER' AND request_status = 'APPROVED'
    GROUP BY ALL),
terms AS (
    SELECT company_id, branch_id, customer_id, item_id, s, f, r,
           CASE WHEN s > f THEN s - f ELSE 0 END AS excess
    FROM scrap FULL JOIN fault USING (company_id, branch_id, customer_id, item_id)
    FULL JOIN replaced USING (company_id, branch_id, customer_id, item_id))
SELECT company_id, branch_id, customer_id, item_id, coalesce(s, 0) AS scrap,
       coalesce(f, 0) AS customer_fault, coalesce(r, 0) AS replaced, excess,
       coalesce(s, 0) + excess - coalesce(r, 0) AS entitlement
FROM terms WHERE customer_id IS NOT NULL AND item_id IS NOT NULL
