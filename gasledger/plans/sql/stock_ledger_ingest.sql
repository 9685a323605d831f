-- Valid de-duplicated movements as ledger rows, with store 0 for a missing location
-- and the month of the business date.
WITH raw AS (
    SELECT DISTINCT * FROM stock_movements
)
SELECT r.movement_id, r.company_id, r.branch_id, CAST(coalesce(r.location_id, 0) AS BIGINT) AS location_id,
       r.item_id, r.qty, r.amount, r.doc_type, r.doc_id, r.moved_at, r.posted_at, r.user_id,
       CAST(date_trunc('month', r.moved_at) AS DATE) AS month
FROM raw r
WHERE r.qty IS NOT NULL AND r.amount IS NOT NULL
  AND r.item_id IN (SELECT item_id FROM gas_items)
  AND (r.location_id IS NULL
       OR EXISTS (SELECT 1 FROM stores s WHERE s.location_id = r.location_id
                  AND s.company_id = r.company_id AND s.branch_id = r.branch_id))
