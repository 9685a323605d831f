-- Open capacity, lot count and oldest lot per customer and item, aged to 2025-06-30.
WITH open_lots AS (
    SELECT *, greatest(0, qty - coalesce(received_qty, 0) - coalesce(adjusted_qty, 0)) AS cap
    FROM cylinder_lots
    WHERE status = 'APPROVED' AND qty > coalesce(received_qty, 0)
)
SELECT company_id, branch_id, customer_id, item_id,
       CAST(sum(cap) AS DECIMAL(28,3)) AS open_qty, count(*) AS open_lots,
       min(CAST(created_at AS DATE)) AS oldest_open,
       CAST(DATE '2025-06-30' - min(CAST(created_at AS DATE)) AS INTEGER) AS age_days
FROM open_lots WHERE cap > 0
GROUP BY company_id, branch_id, customer_id, item_id
