-- Sum of qty minus sum of adjusted qty (NULL as 0) over approved lots.
SELECT company_id, branch_id, customer_id, item_id,
       CAST(sum(qty) - sum(coalesce(adjusted_qty, 0)) AS DECIMAL(28,3)) AS outstanding
FROM cylinder_lots
WHERE status = 'APPROVED'
GROUP BY company_id, branch_id, customer_id, item_id
