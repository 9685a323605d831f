-- Cylinders in each custody: every transfer adds to the one it enters and takes from the one it leaves.
WITH moves(transfer_type, custody, sign) AS (VALUES
    ('DAMAGE', 'DAMAGE', 1), ('SCRAP', 'DAMAGE', -1), ('SCRAP', 'SCRAP', 1),
    ('REPAIR', 'DAMAGE', -1), ('REPAIR', 'REPAIR', 1), ('REPAIR-DONE', 'REPAIR', -1),
    ('REPAIR-FAILED', 'REPAIR', -1), ('REPAIR-FAILED', 'SCRAP', 1))
SELECT company_id, branch_id, customer_id, item_id, custody, CAST(sum(qty * sign) AS DECIMAL(28,3)) AS qty
FROM stock_transfers JOIN moves USING (transfer_type)
WHERE transfer_status = 'APPROVED' AND customer_id IS NOT NULL
GROUP BY ALL
