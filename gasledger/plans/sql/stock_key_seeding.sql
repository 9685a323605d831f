-- Zero balances for every active store x active item pair without a balance row.
SELECT s.company_id, s.branch_id, s.location_id, i.item_id,
       CAST(0 AS DECIMAL(18,3)) AS cur_stock,
       CAST(0 AS DECIMAL(28,10)) AS cur_avg_rate,
       CAST(0 AS DECIMAL(18,4)) AS cur_amount
FROM stores s
CROSS JOIN gas_items i
WHERE s.is_active = 'Y' AND i.is_active = 'Y'
  AND NOT EXISTS (SELECT 1 FROM stock_balances b
                  WHERE b.company_id = s.company_id AND b.branch_id = s.branch_id
                    AND b.location_id = s.location_id AND b.item_id = i.item_id)
